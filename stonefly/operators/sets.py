"""Sorts, limits, top-k and set operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from stonefly.functions.util import as_sort


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Global sort by several keys; strings are SQL sort expressions such as ``'x DESC NULLS LAST'``."""
    return df.orderBy(*[as_sort(o) for o in order])


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """First k rows by ``order``; planned as a per-partition top-k, not a full sort."""
    return df.orderBy(*[as_sort(o) for o in order]).limit(k)


def union_all(frames: Sequence[DataFrame], order: Sequence[Column | str] | None = None) -> DataFrame:
    """Bag union matched by column name, optionally sorted."""
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return sort_rows(out, order) if order else out


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct left rows absent from the right; NULLs compare equal."""
    return left.subtract(right)

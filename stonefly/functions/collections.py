"""Array, map, struct and JSON helpers on top of Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stonefly.functions.util import as_col


def array_select(arr: Column | str, index: int = 0, threshold: int = 2) -> dict[str, Column]:
    """Element at ``index`` (0-based, NULL if absent), elements above ``threshold``
    in order, and the size with a NULL array counted as 0."""
    a = as_col(arr)
    return {
        "at": F.get(a, index),
        "above": F.filter(a, lambda x: x > threshold),
        "size": F.coalesce(F.size(a), F.lit(0)).cast("int"),
    }


def array_summary(values: Column | str, weights: Column | str | None = None, probe: int = 1) -> dict[str, Column]:
    """Sum, min, max, all-positive test, 1-based positions of ``probe`` and, when
    ``weights`` is given, the element-wise product."""
    v = as_col(values)
    out = {
        "sum": F.aggregate(v, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint")),
        "min": F.array_min(v),
        "max": F.array_max(v),
        "all_positive": F.forall(v, lambda x: x > 0),
        "positions": F.filter(
            F.transform(v, lambda x, i: F.when(x == probe, i + 1)), lambda p: p.isNotNull()
        ).cast("array<int>"),
    }
    if weights is not None:
        out["products"] = F.zip_with(v, as_col(weights), lambda x, y: x * y)
    return out


def array_arrange(arr: Column | str, head: int = 2) -> dict[str, Column]:
    """Sorted, reversed, first ``head`` elements, rotated left by one, and de-duplicated
    keeping the first occurrence."""
    a = as_col(arr)
    n = F.size(a)
    return {
        "sorted": F.array_sort(a),
        "reversed": F.reverse(a),
        "first": F.slice(a, 1, head),
        "rotated": F.when(n > 0, F.concat(F.slice(a, F.lit(2), n - 1), F.slice(a, 1, 1))).otherwise(a),
        "distinct": F.array_distinct(a),
    }


def columns_to_map(pairs: Mapping[str, Column | str]) -> Column:
    """A map from literal keys to column values; NULL values keep their key."""
    return F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), as_col(v))])


def present_struct(**fields: Column) -> Column:
    """A struct of ``fields``, NULL when every field is NULL."""
    all_null = None
    for c in fields.values():
        all_null = c.isNull() if all_null is None else (all_null & c.isNull())
    return F.when(~all_null, F.struct(*[c.alias(k) for k, c in fields.items()]))


def tagged_values(pairs: Mapping[str, Column | str], kind: str = "kind", value: str = "value") -> Column:
    """Array of (kind, value) structs for the non-NULL values, in the given order."""
    items = F.array(*[F.struct(F.lit(k).alias(kind), as_col(v).alias(value)) for k, v in pairs.items()])
    return F.filter(items, lambda s: s[value].isNotNull())


def to_json_keep_nulls(col: Column) -> Column:
    """Serialise a struct to JSON text with NULL fields written as null."""
    return F.to_json(col, {"ignoreNullFields": "false"})

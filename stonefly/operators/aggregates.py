"""Grouped and global aggregations.

Every aggregate here is decomposable (partial aggregation before the shuffle)
unless noted, so hot keys are combined map-side instead of landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonefly.functions.util import as_col
from stonefly.session import cut_lineage


def _cols(keys: Sequence[str | Column] | str) -> list[Column]:
    if isinstance(keys, (str, Column)):
        keys = [keys]
    return [as_col(k) for k in keys]


def global_stats(df: DataFrame, col: str, null_cols: Sequence[str] = (), money_scale: int = 2) -> DataFrame:
    """One pass: row count, min, max, exact decimal sum, mean, and NULL counts of ``null_cols``."""
    c = F.col(col)
    total = F.sum(c.cast(f"decimal(18,{money_scale})")).cast(f"decimal(38,{money_scale})")
    aggs = [
        F.count(F.lit(1)).alias("row_count"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
        total.alias("sum"),
    ]
    aggs += [F.count_if(F.col(n).isNull()).alias(f"{n}_nulls") for n in null_cols]
    out = df.agg(*aggs)
    return out.withColumn("mean", F.col("sum").cast("double") / F.col("row_count"))


def value_counts(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per key combination; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_period(df: DataFrame, ts: str | Column, grain: str = "month", keys: Sequence[str | Column] = (), name: str = "count") -> DataFrame:
    """Row counts per period (``yyyy-MM`` for month, ``yyyy`` for year) and optional keys."""
    pattern = {"month": "yyyy-MM", "year": "yyyy", "day": "yyyy-MM-dd"}[grain]
    return df.groupBy(F.date_format(as_col(ts), pattern).alias("period"), *_cols(keys)).agg(
        F.count(F.lit(1)).alias(name)
    )


def pivot_counts(df: DataFrame, index: Sequence[str], column: str, values: Sequence[str]) -> DataFrame:
    """Index by value table of row counts; empty cells are 0, not NULL.

    The pivot values are given, so no extra pass is needed to discover them.
    Rows whose column value is not listed still make their index row appear.
    """
    out = df.groupBy(*index).pivot(column, list(values)).count()
    return out.fillna(0, subset=list(values)).select(*index, *[F.col(v).cast("bigint").alias(v) for v in values])


def distinct_rows(df: DataFrame, cols: Sequence[str | Column] | None = None) -> DataFrame:
    """Distinct rows, or distinct tuples of the given columns."""
    return (df.select(*_cols(cols)) if cols else df).distinct()


def dedupe_ordered(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str = "first") -> DataFrame:
    """One row per key: the first (least) or last (greatest) by ``order``.

    Planned as a rank-1 filter, which Spark turns into a group limit applied
    before and after the shuffle.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    ordering = [F.col(c).asc_nulls_last() if keep == "first" else F.col(c).desc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def singleton_keys(df: DataFrame, key: str, item: str) -> DataFrame:
    """Keys having exactly one distinct non-NULL ``item``: min and max agree, one shuffle."""
    return (
        df.filter(F.col(item).isNotNull())
        .groupBy(key)
        .agg(F.min(item).alias("__lo"), F.max(item).alias("__hi"))
        .filter(F.col("__lo") == F.col("__hi"))
        .select(key)
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Keys occurring on more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)


def null_counts(df: DataFrame) -> DataFrame:
    """One row with the NULL count of every column (dotted names allowed); one scan."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def collect_values(df: DataFrame, keys: Sequence[str], col: str, order: str, name: str = "values") -> DataFrame:
    """Values per key in ``order``; NULL values skipped, duplicates kept."""
    pairs = F.collect_list(F.when(F.col(col).isNotNull(), F.struct(F.col(order).alias("o"), F.col(col).alias("v"))))
    return df.groupBy(*keys).agg(F.transform(F.array_sort(pairs), lambda s: s["v"]).alias(name))


def collect_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str = "values") -> DataFrame:
    """Sorted distinct non-NULL values per key; pairs are de-duplicated before grouping."""
    pairs = df.select(*keys, col).filter(F.col(col).isNotNull()).distinct()
    return pairs.groupBy(*keys).agg(F.array_sort(F.collect_list(col)).alias(name))


def string_agg(df: DataFrame, keys: Sequence[str], col: str, sep: str = ", ", name: str = "joined") -> DataFrame:
    """Sorted distinct values joined by ``sep``; a group of only NULLs gives ''."""
    return df.groupBy(*keys).agg(F.array_join(F.array_sort(F.collect_set(col)), sep).alias(name))


def collect_records(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                    fields: Sequence[tuple[str, str]], name: str = "records") -> DataFrame:
    """Nest child rows as a sorted list of structs per parent; parents without children get [].

    ``fields`` are (output name, child column) pairs; the list is sorted by the first field.
    """
    rec = F.struct(*[F.col(c).alias(n) for n, c in fields])
    nested = children.groupBy(F.col(child_key).alias(parent_key)).agg(F.array_sort(F.collect_list(rec)).alias(name))
    empty = F.array().cast(nested.schema[name].dataType)
    return parents.join(nested, parent_key, "left").withColumn(name, F.coalesce(F.col(name), empty))


def top_k_frequent(df: DataFrame, col: str, k: int, name: str = "count") -> DataFrame:
    """The k most common values, ties broken by the smaller value, with a 1-based rank."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    top = counts.orderBy(F.col(name).desc(), F.col(col).asc()).limit(k)
    w = Window.orderBy(F.col(name).desc(), F.col(col).asc())
    return top.withColumn("rank", F.row_number().over(w))


def word_count(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """Split on single spaces (case kept, empties dropped): top k tokens and the token total."""
    tokens = df.select(F.explode(F.split(F.col(col), " ", -1)).alias("token")).filter(F.col("token") != "")
    counts = cut_lineage(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("occurrences"), F.lit(0))).first()[0]
    top = counts.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(k)
    return top.withColumn("total_tokens", F.lit(total).cast("bigint")).orderBy(
        F.col("occurrences").desc(), F.col("token").asc()
    )


_STRIP = "[.,!?\"']"


def word_tokens(col: Column | str) -> Column:
    """Lower-cased whitespace tokens with . , ! ? \" ' stripped from both ends; empties dropped."""
    raw = F.split(F.lower(as_col(col)), r"(?U)\s+", -1)
    cleaned = F.transform(raw, lambda t: F.regexp_replace(t, f"^{_STRIP}+|{_STRIP}+$", ""))
    return F.filter(cleaned, lambda t: t != "")


def word_frequency(df: DataFrame, cols: Sequence[str], term: str | None = None) -> DataFrame:
    """Word counts over several text columns, or the number of tokens containing ``term``."""
    words = df.select(F.explode(F.flatten(F.array(*[F.coalesce(word_tokens(c), F.array().cast("array<string>")) for c in cols]))).alias("word"))
    if term is not None:
        hit = words.filter(F.col("word").contains(term))
        return hit.agg(F.count(F.lit(1)).alias("occurrences")).select(F.lit(term).alias("word"), "occurrences")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def char_frequency(df: DataFrame, cols: Sequence[str], keys: Sequence[str], fold_case: bool = True) -> DataFrame:
    """Histogram of Unicode code points per key over several text columns."""
    def chars(c: str) -> Column:
        text = F.lower(F.col(c)) if fold_case else F.col(c)
        return F.coalesce(F.regexp_extract_all(text, F.lit("(?s)."), 0), F.array().cast("array<string>"))

    exploded = df.select(*keys, F.explode(F.flatten(F.array(*[chars(c) for c in cols]))).alias("character"))
    return exploded.groupBy(*keys, "character").agg(F.count(F.lit(1)).alias("occurrences"))


def approx_distinct_by(df: DataFrame, keys: Sequence[str | Column], col: str, rsd: float = 0.01, name: str = "distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct values per key, with relative error ``rsd``."""
    return df.groupBy(*_cols(keys)).agg(F.approx_count_distinct(col, rsd).alias(name))


def approx_quantiles_by(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float],
                        names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per key; rank error at most 1/accuracy of the group size."""
    q = F.percentile_approx(col, list(probs), accuracy)
    out = df.groupBy(*keys).agg(q.alias("__q"))
    return out.select(*keys, *[F.get(F.col("__q"), i).cast("double").alias(n) for i, n in enumerate(names)])


def standings(df: DataFrame, side_a: str, side_b: str, winner: str, name: str = "participant") -> DataFrame:
    """Matches played and won per participant; a participant who never won has 0 wins.

    Each match row becomes two participant rows, and one conditional
    aggregate counts both figures, partially combined before the shuffle.
    """
    sides = F.explode(F.array(F.col(side_a), F.col(side_b))).alias(name)
    rows = df.select(sides, F.col(winner).alias("__w"))
    return rows.groupBy(name).agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("__w").eqNullSafe(F.col(name))).alias("won"),
    )


#: Registers of a sketch as a power of two: the standard error is 0.8 %, so 5 % is never passed in practice.
SKETCH_PRECISION = 14


def daily_sketches(df: DataFrame, day: str, col: str) -> DataFrame:
    """(day, sketch): a mergeable summary of the different values of ``col`` on each day; rows without a day are left out."""
    rows = df.select(F.to_date(day).alias("day"), F.col(col).alias("value")).filter("day IS NOT NULL AND value IS NOT NULL")
    return rows.groupBy("day").agg(F.hll_sketch_agg("value", SKETCH_PRECISION).alias("sketch"))


def distinct_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """One row, ``distinct``: how many different values the days from ``first`` to ``last`` have together."""
    chosen = sketches.filter(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("distinct"))


def distinct_until(sketches: DataFrame, periods: Sequence[int]) -> DataFrame:
    """(day, period_days, distinct) for every day from the first to the last: the different values of the days up to it.

    Summaries of 1, 2, 4, ... days are merged from two of half the length. As a
    value counts once however often it is merged, two of them that overlap make
    up any period, so each day costs a few merges and not one for each day of the period.
    """
    ends = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    merge = lambda rows, later: rows.select(F.explode(F.array("day", F.date_add("day", later))).alias("day"), "sketch").groupBy("day").agg(
        F.hll_union_agg("sketch").alias("sketch"))
    found, held, length = [], sketches, 1
    for period in sorted(periods):
        while 2 * length <= period:
            held, length = merge(held, length), 2 * length
        held = cut_lineage(held, "sketches")
        whole = merge(held, period - length) if period > length else held
        found.append(days.join(whole, "day", "left").select(
            "day", F.lit(period).alias("period_days"), F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("distinct")))
    return reduce(DataFrame.unionByName, found)

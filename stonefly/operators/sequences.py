"""Window functions and sequence analytics: ranks, running values, streaks, runs.

Every ordered operator takes an explicit order that the caller makes total.
Operators over one global order (no key) never use an unpartitioned window:
rows are split into ranges of the order column, numbered or filled inside
each range, and a one-row-per-range table supplies the carry-in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stonefly.functions.util import as_col
from stonefly.session import cut_lineage


def _order(order: Sequence[str | Column]) -> list[Column]:
    return [as_col(o) for o in order]


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str = "seq",
                split_by: Column | None = None) -> DataFrame:
    """Position within each key group, from 1.

    ``split_by`` may name a coarse prefix of the order (for example the day of
    a timestamp that leads the order). Each (key, piece) is then numbered in its
    own task and the sizes of earlier pieces are added, so a key holding a
    large share of the rows is still numbered in parallel.
    """
    if split_by is None:
        w = Window.partitionBy(*keys).orderBy(*_order(order))
        return df.withColumn(name, F.row_number().over(w))
    piece = df.withColumn("__piece", split_by)
    local = piece.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*keys, "__piece").orderBy(*_order(order)))
    )
    sizes = piece.groupBy(*keys, "__piece").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "__piece", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = local.join(offsets, [*keys, "__piece"])
    return out.withColumn(name, (F.col("__off") + F.col("__local")).cast("int")).drop("__piece", "__local", "__off")


def dense_ranks(df: DataFrame, keys: Sequence[str], value: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """Dense rank of ``value`` within each key group; NULL values get NULL and take no rank.

    Ranks are computed over the distinct (key, value) pairs and joined back, so
    the window sorts each distinct value once however many rows share it.
    """
    vals = df.select(*keys, value).filter(F.col(value).isNotNull()).distinct()
    o = F.col(value).desc() if descending else F.col(value).asc()
    ranked = vals.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(o)))
    cond = [df[k].eqNullSafe(ranked[k]) for k in keys] + [df[value] == ranked[value]]
    return df.join(ranked, cond, "left").select(df["*"], ranked[name].cast("int").alias(name))


def top_per_group(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals their group's maximum (ties kept); NULL values never win."""
    tops = df.groupBy(*keys).agg(F.max(value).alias("__max"))
    cond = [df[k].eqNullSafe(tops[k]) for k in keys] + [df[value] == tops["__max"]]
    return df.join(tops, cond, "left_semi")


def period_change(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str,
                  prev: str = "previous", diff: str = "change") -> DataFrame:
    """Previous value in the group and the difference; NULL on the first row."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    p = F.lag(value).over(w)
    return df.withColumn(prev, p).withColumn(diff, F.col(value) - F.col(prev))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str, name: str = "cumulative") -> DataFrame:
    """Cumulative sum over the row and all earlier rows of its group."""
    w = Window.partitionBy(*keys).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def rolling(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str, n: int,
            sum_name: str = "rolling_sum", mean_name: str = "rolling_mean") -> DataFrame:
    """Sum and mean of the last ``n`` rows (this one included); NULL until ``n`` rows exist."""
    w = Window.partitionBy(*keys).orderBy(*_order(order)).rowsBetween(1 - n, Window.currentRow)
    full = F.count(F.lit(1)).over(w) == n
    return df.withColumn(sum_name, F.when(full, F.sum(value).over(w))).withColumn(
        mean_name, F.when(full, F.avg(value).over(w))
    )


def _distinct_days(df: DataFrame, keys: Sequence[str], date: str | Column) -> DataFrame:
    return df.select(*keys, F.to_date(as_col(date)).alias("day")).filter(F.col("day").isNotNull()).distinct()


def date_streaks(df: DataFrame, keys: Sequence[str], date: str | Column, min_len: int = 2) -> DataFrame:
    """Maximal runs of consecutive days per key, with start, end and length.

    Days are de-duplicated first, so a group holds at most one row per calendar
    day however many events the key has.
    """
    days = _distinct_days(df, keys, date)
    w = Window.partitionBy(*keys).orderBy("day")
    grouped = days.withColumn("__grp", F.date_sub(F.col("day"), F.row_number().over(w)))
    runs = grouped.groupBy(*keys, "__grp").agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"))
    runs = runs.withColumn("days", (F.datediff("end_day", "start_day") + 1).cast("int")).drop("__grp")
    return runs.filter(F.col("days") >= min_len)


def has_streak(df: DataFrame, keys: Sequence[str], date: str | Column, n: int = 3) -> DataFrame:
    """Keys active on ``n`` consecutive days at least once."""
    days = _distinct_days(df, keys, date)
    w = Window.partitionBy(*keys).orderBy("day")
    hit = F.datediff(F.lead("day", n - 1).over(w), F.col("day")) == n - 1
    return days.withColumn("__hit", hit).filter(F.col("__hit")).select(*keys).distinct()


def equal_across(df: DataFrame, key: str, category: str, pair: tuple, value: str) -> DataFrame:
    """Keys whose ``value`` is the same in both categories of ``pair`` (one row per key and category)."""
    a, b = pair
    sub = df.filter(F.col(category).isin(a, b))
    wide = sub.groupBy(key).agg(
        F.max(F.when(F.col(category) == a, F.col(value))).alias("__a"),
        F.max(F.when(F.col(category) == b, F.col(value))).alias("__b"),
    )
    return wide.filter(F.col("__a") == F.col("__b")).select(key, F.col("__a").alias(value))


def rising_run(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str, n: int = 3) -> DataFrame:
    """Keys with ``n`` consecutive rows each strictly above the one before."""
    if n <= 1:
        return df.select(*keys).distinct()
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    cond = None
    for i in range(n - 1):
        step = F.lag(value, i).over(w) > F.lag(value, i + 1).over(w)
        cond = step if cond is None else (cond & step)
    return df.withColumn("__hit", cond).filter(F.col("__hit")).select(*keys).distinct()


def always_increasing(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str,
                      mode: str = "strict") -> DataFrame:
    """Strict: at least two rows and every step rises. Monotonic: the series never
    decreases or never increases (single rows included)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    steps = df.withColumn("__d", F.col(value) - F.lag(value).over(w))
    agg = steps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__d").alias("__lo"), F.max("__d").alias("__hi")
    )
    if mode == "strict":
        keep = (F.col("__n") >= 2) & (F.col("__lo") > 0)
    elif mode == "monotonic":
        keep = (F.col("__n") == 1) | (F.col("__lo") >= 0) | (F.col("__hi") <= 0)
    else:
        raise ValueError("mode must be 'strict' or 'monotonic'")
    return agg.filter(keep).select(*keys)


def status_ranges(df: DataFrame, keys: Sequence[str], order: str, status: str | Column,
                  start: str = "start", end: str = "end", count: str = "length") -> DataFrame:
    """Collapse runs of equal status into (start, end, count); NULL equals only NULL."""
    s = as_col(status)
    w = Window.partitionBy(*keys).orderBy(order)
    marked = df.withColumn("__s", s).withColumn(
        "__chg", F.when(F.lag("__s").over(w).eqNullSafe(F.col("__s")) & F.lag(F.lit(1)).over(w).isNotNull(), 0).otherwise(1)
    )
    runs = marked.withColumn(
        "__run", F.sum("__chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy(*keys, "__run").agg(
        F.max("__s").alias("status"),
        F.min(order).alias(start),
        F.max(order).alias(end),
        F.count(F.lit(1)).cast("int").alias(count),
    ).drop("__run")


def _ranges(df: DataFrame, cols: Sequence[Column], partitions: int | None) -> DataFrame:
    """Tag rows with the number of their range in the order of ``cols``.

    The limits follow the data, so outliers don't matter. The rows are written
    once, which fixes the range of each.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(df.repartitionByRange(n, *cols).withColumn("__part", F.spark_partition_id()), "ordered-rows")


def global_row_numbers(df: DataFrame, order: str, name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N by a column, rows without a value last, without collecting them in one partition."""
    return ordered_row_numbers(df, [F.col(order).asc_nulls_last()], name, partitions)


def ordered_row_numbers(df: DataFrame, order: Sequence[str | Column], name: str = "pos",
                        partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N by any sortable columns, without gathering them in one task.

    Rows are range-partitioned on the order, so equal keys share a partition
    and every key of a partition precedes those of the next; the partition of
    each row is written once so that it stays fixed. Each partition is then
    numbered on its own, and a table with one row per partition (its size is
    the partition count) supplies the rows before it. Rows tied on the whole
    order are numbered in an arbitrary order among themselves.
    """
    cols = _order(order)
    tagged = _ranges(df, cols, partitions)
    local = tagged.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(*cols)))
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = local.join(F.broadcast(offsets), "__part")
    return out.withColumn(name, (F.col("__off") + F.col("__local")).cast("long")).drop("__part", "__local", "__off")


def swap_pairs(df: DataFrame, order: str, col: str, name: str = "swapped") -> DataFrame:
    """Positions 1..N by ``order``: odd positions take the next row's value, even the
    previous; a last odd position keeps its own."""
    pos = global_row_numbers(df, order, "__pos")
    w = Window.partitionBy(F.floor((F.col("__pos") + 1) / 2)).orderBy("__pos")
    odd = F.col("__pos") % 2 == 1
    # a NULL lead may be a NULL value rather than a missing row, so test the position
    has_next = F.lead("__pos").over(w).isNotNull()
    swapped = F.when(odd & has_next, F.lead(col).over(w)).when(odd, F.col(col)).otherwise(F.lag(col).over(w))
    return pos.withColumn(name, swapped).drop("__pos")


def forward_fill(df: DataFrame, cols: Sequence[str], order: str, keys: Sequence[str] = (),
                 partitions: int | None = None) -> DataFrame:
    """Carry the last non-NULL value of each column down in ``order``; leading NULLs stay.

    With keys the fill restarts per key. Without keys the order is global: each
    range is filled locally and the last value of all earlier ranges, from a
    one-row-per-range table, fills what remains.
    """
    upto = Window.unboundedPreceding, Window.currentRow
    if keys:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(*upto)
        return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    at = F.col(order).asc_nulls_first()
    tagged = _ranges(df, [at], partitions)
    w = Window.partitionBy("__part").orderBy(at).rowsBetween(*upto)
    local = tagged.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    tails = tagged.groupBy("__part").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(order))).alias(f"__tail_{c}") for c in cols]
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(
        "__part", *[F.last(f"__tail_{c}", ignorenulls=True).over(before).alias(f"__carry_{c}") for c in cols]
    )
    out = local.join(F.broadcast(carry), "__part", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"__carry_{c}")) for c in cols}).drop(
        "__part", *[f"__carry_{c}" for c in cols]
    )

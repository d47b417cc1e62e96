"""Table loads, rewrites and merges on Parquet and session-catalog tables.

A rewrite always reads one location and writes a new one; nothing here
overwrites a path that is being read.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stonefly.functions.dates import to_epoch_seconds
from stonefly.session import cut_lineage


def table_save(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the managed table ``name`` from ``df`` and return it read back."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def _temp_view(df: DataFrame, stem: str) -> str:
    name = f"__{stem}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(name)
    return name


def table_reload(spark: SparkSession, df: DataFrame, database: str, table: str, schema_ddl: str,
                 truncate: bool = True) -> DataFrame:
    """Create the database and the typed table if missing, optionally truncate, then insert.

    The insert goes through SQL so declared lengths such as ``VARCHAR(20)`` are
    enforced: an over-long value fails the statement and nothing is inserted.
    """
    full = f"`{database}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({schema_ddl}) USING parquet")
    if truncate:
        spark.sql(f"TRUNCATE TABLE {full}")
    cols = [f.name for f in spark.table(full).schema.fields]
    view = _temp_view(df.select(*cols), "reload")
    try:
        spark.sql(f"INSERT INTO {full} SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(full)


def latest_per_key(source: DataFrame, keys: Sequence[str], order: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): the distinct rows at each key's greatest ``order``.

    A key whose greatest ``order`` holds two or more differing rows is rejected
    with all of those rows; every other key yields exactly one accepted row.
    """
    latest_first = Window.partitionBy(*keys).orderBy(F.desc(order))
    tagged = source.where(F.col(order).isNotNull()).distinct().withColumns({
        "__rank": F.rank().over(latest_first), "__n": F.count(F.lit(1)).over(latest_first.rangeBetween(0, 0))}).where("__rank = 1").drop("__rank")
    tagged = cut_lineage(tagged, "latest")
    return tagged.filter("__n = 1").drop("__n"), tagged.filter("__n > 1").drop("__n")


def without_conflicts(changes: DataFrame, keys: Sequence[str], time: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): the distinct changes, and those that can't be put in order.

    Differing changes of one key at the same ``time`` are all rejected, as are
    changes without a key or a time.
    """
    placed = F.count(F.lit(1)).over(Window.partitionBy(*keys, time)) == 1
    for c in (*keys, time):
        placed &= F.col(c).isNotNull()
    tagged = cut_lineage(changes.distinct().withColumn("__placed", placed), "changes")
    return tagged.filter("__placed").drop("__placed"), tagged.filter("NOT __placed").drop("__placed")


def first_versions(df: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """A history that holds only the rows of ``df``, valid since ever; fields that it lacks are NULL."""
    values = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in fields]
    return df.select(*keys, *values).distinct().select(
        "*", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))


def merge_history(history: DataFrame, changes: DataFrame, keys: Sequence[str], fields: Sequence[str], time: str) -> DataFrame:
    """Add ``changes`` to a history with one row per version of each key: ``valid_from``, ``valid_to`` and ``is_current``.

    Changes apply in the order of ``time``. Their values replace the current ones,
    NULL leaves them, and a change that alters nothing starts no version. A new key
    starts with its first change. Closed versions are passed through, so only
    current ones meet the changes, in a single shuffle. Changes not later than the
    current version's start count as applied already: the same changes can be merged
    again, and changes that come in successive periods give the same history as all at once.
    """
    start = "valid_from"
    rows = history.filter("is_current").select(*keys, *fields, start, F.lit(True).alias("__old")).unionByName(
        changes.select(*keys, *fields, F.col(time).cast(history.schema[start].dataType).alias(start), F.lit(False).alias("__old")))
    key = Window.partitionBy(*keys)
    order = key.orderBy(F.desc("__old"), F.asc_nulls_first(start))
    known = F.first("__old").over(order)
    since = F.first(start).over(order)
    rows = rows.withColumn("__new", F.col("__old") | ~known | since.isNull() | (F.col(start) > since)).filter("__new")
    filled = rows.withColumns({c: F.last(c, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)) for c in fields})
    values = F.struct(*fields)
    before = F.lag(values).over(order)
    versions = filled.withColumn("__starts", before.isNull() | ~before.eqNullSafe(values)).filter("__starts")
    later = F.lead(F.struct(start)).over(order)
    versions = versions.select(*keys, *fields, start, later[start].alias("valid_to"), later.isNull().alias("is_current"))
    return history.filter("NOT is_current").unionByName(versions)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update: Sequence[str],
           add: Sequence[str] = ()) -> DataFrame:
    """Merge one accepted source row per key into ``target``.

    Matched keys take each ``update`` column from the source where it is not
    NULL, else keep the target's; other target columns stay. New keys take
    source values and NULL elsewhere. ``add`` columns are new in the target and
    come from the source (NULL on unmatched target rows). Re-applying the same
    source to the result changes nothing.
    """
    t = target.distinct()
    s_cols = [c for c in source.columns if c in keys or c in update or c in add]
    s = source.select(*[F.col(c).alias(c if c in keys else f"__s_{c}") for c in s_cols])
    j = t.join(s, list(keys), "full_outer")
    out = []
    for c in t.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.coalesce(F.col(f"__s_{c}"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out += [F.col(f"__s_{c}").alias(c) for c in add if c not in t.columns]
    return j.select(*out)


def append_evolve(df: DataFrame, path: str) -> DataFrame:
    """Append rows that may carry extra columns, without rewriting existing files;
    read back with merged schema so older rows show NULL for
    the columns that this load adds, which come last."""
    old = df.sparkSession.read.option("mergeSchema", "true").parquet(path).columns
    df.write.mode("append").parquet(path)
    merged = df.sparkSession.read.option("mergeSchema", "true").parquet(path)
    return merged.select(*old, *[c for c in df.columns if c not in old])


def keyed_update(queue: DataFrame, done: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Set ``flag`` true on queue rows whose composite key appears in ``done``, false otherwise."""
    marks = done.select(*keys).distinct().withColumn("__hit", F.lit(True))
    j = queue.join(marks, list(keys), "left")
    return j.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop("__hit")


def stored_bytes(spark: SparkSession, path: str, pattern: str = "*.parquet") -> int:
    """Total size of the data files under ``path``, from the file listing alone.

    The binary-file source reads a file's content only when its ``content``
    column is selected, so summing ``length`` lists the files (in parallel when
    there are many) without reading a single row.
    """
    listing = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter=pattern).load(path)
    total = listing.agg(F.sum("length")).first()[0]
    return int(total or 0)


def compact_files(spark: SparkSession, src: str, dst: str, target_size: int) -> DataFrame:
    """Rewrite the Parquet data at ``src`` into about ``total / target_size`` files at ``dst``."""
    df = spark.read.parquet(src)
    n = max(1, math.ceil(stored_bytes(spark, src) / target_size))
    df.repartition(n).write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def _interleave(cols: Sequence[str], lows: Sequence[float], highs: Sequence[float], bits: int = 16):
    """Z-order value: the bits of each column's position in its [low, high] range, interleaved."""
    scaled = []
    top = (1 << bits) - 1
    for c, lo, hi in zip(cols, lows, highs):
        span = (hi - lo) or 1
        v = F.col(c).cast("double")
        scaled.append(F.least(F.lit(top), F.greatest(F.lit(0), F.floor((v - F.lit(lo)) / F.lit(span) * top))).cast("long"))
    z = F.lit(0).cast("long")
    for b in range(bits):
        for i, s in enumerate(scaled):
            bit = F.shiftright(s, b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * len(scaled) + i))
    return z


def cluster_files(df: DataFrame, dst: str, cols: Sequence[str], n_files: int) -> DataFrame:
    """Rewrite so that close values share files: range-partitioned and sorted by one
    column, or by the interleaved (Z-order) value of several. A digest of the row
    comes second in the order, so a value that many rows share fills several files."""
    rest = F.xxhash64(*df.columns)
    if len(cols) == 1:
        laid = df.repartitionByRange(n_files, F.col(cols[0]).asc_nulls_first(), rest).sortWithinPartitions(cols[0])
    else:
        types = dict(df.dtypes)
        numeric = [to_epoch_seconds(c).cast("double") if types[c].startswith(("timestamp", "date")) else F.col(c).cast("double") for c in cols]
        staged = df.withColumns({f"__n{i}": e for i, e in enumerate(numeric)})
        names = [f"__n{i}" for i in range(len(cols))]
        b = staged.agg(*[F.min(n) for n in names], *[F.max(n) for n in names]).first()
        lows = [float(b[i] or 0) for i in range(len(names))]
        highs = [float(b[len(names) + i] or 0) for i in range(len(names))]
        zed = staged.withColumn("__z", F.when(F.greatest(*[F.col(n).isNull() for n in names]), F.lit(None)).otherwise(_interleave(names, lows, highs)))
        laid = zed.repartitionByRange(n_files, F.col("__z").asc_nulls_first(), rest).sortWithinPartitions("__z", *cols).drop("__z", *names)
    laid.write.mode("errorifexists").parquet(dst)
    return df.sparkSession.read.parquet(dst)


def merge_latest(state: DataFrame | None, batch: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """New state: per key the row with the greatest ``version`` across state and batch.

    A stored row is replaced only by a strictly greater version, so re-applying
    a batch, or applying batches in any split, yields the same state. Rows that
    tie on key and version are copies of one another, so the rank-1 window
    keeps one of them without a separate de-duplication shuffle.
    """
    from stonefly.operators.aggregates import dedupe_ordered

    rows = batch if state is None else state.unionByName(batch)
    return dedupe_ordered(rows, list(keys), [version], keep="last")

"""Streaming loads over file sources, run with ``availableNow`` triggers.

Each job keeps a checkpoint, so a restart resumes from the last committed
batch. Batch outputs are written to folders named by batch id and replace
themselves on replay, and state merges are version-based, so a replayed
batch never counts twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stonefly.operators.relational import normalized
from stonefly.session import cut_lineage
from stonefly.sources.tables import merge_latest


def stream_files(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                 max_files: int | None = None) -> DataFrame:
    """A file stream over ``path`` (a folder, a glob, or a single file given as a one-file glob)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(path)


def file_glob(path: str) -> str:
    """A glob matching exactly ``path``, usable where a stream source needs a folder or pattern."""
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def incremental_load(spark: SparkSession, landing: str, schema: StructType, target: str, checkpoint: str) -> DataFrame:
    """Load every file under ``landing`` not loaded before into the Parquet table ``target``.

    The stream's checkpoint records loaded files, so re-running after new
    drops, or after a stop, adds each file's rows exactly once. ``source_file``
    is the file's base name.
    """
    rows = stream_files(spark, landing, schema).withColumn("source_file", F.col("_metadata.file_name"))
    q = (rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(target)


def _read_pointer(spark: SparkSession, pointer: str):
    try:
        return spark.read.parquet(pointer).orderBy(F.desc("batch"), F.desc("written")).first()
    except AnalysisException:
        return None


def current_state_stream(spark: SparkSession, feed: DataFrame, keys: Sequence[str], version: str, group: str,
                         work: str, checkpoint: str, count_name: str = "count", buckets: int = 64) -> DataFrame:
    """Keep the current version per key from a stream and, after every batch, a table of
    row counts per ``group`` over the current versions.

    A version replaces the stored one only when strictly newer, so out-of-order
    or replayed batches leave the result unchanged. The state is split into ``buckets``
    by key; a batch reads and rewrites only the buckets that its rows fall in, and the
    counts of the others are carried over. Every attempt at a batch writes
    to new folders and then adds a pointer to the folder of each bucket; nothing is
    deleted or replaced, so a stop at any moment leaves the newest complete state in place.
    """
    pointer, bucket = f"{work}/current", "state_bucket"
    placed = lambda rows: rows.withColumn(bucket, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        last = _read_pointer(spark, pointer)
        state = dict(last["state"]) if last is not None else {}
        rows = cut_lineage(placed(batch), "state-batch")
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]  # at most one number per bucket
        if not touched:
            return
        stored = [state[b] for b in touched if b in state]
        attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        state_path, parts_path, counts_path = (f"{work}/{kind}/{attempt}" for kind in ("state", "parts", "counts"))
        merged = merge_latest(placed(spark.read.parquet(*stored)) if stored else None, rows, [bucket, *keys], version)
        merged.hint("rebalance", bucket).write.partitionBy(bucket).parquet(state_path)
        parts = spark.read.parquet(state_path).groupBy(bucket, group).agg(F.count(F.lit(1)).alias(count_name))
        if last is not None:
            parts = parts.unionByName(spark.read.parquet(last["parts"]).filter(~F.col(bucket).isin(touched)))
        parts.coalesce(1).write.parquet(parts_path)
        spark.read.parquet(parts_path).groupBy(group).agg(F.sum(count_name).alias(count_name)).write.parquet(counts_path)
        state |= {b: f"{state_path}/{bucket}={b}" for b in touched}
        row = [(batch_id, time.time_ns(), state, parts_path, counts_path)]
        spark.createDataFrame(row, "batch long, written long, state map<int,string>, parts string, counts string") \
            .coalesce(1).write.mode("append").parquet(pointer)

    q = feed.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    last = _read_pointer(spark, pointer)
    if last is None:
        return spark.createDataFrame([], f"{group} string, {count_name} bigint")
    return spark.read.parquet(last["counts"])


def order_status_stream(spark: SparkSession, orders_path: str, schema: StructType, work: str, checkpoint: str) -> DataFrame:
    """Current orders per normalised status from the order feed read as a stream."""
    feed = stream_files(spark, orders_path, schema).withColumn("order_status", normalized("order_status"))
    out = current_state_stream(spark, feed, ["order_id"], "updated_at", "order_status", work, checkpoint, "orders")
    return out.select(F.col("order_status").alias("status"), "orders")


def late_order_quarantine(spark: SparkSession, orders_path: str, schema: StructType, work: str, checkpoint: str,
                          lateness_days: int = 3) -> DataFrame:
    """Split the order stream into daily on-time tables and a quarantine of late or undated rows.

    A row is late when ``updated_at`` is more than ``lateness_days`` after its
    order date. The result counts, per order day, distinct on-time orders and
    distinct late rows.
    """
    daily, quarantine, keys = f"{work}/daily", f"{work}/quarantine", f"{work}/on_time_keys"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        limit = F.timestamp_add("DAY", F.lit(lateness_days), F.col("order_date"))
        bad = F.col("order_date").isNull() | (F.col("updated_at") > limit)
        tagged = cut_lineage(batch.withColumn("__bad", bad), "order-batch")  # read by three writes
        on_time = tagged.filter(~F.col("__bad")).drop("__bad").withColumn("day", F.to_date("order_date"))
        # Rebalancing on the day lets adaptive execution size the files of each
        # day folder and split a hot day across tasks, instead of every task
        # writing a small file into every day it touches.
        on_time.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{daily}/b={batch_id}")
        # The report needs only the on-time keys; one unpartitioned folder per
        # batch keeps it from listing every day folder of every batch.
        on_time.select("day", "order_id").distinct().write.mode("overwrite").parquet(f"{keys}/b={batch_id}")
        tagged.filter(F.col("__bad")).drop("__bad").write.mode("overwrite").parquet(f"{quarantine}/b={batch_id}")

    feed = stream_files(spark, orders_path, schema)
    q = feed.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    on_time = spark.read.schema("day date, order_id bigint").parquet(f"{keys}/b=*") \
        .groupBy("day").agg(F.count_distinct("order_id").alias("on_time"))
    late = spark.read.schema(schema).parquet(f"{quarantine}/b=*").filter(F.col("order_date").isNotNull()).distinct() \
        .groupBy(F.to_date("order_date").alias("day")).agg(F.count(F.lit(1)).alias("late_rows"))
    out = on_time.join(late, "day", "full_outer")
    return out.select("day", F.coalesce("on_time", F.lit(0)).alias("on_time"), F.coalesce("late_rows", F.lit(0)).alias("late_rows"))

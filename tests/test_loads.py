"""Loads, exports, merges and streams: exact round trips on small made-up rows.

Every test writes only inside its own pytest temporary folder.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from stonefly.sources import files, tables
from stonefly.streaming import jobs

TS = dt.datetime


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is not None, str(x)) for x in r))


@pytest.fixture()
def people(spark):
    # made-up contact rows: separators, quotes, line breaks, padding, empty text and NULLs
    data = [
        (1, "Ann, Lee", 'says "hi"', 1.5),
        (2, "  padded  ", "line\nbreak", None),
        (3, "", None, -1.0),
        (4, None, "plain", 0.0),
    ]
    return spark.createDataFrame(data, "id long, name string, note string, score double")


def test_csv_round_trip_is_exact(spark, people, tmp_path):
    path = str(tmp_path / "csv")
    files.csv_sink(people, path)
    assert bag(files.csv_read_back(spark, path, people.schema)) == bag(people)
    header = spark.read.text(path).first()[0]
    assert header == "id,name,note,score"


def test_jsonl_round_trip_keeps_null_fields(spark, people, tmp_path):
    path = str(tmp_path / "json")
    files.jsonl_sink(people, path)
    assert bag(files.json_scan(spark, path, people.schema)) == bag(people)
    lines = [r[0] for r in spark.read.text(path).collect()]
    assert any('"note":null' in line for line in lines)


def test_csv_quarantine_keeps_raw_lines(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    # made-up order lines; the second is missing a field, the third has a bad number
    (src / "a.csv").write_text("1,2024-01-02,OK\n2,2024-01-03\nx,2024-01-04,OK\n")
    st = spark.createDataFrame([], "id long, d date, s string").schema
    parsed = files.csv_quarantine_load(spark, str(src), st, str(tmp_path / "good"), str(tmp_path / "bad"),
                                       str(tmp_path / "staging"))
    assert parsed.count() == 3
    assert bag(spark.read.parquet(str(tmp_path / "good"))) == [(1, dt.date(2024, 1, 2), "OK")]
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == [
        "2,2024-01-03", "x,2024-01-04,OK",
    ]
    dropped = files.csv_strict_load(spark, str(src), st, str(tmp_path / "strict"), "drop")
    assert bag(dropped) == [(1, dt.date(2024, 1, 2), "OK")]
    with pytest.raises(Exception):
        files.csv_strict_load(spark, str(src), st, str(tmp_path / "strict_fail"), "fail")


def test_upsert_updates_inserts_and_adds_column(spark):
    target = spark.createDataFrame(
        [(1, "a@x", "Rome"), (1, "a@x", "Rome"), (2, "b@x", None)], "id long, email string, city string"
    )
    feed = spark.createDataFrame(
        [(1, None, "Oslo", "gold", TS(2024, 1, 2)), (1, "old@x", "Paris", None, TS(2024, 1, 1)),
         (3, "c@x", None, "silver", TS(2024, 1, 1)),
         (4, "d1@x", None, None, TS(2024, 1, 5)), (4, "d2@x", None, None, TS(2024, 1, 5))],
        "id long, email string, city string, tier string, updated_at timestamp",
    )
    accepted, rejected = tables.latest_per_key(feed, ["id"], "updated_at")
    assert sorted(r["id"] for r in rejected.collect()) == [4, 4]
    merged = tables.upsert(target, accepted, ["id"], ["email", "city", "tier"], add=["tier"])
    assert bag(merged) == [(1, "a@x", "Oslo", "gold"), (2, "b@x", None, None), (3, "c@x", None, "silver")]
    again = tables.upsert(merged, accepted, ["id"], ["email", "city", "tier"])
    assert bag(again) == bag(merged)


def test_merge_latest_is_order_free(spark):
    rows = [(1, "A", 1), (1, "B", 3), (1, "C", 2), (2, "X", 5), (2, "X", 5)]
    df = spark.createDataFrame(rows, "k long, s string, v long")
    once = tables.merge_latest(None, df, ["k"], "v")
    split = tables.merge_latest(tables.merge_latest(None, df.filter("v >= 3"), ["k"], "v"), df.filter("v < 3"), ["k"], "v")
    replay = tables.merge_latest(once, df, ["k"], "v")
    assert bag(once) == bag(split) == bag(replay) == [(1, "B", 3), (2, "X", 5)]


def test_compact_and_cluster_keep_every_row(spark, tmp_path):
    src = str(tmp_path / "small_files")
    data = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 97).alias("g"), (F.col("id") * 7 % 13).alias("h"))
    data.repartition(50).write.parquet(src)
    out = tables.compact_files(spark, src, str(tmp_path / "compact"), target_size=1 << 30)
    assert out.inputFiles().__len__() == 1
    assert bag(out) == bag(data)
    clustered = tables.cluster_files(spark.read.parquet(src), str(tmp_path / "cluster"), ["g", "h"], 4)
    assert bag(clustered) == bag(data)
    one = tables.cluster_files(spark.read.parquet(src), str(tmp_path / "cluster1"), ["g"], 4)
    ranges = one.groupBy(F.input_file_name().alias("f")).agg(F.min("g").alias("lo"), F.max("g").alias("hi")).collect()
    spans = sorted((r["lo"], r["hi"]) for r in ranges)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_append_evolve_reads_old_rows_as_null(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.createDataFrame([(1, "a")], "id long, name string").write.parquet(path)
    out = tables.append_evolve(spark.createDataFrame([(2, "b", "gold")], "id long, name string, tier string"), path)
    assert bag(out.select("id", "name", "tier")) == [(1, "a", None), (2, "b", "gold")]


def test_keyed_update_flags_composite_keys(spark):
    queue = spark.createDataFrame([(1, "t1"), (1, "t2"), (2, "t1")], "ds long, t string")
    done = spark.createDataFrame([(1, "t2"), (1, "t2"), (3, "t9")], "ds long, t string")
    assert bag(tables.keyed_update(queue, done, ["ds", "t"], "done")) == [(1, "t1", False), (1, "t2", True), (2, "t1", False)]


def test_staging_load_reads_raw_fields(spark, tmp_path):
    src = tmp_path / "drops"
    src.mkdir()
    (src / "part1.txt").write_text('1|"quoted"| padded |\n2||x|y\n')
    out = files.staging_load(spark, str(src), ["a", "b", "c", "d"], str(tmp_path / "stage"))
    assert bag(out) == [("1", '"quoted"', " padded ", None, "part1.txt"), ("2", None, "x", "y", "part1.txt")]
    again = files.staging_load(spark, str(src), ["a", "b", "c", "d"], str(tmp_path / "stage"))
    assert again.count() == 2


def test_incremental_load_resumes_exactly_once(spark, tmp_path):
    landing, target, ckpt = tmp_path / "landing", str(tmp_path / "target"), str(tmp_path / "ckpt")
    landing.mkdir()
    schema = spark.createDataFrame([], "id long, v string").schema

    def drop(name, ids):
        spark.createDataFrame([(i, f"v{i}") for i in ids], schema).coalesce(1).write.parquet(str(landing / name))

    drop("d1", [1, 2])
    drop("d2", [3])
    first = jobs.incremental_load(spark, f"{landing}/*", schema, target, ckpt)
    assert sorted(r["id"] for r in first.collect()) == [1, 2, 3]
    drop("d3", [4, 5])
    second = jobs.incremental_load(spark, f"{landing}/*", schema, target, ckpt)
    assert sorted(r["id"] for r in second.collect()) == [1, 2, 3, 4, 5]
    third = jobs.incremental_load(spark, f"{landing}/*", schema, target, ckpt)
    assert third.count() == 5


def test_status_stream_ignores_stale_versions_and_restarts(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    schema = spark.createDataFrame([], "order_id long, order_status string, updated_at timestamp").schema
    spark.createDataFrame([(1, "pending", TS(2024, 1, 1)), (2, " closed ", TS(2024, 1, 1))], schema) \
        .coalesce(1).write.parquet(str(feed / "a"))
    spark.createDataFrame([(1, "COMPLETE", TS(2024, 1, 3)), (2, None, TS(2024, 1, 2))], schema) \
        .coalesce(1).write.parquet(str(feed / "b"))
    # a version older than the stored one arrives last and must not replace it
    spark.createDataFrame([(1, "PENDING", TS(2024, 1, 2))], schema).coalesce(1).write.parquet(str(feed / "c"))
    work, ckpt = str(tmp_path / "work"), str(tmp_path / "ckpt")
    src = jobs.stream_files(spark, f"{feed}/*", schema, max_files=1)
    out = jobs.current_state_stream(spark, src.withColumn("order_status", F.upper(F.trim("order_status"))),
                                    ["order_id"], "updated_at", "order_status", work, ckpt, "orders")
    assert bag(out) == [(None, 1), ("COMPLETE", 1)]
    src = jobs.stream_files(spark, f"{feed}/*", schema, max_files=1)
    again = jobs.current_state_stream(spark, src.withColumn("order_status", F.upper(F.trim("order_status"))),
                                      ["order_id"], "updated_at", "order_status", work, ckpt, "orders")
    assert bag(again) == bag(out)

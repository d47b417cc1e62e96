"""Properties that must hold whatever the data layout: results do not depend on how the
input is partitioned, related operators agree, and collapsed runs expand back to their input."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stonefly.operators import aggregates, sequences
from stonefly.sources import tables


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is not None, x) for x in r))


@pytest.fixture(scope="module")
def history(spark):
    """Status histories per key: one hot key holds a third of the rows; NULL statuses and days."""
    rnd = random.Random(11)
    data = []
    for i in range(900):
        k = 0 if i % 3 == 0 else rnd.randint(1, 30)
        day = None if rnd.random() < 0.03 else dt.date(2024, 3, 1) + dt.timedelta(days=rnd.randint(0, 40))
        data.append((i, k, day, rnd.choice(["OPEN", "OPEN", "SHIPPED", None]), rnd.randint(0, 20)))
    return spark.createDataFrame(data, "id long, k int, day date, status string, v int")


def _layouts(df):
    """The same rows in one partition, a few, and many, shuffled by a random key."""
    return [df.coalesce(1), df.repartition(3, F.rand(1)), df.repartition(17, F.rand(2))]


@pytest.mark.parametrize(
    "job",
    [
        lambda d: sequences.row_numbers(d, ["k"], ["day", "id"], "seq", split_by=F.col("day")),
        lambda d: sequences.running_total(d, ["k"], ["id"], "v"),
        lambda d: sequences.rolling(d, ["k"], ["id"], "v", 3),
        lambda d: sequences.status_ranges(d, ["k"], "id", "status"),
        lambda d: sequences.date_streaks(d, ["k"], "day", 1),
        lambda d: sequences.global_row_numbers(d, "id", "pos", partitions=7),
        lambda d: sequences.forward_fill(d, ["status"], "id", partitions=7),
        lambda d: sequences.swap_pairs(d, "id", "status"),
        lambda d: aggregates.dedupe_ordered(d, ["k"], ["day", "id"], "last"),
        lambda d: aggregates.collect_values(d, ["k"], "status", "id"),
    ],
    ids=["row_numbers", "running_total", "rolling", "status_ranges", "date_streaks", "global_row_numbers",
         "forward_fill", "swap_pairs", "dedupe_ordered", "collect_values"],
)
def test_result_does_not_depend_on_partitioning(history, job):
    results = [_bag(job(d)) for d in _layouts(history)]
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_has_streak_agrees_with_date_streaks(history, n):
    from_streaks = {r.k for r in sequences.date_streaks(history, ["k"], "day", n).collect()}
    direct = {r.k for r in sequences.has_streak(history, ["k"], "day", n).collect()}
    assert direct == from_streaks


def test_status_ranges_expand_back_to_their_input(history):
    runs = sequences.status_ranges(history, ["k"], "id", "status").collect()
    rebuilt = {}
    for r in runs:
        ids = sorted(x.id for x in history.filter((F.col("k") == r.k) & F.col("id").between(r.start, r.end)).select("id").collect())
        assert len(ids) == r.length and ids[0] == r.start and ids[-1] == r.end
        for i in ids:
            rebuilt[i] = r.status
    assert rebuilt == {x.id: x.status for x in history.select("id", "status").collect()}


def test_upsert_applied_twice_changes_nothing(spark):
    target = spark.createDataFrame(
        [(1, "a@x", "Oslo"), (2, None, "Rome"), (2, None, "Rome"), (3, "c@x", None)], "id long, email string, city string"
    )
    source = spark.createDataFrame([(2, "b@x", None, "gold"), (4, None, "Lima", None)], "id long, email string, city string, tier string")
    once = tables.upsert(target, source, ["id"], ["email", "city", "tier"], add=["tier"])
    twice = tables.upsert(once, source, ["id"], ["email", "city", "tier"], add=["tier"])
    assert _bag(once) == _bag(twice.select(*once.columns)) == [
        (1, "a@x", "Oslo", None), (2, "b@x", "Rome", "gold"), (3, "c@x", None, None), (4, None, "Lima", None),
    ]


def test_ordered_row_numbers_do_not_depend_on_partitioning(history):
    results = []
    for d in _layouts(history):
        out = sequences.ordered_row_numbers(d, ["status", "day", "id"], "pos", partitions=5)
        results.append(_bag(out.select("id", "pos")))
    assert results[0] == results[1] == results[2]


def test_observed_lineage_cut_counts_what_it_wrote(spark, history):
    from stonefly.session import cut_lineage_observed

    out, seen = cut_lineage_observed(history.filter(F.col("k") == 0), "test-observed",
                                     {"rows": F.count(F.lit(1)), "open": F.count_if(F.col("status") == "OPEN")})
    assert seen["rows"] == out.count() == history.filter(F.col("k") == 0).count()
    assert seen["open"] == out.filter(F.col("status") == "OPEN").count()

"""Histories, as-of joins, near names, reconciliation, bucketed state, fitted types and daily sketches on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stonefly.operators import aggregates, quality
from stonefly.plans import history, orders
from stonefly.session import work_dir
from stonefly.sources import files
from stonefly.streaming import jobs
from tests.oracle import bag


def test_history_in_periods_equals_all_at_once(spark, odd):
    whole = history.customer_history(spark, odd).collect()
    feed = spark.read.parquet(f"{odd}/shop_customer_updates.parquet")
    month = F.date_format("updated_at", "yyyy-MM")
    months = sorted(r[0] for r in feed.select(month).distinct().collect())
    cuts, path = ["", months[len(months) // 3], months[2 * len(months) // 3], "9"], None
    for low, high in [*zip(cuts, cuts[1:]), (cuts[2], "9")]:  # the last period is merged twice
        work = work_dir(spark, "periods")
        history.customer_history(spark, odd, path, feed.filter((month >= low) & (month < high)), work)
        path = f"{work}/history"
    assert bag(spark.read.parquet(path).collect()) == bag(whole)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_reconciliation_compares_only_what_differs(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(50), rng.choice([None, "x", "y"])) for _ in range(400)]
    for source, target in ((rows, rows[::-1]), (rows, rows[5:] + [(1, "new"), (None, None)]), (rows, []), ([], [])):
        table = lambda r: spark.createDataFrame(r, "a int, b string")
        found = {r.side: (r.row_count, r.unmatched_rows) for r in quality.validate_migration(table(source), table(target), buckets=16).collect()}
        one, two = Counter(source), Counter(target)
        assert found == {"source": (len(source), sum((one - two).values())), "target": (len(target), sum((two - one).values()))}


def test_small_batches_leave_most_of_the_state(spark):
    work = work_dir(spark, "bucketed")
    rows = [(k, dt.datetime(2024, 1, 1), "NEW") for k in range(500)]
    schema = spark.createDataFrame(rows, "id long, at timestamp, status string").schema
    run = lambda: jobs.current_state_stream(spark, jobs.stream_files(spark, f"{work}/in/*", schema), ["id"], "at", "status", f"{work}/out", f"{work}/checkpoint")
    spark.createDataFrame(rows, schema).write.parquet(f"{work}/in/a")
    assert {tuple(r) for r in run().collect()} == {("NEW", 500)}
    late = [(3, dt.datetime(2024, 1, 2), "DONE"), (4, dt.datetime(2023, 1, 2), "OLD"), (900, dt.datetime(2023, 1, 2), "NEW")]
    spark.createDataFrame(late, schema).write.parquet(f"{work}/in/b")
    assert {tuple(r) for r in run().collect()} == {("NEW", 500), ("DONE", 1)}
    state = f"{work}/out/state".removeprefix("file:")
    folders = [os.listdir(f"{state}/{attempt}") for attempt in os.listdir(state)]
    assert sorted(sum("=" in name for name in names) for names in folders)[0] <= 3


def test_fitted_types_load_every_row(spark):
    columns = {
        "whole": ["1", " -5 ", None], "long": ["3000000000", "1", "2"], "code": ["007", "8", "9"], "price": ["1.5", "2e3", ""],
        "day": ["2024-02-29", "2024-01-01", "2024-02-30"], "time": ["2024-01-01 10:00:00", "2024-01-01", "2024-01-01 10:00:00.123"], "none": [None, "", None]}
    rows = list(zip(*columns.values()))
    found = {r.column_name: tuple(r)[3:] for r in files.fitting_types(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), "t").collect()}
    assert found == {
        "whole": ("integer", 2, "integer", 0), "long": ("bigint", 3, "bigint", 0), "code": ("string", 3, "integer", 1), "price": ("float", 2, "float", 0),
        "day": ("string", 3, "date", 1), "time": ("timestamp", 3, "timestamp", 0), "none": ("string", 0, "string", 0)}
    work = work_dir(spark, "fitted")
    table = spark.createDataFrame([(k, 1.5 * k, dt.date(2024, 1, 1 + k % 28), f'"x",\n{k}') for k in range(50)], "a int, b double, c date, d string")
    table.write.options(header=True, escape='"').csv(f"{work}/csv/t")
    table.write.options(escape='"').csv(f"{work}/plain/t")
    files.schema_registry(spark, f"{work}/csv", f"{work}/registry")
    files.convert_dataset(spark, f"{work}/plain", files.load_registry(spark, f"{work}/registry"), f"{work}/out", typed=True)
    loaded = spark.read.parquet(f"{work}/out/t")
    assert loaded.dtypes == table.dtypes and bag(loaded.collect()) == bag(table.collect())


def test_types_of_tables_without_rows_or_columns(spark):
    table = spark.createDataFrame([("1", None), (None, ""), ("1", " ")], "`a.b` string, c string")
    found = lambda df: sorted(tuple(r) for r in files.fitting_types(df, "t").collect())
    assert found(table) == [("t", 1, "a.b", "integer", 2, "integer", 0), ("t", 2, "c", "string", 0, "string", 0)]
    assert found(table.limit(0)) == [("t", 1, "a.b", "string", 0, "string", 0), ("t", 2, "c", "string", 0, "string", 0)]
    assert found(table.select()) == []


def test_long_numbers_are_not_cast_to_a_type_that_is_too_small(spark):
    bounds = {"-2147483648": "integer", "2147483647": "integer", "-0": "integer", "-2147483649": "bigint", "2147483648": "bigint", "9999999999": "bigint",
              "-9223372036854775808": "bigint", "9223372036854775807": "bigint", "9223372036854775808": "float", "1" + 30 * "0": "float", "00": "string"}
    types = files.fitting_types(spark.createDataFrame([tuple(bounds)], ", ".join(f"c{k} string" for k in range(len(bounds)))), "t")
    assert [r.data_type for r in types.orderBy("column_position").collect()] == [*bounds.values()]
    plan = types._jdf.queryExecution().analyzed().toString()
    assert "try_cast(trim(value" in re.sub(r"#\d+", "", plan) and not re.search(r"try_cast\(trim\(value[^()]*\) as int\)", plan)


def test_types_are_found_with_a_single_shuffle(spark):
    table = spark.createDataFrame([("1", "x")], "a string, b string")
    plan = files.fitting_types(table, "t")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_sketches_answer_any_period(spark, small):
    found = {(r.day, r.period_days): r.customers for r in orders.active_customers(spark, small).collect()}
    rows = [(r[0].date(), r[1]) for r in spark.read.parquet(f"{small}/shop_orders.parquet").select("order_date", "order_customer_id").collect() if r[0]]
    first, last = min(rows)[0], max(rows)[0]
    assert {d for d, _ in found} == {first + dt.timedelta(days=k) for k in range((last - first).days + 1)}
    for (day, period), customers in found.items():
        exact = len({c for d, c in rows if day - dt.timedelta(days=period) < d <= day})
        assert abs(customers - exact) <= max(1, 0.05 * exact) and (customers == 0) == (exact == 0)
    sketches = aggregates.daily_sketches(spark.read.parquet(f"{small}/shop_orders.parquet"), "order_date", "order_customer_id")
    exact = len({c for d, c in rows if dt.date(2023, 2, 3) <= d <= dt.date(2023, 8, 9)})
    assert abs(aggregates.distinct_between(sketches, "2023-02-03", "2023-08-09").first()[0] - exact) <= max(1, 0.05 * exact)


def test_more_columns_need_no_more_code_to_find_their_types(spark, capsys):
    """Code made for each column at once gets too long to be compiled."""
    tests = []
    for n in (2, 20):
        files.fitting_types(spark.createDataFrame([("1",) * n], ", ".join(f"c{k} string" for k in range(n))), "t").explain(True)
        tests.append(capsys.readouterr().out.count("RLIKE"))
    assert tests[0] == tests[1] > 0

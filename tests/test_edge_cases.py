"""Long comments, odd names, padded and quoted text, restarts, empty input and rows without an order value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from stonefly.operators import  sequences
from stonefly.plans import migration, sales
from stonefly.session import work_dir
from stonefly.sources import files, tables
from stonefly.streaming import jobs
from tests.oracle import assert_same, duck


def one(spark, text: str, expression):
    return spark.createDataFrame([(text,)], "t string").select(expression).first()[0]


def test_conversion_keeps_quotes_line_breaks_and_padding(spark):
    root, out = work_dir(spark, "csv"), work_dir(spark, "converted")
    rows = [("1", '5" pipe, large'), ("2", "two\nlines"), ("3", "  padded ")]
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    spark.createDataFrame(rows, "id string, name string").write.options(**options).csv(f"{root}/parts")
    registry = {"parts": [{"column_name": c, "data_type": "", "column_position": k} for k, c in enumerate(("id", "name"))]}
    assert [tuple(r) for r in files.convert_dataset(spark, root, registry, out).collect()] == [("parts", 3, 2)]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/parts").collect()) == rows


def test_inventory_of_files_in_a_folder_with_a_space(spark):
    root = work_dir(spark, "files")
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string").coalesce(1).write.options(header=True).csv(f"{root}/my table")
    found = files.file_inventory(spark, root).first()
    assert (found.table_name, found.row_count, found.column_count) == ("my table", 2, 2)


def test_appended_columns_come_last(spark):
    for k in range(3):
        path = work_dir(spark, "table")
        spark.createDataFrame([(1, "a")], "id int, name string").write.parquet(path)
        out = tables.append_evolve(spark.createDataFrame([("gold", k, "b")], "tier string, id int, name string"), path)
        assert out.columns == ["id", "name", "tier"]


def test_global_order_with_an_outlier_and_missing_values(spark):
    df = spark.range(2_000).withColumn("id", F.when(F.col("id") == 7, 10**15).when(F.col("id") == 9, None).otherwise(F.col("id")))
    found = sequences.global_row_numbers(df, "id", "pos", partitions=8)
    assert [r.id for r in found.orderBy("pos").tail(2)] == [10**15, None]
    assert found.agg(F.count_distinct("pos")).first()[0] == 2_000
    sizes = [r["count"] for r in sequences._ranges(df, [F.col("id").asc()], 8).groupBy("__part").count().collect()]
    assert max(sizes) < 2 * 2_000 / 8


def test_status_stream_goes_on_from_the_newest_complete_state(spark):
    work, schema = work_dir(spark, "stream"), "order_id long, updated_at timestamp, order_status string"
    version = lambda k, day, status: spark.sql(f"SELECT {k}L AS order_id, TIMESTAMP '2024-01-{day}' AS updated_at, '{status}' AS order_status")
    run = lambda: {r.order_status: r["count"] for r in jobs.current_state_stream(
        spark, jobs.stream_files(spark, f"{work}/in/*", spark.createDataFrame([], schema).schema), ["order_id"], "updated_at",
        "order_status", f"{work}/state", f"{work}/checkpoint").collect()}
    version(1, "01", "NEW").union(version(2, "01", "NEW")).write.parquet(f"{work}/in/a")
    assert run() == {"NEW": 2}
    # a batch that stopped before it added its pointer leaves only unread folders
    version(9, "09", "LOST").write.parquet(f"{work}/state/state/1-unfinished")
    version(2, "02", "DONE").write.parquet(f"{work}/in/b")
    assert run() == {"NEW": 1, "DONE": 1}
    assert run() == {"NEW": 1, "DONE": 1}


def test_catalog_lists_every_parameter_file(spark, small):
    found = {r.workflow_name: r for r in migration.workflow_catalog(spark, small).collect()}
    name, expected = None, {}
    for row in spark.read.parquet(f"{small}/wf_sheet_rows.parquet").orderBy("row_no").collect():
        name = (row.workflow_name or "").strip() or name
        target = (row.target_table or "").strip()
        if name:
            paths = expected.setdefault(name, [])
            if "/" in target and target not in paths:
                paths.append(target)
    assert {k: r.config_paths for k, r in found.items()} == expected
    planned = {r.workflow_name: r for r in spark.read.parquet(f"{small}/wf_schedules.parquet").collect()}
    for k, r in found.items():
        plan = planned.get(k)
        assert (r.schedule, r.severity) == ((plan.schedule or "N/A", plan.severity) if plan else ("Not found in schedule file", "Low"))


@pytest.mark.parametrize("job, sql", [(sales.customer_ltv, sales.CUSTOMER_LTV_SQL), (sales.cohort_retention, sales.COHORT_RETENTION_SQL)])
def test_sales_reports_match_sql(spark, small, job, sql):
    assert_same(job(spark, small).collect(), duck(small).execute(sql).fetchall())


def test_department_sales_add_up(spark, small):
    totals = {}
    for r in sales.department_sales(spark, small).collect():
        totals.setdefault(r.month, {}).setdefault(r.level, []).append(r.revenue)
    assert totals and all(len({sum(x) for x in levels.values()}) == 1 and len(levels) == 3 for levels in totals.values())

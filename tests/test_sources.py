"""File scans, inventories, conversions and catalog tables on small hand-written files."""

from __future__ import annotations

import csv
import os
import uuid

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from stonefly.sources import files, tables

ORDER_SCHEMA = StructType([
    StructField("order_id", IntegerType()),
    StructField("order_date", StringType()),
    StructField("status", StringType()),
])


def _write(path, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return str(path)


def test_typed_scan_matches_columns_by_position(spark, tmp_path):
    path = _write(tmp_path / "o" / "part-1.csv", "1,2024-01-02,CLOSED\n2,2024-01-03,PENDING\nx,2024-01-04,OPEN\n")
    rows = files.csv_scan_typed(spark, path, ORDER_SCHEMA).collect()
    # a value that does not parse as the declared type reads as NULL in permissive mode
    assert [tuple(r) for r in rows] == [(1, "2024-01-02", "CLOSED"), (2, "2024-01-03", "PENDING"), (None, "2024-01-04", "OPEN")]


def test_inferred_scan_types_columns(spark, tmp_path):
    path = _write(tmp_path / "c.csv", "id,price,name\n1,2.5,a\n2,3.0,b\n")
    df = files.csv_scan_inferred(spark, path)
    assert dict(df.dtypes) == {"id": "int", "price": "double", "name": "string"}
    assert df.count() == 2


def test_registry_scan_orders_by_position_and_types_on_request(spark, tmp_path):
    registry = {
        "orders": [
            {"column_name": "status", "data_type": "string", "column_position": 3},
            {"column_name": "order_id", "data_type": "integer", "column_position": 1},
            {"column_name": "order_date", "data_type": "", "column_position": 2},
        ]
    }
    path = _write(tmp_path / "orders" / "p.csv", "7,2024-02-01,COMPLETE\n")
    names_only = files.csv_scan_registry(spark, path, registry, "orders")
    assert names_only.columns == ["order_id", "order_date", "status"]
    assert {t for _, t in names_only.dtypes} == {"string"}
    typed = files.csv_scan_registry(spark, path, registry, "orders", typed=True)
    assert typed.dtypes == [("order_id", "int"), ("order_date", "string"), ("status", "string")]
    assert tuple(typed.first()) == (7, "2024-02-01", "COMPLETE")
    with pytest.raises(KeyError):
        files.registry_schema(registry, "customers")
    with pytest.raises(ValueError):
        files.registry_schema({"t": [{"column_name": "a", "data_type": "money", "column_position": 1}]}, "t", typed=True)


def test_delimited_scan_multi_character_and_tab(spark, tmp_path):
    multi = _write(tmp_path / "m.txt", "1||a,b||x\n2||c||y\n")
    rows = files.csv_scan_delimited(spark, multi, "||", "id int, name string, tag string").collect()
    assert [tuple(r) for r in rows] == [(1, "a,b", "x"), (2, "c", "y")]
    tab = _write(tmp_path / "t.tsv", "id\tname\n1\thas space\n")
    rows = files.csv_scan_delimited(spark, tab, "\t", header=True).collect()
    assert [r.asDict() for r in rows] == [{"id": "1", "name": "has space"}]


def test_clean_headers_drops_mark_and_trims(spark, tmp_path):
    path = _write(tmp_path / "n.csv", "﻿ id , name ,region\n1,x,2\n")
    df = files.csv_clean_headers(spark, path)
    assert df.columns == ["id", "name", "region"]
    assert tuple(df.first()) == ("1", "x", "2")


def test_strict_scan_drops_or_fails(spark, tmp_path):
    path = _write(tmp_path / "s.csv", "1,2024-01-01,A\nbad,2024-01-02,B\n3,2024-01-03,C,extra\n4,2024-01-04,D\n")
    kept = files.csv_strict(spark, path, ORDER_SCHEMA, "drop").collect()
    assert sorted(r.order_id for r in kept) == [1, 4]
    with pytest.raises(Exception):
        files.csv_strict(spark, path, ORDER_SCHEMA, "fail").collect()
    target = str(tmp_path / "strict-target")
    with pytest.raises(Exception):
        files.csv_strict_load(spark, path, ORDER_SCHEMA, target, "fail")
    assert not os.path.exists(target)


def test_quarantine_load_splits_good_and_raw_lines(spark, tmp_path):
    path = _write(tmp_path / "q.csv", "1,2024-01-01,A\nbad,2024-01-02,B\n2,2024-01-03,C\n")
    target, quarantine, staging = (str(tmp_path / n) for n in ("good", "bad", "staging"))
    files.csv_quarantine_load(spark, path, ORDER_SCHEMA, target, quarantine, staging)
    assert sorted(r.order_id for r in spark.read.parquet(target).collect()) == [1, 2]
    assert [r[0] for r in spark.read.parquet(quarantine).collect()] == ["bad,2024-01-02,B"]


def test_sql_on_files_through_a_view(spark, tmp_path):
    root = tmp_path / "orders"
    _write(root / "a.csv", "order_id,status\n1,CLOSED\n2, closed\n")
    _write(root / "b.csv", "order_id,status\n3,PENDING\n")
    view = f"orders_{uuid.uuid4().hex[:6]}"
    sql = f"SELECT upper(trim(status)) AS status, count(*) AS n FROM {view} GROUP BY 1"
    out = files.sql_on_files(spark, str(root), sql, view=view, options={"header": "true"})
    assert sorted(tuple(r) for r in out.collect()) == [("CLOSED", 2), ("PENDING", 1)]


def test_text_scan_lines_or_whole_files(spark, tmp_path):
    root = tmp_path / "docs"
    _write(root / "a.txt", "one\ntwo\n")
    _write(root / "b.txt", "three")
    assert sorted(r.value for r in files.text_scan(spark, str(root)).collect()) == ["one", "three", "two"]
    assert sorted(r.value for r in files.text_scan(spark, str(root), whole=True).collect()) == ["one\ntwo\n", "three"]


def test_json_scan_single_and_multi_line(spark, tmp_path):
    lines = _write(tmp_path / "l.json", '{"id": 1, "tags": ["a"]}\n{"id": 2, "tags": null}\n')
    rows = files.json_scan(spark, lines, "id int, tags array<string>").orderBy("id").collect()
    assert [(r.id, r.tags) for r in rows] == [(1, ["a"]), (2, None)]
    doc = _write(tmp_path / "d.json", '{\n  "id": 3,\n  "phone": {"home": "1", "mobile": null}\n}\n')
    row = files.json_scan(spark, doc, multiline=True).first()
    assert row.id == 3 and row.phone.home == "1"


def test_file_inventory_counts_rows_and_columns(spark, tmp_path):
    root = tmp_path / "data"
    _write(root / "orders" / "orders_1.csv", 'id,note,amount\n1,"a, b",2\n2,"line\nbreak",3\n')
    _write(root / "customers" / "deep" / "c.csv", "id,name\n")
    _write(root / "customers" / "skip.txt", "not a csv\n")
    out = {r.file_stem: r for r in files.file_inventory(spark, str(root)).collect()}
    assert set(out) == {"orders_1", "c"}
    assert (out["orders_1"].table_name, out["orders_1"].row_count, out["orders_1"].column_count) == ("orders", 2, 3)
    assert (out["c"].table_name, out["c"].row_count, out["c"].column_count) == ("deep", 0, 2)


def test_parquet_roundtrip_is_exact(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, v string")
    back = files.parquet_roundtrip(df, str(tmp_path / "p"))
    assert sorted(back.collect()) == sorted(df.collect())
    again = files.parquet_roundtrip(df.limit(1), str(tmp_path / "p"))
    assert again.count() == 1


def test_convert_dataset_names_columns_from_the_registry(spark, tmp_path):
    root, out = tmp_path / "raw", str(tmp_path / "out")
    _write(root / "orders" / "part-0", "1,CLOSED\n2,PENDING\n")
    _write(root / "items" / "part-0", "10,1,3\n")
    registry = {
        "orders": [{"column_name": "order_id", "data_type": "integer", "column_position": 1},
                   {"column_name": "status", "data_type": "string", "column_position": 2}],
        "items": [{"column_name": "item_id", "data_type": "integer", "column_position": 1},
                  {"column_name": "order_id", "data_type": "integer", "column_position": 2},
                  {"column_name": "qty", "data_type": "integer", "column_position": 3}],
    }
    report = {r.table_name: (r.rows_written, r.columns_written) for r in files.convert_dataset(spark, str(root), registry, out).collect()}
    assert report == {"orders": (2, 2), "items": (1, 3)}
    assert spark.read.parquet(f"{out}/items").columns == ["item_id", "order_id", "qty"]
    with pytest.raises(KeyError):
        files.convert_dataset(spark, str(root), {"orders": registry["orders"]}, str(tmp_path / "out2"))


def test_conversion_counts_the_rows_of_odd_lines(spark, tmp_path):
    """The lines are made up for the test: short, long and blank ones, repeats, and a number that is none."""
    _write(tmp_path / "raw" / "odd" / "part-0", "1,a\n\n1,a\n2\n3,b,more\nx,c\n,\n")
    _write(tmp_path / "raw" / "blank" / "part-0", "\n\n")
    columns = [{"column_name": "id", "data_type": "integer", "column_position": 1}, {"column_name": "name", "data_type": "", "column_position": 2}]
    for fmt, typed in (("parquet", False), ("parquet", True), ("json", True)):
        out = str(tmp_path / f"{fmt}{typed}")
        found = files.convert_dataset(spark, str(tmp_path / "raw"), {"odd": columns, "blank": columns}, out, fmt, typed)
        assert [tuple(r) for r in found.collect()] == [("blank", 0, 2), ("odd", 6, 2)]
        assert spark.read.format(fmt).load(f"{out}/odd").count() == 6


def test_conversion_reads_each_table_in_a_single_job(spark, tmp_path):
    columns = [{"column_name": "id", "data_type": "", "column_position": 1}]
    jobs = []
    for tables in (1, 3):
        root, group = tmp_path / f"raw{tables}", f"conversion of {tables}"
        for k in range(tables):
            _write(root / f"t{k}" / "part-0", "1\n2\n")
        spark.sparkContext.setJobGroup(group, group)
        files.convert_dataset(spark, str(root), {f"t{k}": columns for k in range(tables)}, str(tmp_path / f"out{tables}"))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] == 2


def test_csv_sink_keeps_header_and_no_index(spark, tmp_path):
    df = spark.createDataFrame([(1, 'say "hi"'), (2, "")], "id int, text string")
    path = str(tmp_path / "csv")
    files.csv_sink(df, path)
    written = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, written[0]), newline="") as fh:
        header = next(csv.reader(fh))
    assert header == ["id", "text"]


def test_table_save_replaces_and_reload_truncates(spark):
    db = f"reload_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    assert tables.table_save(first, f"{db}.saved").count() == 2
    assert tables.table_save(first.limit(1), f"{db}.saved").count() == 1

    ddl = "id INT, name VARCHAR(3)"
    assert tables.table_reload(spark, first, db, "typed", ddl).count() == 2
    assert tables.table_reload(spark, first, db, "typed", ddl, truncate=False).count() == 4
    assert tables.table_reload(spark, first, db, "typed", ddl, truncate=True).count() == 2
    too_long = spark.createDataFrame([(3, "abcdef")], "id int, name string")
    with pytest.raises(Exception):
        tables.table_reload(spark, too_long, db, "typed", ddl, truncate=False)
    assert spark.table(f"{db}.typed").count() == 2

"""Projections, predicates, casts, plain joins, sorts and the SQL-script jobs on hand-made rows.

Each result is compared with the same rule written in plain Python.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stonefly.operators import aggregates, relational, sets

PEOPLE = [
    (1, "ann", 30, "NY", None),
    (2, "bob", None, "CA", 10.0),
    (3, None, 45, None, 5.5),
    (4, "dee", 17, "NY", 0.0),
    (4, "dee", 17, "NY", 0.0),
]
PEOPLE_DDL = "id int, name string, age int, state string, score double"


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(PEOPLE, PEOPLE_DDL)


def test_project_derives_aliases_and_drops(people):
    out = relational.project(people, {"id": "id", "adult": "age >= 18", "twice": F.col("age") * 2, "state": "state"}, drop=["state"])
    assert out.columns == ["id", "adult", "twice"]
    got = sorted(tuple(r) for r in out.collect())
    want = sorted((i, None if a is None else a >= 18, None if a is None else a * 2) for i, _, a, _, _ in PEOPLE)
    assert got == want


def test_prefix_columns(people):
    assert relational.prefix_columns(people, "p_").columns == ["p_id", "p_name", "p_age", "p_state", "p_score"]


def test_filter_compare_column_or_text(people):
    text = relational.filter_compare(people, "age > 18 AND NOT state = 'CA' OR id = 2")
    col = relational.filter_compare(people, ((F.col("age") > 18) & ~(F.col("state") == "CA")) | (F.col("id") == 2))
    # id 3 has no state, so NOT state = 'CA' is unknown and the row is dropped, as in SQL
    assert sorted(r.id for r in text.collect()) == sorted(r.id for r in col.collect()) == [1, 2]


def test_filter_in_and_negation_drop_nulls(people):
    assert sorted(r.id for r in relational.filter_in(people, "state", ["NY"]).collect()) == [1, 4, 4]
    # NOT IN on a NULL value is unknown, so the row with no state is dropped as SQL does
    assert sorted(r.id for r in relational.filter_in(people, "state", ["NY"], negate=True).collect()) == [2]


def test_case_when_first_match_and_default(people):
    band = relational.case_when([(F.col("age") < 18, "minor"), ("age < 40", "young"), (F.col("age") >= 18, "adult")])
    got = dict(people.select("id", band.alias("b")).distinct().collect())
    assert got == {1: "young", 2: None, 3: "adult", 4: "minor"}
    zero = relational.case_when([(F.col("age") > 100, 1)], default=0)
    assert {r[0] for r in people.select(zero).collect()} == {0}
    label = relational.keyword_label("name", [("nn", "double n"), ("d", "has d")], default="other")
    assert dict(people.select("id", label.alias("l")).distinct().collect()) == {1: "double n", 2: "other", 3: "other", 4: "has d"}


def test_handle_nulls_drops_then_fills(people):
    out = relational.handle_nulls(people, required=["name"], defaults={"age": -1, "state": "??"})
    got = sorted((r.id, r.age, r.state) for r in out.collect())
    assert got == [(1, 30, "NY"), (2, -1, "CA"), (4, 17, "NY"), (4, 17, "NY")]


def test_cast_columns_safe_and_strict(spark):
    df = spark.createDataFrame([("1", "true", "2024-02-29"), ("x", "no", "2023-02-30")], "a string, b string, d string")
    safe = relational.cast_columns(df, {"a": "int", "b": "boolean", "d": "date"}).collect()
    assert [(r.a, r.b, str(r.d) if r.d else None) for r in safe] == [(1, True, "2024-02-29"), (None, False, None)]
    with pytest.raises(Exception):
        relational.cast_columns(df, {"a": "int"}, safe=False).collect()


def test_collect_values_in_order_skipping_nulls(spark):
    rows = [("a", 3, "z"), ("a", 1, "x"), ("a", 2, None), ("a", 4, "x"), ("b", 1, None)]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {r.k: r["values"] for r in aggregates.collect_values(df, ["k"], "v", "o").collect()}
    assert got == {"a": ["x", "z", "x"], "b": []}


def test_sort_rows_with_directions_and_nulls(people):
    out = sets.sort_rows(people.select("id", "age"), ["age DESC NULLS LAST", F.col("id").asc()]).collect()
    assert [r.id for r in out] == [3, 1, 4, 4, 2]
    out = sets.sort_rows(people.select("id", "age"), ["age ASC NULLS FIRST", "id"]).collect()
    assert [r.id for r in out] == [2, 4, 4, 1, 3]
    top = sets.top_k(people.select("id", "score"), ["score DESC NULLS LAST", "id"], 2).collect()
    assert [r.id for r in top] == [2, 3]


# --- SQL scripts (invented for the test) ---------------------------------------

SCRIPTS = [
    ("a.sql", "-- header\nSELECT * FROM proj.sales.orders o JOIN `proj.sales.items` i ON o.id = i.id;\n"
              "INSERT INTO proj.mart.daily SELECT '-- not a comment /* nor this */' FROM proj.sales.orders;"),
    ("b.sql", "WITH recent AS (SELECT * FROM stage.orders)\n/* block\n comment FROM hidden.table */\n"
              "MERGE INTO dw.orders t USING recent r ON t.id = r.id;\nUPDATE dw.orders SET x = 'it''s';\n"
              "DELETE FROM tmp.scratch WHERE 1 = 1;"),
    ("c.sql", "create table if not exists Raw.Events (id STRING(10), note string (5), raw STRING( 5 ));\n"
              "select a.b.c.d, x.y.z from Raw.Events"),
    ("d.sql", ""),
]


@pytest.fixture(scope="module")
def scripts_df(spark):
    return spark.createDataFrame(SCRIPTS, "path string, text string")


def _py_strip(text: str) -> str:
    out, i = [], 0
    pat = re.compile(r"('[^']*(?:''[^']*)*')|/\*.*?\*/|--[^\r\n]*", re.S)
    for m in pat.finditer(text):
        out.append(text[i:m.start()])
        out.append(m.group(1) or "")
        i = m.end()
    out.append(text[i:])
    return "".join(out)

"""Every job that has a SQL statement of its result is compared with DuckDB running that SQL."""

from __future__ import annotations

import pytest

from stonefly.plans import customers, revenue, sales
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def small_duck(small):
    con = duck(small)
    yield con
    con.close()


@pytest.fixture(scope="module")
def odd_duck(odd):
    con = duck(odd)
    yield con
    con.close()


def test_revenue_report_is_sorted(spark, small):
    rows = revenue.daily_product_revenue(spark, small).collect()
    keys = [(r["order_date"], -r["revenue"]) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_unsound_lines_are_set_aside_with_all_their_reasons(spark, request, tmp_path, folder):
    root, con = request.getfixturevalue(folder), request.getfixturevalue(f"{folder}_duck")
    sound = sales.sales_facts(spark, root, f"{tmp_path}/sales").count()
    aside = spark.read.parquet(f"{tmp_path}/sales").filter("NOT sound").select("order_item_id", "broken").collect()
    assert_same(aside, con.execute(sales.SALES_QUARANTINE_SQL).fetchall())
    assert sound + len(aside) == con.execute("SELECT count(DISTINCT order_item_id) FROM shop_order_items").fetchone()[0]

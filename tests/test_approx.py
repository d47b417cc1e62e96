"""Approximate aggregates held to their stated error against exact answers from DuckDB."""

from __future__ import annotations

import os

import pytest

from stonefly.plans import orders, products
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_monthly_customers_within_five_percent(spark, root):
    got = {r.month: r.customers for r in orders.approx_monthly_customers(spark, root).collect()}
    con = duck(root)
    exact = dict(con.execute(
        "SELECT strftime(order_date, '%Y-%m'), count(DISTINCT order_customer_id) FROM shop_orders "
        "WHERE order_date IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_price_quartiles_within_one_percent_of_rank(spark, root):
    got = {r.product_category_id: (r.p25, r.p50, r.p75) for r in products.approx_price_quantiles(spark, root).collect()}
    con = duck(root)
    rows = con.execute(
        "SELECT p.product_category_id, l.order_item_product_price FROM (SELECT DISTINCT * FROM shop_order_items) l "
        "JOIN shop_products p ON p.product_id = l.order_item_product_id WHERE l.order_item_product_price IS NOT NULL"
    ).fetchall()
    prices: dict[int, list[float]] = {}
    for cat, price in rows:
        prices.setdefault(cat, []).append(price)
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        for q, estimate in zip((0.25, 0.5, 0.75), got[cat]):
            # the ranks the estimate occupies among the sorted prices (1-based, ties span a range)
            lo = sum(1 for v in values if v < estimate) + 1
            hi = sum(1 for v in values if v <= estimate)
            assert hi >= lo, (cat, q, estimate)
            target = q * n
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= max(1, 0.01 * n), (cat, q, estimate, lo, hi, target)

"""Jobs over order lines deal large tables to many tasks, with the same result."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stonefly.plans import baskets, common, orders, products, revenue, sales
from stonefly.session import broadcast_bytes

JOBS = [
    sales.department_sales,
    baskets.collect_records,
    orders.period_change,
    orders.rising_run,
    orders.always_increasing,
    orders.sql_views,
    revenue.daily_product_revenue,
    sales.sales_facts,
    products.order_value,
    products.approx_price_quantiles,
    sales.customer_ltv,
    sales.revenue_restatements,
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """A small shop with repeated rows, made up for the test."""
    root = str(tmp_path_factory.mktemp("shop"))
    day = datetime(2022, 1, 1)
    ordered = [(o, day + timedelta(days=8 * o), o % 7, ("COMPLETE", " closed", "PENDING")[o % 3], day + timedelta(days=10 * o)) for o in range(90)]
    lines = [(i, i // 3, i % 5, 1 + i % 4, 2.5 * i, 2.5) for i in range(270)]
    tables = {
        "shop_orders": (ordered + ordered[:9], "order_id long, order_date timestamp, order_customer_id long, order_status string, updated_at timestamp"),
        "shop_order_items": (lines + lines[:30], "order_item_id long, order_item_order_id long, order_item_product_id long, "
                             "order_item_quantity int, order_item_subtotal double, order_item_product_price double"),
        "shop_products": ([(p, p % 2, f"product {p}", 3.5) for p in range(4)], "product_id long, product_category_id int, product_name string, product_price float"),
        "shop_categories": ([(0, 1, "tools"), (1, 1, "toys")], "category_id int, category_department_id int, category_name string"),
        "shop_departments": ([(1, "home")], "department_id int, department_name string"),
        "shop_customers": ([(c, "AQ") for c in range(6)], "customer_id long, customer_state string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_partitions_of_lines_follow_the_size_of_the_table(spark, shop, monkeypatch):
    wanted = 3 * spark.sparkContext.defaultParallelism
    size = common.stored_bytes(spark, f"{shop}/shop_order_items.parquet")
    monkeypatch.setattr(common, "LINE_BYTES_PER_TASK", size / wanted)
    lines = common.order_lines(spark, shop)
    assert lines.rdd.getNumPartitions() >= wanted
    assert lines.count() == 270


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_the_same_in_many_partitions(spark, shop, monkeypatch, job):
    dealt = []
    deal = common.distinct_lines
    monkeypatch.setattr(common, "distinct_lines", lambda items, partitions=None: dealt.append(partitions) or deal(items, partitions))
    few = sorted(map(str, job(spark, shop).collect()))
    monkeypatch.setattr(common, "LINE_BYTES_PER_TASK", 100)
    assert sorted(map(str, job(spark, shop).collect())) == few != []
    assert dealt[0] is None and dealt[-1] > spark.sparkContext.defaultParallelism


@pytest.fixture()
def popular(spark, shop, tmp_path, monkeypatch) -> str:
    """The same shop, where all customers are one and all lines sell one product, as if its tables were too large to send to every task."""
    for name in ("orders", "order_items", "products", "categories", "departments", "customers"):
        rows = spark.read.parquet(f"{shop}/shop_{name}.parquet")
        same = {c: F.lit(1).cast("long") for c in ("order_customer_id", "order_item_product_id") if c in rows.columns}
        rows.withColumns(same).coalesce(1).write.parquet(f"{tmp_path}/shop_{name}.parquet")
    monkeypatch.setattr(common, "LINE_BYTES_PER_TASK", 100)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield str(tmp_path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sales_of_one_product_and_customer_are_shared_by_tasks(spark, popular):
    files = sales.sales_facts(spark, popular).groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) == 270
    assert max(f["count"] for f in files) < 60


@pytest.mark.parametrize("job", [sales.department_sales, sales.sales_facts, products.order_value, products.approx_price_quantiles],
                         ids=lambda job: job.__name__)
def test_shared_products_give_the_same_result(spark, popular, job):
    shared = sorted(map(str, job(spark, popular).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert sorted(map(str, job(spark, popular).collect())) == shared != []


@pytest.mark.parametrize("text, size", [("-1", -1), ("10485760b", 10 << 20), ("256k", 256 << 10), ("10MB", 10 << 20), ("300", 300)])
def test_broadcast_size_is_read_from_the_session(spark, text, size):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", text)
    try:
        assert broadcast_bytes(spark) == size
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

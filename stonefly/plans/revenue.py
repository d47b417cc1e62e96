"""The daily product revenue report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.sources.tables import table_save
from stonefly.plans.common import current_orders, order_lines, table, with_status
from stonefly.session import run_database

DAILY_PRODUCT_REVENUE_SQL = """
WITH o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
  ) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM shop_order_items)
SELECT CAST(o.order_date AS DATE) AS order_date, l.order_item_product_id AS product_id,
       CAST(round(sum(CAST(l.order_item_subtotal AS DECIMAL(18,2)))) AS BIGINT) AS revenue
FROM o JOIN l ON o.order_id = l.order_item_order_id
WHERE upper(trim(o.order_status)) IN ('COMPLETE', 'CLOSED') AND o.order_date IS NOT NULL
GROUP BY 1, 2
ORDER BY order_date, revenue DESC
"""


def daily_product_revenue_frame(orders: DataFrame, lines: DataFrame, statuses: Sequence[str] = ("COMPLETE", "CLOSED")) -> DataFrame:
    """Sum of line subtotals per order day and product for orders in ``statuses``.

    ``orders`` must already be one current version per order and ``lines``
    de-duplicated. Money is summed as decimal and rounded half away from zero.
    """
    kept = with_status(orders).filter(F.col("status").isin(list(statuses)) & F.col("order_date").isNotNull())
    joined = lines.join(
        kept.select(F.col("order_id").alias("order_item_order_id"), F.to_date("order_date").alias("order_date")),
        "order_item_order_id",
    )
    out = joined.groupBy("order_date", F.col("order_item_product_id").alias("product_id")).agg(
        F.round(F.sum(F.col("order_item_subtotal").cast("decimal(18,2)"))).cast("bigint").alias("revenue")
    )
    return out


def daily_product_revenue(spark: SparkSession, root: str, table_name: str = "daily_product_revenue",
                          database: str | None = None) -> DataFrame:
    """Flagship report: daily revenue per product from completed or closed orders.

    The result is saved as the managed table ``database.table_name`` and
    returned read back from it, sorted by day, then revenue descending. Without
    a database, each run gets its own, located under the checkpoint folder.
    """
    orders = current_orders(table(spark, root, "shop_orders"))
    report = daily_product_revenue_frame(orders, order_lines(spark, root))
    database = database or run_database(spark, "daily_product_revenue")
    saved = table_save(report, f"`{database}`.`{table_name}`")
    return saved.orderBy(F.col("order_date").asc(), F.col("revenue").desc(), F.col("product_id").asc())

"""Customers over time: their versions, and what was known of them when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.operators.joins import as_of_join
from stonefly.plans.common import current_orders, table
from stonefly.session import work_dir
from stonefly.sources import tables as tbl

TRACKED = ("customer_email", "customer_city", "customer_state", "loyalty_tier")

_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * FROM shop_customer_updates),
a AS (SELECT customer_id, customer_email, customer_city, customer_state, loyalty_tier, updated_at AS t FROM u
      QUALIFY count(*) OVER (PARTITION BY customer_id, updated_at) = 1),
r AS (SELECT DISTINCT customer_id, customer_email, customer_city, customer_state, CAST(NULL AS VARCHAR) AS loyalty_tier,
        CAST(NULL AS TIMESTAMP) AS t FROM shop_customers UNION ALL SELECT * FROM a),
f AS (SELECT customer_id, last_value(customer_email IGNORE NULLS) OVER w AS customer_email,
        last_value(customer_city IGNORE NULLS) OVER w AS customer_city, last_value(customer_state IGNORE NULLS) OVER w AS customer_state,
        last_value(loyalty_tier IGNORE NULLS) OVER w AS loyalty_tier, t AS valid_from FROM r
      WINDOW w AS (PARTITION BY customer_id ORDER BY t NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
v AS (SELECT * FROM f WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
      QUALIFY row_number() OVER w = 1 OR customer_email IS DISTINCT FROM lag(customer_email) OVER w
        OR customer_city IS DISTINCT FROM lag(customer_city) OVER w OR customer_state IS DISTINCT FROM lag(customer_state) OVER w
        OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER w),
h AS (SELECT *, lead(valid_from) OVER w AS valid_to, lead(customer_id) OVER w IS NULL AS is_current FROM v
      WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))
"""

CUSTOMER_HISTORY_SQL = _HISTORY_SQL + "SELECT * FROM h"

ORDERS_AS_OF_SQL = _HISTORY_SQL + """
, o AS (SELECT order_id, order_date, order_customer_id AS customer_id FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT order_id, order_date, o.customer_id, customer_city, customer_state, loyalty_tier
FROM o LEFT JOIN h ON h.customer_id = o.customer_id AND (valid_from IS NULL OR valid_from <= order_date)
  AND (valid_to IS NULL OR valid_to > order_date) AND order_date IS NOT NULL
"""


def customer_history(spark: SparkSession, root: str, history: str | None = None, changes: DataFrame | None = None,
                     work: str | None = None) -> DataFrame:
    """Every version of each customer's contact data, with the time from and to which it held.

    ``history`` names the folder that an earlier run wrote; without it the customer table
    is the start. ``changes`` defaults to the whole change feed. The history
    and a quarantine of changes that contradict each other are written to a new folder.
    """
    work = work or work_dir(spark, "customer_history")
    keys = ["customer_id"]
    start = spark.read.parquet(history) if history else tbl.first_versions(table(spark, root, "shop_customers"), keys, TRACKED)
    feed = table(spark, root, "shop_customer_updates") if changes is None else changes
    start = start.withColumns({c: F.col(c).cast(feed.schema["updated_at"].dataType) for c in ("valid_from", "valid_to")})
    accepted, rejected = tbl.without_conflicts(feed, keys, "updated_at")
    rejected.write.mode("errorifexists").parquet(f"{work}/quarantine")
    tbl.merge_history(start, accepted, keys, TRACKED, "updated_at").write.mode("errorifexists").parquet(f"{work}/history")
    return spark.read.parquet(f"{work}/history")


def orders_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the city, state and loyalty tier that its customer had at the time."""
    orders = current_orders(table(spark, root, "shop_orders")).select("order_id", "order_date", F.col("order_customer_id").alias("customer_id"))
    return as_of_join(orders, customer_history(spark, root), ["customer_id"], "order_date", "valid_from",
                      ["customer_city", "customer_state", "loyalty_tier"])

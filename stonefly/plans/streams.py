"""Streaming jobs over the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stonefly.plans.common import table
from stonefly.session import work_dir
from stonefly.streaming import jobs


def _feed(spark: SparkSession, root: str):
    path = f"{root.rstrip('/')}/shop_orders.parquet"
    return jobs.file_glob(path), table(spark, root, "shop_orders").schema


ORDER_STATUS_STREAM_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) rn FROM shop_orders) WHERE rn = 1)
SELECT upper(trim(order_status)) AS status, count(*) AS orders FROM c GROUP BY 1
"""


def order_status_stream(spark: SparkSession, root: str) -> DataFrame:
    path, schema = _feed(spark, root)
    work = work_dir(spark, "order_status_stream")
    return jobs.order_status_stream(spark, path, schema, f"{work}/out", f"{work}/checkpoint")


LATE_ORDER_QUARANTINE_SQL = """
WITH t AS (SELECT *, updated_at > order_date + INTERVAL 3 DAY AS late FROM shop_orders WHERE order_date IS NOT NULL),
a AS (SELECT CAST(order_date AS DATE) AS day, count(DISTINCT order_id) FILTER (WHERE NOT late) AS on_time FROM t GROUP BY 1),
b AS (SELECT CAST(order_date AS DATE) AS day, count(*) AS late_rows FROM (SELECT DISTINCT * EXCLUDE (late) FROM t WHERE late) GROUP BY 1)
SELECT day, coalesce(on_time, 0) AS on_time, coalesce(late_rows, 0) AS late_rows FROM a FULL JOIN b USING (day)
"""


def late_order_quarantine(spark: SparkSession, root: str, lateness_days: int = 3) -> DataFrame:
    path, schema = _feed(spark, root)
    work = work_dir(spark, "late_order_quarantine")
    return jobs.late_order_quarantine(spark, path, schema, f"{work}/out", f"{work}/checkpoint", lateness_days)

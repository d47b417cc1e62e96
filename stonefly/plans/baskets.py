"""Nested order data: baskets as arrays, line lists as structs, explodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.functions import collections as coll
from stonefly.operators import aggregates as agg
from stonefly.plans.common import baskets, order_lines, table
from stonefly.session import cut_lineage


# Baskets: per distinct order, line quantities ascending (ties by line id) with
# the prices in the same order; NULL lists for orders without lines.
_BASKETS_SQL = """
WITH l AS (SELECT DISTINCT order_item_order_id, order_item_id, order_item_quantity, order_item_product_price
           FROM shop_order_items),
     b AS (SELECT order_item_order_id AS order_id,
                  list(order_item_quantity ORDER BY order_item_quantity, order_item_id) AS q,
                  list(order_item_product_price ORDER BY order_item_quantity, order_item_id) AS p
           FROM l GROUP BY 1),
     bk AS (SELECT o.order_id, b.q, b.p FROM (SELECT DISTINCT order_id FROM shop_orders) o LEFT JOIN b USING (order_id))
"""

ARRAY_SELECT_SQL = _BASKETS_SQL + """
SELECT order_id, q[1] AS first_qty, q[3] AS third_qty, list_filter(q, lambda x: x > 2) AS big_qtys,
       CAST(coalesce(len(q), 0) AS INTEGER) AS n_items
FROM bk
"""

ARRAY_SUMMARY_SQL = _BASKETS_SQL + """
SELECT order_id, CAST(list_sum(q) AS BIGINT) AS qty_sum, list_min(q) AS qty_min, list_max(q) AS qty_max,
       list_bool_and(list_transform(q, lambda x: x > 0)) AS all_positive,
       list_filter(list_transform(q, lambda x, i: CASE WHEN x = 1 THEN i END), lambda y: y IS NOT NULL) AS positions_of_one,
       list_transform(list_zip(q, p), lambda z: z[1] * z[2]) AS line_values
FROM bk WHERE q IS NOT NULL
"""

ARRAY_ARRANGE_SQL = """
WITH l AS (SELECT DISTINCT order_item_order_id, order_item_id, order_item_product_id FROM shop_order_items),
     a AS (SELECT order_item_order_id AS order_id, list(order_item_product_id ORDER BY order_item_id) AS p FROM l GROUP BY 1)
SELECT order_id, list_sort(p) AS sorted, list_reverse(p) AS reversed, p[1:2] AS first_two,
       list_concat(p[2:], p[1:1]) AS rotated, list_filter(p, lambda x, i: list_position(p, x) = i) AS distinct_in_order
FROM a
"""


def array_select(spark: SparkSession, root: str) -> DataFrame:
    b = baskets(spark, root)
    first = coll.array_select("quantities", 0)
    third = coll.array_select("quantities", 2)
    return b.select("order_id", first["at"].alias("first_qty"), third["at"].alias("third_qty"),
                    first["above"].alias("big_qtys"), first["size"].alias("n_items"))


def array_summary(spark: SparkSession, root: str) -> DataFrame:
    b = baskets(spark, root).filter(F.col("quantities").isNotNull())
    s = coll.array_summary("quantities", "prices", probe=1)
    return b.select("order_id", s["sum"].alias("qty_sum"), s["min"].alias("qty_min"), s["max"].alias("qty_max"),
                    s["all_positive"].alias("all_positive"), s["positions"].alias("positions_of_one"),
                    s["products"].alias("line_values"))


def array_arrange(spark: SparkSession, root: str) -> DataFrame:
    """Per order, product ids in line order and their rearrangements."""
    lines = order_lines(spark, root)
    per = agg.collect_values(lines.withColumnRenamed("order_item_order_id", "order_id"), ["order_id"],
                             "order_item_product_id", "order_item_id", "products")
    a = coll.array_arrange("products", 2)
    return per.select("order_id", a["sorted"].alias("sorted"), a["reversed"].alias("reversed"),
                      a["first"].alias("first_two"), a["rotated"].alias("rotated"), a["distinct"].alias("distinct_in_order"))


EXPLODE_ARRAY_SQL = """
WITH l AS (SELECT DISTINCT order_item_order_id, order_item_id, order_item_quantity FROM shop_order_items),
     b AS (SELECT order_item_order_id AS order_id, list(order_item_quantity ORDER BY order_item_quantity, order_item_id) AS q
           FROM l WHERE order_item_order_id IN (SELECT order_id FROM shop_orders) GROUP BY 1)
SELECT order_id, CAST(unnest(range(len(q))) AS INTEGER) AS pos, unnest(q) AS quantity FROM b
"""


def explode_array(spark: SparkSession, root: str) -> DataFrame:
    b = baskets(spark, root)
    return b.select("order_id", F.posexplode("quantities").alias("pos", "quantity")).withColumn("pos", F.col("pos").cast("int"))


def collect_records(spark: SparkSession, root: str) -> DataFrame:
    orders = table(spark, root, "shop_orders").select("order_id").distinct()
    lines = order_lines(spark, root)
    fields = [("order_item_id", "order_item_id"), ("product_id", "order_item_product_id"),
              ("quantity", "order_item_quantity"), ("subtotal", "order_item_subtotal")]
    return agg.collect_records(orders, lines, "order_id", "order_item_order_id", fields, "lines")


COLLECT_DISTINCT_SQL = """
SELECT o.order_customer_id AS customer_id, list_sort(list(DISTINCT i.order_item_product_id)) AS products
FROM shop_order_items i JOIN shop_orders o ON o.order_id = i.order_item_order_id GROUP BY 1
"""


def collect_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct products per customer, over lines joined to any order version."""
    orders = table(spark, root, "shop_orders").select(
        F.col("order_id").alias("order_item_order_id"), F.col("order_customer_id").alias("customer_id")
    ).distinct()
    lines = table(spark, root, "shop_order_items").select("order_item_order_id", "order_item_product_id")
    joined = lines.join(orders, "order_item_order_id")
    return agg.collect_distinct(joined, ["customer_id"], "order_item_product_id", "products")


BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM shop_order_items),
     n AS (SELECT count(DISTINCT o) AS n FROM b),
     c AS (SELECT p, count(*) AS c FROM b GROUP BY 1),
     x AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders FROM b AS a JOIN b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, orders, orders / n AS support, (orders / n) / ((ca.c / n) * (cb.c / n)) AS lift
FROM x JOIN c AS ca ON ca.p = product_a JOIN c AS cb ON cb.p = product_b, n
"""


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How often two products are in one order, and how much more often than by chance.

    The baskets are written once, and all counts are taken from that copy.
    """
    held = table(spark, root, "shop_order_items").select(
        F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product")).distinct()
    held = cut_lineage(held, "baskets")
    total = F.lit(held.select("order_id").distinct().count())
    other = held.select("order_id", F.col("product").alias("product_b"))
    pairs = held.withColumnRenamed("product", "product_a").join(other, "order_id").filter("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    sizes = held.groupBy("product").agg((F.count(F.lit(1)) / total).alias("share"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("product").alias(f"product_{side}"), F.col("share").alias(f"share_{side}")), f"product_{side}")
    support = F.col("orders") / total
    return pairs.select("product_a", "product_b", "orders", support.alias("support"),
                        (support / (F.col("share_a") * F.col("share_b"))).alias("lift"))

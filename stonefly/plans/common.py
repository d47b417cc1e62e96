"""Derived inputs shared by the shop jobs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.operators.aggregates import dedupe_ordered
from stonefly.operators.relational import normalized
from stonefly.session import broadcast_bytes, read_table
from stonefly.sources.tables import stored_bytes

# Order statuses known to the shop, in the order used for reports.
ORDER_STATUSES: tuple[str, ...] = (
    "COMPLETE", "CLOSED", "PENDING_PAYMENT", "PROCESSING", "PENDING",
    "ON_HOLD", "PAYMENT_REVIEW", "CANCELED", "SUSPECTED_FRAUD",
)

ORDER_COLUMNS = ("order_id", "order_date", "order_customer_id", "order_status", "updated_at")
ITEM_COLUMNS = (
    "order_item_id", "order_item_order_id", "order_item_product_id",
    "order_item_quantity", "order_item_subtotal", "order_item_product_price",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def current_orders(orders: DataFrame) -> DataFrame:
    """The latest version (greatest ``updated_at``) of every order; copies collapse."""
    return dedupe_ordered(orders, ["order_id"], ["updated_at"], keep="last")


def with_status(orders: DataFrame, name: str = "status") -> DataFrame:
    return orders.withColumn(name, normalized("order_status"))


def line_rules() -> dict[str, Column]:
    """What a single order line must not be, by the name of the rule."""
    return {
        "items_price_not_null": F.col("order_item_product_price").isNull(),
        "items_quantity_positive": F.col("order_item_quantity") <= 0,
        "items_subtotal_non_negative": F.col("order_item_subtotal") < 0,
    }


def order_rules() -> dict[str, Column]:
    """What a single order must not be, by the name of the rule."""
    return {
        "orders_status_allowed": F.col("order_status").isNotNull() & ~normalized("order_status").isin(*ORDER_STATUSES),
        "orders_status_not_null": F.col("order_status").isNull(),
        "orders_date_not_null": F.col("order_date").isNull(),
    }


#: Stored bytes of order lines that one task takes at most.
LINE_BYTES_PER_TASK = 8 << 20


def distinct_lines(items: DataFrame, partitions: int | None = None) -> DataFrame:
    """Order lines with repeated ``order_item_id`` rows counted once.

    Repeats are exact copies, so the order id travels with the item id. Hashing
    the lines on the order id alone satisfies the de-duplication (whose keys
    include it) and a later join on the order id with one shuffle; an order
    has only a handful of lines, so no partition is skewed by it. A task holds its
    lines in memory; ``partitions`` keeps Spark from merging them into few tasks.
    """
    key = "order_item_order_id"
    dealt = items.repartition(partitions, key) if partitions else items.repartition(key)
    return dealt.dropDuplicates([key, "order_item_id"])


def line_partitions(spark: SparkSession, root: str) -> int | None:
    """Partitions for the order lines, so that tasks don't grow with the table; None if Spark's own choice is small enough.

    There are never fewer than a join uses by default, or it would shuffle the lines again.
    """
    needed = math.ceil(stored_bytes(spark, f"{root.rstrip('/')}/shop_order_items.parquet") / LINE_BYTES_PER_TASK)
    if needed <= spark.sparkContext.defaultParallelism:
        return None
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return distinct_lines(table(spark, root, "shop_order_items"), line_partitions(spark, root))


#: Tasks that share the lines of one product if products are too many to send to every task.
PRODUCT_SHARES = 32


def with_products(spark: SparkSession, root: str, lines: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """``lines`` joined to columns of the products on ``order_item_product_id``.

    Few products are sent to every task. If there are many, a join would bring all lines
    of a popular product to one task, so several tasks share them, each with a copy of
    the product.
    """
    key = "order_item_product_id"
    # the few columns that jobs select are less than a third of the table, as Spark estimates it
    few = stored_bytes(spark, f"{root.rstrip('/')}/shop_products.parquet") <= 3 * broadcast_bytes(spark)
    if few:
        return lines.join(F.broadcast(products), key, how)
    partitions = line_partitions(spark, root)
    if not partitions:
        return lines.join(products, key, how)
    share = F.pmod(F.hash("order_item_id"), F.lit(PRODUCT_SHARES))
    copies = products.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_SHARES - 1))))
    dealt = lines.withColumn("share", share).repartition(partitions, key, "share")
    return dealt.join(copies.hint("merge"), [key, "share"], how).drop("share")


def dated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines of orders whose current version has an order date, with that date."""
    orders = current_orders(table(spark, root, "shop_orders")).filter(F.col("order_date").isNotNull())
    lines = order_lines(spark, root)
    return lines.join(
        orders.select(F.col("order_id").alias("order_item_order_id"), "order_date"), "order_item_order_id"
    )


def product_revenue(spark: SparkSession, root: str, grain: str) -> DataFrame:
    """Revenue per product and ``yyyy-MM`` month or ``yyyy`` year, summed exactly as decimal."""
    pattern = {"month": "yyyy-MM", "year": "yyyy"}[grain]
    lines = dated_lines(spark, root)
    return lines.groupBy(
        F.col("order_item_product_id").alias("product_id"), F.date_format("order_date", pattern).alias("period")
    ).agg(F.sum(F.col("order_item_subtotal").cast("decimal(18,2)")).alias("revenue"))


def baskets(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct order: its line quantities sorted ascending (NULL without lines),
    with the line prices in the same order; equal quantities keep line-id order."""
    lines = order_lines(spark, root)
    per_order = lines.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("order_item_quantity").alias("q"), F.col("order_item_id").alias("i"),
            F.col("order_item_product_price").alias("p"),
        ))).alias("__l")
    )
    per_order = per_order.select(
        "order_id",
        F.transform("__l", lambda s: s["q"]).alias("quantities"),
        F.transform("__l", lambda s: s["p"]).alias("prices"),
    )
    orders = table(spark, root, "shop_orders").select("order_id").distinct()
    return orders.join(per_order, "order_id", "left")

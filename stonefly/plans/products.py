"""Product and order-line jobs: values, ranks, text statistics, quantiles, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.functions import text
from stonefly.functions.collections import columns_to_map as map_of
from stonefly.operators import aggregates as agg
from stonefly.operators import sequences
from stonefly.plans.common import ORDER_STATUSES, line_rules, order_lines, order_rules, table, with_products
from stonefly.session import work_dir


def _products(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "shop_products")


ORDER_VALUE_SQL = """
SELECT l.order_item_order_id AS order_id, sum(l.order_item_quantity * CAST(p.product_price AS DOUBLE)) AS total_value,
       avg(l.order_item_quantity * CAST(p.product_price AS DOUBLE)) AS mean_value, count(*) AS line_count
FROM (SELECT DISTINCT * FROM shop_order_items) l JOIN shop_products p ON p.product_id = l.order_item_product_id
WHERE p.product_price IS NOT NULL GROUP BY 1
"""


def order_value(spark: SparkSession, root: str) -> DataFrame:
    """Per order, total and mean of quantity times catalogue price over priced lines."""
    lines = order_lines(spark, root)
    prices = _products(spark, root).filter(F.col("product_price").isNotNull()).select(
        F.col("product_id").alias("order_item_product_id"), F.col("product_price").cast("double").alias("price")
    )
    valued = with_products(spark, root, lines, prices).withColumn("v", F.col("order_item_quantity") * F.col("price"))
    return valued.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.sum("v").alias("total_value"), F.avg("v").alias("mean_value"), F.count(F.lit(1)).alias("line_count")
    )


GLOBAL_STATS_SQL = """
SELECT count(*) AS row_count, min(order_item_subtotal) AS min_subtotal, max(order_item_subtotal) AS max_subtotal,
  CAST(sum(CAST(order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS sum_subtotal,
  CAST(sum(CAST(order_item_subtotal AS DECIMAL(18,2))) / count(*) AS DOUBLE) AS mean_subtotal,
  count(*) FILTER (WHERE order_item_product_price IS NULL) AS price_nulls
FROM shop_order_items
"""


def global_stats(spark: SparkSession, root: str) -> DataFrame:
    s = agg.global_stats(table(spark, root, "shop_order_items"), "order_item_subtotal", ["order_item_product_price"])
    return s.select(
        "row_count", F.col("min").alias("min_subtotal"), F.col("max").alias("max_subtotal"),
        F.col("sum").alias("sum_subtotal"), F.col("mean").alias("mean_subtotal"),
        F.col("order_item_product_price_nulls").alias("price_nulls"),
    )


DUPLICATE_KEYS_SQL = "SELECT order_item_id, count(*) AS occurrences FROM shop_order_items GROUP BY 1 HAVING count(*) > 1"


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return agg.duplicate_keys(table(spark, root, "shop_order_items"), ["order_item_id"])


DENSE_RANKS_SQL = """
SELECT product_id, product_category_id, product_price,
  CASE WHEN product_price IS NULL THEN NULL ELSE CAST(dense_rank() OVER (PARTITION BY product_category_id ORDER BY product_price DESC) AS INTEGER) END AS price_rank
FROM shop_products
"""


def dense_ranks(spark: SparkSession, root: str) -> DataFrame:
    p = _products(spark, root).select("product_id", "product_category_id", "product_price")
    return sequences.dense_ranks(p, ["product_category_id"], "product_price", "price_rank")


TEXT_PROFILE_SQL = """
SELECT product_id,
  CAST(length(product_name) - length(regexp_replace(product_name, '[aeiouAEIOU]', '', 'g')) AS INTEGER) AS vowels,
  CAST(length(product_name) - length(regexp_replace(product_name, '[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z]', '', 'g')) AS INTEGER) AS consonants,
  CAST(length(product_name) - length(regexp_replace(product_name, '[a-zA-Z]', '', 'g')) AS INTEGER) AS letters,
  CAST(length(product_name) - length(replace(product_name, ' ', '')) AS INTEGER) AS spaces
FROM shop_products
"""


def text_profile(spark: SparkSession, root: str) -> DataFrame:
    p = _products(spark, root)
    return p.select("product_id", *[c.alias(n) for n, c in text.letter_profile("product_name").items()])


WORD_COUNT_SQL = """
WITH t AS (SELECT unnest(string_split(product_description, ' ')) AS token FROM shop_products
           WHERE product_description IS NOT NULL),
     c AS (SELECT token, count(*) AS occurrences FROM t WHERE token <> '' GROUP BY 1)
SELECT token, occurrences, CAST((SELECT sum(occurrences) FROM c) AS BIGINT) AS total_tokens
FROM c ORDER BY occurrences DESC, token LIMIT 20
"""

# The split class is Unicode white space (the White_Space property), spelled out
# because the SQL engine's \s covers ASCII only.
WORD_FREQUENCY_SQL = r"""
WITH t AS (SELECT product_name AS x FROM shop_products UNION ALL SELECT product_description FROM shop_products),
     s AS (SELECT unnest(regexp_split_to_array(lower(x),
             '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS raw
           FROM t WHERE x IS NOT NULL),
     w AS (SELECT trim(raw, '.,!?"''') AS word FROM s)
SELECT word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY 1
"""


def word_count(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return agg.word_count(_products(spark, root), "product_description", k)


def word_frequency(spark: SparkSession, root: str, term: str | None = None) -> DataFrame:
    return agg.word_frequency(_products(spark, root), ["product_name", "product_description"], term)


EXPLODE_DELIMITED_SQL = """
SELECT product_id, unnest(string_split(product_description, ' ')) AS piece FROM shop_products WHERE product_description IS NOT NULL
"""


def explode_delimited(spark: SparkSession, root: str, outer: bool = False) -> DataFrame:
    """Description split on single spaces into rows; outer mode keeps NULL descriptions as a NULL piece."""
    pieces = F.split(F.col("product_description"), " ", -1)
    fn = F.explode_outer if outer else F.explode
    return _products(spark, root).select("product_id", fn(pieces).alias("piece"))


COLUMNS_TO_MAP_SQL = """
SELECT order_item_id, MAP {'price': order_item_product_price, 'subtotal': order_item_subtotal} AS amounts
FROM shop_order_items
"""


def columns_to_map(spark: SparkSession, root: str) -> DataFrame:
    items = table(spark, root, "shop_order_items")
    amounts = map_of({"price": "order_item_product_price", "subtotal": "order_item_subtotal"})
    return items.select("order_item_id", amounts.alias("amounts"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of line prices per product category."""
    lines = order_lines(spark, root).filter(F.col("order_item_product_price").isNotNull())
    cats = _products(spark, root).select(F.col("product_id").alias("order_item_product_id"), "product_category_id")
    priced = with_products(spark, root, lines, cats)
    return agg.approx_quantiles_by(priced, ["product_category_id"], "order_item_product_price", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)

CHECK_CONSTRAINTS_SQL = f"""
SELECT 'items_price_not_null' AS rule, count(*) FILTER (WHERE order_item_product_price IS NULL) AS violations
FROM shop_order_items
UNION ALL SELECT 'items_quantity_positive', count(*) FILTER (WHERE order_item_quantity <= 0) FROM shop_order_items
UNION ALL SELECT 'items_subtotal_non_negative', count(*) FILTER (WHERE order_item_subtotal < 0) FROM shop_order_items
UNION ALL SELECT 'items_pk', count(*) - count(DISTINCT order_item_id) FROM shop_order_items
UNION ALL SELECT 'items_order_fk', count(*) FROM shop_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_item_order_id)
UNION ALL SELECT 'items_product_fk', count(*) FROM shop_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.order_item_product_id)
UNION ALL SELECT 'orders_status_allowed', count(*) FILTER (
  WHERE order_status IS NOT NULL AND upper(trim(order_status)) NOT IN ({_STATUS_LIST})) FROM shop_orders
UNION ALL SELECT 'orders_status_not_null', count(*) FILTER (WHERE order_status IS NULL) FROM shop_orders
UNION ALL SELECT 'orders_date_not_null', count(*) FILTER (WHERE order_date IS NULL) FROM shop_orders
"""


def check_constraints(spark: SparkSession, root: str, fail: bool = False,
                      out_path: str | None = None) -> DataFrame:
    """Violation counts of the declared rules on order lines and orders, written to
    ``out_path``, by default a new work folder, and read back."""
    from stonefly.operators import quality as q

    items = table(spark, root, "shop_order_items")
    orders = table(spark, root, "shop_orders")
    products = _products(spark, root)
    report = q.check_constraints([
        q.RowRules(items, line_rules()),
        q.PrimaryKey("items_pk", items, ["order_item_id"]),
        q.ForeignKey("items_order_fk", items, ["order_item_order_id"], orders, ["order_id"]),
        q.ForeignKey("items_product_fk", items, ["order_item_product_id"], products, ["product_id"]),
        q.RowRules(orders, order_rules()),
    ])
    path = out_path or work_dir(spark, "violations")
    report.coalesce(1).write.mode("errorifexists").parquet(path)
    report = spark.read.parquet(path)
    if fail:
        q.raise_on_violations(report)
    return report


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Product names cleaned for display: trimmed, white space squeezed, hyphens and
    underscores as spaces, then title case."""
    steps = ["trim", "squeeze", ("translate", "-_", "  "), "squeeze", "trim", "title"]
    p = _products(spark, root)
    return p.select("product_id", text.normalize_text("product_name", steps).alias("display_name"))


NUMERIC_EXPRS_SQL = """
SELECT order_item_id, order_item_quantity + order_item_product_price AS total,
  order_item_quantity - order_item_product_price AS difference, order_item_quantity * order_item_product_price AS product,
  CASE WHEN order_item_product_price <> 0 THEN order_item_quantity / order_item_product_price END AS ratio,
  ((order_item_quantity % 2) + 2) % 2 AS remainder, pow(order_item_quantity, 2) AS power,
  round(CAST(order_item_product_price AS DECIMAL(38,10)), 2) AS rounded_price,
  greatest(order_item_quantity, order_item_product_price) AS larger
FROM shop_order_items
"""


def numeric_exprs(spark: SparkSession, root: str) -> DataFrame:
    """Per order-line row: arithmetic on quantity and price, parity, square, price rounded
    to cents and the larger of the two (NULL price gives NULL where it takes part)."""
    from stonefly.operators.relational import numeric_exprs as exprs

    lines = table(spark, root, "shop_order_items")
    e = exprs("order_item_quantity", "order_item_product_price", modulus=2, power=2.0, scale=2)
    return lines.select(
        "order_item_id", e["sum"].alias("total"), e["difference"].alias("difference"), e["product"].alias("product"),
        e["ratio"].alias("ratio"), e["remainder"].alias("remainder"), e["power"].alias("power"),
        exprs("order_item_product_price", "order_item_quantity", scale=2)["rounded"].alias("rounded_price"),
        e["larger"].alias("larger"),
    )

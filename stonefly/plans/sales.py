"""The table of sound sales, and reports on customers' value and loyalty and on revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stonefly.operators.quality import broken_rules
from stonefly.plans.common import (
    ORDER_STATUSES, current_orders, line_rules, order_lines, order_rules, table, with_products, with_status,
)
from stonefly.session import cut_lineage, work_dir

COMPLETED = ("COMPLETE", "CLOSED")

_CURRENT_SQL = """
WITH o AS (SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)"""

CUSTOMER_LTV_SQL = _CURRENT_SQL + """,
l AS (SELECT order_item_order_id AS order_id, sum(CAST(order_item_subtotal AS DECIMAL(18, 2))) AS revenue
      FROM (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal FROM shop_order_items) GROUP BY 1),
c AS (SELECT o.*, upper(trim(order_status)) IN ('COMPLETE', 'CLOSED') AS done, revenue FROM o LEFT JOIN l USING (order_id))
SELECT order_customer_id AS customer_id, strftime(min(order_date), '%Y-%m') AS first_month,
  strftime(max(order_date), '%Y-%m') AS last_month, count(*) AS orders,
  CAST(coalesce(sum(revenue) FILTER (WHERE done), 0) AS DECIMAL(38, 2)) AS lifetime_revenue,
  CAST(coalesce(sum(revenue) FILTER (WHERE done), 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE done), 0) AS mean_order_value
FROM c GROUP BY 1
"""

COHORT_RETENTION_SQL = _CURRENT_SQL + """,
m AS (SELECT DISTINCT order_customer_id AS c, date_trunc('month', order_date) AS month FROM o WHERE order_date IS NOT NULL),
f AS (SELECT c, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS customers FROM f GROUP BY 1),
g AS (SELECT s.*, CAST(unnest(generate_series(cohort + INTERVAL 1 MONTH, (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS TIMESTAMP) AS month FROM s),
r AS (SELECT cohort, month, count(*) AS returned FROM f JOIN m USING (c) GROUP BY 1, 2)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, strftime(g.month, '%Y-%m') AS month, customers,
  coalesce(returned, 0) AS returned, coalesce(returned, 0) / customers AS retention
FROM g LEFT JOIN r ON g.cohort = r.cohort AND g.month = r.month
"""


_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)

_JUDGED_SQL = _CURRENT_SQL + f""",
c AS (SELECT DISTINCT customer_id, customer_state FROM shop_customers),
j AS (SELECT l.*, o.*, p.product_category_id, k.category_department_id, c.customer_state, list_filter([
    CASE WHEN order_item_product_price IS NULL THEN 'items_price_not_null' END,
    CASE WHEN order_item_quantity <= 0 THEN 'items_quantity_positive' END,
    CASE WHEN order_item_subtotal < 0 THEN 'items_subtotal_non_negative' END,
    CASE WHEN o.order_id IS NULL THEN 'items_order_fk' END,
    CASE WHEN p.product_id IS NULL THEN 'items_product_fk' END,
    CASE WHEN upper(trim(order_status)) NOT IN ({_STATUS_LIST}) THEN 'orders_status_allowed' END,
    CASE WHEN o.order_id IS NOT NULL AND order_status IS NULL THEN 'orders_status_not_null' END,
    CASE WHEN o.order_id IS NOT NULL AND order_date IS NULL THEN 'orders_date_not_null' END], lambda x: x IS NOT NULL) AS broken
  FROM (SELECT DISTINCT * FROM shop_order_items) l LEFT JOIN o ON order_item_order_id = order_id
  LEFT JOIN shop_products p ON order_item_product_id = product_id
  LEFT JOIN shop_categories k ON product_category_id = category_id LEFT JOIN c ON order_customer_id = customer_id)
"""

SALES_FACTS_SQL = _JUDGED_SQL + """
SELECT order_item_id, order_item_order_id AS order_id, CAST(order_date AS DATE) AS order_date, upper(trim(order_status)) AS status,
  order_customer_id AS customer_id, customer_state, order_item_product_id AS product_id, product_category_id AS category_id,
  category_department_id AS department_id, order_item_quantity AS quantity, order_item_subtotal AS subtotal
FROM j WHERE len(broken) = 0
"""

SALES_QUARANTINE_SQL = _JUDGED_SQL + "SELECT order_item_id, broken FROM j WHERE len(broken) > 0"

REVENUE_RESTATEMENTS_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)),
                                             INTERVAL 1 MONTH)) AS TIMESTAMP) AS month FROM shop_orders),
l AS (SELECT order_item_order_id AS order_id, sum(CAST(order_item_subtotal AS DECIMAL(18, 2))) AS revenue
      FROM (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal FROM shop_order_items) GROUP BY 1),
s AS (SELECT m.month, o.* FROM m JOIN (SELECT DISTINCT * FROM shop_orders) o ON updated_at < m.month + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY m.month, order_id ORDER BY updated_at DESC) = 1),
r AS (SELECT date_trunc('month', order_date) AS order_month, month, coalesce(sum(revenue), 0) AS revenue FROM s LEFT JOIN l USING (order_id)
      WHERE upper(trim(order_status)) IN ('COMPLETE', 'CLOSED') AND order_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT order_month, m.month FROM (SELECT order_month, min(month) AS since FROM r GROUP BY 1) JOIN m ON m.month >= since),
f AS (SELECT g.order_month, g.month, coalesce(revenue, 0) AS revenue FROM g LEFT JOIN r ON g.order_month = r.order_month AND g.month = r.month)
SELECT strftime(order_month, '%Y-%m') AS order_month, strftime(month, '%Y-%m') AS report_month, CAST(revenue AS DECIMAL(38, 2)) AS revenue,
  CAST(revenue - coalesce(lag(revenue) OVER (PARTITION BY order_month ORDER BY month), 0) AS DECIMAL(38, 2)) AS change
FROM f
"""


def _cents(col: str) -> Column:
    return F.col(col).cast("decimal(18,2)")


def _month(col: str | Column) -> Column:
    return F.date_format(col, "yyyy-MM")


def sales_facts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every sound order line with its current order, customer, product and department.

    All lines are judged in one pass and written to ``path``, by default a new
    work folder, split by ``sound``. The unsound ones stay there as a quarantine,
    each with the names of all rules that it or its order breaks (``broken``).
    Orders get their customer before the lines join them, as they are fewer.
    """
    customers = table(spark, root, "shop_customers").select(
        F.col("customer_id").alias("order_customer_id"), "customer_state").dropDuplicates(["order_customer_id"])
    orders = current_orders(table(spark, root, "shop_orders")).join(customers, "order_customer_id", "left").withColumnRenamed(
        "order_id", "order_item_order_id").withColumn("broken", broken_rules(order_rules()))
    categories = table(spark, root, "shop_categories").select(
        F.col("category_id").alias("product_category_id"), F.col("category_department_id").alias("department_id"))
    products = table(spark, root, "shop_products").select(
        F.col("product_id").alias("order_item_product_id"), "product_category_id", F.lit(True).alias("listed")).join(
        categories, "product_category_id", "left")
    ordered = order_lines(spark, root).join(orders, "order_item_order_id", "left")
    lines = with_products(spark, root, ordered, products, "left")
    unknown = {"items_order_fk": F.col("broken").isNull(), "items_product_fk": F.col("listed").isNull()}
    broken = F.concat(broken_rules(line_rules() | unknown), F.coalesce("broken", F.array().cast("array<string>")))
    judged = with_status(lines.withColumn("broken", broken)).select(
        "order_item_id", F.col("order_item_order_id").alias("order_id"), F.to_date("order_date").alias("order_date"), "status",
        F.col("order_customer_id").alias("customer_id"), "customer_state", F.col("order_item_product_id").alias("product_id"),
        F.col("product_category_id").alias("category_id"), "department_id", F.col("order_item_quantity").alias("quantity"),
        F.col("order_item_subtotal").alias("subtotal"), "broken", (F.size("broken") == 0).alias("sound"))
    path = path or work_dir(spark, "sales_facts")
    judged.write.mode("errorifexists").partitionBy("sound").parquet(path)
    return spark.read.schema(judged.schema).parquet(path).filter("sound").drop("broken", "sound")


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each order month as it stood at the end of every month since.

    A version of an order adds its revenue in its own month and takes it back in the
    month of the next version. Only the sums of these changes, a row for each pair
    of months, are added up over time.
    """
    revenue = order_lines(spark, root).groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.sum(_cents("order_item_subtotal")).alias("revenue"))
    versions = with_status(table(spark, root, "shop_orders")).dropDuplicates(["order_id", "updated_at"])
    following = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    counting = versions.withColumn("following", following).filter(F.col("status").isin(*COMPLETED) & F.col("order_date").isNotNull())
    amount = F.coalesce("revenue", F.lit(0))
    change = lambda at, n: F.struct(F.trunc(at, "month").alias("month"), F.lit(n).alias("n"), (n * amount).alias("change"))
    changes = counting.join(revenue, "order_id", "left").select(
        F.trunc("order_date", "month").alias("order_month"), F.inline(F.array(change("updated_at", 1), change("following", -1))))
    changes = cut_lineage(changes.filter("month IS NOT NULL").groupBy("order_month", "month").agg(
        F.sum("n").alias("n"), F.sum("change").alias("change")), "restatements")
    last = F.lit(table(spark, root, "shop_orders").agg(F.trunc(F.max("updated_at"), "month")).first()[0]).cast("date")
    first = changes.filter("n > 0").groupBy("order_month").agg(F.min("month").alias("first"))
    grid = first.select("order_month", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    change = F.coalesce("change", F.lit(0)).cast("decimal(38,2)")
    so_far = F.sum(change).over(Window.partitionBy("order_month").orderBy("month")).cast("decimal(38,2)")
    return grid.join(changes, ["order_month", "month"], "left").select(
        _month("order_month").alias("order_month"), _month("month").alias("report_month"), so_far.alias("revenue"), change.alias("change"))


def customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    """What each customer has been worth: order months, orders, and revenue of completed orders.

    The mean counts completed orders without lines as zero.
    """
    revenue = order_lines(spark, root).groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.sum(_cents("order_item_subtotal")).alias("revenue"))
    orders = with_status(current_orders(table(spark, root, "shop_orders"))).join(revenue, "order_id", "left")
    done = F.coalesce(F.col("status").isin(*COMPLETED), F.lit(False))
    total = F.coalesce(F.sum(F.when(done, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)")
    return orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        _month(F.min("order_date")).alias("first_month"), _month(F.max("order_date")).alias("last_month"),
        F.count(F.lit(1)).alias("orders"), total.alias("lifetime_revenue"), F.count_if(done).alias("completed"),
    ).withColumn("mean_order_value", F.try_divide(F.col("lifetime_revenue").cast("double"), F.col("completed"))).drop("completed")


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-order month order again in each later month."""
    dated = current_orders(table(spark, root, "shop_orders")).filter(F.col("order_date").isNotNull())
    months = dated.select(F.col("order_customer_id").alias("customer"), F.trunc("order_date", "month").alias("month")).distinct()
    # a customer has few months, and all of them are in one partition after the distinct above
    history = months.groupBy("customer").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    returned = cut_lineage(history.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("returned")), "returned")
    sizes = returned.filter("month = cohort").select("cohort", F.col("returned").alias("customers"))
    last = returned.agg(F.max("month")).first()[0]
    later = F.when(F.col("cohort") < F.lit(last), F.sequence(F.add_months("cohort", 1), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    grid = sizes.select("cohort", "customers", F.explode(later).alias("month"))
    back = F.coalesce("returned", F.lit(0))
    return grid.join(returned, ["cohort", "month"], "left").select(
        _month("cohort").alias("cohort_month"), _month("month").alias("month"), "customers", back.alias("returned"),
        (back / F.col("customers")).alias("retention"))


def department_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and orders by category, by department and in total, in one pass over the lines."""
    orders = with_status(current_orders(table(spark, root, "shop_orders"))).filter(
        F.col("status").isin(*COMPLETED) & F.col("order_date").isNotNull())
    orders = orders.select(F.col("order_id").alias("order_item_order_id"), _month("order_date").alias("month"))
    products = table(spark, root, "shop_products").select(
        F.col("product_id").alias("order_item_product_id"), F.col("product_category_id").alias("category_id"))
    categories = table(spark, root, "shop_categories").select(
        "category_id", F.col("category_department_id").alias("department_id"), "category_name")
    departments = table(spark, root, "shop_departments").select("department_id", "department_name")
    products = products.join(categories.drop("category_name"), "category_id", "left")
    lines = with_products(spark, root, order_lines(spark, root).join(orders, "order_item_order_id"), products, "left")
    kept = F.grouping_id()
    sums = lines.groupingSets(
        [["month", "department_id", "category_id"], ["month", "department_id"], ["month"]], "month", "department_id", "category_id",
    ).agg(kept.alias("left_out"), F.sum(_cents("order_item_subtotal")).cast("decimal(38,2)").alias("revenue"),
          F.count_distinct("order_item_order_id").alias("orders"))
    level = F.when(F.col("left_out") == 0, "category").when(F.col("left_out") == 1, "department").otherwise("month")
    named = sums.join(departments, "department_id", "left").join(categories.drop("department_id"), "category_id", "left")
    return named.select("month", level.alias("level"), "department_id", "department_name", "category_id", "category_name",
                        "revenue", "orders")

"""Order analytics: counts, pivots, de-duplication, streaks, runs and rankings."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stonefly.functions.dates import date_parts as date_part_cols
from stonefly.functions.dates import from_epoch_seconds, to_epoch_seconds
from stonefly.operators import aggregates as agg
from stonefly.operators import joins, sequences, sets
from stonefly.operators.relational import normalized
from stonefly.plans.common import ORDER_STATUSES, current_orders, order_lines, product_revenue, table, with_status
from stonefly.session import work_dir


def _in_year(year: int) -> Column:
    """Whether the order date lies in a year, as a range that file statistics can answer."""
    return (F.col("order_date") >= F.lit(datetime(year, 1, 1))) & (F.col("order_date") < F.lit(datetime(year + 1, 1, 1)))

# Status lists in priority order for labelling customers.
MEMBERSHIP_LISTS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("fraud", ("SUSPECTED_FRAUD",)),
    ("open", ("PENDING", "PENDING_PAYMENT", "PROCESSING", "ON_HOLD", "PAYMENT_REVIEW")),
    ("closed", ("COMPLETE", "CLOSED", "CANCELED")),
)

CURRENT_ORDERS_SQL = """
current_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
  ) WHERE rn = 1
)"""


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "shop_orders")


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_orders(_orders(spark, root))


COUNT_BY_PERIOD_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT strftime(order_date, '%Y-%m') AS period, upper(trim(order_status)) AS status, count(*) AS orders
FROM current_orders WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY period, status NULLS FIRST
"""


def count_by_period(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """Current orders per month and normalised status, or per year (status NULL)."""
    cur = with_status(_current(spark, root)).filter(F.col("order_date").isNotNull())
    if grain == "month":
        out = agg.count_by_period(cur, "order_date", "month", ["status"], name="orders")
    else:
        out = agg.count_by_period(cur, "order_date", grain, name="orders").select(
            "period", F.lit(None).cast("string").alias("status"), "orders"
        )
    return out.orderBy(F.col("period").asc(), F.col("status").asc_nulls_first())


PIVOT_COUNTS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT strftime(order_date, '%Y-%m') AS month,
{", ".join(f"count(*) FILTER (WHERE upper(trim(order_status)) = '{s}') AS {s.lower()}" for s in ORDER_STATUSES)}
FROM current_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


def pivot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Month by status table of current order counts; empty cells are 0."""
    cur = _current(spark, root).filter(F.col("order_date").isNotNull())
    cur = cur.select(F.date_format("order_date", "yyyy-MM").alias("month"), F.lower(normalized("order_status")).alias("s"))
    return agg.pivot_counts(cur, ["month"], "s", [s.lower() for s in ORDER_STATUSES])


DEDUPE_ORDERED_SQL = f"WITH {CURRENT_ORDERS_SQL} SELECT * FROM current_orders"


def dedupe_ordered(spark: SparkSession, root: str, keep: str = "last") -> DataFrame:
    """One row per order: its first or latest version by update time."""
    return agg.dedupe_ordered(_orders(spark, root), ["order_id"], ["updated_at"], keep=keep)


DISTINCT_ROWS_SQL = """
SELECT DISTINCT order_customer_id AS customer_id, CAST(order_date AS DATE) AS order_day
FROM shop_orders WHERE order_date IS NOT NULL
"""


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    o = _orders(spark, root).filter(F.col("order_date").isNotNull())
    return agg.distinct_rows(o, [F.col("order_customer_id").alias("customer_id"), F.to_date("order_date").alias("order_day")])


SINGLETON_KEYS_SQL = """
SELECT order_customer_id AS customer_id FROM shop_orders GROUP BY 1 HAVING count(DISTINCT order_id) = 1
"""


def singleton_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customers who placed exactly one distinct order."""
    return agg.singleton_keys(_orders(spark, root), "order_customer_id", "order_id").withColumnRenamed(
        "order_customer_id", "customer_id"
    )


ORDERS_WITHOUT_LINES_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_id, order_customer_id, order_date FROM current_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_item_order_id = o.order_id)
"""


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    cur = _current(spark, root).select("order_id", "order_customer_id", "order_date")
    items = table(spark, root, "shop_order_items").select(F.col("order_item_order_id").alias("order_id"))
    return joins.join_anti(cur, items, "order_id")


EXCLUSIVE_MEMBERS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_customer_id AS customer_id FROM current_orders GROUP BY 1
HAVING bool_or(upper(trim(order_status)) = 'PENDING_PAYMENT') AND NOT bool_or(coalesce(upper(trim(order_status)) = 'PROCESSING', false))
"""


def exclusive_members(spark: SparkSession, root: str, a: str = "PENDING_PAYMENT", b: str = "PROCESSING") -> DataFrame:
    """Customers with a current order of status ``a`` and none of status ``b``."""
    cur = with_status(_current(spark, root))
    return joins.exclusive_members(cur, "order_customer_id", "status", a, b).withColumnRenamed("order_customer_id", "customer_id")


CLASSIFY_BY_MEMBERSHIP_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
p AS (
  SELECT order_customer_id AS customer_id, min(CASE
    WHEN upper(trim(order_status)) = 'SUSPECTED_FRAUD' THEN 0
    WHEN upper(trim(order_status)) IN ('PENDING','PENDING_PAYMENT','PROCESSING','ON_HOLD','PAYMENT_REVIEW') THEN 1
    WHEN upper(trim(order_status)) IN ('COMPLETE','CLOSED','CANCELED') THEN 2 END) AS pr
  FROM current_orders GROUP BY 1
)
SELECT c.customer_id, CASE p.pr WHEN 0 THEN 'fraud' WHEN 1 THEN 'open' WHEN 2 THEN 'closed' ELSE 'Unknown' END AS label
FROM (SELECT DISTINCT customer_id FROM shop_customers) c LEFT JOIN p USING (customer_id)
"""


def classify_by_membership(spark: SparkSession, root: str) -> DataFrame:
    """Label each customer by the first status list holding one of their current orders."""
    cur = with_status(_current(spark, root)).select(F.col("order_customer_id").alias("customer_id"), "status")
    customers = table(spark, root, "shop_customers")
    return joins.classify_by_membership(cur, "customer_id", "status", MEMBERSHIP_LISTS, universe=customers)


EXCEPT_DISTINCT_SQL = """
SELECT order_customer_id AS customer_id FROM shop_orders WHERE year(order_date) = 2023
EXCEPT
SELECT order_customer_id FROM shop_orders WHERE year(order_date) = 2024
"""


def except_distinct(spark: SparkSession, root: str, left_year: int = 2023, right_year: int = 2024) -> DataFrame:
    o = _orders(spark, root)
    pick = lambda y: o.filter(_in_year(y)).select(F.col("order_customer_id").alias("customer_id"))
    return sets.except_distinct(pick(left_year), pick(right_year))


MISSING_IDS_SQL = """
SELECT range AS missing_id FROM range((SELECT min(order_id) FROM shop_orders), (SELECT max(order_id) FROM shop_orders) + 1)
WHERE range NOT IN (SELECT order_id FROM shop_orders)
"""


def missing_ids(spark: SparkSession, root: str, lower: int | None = None, upper: int | None = None) -> DataFrame:
    return joins.missing_ids(_orders(spark, root), "order_id", lower, upper)


def _order_days(spark: SparkSession, root: str) -> DataFrame:
    return _orders(spark, root).select(F.col("order_customer_id").alias("customer_id"), "order_date")


DATE_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT order_customer_id AS customer_id, CAST(order_date AS DATE) AS day FROM shop_orders WHERE order_date IS NOT NULL),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT customer_id, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY customer_id, grp HAVING count(*) >= 2
"""


def date_streaks(spark: SparkSession, root: str, min_len: int = 2) -> DataFrame:
    """Maximal runs of consecutive order days per customer."""
    return sequences.date_streaks(_order_days(spark, root), ["customer_id"], "order_date", min_len)


HAS_STREAK_SQL = """
WITH d AS (SELECT DISTINCT order_customer_id AS customer_id, CAST(order_date AS DATE) AS day FROM shop_orders WHERE order_date IS NOT NULL),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT DISTINCT customer_id FROM g GROUP BY customer_id, grp HAVING count(*) >= 3
"""


def has_streak(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return sequences.has_streak(_order_days(spark, root), ["customer_id"], "order_date", n)


STATUS_RANGES_SQL = """
WITH v AS (SELECT DISTINCT order_id, upper(trim(order_status)) AS status, updated_at FROM shop_orders),
m AS (SELECT *, CASE WHEN lag(updated_at) OVER w IS NOT NULL AND lag(status) OVER w IS NOT DISTINCT FROM status THEN 0 ELSE 1 END AS chg
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY order_id ORDER BY updated_at ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT order_id, max(status) AS status, min(updated_at) AS start_at, max(updated_at) AS end_at, CAST(count(*) AS INTEGER) AS versions
FROM r GROUP BY order_id, run
"""


def status_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Each order's version history collapsed into runs of equal normalised status."""
    v = _orders(spark, root).distinct()
    out = sequences.status_ranges(v, ["order_id"], "updated_at", normalized("order_status"), "start_at", "end_at", "versions")
    return out.select("order_id", "status", "start_at", "end_at", "versions")


ROW_NUMBERS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_id, order_customer_id AS customer_id,
       CAST(row_number() OVER (PARTITION BY order_customer_id ORDER BY order_date, order_id) AS INTEGER) AS seq
FROM current_orders WHERE order_date IS NOT NULL
"""


def row_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's current orders numbered by date, then id.

    The order day splits a customer into pieces numbered in parallel, so a
    customer with a large share of all orders does not land in one task.
    """
    cur = _current(spark, root).filter(F.col("order_date").isNotNull())
    cur = cur.select("order_id", F.col("order_customer_id").alias("customer_id"), "order_date")
    out = sequences.row_numbers(cur, ["customer_id"], ["order_date", "order_id"], "seq", split_by=F.to_date("order_date"))
    return out.select("order_id", "customer_id", "seq")


EQUAL_ACROSS_SQL = """
WITH c AS (SELECT order_customer_id AS customer_id, year(order_date) AS y, count(DISTINCT order_id) AS n
           FROM shop_orders WHERE year(order_date) IN (2023, 2024) GROUP BY 1, 2)
SELECT a.customer_id, a.n AS orders FROM c a JOIN c b ON a.customer_id = b.customer_id AND a.y = 2023 AND b.y = 2024 AND a.n = b.n
"""


def equal_across(spark: SparkSession, root: str, years: tuple[int, int] = (2023, 2024)) -> DataFrame:
    """Customers with the same number of distinct orders in both years."""
    o = _orders(spark, root).filter(reduce(Column.__or__, map(_in_year, years)))
    counts = o.groupBy(F.col("order_customer_id").alias("customer_id"), F.year("order_date").alias("year")).agg(
        F.count_distinct("order_id").alias("orders")
    )
    return sequences.equal_across(counts, "customer_id", "year", years, "orders")


JOURNEY_ENDPOINTS_SQL = """
WITH d AS (SELECT DISTINCT order_customer_id AS c, order_id FROM shop_orders),
legs AS (SELECT c, order_id AS src, lead(order_id) OVER (PARTITION BY c ORDER BY order_id) AS dst FROM d),
l AS (SELECT * FROM legs WHERE dst IS NOT NULL),
o AS (SELECT DISTINCT c, src AS origin FROM l WHERE NOT EXISTS (SELECT 1 FROM l l2 WHERE l2.c = l.c AND l2.dst = l.src)),
e AS (SELECT DISTINCT c, dst AS destination FROM l WHERE NOT EXISTS (SELECT 1 FROM l l2 WHERE l2.c = l.c AND l2.src = l.dst))
SELECT o.c AS customer_id, origin, destination FROM o JOIN e USING (c)
"""


def order_legs(spark: SparkSession, root: str) -> DataFrame:
    """Legs between each customer's consecutive distinct order ids.

    Ids are grouped into ranges per customer so that a customer with very many
    orders is split across tasks; the leg leaving each range's last id comes
    from a table with one row per (customer, range).
    """
    d = _orders(spark, root).select(F.col("order_customer_id").alias("customer_id"), "order_id").distinct()
    d = d.withColumn("__piece", F.floor(F.col("order_id") / F.lit(1_000_000)))
    w = Window.partitionBy("customer_id", "__piece").orderBy("order_id")
    inner = d.withColumn("dst", F.lead("order_id").over(w)).filter(F.col("dst").isNotNull())
    inner = inner.select("customer_id", F.col("order_id").alias("src"), "dst")
    ends = d.groupBy("customer_id", "__piece").agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi"))
    wp = Window.partitionBy("customer_id").orderBy("__piece")
    bridge = ends.withColumn("dst", F.lead("lo").over(wp)).filter(F.col("dst").isNotNull())
    return inner.unionByName(bridge.select("customer_id", F.col("hi").alias("src"), "dst"))


def journey_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's trip origin (never a destination) and final destination."""
    return joins.journey_endpoints(order_legs(spark, root), "customer_id", "src", "dst")


DATE_PARTS_SQL = """
SELECT order_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  CAST(day(order_date) AS INTEGER) AS day, CAST(weekofyear(order_date) AS INTEGER) AS iso_week,
  strftime(order_date, '%Y%m') AS period, CAST(isodow(order_date) AS INTEGER) AS weekday
FROM shop_orders WHERE order_date IS NOT NULL
"""


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    o = _orders(spark, root).filter(F.col("order_date").isNotNull())
    parts = date_part_cols("order_date")
    return o.select("order_id", *[c.alias(n) for n, c in parts.items()])


EPOCH_CONVERT_SQL = """
SELECT order_id, CAST(floor(epoch_us(updated_at) / 1000000) AS BIGINT) AS epoch_seconds,
  strftime(make_timestamp(CAST(floor(epoch_us(updated_at) / 1000000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS as_text
FROM shop_orders
"""


def epoch_convert(spark: SparkSession, root: str) -> DataFrame:
    """Update times to UTC epoch seconds and back to text."""
    o = _orders(spark, root).select("order_id", to_epoch_seconds("updated_at").alias("epoch_seconds"))
    return o.withColumn("as_text", from_epoch_seconds("epoch_seconds"))


def _revenue(spark: SparkSession, root: str, grain: str) -> DataFrame:
    return product_revenue(spark, root, grain)


_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
l AS (SELECT DISTINCT * FROM shop_order_items),
r AS (SELECT l.order_item_product_id AS product_id, strftime(o.order_date, '{{fmt}}') AS period,
             sum(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS revenue
      FROM l JOIN current_orders o ON o.order_id = l.order_item_order_id WHERE o.order_date IS NOT NULL GROUP BY 1, 2)
"""

PERIOD_CHANGE_SQL = _REVENUE_SQL.format(fmt="%Y-%m") + """
SELECT product_id, period AS month, CAST(revenue AS DOUBLE) AS revenue,
  CAST(lag(revenue) OVER (PARTITION BY product_id ORDER BY period) AS DOUBLE) AS previous_revenue,
  CAST(revenue - lag(revenue) OVER (PARTITION BY product_id ORDER BY period) AS DOUBLE) AS change
FROM r
"""


def period_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue change per product (exact decimal arithmetic, reported as double)."""
    r = _revenue(spark, root, "month")
    out = sequences.period_change(r, ["product_id"], ["period"], "revenue", "previous_revenue", "change")
    return out.select(
        "product_id", F.col("period").alias("month"),
        *[F.col(c).cast("double").alias(c) for c in ("revenue", "previous_revenue", "change")],
    )


RISING_RUN_SQL = _REVENUE_SQL.format(fmt="%Y-%m") + """
, s AS (SELECT product_id, revenue > lag(revenue) OVER w AND lag(revenue) OVER w > lag(revenue, 2) OVER w AS up
        FROM r WINDOW w AS (PARTITION BY product_id ORDER BY period))
SELECT DISTINCT product_id FROM s WHERE up
"""


def rising_run(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Products whose monthly revenue rose strictly over ``n`` consecutive months of sale."""
    return sequences.rising_run(_revenue(spark, root, "month"), ["product_id"], ["period"], "revenue", n)


ALWAYS_INCREASING_SQL = _REVENUE_SQL.format(fmt="%Y") + """
, d AS (SELECT product_id, revenue - lag(revenue) OVER (PARTITION BY product_id ORDER BY period) AS diff FROM r),
k AS (SELECT product_id FROM d GROUP BY 1 HAVING count(*) >= 2 AND min(diff) > 0)
SELECT k.product_id, p.product_name FROM k LEFT JOIN shop_products p USING (product_id)
"""


def always_increasing(spark: SparkSession, root: str, mode: str = "strict") -> DataFrame:
    """Products whose yearly revenue rose every year they sold, with their name."""
    keys = sequences.always_increasing(_revenue(spark, root, "year"), ["product_id"], ["period"], "revenue", mode)
    names = table(spark, root, "shop_products").select("product_id", "product_name")
    return keys.join(names, "product_id", "left")


TOP_K_FREQUENT_SQL = """
WITH c AS (SELECT order_item_product_id AS product_id, count(*) AS lines FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, product_id) AS INTEGER) AS rank, product_id, lines
FROM c ORDER BY lines DESC, product_id LIMIT 10
"""


def top_k_frequent(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k products on the most distinct order lines."""
    lines = order_lines(spark, root).select(F.col("order_item_product_id").alias("product_id"))
    top = agg.top_k_frequent(lines, "product_id", k, name="lines")
    return top.select(F.col("rank").cast("int"), "product_id", "lines")


APPROX_MONTHLY_CUSTOMERS_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_customer_id) AS customers
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


def approx_monthly_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ordering customers per month."""
    o = _orders(spark, root).filter(F.col("order_date").isNotNull())
    return agg.approx_distinct_by(o, [F.date_format("order_date", "yyyy-MM").alias("month")], "order_customer_id", rsd, "customers")


MONTHLY_STATUS_REVENUE_QUERY = """
WITH dated AS (
  SELECT order_id, date_format(order_date, 'yyyy-MM') AS month, upper(trim(order_status)) AS status
  FROM current_orders WHERE order_date IS NOT NULL
)
SELECT d.month, d.status, count(DISTINCT d.order_id) AS orders,
       CAST(sum(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM dated d JOIN (SELECT order_item_order_id, order_item_subtotal FROM order_lines) l
  ON l.order_item_order_id = d.order_id
GROUP BY d.month, d.status
"""

SQL_VIEWS_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) rn FROM shop_orders) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM shop_order_items)
SELECT strftime(o.order_date, '%Y-%m') AS month, upper(trim(o.order_status)) AS status, count(DISTINCT o.order_id) AS orders,
       CAST(sum(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM o JOIN l ON l.order_item_order_id = o.order_id WHERE o.order_date IS NOT NULL GROUP BY 1, 2
"""


def sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders and revenue per normalised status, written as SQL over two views:
    the current order versions and the de-duplicated lines."""
    from stonefly.operators.relational import sql_views as run_sql

    views = {"current_orders": _current(spark, root), "order_lines": order_lines(spark, root)}
    return run_sql(spark, MONTHLY_STATUS_REVENUE_QUERY, views)


DATE_ARITHMETIC_SQL = """
SELECT order_id, CAST(order_date AS DATE) AS order_day, CAST(CAST(order_date AS DATE) + to_days(30) AS DATE) AS due_day,
  CAST(CAST(order_date AS DATE) - to_days(30) AS DATE) AS earliest_day,
  CAST(order_date + to_months(1) AS DATE) AS next_month_day,
  CAST(CAST(updated_at AS DATE) - CAST(order_date AS DATE) AS INTEGER) AS days_to_update
FROM shop_orders WHERE order_date IS NOT NULL
"""


def date_arithmetic(spark: SparkSession, root: str, days: int = 30, months: int = 1) -> DataFrame:
    """Per order version: due day ``days`` after the order day, the day as far before it,
    the same day ``months`` later, and whole days from order to update."""
    from stonefly.functions.dates import date_arithmetic as shift

    o = _orders(spark, root).filter(F.col("order_date").isNotNull())
    d = shift("order_date", days, months, until="updated_at")
    return o.select(
        "order_id", F.to_date("order_date").alias("order_day"), d["plus_days"].alias("due_day"),
        d["minus_days"].alias("earliest_day"), d["plus_months"].alias("next_month_day"),
        d["days_between"].alias("days_to_update"),
    )


DATE_TRUNCATE_SQL = """
SELECT order_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
  CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
  date_trunc('hour', updated_at) AS update_hour
FROM shop_orders
"""


def date_truncate(spark: SparkSession, root: str) -> DataFrame:
    """Per order version: month, quarter and ISO week (Monday) start of the order date,
    and the update time cut to the hour."""
    from stonefly.functions.dates import date_truncate as cut

    o = _orders(spark, root)
    return o.select(
        "order_id", cut("order_date", "month").alias("month_start"), cut("order_date", "quarter").alias("quarter_start"),
        cut("order_date", "week").alias("week_start"), cut("updated_at", "hour").alias("update_hour"),
    )


MONTH_END_STATUS_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)),
                                             INTERVAL 1 MONTH)) AS TIMESTAMP) AS month FROM shop_orders),
     s AS (SELECT month, order_status FROM m JOIN (SELECT DISTINCT * FROM shop_orders) ON updated_at < month + INTERVAL 1 MONTH
           QUALIFY row_number() OVER (PARTITION BY month, order_id ORDER BY updated_at DESC) = 1)
SELECT strftime(month, '%Y-%m') AS month, upper(trim(order_status)) AS status, count(*) AS orders FROM s GROUP BY 1, 2
"""


def month_end_status(spark: SparkSession, root: str) -> DataFrame:
    """Orders in each status when each month ends.

    A version counts from the end of its month until the end of the month of the next
    version. Only these changes, summed by month and status, are spread over later months.
    """
    versions = with_status(table(spark, root, "shop_orders")).dropDuplicates(["order_id", "updated_at"])
    following = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    change = lambda at, n: F.struct(F.trunc(at, "month").alias("since"), F.lit(n).alias("n"))
    changes = versions.withColumn("following", following).select(
        "status", F.inline(F.array(change("updated_at", 1), change("following", -1))))
    changes = changes.filter("since IS NOT NULL").groupBy("since", "status").agg(F.sum("n").alias("n"))
    last = F.lit(table(spark, root, "shop_orders").agg(F.trunc(F.max("updated_at"), "month")).first()[0]).cast("date")
    spread = changes.select("status", "n", F.explode(F.sequence("since", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return spread.groupBy(F.date_format("month", "yyyy-MM").alias("month"), "status").agg(
        F.sum("n").alias("orders")).filter("orders > 0")


def active_customers(spark: SparkSession, root: str, periods: tuple[int, ...] = (1, 7, 30, 365)) -> DataFrame:
    """For every day, about how many different customers ordered in the last day, week, 30 days and year.

    The daily summaries are written to a new folder; other periods can be answered from them alone.
    """
    path = f"{work_dir(spark, 'active_customers')}/daily"
    agg.daily_sketches(table(spark, root, "shop_orders"), "order_date", "order_customer_id").write.parquet(path)
    return agg.distinct_until(spark.read.parquet(path), periods).withColumnRenamed("distinct", "customers")

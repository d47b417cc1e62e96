"""Payroll jobs: pay dates, running and rolling pay, managers and top earners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stonefly.functions import text
from stonefly.functions.dates import parse_dates as parse
from stonefly.operators import graphs, joins, sequences
from stonefly.plans.common import table

# Formats in which pay dates are written.
PAY_DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy")


def _pay(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "hr_pay_rows")


def _employees(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "hr_employees")


def _dated_pay(spark: SparkSession, root: str) -> DataFrame:
    p = _pay(spark, root).withColumn("pay_date", parse("salary_dt", PAY_DATE_FORMATS))
    return p.filter(F.col("pay_date").isNotNull())


PARSE_DATES_SQL = """
SELECT pay_id, CAST(coalesce(try_strptime(trim(salary_dt), '%Y-%m-%d'), try_strptime(trim(salary_dt), '%d-%m-%Y'),
  try_strptime(trim(salary_dt), '%-m/%-d/%Y'), try_strptime(trim(salary_dt), '%d-%m-%y')) AS DATE) AS pay_date
FROM hr_pay_rows
"""


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    return _pay(spark, root).select("pay_id", parse("salary_dt").alias("pay_date"))


SPLIT_FIELDS_SQL = """
WITH p AS (SELECT pay_id, string_split(salary_dt, '-') AS s FROM hr_pay_rows),
d AS (SELECT pay_id,
  CASE WHEN regexp_full_match(s[1], '[0-9]+') THEN CAST(s[1] AS INTEGER) END AS a,
  CASE WHEN regexp_full_match(s[2], '[0-9]+') THEN CAST(s[2] AS INTEGER) END AS b,
  CASE WHEN regexp_full_match(s[3], '[0-9]+') THEN CAST(s[3] AS INTEGER) END AS c,
  regexp_full_match(s[1], '[0-9]{4}') AS y1, regexp_full_match(s[3], '[0-9]{4}') AS y3 FROM p),
e AS (SELECT pay_id, CASE WHEN y1 THEN a WHEN y3 THEN c END AS year, b AS month, CASE WHEN y1 THEN c WHEN y3 THEN a END AS day FROM d)
SELECT * FROM e WHERE year + month > 2030
"""


def split_fields(spark: SparkSession, root: str, threshold: int = 2030) -> DataFrame:
    """Pay dates split on '-' into typed year, month and day, kept when year + month > threshold."""
    parts = text.split_parts("salary_dt", "-", 3)
    nums = [text.digits_to_int(p) for p in parts]
    four = [p.rlike("^[0-9]{4}$") for p in parts]
    year = F.when(four[0], nums[0]).when(four[2], nums[2])
    day = F.when(four[0], nums[2]).when(four[2], nums[0])
    out = _pay(spark, root).select("pay_id", year.alias("year"), nums[1].alias("month"), day.alias("day"))
    return out.filter(F.col("year") + F.col("month") > threshold)


RUNNING_TOTAL_SQL = """
WITH p AS (SELECT *, CAST(coalesce(try_strptime(trim(salary_dt), '%Y-%m-%d'), try_strptime(trim(salary_dt), '%d-%m-%Y')) AS DATE) AS pay_date FROM hr_pay_rows)
SELECT pay_id, emp_id, pay_date, salary,
  CAST(sum(salary) OVER (PARTITION BY emp_id ORDER BY pay_date, pay_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_pay
FROM p WHERE pay_date IS NOT NULL
"""


def running_total(spark: SparkSession, root: str) -> DataFrame:
    p = _dated_pay(spark, root)
    out = sequences.running_total(p, ["emp_id"], ["pay_date", "pay_id"], "salary", "cumulative_pay")
    return out.select("pay_id", "emp_id", "pay_date", "salary", F.col("cumulative_pay").cast("bigint"))


ROLLING_SQL = """
WITH p AS (SELECT *, CAST(coalesce(try_strptime(trim(salary_dt), '%Y-%m-%d'), try_strptime(trim(salary_dt), '%d-%m-%Y')) AS DATE) AS pay_date FROM hr_pay_rows),
w AS (SELECT pay_id, emp_id, count(*) OVER x AS n, sum(salary) OVER x AS s, avg(salary) OVER x AS m
      FROM p WHERE pay_date IS NOT NULL WINDOW x AS (PARTITION BY emp_id ORDER BY pay_date, pay_id ROWS 2 PRECEDING))
SELECT pay_id, emp_id, CASE WHEN n = 3 THEN CAST(s AS BIGINT) END AS rolling_sum, CASE WHEN n = 3 THEN m END AS rolling_mean FROM w
"""


def rolling(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    p = _dated_pay(spark, root)
    out = sequences.rolling(p, ["emp_id"], ["pay_date", "pay_id"], "salary", n)
    return out.select("pay_id", "emp_id", F.col("rolling_sum").cast("bigint"), F.col("rolling_mean").cast("double"))


EXCEEDS_PARENT_SQL = """
SELECT e.emp_id, e.emp_name, e.salary, e.manager_id, m.salary AS manager_salary
FROM hr_employees e JOIN hr_employees m ON e.manager_id = m.emp_id WHERE e.salary > m.salary
"""


def exceeds_parent(spark: SparkSession, root: str) -> DataFrame:
    e = _employees(spark, root)
    out = joins.exceeds_parent(e, "emp_id", "manager_id", "salary", "manager_salary")
    return out.select("emp_id", "emp_name", "salary", "manager_id", "manager_salary")


TOP_PER_GROUP_SQL = """
SELECT dept_id, dept_name, emp_id, emp_name, salary FROM hr_employees e
WHERE salary = (SELECT max(salary) FROM hr_employees x WHERE x.dept_id = e.dept_id)
"""


def top_per_group(spark: SparkSession, root: str) -> DataFrame:
    e = _employees(spark, root).filter(F.col("salary").isNotNull())
    return sequences.top_per_group(e, ["dept_id"], "salary").select("dept_id", "dept_name", "emp_id", "emp_name", "salary")


MANAGER_PAYROLL_SQL = """
WITH p AS (SELECT *, CAST(coalesce(try_strptime(trim(salary_dt), '%Y-%m-%d'), try_strptime(trim(salary_dt), '%d-%m-%Y')) AS DATE) AS d FROM hr_pay_rows)
SELECT e.dept_id, e.dept_name, e.manager_id, m.emp_name AS manager_name, e.emp_id,
  CAST(year(p.d) AS INTEGER) AS year, CAST(month(p.d) AS INTEGER) AS month, CAST(sum(p.salary) AS BIGINT) AS total_pay
FROM p JOIN hr_employees e ON e.emp_id = p.emp_id LEFT JOIN hr_employees m ON m.emp_id = e.manager_id
WHERE p.d IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6, 7
"""


def manager_payroll(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pay per employee with department and manager name.

    Pay is totalled per employee and month before the employee and manager
    joins, so the joins see one row per employee-month.
    """
    p = _dated_pay(spark, root)
    monthly = p.groupBy("emp_id", F.year("pay_date").alias("year"), F.month("pay_date").alias("month")).agg(
        F.sum("salary").cast("bigint").alias("total_pay")
    )
    e = _employees(spark, root)
    people = e.select("emp_id", "dept_id", "dept_name", "manager_id")
    managers = e.select(F.col("emp_id").alias("manager_id"), F.col("emp_name").alias("manager_name")).distinct()
    out = monthly.join(people, "emp_id").join(managers, "manager_id", "left")
    return out.select("dept_id", "dept_name", "manager_id", "manager_name", "emp_id", "year", "month", "total_pay")


SWAP_PAIRS_SQL = """
WITH p AS (SELECT emp_id, emp_name, row_number() OVER (ORDER BY emp_id) AS pos FROM hr_employees),
n AS (SELECT count(*) AS cnt FROM hr_employees)
SELECT a.emp_id, CASE WHEN a.pos % 2 = 1 AND a.pos < n.cnt THEN b.emp_name WHEN a.pos % 2 = 1 THEN a.emp_name ELSE c.emp_name END AS swapped_name
FROM p a CROSS JOIN n LEFT JOIN p b ON b.pos = a.pos + 1 LEFT JOIN p c ON c.pos = a.pos - 1
"""


def swap_pairs(spark: SparkSession, root: str) -> DataFrame:
    e = _employees(spark, root).select("emp_id", "emp_name")
    return sequences.swap_pairs(e, "emp_id", "emp_name", "swapped_name").select("emp_id", "swapped_name")


PAY_ANOMALIES_SQL = """
WITH p AS (SELECT emp_id, salary, coalesce(try_strptime(salary_dt, '%Y-%m-%d'), try_strptime(salary_dt, '%d-%m-%Y')) AS d FROM hr_pay_rows),
     m AS (SELECT emp_id, strftime(d, '%Y-%m') AS month, CAST(sum(salary) AS BIGINT) AS total_pay FROM p WHERE d IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT *, CAST(median(total_pay) OVER (PARTITION BY emp_id ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS DOUBLE)
             AS median_pay FROM m)
SELECT * FROM t WHERE total_pay > 1.5 * median_pay OR 1.5 * total_pay < median_pay
"""


def pay_anomalies(spark: SparkSession, root: str, n: int = 6, factor: float = 1.5) -> DataFrame:
    """Months in which an employee's pay is off the median of their ``n`` months before by more than ``factor``."""
    paid = _pay(spark, root).select("emp_id", "salary", F.date_format(parse("salary_dt", PAY_DATE_FORMATS), "yyyy-MM").alias("month"))
    months = paid.filter("month IS NOT NULL").groupBy("emp_id", "month").agg(F.sum("salary").alias("total_pay"))
    before = Window.partitionBy("emp_id").orderBy("month").rowsBetween(-n, -1)
    total, median = F.col("total_pay"), F.col("median_pay")
    return months.withColumn("median_pay", F.percentile("total_pay", 0.5).over(before)).filter(
        (total > factor * median) | (factor * total < median))


TEAM_COST_SQL = """
WITH RECURSIVE e AS (SELECT emp_id, manager_id FROM hr_employees WHERE manager_id IN (SELECT emp_id FROM hr_employees)),
b AS (SELECT emp_id, manager_id AS top, 1 AS steps, [emp_id] AS path FROM e WHERE manager_id <> emp_id
      UNION ALL
      SELECT b.emp_id, e.manager_id, steps + 1, list_append(path, b.top) FROM b JOIN e ON e.emp_id = b.top
      WHERE e.manager_id <> b.top AND NOT list_contains(path, e.manager_id))
SELECT top AS emp_id, m.emp_name, count(*) FILTER (WHERE steps = 1) AS direct_reports, count(*) AS people,
  CAST(sum(coalesce(p.salary, 0)) AS BIGINT) AS salary_total, CAST(max(steps) AS INTEGER) AS levels
FROM b JOIN hr_employees m ON m.emp_id = top JOIN hr_employees p ON p.emp_id = b.emp_id GROUP BY 1, 2
"""


def team_cost(spark: SparkSession, root: str) -> DataFrame:
    """For every manager, how many people are below them at any level, what these earn, and how deep the team goes."""
    e = _employees(spark, root).distinct()
    below = graphs.totals_below(e.select(F.col("emp_id").alias("node"), F.col("manager_id").alias("up"), "salary"), ["salary"])
    direct = e.filter("manager_id <> emp_id").groupBy(F.col("manager_id").alias("emp_id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    found = below.filter("people > 0").withColumnRenamed("node", "emp_id").join(direct, "emp_id").join(e.select("emp_id", "emp_name"), "emp_id")
    return found.select("emp_id", "emp_name", "direct_reports", "people", F.col("salary").alias("salary_total"), F.col("levels").cast("int"))

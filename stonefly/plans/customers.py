"""Customer jobs: contact parsing and masking, names, profiles, counts and upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.functions import collections as coll
from stonefly.functions import text
from stonefly.operators import aggregates as agg
from stonefly.plans.common import table


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "shop_customers")


MASK_PHONE_SQL = """
SELECT customer_id,
  CASE WHEN regexp_full_match(customer_phone, '[+][0-9]+ [0-9]+') AND length(split_part(customer_phone, ' ', 2)) > 4
       THEN split_part(customer_phone, ' ', 1) || repeat('*', length(split_part(customer_phone, ' ', 2)) - 4)
            || right(split_part(customer_phone, ' ', 2), 4) END AS masked_phone
FROM shop_customers
"""

EMAIL_NAMES_SQL = """
SELECT customer_id,
  CASE WHEN contains(customer_email, '@') AND contains(split_part(customer_email, '@', 1), '.')
       THEN split_part(split_part(customer_email, '@', 1), '.', 1) END AS first_name,
  CASE WHEN contains(customer_email, '@') AND contains(split_part(customer_email, '@', 1), '.')
       THEN split_part(split_part(customer_email, '@', 1), '.', 2) END AS last_name
FROM shop_customers
"""

_LONGEST_CODE_FIRST = " ".join(
    f"WHEN starts_with(customer_phone, '{c}') THEN '{c}'" for c in sorted(text.DIAL_CODES, key=len, reverse=True)
)
_CODE_ROWS = ", ".join(f"('{c}', '{n}')" for c, n in text.DIAL_CODES.items())
PHONE_COUNTRY_SQL = f"""
WITH p AS (
  SELECT customer_id, customer_phone AS ph,
    CASE WHEN NOT starts_with(customer_phone, '+') THEN NULL
         WHEN contains(customer_phone, ' ') THEN split_part(customer_phone, ' ', 1)
         {_LONGEST_CODE_FIRST}
    END AS dial_code
  FROM shop_customers),
  d(code, country) AS (VALUES {_CODE_ROWS})
SELECT customer_id, dial_code, d.country,
  CASE WHEN dial_code IS NOT NULL THEN regexp_replace(substr(ph, length(dial_code) + 1), '[^0-9]', '', 'g') END
    AS local_number
FROM p LEFT JOIN d ON d.code = p.dial_code
"""


def mask_phone(spark: SparkSession, root: str) -> DataFrame:
    c = _customers(spark, root)
    return c.select("customer_id", text.mask_phone("customer_phone").alias("masked_phone"))


def email_names(spark: SparkSession, root: str) -> DataFrame:
    c = _customers(spark, root)
    first, last = text.email_names("customer_email")
    return c.select("customer_id", first.alias("first_name"), last.alias("last_name"))


def phone_country(spark: SparkSession, root: str) -> DataFrame:
    c = _customers(spark, root)
    dial, country, local = text.phone_country("customer_phone")
    return c.select("customer_id", dial.alias("dial_code"), country.alias("country"), local.alias("local_number"))


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    c = _customers(spark, root)
    first, last = text.title_case("customer_fname"), text.title_case("customer_lname")
    return c.select("customer_id", first.alias("first_name"), last.alias("last_name"),
                    F.concat(first, F.lit(" "), last).alias("full_name"))


VALUE_COUNTS_SQL = "SELECT customer_state, customer_city, count(*) AS rows FROM shop_customers GROUP BY 1, 2"


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.value_counts(_customers(spark, root), ["customer_state", "customer_city"], "rows")


NULL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE customer_fname IS NULL) AS customer_fname,
 count(*) FILTER (WHERE customer_lname IS NULL) AS customer_lname, count(*) FILTER (WHERE customer_email IS NULL) AS customer_email,
 count(*) FILTER (WHERE customer_password IS NULL) AS customer_password, count(*) FILTER (WHERE customer_street IS NULL) AS customer_street,
 count(*) FILTER (WHERE customer_city IS NULL) AS customer_city, count(*) FILTER (WHERE customer_state IS NULL) AS customer_state,
 count(*) FILTER (WHERE customer_zipcode IS NULL) AS customer_zipcode, count(*) FILTER (WHERE customer_phone IS NULL) AS customer_phone
FROM shop_customers
"""


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.null_counts(_customers(spark, root))


STRING_AGG_SQL = """
SELECT customer_id, coalesce(string_agg(DISTINCT customer_phone, ', ' ORDER BY customer_phone), '') AS phones
FROM shop_customers GROUP BY 1
"""


def string_agg(spark: SparkSession, root: str) -> DataFrame:
    return agg.string_agg(_customers(spark, root), ["customer_id"], "customer_phone", ", ", "phones")


CHAR_FREQUENCY_SQL = """
WITH t AS (SELECT customer_state, lower(customer_fname) AS x FROM shop_customers
           UNION ALL SELECT customer_state, lower(customer_lname) FROM shop_customers),
     c AS (SELECT customer_state, unnest(regexp_extract_all(x, '(?s).')) AS character FROM t WHERE x IS NOT NULL)
SELECT customer_state, character, count(*) AS occurrences FROM c GROUP BY 1, 2
"""


def char_frequency(spark: SparkSession, root: str, fold_case: bool = True) -> DataFrame:
    """Histogram of the code points of first and last names per state."""
    return agg.char_frequency(_customers(spark, root), ["customer_fname", "customer_lname"], ["customer_state"], fold_case)


def struct_fields(spark: SparkSession, root: str) -> DataFrame:
    c = _customers(spark, root)
    contact = coll.present_struct(phone=F.col("customer_phone"), email=F.col("customer_email"))
    contacts = coll.tagged_values({"phone": "customer_phone", "email": "customer_email"})
    out = c.select("customer_id", contact.alias("contact"), contacts.alias("contacts"))
    return out.select("*", F.col("contact.phone").alias("contact_phone"), F.size("contacts").cast("int").alias("n_contacts"))


PROFILE_SCHEMA = (
    "id BIGINT, name STRUCT<first: STRING, last: STRING>, "
    "address STRUCT<city: STRING, state: STRING, geo: STRUCT<zip: INT>>, phones ARRAY<STRING>"
)


def profiles(spark: SparkSession, root: str) -> DataFrame:
    """One JSON profile per distinct customer, with nested name, address and phones."""
    c = _customers(spark, root).dropDuplicates(["customer_id"])
    doc = F.struct(
        F.col("customer_id").alias("id"),
        F.struct(F.col("customer_fname").alias("first"), F.col("customer_lname").alias("last")).alias("name"),
        F.struct(F.col("customer_city").alias("city"), F.col("customer_state").alias("state"),
                 F.struct(F.col("customer_zipcode").alias("zip")).alias("geo")).alias("address"),
        F.when(F.col("customer_phone").isNull(), F.array().cast("array<string>"))
        .otherwise(F.array("customer_phone")).alias("phones"),
    )
    return c.select(F.col("customer_id").alias("id"), coll.to_json_keep_nulls(doc).alias("profile"))


JSON_EXTRACT_SQL = """
SELECT DISTINCT customer_id AS id, customer_city AS city, customer_zipcode AS zip, customer_phone AS first_phone
FROM shop_customers WHERE customer_state = 'AQ'
"""


def json_extract(spark: SparkSession, root: str, state: str = "AQ") -> DataFrame:
    """Nested fields of profiles in ``state``: city, zip and first phone."""
    p = profiles(spark, root).select(F.from_json("profile", PROFILE_SCHEMA).alias("p"))
    p = p.filter(F.col("p.address.state") == state)
    return p.select(F.col("p.id").alias("id"), F.col("p.address.city").alias("city"),
                    F.col("p.address.geo.zip").cast("int").alias("zip"), F.get("p.phones", 0).alias("first_phone"))


def json_edit(spark: SparkSession, root: str) -> DataFrame:
    """Upper-case the city, add active, drop the last name, append a phone; serialise."""
    p = profiles(spark, root).select("id", F.from_json("profile", PROFILE_SCHEMA).alias("p"))
    edited = (
        F.col("p").withField("address.city", F.upper(F.col("p.address.city")))
        .withField("active", F.lit(True))
        .dropFields("name.last")
        .withField("phones", F.array_append(F.col("p.phones"), F.lit("+0 0000000000")))
    )
    return p.select("id", coll.to_json_keep_nulls(edited).alias("profile"))


def audit_stamp(spark: SparkSession, root: str, job: str = "customer_load",
                as_of: dt.datetime = dt.datetime(2024, 12, 31, 23, 0, 0)) -> DataFrame:
    """Every customer row stamped with job name, yyyyMM period and load time."""
    from stonefly.operators.maintenance import audit_stamp as stamp

    out = stamp(_customers(spark, root), job, as_of)
    return out.select("customer_id", "job_name", "period", "loaded_at")


FLATTEN_NESTED_SQL = """
SELECT customer_id, customer_fname, customer_lname, customer_city, customer_state, customer_zipcode,
  CASE WHEN customer_phone IS NULL THEN [] ELSE [customer_phone] END
FROM (SELECT DISTINCT * FROM shop_customers)
"""


def flatten_nested(spark: SparkSession, root: str) -> DataFrame:
    """Customer profiles parsed from JSON, with nested fields flattened to dotted column names."""
    from stonefly.operators.relational import flatten_nested as flatten

    parsed = profiles(spark, root).select(F.from_json("profile", PROFILE_SCHEMA).alias("p")).select("p.*")
    return flatten(parsed)

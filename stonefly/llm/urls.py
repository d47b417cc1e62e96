"""Allow and block rules for URLs, matched by a sorted sweep over reversed hosts.

Written from the top-level domain down and closed by a dot, the hosts below a
rule's host form one interval of the sort order: ``com.example.`` up to
``com.example/``. Intervals either nest or lie apart, so reading URLs and the
ends of intervals in order, the rules in force are a stack. The sort is split
into ranges that each start with the stack left by the ranges before.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stonefly.session import cut_lineage, read_table

ALLOW, BLOCK = "allow", "block"

#: Host, path prefix and verdict.
PAGE_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table of rules from a short list."""
    rows = F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(rule, ("host", "path", "verdict"))]) for rule in rules])
    return spark.range(1).select(F.inline(rows))


def _changes(rules: DataFrame) -> DataFrame:
    """Where in the order of hosts the stack changes, and the stack from there on."""
    labels = F.reverse(F.split(F.lower("host"), r"\."))
    known = rules.where("host <> '' AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.concat(F.array_join(labels, "."), F.lit(".")).alias("at"), labels.alias("labels"),
        F.concat("host", "path").alias("rule"), "path", "verdict")
    known = known.groupBy("at", "labels", "path").agg(F.min("rule").alias("rule"), F.max("verdict").alias("verdict"))
    above = F.transform(F.sequence(F.lit(1), F.size("labels")),
                        lambda n: F.concat(F.array_join(F.slice("labels", F.lit(1), n), "."), F.lit(".")))
    hosts = known.select("at", "labels").distinct().select("at", F.explode(above).alias("parent"))
    order = F.struct(F.length("rule").alias("length"), F.col("verdict"), F.col("rule"), F.col("path"), F.col("parent"))
    stacks = hosts.join(known.select(F.col("at").alias("parent"), "path", "rule", "verdict"), "parent").groupBy("at").agg(
        F.sort_array(F.collect_list(order), asc=False).alias("stack"))
    left = F.filter("stack", lambda rule: rule["parent"] != F.col("at"))
    closed = stacks.withColumn("left", left)
    return stacks.union(closed.select(F.concat(F.expr("left(at, length(at) - 1)"), F.lit("/")), "left"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """Give every row the ``host`` and ``path`` of its URL and the ``rule`` and ``verdict`` that hold for it.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains where the URL's path starts with the rule's. The longest rule
    wins; of equally long ones a block beats an allow. ``rule`` is the rule's host
    and path, or NULL with the ``default`` verdict. Rules with an empty host or a
    NULL are ignored. A NULL URL, or one without ``://``, has an empty host and
    path. All rows and columns stay, but for columns named like the results,
    which these replace.

    Every row's place in the order is drawn from the whole row, so a host with a
    large share of the URLs spreads over many ranges.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = url_host(F.col(url)), url_path(F.col(url))
    rows = pages.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("at", F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")))
    events = rows.unionByName(_changes(rules), allowMissingColumns=True)

    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("at"), F.col("stack").isNull()]
    dealt = events.repartitionByRange(n, *order, F.xxhash64("row")).withColumn("part", F.spark_partition_id())
    dealt = cut_lineage(dealt, "url-ranges")
    upto = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = dealt.withColumn("stack", F.last("stack", ignorenulls=True).over(upto)).where("row IS NOT NULL")

    ends = dealt.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("at"))).alias("stack"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("part", F.last("stack", ignorenulls=True).over(before).alias("carried"))  # a row per range
    rule = F.filter(F.coalesce("stack", "carried"), lambda rule: F.startswith(F.col("path"), rule["path"]))
    found = swept.join(carried, "part", "left").withColumn("found", F.get(rule, F.lit(0)))
    return found.select("row.*", "host", "path", F.col("found.rule").alias("rule"),
                        F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the page rules on every crawled URL."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rule_table(spark, PAGE_RULES)).drop("url")

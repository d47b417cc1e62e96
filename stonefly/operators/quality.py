"""Data-quality checks: constraint violation counts and migration comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stonefly.session import cut_lineage


@dataclass
class RowRules:
    """Row-level rules on one table: name -> predicate that is true on a violating row."""

    df: DataFrame
    rules: Mapping[str, Column]


@dataclass
class PrimaryKey:
    """Rows beyond the first for each key value count as violations."""

    name: str
    df: DataFrame
    keys: Sequence[str]


@dataclass
class ForeignKey:
    """Rows whose key matches no row of the referenced table (NULL keys are not checked)."""

    name: str
    df: DataFrame
    keys: Sequence[str]
    ref: DataFrame
    ref_keys: Sequence[str]


def _counts(rule) -> DataFrame:
    if isinstance(rule, RowRules):
        wide = rule.df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rule.rules.items()])
        pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in rule.rules]))
        return wide.select(pairs.alias("r")).select("r.rule", "r.violations")
    if isinstance(rule, PrimaryKey):
        per_key = rule.df.groupBy(*rule.keys).agg(F.count(F.lit(1)).alias("n"))
        return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(rule.name).alias("rule"), "violations"
        )
    if isinstance(rule, ForeignKey):
        ref = rule.ref.select(*[F.col(r).alias(k) for k, r in zip(rule.keys, rule.ref_keys)]).distinct()
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in rule.keys])
        orphans = rule.df.filter(present).join(ref, list(rule.keys), "left_anti")
        return orphans.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule.name).alias("rule"), "violations")
    raise TypeError(f"unknown rule {rule!r}")


def check_constraints(rules: Sequence[RowRules | PrimaryKey | ForeignKey]) -> DataFrame:
    """(rule, violations) for every rule, 0 when none fail; row rules share one scan per table."""
    return reduce(lambda a, b: a.unionByName(b), [_counts(r) for r in rules])


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """The names of all rules that a row breaks, in the order given; a rule that gives NULL is kept."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def raise_on_violations(report: DataFrame) -> None:
    bad = report.filter(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in bad)
        raise ValueError(f"constraint violations: {detail}")


def validate_migration(source: DataFrame, target: DataFrame, condition: Column | str | None = None, buckets: int = 4096) -> DataFrame:
    """(side, row_count, unmatched_rows) comparing shared columns as multisets, NULL equal to NULL.

    Every row falls in a bucket by its digest, and digests are added up per bucket, for
    one side with a plus and for the other with a minus, in whatever order rows
    come. Where the sum isn't 0 the sides differ; only the rows of these buckets are
    shuffled and compared, again as plus and minus.
    """
    shared = [c for c in source.columns if c in target.columns]
    s, t = source.select(*shared, F.lit(1).alias("__side")), target.select(*shared, F.lit(-1).alias("__side"))
    if condition is not None:
        s, t = s.filter(condition), t.filter(condition)
    rows = s.unionByName(t).withColumn("__bucket", F.pmod(F.xxhash64(*shared), F.lit(buckets)))
    digest = lambda seed: F.sum(F.xxhash64(F.lit(seed), *shared).cast("decimal(20,0)") * F.col("__side")) != 0
    sums = cut_lineage(rows.groupBy("__bucket").agg(
        F.count_if(F.col("__side") == 1).alias("source"), F.count_if(F.col("__side") == -1).alias("target"),
        (digest(1) | digest(2) | (F.sum("__side") != 0)).alias("differs")), "digests")
    left = rows.join(sums.filter("differs").select("__bucket"), "__bucket", "left_semi").groupBy(*shared).agg(F.sum("__side").alias("__n"))
    nothing = F.lit(0).cast("bigint")
    numbers = sums.agg(F.sum("source").alias("source"), F.sum("target").alias("target")).select(
        F.coalesce("source", nothing).alias("source"), F.coalesce("target", nothing).alias("target"), nothing.alias("s"), nothing.alias("t"))
    numbers = numbers.unionByName(left.agg(F.sum(F.greatest("__n", nothing)).alias("s"), F.sum(F.greatest(-F.col("__n"), nothing)).alias("t")).select(
        nothing.alias("source"), nothing.alias("target"), F.coalesce("s", nothing).alias("s"), F.coalesce("t", nothing).alias("t")))
    pair = lambda side, n, u: F.struct(F.lit(side).alias("side"), F.sum(n).alias("row_count"), F.sum(u).alias("unmatched_rows"))
    return numbers.agg(F.array(pair("source", "source", "s"), pair("target", "target", "t")).alias("r")).select(F.inline("r"))

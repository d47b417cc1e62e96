"""Projections, filters, predicates, NULL handling and casts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from stonefly.functions.util import as_col, as_expr


def project(df: DataFrame, exprs: Mapping[str, Column | str] | Sequence[str | Column], drop: Iterable[str] = ()) -> DataFrame:
    """Select, alias and derive columns in one ``select``; strings are SQL expressions."""
    if isinstance(exprs, Mapping):
        cols = [as_expr(e).alias(name) for name, e in exprs.items()]
    else:
        cols = [as_expr(e) for e in exprs]
    out = df.select(*cols)
    drop = list(drop)
    return out.drop(*drop) if drop else out


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to ``prefix + name``."""
    return df.toDF(*[prefix + c for c in df.columns])


def filter_compare(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where the predicate (a Column or SQL text) is true."""
    return df.filter(as_expr(predicate))


def filter_in(df: DataFrame, col: str | Column, values: Sequence[Any], negate: bool = False) -> DataFrame:
    """List membership; with ``negate`` keep rows whose value is not in the list (NULLs dropped)."""
    cond = as_col(col).isin(list(values))
    return df.filter(~cond if negate else cond)


def case_when(branches: Sequence[tuple[Column | str, Any]], default: Any = None) -> Column:
    """First matching branch wins; NULL when nothing matches and no default is given."""
    out = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(as_expr(cond), v) if out is None else out.when(as_expr(cond), v)
    if default is not None:
        out = out.otherwise(default if isinstance(default, Column) else F.lit(default))
    return out


def keyword_label(col: Column | str, keywords: Sequence[tuple[str, str]], default: str | None = None) -> Column:
    """Label text by the first (substring, label) pair whose substring it contains."""
    c = as_col(col)
    return case_when([(c.contains(k), label) for k, label in keywords], default)


def handle_nulls(df: DataFrame, required: Sequence[str] = (), defaults: Mapping[str, Any] | None = None) -> DataFrame:
    """Drop rows lacking any ``required`` value, then substitute ``defaults``."""
    out = df.dropna(subset=list(required)) if required else df
    if defaults:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
    return out


def cast_columns(df: DataFrame, types: Mapping[str, str], safe: bool = True) -> DataFrame:
    """Cast columns; with ``safe`` a value that does not convert becomes NULL instead of failing."""
    return df.withColumns({c: (F.col(c).try_cast(t) if safe else F.col(c).cast(t)) for c, t in types.items()})


def normalized(col: Column | str) -> Column:
    """Trimmed, upper-cased text; NULL stays NULL."""
    return F.upper(F.trim(as_col(col)))


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, or NULL when it is NULL or empty after trimming."""
    t = F.trim(as_col(col))
    return F.when(t != "", t)


def sql_views(spark: SparkSession, sql: str, views: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``sql`` (CTEs and derived tables welcome) over DataFrames registered as temporary views.

    The statement is planned by Catalyst together with the views' own plans, so
    filters and column pruning reach the underlying scans.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def numeric_exprs(value: Column | str, other: Column | str, modulus: int = 2, power: float = 2.0,
                  scale: int = 2) -> dict[str, Column]:
    """Arithmetic on two numeric columns: sum, difference, product, ratio (NULL on a zero
    divisor), remainder, power, rounding half away from zero, and the row-wise larger value."""
    v, o = as_col(value), as_col(other)
    return {
        "sum": v + o,
        "difference": v - o,
        "product": v * o,
        "ratio": F.try_divide(v, o),
        "remainder": F.pmod(v, F.lit(modulus)),
        "power": F.pow(v, F.lit(power)),
        "rounded": F.round(v.cast("decimal(38,10)"), scale),
        "larger": F.greatest(v, o),
    }


def uniform_draw(seed: int) -> Column:
    """A pseudo-random double in [0, 1), repeatable for the same seed and partitioning."""
    return F.rand(seed)


def flatten_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """Struct fields become top-level columns named by their path joined with ``sep``.

    Arrays and maps stay whole; a struct without fields leaves no column. The
    schema is walked on the driver (it is metadata only) into a single
    ``select``, so the rows never leave the executors.
    """
    cols: list[Column] = []

    def walk(dtype: DataType, path: list[str]) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(f.dataType, [*path, f.name])
        else:
            ref = F.col(".".join(f"`{p}`" for p in path))
            cols.append(ref.alias(sep.join(path)))

    for field in df.schema.fields:
        walk(field.dataType, [field.name])
    return df.select(*cols)

"""Small shared helpers for Column arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """Accept a Column or a column name."""
    return c if isinstance(c, Column) else F.col(c)


def as_expr(c: Column | str) -> Column:
    """Accept a Column or a SQL expression string."""
    return c if isinstance(c, Column) else F.expr(c)


_DIRECTIONS = {
    ("asc", None): Column.asc, ("desc", None): Column.desc,
    ("asc", "first"): Column.asc_nulls_first, ("asc", "last"): Column.asc_nulls_last,
    ("desc", "first"): Column.desc_nulls_first, ("desc", "last"): Column.desc_nulls_last,
}


def as_sort(c: Column | str) -> Column:
    """Accept a Column or a sort item such as ``'price DESC NULLS LAST'``.

    The words ``ASC``/``DESC`` and ``NULLS FIRST``/``NULLS LAST`` at the end of
    the text set the direction; what comes before them is a SQL expression.
    """
    if isinstance(c, Column):
        return c
    words = c.split()
    nulls = None
    if len(words) >= 3 and words[-2].lower() == "nulls" and words[-1].lower() in ("first", "last"):
        nulls, words = words[-1].lower(), words[:-2]
    direction = "asc"
    if len(words) >= 2 and words[-1].lower() in ("asc", "desc"):
        direction, words = words[-1].lower(), words[:-1]
    return _DIRECTIONS[(direction, nulls)](F.expr(" ".join(words)))

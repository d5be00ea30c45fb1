"""Relational building blocks with the survey's comparison rules.

Survey keys compare with null matching null, membership tests are two-valued, and sums turn
null as soon as one input is null.  These helpers spell those rules once, in plain DataFrame
operations, so every job plans as ordinary hash or sort-merge joins and partial aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_columns(a: DataFrame, b: DataFrame) -> list[str]:
    right = set(b.columns)
    return [c for c in a.columns if c in right]


def natural_join(a: DataFrame, b: DataFrame, how: str = "left", on: Sequence[str] | None = None) -> DataFrame:
    """Join on the named (or all shared) columns, null matching null.

    ``how`` is ``left``, ``inner``, ``full``, ``left_semi`` or ``left_anti``.  Duplicate keys
    multiply rows as in any equi-join; the key columns appear once, taken from ``a`` (or from
    whichever side has the row, for a full join).  Other columns of ``b`` that ``a`` also has
    are dropped from ``b``, so a listed key set never produces ambiguous names.  Null-safe
    equality still plans as a hash or sort-merge equi-join.
    """
    keys = list(on) if on is not None else shared_columns(a, b)
    if not keys:
        raise ValueError("natural_join needs at least one shared column")
    cond = " AND ".join(f"__l.`{k}` <=> __r.`{k}`" for k in keys)
    joined = a.alias("__l").join(b.alias("__r"), F.expr(cond), how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    if how in ("full", "outer", "full_outer"):
        key_sql = {k: f"coalesce(__l.`{k}`, __r.`{k}`) AS `{k}`" for k in keys}
    elif how in ("right", "right_outer"):
        key_sql = {k: f"__r.`{k}` AS `{k}`" for k in keys}
    else:
        key_sql = {k: f"__l.`{k}`" for k in keys}
    left_cols = [key_sql.get(c, f"__l.`{c}`") for c in a.columns]
    right_cols = [f"__r.`{c}`" for c in b.columns if c not in keys and c not in a.columns]
    return joined.selectExpr(*left_cols, *right_cols)


def pivot_counts(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str]) -> DataFrame:
    """Long to wide: rows per key and value, one column per listed value, zero when absent.

    The value list is fixed, so a value that no row takes still gets its column of zeros.
    """
    aggs = [F.count_if(F.coalesce(F.col(column) == F.lit(v), F.lit(False))).alias(v) for v in values]
    return df.groupBy(*keys).agg(*aggs)

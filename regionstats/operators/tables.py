"""Table operators with the NULL rules of the cleaning jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionstats.functions import round_half_even, safe_ratio


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join where NULL keys match NULL keys; right-side key columns are dropped.

    ``<=>`` keys are still hash/sort-merge join keys (Spark rewrites them with
    ``coalesce`` and ``isnull``), so this plans like an ordinary equi-join.
    """
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = c if cond is None else cond & c
    right_cols = [c for c in right.columns if c not in keys]
    return l.join(r, cond, "left").select(
        *[F.col(f"l.{c}").alias(c) for c in left.columns], *[F.col(f"r.{c}").alias(c) for c in right_cols]
    )


def not_marked(markers: Mapping[str, str]) -> Column:
    """True unless a column equals its marker exactly; NULL values count as unmarked."""
    cond = F.lit(True)
    for column, marker in markers.items():
        cond = cond & ~F.col(column).eqNullSafe(F.lit(marker))
    return cond


def exclude_markers(df: DataFrame, markers: Mapping[str, str]) -> DataFrame:
    """Drop rows where a column equals its marker exactly; rows with NULL there stay."""
    return df.where(not_marked(markers))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Exact-match relabelling; other values pass through unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    out = col
    for old, new in mapping.items():
        out = F.when(col == F.lit(old), F.lit(new)).otherwise(out)
    return out


def share_of_total(
    df: DataFrame,
    partition_by: Sequence[str],
    value: str,
    out: str = "proportion",
    scale: int = 3,
    null_key_total: bool = False,
) -> DataFrame:
    """Each value over the sum of non-NULL values of its partition, rounded half to even.

    NULL when the value is NULL or the total is 0 or NULL. Unless
    ``null_key_total`` is set, rows with a NULL partition key get NULL, since
    such rows belong to no group. Partitions are small (one date of one
    workbook), so a window keeps this to a single shuffle.
    """
    w = Window.partitionBy(*partition_by)
    total = F.sum(F.col(value)).over(w)
    share = round_half_even(safe_ratio(F.col(value), total), scale)
    if not null_key_total:
        has_key = None
        for k in partition_by:
            c = F.col(k).isNotNull()
            has_key = c if has_key is None else has_key & c
        share = F.when(has_key, share)
    return df.withColumn(out, share)

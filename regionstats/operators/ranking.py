"""Top-k with ties and first/last comparisons, without gathering a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_and_bottom_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_col: str,
    k: int,
    rank_col: str = "rank",
    side_col: str = "side",
    sides: tuple[str, str] = ("highest", "lowest"),
    buckets: int = 64,
) -> DataFrame:
    """Rows whose ``rank()`` is at most ``k`` from the top and from the bottom.

    ``rank()`` gives equal values the smaller rank and skips the following
    ranks, so ties can yield more than ``k`` rows per side, and a row can be on
    both sides. Distinct values are ranked with their counts, so rows that tie
    never meet in one task; only values within the top or bottom ``k`` of their
    hash bucket are ranked again per partition. The rows are then found by
    their value, which reads ``df`` a second time. Rows with NULL in
    ``order_col`` or ``partition_by`` are left out.
    """
    part = list(partition_by)
    bucket = F.pmod(F.xxhash64(order_col), F.lit(buckets))
    values = df.where(F.col(order_col).isNotNull()).groupBy(*part, order_col).agg(F.count(F.lit(1)).alias("_rows"))
    for group in ([*part, bucket], part):
        values = values.withColumns({
            f"_{side}": _rows_before(group, order) + 1
            for side, order in zip(sides, (F.col(order_col).desc(), F.col(order_col).asc()), strict=True)
        }).where(F.least(*(f"_{side}" for side in sides)) <= k)
    ranks = F.explode(F.array(*(F.struct(F.lit(s).alias(side_col), F.col(f"_{s}").alias(rank_col)) for s in sides)))
    chosen = values.select(*part, order_col, ranks.alias("_place")).select(*part, order_col, "_place.*").where(F.col(rank_col) <= k)
    return df.join(chosen, [*part, order_col])


def _rows_before(group: Sequence[Column | str], order: Column) -> Column:
    """How many rows of the group have a value that comes earlier in ``order``."""
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_rows").over(earlier), F.lit(0))


def first_and_last(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
) -> DataFrame:
    """Per key: the earliest and latest ``order_col`` and ``value_col`` at each.

    A plain aggregate (``min_by`` / ``max_by``), so map-side partial
    aggregation keeps a hot key to one partial row per task.
    """
    return df.groupBy(*keys).agg(
        F.min(order_col).alias("first_" + order_col),
        F.max(order_col).alias("last_" + order_col),
        F.min_by(value_col, order_col).alias("first_value"),
        F.max_by(value_col, order_col).alias("last_value"),
    )

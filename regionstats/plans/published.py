"""Every charger figure ever published, with the releases between which it stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionstats.plans import cleaning, releases
from regionstats.sources.store import TableStore, materialize

FIGURES = "published_figures"
FIGURES_SCHEMA = "region_ons string, quarter date, from_release string, until_release string, all_chargers double, fast_chargers double"


def _listed_figures(cells: DataFrame) -> DataFrame:
    """One pair of figures for each release, region and quarter; of repeated rows the greatest."""
    rows = cleaning.clean_chargers(cells).where("region_ons is not null and quarter is not null")
    greatest = rows.groupBy("release_id", "region_ons", "quarter").agg(F.max(F.struct("all_chargers", "fast_chargers")).alias("figures"))
    return greatest.select("region_ons", "quarter", "release_id", "figures")


def publish_figures(store: TableStore, cells: DataFrame) -> DataFrame:
    """Add the charger releases in ``cells`` that the stored figures lack, and return all figures.

    A figure stands from the release that brought it until a later release lists
    the region and quarter with another one; ``until_release`` is NULL while it
    stands. New releases are compared with the standing figures alone. When one
    is older than a release already added, its figures belong between stored
    ones: all are then derived again, which needs the cells of every release.

    The table also has one row without a region for each release added, its
    last period as ``quarter``, so figures and releases are stored in one step.
    """
    order, _ = materialize(releases.release_order(releases.release_coverage(cells), releases.CHARGERS), "release-order")

    def add(stored: DataFrame) -> DataFrame | None:
        added = stored.where("region_ons is null").select(F.col("from_release").alias("release_id"), F.col("quarter").alias("last_period"))
        fresh = order.join(added, "release_id", "left_anti")
        place = F.struct("last_period", "release_id")
        first, last = fresh.agg(F.min(place)).first()[0], added.agg(F.max(place)).first()[0]
        if first is None:
            return None
        if last is not None and tuple(first) < tuple(last):
            if not added.join(order, "release_id", "left_anti").isEmpty():
                raise ValueError(f"release {first['release_id']} is older than stored ones, whose workbooks are needed to place it")
            stored, added, fresh = stored.limit(0), added.limit(0), order
        known = added.unionByName(fresh)
        figures = stored.where("region_ons is not null")
        standing = figures.where("until_release is null").select(
            "region_ons", "quarter", F.col("from_release").alias("release_id"), F.struct("all_chargers", "fast_chargers").alias("figures")
        )
        listed = standing.unionByName(_listed_figures(releases.of_releases(cells, fresh))).join(known, "release_id")
        history = Window.partitionBy("region_ons", "quarter").orderBy("last_period", "release_id")
        brought = listed.withColumn("before", F.lag("figures").over(history)).where(~F.col("figures").eqNullSafe(F.col("before")))
        spells = brought.select(
            "region_ons", "quarter", F.col("release_id").alias("from_release"), F.lead("release_id").over(history).alias("until_release"), "figures.*"
        )
        nothing = F.lit(None).cast("string")
        marks = known.select(
            nothing.alias("region_ons"), F.col("last_period").alias("quarter"), F.col("release_id").alias("from_release"),
            nothing.alias("until_release"), F.lit(None).cast("double").alias("all_chargers"), F.lit(None).cast("double").alias("fast_chargers"),
        )
        return figures.where("until_release is not null").unionByName(spells).unionByName(marks)

    return store.update(FIGURES, add, FIGURES_SCHEMA).where("region_ons is not null")


def figures_after(figures: DataFrame, order: DataFrame, release: str) -> DataFrame:
    """The figures that stood once ``release`` was out; ``order`` has every release with its last period."""
    until = order.where(F.col("release_id") == release).select(F.struct("last_period", "release_id").alias("asked"))
    # ``until`` is a single row.
    out = order.join(F.broadcast(until), F.struct("last_period", "release_id") <= F.col("asked")).select("release_id")
    brought = figures.join(out.withColumnRenamed("release_id", "from_release"), "from_release", "left_semi")
    return brought.join(out.withColumnRenamed("release_id", "until_release"), "until_release", "left_anti").select(
        "region_ons", "quarter", "all_chargers", "fast_chargers"
    )


# An independent statement of all figures in SQL over views named after the stored tables.
CHARGER_FIGURES_AS_PUBLISHED_SQL = f"""
WITH failing AS (SELECT DISTINCT path FROM ({releases.VALIDATE_WORKBOOK_LAYOUT_SQL})),
r AS (
    SELECT c.*, o.last_period,
           row_number() OVER (PARTITION BY c.release_id, region_ons, quarter
                              ORDER BY all_chargers DESC NULLS LAST, fast_chargers DESC NULLS LAST) AS place
    FROM ({cleaning.CLEAN_CHARGERS_SQL}) c JOIN ({releases._CHARGER_ORDER_SQL}) o ON o.release_id = c.release_id
    WHERE region_ons IS NOT NULL AND quarter IS NOT NULL
      AND c.release_id NOT IN (SELECT {cleaning.sql_release('path')} FROM failing)),
listed AS (
    SELECT *, lag(release_id) OVER w AS earlier, lag(all_chargers) OVER w AS all_before, lag(fast_chargers) OVER w AS fast_before
    FROM r WHERE place = 1 WINDOW w AS (PARTITION BY region_ons, quarter ORDER BY last_period, release_id))
SELECT region_ons, quarter, release_id AS from_release,
       lead(release_id) OVER (PARTITION BY region_ons, quarter ORDER BY last_period, release_id) AS until_release,
       all_chargers, fast_chargers
FROM listed
WHERE earlier IS NULL OR all_chargers IS DISTINCT FROM all_before OR fast_chargers IS DISTINCT FROM fast_before
"""

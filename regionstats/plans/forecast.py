"""Forecasts of plug-in vehicles for every region over the coming year, with a test on the past year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionstats.functions import quarter_start

#: Quarters ahead that are forecast, and quarters whose trend is carried on.
AHEAD, TREND_QUARTERS = 4, 6


def _number(date: Column | str) -> Column:
    """Calendar quarters counted without gaps."""
    return F.year(date) * 4 + F.quarter(date) - 1


def forecast_vehicles(rolled_vehicles: DataFrame, registrations: DataFrame) -> DataFrame:
    """Vehicles of each region in the four quarters after the latest one, and in the latest four as a test.

    A forecast carries on the straight line through the region's figures of the
    last six quarters, from its latest figure on, and is never negative. Part
    ``test`` uses only quarters before the tested ones; ``actual`` is the figure
    that came. A region without a figure in the quarters that a part may use
    gives no row there.
    """
    latest = registrations.select(_number(F.max("quarter")).alias("latest"))
    series = rolled_vehicles.groupBy("region_ons", quarter_start("quarter").alias("quarter")).agg(F.sum("vehicles").alias("vehicles"))
    parts = F.explode(F.array(
        F.struct(F.lit("test").alias("part"), (F.col("latest") - AHEAD).alias("until")),
        F.struct(F.lit("future").alias("part"), F.col("latest").alias("until")),
    ))
    # ``latest`` is a single row.
    figures = series.where("vehicles is not null").withColumn("n", _number("quarter")).join(F.broadcast(latest)).select(
        "region_ons", "n", "vehicles", parts.alias("p")
    ).select("region_ons", "n", "vehicles", "p.*")
    usable = F.when(F.col("n") <= F.col("until"), F.col("vehicles"))
    recent = F.when(F.col("n") > F.col("until") - TREND_QUARTERS, usable)
    lines = figures.groupBy("region_ons", "part", "until").agg(
        F.max(F.when(usable.isNotNull(), F.struct("n", "vehicles"))).alias("last"),
        F.regr_slope(recent, F.col("n")).alias("slope"),
        F.array(*[F.max(F.when(F.col("n") == F.col("until") + h, F.col("vehicles"))) for h in range(1, AHEAD + 1)]).alias("actuals"),
    ).where("last is not null")
    rows = lines.select("*", F.posexplode("actuals").alias("step", "actual"))
    number = F.col("until") + F.col("step") + 1
    line = F.col("last.vehicles") + F.coalesce("slope", F.lit(0.0)) * (number - F.col("last.n"))
    last_month = F.make_date(F.floor(number / 4).cast("int"), (number % 4 * 3 + 3).cast("int"), F.lit(1))
    return rows.select(
        "part", "region_ons", F.last_day(last_month).alias("quarter"), F.greatest(line, F.lit(0.0)).alias("forecast"),
        F.when(F.col("part") == "test", F.col("actual")).alias("actual"),
    )

"""Dashboard measures over the atomic models: roll-ups, ratios, rankings and growth.

Every measure sums *atomic* rows up the closure, so a total at any level
counts each device or vehicle once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionstats.functions import quarter_end, quarter_start, safe_ratio
from regionstats.operators.hierarchy import ANCESTOR, DESCENDANT, covered_keys, rollup_to_ancestors, strict_pairs
from regionstats.operators.ranking import first_and_last, top_and_bottom_k
from regionstats.sources.store import materialize


def rollup_chargers(atomic: DataFrame, closure: DataFrame) -> DataFrame:
    """All and fast chargers per ancestor code and quarter, summed from atomic rows."""
    return rollup_to_ancestors(atomic, closure, ["all_chargers", "fast_chargers"], keys=["quarter"]).select(
        "region_ons", "quarter", "all_chargers", "fast_chargers"
    )


def rollup_vehicles(atomic: DataFrame, closure: DataFrame) -> DataFrame:
    """Vehicles per ancestor code, quarter and fuel, summed from atomic rows."""
    return rollup_to_ancestors(atomic, closure, ["vehicles"], keys=["quarter", "fuel_type"]).select(
        "region_ons", "quarter", "fuel_type", "vehicles"
    )


def fast_share_by_region(rolled: DataFrame) -> DataFrame:
    """Share of fast devices among all devices per region and quarter, not rounded."""
    return rolled.select(
        "region_ons", "quarter", "all_chargers", "fast_chargers",
        safe_ratio("fast_chargers", "all_chargers").alias("fast_share"),
    )


def charger_growth_multiple(rolled: DataFrame) -> DataFrame:
    """Latest over first charger total per region, over quarters with a figure."""
    fl = first_and_last(rolled.where(F.col("all_chargers").isNotNull()), ["region_ons"], "quarter", "all_chargers")
    return fl.select(
        "region_ons",
        F.col("first_quarter"),
        F.col("last_quarter"),
        F.col("first_value"),
        F.col("last_value"),
        safe_ratio("last_value", "first_value").alias("multiple"),
    )


def align_chargers_to_vehicle_quarters(chargers: DataFrame, registrations: DataFrame) -> DataFrame:
    """Charger rows in calendar quarters that the vehicle data covers, with that quarter's last day.

    The vehicle side reduces to its distinct calendar quarters, a set bounded
    by the calendar (four per year) rather than by the data volume, so it is
    broadcast and the charger rows are filtered without a shuffle.
    """
    covered = registrations.where(F.col("quarter").isNotNull()).select(
        quarter_start("quarter").alias("_q")
    ).distinct()
    rows = chargers.where(F.col("quarter").isNotNull()).withColumn("_q", quarter_start("quarter"))
    kept = rows.join(F.broadcast(covered), "_q", "left_semi")
    return kept.select(
        "region_ons", "region_name", "quarter", "all_chargers", "fast_chargers", "other_chargers",
        quarter_end("quarter").alias("quarter_end"),
    )


def vehicles_per_charger(rolled_vehicles: DataFrame, rolled_chargers: DataFrame) -> DataFrame:
    """Vehicles per charging device by region and calendar quarter, at every level."""
    v = rolled_vehicles.groupBy("region_ons", quarter_start("quarter").alias("quarter")).agg(
        F.sum("vehicles").alias("vehicles")
    )
    c = rolled_chargers.groupBy("region_ons", quarter_start("quarter").alias("quarter")).agg(
        F.sum("all_chargers").alias("chargers")
    )
    return v.join(c, ["region_ons", "quarter"]).select(
        "region_ons", "quarter", "vehicles", "chargers",
        safe_ratio("vehicles", "chargers").alias("vehicles_per_charger"),
    )


def rank_regions_by_ratio(ratios: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest and lowest vehicles-per-charger regions per quarter, ties included."""
    written, _ = materialize(ratios, "region-ratios")
    ranked = top_and_bottom_k(written, ["quarter"], "vehicles_per_charger", k, rank_col="ratio_rank")
    return ranked.select(
        "quarter", "side", F.col("ratio_rank").cast("int").alias("ratio_rank"), "region_ons", "vehicles_per_charger"
    )


def compare_neighbouring_regions(ratios: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each region's vehicles per charger beside the others under the same parent code, per quarter.

    A region with several parent codes is in several groups, one alone in its
    group is kept, and regions without a parent code give no row. Equal ratios
    share a rank; ``times_median`` is NULL when the group's median is 0.
    """
    links = lookup.where(F.col("parent_ons").isNotNull()).select("region_ons", "parent_ons").distinct()
    group = Window.partitionBy("parent_ons", "quarter")
    rows = ratios.where(F.col("vehicles_per_charger").isNotNull()).join(links, "region_ons")
    return rows.select(
        "parent_ons", "region_ons", "quarter", "vehicles_per_charger",
        F.count(F.lit(1)).over(group).alias("regions"),
        F.rank().over(group.orderBy("vehicles_per_charger")).alias("group_rank"),
        F.median("vehicles_per_charger").over(group).alias("group_median"),
    ).withColumn("times_median", safe_ratio("vehicles_per_charger", "group_median"))


def stalled_rollouts(ratios: DataFrame) -> DataFrame:
    """Spells of quarters in which a region gained plug-in vehicles but no chargers.

    A quarter counts when the region has both figures in it and in the calendar
    quarter just before. Added vehicles and chargers are measured from the
    quarter before the spell to its last one.
    """
    region = Window.partitionBy("region_ons").orderBy("quarter")
    both = ratios.where(F.col("vehicles").isNotNull() & F.col("chargers").isNotNull())
    changes = both.select(
        "region_ons", "quarter", "vehicles", "chargers",
        *[F.lag(c).over(region).alias(f"{c}_before") for c in ("quarter", "vehicles", "chargers")],
    )
    stalled = changes.where(
        (F.col("quarter_before") == F.add_months("quarter", -3))
        & (F.col("vehicles") > F.col("vehicles_before")) & (F.col("chargers") <= F.col("chargers_before"))
    )
    number = F.year("quarter") * 4 + F.quarter("quarter")
    spells = stalled.withColumn("spell", number - F.row_number().over(region)).groupBy("region_ons", "spell").agg(
        F.min("quarter").alias("first_quarter"),
        F.max("quarter").alias("last_quarter"),
        F.count(F.lit(1)).alias("quarters"),
        *[(F.max_by(c, "quarter") - F.min_by(f"{c}_before", "quarter")).alias(f"{c}_added") for c in ("vehicles", "chargers")],
    )
    return spells.drop("spell")


def additive_charger_totals(chargers: DataFrame, closure: DataFrame) -> DataFrame:
    """Each region's reported chargers less what the regions directly below it report, per quarter.

    A region reports when it has a figure; of repeated rows the greatest counts.
    A region lies directly below another when no third reporting region lies
    between them in that quarter; regions on a common cycle aren't below each
    other. Where no region is directly below two others, the remainders of a
    region and all below it sum to its own figure, so nothing is lost or
    counted twice. Remainders may be negative.
    """
    reported = chargers.where(F.col("region_ons").isNotNull() & F.col("all_chargers").isNotNull()).groupBy(
        "region_ons", "quarter"
    ).agg(F.max("all_chargers").alias("reported"))
    reversed_pairs = closure.select(F.col(DESCENDANT).alias(ANCESTOR), F.col(ANCESTOR).alias(DESCENDANT))
    below = closure.join(reversed_pairs, [ANCESTOR, DESCENDANT], "left_anti")
    figures = reported.select(F.col("region_ons").alias(DESCENDANT), "quarter", "reported")
    reporting = reported.select(F.col("region_ons").alias(ANCESTOR), "quarter")
    pairs, _ = materialize(figures.join(below, DESCENDANT).join(reporting, [ANCESTOR, "quarter"], "left_semi"), "reporting-pairs")
    upper = pairs.select(ANCESTOR, "quarter", F.col(DESCENDANT).alias("between"))
    lower = pairs.select(F.col(ANCESTOR).alias("between"), "quarter", DESCENDANT)
    indirect = upper.join(lower, ["between", "quarter"]).select(ANCESTOR, DESCENDANT, "quarter")
    direct = pairs.join(indirect, [ANCESTOR, DESCENDANT, "quarter"], "left_anti").groupBy(F.col(ANCESTOR).alias("region_ons"), "quarter").agg(
        F.count(F.lit(1)).alias("regions_below"), F.sum("reported").alias("reported_below")
    )
    return reported.join(direct, ["region_ons", "quarter"], "left").select(
        "region_ons", "quarter", "reported", F.coalesce("regions_below", F.lit(0)).cast("long").alias("regions_below"),
        (F.col("reported") - F.coalesce("reported_below", F.lit(0.0))).alias("remainder"),
    )


def vehicles_share_of_parent(rolled_vehicles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each region's plug-in vehicles as a share of its parent's, per quarter and fuel.

    Both figures come from the atomic roll-up, so a parent's total never counts
    a vehicle twice. A region with several parent codes gets one row per
    parent; only pairs where both have a rolled-up figure appear. The share is
    NULL when either figure is NULL or the parent's is 0.
    """
    links = lookup.where(F.col("region_ons").isNotNull() & F.col("parent_ons").isNotNull()).select(
        "region_ons", "parent_ons"
    ).distinct()
    child = rolled_vehicles.alias("c")
    parent = rolled_vehicles.alias("p")
    return (
        child.join(links, "region_ons")
        .join(
            parent,
            (F.col("parent_ons") == F.col("p.region_ons"))
            & (F.col("c.quarter") == F.col("p.quarter"))
            & (F.col("c.fuel_type") == F.col("p.fuel_type")),
        )
        .select(
            F.col("c.region_ons").alias("region_ons"), "parent_ons",
            F.col("c.quarter").alias("quarter"), F.col("c.fuel_type").alias("fuel_type"),
            F.col("c.vehicles").alias("vehicles"), F.col("p.vehicles").alias("parent_vehicles"),
            safe_ratio(F.col("c.vehicles"), F.col("p.vehicles")).alias("share"),
        )
    )


def drilldown_totals(atomic: DataFrame, hierarchy: DataFrame, n: int = 3) -> DataFrame:
    """Charger totals by ``level1`` .. ``level{n}`` and quarter, summed from atomic rows.

    Atomic rows are pre-aggregated per code and quarter before the join, so a
    code with many rows or many hierarchy lines costs one row per quarter.
    """
    if not 1 <= n <= 6:
        raise ValueError("n must be between 1 and 6")
    levels = [f"level{i}" for i in range(1, n + 1)]
    per_code = atomic.where(F.col("region_ons").isNotNull()).groupBy("region_ons", "quarter").agg(
        F.sum("all_chargers").alias("all_chargers"), F.sum("fast_chargers").alias("fast_chargers")
    )
    joined = per_code.join(hierarchy.select("region_ons", *levels), "region_ons")
    return joined.groupBy(*levels, "quarter").agg(
        F.sum("all_chargers").alias("all_chargers"), F.sum("fast_chargers").alias("fast_chargers")
    )


def coverage_gap(chargers: DataFrame, atomic: DataFrame, closure: DataFrame) -> DataFrame:
    """For each charger row atomisation removes: its total, the kept descendants' sum and the gap."""
    covered = covered_keys(chargers, closure, "region_ons", "quarter")
    removed = chargers.join(covered, ["region_ons", "quarter"], "left_semi")
    per_code = atomic.where(F.col("region_ons").isNotNull()).groupBy("region_ons", "quarter").agg(
        F.sum("all_chargers").alias("s")
    )
    pairs = strict_pairs(closure).alias("cp")
    below = (
        per_code.alias("pc")
        .join(pairs, F.col("pc.region_ons") == F.col(f"cp.{DESCENDANT}"))
        .groupBy(F.col(f"cp.{ANCESTOR}").alias("region_ons"), F.col("pc.quarter").alias("quarter"))
        .agg(F.sum("pc.s").alias("atomic_sum"))
    )
    return removed.join(below, ["region_ons", "quarter"], "left").select(
        "region_ons", "quarter", F.col("all_chargers").alias("reported"), "atomic_sum",
        (F.col("all_chargers") - F.col("atomic_sum")).alias("gap"),
    )


def rapid_share_shift(speeds: DataFrame) -> DataFrame:
    """Per release: rapid and ultra-rapid devices and their share of all devices, first vs latest month."""
    per_date = (
        speeds.where(F.col("date").isNotNull())
        .groupBy("release_id", "date")
        .agg(
            F.coalesce(
                F.sum(F.when(F.col("speed").isin("Rapid", "Ultra rapid"), F.col("chargers"))), F.lit(0.0)
            ).alias("rapid"),
            F.coalesce(F.sum("chargers"), F.lit(0.0)).alias("total"),
            F.count("chargers").alias("n_values"),
        )
        .where(F.col("n_values") > 0)
    )
    ends = per_date.groupBy("release_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("rapid", "date").alias("first_rapid"),
        F.max_by("rapid", "date").alias("last_rapid"),
        F.min_by("total", "date").alias("first_total"),
        F.max_by("total", "date").alias("last_total"),
    )
    first_share = safe_ratio("first_rapid", "first_total")
    last_share = safe_ratio("last_rapid", "last_total")
    return ends.select(
        "release_id", "first_date", "last_date", "first_rapid", "last_rapid",
        safe_ratio("last_rapid", "first_rapid").alias("rapid_multiple"),
        first_share.alias("first_share"),
        last_share.alias("last_share"),
        (last_share - first_share).alias("share_shift"),
    )


def regional_disparity(ratios: DataFrame, lookup: DataFrame) -> DataFrame:
    """How far chargers are spread otherwise than vehicles over the regions under each parent code, per quarter.

    ``misplaced_share`` is the share of a group's chargers that would have to
    move to another of its regions for every region to have as many chargers
    for each vehicle. It is NULL when the group has no chargers or no vehicles.
    ``year_change`` compares it with the same quarter of the year before.
    Totals are summed by group first, so a parent of very many regions is
    never gathered in one task.
    """
    links = lookup.where(F.col("parent_ons").isNotNull()).select("region_ons", "parent_ons").distinct()
    both = ratios.where(F.col("vehicles").isNotNull() & F.col("chargers").isNotNull())
    members, _ = materialize(both.join(links, "region_ons").select("parent_ons", "quarter", "vehicles", "chargers"), "parent-groups")
    totals = members.groupBy("parent_ons", "quarter").agg(
        F.sum("vehicles").alias("all_vehicles"), F.sum("chargers").alias("all_chargers")
    )
    difference = F.abs(safe_ratio("chargers", "all_chargers") - safe_ratio("vehicles", "all_vehicles"))
    groups = members.join(totals, ["parent_ons", "quarter"]).groupBy("parent_ons", "quarter").agg(
        F.count(F.lit(1)).alias("regions"), (F.sum(difference) / 2).alias("misplaced_share")
    )
    year_before = Window.partitionBy("parent_ons").orderBy(F.year("quarter") * 4 + F.quarter("quarter")).rangeBetween(-4, -4)
    return groups.withColumn("year_change", F.col("misplaced_share") - F.max("misplaced_share").over(year_before))


def suspect_charger_figures(chargers: DataFrame) -> DataFrame:
    """Charger figures that look like reporting errors, one row for each figure and problem.

    A figure is ``too high`` when it is more than twice the larger of the
    region's nearest earlier and later figures, and ``too low`` when it is less
    than half the smaller one. ``fast above all`` marks more fast devices than
    devices. Of repeated rows the greatest figure counts.
    """
    reported = chargers.where(F.col("region_ons").isNotNull()).groupBy("region_ons", "quarter").agg(
        F.max("all_chargers").alias("all_chargers"), F.max("fast_chargers").alias("fast_chargers")
    )
    figures = reported.select(
        "region_ons", "quarter", F.col("all_chargers").alias("devices"),
        F.explode(F.create_map(*[x for m in ("all_chargers", "fast_chargers") for x in (F.lit(m), F.col(m))])).alias("measure", "figure"),
    ).where(F.col("figure").isNotNull())
    series = Window.partitionBy("region_ons", "measure").orderBy("quarter")
    beside = figures.withColumn("before", F.lag("figure").over(series)).withColumn("after", F.lead("figure").over(series))
    between = F.col("before").isNotNull() & F.col("after").isNotNull()
    problems = F.array_compact(F.array(
        F.when(between & (F.col("figure") > 2 * F.greatest("before", "after")), F.lit("too high")),
        F.when(between & (2 * F.col("figure") < F.least("before", "after")), F.lit("too low")),
        F.when((F.col("measure") == "fast_chargers") & (F.col("figure") > F.col("devices")), F.lit("fast above all")),
    ))
    return beside.select("region_ons", "quarter", "measure", F.explode(problems).alias("problem"), "figure", "before", "after")


def vehicles_per_head(vehicle_history: DataFrame, charger_history: DataFrame, rates: DataFrame) -> DataFrame:
    """Plug-in vehicles per 1,000 people by region and calendar quarter.

    The workbooks hold no population, but a region's devices over its devices
    per 100,000 people give it. ``rates`` are those of the release that each row
    of the charger history comes from. Of several populations the greatest counts.
    """
    vehicles = vehicle_history.groupBy("region_ons", quarter_start("quarter").alias("quarter")).agg(F.sum("vehicles").alias("vehicles"))
    rate = rates.groupBy("release_id", "region_ons", "quarter").agg(
        # The least rate above 0 gives the greatest population.
        F.min(F.when(F.col("all_chargers") != 0, F.col("all_chargers"))).alias("rate")
    )
    people = charger_history.where(F.col("all_chargers") != 0).join(rate, ["release_id", "region_ons", "quarter"]).groupBy(
        "region_ons", quarter_start("quarter").alias("quarter")
    ).agg(F.max(100_000 * F.col("all_chargers") / F.col("rate")).alias("people"))
    return vehicles.join(people, ["region_ons", "quarter"]).where("vehicles is not null and people is not null").select(
        "region_ons", "quarter", "vehicles", "people", (1000 * F.col("vehicles") / F.col("people")).alias("vehicles_per_1000")
    )


# Independent statements of the measures in SQL over views named after the stored tables.

ALIGN_CHARGERS_TO_VEHICLE_QUARTERS_SQL = """
SELECT c.region_ons, c.region_name, c.quarter, c.all_chargers, c.fast_chargers, c.other_chargers,
       CAST(date_trunc('quarter', c.quarter) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
FROM chargers c
WHERE c.quarter IS NOT NULL
  AND date_trunc('quarter', c.quarter) IN (SELECT date_trunc('quarter', quarter) FROM ev_registrations)
"""

_SPEEDS_PER_DATE_SQL = f"""
SELECT release_id, date,
       coalesce(sum(CASE WHEN speed IN ('Rapid', 'Ultra rapid') THEN chargers END), 0) AS rapid,
       coalesce(sum(chargers), 0) AS total
FROM ({{speeds}}) WHERE date IS NOT NULL
GROUP BY release_id, date HAVING count(chargers) > 0
"""


def rapid_share_shift_sql(speeds_sql: str) -> str:
    """SQL of :func:`rapid_share_shift` over a statement giving the cleaned speed rows."""
    per_date = _SPEEDS_PER_DATE_SQL.replace("{speeds}", speeds_sql)
    return f"""
WITH d AS ({per_date}),
e AS (SELECT release_id, min(date) AS first_date, max(date) AS last_date FROM d GROUP BY release_id),
j AS (
    SELECT e.release_id, e.first_date, e.last_date, f.rapid AS first_rapid, l.rapid AS last_rapid,
           f.total AS first_total, l.total AS last_total
    FROM e JOIN d f ON f.release_id = e.release_id AND f.date = e.first_date
           JOIN d l ON l.release_id = e.release_id AND l.date = e.last_date)
SELECT release_id, first_date, last_date, first_rapid, last_rapid,
       CASE WHEN first_rapid = 0 THEN NULL ELSE last_rapid / first_rapid END AS rapid_multiple,
       CASE WHEN first_total = 0 THEN NULL ELSE first_rapid / first_total END AS first_share,
       CASE WHEN last_total = 0 THEN NULL ELSE last_rapid / last_total END AS last_share,
       (CASE WHEN last_total = 0 THEN NULL ELSE last_rapid / last_total END)
         - (CASE WHEN first_total = 0 THEN NULL ELSE first_rapid / first_total END) AS share_shift
FROM j
"""

SUSPECT_CHARGER_FIGURES_SQL = """
WITH reported AS (
    SELECT region_ons, quarter, max(all_chargers) AS all_chargers, max(fast_chargers) AS fast_chargers
    FROM chargers WHERE region_ons IS NOT NULL GROUP BY region_ons, quarter),
figures AS (
    SELECT region_ons, quarter, 'all_chargers' AS measure, all_chargers AS figure, NULL AS devices FROM reported
    UNION ALL
    SELECT region_ons, quarter, 'fast_chargers', fast_chargers, all_chargers FROM reported),
beside AS (
    SELECT *, lag(figure) OVER series AS before, lead(figure) OVER series AS after FROM figures WHERE figure IS NOT NULL
    WINDOW series AS (PARTITION BY region_ons, measure ORDER BY quarter))
SELECT region_ons, quarter, measure, 'too high' AS problem, figure, before, after FROM beside
WHERE figure > 2 * before AND figure > 2 * after
UNION ALL
SELECT region_ons, quarter, measure, 'too low', figure, before, after FROM beside
WHERE figure < before / 2 AND figure < after / 2
UNION ALL
SELECT region_ons, quarter, measure, 'fast above all', figure, before, after FROM beside WHERE figure > devices
"""


def vehicles_per_head_sql(vehicle_history_sql: str, charger_history_sql: str, rates_sql: str) -> str:
    """SQL of :func:`vehicles_per_head` over statements giving its three inputs."""
    return f"""
WITH v AS (SELECT region_ons, CAST(date_trunc('quarter', quarter) AS DATE) AS quarter, sum(vehicles) AS vehicles
           FROM ({vehicle_history_sql}) GROUP BY ALL),
p AS (SELECT h.region_ons, CAST(date_trunc('quarter', h.quarter) AS DATE) AS quarter,
             max(100000 * h.all_chargers / r.all_chargers) AS people
      FROM ({charger_history_sql}) h JOIN ({rates_sql}) r
        ON r.release_id = h.release_id AND r.region_ons = h.region_ons AND r.quarter = h.quarter
      WHERE h.all_chargers <> 0 AND r.all_chargers <> 0 GROUP BY ALL)
SELECT v.region_ons, v.quarter, vehicles, people, 1000 * vehicles / people AS vehicles_per_1000
FROM v JOIN p ON p.region_ons = v.region_ons AND p.quarter = v.quarter WHERE vehicles IS NOT NULL
"""

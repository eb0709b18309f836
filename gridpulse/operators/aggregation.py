"""Monthly aggregation of facts into per-unit indicators.

``unit_months`` is the input of all detection: outage volumes, customer-hours,
the month's denominator, approximate DEC and FEC, coverage flags and the share
of customer-hours caused by the month's largest outages.

Customer-hours are summed as the exact integer ``affected * duration_min`` and
divided by 60 once, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import join_null_safe
from gridpulse.settings import DEFAULT, Settings

def _impact_minutes():
    return F.col("affected").cast("long") * F.col("duration_min").cast("long")


def month_sums(facts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per unit-month: events, affected, customer-minutes, and those of its largest outages.

    Excluded outages count. A month's sums depend on its own facts only, so a load
    renews those of the periods that it touches. The rank filter is planned as a window group limit, so every map task
    ships at most ``k`` rows per unit-month before the shuffle; the total is a
    separate map-side combined sum.
    """
    k = settings.concentration_top_k
    imp = facts.select("unit_id", "period", F.col("affected").cast("long").alias("affected"), _impact_minutes().alias("_imp"))
    w = Window.partitionBy("unit_id", "period").orderBy(F.col("_imp").desc_nulls_last())
    top = (
        imp.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .groupBy("unit_id", "period")
        .agg(F.sum("_imp").alias("top_minutes"))
    )
    sums = imp.groupBy("unit_id", "period").agg(
        F.count(F.lit(1)).cast("int").alias("events"), F.sum("affected").alias("affected"), F.sum("_imp").alias("minutes")
    )
    return join_null_safe(sums, top, ["unit_id", "period"], "left")


def _top_share() -> Column:
    return F.when(F.col("minutes") != 0, F.coalesce(F.col("top_minutes"), F.lit(0)) / F.col("minutes"))


def top_concentration(facts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Share of each unit-month's customer-hours from its largest outages."""
    share = _top_share()
    return month_sums(facts, settings).select(
        "unit_id", "period",
        (F.col("minutes") / F.lit(60.0)).alias("total"),
        (F.coalesce(F.col("top_minutes"), F.lit(0)) / F.lit(60.0)).alias("top5"),
        share.alias("share"),
        (share >= F.lit(settings.concentration_threshold)).alias("concentrated"),
    )


def period_coverage(volumes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per period: unit-months, the fullest period's count, share and the covered flag."""
    per = volumes.groupBy("period").agg(F.count(F.lit(1)).alias("units"))
    w = Window.partitionBy()  # one row per period: bounded by the calendar
    out = per.withColumn("max_units", F.max("units").over(w))
    return out.select(
        F.col("period").cast("int"), "units", "max_units",
        (F.col("units") / F.col("max_units")).alias("share"),
        (F.col("units") >= F.lit(settings.period_coverage_share) * F.col("max_units")).alias("covered"),
    )


def utility_coverage(owned: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per utility-month: unit-months, the utility's typical (median) count, covered flag."""
    per = owned.groupBy("utility_id", "period").agg(F.count(F.lit(1)).alias("units"))
    w = Window.partitionBy("utility_id")  # at most one row per period per utility
    out = per.withColumn("typical", F.percentile(F.col("units"), F.lit(0.5)).over(w))
    return out.select(
        "utility_id", F.col("period").cast("int"), "units", F.col("typical").cast("double"),
        (F.col("units") >= F.lit(settings.utility_coverage_share) * F.col("typical")).alias("covered"),
    )


def unit_months(sums: DataFrame, units: DataFrame, denominators: DataFrame,
                settings: Settings = DEFAULT) -> DataFrame:
    """The unit-month table from ``month_sums``: volumes, denominator, indicators, coverage, concentration."""
    vol = sums.select(
        "unit_id", "period", "events", "affected",
        (F.col("minutes") / F.lit(60.0)).alias("customer_hours"), _top_share().alias("top5_share"),
    )
    owned = vol.join(units.select("unit_id", "utility_id"), on="unit_id", how="left")
    pc = period_coverage(vol, settings).select("period", F.col("covered").alias("period_covered"))
    uc = utility_coverage(owned, settings).select("utility_id", "period", F.col("covered").alias("utility_covered"))
    den = denominators.select("unit_id", "period", "active", "denominator_outlier")
    j = (
        owned.join(den, on=["unit_id", "period"], how="left")
        .join(pc, on="period", how="left")
        .join(uc, on=["utility_id", "period"], how="left")
    )
    outlier = F.coalesce(F.col("denominator_outlier"), F.lit(False))
    usable = (F.col("active") > 0) & ~outlier
    return j.select(
        "unit_id", F.col("period").cast("int"), "utility_id", "events", "affected", "customer_hours",
        "active", outlier.alias("denominator_outlier"),
        F.when(usable, F.col("customer_hours") / F.col("active")).alias("dec_approx"),
        F.when(usable, F.col("affected") / F.col("active")).alias("fec_approx"),
        F.coalesce(F.col("period_covered"), F.lit(False)).alias("period_covered"),
        F.coalesce(F.col("utility_covered"), F.lit(False)).alias("utility_covered"),
        "top5_share",
    )


def unit_month_summary(um: DataFrame) -> DataFrame:
    """One-row health summary of the unit-month table."""
    return um.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("period_covered") | ~F.col("utility_covered")).alias("uncovered"),
        F.count_if(F.col("denominator_outlier")).alias("outliers"),
        F.count_if(F.col("dec_approx").isNull()).alias("without_indicator"),
        F.count_distinct("unit_id").alias("units"),
        F.count_distinct("period").alias("periods"),
    )

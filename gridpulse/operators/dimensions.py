"""Dimensions and denominators derived from cleaned outage rows.

Utilities, units and municipalities describe who reported what; monthly
denominators give the customers served by each unit and month (the mode of
the reported values) and flag months far from the unit's yearly median;
level shifts record lasting changes in that count.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import mode_larger, period_year
from gridpulse.settings import DEFAULT, Settings


def utilities(clean: DataFrame) -> DataFrame:
    """Per utility the greatest acronym and the greatest name, taken independently."""
    return (
        clean.filter(F.col("utility_id").isNotNull())
        .groupBy("utility_id")
        .agg(F.max("utility_code").alias("utility_code"), F.max("utility_name").alias("utility_name"))
    )


def merge_utilities(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Greatest acronym and name over every file loaded so far."""
    return utilities(current.select("utility_id", "utility_code", "utility_name").unionByName(incoming))


def ownership_conflicts(clean: DataFrame) -> DataFrame:
    """Units found under two or more distinct utilities within one file.

    Rows without a unit id name no unit, so they cannot conflict.
    """
    pairs = (
        clean.filter(F.col("utility_id").isNotNull() & F.col("unit_id").isNotNull())
        .select("source_file", "unit_id", "utility_id")
        .distinct()
    )
    return (
        pairs.groupBy("source_file", "unit_id")
        .agg(
            F.count(F.lit(1)).alias("utilities"),
            F.sort_array(F.collect_list("utility_id")).alias("utility_ids"),
        )
        .filter(F.col("utilities") >= 2)
    )


def units(clean: DataFrame) -> DataFrame:
    """Per unit the greatest utility id and the greatest name."""
    return (
        clean.filter(F.col("unit_id").isNotNull())
        .groupBy("unit_id")
        .agg(F.max("utility_id").alias("utility_id"), F.max("unit_name").alias("unit_name"))
    )


def state_of(code_col, settings: Settings = DEFAULT):
    """Two-letter state of a municipality code, NULL for an unknown prefix."""
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in sorted(settings.states.items())))
    return F.element_at(lookup, F.floor(code_col / 100000).cast("int"))


def municipalities(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct valid municipality codes with their state (NULL if unknown)."""
    codes = clean.filter(F.col("municipality").isNotNull()).select("municipality").distinct()
    return codes.select(F.col("municipality").cast("int"), state_of(F.col("municipality"), settings).alias("state"))


def monthly_denominators(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Customers served per unit-month (mode, ties to the larger) and its outlier flag.

    The yearly median is taken over the unit's monthly values of the same
    calendar year in this input; groups hold at most 12 rows.
    """
    rows = clean.filter(F.col("unit_id").isNotNull() & F.col("period").isNotNull())
    modes = mode_larger(rows, ["unit_id", "period"], "active", "active")
    w = Window.partitionBy("unit_id", period_year("period"))
    m = F.percentile(F.col("active"), F.lit(0.5)).over(w)
    f = settings.outlier_factor
    flagged = modes.withColumn("_m", m)
    outlier = (F.col("_m") > 0) & ((F.col("active") > F.lit(f) * F.col("_m")) | (F.lit(f) * F.col("active") < F.col("_m")))
    return flagged.select(
        "unit_id", F.col("period").cast("int"), F.col("active").cast("int"),
        F.coalesce(outlier, F.lit(False)).alias("denominator_outlier"),
    )


def level_shifts(denominators: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lasting changes in a unit's customers within a calendar year.

    The candidate is the first month after the year's last outlier month.
    A shift needs enough months on both sides, positive medians, and the
    larger median over ``shift_factor`` times the smaller. Windows and the
    final aggregation share one partitioning by (unit, year).
    """
    y = denominators.withColumn("_year", period_year("period"))
    w = Window.partitionBy("unit_id", "_year")
    last_outlier = F.max(F.when(F.col("denominator_outlier"), F.col("period"))).over(w)
    y = y.withColumn("_last_outlier", last_outlier)
    cand = F.min(F.when(~F.col("denominator_outlier") & (F.col("period") > F.col("_last_outlier")), F.col("period"))).over(w)
    y = y.withColumn("_cand", cand).filter(F.col("_cand").isNotNull())
    before = F.col("period") < F.col("_cand")
    after = F.col("period") >= F.col("_cand")
    sides = y.groupBy("unit_id", "_year", "_cand").agg(
        F.count_if(before).alias("_n_before"),
        F.count_if(after).alias("_n_after"),
        F.percentile(F.when(before, F.col("active")), F.lit(0.5)).alias("median_before"),
        F.percentile(F.when(after, F.col("active")), F.lit(0.5)).alias("median_after"),
    )
    k = settings.shift_min_months
    hi = F.greatest("median_before", "median_after")
    lo = F.least("median_before", "median_after")
    ok = (
        (F.col("_n_before") >= k) & (F.col("_n_after") >= k)
        & (F.col("median_before") > 0) & (F.col("median_after") > 0)
        & (hi > F.lit(settings.shift_factor) * lo)
    )
    return sides.filter(ok).select(
        "unit_id",
        F.col("_cand").cast("int").alias("period"),
        F.col("median_before").cast("double"),
        F.col("median_after").cast("double"),
        F.format_string(
            "customers served move from %.0f to %.0f from this period on",
            F.col("median_before"), F.col("median_after"),
        ).alias("note"),
    )


def last_submission(unit_months: DataFrame) -> DataFrame:
    """Latest period with data for each utility (owner of the unit-months)."""
    return unit_months.groupBy("utility_id").agg(F.max("period").cast("int").alias("last_submission"))


def utility_dimension(utils: DataFrame, unit_months: DataFrame) -> DataFrame:
    """Utilities with display names and the latest period they reported."""
    return utils.select("utility_id", "utility_code", "utility_name").join(
        last_submission(unit_months), on="utility_id", how="left"
    )

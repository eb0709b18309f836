"""Anomaly detection: each unit against its own deseasonalised history.

For every evaluated month the pooled seasonal index rescales all earlier history, so a
baseline is not a rolling window. A unit's months are gathered once, in an array with at most
one entry per month on record, from which every target month takes what it needs. One plan
so evaluates any number of months, and moves each unit-month once.

Tables that are broadcast here are bounded by the calendar: the target months with their
seasonal factors, and the value ranges that hold their medians.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import join_null_safe, period_month, period_year, round_half_up
from gridpulse.functions.quantiles import array_quantile
from gridpulse.settings import ALERT_SEVERITIES, DEFAULT, Settings

def known_periods(um: DataFrame) -> DataFrame:
    """Distinct reporting months with the count of known months before each.

    One row per month present anywhere in the data, so the table is bounded
    by the calendar and safe to broadcast.
    """
    kp = um.where("period is not null").select("period").distinct()
    w = Window.orderBy("period")  # bounded: one row per reporting month
    return kp.select(F.col("period").cast("int"), (F.row_number().over(w) - 1).cast("int").alias("known_before"))


def latest_year(um: DataFrame) -> int | None:
    """The year of the latest reporting month."""
    last = um.agg(F.max("period")).first()[0]
    return None if last is None else last // 12


def target_periods(um: DataFrame, year: int | None, settings: Settings = DEFAULT) -> DataFrame:
    """Months to evaluate.

    With a year: its known months having at least ``min_earlier_periods``
    known months strictly earlier. Without: the latest month covered anywhere.
    """
    if year is not None:
        kp = known_periods(um)
        picked = kp.filter((period_year("period") == year) & (F.col("known_before") >= settings.min_earlier_periods))
    else:
        picked = um.filter(F.col("period_covered")).agg(F.max("period").cast("int").alias("period")).filter(
            F.col("period").isNotNull()
        )
    return picked.select("period", period_year("period").alias("year"), period_month("period").alias("month"))


def targets_of_years(um: DataFrame, years: list[int], settings: Settings = DEFAULT) -> DataFrame:
    """Target months of several years at once."""
    kp = known_periods(um)
    return kp.filter(period_year("period").isin(list(years)) & (F.col("known_before") >= settings.min_earlier_periods)).select("period")


def submission_failures(um: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Utility-months, from the utility's first month on, with far fewer units than usual.

    The grid is every known month from the utility's first; a month it skipped
    counts as 0 units.
    """
    per = um.groupBy("utility_id", "period").agg(F.count(F.lit(1)).alias("units"))
    stats = per.groupBy("utility_id").agg(
        F.percentile(F.col("units"), F.lit(0.5)).alias("typical"), F.min("period").alias("_first")
    )
    kp = F.broadcast(known_periods(um).select("period"))
    grid = stats.join(kp, kp["period"] >= stats["_first"], "inner").drop("_first")
    cells = join_null_safe(grid, per, ["utility_id", "period"], "left")
    cells = cells.withColumn("units", F.coalesce(F.col("units"), F.lit(0)).cast("long"))
    return cells.filter(F.col("units") < F.lit(settings.submission_share) * F.col("typical")).select(
        "utility_id", F.col("period").cast("int"), "units", F.col("typical").cast("double")
    )


def _usable() -> Column:
    """Whether a unit-month may serve as history: covered, and with an indicator."""
    return F.coalesce(F.col("period_covered") & F.col("utility_covered") & F.col("dec_approx").isNotNull(), F.lit(False))


VALUE_STEP = 0.01  # relative width of the value ranges in which indicators are counted


def value_counts(um: DataFrame) -> DataFrame:
    """Per reporting month: how many usable indicators lie in each range of values.

    Counts of several months can be added up, so no later step has to read their rows again
    to find the range that holds a median.
    """
    return um.where(_usable()).groupBy("period", _value_range("dec_approx").alias("range")).agg(F.count(F.lit(1)).alias("rows"))


def _value_range(value: str) -> Column:
    """The number of a value's range; greater values have greater numbers."""
    size = F.floor(F.log(F.abs(value)) / math.log1p(VALUE_STEP)).cast("int") + 2**20
    return F.when(F.col(value) > 0, size).when(F.col(value) < 0, -size).otherwise(0)


def seasonal_index(um: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target month and calendar month: pooled median DEC over the overall median.

    History is strictly before the target, covered and with an indicator. The factor is NULL
    when the overall median is 0. Counts by value range tell where each median lies; only
    the rows of those ranges are then compared with each other. Medians are exact and equal
    ``percentile``, but no task ever holds the history of all units.
    """
    t = F.broadcast(targets.select(F.col("period").cast("int").alias("t")).distinct())
    scope = F.explode(F.array(F.lit(0), period_month("period"))).alias("month")  # 0 stands for all months
    counts = value_counts(um).join(t, F.col("period") < F.col("t")).select("t", scope, "range", "rows")
    counts = counts.groupBy("t", "month", "range").agg(F.sum("rows").alias("rows"))
    group = Window.partitionBy("t", "month")
    lower = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumns({"n": F.sum("rows").over(group), "before": F.coalesce(F.sum("rows").over(lower), F.lit(0))})
    # the median lies between the rows of these two ranks, which may be one
    first, second = F.expr("(n - 1) div 2"), F.expr("n div 2")
    held = counts.where((F.col("before") <= second) & (first < F.col("before") + F.col("rows"))).drop("rows")

    values = um.where(_usable()).select("period", _value_range("dec_approx").alias("range"), F.col("dec_approx").alias("value"))
    near = (F.col("period") < F.col("t")) & ((F.col("month") == 0) | (F.col("month") == period_month("period")))
    values = values.join(F.broadcast(held), "range").where(near)  # two ranges at most for each of 13 medians of a target
    values = values.groupBy("t", "month", "n", "before", "value").agg(F.count(F.lit(1)).alias("rows"))
    last = F.col("before") + F.sum("rows").over(Window.partitionBy("t", "month", "before").orderBy("value"))
    medians = values.withColumn("last", last).groupBy("t", "month").agg(
        F.min(F.when(F.col("last") > first, F.col("value"))).alias("low"), F.min(F.when(F.col("last") > second, F.col("value"))).alias("high")
    )
    medians = medians.withColumn("median", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.col("low") * 0.5 + F.col("high") * 0.5))
    overall = F.max(F.when(F.col("month") == 0, F.col("median"))).over(Window.partitionBy("t"))
    factor = F.when(F.col("overall") != 0, F.col("median") / F.col("overall"))
    return medians.withColumn("overall", overall).where("month > 0").select(F.col("t").alias("period"), "month", factor.alias("factor"))


BASELINE = ["dec_approx", "denominator_outlier"]
OBSERVED = ["utility_id", "dec_approx", "affected", "active", "events", "period_covered", "utility_covered", "denominator_outlier", "top5_share"]


def _histories(um: DataFrame, targets: DataFrame, index: DataFrame | None = None, owners: DataFrame | None = None,
               failures: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """One row per target month ``t`` and unit that reported at ``t`` or before.

    A unit's months are brought together once, as one array of at most a row per month on
    record, and every target looks at the part of it that lies before. ``past`` holds that part
    and ``now`` the unit's row at ``t``. ``factors`` are the seasonal factors at ``t`` by calendar
    month, ``known`` all months on record, and ``failed`` the months in which the unit's utility
    (of ``owners``, else of its rows) failed to submit. Months hold the columns in ``carry``. A missing unit id counts as one unit.
    """
    month = F.struct(F.col("period").cast("int").alias("period"), _usable().alias("usable"), *carry)
    units = um.where("period is not null").groupBy("unit_id").agg(
        F.array_sort(F.collect_list(month)).alias("months"), F.first("utility_id", ignorenulls=True).alias("owner")
    )
    if owners is not None:
        units = units.drop("owner").join(owners.select("unit_id", F.col("utility_id").alias("owner")), "unit_id", "left")
    if failures is not None:
        failed = failures.groupBy(F.col("utility_id").alias("owner")).agg(F.collect_set("period").alias("failed"))
        units = units.join(failed, "owner", "left").withColumn("failed", F.coalesce("failed", F.array().cast("array<int>")))
    calendar = targets.select(F.col("period").cast("int").alias("t")).distinct()
    if index is not None:
        factors = index.where(F.col("factor") != 0).groupBy(F.col("period").alias("t")).agg(F.map_from_entries(F.collect_list(F.struct("month", "factor"))).alias("factors"))
        calendar = calendar.join(factors, "t", "left")
    if failures is not None:
        calendar = calendar.crossJoin(um.agg(F.collect_set(F.col("period").cast("int")).alias("known")))  # one row
    both = units.join(F.broadcast(calendar), F.col("months")[0]["period"] <= F.col("t"))
    return both.withColumns({
        "past": F.filter("months", lambda m: m["period"] < F.col("t")),
        "now": F.get(F.filter("months", lambda m: m["period"] == F.col("t")), F.lit(0)),
    }).drop("months")


def _with_norms(histories: DataFrame) -> DataFrame:
    """Add ``norms``, a unit's past deseasonalised DEC in ascending order; NULL without a past month."""
    factor = lambda m: F.col("factors")[period_month(m["period"])]
    counts = lambda m: m["usable"] & ~m["denominator_outlier"] & factor(m).isNotNull()
    norms = F.array_sort(F.transform(F.filter("past", counts), lambda m: m["dec_approx"] / factor(m)))
    return histories.withColumn("norms", F.when(F.size("past") > 0, norms))


def _with_baseline(histories: DataFrame) -> DataFrame:
    """Add count and quartiles of a unit's past deseasonalised DEC; all NULL without such a month."""
    points = F.size("norms")
    return _with_norms(histories).withColumns({
        "points": F.when(points > 0, points), "q1": array_quantile("norms", 0.25), "median": array_quantile("norms", 0.5), "q3": array_quantile("norms", 0.75),
    }).withColumn("iqr", F.col("q3") - F.col("q1")).drop("norms")


def past_indicators(um: DataFrame, targets: DataFrame, index: DataFrame) -> DataFrame:
    """Per target month and unit: the values behind its baseline, in ascending order as ``norms``."""
    found = _with_norms(_histories(um, targets, index, carry=BASELINE))
    return found.where(F.size("norms") > 0).select(F.col("t").alias("period"), "unit_id", "norms")


def unit_baselines(um: DataFrame, targets: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Per target month and unit: count and quartiles of past deseasonalised DEC.

    Months that are denominator outliers or have no usable factor (NULL or 0) are left out.
    """
    found = _with_baseline(_histories(um, targets, seasonal_index(um, targets) if index is None else index, carry=BASELINE))
    return found.where("points is not null").select(F.col("t").alias("period"), "unit_id", "points", "median", "q1", "q3", "iqr")


def _with_gaps(histories: DataFrame) -> DataFrame:
    """Add how many months are missing from a unit's history; NULL for a unit without any.

    The window is every known month from the unit's first up to the one before the target.
    ``submission_gaps`` are those where the unit's utility failed; ``unit_gaps`` are those where
    it did not and the unit has no row.
    """
    window = F.filter("known", lambda p: (p >= F.col("past")[0]["period"]) & (p < F.col("t")))
    own = F.array_except(F.array_except("window", "failed"), F.transform("past", lambda m: m["period"]))
    return histories.withColumn("window", F.when(F.size("past") > 0, window)).withColumns({
        "submission_gaps": F.when(F.col("window").isNotNull(), F.size(F.array_intersect("window", "failed"))),
        "unit_gaps": F.when(F.col("window").isNotNull(), F.size(own)),
    }).drop("window")


def history_gaps(um: DataFrame, targets: DataFrame, failures: DataFrame | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Per target month and unit: months missing from the unit's history, of its utility's making or its own."""
    found = _with_gaps(_histories(um, targets, failures=submission_failures(um, settings) if failures is None else failures))
    return found.where("submission_gaps is not null").select(F.col("t").alias("period"), "unit_id", "submission_gaps", "unit_gaps")


def _with_absence(histories: DataFrame, settings: Settings) -> DataFrame:
    """Add ``absence_reason`` and ``last_seen`` to units that reported regularly but are missing; NULL for others."""
    recent = F.filter("past", lambda m: m["period"] >= F.col("t") - settings.expected_window)
    absent = F.col("now").isNull() & (F.size(recent) >= settings.expected_min_present)
    last = F.element_at("past", -1)["period"]
    reason = (
        F.when(F.array_contains("failed", F.col("t")), "utility_absent")
        .when(F.col("t") - last >= settings.retired_after, "unit_retired")
        .otherwise("unit_quiet")
    )
    return histories.withColumns({"absence_reason": F.when(absent, reason), "last_seen": F.when(absent, last)})


def absent_units(um: DataFrame, units: DataFrame, targets: DataFrame, failures: DataFrame | None = None,
                 settings: Settings = DEFAULT) -> DataFrame:
    """Units regular over the past year but missing at ``t``, with the likely reason."""
    fails = submission_failures(um, settings) if failures is None else failures
    found = _with_absence(_histories(um, targets, owners=units, failures=fails), settings).where("absence_reason is not null")
    return found.select(F.col("t").alias("period"), "unit_id", F.col("owner").alias("utility_id"), "last_seen", F.col("absence_reason").alias("reason"))


def severity_of(norm: Column, median: Column, q3: Column, iqr: Column, settings: Settings = DEFAULT) -> Column:
    """How far a deseasonalised DEC lies outside of its unit's baseline."""
    return (
        F.when(norm > q3 + F.lit(settings.high_iqr) * iqr, F.lit("high"))
        .when(norm > q3 + F.lit(settings.moderate_iqr) * iqr, F.lit("moderate"))
        .when(norm < F.lit(settings.drop_ratio) * median, F.lit("drop"))
        .otherwise(F.lit("normal"))
    )


def detect(um: DataFrame, units: DataFrame, shifts: DataFrame, targets: DataFrame, settings: Settings = DEFAULT,
           index: DataFrame | None = None) -> DataFrame:
    """Classify every present or expected unit in each target month.

    Units that reported at the target month have its observations; expected but missing ones
    are ``absent``, with NULL observations. Both carry baselines, gaps, level shifts and the
    saturation of their utility's fleet.
    """
    s = settings
    index = seasonal_index(um, targets) if index is None else index
    rows = _histories(um, targets, index, units, submission_failures(um, settings), carry=OBSERVED)
    rows = _with_absence(rows, settings).where("now is not null or absence_reason is not null")
    rows = _with_gaps(_with_baseline(rows))
    first_shift = shifts.groupBy("unit_id").agg(F.min("period").alias("first_shift"))
    factor = F.col("factors")[period_month("t")]
    rows = rows.join(first_shift, "unit_id", "left").select(
        "t", "unit_id", F.when(F.col("now").isNull(), F.col("owner")).otherwise(F.col("now.utility_id")).alias("utility_id"),
        "absence_reason", "last_seen", *[f"now.{c}" for c in OBSERVED[1:]], (F.col("now.dec_approx") / factor).alias("dec_norm"),
        "points", "median", "q1", "q3", "iqr", "submission_gaps", "unit_gaps", "first_shift",
    )
    status = (
        F.when(F.col("absence_reason").isNotNull(), F.lit("absent"))
        .when(F.col("unit_id") == 0, F.lit("invalid_unit"))
        .when(~F.col("period_covered") | ~F.col("utility_covered"), F.lit("low_coverage"))
        .when(F.col("denominator_outlier"), F.lit("outlier"))
        .when(F.col("dec_approx").isNull() | (F.col("active") < s.min_active), F.lit("bad_denominator"))
        .when(F.coalesce(F.col("points"), F.lit(0)) < s.min_baseline_points, F.lit("no_baseline"))
        .otherwise(F.lit("evaluated"))
    )
    rows = rows.withColumn("status", status)
    norm, q3, iqr, med = F.col("dec_norm"), F.col("q3"), F.col("iqr"), F.col("median")
    severity = F.when(F.col("status") == "evaluated", severity_of(norm, med, q3, iqr, s))
    rows = rows.withColumn("severity", severity)
    is_alert = F.col("severity").isin(*ALERT_SEVERITIES)
    # a window, as a join with the sums would classify all units twice; a fleet has one row per unit
    fleet = Window.partitionBy("t", "utility_id")
    evaluated = F.count_if(F.col("status") == "evaluated").over(fleet)
    rows = rows.withColumns({"_evaluated": F.when(F.col("utility_id").isNotNull(), evaluated), "_alerts": F.count_if(is_alert).over(fleet)})
    return rows.select(
        F.col("t").cast("int").alias("period"), "unit_id", "utility_id", "status", "severity",
        "absence_reason", "last_seen", "dec_approx", "dec_norm", "affected", "active", "events",
        F.col("points").alias("baseline_points"), F.col("median").alias("baseline_median"),
        F.col("q1").alias("baseline_q1"), F.col("q3").alias("baseline_q3"), F.col("iqr").alias("baseline_iqr"),
        (q3 + F.lit(s.moderate_iqr) * iqr).alias("alert_limit"),
        F.when(iqr > 0, (norm - med) / iqr).alias("deviation_iqr"),
        "submission_gaps", "unit_gaps",
        F.when(F.col("_evaluated") > 0, F.col("_alerts") / F.col("_evaluated")).alias("fleet_saturation"),
        F.coalesce(F.col("first_shift") <= F.col("t"), F.lit(False)).alias("reconfigured"),
        (F.coalesce(F.col("submission_gaps"), F.lit(0)) >= 1).alias("gappy_baseline"),
        (F.col("top5_share") >= F.lit(s.concentration_threshold)).alias("concentrated"),
    )


def fleet_saturation(det: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per month and utility: evaluated units, alerts, saturation and regional flag."""
    agg = det.groupBy("period", "utility_id").agg(
        F.count_if(F.col("status") == "evaluated").alias("evaluated"),
        F.count_if(F.col("severity").isin(*ALERT_SEVERITIES)).alias("alerts"),
    )
    sat = F.when(F.col("evaluated") > 0, F.col("alerts") / F.col("evaluated"))
    return agg.select(
        "period", "utility_id", "evaluated", "alerts", sat.alias("saturation"),
        F.coalesce(
            (round_half_up(sat, 4) >= settings.regional_saturation) & (F.col("evaluated") >= settings.regional_min_fleet),
            F.lit(False),
        ).alias("regional_event"),
    )


def reconfigured_units(det: DataFrame, shifts: DataFrame) -> DataFrame:
    """Detection rows whose unit had a level shift at or before the row's month."""
    first = shifts.groupBy("unit_id").agg(F.min("period").cast("int").alias("first_shift"))
    return (
        det.select("period", "unit_id")
        .join(first, on="unit_id", how="inner")
        .filter(F.col("first_shift") <= F.col("period"))
        .select("period", "unit_id", "first_shift")
    )

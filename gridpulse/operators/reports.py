"""Reports over stored detections: the investigation queue, the monthly
bulletin and its parts, utility rankings and the per-unit drill-down.

Inputs are the detection rows of the month (one row per unit), the unit-month
table, the seasonal index and, for the drill-down only, the facts of the
month (read with partition pruning on ``period``). Sorted lists inside a
record are bounded by a unit's months, a page, or a utility's units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import join_null_safe, period_label, period_month, round_half_up
from gridpulse.functions.positions import with_positions
from gridpulse.operators.detection import fleet_saturation
from gridpulse.settings import ALERT_SEVERITIES, DEFAULT, SEVERITIES, STATUSES, Settings

class NoDetectionsError(ValueError):
    """The requested month has no detections."""


# ----------------------------------------------------------------- context

def current_detections(detections: DataFrame) -> DataFrame:
    """For each month, the rows of the greatest run id that has rows for it."""
    latest = detections.groupBy("period").agg(F.max("run_id").alias("run_id"))
    return detections.join(F.broadcast(latest), on=["period", "run_id"], how="left_semi")


def detected_periods(det: DataFrame) -> DataFrame:
    """Detected months newest first, each with the directly preceding month if detected."""
    p = det.select("period").distinct()
    prev = p.select(F.col("period").alias("previous"))
    j = p.join(F.broadcast(prev), F.col("previous") == F.col("period") - 1, "left")
    w = Window.orderBy(F.col("period").desc())  # one row per month
    return j.select(
        F.row_number().over(w).cast("int").alias("position"), "period", F.col("previous").cast("int"),
        (F.col("period") == F.max("period").over(Window.partitionBy())).alias("default_period"),
    )


def report_period(det: DataFrame) -> int:
    """The month that reports show by default: the latest one in which units could be evaluated.

    A month that has just begun is detected too, but all its rows lack coverage. If no month has
    evaluated units, it is the latest detected one.
    """
    r = det.agg(F.max(F.when(F.col("status") == "evaluated", F.col("period"))).alias("evaluated"), F.max("period").alias("last")).first()
    if r["last"] is None:
        raise NoDetectionsError("no month has been detected yet")
    return r["last"] if r["evaluated"] is None else r["evaluated"]


def at_period(det: DataFrame, t: int, require: bool = True) -> DataFrame:
    rows = det.filter(F.col("period") == int(t))
    if require and not rows.take(1):
        raise NoDetectionsError(f"no detections for period {t}")
    return rows


# ----------------------------------------------------------------- queue

def _tax_id(c):
    s = c.cast("string")
    return F.when(F.length(s) <= 14, F.lpad(s, 14, "0")).otherwise(s)


def absence_note(reason, last_seen):
    text = (
        F.when(reason == "utility_absent", F.lit("the utility sent no data for this month"))
        .when(reason == "unit_retired", F.lit("the unit seems retired"))
        .otherwise(F.lit("the unit reported nothing this month"))
    )
    return F.when(
        reason.isNotNull(),
        F.format_string("Absent: %s; last reported in %s.", text, period_label(last_seen)),
    )


def queue_rows(det: DataFrame, severities=None, statuses=None, utility=None, unit=None,
               settings: Settings = DEFAULT) -> DataFrame:
    """Queue rows of one month or several, with display annotations and extra keys.

    A month's fleet size is counted over its rows before any filter. Positions count
    within the month by affected descending (NULLs last), then unit id; ``total`` is the
    month's number of rows that pass the filters.
    """
    fleet = det.groupBy("period", "utility_id").agg(F.count_if(F.col("status") == "evaluated").alias("fleet_evaluated"))
    rows = det.join(fleet, on=["period", "utility_id"], how="left")
    if severities:
        rows = rows.filter(F.col("severity").isin(*severities))
    if statuses:
        rows = rows.filter(F.col("status").isin(*statuses))
    if utility is not None:
        rows = rows.filter(F.col("utility_id") == utility)
    if unit is not None:
        rows = rows.filter(F.col("unit_id") == unit)
    rows = with_positions(rows, [F.col("affected").desc_nulls_last(), F.col("unit_id").asc_nulls_last()], ["period"], total="total")
    regional = F.coalesce(
        (round_half_up("fleet_saturation", 4) >= settings.regional_saturation)
        & (F.col("fleet_evaluated") >= settings.regional_min_fleet),
        F.lit(False),
    )
    return rows.select(
        F.col("position").cast("int"), "total", "unit_id", "utility_id",
        _tax_id(F.col("utility_id")).alias("utility_tax_id"), "status", "severity", "affected",
        "dec_norm", "alert_limit", "deviation_iqr", "fleet_evaluated", "fleet_saturation",
        regional.alias("regional_event"), "absence_reason", "last_seen",
        absence_note(F.col("absence_reason"), F.col("last_seen")).alias("absence_note"),
        "period", "active", "events", "dec_approx", "baseline_median", "baseline_iqr",
    )


def page(rows: DataFrame, page_no: int | None, size: int | None, settings: Settings = DEFAULT) -> DataFrame:
    if page_no is None:
        return rows
    size = size or settings.page_size_default
    if not (1 <= size <= settings.page_size_max and 1 <= page_no <= settings.page_max):
        raise ValueError("page must be 1-10000 and size 1-200")
    lo = (page_no - 1) * size + 1
    return rows.filter(F.col("position").between(lo, lo + size - 1))


def investigation_queue(det_t: DataFrame, severities=None, statuses=None, utility=None, unit=None,
                        page_no: int | None = None, size: int | None = None,
                        settings: Settings = DEFAULT) -> DataFrame:
    """The display queue of one month, optionally filtered and paged.

    A page also tells the ``total`` of rows that pass the filters.
    """
    rows = page(queue_rows(det_t, severities, statuses, utility, unit, settings), page_no, size, settings)
    total = [] if page_no is None else ["total"]
    return rows.select(
        "position", "unit_id", "utility_tax_id", "status", "severity", "affected",
        round_half_up("dec_norm", 2).alias("dec_norm"), round_half_up("alert_limit", 2).alias("alert_limit"),
        round_half_up("deviation_iqr", 1).alias("deviation_iqr"), "fleet_evaluated", "regional_event",
        "absence_note", *total,
    )


def queue_by_utility(page_rows: DataFrame) -> DataFrame:
    """Groups one page of queue rows by utility, most alerts first."""
    g = page_rows.groupBy("utility_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.max(round_half_up("fleet_saturation", 4)).alias("saturation"),
        F.max(F.col("regional_event").cast("int")).cast("boolean").alias("regional_event"),
        F.min("position").alias("first_position"),
        F.sort_array(F.collect_list(F.struct("position", "unit_id"))).getField("unit_id").alias("unit_ids"),
    )
    w = Window.orderBy(F.col("alerts").desc(), F.col("first_position").asc())
    return g.select(
        F.row_number().over(w).cast("int").alias("group_position"), "utility_id", "alerts", "saturation",
        "regional_event", F.col("first_position").cast("int"), "unit_ids",
    )


def queue_blocks(alert_rows: DataFrame) -> DataFrame:
    """Regional-event utilities collapse into one block; blocks and single rows rank by affected."""
    key_unit = F.when(~F.col("regional_event"), F.col("unit_id"))
    g = alert_rows.groupBy("utility_id", key_unit.alias("unit_id")).agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("severity") == "high").alias("high"),
        F.count_if(F.col("severity") == "moderate").alias("moderate"),
        F.sum("affected").alias("affected"),
    )
    w = Window.orderBy(F.col("affected").desc_nulls_last(), F.col("utility_id").asc_nulls_last(),
                       F.col("unit_id").asc_nulls_first())
    return g.select(F.row_number().over(w).cast("int").alias("position"), "utility_id", "unit_id",
                    "units", "high", "moderate", "affected")


def absence_groups(absent_rows: DataFrame) -> DataFrame:
    """Absent units by utility and reason, largest group first."""
    g = absent_rows.groupBy("utility_id", "absence_reason").agg(
        F.count(F.lit(1)).alias("units"),
        F.min_by("unit_id", "position").alias("first_unit"),
        F.min_by("absence_note", "position").alias("note"),
        F.sort_array(F.collect_list(F.struct("position", "unit_id"))).getField("unit_id").alias("unit_ids"),
    )
    w = Window.orderBy(F.col("units").desc(), F.col("utility_id").asc_nulls_last(), F.col("absence_reason").asc_nulls_last())
    return g.select(F.row_number().over(w).cast("int").alias("position"), "utility_id", "absence_reason",
                    "units", "first_unit", "note", "unit_ids")


# ----------------------------------------------------------------- bulletin parts

def status_counts(det_t: DataFrame) -> DataFrame:
    """Counts by status and severity with zero-filled margins, plus each severity's share."""
    aggs = [F.count_if(F.col("status") == s).alias(f"status_{s}") for s in STATUSES]
    aggs += [F.count_if(F.col("severity") == s).alias(f"severity_{s}") for s in SEVERITIES]
    aggs.append(F.count(F.lit(1)).alias("total_considered"))
    one = det_t.agg(*aggs)
    names = [f"status_{s}" for s in STATUSES] + [f"severity_{s}" for s in SEVERITIES] + ["total_considered"]
    pairs = ", ".join(f"'{n.split('_', 1)[0]}', '{n.split('_', 1)[1]}', {n}" for n in names)
    long = one.select(F.expr(f"stack({len(names)}, {pairs}) as (kind, value, units)"), F.col("status_evaluated").alias("_ev"))
    share = F.when((F.col("kind") == "severity") & (F.col("_ev") > 0), F.col("units") / F.col("_ev"))
    return long.select("kind", "value", F.col("units").cast("long"), share.alias("share"))


def most_saturated(fleet_t: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The utility with the highest saturation among fleets of 10+ evaluated units."""
    return (
        fleet_t.filter(F.col("evaluated") >= settings.regional_min_fleet)
        .orderBy(F.col("saturation").desc_nulls_last(), F.col("alerts").desc(), F.col("utility_id").asc())
        .limit(1)
        .select(
            "utility_id", "evaluated", "alerts", "saturation",
            F.coalesce(round_half_up("saturation", 4) >= settings.regional_saturation, F.lit(False)).alias("regional_event"),
        )
    )


def absent_utilities(det_t: DataFrame, utility_dim: DataFrame) -> DataFrame:
    """Silent utilities: absent units and the last month each submitted."""
    g = det_t.filter(F.col("absence_reason") == "utility_absent").groupBy("utility_id").agg(
        F.count(F.lit(1)).alias("units")
    )
    j = g.join(utility_dim.select("utility_id", "last_submission"), on="utility_id", how="left")
    w = Window.orderBy(F.col("units").desc(), F.col("utility_id").asc_nulls_last())
    return j.select(F.row_number().over(w).cast("int").alias("position"), "utility_id", "units",
                    F.col("last_submission").cast("int"))


def _alerts(det: DataFrame, t: int) -> DataFrame:
    return det.filter((F.col("period") == t) & F.col("severity").isin(*ALERT_SEVERITIES)).select("unit_id")


def queue_churn(det: DataFrame, t: int) -> DataFrame:
    """Alerts now and before, and units that entered and left the alert list.

    The comparison columns are NULL when the previous month was not detected.
    """
    known = bool(det.filter(F.col("period") == t - 1).take(1))
    now = _alerts(det, t).select("unit_id", F.lit(True).alias("_now"))
    before = _alerts(det, t - 1).select("unit_id", F.lit(True).alias("_before"))
    c = now.join(before, on="unit_id", how="full").agg(
        F.count_if(F.col("_now").isNotNull()).alias("alerts_now"),
        F.count_if(F.col("_before").isNotNull()).alias("_b"),
        F.count_if(F.col("_now").isNotNull() & F.col("_before").isNull()).alias("_entered"),
        F.count_if(F.col("_before").isNotNull() & F.col("_now").isNull()).alias("_left"),
    )
    k = F.lit(known)
    return c.select(
        F.lit(int(t)).alias("period"), "alerts_now",
        F.when(k, F.col("_b")).alias("alerts_before"),
        F.when(k, F.col("alerts_now") - F.col("_b")).alias("change"),
        F.when(k, F.col("_entered")).alias("entered"),
        F.when(k, F.col("_left")).alias("left"),
    )


def escalations(det: DataFrame, t: int, k: int = 5) -> DataFrame:
    """Moderate last month and high this month; the ``k`` with most customers affected."""
    before = det.filter((F.col("period") == t - 1) & (F.col("severity") == "moderate")).select("unit_id")
    now = det.filter((F.col("period") == t) & (F.col("severity") == "high"))
    j = now.join(before, on="unit_id", how="left_semi")
    w = Window.orderBy(F.col("affected").desc_nulls_last(), F.col("unit_id").asc_nulls_last())
    return (
        j.select(F.row_number().over(w).cast("int").alias("position"), "unit_id", "utility_id", "affected", "dec_norm")
        .filter(F.col("position") <= k)
    )


def repeat_alerts(det: DataFrame, t: int, months: int = 3, k: int = 5) -> DataFrame:
    """Units alerting in each of the last ``months`` months; top ``k`` by affected.

    One row with NULL unit and position means unknown (a month of the window
    was not detected) or none.
    """
    window = det.filter(F.col("period").between(t - months + 1, t))
    detected = window.select("period").distinct().count()
    alerting = (
        window.filter(F.col("severity").isin(*ALERT_SEVERITIES))
        .groupBy("unit_id").agg(F.count_distinct("period").alias("_n"))
        .filter(F.col("_n") == months)
    )
    now = det.filter(F.col("period") == t).select("unit_id", "utility_id", "affected")
    cand = now.join(alerting, on="unit_id", how="left_semi").filter(F.lit(detected == months))
    w = Window.orderBy(F.col("affected").desc_nulls_last(), F.col("unit_id").asc_nulls_last())
    top = cand.select(
        F.row_number().over(w).cast("int").alias("position"), "unit_id", "utility_id", "affected",
        F.lit(detected).cast("int").alias("detected_in_window"),
    ).filter(F.col("position") <= k)
    if top.take(1):
        return top
    spark = det.sparkSession
    return spark.createDataFrame(
        [(None, None, None, None, detected)],
        "position int, unit_id bigint, utility_id bigint, affected bigint, detected_in_window int",
    )


# ----------------------------------------------------------------- ranking

def utility_indicators(um: DataFrame, det: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per month and utility: units with an indicator, customers, median DEC/FEC, alerts, saturation.

    ``um`` holds the unit-months to report on.
    """
    g = um.filter(F.col("dec_approx").isNotNull()).groupBy("period", "utility_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(F.col("active").cast("long")).alias("active"),
        F.percentile(F.col("dec_approx"), F.lit(0.5)).alias("median_dec"),
        F.percentile(F.col("fec_approx"), F.lit(0.5)).alias("median_fec"),
    )
    fleet = fleet_saturation(det, settings).select("period", "utility_id", F.col("alerts").alias("_alerts"), "saturation")
    j = g.join(fleet, on=["period", "utility_id"], how="left")
    return j.select("period", "utility_id", "units", "active", "median_dec", "median_fec",
                    F.coalesce(F.col("_alerts"), F.lit(0)).cast("long").alias("alerts"), "saturation")


def paired_yoy_change(um: DataFrame, history: DataFrame) -> DataFrame:
    """Year-on-year change of median DEC over units with an indicator in both months.

    ``um`` holds the unit-months to report on, ``history`` also those of the year before.
    """
    now = um.filter(F.col("dec_approx").isNotNull()).select("period", "unit_id", "utility_id", F.col("dec_approx").alias("_now"))
    old = history.filter(F.col("dec_approx").isNotNull()).select(
        (F.col("period") + 12).alias("period"), "unit_id", F.col("dec_approx").alias("_old"))
    j = now.join(old, on=["period", "unit_id"], how="left")
    paired = F.col("_old").isNotNull()
    g = j.groupBy("period", "utility_id").agg(
        F.count(F.lit(1)).alias("current"),
        F.count_if(paired).alias("paired"),
        F.percentile(F.when(paired, F.col("_now")), F.lit(0.5)).alias("median_now"),
        F.percentile(F.col("_old"), F.lit(0.5)).alias("median_before"),
    )
    overlap = F.col("paired") / F.col("current")
    reason = (
        F.when(overlap < 0.5, F.lit("low_overlap"))
        .when(F.col("median_before").isNull() | (F.col("median_before") <= 0), F.lit("no_base"))
    )
    change = F.when(
        reason.isNull(),
        round_half_up((F.col("median_now") - F.col("median_before")) / F.col("median_before") * 100, 1),
    )
    return g.select(
        "period", "utility_id", "current", "paired", round_half_up(overlap, 3).alias("overlap"),
        "median_now", "median_before", change.alias("change_pct"), reason.alias("reason"),
        (overlap < 0.95).alias("partial"),
    )


def utility_ranking(indicators: DataFrame, yoy: DataFrame, by: str = "dec", limit: int | None = 20,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Utilities of each month worst first by rounded median DEC, median FEC or change; all without a limit."""
    if by not in ("dec", "fec", "change"):
        raise ValueError("by must be 'dec', 'fec' or 'change'")
    if limit is not None and not 1 <= limit <= settings.ranking_limit_max:
        raise ValueError("limit must be 1-100")
    j = join_null_safe(indicators, yoy.select("period", "utility_id", "change_pct"), ["period", "utility_id"], "left")
    key = {
        "dec": round_half_up("median_dec", 2),
        "fec": round_half_up("median_fec", 2),
        "change": F.col("change_pct"),
    }[by]
    j = j.withColumn("value", key)
    w = Window.partitionBy("period").orderBy(F.col("value").desc_nulls_last(), F.col("median_dec").desc_nulls_last(), F.col("utility_id").asc())
    ranked = j.select("period", F.lit(by).alias("by"), F.row_number().over(w).cast("int").alias("position"), "utility_id",
                      "value", "median_dec", "units")
    return ranked if limit is None else ranked.filter(F.col("position") <= limit)


# ----------------------------------------------------------------- drill-down

def unit_series(um: DataFrame, det_t: DataFrame, index_t: DataFrame) -> DataFrame:
    """Whole monthly series of each detected unit with baseline and limit reseasonalised."""
    base = det_t.select("unit_id", "baseline_median", "alert_limit")
    idx = F.broadcast(index_t.select("month", "factor"))
    rows = um.join(base, on="unit_id", how="inner").withColumn("month", period_month("period"))
    rows = rows.join(idx, on="month", how="left")
    factor = F.coalesce(F.col("factor"), F.lit(1.0))
    limit = F.col("alert_limit") * factor
    return rows.select(
        "unit_id", "period", "dec_approx", "events", factor.alias("factor"),
        (F.col("baseline_median") * factor).alias("expected"), limit.alias("limit"),
        (F.col("dec_approx") > round_half_up(limit, 2)).alias("above_limit"),
    )


def same_month_history(um: DataFrame, det_t: DataFrame, t: int) -> DataFrame:
    """DEC of each detected unit in the same calendar month of every year."""
    units = det_t.select("unit_id")
    rows = um.filter(F.pmod(F.col("period"), F.lit(12)) == t % 12).join(units, on="unit_id", how="left_semi")
    return rows.select("unit_id", F.floor(F.col("period") / 12).cast("int").alias("year"), "period",
                       "dec_approx", "fec_approx")


def _top_groups(facts_t: DataFrame, det_t: DataFrame, by: str, k: int) -> DataFrame:
    rows = facts_t.join(det_t.select("unit_id"), on="unit_id", how="left_semi")
    g = rows.groupBy("unit_id", by).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("affected").cast("long")).alias("affected"),
        (F.sum(F.col("affected").cast("long") * F.col("duration_min").cast("long")) / F.lit(60.0)).alias("customer_hours"),
    )
    w = Window.partitionBy("unit_id").orderBy(F.col("customer_hours").desc(), F.col(by).asc_nulls_last())
    return (
        g.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
        .select("unit_id", "position", by, "events", "affected", "customer_hours")
    )


def unit_top_causes(facts: DataFrame, det_t: DataFrame, t: int, k: int = 10) -> DataFrame:
    """Per detected unit, the ``k`` raw causes with most customer-hours at ``t``."""
    return _top_groups(facts.filter(F.col("period") == t), det_t, "cause", k)


def unit_top_feeders(facts: DataFrame, det_t: DataFrame, t: int, k: int = 20,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Per detected unit, the ``k`` feeders with most customer-hours at ``t`` (new layout)."""
    rows = facts.filter((F.col("period") == t) & (F.col("layout") == "new") & (F.col("feeder") != ""))
    if t // 12 < settings.feeder_drilldown_from_year:
        rows = rows.filter(F.lit(False))
    return _top_groups(rows, det_t, "feeder", k)

"""How alerts and detections change from one load to the next, and what alerts are made of.

A missing unit id counts as one unit everywhere, so rows are matched by grouping,
where NULL equals NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import join_null_safe
from gridpulse.settings import ALERT_SEVERITIES


def alert_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Units whose alert is new, worse, milder or withdrawn, in the months that ``now`` detects."""
    none = F.lit(None).cast("string")
    months = F.broadcast(now.select("period").distinct())  # bounded by the calendar
    alerts = now.where(F.col("severity").isin(*ALERT_SEVERITIES)).select(
        "period", "unit_id", "severity", none.alias("severity_before"))
    earlier = before.join(months, "period", "left_semi").where(F.col("severity").isin(*ALERT_SEVERITIES)).select(
        "period", "unit_id", none.alias("severity"), F.col("severity").alias("severity_before"))
    both = alerts.unionByName(earlier).groupBy("period", "unit_id").agg(
        F.max("severity").alias("severity"), F.max("severity_before").alias("severity_before"))
    change = (
        F.when(F.col("severity_before").isNull(), "new")
        .when(F.col("severity").isNull(), "withdrawn")
        .when(F.col("severity") == F.col("severity_before"), None)
        .when(F.col("severity") == "high", "worse")
        .otherwise("milder")
    )
    return both.select("period", "unit_id", change.alias("change"), "severity", "severity_before").where("change is not null")


def detection_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Per month of ``now``: its units, and how many were added, removed, reclassified or revised.

    The comparison is NULL for months that ``before`` does not hold.
    """
    def side(det, name):
        return det.select(
            "period", "unit_id", F.lit(name).alias("side"),
            F.struct("status", "severity", "absence_reason").alias("verdict"),
            F.struct("events", "affected", "active").alias("volumes"),
        )

    is_now, is_before = F.col("side") == "now", F.col("side") == "before"
    units = side(now, "now").unionByName(side(before, "before")).groupBy("period", "unit_id").agg(
        F.max(is_now).alias("here"), F.max(is_before).alias("there"),
        *[F.max(F.when(when, F.col(c))).alias(f"{c}_{name}")
          for c in ("verdict", "volumes") for when, name in ((is_now, "now"), (is_before, "before"))],
    )
    both = F.col("here") & F.col("there")
    months = units.groupBy("period").agg(
        F.count_if("here").alias("units"), F.max("there").alias("detected_before"),
        F.count_if(~F.col("there")).alias("added"), F.count_if(~F.col("here")).alias("removed"),
        F.count_if(both & ~F.col("verdict_now").eqNullSafe(F.col("verdict_before"))).alias("reclassified"),
        F.count_if(both & ~F.col("volumes_now").eqNullSafe(F.col("volumes_before"))).alias("revised"),
    ).where("units > 0")
    counts = ["added", "removed", "reclassified", "revised"]
    changed = sum(F.col(c) for c in counts) > 0
    return months.select(
        "period", "units", "detected_before",
        *[F.when(F.col("detected_before"), c).alias(n) for n, c in [*((n, F.col(n)) for n in counts), ("changed", changed)]],
    )


def event_profile(alerts: DataFrame, facts: DataFrame) -> DataFrame:
    """Tell alerts of unusually many outages from alerts of unusually long ones.

    Each unit-month is measured against the medians of the unit's earlier months with outages.
    ``percentile`` keeps a count per distinct value, here whole minutes, so a month with very
    many outages needs no more memory than its distinct durations.
    """
    def median(c):
        return F.percentile(F.col(c), F.lit(0.5))

    months = facts.where("period is not null").groupBy("unit_id", "period").agg(
        F.count(F.lit(1)).alias("events"), median("duration_min").alias("median_minutes"),
        (F.sum(F.col("affected").cast("long")) / F.count(F.lit(1))).alias("affected_per_event"),
    )
    earlier = Window.partitionBy("unit_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    usual = months.select(
        "*", median("events").over(earlier).alias("usual_events"), median("median_minutes").over(earlier).alias("usual_minutes"),
        median("affected_per_event").over(earlier).alias("usual_affected"),
    )
    rows = join_null_safe(alerts.select("period", "unit_id", "severity"), usual, ["unit_id", "period"], "left")
    many, long = F.col("events_ratio"), F.col("minutes_ratio")
    return rows.select(
        "*", (F.col("events") / F.col("usual_events")).alias("events_ratio"),
        F.when(F.col("usual_minutes") > 0, F.col("median_minutes") / F.col("usual_minutes")).alias("minutes_ratio"),
    ).withColumn("profile", F.when(many > long, "many").when(many < long, "long").when(many == long, "both"))

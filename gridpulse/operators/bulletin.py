"""Monthly bulletins: one nested record for each detected month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.operators.detection import fleet_saturation
from gridpulse.settings import ALERT_SEVERITIES, DEFAULT, SEVERITIES, STATUSES, Settings


def _listed(rows: DataFrame, name: str, order: list[Column], fields: list[str], most: int | None = None) -> DataFrame:
    """Per month, ``rows`` as an array of structs in ``order``, at most the first ``most``."""
    rows = rows.withColumn("_at", F.row_number().over(Window.partitionBy("period").orderBy(*order)))
    if most is not None:  # each task then sends on only so many rows of a month
        rows = rows.where(F.col("_at") <= most)
    found = F.array_sort(F.collect_list(F.struct("_at", F.struct(*fields).alias("row"))))
    return rows.groupBy("period").agg(found["row"].alias(name))


def _counts(det: DataFrame) -> DataFrame:
    """Counts by severity and status and in total, with zeros, and each severity's share of the evaluated units."""
    entries = [("severity", v, F.count_if(F.col("severity") == v)) for v in SEVERITIES]
    entries += [("status", v, F.count_if(F.col("status") == v)) for v in STATUSES] + [("total", "considered", F.count(F.lit(1)))]
    evaluated = F.count_if(F.col("status") == "evaluated")
    share = lambda kind, n: F.when(evaluated > 0, n / evaluated) if kind == "severity" else F.lit(None).cast("double")
    rows = [F.struct(F.lit(k).alias("kind"), F.lit(v).alias("value"), n.alias("units"), share(k, n).alias("share")) for k, v, n in entries]
    return det.groupBy("period").agg(F.sort_array(F.array(*rows)).alias("counts"))


def _saturated(det: DataFrame, settings: Settings) -> DataFrame:
    """The utility that alerted most among those with a fleet of some size."""
    fleets = fleet_saturation(det, settings).where(F.col("evaluated") >= settings.regional_min_fleet)
    order = [F.col("saturation").desc_nulls_last(), F.col("alerts").desc(), F.col("utility_id").asc()]
    best = _listed(fleets, "best", order, ["utility_id", "evaluated", "alerts", "saturation", "regional_event"], 1)
    return best.select("period", F.col("best")[0].alias("saturated"))


def _churn(alerts: DataFrame, months: DataFrame) -> DataFrame:
    """Alerts of each month and the one before, and how many entered and left; NULL if that one was not detected."""
    now = alerts.select("period", "unit_id", F.lit(True).alias("now"))
    before = alerts.select((F.col("period") + 1).alias("period"), "unit_id", F.lit(True).alias("before"))
    both = now.join(before, ["period", "unit_id"], "full").groupBy("period").agg(
        F.count("now").alias("n"), F.count("before").alias("b"), F.count_if(F.col("before").isNull()).alias("entered"), F.count_if(F.col("now").isNull()).alias("left"),
    )
    known = months.select((F.col("period") + 1).alias("period"), F.lit(True).alias("known"))
    counted = months.join(both, "period", "left").join(known, "period", "left").fillna(0, ["n", "b", "entered", "left"])
    told = {"alerts_before": F.col("b"), "change": F.col("n") - F.col("b"), "entered": F.col("entered"), "left": F.col("left")}
    values = [F.when(F.col("known"), c).alias(name) for name, c in told.items()]
    return counted.select("period", F.struct(F.col("n").alias("alerts_now"), *values).alias("churn"))


def bulletins(det: DataFrame, runs: DataFrame, utility_dim: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Run audit, counts, saturation, silent utilities, churn, escalations, repeats and top
    alerts of every month in ``det``, the current detections.

    A month is compared with those right before it, as far as ``det`` has them. Lists in a
    record hold a few units, or at most one entry per utility.
    """
    months = det.groupBy("period").agg(F.max("run_id").alias("run_id"))
    alerts = det.where(F.col("severity").isin(*ALERT_SEVERITIES))
    most_affected = [F.col("affected").desc_nulls_last(), F.col("unit_id").asc_nulls_last()]
    earlier = lambda rows, by: rows.select((F.col("period") + by).alias("period"), "unit_id")
    silent = det.where("absence_reason = 'utility_absent'").groupBy("period", "utility_id").agg(F.count(F.lit(1)).alias("units"))
    silent = silent.join(utility_dim.select("utility_id", F.col("last_submission").cast("int")), "utility_id", "left")
    worse = alerts.where("severity = 'high'").join(earlier(det.where("severity = 'moderate'"), 1), ["period", "unit_id"], "left_semi")
    again = alerts.join(earlier(alerts, 1), ["period", "unit_id"], "left_semi").join(earlier(alerts, 2), ["period", "unit_id"], "left_semi")
    parts = [
        months.join(runs.select("run_id", F.col("status").alias("run_status")), "run_id", "left").select("period", "run_status"),
        _counts(det), _saturated(det, settings),
        _listed(silent, "silent", [F.col("units").desc(), F.col("utility_id").asc_nulls_last()], ["utility_id", "units", "last_submission"]),
        _churn(alerts, months.select("period")),
        _listed(worse, "escalated", most_affected, ["unit_id", "affected"], 5),
        _listed(again, "repeated", most_affected, ["unit_id", "affected"], 5),
        _listed(alerts, "top_alerts", most_affected, ["unit_id", "utility_id", "severity", "affected"], 3),
    ]
    one = reduce(lambda a, b: a.join(b, "period", "left"), parts)
    lists = {c: F.coalesce(c, F.array().cast(one.schema[c].dataType)) for c in ("silent", "escalated", "repeated", "top_alerts")}
    return one.withColumns(lists)

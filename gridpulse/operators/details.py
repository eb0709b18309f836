"""The drill-down record of a unit in a month: its queue row, series, same months, causes and feeders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import period_month, round_half_up
from gridpulse.settings import DEFAULT, Settings

QUEUE = "struct<position:int,status:string,severity:string,affected:bigint,dec_norm:double>"


def _top_groups(facts: DataFrame, by: str, k: int, name: str) -> DataFrame:
    """Per month and unit, the ``k`` values of ``by`` with most customer-hours, as an array."""
    hours = F.sum(F.col("affected").cast("long") * F.col("duration_min").cast("long")) / F.lit(60.0)
    groups = facts.groupBy("period", "unit_id", by).agg(hours.alias("customer_hours"))
    best = Window.partitionBy("period", "unit_id").orderBy(F.col("customer_hours").desc(), F.col(by).asc_nulls_last())
    groups = groups.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    listed = F.array_sort(F.collect_list(F.struct("position", F.struct(by, "customer_hours").alias("row"))))
    return groups.groupBy("period", "unit_id").agg(listed["row"].alias(name))


def unit_details(subjects: DataFrame, queue: DataFrame, um: DataFrame, index: DataFrame, facts: DataFrame,
                 units: DataFrame, utilities: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One nested record for each ``period`` and ``unit_id`` in ``subjects``.

    ``queue`` holds the queue rows of those months and ``index`` the seasonal factors that their
    detections used. A unit without a queue row has a series without expected values and limits.
    Filters on ``unit_id`` and ``period`` of the inputs reach their scans.
    """
    months = um.where("period is not null").groupBy("unit_id").agg(F.array_sort(F.collect_list(F.struct("period", "dec_approx"))).alias("months"))
    factors = index.groupBy("period").agg(F.map_from_entries(F.collect_list(F.struct("month", "factor"))).alias("factors"))
    rows = queue.select(
        "period", "unit_id", "utility_id", "baseline_median", "alert_limit",
        F.struct("position", "status", "severity", "affected", round_half_up("dec_norm", 2).alias("dec_norm")).cast(QUEUE).alias("queue"),
    )
    fed = facts.where((F.col("layout") == "new") & (F.col("feeder") != "") & (F.col("period") >= settings.feeder_drilldown_from_year * 12))
    owners = units.select("unit_id", "unit_name", F.col("utility_id").alias("owner"))
    found = (
        subjects.join(rows, ["period", "unit_id"], "left").join(owners, "unit_id", "left")
        .withColumn("utility_id", F.coalesce("utility_id", "owner"))
        .join(utilities.select("utility_id", "utility_code", "utility_name"), "utility_id", "left")
        .join(months, "unit_id", "left").join(F.broadcast(factors), "period", "left")  # one row per month
        .join(_top_groups(facts, "cause", 10, "causes"), ["period", "unit_id"], "left")
        .join(_top_groups(fed, "feeder", 20, "feeders"), ["period", "unit_id"], "left")
    )

    def in_series(m: Column) -> Column:
        factor = F.coalesce(F.col("factors")[period_month(m["period"])], F.lit(1.0))
        limit = F.col("alert_limit") * factor
        return F.struct(
            m["period"].alias("period"), m["dec_approx"].alias("dec_approx"), (F.col("baseline_median") * factor).alias("expected"),
            limit.alias("limit"), (m["dec_approx"] > round_half_up(limit, 2)).alias("above_limit"),
        )

    same_month = F.filter("months", lambda m: F.pmod(m["period"], F.lit(12)) == F.pmod("period", F.lit(12)))
    found = found.withColumns({"series": F.transform("months", in_series), "same_month": same_month})
    lists = [F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("series", "same_month", "causes", "feeders")]
    return found.select("period", "unit_id", "unit_name", "utility_code", "utility_name", "queue", *lists)

"""How sound the alerts are: other rules, less history, and what happened next door.

These checks set detections beside what they would be otherwise. None of them changes what is stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions.columns import join_null_safe, period_month
from gridpulse.functions.quantiles import array_quantile
from gridpulse.operators.detection import past_indicators, seasonal_index, severity_of, unit_baselines
from gridpulse.settings import ALERT_SEVERITIES, DEFAULT, Settings


def log_scale_alerts(found: DataFrame, um: DataFrame, targets: DataFrame, index: DataFrame,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Severities of evaluated units beside those that fences on a logarithmic scale would give.

    Indicators are skewed, so fences on their own scale flag the long upper tail. On a
    logarithmic scale the fences are factors, and multiplying every indicator changes nothing.
    Months of 0 have no logarithm: in the history they are left out, in the evaluated month they
    are a drop. Both new columns are NULL for a unit whose whole history is 0.
    """
    rows = found.where(F.col("status") == "evaluated").select("period", "unit_id", "severity", "affected", "alert_limit", "dec_norm")
    logs = past_indicators(um, targets, index).select(
        "period", "unit_id", F.transform(F.filter("norms", lambda v: v > 0), lambda v: F.log(v)).alias("logs"))
    fences = logs.select("period", "unit_id", array_quantile("logs", 0.25).alias("q1"), array_quantile("logs", 0.75).alias("q3"))
    q1, q3, norm = F.col("q1"), F.col("q3"), F.col("dec_norm")
    x, near, far = F.log(norm), F.lit(settings.moderate_iqr) * (q3 - q1), F.lit(settings.high_iqr) * (q3 - q1)
    severity = F.when(q3.isNotNull(), F.when(norm <= 0, "drop").when(x > q3 + far, "high").when(x > q3 + near, "moderate")
                      .when(x < q1 - near, "drop").otherwise("normal"))
    return join_null_safe(rows, fences, ["period", "unit_id"], "left").select(
        "period", "unit_id", "severity", severity.alias("severity_log"), "affected", "alert_limit", F.exp(q3 + near).alias("alert_limit_log"))


def severity_pairs(compared: DataFrame) -> DataFrame:
    """Per month, how many units have each pair of present and logarithmic severity."""
    return compared.groupBy("period", "severity", "severity_log").agg(F.count(F.lit(1)).alias("units"))


def history_depth_effect(found: DataFrame, um: DataFrame, targets: DataFrame, first_years: list[int],
                         settings: Settings = DEFAULT) -> DataFrame:
    """Per target month, what detection would find if history began in each of these years.

    Only the seasonal index and the baselines depend on the depth of history, so only they are
    computed once a year on record; everything else is taken from ``found``, which rests on
    the whole history.
    """
    if not first_years:
        return um.sparkSession.createDataFrame([], schemas.HISTORY_DEPTH)
    factors, baselines = [], []
    for year in first_years:
        since, began = um.where(F.col("period") >= year * 12), F.lit(year).alias("first_year")
        index = seasonal_index(since, targets)
        factors.append(index.where(F.col("factor") != 0).select(began, "period", "month", "factor"))
        baselines.append(unit_baselines(since, targets, index).select(began, "*"))
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    rows = found.select("period", period_month("period").alias("month"), "unit_id", "status", "severity", "dec_approx",
                        F.explode(F.lit(first_years)).alias("first_year"))
    rows = rows.join(F.broadcast(union(factors)), ["first_year", "period", "month"], "left")  # bounded by the calendar
    rows = join_null_safe(rows, union(baselines), ["first_year", "period", "unit_id"], "left")

    enough = F.coalesce(F.col("points"), F.lit(0)) >= settings.min_baseline_points
    judged = F.col("status").isin("evaluated", "no_baseline")  # these two differ by the baseline alone
    severity = severity_of(F.col("dec_approx") / F.col("factor"), F.col("median"), F.col("q3"), F.col("iqr"), settings)
    alert, before = F.col("evaluated") & severity.isin(*ALERT_SEVERITIES), F.coalesce(F.col("severity").isin(*ALERT_SEVERITIES), F.lit(False))
    rows = rows.withColumn("evaluated", judged & enough).withColumns({"alert": alert, "before": before})
    return rows.groupBy("first_year", "period").agg(
        F.count_if("evaluated").alias("evaluated"), F.count_if(judged & ~enough).alias("no_baseline"),
        F.avg(F.when(F.col("evaluated"), F.col("points"))).alias("mean_points"), F.count_if("alert").alias("alerts"),
        F.count_if(F.col("alert") & ~F.col("before")).alias("gained"), F.count_if(F.col("before") & ~F.col("alert")).alias("lost"),
    )


def home_states(facts: DataFrame, municipalities: DataFrame) -> DataFrame:
    """The state in which most outages of each utility lie; ties go to the first in the alphabet."""
    places = facts.where("utility_id is not null and municipality is not null").groupBy("utility_id", "municipality").agg(F.count(F.lit(1)).alias("n"))
    states = places.join(municipalities.where("state is not null"), "municipality").groupBy("utility_id", "state").agg(F.sum("n").alias("n"))
    return states.groupBy("utility_id").agg(F.min(F.struct(-F.col("n"), F.col("state"))).getField("state").alias("state"))


def regional_event_check(saturation: DataFrame, homes: DataFrame) -> DataFrame:
    """Each utility's share of alerting units beside those of its state's other utilities and of other states.

    A storm shows in the neighbours too, while a utility that alerts alone points to its own
    grid or to its reporting. Shares are NULL without such utilities.
    """
    rows = saturation.where("utility_id is not null and evaluated > 0").join(homes, "utility_id", "left")
    # windows hold one row per utility
    state, month = Window.partitionBy("period", "state"), Window.partitionBy("period")
    known = lambda c: F.sum(F.when(F.col("state").isNotNull(), F.col(c))).over(month)
    here = {f"{c}_here": F.sum(c).over(state) for c in ("alerts", "evaluated")}
    rows = rows.withColumns({**here, "others": F.count(F.lit(1)).over(state) - 1, "alerts_known": known("alerts"), "evaluated_known": known("evaluated")})
    located = F.col("state").isNotNull()

    def share(alerts, evaluated):
        return F.when(located & (evaluated > 0), alerts / evaluated)

    return rows.select(
        "period", "utility_id", "state", "saturation", "regional_event",
        F.when(located, F.col("others")).otherwise(0).cast("long").alias("neighbours"),
        share(F.col("alerts_here") - F.col("alerts"), F.col("evaluated_here") - F.col("evaluated")).alias("neighbour_saturation"),
        share(F.col("alerts_known") - F.col("alerts_here"), F.col("evaluated_known") - F.col("evaluated_here")).alias("elsewhere_saturation"),
    )

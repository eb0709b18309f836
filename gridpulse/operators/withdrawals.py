"""Stored outages that the latest publication no longer holds.

Loads never delete, so an outage that the regulator withdraws, or publishes again under another
key, stays in the store and in the indicators. These functions find such outages and what rests on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.columns import join_null_safe, period_month
from gridpulse.operators.detection import severity_of
from gridpulse.operators.merge import FACT_COLUMNS, FACT_KEY
from gridpulse.settings import DEFAULT, Settings

OUTAGE = ["utility_id", "outage_code"]


def inserted_outages(published: DataFrame, before: DataFrame) -> DataFrame:
    """Rows of a publication whose key was not stored ``before`` it was loaded."""
    stored = before.select(*[F.col(k).alias("_b_" + k) for k in FACT_KEY])
    return published.join(stored, [F.col(k).eqNullSafe(F.col("_b_" + k)) for k in FACT_KEY], "left_anti")


def mark_stale(facts: DataFrame, published: DataFrame, inserted: DataFrame) -> DataFrame:
    """New-layout facts with ``stale``: ``moved``, ``withdrawn``, or NULL for what is still published.

    An outage has moved if the publication brought in a row of the same utility and code.
    """
    keys = published.select(*FACT_KEY).distinct().withColumn("_published", F.lit(True))
    codes = inserted.select(*OUTAGE).distinct().withColumn("_again", F.lit(True))
    rows = join_null_safe(facts.where("layout = 'new'"), keys, FACT_KEY, "left").join(codes, OUTAGE, "left")
    stale = F.when(F.col("_published").isNull(), F.when(F.col("_again"), "moved").otherwise("withdrawn"))
    return rows.select(*FACT_COLUMNS, stale.alias("stale"))


def stale_outages(marked: DataFrame, inserted: DataFrame) -> DataFrame:
    """All stale outages, and the rows that may replace moved ones as ``replacement``.

    Sorted by utility and code, which puts an outage next to its possible replacements.
    """
    stale = marked.where("stale is not null")
    moved = stale.where("stale = 'moved'").select(*OUTAGE).distinct()
    new = inserted.join(moved, OUTAGE, "left_semi").select(*FACT_COLUMNS, F.lit("replacement").alias("stale"))
    return stale.unionByName(new).withColumnRenamed("stale", "role").orderBy(*OUTAGE, "role", "started_at")


def withdrawn_by_month(marked: DataFrame, facts: DataFrame, um: DataFrame, found: DataFrame, index: DataFrame,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Unit-months with stale outages: their indicator and severity as stored, and without those outages."""
    minutes = F.col("affected").cast("long") * F.col("duration_min").cast("long")
    legacy = facts.where("layout is distinct from 'new'").withColumn("stale", F.lit(None).cast("string"))
    rows = marked.unionByName(legacy.select(marked.columns)).where("period is not null")
    left = F.col("stale").isNull()
    months = rows.groupBy("unit_id", "period").agg(
        F.count_if(F.col("stale") == "moved").alias("moved"), F.count_if(F.col("stale") == "withdrawn").alias("withdrawn"),
        F.sum(F.when(left, minutes)).alias("minutes"),  # NULL if nothing is left
    ).where("moved + withdrawn > 0")
    stored = um.select("unit_id", "period", F.col("events").cast("long"), "active", "denominator_outlier", "dec_approx")
    months = join_null_safe(months, stored, ["unit_id", "period"], "left")
    usable = (F.col("active") > 0) & ~F.col("denominator_outlier")
    months = months.withColumn("dec_published", F.when(usable, F.col("minutes") / F.lit(60.0) / F.col("active")))

    verdicts = found.select("unit_id", "period", "severity", "baseline_median", "baseline_q3", "baseline_iqr")
    factors = index.where("factor != 0").where(F.col("month") == period_month("period")).select("period", "factor")
    months = join_null_safe(months, verdicts, ["unit_id", "period"], "left").join(F.broadcast(factors), "period", "left")  # a row per target
    published = severity_of(F.col("dec_published") / F.col("factor"), F.col("baseline_median"), F.col("baseline_q3"), F.col("baseline_iqr"), settings)
    return months.select(
        "unit_id", "period", "moved", "withdrawn", "events", "dec_approx", "dec_published", "severity",
        F.when(F.col("severity").isNotNull() & F.col("dec_published").isNotNull(), published).alias("severity_published"),
    )

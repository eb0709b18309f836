"""Row rules a cleaned file must satisfy before it is written.

Each rule is a count over the cleaned rows of one file (or distinct ids where
stated). Rules re-express the fact table's declared constraints as one
aggregation per file, by unit and municipality, instead of per-row checks at insert time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.operators import dimensions
from gridpulse.operators.merge import FACT_KEY
from gridpulse.settings import DEFAULT, Settings
from gridpulse.sources.store import checkpointed

RULES = ("null_key", "bad_month", "bad_layout", "duplicate_key", "shared_unit", "unknown_state")


def constraint_violations(clean: DataFrame, source_file: str, settings: Settings = DEFAULT) -> DataFrame:
    """One row per rule with its violation count and the file's failed flag.

    ``clean`` may carry the file's own ``month``; otherwise the month is that of the start.
    """
    month = F.col("month") if "month" in clean.columns else F.month("started_at")
    null_cols = FACT_KEY + ["ended_at", "period", "affected"]
    any_null = F.lit(False)
    for c in null_cols:
        any_null = any_null | F.col(c).isNull()
    again = F.row_number().over(Window.partitionBy(*FACT_KEY).orderBy("started_at")) > 1
    counts = {
        "null_key": any_null, "bad_month": ~month.between(1, 12), "bad_layout": ~F.col("layout").isin("legacy", "new"), "duplicate_key": F.col("_again"),
    }
    # every rule is judged from these few rows, so the file is cleaned once
    groups = checkpointed(
        clean.withColumn("_again", again).groupBy("source_file", "utility_id", "unit_id", "municipality")
        .agg(*[F.count_if(broken).alias(rule) for rule, broken in counts.items()])
    )
    row_rules = groups.agg(*[F.coalesce(F.sum(rule), F.lit(0)).alias(rule) for rule in counts])
    shared = dimensions.ownership_conflicts(groups).agg(F.count(F.lit(1)).alias("shared_unit"))
    unknown = (
        dimensions.municipalities(groups, settings).filter(F.col("state").isNull())
        .agg(F.count(F.lit(1)).alias("unknown_state"))
    )
    one = row_rules.crossJoin(shared).crossJoin(unknown)  # one-row aggregates
    pairs = ", ".join(f"'{r}', {r}" for r in RULES)
    long = one.select(F.expr(f"stack({len(RULES)}, {pairs}) as (rule, violations)"))
    failed = F.max(F.col("violations") > 0).over(Window.partitionBy())  # six rows
    return long.select(
        F.lit(source_file).alias("source_file"), "rule", F.col("violations").cast("long"), failed.alias("failed")
    )

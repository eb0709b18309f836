"""Keyed, idempotent upsert of cleaned outages into the fact table.

A republished file repeats most rows, corrects a few and adds late ones.
Merging classifies each key as inserted, updated, unchanged or kept (stored but
missing from the file) and never deletes. A correction that moves a row to
another period is one row in the new period, because ``period`` is not part of
the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import any_differs, in_start_order

FACT_KEY = ["utility_id", "outage_code", "unit_id", "feeder", "started_at", "seq"]
COMPARED = [
    "layout", "ended_at", "period", "affected", "municipality", "outage_type",
    "cause", "exclusion_reason", "event_code", "occurrence_code",
]
DERIVED = ["duration_min", "excluded"]
FACT_COLUMNS = FACT_KEY + COMPARED + DERIVED


def to_facts(clean: DataFrame) -> DataFrame:
    """Project cleaned rows onto the fact columns."""
    return clean.select(*FACT_COLUMNS)


def classify_merge(current: DataFrame, incoming: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per key on either side with its ``change``, merged values and ``stored_period``.

    Incoming values win for inserted and updated keys; stored values stay otherwise. Each side
    has at most one row per key, so a key's two rows stand next to each other once both sides
    are sorted together. NULL is equal to NULL. ``rows`` is about how many both sides hold; without
    it they are counted, which is quick for stored rows only.
    """
    both = current.select(*FACT_COLUMNS, F.lit(False).alias("_new")).unionByName(
        incoming.select(*FACT_COLUMNS, F.lit(True).alias("_new")))
    key = Window.partitionBy(*FACT_KEY).orderBy("_new")
    merged = in_start_order(both, both.count() if rows is None else rows).withColumns({
        "_stored": F.lag(F.struct(*COMPARED, *DERIVED)).over(key), "_replaced": F.lead("_new").over(key).isNotNull(),
    }).where(~F.col("_replaced"))
    change = (
        F.when(~F.col("_new"), F.lit("kept"))
        .when(F.col("_stored").isNull(), F.lit("inserted"))
        .when(any_differs([F.col(x) for x in COMPARED], [F.col("_stored")[x] for x in COMPARED]), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    derived = [F.when(F.col("change") == "unchanged", F.col("_stored")[x]).otherwise(F.col(x)).alias(x) for x in DERIVED]
    stored_period = F.when(F.col("_new"), F.col("_stored.period")).otherwise(F.col("period"))
    return merged.withColumn("change", change).select("change", *FACT_KEY, *COMPARED, *derived, stored_period.alias("stored_period"))


def all_inserted(incoming: DataFrame) -> DataFrame:
    """What ``classify_merge`` gives when no stored row can match."""
    return incoming.select(F.lit("inserted").alias("change"), *FACT_COLUMNS, F.lit(None).cast("int").alias("stored_period"))


NULL_PERIOD = -(2 ** 31)  # stands for a NULL period inside collected period sets


def change_counts(merged: DataFrame) -> DataFrame:
    """Inserted, updated and unchanged counts of a merge, and the periods that it changes.

    ``touched`` holds the periods of inserted and updated rows and the stored periods of
    updated rows (a correction may move a row); it is bounded by the calendar.
    """
    change = F.col("change")
    new_p = F.when(change.isin("inserted", "updated"), F.coalesce("period", F.lit(NULL_PERIOD)))
    old_p = F.when(change == "updated", F.coalesce("stored_period", F.lit(NULL_PERIOD)))
    return merged.agg(
        *[F.count_if(change == c).alias(c) for c in ("inserted", "updated", "unchanged")],
        F.array_union(F.collect_set(new_p), F.collect_set(old_p)).alias("touched"),
    )


def incoming_counts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Counts and touched periods of a merge that is not written."""
    return change_counts(classify_merge(current, incoming))


def changed_rows(merged: DataFrame) -> DataFrame:
    """Rows that a merge stores: their key is new, or a compared value differs."""
    return merged.where(F.col("change").isin("inserted", "updated")).select(*FACT_COLUMNS)


def inserted_all(load: dict) -> bool:
    """Whether a load, by its counters, inserted every row that it kept of its file."""
    return bool(load["kept"]) and load["inserted"] == load["kept"]


def in_periods(periods: list) -> Column:
    """Whether a row's period is one of these, where None stands for NULL."""
    listed = F.col("period").isin([p for p in periods if p is not None])
    return F.when(F.col("period").isNull(), F.lit(None in periods)).otherwise(listed)


def merge_replace(current: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Dimension upsert where the incoming row wins for its key."""
    return current.join(incoming.select(*key), on=key, how="left_anti").unionByName(incoming)


def merge_keep_first(current: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Insert-only upsert: an existing key keeps its first values."""
    return current.unionByName(incoming.join(current.select(*key), on=key, how="left_anti"))

"""Cleaning of stage rows into fact rows, and the counters that describe it.

Order of the steps: drop undated rows, drop rows past the cutoff, resolve
duplicates (new layout) or number split rows (legacy layout), then
canonicalise the columns and derive duration and exclusion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import in_start_order, minute_boundaries, rounded_minutes
from gridpulse.settings import DEFAULT, Settings
from gridpulse.sources.raw import STAGE_COLUMNS

NEW_DEDUPE_KEY = ["utility_id", "outage_code", "started_at"]
LEGACY_SPLIT_KEY = ["unit_id", "started_at", "utility_id", "outage_code", "feeder"]
LEGACY_SPLIT_ORDER = ["ended_at", "affected", "active", "outage_type", "cause"]

CLEAN_COLUMNS = [
    "source_file", "layout", "utility_id", "utility_code", "utility_name",
    "unit_id", "unit_name", "outage_code", "feeder", "started_at", "seq",
    "ended_at", "period", "affected", "active", "municipality", "outage_type",
    "cause", "exclusion_reason", "event_code", "occurrence_code",
    "duration_min", "excluded",
]


def drop_undated(stage: DataFrame) -> DataFrame:
    """Rows with both a start and an end."""
    return stage.filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())


def cut_off(stage: DataFrame, cutoff: int | None) -> DataFrame:
    """Rows whose period is not above the cutoff (a NULL period stays)."""
    if cutoff is None:
        return stage
    return stage.filter(~F.coalesce(F.col("period") > F.lit(int(cutoff)), F.lit(False)))


def dedupe_by_precision(stage: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """New layout: one row per (utility, code, start), with ``seq = 1``.

    Preference: an end with non-zero seconds, then the latest end, then the
    remaining columns ascending, NULLs last. ``extra_keys`` (such as the source
    file) split the groups further. Rows move once and are sorted where they
    arrive, on disk if a key has very many copies.
    """
    keys = [*extra_keys, *NEW_DEDUPE_KEY]
    others = [c for c in stage.columns if c not in keys and c != "ended_at"]
    best_first = Window.partitionBy(*keys).orderBy(
        F.second("ended_at") == 0, F.col("ended_at").desc(), *[F.col(c).asc_nulls_last() for c in others]
    )
    return in_start_order(stage, stage.count()).withColumn("seq", F.row_number().over(best_first)).where("seq = 1")


def sequence_split_rows(stage: DataFrame) -> DataFrame:
    """Legacy layout: keep every row and number it within its split key.

    A missing feeder and an empty one count as the same, since both are stored as ''; else two
    rows could get the same key. Identical rows are interchangeable. Rows move once and are sorted
    where they arrive, on disk if a key has very many rows. The period follows from the start, so it
    splits no key; with it first, rows come out in the order in which loads store them and need no second sort.
    """
    key = [F.col("period")] + [F.coalesce("feeder", F.lit("")) if c == "feeder" else F.col(c) for c in LEGACY_SPLIT_KEY]
    rest = [c for c in STAGE_COLUMNS if c == "feeder" or c not in LEGACY_SPLIT_KEY and c not in LEGACY_SPLIT_ORDER]
    order: list[Column] = [F.col(c).asc_nulls_last() for c in LEGACY_SPLIT_ORDER + rest]
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return in_start_order(stage, stage.count()).select(*STAGE_COLUMNS, place.alias("seq"))


def kept_rows(stage: DataFrame, layout: str, cutoff: int | None = None) -> DataFrame:
    """Dated rows within the cutoff, de-duplicated or numbered; raw values kept."""
    dated = cut_off(drop_undated(stage), cutoff)
    return dedupe_by_precision(dated) if layout == "new" else sequence_split_rows(dated)


def canonical_outages(kept: DataFrame, settings: Settings = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Final fact columns: '' for a NULL feeder, NULL for a malformed municipality,
    duration in rounded minutes and the exclusion flag. ``carry`` names extra
    columns passed through unchanged."""
    muni = F.col("municipality")
    valid = muni.between(settings.municipality_min, settings.municipality_max)
    return kept.select(
        *[
            F.coalesce(F.col("feeder"), F.lit("")).alias("feeder") if c == "feeder"
            else F.when(valid, muni.cast("int")).alias("municipality") if c == "municipality"
            else rounded_minutes("started_at", "ended_at").alias("duration_min") if c == "duration_min"
            else (F.col("exclusion_reason") != F.lit(settings.not_excluded_reason)).alias("excluded") if c == "excluded"
            else F.col(c)
            for c in CLEAN_COLUMNS
        ],
        *carry,
    )


def clean_outages(stage: DataFrame, layout: str, cutoff: int | None = None,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Cleaned, sequenced fact rows of one file, ready to merge."""
    return canonical_outages(kept_rows(stage, layout, cutoff), settings)


def flag_raw_values(kept: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add the raw-value flags counted over kept rows: NULL feeder, malformed
    municipality and a duration over the long limit in minute boundaries."""
    muni = F.col("municipality")
    return kept.select(
        "*",
        F.col("feeder").isNull().alias("_null_feeder"),
        (muni.isNotNull() & ~muni.between(settings.municipality_min, settings.municipality_max)).alias("_bad_municipality"),
        (minute_boundaries("started_at", "ended_at") > settings.long_duration_minutes).alias("_long_duration"),
    )


RAW_FLAGS = ("_null_feeder", "_bad_municipality", "_long_duration")


def quality_counters(stage: DataFrame, layout: str, cutoff: int | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """One row of cleaning counters for a file.

    ``read = undated + past_cutoff + duplicates + kept`` by construction; the
    flags over kept rows use the raw feeder and municipality values.
    """
    undated = F.col("started_at").isNull() | F.col("ended_at").isNull()
    past = ~undated & F.coalesce(F.col("period") > F.lit(cutoff), F.lit(False)) if cutoff is not None else F.lit(False)
    head = stage.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(undated).alias("undated"),
        F.count_if(past).alias("past_cutoff"),
    )
    tail = flag_raw_values(kept_rows(stage, layout, cutoff), settings).agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if("_null_feeder").alias("null_feeder"),
        F.count_if("_bad_municipality").alias("bad_municipality"),
        F.count_if("_long_duration").alias("long_duration"),
    )
    both = head.crossJoin(tail)
    return both.select(
        "read", "undated", "past_cutoff",
        (F.col("read") - F.col("undated") - F.col("past_cutoff") - F.col("kept")).alias("duplicates"),
        "kept", "null_feeder", "bad_municipality", "long_duration",
    )

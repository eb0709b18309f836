"""Explicit schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
TS_NTZ, TS = T.TimestampNTZType(), T.TimestampType()


def schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACTS = schema(
    ("utility_id", L), ("outage_code", S), ("unit_id", L), ("feeder", S), ("started_at", TS_NTZ),
    ("seq", I), ("layout", S), ("ended_at", TS_NTZ), ("affected", I), ("municipality", I),
    ("outage_type", S), ("cause", S), ("exclusion_reason", S), ("event_code", S),
    ("occurrence_code", S), ("duration_min", I), ("excluded", B), ("period", I),
)

OUTAGE_VERSIONS = T.StructType([*FACTS.fields, *schema(("source_file", S), ("run_id", L)).fields])
FACTS_MANIFEST = schema(("period", I), ("version", L), ("rows", S), ("start_months", T.ArrayType(I)))
MONTH_SUMS = schema(
    ("unit_id", L), ("period", I), ("events", I), ("affected", L), ("minutes", L), ("top_minutes", L),
)

UTILITIES = schema(("utility_id", L), ("utility_code", S), ("utility_name", S))
UNITS = schema(("unit_id", L), ("utility_id", L), ("unit_name", S))
MUNICIPALITIES = schema(("municipality", I), ("state", S))
DENOMINATORS = schema(("unit_id", L), ("period", I), ("active", I), ("denominator_outlier", B))
LEVEL_SHIFTS = schema(("unit_id", L), ("period", I), ("median_before", D), ("median_after", D), ("note", S))
UNIT_MONTHS = schema(
    ("unit_id", L), ("period", I), ("utility_id", L), ("events", I), ("affected", L),
    ("customer_hours", D), ("active", I), ("denominator_outlier", B), ("dec_approx", D),
    ("fec_approx", D), ("period_covered", B), ("utility_covered", B), ("top5_share", D),
)

DETECTIONS = schema(
    ("unit_id", L), ("utility_id", L), ("status", S), ("severity", S), ("absence_reason", S),
    ("last_seen", I), ("dec_approx", D), ("dec_norm", D), ("affected", L), ("active", I),
    ("events", I), ("baseline_points", I), ("baseline_median", D), ("baseline_q1", D),
    ("baseline_q3", D), ("baseline_iqr", D), ("alert_limit", D), ("deviation_iqr", D),
    ("submission_gaps", I), ("unit_gaps", I), ("fleet_saturation", D), ("reconfigured", B),
    ("gappy_baseline", B), ("concentrated", B), ("period", I), ("run_id", L),
)
ANNOUNCEMENTS = schema(
    ("source_file", S), ("period", I), ("unit_id", L), ("change", S), ("severity", S), ("severity_before", S), ("run_id", L),
)
ANNOUNCED = schema(("run_id", L))
PUBLISHED = schema(("publication", S), ("kind", S), ("run_id", L), ("published_at", TS))
BACKFILL_CHANGES = schema(
    ("source_file", S), ("period", I), ("units", L), ("detected_before", B), ("added", L), ("removed", L),
    ("reclassified", L), ("revised", L), ("changed", B),
)
HISTORY_DEPTH = schema(
    ("first_year", I), ("period", I), ("evaluated", L), ("no_baseline", L), ("mean_points", D), ("alerts", L), ("gained", L), ("lost", L),
)
CAUSE_PAIRS = schema(("text", S), ("cause", S), ("detail", S), ("customer_hours", D))
SEASONAL_INDEX = schema(("month", I), ("factor", D), ("period", I), ("run_id", L))

COUNTERS = [
    "read", "undated", "past_cutoff", "duplicates", "kept", "inserted", "updated", "unchanged",
    "null_feeder", "bad_municipality", "long_duration", "absent_utilities",
]

RUNS = schema(
    ("run_id", L), ("state_seq", I), ("status", S), ("started_at", TS), ("finished_at", TS),
    ("source_file", S), ("year", I), ("layout", S), ("cutoff", I), ("error", S),
    *[(c, L) for c in COUNTERS],
    ("facts_version", L), ("tables_version", L),
    ("stages", T.ArrayType(schema(("stage", S), ("rows", L), ("seconds", D)))),
)

"""Ready-to-run jobs over a folder of raw outage files.

Each job takes ``(spark, source_dir)`` where ``source_dir`` holds
``outage_legacy.parquet``, ``outage_current.parquet`` and
``outage_republished.parquet``, and returns a DataFrame. Jobs over loaded
data open the warehouse built from that folder (building it once, in load
order). Report jobs take a month ``t``; without one they show the latest month in
which units could be evaluated. Detection jobs evaluate the latest year on record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.columns import period_of
from gridpulse.operators import aggregation, alerts, causes, cleaning, detection, dimensions, merge, reports
from gridpulse.operators import profiling, revalidation, validation, versions, withdrawals
from gridpulse.operators.bulletin import bulletins
from gridpulse.plans import changes, publication
from gridpulse.plans.ingest import dry_run_counters as _dry_run, rerun_detection as _rerun
from gridpulse.plans.warehouse import SOURCE_TABLES, build_warehouse, source_path
from gridpulse.settings import ALERT_SEVERITIES
from gridpulse.sources.raw import RawFile
from gridpulse.sources.store import checkpointed


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _files(spark: SparkSession, source_dir: str, names=SOURCE_TABLES) -> list[RawFile]:
    return [RawFile(spark, source_path(source_dir, n), n) for n in names]


def _clean(spark, source_dir, names=SOURCE_TABLES) -> DataFrame:
    return _union([cleaning.clean_outages(f.stage(), f.layout) for f in _files(spark, source_dir, names)])


# ----------------------------------------------------------------- sources and cleaning

def read_outage_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage rows of every raw file, layout picked from each file's columns."""
    return _union([f.stage() for f in _files(spark, source_dir)])


def clean_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, sequenced fact rows of every raw file (no cutoff)."""
    return _clean(spark, source_dir)


def dry_run_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaning counters of each raw file; writes nothing."""
    return _union([_dry_run(spark, source_path(source_dir, n), name=n) for n in SOURCE_TABLES])


def validate_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-rule violations of each cleaned file."""
    found = []
    for f in _files(spark, source_dir):
        kept = cleaning.kept_rows(f.stage(with_month=True), f.layout)
        clean = cleaning.canonical_outages(kept, carry=("month",) if f.layout == "new" else ())
        found.append(validation.constraint_violations(clean, f.name))
    return _union(found)


def ownership_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units reported under more than one utility within a file."""
    return dimensions.ownership_conflicts(_clean(spark, source_dir))


def merge_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Republished file classified against the first publication."""
    cur, new = _files(spark, source_dir, ("outage_current", "outage_republished"))
    c = merge.to_facts(cleaning.clean_outages(cur.stage(), cur.layout))
    i = merge.to_facts(cleaning.clean_outages(new.stage(), new.layout))
    out = merge.classify_merge(c, i, rows=cur.raw.count() + new.raw.count())
    return out.select(*merge.FACT_KEY, "change", "ended_at", "period", "affected", "cause")


# ----------------------------------------------------------------- loads

def outage_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact table after loading the three files in order."""
    return build_warehouse(spark, source_dir).facts().select(*merge.FACT_COLUMNS)


def outage_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each outage, with the file that began it and the one that replaced it."""
    return versions.outage_versions(build_warehouse(spark, source_dir).versions())


def outages_after_load(spark: SparkSession, source_dir: str, source_file: str = "outage_current") -> DataFrame:
    """Fact table as it stood after the latest load of a file."""
    wh = build_warehouse(spark, source_dir)
    loads = [r["run_id"] for r in wh.run_snapshot() if r["status"] == "success" and r["source_file"] == source_file]
    if not loads:
        raise ValueError(f"no successful load of {source_file}")
    return versions.latest_versions(wh.versions(until=max(loads)))


def ingest_outage_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows of the three loads, in load order."""
    wh = build_warehouse(spark, source_dir)
    return wh.runs().select(
        "source_file", "layout", "status", "read", "undated", "past_cutoff", "duplicates", "kept",
        "inserted", "updated", "unchanged", "null_feeder", "bad_municipality", "long_duration",
    )


def ingest_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long every finished stage of each load took, and how much it produced."""
    runs = build_warehouse(spark, source_dir).runs().where("finished_at is not null")
    load = F.col("finished_at").cast("double") - F.col("started_at").cast("double")
    rows = runs.select("source_file", load.alias("load_seconds"), F.posexplode("stages").alias("position", "done"))
    return rows.select("source_file", (F.col("position") + 1).alias("position"), "done.stage", "done.rows", "done.seconds", "load_seconds")


def announce_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts that each load made new, worse, milder or withdrew."""
    return changes.announce_alerts(build_warehouse(spark, source_dir)).drop("run_id")


def detection_backfill_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every month detected from the store as each load left it, and what changed since the load before."""
    return changes.backfill_changes(build_warehouse(spark, source_dir))


def rerun_detection_for_period(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Detect the latest covered month again within the latest run; its stored rows."""
    wh = build_warehouse(spark, source_dir)
    if period is None:
        period = detection.target_periods(wh.table("unit_months"), None).collect()[0]["period"]
    run_id = _rerun(spark, wh, period)
    det = wh.all_detections().filter((F.col("run_id") == run_id) & (F.col("period") == period))
    return det.select("run_id", "unit_id", "period", "status", "severity", "absence_reason", "dec_norm")


def cutoff_reload_counts(spark: SparkSession, source_dir: str, cutoff: int = 2026 * 12 + 5 - 1) -> DataFrame:
    """Load the first publication up to a cutoff, reload it whole; merge counts of each load."""
    from gridpulse.plans.ingest import ingest_file
    from gridpulse.plans.warehouse import fresh_warehouse

    wh = fresh_warehouse(spark, source_dir, "cutoff-reload")
    path = source_path(source_dir, "outage_current")
    recs = [
        ingest_file(spark, wh, path, cutoff=cutoff, detect=False),
        ingest_file(spark, wh, path, cutoff=None, detect=False),
    ]
    rows = [(i + 1, r.get("cutoff"), r["kept"], r["inserted"], r["updated"], r["unchanged"]) for i, r in enumerate(recs)]
    return spark.createDataFrame(rows, "load int, cutoff int, kept bigint, inserted bigint, updated bigint, unchanged bigint")


# ----------------------------------------------------------------- dimensions and aggregates

def _wh(spark, source_dir):
    return build_warehouse(spark, source_dir)


def unit_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("unit_months")


def utility_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return dimensions.utility_dimension(wh.table("utilities"), wh.table("unit_months"))


def unit_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("units")


def municipality_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("municipalities")


def monthly_denominators(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("denominators")


def level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("level_shifts")


def period_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregation.period_coverage(_wh(spark, source_dir).table("unit_months"))


def utility_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregation.utility_coverage(_wh(spark, source_dir).table("unit_months"))


def unit_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregation.unit_month_summary(_wh(spark, source_dir).table("unit_months"))


def top5_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregation.top_concentration(_wh(spark, source_dir).facts())


# ----------------------------------------------------------------- detection

def _detection_inputs(spark, source_dir):
    wh = _wh(spark, source_dir)
    um = wh.table("unit_months")
    targets = spark.createDataFrame(detection.target_periods(um, detection.latest_year(um)).select("period").collect(), "period int")
    return wh, um, targets


def target_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    um = _wh(spark, source_dir).table("unit_months")
    return detection.target_periods(um, detection.latest_year(um))


def submission_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return detection.submission_failures(_wh(spark, source_dir).table("unit_months"))


def seasonal_index(spark: SparkSession, source_dir: str) -> DataFrame:
    _, um, targets = _detection_inputs(spark, source_dir)
    return detection.seasonal_index(um, targets)


def unit_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    _, um, targets = _detection_inputs(spark, source_dir)
    return detection.unit_baselines(um, targets)


def history_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    _, um, targets = _detection_inputs(spark, source_dir)
    return detection.history_gaps(um, targets)


def absent_units(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, um, targets = _detection_inputs(spark, source_dir)
    return detection.absent_units(um, wh.table("units"), targets)


def detect_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detection of every target month of the detection year on the loaded data."""
    wh, um, targets = _detection_inputs(spark, source_dir)
    return detection.detect(um, wh.table("units"), wh.table("level_shifts"), targets)


def alert_event_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each alert is made of unusually many outages or of unusually long ones."""
    found = detect_anomalies(spark, source_dir).where(F.col("severity").isin(*ALERT_SEVERITIES))
    return alerts.event_profile(found, _wh(spark, source_dir).facts())


def fleet_saturation(spark: SparkSession, source_dir: str) -> DataFrame:
    return detection.fleet_saturation(detect_anomalies(spark, source_dir))


def reconfigured_units(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return detection.reconfigured_units(detect_anomalies(spark, source_dir), wh.table("level_shifts"))


def _detected(spark, source_dir):
    """Detection inputs, the seasonal index and the detections that rest on them."""
    wh, um, targets = _detection_inputs(spark, source_dir)
    index = checkpointed(detection.seasonal_index(um, targets))
    return um, targets, index, detection.detect(um, wh.table("units"), wh.table("level_shifts"), targets, index=index)


def log_scale_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Severities beside those of fences on a logarithmic scale, to judge that rule before changing to it."""
    um, targets, index, found = _detected(spark, source_dir)
    return revalidation.log_scale_alerts(found, um, targets, index)


def log_scale_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many units of each month have each pair of present and logarithmic severity."""
    return revalidation.severity_pairs(log_scale_alerts(spark, source_dir))


def history_depth_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """What loading each further year of files is worth to detection."""
    um, targets, _, found = _detected(spark, source_dir)
    known = [r.period // 12 for r in detection.known_periods(um).collect()]
    years = sorted({y for y in known if y < max(known)})
    return revalidation.history_depth_effect(found, um, targets, years)


def regional_event_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a utility's neighbours alerted too, which tells a storm from a fault of its own."""
    wh = _wh(spark, source_dir)
    homes = revalidation.home_states(wh.facts(), wh.table("municipalities"))
    return revalidation.regional_event_check(fleet_saturation(spark, source_dir), homes)


def _stale(spark, source_dir) -> tuple[DataFrame, DataFrame]:
    """Stored outages marked by whether the republished file holds them, and the rows that its load inserted."""
    wh, name = _wh(spark, source_dir), "outage_republished"
    loads = [r for r in wh.run_snapshot() if r["status"] == "success"]
    at = max((i for i, r in enumerate(loads) if r["source_file"] == name), default=None)
    if at is None:  # rejected, so it inserted nothing
        published = merge.to_facts(_clean(spark, source_dir, (name,)))
        inserted = published.limit(0)
    else:
        run = loads[at]["run_id"]
        published = merge.to_facts(wh.cleaned_rows(run))
        changed = merge.to_facts(wh.versions().where(F.col("run_id") == run))
        # the start is part of the key, so only months in which changed outages started can hold them
        months = {r.month for r in changed.select(period_of(F.year("started_at"), F.month("started_at")).alias("month")).distinct().collect()}
        before = wh.facts(loads[at - 1]["facts_version"], start_months=months) if at else published.limit(0)
        inserted = withdrawals.inserted_outages(changed, before)
    return withdrawals.mark_stale(wh.facts(), published, inserted), inserted


def stale_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored outages that the republished file no longer holds, with the rows that may replace moved ones."""
    marked, inserted = _stale(spark, source_dir)
    return withdrawals.stale_outages(checkpointed(marked), inserted)


def withdrawn_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicators and alerts that rest on outages which are no longer published."""
    um, _, index, found = _detected(spark, source_dir)
    return withdrawals.withdrawn_by_month(_stale(spark, source_dir)[0], _wh(spark, source_dir).facts(), um, found, index)


# ----------------------------------------------------------------- reports

def _current(spark, source_dir) -> DataFrame:
    return reports.current_detections(_wh(spark, source_dir).detections())


def current_detections(spark: SparkSession, source_dir: str) -> DataFrame:
    return _current(spark, source_dir).select("run_id", "period", "unit_id", "status", "severity", "absence_reason")


def detected_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.detected_periods(_current(spark, source_dir))


def _month(spark, source_dir, t: int | None) -> int:
    return reports.report_period(_current(spark, source_dir)) if t is None else t


def _det_t(spark, source_dir, t: int | None):
    return reports.at_period(_current(spark, source_dir), _month(spark, source_dir, t))


def investigation_queue(spark: SparkSession, source_dir: str, t: int | None = None, severities: list[str] | None = None,
                        statuses: list[str] | None = None, utility: int | None = None, unit: int | None = None,
                        page: int | None = None, size: int | None = None) -> DataFrame:
    """What to look into first in one month; filtered, and as one page with the total, if asked for."""
    return reports.investigation_queue(_det_t(spark, source_dir, t), severities, statuses, utility, unit, page, size)


def _alert_rows(spark, source_dir, t: int | None):
    return reports.queue_rows(_det_t(spark, source_dir, t), severities=ALERT_SEVERITIES)


def queue_by_utility(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    return reports.queue_by_utility(reports.page(_alert_rows(spark, source_dir, t), 1, 200))


def queue_blocks(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    return reports.queue_blocks(_alert_rows(spark, source_dir, t))


def absence_groups(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    return reports.absence_groups(reports.queue_rows(_det_t(spark, source_dir, t), statuses=["absent"]))


def status_counts(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    return reports.status_counts(_det_t(spark, source_dir, t))


def most_saturated_utility(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    return reports.most_saturated(detection.fleet_saturation(_det_t(spark, source_dir, t)))


def absent_utilities(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    return reports.absent_utilities(_det_t(spark, source_dir, t), utility_dimension(spark, source_dir))


def queue_churn(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    return reports.queue_churn(_current(spark, source_dir), _month(spark, source_dir, t))


def escalations(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    return reports.escalations(_current(spark, source_dir), _month(spark, source_dir, t))


def repeat_alerts(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    return reports.repeat_alerts(_current(spark, source_dir), _month(spark, source_dir, t))


def monthly_bulletin(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    """The record that sums up one month."""
    t, det = _month(spark, source_dir, t), _current(spark, source_dir)
    reports.at_period(det, t)  # a month without detections is an error
    months = det.where(F.col("period").between(t - 2, t))
    return bulletins(months, _wh(spark, source_dir).runs(), utility_dimension(spark, source_dir)).where(F.col("period") == t)


def _indicators(spark, source_dir, t: int) -> tuple[DataFrame, DataFrame]:
    um = _wh(spark, source_dir).table("unit_months")
    now = um.where(F.col("period") == t)
    return reports.utility_indicators(now, _det_t(spark, source_dir, t)), reports.paired_yoy_change(now, um)


def utility_indicators(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    return _indicators(spark, source_dir, _month(spark, source_dir, t))[0].drop("period")


def paired_yoy_change(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    return _indicators(spark, source_dir, _month(spark, source_dir, t))[1].drop("period")


def utility_ranking(spark: SparkSession, source_dir: str, t: int | None = None, limit: int = 20) -> DataFrame:
    indicators, yoy = _indicators(spark, source_dir, _month(spark, source_dir, t))
    return _union([reports.utility_ranking(indicators, yoy, by, limit) for by in ("dec", "fec", "change")]).drop("period")


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish bulletin, queue and ranking of every detected month; the published queue."""
    wh = _wh(spark, source_dir)
    publication.publish_reports(wh)
    queue = publication.published(wh, "queue").join(publication.published(wh, "periods").select("period", "default_period"), "period")
    return queue.select("period", "default_period", "position", "total", "unit_id", "unit_name", "utility_id", "utility_code", "status", "severity", "affected")


def _index_t(spark, source_dir, t):
    det = _current(spark, source_dir).filter(F.col("period") == t)
    run = det.select("run_id").distinct()
    return _wh(spark, source_dir).seasonal_index().filter(F.col("period") == t).join(run, "run_id", "left_semi")


def unit_series(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    t = _month(spark, source_dir, t)
    um = _wh(spark, source_dir).table("unit_months")
    return reports.unit_series(um, _det_t(spark, source_dir, t), _index_t(spark, source_dir, t))


def same_month_history(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    t = _month(spark, source_dir, t)
    um = _wh(spark, source_dir).table("unit_months")
    return reports.same_month_history(um, _det_t(spark, source_dir, t), t)


def unit_top_causes(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    t = _month(spark, source_dir, t)
    return reports.unit_top_causes(_wh(spark, source_dir).facts(), _det_t(spark, source_dir, t), t)


def unit_top_feeders(spark: SparkSession, source_dir: str, t: int | None = None) -> DataFrame:
    t = _month(spark, source_dir, t)
    return reports.unit_top_feeders(_wh(spark, source_dir).facts(), _det_t(spark, source_dir, t), t)


def unit_detail(spark: SparkSession, source_dir: str, t: int | None = None, units: list[int] | None = None) -> DataFrame:
    """All there is to know of each detected unit in one month, or of the chosen ``units`` alone."""
    det_t = _det_t(spark, source_dir, t)
    return publication.details(_wh(spark, source_dir), det_t.select("period", "unit_id"), det_t, units).drop("period")


def publish_unit_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the record of every unit in every detected month; what each holds, in short."""
    wh = _wh(spark, source_dir)
    publication.publish_unit_details(wh)
    first = lambda rows, field: F.get(rows, F.lit(0))[field]
    return publication.published(wh, "details").select(
        "period", "unit_id", "unit_name", "utility_code", "queue.status", "queue.severity", F.size("series").cast("long").alias("months"),
        F.size(F.filter("series", lambda m: m["above_limit"])).cast("long").alias("months_above"),
        first("causes", "cause").alias("top_cause"), first("causes", "customer_hours").alias("top_cause_hours"), first("feeders", "feeder").alias("top_feeder"),
    )


# ----------------------------------------------------------------- profiling

NEW_FILES = ("outage_current", "outage_republished")


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.source_profile(_files(spark, source_dir))


def entity_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    old, new = _files(spark, source_dir, ("outage_legacy", "outage_current"))
    return profiling.entity_overlap(old, new)


def key_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.key_candidates(_files(spark, source_dir, NEW_FILES))


def duplicate_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_key_rows(_files(spark, source_dir, NEW_FILES))


def duplicate_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_precision(_files(spark, source_dir, NEW_FILES))


def key_multiplicity(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.key_multiplicity(_files(spark, source_dir, ("outage_legacy",))[0])


def affected_over_active(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.affected_over_active(_files(spark, source_dir))


def denominator_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.denominator_stability(_files(spark, source_dir))


def denominator_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.denominator_spread(_files(spark, source_dir))


def denominator_outlier_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.denominator_outlier_report(_files(spark, source_dir))


def _eras(spark, source_dir):
    return _files(spark, source_dir, ("outage_legacy", "outage_current"))


def era_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.era_series(*_eras(spark, source_dir))


def era_comparability(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.era_comparability(*_eras(spark, source_dir))


def indicator_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.indicator_quantiles(_eras(spark, source_dir)[1])


def coverage_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.coverage_profile(*_eras(spark, source_dir))


def value_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    old, new = _eras(spark, source_dir)
    return _union([
        profiling.value_frequencies(new, "dscmotivoexpurgo"),
        profiling.value_frequencies(old, "dsctipointerrupcao"),
        profiling.value_frequencies(old, "idemotivointerrupcao"),
    ])


def exclusion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.exclusion_rates(_files(spark, source_dir, NEW_FILES))


def cause_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.cause_cardinality(*_eras(spark, source_dir))


def _mapped_causes(spark, source_dir) -> tuple[DataFrame, DataFrame]:
    """Volumes per month and cause text, and the pair of each text, which is also stored."""
    wh = _wh(spark, source_dir)
    volumes = checkpointed(causes.cause_volumes(wh.facts()))
    mapping = checkpointed(causes.map_causes(volumes, causes.cause_pairs(_files(spark, source_dir, NEW_FILES))))
    if wh.latest_success():
        wh.write_table(mapping, "cause_pairs", wh.latest_success()["tables_version"])
    return volumes, mapping


def cause_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outages of both layouts per month, cause and detail of the new taxonomy."""
    return causes.cause_totals(*_mapped_causes(spark, source_dir))


def unmapped_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cause texts that fit no pair of the taxonomy, most customer-hours first."""
    return causes.unmapped_causes(_mapped_causes(spark, source_dir)[1])


def duration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duration_profile(_files(spark, source_dir))


def municipality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.municipality_profile(_files(spark, source_dir, NEW_FILES))


def municipality_prefix_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.municipality_prefix_rows(_files(spark, source_dir, NEW_FILES))


def approx_indicator_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_indicator_quantiles(_wh(spark, source_dir).table("unit_months"))


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(_files(spark, source_dir))


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_duration_quantiles(_clean(spark, source_dir))

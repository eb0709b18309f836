"""What loads change, what alerts are made of, and causes across layouts."""

import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from gridpulse.operators import alerts, causes
from gridpulse.plans import changes, jobs
from gridpulse.plans.warehouse import build_warehouse

DETECTION = "period int, unit_id long, status string, severity string, absence_reason string, events int, affected long, active int"


def detections(spark, rows):
    return spark.createDataFrame([(p, u, "evaluated", s, None, 1, a, 9) for p, u, s, a in rows], DETECTION)


def test_alert_changes(spark):
    before = detections(spark, [(1, 1, "high", 1), (1, 2, "moderate", 1), (1, 3, "high", 1), (1, None, "high", 1), (1, 6, "high", 1), (2, 9, "high", 1)])
    now = detections(spark, [(1, 1, "moderate", 1), (1, 2, "high", 1), (1, 3, "normal", 1), (1, None, "high", 1), (1, 5, "high", 1)])
    got = {(r.unit_id, r.change, r.severity, r.severity_before) for r in alerts.alert_changes(now, before).collect()}
    assert got == {
        (1, "milder", "moderate", "high"), (2, "worse", "high", "moderate"), (3, "withdrawn", None, "high"),
        (5, "new", "high", None), (6, "withdrawn", None, "high"),
    }


def test_detection_changes(spark):
    before = detections(spark, [(1, 1, "high", 1), (1, 2, None, None), (1, None, None, 5), (1, 4, None, 1), (3, 1, None, 1)])
    now = detections(spark, [(1, 1, "normal", 1), (1, 2, None, None), (1, None, None, 6), (1, 5, None, 1), (2, 1, None, 1)])
    got = {r.period: tuple(r)[1:] for r in alerts.detection_changes(now, before).collect()}
    assert got == {1: (4, True, 1, 1, 1, 1, True), 2: (1, False, None, None, None, None, None)}


def test_loads_are_announced_once(spark, sf001):
    wh = build_warehouse(spark, sf001)
    first = changes.announce_alerts(wh).collect()
    again = changes.announce_alerts(build_warehouse(spark, sf001)).collect()
    assert first and sorted(map(repr, first)) == sorted(map(repr, again))
    alerting = wh.detections().where("severity in ('high', 'moderate')").select("run_id", "period", "unit_id", "severity").collect()
    shown = {}
    for r in sorted(first, key=lambda r: r.run_id):  # following the announcements leads to the current alerts
        shown[r.period, r.unit_id] = r.severity
    latest = defaultdict(int)
    for r in wh.detections().select("run_id", "period").distinct().collect():
        latest[r.period] = max(latest[r.period], r.run_id)
    assert {k: s for k, s in shown.items() if s} == {(r.period, r.unit_id): r.severity for r in alerting if r.run_id == latest[r.period]}


def test_event_profile_equals_plain_medians(spark, sf001):
    facts = jobs.outage_store(spark, sf001)
    months = defaultdict(lambda: defaultdict(list))
    for r in facts.where("period is not null").select("unit_id", "period", "duration_min").collect():
        months[r.unit_id][r.period].append(r.duration_min)
    found = jobs.alert_event_profile(spark, sf001).collect()
    assert found
    for r in found:
        past = [v for p, v in months[r.unit_id].items() if p < r.period]
        assert r.events == len(months[r.unit_id][r.period])
        assert r.usual_events == statistics.median(map(len, past))
        assert r.median_minutes == statistics.median(months[r.unit_id][r.period])
        assert r.usual_minutes == statistics.median(map(statistics.median, past))
        assert r.profile == ("many" if r.events_ratio > r.minutes_ratio else "long" if r.events_ratio < r.minutes_ratio else "both")


def test_causes_match_the_longest_pair(spark):
    pairs = spark.createDataFrame([("Árvore", "Queda", "ARVORE|QUEDA"), ("x", "Árvore - Queda", "X|ARVORE|QUEDA"), ("Raio", "Raio", "RAIO|RAIO")],
                                  "cause string, detail string, folded string")
    rows = [(1, t, 10, 60) for t in ("Rede;árvore ; queda ", "X - arvore;QUEDA", "raio", "subRAIO;raio")] + [(1, None, None, 5), (None, "raio", 1, 60)]
    volumes = causes.cause_volumes(spark.createDataFrame(rows, "period int, cause string, affected int, duration_min int"))
    mapping = causes.map_causes(volumes, pairs)
    assert {r.text: r.cause for r in mapping.collect()} == {rows[0][1]: "Árvore", rows[1][1]: "x", "raio": None, "subRAIO;raio": None}
    got = {(r.cause, r.detail): (r.events, r.affected, r.customer_hours) for r in causes.cause_totals(volumes, mapping).collect()}
    assert got == {("Árvore", "Queda"): (1, 10, 10.0), ("x", "Árvore - Queda"): (1, 10, 10.0), (None, None): (3, 20, 20.0)}
    assert [r.text for r in causes.unmapped_causes(mapping).collect()] == ["raio", "subRAIO;raio"]


def test_cause_history_keeps_every_dated_outage(spark, sf001):
    got = jobs.cause_history(spark, sf001)
    assert got.agg(F.sum("events")).first()[0] == jobs.outage_store(spark, sf001).where("period is not null").count()
    assert got.where("cause is not null and period < 2026 * 12").count() > 0


def test_backfill_covers_every_load(spark, sf001):
    got = jobs.detection_backfill_consistency(spark, sf001).collect()
    assert {r.source_file for r in got if not r.detected_before} >= {"outage_legacy"}
    assert any(r.changed for r in got if r.source_file == "outage_republished")
    assert all(not r.added and not r.revised for r in got if r.source_file == "outage_current" and r.period < 2024 * 12)


def test_stage_times_fit_into_each_load(spark, sf001):
    loads = defaultdict(list)
    for r in sorted(jobs.ingest_timing(spark, sf001).collect(), key=lambda r: r.position):
        loads[r.source_file].append(r)
    for stages in loads.values():
        assert [r.stage for r in stages] == ["clean", "merge", "tables", "detection"]
        assert all(r.seconds >= 0 for r in stages) and sum(r.seconds for r in stages) <= stages[0].load_seconds

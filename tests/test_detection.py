"""Detection inputs against plain Python, over random unit-months made up for the test."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.operators import detection
from gridpulse.sources.store import Warehouse

MONTHS = [p for p in range(24200, 24224) if p != 24210]  # no unit reports in one month
TARGETS = (24215, 24223)


@pytest.fixture(scope="module")
def unit_months():
    """Thirty units of three utilities with gaps, one utility silent in some months, and rows without a unit id."""
    draw, out = random.Random(12), []
    for unit in [None, *range(30)]:
        first, last = draw.choice(MONTHS[:6]), draw.choice([24218, 24223, 24223])
        for p in MONTHS:
            silent = unit is not None and unit % 3 == 2 and p in (24206, 24215)
            if first <= p <= last and draw.random() < 0.85 and not silent:
                out.append(dict(
                    unit_id=unit, utility_id=None if unit is None else unit % 3, period=p, dec_approx=draw.choice([None, 0.0, draw.random() * 9, draw.random() * 9, 2.5]),
                    period_covered=draw.random() < 0.9, utility_covered=True, denominator_outlier=draw.random() < 0.1, active=500, events=1, affected=1))
    return out


@pytest.fixture(scope="module")
def um(spark, unit_months):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.UNIT_MONTHS) for r in unit_months], schemas.UNIT_MONTHS).repartition(5).cache()


@pytest.fixture(scope="module")
def targets(spark):
    return spark.createDataFrame([(t,) for t in TARGETS], "period int")


def _failures(rows):
    out = set()
    for u in (None, 0, 1, 2):
        counts = {p: sum(r["utility_id"] == u and r["period"] == p for r in rows) for p in MONTHS}
        seen = [p for p in MONTHS if counts[p]]
        typical = median(counts[p] for p in seen)
        out |= {(u, p, counts[p], typical) for p in MONTHS if p >= seen[0] and counts[p] < typical / 2}
    return out


def test_submission_failures(um, unit_months):
    want = _failures(unit_months)
    assert {tuple(r) for r in detection.submission_failures(um).collect()} == want
    assert {(2, 24206), (2, 24215)} <= {x[:2] for x in want}


def test_gaps_and_absences(spark, um, targets, unit_months):
    failed = {x[:2] for x in _failures(unit_months)}
    units = spark.createDataFrame([(u, u % 3) for u in range(30)], "unit_id long, utility_id long")
    gaps, absent = {}, {}
    for t in TARGETS:
        for u in {r["unit_id"] for r in unit_months}:
            own = {r["period"] for r in unit_months if r["unit_id"] == u}
            past = sorted(p for p in own if p < t)
            owner = None if u is None else u % 3
            window = [p for p in MONTHS if past and past[0] <= p < t]
            silent = {p for p in window if (owner, p) in failed and owner is not None}
            if past:
                gaps[t, u] = len(silent), len(set(window) - silent - own)
            if t not in own and sum(p >= t - 12 for p in past) >= 6:
                absent[t, u] = past[-1], "utility_absent" if (owner, t) in failed and owner is not None else "unit_retired" if t - past[-1] >= 3 else "unit_quiet"
    assert {(r["period"], r["unit_id"]): (r["submission_gaps"], r["unit_gaps"]) for r in detection.history_gaps(um, targets).collect()} == gaps
    assert {(r["period"], r["unit_id"]): (r["last_seen"], r["reason"]) for r in detection.absent_units(um, units, targets).collect()} == absent
    assert {reason for _, reason in absent.values()} == {"utility_absent", "unit_retired", "unit_quiet"}


def test_seasonal_index_and_baselines(um, targets, unit_months):
    usable = [r for r in unit_months if r["period_covered"] and r["dec_approx"] is not None]
    index = {}
    for t in TARGETS:
        past = [r for r in usable if r["period"] < t]
        for month in {r["period"] % 12 for r in past}:
            index[t, month + 1] = median(r["dec_approx"] for r in past if r["period"] % 12 == month) / median(r["dec_approx"] for r in past)
    got = {(r["period"], r["month"]): r["factor"] for r in detection.seasonal_index(um, targets).collect()}
    assert got == pytest.approx(index)
    for r in detection.unit_baselines(um, targets).collect():
        own = [x for x in usable if x["unit_id"] == r["unit_id"] and x["period"] < r["period"] and not x["denominator_outlier"]]
        norms = [x["dec_approx"] / f for x in own if (f := index[r["period"], x["period"] % 12 + 1])]
        assert (r["points"], r["median"]) == (len(norms), pytest.approx(median(norms)))
    counts = detection.value_counts(um)
    assert counts.agg(F.sum("rows")).first()[0] == len(usable)


def test_detection_moves_each_unit_month_once(spark, um, targets):
    """No exchange or checkpoint holds a unit-month once per later target."""
    units = spark.createDataFrame([(u, u % 3) for u in range(30)], "unit_id long, utility_id long")
    shifts = spark.createDataFrame([(3, 24216)], "unit_id long, period int")
    found = detection.detect(um, units, shifts, targets)
    assert {(r["period"], r["unit_id"]) for r in found.where("reconfigured").collect()} == {
        (r["period"], r["unit_id"]) for r in detection.reconfigured_units(found, shifts).collect()} == {(24223, 3)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(struct(period") == 1
    fleet = {(r["period"], r["utility_id"]): r for r in detection.fleet_saturation(found).collect()}
    rows = found.collect()
    for (t, u), r in fleet.items():
        own = [x for x in rows if (x["period"], x["utility_id"]) == (t, u)]
        evaluated, alerts = sum(x["status"] == "evaluated" for x in own), sum(x["severity"] in ("high", "moderate") for x in own)
        assert (r["evaluated"], r["alerts"], r["saturation"]) == (evaluated, alerts, alerts / evaluated if evaluated else None)


def test_stored_detections_replace_only_their_own_month(spark, um, targets, scratch):
    wh = Warehouse(spark, f"{scratch}/store")
    units = spark.createDataFrame([(u, u % 3) for u in range(30)], "unit_id long, utility_id long")
    shifts = spark.createDataFrame([], "unit_id long, period int")
    wh.detect_into(um, units, shifts, targets, 1)
    wh.detect_into(um, units, shifts, targets, 2)
    count = lambda: {(r["run_id"], r["period"]): r["count"] for r in wh.all_detections().groupBy("run_id", "period").count().collect()}
    before, fewer = count(), um.where("unit_id < 10")
    assert set(before) == {(run, t) for run in (1, 2) for t in TARGETS}
    wh.detect_into(fewer, units, shifts, targets.where(F.col("period") == TARGETS[0]), 2)
    after = count()
    assert after.pop((2, TARGETS[0])) < before.pop((2, TARGETS[0])) and after == before
    assert wh.all_seasonal_index().where("run_id = 1").select("period").distinct().count() == 2

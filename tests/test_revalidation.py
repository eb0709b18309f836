"""Checks of alerts and of withdrawn outages against plain Python and against whole detections."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.operators import detection, revalidation, withdrawals
from gridpulse.operators.merge import FACT_COLUMNS
from gridpulse.settings import Settings
from tests.helpers import assert_same
from tests.test_detection import targets, um, unit_months

SETTINGS = Settings(min_baseline_points=5)


@pytest.fixture(scope="module")
def detected(spark, um, targets):
    units = um.groupBy("unit_id").agg(F.max("utility_id").alias("utility_id")).where("unit_id is not null").withColumn("unit_name", F.lit("x"))
    shifts = spark.createDataFrame([], schemas.LEVEL_SHIFTS)
    index = detection.seasonal_index(um, targets).cache()
    return lambda um=um, index=index: detection.detect(um, units, shifts, targets, SETTINGS, index), index


def _quantile(values, p):
    at = (len(values) - 1) * p
    low, high = values[math.floor(at)], values[math.ceil(at)]
    return low if low == high else low + (high - low) * (at - math.floor(at))


def test_log_scale_equals_plain_python(um, targets, detected):
    detect, index = detected
    found = detect().cache()
    got = revalidation.log_scale_alerts(found, um, targets, index).cache()
    norms = {(r.period, r.unit_id): r.norms for r in detection.past_indicators(um, targets, index).collect()}
    judged = {(r.period, r.unit_id): r for r in found.where("status = 'evaluated'").collect()}
    rows = got.collect()
    assert len(rows) == len(judged) > 10
    for r in rows:
        d = judged[r.period, r.unit_id]
        logs = [math.log(v) for v in norms[r.period, r.unit_id] if v > 0]
        assert len(norms[r.period, r.unit_id]) == d.baseline_points
        if not logs:
            assert r.severity_log is None and r.alert_limit_log is None
            continue
        q1, q3 = _quantile(logs, 0.25), _quantile(logs, 0.75)
        x = math.log(d.dec_norm) if d.dec_norm else -math.inf
        want = "high" if x > q3 + 3 * (q3 - q1) else "moderate" if x > q3 + 1.5 * (q3 - q1) else "drop" if x < q1 - 1.5 * (q3 - q1) else "normal"
        assert (r.severity, r.severity_log) == (d.severity, "normal" if d.dec_norm is None else want)
        assert math.isclose(r.alert_limit_log, math.exp(q3 + 1.5 * (q3 - q1)))
    assert revalidation.severity_pairs(got).agg(F.sum("units")).first()[0] == len(rows)


def test_less_history_equals_detecting_without_it(um, targets, detected):
    detect, index = detected
    whole = {(r.period, r.unit_id): r.severity in ("high", "moderate") for r in detect().collect()}
    got = {(r.first_year, r.period): r for r in revalidation.history_depth_effect(detect(), um, targets, [2016, 2017], SETTINGS).collect()}
    assert len(got) == 4
    for year in (2016, 2017):
        masked = um.withColumn("period_covered", F.col("period_covered") & (F.col("period") >= year * 12))  # uncovered months are no history
        rows = detect(masked, detection.seasonal_index(masked, targets)).collect()
        for t in (24215, 24223):
            here = [r for r in rows if r.period == t]
            points = [r.baseline_points for r in here if r.status == "evaluated"]
            alerts = {r.unit_id for r in here if r.severity in ("high", "moderate")}
            before = {u for (p, u), alert in whole.items() if p == t and alert}
            r = got[year, t]
            assert (r.evaluated, r.no_baseline) == (len(points), sum(r.status == "no_baseline" for r in here))
            assert r.mean_points == pytest.approx(sum(points) / len(points)) if points else r.mean_points is None
            assert (r.alerts, r.gained, r.lost) == (len(alerts), len(alerts - before), len(before - alerts))
    assert all(r.gained == r.lost == 0 for (year, _), r in got.items() if year == 2016)
    assert revalidation.history_depth_effect(detect(), um, targets, []).columns == schemas.HISTORY_DEPTH.names


def test_neighbours_of_a_surge(spark):
    places = spark.createDataFrame([(3300001, "RJ"), (3500001, "SP"), (9900001, None)], schemas.MUNICIPALITIES)
    rows = [(1, 3500001), (1, 3300001), (2, 3300001), (2, 3300001), (2, 3500001), (3, 3500001), (4, None), (5, 9900001), (None, 3500001)]
    homes = revalidation.home_states(spark.createDataFrame(rows, "utility_id long, municipality int"), places)
    assert {tuple(r) for r in homes.collect()} == {(1, "RJ"), (2, "RJ"), (3, "SP")}  # a tie for the first
    fleets = [(7, 1, 10, 5), (7, 2, 20, 5), (7, 3, 10, 1), (7, 4, 10, 9), (7, None, 10, 9), (7, 6, 0, 0), (8, 1, 10, 2)]
    saturation = spark.createDataFrame([(*f, f[3] / f[2] if f[2] else None, False) for f in fleets],
                                       "period int, utility_id long, evaluated long, alerts long, saturation double, regional_event boolean")
    got = {(r.period, r.utility_id): (r.neighbours, r.neighbour_saturation, r.elsewhere_saturation)
           for r in revalidation.regional_event_check(saturation, homes).collect()}
    assert got == {(7, 1): (1, 0.25, 0.1), (7, 2): (1, 0.5, 0.1), (7, 3): (0, None, 10 / 30), (7, 4): (0, None, None), (8, 1): (0, None, None)}


def fact(spark, rows):
    """Facts made up for the test: code, unit, day of the start, layout and customers affected for an hour."""
    base = dict.fromkeys(FACT_COLUMNS) | {"utility_id": 1, "feeder": "", "seq": 1, "duration_min": 60, "excluded": False, "period": 24200}
    made = [base | dict(outage_code=c, unit_id=u, started_at=datetime(2016, 9, d), layout=layout, affected=n) for c, u, d, layout, n in rows]
    names = schemas.FACTS.names
    return spark.createDataFrame([tuple(r[n] for n in names) for r in made], schemas.FACTS)


def test_withdrawn_outages(spark):
    same, late, gone, old = ("a", 1, 1, "new", 10), ("b", 1, 2, "new", 900), ("c", 1, 3, "new", None), ("d", 1, 4, "legacy", 20)
    again, alone, nameless = ("b", 1, 5, "new", 30), ("e", None, 6, "new", 5), (None, 2, 7, "new", 1)
    before = fact(spark, [same, late, gone, old, alone, nameless])
    published = fact(spark, [same, again, (None, 2, 8, "new", 1)])
    inserted = withdrawals.inserted_outages(published, before)
    assert {r.started_at.day for r in inserted.collect()} == {5, 8}
    store = fact(spark, [same, late, gone, old, alone, nameless, again, (None, 2, 8, "new", 1)])
    marked = withdrawals.mark_stale(store, published, inserted)
    assert {r.started_at.day: r.stale for r in marked.collect()} == {1: None, 2: "moved", 3: "withdrawn", 5: None, 6: "withdrawn", 7: "withdrawn", 8: None}
    listed = [(r.outage_code, r.role, r.started_at.day) for r in withdrawals.stale_outages(marked, inserted).collect()]
    assert [r for r in listed if r[0] == "b"] == [("b", "moved", 2), ("b", "replacement", 5)] and len(listed) == 5

    months = [dict(unit_id=u, period=24200, events=e, active=100, denominator_outlier=False, dec_approx=d) for u, e, d in ((1, 5, 9.6), (None, 1, 0.05), (2, 2, 0.02))]
    um = spark.createDataFrame([tuple(m.get(n) for n in schemas.UNIT_MONTHS.names) for m in months], schemas.UNIT_MONTHS)
    found = spark.createDataFrame([(1, 24200, "high", 0.5, 0.8, 0.2)],
                                  "unit_id long, period int, severity string, baseline_median double, baseline_q3 double, baseline_iqr double")
    index = spark.createDataFrame([(24200, 9, 0.5), (24200, 8, 7.0)], "period int, month int, factor double")
    got = {r.unit_id: tuple(r)[2:] for r in withdrawals.withdrawn_by_month(marked, store, um, found, index).collect()}
    assert got == {
        1: (1, 1, 5, 9.6, 0.6, "high", "moderate"),  # (10 + 20 + 30) customer-hours over 100 customers, seasonally doubled
        None: (0, 1, 1, 0.05, None, None, None), 2: (0, 1, 2, 0.02, 0.01, None, None),
    }


def test_jobs_agree_with_the_store(spark, sf001):
    from gridpulse.plans import jobs

    found = jobs.detect_anomalies(spark, sf001)
    compared = jobs.log_scale_alerts(spark, sf001)
    assert_same(compared.select("period", "unit_id", "severity"), found.where("status = 'evaluated'").select("period", "unit_id", "severity").toPandas())
    depth = jobs.history_depth_effect(spark, sf001).collect()
    assert depth and all(r.gained == r.lost == 0 for r in depth if r.first_year == min(d.first_year for d in depth))
    stale = jobs.stale_outages(spark, sf001).where("role <> 'replacement' and period is not null").count()
    assert stale == sum(r.moved + r.withdrawn for r in jobs.withdrawn_outages(spark, sf001).collect())
    assert jobs.regional_event_check(spark, sf001).where("neighbours > 0").count() > 0

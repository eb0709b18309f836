"""Reports against plain Python, over a few months of detections made up for the test."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.operators import detection, reports
from gridpulse.operators.bulletin import bulletins

T = 2026 * 12 + 5
ALERTS = ("high", "moderate")


def made(schema, **values):
    return tuple(values.get(f.name) for f in schema)


@pytest.fixture(scope="module")
def rows():
    """Four detected months, one missing before the last three; units of three utilities, and a few odd rows."""
    draw, out = random.Random(4), []
    for t in (T - 4, T - 2, T - 1, T):
        for unit in range(1, 61):
            absent = draw.random() < 0.15
            status = "absent" if absent else draw.choice(["evaluated"] * 8 + ["outlier", "low_coverage"])
            out.append(dict(
                run_id=2, period=t, unit_id=unit, utility_id=unit % 3 + 1 if unit < 58 else 9, status=status,
                severity=draw.choice(["high", "moderate", "normal", "drop"]) if status == "evaluated" else None,
                absence_reason=draw.choice(["utility_absent", "unit_quiet", "unit_retired"]) if absent else None,
                last_seen=t - 1 if absent else None, affected=None if absent else draw.randrange(40), dec_norm=draw.random() * 9,
                alert_limit=draw.random() * 9, deviation_iqr=draw.random(), fleet_saturation=0.5, baseline_median=2.0,
            ))
    return out


@pytest.fixture(scope="module")
def det(spark, rows):
    return spark.createDataFrame([made(schemas.DETECTIONS, **r) for r in rows], schemas.DETECTIONS).repartition(4).cache()


def at(rows, t, *severities):
    return [r for r in rows if r["period"] == t and (not severities or r["severity"] in severities)]


def ranked(rows):
    return sorted(rows, key=lambda r: (r["affected"] is None, -(r["affected"] or 0), r["unit_id"]))


def test_queue_positions_pages_and_totals(det, rows):
    queue = {r["unit_id"]: r for r in reports.queue_rows(det.where(F.col("period") == T)).collect()}
    for place, r in enumerate(ranked(at(rows, T)), 1):
        got = queue[r["unit_id"]]
        fleet = sum(x["status"] == "evaluated" for x in at(rows, T) if x["utility_id"] == r["utility_id"])
        assert (got["position"], got["total"], got["fleet_evaluated"], got["regional_event"]) == (place, 60, fleet, fleet >= 10)
        assert (got["absence_note"] is None) == (r["status"] != "absent") and got["utility_tax_id"] == f"{r['utility_id']:014d}"
    wanted = [r for r in ranked(at(rows, T, "high")) if r["utility_id"] == 2]
    page = reports.investigation_queue(det.where(F.col("period") == T), ["high"], utility=2, page_no=2, size=2).collect()
    assert [(r["position"], r["unit_id"], r["total"]) for r in page] == [(i, r["unit_id"], len(wanted)) for i, r in enumerate(wanted, 1)][2:4]
    assert "total" not in reports.investigation_queue(det).columns
    with pytest.raises(ValueError):
        reports.page(det, 1, 201)


def test_groups_of_the_queue(det, rows):
    alerts = ranked(at(rows, T, *ALERTS))
    alert_rows = reports.queue_rows(det.where(F.col("period") == T), severities=ALERTS)
    by_utility = {r["utility_id"]: r for r in reports.queue_by_utility(reports.page(alert_rows, 1, 10)).collect()}
    first = alerts[:10]
    order = sorted({r["utility_id"] for r in first}, key=lambda u: (-sum(r["utility_id"] == u for r in first), [r["utility_id"] for r in first].index(u)))
    for place, utility in enumerate(order, 1):
        got, own = by_utility[utility], [r["unit_id"] for r in first if r["utility_id"] == utility]
        assert (got["group_position"], got["alerts"], got["unit_ids"]) == (place, len(own), own)

    fleets = {u: sum(r["status"] == "evaluated" and r["utility_id"] == u for r in at(rows, T)) for u in (1, 2, 3, 9)}
    blocks = [[r for r in alerts if r["utility_id"] == u] for u in fleets if fleets[u] >= 10] + [[r] for r in alerts if fleets[r["utility_id"]] < 10]
    want = sorted(((sum(r["affected"] for r in b), len(b), sum(r["severity"] == "high" for r in b)) for b in blocks if b), reverse=True)
    got = reports.queue_blocks(alert_rows).orderBy("position").collect()
    assert sorted(((r["affected"], r["units"], r["high"]) for r in got), reverse=True) == want
    assert [r["affected"] for r in got] == [x[0] for x in want]

    absent = reports.absence_groups(reports.queue_rows(det.where(F.col("period") == T), statuses=["absent"])).collect()
    for r in absent:
        own = [x["unit_id"] for x in ranked(at(rows, T)) if (x["utility_id"], x["absence_reason"]) == (r["utility_id"], r["absence_reason"])]
        assert (r["units"], r["unit_ids"], r["first_unit"]) == (len(own), own, own[0])
    assert sum(r["units"] for r in absent) == sum(r["status"] == "absent" for r in at(rows, T))


def expected_bulletin(rows, t, last):
    now, before = at(rows, t, *ALERTS), at(rows, t - 1, *ALERTS)
    ids = lambda found: {r["unit_id"] for r in found}
    known, units = bool(at(rows, t - 1)), lambda found, n: [(r["unit_id"], r["affected"]) for r in ranked(found)[:n]]
    evaluated = [r for r in at(rows, t) if r["status"] == "evaluated"]
    counts = {("severity", s): len(at(rows, t, s)) for s in ("high", "moderate", "normal", "drop")}
    counts[("total", "considered")] = len(at(rows, t))
    silent = {}
    for r in at(rows, t):
        if r["absence_reason"] == "utility_absent":
            silent[r["utility_id"]] = silent.get(r["utility_id"], 0) + 1
    fleets = [(sum(r["utility_id"] == u for r in now) / n, u) for u in (1, 2, 3, 9) if (n := sum(r["utility_id"] == u for r in evaluated)) >= 10]
    return dict(
        counts=counts, share=len(at(rows, t, "high")) / len(evaluated), churn=(len(now), len(before), len(now) - len(before), len(ids(now) - ids(before)), len(ids(before) - ids(now))) if known else (len(now), *[None] * 4),
        silent=[(u, n, last.get(u)) for u, n in sorted(silent.items(), key=lambda x: (-x[1], x[0]))],
        saturated=max(fleets, key=lambda f: (f[0], sum(r["utility_id"] == f[1] for r in now), -f[1])),
        escalated=units([r for r in now if r["severity"] == "high" and r["unit_id"] in ids(at(rows, t - 1, "moderate"))], 5),
        repeated=units([r for r in now if r["unit_id"] in ids(before) & ids(at(rows, t - 2, *ALERTS))], 5),
        top=units(now, 3),
    )


def test_bulletins_of_all_months(spark, det, rows):
    last = {1: T - 1, 2: T}
    runs = spark.createDataFrame([(2, "success"), (3, "running")], "run_id long, status string")
    utilities = spark.createDataFrame([(u, p) for u, p in last.items()], "utility_id long, last_submission int")
    found = {r["period"]: r for r in bulletins(det, runs, utilities).collect()}
    assert set(found) == {T - 4, T - 2, T - 1, T}
    for t, got in found.items():
        want = expected_bulletin(rows, t, last)
        counts = {(c["kind"], c["value"]): c for c in got["counts"]}
        assert got["run_status"] == "success"
        assert {k: counts[k]["units"] for k in want["counts"]} == want["counts"]
        assert counts[("severity", "high")]["share"] == want["share"] and counts[("status", "absent")]["share"] is None
        assert tuple(got["churn"]) == want["churn"] and [tuple(x) for x in got["silent"]] == want["silent"]
        assert (got["saturated"]["saturation"], got["saturated"]["utility_id"]) == want["saturated"]
        assert [tuple(x) for x in got["escalated"]] == want["escalated"] and [tuple(x) for x in got["repeated"]] == want["repeated"]
        assert [(x["unit_id"], x["affected"]) for x in got["top_alerts"]] == want["top"]
    # the reports of one month say the same
    want = expected_bulletin(rows, T, last)
    assert tuple(reports.queue_churn(det, T).first())[1:] == want["churn"]
    assert [(r["unit_id"], r["affected"]) for r in reports.escalations(det, T).orderBy("position").collect()] == want["escalated"]
    assert [(r["unit_id"], r["affected"]) for r in reports.repeat_alerts(det, T).orderBy("position").collect()] == want["repeated"]
    assert [tuple(r)[1:] for r in reports.absent_utilities(det.where(F.col("period") == T), utilities).orderBy("position").collect()] == want["silent"]
    assert {(r["kind"], r["value"]): r["units"] for r in reports.status_counts(det.where(F.col("period") == T)).collect()}.items() >= want["counts"].items()
    assert reports.repeat_alerts(det, T - 1).first()["detected_in_window"] == 2  # unknown: a month is missing
    best = reports.most_saturated(detection.fleet_saturation(det.where(F.col("period") == T))).first()
    assert (best["saturation"], best["utility_id"], best["regional_event"]) == (*want["saturated"], want["saturated"][0] >= 0.5)


def test_months_and_runs(spark, det):
    months = [tuple(r) for r in reports.detected_periods(det).orderBy("position").collect()]
    assert months == [(1, T, T - 1, True), (2, T - 1, T - 2, False), (3, T - 2, None, False), (4, T - 4, None, False)]
    begun = det.where(F.col("period") == T).withColumns({"period": F.lit(T + 1), "status": F.lit("low_coverage")})
    assert reports.report_period(det.unionByName(begun)) == T and reports.report_period(begun) == T + 1
    later = det.where(F.col("period") == T).withColumn("run_id", F.lit(7).cast("long")).limit(5)
    current = reports.current_detections(det.unionByName(later))
    assert {(r["period"], r["run_id"]): r["count"] for r in current.groupBy("period", "run_id").count().collect()} == {
        (T - 4, 2): 60, (T - 2, 2): 60, (T - 1, 2): 60, (T, 7): 5}
    with pytest.raises(reports.NoDetectionsError):
        reports.at_period(det, T + 9)


@pytest.fixture(scope="module")
def unit_months():
    draw = random.Random(8)
    return [dict(unit_id=u, period=p, utility_id=u % 3 + 1, active=100 + u, events=3, dec_approx=None if draw.random() < 0.1 else draw.random() * 5, fec_approx=draw.random())
            for u in range(1, 40) for p in (T - 12, T - 1, T) if draw.random() < 0.8]


def _half_up(x, places):
    return int(x * 10**places + 0.5) / 10**places


def test_indicators_and_ranking(spark, det, rows, unit_months):
    um = spark.createDataFrame([made(schemas.UNIT_MONTHS, **r) for r in unit_months], schemas.UNIT_MONTHS)
    now = um.where(F.col("period") == T)
    indicators, yoy = reports.utility_indicators(now, det), reports.paired_yoy_change(now, um)
    known = {(r["unit_id"], r["period"]): r for r in unit_months if r["dec_approx"] is not None}
    want = {}
    for u in (1, 2, 3):
        here = [r for (_, p), r in known.items() if p == T and r["utility_id"] == u]
        pairs = [(r["dec_approx"], known[r["unit_id"], T - 12]["dec_approx"]) for r in here if (r["unit_id"], T - 12) in known]
        old = median(b for _, b in pairs)
        change = _half_up((median(a for a, _ in pairs) - old) / old * 100 + 1000, 1) - 1000 if 2 * len(pairs) >= len(here) else None
        want[u] = (len(here), sum(r["active"] for r in here), median(r["dec_approx"] for r in here), median(r["fec_approx"] for r in here), change)
    got = {r["utility_id"]: r for r in indicators.collect()}
    changes = {r["utility_id"]: r["change_pct"] for r in yoy.collect()}
    for u, (units, active, dec, fec, change) in want.items():
        assert (got[u]["units"], got[u]["active"]) == (units, active)
        assert (got[u]["median_dec"], got[u]["median_fec"], changes[u]) == pytest.approx((dec, fec, change))
        assert got[u]["alerts"] == sum(r["utility_id"] == u for r in at(rows, T, *ALERTS))
    for by, k in (("dec", 2), ("fec", 3), ("change", 4)):
        places = {r["utility_id"]: r["position"] for r in reports.utility_ranking(indicators, yoy, by).collect()}
        value = lambda u: want[u][k] if k == 4 else _half_up(want[u][k], 2)
        assert [places[u] for u in sorted(want, key=lambda u: (value(u) is None, -(value(u) or 0), -want[u][2], u))] == [1, 2, 3]


def test_drill_down(spark, det, unit_months):
    det_t = det.where(F.col("period") == T)
    um = spark.createDataFrame([made(schemas.UNIT_MONTHS, **r) for r in unit_months], schemas.UNIT_MONTHS)
    month = T % 12 + 1
    index = spark.createDataFrame([(month, 2.0, T, 2)], schemas.SEASONAL_INDEX)
    limits = {r["unit_id"]: r["alert_limit"] for r in det_t.collect()}
    series = {(r["unit_id"], r["period"]): r for r in reports.unit_series(um, det_t, index).collect()}
    assert len(series) == len(unit_months)
    for r in unit_months:
        got, factor = series[r["unit_id"], r["period"]], 2.0 if r["period"] % 12 == T % 12 else 1.0
        assert (got["factor"], got["expected"], got["limit"]) == pytest.approx((factor, 2 * factor, limits[r["unit_id"]] * factor))
        assert got["above_limit"] == (None if r["dec_approx"] is None else r["dec_approx"] > _half_up(limits[r["unit_id"]] * factor, 2))
    same = {(r["unit_id"], r["year"]) for r in reports.same_month_history(um, det_t, T).collect()}
    assert same == {(r["unit_id"], r["period"] // 12) for r in unit_months if r["period"] % 12 == T % 12}

    facts = [made(schemas.FACTS, unit_id=1, period=p, layout=layout, feeder=f"F{k % 25}" if k % 9 else "", cause=f"C{k % 13}" if k % 13 else None, affected=k, duration_min=60)
             for k in range(60) for p, layout in ((T, "new"), (T - 1, "new"), (T, "legacy"))]
    table = spark.createDataFrame(facts, schemas.FACTS)
    hours = lambda name, keep: sorted(((-sum(k * n for k in range(60) if keep(k) and name(k) == x), x is None, x or "") for x in {name(k) for k in range(60) if keep(k)} for n in [2 if name is cause else 1]))
    cause, feeder = (lambda k: f"C{k % 13}" if k % 13 else None), (lambda k: f"F{k % 25}")
    got = reports.unit_top_causes(table, det_t, T).orderBy("position").collect()
    assert [(-r["customer_hours"], r["cause"] is None, r["cause"] or "") for r in got] == hours(cause, lambda k: True)[:10]
    got = reports.unit_top_feeders(table, det_t, T).orderBy("position").collect()
    assert [(-r["customer_hours"], False, r["feeder"]) for r in got] == hours(feeder, lambda k: k % 9)[:20]
    assert reports.unit_top_feeders(table, det_t, 2025 * 12 + 3).count() == 0

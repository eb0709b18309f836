"""Hand-computed cases at each threshold, on small rows built here."""

from datetime import datetime as dt

import pytest

from gridpulse.operators import aggregation, cleaning, detection, dimensions, merge
from gridpulse.sources.raw import STAGE_COLUMNS, UnknownLayoutError, detect_layout

STAGE_DDL = (
    "source_file string, layout string, utility_id bigint, utility_code string, utility_name string, "
    "unit_id bigint, unit_name string, outage_code string, feeder string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, affected int, active int, outage_type string, cause string, period int, "
    "municipality bigint, exclusion_reason string, event_code string, occurrence_code string"
)


def stage_row(**kw):
    base = dict(source_file="f", layout="new", utility_id=1, utility_code="U", utility_name="Util",
                unit_id=10, unit_name="Unit", outage_code="A", feeder="F1", started_at=dt(2026, 1, 1, 7, 0, 0),
                ended_at=dt(2026, 1, 1, 8, 0, 0), affected=5, active=1000, outage_type="IMPREVISTA", cause="C",
                period=24312, municipality=3550308, exclusion_reason="Não houve Expurgo", event_code="E",
                occurrence_code="O")
    base.update(kw)
    return tuple(base[c] for c in STAGE_COLUMNS)


def stage(spark, rows):
    return spark.createDataFrame(rows, STAGE_DDL)


def test_layout_detection():
    assert detect_layout(["CodConjUnidadeConsumidora", "CodInterrupcao", "AnoCompetencia", "x"]) == "new"
    assert detect_layout(["IdeConjuntoUnidadeConsumidora", "NumOrdemInterrupcao"]) == "legacy"
    with pytest.raises(UnknownLayoutError, match="columns found: a, b"):
        detect_layout(["b", "a"])


def test_precision_beats_lateness(spark):
    rows = [
        stage_row(ended_at=dt(2026, 1, 1, 7, 1, 0), affected=1),
        stage_row(ended_at=dt(2026, 1, 1, 7, 1, 16), affected=2),
        stage_row(outage_code="B", ended_at=dt(2026, 1, 1, 7, 1, 16), affected=3),
        stage_row(outage_code="B", ended_at=dt(2026, 1, 1, 7, 5, 0), affected=4),
        # an exact repeated row and an undated row (odd rows)
        stage_row(outage_code="C"), stage_row(outage_code="C"), stage_row(outage_code="D", ended_at=None),
    ]
    out = cleaning.clean_outages(stage(spark, rows), "new").orderBy("outage_code").collect()
    assert [(r.outage_code, r.ended_at, r.seq) for r in out] == [
        ("A", dt(2026, 1, 1, 7, 1, 16), 1), ("B", dt(2026, 1, 1, 7, 1, 16), 1), ("C", dt(2026, 1, 1, 8, 0), 1),
    ]


def test_legacy_split_rows_numbered(spark):
    rows = [
        stage_row(layout="legacy", affected=75), stage_row(layout="legacy", affected=1),
        stage_row(layout="legacy", affected=1), stage_row(layout="legacy", feeder=None, affected=3),
    ]
    out = cleaning.clean_outages(stage(spark, rows), "legacy").orderBy("feeder", "seq").collect()
    assert [(r.feeder, r.affected, r.seq) for r in out] == [("", 3, 1), ("F1", 1, 1), ("F1", 1, 2), ("F1", 75, 3)]


def test_municipality_duration_and_exclusion(spark):
    rows = [
        stage_row(outage_code="1", municipality=999999, ended_at=dt(2026, 1, 1, 7, 0, 20)),
        stage_row(outage_code="2", municipality=1000000, ended_at=dt(2026, 1, 1, 7, 1, 30), exclusion_reason=None),
        stage_row(outage_code="3", municipality=9999999, ended_at=dt(2026, 1, 1, 7, 2, 30), exclusion_reason="Outro"),
        stage_row(outage_code="4", municipality=10000000, ended_at=dt(2026, 1, 1, 6, 58, 30)),
    ]
    out = cleaning.clean_outages(stage(spark, rows), "new").orderBy("outage_code").collect()
    assert [r.municipality for r in out] == [None, 1000000, 9999999, None]
    assert [r.duration_min for r in out] == [0, 2, 3, -2]
    assert [r.excluded for r in out] == [False, None, True, False]


def test_long_duration_counts_minute_boundaries(spark):
    start = dt(2026, 1, 1, 10, 0, 50)
    end = dt(2026, 1, 8, 10, 1, 10)  # 7 days and 20 seconds later
    rows = [stage_row(started_at=start, ended_at=end), stage_row(outage_code="Z", started_at=None)]
    c = cleaning.quality_counters(stage(spark, rows), "new").collect()[0]
    assert (c.read, c.undated, c.duplicates, c.kept, c.long_duration) == (2, 1, 0, 1, 1)
    assert cleaning.clean_outages(stage(spark, rows), "new").collect()[0].duration_min == 10080


def _facts(spark, rows):
    return merge.to_facts(cleaning.clean_outages(stage(spark, rows), "new"))


def test_merge_is_idempotent_and_null_safe(spark):
    rows = [stage_row(outage_code=str(i)) for i in range(3)] + [stage_row(outage_code="n", unit_id=None)]
    facts = _facts(spark, rows)
    same = merge.incoming_counts(facts, facts).collect()[0]
    assert (same.inserted, same.updated, same.unchanged) == (0, 0, 4)
    changed = _facts(spark, [stage_row(outage_code="0", cause=None)] + rows[1:])
    c = merge.incoming_counts(facts, changed).collect()[0]
    assert (c.inserted, c.updated, c.unchanged) == (0, 1, 3)


def test_merge_moves_period_and_keeps_missing(spark):
    cur = _facts(spark, [stage_row(outage_code="a"), stage_row(outage_code="b")])
    inc = _facts(spark, [stage_row(outage_code="a", period=24313), stage_row(outage_code="c")])
    out = {r.outage_code: (r.change, r.period) for r in merge.classify_merge(cur, inc).collect()}
    assert out == {"a": ("updated", 24313), "b": ("kept", 24312), "c": ("inserted", 24312)}


def test_mode_ties_go_to_larger(spark):
    rows = [stage_row(outage_code=str(i), active=a) for i, a in enumerate([100, 100, 200, 200, 900, None])]
    d = dimensions.monthly_denominators(cleaning.clean_outages(stage(spark, rows), "new")).collect()
    assert [(r.active, r.denominator_outlier) for r in d] == [(200, False)]


def test_outlier_month_is_not_a_shift(spark):
    vals = [4709, 4701, 4687, 4692, 4714, 4722, 4739, 4736, 4742, 4749, 752, 5077]
    rows = [stage_row(outage_code=str(m), period=2025 * 12 + m, active=v) for m, v in enumerate(vals)]
    d = dimensions.monthly_denominators(cleaning.clean_outages(stage(spark, rows), "new"))
    flags = [r.denominator_outlier for r in d.orderBy("period").collect()]
    assert flags == [False] * 10 + [True, False]
    assert dimensions.level_shifts(d).count() == 0


def test_lasting_change_is_a_shift(spark):
    vals = [100] * 3 + [1000] * 9
    rows = [stage_row(outage_code=str(m), period=2025 * 12 + m, active=v) for m, v in enumerate(vals)]
    d = dimensions.monthly_denominators(cleaning.clean_outages(stage(spark, rows), "new"))
    assert [r.denominator_outlier for r in d.orderBy("period").collect()] == [True] * 3 + [False] * 9
    s = dimensions.level_shifts(d).collect()
    assert [(r.period, r.median_before, r.median_after) for r in s] == [(2025 * 12 + 3, 100.0, 1000.0)]


FACT_ROWS_DDL = "unit_id bigint, period int, affected int, duration_min int"


def test_concentration_and_indicators(spark):
    facts = spark.createDataFrame(
        [(1, 5, 30, 60)] + [(1, 5, 10, 60)] * 7, FACT_ROWS_DDL
    )
    c = aggregation.top_concentration(facts).collect()[0]
    assert c.share == pytest.approx(0.7) and c.concentrated
    facts2 = spark.createDataFrame([(2, 5, 100, 120), (2, 5, 50, 60)], FACT_ROWS_DDL)
    units = spark.createDataFrame([(2, 9)], "unit_id bigint, utility_id bigint")
    den = spark.createDataFrame([(2, 5, 1000, False)], "unit_id bigint, period int, active int, denominator_outlier boolean")
    um = aggregation.unit_months(aggregation.month_sums(facts2), units, den).collect()[0]
    assert (um.customer_hours, um.dec_approx, um.fec_approx) == (250.0, 0.25, 0.15)


def test_period_coverage_half_of_fullest(spark):
    vol = spark.createDataFrame([(u, 1) for u in range(10)] + [(u, 2) for u in range(5)] + [(u, 3) for u in range(4)],
                                "unit_id bigint, period int")
    got = {r.period: r.covered for r in aggregation.period_coverage(vol).collect()}
    assert got == {1: True, 2: True, 3: False}


UM_DDL = ("unit_id bigint, period int, utility_id bigint, events int, affected bigint, customer_hours double, "
          "active int, denominator_outlier boolean, dec_approx double, fec_approx double, period_covered boolean, "
          "utility_covered boolean, top5_share double")


def _um(spark, unit, values_by_period, active=1000):
    return [(unit, p, 1, 1, 1, 1.0, active, False, v, 0.1, True, True, None) for p, v in values_by_period]


def test_baseline_quartiles_and_severity(spark):
    t = 2026 * 12
    hist = [(t - 12 + i, float(i + 1)) for i in range(12)]
    observed = [1.6, 1.625, 17.5, 17.6, 25.75, 25.8]
    rows = []
    for u, x in enumerate(observed, start=1):
        rows += _um(spark, u, hist + [(t, x)])
    rows += _um(spark, 99, hist[1:] + [(t, 5.0)])  # 11 points
    rows += _um(spark, 98, hist + [(t, 5.0)], active=99)
    um = spark.createDataFrame(rows, UM_DDL)
    targets = spark.createDataFrame([(t,)], "period int")
    index = spark.createDataFrame([(t, m, 1.0) for m in range(1, 13)], "period int, month int, factor double")
    base = detection.unit_baselines(um, targets, index).filter("unit_id = 1").collect()[0]
    assert (base.points, base.q1, base.median, base.q3, base.iqr) == (12, 3.75, 6.5, 9.25, 5.5)
    units = spark.createDataFrame([(u, 1, "x") for u in [1, 2, 3, 4, 5, 6, 98, 99]], "unit_id bigint, utility_id bigint, unit_name string")
    shifts = spark.createDataFrame([], "unit_id bigint, period int")
    det = detection.detect(um, units, shifts, targets, index=index)
    got = {r.unit_id: (r.status, r.severity) for r in det.collect()}
    assert [got[u][1] for u in range(1, 7)] == ["drop", "normal", "normal", "moderate", "moderate", "high"]
    assert got[99] == ("no_baseline", None) and got[98] == ("bad_denominator", None)


def test_constant_history_has_no_deviation(spark):
    t = 2026 * 12
    rows = _um(spark, 1, [(t - 12 + i, 2.0) for i in range(12)] + [(t, 2.1)])
    um = spark.createDataFrame(rows, UM_DDL)
    targets = spark.createDataFrame([(t,)], "period int")
    index = spark.createDataFrame([(t, m, 1.0) for m in range(1, 13)], "period int, month int, factor double")
    units = spark.createDataFrame([(1, 1, "x")], "unit_id bigint, utility_id bigint, unit_name string")
    shifts = spark.createDataFrame([], "unit_id bigint, period int")
    r = detection.detect(um, units, shifts, targets, index=index).collect()[0]
    assert (r.severity, r.deviation_iqr) == ("high", None)


def test_absence_reasons(spark):
    t = 2026 * 12
    rows = []
    for unit, last in [(1, t - 2), (2, t - 3), (3, t - 7), (4, t - 8)]:
        rows += _um(spark, unit, [(p, 1.0) for p in range(t - 14, last + 1)])
    for unit in range(5, 25):  # a healthy fleet, so the utility did not fail at t
        rows += _um(spark, unit, [(p, 1.0) for p in range(t - 14, t + 1)])
    um = spark.createDataFrame(rows, UM_DDL)
    units = spark.createDataFrame([(u, 1, "x") for u in range(1, 25)], "unit_id bigint, utility_id bigint, unit_name string")
    targets = spark.createDataFrame([(t,)], "period int")
    got = {r.unit_id: r.reason for r in detection.absent_units(um, units, targets).collect()}
    assert got == {1: "unit_quiet", 2: "unit_retired", 3: "unit_retired"}

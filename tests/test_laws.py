"""Approximations against exact answers, and laws of the loads."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.functions.sketch import sketch_quantiles
from gridpulse.plans import jobs


def _within(est, values, q):
    exact = np.quantile(values, q)
    lo, hi = np.quantile(values, max(q - 0.005, 0)), np.quantile(values, min(q + 0.005, 1))
    return abs(est - exact) <= 0.01 * abs(exact) + 1e-12 or lo - 1e-12 <= est <= hi + 1e-12


def test_sketch_on_built_values(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.lognormal(0, 2, 3000), [0.0, 0.0, -5.0, 1e-6, 1e6]])  # zeros, a negative, extremes
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(vals)], "g int, x double")
    got = {r.g: r for r in sketch_quantiles(df, ["g"], "x", {"p50": 0.5, "p95": 0.95, "p99": 0.99}).collect()}
    for g in range(3):
        part = vals[np.arange(len(vals)) % 3 == g]
        assert got[g].n == len(part)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _within(getattr(got[g], name), part, q)


def test_approx_indicator_quantiles(spark, sf001):
    um = jobs.unit_months(spark, sf001).filter(F.col("dec_approx").isNotNull()).select("period", "dec_approx").toPandas()
    got = jobs.approx_indicator_quantiles(spark, sf001).toPandas()
    for _, r in got.iterrows():
        part = um["dec_approx"].values if r["period"] is None or np.isnan(r["period"]) else \
            um.loc[um["period"] == r["period"], "dec_approx"].values
        assert r["unit_months"] == len(part)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _within(r[name], part, q), (r["period"], name)


def test_approx_distinct_counts(spark, sf001):
    got = {r.source_file: r for r in jobs.approx_distinct_counts(spark, sf001).collect()}
    prof = {r.source_file: r for r in jobs.source_profile(spark, sf001).collect()}
    for name, r in got.items():
        assert r.rows == prof[name].rows
        assert abs(r.units - prof[name].units) <= 0.05 * prof[name].units
        assert abs(r.utilities - prof[name].utilities) <= 0.05 * prof[name].utilities


def test_cutoff_reload_law(spark, sf001):
    cutoff = 2026 * 12 + 5 - 1
    loads = {r.load: r for r in jobs.cutoff_reload_counts(spark, sf001).collect()}
    clean = jobs.clean_outages(spark, sf001).filter(F.col("source_file") == "outage_current")
    above = clean.filter(F.col("period") > cutoff).count()
    assert loads[1].inserted == loads[1].kept and loads[1].updated == 0
    assert loads[2].updated == 0 and loads[2].inserted == above
    assert loads[2].inserted + loads[2].unchanged == loads[2].kept


def test_counters_add_up(spark, sf001):
    for r in jobs.ingest_outage_file(spark, sf001).collect():
        assert r.status == "success"
        assert r.read == r.undated + r.past_cutoff + r.duplicates + r.kept
        assert r.kept == r.inserted + r.updated + r.unchanged


def test_churn_law(spark, sf001):
    r = jobs.queue_churn(spark, sf001).collect()[0]
    assert r.entered - r.left == r.change


@pytest.mark.parametrize("name", ["investigation_queue", "monthly_bulletin", "unit_detail", "utility_ranking"])
def test_reports_run(spark, sf001, name):
    assert getattr(jobs, name)(spark, sf001).count() >= 1


def test_exact_quantiles_equal_percentile(spark):
    from gridpulse.functions.quantiles import exact_quantiles

    rng = np.random.default_rng(3)
    vals = list(rng.lognormal(0, 2, 2000)) + [0.0] * 200 + [3.25] * 300 + [-1.5, -7.0, -0.001] + [None] * 5
    df = spark.createDataFrame([(i % 3, None if v is None else float(v)) for i, v in enumerate(vals)], "g int, x double")
    probs = {"p0": 0.0, "q1": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", probs).collect()}
    ref = df.groupBy("g").agg(F.count("x").alias("n"), *[F.percentile("x", F.lit(p)).alias(k) for k, p in probs.items()])
    for r in ref.collect():
        assert all(got[r.g][k] == r[k] for k in ["n", *probs]), r.g


def test_seasonal_index_equals_medians_in_one_buffer(spark, sf001):
    from gridpulse.operators import detection

    um = jobs.unit_months(spark, sf001)
    targets = detection.target_periods(um, 2026).select("period")
    got = {(r.period, r.month): r.factor for r in detection.seasonal_index(um, targets).collect()}
    past = um.where("period_covered and utility_covered and dec_approx is not null").join(targets.withColumnRenamed("period", "t"), F.expr("period < t"))
    median = F.percentile("dec_approx", F.lit(0.5))
    overall = {r.t: r.m for r in past.groupBy("t").agg(median.alias("m")).collect()}
    months = past.groupBy("t", F.expr("period % 12 + 1").alias("month")).agg(median.alias("m")).collect()
    assert got == {(r.t, r.month): r.m / overall[r.t] if overall[r.t] else None for r in months}


def test_present_unit_without_id_is_not_absent(spark):
    from gridpulse.operators import detection

    months = [(unit, 24300 + i, 1, True, True, 1.0) for unit in (None, 7) for i in range(13) if unit is None or i < 12]
    um = spark.createDataFrame(months, "unit_id long, period int, utility_id long, period_covered boolean, utility_covered boolean, dec_approx double")
    units = spark.createDataFrame([(7, 1)], "unit_id long, utility_id long")
    targets = spark.createDataFrame([(24312,)], "period int")
    fails = spark.createDataFrame([], "utility_id long, period int")
    assert [r.unit_id for r in detection.absent_units(um, units, targets, fails).collect()] == [7]


def test_rejected_file_reports_every_rule(spark):
    from gridpulse.plans.ingest import file_checks

    rows = [("f", unit, utility, 9900001 if unit == 1 else None) for unit in range(1, 13) for utility in (1, 2)]
    clean = spark.createDataFrame(rows, "source_file string, unit_id long, utility_id long, municipality long")
    shared, state = file_checks(clean)
    assert "12, the least is 1" in shared and "1, the least is 9900001" in state


def test_replaced_file_gets_a_store_of_its_own(spark, sf001, scratch):
    from gridpulse.plans import warehouse

    names = warehouse.SOURCE_TABLES
    for name in names:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = warehouse.warehouse_root(spark, scratch)
    assert before == warehouse.warehouse_root(spark, scratch)
    spark.read.parquet(f"{sf001}/{names[0]}.parquet").limit(5).write.mode("append").parquet(f"{scratch}/{names[0]}.parquet")
    assert before != warehouse.warehouse_root(spark, scratch)

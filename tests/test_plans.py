"""Physical-plan checks: pruning reaches the scans and the hot paths stay JVM-side."""

import json
import re

from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.functions import columns
from gridpulse.operators import cleaning, merge
from gridpulse.plans import jobs
from gridpulse.plans.warehouse import build_warehouse
from gridpulse.sources.raw import RawFile
from gridpulse.streaming import upsert


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_drilldown_prunes_fact_partitions(spark, sf001):
    plan = _plan(jobs.unit_top_causes(spark, sf001))
    assert re.search(r"PartitionFilters: \[[^\]]*period", plan), plan


def test_core_plans_have_no_python_udf(spark, sf001):
    for name in ("clean_outages", "unit_months", "detect_anomalies", "investigation_queue", "top5_concentration"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_raw_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.affected_over_active(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) <= 2 for s in schemas), schemas


def test_top5_rank_filter_is_a_group_limit(spark, sf001):
    plan = _plan(jobs.top5_concentration(spark, sf001))
    assert "WindowGroupLimit" in plan


def _unpartitioned_windows(df) -> int:
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return sum(1 for n in nodes if n.get("class", "").endswith(".WindowExec") and not n.get("partitionSpec"))


def test_no_unpartitioned_window_over_facts(spark, sf001):
    for name in ("clean_outages", "top5_concentration", "unit_top_causes", "unit_months"):
        assert _unpartitioned_windows(getattr(jobs, name)(spark, sf001)) == 0, name
    # the check itself sees a global window where one is meant: months ranked newest first
    assert _unpartitioned_windows(jobs.detected_periods(spark, sf001)) >= 1


def _moves(df) -> int:
    return len(re.findall(r"\bExchange\b", _plan(df)))


def test_loads_move_outages_once_to_clean_and_once_to_merge(spark, sf001):
    for name in ("outage_legacy", "outage_current"):
        raw = RawFile(spark, f"{sf001}/{name}.parquet")
        assert _moves(cleaning.clean_outages(raw.stage(), raw.layout)) == 1, name
    rows = spark.createDataFrame([], schemas.FACTS)
    assert _moves(merge.classify_merge(rows, rows)) == 1


def test_tasks_get_no_more_outages_as_files_grow(spark, sf001, monkeypatch):
    monkeypatch.setattr(columns, "ROWS_PER_TASK", 50)
    raw = RawFile(spark, f"{sf001}/outage_current.parquet")
    clean = merge.to_facts(cleaning.clean_outages(raw.stage(), raw.layout))
    for rows in (clean, merge.classify_merge(clean, clean)):
        tasks = rows.groupBy(F.spark_partition_id()).count().collect()
        assert sum(t["count"] for t in tasks) > 400 and max(t["count"] for t in tasks) <= 100


def test_very_large_files_get_larger_tasks_before_they_are_sent_through_memory(spark):
    outages = spark.createDataFrame([], schemas.FACTS)
    tasks = lambda rows: int(re.search(r"rangepartitioning\(.*?, (\d+)\)", _plan(columns.in_start_order(outages, rows))).group(1))
    assert [tasks(millions * 10**6) for millions in (1, 19, 110, 1200)] == [11, 191, 200, 2001]


def test_stream_batches_move_candidates_once(spark):
    stage = upsert.batch_stage(spark.createDataFrame([], upsert.raw_new_schema().add("_path", "string")))
    best = cleaning.dedupe_by_precision(stage, extra_keys=("source_file",))
    assert _moves(upsert.mark_latest(best, spark.createDataFrame([], upsert.FILES))) == 1


def _sorts(df) -> int:
    return len(re.findall(r"\bSort \[", _plan(df)))


def test_split_rows_are_sorted_once_to_number_and_store_them(spark, sf001):
    raw = RawFile(spark, f"{sf001}/outage_legacy.parquet")
    clean = cleaning.clean_outages(raw.stage(), raw.layout)
    assert _sorts(clean.sortWithinPartitions("period", "unit_id", "started_at")) == 1


def test_stream_candidates_come_out_by_month(spark):
    stage = upsert.batch_stage(spark.createDataFrame([], upsert.raw_new_schema().add("_path", "string")))
    best = upsert.mark_latest(cleaning.dedupe_by_precision(stage, extra_keys=("source_file",)), spark.createDataFrame([], upsert.FILES))
    assert _sorts(best.sortWithinPartitions(upsert.MONTH)) == _sorts(best)


def test_rules_are_judged_without_reading_a_file_again(spark, sf001):
    assert "FileScan" not in _plan(jobs.validate_constraints(spark, sf001))


def test_stored_cleaned_rows_are_those_of_the_file(spark, sf001):
    raw, wh = RawFile(spark, f"{sf001}/outage_republished.parquet"), build_warehouse(spark, sf001)
    clean, stored = merge.to_facts(cleaning.clean_outages(raw.stage(), raw.layout)), merge.to_facts(wh.cleaned_rows(wh.latest_success()["run_id"]))
    assert stored.count() == clean.count() and clean.exceptAll(stored).count() == 0

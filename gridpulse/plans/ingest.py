"""Whole loads of raw outage files into a warehouse.

One load: read and clean the file, reject it if a unit appears under two
utilities or a municipality code has an unknown state, upsert the facts,
rebuild dimensions, denominators, level shifts and ``unit_months``, detect
every target month of the years the file covers, and record an audit row.

Only small counters and the run record reach the Spark driver. Every table
a load writes is named by its run id; the ``success`` audit row is appended
last, so a load that stops midway publishes nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.columns import period_of
from gridpulse.operators import aggregation, cleaning, detection, dimensions, merge
from gridpulse.settings import DEFAULT, Settings
from gridpulse.sources.raw import RawFile, UnknownLayoutError, source_name
from gridpulse.sources.store import Warehouse


def at_once(*steps: Callable[[], Any]) -> list[Any]:
    """Run steps that don't depend on each other at the same time; their results in order.

    Most steps of a load are short, so the cluster would idle between them.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


REJECTED = "rejected: "  # starts the error text of a file that breaks a rule


class LoadRejected(RuntimeError):
    """A file breaks a rule that must hold before anything is written."""


class LoadOvertaken(RuntimeError):
    """Another load finished since this one began, so publishing this one would undo it."""


def file_checks(clean: DataFrame, settings: Settings = DEFAULT) -> list[str]:
    """Reasons to reject a cleaned file; empty when it may load."""
    shared = dimensions.ownership_conflicts(clean).select(F.lit("shared").alias("rule"), F.col("unit_id").alias("id"))
    unknown = (
        dimensions.municipalities(clean, settings).filter(F.col("state").isNull())
        .select(F.lit("state").alias("rule"), F.col("municipality").cast("bigint").alias("id"))
    )
    found = shared.unionByName(unknown).groupBy("rule").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).collect()
    rules = {r.rule: f"{r.n}, the least is {r.first}" for r in found}
    problems = []
    if "shared" in rules:
        problems.append(f"units under more than one utility: {rules['shared']}")
    if "state" in rules:
        problems.append(f"municipality codes with an unknown state prefix: {rules['state']}")
    return problems


def ingest_file(spark: SparkSession, wh: Warehouse, path: str, cutoff: int | None = None,
                detect: bool = True, name: str | None = None, settings: Settings = DEFAULT) -> dict:
    """Load one raw file into the warehouse and return its audit record."""
    fname = name or source_name(path)
    try:
        raw = RawFile(spark, path, fname)
        layout = raw.layout
    except UnknownLayoutError as e:
        rec = wh.open_run(fname, None, cutoff)
        return wh.close_run(rec, "failure", error=REJECTED + str(e))
    rec = wh.open_run(fname, layout, cutoff)
    try:
        return _load(spark, wh, raw, rec, cutoff, detect, settings)
    except LoadRejected as e:
        return wh.close_run(rec, "failure", error=REJECTED + str(e))
    except Exception as e:  # recorded, then raised: the caller sees real faults
        wh.close_run(rec, "failure", error=f"{type(e).__name__}: {e}")
        raise


def _load(spark, wh: Warehouse, raw: RawFile, rec: dict, cutoff, detect, settings) -> dict:
    run_id = rec["run_id"]
    rec["stages"], since = [], time.monotonic()

    def finished(stage: str, rows: int) -> None:
        nonlocal since
        now = time.monotonic()
        rec["stages"].append((stage, rows, now - since))
        since = now

    prev = wh.latest_success() or {}
    stage = raw.stage()

    # Cleaned rows are written once; checks, dimensions and the merge all read
    # this copy. What is kept is counted while it is written; what is read is
    # counted apart, as a task repeated before a shuffle would count twice.
    dated = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    past = dated & F.coalesce(F.col("period") > F.lit(cutoff), F.lit(False)) if cutoff is not None else F.lit(False)
    head = stage.agg(F.count(F.lit(1)).alias("read"), F.count_if(~dated).alias("undated"), F.count_if(past).alias("past_cutoff"))
    tail_obs = Observation("kept")
    kept = cleaning.flag_raw_values(cleaning.kept_rows(stage, raw.layout, cutoff), settings)
    canon = cleaning.canonical_outages(kept, settings, carry=cleaning.RAW_FLAGS).observe(
        tail_obs,
        F.count(F.lit(1)).alias("kept"), F.count_if("_null_feeder").alias("null_feeder"),
        F.count_if("_bad_municipality").alias("bad_municipality"),
        F.count_if("_long_duration").alias("long_duration"),
    )
    seen, clean = at_once(head.first, lambda: wh.write_rows(canon, run_id, "cleaned"))
    counters = {**seen.asDict(), **tail_obs.get}
    counters["duplicates"] = counters["read"] - counters["undated"] - counters["past_cutoff"] - counters["kept"]
    calendar = clean.select(
        "period", F.floor(F.col("period") / 12).alias("year"), period_of(F.year("started_at"), F.month("started_at")).alias("start_month")
    ).distinct().collect()
    years = sorted({r.year for r in calendar} - {None})
    rec["year"] = years[0] if years else None

    # The start is part of the fact key, so stored periods without a start in the file's months cannot match;
    # those that the file adds rows to are opened as well. Often there are none, and the cleaned rows are the facts.
    facts_version = prev.get("facts_version")
    periods, starts = {r.period for r in calendar}, {r.start_month for r in calendar}
    opened = [p for p, r in wh.manifest(facts_version).items() if p in periods or starts & set(r.start_months)]
    incoming = merge.to_facts(clean)

    def merged() -> DataFrame:
        if not opened:
            return merge.all_inserted(incoming)
        return wh.write_rows(merge.classify_merge(wh.facts(facts_version, periods=opened), incoming), run_id, "merged")

    problems, outages = at_once(lambda: file_checks(clean, settings), merged)
    if problems:
        raise LoadRejected("; ".join(problems))
    finished("clean", counters["kept"])

    counts = merge.change_counts(outages).first().asDict()
    touched = [None if p == merge.NULL_PERIOD else p for p in counts.pop("touched")]
    counters.update(counts)
    if touched:
        steps = [lambda: wh.write_manifest(outages, run_id, "merged" if opened else "cleaned", facts_version, touched)]
        if not merge.inserted_all(counters):  # else the cleaned rows are the new versions
            steps.append(lambda: wh.write_versions(merge.changed_rows(outages), run_id, raw.name))
        at_once(*steps)
        facts_version = run_id
    finished("merge", counters["inserted"] + counters["updated"])

    tv = prev.get("tables_version")
    def renewed(name: str, table: DataFrame) -> Callable[[], DataFrame]:
        return lambda: wh.write_table(table, name, run_id)

    def replaced(name: str, table: DataFrame, key: list[str]) -> Callable[[], DataFrame]:
        return renewed(name, merge.merge_replace(wh.table(name, tv), table, key))

    month_sums = aggregation.month_sums(wh.facts(facts_version, periods=touched), settings)
    units, denoms, sums, *_ = at_once(
        replaced("units", dimensions.units(clean), ["unit_id"]),
        replaced("denominators", dimensions.monthly_denominators(clean, settings), ["unit_id", "period"]),
        renewed("month_sums", wh.table("month_sums", tv).where(~merge.in_periods(touched)).unionByName(month_sums)),
        replaced("municipalities", dimensions.municipalities(clean, settings), ["municipality"]),
        renewed("utilities", dimensions.merge_utilities(wh.table("utilities", tv), dimensions.utilities(clean))),
    )
    shifts, um = at_once(
        renewed("level_shifts", merge.merge_keep_first(wh.table("level_shifts", tv), dimensions.level_shifts(denoms, settings), ["unit_id", "period"])),
        renewed("unit_months", aggregation.unit_months(sums, units, denoms, settings)),
    )
    finished("tables", wh.rows_written["unit_months"])

    absent_utilities = detected = 0
    if detect and years:
        periods = [r.period for r in detection.targets_of_years(um, years, settings).collect()]
        if periods:
            targets = spark.createDataFrame([(p,) for p in periods], "period int")
            wh.detect_into(um, units, shifts, targets, run_id, settings)
            detected = wh.rows_written["detections"]
            det = wh.all_detections().filter((F.col("run_id") == run_id) & (F.col("period") == max(periods)))
            absent_utilities = (
                det.filter(F.col("absence_reason") == "utility_absent").select("utility_id").distinct().count()
            )
    counters["absent_utilities"] = absent_utilities
    if detect:
        finished("detection", detected)
    wh.refresh()
    if (wh.latest_success() or {}).get("run_id") != prev.get("run_id"):
        raise LoadOvertaken(f"another load finished while {raw.name} was loading; load it again")
    return wh.close_run(rec, "success", facts_version=facts_version, tables_version=run_id, **counters)


def load_files(spark: SparkSession, wh: Warehouse, paths: list[str], cutoff: int | None = None,
               detect: bool = True, settings: Settings = DEFAULT) -> list[dict]:
    """Load files in order; returns one audit record per load."""
    return [ingest_file(spark, wh, p, cutoff=cutoff, detect=detect, settings=settings) for p in paths]


def rerun_detection(spark: SparkSession, wh: Warehouse, period: int | None = None,
                    settings: Settings = DEFAULT) -> int:
    """Detect one month again within the latest successful run.

    Replaces that run's detection rows and seasonal index for the month;
    other runs and months stay. Defaults to the latest covered month.
    """
    last = wh.latest_success()
    if last is None:
        raise RuntimeError("no successful load to detect from")
    run_id = last["run_id"]
    um = wh.table("unit_months")
    if period is None:
        targets = detection.target_periods(um, None, settings).select("period")
    else:
        targets = spark.createDataFrame([(int(period),)], "period int")
    targets = spark.createDataFrame(targets.collect(), "period int")
    wh.detect_into(um, wh.table("units"), wh.table("level_shifts"), targets, run_id, settings)
    return run_id


def rebuild_unit_months(wh: Warehouse, settings: Settings = DEFAULT) -> DataFrame:
    """Compute the stored unit-month table again from the stored facts, units and denominators.

    For use after a rule change or damage; no raw file is read. The table is replaced in place,
    so run it while no report reads the store. ``unit_month_summary`` tells its state afterwards.
    """
    last = wh.latest_success()
    if last is None:
        raise RuntimeError("no successful load to rebuild from")
    version = last["tables_version"]
    sums = wh.write_table(aggregation.month_sums(wh.facts(), settings), "month_sums", version)
    um = aggregation.unit_months(sums, wh.table("units"), wh.table("denominators"), settings)
    return wh.write_table(um, "unit_months", version)


def dry_run_counters(spark: SparkSession, path: str, cutoff: int | None = None, name: str | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Cleaning counters of one file; writes nothing."""
    raw = RawFile(spark, path, name)
    c = cleaning.quality_counters(raw.stage(), raw.layout, cutoff, settings)
    return c.select(F.lit(raw.name).alias("source_file"), F.lit(raw.layout).alias("layout"), "*")

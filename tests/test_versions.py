"""Versions of outages: what each load began and replaced, and the store as it stood after any load."""

import pytest

from gridpulse.operators.merge import FACT_COLUMNS
from gridpulse.plans import ingest, jobs
from gridpulse.plans.warehouse import build_warehouse
from gridpulse.sources.store import Warehouse
from tests.test_loads import raw_rows


def same_rows(a, b):
    a, b = a.select(*FACT_COLUMNS), b.select(*FACT_COLUMNS)
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_versions_of_published_files(spark, sf001):
    wh = build_warehouse(spark, sf001)
    same_rows(jobs.outage_versions(spark, sf001).where("valid_to is null"), wh.facts())
    run = next(r for r in wh.run_snapshot() if r["source_file"] == "outage_current")
    same_rows(jobs.outages_after_load(spark, sf001), wh.facts(run["facts_version"]))


def test_load_of_new_outages_stores_them_once(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/store")
    for name, codes in (("first", "AB"), ("second", "BC")):
        raw_rows(spark, [{"codinterrupcao": c} for c in codes]).write.parquet(f"{scratch}/{name}.parquet")
        ingest.ingest_file(spark, wh, f"{scratch}/{name}.parquet", detect=False)
    first, second = (r["run_id"] for r in wh.run_snapshot())
    assert {f.split("/store/")[1].split("/")[0] for f in wh.versions(until=first).inputFiles()} == {"facts"}
    told = wh.versions().select("outage_code", "source_file", "run_id").collect()
    assert sorted(map(tuple, told)) == [("A", "first", first), ("B", "first", first), ("C", "second", second)]

"""Loads open only the history they can change, and agree with the stream on odd rows."""

from datetime import date, datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpulse.operators import aggregation, merge
from gridpulse.plans import ingest, jobs
from gridpulse.plans.ingest import ingest_file
from gridpulse.plans.warehouse import build_warehouse
from gridpulse.sources.raw import RawFile
from gridpulse.sources.store import Warehouse
from gridpulse.streaming.upsert import StreamingStore, raw_new_schema


def raw_rows(spark, rows):
    """New-layout rows made up for the test; what a row does not state is null or a plain value."""
    base = {
        "datgeracaoconjuntodados": date(2026, 8, 1), "numcnpjdistribuidora": 1, "codconjunidadeconsumidora": 10,
        "codinterrupcao": "A", "codalimentador": "F", "datiniciointerrupcao": dt(2026, 1, 5, 7), "mescompetencia": 1,
        "datfiminterrupcao": dt(2026, 1, 5, 8), "qtdconsumidoresafetados": 5, "qtdconsumidoresativos": 100, "anocompetencia": 2026,
    }
    schema = raw_new_schema()
    return spark.createDataFrame([tuple((base | r).get(f.name) for f in schema) for r in rows], schema)


def test_late_file_opens_no_older_history(spark, sf001):
    wh = build_warehouse(spark, sf001)
    manifest = wh.manifest(wh.latest_success()["facts_version"])
    assert min(p for p in manifest if p is not None) < 2025 * 12
    starts = {r.m for r in RawFile(spark, f"{sf001}/outage_republished.parquet").stage().where("started_at is not null")
              .select((F.year("started_at") * 12 + F.month("started_at") - 1).alias("m")).distinct().collect()}
    opened = wh.facts(start_months=starts).inputFiles()
    assert opened and not any(f"period={2023 * 12 + m}/" in f or f"period={2024 * 12 + m}/" in f for f in opened for m in range(12))
    everything = wh.facts().where((F.year("started_at") * 12 + F.month("started_at") - 1).isin(starts)).count()
    assert wh.facts(start_months=starts).where((F.year("started_at") * 12 + F.month("started_at") - 1).isin(starts)).count() == everything


def test_renewed_months_equal_a_full_aggregation(spark, sf001):
    wh = build_warehouse(spark, sf001)
    stored, whole = wh.table("month_sums"), aggregation.month_sums(wh.facts()).select(wh.table("month_sums").columns)
    assert stored.count() == whole.count()
    assert stored.exceptAll(whole).count() == 0


def test_correction_moves_an_outage_to_another_month(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/store")
    first = [{"codinterrupcao": c} for c in "AB"] + [{"codinterrupcao": "N", "anocompetencia": None}]
    later = [{"codinterrupcao": "A", "mescompetencia": 2}, {"codinterrupcao": "C", "datiniciointerrupcao": dt(2026, 2, 1), "mescompetencia": 2}]
    for name, rows in (("first", first), ("later", later)):
        raw_rows(spark, rows).write.parquet(f"{scratch}/{name}.parquet")
        record = ingest_file(spark, wh, f"{scratch}/{name}.parquet", detect=False)
    assert (record["inserted"], record["updated"], record["read"]) == (1, 1, 2)
    jan = 2026 * 12
    assert {r.outage_code: r.period for r in wh.facts().collect()} == {"A": jan + 1, "B": jan, "C": jan + 1, "N": None}
    assert {r.period: r.events for r in wh.table("unit_months").collect()} == {jan: 1, jan + 1: 2, None: 1}


def test_stream_orders_files_whose_rows_lack_a_date(spark, scratch):
    store = StreamingStore(spark, f"{scratch}/stream")
    old = raw_rows(spark, [{"datgeracaoconjuntodados": None, "qtdconsumidoresafetados": 1}, {"codinterrupcao": "B"}])
    new = raw_rows(spark, [{"datgeracaoconjuntodados": date(2026, 10, 1), "qtdconsumidoresafetados": 2}])
    for i, (name, rows) in enumerate((("b_new", new), ("a_old", old))):
        store.process_batch(rows.withColumn("_path", F.lit(f"/landing/{name}/part.parquet")), i)
    assert {r.outage_code: r.affected for r in store.facts().collect()} == {"A": 2, "B": 5}


def test_stream_batches_write_only_their_months(spark, scratch):
    store = StreamingStore(spark, f"{scratch}/stream")
    jan, feb = 2026 * 12, 2026 * 12 + 1
    february = {"codinterrupcao": "B", "datiniciointerrupcao": dt(2026, 2, 3), "datfiminterrupcao": dt(2026, 2, 3, 1), "mescompetencia": 2}
    old, new = date(2026, 8, 1), date(2026, 10, 1)
    batches = [
        ("a", [{}, february]),
        ("b", [{"qtdconsumidoresafetados": 7, "mescompetencia": 2, "datgeracaoconjuntodados": None}]),  # not yet known to be newer
        ("a", [{"datiniciointerrupcao": None}]),
        ("b", [february | {"datgeracaoconjuntodados": new}]),  # now file b wins in January too
        ("a", [february | {"codinterrupcao": "C", "datgeracaoconjuntodados": old}]),
    ]
    written, volumes = [], []
    for i, (name, rows) in enumerate(batches):
        for _ in range(2):  # a replayed batch changes nothing
            store.process_batch(raw_rows(spark, rows).withColumn("_path", F.lit(f"/landing/{name}/part.parquet")), i)
        written.append({m: r.version for m, r in store.months().items()})
        volumes.append({r.period: (r.events, r.affected, r.customer_minutes) for r in store.volumes().collect()})
    assert written == [{jan: 0, feb: 0}, {jan: 1, feb: 0}, {jan: 1, feb: 0}, {jan: 3, feb: 3}, {jan: 3, feb: 4}]
    first = {jan: (1, 5, 300), feb: (1, 5, 300)}
    assert volumes == [first, first, first, {feb: (2, 12, 720)}, {feb: (3, 17, 1020)}]
    assert store.facts(version=0).count() == 2 and store.facts().count() == 3


def test_violations_count_cleaned_rows(spark, scratch):
    rows = [{"mescompetencia": 13}, {"mescompetencia": 13}, {"codinterrupcao": "B", "qtdconsumidoresafetados": None},
            {"codinterrupcao": "C", "numcnpjdistribuidora": 2, "codmunicipioibge": 9900001}]
    for name in ("outage_legacy", "outage_current", "outage_republished"):
        raw_rows(spark, rows).write.parquet(f"{scratch}/{name}.parquet")
    found = [r for r in jobs.validate_constraints(spark, scratch).collect() if r.source_file == "outage_current"]
    assert {r.rule: r.violations for r in found} == {
        "null_key": 1, "bad_month": 1, "bad_layout": 0, "duplicate_key": 0, "shared_unit": 1, "unknown_state": 1,
    }
    assert all(r.failed for r in found)


def test_periods_match_with_nulls(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "period int")
    for periods, kept in (([], set()), ([1], {1}), ([None], {None}), ([2, None], {2, None})):
        assert {r.period for r in rows.where(merge.in_periods(periods)).collect()} == kept
        assert rows.where(~merge.in_periods(periods)).count() == 3 - len(kept)


def legacy_rows(spark, rows):
    """Legacy-layout rows made up for the test."""
    base = {
        "numcpfcnpj": 1, "ideconjuntounidadeconsumidora": 10, "numordeminterrupcao": "A", "numunidadeconsumidora": 5, "numconsumidorconjunto": 100,
        "datiniciointerrupcao": dt(2025, 1, 5, 7), "datfiminterrupcao": dt(2025, 1, 5, 8), "dscalimentadorsubestacao": "F",
    }
    kinds = {int: "long", str: "string", dt: "timestamp_ntz"}
    text = ["sigagente", "nomagenteregulado", "dscconjuntounidadeconsumidora", "dsctipointerrupcao", "dscfatogeradorinterrupcao"]
    ddl = [f"{c} {kinds[type(v)]}" for c, v in base.items()] + [f"{c} string" for c in text]
    return spark.createDataFrame([(*(base | r).values(), *[None] * len(text)) for r in rows], ", ".join(ddl))


def test_repeated_loads_change_no_row(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/store")
    rows = [{"dscalimentadorsubestacao": None}, {"dscalimentadorsubestacao": ""}, {"dscalimentadorsubestacao": ""}, {}]
    legacy_rows(spark, rows).write.parquet(f"{scratch}/old.parquet")
    found = []
    for _ in range(3):
        record = ingest_file(spark, wh, f"{scratch}/old.parquet", detect=False)
        assert record["inserted"] + record["updated"] + record["unchanged"] == record["kept"] == 4
        found.append(sorted(tuple(r) for r in wh.facts().select("feeder", "seq", "affected").collect()))
    assert found[0] == [("", 1, 5), ("", 2, 5), ("", 3, 5), ("F", 1, 5)] and found[1:] == found[:1] * 2
    assert record["unchanged"] == 4


def test_load_overtaken_by_another_does_not_undo_it(spark, scratch, monkeypatch):
    wh, elsewhere = (Warehouse(spark, f"{scratch}/store") for _ in range(2))
    for name in "ab":
        raw_rows(spark, [{"codinterrupcao": name}]).write.parquet(f"{scratch}/{name}.parquet")
    checks = ingest.file_checks

    def meanwhile(*args):
        monkeypatch.setattr(ingest, "file_checks", checks)
        ingest_file(spark, elsewhere, f"{scratch}/b.parquet", detect=False)
        return checks(*args)

    monkeypatch.setattr(ingest, "file_checks", meanwhile)
    with pytest.raises(ingest.LoadOvertaken):
        ingest_file(spark, wh, f"{scratch}/a.parquet", detect=False)
    assert [r.outage_code for r in wh.facts().collect()] == ["b"]
    ingest_file(spark, wh, f"{scratch}/a.parquet", detect=False)
    assert sorted(r.outage_code for r in wh.facts().collect()) == ["a", "b"]
    assert wh.runs().groupBy("status").count().orderBy("status").collect() == [("failure", 1), ("success", 2)]


def test_loads_started_together_get_different_ids(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/store")
    assert len({wh.next_run_id() for _ in range(1000)}) == 1000

"""The outage warehouse: versioned Parquet tables and an append-only run audit.

Layout under one root folder (any Hadoop-compatible path)::

    runs/                          one small file per run state change
    facts/v=<id>/rows=cleaned/     cleaned rows of a load by period, lineage cut here; they are the
                                   fact rows too where nothing stored can match
    facts/v=<id>/rows=merged/      else those rows merged with the stored ones, by period
    facts_manifest/v=<id>/         per period, the folder holding its current rows and
                                   the months in which its outages started
    versions/run_id=<id>/          outages that a load inserted or replaced, as it stored them; a load that
                                   inserted all its rows has them as cleaned rows only
    tables/<name>/v=<id>/          dimensions, denominators, level shifts, unit_months
    detections/period=<p>/run_id=<id>/
    seasonal_index/period=<p>/run_id=<id>/
    announcements/run_id=<id>/     alert changes for subscribers
    announced/                     loads whose announcements are complete
    publications/<id>/<table>/     reports of all detected months, ready for readers
    published/                     publications that are complete

A load writes everything it produces into folders named by its own run id
and only then appends its ``success`` state. Readers follow the pointers of
the latest successful run, so a load that stops midway (killed or failed)
publishes nothing, and rerunning it from the start is exact. Detections are
partitioned by period and run; rewriting a run's period replaces that
partition only (dynamic partition overwrite).
"""

from __future__ import annotations

import datetime as dt
import random
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridpulse import schemas
from gridpulse.functions.columns import period_of
from gridpulse.operators.merge import in_periods, inserted_all
from gridpulse.settings import DEFAULT, Settings

TABLE_SCHEMAS = {
    "utilities": schemas.UTILITIES,
    "units": schemas.UNITS,
    "municipalities": schemas.MUNICIPALITIES,
    "denominators": schemas.DENOMINATORS,
    "level_shifts": schemas.LEVEL_SHIFTS,
    "month_sums": schemas.MONTH_SUMS,
    "unit_months": schemas.UNIT_MONTHS,
    "cause_pairs": schemas.CAUSE_PAIRS,
}


def workspace_dir(spark: SparkSession) -> str:
    """Shared folder for written tables: the session's ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    workspace_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Warehouse:
    """Handle on one warehouse root."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings
        self._snapshot: list[dict] | None = None
        self.rows_written: dict[str, int] = {}

    # ----- paths
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, path: str, schema, may_be_new: bool = False) -> DataFrame:
        """A stored table; only one that ``may_be_new`` is empty while its folder is missing."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as e:
            if may_be_new and e.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], schema)
            raise

    # ----- run audit
    def run_states(self) -> DataFrame:
        return self._read(self.path("runs"), schemas.RUNS, may_be_new=True)

    def runs(self) -> DataFrame:
        """Latest state of every run."""
        st = self.run_states()
        latest = st.groupBy("run_id").agg(F.max_by(F.struct(*[F.col(c) for c in st.columns]), F.col("state_seq")).alias("r"))
        return latest.select("r.*")

    def successful_runs(self) -> DataFrame:
        return self.runs().filter(F.col("status") == "success")

    def run_snapshot(self) -> list[dict]:
        """Latest state of every run, read once per handle.

        The audit holds a few rows per load, so it is collected whole; the
        handle refreshes it after its own appends. Open a new handle to see
        loads made elsewhere since.
        """
        if self._snapshot is None:
            latest: dict[int, dict] = {}
            for r in self.run_states().collect():
                d = r.asDict()
                if d["run_id"] not in latest or d["state_seq"] > latest[d["run_id"]]["state_seq"]:
                    latest[d["run_id"]] = d
            self._snapshot = sorted(latest.values(), key=lambda d: d["run_id"])
        return self._snapshot

    def next_run_id(self) -> int:
        """An id above all earlier ones that no load started elsewhere takes: the time and three random digits."""
        now = time.time_ns() // 1000 * 1000 + random.randrange(1000)
        return max([now, *(r["run_id"] + 1 for r in self.run_snapshot())])

    def latest_success(self) -> dict | None:
        ok = [r for r in self.run_snapshot() if r["status"] == "success"]
        return max(ok, key=lambda r: r["run_id"]) if ok else None

    def refresh(self) -> None:
        """See the loads made elsewhere since this handle read the audit."""
        self._snapshot = None

    def append_run_state(self, record: dict) -> None:
        row = {f.name: record.get(f.name) for f in schemas.RUNS.fields}
        self.spark.createDataFrame([row], schemas.RUNS).coalesce(1).write.mode("append").parquet(self.path("runs"))
        if self._snapshot is not None:
            self._snapshot = [r for r in self._snapshot if r["run_id"] != row["run_id"]] + [row]

    def open_run(self, source_file: str, layout: str | None, cutoff: int | None, year: int | None = None) -> dict:
        self.refresh()  # a load builds on the latest one
        record = {
            "run_id": self.next_run_id(), "state_seq": 0, "status": "running",
            "started_at": dt.datetime.now(dt.timezone.utc), "source_file": source_file,
            "layout": layout, "cutoff": cutoff, "year": year,
        }
        self.append_run_state(record)
        return record

    def close_run(self, record: dict, status: str, error: str | None = None, **fields) -> dict:
        out = dict(record)
        out.update(fields)
        out["state_seq"] = int(record.get("state_seq", 0)) + 1
        out["status"] = status
        out["finished_at"] = dt.datetime.now(dt.timezone.utc)
        if error is not None:
            out["error"] = error[: self.settings.error_max_chars]
        self.append_run_state(out)
        return out

    # ----- versioned tables
    def _current(self) -> dict:
        return self.latest_success() or {}

    def manifest(self, version: int | None) -> dict:
        """Period -> its manifest row: folder and start months, as of a manifest version."""
        if version is None:
            return {}
        rows = self._read(self.path("facts_manifest", f"v={version}"), schemas.FACTS_MANIFEST).collect()
        return {r.period: r for r in rows}

    def facts(self, version: int | None = None, periods: list | None = None,
              start_months: set | None = None) -> DataFrame:
        """The fact table: one scan over the partition folders the manifest names.

        ``periods`` opens only these periods, and ``start_months`` only periods with an
        outage that started in one of these months; the rest is not even listed.
        """
        v = version if version is not None else self._current().get("facts_version")
        parts = {
            p: r for p, r in self.manifest(v).items()
            if (periods is None or p in periods) and (start_months is None or start_months & set(r.start_months))
        }
        if not parts:
            return self.spark.createDataFrame([], schemas.FACTS)
        paths = [
            self.path("facts", f"v={r.version}", f"rows={r.rows}", "period=" + ("__HIVE_DEFAULT_PARTITION__" if p is None else str(p)))
            for p, r in sorted(parts.items(), key=lambda kv: (kv[0] is None, kv[0] or 0))
        ]
        df = self.spark.read.schema(schemas.FACTS).option("basePath", self.path("facts")).parquet(*paths)
        return df.select(*[f.name for f in schemas.FACTS.fields])

    def write_rows(self, outages: DataFrame, run_id: int, rows: str) -> DataFrame:
        """Write ``cleaned`` or ``merged`` rows of a load by period; the written rows.

        The rows are in start order, so a task has few periods and nothing has to be gathered.
        """
        path = self.path("facts", f"v={run_id}", f"rows={rows}")
        (
            outages.sortWithinPartitions("period", "unit_id", "started_at")
            .write.mode("overwrite").option("compression", "zstd").partitionBy("period").parquet(path)
        )
        return self._read(path, outages.schema)

    def cleaned_rows(self, run_id: int) -> DataFrame:
        """The rows of a load's file as it cleaned them, in fact columns."""
        path = self.path("facts", f"v={run_id}", "rows=cleaned")
        return self._read(path, schemas.FACTS)

    def write_manifest(self, written: DataFrame, run_id: int, rows: str, base_version: int | None, touched: list) -> None:
        """Take the touched periods from the ``written`` rows of a load, and every other one from ``base_version``."""
        month = period_of(F.year("started_at"), F.month("started_at"))
        found = written.where(in_periods(touched)).groupBy("period").agg(F.collect_set(month).alias("months")).collect()
        parts = {p: r for p, r in self.manifest(base_version).items() if p not in touched}
        listed = [*parts.values(), *((r.period, run_id, rows, r.months) for r in found)]
        self.spark.createDataFrame(listed, schemas.FACTS_MANIFEST).coalesce(1).write.mode("overwrite").parquet(
            self.path("facts_manifest", f"v={run_id}"))

    def write_versions(self, changed: DataFrame, run_id: int, source_file: str) -> None:
        """Store the rows that a load inserts or replaces; nothing is written again for the others."""
        rows = changed.withColumn("source_file", F.lit(source_file)).select(*schemas.OUTAGE_VERSIONS.names[:-1])
        rows.write.mode("overwrite").option("compression", "zstd").parquet(self.path("versions", f"run_id={run_id}"))

    def versions(self, until: int | None = None) -> DataFrame:
        """Rows stored by successful loads, up to the run ``until``; folders of other runs are not read."""
        loads = [r for r in self.run_snapshot() if r["status"] == "success" and (until is None or r["run_id"] <= until)]
        whole = [r["run_id"] for r in loads if inserted_all(r)]
        changed = [r["run_id"] for r in loads if r["run_id"] not in whole]
        stored = self._read(self.path("versions"), schemas.OUTAGE_VERSIONS, may_be_new=True).where(F.col("run_id").isin(changed))
        if not whole:
            return stored
        paths = [self.path("facts", f"v={i}", "rows=cleaned") for i in whole]
        columns = schemas.schema(*[("v" if f.name == "run_id" else f.name, f.dataType) for f in schemas.OUTAGE_VERSIONS])
        cleaned = self.spark.read.schema(columns).option("basePath", self.path("facts")).parquet(*paths)
        return stored.unionByName(cleaned.withColumnRenamed("v", "run_id").select(*schemas.OUTAGE_VERSIONS.names))

    def table(self, name: str, version: int | None = None) -> DataFrame:
        v = version if version is not None else self._current().get("tables_version")
        if v is None:
            return self.spark.createDataFrame([], TABLE_SCHEMAS[name])
        return self._read(self.path("tables", name, f"v={v}"), TABLE_SCHEMAS[name])

    def write_table(self, df: DataFrame, name: str, run_id: int) -> DataFrame:
        """Write one table version; its row count is observed during the write."""
        cols = [f.name for f in TABLE_SCHEMAS[name].fields]
        path = self.path("tables", name, f"v={run_id}")
        seen = Observation(f"rows_{name}")
        df.select(*cols).observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        self.rows_written[name] = seen.get["n"]
        return self._read(path, TABLE_SCHEMAS[name])

    # ----- detections
    def detect_into(self, um: DataFrame, units: DataFrame, shifts: DataFrame, targets: DataFrame,
                    run_id: int, settings: Settings | None = None) -> None:
        """Detect the target months and store the rows and the seasonal index
        under ``run_id``. The index is written first and read back, so the
        detection plan does not recompute it."""
        from gridpulse.operators import detection

        settings = settings or self.settings
        index = detection.seasonal_index(um, targets)
        self._write_partitioned(index.select("month", "factor", "period"), run_id, "seasonal_index")
        periods = [r.period for r in targets.collect()]
        stored = self.all_seasonal_index().filter(
            (F.col("run_id") == run_id) & F.col("period").isin(periods)
        ).select("period", "month", "factor")
        found = detection.detect(um, units, shifts, targets, settings, index=stored)
        dcols = [f.name for f in schemas.DETECTIONS.fields if f.name != "run_id"]
        self._write_partitioned(found.select(*dcols), run_id, "detections")

    def _write_partitioned(self, df: DataFrame, run_id: int, name: str) -> None:
        seen = Observation(f"rows_{name}")
        (
            df.withColumn("run_id", F.lit(run_id).cast("long"))
            .hint("rebalance", "period")  # splits a month that is too large for one task
            .observe(seen, F.count(F.lit(1)).alias("n"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("period", "run_id").parquet(self.path(name))
        )
        self.rows_written[name] = seen.get["n"]

    def all_detections(self) -> DataFrame:
        return self._read(self.path("detections"), schemas.DETECTIONS, may_be_new=True)

    def all_seasonal_index(self) -> DataFrame:
        return self._read(self.path("seasonal_index"), schemas.SEASONAL_INDEX, may_be_new=True)

    def _successful_ids(self) -> list[int]:
        return sorted(r["run_id"] for r in self.run_snapshot() if r["status"] == "success")

    def detections(self) -> DataFrame:
        """Detection rows of successful runs only (run ids prune partitions)."""
        return self.all_detections().filter(F.col("run_id").isin(self._successful_ids()))

    def seasonal_index(self) -> DataFrame:
        return self.all_seasonal_index().filter(F.col("run_id").isin(self._successful_ids()))

    # ----- announcements
    def announced_ids(self) -> set[int]:
        return {r.run_id for r in self._read(self.path("announced"), schemas.ANNOUNCED, may_be_new=True).collect()}

    def write_announcements(self, df: DataFrame, run_id: int) -> None:
        """Store a load's announcements, then note that they are complete."""
        rows = df.withColumn("run_id", F.lit(run_id).cast("long")).select(*schemas.ANNOUNCEMENTS.names)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(self.path("announcements"))
        self.spark.createDataFrame([(run_id,)], schemas.ANNOUNCED).coalesce(1).write.mode("append").parquet(self.path("announced"))

    def announcements(self) -> DataFrame:
        """Complete announcements of all loads."""
        stored = self._read(self.path("announcements"), schemas.ANNOUNCEMENTS, may_be_new=True)
        return stored.where(F.col("run_id").isin(sorted(self.announced_ids())))

    # ----- publications
    def publications(self) -> DataFrame:
        """Complete publications of reports."""
        return self._read(self.path("published"), schemas.PUBLISHED, may_be_new=True)

"""Streaming upsert of new-layout outage files into a fact store.

Raw files land in ``<landing>/<source name>/*.parquet`` and are consumed by a
Structured Streaming file source in micro-batches of any size and order.
Each micro-batch (``foreachBatch``) updates two tables under the store root:

``candidates``  per source file and (utility, code, start) the preferred row
                so far; the preference is a total order, so combining
                batches in any order gives the batch cleaning's result.
                Those marked ``latest`` are the facts: per fact key the row of
                the latest publication (by the file's generation date) holding
                it, as a keyed upsert gives.
``volumes``     per start month, unit and reporting month: events, affected and
                customer-minutes.

Both are split by the month in which outages started. The start belongs to every key,
so a row can only change what its own month holds, and a batch writes again just the months
that it has rows for. Corrections and late rows need no other care: the volumes of a
month that changed are added up again from its facts.

A batch writes its months under its batch id, then which version holds each month, and
then a commit marker. Replaying a batch after a restart rebuilds the same versions from the last
committed state, so nothing is applied twice and nothing is lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gridpulse import schemas
from gridpulse.functions.columns import period_of
from gridpulse.operators import cleaning
from gridpulse.sources.raw import adapt_new

PUBLISHED = "_published"  # the generation date stated in a raw row
LATEST = "latest"  # whether a candidate is the fact of its key
MONTH = "start_month"  # splits every table of the store
VOLUMES = schemas.schema(
    ("unit_id", schemas.L), ("period", schemas.I), ("events", schemas.L), ("affected", schemas.L), ("customer_minutes", schemas.L),
)
# per start month: the batch that wrote it last, and the files with rows in it
MONTHS = schemas.schema((MONTH, schemas.I), ("version", schemas.L), ("source_files", T.ArrayType(schemas.S)))
FILES = schemas.schema(("source_file", schemas.S), ("date", T.DateType()))


class StreamingStore:
    """Fact store fed by a stream of new-layout raw files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # ----- committed state
    def committed(self) -> list[int]:
        try:
            rows = self.spark.read.parquet(self.path("commits")).select("batch_id").collect()
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return sorted(r.batch_id for r in rows)

    def _state(self, name: str, schema: T.StructType, version: int | None) -> list:
        """What a batch noted about months or files; both are few, so they are read whole."""
        return self.spark.read.schema(schema).parquet(self.path(name, f"v={version}")).collect() if version is not None else []

    def months(self, version: int | None = None) -> dict[int, T.Row]:
        """Start month -> its state after a batch, by default the last one."""
        v = version if version is not None else max(self.committed(), default=None)
        return {r[MONTH]: r for r in self._state("months", MONTHS, v)}

    def _read(self, name: str, versions: dict[int, int], schema: T.StructType) -> DataFrame:
        """The given months of a table, each from the batch that wrote it last."""
        if not versions:
            return self.spark.createDataFrame([], schema)
        paths = [self.path(name, f"v={v}", f"{MONTH}={m}") for m, v in sorted(versions.items())]
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths).select(*schema.names)

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        (
            rows.write.mode("overwrite").option("compression", "zstd")
            .partitionBy(MONTH).parquet(self.path(name, f"v={batch_id}"))
        )

    def _note(self, rows: list, schema: T.StructType, name: str, batch_id: int) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(self.path(name, f"v={batch_id}"))

    def _candidate_schema(self) -> T.StructType:
        stage = adapt_new(self.spark.createDataFrame([], raw_new_schema()), "x").schema
        return T.StructType(stage.fields + [T.StructField(PUBLISHED, T.DateType(), True), T.StructField(LATEST, T.BooleanType(), True)])

    def _facts(self, versions: dict[int, int]) -> DataFrame:
        latest = self._read("candidates", versions, self._candidate_schema()).where(LATEST)
        return cleaning.canonical_outages(latest.withColumn("seq", F.lit(1))).select(*schemas.FACTS.names)

    def facts(self, version: int | None = None) -> DataFrame:
        return self._facts({m: r.version for m, r in self.months(version).items()})

    def volumes(self, version: int | None = None) -> DataFrame:
        """Volumes per unit and reporting month, over all months in which its outages started."""
        parts = self._read("volumes", {m: r.version for m, r in self.months(version).items()}, VOLUMES)
        return parts.groupBy("unit_id", "period").agg(*[F.sum(c).alias(c) for c in VOLUMES.names[2:]])

    # ----- one micro-batch
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        done = self.committed()
        if batch_id in done:
            return  # already applied before a restart
        last = max((b for b in done if b < batch_id), default=None)
        months = self.months(last) if last is not None else {}
        dates = {r.source_file: r.date for r in self._state("files", FILES, last)}

        stage = batch_stage(batch)
        dated = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
        arrived = stage.groupBy("source_file", F.when(dated, F.col(MONTH)).alias(MONTH)).agg(F.max(PUBLISHED).alias("date")).collect()
        before, files = dict(dates), {m: set(r.source_files) for m, r in months.items()}
        for r in arrived:
            dates[r.source_file] = max(dates.get(r.source_file) or dt.date.min, r.date or dt.date.min)
            if r[MONTH] is not None:
                files.setdefault(r[MONTH], set()).add(r.source_file)
        # a file that turns out to be newer than its first rows said may now win in any month that it has rows in
        newer = {f for f, date in before.items() if dates[f] != date}
        touched = {r[MONTH] for r in arrived} - {None} | {m for m, held in files.items() if held & newer}

        if touched:
            stored = self._read("candidates", {m: months[m].version for m in touched & months.keys()}, self._candidate_schema())
            both = stored.drop(LATEST).withColumn(MONTH, start_month()).unionByName(cleaning.drop_undated(stage))
            known = self.spark.createDataFrame(list(dates.items()), FILES)
            candidates = cleaning.dedupe_by_precision(both, extra_keys=(MONTH, "source_file")).drop("seq")
            self._write(mark_latest(candidates, known), "candidates", batch_id)
            volumes = month_volumes(self._facts(dict.fromkeys(touched, batch_id)))
            self._write(volumes.hint("rebalance", MONTH), "volumes", batch_id)

        state = [(m, batch_id if m in touched else months[m].version, sorted(held)) for m, held in files.items()]
        self._note(state, MONTHS, "months", batch_id)
        self._note(list(dates.items()), FILES, "files", batch_id)
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(self.path("commits"))

    # ----- driving the stream
    def start(self, landing: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = True):
        src = (
            self.spark.readStream.schema(raw_new_schema())
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing.rstrip("/") + "/*/*.parquet")
            .select("*", F.col("_metadata.file_path").alias("_path"))
        )
        w = src.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
        return w.start()


def start_month() -> Column:
    return period_of(F.year("started_at"), F.month("started_at"))


def raw_new_schema() -> T.StructType:
    L, S, TS = T.LongType(), T.StringType(), T.TimestampNTZType()
    cols = [
        ("datgeracaoconjuntodados", T.DateType()), ("numcnpjdistribuidora", L), ("sigagente", S), ("nomagente", S),
        ("codconjunidadeconsumidora", L), ("dscconjuntounidadeconsumidora", S), ("codinterrupcao", S),
        ("codalimentador", S), ("datiniciointerrupcao", TS), ("datfiminterrupcao", TS),
        ("qtdconsumidoresafetados", L), ("qtdconsumidoresativos", L), ("dscfatogeradororigem", S),
        ("dscfatogeradortipo", S), ("dscfatogeradorcausa", S), ("dscfatogeradordetalhe", S),
        ("anocompetencia", L), ("mescompetencia", L), ("codmunicipioibge", L), ("dscmotivoexpurgo", S),
        ("codevento", S), ("codocorrencia", S), ("numniveltensao", L), ("codsubestacao", S),
        ("idcinterrupcaoprogramada", S), ("dscequipamento", S),
    ]
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


def batch_stage(batch: DataFrame) -> DataFrame:
    """Stage rows of a micro-batch, with the source name taken from the landing
    folder, the file's generation date and the start month."""
    src = F.element_at(F.split(F.col("_path"), "/"), -2)
    return adapt_new(batch, src, extra=(F.col("datgeracaoconjuntodados").alias(PUBLISHED),)).withColumn(MONTH, start_month())


def mark_latest(candidates: DataFrame, files: DataFrame) -> DataFrame:
    """Mark per fact key the row of the latest publication holding it.

    Files are ordered by generation date, then name. ``files`` gives the date of each, as
    single rows may lack it; there is one row per file to broadcast. The month follows from the
    start, so it splits no key; with it first, rows come out as the store splits them and need no further sort.
    """
    key = [MONTH, "utility_id", "outage_code", "unit_id", F.coalesce("feeder", F.lit("")), "started_at"]
    newest_first = Window.partitionBy(*key).orderBy(F.col("date").desc(), F.col("source_file").desc())
    dated = candidates.join(F.broadcast(files), "source_file")
    return dated.withColumn(LATEST, F.row_number().over(newest_first) == 1).drop("date")


def month_volumes(facts: DataFrame) -> DataFrame:
    """Volumes per start month, unit and reporting month."""
    affected = F.col("affected").cast("long")
    return facts.groupBy(start_month().alias(MONTH), "unit_id", "period").agg(
        F.count(F.lit(1)).alias("events"), F.sum(affected).alias("affected"),
        F.sum(affected * F.col("duration_min").cast("long")).alias("customer_minutes"),
    )


def unit_month_volumes(volumes: DataFrame) -> DataFrame:
    """Volumes with customer-hours, for reading."""
    return volumes.select(
        "unit_id", "period", "events", "affected", (F.col("customer_minutes") / F.lit(60.0)).alias("customer_hours")
    )

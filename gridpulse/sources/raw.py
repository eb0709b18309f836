"""Raw outage files: layout detection and adapters to one stage schema.

The regulator publishes yearly Parquet files in two layouts. Column names are
matched case-insensitively; the layout is chosen from the columns present,
trying the newer layout first. Both adapters produce the same stage columns so
every later step is layout-agnostic.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.columns import period_of

# Columns that identify each layout (lower case).
NEW_LAYOUT_MARKERS = ("codconjunidadeconsumidora", "codinterrupcao", "anocompetencia")
LEGACY_LAYOUT_MARKERS = ("ideconjuntounidadeconsumidora", "numordeminterrupcao")

STAGE_COLUMNS = [
    "source_file", "layout", "utility_id", "utility_code", "utility_name",
    "unit_id", "unit_name", "outage_code", "feeder", "started_at", "ended_at",
    "affected", "active", "outage_type", "cause", "period", "municipality",
    "exclusion_reason", "event_code", "occurrence_code",
]


class UnknownLayoutError(ValueError):
    """A raw file matches neither known layout."""


def source_name(path: str) -> str:
    """Name of a raw file without folder or extension."""
    base = posixpath.basename(path.rstrip("/"))
    return base[: -len(".parquet")] if base.endswith(".parquet") else base


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw file with lower-case column names."""
    df = spark.read.parquet(path)
    return df.toDF(*[c.lower() for c in df.columns])


def detect_layout(columns: list[str]) -> str:
    """``'new'`` or ``'legacy'`` from a file's column names."""
    names = {c.lower() for c in columns}
    if all(c in names for c in NEW_LAYOUT_MARKERS):
        return "new"
    if all(c in names for c in LEGACY_LAYOUT_MARKERS):
        return "legacy"
    raise UnknownLayoutError(
        "unknown outage file layout; columns found: " + ", ".join(sorted(names))
    )


def _trim(c: str):
    return F.trim(F.col(c).cast("string"))


def adapt_legacy(raw: DataFrame, source_file: str) -> DataFrame:
    """Map the legacy layout to stage columns; period comes from the start."""
    start = F.col("datiniciointerrupcao").cast("timestamp_ntz")
    return raw.select(
        F.lit(source_file).alias("source_file"),
        F.lit("legacy").alias("layout"),
        F.col("numcpfcnpj").cast("bigint").alias("utility_id"),
        _trim("sigagente").alias("utility_code"),
        _trim("nomagenteregulado").alias("utility_name"),
        F.col("ideconjuntounidadeconsumidora").cast("bigint").alias("unit_id"),
        _trim("dscconjuntounidadeconsumidora").alias("unit_name"),
        F.col("numordeminterrupcao").cast("string").alias("outage_code"),
        F.col("dscalimentadorsubestacao").cast("string").alias("feeder"),
        start.alias("started_at"),
        F.col("datfiminterrupcao").cast("timestamp_ntz").alias("ended_at"),
        F.col("numunidadeconsumidora").cast("int").alias("affected"),
        F.col("numconsumidorconjunto").cast("int").alias("active"),
        F.col("dsctipointerrupcao").cast("string").alias("outage_type"),
        F.col("dscfatogeradorinterrupcao").cast("string").alias("cause"),
        period_of(F.year(start), F.month(start)).alias("period"),
        F.lit(None).cast("bigint").alias("municipality"),
        F.lit(None).cast("string").alias("exclusion_reason"),
        F.lit(None).cast("string").alias("event_code"),
        F.lit(None).cast("string").alias("occurrence_code"),
    )


def adapt_new(raw: DataFrame, source_file, extra=()) -> DataFrame:
    """Map the new layout to stage columns; period is explicit in the file.

    ``source_file`` is a name or a column; ``extra`` columns are appended.
    """
    src = source_file if not isinstance(source_file, str) else F.lit(source_file)
    levels = ["dscfatogeradororigem", "dscfatogeradortipo", "dscfatogeradorcausa", "dscfatogeradordetalhe"]
    cause = F.concat_ws(" - ", *[F.col(c).cast("string") for c in levels])
    return raw.select(
        src.alias("source_file"),
        F.lit("new").alias("layout"),
        F.col("numcnpjdistribuidora").cast("bigint").alias("utility_id"),
        _trim("sigagente").alias("utility_code"),
        _trim("nomagente").alias("utility_name"),
        F.col("codconjunidadeconsumidora").cast("bigint").alias("unit_id"),
        _trim("dscconjuntounidadeconsumidora").alias("unit_name"),
        F.col("codinterrupcao").cast("string").alias("outage_code"),
        F.col("codalimentador").cast("string").alias("feeder"),
        F.col("datiniciointerrupcao").cast("timestamp_ntz").alias("started_at"),
        F.col("datfiminterrupcao").cast("timestamp_ntz").alias("ended_at"),
        F.col("qtdconsumidoresafetados").cast("int").alias("affected"),
        F.col("qtdconsumidoresativos").cast("int").alias("active"),
        F.col("dscfatogeradortipo").cast("string").alias("outage_type"),
        cause.alias("cause"),
        period_of("anocompetencia", "mescompetencia").alias("period"),
        F.col("codmunicipioibge").cast("bigint").alias("municipality"),
        F.col("dscmotivoexpurgo").cast("string").alias("exclusion_reason"),
        F.col("codevento").cast("string").alias("event_code"),
        F.col("codocorrencia").cast("string").alias("occurrence_code"),
        *extra,
    )


class RawFile:
    """One raw outage file: its name, layout and stage rows."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.path = path
        self.name = name or source_name(path)
        self.raw = read_raw(spark, path)
        self.layout = detect_layout(self.raw.columns)

    def stage(self, with_month: bool = False) -> DataFrame:
        """Stage rows; ``with_month`` adds the raw ``month`` that the new layout states."""
        if self.layout == "legacy":
            return adapt_legacy(self.raw, self.name)
        month = F.col("mescompetencia").cast("int").alias("month")
        return adapt_new(self.raw, self.name, extra=(month,) if with_month else ())


def read_outage_layouts(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Stage rows of one raw file: one row per input row, none dropped."""
    return RawFile(spark, path, name).stage()

"""Build (once) and open the warehouse for a folder of raw outage files.

The standard load order is the legacy file, the first publication of the
current year and its republication. Reports and drill-downs read the tables
this build writes, the way the product serves precomputed results; the build
is reused while the source files and the library code are unchanged.
"""

from __future__ import annotations

import functools
import hashlib
import os

from pyspark.sql import SparkSession

from gridpulse.plans.ingest import REJECTED, load_files
from gridpulse.settings import DEFAULT, Settings
from gridpulse.sources.store import Warehouse, workspace_dir

SOURCE_TABLES = ("outage_legacy", "outage_current", "outage_republished")


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def source_paths(source_dir: str, names=SOURCE_TABLES) -> list[str]:
    return [source_path(source_dir, n) for n in names]


@functools.lru_cache(maxsize=1)
def _code_digest() -> str:
    """Of the code that loads read: a change there makes a new store, one in corpus operators doesn't."""
    h = hashlib.sha1()
    base = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for dirpath, _, files in sorted(os.walk(base)):
        if os.path.basename(dirpath) == "llm":
            continue
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    h.update(fh.read())
    return h.hexdigest()[:10]


def _file_state(spark: SparkSession, source_dir: str) -> str:
    """Path, size and modification time of every source file, without reading any."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_paths(source_dir))
    return repr(sorted(map(tuple, files.select("path", "length", "modificationTime").collect())))


def warehouse_root(spark: SparkSession, source_dir: str, label: str = "warehouse") -> str:
    """A folder for these files as they are now: a replaced file gets a new store."""
    key = hashlib.sha1(_file_state(spark, source_dir).encode()).hexdigest()[:10]
    return f"{workspace_dir(spark)}/gridpulse/{label}-{key}-{_code_digest()}"


def _settled(wh: Warehouse) -> set[str]:
    """Files that were loaded, or rejected for breaking a rule, which they would break again."""
    return {r["source_file"] for r in wh.run_snapshot() if r["status"] == "success" or (r["error"] or "").startswith(REJECTED)}


def build_warehouse(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT,
                    label: str = "warehouse") -> Warehouse:
    """Load the three standard files in order into a warehouse, once; a stopped build goes on."""
    wh = Warehouse(spark, warehouse_root(spark, source_dir, label), settings)
    settled = _settled(wh)
    left = [source_path(source_dir, name) for name in SOURCE_TABLES if name not in settled]
    if left:
        load_files(spark, wh, left, settings=settings)
    return wh


def fresh_warehouse(spark: SparkSession, source_dir: str, label: str, settings: Settings = DEFAULT) -> Warehouse:
    """An empty warehouse in a new folder of its own."""
    return Warehouse(spark, warehouse_root(spark, source_dir, label) + "-" + os.urandom(4).hex(), settings)

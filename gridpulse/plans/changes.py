"""What each load changed: announcements for subscribers, and months detected anew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse import schemas
from gridpulse.operators import alerts, detection, reports
from gridpulse.sources.store import Warehouse, checkpointed


def announce_alerts(wh: Warehouse) -> DataFrame:
    """Append the alert changes of every load not yet announced to the outbox; the whole outbox.

    A load's rows replace what a stopped attempt left, and only then is the load noted as
    announced, so each change is announced once.
    """
    done = wh.announced_ids()
    for run in wh.run_snapshot():
        if run["status"] == "success" and run["run_id"] not in done:
            stored, this = wh.detections(), F.col("run_id") == run["run_id"]
            before = reports.current_detections(stored.where(F.col("run_id") < run["run_id"]))
            changes = alerts.alert_changes(stored.where(this), before)
            wh.write_announcements(changes.withColumn("source_file", F.lit(run["source_file"])), run["run_id"])
    return wh.announcements()


def backfill_changes(wh: Warehouse) -> DataFrame:
    """Detect every month with enough history from the tables as each load left them, and
    compare each month with the load before."""
    out, before = [], None
    for run in wh.run_snapshot():
        if run["status"] != "success":
            continue
        um, units, shifts = (wh.table(name, run["tables_version"]) for name in ("unit_months", "units", "level_shifts"))
        enough = detection.known_periods(um).where(F.col("known_before") >= wh.settings.min_earlier_periods)
        targets = checkpointed(enough.select("period"))
        now = checkpointed(detection.detect(um, units, shifts, targets, wh.settings))
        changes = alerts.detection_changes(now, now.limit(0) if before is None else before)
        out.append(changes.select(F.lit(run["source_file"]).alias("source_file"), "*"))
        before = now
    if not out:
        return wh.spark.createDataFrame([], schemas.BACKFILL_CHANGES)
    return reduce(DataFrame.unionByName, out)

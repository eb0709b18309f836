"""Positions in a sorted table that is too large for one task.

A window without a partition key would bring all rows to one task. Here the rows are
range-sorted over many tasks instead, and a row's position is its place within its task's
range plus the number of rows in the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.sources.store import checkpointed

TASK_BITS = 33  # monotonically_increasing_id holds the task above these bits and the place below


def with_positions(rows: DataFrame, order: Sequence[Column], within: Sequence[str] = (), name: str = "position",
                   total: str | None = None) -> DataFrame:
    """Add each row's position, from 1, in ``order`` among the rows that agree in ``within``.

    NULL is a value like others in ``within``. Rows that tie in ``order`` get some order of
    their own. ``total`` names a further column for the number of rows that are counted
    together. The sorted rows are written to the checkpoint folder once.
    """
    keys = [F.col(f"`{c}`") for c in within]
    by = [k.asc_nulls_first() for k in keys] + list(order)
    placed = checkpointed(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", TASK_BITS)
    ranges = placed.groupBy(task.alias("_task"), *keys).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    # one row per task, and one more per group that starts within it
    together = Window.partitionBy(*keys)
    before = F.sum("_rows").over(together.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(
        F.col("_task"), *[k.alias(f"_k{i}") for i, k in enumerate(keys)],
        (F.coalesce(before, F.lit(0)) + 1 - F.col("_first")).alias("_shift"), F.sum("_rows").over(together).alias("_total"),
    )
    same = task == F.col("_task")
    for i, k in enumerate(keys):
        same = same & k.eqNullSafe(F.col(f"_k{i}"))
    added = [(F.col("_at") + F.col("_shift")).alias(name)] + ([F.col("_total").alias(total)] if total else [])
    return placed.join(ranges, same).select(*[F.col(f"`{c}`") for c in rows.columns], *added)

"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_of(year: str | Column, month: str | Column) -> Column:
    """Reporting period as one int: ``year * 12 + month - 1``."""
    return (col(year).cast("int") * 12 + col(month).cast("int") - 1).cast("int")


def period_year(period: str | Column) -> Column:
    return F.floor(col(period) / 12).cast("int")


def period_month(period: str | Column) -> Column:
    return (F.pmod(col(period), F.lit(12)) + 1).cast("int")


def period_label(period: str | Column) -> Column:
    """``YYYY-MM`` text of a period."""
    return F.format_string("%04d-%02d", period_year(period), period_month(period))


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half up (towards +inf on ties) to ``places`` decimals."""
    scale = float(10 ** places)
    return F.floor(col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("SECOND", col(start), col(end))


def rounded_minutes(start: str | Column, end: str | Column) -> Column:
    """Elapsed seconds / 60 rounded half away from zero, in exact integers."""
    s = elapsed_seconds(start, end)
    mag = F.floor((F.abs(s) + F.lit(30)) / F.lit(60)).cast("long")
    return (F.signum(s).cast("long") * mag).cast("int")


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Minutes between start and end after truncating both to the minute."""
    x = F.second(col(start)).cast("long") + elapsed_seconds(start, end)
    return ((x - F.pmod(x, F.lit(60))) / F.lit(60)).cast("long")


def any_differs(left: list[Column], right: list[Column]) -> Column:
    """True if some pair differs, with NULL equal to NULL."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def mode_larger(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Most frequent non-NULL ``value`` per ``keys``; ties go to the larger value.

    Two hash aggregations with map-side combine: counts per (keys, value), then
    ``max(struct(count, value))``. No group is ever gathered as a list, so a
    hot key costs no more memory than a cold one.
    """
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return counts.groupBy(*keys).agg(
        F.max(F.struct(F.col("_n"), F.col(value))).getField(value).alias(out)
    )


ROWS_PER_TASK = 100_000  # outages that a task sorts in memory; with two versions of each, about 130 MB
MOST_ROWS_PER_TASK = 600_000


def in_start_order(outages: DataFrame, rows: int) -> DataFrame:
    """Deal outages to tasks by ranges of their start, so that each task has a few months only.

    Every key of outages holds these columns. What is then numbered or compared by such a key
    need not move again, nor do rows that are written by month. There are more tasks for more
    ``rows``, whatever number the session sets, so that tasks need not sort on disk as files grow.
    Up to a number of tasks, 200 by default, Spark sends rows without holding them in memory first.
    Tasks get more rows before that number is passed, since what doesn't fit there is written twice.
    """
    unheld = int(outages.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = max(min(rows // ROWS_PER_TASK + 1, unheld), rows // MOST_ROWS_PER_TASK + 1)
    return outages.repartitionByRange(tasks, "started_at", "outage_code", "utility_id")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping the left key columns."""
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col("_r_" + k)) for k in keys]
    return left.join(r, on=cond, how=how).drop(*["_r_" + k for k in keys])

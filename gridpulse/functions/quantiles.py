"""Exact interpolated quantiles without gathering a group into one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a group holding a large share of the data lands in one task's
memory. Here the answer is found in two narrowing passes, both plain
aggregations with map-side combine:

1. Count values per relative-width bucket (as the quantile sketch does) and
   locate, by cumulative counts, the bucket holding each rank that the
   interpolation needs.
2. Count distinct values inside only those buckets and read the ranked value
   off their cumulative counts.

Work and memory per group are bounded by the number of buckets and by the
distinct values of the few buckets asked for, never by the group's size.
Results equal ``percentile`` (linear interpolation between the two
neighbouring ranks).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GAMMA = 1.01


def _bucketed(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    x = F.col(value).cast("double")
    k = F.when(x != 0, F.ceil(F.log(F.abs(x)) / F.lit(math.log(_GAMMA)))).otherwise(F.lit(0)).cast("int")
    return df.filter(x.isNotNull()).select(*keys, x.alias("_x"), F.signum(x).cast("int").alias("_s"), k.alias("_k"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Per ``keys`` (non-NULL): ``n`` and one column per entry of ``probs`` with
    the exact interpolated quantile of ``value`` (NULL values ignored)."""
    b = _bucketed(df, keys, value)
    # Bucket order follows value order: sign first, then magnitude (reversed for negatives).
    order_key = F.col("_s") * F.col("_k")
    counts = b.groupBy(*keys, "_s", "_k").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(F.col("_s"), order_key).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_cb", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("n"))

    # Ranks (0-based) each probability needs: floor and ceil of (n - 1) * p.
    ranks = []
    for name, p in probs.items():
        h = (F.col("n") - 1).cast("double") * F.lit(float(p))
        ranks.append(totals.select(*keys, F.lit(name).alias("_q"), F.lit("lo").alias("_side"),
                                   F.floor(h).cast("long").alias("_r"), h.alias("_h")))
        ranks.append(totals.select(*keys, F.lit(name).alias("_q"), F.lit("hi").alias("_side"),
                                   F.ceil(h).cast("long").alias("_r"), h.alias("_h")))
    need = ranks[0]
    for r in ranks[1:]:
        need = need.unionByName(r)
    located = need.join(counts, on=keys, how="inner").filter(
        (F.col("_cb") <= F.col("_r")) & (F.col("_r") < F.col("_cb") + F.col("_c"))
    ).select(*keys, "_q", "_side", "_r", "_h", "_s", "_k", (F.col("_r") - F.col("_cb")).alias("_in"))

    wanted = located.select(*keys, "_s", "_k").distinct()
    inside = (
        b.join(wanted, on=[*keys, "_s", "_k"], how="left_semi")
        .groupBy(*keys, "_s", "_k", "_x").agg(F.count(F.lit(1)).alias("_vc"))
    )
    wv = Window.partitionBy(*keys, "_s", "_k").orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("_vcb", F.coalesce(F.sum("_vc").over(wv), F.lit(0)))
    picked = located.join(inside, on=[*keys, "_s", "_k"], how="inner").filter(
        (F.col("_vcb") <= F.col("_in")) & (F.col("_in") < F.col("_vcb") + F.col("_vc"))
    )
    per_q = picked.groupBy(*keys, "_q").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_x"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_x"))).alias("_hi"),
        F.max("_h").alias("_h"),
    )
    # Same arithmetic as Spark's percentile: weights (ceil - h) and (h - floor).
    lo_i, hi_i = F.floor("_h"), F.ceil("_h")
    val = F.when(lo_i == hi_i, F.col("_lo")).otherwise(
        (hi_i - F.col("_h")) * F.col("_lo") + (F.col("_h") - lo_i) * F.col("_hi"))
    wide = per_q.groupBy(*keys).pivot("_q", list(probs)).agg(F.first(val))
    return totals.join(wide, on=keys, how="left").select(*keys, "n", *list(probs))


def array_quantile(values: str, p: float) -> Column:
    """The interpolated quantile of a sorted array, as ``percentile`` gives it."""
    at = (F.size(values) - 1) * F.lit(p)
    low, high = F.get(values, F.floor(at).cast("int")), F.get(values, F.ceil(at).cast("int"))
    return F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)

"""Mergeable log-bucket quantile sketch expressed as Spark aggregations.

Values are counted per logarithmic bucket whose width bounds the relative
error of any value read back from it (the relative-accuracy sketch of Masson,
Rim and Lee, VLDB 2019). Counting is one ``groupBy`` with map-side combine, so
the shuffle carries at most a few thousand buckets per group whatever the
input size. Quantiles interpolate between the two neighbouring ranks, like an
exact interpolated percentile, each rank read from its bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank_value(arr: Column, rank: Column) -> Column:
    hit = F.filter(arr, lambda e: (e["cb"] <= rank) & (rank < e["cb"] + e["c"]))
    return F.element_at(hit, 1)["v"]


def sketch_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     alpha: float = 0.002) -> DataFrame:
    """Per ``keys``: ``n`` (exact count of non-NULL values) and one column per
    entry of ``probs`` estimating the interpolated quantile within ``alpha``
    relative error (per neighbouring rank)."""
    gamma = (1 + alpha) / (1 - alpha)
    lg = math.log(gamma)
    x = F.col(value).cast("double")
    sign = F.signum(x).cast("int")
    k = F.when(x != 0, F.ceil(F.log(F.abs(x)) / F.lit(lg))).otherwise(F.lit(0)).cast("int")
    buckets = df.filter(x.isNotNull()).groupBy(*keys, sign.alias("_s"), k.alias("_k")).agg(
        F.count(F.lit(1)).alias("c")
    )
    rep = F.col("_s") * F.lit(2.0) * F.pow(F.lit(gamma), F.col("_k")) / F.lit(gamma + 1)
    buckets = buckets.withColumn("v", rep)
    w = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("cb", F.coalesce(F.sum("c").over(w), F.lit(0)))
    per = buckets.groupBy(*keys).agg(
        F.sum("c").alias("n"), F.collect_list(F.struct("cb", "c", "v")).alias("_arr")
    )
    cols = []
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        v_lo, v_hi = _rank_value(F.col("_arr"), lo), _rank_value(F.col("_arr"), hi)
        cols.append((v_lo + (h - lo) * (v_hi - v_lo)).alias(name))
    return per.select(*keys, "n", *cols)

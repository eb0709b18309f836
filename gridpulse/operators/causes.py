"""Outage causes in one taxonomy: the cause and detail levels of the new layout.

Texts of either layout end with a cause and its detail, in many spellings. Only distinct
texts are folded and matched; the facts are summed per text first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.operators.profiling import fold_text_udf
from gridpulse.sources.raw import RawFile


def _folded(text: str) -> Column:
    """Without accents, case, spelling of separators and outer white space."""
    return F.regexp_replace(fold_text_udf()(text), r"(?U)^\s+|\s+$", "")


def cause_pairs(files: list[RawFile]) -> DataFrame:
    """Distinct pairs of cause and detail as written, with their folded text."""
    levels = [F.col("dscfatogeradorcausa").cast("string").alias("cause"), F.col("dscfatogeradordetalhe").cast("string").alias("detail")]
    pairs = reduce(DataFrame.unionByName, [f.raw.select(*levels) for f in files]).dropna().distinct()
    return pairs.select("cause", "detail", F.concat_ws("|", _folded("cause"), _folded("detail")).alias("folded"))


def cause_volumes(facts: DataFrame) -> DataFrame:
    """Outages, customers and customer-minutes per month and cause text."""
    affected = F.col("affected").cast("long")
    return facts.groupBy("period", F.col("cause").alias("text")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(affected).alias("affected"),
        F.sum(affected * F.col("duration_min").cast("long")).alias("minutes"),
    )


def map_causes(volumes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each cause text with the longest pair that it ends with, or NULLs, and its customer-hours.

    Every tail of a text that starts after a separator is looked up by an equality join.
    """
    texts = volumes.where("text is not null").groupBy("text").agg((F.sum("minutes") / F.lit(60.0)).alias("customer_hours"))
    parts = texts.select("text", F.split(_folded("text"), r"\|").alias("parts"))
    tails = parts.select("text", F.explode(F.expr(
        "transform(sequence(1, size(parts)), i -> array_join(slice(parts, i, size(parts)), '|'))")).alias("folded"))
    best = tails.join(pairs, "folded").groupBy("text").agg(
        F.min(F.struct((-F.length("folded")).alias("rank"), "cause", "detail")).alias("pair"))
    return texts.join(best, "text", "left").select("text", "pair.cause", "pair.detail", "customer_hours")


def cause_totals(volumes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Outages, customers and customer-hours per month and pair; texts without a pair share one row."""
    rows = volumes.where("period is not null").join(mapping.drop("customer_hours"), "text", "left")
    return rows.groupBy("period", "cause", "detail").agg(
        F.sum("events").alias("events"), F.sum("affected").alias("affected"), (F.sum("minutes") / F.lit(60.0)).alias("customer_hours"))


def unmapped_causes(mapping: DataFrame) -> DataFrame:
    """Texts that fit no pair, most customer-hours first, for mapping by hand."""
    return mapping.where("cause is null").select("text", "customer_hours").orderBy(F.col("customer_hours").desc_nulls_last(), "text")

"""Mix the sources of a corpus to target weights without repeating any of them too often.

The words of the mix are shared out by weight, like water poured into vessels: a source that
would be repeated more often than allowed is held at that limit, and what it can't take goes
to the others by their weights, until no source is above its limit. Each document is then
taken as many whole times as its source's target asks for. What is left of the target is one
more pass over the source's documents in a seeded random order, which ends where the target
is reached, within a document if need be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.positions import with_positions
from gridpulse.llm.session import written

BUCKET_ROWS = 1000  # documents of a source that are put in order together


def word_count(text: str = "text") -> Column:
    """How many runs of anything but ASCII white space a text has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Add ``target``: the words to take of each source, from its ``words`` and ``weight``.

    The targets add up to all words, and none is above ``max_epochs`` times its source.
    """
    cap = F.col("words") * max_epochs
    total = sources.agg(F.sum("words")).first()[0] or 0
    level, held = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) > cap
        now = sources.agg(
            F.count_if(full).alias("held"), F.sum(F.when(full, cap)).alias("words"), F.sum(F.when(~full, F.col("weight"))).alias("weight")
        ).first()
        if now["held"] == held or not now["weight"]:
            break
        held, level = now["held"], (total - (now["words"] or 0)) / now["weight"]
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(level)))


def mix_sources(documents: DataFrame, weights: Sequence[int] = (5, 2, 1), max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document a mix of the sources takes, repeats counted.

    ``documents`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored. Sources
    in the order of their code points, null last as a source of its own, get the ``weights`` in
    turn. Returns one row per document: ``doc_id``, ``size`` (its words; 0 for null and for empty
    texts), ``source_size``, ``target`` (words to take of its source), ``taken`` and ``source``.
    The ``taken`` of a source add up to its target, rounded to a word, and no document is taken
    more than ``max_epochs`` times. The same rows and seed give the same mix, in whatever order
    the rows come; rows with the same ``doc_id`` count as documents of their own.
    """
    sizes = written(documents.select("doc_id", "source", word_count().alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("documents"))
    sources = with_positions(sources, [F.col("source").asc_nulls_last()])
    turn = F.array(*map(F.lit, weights))[((F.col("position") - 1) % len(weights)).cast("int")]
    sources = written(source_targets(written(sources.withColumn("weight", turn), "weights"), max_epochs), "targets")

    whole = F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(0)
    told = sources.select(
        F.col("source").alias("of"), F.col("words").alias("source_size"), "target", whole.alias("whole"),
        (F.round("target").cast("long") - whole * F.col("words")).alias("rest"), F.expr(f"documents div {BUCKET_ROWS} + 1").alias("buckets"),
    )
    drawn = F.xxhash64("doc_id", F.lit(seed))
    found = sizes.join(told, F.col("source").eqNullSafe(F.col("of"))).withColumns({"drawn": drawn, "bucket": F.pmod(drawn, F.col("buckets"))})

    # the last pass goes bucket by bucket, so that no task has to order a whole source
    buckets = found.groupBy("of", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(F.col("of").alias("b_of"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    mates = Window.partitionBy("of", "bucket").orderBy("drawn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("passed", F.sum("size").over(mates) - F.col("size"))
    found = found.join(buckets, F.col("of").eqNullSafe(F.col("b_of")) & (F.col("bucket") == F.col("b")))
    last = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("earlier") - F.col("passed")))
    return found.select("doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + last).alias("taken"), "source")

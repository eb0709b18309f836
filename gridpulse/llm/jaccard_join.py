"""Exact similarity self-join of documents by the Jaccard similarity of their word shingles.

Two sets of a and b shingles with a similarity of 0.75 or more differ in at most
(a + b) / 7 shingles. Hashing splits all shingles into more segments than that, so two
similar documents have some segments exactly alike. The number of segments depends on
the size of the larger set, in bands of sizes.

Copies of a text stand back for the first of them, and take over its group in the end.

1. Every document sends a key for each segment that it fills. Keys that occur once in
   the corpus cannot match. A document with more such keys than the allowed difference
   has no partner at all. Nearly every document without near copies ends here, also one
   that shares lines or passages with thousands of others.
2. Each document left over keeps only its cheapest segments, by the number of documents
   behind each key, as many as the difference bound needs. Similar documents still meet,
   as both sort their segments in the same order.
3. Candidates are verified by exact intersection. Comparing each document with one document
   of each key joins up groups of copies without forming all their pairs. What remains are
   pairs across groups that still share a key. These are all compared, unless the parities of
   their shingle counts already show too many differences: first in 512 classes, as the pair
   is formed, then in more classes the more shingles there are.

Small sets use single shingles as segments, as one passage can be a large part of them. For larger ones the number of segments leaves
enough of them filled with a margin of eight standard deviations. Instead of one-deletion
variants of each segment, which double the keys, the bands use more segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm import repeats
from gridpulse.llm.components import connected_components
from gridpulse.llm.session import written
from gridpulse.llm.words import SPACED_FOLDED, mix, rolling, slices, split, window_starts

SINGLE, BAND = 256, 1.5  # largest set whose shingles are segments of their own; growth of the bands
PARITIES = 512
HEAD = 8  # first keys of a document, which tell of most pairs whether they have met before
COPIES = -1  # in place of a key range: the ids of a group's known copies
SHINGLED = """doc_id long, n_shingles long, shingles array<long>,
    parity array<long>, need int, keys array<long>, need_next int, keys_next array<long>"""


def allowed(sizes: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """In how many shingles a set can differ from a similar one of at most ``largest``."""
    return (sizes + np.minimum(sizes * 4 // 3, largest)) // 7


def _enough(segments: int, low: int, high: int) -> bool:
    """Whether sets of the band fill more segments than may differ, with a wide margin."""
    sizes = np.unique(np.linspace(low * 3 // 4, high, 24).astype(np.int64))
    empty, pair = (1 - 1 / segments) ** sizes, (1 - 2 / segments) ** sizes
    spread = np.sqrt(np.maximum(segments * empty + segments * (segments - 1) * pair - (segments * empty) ** 2, 0))
    return bool((segments * (1 - empty) - 8 * spread > allowed(sizes, np.int64(high)) + 1).all())


@cache
def bands() -> tuple[np.ndarray, np.ndarray]:
    """The largest size of each band and its number of segments; the first has single shingles."""
    tops, segments = [SINGLE], [0]
    while tops[-1] < 2**31:
        low, high = tops[-1] + 1, int(tops[-1] * BAND)
        few, many = 2, 4 * high
        while few < many:
            middle = (few + many) // 2
            few, many = (few, middle) if _enough(middle, low, high) else (middle + 1, many)
        tops.append(high)
        segments.append(few)
    return np.array(tops), np.array(segments)


def segment_keys(sets: np.ndarray, bounds: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the filled segments of sets laid one after another, each in its given band.

    Returns the keys and their bounds by set; a band of -1 gives a set no keys.
    """
    segments = np.where(band >= 0, bands()[1][band], 0)
    sizes = np.diff(bounds)
    slots = np.where(band < 0, 0, np.where(segments > 0, segments, sizes))
    first = np.concatenate([[0], np.cumsum(slots)])
    member = np.repeat(band >= 0, sizes)
    each = np.repeat(np.arange(len(sizes)), sizes)[member]
    values, split_in = sets[member], segments[each]
    within = np.arange(len(sets))[member] - bounds[each]
    hashed = ((mix(values) >> np.uint64(32)) * split_in.astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    slot = first[each] + np.where(split_in > 0, hashed, within)
    low = np.bincount(slot, (values & np.uint64(0xFFFFFFFF)).astype(float), first[-1]).astype(np.uint64)
    high = np.bincount(slot, (values >> np.uint64(32)).astype(float), first[-1]).astype(np.uint64)
    filled = np.flatnonzero(low | high)
    owner = np.searchsorted(first, filled, "right") - 1
    place = np.where(segments[owner] > 0, filled - first[owner], 0).astype(np.uint64)
    keys = low[filled] + (high[filled] << np.uint64(32)) + mix(place + (band[owner].astype(np.uint64) << np.uint64(40)) + np.uint64(1))
    return mix(keys), np.searchsorted(owner, np.arange(len(sizes) + 1))


def shingle_sets(texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, one text after another, and their bounds."""
    words = split(texts, SPACED_FOLDED)
    grams, starts = rolling(words.hashes, width), window_starts(words, width)
    ends = np.searchsorted(starts, words.bounds)
    grams, sets = grams[starts] if len(starts) else grams, []
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        if a < b:
            sets.append(np.unique(grams[a:b]))
        else:
            own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            sets.append(mix(rolling(own, len(own)) + np.uint64(len(own))) if len(own) else own)
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])


def parities(sets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set, whether it has an odd number of shingles in each of some classes, as bits.

    Every class in which two sets differ holds a shingle that only one of them has. There are
    at least twice as many classes as shingles, so that unrelated sets differ in many, and always
    ``PARITIES`` times a power of two.
    """
    sizes = np.diff(bounds)
    classes = PARITIES << np.ceil(np.log2(np.maximum(2 * sizes / PARITIES, 1))).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(classes)])
    slot = np.repeat(first[:-1], sizes) + (mix(sets) % np.repeat(classes, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(slot, minlength=first[-1]) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.uint64), first // 64


def folded(parity: Column, words: Column) -> Column:
    """The parities of a set in fewer classes, ``words`` times 64, from those in more."""
    odd = lambda i: F.aggregate(F.sequence(i, F.size(parity) - 1, words), F.lit(0).cast("long"), lambda x, j: x.bitwiseXOR(parity[j]))
    return F.transform(F.sequence(F.lit(0), words - 1), odd)


def _two_bands(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band of each set, and the next one where that may hold a similar set, else -1."""
    tops = bands()[0]
    own = np.searchsorted(tops, sizes)
    return np.where(sizes > 0, own, -1), np.where((sizes > 0) & (sizes * 4 > tops[own] * 3), own + 1, -1)


def _ragged(values: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Lists of 64-bit values, null where not kept."""
    sizes = np.where(keep, np.diff(bounds), 0)
    values = values[np.repeat(keep, np.diff(bounds))].astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=pa.array(~keep))


def _known_copies(texts: DataFrame) -> DataFrame:
    """``(part, doc_id, first)`` of every document whose text is that of a lesser ``doc_id``."""
    digests = written(texts.where(F.col("text").rlike(r"[^ \t\n\x0B\f\r]")).select("part", "doc_id", F.md5("text").alias("digest")), "digests")
    return written(digests.join(digests.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest").where("doc_id <> first").drop("digest"), "copies")


def _shingled(texts: DataFrame, groups: int, copies: DataFrame, width: int) -> DataFrame:
    """Every document with the size of its set, and with set and keys if it can have a partner."""

    def sets_of(table: pa.Table, left_out: np.ndarray) -> Iterator[tuple]:
        for some in slices(table["text"]):
            ids = table["doc_id"].slice(some.first, len(some)).combine_chunks()
            sets, bounds = shingle_sets(some, width)
            yield ids, sets, bounds, np.where(np.isin(ids.to_numpy(), left_out), -1, _two_bands(np.diff(bounds)))

    def segments(table: pa.Table, reply: pa.Table) -> pa.Table:
        left_out, keys = _copy_ids(reply), []
        for _, sets, bounds, bands_of in sets_of(table, left_out):
            keys += [segment_keys(sets, bounds, band)[0] for band in bands_of]
        return repeats.pack(table["part"][0].as_py() if len(table) else 0, keys, groups, wide=False)

    def candidates(table: pa.Table, reply: pa.Table) -> pa.Table:
        left_out, parts = _copy_ids(reply), []
        known = repeats.read_reply(reply.filter(pc.field("bucket") != COPIES), wide=False)
        for ids, sets, bounds, bands_of in sets_of(table, left_out):
            sizes = np.diff(bounds)
            out, able = {}, np.zeros(len(sizes), bool)
            for name, band in zip(("", "_next"), bands_of):
                keys, ends = segment_keys(sets, bounds, band)
                shared = known.has(repeats.code(keys, groups, wide=False))
                some_shared = np.concatenate([[0], np.cumsum(shared)])[ends]
                alone = np.diff(ends) - np.diff(some_shared)
                need = allowed(sizes, bands()[0][band]) + 1 - alone
                live = (band >= 0) & (need > 0) & (np.diff(some_shared) > 0)
                able |= live
                out[f"need{name}"] = pa.array(np.where(live, need, 0).astype(np.int32))
                out[f"keys{name}"] = _ragged(keys[shared], some_shared, live)
            parts.append(pa.table({"doc_id": ids, "n_shingles": pa.array(sizes), "shingles": _ragged(sets, bounds, able), "parity": _ragged(*parities(sets, bounds), able), **out}))
        return pa.concat_tables(parts) if parts else pa.table({"doc_id": pa.array([], pa.int64())})

    ids = copies.groupBy("part").agg(F.collect_list("doc_id").alias("ids"))
    packed = ids.select("part", F.lit(COPIES).alias("bucket"), "ids").mapInArrow(_pack_ids, repeats.REPLY)
    sent = texts.groupBy("part").cogroup(packed.groupBy("part")).applyInArrow(segments, repeats.KEYS)
    found = repeats.repeated(sent, wide=False).unionByName(packed)
    return texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(candidates, SHINGLED)


def _pack_ids(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        ids = pa.array([np.array(x, np.int64).tobytes() for x in batch["ids"].to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["part"], batch["bucket"], ids], names=["part", "bucket", "keys"])


def _copy_ids(reply: pa.Table) -> np.ndarray:
    packed = reply.filter(pc.field("bucket") == COPIES)["keys"].to_pylist()
    return np.frombuffer(b"".join(packed), np.int64)


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose sets have a similarity of 0.75 or more, compared exactly."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    common, both = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return pairs.where(100 * common >= 75 * (both - common)).select("a", "b")


def _close(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that don't differ in too many parities; far less is read for this than for comparing the sets."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("parity").alias(f"parity_{side}"), F.col("n_shingles").alias(f"n_{side}")), side)
    words = F.least(F.size("parity_a"), F.size("parity_b"))
    a, b = folded(F.col("parity_a"), words), folded(F.col("parity_b"), words)
    differ = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    return pairs.where(7 * differ <= F.col("n_a") + F.col("n_b")).select("a", "b")


def _against_one(keys: DataFrame) -> DataFrame:
    """Pair every document with the first document of each of its keys."""
    first = keys.groupBy("key").agg(F.min("doc_id").alias("b"))
    return keys.join(first, "key").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def _across_groups(keys: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The keys whose documents are still in different groups, with each document's group and parities.

    ``earlier`` are those of the document's first ``HEAD`` keys that come before this one.
    """
    now = keys.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    apart = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    few = sets.select("doc_id", "n_shingles", folded(F.col("parity"), F.lit(PARITIES // 64)).alias("parity"))
    parity = few.select("doc_id", "n_shingles", *(F.col("parity")[i].alias(f"p{i}") for i in range(PARITIES // 64)))
    now = written(now.join(apart.select("key"), "key"), "apart")
    heads = now.groupBy("doc_id").agg(F.slice(F.sort_array(F.collect_set("key")), 1, HEAD).alias("head"))
    now = now.join(heads, "doc_id").withColumn("earlier", F.filter("head", lambda k: k < F.col("key"))).drop("head")
    return now.join(parity, "doc_id")


def _all_across(apart: DataFrame) -> DataFrame:
    """Pair the documents of different groups that still share a key, unless too many parities differ.

    Documents often share many keys. A pair is passed over where an earlier key among the first
    of both has brought it out already. That leaves out most repeats; the rest go afterwards.
    """
    a, b = apart.alias("a"), apart.alias("b")
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"a.p{i}").bitwiseXOR(F.col(f"b.p{i}"))) for i in range(PARITIES // 64)])
    close = 7 * differ <= F.col("a.n_shingles") + F.col("b.n_shingles")
    first = ~F.arrays_overlap("a.earlier", "b.earlier")
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.component") != F.col("b.component")) & close & first)
    return met.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def near_copies(documents: DataFrame, width: int = 5) -> DataFrame:
    """Group documents that are linked by a shingle similarity of 0.75 or more.

    ``documents`` needs a distinct ``doc_id`` and ``text``; words are runs of anything but
    ASCII white space, with A-Z read as a-z, and a shingle is ``width`` words. A text of
    fewer words is one shingle; a text without words, or null, is linked with nothing.
    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the least
    ``doc_id`` that can be reached by links. Other columns are ignored.
    """
    texts, groups = repeats.text_groups(documents.select("doc_id", "text"))
    copies = _known_copies(texts)
    shingled = written(_shingled(texts, groups, copies, width), "shingled")
    single = shingled.where("shingles is not null")

    banded = [
        single.select("doc_id", F.lit(i).alias("band"), F.col(f"need{x}").alias("need"), F.explode(f"keys{x}").alias("key"))
        for i, x in enumerate(("", "_next"))
    ]
    keys = banded[0].unionByName(banded[1])
    # similar sets share the first of their common segments among so many of the cheapest of either
    cost = keys.groupBy("key").agg(F.count(F.lit(1)).alias("cost"))
    cheap = Window.partitionBy("doc_id", "band").orderBy("cost", "key")
    keys = keys.join(cost, "key").withColumn("place", F.row_number().over(cheap)).where("place <= need and cost > 1")
    keys = written(keys.select("key", "doc_id"), "segments")

    links = written(_similar(_against_one(keys), single), "similar")
    apart = written(_across_groups(keys, connected_components(links), single), "segments")
    groups = connected_components(links.unionByName(_similar(written(_close(written(_all_across(apart), "pairs"), single), "pairs"), single)))

    groups = groups.withColumnRenamed("id", "first")
    same_text = shingled.select("doc_id", "n_shingles").join(copies.select("doc_id", "first"), "doc_id", "left")
    return same_text.withColumn("first", F.coalesce("first", "doc_id")).join(groups, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )

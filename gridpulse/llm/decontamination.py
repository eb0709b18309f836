"""Find benchmark texts inside training documents with suffix arrays.

Documents are searched shard by shard. A shard's suffix array holds its word suffixes in
sorted order; a binary search of a benchmark suffix gives every place in the shard where
the suffix's first ``width`` words occur. Places that follow each other both in the
document and in the item form one verbatim match. Suffixes that start with no three words
of any item can't match, so they are left out of the array.

The benchmark travels to the shards in blocks of bounded size, each with a pass of its own
over the documents, so its size has no limit. Documents are neither shuffled nor collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.repeats import Members
from gridpulse.llm.words import ALPHANUMERIC, Words, covered, rolling, slices, split, window_starts

BLOCK_BYTES = 4 << 20
FOUND = "doc_id long, n_words long, spans array<struct<start:int,end:int>>, items array<string>, longest int"


@dataclass
class Suffixes:
    """The searched suffixes of one length: where they start, their first words, and their items."""

    width: int
    places: np.ndarray
    keys: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    heads: Members


def _sort_keys(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` words of suffixes as byte strings that sort word by word."""
    top = (words.hashes >> np.uint64(48)).astype(">u2")
    return np.stack([top[starts + i] for i in range(width)], axis=1).view(f"S{2 * width}").ravel()


def _head(width: int) -> int:
    return min(3, width)


def item_suffixes(texts: pa.Array, width: int) -> list[Suffixes]:
    """The suffixes of benchmark items; an item of fewer words than ``width`` is searched whole."""
    out = []
    for some in slices(texts, size=1 << 62):
        words = split(some, ALPHANUMERIC)
        lengths = np.diff(words.bounds)
        for size in np.unique(np.minimum(lengths[lengths > 0], width)):
            fits = lengths >= width if size == width else lengths == size
            starts = window_starts(words, size)
            item = np.searchsorted(words.bounds, starts, "right") - 1
            starts, item = starts[fits[item]], item[fits[item]] + some.first
            heads = Members(rolling(words.hashes, _head(size))[starts])
            out.append(Suffixes(int(size), starts, _sort_keys(words, starts, size), rolling(words.hashes, size)[starts], item, heads))
    return out


def matches(words: Words, wanted: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of a place in the shard and a searched suffix that starts alike."""
    starts = window_starts(words, wanted.width)
    if len(starts):
        starts = starts[wanted.heads.has(rolling(words.hashes, _head(wanted.width))[starts])]
    if not len(starts):
        return starts, starts
    keys = _sort_keys(words, starts, wanted.width)
    order = np.argsort(keys, kind="stable")
    keys, array = keys[order], starts[order]
    low, high = np.searchsorted(keys, wanted.keys, "left"), np.searchsorted(keys, wanted.keys, "right")
    suffix = np.repeat(np.arange(len(low)), high - low)
    place = array[np.arange(len(suffix)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[suffix]]
    same = rolling(words.hashes, wanted.width)[place] == wanted.hashes[suffix]
    return place[same], suffix[same]


def _longest(place: np.ndarray, at: np.ndarray, owner: np.ndarray, width: int, texts: int) -> np.ndarray:
    """The longest verbatim match of each text: places that advance together with the item."""
    out = np.zeros(texts, np.int64)
    if len(place):
        order = np.lexsort((place, place - at))
        place, at, owner = place[order], at[order], owner[order]
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(place) != 1) | (np.diff(at) != 1) | (np.diff(owner) != 0)
        first = np.flatnonzero(new)
        np.maximum.at(out, owner[first], np.diff(np.append(first, len(place))) + width - 1)
    return out


def _searcher(block) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, suffixes = block.value
        for batch in rows:
            for some in slices(batch["text"]):
                yield _search(some, batch["doc_id"].slice(some.first, len(some)), names, suffixes)

    return search


def _search(some, ids: pa.Array, names: np.ndarray, suffixes: list[Suffixes]) -> pa.RecordBatch:
    words = split(some, ALPHANUMERIC)
    hit, longest, pairs = np.zeros(len(words.hashes), bool), np.zeros(len(some), np.int64), []
    for wanted in suffixes:
        place, suffix = matches(words, wanted)
        if not len(place):
            continue
        owner = np.searchsorted(words.bounds, place, "right") - 1
        hit |= covered(len(hit), place, place + wanted.width)
        longest = np.maximum(longest, _longest(place, wanted.places[suffix], owner, wanted.width, len(some)))
        pairs.append(np.stack([owner, wanted.items[suffix]]))
    spans, items = [[] for _ in range(len(some))], [[] for _ in range(len(some))]
    if pairs:
        for owner, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T:
            items[owner].append(names[item])
        edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
        for start, end in edges:
            # a stretch may run over the end of a text into the next one
            first, last = np.searchsorted(words.bounds, [start, end - 1], "right") - 1
            for text in range(first, last + 1):
                a, b = max(start, words.bounds[text]), min(end, words.bounds[text + 1])
                if a < b:
                    spans[text].append({"start": int(a - words.bounds[text]), "end": int(b - words.bounds[text])})
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(np.diff(words.bounds)), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
         pa.array(items, pa.list_(pa.string())), pa.array(longest.astype(np.int32))],
        names=["doc_id", "n_words", "spans", "items", "longest"],
    )


def _merged(column: pa.Array) -> pa.Array:
    """Sorted spans of each text, with those that overlap or touch made one."""
    sizes = column.value_lengths().to_numpy()
    spans, text = column.flatten(), np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
    start, end = (spans.field(k).to_numpy().astype(np.int64) for k in (0, 1))
    upto = np.maximum.accumulate(end + (text << 32)) if len(text) else end
    new = np.ones(len(text), bool)
    new[1:] = (start[1:] + (text[1:] << 32) > upto[:-1]) | (text[1:] != text[:-1])
    last = np.roll(new, -1)
    values = [pa.array(x.astype(np.int32)) for x in (start[new], upto[last] - (text[last] << 32))]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(sizes)))])
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.StructArray.from_arrays(values, names=["start", "end"]))


def find_benchmark(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Where documents repeat ``width`` consecutive words of a benchmark item, verbatim.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z read as
    a-z. An item of fewer words is searched as a whole; one without words is not. Returns
    one row per ``doc_id``: ``n_words``, ``n_hit`` (words inside any match), ``spans`` (where
    these words stand: from word ``start``, counted from 0, up to but without word ``end``),
    ``items`` (ids of the items found, as sorted strings) and ``longest`` (words of the longest
    match). A null text has no words. Rows that share a ``doc_id`` count as one document. An empty
    benchmark finds nothing.
    """
    spark = documents.sparkSession
    blocks = (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    found = []
    for k in range(blocks):
        block = items.where(F.col("block") == k).select("item", "text").toArrow()
        suffixes = item_suffixes(block["text"].combine_chunks(), width)
        sent = spark.sparkContext.broadcast((np.array(block["item"].to_pylist(), object), suffixes))
        found.append(documents.select("doc_id", "text").mapInArrow(_searcher(sent), FOUND))
    together = reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.max("longest").alias("longest"),
    )
    n_hit = """aggregate(spans, named_struct('n', 0L, 'upto', 0),
        (a, x) -> named_struct('n', a.n + greatest(0, x.end - greatest(x.start, a.upto)), 'upto', greatest(a.upto, x.end)), a -> a.n)"""
    spans = F.arrow_udf(_merged, "array<struct<start:int,end:int>>")("spans").alias("spans")
    return together.select("doc_id", "n_words", F.expr(n_hit).alias("n_hit"), spans, "items", "longest")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents that repeat no ``width`` words of any benchmark item, with all their columns."""
    hit = find_benchmark(documents, benchmark, width).where("n_hit > 0").select("doc_id")
    return documents.join(hit, "doc_id", "left_anti").select([f"`{c}`" for c in documents.columns])

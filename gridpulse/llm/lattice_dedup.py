"""Find near-copies among embeddings by hashing them to cells of the E8 lattice.

Random projections bring each vector to a few points in eight dimensions, one per table, and
each point to the nearest lattice points. Vectors with a high cosine fall into a common cell
in some table; probing a second cell in every table catches pairs next to a border. Cells are
counted by their keys alone, and vectors travel only to cells that they share. All
pairs of a cell are verified by their cosine inside tasks, so what
leaves a task is one row per vector and cell, never one per pair. Tasks take many cells at once; a cell
with very many vectors is dealt into blocks, and each pair of blocks is compared by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.components import connected_components
from gridpulse.llm.session import written
from gridpulse.llm.words import mix

TABLES, PROBES = 5, 2
BLOCK = 2000  # vectors of one cell compared at once
PACK = 8000  # vectors, of many cells, that a task holds at a time
SMALL = 32  # pairs of cells up to this size are compared together


def _flip(rounded: np.ndarray, error: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Round one coordinate of each point the other way."""
    out, row = rounded.copy(), np.arange(len(rounded))
    out[row, place] += np.where(error[row, place] >= 0, 1, -1)
    return out


def nearest_lattice_points(points: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` (at most 4) nearest known E8 points of each point, doubled to be integers.

    E8 is the integer points with an even sum, and the same points moved by one half.
    """
    found = []
    for shift in (0.0, 0.5):
        moved = points - shift
        rounded = np.round(moved)
        error = moved - rounded
        worst = np.argsort(-np.abs(error), axis=1)
        odd = (rounded.sum(axis=1) % 2 != 0)[:, None]
        once, second = _flip(rounded, error, worst[:, 0]), _flip(rounded, error, worst[:, 1])
        found += [np.where(odd, once, rounded) + shift, np.where(odd, second, _flip(once, error, worst[:, 1])) + shift]
    found = np.stack(found, axis=1)
    order = np.argsort(((found - points[:, None]) ** 2).sum(axis=2), axis=1, kind="stable")[:, :count]
    return (2 * np.take_along_axis(found, order[:, :, None], axis=1)).astype(np.int64)


def cells(vectors: np.ndarray, labels: np.ndarray, cosine: float) -> np.ndarray:
    """The cells of unit vectors: a 64-bit key for each vector, table and probe."""
    size = vectors.shape[1]
    scale = np.sqrt(size) * 0.2 / np.sqrt(2 * (1 - min(cosine, 0.9999)))
    rng, out = np.random.default_rng(size), []
    for table in range(TABLES):
        directions = np.linalg.qr(rng.normal(size=(max(size, 8), 8)))[0][:size]
        points = nearest_lattice_points(vectors @ directions * scale, PROBES)
        key = mix(labels.astype(np.uint64) * np.uint64(TABLES) + np.uint64(table))[:, None]
        for k in range(8):
            key = mix(key + points[:, :, k].astype(np.uint64) + np.uint64(size))
        out.append(key)
    return np.stack(out, axis=1)


def _vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Unit vectors of equal length, in double precision."""
    column = table["embedding"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy().astype(float).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1)[:, None]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each component of a small graph."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root, new)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _pairs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs within each of the groups that follow one another, as row numbers."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    rows = np.arange(len(ends))
    later = ends - rows - 1
    a = np.repeat(rows, later)
    return a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)


def _similar(vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row and a column whose cosine is high enough."""
    for at in range(0, len(rows), 256):
        a, b = np.nonzero(vectors[rows[at : at + 256]] @ vectors[columns].T >= cosine)
        yield rows[at + a], columns[b]


def _linked(pack: pa.Table, cosine: float) -> pa.Table:
    """Compare the vectors of every cell, or pair of blocks, in a pack of vectors of one length.

    Returns, for vectors with links, how many they have here and the least vector they reach.
    """
    pack = pack.sort_by([(x, "ascending") for x in ("cell", "left", "right")])
    vectors, copies, first = _vectors(pack), pack["copies"].to_numpy(), pack["first"].to_numpy()
    cell, left, right, side = (pack[x].to_numpy() for x in ("cell", "left", "right", "block"))
    new = np.flatnonzero((np.diff(cell) != 0) | (np.diff(left) != 0) | (np.diff(right) != 0)) + 1
    starts = np.concatenate([[0], new])
    sizes = np.diff(np.append(starts, len(pack)))
    small = (sizes <= SMALL) & (left[starts] == right[starts])
    found = []

    def keep(a: np.ndarray, b: np.ndarray) -> None:
        if not len(a):
            return
        # a pair that meets in several cells counts in the least of them
        rows, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        keys = cells(vectors[rows], pack["label"].to_numpy()[rows], cosine)
        one, other = keys[place[: len(a)]], keys[place[len(a) :]]
        common = np.full(len(a), np.uint64(2**64 - 1))
        for t in range(TABLES):
            for p in range(PROBES):
                met = (one[:, t, p][:, None] == other[:, t]).any(axis=1)
                common = np.where(met, np.minimum(common, one[:, t, p]), common)
        here = common == cell[a].astype(np.uint64)
        found.append((a[here], b[here]))

    members = np.flatnonzero(np.repeat(small, sizes))
    a, b = _pairs(sizes[small])
    step = max(1, 2**22 // max(1, vectors.shape[1]))
    for at in range(0, len(a), step):
        one, other = members[a[at : at + step]], members[b[at : at + step]]
        near = np.einsum("ij,ij->i", vectors[one], vectors[other]) >= cosine
        keep(one[near], other[near])
    for start, size in zip(starts[~small], sizes[~small]):
        here = np.arange(start, start + size)
        l, r = left[start], right[start]
        for a, b in _similar(vectors, here[side[here] == l], here[side[here] == r], cosine):
            once = a < b if l == r else slice(None)
            keep(a[once], b[once])
    if not found:
        return pa.table({"first": first[:0], "n": first[:0], "root": first[:0]})
    a, b = map(np.concatenate, zip(*found))
    counts = np.zeros(len(first), np.int64)
    np.add.at(counts, a, copies[b])
    np.add.at(counts, b, copies[a])
    order = np.argsort(first, kind="stable")
    rank = np.argsort(order)
    root = first[order[_roots(len(first), rank[a], rank[b])[rank]]]
    linked = counts > 0
    return pa.table({"first": first[linked], "n": counts[linked], "root": root[linked]})


def link_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    ``embeddings`` needs ``vec_id``, ``embedding`` and ``label``. A vector that is null, zero,
    holds nulls or non-finite values, or has no label, is linked with nothing, and so are
    vectors of different lengths. Returns one row per input row: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the least ``vec_id`` reachable by links) and
    ``kept`` (whether that is the vector itself). Equal vectors are compared once, as one. An
    empty table gives no rows.
    """
    kind = "array<float>" if embeddings.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = embeddings.select("vec_id", F.col("embedding").cast(kind).alias("embedding"), F.col("label").cast("long").alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    name = [F.xxhash64("label", "embedding").alias("name"), F.xxhash64("embedding", F.lit(1)).alias("name2")]  # 128 bits tell vectors apart
    names = ["name", "name2"]
    single = rows.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    single = written(single.select("*", *name), "vectors")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                keys = cells(_vectors(part), part["label"].to_numpy(), cosine).reshape(len(part), -1).astype(np.int64)
                each = pa.array(np.repeat(np.arange(len(part)), keys.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), *[part[x].take(each) for x in names]], names=["cell", *names])

    placed = single.select("label", "embedding", *names).mapInArrow(place, "cell long, name long, name2 long")
    crowds = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowds = written(crowds.select("cell", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "cells")
    moved = crowds.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    shared = placed.join(crowds.drop("n"), "cell").join(single, names)
    block = F.pmod("name", "blocks").cast("int")
    shared = shared.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    shared = shared.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
    pack = F.pmod(F.xxhash64("cell", "left", "right"), F.lit(-(-moved // PACK) or 1))
    shared = shared.select(
        pack.alias("pack"), F.size("embedding").alias("size"), "cell", "left", "right", "block", "label", "embedding", "first", "copies"
    )

    def compare(table: pa.Table) -> pa.Table:
        return _linked(table, cosine)

    found = written(shared.groupBy("pack", "size").applyInArrow(compare, "first long, n long, root long"), "cosines")
    groups = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("first").agg(F.sum("n").alias("n"))
    told = single.select(*names, "first", "copies").join(counts, "first", "left").join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        *names, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    named = rows.select("vec_id", *[F.when(sound, x).alias(y) for x, y in zip(name, names)])
    return named.join(told, names, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )

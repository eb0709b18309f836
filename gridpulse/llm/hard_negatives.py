"""Mine hard negatives: for each anchor, other-label vectors that score a bit below its positives.

Scores are inner products of vectors that are scaled to integers, so they are exact. All rows
are compared with all anchors, block by block, but few of the scores have to be computed.
Neighbouring anchors are joined up in spanning trees. From the scores at one anchor follow
bounds for the next one along an edge: a score can't change by more than the length of the edge
times the length of the row's vector. Only rows whose bounds overlap what an anchor still looks
for are scored anew.

1. The first search finds each anchor's positives: the best rows of its own label.
2. Each positive gives a window of scores. The second search finds the best rows of other
   labels in every window. Rows that can't beat what a window already holds are passed over.

A task keeps the best few rows of each window, so what it sends on grows with the anchors
alone. Rows and trees meet as packed blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.positions import with_positions
from gridpulse.llm.packing import hilbert_key
from gridpulse.llm.session import written

TREE = 512  # anchors joined up in one tree
BLOCK_VALUES = 1 << 18  # numbers in one block of rows
LONGEST = 1 << 26  # scores of shorter vectors are exact in double precision
TREES_AT_ONCE = 64  # of so many trees a task keeps the best rows before it sends them on
PACKED = "ids binary, labels binary, width int, vectors binary"
FOUND = "anchor long, place int, vec_id long, score long"
NONE = np.iinfo(np.int64).max


def _scaled(column: pa.Array, scale: int) -> np.ndarray:
    """Vectors as integers, one per row; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(column.flatten().to_numpy() * scale)
    return out


def _packer(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What packs rows into blocks."""
    kinds = pa.schema([("ids", pa.binary()), ("labels", pa.binary()), ("width", pa.int32()), ("vectors", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _scaled(batch["embedding"], scale)
            short = np.linalg.norm(vectors, axis=1) < LONGEST
            vectors, ids, labels = (x[short] for x in (vectors, batch["vec_id"].to_numpy(), batch["label"].to_numpy()))
            rows = max(64, BLOCK_VALUES // max(1, vectors.shape[1]))
            for i in range(0, len(ids), rows):
                some = slice(i, i + rows)
                packed = ids[some].tobytes(), labels[some].tobytes(), vectors.shape[1], vectors[some].astype(np.int32).tobytes()
                yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, packed))], kinds)

    return pack


def curve_places(vectors: np.ndarray) -> np.ndarray:
    """Places along a Hilbert curve through four random directions; neighbours there are alike."""
    directions = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], 4))
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None]
    return hilbert_key(((np.tanh(unit @ directions) + 1) / 2 * 4095).astype(np.int64), 12)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A least spanning tree: the order in which the vectors join it, and by vector its parent and edge length.

    The first vector is the root, with itself as its parent.
    """
    n = len(vectors)
    parent, near, out = np.zeros(n, np.int64), np.linalg.norm(vectors - vectors[0], axis=1), np.zeros(n, bool)
    edge, order, at = np.zeros(n), [0], 0
    for _ in range(n - 1):
        out[at] = True
        at = int(np.argmin(np.where(out, np.inf, near)))
        order.append(at)
        edge[at] = near[at]
        away = np.linalg.norm(vectors - vectors[at], axis=1)
        closer = (away < near) & ~out
        closer[at] = False
        parent[closer], near[closer] = at, away[closer]
    return np.array(order), parent, edge


class Tree:
    """A tree of anchors with their windows, and the best rows found for each window so far.

    ``low`` and ``high`` are the limits of each anchor's windows, both included.
    """

    def __init__(self, ids, labels, vectors, low, high, keep: int, own_label: bool) -> None:
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.own_label = own_label
        order, self.parent, self.edge = spanning_tree(vectors)
        depth = np.zeros(len(ids), np.int64)
        for i in order[1:]:
            depth[i] = depth[self.parent[i]] + 1
        self.levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
        self.scores = np.full((*low.shape, keep), -np.inf)
        self.found = np.full((*low.shape, keep), NONE)

    def compare(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Look for better rows in one block."""
        width = min(vectors.shape[1], self.vectors.shape[1])
        lengths = np.linalg.norm(vectors, axis=1) * (1 + 1e-9)
        rows, anchors = vectors[:, :width], self.vectors[:, :width]
        suits = (labels == self.labels[:, None]) == self.own_label
        if self.own_label:
            suits &= ids != self.ids[:, None]
        floor = np.maximum(self.low, self.scores[:, :, -1]).min(axis=1)
        top = self.high.max(axis=1)
        least, most = np.full(suits.shape, -np.inf), np.full(suits.shape, np.inf)
        scores = np.full(suits.shape, np.nan)
        for level in self.levels:
            if level[0]:  # all but the root
                change = self.edge[level][:, None] * lengths + 1e-3
                least[level], most[level] = least[self.parent[level]] - change, most[self.parent[level]] + change
            overlap = suits[level] & (most[level] >= floor[level][:, None]) & (least[level] <= top[level][:, None])
            some = np.ix_(level, np.flatnonzero(overlap.any(axis=0) | (level[0] == 0)))
            scores[some] = least[some] = most[some] = anchors[level] @ rows[some[1][0]].T
        for place in range(self.low.shape[1]):
            low = np.maximum(self.low[:, place], self.scores[:, place, -1])
            self._take(place, np.where(suits & (scores >= low[:, None]) & (scores <= self.high[:, place][:, None]), scores, -np.inf), ids)

    def _take(self, place: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best of what a window holds and of new ``scores``; those of minus infinity don't count."""
        keep = self.scores.shape[2]
        if scores.shape[1] > keep:
            scores[scores < np.partition(scores, -keep, axis=1)[:, -keep][:, None]] = -np.inf
        anchor, row = np.nonzero(scores > -np.inf)
        old = np.nonzero(np.isin(np.arange(len(scores)), anchor)[:, None] & (self.found[:, place] != NONE))
        touched = np.unique(anchor)
        anchor, found, score = (
            np.concatenate(x) for x in ((old[0], anchor), (self.found[:, place][old], ids[row]), (self.scores[:, place][old], scores[anchor, row]))
        )
        best = np.lexsort((found, -score, anchor))
        anchor, found, score = anchor[best], found[best], score[best]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        within = rank < keep
        self.scores[touched, place], self.found[touched, place] = -np.inf, NONE
        self.scores[anchor[within], place, rank[within]] = score[within]
        self.found[anchor[within], place, rank[within]] = found[within]

    def best(self) -> pa.RecordBatch:
        anchor, place, rank = np.nonzero(self.found != NONE)
        columns = self.ids[anchor], place.astype(np.int32), self.found[anchor, place, rank], self.scores[anchor, place, rank].astype(np.int64)
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor", "place", "vec_id", "score"])


def _unpacked(row: dict, prefix: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a packed block."""
    ids, labels = (np.frombuffer(row[prefix + name], np.int64) for name in ("ids", "labels"))
    return ids, labels, np.frombuffer(row[prefix + "vectors"], np.int32).astype(float).reshape(len(ids), row[prefix + "width"])


def _search(blocks: DataFrame, trees: DataFrame, keep: int, own_label: bool) -> DataFrame:
    """The best ``keep`` rows of each window of each anchor, with their ``rank``."""

    def compare(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, Tree] = {}
        for batch in pairs:
            for i in range(len(batch)):
                pair = batch.slice(i, 1).to_pylist()[0]
                if pair["tree"] not in known:
                    if len(known) == TREES_AT_ONCE:
                        yield from (x.best() for x in known.values())
                        known = {}
                    limits = (np.frombuffer(pair[x], float).reshape(-1, pair["t_windows"]) for x in ("t_low", "t_high"))
                    known[pair["tree"]] = Tree(*_unpacked(pair, "t_"), *limits, keep, own_label)
                known[pair["tree"]].compare(*_unpacked(pair, ""))
        yield from (x.best() for x in known.values())

    # every anchor has to meet every row; they meet in blocks, and a pair of blocks is one row here
    found = trees.crossJoin(blocks).mapInArrow(compare, FOUND)
    best = Window.partitionBy("anchor", "place").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def _trees(anchors: DataFrame, low: int, high: int) -> DataFrame:
    """Pack the anchors of each tree into one row. Without ``positives`` an anchor has one window without limits."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        vectors = [np.frombuffer(x, np.int32) for x in table["vector"].to_pylist()]
        width = max(map(len, vectors))
        positives = table["positives"].to_pylist()
        windows = max((len(x) for x in positives if x is not None), default=1)
        limits = np.full((2, len(table), windows), np.inf)
        for i, scores in enumerate(positives):
            if scores is None:
                limits[0, i] = -np.inf
            for k, score in enumerate(scores or ()):
                limits[:, i, k] = -(-low * score // 100), high * score // 100
        limits[1][limits[0] == np.inf] = -np.inf  # no window
        return pa.table({
            "tree": table["tree"][:1], "t_ids": [table["vec_id"].to_numpy().tobytes()], "t_labels": [table["label"].to_numpy().tobytes()],
            "t_width": pa.array([width], pa.int32()), "t_vectors": [b"".join(np.pad(x, (0, width - len(x))).tobytes() for x in vectors)],
            "t_low": [limits[0].tobytes()], "t_high": [limits[1].tobytes()], "t_windows": pa.array([windows], pa.int32()),
        })

    return written(anchors.groupBy("tree").applyInArrow(
        pack, "tree long, t_ids binary, t_labels binary, t_width int, t_vectors binary, t_low binary, t_high binary, t_windows int"), "trees")


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score in a window below.

    ``embeddings`` needs a distinct ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Components are multiplied by ``scale`` and rounded down. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. Of each, the first ``negatives``
    rows of another label are returned whose score is ``low`` to ``high`` percent of the positive's.
    Higher scores come first, and lesser ids where scores tie. Rows with a null label, a null vector,
    or null or non-finite components take no part, nor do vectors longer than 2**26 once scaled, as
    their scores would not be exact. Shorter vectors count as if they ended in zeros. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``, ``positive_rank``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("label").cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    blocks = written(rows.drop("is_anchor").mapInArrow(_packer(scale), PACKED), "blocks")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _scaled(batch["embedding"], scale)
            short = np.linalg.norm(vectors, axis=1) < LONGEST
            batch, vectors = batch.filter(pa.array(short)), vectors[short]
            packed = pa.array([x.astype(np.int32).tobytes() for x in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], packed, pa.array(curve_places(vectors))], names=["vec_id", "label", "vector", "curve"])

    anchors = rows.where("is_anchor").drop("is_anchor").mapInArrow(place, "vec_id long, label long, vector binary, curve long")
    anchors = with_positions(anchors, [F.col("curve"), F.col("vec_id")])
    anchors = written(anchors.select(F.expr(f"(position - 1) div {TREE}").alias("tree"), "vec_id", "label", "vector"), "anchors")

    trees = _trees(anchors.withColumn("positives", F.lit(None).cast("array<long>")), low, high)
    found = written(_search(blocks, trees, positives, own_label=True), "positives")
    scores = found.groupBy(F.col("anchor").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score")))["score"].alias("positives"))
    trees = _trees(anchors.join(scores, "vec_id"), low, high)
    mined = _search(blocks, trees, negatives, own_label=False)
    told = found.select(
        "anchor", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("positive_rank")
    )
    return mined.join(told, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"), "positive_rank"
    )

"""Pack documents into training sequences so that similar documents stand together.

Each document's bag of hashed words is projected to a few dimensions with random signs.
The Hilbert curve through that space gives one sort key; documents near each other on the
curve are alike. Documents are range-sorted by the key, and packed one after another along
the curve, cut wherever a sequence is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridpulse.llm.tokens import encoder, with_end
from gridpulse.llm.words import SPACED_FOLDED, mix, slices, split

DIMENSIONS, BITS = 4, 12
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def document_vectors(texts) -> np.ndarray:
    """Each text's word counts, hashed and projected to ``DIMENSIONS`` values around 0."""
    words = split(texts, SPACED_FOLDED)
    bits = mix(words.hashes + np.uint64(7))
    out = np.zeros((len(texts), DIMENSIONS))
    for k in range(DIMENSIONS):
        value = ((bits >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(float) / 65535 - 0.5
        total = np.concatenate([[0.0], np.cumsum(value)])
        out[:, k] = np.diff(total[words.bounds])
    return out / np.maximum(np.diff(words.bounds), 1)[:, None]


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with integer coordinates below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def _curve_keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for some in slices(batch["text"]):
            spread = np.tanh(document_vectors(some) * 8)  # most of the mass lies near 0
            cells = ((spread + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
            part = batch.slice(some.first, len(some))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["text"], pa.array(hilbert_key(cells, BITS))], names=["doc_id", "text", "curve"])


class _Sequences:
    """Fills one sequence after another and hands out the pieces that it is made of."""

    def __init__(self, length: int, first_id: int) -> None:
        self.length, self.id = length, first_id
        self.open: list[tuple[int, int, int, np.ndarray]] = []
        self.used = 0

    def _close(self, length: int) -> Iterator[tuple]:
        """The first ``length`` ids of what is open become a sequence."""
        offset, left = 0, []
        for doc, start, total, ids in self.open:
            now = ids[: length - offset]
            if len(now):
                yield doc, start, len(now), total, self.id, offset, now.tobytes()
                offset += len(now)
            if len(now) < len(ids):
                left.append((doc, start + len(now), total, ids[len(now) :]))
        self.open, self.used, self.id = left, self.used - length, self.id + 1

    def add(self, doc: int, ids: np.ndarray) -> Iterator[tuple]:
        self.open.append((doc, 0, len(ids), ids))
        self.used += len(ids)
        while self.used >= self.length:
            yield from self._close(self.length)

    def end(self) -> Iterator[tuple]:
        """Cut the rest into sequences of power-of-two lengths, which need no padding."""
        while self.used:
            yield from self._close(1 << (self.used.bit_length() - 1))


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, kind) for x, kind in zip(zip(*pieces), kinds)],
        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pack all documents into sequences of ``length`` ids, neighbours along the curve together.

    ``documents`` needs ``doc_id`` and ``text``; a null text is empty, and every document ends
    with ``end_id``. Returns one row per piece: ``doc_id``, ``start`` (ids of the document before
    the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``
    as little-endian unsigned 32-bit integers. Each id lies in one piece. Every sequence is
    full, but for a few at the end of each partition whose lengths are powers of two, so
    none is padded. Rows that repeat a ``doc_id`` are packed each for itself.
    """
    def pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(length, TaskContext.get().partitionId() << 40)
        for batch in rows:
            for some in slices(batch["text"], size=1 << 20):
                ids, bounds = with_end(*encoder(tokenizer_file).encode(some), end_id)
                ids = ids.astype("<u4")
                docs = batch["doc_id"].slice(some.first, len(some)).to_pylist()
                pieces = [piece for doc, a, b in zip(docs, bounds[:-1], bounds[1:]) for piece in sequences.add(doc, ids[a:b])]
                if pieces:
                    yield _rows(pieces)
        if pieces := list(sequences.end()):
            yield _rows(pieces)

    keyed = documents.select("doc_id", "text").mapInArrow(_curve_keys, "doc_id long, text string, curve long")
    # the id splits a run of equal documents over several partitions
    ordered = keyed.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    return ordered.select("doc_id", "text").mapInArrow(pack, PIECES)

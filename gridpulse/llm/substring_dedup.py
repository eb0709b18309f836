"""Remove word sequences that occur more than once in a corpus.

Hashes of all runs of ``window`` words are counted; no suffix tree is built, since a cut
depends only on which windows occur twice:

1. Every window has an anchor, the 8 consecutive words in it with the least hash. Equal
   windows have equal anchors, so a window whose anchor occurs once in the corpus is
   unique, and is dropped at once. Anchors are few, about one in 14 words.
2. The 64-bit hashes of the windows left over are dealt by hash range and counted.
3. All words inside windows that occur twice or more are cut.

Work and memory follow the text. A passage in a third of all documents reaches each key
range once for every text group, not once for every copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm import repeats
from gridpulse.llm.words import SPACED, Words, covered, rolling, slices, sliding, split, window_starts

ANCHOR = 8
CUT = "doc_id long, text string, n_words long, n_removed long"


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, the anchor of each window, and every distinct place of an anchor."""
    size = min(ANCHOR, window)
    starts = window_starts(words, window)
    grams = rolling(words.hashes, size)
    if not len(starts):
        return starts, grams[:0], grams[:0]
    span = window - size + 1
    least = sliding(grams, span, np.minimum)
    chosen = np.zeros(len(least) + 2 * (span - 1), np.uint64)
    chosen[starts + span - 1] = least[starts]
    return starts, least[starts], grams[sliding(chosen, span, np.maximum) == grams]


def cut_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Cut every word covered by a ``window``-word sequence that also starts elsewhere.

    ``documents`` needs ``doc_id`` and ``text``. Words are runs of anything but ASCII white
    space, compared as they are. Returns ``doc_id``, ``text`` (what is left, with the white
    space after each kept word; a null text becomes empty), ``n_words``, ``n_removed`` and
    ``rest``, a struct of all other columns. Every row is judged for itself, so repeated
    rows are copies of each other and lose all long sequences. A text of fewer words than
    ``window`` is never cut. An empty table gives an empty result.
    """
    texts, groups = repeats.text_groups(documents)
    rest = texts.schema["rest"].dataType.simpleString()

    def anchor_keys(table: pa.Table) -> pa.Table:
        keys = [_anchors(split(x, SPACED), window)[2] for x in slices(table["text"])]
        return repeats.pack(table["part"][0].as_py(), keys, groups, wide=False)

    def window_keys(table: pa.Table, reply: pa.Table) -> pa.Table:
        known, keys = repeats.read_reply(reply, wide=False), []
        for some in slices(table["text"]) if len(known) else ():
            words = split(some, SPACED)
            starts, anchors, _ = _anchors(words, window)
            starts = starts[known.has(repeats.code(anchors, groups, wide=False))]
            keys.append(rolling(words.hashes, window)[starts] if len(starts) else anchors[:0])
        part = table["part"][0].as_py() if len(table) else 0
        return repeats.pack(part, keys, groups, wide=True)

    def cut(table: pa.Table, reply: pa.Table) -> pa.Table:
        known, parts = repeats.read_reply(reply, wide=True), []
        for some in slices(table["text"]):
            words = split(some, SPACED)
            starts = window_starts(words, window)
            if len(starts) and len(known):
                starts = starts[known.has(rolling(words.hashes, window)[starts])]
            else:
                starts = starts[:0]
            gone = covered(len(words.hashes), starts, starts + window)
            data, offsets = some.data, some.offsets
            if len(starts):
                # a word goes with the white space up to the next word of its text
                after = np.append(words.starts[1:], len(data))
                final = words.bounds[1:][np.diff(words.bounds) > 0] - 1
                after[final] = offsets[1:][np.diff(words.bounds) > 0]
                kept = ~covered(len(data), words.starts[gone], after[gone])
                offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
                data = data[kept]
            removed = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
            text = pa.LargeStringArray.from_buffers(len(some), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
            rows = table.slice(some.first, len(some))
            parts.append(pa.table({
                "doc_id": rows["doc_id"], "text": text.cast(pa.string()), "n_words": np.diff(words.bounds),
                "n_removed": np.diff(removed), "rest": rows["rest"],
            }))
        return pa.concat_tables(parts) if parts else empty

    empty = pa.table({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
    anchors = repeats.repeated(texts.groupBy("part").applyInArrow(anchor_keys, repeats.KEYS), wide=False)
    windows = texts.groupBy("part").cogroup(anchors.groupBy("part")).applyInArrow(window_keys, repeats.KEYS)
    found = repeats.repeated(windows, wide=True)
    return texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(cut, f"{CUT}, rest {rest}")


def kept_words_digest(cut: DataFrame) -> DataFrame:
    """Per document the word counts and the SHA-256 of its kept words joined by one space."""
    kept = F.trim(F.regexp_replace("text", r"[ \t\n\x0B\f\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))

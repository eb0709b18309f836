"""Find the keys that occur at two or more places of a corpus, without a row per key.

Documents are dealt into text groups of bounded size. A group sends the distinct
64-bit keys of its texts, packed as binary blocks, to key ranges; a range sends back
to each group those of its keys that occur twice or more anywhere. However often a key
occurs, a group sends it once, so no key can load one task. Nothing passes the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 4 << 20
KEYS = "bucket int, part int, once binary, more binary"
REPLY = "part int, bucket int, keys binary"


def text_groups(documents: DataFrame, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """``(part, doc_id, text, rest)`` rows dealt into groups of about ``group_bytes`` of text.

    ``rest`` holds the remaining columns as one struct, whatever their names. Returns
    the number of groups too, which grows with the text.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // group_bytes + 1
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")] or [F.lit(None).cast("int").alias("none")]
    part = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(groups)).cast("int")
    return documents.select(part.alias("part"), "doc_id", "text", F.struct(*rest).alias("rest")), groups


def _range(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def code(keys: np.ndarray, buckets: int, wide: bool) -> np.ndarray:
    """What is compared of a key: all 64 bits, or if not ``wide`` its range and its last 32 bits."""
    return keys if wide else _range(keys, buckets) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def pack(part: int, found: Iterable[np.ndarray], buckets: int, wide: bool) -> pa.Table:
    """The distinct keys of one group, by key range, those found once apart from the others."""
    found = [x for x in found if len(x)]
    keys = np.concatenate(found) if found else np.empty(0, np.uint64)
    keys, counts = np.unique(keys, return_counts=True)
    bounds = np.flatnonzero(np.diff(_range(keys, buckets), prepend=np.uint64(2**63), append=np.uint64(2**63)))
    stored = np.uint64 if wide else np.uint32
    rows: dict[str, list] = {"bucket": [], "part": [], "once": [], "more": []}
    for i, j in zip(bounds[:-1], bounds[1:]):
        some, single = keys[i:j].astype(stored), counts[i:j] == 1
        rows["bucket"].append(int(_range(keys[i : i + 1], buckets)[0]))
        rows["part"].append(part)
        rows["once"].append(some[single].tobytes())
        rows["more"].append(some[~single].tobytes())
    return pa.table(rows, pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("once", pa.binary()), ("more", pa.binary())]))


def repeated(packed: DataFrame, wide: bool) -> DataFrame:
    """For each text group, the packed keys of it that occur at two places or more."""
    stored = np.uint64 if wide else np.uint32

    def answer(table: pa.Table) -> pa.Table:
        once = [np.frombuffer(x, stored) for x in table["once"].to_pylist()]
        more = [np.frombuffer(x, stored) for x in table["more"].to_pylist()]
        keys = np.sort(np.concatenate(once + more + more))
        keys = Members(keys[:-1][keys[1:] == keys[:-1]])
        out: dict[str, list] = {"part": [], "bucket": [], "keys": []}
        for part, bucket, single, several in zip(table["part"].to_pylist(), table["bucket"].to_pylist(), once, more):
            own = np.concatenate([single[keys.has(single)], several])
            if len(own):
                for name, value in (("part", part), ("bucket", bucket), ("keys", own.tobytes())):
                    out[name].append(value)
        return pa.table(out, pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary())]))

    return packed.groupBy("bucket").applyInArrow(answer, REPLY)


def read_reply(table: pa.Table, wide: bool) -> Members:
    """The keys sent back to a group, as ``code`` gives them."""
    found = [np.empty(0, np.uint64)]
    for bucket, keys in zip(table["bucket"].to_pylist(), table["keys"].to_pylist()):
        keys = np.frombuffer(keys, np.uint64 if wide else np.uint32).astype(np.uint64)
        found.append(keys if wide else keys | np.uint64(bucket << 32))
    return Members(np.concatenate(found))


class Members:
    """A set of integer keys that arrays can be tested against quickly."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        bits = max(10, min(24, int(len(self.keys)).bit_length() + 3))
        self.mask = self.keys.dtype.type((1 << bits) - 1)
        self.table = np.zeros(1 << bits, bool)
        self.table[self.keys & self.mask] = True

    def __len__(self) -> int:
        return len(self.keys)

    def has(self, values: np.ndarray) -> np.ndarray:
        out = self.table[values & self.mask]
        maybe = np.flatnonzero(out)
        if len(maybe):
            some = values[maybe]
            out[maybe] = self.keys[np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)] == some
        return out

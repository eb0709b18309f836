"""Words of whole text columns as arrays of 64-bit hashes.

Inside a task, the texts of an Arrow batch lie one after another in one buffer.
Word boundaries and hashes are computed over that buffer with array operations,
so no Python object is made per word. A text of any length is taken whole; only
the temporary arrays are bounded, by working through the buffer in blocks.

Word hashes are 64 bits wide: two different words of a corpus with a hundred
million distinct words share one with a probability below one in a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18  # bytes hashed at once
SLICE = 4 << 20  # bytes of text handed on at once, unless one text is longer

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _INVERSE = _powers(_BASE, BLOCK), _powers(pow(_BASE, -1, 2**64), BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can be used alone."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the value each has in a hash."""

    inside: np.ndarray
    value: np.ndarray


def alphabet(outside: bytes, fold_case: bool) -> Alphabet:
    """Words are runs of bytes not in ``outside``; ``fold_case`` reads A-Z as a-z."""
    inside = np.ones(256, bool)
    inside[list(outside)] = False
    value = _BYTE.copy()
    if fold_case:
        value[65:91] = value[97:123]
        inside[65:91] = inside[97:123]
    return Alphabet(inside, np.where(inside, value, np.uint64(0)))


WHITE_SPACE = b"\t\n\x0b\x0c\r "
SPACED = alphabet(WHITE_SPACE, fold_case=False)
SPACED_FOLDED = alphabet(WHITE_SPACE, fold_case=True)
ALPHANUMERIC = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


@dataclass
class Texts:
    """Some whole texts in one buffer; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int  # position of the first text in its batch

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE) -> Iterator[Texts]:
    """The texts of a column (null: empty) in slices of about ``size`` bytes, each text whole."""
    first = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(part):
            continue
        part = part.cast(pa.large_string())
        if part.null_count:
            part = part.fill_null("")
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        i = 0
        while i < len(part):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
            yield Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], first + i)
            i = j
        first += len(part)


@dataclass
class Words:
    """Words of some texts in order; those of text i are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def last(self) -> np.ndarray:
        """For each word, where the words of its text end."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds))


def _long_hash(values: np.ndarray) -> np.uint64:
    """Hash of a word longer than a block, block after block."""
    total = 0
    for k, at in enumerate(range(0, len(values), BLOCK)):
        part = values[at : at + BLOCK]
        total += int((part * _POWER[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, k * BLOCK, 2**64)
    return np.uint64(total % 2**64)


def split(texts: Texts, letters: Alphabet) -> Words:
    """All words of whole texts, with their places in the buffer and their hashes."""
    data, n = texts.data, len(texts.data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(none, none, np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = letters.inside[data]
    here = inside[1:-1]
    edge = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    first, last = here & ~inside[:-2], here & ~inside[2:]
    first[edge] = here[edge]
    last[edge - 1] = here[edge - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = int(np.searchsorted(ends, at + BLOCK, "right"))
        if j <= i:
            hashes[i] = _long_hash(letters.value[data[at : ends[i]]])
            i += 1
            continue
        value = letters.value[data[at : ends[j - 1]]]
        value *= _POWER[: len(value)]
        begin = starts[i:j] - at
        hashes[i:j] = np.add.reduceat(value, begin) * _INVERSE[begin]
        i = j
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, texts.offsets))


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive values, found by doubling the length."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    n = len(values) - width + 1
    out, done, power, length = np.zeros(n, np.uint64), 0, values, 1
    step = int(_STEP)
    while True:
        if width & length:
            out += power[done : done + n] * np.uint64(pow(step, done, 2**64))
            done += length
        length *= 2
        if length > width:
            return mix(out)
        half = length // 2
        power = power[:-half] + power[half:] * np.uint64(pow(step, half, 2**64))


def window_starts(words: Words, width: int) -> np.ndarray:
    """Positions of the words at which a window of ``width`` words of one text starts."""
    return np.flatnonzero(np.arange(len(words.hashes)) + width <= words.last())


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` words lie in any of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every run of ``width`` values; ``pick`` is np.minimum or np.maximum."""
    if len(values) < width:
        return values[:0]
    length = 1
    while length * 2 <= width:
        values = pick(values[:-length], values[length:])
        length *= 2
    rest = width - length
    return pick(values[: len(values) - rest], values[rest:]) if rest else values

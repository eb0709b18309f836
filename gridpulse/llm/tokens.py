"""Token ids of whole texts, with each distinct word encoded once per executor process.

Normalising a text costs the ``tokenizers`` library about a microsecond a character. Where
a tokenizer drops white space and treats each word by itself, encoding the distinct words
and putting their ids together gives the same ids for a fraction of the work. Whether it
does is tried on the tokenizer itself; one that does not encodes whole texts instead. So
are texts that hold one of the tokenizer's added tokens, such as an end mark written out.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from gridpulse.llm.words import SPACED, SPACED_FOLDED, Texts, split

MARK = "\x01"  # stands between words while several are encoded at once
KEPT_WORDS = 1 << 20  # distinct words remembered before the memory starts anew
AT_ONCE = 4096


class TextEncoder:
    """Encodes slices of texts with a tokenizer file, to the ids that the tokenizer gives for each whole text."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [x.content.encode() for x in added]
        self.mark = self._ids([f" {MARK} "])[0]
        sample = ["Don't", "x1,2.", "ÉTÉ", "(a)", "naïve's", MARK]
        apart = [i for word in sample for i in self._ids([word])[0]]
        # an added token that is sought in normalised text can't be found in the text as it stands
        self.by_word = not any(x.normalized for x in added) and len(self.mark) == 1 and self._ids([" " + " \n\t".join(sample) + "\r\n"])[0] == apart
        self.letters = SPACED_FOLDED if self._ids(["ABC don'T"]) == self._ids(["abc don't"]) else SPACED
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.keys, self.first = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.size, self.ids = np.empty(0, np.int32), np.empty(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words and how many each has."""
        ids, sizes = [], []
        for i in range(0, len(words), AT_ONCE):
            some = words[i : i + AT_ONCE]
            joined = np.array(self._ids([f" {MARK} ".join(some) + f" {MARK}"])[0], np.uint32)
            ends = np.flatnonzero(joined == self.mark[0])
            if len(ends) != len(some):  # a word holds the mark itself
                each = self._ids(some)
                ids += [np.array(x, np.uint32) for x in each]
                sizes += [len(x) for x in each]
                continue
            ids.append(np.delete(joined, ends))
            sizes += (np.diff(ends, prepend=-1) - 1).tolist()
        return np.concatenate(ids), np.array(sizes, np.int32)

    def _learn(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> None:
        """Remember the ids of words not seen before; ``keys`` are sorted."""
        data = texts.data.tobytes()
        ids, size = self._encode_words([data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())])
        at = np.searchsorted(self.keys, keys)
        first = len(self.ids) + np.concatenate([[0], np.cumsum(size[:-1], dtype=np.int64)])
        self.keys, self.first = np.insert(self.keys, at, keys), np.insert(self.first, at, first)
        self.size, self.ids = np.insert(self.size, at, size), np.concatenate([self.ids, ids])

    def _holding_added(self, texts: Texts) -> list[int]:
        """Which texts hold an added token."""
        data, found = texts.data.tobytes(), set()
        for token in self.added:
            at = data.find(token)
            while at >= 0:
                text = int(np.searchsorted(texts.offsets, at, "right")) - 1
                end = int(texts.offsets[text + 1])
                if at + len(token) <= end:
                    found.add(text)
                at = data.find(token, max(at + 1, end - len(token) + 1))
        return sorted(found)

    def _encode_whole(self, texts: Texts, which: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, one after another, and how many each has."""
        each = self._ids([texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode() for i in which])
        return np.concatenate([np.empty(0, np.uint32), *(np.array(x, np.uint32) for x in each)]), np.array([len(x) for x in each], np.int64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and their bounds by text."""
        if not self.by_word:
            ids, sizes = self._encode_whole(texts, list(range(len(texts))))
            return ids, np.concatenate([[0], np.cumsum(sizes)])
        whole = self._holding_added(texts)
        if not whole:
            return self._encode_by_word(texts)
        data = texts.data.copy()
        for i in whole:
            data[texts.offsets[i] : texts.offsets[i + 1]] = ord(" ")
        ids, bounds = self._encode_by_word(Texts(data, texts.offsets, texts.first))
        more, sizes = self._encode_whole(texts, whole)
        longer = np.zeros(len(bounds), np.int64)
        longer[np.array(whole) + 1] = sizes
        return np.insert(ids, np.repeat(bounds[whole], sizes), more), bounds + np.cumsum(longer)

    def _encode_by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words = split(texts, self.letters)
        if not len(words.hashes):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        keys, example, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            some = example[new]
            self._learn(texts, words.starts[some], words.ends[some], keys[new])
            at = np.searchsorted(self.keys, keys)
        size = self.size[at][word].astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(self.first[at][word] - bounds[:-1], size) + np.arange(bounds[-1])
        return self.ids[source], bounds[words.bounds]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this process, kept from task to task."""
    return TextEncoder(tokenizer_file)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append one id to every text."""
    return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))

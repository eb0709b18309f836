"""Judge URLs by wildcard rules, all rules at once in a bit-parallel automaton.

Every rule is a run of bits in a row of 64-bit words, one bit for each character matched so
far. One shift and two masks move all rules forward by one character of the URL (Shift-And,
with loops for wildcards), so the work for a URL does not depend on which rules are near a
match. A batch of URLs moves forward together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.words import slices

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"),
)
# Hosts of advertising, betting and pharmacy spam; they decide where no rule fits.
BLOCKED_HOSTS = ("*spam*", "*casino*", "*-pills*", "*-bets*", "ads-*", "*.ads-*", "ads.*", "*.ads.*")


class Automaton:
    """Wildcard patterns over bytes: ``?`` is one character, ``*`` any run without a slash, ``**`` any run."""

    def __init__(self, patterns: Sequence[str]) -> None:
        steps: list[int] = []  # the byte each bit waits for; -1 any, -2 none (a start)
        loops: dict[int, bool] = {}  # bits that stay on over other characters, and whether over slashes
        starts, ends = [], []
        for pattern in patterns:
            starts.append(len(steps))
            steps.append(-2)
            rest = pattern.encode()
            while rest:
                if rest[:1] == b"*":
                    wide = rest[:2] == b"**"
                    loops[len(steps) - 1] = wide or loops.get(len(steps) - 1, False)
                    rest = rest[2 if wide else 1 :]
                else:
                    steps.append(-1 if rest[:1] == b"?" else rest[0])
                    rest = rest[1:]
            ends.append(len(steps) - 1)
        self.width = len(steps) // 64 + 1
        self.starts, self.ends = self._row(starts), np.array(ends, np.int64)
        self.enter = np.stack([self._row([i for i, s in enumerate(steps) if s in (c, -1)]) for c in range(256)])
        self.stay = np.stack([self._row([i for i, wide in loops.items() if wide or c != 47]) for c in range(256)])

    def _row(self, bits: list[int]) -> np.ndarray:
        row = np.zeros(self.width, np.uint64)
        for i in bits:
            row[i // 64] |= np.uint64(1 << i % 64)
        return row

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which patterns match each whole text: one row per text, one column per pattern."""
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        first, longest_first = offsets[:-1][order], -sizes[order]
        state = np.tile(self.starts, (len(sizes), 1))
        for i in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(longest_first, -i, "left"))  # texts with a character at i
            char, now = data[first[:live] + i], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = moved & self.enter[char] | now & self.stay[char]
        out = np.empty((len(sizes), len(self.ends)), bool)
        out[order] = state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & np.uint64(1)
        return out


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host (A-Z as a-z) after the first ``://``, and the path up to a query or fragment."""
    part = lambda k: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), LETTERS, LETTERS.lower()), part(2)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, blocked_hosts: Sequence[str] = BLOCKED_HOSTS) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. The longest rule that
    fits decides; without one, a host that matches a pattern of ``blocked_hosts`` is blocked and
    any other allowed. A null URL, or one without ``://``, has an empty host and path, and is
    allowed. Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.
    """
    ranked = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    patterns = [f"{sub}{r.host}{r.path}**" for r in ranked for sub in ("", "*.")]
    patterns += [host + rest for host in blocked_hosts for rest in ("", "/**")]
    automaton = Automaton(patterns)
    names, verdicts = np.array([*map(str, ranked), None], object), np.array([r.verdict for r in ranked] + ["allow", "block"], object)

    @F.arrow_udf("rule string, verdict string")
    def judged(column: pa.Array) -> pa.Array:
        found = [(np.empty(0, int), np.empty(0, int))]
        for some in slices(column):
            hits = automaton.match(some.data, some.offsets)
            fits = hits[:, : 2 * len(ranked)].reshape(len(some), len(ranked), 2).any(axis=2)
            best = np.where(fits.any(axis=1), fits.argmax(axis=1) if len(ranked) else 0, len(ranked))
            spam = hits[:, 2 * len(ranked) :].any(axis=1)
            found.append((best, np.where(best < len(ranked), best, len(ranked) + spam)))
        best, verdict = map(np.concatenate, zip(*found))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(verdicts[verdict], pa.string())], names=["rule", "verdict"])

    host, path = host_and_path("url")
    split_up = pages.select("page_id", host.alias("host"), path.alias("path"))
    return split_up.withColumn("judged", judged(F.concat("host", "path"))).select("page_id", "host", "path", "judged.rule", "judged.verdict")

"""Text quality by a sparse ensemble of rules over text statistics.

Shallow decision trees are grown over the statistics of labelled documents. Each path of a
tree is a rule, such as "few distinct words and many capitals". A logistic regression with
an L1 penalty keeps the few rules that carry weight, and these are compiled into one Spark
column expression, which can be read, stored and run without this module.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.labels import training_sample
from gridpulse.llm.words import SPACED, Texts, rolling, slices, split, window_starts

STATISTICS = (
    "words", "word_bytes", "symbols", "capitals", "digits", "non_ascii", "line_ends", "distinct",
    "doubled", "short", "bare_symbols", "shouted", "ended_by_symbol", "repeated_pairs",
)


def _marks(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(chars)] = 1
    return table


_CAPITAL, _DIGIT = _marks(bytes(range(65, 91))), _marks(b"0123456789")
_LETTER = _marks(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_SYMBOL = _marks(bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?"))


def statistics(texts: Texts) -> np.ndarray:
    """One row per text with the values named in ``STATISTICS``; mostly shares between 0 and 1."""
    words, data = split(texts, SPACED), texts.data
    count, size = np.diff(words.bounds), np.diff(texts.offsets)

    def running(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    def share(values: np.ndarray, of: np.ndarray = count) -> np.ndarray:
        return np.diff(running(values)[words.bounds]) / np.maximum(of, 1)

    letters, capitals, symbols = running(_LETTER[data]), running(_CAPITAL[data]), running(_SYMBOL[data])
    within = lambda sums: sums[words.ends] - sums[words.starts]
    in_text = lambda sums, of: np.diff(sums[texts.offsets]) / np.maximum(of, 1)
    owner = np.repeat(np.arange(len(texts)), count)
    doubled = np.zeros(len(owner), bool)
    doubled[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    starts = window_starts(words, 2)
    pairs, pair_bounds = rolling(words.hashes, 2)[starts] if len(starts) else starts, np.searchsorted(starts, words.bounds)
    different = lambda values, bounds: np.array([len(np.unique(values[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
    length = words.ends - words.starts
    ends = data[words.ends - 1] if len(owner) else data[:0]
    return np.stack([
        np.log1p(count), share(length), in_text(symbols, size), in_text(capitals, np.diff(letters[texts.offsets])),
        in_text(running(_DIGIT[data]), size), in_text(running(data > 127), size), in_text(running(data == 10), count),
        different(words.hashes, words.bounds) / np.maximum(count, 1), share(doubled), share(length <= 3), share(within(letters) == 0),
        share((within(capitals) == within(letters)) & (within(letters) > 1)), share(_SYMBOL[ends]),
        1 - different(pairs, pair_bounds) / np.maximum(np.diff(pair_bounds), 1),
    ], axis=1)


def _struct(column: pa.Array) -> pa.Array:
    parts = [statistics(some) for some in slices(column, size=1 << 20)]
    values = np.concatenate(parts) if parts else np.empty((0, len(STATISTICS)))
    return pa.StructArray.from_arrays([pa.array(x) for x in values.T.copy()], names=list(STATISTICS))


def text_statistics(text: str) -> Column:
    """The statistics of a text column as one struct."""
    kind = ", ".join(f"{name} double" for name in STATISTICS)
    return F.arrow_udf(_struct, kind)(F.col(text))


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, is above, threshold)`` conditions, with its weight."""

    conditions: tuple[tuple[int, bool, float], ...]
    weight: float = 0.0

    def holds(self, values: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([(values[:, k] > limit) == above for k, above, limit in self.conditions])

    def column(self, statistics_column: str) -> Column:
        value = lambda k: F.col(f"{statistics_column}.{STATISTICS[k]}")
        return reduce(Column.__and__, [value(k) > limit if above else value(k) <= limit for k, above, limit in self.conditions])


@dataclass(frozen=True)
class Ensemble:
    """Settings of the fit; ``sample_rows`` bounds the labelled documents it reads."""

    sample_rows: int = 20_000
    trees: int = 60
    depth: int = 3
    smallest: int = 10
    l1: float = 1e-3
    steps: int = 300


def _grow(values: np.ndarray, target: np.ndarray, depth: int, smallest: int, tried: np.ndarray, path: tuple) -> list[Rule]:
    """The rules of all paths of a regression tree over some rows, split at quantiles."""
    best = (1e-9, None)
    base = target.sum() ** 2 / max(1, len(target))
    for k in tried if depth and len(target) >= 2 * smallest else ():
        for limit in np.unique(np.quantile(values[:, k], np.linspace(0.02, 0.98, 33))):
            above = values[:, k] > limit
            n, total = above.sum(), target[above].sum()
            if smallest <= n <= len(target) - smallest:
                gain = total**2 / n + (target.sum() - total) ** 2 / (len(target) - n) - base
                if gain > best[0]:
                    best = (gain, (int(k), float(limit)))
    if best[1] is None:
        return []
    k, limit = best[1]
    out = []
    for above in (True, False):
        rows = (values[:, k] > limit) == above
        longer = (*path, (k, above, limit))
        out += [Rule(longer), *_grow(values[rows], target[rows], depth - 1, smallest, tried, longer)]
    return out


def fit_rules(values: np.ndarray, labels: np.ndarray, settings: Ensemble = Ensemble()) -> tuple[list[Rule], float]:
    """Rules from trees over random rows and statistics, weighted by a lasso logistic regression."""
    rng, rules = np.random.default_rng(0), {}
    for _ in range(settings.trees if len(labels) else 0):
        rows = rng.choice(len(labels), min(len(labels), 2000), replace=False)
        tried = rng.choice(len(STATISTICS), 6, replace=False)
        target = labels[rows] - labels[rows].mean()
        for rule in _grow(values[rows], target, settings.depth, settings.smallest, tried, ()):
            rules.setdefault(np.packbits(rule.holds(values)).tobytes(), rule)
    found = list(rules.values())
    mean = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    weights, bias = np.zeros(len(found)), float(np.log(mean / (1 - mean)))
    if found:
        x = np.stack([rule.holds(values) for rule in found], axis=1).astype(np.float32)
        center = x.mean(axis=0)
        rate = 4 / max(1.0, np.linalg.norm((x - center) / np.sqrt(len(x)), 2) ** 2)
        ahead, before, momentum = weights, weights, 1.0
        labels = labels.astype(np.float32)
        for _ in range(settings.steps):
            error = 1 / (1 + np.exp(-(x @ ahead.astype(np.float32) - np.float32(center @ ahead - bias)))) - labels
            step = ahead - rate * (x.T @ error - center * error.sum()) / len(x)
            weights = np.sign(step) * np.maximum(np.abs(step) - rate * settings.l1, 0)
            bias -= error.mean()
            following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
            ahead, before, momentum = weights + (momentum - 1) / following * (weights - before), weights, following
        bias -= float(center @ weights)
    return [Rule(r.conditions, float(w)) for r, w in zip(found, weights) if w], bias


def fit(documents: DataFrame, labels: DataFrame, settings: Ensemble = Ensemble()) -> tuple[list[Rule], float]:
    """Learn ``quality`` from a bounded sample of labelled documents that are not held out."""
    sample = training_sample(documents, labels, "quality", settings.sample_rows)
    rows = sample.select("doc_id", "label", text_statistics("text").alias("s")).select("doc_id", "label", "s.*").toPandas().sort_values("doc_id")
    return fit_rules(rows[list(STATISTICS)].to_numpy(float), rows["label"].to_numpy(float), settings)


def compiled(rules: list[Rule], bias: float, statistics_column: str) -> Column:
    """The rules as one column expression: the probability of good quality."""
    total = reduce(Column.__add__, [F.when(r.column(statistics_column), r.weight).otherwise(0.0) for r in rules], F.lit(float(bias)))
    return 1 / (1 + F.exp(-total))


def with_quality(documents: DataFrame, model: tuple[list[Rule], float], name: str = "score") -> DataFrame:
    """Add the quality score of each whole text; null and empty texts have all statistics 0."""
    temporary = "_statistics"
    while temporary in documents.columns:
        temporary += "_"
    rated = documents.withColumn(temporary, text_statistics("text"))
    return rated.withColumn(name, compiled(*model, temporary)).drop(temporary)

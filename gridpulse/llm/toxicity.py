"""Toxicity scores by FTRL-proximal logistic regression over hashed words, pairs and skip-pairs.

The learner keeps a rate of its own for each feature, and its L1 penalty holds every feature
at zero until it has proved itself. What remains is a small table of weights that every
executor can hold; its size is bounded by the feature space, not by the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.labels import training_sample
from gridpulse.llm.words import ALPHANUMERIC, Texts, mix, slices, split

SPACE = 1 << 22  # features


@dataclass(frozen=True)
class Ftrl:
    """Settings of the learner; ``sample_rows`` bounds the labelled documents it reads."""

    sample_rows: int = 20_000
    steps: int = 80_000  # examples seen, over at least 4 and at most 40 passes
    rate: float = 2.0
    smooth: float = 1.0
    l1: float = 4.0


@dataclass(frozen=True)
class Model:
    """The non-zero weights, by feature in ascending order, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every feature of each text, with repeats, and the text that it belongs to.

    Features are words, pairs of neighbours, and pairs with one word between them.
    """
    words = split(texts, ALPHANUMERIC)
    h, owner = words.hashes, np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    found, owners = [h], [owner]
    for gap in (1, 2):
        if len(h) > gap:
            same = owner[gap:] == owner[:-gap]
            found.append(mix(h[:-gap] * np.uint64(3) + h[gap:] + np.uint64(gap))[same])
            owners.append(owner[gap:][same])
    return (np.concatenate(found) & np.uint64(SPACE - 1)).astype(np.int64), np.concatenate(owners)


def learn(examples: list[tuple[np.ndarray, int]], settings: Ftrl) -> tuple[np.ndarray, float]:
    """Weights of all features after some passes over ``(distinct features, label)`` examples."""
    z, n = np.zeros(SPACE + 1), np.zeros(SPACE + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        some = z[at]
        shrunk = np.sign(some) * settings.l1 * (at < SPACE) - some
        return np.where((np.abs(some) > settings.l1) | (at == SPACE), shrunk / ((settings.smooth + np.sqrt(n[at])) / settings.rate), 0)

    for _ in range(min(40, max(4, settings.steps // max(1, len(examples))))):
        for at, label in examples:
            at = np.append(at, SPACE)  # the bias, which is not penalised
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / settings.rate * w
            n[at] += gradient**2
    used = np.flatnonzero(n[:-1])
    out = np.zeros(SPACE)
    out[used] = weights(used)
    return out, float(weights(np.array([SPACE]))[0])


def examples(sample: DataFrame) -> DataFrame:
    """``(doc_id, label, features)`` of labelled texts, each with its distinct features in ascending order."""
    def found(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for some in slices(batch["text"]):
                values, owner = features(some)
                order = np.argsort(owner, kind="stable")
                values, bounds = values[order].astype(np.int32), np.searchsorted(owner[order], np.arange(len(some) + 1))
                each = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                ends = np.cumsum([0, *map(len, each)]).astype(np.int32)
                part = batch.slice(some.first, len(some))
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(each)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], lists], names=["doc_id", "label", "features"])

    return sample.select("doc_id", "label", "text").mapInArrow(found, "doc_id long, label int, features array<int>")


def fit(documents: DataFrame, labels: DataFrame, settings: Ftrl = Ftrl()) -> Model:
    """Learn ``toxic`` from a bounded sample of labelled documents that are not held out.

    The learner takes one example after another, so the sample is learned in one task. That
    task gets no texts, only the distinct features of at most ``sample_rows`` of them. Without any labelled document every text scores one half.
    """
    sample = training_sample(documents, labels, "toxic", settings.sample_rows)

    def learned(table: pa.Table) -> pa.Table:
        rows = []
        for part in table["features"].chunks:
            values, bounds = part.values.to_numpy(), part.offsets.to_numpy()
            rows += [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        marks, by_id = table["label"].to_pylist(), np.argsort(table["doc_id"].to_numpy(), kind="stable")
        order = by_id[np.random.default_rng(0).permutation(len(rows))]
        weights, bias = learn([(rows[i], marks[i]) for i in order], settings)
        used = np.flatnonzero(weights)
        return pa.table({"feature": np.append(used, -1), "weight": np.append(weights[used], bias)})

    table = examples(sample).groupBy(F.lit("all").alias("one")).applyInArrow(learned, "feature long, weight double").toPandas().sort_values("feature")
    if not len(table):
        return Model(np.empty(0, np.int64), np.empty(0), 0.0)
    return Model(table["feature"].to_numpy()[1:], table["weight"].to_numpy()[1:], float(table["weight"].iloc[0]))


def scores(texts: Texts, weights: np.ndarray, bias: float) -> np.ndarray:
    """The probability of each text to be toxic; each distinct feature counts once."""
    found, owner = features(texts)
    told = np.flatnonzero(weights[found])
    pairs = np.unique(owner[told] * SPACE + found[told])
    total = np.bincount(pairs // SPACE, weights[pairs % SPACE], len(texts)) + bias
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def toxicity(text: str, model: Model) -> Column:
    """Score a text column from 0 to 1; a null or empty text gets the score of no features."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        weights = np.zeros(SPACE, np.float32)
        weights[model.features] = model.weights
        parts = [scores(some, weights, model.bias) for some in slices(column)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return score(F.col(text))

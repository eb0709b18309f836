"""Hard negatives, the dataset manifest and source mixing against plain Python, on small built rows."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.llm import hard_negatives, merkle_manifest, mixing
from gridpulse.llm.session import ship_package

VECTORS = "vec_id long, embedding array<float>, label int, score int, tree string"  # the last two clash with names used inside


def _vectors(n):
    """Random vectors around a few centres, with copies, and odd ones at the end."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 12))
    found = [(centres[i % 9] + rng.normal(size=12) * 0.4).tolist() for i in range(n)]
    found[3::40] = [found[3]] * len(found[3::40])
    odd = [None, [], [0.0] * 12, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, [0.5] * 5, [1.0] * 12]
    return found + odd


def test_hard_negatives_equal_brute_force(spark):
    ship_package(spark)
    vectors = _vectors(1500)
    labels = [None if i % 97 == 1 else i % 3 for i in range(len(vectors))]
    rows = [(i, v, k, 1, "x") for i, (v, k) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 2 == 0).drop("positive_rank").collect()

    sound = [i for i, (v, k) in enumerate(zip(vectors, labels)) if v is not None and k is not None and all(x is not None and np.isfinite(x) for x in v)]
    whole = np.array([np.pad(np.floor(np.float32(vectors[i]).astype(float) * 256), (0, 12 - len(vectors[i]))) for i in sound]).astype(int)
    want = set()
    for a, anchor in enumerate(sound):
        if anchor % 2:
            continue
        scores = whole @ whole[a]
        order = sorted(range(len(sound)), key=lambda i: (-scores[i], sound[i]))
        for p in [i for i in order if labels[sound[i]] == labels[anchor] and i != a][:5]:
            fits = [i for i in order if labels[sound[i]] != labels[anchor] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            want |= {(anchor, sound[p], rank, sound[i], scores[p], scores[i]) for rank, i in enumerate(fits[:10], 1)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert hard_negatives.mine_hard_negatives(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_bounds_pass_over_most_rows():
    """Where vectors stand in tight groups, few scores are computed anew."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 16)) * 100
    vectors = np.round(np.repeat(centres, 50, axis=0) + rng.normal(size=(300, 16)))
    limits = np.full((300, 1), -np.inf), np.full((300, 1), np.inf)
    tree = hard_negatives.Tree(np.arange(300), np.zeros(300, int), vectors, *limits, 3, own_label=True)
    anchors, computed = tree.vectors, []

    class Counting(np.ndarray):
        def __matmul__(self, other):
            computed.append(len(self) * other.shape[1])
            return np.asarray(self) @ other

    tree.vectors = anchors.view(Counting)
    for _ in range(2):  # the second block of rows has to beat what the first one left
        computed.clear()
        tree.compare(np.arange(1000, 1300), np.zeros(300, int), vectors)
    assert sum(computed) < 0.5 * 300 * 300
    scores = vectors @ vectors.T
    assert (np.sort(scores, axis=1)[:, ::-1][:, 0] == tree.scores[:, 0, 0]).all()


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(digests):
    """Root and, for each leaf, the (before, after) digests at every level."""
    nodes, beside = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        above = []
        for run in (nodes[i : i + 8] for i in range(0, len(nodes), 8)):
            hashes = [d for d, _ in run]
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    beside[leaf].append((hashes[:k], hashes[k + 1 :]))
            above.append((_hash(*hashes), [x for _, leaves in run for x in leaves]))
        nodes = above
    return nodes[0][0], beside


def test_manifest_equals_brute_force(spark):
    ship_package(spark)
    groups = {None: 3, "": 1, "a": 4097, "z": 9000, "é": 8}  # some of more than one block, and one a leaf beyond it
    rows = [(i, g) for i, g in enumerate(g for g, n in groups.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "key long, part string").repartition(5).withColumn("tree", F.lit("clash"))
    leaf, wrong = merkle_manifest.row_digest(F.col("key"), F.col("part")), F.col("key") % 5 == 0
    table = table.withColumn("leaf", leaf).withColumn("received", F.when(wrong, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    got = {r["key"]: r for r in merkle_manifest.prove_rows(table, "part", "key").collect()}

    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaves = defaultdict(list)
    for key, part in rows:
        leaves[part].append((key, _hash(value(key), value(part))))
    trees = [_tree([d for _, d in leaves[g]]) for g in groups]
    root, above = _tree([t[0] for t in trees])
    assert len(got) == len(rows)
    for part, (subroot, beside), outer in zip(groups, trees, above):
        for (key, digest), path in zip(leaves[part], beside):
            path, node = path + outer, digest if key % 5 else _hash(digest)
            for before, after in path:
                node = _hash(*before, node, *after)
            proof = _hash(*(x for before, after in path for x in before + after))
            assert tuple(got[key]) == (key, digest, subroot, root, proof, node, key % 5 != 0), key


def test_manifest_of_one_row_and_of_none(spark):
    ship_package(spark)
    table = spark.createDataFrame([(None, None)], "key long, part string").withColumn("leaf", merkle_manifest.row_digest(F.col("key")))
    one = merkle_manifest.prove_rows(table.withColumn("received", F.col("leaf")), "part", "key").collect()
    assert [(r["key"], r["root"], r["verified"]) for r in one] == [(None, _hash("-"), True)]
    assert merkle_manifest.prove_rows(table.where("false").withColumn("received", F.col("leaf")), "part", "key").count() == 0


def _poured(words, weights, most):
    """Targets by the rule: full sources are held, the rest is shared out again."""
    targets, open_ones = {}, set(words)
    while open_ones:
        left = sum(words.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_ones) for s in open_ones}
        full = {s for s in open_ones if share[s] > most * words[s]}
        targets |= {s: most * words[s] for s in full} if full else share
        open_ones = open_ones - full if full else set()
    return targets


@pytest.mark.parametrize("small", [1, 40])
def test_mix_follows_the_weights(spark, small):
    sizes = {"a": [small, 0, small], "b": [300] * 9 + [9000], "c": list(range(2500)), "d": [5, 7], "é": [0, 0], None: [70] * 30}
    texts = [(s, "\t".join(["wörd"] * n) if n else None if s == "a" else " \n") for s, found in sizes.items() for n in found]
    table = spark.createDataFrame([(i, s, t, 1, 2) for i, (s, t) in enumerate(texts)], "doc_id long, source string, text string, size int, words int")
    got = mixing.mix_sources(table.repartition(4)).collect()
    words = {s: sum(n) for s, n in sizes.items()}
    targets = _poured(words, dict(zip(sizes, (5, 2, 1, 5, 2, 1))), 3)
    taken = Counter()
    for r in got:
        assert (r["size"], r["source_size"]) == (len((texts[r["doc_id"]][1] or "").split()), words[r["source"]])
        assert r["target"] == pytest.approx(targets[r["source"]]) and 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert len(got) == len(texts) and all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())
    again = mixing.mix_sources(table.repartition(2))
    assert {(r["doc_id"], r["taken"]) for r in got} == {(r["doc_id"], r["taken"]) for r in again.collect()}


def test_mix_of_nothing(spark):
    table = spark.createDataFrame([(1, "a", None), (2, None, "")], "doc_id long, source string, text string")
    assert {(r["doc_id"], r["target"], r["taken"]) for r in mixing.mix_sources(table).collect()} == {(1, 0.0, 0), (2, 0.0, 0)}
    assert mixing.mix_sources(table.where("false")).count() == 0

"""A Merkle tree over a dataset, so that each row can be proved to belong to it.

Rows are leaves, in order of their id within their group. Eight nodes in a row become one, until
one is left: the group's root. The groups' roots are joined up in the same way to the root of
the dataset. To check a row later, its own digest, the digests beside its path and the root
are enough.

Leaves are dealt into blocks of ``FANOUT ** DEPTH``, each a whole subtree of its own:

1. On the way up each block is reduced to its top node. These nodes are dealt into blocks in
   turn, so a group of any size needs only a few steps.
2. On the way down each block meets what lies outside it: the digests beside the path from
   its top node to the root. A task reduces its leaves again, joins the two parts of each
   proof and folds the row's received digest with it, all in one go.

No proof is ever looked up by a shuffle for each of its levels, and no task holds a group.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from gridpulse.functions.positions import with_positions
from gridpulse.llm.session import written

FANOUT, DEPTH = 8, 4
BLOCK = FANOUT**DEPTH
HEX = 64  # letters of a digest
NODE = "tree string, position long, total long, digest string"
PROOF_COLUMNS = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
PROVED = "id string, " + ", ".join(f"{c} string" for c in PROOF_COLUMNS)
OUTER = "tree string, position long, places array<int>, beside array<string>, subroot string, root string"


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row's values: ``-`` for null, else length in bytes, a colon and the value."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], total: int) -> list[list[str]]:
    """The nodes of a block, level by level, from its leaves to its top node.

    ``total`` is the number of nodes beside these in the whole tree. If they are all here, the
    block ends where one node is left; else its top node is ``DEPTH`` levels up, as everywhere.
    """
    levels = [digests]
    while len(levels[-1]) > 1 or total > BLOCK and len(levels) <= DEPTH:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _beside(level: list[str]) -> list[str]:
    """For each node of a level, the digests of the others that are joined up with it."""
    runs = ["".join(level[i : i + FANOUT]) for i in range(0, len(level), FANOUT)]
    return [run[: i % FANOUT * HEX] + run[(i % FANOUT + 1) * HEX :] for i in range(len(level)) for run in [runs[i // FANOUT]]]


def _paths(levels: list[list[str]]) -> list[tuple[list[int], list[str]]]:
    """Each leaf's place among the nodes joined up with it, and their digests, for every level."""
    beside = [_beside(level) for level in levels[:-1]]
    steps = [FANOUT**k for k in range(len(beside))]
    return [([i // s % FANOUT for s in steps], [b[i // s] for b, s in zip(beside, steps)]) for i in range(len(levels[0]))]


def _reduced(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    first, total = nodes.iloc[0], int(nodes["total"].iloc[0])
    top = _levels(nodes["digest"].tolist(), total)[-1][0]
    return pd.DataFrame({"tree": [first["tree"]], "position": [(first["position"] - 1) // BLOCK + 1], "total": [(total - 1) // BLOCK + 1], "digest": [top]})


def _reach_down(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """What lies outside each node of a block: the digests beside its path within the block and beyond it."""
    nodes, above = nodes.sort_values("position"), outer.iloc[0]
    inner = _paths(_levels(nodes["digest"].tolist(), int(nodes["total"].iloc[0])))
    return pd.DataFrame({
        "tree": nodes["tree"], "position": nodes["position"], "places": [p + list(above["places"]) for p, _ in inner],
        "beside": [b + list(above["beside"]) for _, b in inner], "subroot": above["subroot"], "root": above["root"],
    })


def _by_block(nodes: DataFrame) -> GroupedData:
    return nodes.withColumn("block", F.expr(f"(position - 1) div {BLOCK} + 1")).groupBy("tree", "block")


def _up(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, one table per step, from the leaves to one node per tree."""
    steps = [leaves]
    while (steps[-1].agg(F.max("total")).first()[0] or 1) > 1:
        nodes = _by_block(steps[-1].select("tree", "position", "total", "digest")).applyInPandas(_reduced, NODE)
        steps.append(written(nodes, "nodes"))
    return steps


def _met(nodes: DataFrame, outer: DataFrame) -> PandasCogroupedOps:
    """Each block of nodes together with what lies outside its top node."""
    return _by_block(nodes).cogroup(outer.withColumnRenamed("position", "block").groupBy("tree", "block"))


def _down(steps: list[DataFrame], outer: DataFrame) -> DataFrame:
    """From what lies outside the trees' top nodes to what lies outside the nodes of the first step."""
    for nodes in reversed(steps):
        outer = written(_met(nodes, outer).applyInPandas(_reach_down, OUTER), "outer")
    return outer


def _proved(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Reduce a block again, join the two parts of each proof and fold what was received with it."""
    nodes, above = nodes.sort_values("position"), outer.iloc[0]
    places_above, beside_above = list(above["places"]), list(above["beside"])
    proofs, folded = [], []
    for node, (places, beside) in zip(nodes["received"], _paths(_levels(nodes["digest"].tolist(), int(nodes["total"].iloc[0])))):
        beside = beside + beside_above
        for place, others in zip(places + places_above, beside):
            node = _digest(others[: place * HEX] + node + others[place * HEX :])
        proofs.append(_digest("".join(beside)))
        folded.append(node)
    return pd.DataFrame({
        "id": nodes["id"], "leaf": nodes["digest"], "subroot": above["subroot"], "root": above["root"], "proof_sha256": proofs, "folded_root": folded,
    })


def prove_rows(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Build the tree of a dataset and check the rows that were received against it.

    ``rows`` needs ``leaf``, the digest of each row of the dataset, and ``received``, the digest
    of what arrived in its place. Groups come in the order of their UTF-8 bytes, null first, and
    rows within a group by ``key``, null first, and by ``leaf`` where that ties. Returns ``key``,
    ``leaf``, ``subroot`` (of the group), ``root``, ``proof_sha256`` (the digest of all digests beside
    the path, from the leaf up), ``folded_root`` (what ``received`` and the proof give) and
    ``verified``. The only row of a group is its root. Repeated rows are leaves of their own,
    and an empty table gives no rows. Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))  # null first
    kind = rows.schema[key].dataType
    leaves = rows.select(tree.alias("tree"), F.col(f"`{key}`").alias("id"), F.col("leaf").alias("digest"), "received")
    leaves = with_positions(written(leaves, "leaves"), [F.col("id"), F.col("digest")], ["tree"], total="total")
    leaves = written(leaves.withColumn("id", F.col("id").cast("string")), "leaves")
    steps = _up(leaves)

    tops = steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    tops = written(with_positions(tops, [F.col("group")], total="total"), "subroots")
    top_steps = _up(tops)
    nothing = [F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("beside")]
    root = top_steps[-1].select("tree", "position", *nothing, F.lit("").alias("subroot"), F.col("digest").alias("root"))
    outer = _down(top_steps[:-1], root).select("position", "places", "beside", "root")
    outer = tops.join(outer, "position").select(
        F.col("group").alias("tree"), F.lit(1).cast("long").alias("position"), "places", "beside", F.col("digest").alias("subroot"), "root"
    )
    proved = _met(leaves, _down(steps[1:-1], outer)).applyInPandas(_proved, PROVED)
    return proved.select(F.col("id").cast(kind).alias(key), *PROOF_COLUMNS, (F.col("folded_root") == F.col("root")).alias("verified"))

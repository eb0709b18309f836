"""Positions in a table that is sorted over many tasks."""

from collections import defaultdict

from pyspark.sql import functions as F

from gridpulse.functions.positions import with_positions


def test_positions_count_within_each_group(spark):
    rows = [(i, None if i % 7 == 0 else i % 7, (i * 37) % 1000 if i % 11 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "id int, part int, value int").repartition(9)
    got = with_positions(table, [F.col("value").desc_nulls_last(), F.col("id")], ["part"], total="of").collect()
    groups = defaultdict(list)
    for i, part, value in rows:
        groups[part].append((value is None, -(value or 0), i))
    want = {i: (place, len(found)) for found in groups.values() for place, (*_, i) in enumerate(sorted(found), 1)}
    assert {r["id"]: (r["position"], r["of"]) for r in got} == want


def test_positions_of_ties_and_of_nothing(spark):
    table = spark.range(500).select(F.lit("x").alias("a.b"))
    assert sorted(r["position"] for r in with_positions(table, [F.col("`a.b`")]).collect()) == list(range(1, 501))
    assert with_positions(table.where("false"), [F.col("`a.b`")], ["a.b"]).count() == 0

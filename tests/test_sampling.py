import pytest
from pyspark.sql import functions as F
from vitrine.functions.hashing import seeded_hash
from vitrine.operators.sampling import ordered_prefix_split


def test_hash_matches_known_value(spark):
    got = spark.range(1).select(seeded_hash(F.lit(1), 42).alias("h")).first().h
    assert got == 4061222950


def test_prefix_split_with_hot_key_and_copies(spark):
    # One key holds most rows, many of them identical: the split must still be exact.
    rows = [(7, 0.5)] * 3000 + [(7, 0.25)] * 500 + [(i, 0.1) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "item_id long, score double").repartition(7)
    out = ordered_prefix_split(df, seeded_hash(F.col("item_id"), 1),
                               [F.col("item_id"), F.col("score")], 0.8)
    got = out.groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in got}
    n = len(rows)
    assert counts["train"] == int(0.8 * n + 0.5) and counts["train"] + counts["test"] == n
    # brute force: the train rows are a prefix of the sorted order
    order = sorted(rows, key=lambda r: (spark_hash(spark, r[0]), r[0], r[1]))
    train = out.where("split = 'train'").groupBy("item_id", "score").count().collect()
    expected = {}
    for r in order[:counts["train"]]:
        expected[r] = expected.get(r, 0) + 1
    assert {(r.item_id, r.score): r["count"] for r in train} == expected


_HASHES = {}


def spark_hash(spark, item_id):
    if item_id not in _HASHES:
        _HASHES[item_id] = spark.range(1).select(seeded_hash(F.lit(item_id), 1)).first()[0]
    return _HASHES[item_id]

"""Absent tiers, missing values, repeated embeddings and re-applied files, on rows made up for the test."""

from __future__ import annotations

import struct
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitrine.operators import risk
from vitrine.plans import medallion
from vitrine.session import run_folder
from vitrine.sources.images import grey_pixels, read_image_folder, undecodable_images

FEED = ("unit_id long, category string, category_confidence double, image_url string, "
        "last_judgment_at string, source_file string")


@pytest.mark.parametrize("tiers, lift", [(("High", "Low"), 50.0), (("High",), None), (("Low",), None), ((), None)])
def test_lift_needs_both_tiers(spark, tiers, lift):
    rows = [("x", tier, correct) for tier in tiers for correct in ((True, False) if tier == "High" else (True, True))]
    items = spark.createDataFrame(rows, "true_label string, return_risk string, correct boolean")
    assert risk.risk_lift(risk.risk_error_rate(items)).first().lift == lift


def test_histogram_without_values_has_no_rows(spark):
    values = spark.createDataFrame([(None,), (None,)], "x double")
    assert risk.equal_width_histogram(values, "x", 15).count() == 0
    counts = risk.equal_width_histogram(values.fillna(2.0), "x", 3).collect()
    assert {r.bin: r.n for r in counts} == {0: 2, 1: 0, 2: 0}


def _feed(spark, *rows):
    return spark.createDataFrame([(i, c, s, "u", t, f) for i, c, s, t, f in rows], FEED)


def test_merging_keeps_stored_items(spark):
    path = f"{run_folder(spark, 'merge')}/silver"
    first = _feed(spark, (1, "Boot", 0.9, "01/02/2026 00:00:00", "a"), (2, "Scarf", 0.4, None, "a"))
    second = _feed(spark, (1, "Skirt", 0.8, "2026-01-03T00:00:00Z", "b"), (3, "Boot", None, "bad", "b"),
                   (1, "Old", 0.9, "01/01/2026 00:00:00", "b"))

    def silver(df):
        return {r.item_id: r.category for r in df.collect()}

    assert silver(medallion.merge_feed_into_silver(spark, first, path)) == {1: "boot", 2: "scarf"}
    merged = medallion.merge_feed_into_silver(spark, second.withColumn("extra", F.lit(1)), path)
    assert silver(merged) == {1: "skirt", 2: "scarf", 3: "boot"}
    before = merged.collect()
    again = medallion.merge_feed_into_silver(spark, first, path)
    assert sorted(again.collect()) == sorted(before)
    shorter = f"{run_folder(spark, 'merge')}/silver"
    assert sorted(medallion.compact_silver(spark, path, shorter).collect()) == sorted(before)
    assert spark.read.parquet(shorter).count() == 3
    assert spark.read.parquet(path).count() == 6


def _png(width: int, rows: list[bytes]) -> bytes:
    """An 8-bit grey PNG."""
    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    header = struct.pack(">IIBBBBB", width, len(rows), 8, 0, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header)
            + chunk(b"IDAT", zlib.compress(b"".join(b"\0" + r for r in rows))) + chunk(b"IEND", b""))


def test_damaged_and_freely_named_images(spark, tmp_path):
    image = _png(2, [bytes([0, 200]), bytes([7, 255])])
    for name, data in (("12.png", image), ("red shoe+.png", image), ("13.png", b"damaged")):
        (tmp_path / name).write_bytes(data)
    found = {r.filename: r for r in read_image_folder(spark, str(tmp_path)).collect()}
    assert {name: r.item_id for name, r in found.items()} == {"12.png": 12, "red shoe+.png": None}
    assert found["12.png"].pixels == [0, 200, 7, 255]
    assert [r.filename for r in undecodable_images(spark, str(tmp_path)).collect()] == ["13.png"]


def test_many_small_images_share_tasks(spark, tmp_path):
    """Made-up images of one to five pixels, one damaged; Spark's own plan gives each file a partition."""
    for k in range(160):
        (tmp_path / f"{k}.png").write_bytes(_png(1 + k % 5, [bytes([k] * (1 + k % 5))]) if k else b"damaged")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        found = read_image_folder(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() == 10
        assert {r.item_id: r.pixels for r in found.collect()} == {k: [k] * (1 + k % 5) for k in range(1, 160)}
        assert [r.filename for r in undecodable_images(spark, str(tmp_path)).collect()] == ["0.png"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_batches_of_pixels_come_back_in_pieces():
    """Made-up images: grey and colour, and one without pixels."""
    images = [(bytes(700_000), 1), (bytes([10, 20, 30]) * 400_000, 3), (b"", 1), (bytes([7, 9]), 1)]
    pieces = list(grey_pixels.func(iter([tuple(map(pd.Series, zip(*images)))])))
    assert [len(p) for p in pieces] == [2, 2]
    assert [len(x) for p in pieces for x in p] == [700_000, 400_000, 0, 2]
    assert set(pieces[0][1]) == {22} and list(pieces[1][1]) == [7, 9]

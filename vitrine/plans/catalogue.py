"""Jobs over product images, the tagging log and the taxi template tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.functions.tiers import tag_status
from vitrine.operators.images import prepare_images
from vitrine.session import run_folder
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.tables import read_table


def image_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Valid images with mean brightness, inversion flag and 0–1 pixel values."""
    images = read_table(spark, root, "item_images", "item_id", "label", "split", "pixels")
    return prepare_images(images).select("item_id", "label", "split", "mean_brightness",
                                         "inverted", "image")


IMAGE_PREPARE_SQL = """
WITH kept AS (
  SELECT item_id, label, split, pixels, list_avg(pixels)::DOUBLE AS mean_brightness
  FROM item_images
  WHERE pixels IS NOT NULL AND len(pixels) = 784 AND list_count(pixels) = 784)
SELECT item_id, label, split, mean_brightness, mean_brightness > 127 AS inverted,
       list_transform(pixels, lambda x: ((CASE WHEN mean_brightness > 127 THEN 255 - x ELSE x END)
                                    / 255.0)::FLOAT) AS image
FROM kept
"""


# ---------------------------------------------------------------- tagging log

def tagger_status(spark: SparkSession, root: str) -> DataFrame:
    """Every saved tag with its status from the confidence."""
    tags = read_table(spark, root, "tag_log", "filename", "predicted_label", "confidence",
                      "tagged_at")
    return tags.withColumn("status", tag_status(F.col("confidence")))


_STATUS_SQL = """CASE WHEN confidence IS NULL OR isnan(confidence) THEN 'uncertain'
            WHEN confidence >= 0.75 THEN 'accepted'
            WHEN confidence >= 0.50 THEN 'low-confidence' ELSE 'uncertain' END"""

TAGGER_STATUS_SQL = f"""
SELECT filename, predicted_label, confidence, tagged_at, {_STATUS_SQL} AS status FROM tag_log
"""


def tagging_summary(spark: SparkSession, root: str) -> DataFrame:
    """Saves, distinct files, mean confidence and status counts; exact copies count once."""
    saves = read_table(spark, root, "tag_log", "filename", "predicted_label", "confidence",
                       "tagged_at").dropDuplicates()
    status = tag_status(F.col("confidence"))
    return saves.agg(
        F.count(F.lit(1)).alias("saves"),
        F.count_distinct("filename").alias("files"),
        F.avg("confidence").alias("mean_confidence"),
        F.count(F.when(status == "accepted", 1)).alias("accepted"),
        F.count(F.when(status == "low-confidence", 1)).alias("low_confidence"),
        F.count(F.when(status == "uncertain", 1)).alias("uncertain"))


TAGGING_SUMMARY_SQL = f"""
WITH saves AS (SELECT DISTINCT filename, predicted_label, confidence, tagged_at FROM tag_log),
s AS (SELECT *, {_STATUS_SQL} AS status FROM saves)
SELECT count(*)::BIGINT AS saves, count(DISTINCT filename)::BIGINT AS files,
       avg(confidence)::DOUBLE AS mean_confidence,
       count(*) FILTER (WHERE status = 'accepted')::BIGINT AS accepted,
       count(*) FILTER (WHERE status = 'low-confidence')::BIGINT AS low_confidence,
       count(*) FILTER (WHERE status = 'uncertain')::BIGINT AS uncertain
FROM s
"""


# ---------------------------------------------------------------- template taxi tables

def trips_table(spark: SparkSession, root: str) -> DataFrame:
    """First declared table: every trip, unchanged."""
    return read_table(spark, root, "trips")


def zones_table(trips: DataFrame) -> DataFrame:
    """Second declared table: total fare per pickup zip (null zip is its own group).

    Fares are summed as decimal(18,2) so the total is exact to the cent; the
    skewed zip column is aggregated map-side first.
    """
    fare = F.col("fare_amount").try_cast("decimal(18,2)")
    return trips.groupBy("pickup_zip").agg(
        F.round(F.sum(fare), 2).cast("double").alias("total_fare"))


def fare_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Write the trips table, then compute the zones table from it and write that too."""
    warehouse = Warehouse(spark, run_folder(spark, "taxi"))
    trips = warehouse.replace("trips", trips_table(spark, root))
    return warehouse.replace("zones", zones_table(trips))


FARE_BY_ZONE_SQL = """
SELECT pickup_zip, round(sum(fare_amount::DECIMAL(18, 2)), 2)::DOUBLE AS total_fare
FROM trips GROUP BY pickup_zip
"""


def tag_label_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per predicted label of the tagging log (exact copies once): saves, mean confidence,
    status counts and the accepted share, most saved label first."""
    saves = read_table(spark, root, "tag_log", "filename", "predicted_label", "confidence",
                       "tagged_at").dropDuplicates()
    status = tag_status(F.col("confidence"))
    per = saves.groupBy("predicted_label").agg(
        F.count(F.lit(1)).alias("saves"),
        F.avg("confidence").alias("mean_confidence"),
        F.count(F.when(status == "accepted", 1)).alias("accepted"),
        F.count(F.when(status == "low-confidence", 1)).alias("low_confidence"),
        F.count(F.when(status == "uncertain", 1)).alias("uncertain"))
    return (per.withColumn("accepted_share", (F.col("accepted") / F.col("saves")).cast("double"))
            .orderBy(F.col("saves").desc(), "predicted_label"))


TAG_LABEL_SUMMARY_SQL = f"""
WITH saves AS (SELECT DISTINCT filename, predicted_label, confidence, tagged_at FROM tag_log),
s AS (SELECT *, {_STATUS_SQL} AS status FROM saves)
SELECT predicted_label, count(*)::BIGINT AS saves, avg(confidence)::DOUBLE AS mean_confidence,
       count(*) FILTER (WHERE status = 'accepted')::BIGINT AS accepted,
       count(*) FILTER (WHERE status = 'low-confidence')::BIGINT AS low_confidence,
       count(*) FILTER (WHERE status = 'uncertain')::BIGINT AS uncertain,
       (count(*) FILTER (WHERE status = 'accepted') / count(*))::DOUBLE AS accepted_share
FROM s GROUP BY predicted_label ORDER BY saves DESC, predicted_label
"""

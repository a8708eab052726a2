"""Declared schemas of the inputs, tables and logs the jobs read and write.

Readers of files always pass one of these schemas: inferring types from data
costs an extra pass and changes with the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Raw item-feed judgments as the drop folder delivers them (the bronze table).
FEED_SCHEMA = _schema(
    ("unit_id", LongType()), ("golden", BooleanType()), ("unit_state", StringType()),
    ("trusted_judgments", IntegerType()), ("last_judgment_at", StringType()),
    ("category", StringType()), ("category_confidence", DoubleType()),
    ("image_url", StringType()), ("source_file", StringType()),
)

TIER_PREDICTIONS_SCHEMA = _schema(
    ("item_id", LongType()), ("category", StringType()), ("confidence_score", DoubleType()),
    ("actual_tier", StringType()), ("predicted_tier", StringType()),
    ("prediction_correct", BooleanType()), ("predicted_at", TimestampType()),
)

IMAGE_PREDICTIONS_SCHEMA = _schema(
    ("item_index", LongType()), ("true_label", StringType()), ("predicted_label", StringType()),
    ("correct", BooleanType()), ("predicted_at", TimestampType()),
)

# The warehouse scan log as the scanner writes it (one row per scanned item).
SCAN_EVENTS_SCHEMA = _schema(
    ("scan_id", LongType()), ("scan_batch_id", StringType()), ("item_no", LongType()),
    ("item_id", LongType()), ("true_label", StringType()), ("predicted_label", StringType()),
    ("confidence", DoubleType()), ("scan_time_ms", DoubleType()),
    ("scanned_at", TimestampType()), ("received_at", TimestampType()),
)

# Rows one scanner run appends to the scan log.
SCAN_RUN_SCHEMA = _schema(
    ("item_no", LongType()), ("score_id", LongType()), ("true_label", StringType()),
    ("predicted_label", StringType()), ("confidence", DoubleType()), ("correct", BooleanType()),
    ("scan_time_ms", DoubleType()), ("scan_batch_id", StringType()),
    ("scanned_at", TimestampType()),
)

MODEL_SCORES_SCHEMA = _schema(
    ("score_id", LongType()), ("item_id", LongType()), ("model_version", StringType()),
    ("true_label", StringType()), ("probs", ArrayType(FloatType())),
    ("scored_at", TimestampType()),
)

# Weekly demand trend log (CSV export).
TREND_LOG_SCHEMA = _schema(
    ("week_date", DateType()), ("category", StringType()), ("count", LongType()),
    ("prev_count", DoubleType()), ("wow_change", DoubleType()),
)

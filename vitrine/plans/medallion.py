"""Bronze -> silver -> gold jobs over the item feed.

bronze:  raw feed rows as delivered (created once, kept on rerun)
silver:  cleaned items (replaced on each run, or merged file by file)
gold:    per-category summary (replaced on each run)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.operators import medallion as ops
from vitrine.session import run_folder
from vitrine.sinks.warehouse import Warehouse, use_namespace
from vitrine.sources.feed import read_feed_folder
from vitrine.sources.tables import read_table


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def read_bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    """The feed rows table, used as bronze by jobs that start from it."""
    return read_table(spark, root, "feed_rows")


# ---------------------------------------------------------------- bronze

def ingest_bronze(spark: SparkSession, drop_folder: str, warehouse: Warehouse) -> DataFrame:
    """Load the raw CSV drop folder into the bronze table once.

    If bronze exists it is kept as it is (a second run adds nothing); the
    table's current rows are returned either way.
    """
    if warehouse.exists("bronze"):
        return warehouse.read("bronze")
    return warehouse.create_if_absent("bronze", read_feed_folder(spark, drop_folder))


# ---------------------------------------------------------------- silver

def refresh_silver(bronze: DataFrame, warehouse: Warehouse,
                   processed_at: dt.datetime | None = None) -> DataFrame:
    """Replace the silver table with the cleaned bronze rows."""
    return warehouse.replace("silver", ops.clean_feed(bronze, processed_at or _now()))


def silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Clean the feed rows into a fresh silver table and return its rows."""
    warehouse = Warehouse(spark, run_folder(spark, "silver"))
    return refresh_silver(read_bronze_rows(spark, root), warehouse)


SILVER_ITEMS_SQL = """
SELECT unit_id AS item_id,
       lower(trim(category, ' ')) AS category,
       CASE WHEN isnan(category_confidence) THEN category_confidence
            ELSE round(category_confidence::DECIMAL(38, 12), 4)::DOUBLE END AS confidence_score,
       image_url,
       CASE WHEN isnan(category_confidence) THEN 'high'
            WHEN category_confidence >= 0.8 THEN 'high'
            WHEN category_confidence >= 0.5 THEN 'medium'
            ELSE 'low' END AS confidence_tier
FROM feed_rows
WHERE image_url IS NOT NULL AND category IS NOT NULL
"""


# ---------------------------------------------------------------- gold

def refresh_gold(silver: DataFrame, warehouse: Warehouse,
                 processed_at: dt.datetime | None = None) -> DataFrame:
    """Replace the gold table with the per-category summary; rows come back ordered."""
    warehouse.replace("gold", ops.summarize_categories(silver, processed_at or _now()))
    return warehouse.read("gold").orderBy(F.col("total_items").desc(), F.col("category"))


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows -> silver table -> gold table; returns the gold rows."""
    warehouse = Warehouse(spark, run_folder(spark, "gold"))
    run_at = _now()
    silver = refresh_silver(read_bronze_rows(spark, root), warehouse, run_at)
    return refresh_gold(silver, warehouse, run_at)


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold summary of the feed rows computed in one plan, without writing tables."""
    silver = ops.clean_feed(read_bronze_rows(spark, root), _now())
    return ops.summarize_categories(silver, _now())


GOLD_SUMMARY_SQL = f"""
WITH silver AS ({SILVER_ITEMS_SQL}),
grouped AS (
  SELECT category,
         count(*)::BIGINT AS total_items,
         avg(confidence_score) AS a, min(confidence_score) AS lo, max(confidence_score) AS hi,
         count(*) FILTER (WHERE confidence_tier = 'high')::BIGINT AS high_confidence_count,
         count(*) FILTER (WHERE confidence_tier = 'medium')::BIGINT AS medium_confidence_count,
         count(*) FILTER (WHERE confidence_tier = 'low')::BIGINT AS low_confidence_count
  FROM silver GROUP BY category)
SELECT category, total_items,
       CASE WHEN isnan(a) THEN a ELSE round(a::DECIMAL(38, 12), 4)::DOUBLE END AS avg_confidence,
       CASE WHEN isnan(lo) THEN lo ELSE round(lo::DECIMAL(38, 12), 4)::DOUBLE END AS min_confidence,
       CASE WHEN isnan(hi) THEN hi ELSE round(hi::DECIMAL(38, 12), 4)::DOUBLE END AS max_confidence,
       high_confidence_count, medium_confidence_count, low_confidence_count,
       ((high_confidence_count * 20000 + total_items) // (2 * total_items)) / 100.0
         AS high_confidence_pct
FROM grouped
ORDER BY total_items DESC, category
"""


# ---------------------------------------------------------------- medallion entry point

def refresh_medallion(spark: SparkSession, drop_folder: str, warehouse_root: str,
                      catalog: str, schema: str) -> DataFrame:
    """Run bronze (create if absent), silver (replace), gold (replace) in that order.

    Tables are written under ``warehouse_root/<catalog>/<schema>`` and
    registered in ``catalog``.``schema``, both taken as identifiers. A failing
    step raises, so later steps never run and earlier tables stay as written.
    """
    use_namespace(spark, catalog, schema)
    warehouse = Warehouse(spark, f"{warehouse_root.rstrip('/')}/{catalog}/{schema}", register=True)
    run_at = _now()
    bronze = ingest_bronze(spark, drop_folder, warehouse)
    silver = refresh_silver(bronze, warehouse, run_at)
    return refresh_gold(silver, warehouse, run_at)


# ---------------------------------------------------------------- quarantine

def feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the quarantine table of rejected feed rows."""
    warehouse = Warehouse(spark, run_folder(spark, "quarantine"))
    return warehouse.replace("quarantine", ops.quarantine_feed(read_bronze_rows(spark, root)))


FEED_VALIDATION_SQL = """
SELECT * FROM (
  SELECT unit_id, source_file,
         CASE WHEN image_url IS NULL THEN 'null_image_url'
              WHEN category IS NULL THEN 'null_category'
              WHEN category_confidence IS NULL THEN 'null_confidence'
              WHEN isnan(category_confidence) THEN 'nan_confidence'
              WHEN category_confidence < 0 OR category_confidence > 1 THEN 'confidence_out_of_range'
         END AS reason,
         category, category_confidence AS raw_confidence, image_url
  FROM feed_rows)
WHERE reason IS NOT NULL
"""


# ---------------------------------------------------------------- features and codes

def silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows computed from the feed rows (no table written)."""
    return ops.clean_feed(read_bronze_rows(spark, root), _now())


def url_id_features(spark: SparkSession, root: str) -> DataFrame:
    """URL length, 's3' flag and id remainders of every silver row (classifier inputs)."""
    return ops.url_id_features(silver_rows(spark, root))


URL_ID_FEATURES_SQL = f"""
WITH silver AS ({SILVER_ITEMS_SQL})
SELECT item_id, confidence_score, confidence_tier,
       length(image_url)::INTEGER AS url_length,
       CASE WHEN contains(image_url, 's3') THEN 1 ELSE 0 END::INTEGER AS has_s3,
       (((item_id % 10) + 10) % 10)::BIGINT AS id_mod_10,
       (((item_id % 100) + 100) % 100)::BIGINT AS id_mod_100
FROM silver
"""


def label_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetical integer codes of the silver categories and tiers, as the classifiers encode them."""
    return ops.label_codes(silver_rows(spark, root))


LABEL_ENCODING_SQL = f"""
WITH silver AS ({SILVER_ITEMS_SQL}),
values AS (
  SELECT DISTINCT 'category' AS encoder, category AS value FROM silver
  UNION
  SELECT DISTINCT 'tier' AS encoder, confidence_tier AS value FROM silver)
SELECT encoder, value,
       (row_number() OVER (PARTITION BY encoder ORDER BY value COLLATE "binary") - 1)::INTEGER AS code
FROM values
"""


# ---------------------------------------------------------------- incremental silver

SILVER_COLUMNS = ["item_id", "category", "confidence_score", "image_url", "confidence_tier",
                  "processed_at"]
_LOG_COLUMNS = [*SILVER_COLUMNS, "judged_at", "source_file"]


def read_merged_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The latest judgment of each item in a silver change log.

    The row with the latest judgment time counts, then the greatest source file,
    then the greatest score; on a full tie the one written first.
    """
    return _latest(spark.read.parquet(silver_path)).select(*SILVER_COLUMNS)


def _latest(log: DataFrame) -> DataFrame:
    return ops.latest_per_item(log.select(*_LOG_COLUMNS).withColumn("_priority", ops.merge_priority(
        F.col("judged_at"), F.col("source_file"), F.col("confidence_score"), F.col("processed_at"))))


def merge_feed_into_silver(spark: SparkSession, new_rows: DataFrame, silver_path: str,
                           processed_at: dt.datetime | None = None) -> DataFrame:
    """Upsert newly arrived feed rows into silver: one row per item, its latest judgment.

    New rows are cleaned and filtered as in the silver refresh and appended to the
    change log at ``silver_path``; what is stored is never rewritten. Of the new
    rows only each item's latest is kept. Applying a file again leaves the result
    as it is. ``compact_silver`` shortens a log that has grown long.
    """
    cleaned = ops.clean_feed(new_rows, processed_at or _now(), keep=("last_judgment_at", "source_file"))
    changes = cleaned.withColumn("judged_at", ops.judgment_time(F.col("last_judgment_at")))
    _latest(changes).write.mode("append").parquet(silver_path)
    return read_merged_silver(spark, silver_path)


def compact_silver(spark: SparkSession, silver_path: str, compacted_path: str) -> DataFrame:
    """Write the latest row of each item as a new, shorter change log at ``compacted_path``.

    Later merges go to the new log. The old one stays until its owner removes it.
    """
    _latest(spark.read.parquet(silver_path)).write.mode("errorifexists").parquet(compacted_path)
    return read_merged_silver(spark, compacted_path)


# ---------------------------------------------------------------- labelling drift

def feed_category_drift(spark: SparkSession, root: str) -> DataFrame:
    """Weekly category shares of the feed against the week before, to catch labelling drift."""
    return ops.category_drift(ops.clean_feed(read_bronze_rows(spark, root), _now(), keep=("source_file",)))


FEED_CATEGORY_DRIFT_SQL = """
WITH counts AS (
  SELECT try_cast(regexp_extract(source_file, 'feed_drop/(\\d{4}-\\d{2}-\\d{2})/', 1) AS DATE) AS week_date,
         lower(trim(category, ' ')) AS category, count(*) AS n
  FROM feed_rows WHERE image_url IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
weeks AS (
  SELECT week_date, sum(n) AS total, lag(week_date) OVER (ORDER BY week_date) AS prev_week
  FROM counts WHERE week_date IS NOT NULL GROUP BY week_date),
present AS (
  SELECT DISTINCT w.week_date, c.category
  FROM weeks w JOIN counts c ON c.week_date IN (w.week_date, w.prev_week)),
shares AS (
  SELECT p.week_date, p.category, coalesce(c.n, 0)::BIGINT AS n, coalesce(c.n, 0) / w.total AS share,
         CASE WHEN w.prev_week IS NOT NULL THEN coalesce(b.n, 0) / v.total END AS prev_share
  FROM present p JOIN weeks w USING (week_date) LEFT JOIN weeks v ON v.week_date = w.prev_week
  LEFT JOIN counts c ON c.week_date = p.week_date AND c.category = p.category
  LEFT JOIN counts b ON b.week_date = w.prev_week AND b.category = p.category)
SELECT *, share - prev_share AS share_change,
       sum(abs(share - prev_share)) OVER (PARTITION BY week_date) / 2 AS drift
FROM shares
"""


def category_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Feed categories that differ only in invisible ways, mapped to one spelling."""
    return ops.category_spellings(silver_rows(spark, root))

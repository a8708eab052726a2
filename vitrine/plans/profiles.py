"""The product profile: what the catalogue, the image model and the scanners know about each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.functions.tiers import return_risk
from vitrine.operators.images import valid_pixels
from vitrine.plans.scans import distinct_scans
from vitrine.plans.scoring import RISK_ITEMS_SQL, scored
from vitrine.session import run_folder
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.tables import read_table


def item_profile_build(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One row per product that occurs in any of the tables, replacing the profile table in full.

    What each table knows goes into columns of its own, and all rows are aggregated
    by product together: one shuffle of partial sums instead of a join per table.
    """
    images = read_table(spark, root, "item_images", "item_id", "label", "pixels").select(
        "item_id", F.lit(True).alias("in_catalogue"), "label",
        F.coalesce(valid_pixels(F.col("pixels")), F.lit(False)).alias("has_image"))
    vectors = read_table(spark, root, "item_vectors", "item_id").withColumn("has_embedding", F.lit(True))
    predictions = scored(spark, root, "scored_at").select(
        "item_id", F.lit(1).alias("scorings"), F.struct("scored_at", "score_id").alias("scored"),
        F.struct("predicted_label", return_risk(F.col("p")).alias("return_risk")).alias("prediction"))
    wrong = F.coalesce(F.col("true_label") != F.col("predicted_label"), F.lit(False))
    scans = distinct_scans(spark, root, "item_id", "true_label", "predicted_label", "scanned_at").select(
        "item_id", F.lit(1).alias("scans"), wrong.cast("int").alias("wrong_scans"), "scanned_at")
    rows = images
    for known in (vectors, predictions, scans):
        rows = rows.unionByName(known, allowMissingColumns=True)

    def any_true(name: str):
        return F.coalesce(F.max(name), F.lit(False)).alias(name)

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    profile = rows.groupBy("item_id").agg(
        any_true("in_catalogue"), F.max("label").alias("label"), any_true("has_image"), any_true("has_embedding"),
        total("scorings"), F.max_by("prediction", "scored").alias("latest"), total("scans"), total("wrong_scans"),
        F.max("scanned_at").alias("last_scanned_at"))
    warehouse = warehouse or Warehouse(spark, run_folder(spark, "profiles"))
    return warehouse.replace("item_profile", profile.select(
        "item_id", "in_catalogue", "label", "has_image", "has_embedding", "scorings",
        F.col("latest.predicted_label").alias("latest_prediction"), F.col("latest.return_risk").alias("return_risk"),
        "scans", "wrong_scans", "last_scanned_at"))


ITEM_PROFILE_SQL = RISK_ITEMS_SQL + """,
scans AS (SELECT DISTINCT ON (scan_id) * FROM scan_log),
ids AS (SELECT item_id FROM item_images UNION SELECT item_id FROM item_vectors
        UNION SELECT item_id FROM model_scores UNION SELECT item_id FROM scans),
latest AS (
  SELECT DISTINCT ON (m.item_id) m.item_id, i.predicted_label, i.return_risk
  FROM model_scores m JOIN items i USING (score_id) ORDER BY m.item_id, scored_at DESC, score_id DESC),
scored_items AS (SELECT item_id, count(*) AS n FROM model_scores GROUP BY item_id),
scanned AS (
  SELECT item_id, count(*) AS n, count(*) FILTER (WHERE true_label != predicted_label) AS wrong,
         max(scanned_at) AS last_at FROM scans GROUP BY item_id)
SELECT ids.item_id, p.item_id IS NOT NULL AS in_catalogue, p.label,
       coalesce(len(p.pixels) = 784 AND len(list_filter(p.pixels, lambda x: x IS NULL)) = 0, false) AS has_image,
       v.item_id IS NOT NULL AS has_embedding, coalesce(s.n, 0)::BIGINT AS scorings,
       l.predicted_label AS latest_prediction, l.return_risk, coalesce(c.n, 0)::BIGINT AS scans,
       coalesce(c.wrong, 0)::BIGINT AS wrong_scans, c.last_at AS last_scanned_at
FROM ids LEFT JOIN item_images p ON p.item_id = ids.item_id LEFT JOIN item_vectors v ON v.item_id = ids.item_id
LEFT JOIN latest l ON l.item_id = ids.item_id LEFT JOIN scored_items s ON s.item_id = ids.item_id
LEFT JOIN scanned c ON c.item_id = ids.item_id
"""

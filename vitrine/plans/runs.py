"""Operational runs over drawn scorings: a warehouse scanner run and a returns-risk run.

Both draw n labelled scorings in seeded hash order (exactly n, repeatable),
classify them by their top-class probability, write their log and export it
as CSV with a header line.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vitrine.functions.hashing import seeded_hash
from vitrine.operators import predictions as pred
from vitrine.operators import risk
from vitrine.operators.sampling import first_by_hash
from vitrine.session import run_folder
from vitrine.sinks.export import export_csv
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.tables import read_table


def draw_labelled_scorings(spark: SparkSession, root: str, n: int, seed: int) -> DataFrame:
    """n labelled scorings with the smallest h(score_id, seed), scored, numbered 1..n."""
    scores = (read_table(spark, root, "model_scores", "score_id", "item_id", "true_label", "probs")
              .where(F.col("true_label").isNotNull()))
    drawn = first_by_hash(scores, seeded_hash(F.col("score_id"), seed), "score_id", n)
    classes = read_table(spark, root, "class_names")
    return pred.score_predictions(drawn, classes).withColumn(
        "draw", F.row_number().over(Window.orderBy(seeded_hash(F.col("score_id"), seed),
                                                   "score_id")))


def scan_batch_append(spark: SparkSession, root: str, n: int = 20, seed: int = 42,
                      scan_log: Warehouse | None = None) -> DataFrame:
    """One scanner run: draw, classify, append under one batch id, export as CSV."""
    started = dt.datetime.now(dt.timezone.utc)
    batch_id = started.strftime("%Y%m%d_%H%M%S")
    tick = time.perf_counter()
    drawn = draw_labelled_scorings(spark, root, n, seed).cache()
    items = drawn.count()
    per_item_ms = (time.perf_counter() - tick) * 1000.0 / max(items, 1)
    run = drawn.select(
        F.col("draw").cast("long").alias("item_no"), "score_id", "true_label", "predicted_label",
        F.round(F.col("p"), 4).alias("confidence"),
        F.col("predicted_label").eqNullSafe(F.col("true_label")).alias("correct"),
        F.lit(round(per_item_ms, 2)).cast("double").alias("scan_time_ms"),
        F.lit(batch_id).alias("scan_batch_id"),
        F.lit(started).cast("timestamp").alias("scanned_at"))
    warehouse = scan_log or Warehouse(spark, run_folder(spark, "scanner"))
    warehouse.append("scan_log", run)
    export_csv(run.orderBy("item_no"), f"{warehouse.root}/exports/scan_{batch_id}")
    # Two runs of the same second share a batch id, but not their start.
    result = warehouse.read("scan_log").where((F.col("scan_batch_id") == batch_id)
                                              & (F.col("scanned_at") == F.lit(started).cast("timestamp")))
    drawn.unpersist()
    return result


def returns_risk_run(spark: SparkSession, root: str, n: int = 500, seed: int = 7) -> DataFrame:
    """Draw n labelled scorings, assign return-risk tiers, export the risk log as CSV.

    The per-tier error rates and the high/low lift over the drawn rows are
    written beside the log.
    """
    items = risk.risk_items(draw_labelled_scorings(spark, root, n, seed)).select(
        "item_id", "score_id", "true_label", "predicted_label", "confidence", "correct",
        "return_risk")
    folder = run_folder(spark, "returns")
    warehouse = Warehouse(spark, folder)
    log = warehouse.replace("risk_log", items)
    export_csv(log.orderBy("score_id"), f"{folder}/exports/returns_risk_log")
    rates = warehouse.replace("risk_error_rate", risk.risk_error_rate(log))
    warehouse.replace("risk_lift", risk.risk_lift(rates))
    return log


_DRAWN_SQL = """
WITH top AS (
  SELECT score_id, item_id, true_label,
         (list_position(probs, list_max(probs)) - 1)::INTEGER AS predicted_class_id,
         list_max(probs)::DOUBLE AS p,
         ('0x' || substr(md5(score_id::VARCHAR || '-{seed}'), 1, 8))::BIGINT AS h
  FROM model_scores WHERE true_label IS NOT NULL
  ORDER BY h, score_id LIMIT {n}),
drawn AS (
  SELECT top.*, c.class_name AS predicted_label,
         coalesce(c.class_name = true_label, false) AS correct,
         row_number() OVER (ORDER BY h, score_id) AS draw
  FROM top LEFT JOIN class_names c ON c.class_id = top.predicted_class_id)
"""

RETURNS_RISK_RUN_SQL = _DRAWN_SQL.format(seed=7, n=500) + """
SELECT item_id, score_id, true_label, predicted_label,
       round(p::DECIMAL(38, 12), 4)::DOUBLE AS confidence, correct,
       CASE WHEN isnan(p) THEN 'High' WHEN p >= 0.85 THEN 'Low'
            WHEN p >= 0.50 THEN 'Medium' ELSE 'High' END AS return_risk
FROM drawn
"""

SCAN_BATCH_DRAW_SQL = _DRAWN_SQL.format(seed=42, n=20) + """
SELECT draw::BIGINT AS item_no, score_id, true_label, predicted_label,
       round(p::DECIMAL(38, 12), 4)::DOUBLE AS confidence, correct
FROM drawn
"""

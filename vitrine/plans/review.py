"""Jobs that tell staff what to check: thresholds, labels, and scans that the image model disagrees with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.operators import review as ops
from vitrine.operators.predictions import class_names_in_order
from vitrine.plans.scans import distinct_scans
from vitrine.plans.scoring import SCORED_SQL, scored
from vitrine.sources.tables import read_table


def risk_threshold_choice(spark: SparkSession, root: str, max_errors: float = 0.02) -> DataFrame:
    """Per model version, the lowest confidence from which predictions can pass without review."""
    return ops.safe_thresholds(scored(spark, root, "model_version", "probs"), max_errors)


_USABLE_SQL = "probs IS NOT NULL AND len(list_filter(probs, lambda x: x IS NULL OR isnan(x))) = 0"

RISK_THRESHOLD_SQL = SCORED_SQL + f""",
counted AS (
  SELECT m.model_version, s.p, s.correct FROM model_scores m JOIN scored s USING (score_id)
  WHERE m.true_label IS NOT NULL AND {_USABLE_SQL}),
sums AS (
  SELECT a.model_version, a.p, count(*) AS passed, count(*) FILTER (WHERE NOT b.correct) AS wrong
  FROM (SELECT DISTINCT model_version, p FROM counted) a
  JOIN counted b ON b.model_version = a.model_version AND b.p >= a.p GROUP BY ALL),
best AS (
  SELECT DISTINCT ON (model_version) * FROM sums WHERE wrong / passed <= 0.020000001 ORDER BY model_version, p)
SELECT v.model_version, v.labelled, best.p AS threshold, coalesce(passed, 0)::BIGINT AS passed,
       coalesce(wrong, 0)::BIGINT AS wrong, coalesce(passed, 0) / nullif(labelled, 0) AS passed_share
FROM (SELECT m.model_version, count(*) FILTER (WHERE m.true_label IS NOT NULL AND {_USABLE_SQL})::BIGINT AS labelled
      FROM model_scores m GROUP BY ALL) v LEFT JOIN best USING (model_version)
"""


def label_error_search(spark: SparkSession, root: str) -> DataFrame:
    """Scorings whose known label is probably wrong, with the label suggested instead."""
    names = class_names_in_order(read_table(spark, root, "class_names"))
    return ops.likely_label_errors(read_table(spark, root, "model_scores", "score_id", "item_id", "model_version",
                                              "true_label", "probs"), names)


LABEL_ERRORS_SQL = f"""
WITH cells AS (
  SELECT score_id, item_id, model_version, true_label, c.class_id, c.class_name, probs[c.class_id + 1]::DOUBLE AS p
  FROM model_scores, class_names c WHERE {_USABLE_SQL} AND true_label IN (SELECT class_name FROM class_names)),
usual AS (SELECT model_version, class_name, avg(p) AS usual FROM cells WHERE class_name = true_label GROUP BY ALL),
suggested AS (
  SELECT DISTINCT ON (score_id) cells.* FROM cells JOIN usual USING (model_version, class_name)
  WHERE p >= usual - 0.000000001 ORDER BY score_id, p DESC, class_name = true_label DESC, class_id)
SELECT s.score_id, s.item_id, s.model_version, s.true_label, s.class_name AS suggested_label, o.p AS label_prob,
       s.p AS suggested_prob
FROM suggested s JOIN cells o ON o.score_id = s.score_id AND o.class_name = s.true_label
WHERE s.class_name != s.true_label
"""


def scan_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Each scan beside the image model's latest earlier prediction for the product."""
    scans = distinct_scans(spark, root, "item_id", "predicted_label", "scanned_at").withColumnRenamed(
        "predicted_label", "scan_label")
    predictions = scored(spark, root, "model_version", "scored_at").select("item_id", F.struct(
        "scored_at", "score_id", "model_version", "predicted_label").alias("scoring"))
    found, age = ops.latest_earlier_scoring(scans, predictions), F.unix_micros("scanned_at") - F.unix_micros("scoring.scored_at")
    return found.select("scan_id", "item_id", "scan_label", "scoring.score_id", "scoring.model_version",
                        F.col("scoring.predicted_label").alias("model_label"),
                        (F.col("scan_label") == F.col("scoring.predicted_label")).alias("agree"),
                        (age / 1_000_000).alias("score_age_s"))


SCAN_AGREEMENT_SQL = SCORED_SQL + """,
found AS (
  SELECT DISTINCT ON (scan_id) l.scan_id, l.item_id, l.predicted_label AS scan_label, m.score_id, m.model_version,
         s.predicted_label AS model_label, (epoch_us(l.scanned_at) - epoch_us(m.scored_at)) / 1000000 AS score_age_s
  FROM scan_log l LEFT JOIN model_scores m ON m.item_id = l.item_id AND m.scored_at <= l.scanned_at
  LEFT JOIN scored s ON s.score_id = m.score_id
  ORDER BY scan_id, m.scored_at DESC NULLS LAST, m.score_id DESC)
SELECT scan_id, item_id, scan_label, score_id, model_version, model_label, scan_label = model_label AS agree, score_age_s
FROM found
"""

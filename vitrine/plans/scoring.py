"""Jobs over the model's class probabilities: prediction log, risk tiers, explorer.

All start from ``scored``: model_scores with the argmax class, its probability
and the correctness flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.functions.dimensions import bounded_broadcast
from vitrine.operators import predictions as pred
from vitrine.operators import risk
from vitrine.operators.reports import classification_report
from vitrine.sources.tables import read_table


def scored(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    """model_scores with the top class, its probability and correctness, and the columns to keep."""
    scores = read_table(spark, root, "model_scores", "score_id", "item_id", "true_label", "probs", *keep)
    classes = read_table(spark, root, "class_names")
    return pred.score_predictions(scores, classes, *keep)


# DuckDB: the scored view shared by the SQL below.
SCORED_SQL = """
WITH top AS (
  SELECT score_id, item_id, true_label,
         (list_position(probs, list_max(probs)) - 1)::INTEGER AS predicted_class_id,
         list_max(probs)::DOUBLE AS p
  FROM model_scores),
scored AS (
  SELECT top.*, c.class_name AS predicted_label,
         CASE WHEN true_label IS NULL THEN NULL
              ELSE coalesce(c.class_name = true_label, false) END AS correct
  FROM top LEFT JOIN class_names c ON c.class_id = top.predicted_class_id),
labelled AS (SELECT * FROM scored WHERE true_label IS NOT NULL)
"""


def argmax_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Top class and confidence of every scoring."""
    return pred.argmax_scoring(scored(spark, root))


ARGMAX_SCORING_SQL = SCORED_SQL + """
SELECT score_id, item_id, predicted_class_id, predicted_label, p AS confidence, correct FROM scored
"""


def top3_classes(spark: SparkSession, root: str) -> DataFrame:
    """The three most probable classes of each scoring, computed per row without a shuffle."""
    scores = read_table(spark, root, "model_scores", "score_id", "probs")
    classes = read_table(spark, root, "class_names")
    ranked = F.sort_array(
        F.transform("probs", lambda x, i: F.struct(x.cast("double").alias("probability"),
                                                   (-i).alias("neg_id"))),
        asc=False)
    top = scores.select("score_id", F.posexplode(F.slice(ranked, 1, 3)).alias("pos", "c"))
    named = top.select("score_id", (F.col("pos") + 1).cast("int").alias("rank"),
                       (-F.col("c.neg_id")).cast("int").alias("class_id"),
                       F.col("c.probability").alias("probability"))
    dim = bounded_broadcast(classes.select("class_id", "class_name"))
    return (named.join(dim, "class_id", "left")
            .select("score_id", "rank", "class_id", "class_name", "probability"))


TOP3_CLASSES_SQL = """
WITH exploded AS (
  SELECT score_id, (generate_subscripts(probs, 1) - 1)::INTEGER AS class_id,
         unnest(probs)::DOUBLE AS probability
  FROM model_scores),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY probability DESC, class_id) AS rank
  FROM exploded)
SELECT score_id, rank::INTEGER AS rank, r.class_id, c.class_name, probability
FROM ranked r LEFT JOIN class_names c ON c.class_id = r.class_id
WHERE rank <= 3
"""


def prediction_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Labelled scorings, correct, wrong and accuracy."""
    return pred.prediction_kpis(scored(spark, root))


PREDICTION_KPIS_SQL = SCORED_SQL + """
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE correct)::BIGINT AS correct,
       (count(*) - count(*) FILTER (WHERE correct))::BIGINT AS wrong,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE correct)) / count(*) END::DOUBLE AS accuracy
FROM labelled
"""


def per_class_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per true class, weakest first."""
    return pred.per_class_accuracy(scored(spark, root))


PER_CLASS_ACCURACY_SQL = SCORED_SQL + """
SELECT true_label, count(*)::BIGINT AS total, count(*) FILTER (WHERE correct)::BIGINT AS correct,
       (count(*) FILTER (WHERE correct) / count(*))::DOUBLE AS accuracy
FROM labelled GROUP BY true_label ORDER BY accuracy, true_label
"""


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Long confusion matrix over the true labels, zero cells included."""
    return pred.confusion_counts(scored(spark, root))


CONFUSION_COUNTS_SQL = SCORED_SQL + """
, l AS (SELECT DISTINCT true_label AS label FROM labelled),
cells AS (SELECT true_label, predicted_label, count(*) AS n FROM labelled GROUP BY ALL)
SELECT a.label AS true_label, b.label AS predicted_label, coalesce(cells.n, 0)::BIGINT AS n
FROM l a CROSS JOIN l b
LEFT JOIN cells ON cells.true_label = a.label AND cells.predicted_label = b.label
"""


def confusion_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells with each true label's share per predicted label."""
    return pred.confusion_normalised(pred.confusion_counts(scored(spark, root)))


CONFUSION_NORMALISED_SQL = f"""
WITH counts AS ({CONFUSION_COUNTS_SQL})
SELECT true_label, predicted_label, n,
       CASE WHEN sum(n) OVER (PARTITION BY true_label) = 0 THEN NULL
            ELSE n / sum(n) OVER (PARTITION BY true_label) END::DOUBLE AS share
FROM counts
"""


def confusion_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per true label, one count column per class name."""
    classes = read_table(spark, root, "class_names")
    return pred.confusion_wide(scored(spark, root), pred.class_names_in_order(classes))


def confusion_wide_sql(class_names: list[str]) -> str:
    """DuckDB SQL of the wide confusion matrix for the given class columns."""
    cols = ",\n       ".join(
        f"count(*) FILTER (WHERE predicted_label = '{c}')::BIGINT AS \"{c}\"" for c in class_names)
    return SCORED_SQL + f"""
SELECT true_label,
       {cols}
FROM labelled GROUP BY true_label
"""


def prediction_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How often each class is predicted, most frequent first."""
    return pred.prediction_distribution(scored(spark, root))


PREDICTION_DISTRIBUTION_SQL = SCORED_SQL + """
SELECT predicted_label, count(*)::BIGINT AS n FROM scored
WHERE predicted_label IS NOT NULL
GROUP BY predicted_label ORDER BY n DESC, predicted_label
"""


def top_misclassified_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent wrong (true, predicted) pairs."""
    return pred.top_misclassified_pairs(scored(spark, root))


TOP_MISCLASSIFIED_PAIRS_SQL = SCORED_SQL + """
SELECT true_label, predicted_label, true_label || ' → ' || predicted_label AS pair,
       count(*)::BIGINT AS n
FROM labelled WHERE NOT correct
GROUP BY true_label, predicted_label
ORDER BY n DESC, true_label, predicted_label
LIMIT 10
"""


def prediction_explorer(spark: SparkSession, root: str, label: str = "All",
                        mode: str = "All") -> DataFrame:
    """First 200 labelled scorings matching a label and correctness filter, with the match count."""
    return pred.prediction_explorer(scored(spark, root), label, mode)


PREDICTION_EXPLORER_SQL = SCORED_SQL + """
SELECT score_id, item_id, true_label, predicted_label, p AS confidence, correct,
       (SELECT count(*) FROM labelled)::BIGINT AS matches
FROM labelled ORDER BY score_id LIMIT 200
"""


def label_choices(spark: SparkSession, root: str) -> DataFrame:
    """'All' followed by the sorted distinct true labels."""
    return pred.label_choices(read_table(spark, root, "model_scores", "true_label"))


LABEL_CHOICES_SQL = """
SELECT 0 AS position, 'All' AS label
UNION ALL
SELECT (row_number() OVER (ORDER BY label))::INTEGER AS position, label
FROM (SELECT DISTINCT true_label AS label FROM model_scores WHERE true_label IS NOT NULL)
"""


def evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return classification_report(pred.labelled(scored(spark, root)))


EVALUATION_REPORT_SQL = SCORED_SQL + """
, lab AS (SELECT true_label AS t, predicted_label AS p FROM labelled),
by_true AS (SELECT t AS label, count(*) AS support, count(*) FILTER (WHERE t = p) AS tp
            FROM lab GROUP BY t),
by_pred AS (SELECT p AS label, count(*) AS predicted FROM lab WHERE p IS NOT NULL GROUP BY p),
per AS (SELECT coalesce(a.label, b.label) AS label, coalesce(support, 0) AS support,
               coalesce(tp, 0) AS tp, coalesce(predicted, 0) AS predicted
        FROM by_true a FULL JOIN by_pred b ON a.label = b.label),
m AS (SELECT label, support,
             CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, tp
      FROM per),
m2 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                      ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
tot AS (SELECT sum(support) AS n, sum(tp) AS hits FROM m2)
SELECT label, precision::DOUBLE AS precision, recall::DOUBLE AS recall, f1::DOUBLE AS f1,
       support::BIGINT AS support FROM m2
UNION ALL
SELECT 'accuracy', NULL, NULL, (hits / n)::DOUBLE, n::BIGINT FROM tot
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot)::BIGINT FROM m2
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), (SELECT n FROM tot)::BIGINT FROM m2
"""


# ---------------------------------------------------------------- return risk

def risk_items_of(spark: SparkSession, root: str) -> DataFrame:
    """Return-risk tier and rounded confidence of every scoring."""
    return risk.risk_items(scored(spark, root))


RISK_ITEMS_SQL = SCORED_SQL + """
, items AS (
  SELECT score_id, item_id, true_label, predicted_label,
         CASE WHEN isnan(p) THEN p ELSE round(p::DECIMAL(38, 12), 4)::DOUBLE END AS confidence,
         correct,
         CASE WHEN isnan(p) THEN 'High' WHEN p >= 0.85 THEN 'Low'
              WHEN p >= 0.50 THEN 'Medium' ELSE 'High' END AS return_risk
  FROM scored)
"""


def risk_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of scorings per risk tier (High, Medium, Low)."""
    return risk.risk_tier_distribution(risk_items_of(spark, root))


_TIERS_SQL = "(VALUES (1, 'High'), (2, 'Medium'), (3, 'Low')) AS tiers(position, return_risk)"

RISK_ITEMS_QUERY_SQL = RISK_ITEMS_SQL + "SELECT * FROM items"

RISK_TIER_DISTRIBUTION_SQL = RISK_ITEMS_SQL + f"""
SELECT tiers.position::INTEGER AS position, tiers.return_risk,
       (SELECT count(*) FROM items i WHERE i.return_risk = tiers.return_risk)::BIGINT AS n,
       CASE WHEN (SELECT count(*) FROM items) = 0 THEN NULL
            ELSE (SELECT count(*) FROM items i WHERE i.return_risk = tiers.return_risk)
                 / (SELECT count(*) FROM items) END::DOUBLE AS share
FROM {_TIERS_SQL}
"""


def risk_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Error rate of labelled scorings per risk tier."""
    return risk.risk_error_rate(risk_items_of(spark, root))


RISK_ERROR_RATE_SQL = RISK_ITEMS_SQL + f"""
, agg AS (
  SELECT tiers.position, tiers.return_risk,
         (SELECT count(*) FROM items i WHERE i.true_label IS NOT NULL
            AND i.return_risk = tiers.return_risk) AS total,
         (SELECT count(*) FROM items i WHERE i.true_label IS NOT NULL
            AND i.return_risk = tiers.return_risk AND NOT i.correct) AS errors
  FROM {_TIERS_SQL}),
q AS (SELECT *, (errors * 1000) // total AS q0, (errors * 1000) % total AS r FROM agg WHERE total > 0)
SELECT agg.position::INTEGER AS position, agg.return_risk, agg.total::BIGINT AS total,
       agg.errors::BIGINT AS errors,
       (CASE WHEN 2 * q.r > q.total OR (2 * q.r = q.total AND q.q0 % 2 = 1) THEN q.q0 + 1
             ELSE q.q0 END) / 10.0 AS error_rate
FROM agg LEFT JOIN q ON q.return_risk = agg.return_risk
"""


def risk_lift(spark: SparkSession, root: str) -> DataFrame:
    """How many times more often High-risk scorings are wrong than Low-risk ones."""
    return risk.risk_lift(risk.risk_error_rate(risk_items_of(spark, root)))


RISK_LIFT_SQL = f"""
WITH rates AS ({RISK_ERROR_RATE_SQL})
SELECT max(error_rate) FILTER (WHERE return_risk = 'High') AS high_error_rate,
       max(error_rate) FILTER (WHERE return_risk = 'Low') AS low_error_rate,
       CASE WHEN low_error_rate IS NOT NULL
            THEN high_error_rate / greatest(low_error_rate, 1.0) END AS lift
FROM rates
"""


def confidence_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Confidence histograms of correct and wrong labelled scorings."""
    return risk.confidence_histogram(risk_items_of(spark, root))


CONFIDENCE_HISTOGRAM_SQL = RISK_ITEMS_SQL + """
, lab AS (SELECT correct, confidence FROM items WHERE true_label IS NOT NULL),
st AS (SELECT correct, min(confidence) AS lo, max(confidence) AS hi FROM lab GROUP BY correct),
binned AS (
  SELECT lab.correct,
         CASE WHEN st.hi = st.lo THEN 0
              ELSE least(floor((confidence - st.lo) / ((st.hi - st.lo) / 20)), 19) END::INTEGER AS bin
  FROM lab JOIN st ON lab.correct = st.correct),
counts AS (SELECT correct, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT st.correct, st.lo, st.hi, b.bin::INTEGER AS bin FROM st, range(0, 20) AS b(bin))
SELECT grid.correct, grid.bin,
       grid.lo + grid.bin * ((grid.hi - grid.lo) / 20) AS lower,
       grid.lo + (grid.bin + 1) * ((grid.hi - grid.lo) / 20) AS upper,
       coalesce(counts.n, 0)::BIGINT AS n
FROM grid LEFT JOIN counts ON counts.correct = grid.correct AND counts.bin = grid.bin
ORDER BY grid.correct, grid.bin
"""


def risk_impact(spark: SparkSession, root: str) -> DataFrame:
    """Items processed, flagged, blocked and safe, with shares."""
    return risk.risk_impact(risk_items_of(spark, root))


RISK_IMPACT_SQL = RISK_ITEMS_SQL + """
, t AS (SELECT count(*) AS total,
               count(*) FILTER (WHERE return_risk <> 'Low') AS flagged,
               count(*) FILTER (WHERE return_risk = 'High') AS blocked FROM items)
SELECT total::BIGINT AS total, flagged::BIGINT AS flagged, blocked::BIGINT AS blocked,
       (total - flagged)::BIGINT AS safe,
       CASE WHEN total = 0 THEN NULL ELSE flagged / total END::DOUBLE AS flagged_share,
       CASE WHEN total = 0 THEN NULL ELSE blocked / total END::DOUBLE AS blocked_share,
       CASE WHEN total = 0 THEN NULL ELSE (total - flagged) / total END::DOUBLE AS safe_share
FROM t
"""


def risk_browse(spark: SparkSession, root: str, tier: str = "All") -> DataFrame:
    """First 200 scorings of a risk tier with the match count."""
    return risk.risk_browse(risk_items_of(spark, root), tier)


RISK_BROWSE_SQL = RISK_ITEMS_SQL + """
SELECT *, (SELECT count(*) FROM items)::BIGINT AS matches FROM items ORDER BY score_id LIMIT 200
"""


def model_version_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each model version on its labelled scorings, to compare releases."""
    return pred.accuracy_by_model_version(scored(spark, root, "model_version"))


MODEL_VERSION_ACCURACY_SQL = SCORED_SQL + """
SELECT m.model_version, count(*)::BIGINT AS labelled,
       count(*) FILTER (WHERE correct)::BIGINT AS correct,
       (count(*) FILTER (WHERE correct) / count(*))::DOUBLE AS accuracy,
       avg(p)::DOUBLE AS mean_confidence
FROM labelled JOIN model_scores m USING (score_id)
GROUP BY m.model_version ORDER BY accuracy DESC, m.model_version
"""

"""Dashboard figures kept current by adding new rows to stored totals.

A run aggregates the rows that no earlier run has counted and appends the sums and
the ids of these rows under its own name. It counts once it is entered in the list
of finished runs, which is its last step: what a failed run left behind is never
read, and repeating it counts nothing twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.functions.calendar import utc_week_monday
from vitrine.functions.dimensions import bounded_broadcast
from vitrine.functions.tiers import return_risk
from vitrine.operators import predictions as pred
from vitrine.operators import trends
from vitrine.plans.scoring import SCORED_SQL
from vitrine.session import run_folder
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.tables import read_table

KEYS = ["source", "week_date", "true_label", "predicted_label", "return_risk"]
SUMS = ["n", "confidence_sum", "timed", "scan_ms_sum"]


def countable_rows(scores: DataFrame, scans: DataFrame, classes: DataFrame) -> DataFrame:
    """Scorings and scans with the columns that are added up; copies of a row count once."""
    scorings = pred.score_predictions(scores, classes, "scored_at").select(
        F.lit("scoring").alias("source"), F.col("score_id").alias("id"), utc_week_monday(F.col("scored_at")).alias("week_date"),
        "true_label", "predicted_label", return_risk(F.col("p")).alias("return_risk"), F.round("p", 4).alias("confidence"),
        F.lit(None).cast("double").alias("scan_time_ms"))
    scanned = scans.select(
        F.lit("scan").alias("source"), F.col("scan_id").alias("id"), utc_week_monday(F.col("scanned_at")).alias("week_date"),
        "true_label", "predicted_label", F.lit(None).cast("string").alias("return_risk"), "confidence", "scan_time_ms")
    return scorings.unionByName(scanned).distinct()


def _finished(store: Warehouse, name: str) -> DataFrame:
    """The rows that finished runs appended to a table."""
    runs = store.read("finished_runs").select("run")
    return store.read(name).join(bounded_broadcast(runs), "run", "left_semi")


def add_to_totals(store: Warehouse, rows: DataFrame) -> None:
    """Add those of ``countable_rows`` to the stored totals that are not in them yet.

    Ids are stored by week, and only those of weeks that the rows belong to are read.
    """
    run = uuid.uuid4().hex
    if store.exists("finished_runs"):
        weeks = [r[0] for r in rows.select("week_date").distinct().collect()]
        counted = _finished(store, "counted_ids").where(F.col("week_date").isin(weeks))
        rows = rows.join(counted, ["source", "week_date", "id"], "left_anti")
    new = store.append(f"new_rows/{run}", rows)
    sums = new.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("confidence"), F.lit(0.0)).alias("confidence_sum"),
        F.count("scan_time_ms").alias("timed"), F.coalesce(F.sum("scan_time_ms"), F.lit(0.0)).alias("scan_ms_sum"))
    store.append("sums", sums.withColumn("run", F.lit(run)))
    store.append("counted_ids", new.select("source", "week_date", "id", F.lit(run).alias("run")), ("week_date",))
    now = dt.datetime.now(dt.timezone.utc)
    store.append("finished_runs", store.spark.createDataFrame([(run, now)], "run string, finished_at timestamp"))


def stored_totals(store: Warehouse) -> DataFrame:
    """The totals of all finished runs."""
    return _finished(store, "sums").groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])


def figures(totals: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's headline, confusion, risk and trend tables, from the totals alone."""
    scorings = totals.where("source = 'scoring'")
    correct = pred.correct_flag(F.col("predicted_label"), F.col("true_label"))
    pairs = scorings.groupBy("true_label", "predicted_label").agg(F.sum("n").alias("n")).withColumn("correct", correct)
    weekly = (totals.where("source = 'scan'").groupBy("week_date", F.col("predicted_label").alias("category"))
              .agg(F.sum("n").alias("count")))
    return {"prediction_kpis": pred.prediction_kpis(pairs), "confusion_counts": pred.confusion_counts(pairs),
            "risk_tiers": scorings.groupBy("return_risk").agg(F.sum("n").alias("n")), "trend_log": trends.trend_log(weekly),
            "scan_times": totals.where("source = 'scan'").agg(
                F.sum("n").alias("items"), F.try_divide(F.sum("scan_ms_sum"), F.sum("timed")).alias("avg_scan_ms"))}


def dashboard_incremental_refresh(spark: SparkSession, root: str, store: Warehouse | None = None) -> DataFrame:
    """Take new scorings and scans into the stored totals and refresh the figures made from them.

    ``store`` holds the totals between runs, by default a new one. The tables may hold
    old rows as well.
    """
    store = store or Warehouse(spark, run_folder(spark, "totals"))
    add_to_totals(store, countable_rows(
        read_table(spark, root, "model_scores", "score_id", "item_id", "true_label", "probs", "scored_at"),
        read_table(spark, root, "scan_log"), read_table(spark, root, "class_names")))
    totals = store.replace("totals", stored_totals(store))
    for name, table in figures(totals).items():
        store.replace(f"figures/{name}", table)
    return totals


DASHBOARD_TOTALS_SQL = SCORED_SQL + """,
rows AS (
  SELECT 'scoring' AS source, scored_at AS event_at, s.true_label, s.predicted_label,
         CASE WHEN isnan(p) THEN 'High' WHEN p >= 0.85 THEN 'Low' WHEN p >= 0.50 THEN 'Medium' ELSE 'High' END
           AS return_risk,
         CASE WHEN isnan(p) THEN p ELSE round(p::DECIMAL(38, 12), 4)::DOUBLE END AS confidence, NULL AS ms
  FROM scored s JOIN model_scores m USING (score_id)
  UNION ALL
  SELECT 'scan', scanned_at, true_label, predicted_label, NULL, confidence, scan_time_ms
  FROM (SELECT DISTINCT ON (scan_id) * FROM scan_log))
SELECT source, date_trunc('week', timezone('UTC', event_at))::DATE AS week_date, true_label, predicted_label,
       return_risk,
       count(*)::BIGINT AS n, coalesce(sum(confidence), 0)::DOUBLE AS confidence_sum, count(ms)::BIGINT AS timed,
       coalesce(sum(ms), 0)::DOUBLE AS scan_ms_sum
FROM rows GROUP BY ALL
"""

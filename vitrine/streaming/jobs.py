"""Streaming jobs: feed ingest, distinct scans, scan figures, weekly demand, risk flags, conflicting scans.

By default each function starts one ``availableNow`` run over the files that
have arrived, waits for it and returns None; calling it again later resumes
from the checkpoint and processes only new files. With ``every`` (for example
"1 minute") the query keeps running on that processing-time trigger and its
handle is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.dimensions import bounded_broadcast
from vitrine.functions.tiers import return_risk
from vitrine.functions.vectors import top_position, top_value
from vitrine.schemas import MODEL_SCORES_SCHEMA, SCAN_EVENTS_SCHEMA
from vitrine.sources.feed import stream_feed_folder
from vitrine.streaming.conflicts import alert_writer
from vitrine.streaming.epochs import epoch_writer

# Hour windows of scan figures and the event-time bound for late scans.
KPI_WINDOW = "1 hour"
LATE_BOUND = "14 days"


def _run(writer, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def ingest_feed_stream(spark: SparkSession, path_glob: str, bronze_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       every: str | None = None) -> StreamingQuery | None:
    """Append newly arrived feed CSV files to the bronze parquet table, each file once."""
    rows = stream_feed_folder(spark, path_glob, max_files_per_trigger)
    return _run(rows.writeStream.format("parquet").option("path", bronze_path)
                .outputMode("append"), checkpoint, every)


def read_scan_stream(spark: SparkSession, path_glob: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan-log files arriving under ``path_glob`` as a stream with the declared schema."""
    reader = spark.readStream.schema(SCAN_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path_glob)


def distinct_scan_stream(scans: DataFrame, resend_bound: str | None = None) -> DataFrame:
    """One row per scan_id.

    Without ``resend_bound`` every scan_id stays in the state store (exact,
    state grows with distinct scans; use the RocksDB provider at scale). With
    it, copies are matched only within that much arrival time and rows whose
    received_at falls behind the watermark are dropped.
    """
    if resend_bound is None:
        return scans.dropDuplicates(["scan_id"])
    return scans.withWatermark("received_at", resend_bound).dropDuplicatesWithinWatermark(["scan_id"])


def append_distinct_scans(spark: SparkSession, path_glob: str, table_path: str,
                          checkpoint: str, resend_bound: str | None = None,
                          every: str | None = None) -> StreamingQuery | None:
    """Append each newly arrived scan once to the clean scan table (late scans kept)."""
    scans = distinct_scan_stream(read_scan_stream(spark, path_glob), resend_bound)
    return _run(scans.writeStream.format("parquet").option("path", table_path)
                .outputMode("append"), checkpoint, every)


def hourly_scan_figures(scans: DataFrame) -> DataFrame:
    """Scan figures per hour of event time and predicted class, 14-day late bound."""
    bounded = (scans.withWatermark("scanned_at", LATE_BOUND)
               .dropDuplicatesWithinWatermark(["scan_id"]))
    correct = F.col("true_label").isNotNull() & (F.col("predicted_label") == F.col("true_label"))
    return (bounded.groupBy(F.window("scanned_at", KPI_WINDOW).alias("w"), "predicted_label")
            .agg(F.count(F.lit(1)).alias("items"), F.count("true_label").alias("labelled"),
                 F.count(F.when(correct, 1)).alias("correct"),
                 F.avg("scan_time_ms").alias("avg_scan_ms"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "predicted_label", "items", "labelled", "correct", "avg_scan_ms"))


def update_scan_figures(spark: SparkSession, path_glob: str, result_path: str,
                        checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Run the hourly figures in update mode; changed groups go to per-epoch folders."""
    figures = hourly_scan_figures(read_scan_stream(spark, path_glob))
    return _run(figures.writeStream.outputMode("update")
                .foreachBatch(epoch_writer(result_path)), checkpoint, every)


def weekly_demand(scans: DataFrame) -> DataFrame:
    """Distinct scans per 7-day window starting Monday 00:00 UTC and predicted class.

    1970-01-01 was a Thursday, so weeks start 4 days after the epoch. No
    event-time bound: complete results keep every late scan.
    """
    weeks = F.window("scanned_at", "7 days", "7 days", "4 days")
    return (distinct_scan_stream(scans).groupBy(weeks.alias("w"),
                                                F.col("predicted_label").alias("category"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("week_start"), F.col("w.end").alias("week_end"),
                    "category", "count"))


def refresh_weekly_demand(spark: SparkSession, path_glob: str, result_path: str,
                          checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Run the weekly counts in complete mode; each epoch writes the full result."""
    counts = weekly_demand(read_scan_stream(spark, path_glob))
    return _run(counts.writeStream.outputMode("complete")
                .foreachBatch(epoch_writer(result_path)), checkpoint, every)


def risk_flags(scores: DataFrame, classes: DataFrame) -> DataFrame:
    """High- and Medium-risk scorings with their top class and rounded confidence."""
    names = bounded_broadcast(classes.select(F.col("class_id").alias("_class"),
                                             F.col("class_name").alias("predicted_label")))
    p = top_value(F.col("probs"))
    scored = scores.select("score_id", "item_id", "scored_at",
                           top_position(F.col("probs")).alias("_class"), p.alias("_p"))
    flagged = scored.withColumn("return_risk", return_risk(F.col("_p"))).where(
        F.col("return_risk") != "Low")
    return flagged.join(names, "_class", "left").select(
        "score_id", "item_id", "predicted_label", F.round(F.col("_p"), 4).alias("confidence"),
        "return_risk", "scored_at")


def flag_risky_scorings(spark: SparkSession, path_glob: str, classes: DataFrame,
                        review_path: str, checkpoint: str,
                        every: str | None = None) -> StreamingQuery | None:
    """Append newly arrived High/Medium-risk scorings to the review table, each once."""
    scores = spark.readStream.schema(MODEL_SCORES_SCHEMA).parquet(path_glob)
    return _run(risk_flags(scores, classes).writeStream.format("parquet")
                .option("path", review_path).outputMode("append"), checkpoint, every)


def alert_conflicting_scans(spark: SparkSession, path_glob: str, alert_path: str, checkpoint: str,
                            every: str | None = None) -> StreamingQuery | None:
    """Write an alert for each scan that contradicts one of the hour before, each once, in per-epoch folders."""
    writer = alert_writer(alert_path, f"{checkpoint}/recent_scans")
    scans = read_scan_stream(spark, path_glob).select("scan_id", "item_id", "predicted_label", "scanned_at")
    return _run(scans.writeStream.foreachBatch(writer), checkpoint, every)

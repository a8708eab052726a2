"""Warehouse scan-log analytics.

The log may hold re-sent copies of a scan (same scan_id, identical columns), so
every measure first keeps one row per scan_id. Because copies are identical,
``distinct()`` over the columns a measure needs (scan_id always among them) is
the same as one row per scan_id, and it plans as a hash aggregation combined
map-side; ``dropDuplicates`` on scan_id alone would carry string columns
through a sort-based aggregation instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vitrine.functions.calendar import utc_week_monday
from vitrine.functions.rounding import percent_half_even, percent_half_up
from vitrine.functions.tiers import confidence_tier
from vitrine.operators.risk import equal_width_histogram

# Relative standard deviation of the distinct-item sketch (HyperLogLog++).
DISTINCT_ITEMS_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most n / accuracy ranks.
QUANTILE_ACCURACY = 10_000


def distinct_scans(scan_log: DataFrame) -> DataFrame:
    """One row per scan_id (copies of a scan are identical in every column)."""
    return scan_log.distinct()


def _is_correct():
    return F.col("predicted_label") == F.col("true_label")


def _scan_measures():
    return [F.count(F.lit(1)).alias("items"),
            F.count(F.col("true_label")).alias("labelled"),
            F.count(F.when(F.col("true_label").isNotNull() & _is_correct(), 1)).alias("correct"),
            F.avg("scan_time_ms").alias("avg_scan_ms")]


def _with_accuracy(df: DataFrame) -> DataFrame:
    return df.withColumn("accuracy", F.try_divide(F.col("correct"), F.col("labelled")).cast("double"))


def scan_kpis(scans: DataFrame) -> DataFrame:
    """Items, labelled, correct, accuracy and mean scan time over distinct scans."""
    return _with_accuracy(scans.agg(*_scan_measures())).select(
        "items", "labelled", "correct", "accuracy", "avg_scan_ms")


def scan_batch_kpis(scans: DataFrame) -> DataFrame:
    """The same measures per scan_batch_id, with the first and last scan time."""
    per = scans.groupBy("scan_batch_id").agg(*_scan_measures(),
                                             F.min("scanned_at").alias("first_scan_at"),
                                             F.max("scanned_at").alias("last_scan_at"))
    return _with_accuracy(per).select("scan_batch_id", "items", "labelled", "correct", "accuracy",
                                      "avg_scan_ms", "first_scan_at", "last_scan_at")


def scan_category_accuracy(scans: DataFrame) -> DataFrame:
    """Accuracy % (half to even, 1 place) per true category, weakest first."""
    per = (scans.where(F.col("true_label").isNotNull())
           .groupBy(F.col("true_label").alias("category"))
           .agg(F.count(F.when(_is_correct(), 1)).alias("correct"),
                F.count(F.lit(1)).alias("total")))
    return (per.withColumn("accuracy", percent_half_even(F.col("correct"), F.col("total"), 1))
            .orderBy("accuracy", "category"))


def accuracy_by_tier(scans: DataFrame) -> DataFrame:
    """Share of correct labelled scans (%, half up, 2 places) per confidence tier."""
    per = (scans.where(F.col("true_label").isNotNull())
           .groupBy(confidence_tier(F.col("confidence")).alias("tier"))
           .agg(F.count(F.lit(1)).alias("count"),
                F.count(F.when(_is_correct(), 1)).alias("hits")))
    return (per.select("tier", "count",
                       percent_half_up(F.col("hits"), F.col("count"), 2).alias("accuracy_pct"))
            .orderBy(F.col("count").desc(), F.col("tier")))


def scan_time_histogram(scans: DataFrame, bins: int = 15) -> DataFrame:
    """Model time per scan in ``bins`` equal-width bins over [min, max]."""
    return equal_width_histogram(scans.select("scan_time_ms"), "scan_time_ms", bins).orderBy("bin")


def scan_throughput(scans: DataFrame) -> DataFrame:
    """Mean ms per item, items per second and per hour; no rounding."""
    mean = scans.agg(F.avg("scan_time_ms").alias("avg_scan_ms"))
    per_second = F.try_divide(F.lit(1000.0), F.col("avg_scan_ms"))
    return mean.select("avg_scan_ms", per_second.alias("items_per_second"),
                       (per_second * 3600).alias("items_per_hour"))


def scan_time_quantiles(scans: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90, p99 of scan time per predicted class and overall.

    One ``rollup`` pass: a quantile sketch per class plus the grand total (the
    row whose predicted_label is null). Each value is an observed value within
    n / accuracy ranks of the target rank.
    """
    timed = scans.where(F.col("scan_time_ms").isNotNull())
    q = F.percentile_approx("scan_time_ms", [0.5, 0.9, 0.99], accuracy)
    out = timed.rollup("predicted_label").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("predicted_label", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_items(scans: DataFrame, rsd: float = DISTINCT_ITEMS_RSD) -> DataFrame:
    """Estimated distinct products and exact distinct scans per (UTC Monday week, class).

    The product count is a mergeable HyperLogLog++ sketch, so a product holding
    a large share of all scans costs no more than any other.
    """
    weekly = scans.withColumn("week", utc_week_monday(F.col("scanned_at")))
    return weekly.groupBy("week", "predicted_label").agg(
        F.approx_count_distinct("item_id", rsd).alias("distinct_items"),
        F.count(F.lit(1)).alias("scans"))


def arrival_delay(scans: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per UTC day of scanning: scans, scans arriving later than the bound, their share,
    and the mean and maximum delay between scanned_at and received_at in seconds."""
    delay = (F.unix_micros("received_at") - F.unix_micros("scanned_at")) / F.lit(1e6)
    days = scans.select(F.date_from_unix_date(
        F.floor(F.unix_micros("scanned_at") / F.lit(86_400_000_000)).cast("int")).alias("scan_date"),
        delay.alias("delay_s"))
    per = days.groupBy("scan_date").agg(
        F.count(F.lit(1)).alias("scans"),
        F.count(F.when(F.col("delay_s") > late_after_seconds, 1)).alias("late_scans"),
        F.avg("delay_s").alias("mean_delay_s"), F.max("delay_s").alias("max_delay_s"))
    return (per.withColumn("late_share", (F.col("late_scans") / F.col("scans")).cast("double"))
            .select("scan_date", "scans", "late_scans", "late_share", "mean_delay_s", "max_delay_s")
            .orderBy("scan_date"))


def run_outliers(runs: DataFrame, k: float = 3.0) -> DataFrame:
    """Runs whose accuracy or mean scan time lies far from the other runs of their week.

    Far is more than ``k`` times the median absolute deviation from the week's
    median. ``runs`` comes from ``scan_batch_kpis``; a run belongs to the Monday of
    its first scan.
    """
    measures = {"accuracy": "accuracy", "avg_scan_ms": "scan_ms"}
    weekly = runs.withColumn("week_date", utc_week_monday(F.col("first_scan_at")))
    medians = weekly.groupBy("week_date").agg(*[F.median(m).alias(f"{n}_median") for m, n in measures.items()])
    weekly = weekly.join(medians, "week_date")
    away = {m: F.abs(F.col(m) - F.col(f"{n}_median")) for m, n in measures.items()}
    spreads = weekly.groupBy("week_date").agg(*[F.median(away[m]).alias(f"{n}_mad") for m, n in measures.items()])
    found = weekly.join(spreads, "week_date")
    for m, n in measures.items():
        far = away[m] > k * F.col(f"{n}_mad") + 1e-9
        found = found.withColumn(f"{n}_outlier", F.coalesce(far, F.lit(False)))
    return found.where("accuracy_outlier OR scan_ms_outlier").select(
        "scan_batch_id", "week_date", "items", "accuracy", "accuracy_median", "accuracy_mad", "accuracy_outlier",
        "avg_scan_ms", "scan_ms_median", "scan_ms_mad", "scan_ms_outlier")

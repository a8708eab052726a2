"""Result tables behind the dashboard's overview, scanner, trend and returns tabs.

The shared inputs (scored predictions, distinct scans, silver items) are read
once and cached. Scorings are counted once by true and predicted label, and scans
by week and class; most tables come from these few rows. All are written under
one run folder as concurrent Spark jobs, as they are small. The job returns an
index of the written tables with their row counts.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.operators import medallion as feed_ops
from vitrine.operators import predictions as pred
from vitrine.operators import risk, scans as scan_ops, trends
from vitrine.plans.scans import distinct_scans
from vitrine.plans.scoring import scored
from vitrine.session import run_folder
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.tables import read_table

# Tab tables written at the same time (each write is a separate Spark job).
CONCURRENT_WRITES = 4


# The scan log is shown from its latest scan on, with so many rows.
SHOWN_SCANS = 200


def tab_tables(scored_rows: DataFrame, scan_rows: DataFrame, silver: DataFrame, pairs: DataFrame,
               weekly: DataFrame, class_names: list[str]) -> dict[str, dict[str, DataFrame]]:
    """The tables of each tab, as DataFrames over the shared inputs and their counts."""
    items = risk.risk_items(scored_rows)
    trend = trends.trend_log(weekly)
    latest = trends.latest_week_summary(trend)
    rates = risk.risk_error_rate(items)
    run_at = dt.datetime.now(dt.timezone.utc)
    return {
        "overview": {
            "prediction_kpis": pred.prediction_kpis(pairs),
            "per_class_accuracy": pred.per_class_accuracy(pairs),
            "confusion_counts": pred.confusion_counts(pairs),
            "confusion_normalised": pred.confusion_normalised(pred.confusion_counts(pairs)),
            "prediction_distribution": pred.prediction_distribution(pairs),
            "top_misclassified_pairs": pred.top_misclassified_pairs(pairs),
            "label_choices": pred.label_choices(pairs),
            "prediction_explorer": pred.prediction_explorer(scored_rows),
            "category_summary": feed_ops.summarize_categories(silver, run_at),
        },
        "scanner": {
            "scan_kpis": scan_ops.scan_kpis(scan_rows),
            "scan_category_accuracy": scan_ops.scan_category_accuracy(scan_rows),
            "scan_time_histogram": scan_ops.scan_time_histogram(scan_rows),
            "scan_throughput": scan_ops.scan_throughput(scan_rows),
            "latest_scans": scan_rows.orderBy(F.desc("scanned_at"), F.desc("scan_id")).limit(SHOWN_SCANS),
        },
        "trend": {
            "trend_log": trend,
            "latest_week_summary": latest,
            "weekly_pivot": trends.weekly_pivot(scan_rows, class_names),
            "weeks_tracked": trends.weeks_tracked(scan_rows),
            "hottest_and_sharpest": trends.hottest_and_sharpest(latest),
            "rising_falling": trends.rising_falling(latest),
        },
        "returns": {
            "risk_tier_distribution": risk.risk_tier_distribution(items),
            "risk_error_rate": rates,
            "risk_lift": risk.risk_lift(rates),
            "risk_impact": risk.risk_impact(items),
            "confidence_histogram": risk.confidence_histogram(items),
            "risk_browse": risk.risk_browse(items),
        },
    }


def dashboard_tables(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every tab's tables over one cached shared input; index of what was written."""
    scored_rows = scored(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    scan_rows = distinct_scans(spark, root, "scan_batch_id", "true_label", "predicted_label",
                               "confidence", "scan_time_ms", "scanned_at"
                               ).persist(StorageLevel.MEMORY_AND_DISK)
    silver = feed_ops.clean_feed(read_table(spark, root, "feed_rows"), dt.datetime.now(dt.timezone.utc))
    names = pred.class_names_in_order(read_table(spark, root, "class_names"))
    warehouse = Warehouse(spark, run_folder(spark, "dashboard"))
    pairs = warehouse.replace("counts/pairs", pred.pair_counts(scored_rows))
    weekly = warehouse.replace("counts/weeks", trends.weekly_counts(scan_rows))
    tables = tab_tables(scored_rows, scan_rows, silver, pairs, weekly, names)
    jobs = [(tab, name, df) for tab, of_tab in tables.items() for name, df in of_tab.items()]

    def refresh(job):
        tab, name, df = job
        written = warehouse.replace(f"{tab}/{name}", df)
        return tab, name, warehouse.path(f"{tab}/{name}"), written.count()

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        index = list(pool.map(refresh, jobs))
    scored_rows.unpersist()
    scan_rows.unpersist()
    return spark.createDataFrame(index, "tab string, table_name string, path string, rows long")

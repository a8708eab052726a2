import tracemalloc

import numpy as np
import pandas as pd
import pytest

from comparisons import assert_same_rows, data_dir
from vitrine.plans import dashboard, medallion, scans, scoring


@pytest.fixture
def spread(spark):
    """Shuffled rows stay in several tasks, as those of large tables do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _random_vectors(spark, n):
    values = np.random.default_rng(1).normal(size=(n, 8))
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "id long, vec array<float>")


def test_scanner_and_returns_runs(spark, sf001):
    from vitrine.plans import runs
    scan = runs.scan_batch_append(spark, sf001)
    assert scan.select("scan_batch_id").distinct().count() == 1
    assert_same_rows(scan.select("item_no", "score_id", "true_label", "predicted_label",
                                 "confidence", "correct"), sf001, runs.SCAN_BATCH_DRAW_SQL)
    assert_same_rows(runs.returns_risk_run(spark, sf001), sf001, runs.RETURNS_RISK_RUN_SQL)


CLASS_NAMES = ["Blouse", "Jacket", "Skirt", "Hoodie", "Boot", "Loafer", "Scarf", "Backpack", "Shorts", "Cardigan"]
DASHBOARD_SQL = {
    "prediction_kpis": scoring.PREDICTION_KPIS_SQL, "per_class_accuracy": scoring.PER_CLASS_ACCURACY_SQL,
    "confusion_counts": scoring.CONFUSION_COUNTS_SQL, "confusion_normalised": scoring.CONFUSION_NORMALISED_SQL,
    "prediction_distribution": scoring.PREDICTION_DISTRIBUTION_SQL,
    "top_misclassified_pairs": scoring.TOP_MISCLASSIFIED_PAIRS_SQL, "label_choices": scoring.LABEL_CHOICES_SQL,
    "prediction_explorer": scoring.PREDICTION_EXPLORER_SQL, "category_summary": medallion.GOLD_SUMMARY_SQL,
    "scan_kpis": scans.SCAN_KPIS_SQL, "scan_category_accuracy": scans.SCAN_CATEGORY_ACCURACY_SQL,
    "scan_time_histogram": scans.SCAN_TIME_HISTOGRAM_SQL, "scan_throughput": scans.SCAN_THROUGHPUT_SQL,
    "latest_scans": """SELECT DISTINCT scan_id, scan_batch_id, true_label, predicted_label, confidence, scan_time_ms,
                       scanned_at FROM scan_log ORDER BY scanned_at DESC, scan_id DESC LIMIT 200""",
    "trend_log": scans.TREND_LOG_SQL, "latest_week_summary": scans.LATEST_WEEK_SUMMARY_SQL,
    "weekly_pivot": scans.weekly_pivot_sql(CLASS_NAMES), "weeks_tracked": scans.WEEKS_TRACKED_SQL,
    "hottest_and_sharpest": scans.HOTTEST_AND_SHARPEST_SQL, "rising_falling": scans.RISING_FALLING_SQL,
    "risk_tier_distribution": scoring.RISK_TIER_DISTRIBUTION_SQL, "risk_error_rate": scoring.RISK_ERROR_RATE_SQL,
    "risk_lift": scoring.RISK_LIFT_SQL, "risk_impact": scoring.RISK_IMPACT_SQL,
    "confidence_histogram": scoring.CONFIDENCE_HISTOGRAM_SQL, "risk_browse": scoring.RISK_BROWSE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_tables_match_sql(spark, folder):
    root = data_dir(folder)
    index = dashboard.dashboard_tables(spark, root).collect()
    assert {r.tab for r in index} == {"overview", "scanner", "trend", "returns"}
    assert {r.table_name for r in index} == set(DASHBOARD_SQL)
    for r in index:
        table = spark.read.parquet(r.path)
        assert table.count() == r.rows, r.table_name
        assert_same_rows(table.drop("gold_processed_at"), root, DASHBOARD_SQL[r.table_name])

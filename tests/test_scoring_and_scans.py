import pytest
from pyspark.sql import functions as F

from comparisons import assert_same_rows, data_dir
from vitrine.plans import scans, scoring

CLASS_NAMES = ["Blouse", "Jacket", "Skirt", "Hoodie", "Boot", "Loafer", "Scarf", "Backpack",
               "Shorts", "Cardigan"]

CASES = [
    (scoring.argmax_scoring, scoring.ARGMAX_SCORING_SQL, False),
    (scoring.top3_classes, scoring.TOP3_CLASSES_SQL, False),
    (scoring.prediction_kpis, scoring.PREDICTION_KPIS_SQL, False),
    (scoring.per_class_accuracy, scoring.PER_CLASS_ACCURACY_SQL, True),
    (scoring.confusion_counts, scoring.CONFUSION_COUNTS_SQL, False),
    (scoring.confusion_normalised, scoring.CONFUSION_NORMALISED_SQL, False),
    (scoring.confusion_wide, scoring.confusion_wide_sql(CLASS_NAMES), False),
    (scoring.prediction_distribution, scoring.PREDICTION_DISTRIBUTION_SQL, True),
    (scoring.top_misclassified_pairs, scoring.TOP_MISCLASSIFIED_PAIRS_SQL, True),
    (scoring.prediction_explorer, scoring.PREDICTION_EXPLORER_SQL, True),
    (scoring.label_choices, scoring.LABEL_CHOICES_SQL, False),
    (scoring.evaluation_report, scoring.EVALUATION_REPORT_SQL, False),
    (scoring.risk_items_of, scoring.RISK_ITEMS_QUERY_SQL, False),
    (scoring.risk_tier_distribution, scoring.RISK_TIER_DISTRIBUTION_SQL, True),
    (scoring.risk_error_rate, scoring.RISK_ERROR_RATE_SQL, True),
    (scoring.risk_lift, scoring.RISK_LIFT_SQL, False),
    (scoring.confidence_histogram, scoring.CONFIDENCE_HISTOGRAM_SQL, True),
    (scoring.risk_impact, scoring.RISK_IMPACT_SQL, False),
    (scoring.risk_browse, scoring.RISK_BROWSE_SQL, True),
    (scans.scan_kpis, scans.SCAN_KPIS_SQL, False),
    (scans.scan_batch_kpis, scans.SCAN_BATCH_KPIS_SQL, False),
    (scans.scan_category_accuracy, scans.SCAN_CATEGORY_ACCURACY_SQL, True),
    (scans.accuracy_by_tier, scans.ACCURACY_BY_TIER_SQL, True),
    (scans.scan_time_histogram, scans.SCAN_TIME_HISTOGRAM_SQL, True),
    (scans.scan_throughput, scans.SCAN_THROUGHPUT_SQL, False),
    (scans.trend, scans.TREND_LOG_SQL, True),
    (scans.latest_week_summary, scans.LATEST_WEEK_SUMMARY_SQL, True),
    (scans.weekly_pivot, scans.weekly_pivot_sql(CLASS_NAMES), True),
    (scans.weeks_tracked, scans.WEEKS_TRACKED_SQL, False),
    (scans.hottest_and_sharpest, scans.HOTTEST_AND_SHARPEST_SQL, False),
    (scans.rising_falling, scans.RISING_FALLING_SQL, True),
    (scans.csv_export_round_trip, scans.TREND_LOG_SQL, False),
    (scoring.model_version_accuracy, scoring.MODEL_VERSION_ACCURACY_SQL, True),
    (scans.scan_arrival_delay, scans.SCAN_ARRIVAL_DELAY_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, ordered):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), root, sql, ordered=ordered)


def test_risk_shares_and_counts(spark, sf001):
    dist = scoring.risk_tier_distribution(spark, sf001).collect()
    assert [r.return_risk for r in dist] == ["High", "Medium", "Low"]
    assert abs(sum(r.share for r in dist) - 1) < 1e-9
    hist = scoring.confidence_histogram(spark, sf001)
    labelled = scoring.scored(spark, sf001).where("true_label is not null").count()
    assert hist.agg(F.sum("n")).first()[0] == labelled


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.predicted_label: r for r in scans.scan_time_quantiles(spark, sf001).collect()}
    values = scans.distinct_scans(spark, sf001, "predicted_label", "scan_time_ms") \
        .where("scan_time_ms is not null").collect()
    groups = {}
    for r in values:
        groups.setdefault(r.predicted_label, []).append(r.scan_time_ms)
        groups.setdefault(None, []).append(r.scan_time_ms)
    assert set(got) == set(groups)
    for key, xs in groups.items():
        xs.sort()
        n = len(xs)
        assert got[key].n == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (key, q, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_items_within_bound(spark, sf001):
    from comparisons import oracle_rows
    got = {(r.week, r.predicted_label): r for r in scans.approx_distinct_items(spark, sf001).collect()}
    _, exact = oracle_rows(sf001, scans.SCANS_SQL + """
        SELECT week_date, predicted_label, count(DISTINCT item_id), count(*) FROM scans GROUP BY ALL""")
    assert len(got) == len(exact)
    for week, label, items, n in exact:
        r = got[(week, label)]
        assert r.scans == n
        assert abs(r.distinct_items - items) <= max(0.05 * items, 2 if items < 40 else 0)


def test_fixture_loader(spark, tmp_path):
    import json
    from vitrine.sources.fixtures import load_fixture
    (tmp_path / "rows.json").write_text(json.dumps([{"zip": 10001, "fare": 2.5}, {"zip": 7}]))
    (tmp_path / "rows.csv").write_text("zip,fare\n10001,2.5\n7,\n")
    rows = load_fixture(spark, str(tmp_path / "rows.json")).orderBy("zip").collect()
    assert [(r.zip, r.fare) for r in rows] == [(7, None), (10001, 2.5)]
    text = load_fixture(spark, str(tmp_path / "rows.csv"))
    assert dict(text.dtypes) == {"zip": "string", "fare": "string"}
    with pytest.raises(ValueError):
        load_fixture(spark, str(tmp_path / "rows.txt"))


def test_explorer_and_browser_filters(spark, sf001):
    wrong_boots = scoring.prediction_explorer(spark, sf001, label="Boot", mode="Wrong only")
    assert_same_rows(wrong_boots, sf001, scoring.SCORED_SQL + """
        SELECT score_id, item_id, true_label, predicted_label, p AS confidence, correct,
               (SELECT count(*) FROM labelled WHERE true_label = 'Boot' AND NOT correct)::BIGINT
                 AS matches
        FROM labelled WHERE true_label = 'Boot' AND NOT correct ORDER BY score_id LIMIT 200""",
                     ordered=True)
    medium = scoring.risk_browse(spark, sf001, tier="Medium")
    assert_same_rows(medium, sf001, scoring.RISK_ITEMS_SQL + """
        SELECT *, (SELECT count(*) FROM items WHERE return_risk = 'Medium')::BIGINT AS matches
        FROM items WHERE return_risk = 'Medium' ORDER BY score_id LIMIT 200""", ordered=True)
    with pytest.raises(ValueError):
        scoring.prediction_explorer(spark, sf001, mode="Sometimes")

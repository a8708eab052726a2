from pyspark.sql import functions as F

from comparisons import assert_same_rows
from vitrine.plans import medallion as plan


def test_silver_matches_sql(spark, sf001):
    df = plan.silver_refresh(spark, sf001)
    assert df.columns == ["item_id", "category", "confidence_score", "image_url",
                          "confidence_tier", "processed_at"]
    assert df.select(F.countDistinct("processed_at")).first()[0] == 1
    assert_same_rows(df.drop("processed_at"), sf001, plan.SILVER_ITEMS_SQL)


def test_gold_matches_sql_in_order(spark, sf001):
    df = plan.gold_refresh(spark, sf001)
    assert_same_rows(df.drop("gold_processed_at"), sf001, plan.GOLD_SUMMARY_SQL, ordered=True)
    bad = df.where(F.col("high_confidence_count") + F.col("medium_confidence_count")
                   + F.col("low_confidence_count") != F.col("total_items")).count()
    assert bad == 0


def test_gold_on_odd_rows(spark, odd):
    df = plan.category_summary(spark, odd)
    assert_same_rows(df.drop("gold_processed_at"), odd, plan.GOLD_SUMMARY_SQL)


def test_silver_rules_on_literal_rows(spark):
    from vitrine.operators.medallion import clean_feed
    rows = [(1, "  Mesh Blouse\t", 0.79996, "u1"), (2, " ", float("nan"), "u2"),
            (3, "Boot", None, "u3"), (4, None, 0.9, "u4"), (5, "x", 0.79996, None),
            (6, "É", 0.5, "u6")]
    df = spark.createDataFrame(rows, "unit_id long, category string, "
                               "category_confidence double, image_url string")
    got = {r.item_id: r for r in clean_feed(df, F.current_timestamp()).collect()}
    assert set(got) == {1, 2, 3, 6}
    assert got[1].category == "mesh blouse\t" and got[1].confidence_score == 0.8
    assert got[1].confidence_tier == "medium"
    assert got[2].category == "" and got[2].confidence_tier == "high"
    assert got[3].confidence_tier == "low" and got[3].confidence_score is None
    assert got[6].category == "é" and got[6].confidence_tier == "medium"


def test_feed_validation(spark, sf001):
    df = plan.feed_validation(spark, sf001)
    assert_same_rows(df, sf001, plan.FEED_VALIDATION_SQL)
    silver = plan.silver_rows(spark, sf001).count()
    dropped = df.where(F.col("reason").isin("null_image_url", "null_category")).count()
    total = spark.read.parquet(f"{sf001}/feed_rows.parquet").count()
    assert silver + dropped == total


def test_url_features_and_codes(spark, odd):
    assert_same_rows(plan.url_id_features(spark, odd), odd, plan.URL_ID_FEATURES_SQL)
    codes = plan.label_encoding(spark, odd)
    assert_same_rows(codes, odd, plan.LABEL_ENCODING_SQL)

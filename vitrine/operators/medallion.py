"""Bronze -> silver -> gold cleaning and summaries of the item feed.

* silver: rename, normalise the category, round the confidence, assign a tier;
* gold: one row per category with counts, confidence statistics and tier shares;
* quarantine: rows silver drops or whose confidence is unusable, with a reason;
* features and label codes the classifiers use;
* latest judgment per item, for upserting newly arrived files into silver.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from vitrine.functions.rounding import mean_half_up, percent_half_up
from vitrine.functions.tiers import confidence_tier
from vitrine.operators.numbering import number_in_order


def _run_time(processed_at: dt.datetime | Column) -> Column:
    return processed_at if isinstance(processed_at, Column) else F.lit(processed_at).cast("timestamp")


def clean_feed(bronze: DataFrame, processed_at: dt.datetime | Column,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows from bronze feed rows.

    Rows without image URL or category are dropped; blank categories stay. The
    category is lower-cased after trimming U+0020 blanks only (tabs stay). The
    tier is taken from the unrounded confidence, the stored score is rounded
    half up to 4 places; null scores are tier 'low', NaN scores tier 'high'.
    Raw columns named in ``keep`` are carried along unchanged.
    """
    conf = F.col("category_confidence")
    return (bronze
            .where(F.col("image_url").isNotNull() & F.col("category").isNotNull())
            .select(F.col("unit_id").alias("item_id"),
                    F.lower(F.trim(F.col("category"))).alias("category"),
                    F.round(conf, 4).alias("confidence_score"),
                    F.col("image_url"),
                    confidence_tier(conf).alias("confidence_tier"),
                    _run_time(processed_at).alias("processed_at"),
                    *keep))


def summarize_categories(silver: DataFrame, processed_at: dt.datetime | Column) -> DataFrame:
    """Gold rows: per category counts, rounded confidence statistics and tier counts.

    One pass with partial aggregation; the output is ordered by total_items
    descending, then category. Scores carry 4 decimals, so the mean is summed
    exactly in integer units of 0.0001 (independent of summation order) and
    then rounded half up; a NaN score makes the mean NaN.
    """
    score = F.col("confidence_score")
    tier = F.col("confidence_tier")
    finite = score.isNotNull() & ~F.isnan(score)
    units = F.when(finite, F.round(score * 10000).cast("long"))
    counted = (silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum(units).alias("_units"), F.count(units).alias("_finite"),
        F.max(F.isnan(score).cast("int")).alias("_nan"),
        F.round(F.min(score), 4).alias("min_confidence"),
        F.round(F.max(score), 4).alias("max_confidence"),
        F.count(F.when(tier == "high", 1)).alias("high_confidence_count"),
        F.count(F.when(tier == "medium", 1)).alias("medium_confidence_count"),
        F.count(F.when(tier == "low", 1)).alias("low_confidence_count"),
    ))
    mean = F.when(F.col("_nan") == 1, F.lit(float("nan"))).otherwise(
        mean_half_up(F.col("_units"), F.col("_finite"), 4))
    return (counted
            .select("category", "total_items", mean.alias("avg_confidence"), "min_confidence",
                    "max_confidence", "high_confidence_count", "medium_confidence_count",
                    "low_confidence_count")
            .withColumn("high_confidence_pct",
                        percent_half_up(F.col("high_confidence_count"), F.col("total_items"), 2))
            .withColumn("gold_processed_at", _run_time(processed_at))
            .orderBy(F.col("total_items").desc(), F.col("category").asc()))


def quarantine_feed(bronze: DataFrame) -> DataFrame:
    """Rows failing a check, each once with its first failing reason."""
    conf = F.col("category_confidence")
    reason = (F.when(F.col("image_url").isNull(), F.lit("null_image_url"))
              .when(F.col("category").isNull(), F.lit("null_category"))
              .when(conf.isNull(), F.lit("null_confidence"))
              .when(F.isnan(conf), F.lit("nan_confidence"))
              .when((conf < 0) | (conf > 1), F.lit("confidence_out_of_range")))
    return (bronze
            .select("unit_id", "source_file", reason.alias("reason"), "category",
                    conf.alias("raw_confidence"), "image_url")
            .where(F.col("reason").isNotNull()))


def add_url_id_features(silver: DataFrame) -> DataFrame:
    """Add URL length (code points), literal 's3' flag and non-negative id remainders."""
    url = F.col("image_url")
    return (silver
            .withColumn("url_length", F.char_length(url))
            .withColumn("has_s3", F.when(F.instr(url, "s3") > 0, 1).otherwise(0))
            .withColumn("id_mod_10", F.pmod(F.col("item_id"), F.lit(10)).cast("long"))
            .withColumn("id_mod_100", F.pmod(F.col("item_id"), F.lit(100)).cast("long")))


def url_id_features(silver: DataFrame) -> DataFrame:
    """URL length, literal 's3' flag and id remainders of each silver row."""
    return add_url_id_features(silver).select(
        "item_id", "confidence_score", "confidence_tier", "url_length", "has_s3",
        "id_mod_10", "id_mod_100")


def label_codes(silver: DataFrame) -> DataFrame:
    """Alphabetical (code-point order) 0-based codes of categories and tiers."""
    def distinct(encoder: str, column: str) -> DataFrame:
        values = silver.select(F.lit(encoder).alias("encoder"), F.col(column).alias("value"))
        return values.where(F.col("value").isNotNull()).distinct()

    coded = [number_in_order(distinct(*names), "value", "code")
             for names in (("category", "category"), ("tier", "confidence_tier"))]
    return coded[0].unionByName(coded[1]).withColumn("code", F.col("code").cast("int"))


# Judgment times arrive as 'MM/dd/yyyy HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ssZ'; both are UTC.
# The offset is parsed explicitly so the session time zone plays no part.
def judgment_time(text: Column) -> Column:
    """Parse a raw judgment time in either format as UTC; null when unreadable."""
    us_style = F.try_to_timestamp(F.concat(text, F.lit(" +0000")),
                                  F.lit("MM/dd/yyyy HH:mm:ss Z"))
    iso_style = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.coalesce(us_style, iso_style)


def merge_priority(judged_at: Column, source_file: Column, score: Column,
                   written_at: Column) -> Column:
    """Sort key of a candidate silver row: larger wins.

    Latest judgment time (unreadable earliest), then greatest source file, then
    greatest score (null lowest, NaN highest), then the row written first, so
    that re-applying a file keeps the stored row.
    """
    return F.struct(
        F.coalesce(judged_at, F.lit(dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp")),
        F.coalesce(source_file, F.lit("")),
        F.when(score.isNull(), F.lit(0)).otherwise(F.lit(1)),
        F.coalesce(score, F.lit(0.0)),
        -F.unix_micros(written_at),
    )


def latest_per_item(candidates: DataFrame) -> DataFrame:
    """Keep the highest-priority row of each item_id.

    ``candidates`` carries silver columns plus ``_priority``. ``max_by`` keeps
    one struct per item with partial aggregation, so a heavily re-delivered
    item never gathers all its rows in one place.
    """
    cols = [c for c in candidates.columns if c != "_priority"]
    best = (candidates.groupBy("item_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != "item_id"]),
                          F.col("_priority")).alias("_row")))
    return best.select("item_id", *[F.col(f"_row.{c}").alias(c) for c in cols if c != "item_id"])


def category_drift(silver: DataFrame) -> DataFrame:
    """Share of each category per feed week against the week before that has rows.

    ``silver`` carries ``source_file``; its folder date is the week. A category
    that vanishes shows once with n = 0. ``drift`` is half the sum of the absolute
    changes of a week's shares. The first week has nothing to compare with.
    """
    folder = F.regexp_extract("source_file", r"feed_drop/(\d{4}-\d{2}-\d{2})/", 1)
    counts = (silver.withColumn("week_date", folder.try_cast("date")).where("week_date IS NOT NULL")
              .groupBy("week_date", "category").agg(F.count(F.lit(1)).alias("n")))
    # One row per week: small enough for an order over all of them.
    by_week = Window.orderBy("week_date")
    weeks = (counts.groupBy("week_date").agg(F.sum("n").alias("total"))
             .withColumn("next_week", F.lead("week_date").over(by_week))
             .withColumn("prev_total", F.lag("total").over(by_week)))
    carried = (counts.join(weeks, "week_date").where("next_week IS NOT NULL")
               .select(F.col("next_week").alias("week_date"), "category", F.lit(0).cast("long").alias("n"),
                       F.col("n").alias("before")))
    both = (counts.withColumn("before", F.lit(0).cast("long")).unionByName(carried)
            .groupBy("week_date", "category").agg(F.sum("n").alias("n"), F.sum("before").alias("before")))
    shares = both.join(weeks, "week_date").select(
        "week_date", "category", "n", (F.col("n") / F.col("total")).alias("share"),
        (F.col("before") / F.col("prev_total")).alias("prev_share"))
    change = F.col("share") - F.col("prev_share")
    return shares.withColumn("share_change", change).withColumn(
        "drift", F.sum(F.abs("share_change")).over(Window.partitionBy("week_date")) / 2)


# Unicode's White_Space characters; Python's \s also matches the separators U+001C to U+001F.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


@F.pandas_udf(StringType())
def one_spelling(text: pd.Series) -> pd.Series:
    """Composed Unicode form with single blanks and none at either end."""
    return text.map(lambda t: None if t is None else _WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", t)).strip(" "))


def category_spellings(silver: DataFrame) -> DataFrame:
    """Each category with the spelling that it shares with others that look the same, and the rows of both."""
    counts = silver.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    named = counts.select("category", one_spelling("category").alias("canonical_category"), "n")
    return named.withColumn("canonical_n", F.sum("n").over(Window.partitionBy("canonical_category")))

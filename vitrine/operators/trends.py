"""Weekly demand trend from distinct scans.

Counts per (UTC Monday week, predicted category) are a small aggregate (weeks ×
categories), so the change against the previous present week is a window over
that aggregate, partitioned by category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from vitrine.functions.calendar import utc_week_monday
from vitrine.functions.rounding import percent_change_half_even


def weekly_counts(scans: DataFrame) -> DataFrame:
    """(week_date, category, count) of distinct scans."""
    return (scans.groupBy(utc_week_monday(F.col("scanned_at")).alias("week_date"),
                          F.col("predicted_label").alias("category"))
            .agg(F.count(F.lit(1)).alias("count")))


def trend_log(counts: DataFrame) -> DataFrame:
    """Add prev_count (previous present week of the category) and wow_change %.

    The change is rounded half to even to 1 place; both are null in a
    category's first week. Ordered by category, then week.
    """
    prev = F.lag("count", 1).over(Window.partitionBy("category").orderBy("week_date"))
    with_prev = counts.withColumn("prev_count", prev.cast("double"))
    change = percent_change_half_even(F.col("count"), F.col("prev_count").cast("long"), 1)
    return (with_prev.withColumn("wow_change", change)
            .select("week_date", "category", F.col("count").cast("long").alias("count"),
                    "prev_count", "wow_change")
            .orderBy("category", "week_date"))


def latest_week_summary(trend: DataFrame) -> DataFrame:
    """Rows of the latest week, biggest rise first (nulls last), ties by category."""
    latest = trend.agg(F.max("week_date")).scalar()
    return (trend.where(F.col("week_date") == latest)
            .select("week_date", "category", "count", "wow_change")
            .orderBy(F.col("wow_change").desc_nulls_last(), F.col("category")))


def weekly_pivot(scans: DataFrame, class_names: list[str]) -> DataFrame:
    """Weeks × class-name count columns (class_id order), 0 where none."""
    wide = (scans.groupBy(utc_week_monday(F.col("scanned_at")).alias("week_date"))
            .pivot("predicted_label", class_names).count())
    return (wide.select("week_date", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c)
                                       for c in class_names])
            .orderBy("week_date"))


def weeks_tracked(scan_log: DataFrame) -> DataFrame:
    """Number of distinct weeks, first and latest week."""
    weeks = scan_log.select(utc_week_monday(F.col("scanned_at")).alias("w"))
    return weeks.agg(F.count_distinct("w").alias("weeks"), F.min("w").alias("first_week"),
                     F.max("w").alias("latest_week"))


def hottest_and_sharpest(latest: DataFrame) -> DataFrame:
    """Largest positive change and smallest negative change of the latest week.

    Ties go to the category first in ascending order; null changes are ignored.
    """
    change = F.col("wow_change")
    known = change.isNotNull()
    hot = F.min_by(F.struct("category", change.alias("c")),
                   F.when(known, F.struct(-change, F.col("category"))))
    cold = F.min_by(F.struct("category", change.alias("c")),
                    F.when(known, F.struct(change, F.col("category"))))
    picked = latest.agg(
        F.when(F.max(change) > 0, hot).alias("hot"),
        F.when(F.min(change) < 0, cold).alias("cold"))
    return picked.select(F.col("hot.category").alias("hottest_category"),
                         F.col("hot.c").alias("hottest_change"),
                         F.col("cold.category").alias("drop_category"),
                         F.col("cold.c").alias("drop_change"))


def rising_falling(latest: DataFrame) -> DataFrame:
    """Latest-week categories with a positive ('rising') or negative ('falling') change."""
    change = F.col("wow_change")
    moved = latest.where(change.isNotNull() & (change != 0))
    return (moved.select(F.when(change > 0, "rising").otherwise("falling").alias("direction"),
                         "category", "count", "wow_change")
            .orderBy(change.desc(), F.col("category")))


# A forecast continues the line through so many weeks.
TREND_WEEKS = 8


def _line_value(last_week: Column, first_tracked: Column, target: Column) -> tuple[Column, Column]:
    """Value at the week ``target`` of the straight line through the weeks up to ``last_week``, and its slope.

    Aggregates over one category's ``week_date`` and ``count``. Weeks without scans
    count 0 and so add nothing to the sums; only their number matters. All sums are
    whole numbers, divided once at the end. A single week gives a flat line.
    """
    n = F.least(F.lit(TREND_WEEKS), (F.date_diff(last_week, first_tracked) / 7 + 1).cast("long"))
    place = n - 1 - (F.date_diff(last_week, F.col("week_date")) / 7).cast("long")
    inside = F.when((place >= 0) & (F.col("week_date") <= last_week), F.col("count"))
    total, weighted = F.coalesce(F.sum(inside), F.lit(0)), F.coalesce(F.sum(inside * place), F.lit(0))
    n = F.max(n)
    spread = n * n * (n * n - 1)
    rise = 12 * weighted * n - 6 * n * (n - 1) * total                 # slope * spread
    ahead = F.max(F.date_diff(target, last_week) / 7).cast("long")
    value = F.try_divide(2 * n * (n * n - 1) * total + rise * (2 * ahead + n - 1), 2 * spread)
    return F.coalesce(value, total), F.coalesce(F.try_divide(rise, spread), F.lit(0.0))


def demand_forecast(counts: DataFrame, weeks_ahead: int = 4) -> DataFrame:
    """Scans of each category in the weeks to come, by a straight line through the last eight.

    ``counts`` has one row per ``week_date`` and ``category`` with scans. The latest week
    counts as complete; ``last_forecast`` is what the weeks before it would have
    foretold for it, null if there are none. Forecasts are never negative.
    """
    weeks = counts.agg(F.min("week_date").alias("first_tracked"), F.max("week_date").alias("last_week"))
    known = counts.join(F.broadcast(weeks)).select(
        "category", "week_date", "count", "first_tracked", "last_week", F.date_sub("last_week", 7).alias("week_before"),
        F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead))).alias("ahead"))
    known = known.withColumn("target", F.date_add("last_week", F.col("ahead") * 7))
    last = F.col("last_week")
    forecast, slope = _line_value(last, F.col("first_tracked"), F.col("target"))
    trial, _ = _line_value(F.col("week_before"), F.col("first_tracked"), last)
    has_before = F.max("week_before") >= F.max("first_tracked")

    def rounded(value: Column) -> Column:
        return F.round(value.cast("double"), 3)

    return known.groupBy("category", F.col("target").alias("week_date")).agg(
        rounded(F.greatest(forecast, F.lit(0.0))).alias("forecast"), rounded(slope).alias("trend"),
        F.coalesce(F.sum(F.when(F.col("week_date") == last, F.col("count"))), F.lit(0)).alias("last_count"),
        F.when(has_before, rounded(F.greatest(trial, F.lit(0.0)))).alias("last_forecast"))

"""How items and categories developed: versions with validity periods, and weekly snapshots.

An item's judgments and withdrawals form a timeline; each judgment is valid until
the next event. Timelines hold one judgment and one withdrawal for each second at
most, however often an item is delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from vitrine.functions.calendar import utc_week_monday
from vitrine.operators.medallion import judgment_time

_WEEK = dt.timedelta(days=7)
VERSION_COLUMNS = ["category", "confidence_score", "image_url", "confidence_tier"]


def _same_version() -> Column:
    """Whether a version starts as the item's previous one ends, with the same values."""
    timeline = Window.partitionBy("item_id").orderBy("valid_from")
    same = F.lag("valid_to").over(timeline) == F.col("valid_from")
    for name in VERSION_COLUMNS:
        same = same & F.lag(name).over(timeline).eqNullSafe(F.col(name))
    return F.coalesce(same, F.lit(False))


def item_versions(silver: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Every version of each item with the time from which and up to which it was valid.

    ``silver`` carries ``last_judgment_at`` and ``source_file``; ``withdrawals`` has
    ``unit_id`` and ``withdrawn_at``. Undated judgments come before all others and
    have a null ``valid_from``; ``valid_to`` is null while a version is valid. Of
    judgments at one time the one of the greatest file, then values, counts. A version
    withdrawn at once is left out, one that only repeats the previous is merged
    with it.
    """
    version = F.struct(*VERSION_COLUMNS)
    greatest = F.struct("source_file", F.col("confidence_score").isNotNull(), "confidence_score", "category",
                        "image_url", "confidence_tier")
    judged = (silver.groupBy("item_id", judgment_time(F.col("last_judgment_at")).alias("at"))
              .agg(F.max_by(version, greatest).alias("version")))
    withdrawn = withdrawals.select(F.col("unit_id").alias("item_id"), F.col("withdrawn_at").alias("at")).distinct()
    events = judged.unionByName(withdrawn, allowMissingColumns=True)
    timeline = Window.partitionBy("item_id").orderBy(F.col("at").asc_nulls_first(), F.col("version").isNull())
    versions = (events.withColumn("valid_to", F.lead("at").over(timeline))
                .where(F.col("version").isNotNull() & F.coalesce(F.col("at") != F.col("valid_to"), F.lit(True)))
                .select("item_id", "version.*", F.col("at").alias("valid_from"), "valid_to"))
    by_start = Window.partitionBy("item_id").orderBy("valid_from")
    runs = versions.withColumn("starts", (~_same_version()).cast("int")).withColumn(
        "run", F.sum("starts").over(by_start))
    ends = Window.partitionBy("item_id", "run").orderBy("valid_from").rowsBetween(0, Window.unboundedFollowing)
    return runs.withColumn("valid_to", F.last("valid_to").over(ends)).where("starts = 1").drop("starts", "run")


def _first_snapshot(at: Column) -> Column:
    """The first Monday, 00:00 UTC, that is not before a time."""
    return utc_week_monday(at + F.expr("INTERVAL 7 DAYS") - F.expr("INTERVAL 1 MICROSECOND"))


def weekly_summaries(versions: DataFrame) -> DataFrame:
    """Items and confidence per category at 00:00 UTC of every Monday, from ``item_versions``.

    Each version counts from the first Monday of its validity to the last; instead of
    listing it once a week, it is added at the former and taken away after the latter,
    and the changes are summed up over time.
    """
    first, last = versions.select(F.explode(F.array("valid_from", "valid_to")).alias("at")).agg(
        _first_snapshot(F.min("at")), _first_snapshot(F.max("at"))).first()
    weeks = [] if first is None else [first + k * _WEEK for k in range((last - first) // _WEEK + 1)]
    calendar = F.array(*[F.lit(w) for w in weeks]).cast("array<date>")
    score = F.col("confidence_score")
    number = score.isNotNull() & ~F.isnan(score)
    # Scores have four decimals, so that they are added as whole numbers and leave no rest behind.
    figures = {"total_items": F.lit(1), "units": F.when(number, F.round(score * 10_000)).otherwise(0),
               "numbers": number.cast("int"), "not_numbers": F.coalesce(F.isnan(score), F.lit(False)).cast("int"),
               "high": (F.col("confidence_tier") == "high").cast("int")}
    enters = F.coalesce(_first_snapshot(F.col("valid_from")), F.lit(first).cast("date"))
    changes = versions.select("category", *[f.cast("long").alias(n) for n, f in figures.items()], F.explode(F.array(
        F.struct(enters.alias("week_date"), F.lit(1).alias("sign")),
        F.struct(_first_snapshot(F.col("valid_to")).alias("week_date"), F.lit(-1).alias("sign")))).alias("c"))
    changes = changes.where("c.week_date IS NOT NULL").groupBy("category", "c.week_date").agg(
        *[F.sum(F.col(n) * F.col("c.sign")).alias(n) for n in figures])
    every = changes.select("category").distinct().select("category", F.explode(calendar).alias("week_date"))
    so_far = Window.partitionBy("category").orderBy("week_date")
    totals = every.join(changes, ["category", "week_date"], "left").select(
        "category", "week_date", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in figures])
    before = F.lag("total_items").over(so_far)
    mean = F.when(F.col("not_numbers") > 0, float("nan")).otherwise(
        F.try_divide(F.col("units"), F.col("numbers") * 10_000))
    return totals.withColumn("total_change", F.col("total_items") - before).where("total_items > 0").select(
        "week_date", "category", "total_items", mean.alias("avg_confidence"),
        (F.col("high") * 100 / F.col("total_items")).alias("high_confidence_pct"), "total_change")

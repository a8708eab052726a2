"""Finding scorings and scans that staff should look at again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from vitrine.functions.calendar import utc_day
from vitrine.functions.dimensions import bounded_broadcast
from vitrine.operators.calibration import usable

# Shares and probabilities that differ by less count as equal.
TOLERANCE = 1e-9


def safe_thresholds(scored: DataFrame, max_errors: float = 0.02) -> DataFrame:
    """The lowest confidence of each model version from which on few predictions are wrong.

    ``scored`` carries ``model_version`` and ``probs``. Scorings of equal confidence pass
    together, so that they are counted by confidence first; a threshold is safe if at
    most ``max_errors`` of all scorings from it on are wrong. Versions without a safe
    one, or without labelled scorings, have a null threshold and pass nothing.
    """
    counts = F.col("true_label").isNotNull() & usable(F.col("probs"))
    by_confidence = scored.groupBy("model_version", F.when(counts, F.col("p")).alias("confidence")).agg(
        F.count_if(counts).alias("n"), F.count_if(counts & ~F.col("correct")).alias("errors"))
    from_here = Window.partitionBy("model_version").orderBy(F.col("confidence").desc_nulls_last())
    sums = by_confidence.withColumn("passed", F.sum("n").over(from_here)).withColumn("wrong", F.sum("errors").over(from_here))
    safe = F.col("confidence").isNotNull() & (F.col("wrong") <= (max_errors + TOLERANCE) * F.col("passed"))
    lowest = F.min_by(F.struct("confidence", "passed", "wrong"), F.when(safe, F.col("confidence")))
    return sums.groupBy("model_version").agg(F.sum("n").alias("labelled"), lowest.alias("t")).select(
        "model_version", "labelled", F.col("t.confidence").alias("threshold"),
        F.coalesce("t.passed", F.lit(0)).alias("passed"), F.coalesce("t.wrong", F.lit(0)).alias("wrong"),
        F.try_divide(F.coalesce("t.passed", F.lit(0)), "labelled").cast("double").alias("passed_share"))


def likely_label_errors(scores: DataFrame, class_names: list[str]) -> DataFrame:
    """Scorings whose known label is probably wrong, with the label that the model suggests.

    A class is suggested if its probability is at least what is usual, in the same model
    version, for scorings that belong to it; of several, the most probable one.
    """
    names = F.array(*[F.lit(n) for n in class_names])
    known = scores.where(usable(F.col("probs"))).withColumn(
        "label", F.array_position(names, F.col("true_label")) - 1).where("label >= 0")
    own = F.get("probs", F.col("label").cast("int")).cast("double")
    usual = known.groupBy("model_version").agg(F.array(*[
        F.avg(F.when(F.col("label") == k, own)) for k in range(len(class_names))]).alias("usual")).withColumnRenamed(
        "model_version", "_version")
    judged = known.join(bounded_broadcast(usual), F.col("model_version").eqNullSafe(F.col("_version")))
    ranked = F.transform("probs", lambda p, k: F.when(
        p.cast("double") >= F.get("usual", k) - TOLERANCE,
        F.struct(p.cast("double").alias("p"), (k == F.col("label")).alias("own"), (-k).alias("last"))))
    suggested = judged.withColumn("best", F.array_max(ranked)).where(~F.col("best.own"))
    return suggested.select("score_id", "item_id", "model_version", "true_label",
                            F.get(names, -F.col("best.last")).alias("suggested_label"), own.alias("label_prob"),
                            F.col("best.p").alias("suggested_prob"))


def latest_earlier_scoring(scans: DataFrame, scorings: DataFrame) -> DataFrame:
    """Each scan (``scan_id``, ``item_id``, ``scanned_at``) with the item's latest ``scoring`` not after it.

    ``scorings`` has ``item_id`` and a struct ``scoring`` that begins with ``scored_at`` and
    ``score_id``. Both are matched day by day, so that a product with a large share of all
    scans is spread over as many tasks as there are days; the last scoring of the
    days before is carried into each.
    """
    scored = scorings.withColumn("day", utc_day(F.col("scoring.scored_at")))
    scanned = scans.withColumn("day", utc_day(F.col("scanned_at")))
    last = scored.select("item_id", "day", "scoring").unionByName(
        scanned.select("item_id", "day").distinct(), allowMissingColumns=True).groupBy("item_id", "day").agg(
        F.max("scoring").alias("scoring"))
    earlier = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("scoring", F.max("scoring").over(earlier)).where("scoring IS NOT NULL")
    events = scanned.unionByName(scored, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    time = F.coalesce("scanned_at", "scoring.scored_at")
    until = Window.partitionBy("item_id", "day").orderBy(time, F.col("scan_id").isNotNull()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("scoring", F.max("scoring").over(until)).where("scan_id IS NOT NULL").drop("day")

"""Prediction-log analytics over model class probabilities.

Each scoring holds a probability per class in class_id order. Its prediction is
the class of the largest probability (ties to the lowest class_id), named by the
class dimension, which is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from vitrine.functions.dimensions import bounded_broadcast
from vitrine.functions.vectors import top_position, top_value

def class_dimension(classes: DataFrame) -> DataFrame:
    """(predicted_class_id, predicted_label), broadcast when small."""
    return bounded_broadcast(classes.select(F.col("class_id").alias("predicted_class_id"),
                                            F.col("class_name").alias("predicted_label")))


def class_names_in_order(classes: DataFrame) -> list[str]:
    """Class names in class_id order, one column each in wide results."""
    return [r[0] for r in classes.orderBy("class_id").select("class_name").collect()]


def correct_flag(predicted: Column, true: Column) -> Column:
    """predicted equals true exactly; null when true is null."""
    return F.when(true.isNotNull(), predicted.eqNullSafe(true))


def score_predictions(scores: DataFrame, classes: DataFrame, *keep: str) -> DataFrame:
    """Scorings with predicted_class_id, predicted_label, p (top probability), correct and columns to keep."""
    top = scores.select("score_id", "item_id", "true_label", *keep,
                        top_position(F.col("probs")).alias("predicted_class_id"),
                        top_value(F.col("probs")).alias("p"))
    named = top.join(class_dimension(classes), "predicted_class_id", "left")
    return named.withColumn("correct", correct_flag(F.col("predicted_label"), F.col("true_label")))


def labelled(scored: DataFrame) -> DataFrame:
    """Scorings whose true label is known."""
    return scored.where(F.col("true_label").isNotNull())


def argmax_scoring(scored: DataFrame) -> DataFrame:
    """Top class id, name, its probability as confidence, and correctness per scoring."""
    return scored.select("score_id", "item_id", "predicted_class_id", "predicted_label",
                         F.col("p").alias("confidence"), "correct")


def pair_counts(scored: DataFrame) -> DataFrame:
    """Scorings per true and predicted label (``n``), known labels or not.

    The figures below take these few rows in place of the scorings, with the same result.
    """
    return scored.groupBy("true_label", "predicted_label", "correct").agg(F.count(F.lit(1)).alias("n"))


def _count(rows: DataFrame, condition: Column | None = None) -> Column:
    """How many scorings there are, or meet a condition; a row of ``pair_counts`` stands for ``n``."""
    if "n" not in rows.columns:
        return F.count(F.lit(1) if condition is None else F.when(condition, 1))
    return F.coalesce(F.sum(F.col("n") if condition is None else F.when(condition, F.col("n"))), F.lit(0))


def prediction_kpis(scored: DataFrame) -> DataFrame:
    """Labelled scorings, correct, wrong and accuracy, in one row."""
    kpis = labelled(scored).agg(_count(scored).alias("total"), _count(scored, F.col("correct")).alias("correct"))
    return kpis.select("total", "correct", (F.col("total") - F.col("correct")).alias("wrong"),
                       F.try_divide(F.col("correct"), F.col("total")).cast("double").alias("accuracy"))


def per_class_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy per true label, weakest first."""
    per = (labelled(scored).groupBy("true_label")
           .agg(_count(scored).alias("total"), _count(scored, F.col("correct")).alias("correct")))
    return (per.withColumn("accuracy", (F.col("correct") / F.col("total")).cast("double"))
            .orderBy("accuracy", "true_label"))


def _pair_counts(scored: DataFrame) -> DataFrame:
    return labelled(scored).groupBy("true_label", "predicted_label").agg(_count(scored).alias("n"))


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Long confusion matrix over L × L, L = distinct true labels, zero cells included.

    The grid is generated by exploding the sorted label set (one small array
    from an uncorrelated scalar subquery) on each true label, then left-joined
    with the pair counts; predictions outside L never match a cell.
    """
    rows = labelled(scored)
    label_set = rows.agg(F.sort_array(F.collect_set("true_label"))).scalar()
    grid = (rows.select("true_label").distinct()
            .select("true_label", F.explode(label_set).alias("predicted_label")))
    counts = _pair_counts(scored)
    return (grid.join(counts, ["true_label", "predicted_label"], "left")
            .select("true_label", "predicted_label",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def confusion_normalised(counts: DataFrame) -> DataFrame:
    """Each cell's share of its true label's cells; null when the row sums to 0."""
    row_total = F.sum("n").over(Window.partitionBy("true_label"))
    return counts.withColumn("share", F.try_divide(F.col("n"), row_total).cast("double"))


def confusion_wide(scored: DataFrame, class_names: list[str]) -> DataFrame:
    """One row per true label, one count column per class name (in the given order)."""
    wide = (labelled(scored).groupBy("true_label")
            .pivot("predicted_label", class_names).count())
    return wide.select("true_label", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c)
                                       for c in class_names])


def prediction_distribution(scored: DataFrame) -> DataFrame:
    """Rows per predicted class, most frequent first (every scoring counts)."""
    return (scored.where(F.col("predicted_label").isNotNull())
            .groupBy("predicted_label").agg(_count(scored).alias("n"))
            .orderBy(F.col("n").desc(), F.col("predicted_label")))


def top_misclassified_pairs(scored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent wrong (true, predicted) pairs with a display label."""
    wrong = labelled(scored).where(~F.col("correct"))
    pairs = wrong.groupBy("true_label", "predicted_label").agg(_count(scored).alias("n"))
    return (pairs.orderBy(F.col("n").desc(), F.col("true_label"), F.col("predicted_label"))
            .limit(n)
            .select("true_label", "predicted_label",
                    F.concat_ws(" → ", "true_label", "predicted_label").alias("pair"), "n"))


EXPLORER_MODES = ("All", "Correct only", "Wrong only")


def prediction_explorer(scored: DataFrame, label: str = "All", mode: str = "All",
                        rows: int = 200) -> DataFrame:
    """First ``rows`` matching labelled scorings by score_id, with the full match count."""
    if mode not in EXPLORER_MODES:
        raise ValueError(f"mode must be one of {EXPLORER_MODES}")
    match = labelled(scored)
    if label != "All":
        match = match.where(F.col("true_label") == F.lit(label))
    if mode == "Correct only":
        match = match.where(F.col("correct"))
    elif mode == "Wrong only":
        match = match.where(~F.col("correct"))
    total = match.agg(F.count(F.lit(1))).scalar()
    return (match.orderBy("score_id").limit(rows)
            .select("score_id", "item_id", "true_label", "predicted_label",
                    F.col("p").alias("confidence"), "correct", total.alias("matches")))


def label_choices(scores: DataFrame) -> DataFrame:
    """'All' at position 0, then the sorted distinct true labels from position 1."""
    labels = scores.where(F.col("true_label").isNotNull()).select(
        F.col("true_label").alias("label")).distinct()
    numbered = labels.select(F.row_number().over(Window.orderBy("label")).cast("int").alias("position"),
                             "label")
    first = labels.sparkSession.range(1).select(F.lit(0).alias("position"), F.lit("All").alias("label"))
    return first.unionByName(numbered)



def accuracy_by_model_version(scored: DataFrame) -> DataFrame:
    """Labelled scorings, correct and accuracy per model version, best first.

    ``scored`` carries ``model_version``.
    """
    per = (labelled(scored).groupBy("model_version")
           .agg(F.count(F.lit(1)).alias("labelled"),
                F.count(F.when(F.col("correct"), 1)).alias("correct"),
                F.avg("p").alias("mean_confidence")))
    return (per.withColumn("accuracy", (F.col("correct") / F.col("labelled")).cast("double"))
            .select("model_version", "labelled", "correct", "accuracy", "mean_confidence")
            .orderBy(F.col("accuracy").desc(), "model_version"))

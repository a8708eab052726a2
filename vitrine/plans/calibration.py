"""Learning and applying the temperatures that correct the image models' confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.functions.vectors import top_position, top_value
from vitrine.operators import calibration as ops
from vitrine.operators.predictions import class_dimension, class_names_in_order
from vitrine.session import run_folder
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.tables import read_table


def score_calibration_run(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every scoring's confidence before and after correction, with its model version's temperature.

    ``warehouse`` keeps ``temperatures`` for later scorings, with each version's
    labelled scorings and mean loss before and after. Versions without labels keep
    temperature 1. Scorings with a null or NaN among their probabilities are not
    learned from and get no corrected confidence.
    """
    warehouse = warehouse or Warehouse(spark, run_folder(spark, "calibration"))
    classes = read_table(spark, root, "class_names")
    names = F.array(*[F.lit(name) for name in class_names_in_order(classes)])
    scores = read_table(spark, root, "model_scores", "score_id", "model_version", "true_label", "probs")
    position = F.array_position(names, F.col("true_label")) - 1
    labelled = warehouse.replace("labelled_scorings", scores.where(ops.usable(F.col("probs")) & (position >= 0)).select(
        "model_version", position.cast("int").alias("label_position"), ops.log_probabilities(F.col("probs")).alias("logs")))
    temperatures = ops.fit_temperatures(labelled)
    before, after = (ops.loss(F.col("logs"), F.col("label_position"), t) for t in (F.lit(1.0), F.col("temperature")))
    warehouse.replace("temperatures", ops.with_temperatures(labelled, temperatures).groupBy(
        "model_version", "temperature").agg(F.count(F.lit(1)).alias("labelled"), F.avg(before).alias("loss_before"),
                                            F.avg(after).alias("loss_after")))
    top = scores.withColumn("predicted_class_id", top_position(F.col("probs")))
    named = ops.with_temperatures(top.join(class_dimension(classes), "predicted_class_id", "left"), temperatures)
    corrected = ops.calibrated_confidence(ops.log_probabilities(F.col("probs")), F.col("temperature"))
    return named.select("score_id", "model_version", "predicted_label", top_value(F.col("probs")).alias("confidence"),
                        "temperature", F.when(ops.usable(F.col("probs")), corrected).alias("calibrated_confidence"))

"""Per-micro-batch result folders for streaming aggregates.

A streaming aggregate in update mode emits the groups a micro-batch changed;
in complete mode it emits the whole result. Each emission is written to
``<path>/epoch=<batch id>``; a replayed batch rewrites its own folder, so the
output is idempotent. Readers take, per key, the row of the latest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def epoch_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch to its own epoch folder."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id:012d}")
    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of every key over all epochs written so far."""
    rows = spark.read.parquet(path)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("epoch").desc()))
    return rows.withColumn("_v", newest).where(F.col("_v") == 1).drop("_v", "epoch")


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The full result written by the latest epoch (complete-mode output)."""
    rows = spark.read.parquet(path)
    last = rows.agg(F.max("epoch")).scalar()
    return rows.where(F.col("epoch") == last).drop("epoch")

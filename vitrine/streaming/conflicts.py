"""Products that scanners gave different classes within an hour, found while scans stream in.

Each micro-batch is looked at together with the scans of the last 14 days, which are kept
beside the stream's progress in two folders in turn: a batch reads what the one before it
wrote, so that repeating it after a stop gives the same alerts. Older scans are forgotten
when a batch is written, and each row names the latest time read so far, so that the next
batch need not search for it.

Scans are compared per product and shift of six hours. Those of a shift's last hour also
visit the next one, whose scans they can contradict, so that a product with very many
scans is spread over as many tasks as it has shifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

SPAN = "INTERVAL 1 HOUR"
SHIFT_SECONDS = 6 * 3600
# Scans may arrive this much later than the latest one read.
LATE_BOUND = "INTERVAL 14 DAYS"

_SCAN = ["scan_id", "item_id", "predicted_label", "scanned_at"]


def contradicted(scans: DataFrame) -> DataFrame:
    """Add ``conflict``: whether the product got another class at the same time or up to an hour before.

    The latest scan with another class is the one before the product's class last
    changed, in order of time. The window reaches to the end of a scan's moment, so that
    all scans of a moment see a change among them.
    """
    def shift(at):
        return F.floor(F.unix_seconds(at) / SHIFT_SECONDS)

    at, label = F.col("scanned_at"), F.col("predicted_label")
    in_order = Window.partitionBy("item_id", "_shift").orderBy("scanned_at")
    changed = F.when(F.lag(label).over(in_order) != label, F.lag(at).over(in_order))
    other = F.last("_changed", ignorenulls=True).over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    judged = (scans.withColumn("_shift", F.explode(F.array_distinct(F.array(shift(at), shift(at + F.expr(SPAN))))))
              .withColumn("_changed", changed)
              .withColumn("conflict", F.coalesce(other >= at - F.expr(SPAN), F.lit(False))))
    return judged.where(F.col("_shift") == shift(at)).drop("_shift", "_changed")


def alert_writer(alert_path: str, recent_path: str):
    """A ``foreachBatch`` function that writes the alerts each micro-batch raises to its own epoch folder.

    Copies of a scan count once. A late scan can raise its own alert and those of scans
    already read. Scans without a product, label or time raise none.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        scans = batch.select(*_SCAN).dropna().withColumn("alerted_in", F.lit(None).cast("long"))
        kept = scans.withColumn("latest", F.col("scanned_at")).schema
        latest = scans.agg(F.max("scanned_at")).scalar()

        def needed(latest):
            return F.coalesce(F.col("scanned_at") >= latest - F.expr(LATE_BOUND) - F.expr(SPAN), F.lit(True))

        if epoch_id:
            recent = spark.read.schema(kept).parquet(f"{recent_path}/{(epoch_id - 1) % 2}")
            before = recent.select("latest").limit(1).scalar()
            in_time = F.coalesce(F.col("scanned_at") >= before - F.expr(LATE_BOUND), F.lit(True))
            scans = scans.where(in_time).unionByName(recent.where(needed(before)).drop("latest"))
            latest = F.greatest(latest, before)
        once = scans.groupBy(*_SCAN).agg(F.max("alerted_in").alias("alerted_in"))
        told = F.coalesce("alerted_in", F.when(F.col("conflict"), F.lit(epoch_id).cast("long")))
        seen = f"{recent_path}/{epoch_id % 2}"
        judged = contradicted(once).select(*_SCAN, told.alias("alerted_in"), latest.alias("latest"))
        new = F.col("alerted_in") == epoch_id
        judged.where(needed(F.col("latest")) | new).write.mode("overwrite").parquet(seen)
        alerts = spark.read.schema(kept).parquet(seen).where(new).select(*_SCAN)
        alerts.write.mode("overwrite").parquet(f"{alert_path}/epoch={epoch_id:012d}")
    return write

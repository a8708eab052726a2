"""Jobs that keep the past of the feed: item versions and the weekly category summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import history as ops
from vitrine.operators.medallion import clean_feed
from vitrine.session import run_folder
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.tables import read_table


def silver_history(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every judged version of each feed item with its validity period, as a table.

    The table ``silver_history`` is that of ``warehouse``, by default a new one.
    """
    warehouse = warehouse or Warehouse(spark, run_folder(spark, "silver-history"))
    silver = clean_feed(read_table(spark, root, "feed_rows"), dt.datetime.now(dt.timezone.utc),
                        keep=("last_judgment_at", "source_file"))
    return warehouse.replace("silver_history", ops.item_versions(silver, read_table(spark, root, "feed_withdrawals")))


def gold_history(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Each category's valid items and their confidence on every Monday, as a table beside the versions."""
    warehouse = warehouse or Warehouse(spark, run_folder(spark, "gold-history"))
    return warehouse.replace("gold_history", ops.weekly_summaries(silver_history(spark, root, warehouse)))

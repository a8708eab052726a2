"""Jobs over product texts taken from shops' sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import documents as ops
from vitrine.sources.tables import read_table


def host_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Share of each shop's texts that fail the quality rules, week by week."""
    return ops.weekly_failures(read_table(spark, root, "dated_documents", "source", "text", "arrived_at"))

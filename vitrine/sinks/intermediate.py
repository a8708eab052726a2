"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and return its rows.

    What is read back no longer depends on the plan behind it, so that it is
    computed once and survives the loss of executors.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

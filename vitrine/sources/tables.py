"""Reading the project's tables from a folder of parquet files.

A folder holds one ``<name>.parquet`` per table. Readers select only the
columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The table ``name`` under ``root``; only ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names, types and comments of a catalogue table (name bound as an identifier)."""
    return spark.sql("DESCRIBE TABLE IDENTIFIER(:name)", args={"name": name})


def preview(df: DataFrame, rows: int = 20, order_by: str | None = None) -> DataFrame:
    """The first ``rows`` rows; ordered by ``order_by`` when given so the preview is repeatable."""
    return (df.orderBy(order_by) if order_by else df).limit(rows)

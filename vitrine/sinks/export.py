"""CSV export of result logs, and reading an export back with its declared schema.

Exports have a header line and no index column; nulls are empty fields, empty
strings are "" and dates are yyyy-MM-dd. Doubles are written in their shortest
exact text, so reading an export back gives the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_WRITE_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    # Only an unquoted empty field is null; a quoted "" stays the empty string.
    "nullValue": "\u0000",
}


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of CSV files with header at ``path`` (replacing it)."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return path


def read_csv_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export (or any header CSV folder) with a declared schema."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV with every column as a string (no type inference)."""
    return spark.read.options(**_READ_OPTIONS).csv(path)

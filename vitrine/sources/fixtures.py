"""Loading small test fixtures by file suffix.

``.json``: one JSON array of objects (the whole file is one document);
``.csv``: header line, every column read as a string (no type inference).
Any other suffix is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.sinks.export import read_csv_strings


def load_fixture(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a ``.json`` or ``.csv`` fixture file."""
    if path.endswith(".json"):
        return spark.read.option("multiLine", "true").json(path)
    if path.endswith(".csv"):
        return read_csv_strings(spark, path)
    raise ValueError(f"unsupported fixture type: {path}")

"""The raw item-feed drop folder: CSV files with a header line.

Files are RFC 4180 CSV: fields may be quoted, quotes are doubled inside quoted
fields and quoted fields may span lines. An unquoted empty field is null and a
quoted empty field ("") is the empty string, so blank categories survive.
Leading and trailing blanks are data and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import FEED_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    # Only an unquoted empty field is null; a quoted "" stays the empty string.
    "nullValue": "\u0000",
}


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.csv`` file below ``folder`` as feed rows, with the declared schema."""
    return (spark.read.schema(FEED_SCHEMA).options(**_CSV_OPTIONS)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.csv")
            .csv(folder))


def stream_feed_folder(spark: SparkSession, path_glob: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed files arriving under ``path_glob`` (for example ``drop/*/*.csv``) as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA).options(**_CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path_glob)

"""Parquet tables under one shared root folder.

A table is the folder ``<root>/<name>``. The three write modes of the jobs map to
Spark save modes:

* create if absent -> write only when no table exists (``errorifexists``);
  an existing table keeps its rows;
* replace in full  -> a new folder if the table is registered, else ``mode("overwrite")``;
* append           -> ``mode("append")``.

A registered warehouse also names its tables in the session catalog, so that SQL
users can read them. Replacing a registered table writes the new rows beside the
old ones and then points the name to them in one step: a query sees the old table
or the new one, and one that has begun can finish. The old folder stays until its
owner removes it. Without a catalog, a folder is overwritten, and readers in the
meantime may see a part of it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def use_namespace(spark: SparkSession, catalog: str, database: str) -> None:
    """Make ``catalog``.``database`` current, creating the database if needed.

    Names travel as bound identifiers, never spliced into statement text.
    """
    spark.catalog.setCurrentCatalog(catalog)
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})
    spark.catalog.setCurrentDatabase(database)


class Warehouse:
    """Parquet tables stored under ``root``, optionally registered in the current database."""

    def __init__(self, spark: SparkSession, root: str, register: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register

    def path(self, name: str) -> str:
        """The folder of a table's rows; of a registered table that was replaced, the latest one."""
        location = self._location(name)
        return location if location and f"{self.root}/" in location else f"{self.root}/{name}"

    def _location(self, name: str) -> str | None:
        """Where the catalog says that a registered table lies."""
        if not self.register or not self.spark.catalog.tableExists(name):
            return None
        details = self.spark.sql("DESCRIBE FORMATTED IDENTIFIER(:name)", args={"name": name})
        return details.where("col_name = 'Location'").first().data_type

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def create_if_absent(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` unless it exists; return the table's rows.

        A folder that exists without a readable table (a write that failed
        part-way) is reported as an error instead of being read or skipped.
        """
        if not self.exists(name):
            df.write.mode("errorifexists").parquet(self.path(name))
        return self._registered(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` in full with ``df``; return the new rows."""
        if not self.register:
            df.write.mode("overwrite").parquet(self.path(name))
            return self.read(name)
        folder = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(folder)
        return self._registered(name, folder)

    def append(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Append ``df`` to table ``name`` (created by the first append)."""
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path(name))
        return self._registered(name)

    def _registered(self, name: str, folder: str | None = None) -> DataFrame:
        """The rows of a table, after pointing its registered name to ``folder`` or where it was."""
        if self.register:
            folder = folder or self.path(name)
            if self.spark.catalog.tableExists(name):
                self.spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", args={"name": name, "folder": folder})
                self.spark.catalog.refreshTable(name)
            else:
                self.spark.catalog.createTable(name, path=folder, source="parquet")
        return self.read(name)

"""Saved models side by side, with a log of which one is in use."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession, functions as F

from vitrine.sinks.warehouse import Warehouse

LOG = "models_in_use"


class ModelStore:
    """Models under the root of a warehouse. Replaced ones stay, so that a change can be taken back."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = Warehouse(spark, root)

    def save(self, model: PipelineModel) -> str:
        """Save a model as a new version, which is not in use yet, and return the version."""
        version = uuid.uuid4().hex[:12]
        model.save(self.path(version))
        return version

    def path(self, version: str) -> str:
        return self.tables.path(f"models/{version}")

    def use(self, version: str) -> None:
        """Put a saved version into use from now on."""
        now = dt.datetime.now(dt.timezone.utc)
        self.tables.append(LOG, self.spark.createDataFrame([(version, now)], "version string, since timestamp"))

    def in_use(self) -> str | None:
        """The version put into use last, or None for an empty store."""
        if not self.tables.exists(LOG):
            return None
        return self.tables.read(LOG).agg(F.max_by("version", "since")).first()[0]

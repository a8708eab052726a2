"""Temperature scaling: correcting how sure a model says it is.

Raising all class probabilities to the power 1/T and scaling them to sum up to 1
leaves the predicted class as it is, but spreads (T > 1) or sharpens (T < 1) the
confidence. For each model version the T is learned under which its known labels
are likeliest. The mean loss is convex in b = 1/T, so that a few passes of Newton's
method find it; a pass brings back two sums for each version, never the scorings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vitrine.functions.dimensions import bounded_broadcast

MIN_TEMPERATURE, MAX_TEMPERATURE = 0.05, 20.0
MIN_PROBABILITY = 1e-12
# Versions are settled when 1/T changes by less than this share.
PRECISION = 1e-5


def usable(probs: Column) -> Column:
    """Whether no probability is null or NaN."""
    return probs.isNotNull() & ~F.exists(probs, lambda p: p.isNull() | F.isnan(p))


def log_probabilities(probs: Column) -> Column:
    """Natural logarithms, with probabilities of at least 10^-12."""
    return F.transform(probs, lambda p: F.log(F.greatest(p.cast("double"), F.lit(MIN_PROBABILITY))))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def log_normaliser(logs: Column, b: Column) -> Column:
    """Logarithm of the sum of the probabilities' powers by ``b``, safe from underflow."""
    highest = F.array_max(logs)
    return b * highest + F.log(_total(F.transform(logs, lambda x: F.exp(b * (x - highest)))))


@dataclass
class _Search:
    """Where the best b of a version lies, and the value to try next."""

    b: float = 1.0
    low: float = 1 / MAX_TEMPERATURE
    high: float = 1 / MIN_TEMPERATURE
    settled: bool = False

    def learn(self, slope: float, curvature: float) -> None:
        """Narrow the range by the slope of the loss at ``b`` and step to where it should be flat."""
        at_end = self.b == (self.high if slope < 0 else self.low)
        if slope < 0:
            self.low = self.b
        else:
            self.high = self.b
        target = self.b - slope / curvature if curvature > 0 else math.inf * -slope if slope else self.b
        # A step out of the range goes to its end first, and halves the range after that.
        target = min(max(target, self.low), self.high)
        if target == self.b and slope and not at_end:
            target = math.sqrt(self.low * self.high)
        self.settled = at_end or abs(target - self.b) <= PRECISION * self.b
        self.b = target


def fit_temperatures(labelled: DataFrame) -> dict[str, float]:
    """The best temperature of each version, of rows with ``model_version``, ``logs`` and ``label_position``.

    ``labelled`` is read once in each pass and should be stored or cached.
    """
    spark = labelled.sparkSession
    searches = {r[0]: _Search() for r in labelled.select("model_version").distinct().collect()}
    while open_now := {v: s for v, s in searches.items() if not s.settled}:
        tried = _by_version(spark, {v: s.b for v, s in open_now.items()}, "b")
        rows = labelled.join(tried, F.col("model_version").eqNullSafe(F.col("_version")))
        logs, b = F.col("logs"), F.col("b")
        norm = log_normaliser(logs, b)
        rows = rows.withColumn("shares", F.transform(logs, lambda x: F.exp(b * x - norm)))
        mean = _total(F.zip_with("shares", logs, lambda q, x: q * x))
        square = _total(F.zip_with("shares", logs, lambda q, x: q * x * x))
        sums = rows.select("model_version", (mean - F.get(logs, "label_position")).alias("slope"),
                           (square - mean * mean).alias("curvature"))
        for version, slope, curvature in sums.groupBy("model_version").agg(F.avg("slope"), F.avg("curvature")).collect():
            searches[version].learn(slope, curvature)
    return {version: 1 / search.b for version, search in searches.items()}


def _by_version(spark: SparkSession, values: dict[str, float], name: str) -> DataFrame:
    return bounded_broadcast(spark.createDataFrame(list(values.items()), f"_version string, {name} double"))


def with_temperatures(scorings: DataFrame, temperatures: dict[str, float]) -> DataFrame:
    """Add each scoring's ``temperature``; versions that had no labels keep 1."""
    known = _by_version(scorings.sparkSession, temperatures, "temperature")
    joined = scorings.join(known, F.col("model_version").eqNullSafe(F.col("_version")), "left").drop("_version")
    return joined.withColumn("temperature", F.coalesce("temperature", F.lit(1.0)))


def loss(logs: Column, label_position: Column, temperature: Column) -> Column:
    """Minus the logarithm of the known label's probability at a temperature."""
    return log_normaliser(logs, 1 / temperature) - F.get(logs, label_position) / temperature


def calibrated_confidence(logs: Column, temperature: Column) -> Column:
    """The predicted class's probability at a temperature."""
    return F.exp(F.array_max(logs) / temperature - log_normaliser(logs, 1 / temperature))

"""Image classifier and image embeddings over prepared 28 × 28 grey images.

The classifier is Spark ML's multilayer perceptron (softmax output) over the
784 scaled pixels; convolution layers are not available in Spark ML. Training
holds out 10% of the training rows (seeded) for a validation accuracy and
stacks rows into blocks of 64 for the solver. Embeddings are a principal
component projection learned on the images.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from vitrine.functions.hashing import seeded_hash, unit_interval
from vitrine.operators.images import IMAGE_PIXELS

HIDDEN_UNITS = 64
MAX_ITER = 100
BLOCK_SIZE = 64
VALIDATION_SHARE = 0.1


@dataclass
class ImageModel:
    model: PipelineModel
    class_names: list[str]
    validation_accuracy: float | None

    def probabilities(self, prepared: DataFrame) -> DataFrame:
        """Adds ``probs`` (array<double> in class_id order) and ``predicted_class_id``."""
        out = self.model.transform(with_features(prepared))
        return (out.withColumn("probs", vector_to_array(F.col("probability")))
                .withColumn("predicted_class_id", F.col("prediction").cast("int"))
                .drop("features", "rawPrediction", "probability", "prediction"))


def with_features(prepared: DataFrame) -> DataFrame:
    """Add the ``features`` vector column from the prepared 0–1 ``image`` array."""
    return prepared.withColumn("features", array_to_vector(F.col("image")))


def fit_image_model(train: DataFrame, class_names: list[str], seed: int = 42) -> ImageModel:
    """Train on prepared images carrying ``class_id``; 10% are held out for validation."""
    rows = with_features(train).withColumn("label", F.col("class_id").cast("double"))
    held = unit_interval(seeded_hash(F.col("item_id"), seed)) < VALIDATION_SHARE
    # The solver makes one pass per iteration: keep the prepared rows in memory.
    fit_rows = rows.where(~held).persist(StorageLevel.MEMORY_AND_DISK)
    check_rows = rows.where(held)
    mlp = MultilayerPerceptronClassifier(
        layers=[IMAGE_PIXELS, HIDDEN_UNITS, len(class_names)], maxIter=MAX_ITER,
        blockSize=BLOCK_SIZE, seed=seed, featuresCol="features", labelCol="label")
    model = Pipeline(stages=[mlp]).fit(fit_rows)
    fit_rows.unpersist()
    scored = model.transform(check_rows)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return ImageModel(model, class_names, acc)


def fit_embedding(prepared: DataFrame, dims: int = 64) -> PipelineModel:
    """Principal components of the prepared images (a d × 784 projection)."""
    pca = PCA(k=dims, inputCol="features", outputCol="pca")
    rows = with_features(prepared).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    model = Pipeline(stages=[pca]).fit(rows)
    rows.unpersist()
    return model


def embed(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Add ``embedding`` (array<float>) by projecting each prepared image with the fitted model."""
    out = model.transform(with_features(prepared))
    return out.withColumn("embedding", vector_to_array(F.col("pca"), "float32")).drop("features", "pca")

"""Reading a folder of product image files as rows of grey pixels.

Spark's image source decodes the files (PNG, JPEG, ...) on the executors. Grey
images carry one byte per pixel; colour images (stored B, G, R[, A]) are turned
into grey with the ITU-R 601 luma weights. Files that cannot be decoded are
listed by ``undecodable_images``.

Spark counts the opening of a file as 4 MB of reading, so that a few small images fill
a partition and starting tasks costs more than decoding. Each task therefore reads
several such partitions, as long as every core has a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType

PARTITIONS_PER_TASK = 16
# Grey values are handed back in pieces of about this many, however many images a batch has.
PIECE_PIXELS = 1_000_000


@F.pandas_udf(ArrayType(IntegerType()))
def grey_pixels(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Grey values of decoded images, row by row, given their bytes and number of channels."""
    for data, channels in batches:
        out, held = [], 0
        for raw, n in zip(data, channels):
            values = np.frombuffer(raw, np.uint8).reshape(-1, n)
            out.append(values[:, 0] if n == 1 else np.floor(
                values[:, :3] @ np.array([0.114, 0.587, 0.299]) + 0.5).astype(int))
            held += len(values)
            if held >= PIECE_PIXELS:
                yield pd.Series(out)
                out, held = [], 0
        if out:
            yield pd.Series(out)


def _file_name(path: Column) -> Column:
    return F.url_decode(F.regexp_replace(F.regexp_extract(path, r"([^/]+)$", 1), r"\+", "%2B"))


def _images(spark: SparkSession, folder: str) -> DataFrame:
    found = spark.read.format("image").option("dropInvalid", "false").load(folder).select("image.*")
    tasks = found.rdd.getNumPartitions() // PARTITIONS_PER_TASK
    return found.coalesce(max(tasks, spark.sparkContext.defaultParallelism))


def read_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per decodable file: item_id, size and grey pixels.

    ``item_id`` is the file name without its extension where that is a number,
    otherwise null; ``filename`` is the whole name.
    """
    found = _images(spark, folder).where("height > 0").withColumn("filename", _file_name(F.col("origin")))
    item_id = F.regexp_replace("filename", r"\.[A-Za-z0-9]+$", "").try_cast("long")
    return found.select(item_id.alias("item_id"), "height", "width", F.lit(1).alias("channels"),
                        grey_pixels("data", "nChannels").alias("pixels"), "filename")


def undecodable_images(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the files that ``read_image_folder`` leaves out."""
    return _images(spark, folder).where("height <= 0").select(_file_name(F.col("origin")).alias("filename"))

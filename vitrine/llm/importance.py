"""Drawing documents that resemble a target collection, by hashed word features.

Runs of consecutive words are hashed into a fixed number of buckets. How much more
often a bucket occurs in the target than in the corpus is its gain; a document's
weight is the mean gain of its features. Adding Gumbel noise to the weights and
keeping the highest draws documents without replacement with odds that follow
their weights (importance resampling).

Features are hashed with CRC-32 many at a time: different features of equal length
form a matrix of bytes, and one table lookup per column brings all of them on by a
byte.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitrine.functions.dimensions import bounded_broadcast
from vitrine.llm.words import TextSlice, text_slices
from vitrine.sinks.intermediate import stored

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
# Longer features are too rare to fill a matrix and are hashed one by one.
MATRIX_BYTES = 64

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWERED = (_BYTES + 32 * _UPPER).astype(np.uint8)
# Words are made of digits, letters and everything outside ASCII.
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _crc_table() -> np.ndarray:
    """What each byte value does to a CRC-32 (reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC_TABLE = _crc_table()


def crc32_of_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of many byte ranges of ``data``, those of equal length together."""
    found, lengths = np.zeros(len(starts), np.uint32), ends - starts
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    for size, members in zip(sizes, np.split(order, first[1:])):
        if size > MATRIX_BYTES:
            found[members] = [zlib.crc32(data[a:a + size]) for a in starts[members]]
            continue
        matrix = data[starts[members][:, None] + np.arange(size)]
        crc = np.full(len(members), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _CRC_TABLE[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        found[members] = ~crc
    return found


def _joined_words(texts: TextSlice) -> tuple[TextSlice, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a slice in lower case with one blank after each, and their places there."""
    data = _LOWERED[texts.data]
    starts, ends, first = texts.ranges(_IN_WORD[data])
    kept = np.zeros(len(data) + 1, np.int8)
    kept[starts] += 1
    kept[ends] -= 1
    inside = np.cumsum(kept[:-1], dtype=np.int8).astype(bool)
    lengths = ends - starts
    new_ends = np.cumsum(lengths + 1) - 1
    joined = np.full(int(new_ends[-1]) + 1 if len(starts) else 0, ord(" "), np.uint8)
    letters = np.ones(len(joined), bool)
    letters[new_ends] = False
    joined[letters] = data[inside]
    return TextSlice(joined, np.array([0, len(joined)])), new_ends - lengths, new_ends, first


def feature_buckets(texts: TextSlice, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature in a slice, and the text that it belongs to."""
    joined, starts, ends, first = _joined_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    hashed, places, owners = joined.hasher(), [], []
    for width in range(1, max_words + 1):
        last = len(owner) - width + 1
        at = np.flatnonzero(owner[:max(last, 0)] == owner[width - 1:])
        begin, end = starts[at], ends[at + width - 1]
        _, example, same = np.unique(hashed(begin, end), return_index=True, return_inverse=True)
        crc = crc32_of_ranges(joined.data, begin[example], end[example])
        places.append((crc % np.uint32(buckets)).astype(np.int64)[same])
        owners.append(owner[at])
    return np.concatenate(places), np.concatenate(owners)


def bucket_counts(texts: DataFrame, text_column: str = "text", max_words: int = 1,
                  buckets: int = BUCKETS) -> DataFrame:
    """How many features of all texts fall into each ``bucket`` (``n``); empty buckets are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                total += np.bincount(feature_buckets(part, max_words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col(text_column)).mapInArrow(count, "bucket long, n long")
    return found.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Thousand times the logarithm of how much likelier each bucket is in the target, rounded down.

    Both tables hold ``bucket_counts``; every bucket counts once more than found.
    The result has one number for each bucket, however large the corpus is.
    """
    counts = np.zeros((2, buckets), object)
    for row, table in enumerate((corpus, target)):
        for bucket, n in table.collect():
            counts[row, bucket] = n
    (s, t), (all_s, all_t) = counts, counts.sum(axis=1)
    return np.array([math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
                     for b in range(buckets)], np.int64)


def mean_gain(text: Column | str, gains: np.ndarray, max_words: int = 1) -> Column:
    """``n_features`` of each text and ``weight``, their mean gain rounded down (0 without features)."""
    @F.arrow_udf(StructType([StructField("n_features", LongType()), StructField("weight", LongType())]))
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for part in text_slices(batch):
                found, owner = feature_buckets(part, max_words, len(gains))
                before = np.concatenate([np.zeros(1, np.int64), np.cumsum(gains[found])])
                # Widths follow each other, so that a text's features are summed width by width.
                total = np.zeros(len(part), np.int64)
                edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1)) if len(owner) else np.zeros(0, int)
                np.add.at(total, owner[edges[:-1]], np.diff(before[edges]))
                sizes.append(np.bincount(owner, minlength=len(part)))
                sums.append(total)
            n, total = np.concatenate(sizes), np.concatenate(sums)
            yield pa.StructArray.from_arrays([pa.array(n), pa.array(total // np.maximum(n, 1))],
                                             ["n_features", "weight"])

    return weighed(text)


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousand times a standard Gumbel number that depends on the id and the seed only, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), doc_id.cast("string"))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def rank_highest(scored: DataFrame, count: int, score: str = "score", tie: str = "doc_id") -> DataFrame:
    """Add ``rank`` from 1 to the ``count`` rows of the highest score, ties to the smaller ``tie``.

    ``score`` is a whole number within a range that does not grow with the data. How
    many rows each value has tells at which rank it begins, so that rows are
    sorted only among those of the same score. Rows beyond ``count``, and those
    without a score, get no rank.
    """
    by_score = scored.where(F.col(score).isNotNull()).groupBy(score).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy(F.col(score).desc())) - F.col("n")
    begins = by_score.select(F.col(score).alias("_score"), before.alias("_before")).where(F.col("_before") < count)
    within = F.row_number().over(Window.partitionBy("_score").orderBy(tie))
    near = scored.join(bounded_broadcast(begins), F.col(score) == F.col("_score"), "left")
    drawn = near.where("_score IS NOT NULL").withColumn("rank", F.col("_before") + within)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    rest = near.where("_score IS NULL").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).drop("_score", "_before")


def resample(docs: DataFrame, target: DataFrame, text_column: str = "text", id_column: str = "doc_id",
             max_words: int = 1, min_words: int = MIN_WORDS, percent: int = DRAWN_PERCENT,
             seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that resemble the texts of ``target``.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which is null unless it is drawn. Null texts have no features. Documents
    of fewer than ``min_words`` words, and those without an id, are never drawn;
    repeated rows count and are drawn each. Without documents the result is empty.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, max_words), bucket_counts(target, text_column, max_words))
    weighed = docs.select(F.col(id_column).alias("doc_id"), mean_gain(F.col(text_column), gains, max_words).alias("m"))
    # A text of w words has w features of one word, w - 1 of two, and so on.
    least = sum(max(min_words - k, 0) for k in range(max_words))
    scored = stored(weighed.select("doc_id", "m.*", (F.col("m.weight") + gumbel_noise(F.col("doc_id"), seed))
                                   .alias("score")), "importance")
    eligible = (F.col("n_features") >= least) & F.col("score").isNotNull()
    count = percent * scored.where(eligible).count() // 100
    found = rank_highest(scored.withColumn("_open", F.when(eligible, F.col("score"))), count, "_open")
    return found.select("doc_id", "n_features", "weight", "score", "rank")

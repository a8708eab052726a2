"""Exact search for the vectors with the highest inner product.

Components are small integers, the impacts. They are stored in segments by the
weight of their bits, heaviest first, and a block of vectors is scored segment
by segment for many queries at once. What the missing segments can still add is
bounded, so that scoring stops once few vectors can be among the best; those,
and no others, are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from vitrine.sinks.intermediate import stored

SCALE = 256
BLOCK_ROWS = 8192
# Bits below each segment's own: the last segment completes the impacts.
SEGMENT_SHIFTS = (6, 3, 0)
# Scoring stops when at most this share of a block can still be among the best.
FEW = 0.05
_QUERIES_AT_ONCE = 256


def impact_segments(impacts: np.ndarray) -> list[np.ndarray]:
    """Split integers into parts that add up to them, by descending weight."""
    parts, rest = [], impacts
    for shift in SEGMENT_SHIFTS:
        parts.append((rest >> shift) << shift)
        rest = rest - parts[-1]
    return parts


def best_in_block(queries: np.ndarray, query_rows: np.ndarray, impacts: np.ndarray, rows: np.ndarray,
                  ids: np.ndarray, k: int, segments: list[np.ndarray] | None = None
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a block for each query, without the query's own row.

    Returns query positions, vector positions and exact scores; among equal
    scores the smaller id comes first.
    """
    segments = segments or [s.astype(float) for s in impact_segments(impacts)]
    scores = np.zeros((len(queries), len(impacts)))
    up, down = np.maximum(queries, 0).sum(1), np.minimum(queries, 0).sum(1)
    possible = np.ones(scores.shape, bool)
    # What floating point can be wrong by: nothing to speak of, unless components are very large.
    largest = float(np.abs(impacts).max(initial=0))
    slack = np.abs(queries).astype(float).sum(1) * largest * 2.0 ** -40
    for shift, segment in zip(SEGMENT_SHIFTS, segments):
        scores += queries.astype(float) @ segment.T
        if len(impacts) > k + 1:
            missing = (1 << shift) - 1                           # the most that any component still lacks
            # The query's own row may hold one of the first places.
            proven = -np.partition(-scores, k, axis=1)[:, k] + missing * down - 2 * slack
            possible = scores + (missing * up)[:, None] >= proven[:, None]
            if possible.mean() <= FEW:
                break
    query, vector = np.nonzero(possible)
    other = query_rows[query] != rows[vector]
    query, vector = query[other], vector[other]
    exact = np.empty(len(query), np.int64)
    for at in range(0, len(query), 1 << 16):
        part = slice(at, at + (1 << 16))
        exact[part] = (queries[query[part]] * impacts[vector[part]]).sum(1)
    order = np.lexsort((ids[vector], -exact, query))
    query, vector, exact = query[order], vector[order], exact[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], vector[place < k], exact[place < k]


def _packed(rows: DataFrame, count: int) -> DataFrame:
    """Blocks of about ``BLOCK_ROWS`` vectors, each packed into one row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema(
            [("row", pa.int64()), ("vec_id", pa.int64()), ("impacts", pa.list_(pa.int64()))]))
        if table.num_rows:
            flat = table["impacts"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pylist([{
                "row": table["row"].to_numpy().tobytes(), "vec_id": table["vec_id"].to_numpy().tobytes(),
                "impacts": flat.astype("<i8").tobytes()}])

    blocks = rows.repartition(max(1, -(-count // BLOCK_ROWS)))
    return blocks.mapInArrow(pack, "row binary, vec_id binary, impacts binary")


def top_products(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that is a query.

    Components count as floor(256 * x). Returns ``query_id``, ``rank`` from 1, the
    id found and ``score``; among equal scores the smaller id comes first. Every
    row but the query's own is a candidate, so that repeated ids can be found.
    Vectors that are null, or hold null or non-finite components, take no part,
    nor do rows without an id; a shorter vector counts as ending in zeros. Each
    block of queries meets each block of vectors once.
    """
    usable = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    impacts = F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = stored(vectors.where(F.col(id_column).isNotNull() & usable)
                  .select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("vec_id"),
                          impacts.alias("impacts"), F.coalesce(is_query, F.lit(False)).alias("is_query")),
                  "impacts")
    count, queries, width = rows.agg(F.count(F.lit(1)), F.count_if("is_query"), F.max(F.size("impacts"))).first()
    width = width or 0
    padded = F.concat("impacts", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("impacts")))
    rows = rows.withColumn("impacts", padded)
    asked = stored(_packed(rows.where("is_query").drop("is_query"), queries or 0)
                   .toDF("query_row", "query_id", "query"), "query-blocks")
    blocks = stored(_packed(rows.drop("is_query"), count)
                    .withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    # A row for each pair of blocks: the stated queries against all vectors.
    pairs = asked.crossJoin(blocks.select("block")).join(blocks, "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                row, ids, query_row, query_id = (
                    np.frombuffer(pair[c], np.int64) for c in ("row", "vec_id", "query_row", "query_id"))
                known, query = (np.frombuffer(pair[c], "<i8").reshape(n, width)
                                for c, n in (("impacts", len(row)), ("query", len(query_row))))
                segments = [s.astype(float) for s in impact_segments(known)]
                for at in range(0, len(query), _QUERIES_AT_ONCE):
                    part = slice(at, at + _QUERIES_AT_ONCE)
                    q, v, score = best_in_block(query[part], query_row[part], known, row, ids, k, segments)
                    yield pa.RecordBatch.from_pydict({"query_row": query_row[part][q], "query_id": query_id[part][q],
                                                      "vec_id": ids[v], "score": score})

    found = pairs.mapInArrow(search, "query_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_column), "score"))

"""Groups of items whose embeddings point the same way, directly or through others.

Every pair that can be similar enough is compared, but none is written down. A few
of the vectors serve as pivots; each item belongs to the cell of its nearest pivot
and visits only the cells that can hold a look-alike: by the triangle inequality for
angles, a cell is out of reach if its pivot is farther away than the cell's farthest
member and the widest angle allowed together. Cells are compared in blocks of bounded
size. A block returns, for each visitor, the number of its look-alikes, and just enough
links to keep together what it found connected: one a row, however dense the block is.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from vitrine.functions.vectors import norm
from vitrine.operators.components import connected_components
from vitrine.operators.similarity import compare_in_blocks
from vitrine.sinks.intermediate import stored

MAX_PIVOTS = 256
BLOCK_ROWS = 4096
VISITORS_AT_ONCE = 256
# Similarities count as rounded half up to six decimals.
HALF_STEP = 5e-7
# Angles carry rounding errors of about the square root of a double's precision.
ANGLE_ERROR = 1e-6


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(vectors: pd.Series, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_units(vectors) @ pivots.T, -1, 1))


def _nearest_pivot(pivots: np.ndarray):
    @F.pandas_udf("cell int, angle double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        angles = _angles(vectors, pivots)
        cell = angles.argmin(axis=1)
        return pd.DataFrame({"cell": cell.astype(np.int32), "angle": angles[np.arange(len(cell)), cell]})
    return nearest


def _cells_in_reach(pivots: np.ndarray, reach: np.ndarray):
    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(row).astype(np.int32) for row in _angles(vectors, pivots) <= reach])
    return cells


def _look_alikes(least: float):
    """A function from a block of visitors and one of a cell's members to counts and links."""
    def compare(visitors: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if visitors.empty or members.empty:
            return pd.DataFrame({"id": np.zeros(0, np.int64), "n": np.zeros(0, np.int64), "link": np.zeros(0, np.int64)})
        ids, own = visitors["id"].to_numpy(), members["id"].to_numpy()
        units, group = _units(members["vec"]), np.arange(len(own))
        counts, links = np.zeros(len(ids), np.int64), ids.copy()
        for start in range(0, len(ids), VISITORS_AT_ONCE):
            part = slice(start, start + VISITORS_AT_ONCE)
            alike = _units(visitors["vec"].iloc[part]) @ units.T >= least
            alike &= ids[part, None] != own
            counts[part] = alike.sum(axis=1)
            for i in np.flatnonzero(counts[part]):
                found = group[alike[i]]
                links[start + i] = own[found[0]]
                if (found != found[0]).any():
                    group[np.isin(group, found)] = found[0]
        seen = counts > 0
        return pd.DataFrame({"id": np.concatenate([ids[seen], own]),
                             "n": np.concatenate([counts[seen], np.zeros(len(own), np.int64)]),
                             "link": np.concatenate([links[seen], own[group]])})
    return compare


def look_alike_groups(vectors: DataFrame, least: float = 0.8, pivots: int = MAX_PIVOTS,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group items that are linked by a chain of look-alikes, however long.

    ``vectors`` holds (id, vec) with distinct ids. Two items look alike if the cosine
    of their vectors, rounded to six decimals, is at least ``least``, which must be
    above 0. Returns one row per item: id, group_id (the smallest id of its group),
    group_size and look_alikes, the number of items that it looks like directly.
    Vectors that are null, all zero or not finite are alone.
    """
    if not 0 < least <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    length: Column = norm(F.col("vec"))
    usable = vectors.select("id", "vec").where((length > 0) & (length < math.inf))
    picked = usable.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vec").toPandas()
    if picked.empty:
        return vectors.select("id", F.col("id").alias("group_id"), F.lit(1).cast("long").alias("group_size"),
                              F.lit(0).cast("long").alias("look_alikes"))
    pivot_units = _units(picked["vec"])
    members = stored(usable.withColumn("_p", _nearest_pivot(pivot_units)("vec"))
                     .select("id", "vec", F.col("_p.cell").alias("_part"), F.col("_p.angle").alias("angle")), "cells")
    reach = np.full(len(pivot_units), -1.0)
    widest = math.acos(max(-1.0, least - HALF_STEP)) + ANGLE_ERROR
    for cell, angle in members.groupBy("_part").agg(F.max("angle")).collect():
        reach[cell] = angle + widest
    visitors = members.select("id", "vec", F.explode(_cells_in_reach(pivot_units, reach)("vec")).alias("_part"))
    found = stored(compare_in_blocks(visitors, members, "_part", block_rows, _look_alikes(least - HALF_STEP),
                                     "id long, n long, link long"), "look-alikes")

    groups = connected_components(found.where("id != link").select("id", "link"))
    counts = found.groupBy("id").agg(F.sum("n").alias("look_alikes"))
    grouped = (vectors.select("id").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .join(counts, "id", "left")
               .select("id", F.coalesce("component", "id").alias("group_id"),
                       F.coalesce("look_alikes", F.lit(0)).alias("look_alikes")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("id", "group_id", "group_size", "look_alikes")

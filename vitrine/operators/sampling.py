"""Seeded, repeatable draws and splits driven by the engine-independent hash.

* ``first_by_hash``: the n rows with the smallest hash (exact n, no repeats);
* ``ordered_prefix_split``: the first round(share × n) rows of each group in
  hash order are 'train', the rest 'test' — exact, without a global sort;
* ``weighted_sample_per_period``: weighted draw without replacement per period
  (Efraimidis–Spirakis keys), top n per period;
* ``balanced_class_weights``: n / (k × rows of the class).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from vitrine.functions.dimensions import bounded_broadcast
from vitrine.functions.hashing import seeded_hash, unit_interval


def first_by_hash(df: DataFrame, hash_col: Column, tie_col: str, n: int,
                  number_col: str = "draw") -> DataFrame:
    """The ``n`` rows with the smallest hash, ties by ``tie_col``, numbered 1..n.

    ``orderBy().limit(n)`` plans as a per-partition top-n merged once, so only
    n rows per partition move.
    """
    top = (df.withColumn("_h", hash_col)
           .orderBy(F.col("_h"), F.col(tie_col)).limit(n))
    numbered = top.withColumn(number_col,
                              F.row_number().over(Window.orderBy("_h", tie_col)).cast("int"))
    return numbered.drop("_h")


# Hash bits of the first-level histogram and the salt of the boundary refinement.
_BUCKET_BITS = 16
_SALT = 1 << 16


def ordered_prefix_split(df: DataFrame, hash_col: Column, order: list[Column], share: float,
                         group_cols: list[str] | None = None,
                         split_col: str = "split") -> DataFrame:
    """Mark the first round-half-up(share × n_g) rows of each group 'train', the rest 'test'.

    Rows are ordered by ``hash_col`` (an integer in [0, 2^32)) then the plain columns
    ``order``, ascending with nulls first and NaN last.
    Rows equal in all sort keys are interchangeable. Exact without sorting all
    rows in one task:

    1. count rows per (group, top-16-bit hash bucket) — a small histogram;
    2. cumulative counts locate each group's boundary bucket and how many of
       its rows are still train; buckets before are train, after are test;
    3. only boundary-bucket rows are ranked. They are first counted per
       (sort key, salt) cell, the salt spreading identical copies of one hot
       key over many cells, and only the single boundary cell is numbered row
       by row.

    The input must be reproducible row for row (a file scan with narrow steps),
    because the salt comes from each row's position in its partition.
    """
    groups = list(group_cols or [])
    shift = 32 - _BUCKET_BITS
    rows = (df.withColumn("_h", hash_col)
            .withColumn("_b", F.shiftright(F.col("_h"), shift))
            .withColumn("_id", F.monotonically_increasing_id())
            .withColumn("_s", F.pmod(F.col("_id"), F.lit(_SALT))))
    keys = [F.col("_h")] + order

    hist = rows.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*groups)
    before = F.coalesce(F.sum("_c").over(by_group.orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    target = F.floor(F.lit(share).cast("decimal(12,9)") * F.sum("_c").over(by_group) + F.lit(0.5))
    hist = hist.withColumn("_before", before).withColumn("_k", target.cast("long"))
    boundary = (hist.where((F.col("_before") < F.col("_k"))
                           & (F.col("_before") + F.col("_c") >= F.col("_k")))
                .select(*groups, F.col("_b").alias("_bb"),
                        (F.col("_k") - F.col("_before")).alias("_m")))

    if groups:
        tagged = rows.join(bounded_broadcast(boundary), groups, "left")
    else:
        edge = boundary.select(F.struct("_bb", "_m")).scalar()
        tagged = rows.withColumn("_bb", edge.getField("_bb")).withColumn("_m", edge.getField("_m"))
    bb = F.coalesce(F.col("_bb"), F.lit(-1))
    decided = (tagged.where(F.col("_b") != bb)
               .withColumn(split_col, F.when(F.col("_b") < bb, "train").otherwise("test")))

    edge_rows = tagged.where(F.col("_b") == F.col("_bb"))
    cell_cols = [f"_k{i}" for i in range(len(keys))]
    edge_rows = edge_rows.select("*", *[k.alias(c) for k, c in zip(keys, cell_cols)])
    cells = edge_rows.groupBy(*groups, *cell_cols, "_s", "_m").agg(F.count(F.lit(1)).alias("_cc"))
    cell_order = by_group.orderBy(*[F.col(c).asc_nulls_first() for c in cell_cols], "_s")
    cells = (cells.withColumn("_cb", F.coalesce(F.sum("_cc").over(
        cell_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_cell", F.when(F.col("_cb") + F.col("_cc") <= F.col("_m"), "train")
                    .when(F.col("_cb") >= F.col("_m"), "test").otherwise("edge")))
    match_cols = groups + cell_cols + ["_s"]
    cells = cells.select(*[F.col(c).alias(f"{c}_r") for c in match_cols], "_cb", "_cell")
    join_on = [F.col(c).eqNullSafe(F.col(f"{c}_r")) for c in match_cols]
    placed = edge_rows.join(cells, join_on, "inner").drop(*[f"{c}_r" for c in match_cols])
    in_cell = F.row_number().over(Window.partitionBy(*groups).orderBy("_id"))
    whole = (placed.where(F.col("_cell") != "edge")
             .withColumn(split_col, F.col("_cell")))
    partial = (placed.where(F.col("_cell") == "edge")
               .withColumn(split_col, F.when(F.col("_cb") + in_cell <= F.col("_m"), "train")
                           .otherwise("test")))
    out_cols = df.columns + [split_col]
    return (decided.select(*out_cols)
            .unionByName(whole.select(*out_cols))
            .unionByName(partial.select(*out_cols)))


def balanced_class_weights(train: DataFrame, label_col: str) -> DataFrame:
    """rows and weight = n / (k × rows) per label of the training rows."""
    per = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    all_rows = Window.partitionBy()
    return per.withColumn(
        "weight", F.sum("rows").over(all_rows) / (F.count(F.lit(1)).over(all_rows) * F.col("rows")))


def weighted_sample_per_period(candidates: DataFrame, periods: Column, weights: DataFrame,
                               id_col: str, label_col: str, period_col: str, n: int,
                               seed: int, pick_col: str = "pick") -> DataFrame:
    """Per period, the ``n`` candidates with the smallest key −ln(u) / w, ties by id.

    ``periods`` is an array column of the period dates (a small scalar
    subquery); each candidate is repeated once per period, which is the draw's
    own size. ``weights`` holds (label, period, weight); a missing pair
    weighs 1. ``row_number() <= n`` plans as a per-partition group limit, so
    only n rows per period and partition reach the final ranking.
    """
    per_period = candidates.select("*", F.explode(periods).alias(period_col))
    weighted = per_period.join(bounded_broadcast(weights), [label_col, period_col], "left")
    h = seeded_hash(F.col(id_col), F.col(period_col).cast("string"), seed)
    key = -F.log(unit_interval(h)) / F.coalesce(F.col("weight"), F.lit(1.0))
    ranked = weighted.withColumn("_key", key).withColumn(
        pick_col, F.row_number().over(Window.partitionBy(period_col).orderBy("_key", id_col)))
    return ranked.where(F.col(pick_col) <= n).drop("_key", "weight").withColumn(
        pick_col, F.col(pick_col).cast("int"))

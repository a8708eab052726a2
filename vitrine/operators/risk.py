"""Return-risk analytics: a scoring's risk tier comes from its top-class probability.

Tier summaries are one global aggregation (partial per partition, a single
small final merge) unpacked into the fixed High, Medium, Low rows, so a tier
without rows still appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vitrine.functions.rounding import percent_half_even
from vitrine.functions.tiers import RISK_ORDER, return_risk


def risk_items(scored: DataFrame) -> DataFrame:
    """One row per scoring with its rounded confidence and return-risk tier."""
    p = F.col("p")
    return scored.select("score_id", "item_id", "true_label", "predicted_label",
                         F.round(p, 4).alias("confidence"), "correct",
                         return_risk(p).alias("return_risk"))


def _tier_rows(agg: DataFrame, fields) -> DataFrame:
    """Unpack one aggregated row into a row per tier in the fixed order."""
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(tier).alias("return_risk"),
                        *[expr(tier).alias(name) for name, expr in fields])
               for i, tier in enumerate(RISK_ORDER)]
    return agg.select(F.inline(F.array(*structs)))


def risk_tier_distribution(items: DataFrame) -> DataFrame:
    """Count and share of all scorings per tier; shares sum to 1."""
    agg = items.agg(F.count(F.lit(1)).alias("all"),
                    *[F.count(F.when(F.col("return_risk") == t, 1)).alias(t) for t in RISK_ORDER])
    return _tier_rows(agg, [
        ("n", lambda t: F.col(t).cast("long")),
        ("share", lambda t: F.try_divide(F.col(t), F.col("all")).cast("double")),
    ])


def risk_error_rate(items: DataFrame) -> DataFrame:
    """Labelled rows, errors and error rate % (half to even, 1 place) per tier."""
    labelled = items.where(F.col("true_label").isNotNull())
    aggs = []
    for t in RISK_ORDER:
        in_tier = F.col("return_risk") == t
        aggs.append(F.count(F.when(in_tier, 1)).alias(f"{t}_total"))
        aggs.append(F.count(F.when(in_tier & ~F.col("correct"), 1)).alias(f"{t}_errors"))
    agg = labelled.agg(*aggs)
    return _tier_rows(agg, [
        ("total", lambda t: F.col(f"{t}_total").cast("long")),
        ("errors", lambda t: F.col(f"{t}_errors").cast("long")),
        ("error_rate", lambda t: percent_half_even(F.col(f"{t}_errors"), F.col(f"{t}_total"), 1)),
    ])


def risk_lift(rates: DataFrame) -> DataFrame:
    """High-risk error rate over max(low-risk error rate, 1), from risk_error_rate rows.

    The lift is null when the High or the Low tier has no labelled rows.
    """
    pick = rates.agg(
        F.max(F.when(F.col("return_risk") == "High", F.col("error_rate"))).alias("high_error_rate"),
        F.max(F.when(F.col("return_risk") == "Low", F.col("error_rate"))).alias("low_error_rate"))
    lift = F.when(F.col("low_error_rate").isNotNull(),
                  F.col("high_error_rate") / F.greatest(F.col("low_error_rate"), F.lit(1.0)))
    return pick.select("high_error_rate", "low_error_rate", lift.alias("lift"))


def risk_impact(items: DataFrame) -> DataFrame:
    """Items processed, flagged (not Low), blocked (High), safe, and their shares."""
    agg = items.agg(F.count(F.lit(1)).alias("total"),
                    F.count(F.when(F.col("return_risk") != "Low", 1)).alias("flagged"),
                    F.count(F.when(F.col("return_risk") == "High", 1)).alias("blocked"))
    out = agg.withColumn("safe", F.col("total") - F.col("flagged"))
    return out.select("total", "flagged", "blocked", "safe",
                      *[F.try_divide(F.col(c), F.col("total")).cast("double").alias(f"{c}_share")
                        for c in ("flagged", "blocked", "safe")])


def risk_browse(items: DataFrame, tier: str = "All", rows: int = 200) -> DataFrame:
    """First ``rows`` scorings of a tier by score_id, with the full match count."""
    if tier not in ("All",) + RISK_ORDER:
        raise ValueError("tier must be 'All', 'High', 'Medium' or 'Low'")
    match = items if tier == "All" else items.where(F.col("return_risk") == tier)
    total = match.agg(F.count(F.lit(1))).scalar()
    return match.orderBy("score_id").limit(rows).withColumn("matches", total)


def equal_width_histogram(values: DataFrame, value_col: str, bins: int,
                          group_col: str | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins over each group's own [min, max].

    Bin = floor((x − lo) / w), the maximum in the last bin, everything in bin 0
    when min = max. Every bin of a group with rows is present (n = 0 when
    empty); without values there are no rows. With ``group_col`` the per-group range is a small aggregate (one
    row per group) joined back; without it the range is an uncorrelated scalar
    subquery.
    """
    x = F.col(value_col)
    present = values.where(x.isNotNull())
    keys = [group_col] if group_col else []
    stats = present.groupBy(*keys).agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    if group_col:
        with_range = present.join(stats, group_col)
        bounds = stats
    else:
        rng = stats.select(F.struct("lo", "hi")).scalar()
        with_range = present.select(x, rng.getField("lo").alias("lo"), rng.getField("hi").alias("hi"))
        bounds = stats.where(F.col("lo").isNotNull())
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    bin_of = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((x - F.col("lo")) / w), F.lit(bins - 1))).cast("int")
    counts = with_range.groupBy(*keys, bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, keys + ["bin"], "left")
            .select(*keys, F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + F.col("bin") * w).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def confidence_histogram(items: DataFrame, bins: int = 20) -> DataFrame:
    """Stored-confidence histogram, separately for correct and wrong labelled rows.

    The group key is boolean, so the per-group range table has at most two rows.
    """
    labelled = items.where(F.col("true_label").isNotNull()).select("correct", "confidence")
    return (equal_width_histogram(labelled, "confidence", bins, group_col="correct")
            .orderBy("correct", "bin"))

"""Tier rules turning a confidence value into a label.

Every rule tests the raw (unrounded) value. NaN is tested first: Spark orders
NaN above every number, and each rule states where NaN belongs explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Confidence tiers of the silver table: at least 0.8 high, at least 0.5 medium.
HIGH_TIER_FLOOR = 0.8
MEDIUM_TIER_FLOOR = 0.5

# Return-risk tiers of a scoring: at least 0.85 Low risk, at least 0.50 Medium.
LOW_RISK_FLOOR = 0.85
MEDIUM_RISK_FLOOR = 0.50

# Status of a saved tag: at least 0.75 accepted, at least 0.50 low-confidence.
ACCEPTED_FLOOR = 0.75
LOW_CONFIDENCE_FLOOR = 0.50

# Fixed display order of the confidence tiers and of the return-risk tiers.
CONFIDENCE_ORDER = ("high", "medium", "low")
RISK_ORDER = ("High", "Medium", "Low")


def confidence_tier(x: Column) -> Column:
    """'high' / 'medium' / 'low'; NaN counts as above every number, null is 'low'."""
    return (F.when(F.isnan(x), F.lit("high"))
            .when(x >= HIGH_TIER_FLOOR, F.lit("high"))
            .when(x >= MEDIUM_TIER_FLOOR, F.lit("medium"))
            .otherwise(F.lit("low")))


def return_risk(p: Column) -> Column:
    """'Low' / 'Medium' / 'High' return risk from the top-class probability; NaN is 'High'."""
    return (F.when(F.isnan(p), F.lit("High"))
            .when(p >= LOW_RISK_FLOOR, F.lit("Low"))
            .when(p >= MEDIUM_RISK_FLOOR, F.lit("Medium"))
            .otherwise(F.lit("High")))


def tag_status(c: Column) -> Column:
    """'accepted' / 'low-confidence' / 'uncertain'; null and NaN are 'uncertain'."""
    return (F.when(c.isNull() | F.isnan(c), F.lit("uncertain"))
            .when(c >= ACCEPTED_FLOOR, F.lit("accepted"))
            .when(c >= LOW_CONFIDENCE_FLOOR, F.lit("low-confidence"))
            .otherwise(F.lit("uncertain")))

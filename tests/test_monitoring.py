"""Jobs that watch the feed, the scanners and the tier model."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest
from comparisons import assert_same_rows

from vitrine.operators.medallion import category_spellings
from vitrine.plans import medallion, scans


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_category_drift(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(medallion.feed_category_drift(spark, root), root, medallion.FEED_CATEGORY_DRIFT_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_run_outliers(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(scans.scan_run_outliers(spark, root), root, scans.SCAN_RUN_OUTLIERS_SQL)


def test_spellings_that_look_the_same_are_joined(spark):
    names = ["café", unicodedata.normalize("NFD", "café"), "\tcafé ", "cafe", "a   b", "a b", ""]
    found = category_spellings(spark.createDataFrame([(n,) for n in names], "category string")).collect()
    assert {r.category for r in found} == set(names)
    assert Counter((r.canonical_category, r.canonical_n) for r in found) == {
        ("café", 3): 3, ("cafe", 1): 1, ("a b", 2): 2, ("", 1): 1}

"""Item versions and weekly summaries against a plain walk through each item's events."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from comparisons import data_dir

from vitrine.operators.history import item_versions, weekly_summaries
from vitrine.operators.medallion import clean_feed, judgment_time
from vitrine.plans import history
from vitrine.plans.medallion import merge_feed_into_silver
from vitrine.session import run_folder

UTC = dt.timezone.utc
FEED = ("unit_id long, category string, category_confidence double, image_url string, last_judgment_at string, "
        "source_file string")


def _order(value):
    """Sort key: null lowest, NaN highest."""
    nan = isinstance(value, float) and math.isnan(value)
    return (value is not None, nan, 0 if value is None or nan else value)


def _equal(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _walk(silver: list, withdrawals: list) -> Counter:
    """Versions of every item, one event after the other."""
    items = defaultdict(lambda: defaultdict(list))
    for r in silver:
        items[r.item_id][r.at].append((r.source_file, r.confidence_score, r.category, r.image_url, r.confidence_tier))
    for unit_id, at in withdrawals:
        items[unit_id][at].append(None)
    found = Counter()
    for item_id, events in items.items():
        now, since = None, None

        def close(until):
            if now is not None and (until is None or since != until):
                found[item_id, *now, since, until] += 1

        for at in sorted(events, key=lambda t: (t is not None, t)):
            judged = [e for e in events[at] if e is not None]
            if judged and not (None in events[at]):
                _, score, category, url, tier = max(judged, key=lambda e: tuple(map(_order, e)))
                version = (category, _equal(score), url, tier)
                if version != now:
                    close(at)
                    now, since = version, at
            else:                                        # withdrawn, perhaps in the second of a judgment
                close(at)
                now = None
        close(None)
    return found


def _rows(df) -> Counter:
    return Counter(tuple(_equal(v) for v in r) for r in df.select(
        "item_id", "category", "confidence_score", "image_url", "confidence_tier", "valid_from", "valid_to").collect())


def _dated(silver):
    return silver.withColumn("at", judgment_time(silver.last_judgment_at)).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_of_the_tables(spark, folder):
    root = data_dir(folder)
    silver = clean_feed(spark.read.parquet(f"{root}/feed_rows.parquet"), dt.datetime.now(UTC),
                        keep=("last_judgment_at", "source_file"))
    withdrawals = spark.read.parquet(f"{root}/feed_withdrawals.parquet").select("unit_id", "withdrawn_at").collect()
    assert _rows(history.silver_history(spark, root)) == _walk(_dated(silver), withdrawals)


def test_overlapping_and_repeated_events(spark):
    """Items judged and withdrawn again and again, also in the same second. The rows are made up."""
    day = "2026-01-{:02d}T00:00:00Z".format
    rows = [(1, "a", 0.9, "u", None, "f1"), (1, "a", 0.9, "u", day(2), "f1"), (1, "a", 0.9, "u", day(3), "f2"),
            (1, "b", 0.9, "u", day(3), "f1"), (1, "b", 0.4, "u", day(5), "f1"), (1, "b", None, "u", day(7), "f1"),
            (1, "b", math.nan, "u", day(7), "f1"), (1, "b", math.nan, "u", day(8), "f1"),
            (2, "a", 0.5, "u", day(4), "f1"), (2, "a", 0.5, "u", "soon", "f1"), (3, "a", 0.5, "u", day(4), "f1"),
            (3, "a", 0.5, "u", day(6), "f1")]
    gone = [(1, 5), (1, 6), (1, 6), (2, 4), (2, 9), (3, 1), (3, 6), (4, 2)]
    withdrawn = [(i, dt.datetime(2026, 1, d, tzinfo=UTC)) for i, d in gone]
    silver = clean_feed(spark.createDataFrame(rows, FEED), dt.datetime.now(UTC), keep=("last_judgment_at", "source_file"))
    found = item_versions(silver, spark.createDataFrame(withdrawn, "unit_id long, withdrawn_at timestamp"))
    plain = [(i, at.astimezone().replace(tzinfo=None)) for i, at in withdrawn]
    assert _rows(found) == _walk(_dated(silver), plain)
    assert sorted(r.item_id for r in found.collect()) == [1, 1, 2, 3]


def test_without_withdrawals_the_valid_versions_are_the_merged_items(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/feed_rows.parquet")
    silver = clean_feed(bronze, dt.datetime.now(UTC), keep=("last_judgment_at", "source_file"))
    none = spark.createDataFrame([], "unit_id long, withdrawn_at timestamp")
    valid = item_versions(silver, none).where("valid_to IS NULL")
    merged = merge_feed_into_silver(spark, bronze, run_folder(spark, "merged"))
    columns = ["item_id", "category", "image_url", "confidence_tier"]
    assert Counter(valid.select(*columns).collect()) == Counter(merged.select(*columns).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekly_summaries(spark, folder):
    """Every Monday is counted by itself."""
    versions = history.silver_history(spark, data_dir(folder))
    rows = versions.collect()
    times = [t for r in rows for t in (r.valid_from, r.valid_to) if t]

    def monday(t):
        return t if t.time() == dt.time() and t.weekday() == 0 else dt.datetime.combine(
            t.date() + dt.timedelta(7 - t.weekday()), dt.time())

    expected, before, week = {}, None, monday(min(times))
    while week <= monday(max(times)):
        groups = defaultdict(list)
        for r in rows:
            if (r.valid_from is None or r.valid_from <= week) and (r.valid_to is None or r.valid_to > week):
                groups[r.category].append(r)
        for category, members in groups.items():
            scores = [r.confidence_score for r in members if r.confidence_score is not None]
            expected[week.date(), category] = (
                len(members), sum(scores) / len(scores) if scores else None,
                100 * sum(r.confidence_tier == "high" for r in members) / len(members),
                None if before is None else len(members) - before.get(category, 0))
        before, week = {c: len(m) for c, m in groups.items()}, week + dt.timedelta(7)
    found = {(r.week_date, r.category): r for r in weekly_summaries(versions).collect()}
    assert found.keys() == expected.keys()
    for key, (total, mean, high, change) in expected.items():
        r = found[key]
        assert (r.total_items, r.total_change) == (total, change)
        assert r.high_confidence_pct == pytest.approx(high) and r.avg_confidence == pytest.approx(mean, nan_ok=True)


def test_no_versions_no_summaries(spark):
    empty = spark.createDataFrame([], "item_id long, category string, confidence_score double, image_url string, "
                                      "confidence_tier string, valid_from timestamp, valid_to timestamp")
    assert weekly_summaries(empty).count() == 0

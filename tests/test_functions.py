import datetime as dt
from fractions import Fraction

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from vitrine.functions.calendar import utc_week_monday
from vitrine.functions.rounding import (mean_half_up, percent_change_half_even,
                                        percent_half_even, percent_half_up)
from vitrine.functions.tiers import confidence_tier, return_risk, tag_status
from vitrine.functions.vectors import cosine, top_position


def _half_up(x: Fraction, places: int) -> float:
    scaled = abs(x) * 10 ** places
    q = int(scaled)
    if scaled - q >= Fraction(1, 2):
        q += 1
    return (q if x >= 0 else -q) / 10 ** places


def _half_even(x: Fraction, places: int) -> float:
    scaled = abs(x) * 10 ** places
    q = int(scaled)
    rest = scaled - q
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and q % 2 == 1):
        q += 1
    return (q if x >= 0 else -q) / 10 ** places


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 ** 6), st.integers(1, 10 ** 6)),
                min_size=1, max_size=40))
def test_percent_rounding_is_exact(spark, pairs):
    # Ties such as 1/8 → 12.5 % and 1/16 → 6.25 % are included on purpose.
    pairs = pairs + [(1, 8), (1, 16), (1, 32), (3, 8), (1, 3), (0, 5)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(percent_half_up(F.col("n"), F.col("d"), 2).alias("up"),
                    percent_half_even(F.col("n"), F.col("d"), 1).alias("even")).collect()
    for (n, d), r in zip(pairs, got):
        assert r.up == _half_up(Fraction(n * 100, d), 2)
        assert r.even == _half_even(Fraction(n * 100, d), 1)


def test_percent_change_signs_and_ties(spark):
    rows = [(15, 16), (17, 16), (1, 8), (9, 8), (5, 5), (3, 0), (4, None)]
    df = spark.createDataFrame(rows, "new long, old long")
    got = [r[0] for r in df.select(percent_change_half_even(F.col("new"), F.col("old"), 1)).collect()]
    assert got == [-6.2, 6.2, -87.5, 12.5, 0.0, None, None]


def test_mean_half_up(spark):
    rows = [(7959 * 2 + 1, 2), (-3, 2), (5, 0)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = [r[0] for r in df.select(mean_half_up(F.col("s"), F.col("n"), 4)).collect()]
    assert got == [0.796, -0.0002, None]


def test_tier_rules_on_edges(spark):
    values = [0.8, 0.79996, 0.5, 0.49996, float("nan"), None, 0.85, 0.84996, 0.75, -0.1]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(confidence_tier(F.col("x")), return_risk(F.col("x")),
                    tag_status(F.col("x"))).collect()
    assert [r[0] for r in got] == ["high", "medium", "medium", "low", "high", "low", "high",
                                   "high", "medium", "low"]
    assert [r[1] for r in got] == ["Medium", "Medium", "Medium", "High", "High", "High", "Low",
                                   "Medium", "Medium", "High"]
    assert [r[2] for r in got] == ["accepted", "accepted", "low-confidence", "uncertain",
                                   "uncertain", "uncertain", "accepted", "accepted", "accepted",
                                   "uncertain"]


def test_week_monday_in_utc_whatever_the_session_zone(spark):
    utc = dt.timezone.utc
    times = [dt.datetime(2025, 10, 6, 0, 0, tzinfo=utc), dt.datetime(2025, 10, 12, 23, 59, 59, tzinfo=utc),
             dt.datetime(2025, 10, 13, 0, 0, 1, tzinfo=utc), dt.datetime(1969, 12, 31, 12, tzinfo=utc)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0] for r in df.select(utc_week_monday(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.date(2025, 10, 6), dt.date(2025, 10, 6), dt.date(2025, 10, 13),
                   dt.date(1969, 12, 29)]


def test_cosine_and_argmax(spark):
    rows = [([1.0, 0.0], [1.0, 0.0], [0.1, 0.5, 0.5]), ([0.0, 0.0], [1.0, 2.0], [0.2, 0.2, 0.2]),
            ([1.0, 1.0], [-1.0, -1.0], [0.9, float("nan"), 0.1])]
    df = spark.createDataFrame(rows, "a array<float>, b array<float>, p array<float>")
    got = df.select(cosine(F.col("a"), F.col("b")), top_position(F.col("p"))).collect()
    assert [round(r[0], 9) for r in got] == [1.0, 0.0, -1.0]
    assert [r[1] for r in got] == [1, 0, 1]

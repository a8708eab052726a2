import datetime as dt

import pytest
from comparisons import assert_same_rows, data_dir
from pyspark.sql import functions as F

from vitrine.operators.trends import demand_forecast
from vitrine.plans import profiles, scans

MONDAY = dt.date(2026, 1, 5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_match_sql_and_lose_nothing(spark, folder):
    root = data_dir(folder)
    table = profiles.item_profile_build(spark, root)
    assert_same_rows(table, root, profiles.ITEM_PROFILE_SQL)
    scorings, scanned = table.agg(F.sum("scorings"), F.sum("scans")).first()
    assert scorings == spark.read.parquet(f"{root}/model_scores.parquet").count()
    assert scanned == spark.read.parquet(f"{root}/scan_log.parquet").select("scan_id").distinct().count()


def _counts(spark, rows):
    return spark.createDataFrame([(MONDAY + dt.timedelta(7 * week), name, n) for week, name, n in rows],
                                 "week_date date, category string, count long")


def test_forecast_by_hand(spark):
    """Twelve weeks: a rising line, one that would fall below zero, and one scanned once, long ago."""
    rows = [(w, "Boot", 10 + 2 * w) for w in range(12)] + [(w, "Scarf", 9 - 3 * (w - 4)) for w in range(4, 7)]
    rows += [(1, "Skirt", 50), (11, "Scarf", 0)]
    found = {(r.category, (r.week_date - MONDAY).days // 7): r
             for r in demand_forecast(_counts(spark, rows), weeks_ahead=2).collect()}
    assert len(found) == 6
    boot = found["Boot", 13]
    assert (boot.forecast, boot.trend, boot.last_count, boot.last_forecast) == (36.0, 2.0, 32, 32.0)
    # Counts 9 6 3 0 0 0 0 0: mean 2.25, slope -(3.5 * 9 + 2.5 * 6 + 1.5 * 3) / 42 = -51 / 42.
    scarf = found["Scarf", 12]
    assert (scarf.forecast, scarf.trend, scarf.last_count) == (0.0, -1.214, 0)
    skirt = found["Skirt", 12]
    assert (skirt.forecast, skirt.trend, skirt.last_count, skirt.last_forecast) == (0.0, 0.0, 0, 0.0)


def test_forecast_from_one_or_no_week(spark):
    only = demand_forecast(_counts(spark, [(0, "Boot", 7)])).collect()
    assert [(r.forecast, r.trend, r.last_count, r.last_forecast) for r in only] == [(7.0, 0.0, 7, None)] * 4
    assert demand_forecast(_counts(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_matches_sql(spark, folder):
    root = data_dir(folder)
    assert_same_rows(scans.demand_forecast_run(spark, root), root, scans.DEMAND_FORECAST_SQL)

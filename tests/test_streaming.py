import datetime as dt
import random

from pyspark.sql import functions as F

from vitrine.schemas import MODEL_SCORES_SCHEMA, SCAN_EVENTS_SCHEMA
from vitrine.streaming import jobs
from vitrine.streaming.conflicts import contradicted
from vitrine.streaming.epochs import latest_per_key, latest_snapshot

UTC = dt.timezone.utc


def _scan(scan_id, label, pred, ms, day, late_days=0):
    at = dt.datetime(2025, 10, 6, 8, tzinfo=UTC) + dt.timedelta(days=day, minutes=scan_id)
    return (scan_id, "20251006_080000", scan_id, 4100000000 + scan_id % 3, label, pred,
            0.9, ms, at, at + dt.timedelta(days=late_days, seconds=5))


def test_scan_streams_survive_restart_and_count_copies_once(spark, tmp_path):
    # Made-up scans: two arrivals, a re-sent copy in the second, one late scan.
    first = [_scan(1, "Boot", "Boot", 1.0, 0), _scan(2, "Boot", "Scarf", 2.0, 0),
             _scan(3, None, "Scarf", None, 8)]
    second = [_scan(2, "Boot", "Scarf", 2.0, 0), _scan(4, "Scarf", "Scarf", 4.0, 9),
              _scan(5, "Boot", "Boot", 3.0, 1, late_days=6)]
    source, out = tmp_path / "source", tmp_path / "out"
    results = {}
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, SCAN_EVENTS_SCHEMA).coalesce(1).write.parquet(
            str(source / f"wave_{i}"))
        glob = f"{source}/*/*.parquet"
        jobs.append_distinct_scans(spark, glob, str(out / "scans"), str(out / "ck1"))
        jobs.refresh_weekly_demand(spark, glob, str(out / "weekly"), str(out / "ck2"))
        jobs.update_scan_figures(spark, glob, str(out / "hourly"), str(out / "ck3"))
        results[i] = spark.read.parquet(str(out / "scans")).count()
    assert results == {0: 3, 1: 5}
    scans = spark.read.parquet(str(out / "scans"))
    assert sorted(r.scan_id for r in scans.collect()) == [1, 2, 3, 4, 5]

    weekly = {(r.week_start.date(), r.category): r["count"]
              for r in latest_snapshot(spark, str(out / "weekly")).collect()}
    assert weekly == {(dt.date(2025, 10, 6), "Boot"): 2, (dt.date(2025, 10, 6), "Scarf"): 1,
                      (dt.date(2025, 10, 13), "Scarf"): 2}
    hourly = latest_per_key(spark, str(out / "hourly"), ["window_start", "predicted_label"])
    totals = hourly.agg(F.sum("items"), F.sum("labelled"), F.sum("correct")).first()
    assert tuple(totals) == (5, 4, 3)


def test_risk_flags_each_once(spark, tmp_path):
    # Made-up scorings: one Low, one Medium, one High, one tie between two classes.
    probs = [[0.9] + [0.1 / 9] * 9, [0.1] + [0.6] + [0.3 / 8] * 8, [0.3] * 2 + [0.4 / 8] * 8,
             [0.45, 0.45] + [0.1 / 8] * 8]
    at = dt.datetime(2025, 10, 6, tzinfo=UTC)
    rows = [(i, 100 + i, "m1", None, [float(x) for x in p], at) for i, p in enumerate(probs)]
    classes = spark.createDataFrame([(i, f"c{i}") for i in range(10)], "class_id int, class_name string")
    source = tmp_path / "scores"
    for i in range(2):
        spark.createDataFrame(rows[2 * i:2 * i + 2], MODEL_SCORES_SCHEMA).write.parquet(
            str(source / f"wave_{i}"))
        jobs.flag_risky_scorings(spark, f"{source}/*/*.parquet", classes,
                                 str(tmp_path / "review"), str(tmp_path / "ck"))
    review = {r.score_id: (r.predicted_label, r.return_risk)
              for r in spark.read.parquet(str(tmp_path / "review")).collect()}
    assert review == {1: ("c1", "Medium"), 2: ("c0", "High"), 3: ("c0", "High")}


def test_conflicting_scans_alert_once_in_any_order(spark, tmp_path):
    """Made-up scans of two products: late ones, copies, ties, and pairs exactly an hour apart."""
    rng = random.Random(5)
    hour = dt.timedelta(hours=1)
    start = dt.datetime(2025, 10, 6, 8, tzinfo=UTC)
    scans = [(k, "run", k, 1 + k % 2, None, rng.choice(["Boot", "Boot", "Boot", "Scarf"]), 0.9, 1.0, at, at)
             for k in range(160) for at in [start + rng.randrange(300) * hour / 4]]
    expected = {s[0] for s in scans if any(
        o[3] == s[3] and o[5] != s[5] and s[8] - hour <= o[8] <= s[8] for o in scans)}
    assert 10 < len(expected) < 150
    arrivals = scans + rng.sample(scans, 30)
    rng.shuffle(arrivals)
    for i in range(3):
        spark.createDataFrame(arrivals[i::3], SCAN_EVENTS_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "scans" / f"wave_{i}"))
        jobs.alert_conflicting_scans(spark, f"{tmp_path}/scans/*/*.parquet", str(tmp_path / "alerts"), str(tmp_path / "ck"))
    alerts = spark.read.parquet(str(tmp_path / "alerts")).collect()
    by_id = {s[0]: (s[0], s[3], s[5], s[8].replace(tzinfo=None)) for s in scans}
    assert sorted((r.scan_id, r.item_id, r.predicted_label, r.scanned_at.replace(tzinfo=None)) for r in alerts) == [
        by_id[k] for k in sorted(expected)]


def test_conflicts_take_one_shuffle_and_one_sort(spark, capsys):
    """Made-up scans: one product with several classes at one moment, one with an hour between its classes."""
    start = dt.datetime(2025, 10, 6, 11, 30, tzinfo=UTC)
    rows = [(k, item, label, start + dt.timedelta(minutes=m)) for k, (item, label, m) in enumerate([
        (1, "Boot", 0), (1, "Scarf", 0), (1, "Boot", 0), (1, "Boot", 60), (1, "Boot", 121),
        (2, "Boot", 0), (2, "Boot", 60), (2, "Scarf", 60), (2, "Scarf", 90), (2, "Scarf", 121),
        (3, "Boot", 0), (3, "Scarf", 61)])]
    scans = spark.createDataFrame(rows, "scan_id long, item_id long, predicted_label string, scanned_at timestamp")
    judged = contradicted(scans)
    assert sorted(r.scan_id for r in judged.where("conflict").collect()) == [0, 1, 2, 3, 6, 7, 8]
    assert sorted(r.scan_id for r in judged.collect()) == list(range(len(rows)))
    assert contradicted(scans.limit(0)).count() == 0
    capsys.readouterr()
    contradicted(scans).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and plan.count(" Sort ") == 1


def test_old_scans_are_forgotten_when_a_batch_is_written(spark, tmp_path):
    """Made-up scans: most of the first batch is older than 14 days when it ends; the last batch has no valid scan."""
    def scan(k, item, label, day, minute=0):
        at = dt.datetime(2025, 10, 6, 8, minute, tzinfo=UTC) + dt.timedelta(days=day)
        return (k, "run", k, item, None, label, 0.9, 1.0, at, at)

    waves = [
        [scan(1, 1, "Boot", 0), scan(2, 1, "Scarf", 0, 5), scan(3, 2, "Boot", 1), scan(4, 3, "Boot", 20), scan(5, 1, "Boot", 30)],
        [scan(6, 2, "Scarf", 1, 5), scan(7, 3, "Scarf", 20, 5), scan(2, 1, "Scarf", 0, 5), scan(8, 1, "Scarf", 30, 5)],
        [scan(7, 3, "Scarf", 20, 5), scan(9, 3, "Boot", 20, 10)],
        [(10, "run", 10, None, None, "Boot", 0.9, 1.0, None, None)],
    ]
    kept, alerted = [], []
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, SCAN_EVENTS_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "scans" / f"wave_{i}"))
        jobs.alert_conflicting_scans(spark, f"{tmp_path}/scans/*/*.parquet", str(tmp_path / "alerts"), str(tmp_path / "ck"))
        kept.append(sorted(r.scan_id for r in spark.read.parquet(f"{tmp_path}/ck/recent_scans/{i % 2}").collect()))
        alerted.append(sorted(r.scan_id for r in spark.read.parquet(f"{tmp_path}/alerts/epoch={i:012d}").collect()))
    assert alerted == [[2], [7, 8], [9], []]
    assert kept == [[2, 4, 5], [4, 5, 7, 8], [4, 5, 7, 8, 9], [4, 5, 7, 8, 9]]

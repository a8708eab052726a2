"""Jobs over the warehouse scan log: scanner figures and the weekly demand trend.

Every job first keeps one row per scan_id (re-sent copies count once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import predictions as pred
from vitrine.operators import scans as ops
from vitrine.operators import trends
from vitrine.session import run_folder
from vitrine.schemas import TREND_LOG_SCHEMA
from vitrine.sinks.export import export_csv, read_csv_log
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.tables import read_table


def distinct_scans(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The scan log's chosen columns, one row per scan_id."""
    cols = ("scan_id",) + tuple(c for c in columns if c != "scan_id")
    return ops.distinct_scans(read_table(spark, root, "scan_log", *cols))


# DuckDB: one row per scan_id, and the UTC Monday of each scan.
SCANS_SQL = """
WITH scans AS (
  SELECT DISTINCT ON (scan_id) *,
         date_trunc('week', timezone('UTC', scanned_at))::DATE AS week_date
  FROM scan_log)
"""


def scan_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline scanner figures over distinct scans."""
    return ops.scan_kpis(distinct_scans(spark, root, "true_label", "predicted_label", "scan_time_ms"))


SCAN_KPIS_SQL = SCANS_SQL + """
SELECT count(*)::BIGINT AS items, count(true_label)::BIGINT AS labelled,
       count(*) FILTER (WHERE predicted_label = true_label)::BIGINT AS correct,
       CASE WHEN count(true_label) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE predicted_label = true_label)) / count(true_label)
       END::DOUBLE AS accuracy,
       avg(scan_time_ms)::DOUBLE AS avg_scan_ms
FROM scans
"""


def scan_batch_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Scanner figures per run (scan_batch_id), to compare runs."""
    return ops.scan_batch_kpis(distinct_scans(
        spark, root, "scan_batch_id", "true_label", "predicted_label", "scan_time_ms", "scanned_at"))


SCAN_BATCH_KPIS_SQL = SCANS_SQL + """
SELECT scan_batch_id, count(*)::BIGINT AS items, count(true_label)::BIGINT AS labelled,
       count(*) FILTER (WHERE predicted_label = true_label)::BIGINT AS correct,
       CASE WHEN count(true_label) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE predicted_label = true_label)) / count(true_label)
       END::DOUBLE AS accuracy,
       avg(scan_time_ms)::DOUBLE AS avg_scan_ms,
       min(scanned_at) AS first_scan_at, max(scanned_at) AS last_scan_at
FROM scans GROUP BY scan_batch_id
"""


def scan_category_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Scan accuracy per true category, weakest first."""
    return ops.scan_category_accuracy(distinct_scans(spark, root, "true_label", "predicted_label"))


SCAN_CATEGORY_ACCURACY_SQL = SCANS_SQL + """
, per AS (SELECT true_label AS category,
                 count(*) FILTER (WHERE predicted_label = true_label) AS correct,
                 count(*) AS total
          FROM scans WHERE true_label IS NOT NULL GROUP BY true_label),
q AS (SELECT *, (correct * 1000) // total AS q0, (correct * 1000) % total AS r FROM per)
SELECT category, correct::BIGINT AS correct, total::BIGINT AS total,
       (CASE WHEN 2 * r > total OR (2 * r = total AND q0 % 2 = 1) THEN q0 + 1 ELSE q0 END)
         / 10.0 AS accuracy
FROM q ORDER BY accuracy, category
"""


def accuracy_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Share of correct labelled scans per confidence tier, largest tier first."""
    return ops.accuracy_by_tier(distinct_scans(spark, root, "true_label", "predicted_label",
                                               "confidence"))


ACCURACY_BY_TIER_SQL = SCANS_SQL + """
, per AS (
  SELECT CASE WHEN isnan(confidence) THEN 'high' WHEN confidence >= 0.8 THEN 'high'
              WHEN confidence >= 0.5 THEN 'medium' ELSE 'low' END AS tier,
         count(*) AS n, count(*) FILTER (WHERE predicted_label = true_label) AS hits
  FROM scans WHERE true_label IS NOT NULL GROUP BY 1)
SELECT tier, n::BIGINT AS count, ((hits * 20000 + n) // (2 * n)) / 100.0 AS accuracy_pct
FROM per ORDER BY count DESC, tier
"""


def scan_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Model time per scan in 15 equal-width bins."""
    return ops.scan_time_histogram(distinct_scans(spark, root, "scan_time_ms"))


SCAN_TIME_HISTOGRAM_SQL = SCANS_SQL + """
, v AS (SELECT scan_time_ms AS x FROM scans WHERE scan_time_ms IS NOT NULL),
st AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS c FROM v),
counts AS (
  SELECT CASE WHEN st.hi = st.lo THEN 0
              ELSE least(floor((x - st.lo) / ((st.hi - st.lo) / 15)), 14) END::INTEGER AS bin,
         count(*) AS n
  FROM v, st GROUP BY 1)
SELECT b.bin::INTEGER AS bin, st.lo + b.bin * ((st.hi - st.lo) / 15) AS lower,
       st.lo + (b.bin + 1) * ((st.hi - st.lo) / 15) AS upper, coalesce(counts.n, 0)::BIGINT AS n
FROM st, range(0, 15) AS b(bin) LEFT JOIN counts ON counts.bin = b.bin
WHERE st.c > 0
ORDER BY bin
"""


def scan_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Mean model time per item and the items per second and hour it implies."""
    return ops.scan_throughput(distinct_scans(spark, root, "scan_time_ms"))


SCAN_THROUGHPUT_SQL = SCANS_SQL + """
, m AS (SELECT avg(scan_time_ms) AS a FROM scans)
SELECT a AS avg_scan_ms, CASE WHEN a = 0 THEN NULL ELSE 1000.0 / a END AS items_per_second,
       CASE WHEN a = 0 THEN NULL ELSE 1000.0 / a * 3600 END AS items_per_hour
FROM m
"""


def scan_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of scan time per class and overall."""
    return ops.scan_time_quantiles(distinct_scans(spark, root, "predicted_label", "scan_time_ms"))


def approx_distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products and exact scans per week and predicted class."""
    return ops.approx_distinct_items(distinct_scans(spark, root, "item_id", "predicted_label",
                                                    "scanned_at"))


# ---------------------------------------------------------------- weekly demand trend

def trend(spark: SparkSession, root: str) -> DataFrame:
    """The trend log: weekly counts per predicted category with week-over-week change."""
    scans = distinct_scans(spark, root, "predicted_label", "scanned_at")
    return trends.trend_log(trends.weekly_counts(scans))


TREND_SQL = SCANS_SQL + """
, counts AS (SELECT week_date, predicted_label AS category, count(*) AS count
             FROM scans GROUP BY ALL),
prev AS (SELECT *, lag(count) OVER (PARTITION BY category ORDER BY week_date) AS prev_count
         FROM counts),
q AS (SELECT *, (count - prev_count) * 1000 AS a FROM prev),
r AS (SELECT *, abs(a) // prev_count AS q0, abs(a) % prev_count AS rem FROM q),
trend AS (
  SELECT week_date, category, count::BIGINT AS count, prev_count::DOUBLE AS prev_count,
         (sign(a) * CASE WHEN 2 * rem > prev_count OR (2 * rem = prev_count AND q0 % 2 = 1)
                         THEN q0 + 1 ELSE q0 END) / 10.0 AS wow_change
  FROM r)
"""

TREND_LOG_SQL = TREND_SQL + "SELECT * FROM trend ORDER BY category, week_date"


def demand_trend_run(spark: SparkSession, root: str) -> DataFrame:
    """Compute the trend log, export it as CSV and return its rows."""
    folder = run_folder(spark, "trend")
    log = Warehouse(spark, folder).replace("trend_log", trend(spark, root))
    export_csv(log, f"{folder}/exports/trend_log")
    return log


def latest_week_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each category's count and change in the latest week, biggest rise first."""
    return trends.latest_week_summary(trend(spark, root))


LATEST_WEEK_SQL = TREND_SQL + """
, latest AS (SELECT week_date, category, count, wow_change FROM trend
             WHERE week_date = (SELECT max(week_date) FROM trend))
"""

LATEST_WEEK_SUMMARY_SQL = LATEST_WEEK_SQL + """
SELECT * FROM latest ORDER BY wow_change DESC NULLS LAST, category
"""


def weekly_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Weeks × class-name table of distinct scans, 0 where none."""
    classes = read_table(spark, root, "class_names")
    scans = distinct_scans(spark, root, "predicted_label", "scanned_at")
    return trends.weekly_pivot(scans, pred.class_names_in_order(classes))


def weekly_pivot_sql(class_names: list[str]) -> str:
    """DuckDB SQL of the weekly pivot for the given class columns."""
    cols = ",\n       ".join(
        f"count(*) FILTER (WHERE predicted_label = '{c}')::BIGINT AS \"{c}\"" for c in class_names)
    return SCANS_SQL + f"""
SELECT week_date,
       {cols}
FROM scans GROUP BY week_date ORDER BY week_date
"""


def weeks_tracked(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct scan weeks with the first and latest week."""
    return trends.weeks_tracked(read_table(spark, root, "scan_log", "scanned_at"))


WEEKS_TRACKED_SQL = SCANS_SQL + """
SELECT count(DISTINCT week_date)::BIGINT AS weeks, min(week_date) AS first_week,
       max(week_date) AS latest_week
FROM scans
"""


def hottest_and_sharpest(spark: SparkSession, root: str) -> DataFrame:
    """Largest rise and sharpest drop among the latest week's categories."""
    return trends.hottest_and_sharpest(trends.latest_week_summary(trend(spark, root)))


HOTTEST_AND_SHARPEST_SQL = LATEST_WEEK_SQL + """
, hot AS (SELECT category, wow_change FROM latest WHERE wow_change > 0
          ORDER BY wow_change DESC, category LIMIT 1),
cold AS (SELECT category, wow_change FROM latest WHERE wow_change < 0
         ORDER BY wow_change, category LIMIT 1)
SELECT (SELECT category FROM hot) AS hottest_category, (SELECT wow_change FROM hot) AS hottest_change,
       (SELECT category FROM cold) AS drop_category, (SELECT wow_change FROM cold) AS drop_change
"""


def rising_falling(spark: SparkSession, root: str) -> DataFrame:
    """Latest-week categories that rose or fell, biggest change first."""
    return trends.rising_falling(trends.latest_week_summary(trend(spark, root)))


RISING_FALLING_SQL = LATEST_WEEK_SQL + """
SELECT CASE WHEN wow_change > 0 THEN 'rising' ELSE 'falling' END AS direction,
       category, count, wow_change
FROM latest WHERE wow_change <> 0 ORDER BY wow_change DESC, category
"""


def csv_export_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the trend log as CSV with header, read it back with the declared schema."""
    path = export_csv(trend(spark, root), f"{run_folder(spark, 'trend-csv')}/trend_log")
    return read_csv_log(spark, path, TREND_LOG_SCHEMA)


def scan_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per scan day: how many distinct scans reached the log more than a day late."""
    return ops.arrival_delay(distinct_scans(spark, root, "scanned_at", "received_at"))


SCAN_ARRIVAL_DELAY_SQL = SCANS_SQL + """
, d AS (SELECT timezone('UTC', scanned_at)::DATE AS scan_date,
               (epoch_us(received_at) - epoch_us(scanned_at)) / 1e6 AS delay_s FROM scans)
SELECT scan_date, count(*)::BIGINT AS scans,
       count(*) FILTER (WHERE delay_s > 86400)::BIGINT AS late_scans,
       (count(*) FILTER (WHERE delay_s > 86400) / count(*))::DOUBLE AS late_share,
       avg(delay_s)::DOUBLE AS mean_delay_s, max(delay_s)::DOUBLE AS max_delay_s
FROM d GROUP BY scan_date ORDER BY scan_date
"""


def scan_run_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Scanner runs far from their week's other runs, to spot failing scanners."""
    return ops.run_outliers(scan_batch_kpis(spark, root))


SCAN_RUN_OUTLIERS_SQL = f"""
WITH runs AS (SELECT *, date_trunc('week', first_scan_at)::DATE AS week_date FROM ({SCAN_BATCH_KPIS_SQL})),
medians AS (
  SELECT *, median(accuracy) OVER w AS accuracy_median, median(avg_scan_ms) OVER w AS scan_ms_median
  FROM runs WINDOW w AS (PARTITION BY week_date)),
spreads AS (
  SELECT *, median(abs(accuracy - accuracy_median)) OVER w AS accuracy_mad,
         median(abs(avg_scan_ms - scan_ms_median)) OVER w AS scan_ms_mad
  FROM medians WINDOW w AS (PARTITION BY week_date)),
judged AS (
  SELECT *, coalesce(abs(accuracy - accuracy_median) > 3 * accuracy_mad + 1e-9, false) AS accuracy_outlier,
         coalesce(abs(avg_scan_ms - scan_ms_median) > 3 * scan_ms_mad + 1e-9, false) AS scan_ms_outlier
  FROM spreads)
SELECT scan_batch_id, week_date, items, accuracy, accuracy_median, accuracy_mad, accuracy_outlier,
       avg_scan_ms, scan_ms_median, scan_ms_mad, scan_ms_outlier
FROM judged WHERE accuracy_outlier OR scan_ms_outlier
"""


def demand_forecast_run(spark: SparkSession, root: str, weeks_ahead: int = 4) -> DataFrame:
    """Forecast each category's scans for the coming weeks and export the forecast as CSV."""
    counts = trends.weekly_counts(distinct_scans(spark, root, "scanned_at", "predicted_label"))
    warehouse = Warehouse(spark, run_folder(spark, "forecast"))
    forecast = warehouse.replace("forecast", trends.demand_forecast(counts, weeks_ahead))
    export_csv(forecast.orderBy("category", "week_date"), f"{warehouse.root}/exports/demand_forecast")
    return forecast


DEMAND_FORECAST_SQL = SCANS_SQL + """,
counts AS (SELECT week_date, predicted_label AS category, count(*) AS n FROM scans GROUP BY ALL),
span AS (SELECT min(week_date) AS first_week, max(week_date) AS last_week FROM counts),
calendar AS (
  SELECT unnest(generate_series(first_week, last_week, INTERVAL 7 DAY))::DATE AS week_date FROM span),
filled AS (
  SELECT k.category, w.week_date, coalesce(c.n, 0) AS n, date_diff('day', w.week_date, last_week) // 7 AS age
  FROM (SELECT DISTINCT category FROM counts) k, calendar w, span LEFT JOIN counts c
    ON c.category = k.category AND c.week_date = w.week_date),
lines AS (
  SELECT category, coalesce(regr_slope(n, -age) FILTER (WHERE age < 8), 0) AS slope,
         avg(n) FILTER (WHERE age < 8) AS mean, avg(-age) FILTER (WHERE age < 8) AS middle,
         coalesce(regr_slope(n, -age) FILTER (WHERE age BETWEEN 1 AND 8), 0) AS old_slope,
         avg(n) FILTER (WHERE age BETWEEN 1 AND 8) AS old_mean,
         avg(-age) FILTER (WHERE age BETWEEN 1 AND 8) AS old_middle,
         sum(n) FILTER (WHERE age = 0)::BIGINT AS last_count
  FROM filled GROUP BY category)
SELECT category, (last_week + 7 * ahead)::DATE AS week_date,
       round(greatest(mean + slope * (ahead - middle), 0), 3)::DOUBLE AS forecast,
       round(slope, 3)::DOUBLE AS trend, last_count,
       round(CASE WHEN old_mean IS NOT NULL THEN greatest(old_mean - old_slope * old_middle, 0) END, 3)::DOUBLE
         AS last_forecast
FROM lines, span, (SELECT unnest([1, 2, 3, 4])::INTEGER AS ahead)
"""

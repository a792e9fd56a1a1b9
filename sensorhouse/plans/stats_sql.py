"""Expected-result SQL (DuckDB dialect) for the statistical jobs whose results SQL can state
exactly (the sketch-based and sampled jobs are checked against error bounds instead)."""

from sensorhouse.plans.sensor_sql import SENSOR_SILVER_CTE

ZSCORE_ANOMALIES_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
, g AS (
    SELECT *, count(reading_value) OVER w AS n, avg(reading_value) OVER w AS m, stddev_samp(reading_value) OVER w AS s
    FROM silver WHERE reading_value IS NOT NULL
    WINDOW w AS (PARTITION BY sensor_id, date)
)
SELECT bronze_record_id, sensor_id, timestamp, reading_value, (reading_value - m) / s AS z, is_anomaly
FROM g WHERE n >= 3 AND s > 0 AND abs((reading_value - m) / s) > 3
"""
)

SENSOR_ROLLING_AVERAGE_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
SELECT bronze_record_id, sensor_id, timestamp, reading_value,
    avg(reading_value) OVER w AS rolling_avg, count(reading_value) OVER w AS rolling_count
FROM silver
WINDOW w AS (PARTITION BY sensor_id ORDER BY timestamp
    RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)
"""
)

SENSOR_SILENCE_GAPS_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
, t AS (SELECT DISTINCT sensor_id, timestamp FROM silver),
p AS (SELECT sensor_id, lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS gap_start,
    timestamp AS gap_end FROM t)
SELECT sensor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 6 * 3600000000
"""
)

"""Expected-result SQL (DuckDB dialect) for retention and for the reconciliation of gold
with silver."""

from sensorhouse.plans.sensor_sql import SENSOR_SILVER_CTE, silver_cte

LAYER_RETENTION_SQL = f"""
WITH {SENSOR_SILVER_CTE},
stored AS (
    SELECT 'sensor_bronze' AS table_name, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS day, 90 AS keep FROM sensor_readings
    UNION ALL SELECT 'sensor_silver', date, 365 FROM silver
    UNION ALL SELECT 'sensor_metrics_daily', date, 730
        FROM (SELECT DISTINCT date, sensor_id, sensor_type, location FROM silver WHERE quality_score >= 50)
    UNION ALL SELECT 'sensor_metrics_hourly', date, 730
        FROM (SELECT DISTINCT date, hour, sensor_type, location FROM silver WHERE quality_score >= 50)
    UNION ALL SELECT 'sensor_anomalies', date, 730 FROM silver WHERE is_anomaly
),
runs(run_date, last_run) AS (
    VALUES (DATE '2025-06-15', NULL), (DATE '2026-03-15', DATE '2025-06-15'), (DATE '2027-03-15', DATE '2026-03-15')
),
names(table_name) AS (
    VALUES ('sensor_bronze'), ('sensor_silver'), ('sensor_metrics_daily'), ('sensor_metrics_hourly'), ('sensor_anomalies')
)
SELECT run_date, n.table_name,
    count(s.day) FILTER (WHERE last_run IS NULL OR day >= last_run - keep) AS rows_before,
    count(s.day) FILTER (WHERE (last_run IS NULL OR day >= last_run - keep) AND day < run_date - keep) AS rows_removed,
    count(s.day) FILTER (WHERE day >= run_date - keep) AS rows_kept,
    min(s.day) FILTER (WHERE day >= run_date - keep) AS oldest_date
FROM runs CROSS JOIN names n LEFT JOIN stored s ON s.table_name = n.table_name
GROUP BY run_date, n.table_name
"""

_EARLY = "(SELECT * FROM sensor_readings WHERE batch_id <= 25)"

GOLD_RECONCILIATION_SQL = f"""
WITH {SENSOR_SILVER_CTE}, {silver_cte("e_", _EARLY)},
sides AS (
    SELECT date, t AS table_name, 's' AS side, reading_value AS v FROM silver,
        (VALUES ('sensor_metrics_daily'), ('sensor_metrics_hourly'), ('sensor_anomalies')) n(t)
    WHERE CASE WHEN t = 'sensor_anomalies' THEN is_anomaly ELSE quality_score >= 50 END
    UNION ALL
    SELECT date, t, 'g', reading_value FROM e_silver,
        (VALUES ('sensor_metrics_daily'), ('sensor_metrics_hourly'), ('sensor_anomalies')) n(t)
    WHERE CASE WHEN t = 'sensor_anomalies' THEN is_anomaly ELSE quality_score >= 50 END
),
sums AS (
    SELECT date, table_name, count(*) FILTER (WHERE side = 's') AS silver_count, count(*) FILTER (WHERE side = 'g') AS gold_count,
        coalesce(sum(v) FILTER (WHERE side = 's'), 0.0) AS silver_sum, coalesce(sum(v) FILTER (WHERE side = 'g'), 0.0) AS gold_sum
    FROM sides GROUP BY date, table_name
)
SELECT *, silver_count = gold_count AND abs(silver_sum - gold_sum) < 0.005 AS reconciled FROM sums
"""

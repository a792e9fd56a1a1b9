"""Expected-result SQL (DuckDB dialect) for the jobs that find incidents, rejected rows,
disagreeing readings and failing checks. Timestamps are UTC wall-clock values."""

from sensorhouse.plans.sensor_sql import SENSOR_ANOMALY_ALERTS_SQL, SENSOR_SILVER_CTE

ANOMALY_INCIDENTS_SQL = f"""
WITH alerts AS ({SENSOR_ANOMALY_ALERTS_SQL}),
marked AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 6 HOUR, true) AS opens
    FROM alerts WINDOW w AS (PARTITION BY sensor_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY sensor_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS n
    FROM marked
)
SELECT sensor_id, min(timestamp) AS incident_start, max(timestamp) AS incident_end, count(*) AS alerts,
    count(*) FILTER (WHERE deviation_type = 'BELOW_THRESHOLD') AS below_alerts,
    count(*) FILTER (WHERE deviation_type = 'ABOVE_THRESHOLD') AS above_alerts, max(deviation_amount) AS max_deviation
FROM numbered GROUP BY sensor_id, n
"""

BRONZE_REJECT_QUARANTINE_SQL = f"""
WITH {SENSOR_SILVER_CTE}
SELECT record_id, batch_id, source_file, sensor_id, sensor_type, timestamp, reading_value,
    CASE WHEN ts IS NULL THEN 'bad_timestamp' ELSE 'missing_key' END AS reason, NULL AS kept_record_id
FROM parsed WHERE ts IS NULL OR sensor_id IS NULL OR sensor_type IS NULL
UNION ALL
SELECT record_id, batch_id, source_file, sensor_id, sensor_type, timestamp, reading_value, 'duplicate', kept
FROM (SELECT *, first_value(record_id) OVER (PARTITION BY sensor_id, ts ORDER BY rn) AS kept FROM ranked)
WHERE rn > 1
"""

SILVER_DEVICE_CONSISTENCY_SQL = f"""
WITH {SENSOR_SILVER_CTE},
sides AS (
    SELECT sensor_id, date_trunc('second', timestamp) AS sec, reading_value AS v, 's' AS side FROM silver
    UNION ALL
    SELECT m.sensor_id, date_trunc('second', CAST(r.timestamp AS TIMESTAMP)),
        CASE WHEN isnan(r.reading_value) THEN NULL ELSE r.reading_value END, 'd'
    FROM device_sensor_readings r JOIN device_sensors m
        ON r.device_id = m.device_id AND r.sensor_type = m.sensor_type
        AND CAST(r.timestamp AS TIMESTAMP) >= timezone('UTC', m.mounted_at)
        AND (m.removed_at IS NULL OR CAST(r.timestamp AS TIMESTAMP) < timezone('UTC', m.removed_at))
),
shared AS (
    SELECT DISTINCT a.sensor_id, a.sec FROM sides a JOIN sides b
        ON a.sensor_id = b.sensor_id AND a.sec = b.sec AND a.v IS NOT DISTINCT FROM b.v
    WHERE a.side = 's' AND b.side = 'd'
),
found AS (
    SELECT sensor_id, sec, bool_or(side = 's') AS s, bool_or(side = 'd') AS d FROM sides GROUP BY sensor_id, sec
)
SELECT CAST(f.sec AS DATE) AS date, f.sensor_id, count(*) AS readings, count(*) FILTER (WHERE s AND d) AS in_both,
    count(*) FILTER (WHERE s AND NOT d) AS sensor_only, count(*) FILTER (WHERE d AND NOT s) AS device_only,
    count(*) FILTER (WHERE s AND d AND x.sec IS NULL) AS conflicting
FROM found f LEFT JOIN shared x ON f.sensor_id = x.sensor_id AND f.sec = x.sec
GROUP BY 1, 2
"""

SENSOR_ALIGNED_SERIES_SQL = f"""
WITH {SENSOR_SILVER_CTE},
instants AS (
    SELECT sensor_id, timestamp AS t1, avg(reading_value) AS v1 FROM silver WHERE reading_value IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT *, lead(t1) OVER w AS t2, lead(v1) OVER w AS v2 FROM instants WINDOW w AS (PARTITION BY sensor_id ORDER BY t1)
)
SELECT sensor_id, t1 AS grid_time, v1 AS value, true AS measured FROM pairs WHERE t1 = date_trunc('hour', t1)
UNION ALL
SELECT sensor_id, g, v1 + (v2 - v1) * (epoch_us(g) - epoch_us(t1)) / (epoch_us(t2) - epoch_us(t1)), false
FROM (SELECT *, unnest(generate_series(date_trunc('hour', t1) + INTERVAL 1 HOUR, t2 - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS g
      FROM pairs WHERE t2 - t1 <= INTERVAL 6 HOUR)
"""

QUALITY_CHECK_ALERTS_SQL = """
WITH results AS (
    SELECT *, row_number() OVER (PARTITION BY layer, table_name, check_name, column_name
                                 ORDER BY check_timestamp, check_id) AS n
    FROM (SELECT DISTINCT * FROM validation_log) WHERE passed IS NOT NULL
),
opened AS (
    SELECT f.* FROM results f LEFT JOIN results p ON p.n = f.n - 1 AND p.layer = f.layer AND p.table_name = f.table_name
        AND p.check_name = f.check_name AND p.column_name IS NOT DISTINCT FROM f.column_name
    WHERE NOT f.passed AND (p.n IS NULL OR p.passed)
),
bounded AS (
    SELECT o.*, (SELECT min(r.n) FROM results r WHERE r.passed AND r.n > o.n AND r.layer = o.layer
        AND r.table_name = o.table_name AND r.check_name = o.check_name
        AND r.column_name IS NOT DISTINCT FROM o.column_name) AS until
    FROM opened o
)
SELECT o.check_id AS alert_id, o.layer, o.table_name, o.check_name, o.column_name,
    timezone('UTC', o.check_timestamp) AS opened_at,
    timezone('UTC', max(r.check_timestamp) FILTER (WHERE r.n = o.until)) AS resolved_at,
    count(*) FILTER (WHERE NOT r.passed) AS failures,
    timezone('UTC', max(r.check_timestamp) FILTER (WHERE NOT r.passed)) AS last_failed_at,
    max(r.observed) FILTER (WHERE NOT r.passed) AS worst_observed
FROM bounded o JOIN results r ON r.layer = o.layer AND r.table_name = o.table_name AND r.check_name = o.check_name
    AND r.column_name IS NOT DISTINCT FROM o.column_name AND r.n >= o.n AND (o.until IS NULL OR r.n <= o.until)
GROUP BY ALL
"""

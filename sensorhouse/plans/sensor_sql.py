"""Expected-result SQL (DuckDB dialect) for the sensor-profile jobs.

Each constant states, over views named after the input tables, what the job of the same
name returns. The test suite runs them in DuckDB and compares the rows with the Spark
jobs' results. Timestamps are returned as UTC wall-clock values.
"""

# Silver rows, built from the raw readings: strict ISO parse (no zone = UTC), rows without
# a time, id or type dropped, latest delivery per (raw id, instant), ids normalised,
# defaults filled, anomalies flagged and quality scored.
_SILVER_TEMPLATE = r"""
__P__parsed AS (
    SELECT r.*,
        CASE WHEN regexp_full_match(r.timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN timezone('UTC', try_cast(
                CASE WHEN regexp_matches(r.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN r.timestamp
                     ELSE r.timestamp || '+00:00' END AS TIMESTAMPTZ))
        END AS ts
    FROM __SRC__ r
),
__P__ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY __PART__sensor_id, ts ORDER BY ingestion_timestamp DESC, record_id DESC) AS rn
    FROM __P__parsed
    WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND sensor_type IS NOT NULL
),
__P__flagged AS (
    SELECT upper(trim(sensor_id, ' ')) AS sensor_id, sensor_type, ts AS timestamp,
        CAST(ts AS DATE) AS date, year(ts) AS year, month(ts) AS month, day(ts) AS day, hour(ts) AS hour,
        reading_value, unit,
        coalesce(status, 'UNKNOWN') AS status, coalesce(location, 'UNKNOWN') AS location,
        coalesce(battery_level, 0.0) AS battery_level, coalesce(signal_strength, 0) AS signal_strength,
        coalesce(CASE sensor_type
            WHEN 'temperature' THEN reading_value < -50 OR reading_value > 150
            WHEN 'pressure' THEN reading_value < 0 OR reading_value > 1000
            WHEN 'humidity' THEN reading_value < 0 OR reading_value > 100
            WHEN 'vibration' THEN reading_value < 0 OR reading_value > 500
            ELSE false END, false) AS is_anomaly,
        record_id AS bronze_record_id,
        timezone('UTC', ingestion_timestamp) AS ingestion_timestamp
    FROM __P__ranked WHERE rn = 1
),
__P__silver AS (
    SELECT *,
        CAST(CASE WHEN reading_value IS NULL THEN 0
             WHEN is_anomaly THEN 50
             WHEN battery_level > 20 AND signal_strength >= 3 THEN 100
             ELSE 75 END AS INTEGER) AS quality_score
    FROM __P__flagged
)
"""


def silver_cte(prefix: str = "", source: str = "sensor_readings", per_load: bool = False) -> str:
    """The silver CTE chain with names prefixed by ``prefix``, built from ``source``
    (a table or a parenthesised query); ``per_load`` keeps the latest delivery per
    key within each load instead of across loads."""
    return (
        _SILVER_TEMPLATE.replace("__P__", prefix)
        .replace("__SRC__", source)
        .replace("__PART__", "batch_id, " if per_load else "")
    )


SENSOR_SILVER_CTE = silver_cte()

SENSOR_DAILY_CTE = (
    SENSOR_SILVER_CTE
    + r""",
daily_base AS (
    SELECT date, sensor_id, sensor_type, location,
        count(reading_value) AS total_readings,
        avg(reading_value) AS avg_reading, min(reading_value) AS min_reading, max(reading_value) AS max_reading,
        stddev_samp(reading_value) AS std_reading,
        avg(quality_score) AS avg_quality_score,
        count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
        count(*) FILTER (WHERE reading_value IS NULL) AS null_readings,
        avg(battery_level) AS avg_battery_level, min(battery_level) AS min_battery_level,
        avg(signal_strength) AS avg_signal_strength,
        min(timestamp) AS first_reading_timestamp, max(timestamp) AS last_reading_timestamp,
        count(*) AS raw_record_count
    FROM silver WHERE quality_score >= 50
    GROUP BY date, sensor_id, sensor_type, location
),
daily AS (
    SELECT *,
        (total_readings - null_readings) / total_readings * 100 AS data_quality_pct,
        anomaly_count / total_readings * 100 AS anomaly_rate_pct,
        max_reading - min_reading AS reading_range,
        CASE WHEN avg_battery_level > 50 AND avg_signal_strength >= 3 THEN 'HEALTHY'
             WHEN avg_battery_level > 20 AND avg_signal_strength >= 2 THEN 'WARNING'
             ELSE 'CRITICAL' END AS sensor_health_score,
        year(date) AS year, month(date) AS month
    FROM daily_base
)
"""
)

SENSOR_SILVER_BUILD_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
SELECT sensor_id, sensor_type, timestamp, date, year, month, day, hour, reading_value, unit, status, location,
    battery_level, signal_strength, is_anomaly, quality_score, bronze_record_id, ingestion_timestamp
FROM silver
"""
)

SENSOR_DAILY_METRICS_SQL = (
    "WITH "
    + SENSOR_DAILY_CTE
    + """
SELECT date, sensor_id, sensor_type, location, total_readings, avg_reading, min_reading, max_reading,
    std_reading, avg_quality_score, anomaly_count, null_readings, avg_battery_level, min_battery_level,
    avg_signal_strength, first_reading_timestamp, last_reading_timestamp, raw_record_count,
    data_quality_pct, anomaly_rate_pct, reading_range, sensor_health_score, year, month
FROM daily
"""
)

SENSOR_HOURLY_METRICS_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + r"""
, hourly AS (
    SELECT date, hour, sensor_type, location,
        count(reading_value) AS total_readings,
        avg(reading_value) AS avg_reading, min(reading_value) AS min_reading, max(reading_value) AS max_reading,
        count(DISTINCT sensor_id) AS active_sensors,
        avg(quality_score) AS avg_quality_score,
        count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
        avg(battery_level) AS avg_battery_level,
        avg(signal_strength) AS avg_signal_strength
    FROM silver WHERE quality_score >= 50
    GROUP BY date, hour, sensor_type, location
)
SELECT *,
    CAST(CAST(CAST(anomaly_count / total_readings * 100 AS VARCHAR) AS DECIMAL(38, 12)) AS DECIMAL(5, 2)) AS anomaly_rate_pct,
    hour AS hour_of_day,
    strftime(date, '%Y-%m-%d') || ' ' || CAST(hour AS VARCHAR) || ':00:00' AS datetime
FROM hourly
"""
)

SENSOR_ANOMALY_ALERTS_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + r"""
, bounds AS (
    SELECT *,
        CASE sensor_type WHEN 'temperature' THEN -50.0 WHEN 'pressure' THEN 0.0 WHEN 'humidity' THEN 0.0
             WHEN 'vibration' THEN 0.0 ELSE 0.0 END AS expected_min,
        CASE sensor_type WHEN 'temperature' THEN 150.0 WHEN 'pressure' THEN 1000.0 WHEN 'humidity' THEN 100.0
             WHEN 'vibration' THEN 500.0 ELSE 1000.0 END AS expected_max
    FROM silver WHERE is_anomaly
), dev AS (
    SELECT *,
        CASE WHEN reading_value < expected_min THEN 'BELOW_THRESHOLD'
             WHEN reading_value > expected_max THEN 'ABOVE_THRESHOLD' ELSE 'UNKNOWN' END AS deviation_type,
        CASE WHEN reading_value < expected_min THEN expected_min - reading_value
             WHEN reading_value > expected_max THEN reading_value - expected_max ELSE 0.0 END AS deviation_amount,
        CASE WHEN quality_score < 25 THEN 'CRITICAL' WHEN quality_score < 50 THEN 'HIGH'
             WHEN quality_score < 75 THEN 'MEDIUM' ELSE 'LOW' END AS severity
    FROM bounds
)
SELECT bronze_record_id, sensor_id, sensor_type, timestamp, date, location, reading_value, expected_min,
    expected_max, deviation_type, deviation_amount, severity, status, battery_level, signal_strength, quality_score,
    'Anomaly detected on sensor ' || sensor_id || ' (' || sensor_type || '): ' || deviation_type || ' by '
        || CAST(CAST(round(CAST(CAST(deviation_amount AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS VARCHAR)
        || ' units' AS alert_message
FROM dev
"""
)

ANOMALY_DISTRIBUTION_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
SELECT sensor_type, 'MEDIUM' AS severity, count(*) AS count
FROM silver WHERE is_anomaly GROUP BY sensor_type ORDER BY sensor_type
"""
)

SENSOR_SILVER_SUMMARY_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
SELECT count(*) AS total_records, count(DISTINCT sensor_id) AS unique_sensors,
    count(DISTINCT sensor_type) AS sensor_types, min(timestamp) AS earliest, max(timestamp) AS latest,
    avg(quality_score) AS avg_quality_score, count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM silver
"""
)

SILVER_TYPE_SUMMARY_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
SELECT sensor_type, count(*) AS count, avg(reading_value) AS avg_value, avg(quality_score) AS avg_quality
FROM silver GROUP BY sensor_type ORDER BY sensor_type
"""
)

CLEANSING_FUNNEL_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
, stages AS (
    SELECT count(*) AS rows_in,
        count(*) FILTER (WHERE ts IS NULL) AS lost_bad_timestamp,
        count(*) FILTER (WHERE ts IS NOT NULL AND (sensor_id IS NULL OR sensor_type IS NULL)) AS lost_missing_keys,
        count(*) FILTER (WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND sensor_type IS NOT NULL) AS candidates
    FROM parsed
), outs AS (
    SELECT count(*) AS rows_out, count(*) FILTER (WHERE is_anomaly) AS anomaly_count FROM silver
)
SELECT rows_in, lost_bad_timestamp, lost_missing_keys, candidates - rows_out AS lost_duplicates, rows_out,
    anomaly_count, CASE WHEN rows_out > 0 THEN anomaly_count / rows_out * 100 END AS anomaly_pct
FROM stages, outs
"""
)

SYSTEM_HEALTH_SQL = (
    "WITH "
    + SENSOR_DAILY_CTE
    + """
SELECT count(DISTINCT sensor_id) AS total_sensors, avg(avg_reading) AS system_avg_reading,
    avg(avg_quality_score) AS system_quality_score, sum(anomaly_count) AS total_anomalies,
    avg(avg_battery_level) AS avg_battery_level
FROM daily
"""
)

HEALTH_DISTRIBUTION_SQL = (
    "WITH "
    + SENSOR_DAILY_CTE
    + """
SELECT sensor_health_score, count(DISTINCT sensor_id) AS sensor_count FROM daily GROUP BY sensor_health_score
"""
)

TOP_ACTIVE_SENSORS_SQL = (
    "WITH "
    + SENSOR_DAILY_CTE
    + """
, g AS (
    SELECT sensor_id, sensor_type, sum(total_readings) AS total_readings, avg(avg_quality_score) AS avg_quality
    FROM daily GROUP BY sensor_id, sensor_type
)
SELECT CAST(row_number() OVER (ORDER BY total_readings DESC, sensor_id, sensor_type) AS INTEGER) AS rank,
    sensor_id, sensor_type, CAST(total_readings AS BIGINT) AS total_readings, avg_quality
FROM g ORDER BY rank LIMIT 10
"""
)

LOCATION_REPORT_SQL = (
    "WITH "
    + SENSOR_DAILY_CTE
    + """
SELECT location, count(DISTINCT sensor_id) AS sensors, CAST(sum(total_readings) AS BIGINT) AS readings,
    avg(avg_quality_score) AS avg_quality, CAST(sum(anomaly_count) AS BIGINT) AS anomalies
FROM daily GROUP BY location ORDER BY readings DESC, location
"""
)

SENSOR_TYPE_REPORT_SQL = (
    "WITH "
    + SENSOR_DAILY_CTE
    + """
SELECT sensor_type, count(DISTINCT sensor_id) AS sensors, avg(avg_reading) AS avg_value,
    avg(avg_quality_score) AS avg_quality, CAST(sum(anomaly_count) AS BIGINT) AS total_anomalies
FROM daily GROUP BY sensor_type ORDER BY sensor_type
"""
)

TOP_SENSORS_RECENT_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
, g AS (
    SELECT sensor_id, sensor_type, avg(reading_value) AS avg_reading, count(*) AS total_readings,
        max(reading_value) AS max_reading
    FROM silver WHERE date >= DATE '2025-04-01' - INTERVAL 7 DAY
    GROUP BY sensor_id, sensor_type
)
SELECT CAST(row_number() OVER (ORDER BY avg_reading DESC NULLS LAST, sensor_id, sensor_type) AS INTEGER) AS rank,
    sensor_id, sensor_type, avg_reading, total_readings, max_reading
FROM g ORDER BY rank LIMIT 10
"""
)

DAILY_METRICS_WITH_REGISTRY_SQL = (
    "WITH "
    + SENSOR_DAILY_CTE
    + """
SELECT d.date, d.sensor_id, d.sensor_type, d.location, d.total_readings, d.avg_reading, d.sensor_health_score,
    r.model, r.firmware_version, r.installed_on, r.active, r.location AS registry_location,
    r.sensor_id IS NOT NULL AS registered
FROM daily d LEFT JOIN sensor_registry r ON d.sensor_id = r.sensor_id
"""
)

ORPHAN_SENSOR_REPORT_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
SELECT s.sensor_id, count(*) AS readings, min(s.timestamp) AS first_seen, max(s.timestamp) AS last_seen,
    count(DISTINCT s.location) AS locations
FROM silver s
WHERE NOT EXISTS (SELECT 1 FROM sensor_registry r WHERE r.sensor_id = s.sensor_id)
GROUP BY s.sensor_id
"""
)

INGESTION_DATE_DISTRIBUTION_SQL = """
SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingestion_date, count(*) AS record_count
FROM sensor_readings GROUP BY 1 ORDER BY 1
"""

SENSOR_BRONZE_SUMMARY_SQL = """
SELECT count(*) AS total_records, count(DISTINCT sensor_id) AS unique_sensors,
    count(DISTINCT sensor_type) AS sensor_types, min(timestamp) AS earliest_reading,
    max(timestamp) AS latest_reading,
    count(DISTINCT CAST(timezone('UTC', ingestion_timestamp) AS DATE)) AS ingestion_batches
FROM sensor_readings
"""

KEY_DUPLICATE_COUNT_SQL = """
WITH k AS (SELECT count(*) AS total_records,
    (SELECT count(*) FROM (SELECT DISTINCT sensor_id, timestamp FROM sensor_readings)) AS distinct_keys
    FROM sensor_readings)
SELECT total_records, distinct_keys, total_records - distinct_keys AS duplicate_records,
    (total_records - distinct_keys) / total_records * 100 AS duplicate_pct
FROM k
"""

VALUE_DISTRIBUTION_SQL = """
SELECT sensor_type AS value, count(*) AS count, count(*) / (SELECT count(*) FROM sensor_readings) * 100 AS pct
FROM sensor_readings GROUP BY sensor_type ORDER BY count DESC, value NULLS LAST
"""

LATE_ARRIVAL_REPORT_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
, p AS (
    SELECT batch_id, ts, date_diff('day', CAST(ts AS DATE), CAST(timezone('UTC', ingestion_timestamp) AS DATE)) AS lag,
        timezone('UTC', ingestion_timestamp) AS loaded
    FROM parsed WHERE ts IS NOT NULL
)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE lag <= 1) AS on_time,
    count(*) FILTER (WHERE lag > 1) AS late, CAST(max(lag) AS INTEGER) AS max_lag_days,
    count(*) FILTER (WHERE ts > loaded) AS future
FROM p GROUP BY batch_id
"""
)

BATTERY_DRAIN_FORECAST_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
, u AS (
    SELECT sensor_id, timestamp, battery_level AS b, epoch_us(timestamp) / 86400000000.0 AS d
    FROM silver WHERE battery_level > 0
), g AS (
    SELECT sensor_id, count(*) AS readings, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
        arg_max(b, d) AS last_battery, regr_slope(b, d) AS drain_per_day
    FROM u GROUP BY sensor_id
)
SELECT *, CASE WHEN drain_per_day < 0 THEN last_battery / (-drain_per_day) END AS days_to_empty
FROM g WHERE readings >= 3
"""
)

SENSOR_DAILY_UPTIME_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
SELECT date, sensor_id, count(*) AS readings, count(DISTINCT hour) AS active_hours,
    count(DISTINCT hour) / 24.0 * 100.0 AS uptime_pct
FROM silver GROUP BY date, sensor_id
"""
)

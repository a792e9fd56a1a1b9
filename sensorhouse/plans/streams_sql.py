"""Expected-result SQL (DuckDB dialect) for the streaming jobs: the final tables a complete
replay of the message stream must leave. Timestamps are UTC wall-clock values."""

# Messages once each, as first delivered (redeliveries repeat message_id and event_time).
_MESSAGES = """
messages AS (
    SELECT message_id, sensor_id, sensor_type, timezone('UTC', event_time) AS event_time,
        reading_value, status, battery_level
    FROM (SELECT *, row_number() OVER (PARTITION BY message_id, event_time
                                       ORDER BY arrival_time, stream_partition, stream_offset) AS first
          FROM stream_readings)
    WHERE first = 1
)
"""

STREAM_HOURLY_WINDOW_METRICS_SQL = (
    "WITH "
    + _MESSAGES
    + """
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
    sensor_type, count(*) AS messages, count(reading_value) AS readings, avg(reading_value) AS avg_reading,
    min(reading_value) AS min_reading, max(reading_value) AS max_reading, count(DISTINCT sensor_id) AS sensors
FROM messages GROUP BY 1, 2, sensor_type
"""
)

STREAM_DEDUP_LATEST_SQL = """
SELECT sensor_id, event_time, message_id, reading_value, battery_level, arrival_time FROM (
    SELECT sensor_id, timezone('UTC', event_time) AS event_time, message_id, reading_value, battery_level,
        timezone('UTC', arrival_time) AS arrival_time,
        row_number() OVER (PARTITION BY sensor_id, event_time
                           ORDER BY arrival_time DESC, stream_partition DESC, stream_offset DESC) AS k
    FROM stream_readings)
WHERE k = 1
"""

STREAM_ANOMALY_ALERTS_SQL = (
    "WITH "
    + _MESSAGES
    + """
, b AS (
    SELECT *,
        CASE sensor_type WHEN 'temperature' THEN -50.0 WHEN 'pressure' THEN 0.0 WHEN 'humidity' THEN 0.0
             WHEN 'vibration' THEN 0.0 END AS lo,
        CASE sensor_type WHEN 'temperature' THEN 150.0 WHEN 'pressure' THEN 1000.0 WHEN 'humidity' THEN 100.0
             WHEN 'vibration' THEN 500.0 END AS hi
    FROM messages
)
SELECT message_id, sensor_id, sensor_type, event_time, reading_value,
    CASE WHEN reading_value < lo THEN 'BELOW_THRESHOLD' ELSE 'ABOVE_THRESHOLD' END AS deviation_type,
    CASE WHEN reading_value < lo THEN lo - reading_value ELSE reading_value - hi END AS deviation_amount,
    'MEDIUM' AS severity
FROM b WHERE lo IS NOT NULL AND (reading_value < lo OR reading_value > hi)
"""
)

STREAM_LATE_QUARANTINE_SQL = """
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY message_id
                                     ORDER BY arrival_time, stream_partition, stream_offset) AS k
        FROM stream_readings)
    WHERE k = 1
), lat AS (
    SELECT message_id, CAST(trunc((epoch_us(arrival_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_seconds
    FROM first
)
SELECT message_id, CASE WHEN lateness_seconds > 3600 THEN 'quarantine' ELSE 'main' END AS route, lateness_seconds
FROM lat
"""

STREAM_SENSOR_STATE_SQL = (
    "WITH "
    + _MESSAGES
    + """
, last AS (
    SELECT sensor_id, reading_value AS last_reading FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, message_id DESC) AS k
        FROM messages)
    WHERE k = 1
)
SELECT m.sensor_id, count(*) AS messages, max(event_time) AS last_event_time, any_value(l.last_reading) AS last_reading,
    min(battery_level) AS min_battery, count(*) FILTER (WHERE status = 'CRITICAL') AS critical_messages
FROM messages m JOIN last l ON m.sensor_id = l.sensor_id
GROUP BY m.sensor_id
"""
)

STREAM_END_TO_END_SQL = """
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, event_time
                                 ORDER BY arrival_time DESC, stream_partition DESC, stream_offset DESC) AS k
    FROM stream_readings
),
flagged AS (
    SELECT upper(trim(sensor_id, ' ')) AS sensor_id, sensor_type, timezone('UTC', event_time) AS event_time, reading_value,
        coalesce(battery_level, 0.0) AS battery_level, coalesce(signal_strength, 0) AS signal_strength,
        coalesce(CASE sensor_type
            WHEN 'temperature' THEN reading_value < -50 OR reading_value > 150
            WHEN 'pressure' THEN reading_value < 0 OR reading_value > 1000
            WHEN 'humidity' THEN reading_value < 0 OR reading_value > 100
            WHEN 'vibration' THEN reading_value < 0 OR reading_value > 500
            ELSE false END, false) AS is_anomaly
    FROM latest WHERE k = 1
),
scored AS (
    SELECT *, CASE WHEN is_anomaly THEN 50 WHEN battery_level > 20 AND signal_strength >= 3 THEN 100 ELSE 75 END AS quality
    FROM flagged WHERE reading_value IS NOT NULL
)
SELECT CAST(event_time AS DATE) AS date, sensor_id, sensor_type, count(*) AS total_readings, avg(reading_value) AS avg_reading,
    min(reading_value) AS min_reading, max(reading_value) AS max_reading, avg(quality) AS avg_quality_score,
    count(*) FILTER (WHERE is_anomaly) AS anomaly_count, min(event_time) AS first_reading_timestamp,
    max(event_time) AS last_reading_timestamp
FROM scored GROUP BY 1, 2, 3
"""

"""Expected-result SQL (DuckDB dialect) for the device-profile jobs and raw-table profiles.

Timestamps are returned as UTC wall-clock values.
"""

# Device silver: NaN readings as NULL, exact copies dropped, quality and battery flags,
# zone-less time text read as UTC, time features.
DEVICE_SILVER_CTE = r"""
bronze AS (
    SELECT device_id, sensor_type,
        CASE WHEN isnan(reading_value) THEN NULL ELSE reading_value END AS reading_value,
        unit, location, timestamp, battery_level, signal_strength, firmware_version, source_file
    FROM device_readings
),
distinct_rows AS (SELECT DISTINCT * FROM bronze),
silver AS (
    SELECT device_id, sensor_type, reading_value, unit, location,
        CAST(timestamp AS TIMESTAMP) AS timestamp, battery_level, signal_strength, firmware_version, source_file,
        CASE WHEN reading_value IS NULL THEN 'NULL_READING'
             WHEN coalesce(CASE sensor_type
                WHEN 'temperature' THEN reading_value < 0 OR reading_value > 50
                WHEN 'pressure' THEN reading_value < 900 OR reading_value > 1100
                WHEN 'humidity' THEN reading_value < 0 OR reading_value > 100
                WHEN 'light' THEN reading_value < 0 OR reading_value > 1500
                ELSE false END, false) THEN 'OUT_OF_RANGE'
             ELSE 'VALID' END AS quality_flag,
        coalesce(battery_level < 20, false) AS alert_low_battery,
        CAST(hour(CAST(timestamp AS TIMESTAMP)) AS INTEGER) AS reading_hour,
        CAST(isodow(CAST(timestamp AS TIMESTAMP)) - 1 AS INTEGER) AS reading_day_of_week,
        CAST(CAST(timestamp AS TIMESTAMP) AS DATE) AS reading_date
    FROM distinct_rows
)
"""

DEVICE_SILVER_BUILD_SQL = (
    "WITH "
    + DEVICE_SILVER_CTE
    + """
SELECT device_id, sensor_type, reading_value, unit, location, timestamp, battery_level, signal_strength,
    firmware_version, source_file, quality_flag, alert_low_battery, reading_hour, reading_day_of_week, reading_date
FROM silver
"""
)

DEVICE_DAILY_LOCATION_AVERAGES_SQL = (
    "WITH "
    + DEVICE_SILVER_CTE
    + """
SELECT reading_date AS date, location, sensor_type, avg(reading_value) AS avg_reading,
    min(reading_value) AS min_reading, max(reading_value) AS max_reading, stddev_samp(reading_value) AS std_reading,
    count(reading_value) AS reading_count, count(DISTINCT device_id) AS device_count
FROM silver
WHERE quality_flag = 'VALID' AND reading_date IS NOT NULL AND location IS NOT NULL
GROUP BY reading_date, location, sensor_type
"""
)

DEVICE_HEALTH_CTE = (
    DEVICE_SILVER_CTE
    + """,
health_base AS (
    SELECT device_id, avg(battery_level) AS avg_battery_level, avg(signal_strength) AS avg_signal_strength,
        min(timestamp) AS first_reading_time, max(timestamp) AS last_reading_time,
        count(timestamp) AS total_readings,
        count(*) FILTER (WHERE quality_flag <> 'VALID') AS invalid_reading_count,
        count(*) FILTER (WHERE quality_flag = 'NULL_READING') AS null_reading_count
    FROM silver GROUP BY device_id
),
health_scored AS (
    SELECT *,
        round_even((avg_battery_level * 0.4 + (avg_signal_strength + 90.0) / 60.0 * 100.0 * 0.3
            + (1.0 - CASE WHEN total_readings > 0 THEN invalid_reading_count / total_readings END) * 100.0 * 0.3)
            * 10.0, 0) / 10.0 AS health_score
    FROM health_base
),
health AS (
    SELECT *,
        CASE WHEN health_score > 0 AND health_score <= 50 THEN 'CRITICAL'
             WHEN health_score > 50 AND health_score <= 75 THEN 'WARNING'
             WHEN health_score > 75 AND health_score <= 100 THEN 'HEALTHY' END AS status
    FROM health_scored
)
"""
)

DEVICE_HEALTH_METRICS_SQL = (
    "WITH "
    + DEVICE_HEALTH_CTE
    + """
SELECT device_id, avg_battery_level, avg_signal_strength, first_reading_time, last_reading_time, total_readings,
    invalid_reading_count, null_reading_count, health_score, status
FROM health
"""
)

LOCATION_PERFORMANCE_SQL = (
    "WITH "
    + DEVICE_SILVER_CTE
    + """
, valid AS (
    SELECT location, count(DISTINCT device_id) AS total_devices, count(reading_value) AS total_readings,
        avg(reading_value) AS avg_reading_value, stddev_samp(reading_value) AS std_reading_value,
        avg(battery_level) AS avg_battery_level, min(timestamp) AS first_reading, max(timestamp) AS last_reading
    FROM silver WHERE quality_flag = 'VALID' AND location IS NOT NULL GROUP BY location
), quality AS (
    SELECT location, count(*) FILTER (WHERE quality_flag = 'VALID') / count(*) * 100 AS data_quality_pct
    FROM silver WHERE location IS NOT NULL GROUP BY location
)
SELECT v.location, total_devices, total_readings, avg_reading_value, std_reading_value, avg_battery_level,
    first_reading, last_reading, CAST(round_even(total_readings / total_devices, 0) AS BIGINT) AS readings_per_device,
    data_quality_pct
FROM valid v JOIN quality q ON v.location = q.location
"""
)

HOURLY_SENSOR_TRENDS_SQL = (
    "WITH "
    + DEVICE_SILVER_CTE
    + """
SELECT reading_hour AS hour_of_day, sensor_type, avg(reading_value) AS avg_reading,
    stddev_samp(reading_value) AS std_reading, count(reading_value) AS reading_count
FROM silver WHERE quality_flag = 'VALID' AND reading_hour IS NOT NULL
GROUP BY reading_hour, sensor_type
"""
)

DEVICE_DAILY_QUALITY_SQL = (
    "WITH "
    + DEVICE_SILVER_CTE
    + """
, d AS (
    SELECT reading_date AS date, count(*) AS total_records,
        count(*) FILTER (WHERE quality_flag = 'VALID') AS valid_records,
        count(*) FILTER (WHERE quality_flag = 'NULL_READING') AS null_records,
        count(*) FILTER (WHERE quality_flag = 'OUT_OF_RANGE') AS out_of_range_records
    FROM silver WHERE reading_date IS NOT NULL GROUP BY reading_date
)
SELECT *, round_even(valid_records / total_records * 100 * 100, 0) / 100 AS quality_score FROM d
"""
)

DEVICE_SILVER_SUMMARY_SQL = (
    "WITH "
    + DEVICE_SILVER_CTE
    + """
SELECT (SELECT count(*) FROM device_readings) AS rows_in, count(*) AS rows_out,
    (SELECT count(*) FROM device_readings) - count(*) AS rows_removed,
    count(*) FILTER (WHERE quality_flag = 'VALID') AS valid_rows,
    count(*) FILTER (WHERE quality_flag <> 'VALID') AS flagged_rows,
    count(*) FILTER (WHERE alert_low_battery) AS low_battery_rows,
    avg(battery_level) AS avg_battery_level
FROM silver
"""
)

OUTLIERS_BY_TYPE_SQL = (
    "WITH "
    + DEVICE_SILVER_CTE
    + """
SELECT sensor_type, count(*) AS outlier_count FROM silver WHERE quality_flag = 'OUT_OF_RANGE'
GROUP BY ROLLUP (sensor_type)
"""
)

EXECUTIVE_SUMMARY_SQL = (
    "WITH "
    + DEVICE_HEALTH_CTE
    + """
, v AS (
    SELECT count(*) AS total_records, count(*) FILTER (WHERE quality_flag = 'VALID') AS valid_records,
        count(DISTINCT device_id) AS unique_devices, count(DISTINCT location) AS unique_locations,
        string_agg(DISTINCT sensor_type, ', ' ORDER BY sensor_type) AS sensor_types
    FROM silver
), h AS (
    SELECT count(*) FILTER (WHERE status = 'HEALTHY') AS healthy_devices,
        count(*) FILTER (WHERE status = 'WARNING') AS warning_devices,
        count(*) FILTER (WHERE status = 'CRITICAL') AS critical_devices
    FROM health
)
SELECT total_records, valid_records, total_records - valid_records AS invalid_records,
    valid_records / total_records * 100 AS valid_pct, (total_records - valid_records) / total_records * 100 AS invalid_pct,
    unique_devices, unique_locations, sensor_types, healthy_devices, warning_devices, critical_devices,
    valid_records / total_records * 100 AS overall_quality_pct
FROM v, h
"""
)

FIRMWARE_HEALTH_REPORT_SQL = (
    "WITH "
    + DEVICE_HEALTH_CTE
    + """
, fw AS (SELECT device_id, max(firmware_version) AS firmware_version FROM device_readings GROUP BY device_id)
SELECT fw.firmware_version, count(*) AS devices, avg(health_score) AS avg_health_score,
    count(*) FILTER (WHERE status = 'CRITICAL') AS critical_devices,
    count(*) FILTER (WHERE status IS NULL) AS no_status_devices
FROM health h JOIN fw ON h.device_id = fw.device_id
GROUP BY fw.firmware_version
"""
)

DEVICE_BRONZE_SUMMARY_SQL = """
SELECT count(*) AS total_records, count(DISTINCT source_file) AS source_files,
    count(DISTINCT device_id) AS unique_devices, count(DISTINCT location) AS unique_locations,
    min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
FROM device_readings
"""

READING_STATS_BY_TYPE_SQL = """
WITH r AS (SELECT sensor_type, CASE WHEN isnan(reading_value) THEN NULL ELSE reading_value END AS v FROM device_readings)
SELECT sensor_type, count(v) AS reading_count,
    round_even(avg(v) * 100, 0) / 100 AS mean_reading, round_even(min(v) * 100, 0) / 100 AS min_reading,
    round_even(max(v) * 100, 0) / 100 AS max_reading, round_even(stddev_samp(v) * 100, 0) / 100 AS std_reading
FROM r GROUP BY sensor_type
"""

EXACT_DUPLICATE_COUNT_SQL = """
SELECT 'device_readings' AS table_name, count(*) AS total_records,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM device_readings)) AS distinct_records,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM device_readings)) AS duplicate_records
FROM device_readings
UNION ALL
SELECT 'sensor_readings', count(*),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings))
FROM sensor_readings
"""

# Columns of the two raw readings tables, in table order.
SENSOR_READINGS_COLUMNS = (
    "sensor_id sensor_type timestamp reading_value unit status location battery_level signal_strength "
    "corrupted_field source_file ingestion_timestamp batch_id record_id"
).split()
DEVICE_READINGS_COLUMNS = (
    "device_id sensor_type reading_value unit location timestamp battery_level signal_strength "
    "firmware_version source_file"
).split()


def _null_profile_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
        f"count(*) AS total_count, count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) * 100 AS null_pct FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = (
    _null_profile_sql("sensor_readings", SENSOR_READINGS_COLUMNS)
    + "\nUNION ALL\n"
    + _null_profile_sql("device_readings", DEVICE_READINGS_COLUMNS)
)

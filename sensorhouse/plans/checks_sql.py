"""Expected-result SQL (DuckDB dialect) for the data-quality jobs.

Half-up rounding is applied to a value's decimal text, which is how Spark rounds.
"""

from sensorhouse.plans.sensor_sql import SENSOR_SILVER_CTE


def _half_up(expr: str, places: int) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


NULL_RATE_CHECK_SQL = f"""
WITH m AS (SELECT count(*) AS total_count, count(*) FILTER (WHERE reading_value IS NULL) AS null_count
           FROM sensor_readings)
SELECT 'null_rate_reading_value' AS check_name, total_count, null_count,
    coalesce({_half_up("null_count / total_count", 4)}, 0.0) AS null_rate, 0.05 AS threshold,
    coalesce(null_count / total_count, 0.0) <= 0.05 AS passed
FROM m
"""

DUPLICATE_RATE_CHECK_SQL = f"""
WITH m AS (SELECT count(*) AS total_count,
    (SELECT count(*) FROM (SELECT DISTINCT sensor_id, timestamp FROM sensor_readings)) AS unique_count
    FROM sensor_readings)
SELECT 'duplicate_check' AS check_name, total_count, unique_count, total_count - unique_count AS duplicate_count,
    coalesce({_half_up("(total_count - unique_count) / total_count", 4)}, 0.0) AS duplicate_rate,
    coalesce((total_count - unique_count) / total_count, 0.0) <= 0.01 AS passed
FROM m
"""

VALUE_RANGE_CHECK_SQL = f"""
WITH m AS (SELECT count(battery_level) AS total_count,
    count(*) FILTER (WHERE battery_level < 0 OR battery_level > 100) AS out_of_range_count FROM sensor_readings)
SELECT 'value_range_battery_level' AS check_name, total_count, out_of_range_count,
    coalesce({_half_up("out_of_range_count / total_count", 4)}, 0.0) AS out_of_range_rate,
    out_of_range_count = 0 AS passed
FROM m
"""

FRESHNESS_CHECK_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + f"""
, m AS (SELECT max(ts) AS latest FROM parsed),
a AS (SELECT latest, (epoch_us(TIMESTAMP '2025-04-01 00:00:00') - epoch_us(latest)) / 3.6e9 AS age FROM m)
SELECT TIMESTAMP '2025-04-01 00:00:00' AS now, latest AS latest_timestamp, {_half_up("age", 2)} AS age_hours,
    24.0 AS max_age_hours, coalesce(age <= 24.0, false) AS passed
FROM a
"""
)

REFERENTIAL_INTEGRITY_CHECK_SQL = """
WITH m AS (
    SELECT count(*) AS total_records,
        count(*) FILTER (WHERE NOT EXISTS (
            SELECT 1 FROM sensor_registry g WHERE g.sensor_id = r.sensor_id)) AS orphan_records
    FROM sensor_readings r
)
SELECT 'referential_integrity' AS check_name, total_records, orphan_records, orphan_records = 0 AS passed FROM m
"""

CHECK_SUITE_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
, m AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE sensor_id IS NULL) AS n_id,
        count(*) FILTER (WHERE timestamp IS NULL) AS n_ts,
        count(*) FILTER (WHERE reading_value IS NULL) AS n_val,
        count(*) FILTER (WHERE sensor_type IS NULL) AS n_type,
        count(*) FILTER (WHERE location IS NULL) AS n_loc,
        (SELECT count(*) FROM (SELECT DISTINCT sensor_id, timestamp FROM sensor_readings)) AS n_keys,
        count(reading_value) AS nn_val,
        count(*) FILTER (WHERE reading_value < -50 OR reading_value > 1000) AS oor_val,
        count(battery_level) AS nn_bat,
        count(*) FILTER (WHERE battery_level < 0 OR battery_level > 100) AS oor_bat,
        (SELECT max(ts) FROM parsed) AS latest
    FROM sensor_readings
), rows AS (
    SELECT 'null_rate_sensor_id' AS check_name, 'sensor_id' AS "column", n AS total_count, n_id AS failed_count,
        coalesce(n_id / n, 0.0) AS observed, 0.0 AS threshold, coalesce(n_id / n, 0.0) <= 0.0 AS passed FROM m
    UNION ALL SELECT 'null_rate_timestamp', 'timestamp', n, n_ts, coalesce(n_ts / n, 0.0), 0.0,
        coalesce(n_ts / n, 0.0) <= 0.0 FROM m
    UNION ALL SELECT 'null_rate_reading_value', 'reading_value', n, n_val, coalesce(n_val / n, 0.0), 0.05,
        coalesce(n_val / n, 0.0) <= 0.05 FROM m
    UNION ALL SELECT 'null_rate_sensor_type', 'sensor_type', n, n_type, coalesce(n_type / n, 0.0), 0.0,
        coalesce(n_type / n, 0.0) <= 0.0 FROM m
    UNION ALL SELECT 'null_rate_location', 'location', n, n_loc, coalesce(n_loc / n, 0.0), 0.1,
        coalesce(n_loc / n, 0.0) <= 0.1 FROM m
    UNION ALL SELECT 'duplicate_check', NULL, n, n - n_keys, coalesce((n - n_keys) / n, 0.0), 0.01,
        coalesce((n - n_keys) / n, 0.0) <= 0.01 FROM m
    UNION ALL SELECT 'value_range_reading_value', 'reading_value', nn_val, oor_val, coalesce(oor_val / nn_val, 0.0),
        NULL, oor_val = 0 FROM m
    UNION ALL SELECT 'value_range_battery_level', 'battery_level', nn_bat, oor_bat, coalesce(oor_bat / nn_bat, 0.0),
        NULL, oor_bat = 0 FROM m
    UNION ALL SELECT 'data_freshness', 'timestamp', n, NULL,
        (epoch_us(TIMESTAMP '2025-04-01 00:00:00') - epoch_us(latest)) / 3.6e9, 24.0,
        coalesce((epoch_us(TIMESTAMP '2025-04-01 00:00:00') - epoch_us(latest)) / 3.6e9 <= 24.0, false) FROM m
)
SELECT *, bool_and(coalesce(passed, true)) OVER () AS overall_passed FROM rows
"""
)

SILVER_QUALITY_GATE_SQL = (
    "WITH "
    + SENSOR_SILVER_CTE
    + """
, m AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE sensor_id IS NULL) AS n_id,
        count(*) FILTER (WHERE sensor_type IS NULL) AS n_type,
        count(*) FILTER (WHERE timestamp IS NULL) AS n_ts,
        count(*) FILTER (WHERE reading_value IS NULL) AS n_val,
        (SELECT count(*) FROM (SELECT DISTINCT sensor_id, timestamp FROM silver)) AS n_keys
    FROM silver
), rows AS (
    SELECT 'null_rate_sensor_id' AS check_name, n AS total_count, n_id AS failed_count,
        coalesce(n_id / n, 0.0) AS observed, 0.0 AS threshold, coalesce(n_id / n, 0.0) <= 0.0 AS passed FROM m
    UNION ALL SELECT 'null_rate_sensor_type', n, n_type, coalesce(n_type / n, 0.0), 0.0,
        coalesce(n_type / n, 0.0) <= 0.0 FROM m
    UNION ALL SELECT 'null_rate_timestamp', n, n_ts, coalesce(n_ts / n, 0.0), 0.0, coalesce(n_ts / n, 0.0) <= 0.0 FROM m
    UNION ALL SELECT 'null_rate_reading_value', n, n_val, coalesce(n_val / n, 0.0), 0.05,
        coalesce(n_val / n, 0.0) <= 0.05 FROM m
    UNION ALL SELECT 'duplicate_check', n, n - n_keys, coalesce((n - n_keys) / n, 0.0), 0.0,
        coalesce((n - n_keys) / n, 0.0) <= 0.0 FROM m
)
SELECT *, bool_and(coalesce(passed, true)) OVER () AS overall_passed FROM rows
"""
)

CUSTOM_METRIC_CHECK_SQL = """
WITH m AS (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE unit IS NULL) / count(*) END AS observed
           FROM sensor_readings)
SELECT 'unit_null_share' AS check_name, observed, 0.02 AS threshold, observed <= 0.02 AS passed FROM m
"""

DUPLICATE_KEYS_SQL = """
SELECT sensor_id, timestamp, count(*) AS occurrences FROM sensor_readings
GROUP BY sensor_id, timestamp HAVING count(*) > 1
"""

FORMAT_VIOLATIONS_SQL = """
SELECT record_id, sensor_id AS value FROM sensor_readings
WHERE sensor_id IS NOT NULL AND NOT regexp_full_match(sensor_id, '[A-Z]{3}-[0-9]{7}')
"""

RULE_VIOLATIONS_SQL = """
SELECT record_id, sensor_id, status, reading_value FROM sensor_readings
WHERE coalesce(NOT (status <> 'CRITICAL' OR reading_value IS NOT NULL), false)
"""

VALIDATION_LOG_REPORT_SQL = """
SELECT check_id, layer, table_name, check_name, passed, timezone('UTC', check_timestamp) AS check_timestamp
FROM validation_log
WHERE CAST(timezone('UTC', check_timestamp) AS DATE) = DATE '2025-03-15'
ORDER BY check_timestamp DESC
"""

"""Expected-result SQL (DuckDB dialect) for the incremental jobs."""

from sensorhouse.plans.sensor_sql import silver_cte

_EARLY = "(SELECT * FROM sensor_readings WHERE batch_id <= 20)"
_LATE = "(SELECT * FROM sensor_readings WHERE batch_id > 20)"

UPSERT_COLUMNS_SQL = (
    "WITH "
    + silver_cte("t_", _EARLY)
    + ","
    + silver_cte("s_", _LATE)
    + """
, src AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY bronze_record_id DESC) AS k
                   FROM s_silver) WHERE k = 1
)
SELECT t.sensor_id, t.timestamp, s.reading_value, s.is_anomaly, s.quality_score, t.bronze_record_id,
    t.ingestion_timestamp
FROM t_silver t JOIN src s ON t.sensor_id = s.sensor_id AND t.timestamp = s.timestamp
UNION ALL
SELECT t.sensor_id, t.timestamp, t.reading_value, t.is_anomaly, t.quality_score, t.bronze_record_id, t.ingestion_timestamp
FROM t_silver t WHERE NOT EXISTS (SELECT 1 FROM src s WHERE t.sensor_id = s.sensor_id AND t.timestamp = s.timestamp)
UNION ALL
SELECT s.sensor_id, s.timestamp, s.reading_value, s.is_anomaly, s.quality_score, s.bronze_record_id, s.ingestion_timestamp
FROM src s WHERE NOT EXISTS (SELECT 1 FROM t_silver t WHERE t.sensor_id = s.sensor_id AND t.timestamp = s.timestamp)
"""
)

INSERT_NEW_ONLY_SQL = (
    "WITH "
    + silver_cte("t_", _EARLY)
    + ","
    + silver_cte("s_", _LATE)
    + """
SELECT sensor_id, timestamp, reading_value, quality_score, bronze_record_id, ingestion_timestamp FROM t_silver
UNION ALL
SELECT s.sensor_id, s.timestamp, s.reading_value, s.quality_score, s.bronze_record_id, s.ingestion_timestamp
FROM s_silver s WHERE NOT EXISTS (SELECT 1 FROM t_silver t WHERE t.sensor_id = s.sensor_id AND t.timestamp = s.timestamp)
"""
)

# Upserting loads 11.. one after another equals one upsert of, per key, the row of the
# latest later load (highest record id within it), applied to silver of loads 1..10.
SILVER_INCREMENTAL_MERGE_SQL = (
    "WITH "
    + silver_cte("i_", "(SELECT * FROM sensor_readings WHERE batch_id <= 10)")
    + ","
    + silver_cte("l_", "(SELECT * FROM sensor_readings WHERE batch_id > 10)", per_load=True)
    + """
, l_keyed AS (
    SELECT s.*, r.batch_id FROM l_silver s
    JOIN (SELECT DISTINCT record_id, batch_id FROM sensor_readings) r ON s.bronze_record_id = r.record_id
), later AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY sensor_id, timestamp ORDER BY batch_id DESC, bronze_record_id DESC) AS k FROM l_keyed)
    WHERE k = 1
), cols AS (
    SELECT s.sensor_id, s.timestamp, s.reading_value, s.status, s.location, s.battery_level, s.signal_strength,
        s.is_anomaly, s.quality_score, s.bronze_record_id, s.ingestion_timestamp
    FROM i_silver i JOIN later s ON i.sensor_id = s.sensor_id AND i.timestamp = s.timestamp
    UNION ALL
    SELECT i.sensor_id, i.timestamp, i.reading_value, i.status, i.location, i.battery_level, i.signal_strength,
        i.is_anomaly, i.quality_score, i.bronze_record_id, i.ingestion_timestamp
    FROM i_silver i WHERE NOT EXISTS (SELECT 1 FROM later s WHERE i.sensor_id = s.sensor_id AND i.timestamp = s.timestamp)
    UNION ALL
    SELECT s.sensor_id, s.timestamp, s.reading_value, s.status, s.location, s.battery_level, s.signal_strength,
        s.is_anomaly, s.quality_score, s.bronze_record_id, s.ingestion_timestamp
    FROM later s WHERE NOT EXISTS (SELECT 1 FROM i_silver i WHERE i.sensor_id = s.sensor_id AND i.timestamp = s.timestamp)
)
SELECT * FROM cols
"""
)

TABLE_AS_OF_LOAD_SQL = """
SELECT record_id, sensor_id, timestamp, reading_value, batch_id FROM sensor_readings WHERE batch_id <= 15
"""

LOAD_HISTORY_SQL = """
SELECT batch_id, timezone('UTC', max(ingestion_timestamp)) AS ingestion_timestamp, count(*) AS rows,
    count(DISTINCT source_file) AS source_files
FROM sensor_readings GROUP BY batch_id ORDER BY batch_id DESC LIMIT 5
"""

_WITHOUT_LOAD = "(SELECT * FROM sensor_readings WHERE batch_id IS DISTINCT FROM 20)"

LOAD_ROLLBACK_SQL = (
    "WITH "
    + silver_cte("b_")
    + ","
    + silver_cte("a_", _WITHOUT_LOAD)
    + """
SELECT bronze_record_id, 'removed' AS change, sensor_id, sensor_type, timestamp, date, reading_value, quality_score
FROM b_silver WHERE bronze_record_id NOT IN (SELECT bronze_record_id FROM a_silver)
UNION ALL
SELECT bronze_record_id, 'restored', sensor_id, sensor_type, timestamp, date, reading_value, quality_score
FROM a_silver WHERE bronze_record_id NOT IN (SELECT bronze_record_id FROM b_silver)
"""
)

"""Expected-result SQL (DuckDB dialect) for the history of the sensor registry."""

from sensorhouse.plans.sensor_sql import SENSOR_SILVER_CTE

# The generated sensor_key is left out.
SENSOR_REGISTRY_HISTORY_SQL = f"""
WITH {SENSOR_SILVER_CTE},
sensors AS (
    SELECT *, CAST(installed_on AS TIMESTAMP) AS since, CAST(decommissioned_on AS TIMESTAMP) AS until
    FROM sensor_registry WHERE decommissioned_on IS NULL OR decommissioned_on > installed_on
),
mounts AS (
    SELECT sensor_id, device_id, mount_id, timezone('UTC', mounted_at) AS m, timezone('UTC', removed_at) AS r FROM device_sensors
),
edges AS (
    SELECT sensor_id, since AS t FROM sensors
    UNION SELECT s.sensor_id, x.t FROM sensors s JOIN (SELECT sensor_id, m AS t FROM mounts UNION SELECT sensor_id, r FROM mounts) x
        ON s.sensor_id = x.sensor_id AND x.t > s.since AND (s.until IS NULL OR x.t < s.until)
),
carried AS (
    SELECT *, (SELECT device_id FROM mounts WHERE mounts.sensor_id = edges.sensor_id AND m <= t AND (r IS NULL OR t < r)
               ORDER BY m DESC, mount_id DESC LIMIT 1) AS device_id
    FROM edges
),
marked AS (
    SELECT *, lag(t) OVER w IS NULL OR device_id IS DISTINCT FROM lag(device_id) OVER w AS opens
    FROM carried WINDOW w AS (PARTITION BY sensor_id ORDER BY t)
),
periods AS (
    SELECT m.sensor_id, t AS effective_from,
        coalesce(lead(t) OVER (PARTITION BY m.sensor_id ORDER BY t), s.until) AS effective_to, device_id, location, firmware_version
    FROM marked m JOIN sensors s ON m.sensor_id = s.sensor_id WHERE opens
)
SELECT p.sensor_id, effective_from, effective_to, effective_to IS NULL AS is_current, device_id, p.location, firmware_version,
    count(v.timestamp) AS readings, avg(v.reading_value) AS avg_reading
FROM periods p LEFT JOIN silver v ON v.sensor_id = p.sensor_id AND v.timestamp >= effective_from
    AND (effective_to IS NULL OR v.timestamp < effective_to)
GROUP BY ALL
"""

"""Schemas and rule sets of the two telemetry profiles.

The sensor profile refines readings keyed by ``sensor_id``; the device profile refines
readings keyed by ``device_id``. Valid ranges live here and nowhere else.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The nine declared fields of a raw sensor reading, in declared order.
SENSOR_RAW_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("sensor_type", StringType()),
        StructField("timestamp", StringType()),
        StructField("reading_value", DoubleType()),
        StructField("unit", StringType()),
        StructField("status", StringType()),
        StructField("location", StringType()),
        StructField("battery_level", DoubleType()),
        StructField("signal_strength", LongType()),
    ]
)

# Landing records may also carry a stray key that some firmware adds.
SENSOR_LANDING_SCHEMA = StructType(
    SENSOR_RAW_SCHEMA.fields + [StructField("corrupted_field", StringType())]
)

# The nine fields of a raw device reading, in landing order.
DEVICE_RAW_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("sensor_type", StringType()),
        StructField("reading_value", DoubleType()),
        StructField("unit", StringType()),
        StructField("location", StringType()),
        StructField("timestamp", StringType()),
        StructField("battery_level", DoubleType()),
        StructField("signal_strength", LongType()),
        StructField("firmware_version", StringType()),
    ]
)


def _frozen(mapping: dict) -> MappingProxyType:
    return MappingProxyType(dict(mapping))


@dataclass(frozen=True)
class SensorRules:
    """Rules of the sensor profile."""

    # Inclusive valid range per sensor type; a reading strictly outside is an anomaly.
    valid_ranges: MappingProxyType = field(
        default_factory=lambda: _frozen(
            {
                "temperature": (-50.0, 150.0),
                "pressure": (0.0, 1000.0),
                "humidity": (0.0, 100.0),
                "vibration": (0.0, 500.0),
            }
        )
    )
    # Bounds an alert reports for a type with no listed range.
    default_expected_range: tuple = (0.0, 1000.0)
    # Values that replace NULLs in silver.
    defaults: MappingProxyType = field(
        default_factory=lambda: _frozen(
            {"status": "UNKNOWN", "location": "UNKNOWN", "battery_level": 0.0, "signal_strength": 0}
        )
    )
    # Rows missing any of these are dropped from silver.
    required_columns: tuple = ("sensor_id", "sensor_type", "timestamp")
    # Quality score levels and the thresholds that choose between 100 and 75.
    good_battery_above: float = 20.0
    good_signal_at_least: int = 3
    # Gold keeps rows whose quality score reaches this.
    min_gold_quality: int = 50


@dataclass(frozen=True)
class DeviceRules:
    """Rules of the device profile."""

    valid_ranges: MappingProxyType = field(
        default_factory=lambda: _frozen(
            {
                "temperature": (0.0, 50.0),
                "pressure": (900.0, 1100.0),
                "humidity": (0.0, 100.0),
                "light": (0.0, 1500.0),
            }
        )
    )
    low_battery_below: float = 20.0


SENSOR_RULES = SensorRules()
DEVICE_RULES = DeviceRules()

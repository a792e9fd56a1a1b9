"""Column expressions shared by the operators. All are Spark built-ins composed."""

from sensorhouse.functions.expressions import (
    calendar_columns,
    expected_bound,
    in_utc_date,
    normalize_id,
    outside_range,
    parse_iso_utc,
    pct,
    round_half_even,
    round_half_up,
    share,
    strict_iso_text,
)

__all__ = [
    "calendar_columns",
    "expected_bound",
    "in_utc_date",
    "normalize_id",
    "outside_range",
    "parse_iso_utc",
    "pct",
    "round_half_even",
    "round_half_up",
    "share",
    "strict_iso_text",
]

"""Data-quality jobs against expected-result SQL, plus hand-computed edge cases."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sensorhouse.operators import quality
from sensorhouse.plans import checks, checks_sql
from tests.oracle import assert_matches

CASES = [
    (checks.null_rate_check, checks_sql.NULL_RATE_CHECK_SQL),
    (checks.duplicate_rate_check, checks_sql.DUPLICATE_RATE_CHECK_SQL),
    (checks.value_range_check, checks_sql.VALUE_RANGE_CHECK_SQL),
    (checks.freshness_check, checks_sql.FRESHNESS_CHECK_SQL),
    (checks.referential_integrity_check, checks_sql.REFERENTIAL_INTEGRITY_CHECK_SQL),
    (checks.check_suite, checks_sql.CHECK_SUITE_SQL),
    (checks.silver_quality_gate, checks_sql.SILVER_QUALITY_GATE_SQL),
    (checks.custom_metric_check, checks_sql.CUSTOM_METRIC_CHECK_SQL),
    (checks.duplicate_keys, checks_sql.DUPLICATE_KEYS_SQL),
    (checks.format_violations, checks_sql.FORMAT_VIOLATIONS_SQL),
    (checks.rule_violations, checks_sql.RULE_VIOLATIONS_SQL),
    (checks.validation_log_report, checks_sql.VALIDATION_LOG_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


SCHEMA = "sensor_id string, timestamp string, reading_value double, sensor_type string"


def demo(spark):
    # Four made-up readings with one NULL value and one repeated row.
    rows = [
        ("S1", "2025-03-01T00:00:00", 10.0, "temperature"),
        ("S1", "2025-03-01T00:00:00", 10.0, "temperature"),
        ("S2", "2025-03-01T00:01:00", None, "pressure"),
        ("S3", "2025-03-01T00:02:00", 50.0, "humidity"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_null_rate_verdicts(spark):
    r = quality.null_rate_check(demo(spark), "reading_value", 0.2).first()
    assert (r.total_count, r.null_count, r.null_rate, r.passed) == (4, 1, 0.25, False)
    assert quality.null_rate_check(demo(spark), "reading_value", 0.25).first().passed is True


def test_null_rate_missing_column_and_empty(spark):
    r = quality.null_rate_check(demo(spark), "nope", 0.1).first()
    assert r.passed is None and r.total_count is None
    empty = demo(spark).limit(0)
    r = quality.null_rate_check(empty, "reading_value", 0.0).first()
    assert (r.total_count, r.null_rate, r.passed) == (0, 0.0, True)


def test_duplicates_treat_null_keys_as_equal(spark):
    rows = [(None, "t"), (None, "t"), ("a", None), ("a", None), ("a", "t")]
    df = spark.createDataFrame(rows, "sensor_id string, timestamp string")
    r = quality.duplicate_rate_check(df, ["sensor_id", "timestamp"], 0.3).first()
    assert (r.total_count, r.unique_count, r.duplicate_count, r.duplicate_rate, r.passed) == (5, 3, 2, 0.4, False)


def test_value_range_counts_non_null_only(spark):
    r = quality.value_range_check(demo(spark), "reading_value", 0, 100).first()
    assert (r.total_count, r.out_of_range_count, r.passed) == (3, 0, True)
    r = quality.value_range_check(demo(spark), "reading_value", 0, 20).first()
    assert (r.out_of_range_count, r.out_of_range_rate, r.passed) == (1, 0.3333, False)


def test_freshness_future_passes_and_empty_fails(spark):
    now = datetime(2025, 2, 28, tzinfo=timezone.utc)
    r = quality.freshness_check(demo(spark), "timestamp", now, 24).first()
    assert r.passed is True and r.age_hours < 0
    r = quality.freshness_check(demo(spark).limit(0), "timestamp", now, 24).first()
    assert r.passed is False and r.latest_timestamp is None and r.age_hours is None


def test_suite_reports_missing_column_as_skipped(spark):
    suite = quality.CheckSuite(null_checks={"reading_value": 0.5, "absent": 0.0}, range_checks={"reading_value": (0, 20)})
    rows = {r.check_name: r for r in quality.run_checks(demo(spark), suite).collect()}
    assert rows["null_rate_absent"].passed is None
    assert rows["null_rate_reading_value"].passed is True
    assert rows["value_range_reading_value"].passed is False
    assert all(r.overall_passed is False for r in rows.values())


def test_schema_check_lists_differences(spark):
    expected = StructType([StructField("a", StringType()), StructField("b", LongType())])
    df = spark.createDataFrame([(1, "x")], "b int, c string")
    r = quality.schema_check(spark, df, expected).first()
    assert r.missing_columns == ["a"] and r.extra_columns == ["c"]
    assert r.type_mismatches == ["b: bigint->int"]
    assert r.passed is False and r.passed_strict is False
    same = spark.createDataFrame([(2, "y")], "b bigint, a string")
    r = quality.schema_check(spark, same, expected).first()
    assert r.passed is True and r.passed_strict is False


def test_custom_metric_on_empty_input_is_undecided(spark):
    metric = F.try_divide(F.count_if(F.col("reading_value").isNull()).cast("double"), F.count(F.lit(1)).cast("double"))
    r = quality.custom_metric_check(demo(spark).limit(0), "m", metric, 0.1).first()
    assert r.observed is None and r.passed is None


def test_suite_from_config_and_summary(spark):
    config = {
        "null_checks": {"reading_value": 0.2},
        "duplicate_check": {"keys": ["sensor_id", "timestamp"], "threshold": 0.3},
        "range_checks": {"reading_value": {"min": 0, "max": 100}},
    }
    results = quality.run_checks(demo(spark), quality.suite_from_config(config))
    verdicts = {r.check_name: r.passed for r in results.collect()}
    assert verdicts == {"null_rate_reading_value": False, "duplicate_check": True, "value_range_reading_value": True}
    summary = quality.validation_summary(spark, [results, results.limit(1)])
    assert summary.count() == 4 and summary.columns == [f.name for f in quality.CHECK_RESULT_SCHEMA.fields]
    empty = quality.validation_summary(spark, [])
    assert empty.count() == 0 and empty.columns[:2] == ["check_name", "column"]


def test_format_rejects_a_trailing_line_break(spark):
    from sensorhouse.operators import quality

    rows = spark.createDataFrame([(1, "TMP-1"), (2, "TMP-1\n"), (3, None), (4, "x")], "id int, v string")
    for pattern in ("TMP-[0-9]", "^TMP-[0-9]$"):
        assert sorted(r.id for r in quality.format_violations(rows, "v", pattern, "id").collect()) == [2, 4]

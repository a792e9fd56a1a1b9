"""Data-quality checks that return their results as rows.

Every check is stateless: it reads a DataFrame and returns a small DataFrame of results,
which callers can show, assert on or append to a validation log. A configured suite runs
all of its NULL, range and freshness checks and the duplicate check in a single
aggregation pass, so checking a large table costs one scan plus one shuffle of its keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sensorhouse.functions.expressions import parse_iso_utc, round_half_up, share
from sensorhouse.operators.combine import union_sums

# Schema shared by the result rows of every check in a suite.
CHECK_RESULT_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("column", StringType()),
        StructField("total_count", LongType()),
        StructField("failed_count", LongType()),
        StructField("observed", DoubleType()),
        StructField("threshold", DoubleType()),
        StructField("passed", BooleanType()),
    ]
)


@dataclass(frozen=True)
class CheckSuite:
    """A configured set of checks.

    ``null_checks``: column -> maximum NULL share. ``duplicate_keys`` with
    ``duplicate_threshold``: maximum share of rows repeating a key. ``range_checks``:
    column -> inclusive (min, max). ``freshness``: (column, max_age_hours), judged at
    ``now``.
    """

    null_checks: Mapping[str, float] = field(default_factory=dict)
    duplicate_keys: Sequence[str] | None = None
    duplicate_threshold: float = 0.0
    range_checks: Mapping[str, tuple] = field(default_factory=dict)
    freshness: tuple | None = None
    now: datetime | None = None


def suite_from_config(config: Mapping, now: datetime | None = None) -> CheckSuite:
    """Build a suite from a plain configuration mapping::

        {"null_checks": {column: max_share},
         "duplicate_check": {"keys": [...], "threshold": max_share},
         "range_checks": {column: {"min": lo, "max": hi}},
         "freshness_check": {"column": name, "max_age_hours": hours}}
    """
    dup = config.get("duplicate_check") or {}
    fresh = config.get("freshness_check")
    return CheckSuite(
        null_checks=dict(config.get("null_checks") or {}),
        duplicate_keys=tuple(dup["keys"]) if dup.get("keys") else None,
        duplicate_threshold=float(dup.get("threshold", 0.0)),
        range_checks={c: (r["min"], r["max"]) for c, r in (config.get("range_checks") or {}).items()},
        freshness=(fresh["column"], float(fresh.get("max_age_hours", 24.0))) if fresh else None,
        now=now,
    )


def validation_summary(spark: SparkSession, results: Sequence[DataFrame]) -> DataFrame:
    """Stack the result rows of several checks or suites into one table with the shared
    result schema; with no results, an empty table of that schema."""
    out = spark.createDataFrame([], CHECK_RESULT_SCHEMA)
    for r in results:
        out = out.unionByName(r.select(*[F.col(f.name).cast(f.dataType) for f in CHECK_RESULT_SCHEMA.fields]))
    return out


def _has(df: DataFrame, column: str) -> bool:
    return column in df.columns


def _as_instant(df: DataFrame, column: str) -> Column:
    """A timestamp column as is, or ISO text parsed (unparseable text ignored)."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        return parse_iso_utc(column)
    return F.col(column).cast("timestamp")


def _now_col(now: datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def _age_hours(now: Column, latest: Column) -> Column:
    return (F.unix_micros(now) - F.unix_micros(latest)).cast("double") / F.lit(3.6e9)


def _key_struct(keys: Sequence[str]) -> Column:
    # A struct is never NULL itself, so NULL key parts compare equal to each other.
    return F.struct(*[F.col(k) for k in keys])


def _null_literal(dtype) -> Column:
    return F.lit(None).cast(dtype)


def run_checks(df: DataFrame, suite: CheckSuite) -> DataFrame:
    """Run every configured check and return one row per check plus ``overall_passed``.

    A check on a missing column is reported with ``passed`` NULL; ``overall_passed`` is
    the AND of the non-NULL verdicts. All checks run even after a failure.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for c in suite.null_checks:
        if _has(df, c):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null__{c}"))
    dup_ok = bool(suite.duplicate_keys) and all(_has(df, k) for k in suite.duplicate_keys)
    if dup_ok:
        aggs.append(F.count_distinct(_key_struct(suite.duplicate_keys)).alias("_distinct_keys"))
    for c, (lo, hi) in suite.range_checks.items():
        if _has(df, c):
            v = F.col(c)
            aggs.append(F.count(v).alias(f"_nn__{c}"))
            aggs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"_oor__{c}"))
    if suite.freshness and _has(df, suite.freshness[0]):
        aggs.append(F.max(_as_instant(df, suite.freshness[0])).alias("_latest"))
    metrics = df.agg(*aggs)

    rows = F.col("_rows")
    results: list[Column] = []

    def result(name, column, total, failed, observed, threshold, passed) -> Column:
        return F.struct(
            F.lit(name).cast("string").alias("check_name"),
            F.lit(column).cast("string").alias("column"),
            total.cast("bigint").alias("total_count"),
            failed.cast("bigint").alias("failed_count"),
            observed.cast("double").alias("observed"),
            threshold.cast("double").alias("threshold"),
            passed.cast("boolean").alias("passed"),
        )

    na_long, na_double, na_bool = _null_literal("bigint"), _null_literal("double"), _null_literal("boolean")
    for c, thr in suite.null_checks.items():
        name = f"null_rate_{c}"
        if _has(df, c):
            failed = F.col(f"_null__{c}")
            observed = F.coalesce(share(failed, rows), F.lit(0.0))
            results.append(result(name, c, rows, failed, observed, F.lit(float(thr)), observed <= F.lit(float(thr))))
        else:
            results.append(result(name, c, na_long, na_long, na_double, F.lit(float(thr)), na_bool))
    if suite.duplicate_keys:
        thr = F.lit(float(suite.duplicate_threshold))
        if dup_ok:
            failed = rows - F.col("_distinct_keys")
            observed = F.coalesce(share(failed, rows), F.lit(0.0))
            results.append(result("duplicate_check", None, rows, failed, observed, thr, observed <= thr))
        else:
            results.append(result("duplicate_check", None, na_long, na_long, na_double, thr, na_bool))
    for c in suite.range_checks:
        name = f"value_range_{c}"
        if _has(df, c):
            total, failed = F.col(f"_nn__{c}"), F.col(f"_oor__{c}")
            observed = F.coalesce(share(failed, total), F.lit(0.0))
            results.append(result(name, c, total, failed, observed, na_double, failed == F.lit(0)))
        else:
            results.append(result(name, c, na_long, na_long, na_double, na_double, na_bool))
    if suite.freshness:
        c, max_age = suite.freshness
        if _has(df, c):
            age = _age_hours(_now_col(suite.now), F.col("_latest"))
            passed = F.coalesce(age <= F.lit(float(max_age)), F.lit(False))
            results.append(result("data_freshness", c, rows, na_long, age, F.lit(float(max_age)), passed))
        else:
            results.append(result("data_freshness", c, na_long, na_long, na_double, F.lit(float(max_age)), na_bool))

    overall = F.lit(True)
    for r in results:
        overall = overall & F.coalesce(r.getField("passed"), F.lit(True))
    # The one metrics row becomes one row per check; the overall verdict is computed on
    # that same row, so no second pass or join is needed.
    return metrics.select(F.inline(F.array(*results)), overall.alias("overall_passed"))


def null_rate_check(df: DataFrame, column: str, threshold: float = 0.05) -> DataFrame:
    """Pass if the column's NULL share is at most ``threshold``; empty input passes.

    A missing column gives ``passed`` NULL and NULL counts.
    """
    name = F.lit(f"null_rate_{column}")
    thr = F.lit(float(threshold))
    if not _has(df, column):
        spark = df.sparkSession
        return spark.range(1).select(
            name.alias("check_name"),
            _null_literal("bigint").alias("total_count"),
            _null_literal("bigint").alias("null_count"),
            _null_literal("double").alias("null_rate"),
            thr.alias("threshold"),
            _null_literal("boolean").alias("passed"),
        )
    m = df.agg(F.count(F.lit(1)).alias("total_count"), F.count_if(F.col(column).isNull()).alias("null_count"))
    rate = F.coalesce(share("null_count", "total_count"), F.lit(0.0))
    return m.select(
        name.alias("check_name"),
        "total_count",
        "null_count",
        round_half_up(rate, 4).alias("null_rate"),
        thr.alias("threshold"),
        (rate <= thr).alias("passed"),
    )


def duplicate_rate_check(df: DataFrame, keys: Sequence[str], threshold: float = 0.01) -> DataFrame:
    """Pass if the share of rows repeating a key is at most ``threshold``.

    NULL key parts equal each other; empty input passes.
    """
    m = df.agg(F.count(F.lit(1)).alias("total_count"), F.count_distinct(_key_struct(keys)).alias("unique_count"))
    dup = F.col("total_count") - F.col("unique_count")
    rate = F.coalesce(share(dup, "total_count"), F.lit(0.0))
    return m.select(
        F.lit("duplicate_check").alias("check_name"),
        "total_count",
        "unique_count",
        dup.alias("duplicate_count"),
        round_half_up(rate, 4).alias("duplicate_rate"),
        (rate <= F.lit(float(threshold))).alias("passed"),
    )


def value_range_check(df: DataFrame, column: str, min_value: float, max_value: float) -> DataFrame:
    """Pass only if no non-NULL value lies outside the inclusive range."""
    v = F.col(column)
    m = df.agg(
        F.count(v).alias("total_count"),
        F.count_if((v < F.lit(min_value)) | (v > F.lit(max_value))).alias("out_of_range_count"),
    )
    rate = F.coalesce(share("out_of_range_count", "total_count"), F.lit(0.0))
    return m.select(
        F.lit(f"value_range_{column}").alias("check_name"),
        "total_count",
        "out_of_range_count",
        round_half_up(rate, 4).alias("out_of_range_rate"),
        (F.col("out_of_range_count") == 0).alias("passed"),
    )


def freshness_check(df: DataFrame, column: str, now: datetime, max_age_hours: float = 24.0) -> DataFrame:
    """Pass if the newest instant is at most ``max_age_hours`` old at ``now``.

    ISO text is parsed (unparseable text ignored). A future newest instant passes; empty
    or all-NULL input fails with NULL latest and age.
    """
    m = df.agg(F.max(_as_instant(df, column)).alias("latest_timestamp"))
    now_c = _now_col(now)
    age = _age_hours(now_c, F.col("latest_timestamp"))
    return m.select(
        now_c.alias("now"),
        "latest_timestamp",
        round_half_up(age, 2).alias("age_hours"),
        F.lit(float(max_age_hours)).alias("max_age_hours"),
        F.coalesce(age <= F.lit(float(max_age_hours)), F.lit(False)).alias("passed"),
    )


def referential_integrity_check(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Pass if every fact row has a dimension row with an equal key; NULL keys are orphans.

    Fact rows are first counted per key (a map-side combine), so the anti join handles
    one row per key no matter how skewed the fact table is.
    """
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_key.join(dimension.select(key).filter(F.col(key).isNotNull()), key, "left_anti")
    summed = union_sums(
        [
            (per_key, {"total_records": F.col("_n")}),
            (orphans, {"orphan_records": F.col("_n")}),
        ]
    )
    return summed.select(
        F.lit("referential_integrity").alias("check_name"),
        "total_records",
        "orphan_records",
        (F.col("orphan_records") == 0).alias("passed"),
    )


def schema_check(spark: SparkSession, df: DataFrame, expected: StructType) -> DataFrame:
    """Compare a DataFrame's schema with an expected one.

    ``passed_strict`` requires the same order, names, types and nullability; ``passed``
    only the same names and types. The lists are sorted. Only metadata is read.
    """
    actual = df.schema
    a = {f.name: f.dataType for f in actual.fields}
    e = {f.name: f.dataType for f in expected.fields}
    missing = sorted(set(e) - set(a))
    extra = sorted(set(a) - set(e))
    mismatches = sorted(
        f"{n}: {e[n].simpleString()}->{a[n].simpleString()}" for n in set(a) & set(e) if a[n] != e[n]
    )
    strict = actual == expected
    relaxed = not missing and not extra and not mismatches
    schema = StructType(
        [
            StructField("missing_columns", ArrayType(StringType())),
            StructField("extra_columns", ArrayType(StringType())),
            StructField("type_mismatches", ArrayType(StringType())),
            StructField("passed_strict", BooleanType()),
            StructField("passed", BooleanType()),
        ]
    )
    return spark.createDataFrame([(missing, extra, mismatches, strict, relaxed)], schema)


def custom_metric_check(df: DataFrame, name: str, metric: Column, threshold: float) -> DataFrame:
    """Pass if a caller-supplied aggregate ``metric`` is at most ``threshold``.

    A NULL metric (for instance a share over empty input) gives ``passed`` NULL.
    """
    m = df.agg(metric.cast("double").alias("observed"))
    return m.select(
        F.lit(name).alias("check_name"),
        "observed",
        F.lit(float(threshold)).alias("threshold"),
        (F.col("observed") <= F.lit(float(threshold))).alias("passed"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key tuples occurring in two or more rows, with their counts (NULL equals NULL)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def format_violations(df: DataFrame, column: str, pattern: str, id_column: str) -> DataFrame:
    """Rows whose text does not match ``pattern`` as a whole; NULL is not a violation."""
    # Unlike $, \z does not allow a line break after the match.
    anchored = f"^(?:{pattern})\\z"
    v = F.col(column)
    return df.filter(v.isNotNull() & ~v.rlike(anchored)).select(F.col(id_column), v.alias("value"))


def rule_violations(df: DataFrame, predicate: Column, columns: Sequence[str]) -> DataFrame:
    """Rows for which ``predicate`` is false; a NULL result is not a violation."""
    return df.filter(F.coalesce(~predicate, F.lit(False))).select(*columns)


def validation_log_report(log: DataFrame, today: date) -> DataFrame:
    """The log's results checked on ``today`` (UTC), newest first.

    The day is a range of instants, so the scan can skip files by their statistics.
    """
    start = datetime(today.year, today.month, today.day, tzinfo=timezone.utc)
    return (
        log.filter((F.col("check_timestamp") >= start) & (F.col("check_timestamp") < start + timedelta(days=1)))
        .select("check_id", "layer", "table_name", "check_name", "passed", "check_timestamp")
        .orderBy(F.col("check_timestamp").desc())
    )


def to_log_rows(results: DataFrame, layer: str, table_name: str, checked_at: datetime | None = None) -> DataFrame:
    """Shape suite results as validation-log rows for appending."""
    return results.select(
        F.lit(layer).alias("layer"),
        F.lit(table_name).alias("table_name"),
        "check_name",
        F.col("column").alias("column_name"),
        "passed",
        "total_count",
        "failed_count",
        "observed",
        "threshold",
        _now_col(checked_at).alias("check_timestamp"),
    )


def silver_gate_suite() -> CheckSuite:
    """The fixed silver suite: no NULL id, type or time; at most 5% NULL readings; no
    repeated (sensor_id, timestamp)."""
    return CheckSuite(
        null_checks={"sensor_id": 0.0, "sensor_type": 0.0, "timestamp": 0.0, "reading_value": 0.05},
        duplicate_keys=("sensor_id", "timestamp"),
        duplicate_threshold=0.0,
    )


def silver_quality_gate(silver: DataFrame) -> DataFrame:
    """Run the silver suite; one row per check with the overall verdict."""
    return run_checks(silver, silver_gate_suite()).select(
        "check_name", "total_count", "failed_count", "observed", "threshold", "passed", "overall_passed"
    )


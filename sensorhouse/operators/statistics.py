"""Statistical views of silver readings: sketches, sampling, robust means, z-scores,
rolling windows and silence gaps.

A single sensor may send a large share of all readings, so nothing here partitions work
by sensor alone: per-group statistics are partial aggregates joined back to the rows,
and time windows are partitioned by (sensor, hour) with per-hour sums carrying the rest
of the window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.operators.combine import with_totals
from sensorhouse.session import materialize

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def approx_active_sensors_hourly(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (date, hour): a HyperLogLog++ estimate of distinct sensors and the exact row
    count. Sketches merge map-side, so a busy hour costs one small buffer per task."""
    return silver.groupBy("date", "hour").agg(
        F.approx_count_distinct("sensor_id", rsd).alias("approx_sensors"),
        F.count(F.lit(1)).alias("rows"),
    )


def reading_quantiles_by_type(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor type: reading count and approximate 50th, 95th and 99th percentiles
    (rank error at most n / accuracy), from mergeable quantile summaries."""
    r = F.col("reading_value")
    q = silver.filter(r.isNotNull()).groupBy("sensor_type").agg(
        F.count(r).alias("n"),
        F.percentile_approx(r, [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "sensor_type",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def frequent_sensors(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sensors sending at least ``min_share`` of all rows, with their row counts.

    Counts per sensor are a map-side combined aggregate (exact, so within any error
    bound); the total comes from the same per-sensor counts.
    """
    per_sensor = silver.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    totals = per_sensor.agg(F.sum("approx_rows").alias("_n"))
    return (
        with_totals(per_sensor, totals)
        .filter(F.col("approx_rows") >= F.col("_n") * F.lit(min_share))
        .select("sensor_id", "approx_rows")
    )


def _unit_hash(cols: Sequence[str], seed: int) -> Column:
    """A uniform number in [0, 1) fixed by the row's id columns and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(float(2**63))


def stratified_sample(
    df: DataFrame,
    strata: str,
    fractions: float | Mapping[str, float],
    seed: int,
    id_columns: Sequence[str],
) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    The draw is a hash of the row's id columns and the seed, not a random stream, so the
    same seed and input give the same rows however the input is partitioned, and a
    retried task makes the same choices.
    """
    if isinstance(fractions, Mapping):
        frac = F.lit(0.0)
        for k, v in fractions.items():
            frac = F.when(F.col(strata) == F.lit(k), F.lit(float(v))).otherwise(frac)
    else:
        frac = F.lit(float(fractions))
    return df.filter(_unit_hash(id_columns, seed) < frac)


# Tasks that one group's rows are dealt over when they are joined to the group's statistics.
SLOTS = 16


def slot_of(*columns: str) -> Column:
    """A number from 0 to ``SLOTS`` - 1 fixed by the columns' values."""
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS)).cast("int")


def join_group_stats(rows: DataFrame, stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Join rows, which carry a ``_slot`` number, to the statistics of their group.

    Every statistics row is repeated once per slot and the slot is part of the join key, so
    a sensor that sends most of a day's readings is joined by several tasks.
    """
    repeated = stats.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    return rows.join(repeated, [*group_cols, "_slot"], "inner").drop("_slot")


def zscore_anomalies(silver: DataFrame, group_cols: Sequence[str] = ("sensor_id", "date"), limit: float = 3.0) -> DataFrame:
    """Readings more than ``limit`` sample standard deviations from their group's mean,
    in groups with at least 3 readings and a positive deviation."""
    g = list(group_cols)
    rows = silver.filter(F.col("reading_value").isNotNull())
    stats = (
        rows.groupBy(*g)
        .agg(
            F.count("reading_value").alias("_n"),
            F.avg("reading_value").alias("_m"),
            F.stddev_samp("reading_value").alias("_s"),
        )
        .filter((F.col("_n") >= 3) & (F.col("_s") > 0))
    )
    z = (F.col("reading_value") - F.col("_m")) / F.col("_s")
    return (
        join_group_stats(rows.withColumn("_slot", slot_of("timestamp", "bronze_record_id")), stats, g)
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > F.lit(limit))
        .select("bronze_record_id", "sensor_id", "timestamp", "reading_value", "z", "is_anomaly")
    )


def sigma_clipped_stats(
    rows: DataFrame,
    group_cols: Sequence[str] = ("sensor_id", "date"),
    value: str = "reading_value",
    k: float = 3.0,
    min_remaining: int = 3,
) -> DataFrame:
    """Iterative k-sigma clipping per group.

    Each pass computes the mean and sample std of a group's kept readings and drops
    readings farther than k std from the mean; a group stops when a pass drops nothing
    or fewer than ``min_remaining`` readings remain. Its least and greatest reading tell
    whether a pass would drop any, so only the groups with such a reading are joined to
    their rows, and the next pass reads no more than what these rows left. The loop runs
    until no group is left. ``rows`` is read twice, so it should be a stored table.
    """
    g = list(group_cols)
    dealt = F.pmod(F.monotonically_increasing_id(), F.lit(SLOTS)).cast("int").alias("_slot")

    def stats_of(data: DataFrame) -> DataFrame:
        reach = F.lit(k) * F.col("_s")
        return (
            data.groupBy(*g)
            .agg(
                F.count(F.lit(1)).alias("_n"),
                F.avg("_x").alias("_m"),
                F.stddev_samp("_x").alias("_s"),
                F.min("_x").alias("_least"),
                F.max("_x").alias("_most"),
            )
            .withColumns(
                {
                    "_lo": F.greatest(F.lit(float("-inf")), F.col("_m") - reach),
                    "_hi": F.least(F.lit(float("inf")), F.col("_m") + reach),
                }
            )
            .withColumn("_clips", (F.col("_least") < F.col("_lo")) | (F.col("_most") > F.col("_hi")))
            .drop("_least", "_most")
        )

    kept = rows.select(*g, F.col(value).alias("_x"), dealt).filter(F.col("_x").isNotNull())
    state = materialize(stats_of(kept).withColumns({"_n0": F.col("_n"), "iterations": F.lit(0)}))
    finished = state.filter(~F.col("_clips"))
    clipping = state.filter("_clips")
    while not clipping.isEmpty():
        inside = join_group_stats(kept, clipping.select(*g, "_lo", "_hi"), g).filter(F.col("_x").between(F.col("_lo"), F.col("_hi")))
        kept = materialize(inside.select(*g, "_x", dealt))
        left = F.coalesce("_n", F.lit(0))
        before = clipping.select(*g, "_n0", (F.col("iterations") + 1).alias("iterations"))
        state = materialize(
            before.join(stats_of(kept), g, "left").withColumns(
                {"_n": left, "_clips": F.coalesce("_clips", F.lit(False)) & (left >= F.lit(min_remaining))}
            )
        )
        finished = finished.unionByName(state.filter(~F.col("_clips")))
        clipping = state.filter("_clips")
    return finished.select(
        *g,
        F.col("_n").alias("kept"),
        (F.col("_n0") - F.col("_n")).alias("removed"),
        F.col("iterations").cast("int").alias("iterations"),
        F.col("_m").alias("clipped_mean"),
        F.col("_s").alias("clipped_std"),
    )


def rolling_average(
    silver: DataFrame, window_micros: int = MICROS_PER_DAY, bucket_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Each reading with its sensor's mean and count of non-NULL readings in the
    trailing window (t - window, t], same-instant readings included.

    Time is cut into buckets (one hour by default; the window must be a whole number k
    of buckets). For a reading at t in bucket b the window is: the readings of bucket
    b - k later than t - window, all of buckets b - k + 1 .. b - 1, and the readings of
    bucket b up to t. The middle part comes from per-(sensor, bucket) sums, windowed over
    the small per-sensor bucket table. The two edge parts come from one pass over each
    (sensor, bucket) partition holding the bucket's own readings plus the readings of
    bucket b - k shifted forward by the window. Each reading is shuffled twice at most,
    no join is needed, and a busy sensor is spread over one task per bucket.
    """
    if window_micros % bucket_micros:
        raise ValueError("the window must be a whole number of buckets")
    k = window_micros // bucket_micros
    t = F.unix_micros("timestamp")
    rows = silver.select("bronze_record_id", "sensor_id", "timestamp", "reading_value").withColumns(
        {"_t": t, "_b": F.floor(t / F.lit(bucket_micros)).cast("bigint")}
    )
    v = F.col("reading_value")
    sums = rows.groupBy("sensor_id", "_b").agg(F.sum(v).alias("_s"), F.count(v).alias("_c"))
    between = Window.partitionBy("sensor_id").orderBy("_b").rangeBetween(-(k - 1), -1)
    carry = sums.select(
        "sensor_id",
        "_b",
        F.coalesce(F.sum("_s").over(between), F.lit(0.0)).alias("_carry_s"),
        F.coalesce(F.sum("_c").over(between), F.lit(0)).alias("_carry_c"),
    )

    def part(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            "sensor_id",
            "_b",
            F.lit(kind).alias("_kind"),
            *[F.col(c) for c in ("_t", "bronze_record_id", "timestamp", "reading_value")],
            F.lit(None).cast("double").alias("_carry_s"),
            F.lit(None).cast("bigint").alias("_carry_c"),
        )

    own = part(rows, "own")
    shifted = part(
        rows.withColumns({"_b": F.col("_b") + F.lit(k), "_t": F.col("_t") + F.lit(window_micros)}), "shifted"
    )
    carried = carry.select(
        "sensor_id",
        "_b",
        F.lit("carry").alias("_kind"),
        F.lit(None).cast("bigint").alias("_t"),
        F.lit(None).cast("bigint").alias("bronze_record_id"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("double").alias("reading_value"),
        "_carry_s",
        "_carry_c",
    )
    spread = own.unionByName(shifted).unionByName(carried)
    kind = F.col("_kind")
    upto = Window.partitionBy("sensor_id", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("sensor_id", "_b")
    own_v = F.when(kind == "own", v)
    shifted_v = F.when(kind == "shifted", v)
    own_s = F.coalesce(F.sum(own_v).over(upto), F.lit(0.0))
    own_c = F.count(own_v).over(upto)
    late_s = F.coalesce(F.sum(shifted_v).over(whole), F.lit(0.0)) - F.coalesce(F.sum(shifted_v).over(upto), F.lit(0.0))
    late_c = F.count(shifted_v).over(whole) - F.count(shifted_v).over(upto)
    carry_s = F.coalesce(F.max("_carry_s").over(whole), F.lit(0.0))
    carry_c = F.coalesce(F.max("_carry_c").over(whole), F.lit(0))
    total_s = own_s + late_s + carry_s
    total_c = (own_c + late_c + carry_c).cast("bigint")
    return (
        spread.withColumns({"_total_s": total_s, "_total_c": total_c})
        .filter(kind == "own")
        .select(
            "bronze_record_id",
            "sensor_id",
            "timestamp",
            "reading_value",
            F.when(F.col("_total_c") > 0, F.col("_total_s") / F.col("_total_c")).alias("rolling_avg"),
            F.col("_total_c").alias("rolling_count"),
        )
    )


def silence_gaps(
    silver: DataFrame, min_gap_micros: int = 6 * MICROS_PER_HOUR, bucket_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Consecutive distinct reading times of a sensor more than ``min_gap`` apart.

    Readings are reduced to the first and last time per (sensor, hour) before the shuffle.
    A bucket is never longer than the gap looked for, so every gap lies between a bucket's
    first time and the last time of the non-empty bucket before it.
    """
    width = max(1, min(bucket_micros, min_gap_micros))
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(width)).cast("bigint")
    per_bucket = silver.groupBy("sensor_id", bucket.alias("_bucket")).agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    in_order = Window.partitionBy("sensor_id").orderBy("_bucket")
    gaps = (
        per_bucket.withColumn("_prev_last", F.lag("_last").over(in_order))
        .filter(F.col("_prev_last").isNotNull())
        .select("sensor_id", F.col("_prev_last").alias("gap_start"), F.col("_first").alias("gap_end"))
    )
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.filter(micros > F.lit(min_gap_micros)).select(
        "sensor_id", "gap_start", "gap_end", (micros.cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("gap_hours")
    )

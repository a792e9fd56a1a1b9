"""Operators on stretches of time: readings inside periods, runs of events, hourly grids.

All of them first reduce the rows of each sensor to one row per time bucket, with map-side
aggregates. What is then ordered per sensor grows with the time covered, not with the number
of readings, so a sensor with most of the readings does not fill one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def during(
    events: DataFrame, periods: DataFrame, keys: Sequence[str], at: str, start: str, end: str, how: str = "inner"
) -> DataFrame:
    """Every event with every period of the same ``keys`` in which its time ``at`` lies.

    A period reaches from ``start`` up to but not including ``end``; NULL means no end. Both
    sides are joined on the keys and the hour of the event, so the events of a busy key are
    spread over its hours. The result holds the columns of ``events`` and the others of
    ``periods``; events outside all periods, without a time or with a NULL key are left out,
    or kept with NULLs if ``how`` is ``left``.
    """
    hourly = events.withColumn("_hour", F.date_trunc("hour", F.col(at)))
    opens, closes = F.col(start), F.col(end)
    # The periods that matter in each hour that has events.
    near = (
        hourly.select(*keys, "_hour")
        .distinct()
        .join(periods, list(keys))
        .filter((opens < F.col("_hour") + F.expr("interval 1 hour")) & (closes.isNull() | (closes > F.col("_hour"))))
    )
    joined = [*keys, "_hour"]
    near = near.withColumnsRenamed({k: f"_of_{k}" for k in joined})
    inside = (F.col(at) >= opens) & (closes.isNull() | (F.col(at) < closes))
    for k in joined:
        inside &= F.col(k) == F.col(f"_of_{k}")
    return hourly.join(near, inside, how).drop("_hour", *[f"_of_{k}" for k in joined])


def runs(events: DataFrame, key: str, at: str, gap_hours: int, totals: dict[str, tuple[Column, str]]) -> DataFrame:
    """Events of one key grouped into runs without a pause of more than ``gap_hours``.

    Returns ``key, run_start, run_end`` and the ``totals``, each an expression over the
    events and the function (``sum``, ``min`` or ``max``) that combines it. Events within
    one stretch of ``gap_hours`` on the clock always share a run, so they are added up
    first; only these sums are ordered per key. Runs may be of any length.
    """
    gap = gap_hours * HOUR_MICROS
    combine = {name: getattr(F, how) for name, (_, how) in totals.items()}
    micros = F.unix_micros(F.col(at))
    stretches = (
        events.groupBy(F.col(key), F.floor(micros / gap).alias("_stretch"))
        .agg(
            F.min(micros).alias("_first"),
            F.max(micros).alias("_last"),
            *[combine[name](value).alias(name) for name, (value, _) in totals.items()],
        )
    )
    in_order = Window.partitionBy(key).orderBy("_stretch")
    pause = F.col("_first") - F.lag("_last").over(in_order)
    return (
        stretches.withColumn("_new", F.coalesce((pause > gap).cast("int"), F.lit(1)))
        .withColumn("_run", F.sum("_new").over(in_order))
        .groupBy(key, "_run")
        .agg(
            F.timestamp_micros(F.min("_first")).alias("run_start"),
            F.timestamp_micros(F.max("_last")).alias("run_end"),
            *[combine[name](name).alias(name) for name in totals],
        )
        .drop("_run")
    )


def hourly_grid(readings: DataFrame, key: str, at: str, value: str, max_gap_hours: int = 6) -> DataFrame:
    """``key, grid_time, value, measured``: irregular readings on a grid of full hours.

    A full hour with a reading takes it (``measured``); of several at one instant, the mean.
    Other hours lie on the straight line between the readings before and after them, if
    these are at most ``max_gap_hours`` apart; longer gaps, and the time before the first and
    after the last reading, stay empty. Only the first and the last reading of each hour
    matter for that, and only these are ordered per key.
    """
    instants = readings.groupBy(F.col(key), F.unix_micros(F.col(at)).alias("_t")).agg(F.avg(value).alias("_v"))
    reading = F.struct("_t", "_v")
    hours = instants.groupBy(key, F.floor(F.col("_t") / HOUR_MICROS).alias("_hour")).agg(
        F.min(reading).alias("_first"), F.max(reading).alias("_last")
    )
    before = F.lag("_last").over(Window.partitionBy(key).orderBy("_hour"))
    t1, v1, t2, v2 = F.col("_before._t"), F.col("_before._v"), F.col("_first._t"), F.col("_first._v")
    # Full hours after the reading before and up to the hour's first reading.
    linked = t2 - t1 <= max_gap_hours * HOUR_MICROS
    first_hour = F.when(linked, F.floor(t1 / HOUR_MICROS) + 1).otherwise(F.floor((t2 - 1) / HOUR_MICROS) + 1)
    last_hour = F.floor(t2 / HOUR_MICROS)
    filled = (
        hours.withColumn("_before", before)
        .withColumn("_from", first_hour)
        .filter(F.col("_from") <= last_hour)
        .select("*", F.explode(F.sequence(F.col("_from"), last_hour)).alias("_at"))
        .withColumn("_at", F.col("_at") * HOUR_MICROS)
    )
    measured = F.col("_at") == t2
    line = v1 + (v2 - v1) * (F.col("_at") - t1) / (t2 - t1)
    # Rounding must not carry a point beyond the readings around it.
    line = F.greatest(F.least(line, F.greatest(v1, v2)), F.least(v1, v2))
    return filled.select(
        key,
        F.timestamp_micros("_at").alias("grid_time"),
        F.when(measured, v2).otherwise(line).alias("value"),
        measured.alias("measured"),
    )

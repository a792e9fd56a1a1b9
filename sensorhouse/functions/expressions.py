"""Reusable column expressions.

Each helper returns a ``Column`` made only of Spark built-ins, so expressions stay inside
whole-stage code generation and are evaluated on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 reading time: date, 'T' or space, HH:MM:SS, optional fraction, optional
# 'Z' or +-HH:MM offset. Anything else (epoch digits, bare years, glued date and
# time) is rejected before Spark's lenient parser sees it.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# Zone-less ISO-8601 text, as device readings send it.
ISO_LOCAL_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_iso_text(c: Column | str, pattern: str = ISO_TIMESTAMP_PATTERN) -> Column:
    """True when the text has the ISO layout readings are allowed to use."""
    return _col(c).rlike(pattern)


def parse_iso_utc(c: Column | str) -> Column:
    """Parse ISO-8601 text to a timestamp; NULL for NULL or unparseable text.

    Text without a zone is read in the session zone, which jobs pin to UTC; an explicit
    ``Z`` or offset is applied. Impossible dates such as Feb 30 give NULL.
    """
    c = _col(c)
    return F.when(strict_iso_text(c), F.try_to_timestamp(c))


def parse_iso_utc_or_fail(c: Column | str) -> Column:
    """Parse zone-less ISO-8601 text; NULL stays NULL, anything unparseable fails the job."""
    c = _col(c)
    parsed = F.when(strict_iso_text(c, ISO_LOCAL_TIMESTAMP_PATTERN), F.try_to_timestamp(c))
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("unparseable timestamp: "), c)).cast("timestamp"))
    )


def normalize_id(c: Column | str) -> Column:
    """Upper-case an id and strip leading and trailing spaces (tabs are kept)."""
    return F.upper(F.btrim(_col(c), F.lit(" ")))


def outside_range(type_col: Column | str, value_col: Column | str, ranges: Mapping) -> Column:
    """True when the value lies strictly outside its type's inclusive range.

    Types are matched exactly; an unlisted type or a NULL value gives false.
    """
    t, v = _col(type_col), _col(value_col)
    cond = F.lit(False)
    for name, (lo, hi) in ranges.items():
        cond = F.when(t == F.lit(name), (v < F.lit(lo)) | (v > F.lit(hi))).otherwise(cond)
    return F.coalesce(cond, F.lit(False))


def expected_bound(type_col: Column | str, ranges: Mapping, which: int, default: float) -> Column:
    """Lower (``which=0``) or upper (``which=1``) bound of the type's range, else ``default``."""
    t = _col(type_col)
    out = F.lit(float(default))
    for name, bounds in ranges.items():
        out = F.when(t == F.lit(name), F.lit(float(bounds[which]))).otherwise(out)
    return out


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """date, year, month, day and hour of a timestamp in the session zone (UTC)."""
    ts = _col(ts)
    return {
        "date": F.to_date(ts),
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
    }


def in_utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (session zone pinned to UTC)."""
    return F.to_date(_col(ts))


def share(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """num / den * 100; NULL when den is 0 or NULL."""
    return share(num, den) * F.lit(100.0)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero on the value's decimal text."""
    return F.round(_col(c), places)


def round_half_even(c: Column | str, places: int) -> Column:
    """Scale, round half to even on the binary value, scale back (NumPy's order)."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)

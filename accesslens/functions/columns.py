"""Column expressions shared by every job.

All helpers return :class:`pyspark.sql.Column` objects built from built-in
Spark functions, so they stay inside whole-stage code generation and never
call back into Python.  Calendar fields are computed from epoch
microseconds so that results are in UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, NULL when the timestamp is NULL."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    micros = F.unix_micros(col_of(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def wall_clock_micros(ts: str | Column, tz: str) -> Column:
    """Epoch microseconds of the wall-clock reading of ``ts`` in zone ``tz``.

    ``from_utc_timestamp`` depends only on the instant and ``tz``, not on the
    session zone, so the result can be split into calendar fields with plain
    arithmetic.
    """
    return F.unix_micros(F.from_utc_timestamp(col_of(ts), tz))


def local_hour(ts: str | Column, tz: str) -> Column:
    micros = wall_clock_micros(ts, tz)
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def local_iso_weekday(ts: str | Column, tz: str) -> Column:
    """ISO weekday (1 = Monday .. 7 = Sunday) of ``ts`` read in zone ``tz``."""
    micros = wall_clock_micros(ts, tz)
    day = F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))
    # dayofweek: 1 = Sunday .. 7 = Saturday
    return ((F.dayofweek(day) + 5) % 7 + 1).cast("int")


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero, Spark's ``round``, on the decimal value."""
    return F.round(col_of(c), places)


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(col_of(part).cast("double") * F.lit(100.0), col_of(whole).cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (0 on empty input)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def is_error(status: str | Column = "status") -> Column:
    """HTTP errors are statuses of 400 and above; NULL is not an error."""
    return F.coalesce(col_of(status) >= 400, F.lit(False))


def status_category(status: str | Column = "status") -> Column:
    s = col_of(status)
    return (
        F.when(s >= 500, "Server Error")
        .when(s >= 400, "Client Error")
        .when(s >= 300, "Redirect")
        .when(s >= 200, "Success")
        .otherwise("Other")
    )


def latency_ms_from_seconds(seconds: str | Column) -> Column:
    """Seconds to whole milliseconds, rounded half-up on the decimal value."""
    return F.round(col_of(seconds).cast("decimal(38,9)") * 1000, 0).cast("int")


def rows_where(fields: dict[str, Column], keep) -> Column:
    """Generator that yields ``fields`` as one row when ``keep(row)`` holds
    and no row otherwise; use with ``select(..., rows_where(...))``.

    A plain ``where`` on computed columns is pushed below the projection and
    re-evaluates them (a JSON parse or a regex, twice per row).  The filter
    here runs on the generator's own output, which the optimizer cannot push
    further down, so each field is computed once.
    """
    row = F.struct(*[c.alias(name) for name, c in fields.items()])
    return F.inline(F.filter(F.array(row), keep))

"""UTC time arithmetic that does not depend on the session time zone.

Every time in a message log is an instant.  Spark's ``date_trunc`` and
``date_format`` follow ``spark.sql.session.timeZone``, so hour and minute
buckets would shift with a caller's session.  These helpers work on epoch
microseconds instead, which keeps them exact, zone-free and inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Go's zero time.Time, 0001-01-01T00:00:00Z, in epoch microseconds.
ZERO_TIME_MICROS = -62_135_596_800_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a TIMESTAMP column."""
    return F.unix_micros(_col(ts))


def ntz_micros(name: str) -> Column:
    """Epoch microseconds of the TIMESTAMP_NTZ column ``name``, its wall-clock time read as UTC."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")


def _whole(us: Column, unit_micros: int) -> Column:
    """Whole units in ``us``, rounded down, in integer arithmetic."""
    return F.call_function("div", us - F.pmod(us, F.lit(int(unit_micros))), F.lit(int(unit_micros)))


def floor_to(ts: Column | str, unit_micros: int) -> Column:
    """Start of the UTC bucket (minute, hour, ...) that holds ``ts``."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(int(unit_micros))))


def utc_hour(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_minute(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_MINUTE)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(_whole(micros(ts), MICROS_PER_DAY).cast("int"))


def rfc3339_utc(ts: Column | str) -> Column:
    """RFC 3339 text in UTC as Go prints a time: trailing fraction zeros and a bare point removed.

    0001-01-01T00:00:00Z stays as written; 2024-01-01T00:00:07.179575Z keeps its six digits.
    """
    us = micros(ts)
    day = _whole(us, MICROS_PER_DAY)
    in_day = us - day * F.lit(MICROS_PER_DAY)
    secs = _whole(in_day, MICROS_PER_SECOND)
    frac = in_day - secs * F.lit(MICROS_PER_SECOND)
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mi = F.lpad((F.floor(secs / 60) % 60).cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    frac_txt = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss,
        F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), frac_txt)),
        F.lit("Z"),
    )

"""Go ``time.Duration`` text: formatting and parsing, as column expressions.

The consumer logs each latency with Go's ``Duration.String``; reports read those
logs back.  Arithmetic is done in decimals of nanoseconds so that the full
signed 64-bit range (about 292 years) and its saturation stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude a Go duration can hold, in nanoseconds (2^63 - 1); Go
# saturates time differences beyond it.
MAX_DURATION_NS = 9_223_372_036_854_775_807

_NS = "decimal(38,0)"


def _fixed(value: Column, digits: int) -> Column:
    """value / 10^digits printed with up to ``digits`` decimals, trailing zeros and a bare point dropped."""
    scale = F.lit(10**digits).cast(_NS)
    whole = F.floor(value / scale).cast(_NS)
    frac = (value - whole * scale).cast("long")
    frac_txt = F.regexp_replace(F.lpad(frac.cast("string"), digits, "0"), "0+$", "")
    return F.concat(whole.cast("string"), F.when(frac_txt == "", F.lit("")).otherwise(F.concat(F.lit("."), frac_txt)))


def go_duration(nanos: Column) -> Column:
    """Format a signed nanosecond count (any integral type) the way Go prints a Duration.

    Magnitudes beyond 2^63 - 1 nanoseconds print as that maximum, with '-' when negative.
    """
    n = nanos.cast(_NS)
    mag = F.least(F.abs(n), F.lit(MAX_DURATION_NS).cast(_NS))
    sign = F.when(n < 0, F.lit("-")).otherwise(F.lit(""))
    hour = F.lit(3_600_000_000_000).cast(_NS)
    minute = F.lit(60_000_000_000).cast(_NS)
    hours = F.floor(mag / hour).cast(_NS)
    minutes = (F.floor(mag / minute).cast(_NS) - hours * F.lit(60)).cast(_NS)
    sec_ns = (mag - F.floor(mag / minute).cast(_NS) * minute).cast(_NS)
    long_form = F.concat(
        F.when(hours > 0, F.concat(hours.cast("string"), F.lit("h"))).otherwise(F.lit("")),
        F.when(mag >= minute, F.concat(minutes.cast("string"), F.lit("m"))).otherwise(F.lit("")),
        _fixed(sec_ns, 9),
        F.lit("s"),
    )
    text = (
        F.when(mag == 0, F.lit("0s"))
        .when(mag < 1_000, F.concat(mag.cast("string"), F.lit("ns")))
        .when(mag < 1_000_000, F.concat(_fixed(mag, 3), F.lit("µs")))
        .when(mag < 1_000_000_000, F.concat(_fixed(mag, 6), F.lit("ms")))
        .otherwise(long_form)
    )
    return F.when(n.isNotNull(), F.when(mag == 0, text).otherwise(F.concat(sign, text)))


# One component of a Go duration: a decimal number and a unit.
_COMPONENT = r"([0-9]+(?:\.[0-9]*)?|\.[0-9]+)(h|ms|m|s|us|µs|μs|ns)"
DURATION_PATTERN = r"^-?(?:" + _COMPONENT + r")+$"

# Nanoseconds per unit, keyed by the unit text Go accepts.
_UNIT_NANOS = {
    "h": 3_600_000_000_000,
    "m": 60_000_000_000,
    "s": 1_000_000_000,
    "ms": 1_000_000,
    "us": 1_000,
    "µs": 1_000,
    "μs": 1_000,
    "ns": 1,
}


def parse_go_duration_ns(text: Column) -> Column:
    """Nanoseconds (decimal) of a Go duration such as '1m2.5s' or '-771.593µs'; null if malformed or too long to hold.

    '0' alone is zero, as in Go.  Fractions below a nanosecond are dropped per component.
    """
    numbers = F.regexp_extract_all(text, F.lit(_COMPONENT), 1)
    units = F.regexp_extract_all(text, F.lit(_COMPONENT), 2)
    unit_ns = F.create_map(*[x for k, v in _UNIT_NANOS.items() for x in (F.lit(k), F.lit(v).cast("decimal(38,9)"))])
    parts = F.zip_with(
        numbers,
        units,
        lambda num, unit: F.floor(F.try_multiply(
            F.when(num.startswith("."), F.concat(F.lit("0"), num)).otherwise(num).try_cast("decimal(38,9)"),
            F.element_at(unit_ns, unit),
        )).try_cast(_NS),
    )
    total = F.aggregate(parts, F.lit(0).cast(_NS), lambda acc, x: F.try_add(acc, x).try_cast(_NS))
    signed = F.when(text.startswith("-"), -total).otherwise(total)
    return F.when(text == "0", F.lit(0).cast(_NS)).when(text.rlike(DURATION_PATTERN), signed)

"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    rtrim,
    timestamp_seconds,
    unix_micros,
    when,
)

from fieldlore.functions import ColumnOrName, as_column

# Inclusive bounds of years 1 to 9999, in epoch seconds.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799
TICKS_PER_SECOND = {"s": 1, "ms": 1_000}
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z?\z"
_US_DATE = r"\A(\d\d)/(\d\d)/(\d{4})\z"


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def epoch_to_timestamp(ticks: ColumnOrName, unit: str = "s") -> Column:
    """Convert epoch seconds (``s``) or milliseconds (``ms``) to a timestamp floored to the second.

    Values outside years 1 to 9999 return null.
    """
    ticks = as_column(ticks)
    rate = TICKS_PER_SECOND[unit]
    in_range = ticks.between(FIRST_SECOND * rate, (LAST_SECOND + 1) * rate - 1)
    return when(
        in_range, timestamp_seconds(ticks if rate == 1 else _floor_divide(ticks, rate))
    )


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z]`` or ``MM/dd/yyyy``; other input returns null."""
    iso_text = regexp_replace(text, _US_DATE, "$3-$1-$2T00:00:00")
    utc_text = concat(rtrim(iso_text, lit("Z")), lit("Z"))
    return when(iso_text.rlike(_ISO_TIME), utc_text.try_cast("timestamp"))


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        _floor_divide(unix_micros(ts), MICROS_PER_DAY).cast("int")
    )


def utc_minute(ts: ColumnOrName) -> Column:
    """Return whole minutes since the epoch, for comparing timestamps at minute precision."""
    return _floor_divide(unix_micros(ts), MICROS_PER_MINUTE)


def format_day(ts: ColumnOrName, pattern: str = "MM/dd/yyyy") -> Column:
    """Format the UTC date of a timestamp as a string."""
    return date_format(utc_day(ts), pattern)

"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def truncate(ts: Column, unit_micros: int) -> Column:
    """The timestamp rounded down to a whole unit (minute, hour, day) of UTC time."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / unit_micros) * unit_micros)


def bucket(ts: Column, unit_micros: int) -> Column:
    """Index of the time bucket of width ``unit_micros`` holding ``ts``."""
    return F.floor(F.unix_micros(ts) / unit_micros)


_WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def utc_text_of_micros(us: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' UTC text of epoch microseconds, by plain arithmetic.

    Formatting functions pass through the session time zone even for
    zone-free values, which shifts wall-clock times inside a daylight-saving
    gap; building the text from the day number and time of day does not.
    """
    day = F.floor(us / MICROS_PER_DAY)
    rem = us - day * MICROS_PER_DAY

    def two(x: Column) -> Column:
        return F.lpad(F.floor(x).cast("string"), 2, "0")

    # concat is null when a part is: a null time gives a null text.
    return F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.lit(" "), two(rem / MICROS_PER_HOUR), F.lit(":"),
                    two((rem % MICROS_PER_HOUR) / MICROS_PER_MINUTE), F.lit(":"),
                    two((rem % MICROS_PER_MINUTE) / MICROS_PER_SECOND))


def utc_text(ts: Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' UTC wall-clock text."""
    return utc_text_of_micros(F.unix_micros(ts))


def millis_as_utc_text(ms: Column) -> Column:
    """Epoch milliseconds as 'yyyy-MM-dd HH:mm:ss' UTC wall-clock text (null if out of range)."""
    return utc_text_of_micros(F.try_multiply(ms, F.lit(1000)))


def ntz_as_utc_micros(ntz: Column) -> Column:
    """Epoch microseconds of a zone-free wall-clock value read as UTC."""
    return (F.unix_date(ntz.cast("date")).cast("bigint") * MICROS_PER_DAY
            + F.hour(ntz).cast("bigint") * MICROS_PER_HOUR
            + F.minute(ntz).cast("bigint") * MICROS_PER_MINUTE
            + F.second(ntz).cast("bigint") * MICROS_PER_SECOND
            + F.date_format(ntz, "SSSSSS").cast("bigint"))


def utc_wall_clock_micros(text: Column) -> Column:
    """Epoch microseconds of 'yyyy-MM-dd HH:mm:ss' text read as UTC; null when it does not match or is no date."""
    return ntz_as_utc_micros(F.when(text.rlike(_WALL_CLOCK), text.try_cast("timestamp_ntz")))

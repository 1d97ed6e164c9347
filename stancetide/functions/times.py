"""UTC time arithmetic on epoch values, so that results never depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stancetide.functions.columns import ColumnOrName, as_column

MICROS_PER_MILLISECOND = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The first second of the year 10000. Present-day timestamps given in milliseconds exceed it.
MAX_EPOCH_SECONDS = 253_402_300_800


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the microsecond. Return null on overflow."""
    micros = F.rint(as_column(seconds).cast("double") * MICROS_PER_SECOND)
    return F.timestamp_micros(micros.try_cast("bigint"))


def watermark_time(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a whole-second event time that a new stream never treats as late.

    Spark's initial watermark is the epoch, so earlier times are clamped to one second after it.
    """
    return F.timestamp_seconds(
        F.least(F.greatest(F.floor(seconds), F.lit(1)), F.lit(MAX_EPOCH_SECONDS))
    )


def floor_to_units(micros: Column, unit: int) -> Column:
    """Floor-divide microseconds by `unit` using exact integer arithmetic."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since the epoch."""
    return floor_to_units(F.unix_micros(timestamp), MICROS_PER_HOUR)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(epoch_hour(timestamp) * MICROS_PER_HOUR)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_to_units(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )

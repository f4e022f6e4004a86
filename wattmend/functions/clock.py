"""Time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
around daylight saving transitions. These helpers avoid that, so results are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SATURDAY = 5


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Convert a UTC datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp and timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add a whole number of hours to ``timestamp``."""
    return timestamp + F.expr("INTERVAL 1 HOUR") * hours


def hours_between(start: Column, end: Column) -> Column:
    """Return elapsed hours as a decimal, precise enough for floor and ceil to be correct to the microsecond."""
    return (end - start).cast("decimal(20, 6)") / F.lit(3600).cast("decimal(10, 0)")


def clock_hour(column: str = "timestamp") -> Column:
    """Return the hour bucket of ``column`` as whole hours since the Unix epoch."""
    return F.expr(f"unix_date(CAST({column} AS date)) * 24L + hour({column})")


def clock_hour_start(epoch_hour: Column) -> Column:
    """Convert hours since the Unix epoch to the timestamp at the start of that hour."""
    return add_hours(F.expr(_EPOCH), epoch_hour)


def hour_of_day() -> Column:
    """Return the UTC hour of a reading, from 0 to 23."""
    return F.hour("timestamp")


def reading_date() -> Column:
    """Return the UTC date of a reading."""
    return F.expr("CAST(timestamp AS date)")


def calendar_columns() -> dict[str, Column]:
    """Return the calendar features of a reading. ``day_of_week`` starts at 0 for Monday."""
    day_of_week = F.weekday("timestamp")
    return {
        "hour": hour_of_day(),
        "day_of_week": day_of_week,
        "month": F.month("timestamp"),
        "is_weekend": day_of_week >= _SATURDAY,
    }

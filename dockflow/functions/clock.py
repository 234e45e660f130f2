"""Clock-hour and calendar expressions over zone-less (TIMESTAMP_NTZ) times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_hour(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to its clock hour without any zone shift.

    ``date_trunc`` would return a zoned timestamp and move times inside a
    daylight-saving gap; rebuilding the value from its fields keeps 02:30 on
    the spring-forward night at 02:00.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def floor_month(ts: Column) -> Column:
    """The first moment of a TIMESTAMP_NTZ's month, without any zone shift."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def day_of_week(ts: Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(ts).cast("int")


def is_weekend(day: Column) -> Column:
    """1 for Saturday and Sunday (day of week 5 or 6), else 0."""
    return F.when(day >= 5, 1).otherwise(0).cast("int")

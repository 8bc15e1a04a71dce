"""Integer-only arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, date_from_unix_date, lit, pmod

MINUTE_MS = 60_000
DAY_MS = 86_400_000


def floor_to(value: Column | str, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``. Negative values round toward negative infinity."""
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, lit(width))


def utc_day(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    epoch_days = call_function("div", floor_to(epoch_ms, DAY_MS), lit(DAY_MS))
    return date_from_unix_date(epoch_days.cast("int"))

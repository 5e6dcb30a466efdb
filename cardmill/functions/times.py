"""Date and time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, timestamp_micros, trunc

from cardmill.model.declarations import TIMESTAMP

MICROS_PER_HOUR = 3_600_000_000


def timestamp_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat()).cast(TIMESTAMP)


def day_of(column: str) -> Column:
    """Cast a timestamp to a date."""
    return col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(column), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def to_zoned_timestamp(column: str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to TIMESTAMP_LTZ, which watermarks require."""
    return timestamp_micros(
        micros_between(timestamp_literal(datetime(1970, 1, 1)), col(column))
    )

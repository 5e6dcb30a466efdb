"""Computed columns derived from other columns of the same row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    lit,
    right,
    try_make_timestamp_ntz,
    when,
    zeroifnull,
)

from cardmill.functions.rules import first_match
from cardmill.model import codes

# Year range that the platform supports for expiry timestamps.
FIRST_YEAR, LAST_YEAR = 1753, 9999


def full_name() -> Column:
    """Concatenate a customer's first and last name with a space, without trimming."""
    return concat("first_name", lit(" "), "last_name")


def last_four_digits() -> Column:
    """Return the last four characters of the masked PAN, or the whole value if it is shorter."""
    return right("masked_pan", lit(4))


def expires_at() -> Column:
    """Return 00:00 on the first day of a card's expiry month, or null if the month or year is invalid."""
    year = col("expiry_year")
    month = col("expiry_month")
    is_valid = month.between(1, 12) & year.between(FIRST_YEAR, LAST_YEAR)
    midnight = [lit(0)] * 3
    return when(is_valid, try_make_timestamp_ntz(year, month, lit(1), *midnight))


def min_monthly_income() -> Column:
    """Return the minimum monthly income for a customer's ``income_range``, or null for an unknown bracket."""
    return first_match(
        (col("income_range") == name, minimum)
        for name, minimum in codes.MIN_INCOME_BY_RANGE.items()
    )


def score_band() -> Column:
    """Return the band for a customer's ``credit_score``, or UNKNOWN if the score is missing or invalid."""
    cases = [
        (col("credit_score").between(*bounds), band)
        for band, bounds in codes.SCORE_BANDS.items()
    ]
    return first_match(cases).otherwise("UNKNOWN")


def count_elements(
    column: str, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Count the elements of an array column, optionally filtered by ``predicate``. A null array counts as 0."""
    return zeroifnull(array_size(F.filter(column, predicate) if predicate else column))

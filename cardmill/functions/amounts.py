"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cardmill.model.declarations import MONEY_TOTAL


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("bigint")


def cast_to_total(amount: Column) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def sum_where(condition: Column, column: str = "amount") -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return cast_to_total(F.sum(when(condition, col(column))))

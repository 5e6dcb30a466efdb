"""Convert amounts to the home currency using the bank's daily exchange rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from cardmill.model import codes


def forward_fill_daily_rates(
    quotes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forward-fill each currency's latest positive quote over a date range, returning (currency, day, rate).

    A correction overrides the earlier quote for the same date. The result has at most one row per currency and day.
    """
    valid_quotes = quotes.filter(
        (col("brl_per_unit") > 0) & (col("rate_date") <= end_date)
    )
    latest_rate = max_by("brl_per_unit", struct("rate_date", "rate_id")).alias("rate")
    rates = valid_quotes.groupBy(
        "currency", greatest("rate_date", lit(start_date)).alias("since")
    ).agg(latest_rate)
    next_quote_date = lead("since").over(
        Window.partitionBy("currency").orderBy("since")
    )
    rate_intervals = rates.withColumn(
        "until", coalesce(date_sub(next_quote_date, 1), lit(end_date))
    )
    return rate_intervals.select(
        "currency", explode(sequence("since", "until")).alias("day"), "rate"
    )


def to_home_currency(amount: Column, currency: Column) -> Column:
    """Convert an amount at the row's ``rate``, rounding half up to cents. Null for a foreign currency with no rate."""
    return when(currency == codes.HOME_CURRENCY, amount).otherwise(
        F.round(amount * col("rate"), 2)
    )

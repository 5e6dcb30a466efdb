"""Cohort analysis of card activation, retention and spend by issue month."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
    zeroifnull,
)

from cardmill.functions.amounts import cast_to_total
from cardmill.functions.predicates import has_status, is_spend
from cardmill.functions.times import day_of, timestamp_literal, month_of
from cardmill.model import codes
from cardmill.model.tables import CARD_TYPES, CARDS, EXCHANGE_RATES, TRANSACTIONS
from cardmill.operators.relational import lookup_join
from cardmill.processing.exchange import forward_fill_daily_rates, to_home_currency
from cardmill.sources.dataset import Dataset, Folders

FIRST_MONTH = date(2023, 8, 1)
LAST_MONTH = date(2024, 1, 1)
COHORT_KEYS = ["issue_month", "product_class", "report_month"]


def aggregate_monthly_usage(
    transactions: DataFrame,
    exchange_rates: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Sum billed spend per card and month in the home currency, flagging cards that also spent in the previous month."""
    first_day = (first_month.replace(day=1) - timedelta(days=1)).replace(day=1)
    last_day = (last_month.replace(day=1) + timedelta(days=31)).replace(
        day=1
    ) - timedelta(days=1)
    time_range = timestamp_literal(
        datetime.combine(first_day, time.min)
    ), timestamp_literal(datetime.combine(last_day, time.max))
    is_billed_spend = (
        is_spend() & has_status(*codes.BILLED_STATUSES) & (col("amount") > 0)
    )
    spends = transactions.filter(
        is_billed_spend & col("authorized_at").between(*time_range)
    ).select(
        "card_id",
        "amount",
        col("billing_currency").alias("currency"),
        day_of("authorized_at").alias("day"),
    )
    converted_amount = to_home_currency(col("amount"), col("currency"))
    monthly_spend = (
        lookup_join(
            spends,
            forward_fill_daily_rates(exchange_rates, first_day, last_day),
            ["currency", "day"],
        )
        .groupBy("card_id", month_of("day").alias("report_month"))
        .agg(
            F.sum(converted_amount).alias("spend"),
            count_if(converted_amount.isNull()).alias("unconverted"),
        )
    )
    # After aggregation each card has one row per month, so every window partition is small.
    previous_active_month = lag("report_month").over(
        Window.partitionBy("card_id").orderBy("report_month")
    )
    return monthly_spend.withColumn(
        "is_retained",
        add_months(previous_active_month, 1).eqNullSafe(col("report_month")),
    )


def issue_cohorts(
    spark: SparkSession,
    input_dir: Folders,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Report monthly activation, retention and spend for card cohorts defined by issue month and product class."""
    tables = Dataset.open(spark, input_dir)
    months = sequence(
        lit(first_month.replace(day=1)), lit(last_month), expr("INTERVAL 1 MONTH")
    )
    card_months = (
        tables[CARDS]
        .join(tables[CARD_TYPES], "card_type_id", "left")
        .select(
            "card_id",
            month_of("issued_at").alias("issue_month"),
            coalesce("product_class", lit("UNKNOWN")).alias("product_class"),
            month_of("activated_at").alias("activation_month"),
            explode(months).alias("report_month"),
        )
    )
    monthly_usage = aggregate_monthly_usage(
        tables[TRANSACTIONS], tables[EXCHANGE_RATES], first_month, last_month
    )
    cohort_activity = card_months.filter("report_month >= issue_month").join(
        monthly_usage, ["card_id", "report_month"], "left"
    )
    return cohort_activity.groupBy(*COHORT_KEYS).agg(
        count("*").alias("card_count"),
        count_if(col("activation_month") <= col("report_month")).alias(
            "activated_count"
        ),
        count("is_retained").alias("using_count"),
        count_if("is_retained").alias("retained_count"),
        cast_to_total(F.sum("spend")).alias("spend_brl"),
        zeroifnull(F.sum("unconverted")).alias("unconverted_count"),
    )

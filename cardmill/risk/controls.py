"""Detection of approved transactions that breached a spending limit or card control."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from cardmill.functions.amounts import cast_to_total
from cardmill.functions.computed import expires_at
from cardmill.functions.predicates import has_status, has_type, is_purchase, is_spend
from cardmill.functions.rules import first_match
from cardmill.functions.times import day_of, month_of
from cardmill.model import codes
from cardmill.model.tables import (
    CARDS,
    HISTORY_ORDER,
    LEDGER_ORDER,
    LIMIT_NAMES,
    LIMITS,
    STATUS_HISTORY,
    TRANSACTIONS,
)
from cardmill.operators.relational import lookup_join, explode_cases
from cardmill.operators.timeline import Timeline, as_of_join, total
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders


def _explode_limit_usage(transactions: DataFrame) -> DataFrame:
    """Explode each transaction into one row per unenforced limit that it counts against."""
    day = day_of("authorized_at")
    month = month_of("authorized_at")
    is_cash = has_type(*codes.CASH_TYPES)
    scopes = {
        "monthly_purchase_limit": (is_purchase(), month),
        "daily_withdrawal_limit": (is_cash, day),
        "monthly_withdrawal_limit": (is_cash, month),
        "international_daily_limit": (col("is_international"), day),
        "contactless_limit": (is_purchase() & col("is_contactless"), day),
    }
    applicable_limits = explode_cases(
        (condition, {"limit_name": lit(name), "period_start": start})
        for name, (condition, start) in scopes.items()
    )
    spend = transactions.filter(
        is_spend() & has_status(*codes.COUNTED_STATUSES) & (col("amount") > 0)
    )
    return spend.select(
        "card_id", *LEDGER_ORDER, "amount", day.alias("day"), applicable_limits
    )


def find_limit_breaches(transactions: DataFrame, limits: DataFrame) -> DataFrame:
    """Return each card, limit and period where spending exceeded the limit, with the time of the first breach.

    The contactless limit applies per purchase; the other four apply to period totals. Daily totals identify the day
    a limit was crossed, so only that day's transactions need to be sorted.
    """
    usage = _explode_limit_usage(transactions)
    period_keys = ["card_id", "limit_name", "period_start"]
    is_per_purchase = col("limit_name") == "contactless_limit"
    limit = col("limit_amount")
    daily_usage = usage.groupBy(*period_keys, "day").agg(
        when(is_per_purchase, F.max("amount"))
        .otherwise(F.sum("amount"))
        .alias("day_amount")
    )
    period_window = Window.partitionBy(*period_keys)
    prior_days_window = period_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_limits = daily_usage.join(limits, "card_id").select(
        *daily_usage.columns,
        first_match(
            (col("limit_name") == name, col(name)) for name in LIMIT_NAMES
        ).alias("limit_amount"),
        cast_to_total(F.sum("day_amount").over(period_window)).alias("observed_amount"),
        F.sum("day_amount").over(prior_days_window).alias("opening"),
    )
    opening_total = zeroifnull("opening")
    breach_days = with_limits.filter(
        (opening_total + col("day_amount") > limit)
        & (col("opening").isNull() | (opening_total <= limit))
    )

    candidates = materialize(
        lookup_join(usage, breach_days, [*period_keys, "day"], "inner")
    )
    running_totals = (
        Timeline.of(candidates, period_keys, LEDGER_ORDER)
        .preceding(earlier=total(col("amount")))
        .rows
    )
    usage_amount = when(is_per_purchase, 0).otherwise(
        opening_total + col("earlier")
    ) + col("amount")
    breaches = running_totals.filter(usage_amount > limit).groupBy(
        *period_keys, "limit_amount", "observed_amount"
    )
    return breaches.agg(F.min("authorized_at").alias("first_breach_at"))


def limit_breaches(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find breaches of the unenforced monthly, withdrawal, international and contactless limits."""
    tables = Dataset.open(spark, input_dir)
    return find_limit_breaches(tables[TRANSACTIONS], tables[LIMITS])


def find_control_breaches(
    transactions: DataFrame, cards: DataFrame, history: DataFrame
) -> DataFrame:
    """Return non-declined spend where the card was inactive or expired at the time, or the channel is disabled."""
    spend = transactions.filter(is_spend() & ~has_status("DECLINED")).select(
        "card_id",
        *LEDGER_ORDER,
        "amount",
        "is_online",
        "is_contactless",
        "is_international",
    )
    with_status = as_of_join(
        spend,
        LEDGER_ORDER,
        history,
        HISTORY_ORDER,
        ["card_id"],
        status_then=col("new_status"),
    )
    settings = cards.select(
        "card_id",
        expires_at().alias("expires_at"),
        struct("is_online_enabled", "is_contactless", "is_international").alias("card"),
    )
    flags = {
        "not_active": ~col("status_then").eqNullSafe("ACTIVE"),
        "past_expiry": (col("authorized_at") >= col("expires_at")).eqNullSafe(True),
        "online_off": col("is_online") & ~col("card.is_online_enabled"),
        "contactless_off": col("is_contactless") & ~col("card.is_contactless"),
        "international_off": col("is_international") & ~col("card.is_international"),
    }
    flagged = (
        with_status.join(settings, "inner")
        .rows.withColumns(flags)
        .filter(" OR ".join(flags))
    )
    return flagged.select(
        "transaction_id", "card_id", "authorized_at", "amount", "status_then", *flags
    )


def spend_against_card_controls(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find spending on a card that was inactive or expired at the time, or on a disabled channel."""
    tables = Dataset.open(spark, input_dir)
    return find_control_breaches(
        tables[TRANSACTIONS], tables[CARDS], tables[STATUS_HISTORY]
    )

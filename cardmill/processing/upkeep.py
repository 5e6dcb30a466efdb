"""Maintenance transforms that reconcile stored card and account values with the ledger."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from cardmill.functions.amounts import cast_to_total
from cardmill.functions.predicates import has_status, is_spend
from cardmill.functions.times import timestamp_literal
from cardmill.model.tables import CARDS
from cardmill.operators.relational import lookup_join

HOLD_LIFETIME_DAYS = 30


def update_last_used_at(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return all cards with ``last_used_at`` advanced to the latest non-declined spend. It never moves backwards.

    The original value is appended as ``previous_last_used_at``.
    """
    spends = transactions.filter(is_spend() & ~has_status("DECLINED"))
    latest_spends = spends.groupBy("card_id").agg(
        F.max("authorized_at").alias("used_at")
    )
    updates = {
        "previous_last_used_at": col("last_used_at"),
        "last_used_at": greatest("last_used_at", "used_at"),
    }
    return (
        cards.join(latest_spends, "card_id", "left")
        .withColumns(updates)
        .select(*CARDS.columns, "previous_last_used_at")
    )


def get_open_holds(
    transactions: DataFrame, released: DataFrame | None = None
) -> DataFrame:
    """Return the AUTHORIZED transactions, excluding any in ``released``."""
    holds = transactions.filter(has_status("AUTHORIZED"))
    return (
        holds
        if released is None
        else holds.join(
            released.select("transaction_id"), "transaction_id", "left_anti"
        )
    )


def find_stale_holds(
    holds: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
    lifetime_days: int = HOLD_LIFETIME_DAYS,
) -> DataFrame:
    """Return holds older than ``lifetime_days`` at ``as_of`` that have a positive amount and a matching account."""
    cutoff = timestamp_literal(as_of - timedelta(days=lifetime_days))
    stale = holds.filter((col("amount") > 0) & (col("authorized_at") < cutoff))
    releases = stale.select(
        "transaction_id",
        "card_id",
        "amount",
        "authorized_at",
        timestamp_literal(as_of).alias("released_at"),
    )
    return lookup_join(releases, accounts.select("card_id"), "card_id", "left_semi")


def release_holds(accounts: DataFrame, stale_holds: DataFrame) -> DataFrame:
    """Return updated balances for accounts with stale holds, capping the released amount at the pending amount."""
    hold_totals = stale_holds.groupBy("card_id").agg(
        count("*").alias("hold_count"),
        F.sum("amount").alias("hold_amount"),
        F.min("authorized_at").alias("oldest_hold_at"),
    )
    released_amount = cast_to_total(
        greatest(least("hold_amount", "pending_amount"), lit(0))
    )
    return hold_totals.join(accounts, "card_id").select(
        *hold_totals.columns,
        released_amount.alias("released_amount"),
        cast_to_total(col("pending_amount") - released_amount).alias("pending_amount"),
        cast_to_total(col("available_balance") + released_amount).alias(
            "available_balance"
        ),
    )

"""Validate transactions before they are written to the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cardmill.functions.predicates import has_type, is_spend
from cardmill.functions.rules import (
    RejectionRule,
    first_column_violation,
    first_rejection,
)
from cardmill.model.tables import TRANSACTIONS
from cardmill.operators.relational import lookup_join

ERROR_COLUMNS = ("error_reason", "error_code")


def build_rejection_rules(status: Column) -> list[RejectionRule]:
    """Return the business rules, in evaluation order, for a row to be recorded with ``status``.

    The row must include its card's ``card_status`` and ``single_transaction_limit``. A card without limits passes
    the limit check.
    """
    is_non_declined_spend = is_spend() & (status != "DECLINED")
    amount = col("amount")
    return [
        RejectionRule(
            (amount <= 0) & ~has_type("REVERSAL", "REFUND"),
            "AMOUNT_NOT_POSITIVE",
            51000,
        ),
        RejectionRule(
            is_non_declined_spend & (col("card_status") != "ACTIVE"),
            "CARD_NOT_ACTIVE",
            51001,
        ),
        RejectionRule(
            is_non_declined_spend & (amount > col("single_transaction_limit")),
            "EXCEEDS_SINGLE_TRANSACTION_LIMIT",
            51002,
        ),
    ]


def get_card_status_and_limit(cards: DataFrame, limits: DataFrame) -> DataFrame:
    """Return each card's ``card_status`` and ``single_transaction_limit`` (null for a card without limits)."""
    statuses = cards.select("card_id", col("status").alias("card_status"))
    return statuses.join(
        limits.select("card_id", "single_transaction_limit"), "card_id", "left"
    )


def screen_ledger_rows(
    rows: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    limits: DataFrame | None = None,
) -> DataFrame:
    """Validate each ledger row independently, adding ``error_reason`` and ``error_code`` (both null if valid).

    Column constraints are checked first, then the two foreign keys, then the business rules. Cards and accounts are
    joined to the distinct key pairs, so the full rows are shuffled at most once. When processing many batches, call
    ``get_card_status_and_limit`` once, pass the result as ``cards`` and omit ``limits``.
    """
    card_lookup = cards if limits is None else get_card_status_and_limit(cards, limits)
    account_lookup = accounts.select("account_id", lit(True).alias("has_account"))
    error_columns = first_rejection(
        RejectionRule(
            first_column_violation(TRANSACTIONS.fields).isNotNull(), "INVALID_VALUE"
        ),
        RejectionRule(
            col("card_status").isNull() | col("has_account").isNull(),
            "UNKNOWN_REFERENCE",
        ),
        *build_rejection_rules(col("status")),
    )
    keys = rows.select("card_id", "account_id").distinct()
    enriched = lookup_join(
        rows,
        lookup_join(
            lookup_join(keys, card_lookup, "card_id"), account_lookup, "account_id"
        ),
        keys.columns,
    )
    return enriched.withColumns(error_columns).select(
        *TRANSACTIONS.columns, *ERROR_COLUMNS
    )

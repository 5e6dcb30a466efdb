"""Clear authorization holds: a posting converts the hold into a debit, and a reversal releases the funds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, struct, when

from cardmill.functions.amounts import cast_to_total
from cardmill.functions.predicates import has_outcome, has_status, is_spend
from cardmill.functions.rules import first_match
from cardmill.model.declarations import MONEY
from cardmill.model.feeds import PAYMENT_REQUESTS, REQUEST_ORDER
from cardmill.operators.relational import lookup_join, patch_col, update_rows
from cardmill.operators.timeline import as_of_join
from cardmill.session import materialize

CLEARING_STATUSES = ("POSTED", "REVERSED")
HOLD_KEYS = ["card_id", "authorization_code"]


def is_clearing() -> Column:
    """Return whether a payment request posts or reverses a spend. Never null."""
    return (
        has_status(*CLEARING_STATUSES) & (is_spend() | col("transaction_type").isNull())
    ).eqNullSafe(True)


def evaluate_clearings(
    requests: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Deduplicate clearings and add the ``outcome``, the hold's ``transaction_id``, and released and posted amounts.

    ``ledger`` must have a ``request_id`` column, null for stored rows. Each clearing is as-of joined to the latest
    hold with the same card and authorization code. Only the first valid clearing of a hold takes effect.
    """
    holds = ledger.filter(
        has_status("AUTHORIZED") & is_spend() & (col("amount") > 0)
    ).dropna(subset=HOLD_KEYS)
    origin = struct("request_id", "transaction_id").alias("origin")
    holds = holds.select(*HOLD_KEYS, "authorized_at", "amount", origin)
    clearings = materialize(
        requests.filter(is_clearing()).dropDuplicates(["request_id"])
    )
    candidate_holds = materialize(
        lookup_join(
            holds, clearings.select(*HOLD_KEYS).distinct(), HOLD_KEYS, "left_semi"
        )
    )
    hold_columns = {
        "transaction_id": col("origin.transaction_id"),
        "held": col("amount"),
    }
    matched = as_of_join(
        clearings,
        REQUEST_ORDER,
        candidate_holds,
        ["authorized_at", "origin"],
        HOLD_KEYS,
        **hold_columns,
    ).rows

    rejection_reason = first_match(
        [
            (has_status("POSTED") & ~(col("amount") > 0).eqNullSafe(True), "INVALID"),
            (col("transaction_id").isNull() | col("account_id").isNull(), "UNMATCHED"),
        ]
    )
    evaluated = materialize(
        lookup_join(matched, accounts["card_id", "account_id"], "card_id").withColumn(
            "refusal", rejection_reason
        )
    )
    sort_key = struct(*REQUEST_ORDER)
    group_keys = ["card_id", "transaction_id"]
    first_clearings = (
        evaluated.filter(col("refusal").isNull())
        .groupBy(*group_keys)
        .agg(F.min(sort_key).alias("first"))
    )
    outcome = coalesce("refusal", when(sort_key > col("first"), "DUPLICATE"), "status")
    return (
        lookup_join(evaluated, first_clearings, group_keys)
        .withColumn("outcome", outcome)
        .select(
            *PAYMENT_REQUESTS.columns,
            "outcome",
            "transaction_id",
            when(has_outcome(*CLEARING_STATUSES), col("held"))
            .otherwise(0)
            .cast(MONEY)
            .alias("released_amount"),
            when(has_outcome("POSTED"), col("amount"))
            .otherwise(0)
            .cast(MONEY)
            .alias("posted_amount"),
        )
    )


def clear_ledger(ledger: DataFrame, clearings: DataFrame) -> DataFrame:
    """Return the ledger with each cleared hold updated to posted or reversed, keeping its transaction id."""
    cleared = clearings.filter(has_outcome(*CLEARING_STATUSES))[
        "transaction_id", "outcome", "amount", "requested_at"
    ]
    is_posting = patch_col("outcome") == "POSTED"
    return update_rows(
        ledger,
        cleared,
        "transaction_id",
        {
            "status": patch_col("outcome"),
            "amount": when(is_posting, patch_col("amount")).otherwise(col("amount")),
            "posted_at": when(is_posting, patch_col("requested_at")).otherwise(
                col("posted_at")
            ),
            "reversed_at": when(is_posting, col("reversed_at")).otherwise(
                patch_col("requested_at")
            ),
        },
    )


def apply_clearings_to_balances(accounts: DataFrame, clearings: DataFrame) -> DataFrame:
    """Return all accounts with cleared holds released and posted amounts debited."""
    cleared_totals = (
        clearings.filter(has_outcome(*CLEARING_STATUSES))
        .groupBy("card_id")
        .agg(
            F.sum("released_amount").alias("released"),
            F.sum("posted_amount").alias("posted"),
            F.max("requested_at").alias("cleared_at"),
        )
    )
    return update_rows(
        accounts,
        cleared_totals,
        "card_id",
        {
            "balance": cast_to_total(col("balance") + patch_col("posted")),
            "pending_amount": cast_to_total(
                col("pending_amount") - patch_col("released")
            ),
            "available_balance": cast_to_total(
                col("available_balance") + patch_col("released") - patch_col("posted")
            ),
            "updated_at": greatest("updated_at", patch_col("cleared_at")),
        },
    )

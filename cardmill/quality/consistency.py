"""Cross-row and cross-table consistency checks."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from cardmill.functions.amounts import cast_to_total
from cardmill.functions.computed import count_elements
from cardmill.functions.predicates import is_valid_transition
from cardmill.model import codes
from cardmill.model.declarations import MONEY_TOTAL
from cardmill.model.tables import (
    ACCOUNTS,
    CARDS,
    CUSTOMERS,
    DESIGNS,
    HISTORY_ORDER,
    STATUS_HISTORY,
    TRANSACTIONS,
)
from cardmill.operators.relational import lookup_join, explode_cases
from cardmill.operators.timeline import Timeline, nearest_non_null
from cardmill.plans.accounts import read_open_holds
from cardmill.sources.dataset import Dataset, Folders

CONVERSION_TOLERANCE = Decimal("0.01")


def find_duplicate_current_designs(designs: DataFrame) -> DataFrame:
    """Return the current designs of cards that have more than one, with each card's ``current_count``."""
    current_designs = designs.filter("is_current").select(
        "design_id", "card_id", "template_id", "assigned_at"
    )
    duplicate_counts = (
        current_designs.groupBy("card_id")
        .agg(count("*").alias("current_count"))
        .filter("current_count > 1")
    )
    return lookup_join(current_designs, duplicate_counts, "card_id", "inner").select(
        *current_designs.columns, "current_count"
    )


def check_one_current_design(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find the cards that have more than one current design."""
    return find_duplicate_current_designs(Dataset.open(spark, input_dir)[DESIGNS])


def find_invalid_address_flags(customers: DataFrame) -> DataFrame:
    """Return address counts for customers whose primary or billing address count is not exactly 1."""
    counts = customers.select(
        "customer_id",
        count_elements("addresses").alias("address_count"),
        count_elements("addresses", lambda address: address["is_primary"]).alias(
            "primary_count"
        ),
        count_elements("addresses", lambda address: address["is_billing"]).alias(
            "billing_count"
        ),
    )
    return counts.filter((col("primary_count") != 1) | (col("billing_count") != 1))


def check_address_flags(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find the customers who do not have exactly one primary and exactly one billing address."""
    return find_invalid_address_flags(Dataset.open(spark, input_dir)[CUSTOMERS])


def _build_finding(
    problem: str, expected: Column | None, actual: Column
) -> dict[str, Column]:
    return {
        "problem": lit(problem),
        "expected_status": lit(expected).cast("string"),
        "found_status": actual,
    }


def find_history_violations(history: DataFrame, cards: DataFrame) -> DataFrame:
    """Validate each card's status history in chronological order and return one row per violation.

    A row is flagged if its ``previous_status`` differs from the preceding row's ``new_status`` (BROKEN_CHAIN) or its
    transition is invalid (ILLEGAL_MOVE). A card is flagged if its latest row disagrees with its stored status
    (STATUS_MISMATCH) or it has no history (NO_HISTORY).
    """
    previous_status = col("previous_status")
    new_status = col("new_status")
    stored_status = col("status")
    lagged_history = (
        Timeline.of(history, ["card_id"], HISTORY_ORDER)
        .preceding(left_at=nearest_non_null(new_status))
        .rows
    )
    expected_status = coalesce("left_at", lit(codes.NO_STATUS))
    is_issuance = (previous_status == codes.NO_STATUS) & (
        new_status == CARDS.field("status").default
    )
    row_violations = explode_cases(
        [
            (
                previous_status != expected_status,
                _build_finding("BROKEN_CHAIN", expected_status, previous_status),
            ),
            (
                ~is_issuance & ~is_valid_transition(previous_status, new_status),
                _build_finding("ILLEGAL_MOVE", None, new_status),
            ),
        ]
    )
    latest_transitions = history.groupBy("card_id").agg(
        F.max(struct(*HISTORY_ORDER, new_status)).alias("last")
    )
    final_states = cards.join(
        latest_transitions.select("card_id", "last.*"), "card_id", "left"
    )
    card_violations = explode_cases(
        [
            (
                new_status != stored_status,
                _build_finding("STATUS_MISMATCH", new_status, stored_status),
            ),
            (new_status.isNull(), _build_finding("NO_HISTORY", None, stored_status)),
        ]
    )
    return lagged_history.select("card_id", "history_id", row_violations).union(
        final_states.select("card_id", "history_id", card_violations)
    )


def check_status_history(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Verify that each card's history is a continuous sequence of valid transitions ending in its stored status."""
    tables = Dataset.open(spark, input_dir)
    return find_history_violations(tables[STATUS_HISTORY], tables[CARDS])


def recompute_conversions(transactions: DataFrame) -> DataFrame:
    """Compare each foreign transaction's billed amount with ``original_amount * exchange_rate``, rounded to the cent."""
    not_null_checks = [
        col(name).isNotNull()
        for name in ("original_amount", "original_currency", "exchange_rate")
    ]
    has_amount, has_currency, has_rate = not_null_checks
    expected = F.round(col("original_amount") * col("exchange_rate"), 2).cast(
        MONEY_TOTAL
    )
    difference = (col("amount") - expected).cast(MONEY_TOTAL)
    check_result = (
        when(~(has_amount & has_currency & has_rate), "INCOMPLETE")
        .when(F.abs(difference) > CONVERSION_TOLERANCE, "MISMATCH")
        .otherwise("OK")
    )
    return transactions.filter(
        col("is_international") | has_amount | has_currency | has_rate
    ).select(
        "transaction_id",
        "original_currency",
        "billing_currency",
        "amount",
        expected.alias("expected_amount"),
        difference.alias("difference"),
        check_result.alias("verdict"),
    )


def check_fx_conversion(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Recompute the billed amount of foreign transactions from the original amount and the exchange rate."""
    return recompute_conversions(Dataset.open(spark, input_dir)[TRANSACTIONS])


def compute_account_discrepancies(accounts: DataFrame, holds: DataFrame) -> DataFrame:
    """Compare each account's pending amount with its open ``holds``, and its available balance with its unused credit.

    ``available_gap`` is null for accounts without a credit limit, as their available balance cannot be derived from it.
    """
    hold_totals = holds.groupBy("account_id").agg(
        count("*").alias("holds"), F.sum("amount").alias("held")
    )
    pending = col("pending_amount")
    limit = col("credit_limit")
    pending_gap = cast_to_total(pending - cast_to_total(col("held")))
    available_gap = when(
        limit > 0,
        cast_to_total(col("available_balance") - (limit - col("balance") - pending)),
    )
    return accounts.join(hold_totals, "account_id", "left").select(
        "account_id",
        "card_id",
        pending,
        zeroifnull("holds").alias("hold_count"),
        cast_to_total(col("held")).alias("ledger_pending"),
        pending_gap.alias("pending_gap"),
        available_gap.alias("available_gap"),
        ((pending_gap == 0) & (zeroifnull(available_gap) == 0)).alias("reconciled"),
    )


def reconcile_accounts(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Reconcile each account's pending amount with the ledger's open holds, and check its balances for consistency."""
    tables = Dataset.open(spark, input_dir)
    return compute_account_discrepancies(tables[ACCOUNTS], read_open_holds(tables))

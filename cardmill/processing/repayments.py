"""Book repayments to credit accounts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, max_by, struct, when

from cardmill.functions.amounts import cast_to_total
from cardmill.functions.predicates import has_outcome, has_status
from cardmill.functions.rules import first_match
from cardmill.functions.times import timestamp_literal
from cardmill.operators.relational import update_rows
from cardmill.operators.timeline import Timeline, total

REPAYMENT_ORDER = ("paid_at", "repayment_id")
BOOKED_COLUMNS = (
    "balance",
    "available_balance",
    "last_payment_date",
    "last_payment_amount",
)


def evaluate_repayments(
    repayments: DataFrame, accounts: DataFrame, cards: DataFrame, card_types: DataFrame
) -> DataFrame:
    """Return each unbooked repayment with its ``outcome`` and, if BOOKED, the resulting account state.

    The available balance is capped at the credit limit. Booked amounts are positive, so capping the running sum
    gives the same result as capping after each repayment.
    """
    products = cards.join(card_types, "card_type_id").select("card_id", "product_class")
    opening_balances = accounts.select("card_id", "credit_limit", *BOOKED_COLUMNS).join(
        products, "card_id", "left"
    )
    outcome = first_match(
        [
            (~has_status("SETTLED"), "NOT_SETTLED"),
            (col("amount") <= 0, "AMOUNT_NOT_POSITIVE"),
            (col("balance").isNull(), "ACCOUNT_NOT_FOUND"),
            (~col("product_class").eqNullSafe("CREDIT"), "NOT_CREDIT"),
        ]
    ).otherwise("BOOKED")
    timeline = Timeline.of(
        repayments.filter(col("booked_at").isNull()), ["card_id"], REPAYMENT_ORDER
    ).join(opening_balances)
    timeline = timeline.with_columns(outcome=outcome).preceding(
        earlier=total(when(has_outcome("BOOKED"), col("amount")))
    )

    total_repaid = col("earlier") + col("amount")
    has_later_payment = col("last_payment_date") > col("paid_at")
    account_updates = {
        "balance": cast_to_total(col("balance") - total_repaid),
        "available_balance": cast_to_total(
            least("credit_limit", col("available_balance") + total_repaid)
        ),
        "last_payment_date": greatest("last_payment_date", "paid_at"),
        "last_payment_amount": when(
            has_later_payment, col("last_payment_amount")
        ).otherwise(col("amount")),
    }
    booked_columns = [
        when(has_outcome("BOOKED"), value).alias(name)
        for name, value in account_updates.items()
    ]
    return timeline.rows.select(
        "repayment_id", "card_id", "amount", "outcome", *booked_columns, "paid_at"
    )


def apply_repayments_to_accounts(
    accounts: DataFrame, decisions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all accounts, each updated to the state after its latest booked repayment, if any."""
    latest_state = max_by(struct(*BOOKED_COLUMNS), struct(*REPAYMENT_ORDER)).alias(
        "last"
    )
    updates = (
        decisions.filter(has_outcome("BOOKED")).groupBy("card_id").agg(latest_state)
    )
    return update_rows(
        accounts,
        updates.select(
            "card_id", "last.*", timestamp_literal(as_of).alias("updated_at")
        ),
        "card_id",
    )


def mark_booked(
    repayments: DataFrame, decisions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all repayments, with ``booked_at`` set to ``as_of`` on the newly booked ones."""
    booked = decisions.filter(has_outcome("BOOKED")).select(
        "repayment_id", timestamp_literal(as_of).alias("booked_at")
    )
    return update_rows(repayments, booked, "repayment_id")

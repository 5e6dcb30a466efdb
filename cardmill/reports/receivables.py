"""FIFO allocation of credit card repayments to charges, and aging of outstanding receivables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from cardmill.functions.predicates import has_status
from cardmill.model import codes
from cardmill.model.declarations import MONEY
from cardmill.model.defaults import RUN_AT
from cardmill.model.tables import CARD_TYPES, CARDS, REPAYMENTS, TRANSACTIONS
from cardmill.operators.relational import lookup_join, union_all
from cardmill.operators.timeline import Timeline, nearest_non_null, total
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders


def allocate_repayments_fifo(
    transactions: DataFrame, repayments: DataFrame, credit_cards: DataFrame, today: date
) -> DataFrame:
    """Return each billed charge with its ``unpaid_amount`` and its payoff time, or its age if still outstanding.

    Charges and credits have separate running totals, stored in ``level``. A charge is paid off by the first credit
    whose running total reaches its own. Sorting both into one timeline by ``level`` avoids joining charges to credits.
    """
    billed = transactions.filter(
        has_status(*codes.BILLED_STATUSES) & (col("amount") != 0)
    )
    settled = repayments.filter(has_status("SETTLED") & (col("amount") > 0))
    entries = union_all(
        [
            billed.select(
                "card_id",
                coalesce("posted_at", "authorized_at").alias("at"),
                "transaction_id",
                "amount",
            ),
            settled.select(
                "card_id",
                col("paid_at").alias("at"),
                "repayment_id",
                (-col("amount")).alias("amount"),
            ),
        ]
    )
    amount = col("amount")
    is_charge = col("amount") > 0
    credit_card_entries = lookup_join(
        entries, credit_cards.select("card_id"), "card_id", "left_semi"
    )
    by_time = Timeline.of(
        credit_card_entries,
        ["card_id"],
        ["at", "transaction_id", "repayment_id"],
        spread_like=entries,
    )
    prior_totals = by_time.preceding(
        charged=total(when(is_charge, amount)),
        credited=total(when(~is_charge, -amount)),
    )
    running_total = when(is_charge, col("charged")).otherwise(col("credited")) + F.abs(
        amount
    )
    with_totals = prior_totals.rows.withColumns(
        {"level": running_total, "credit": ~is_charge}
    ).drop("charged", "credited", "repayment_id")

    by_total = Timeline.of(materialize(with_totals), ["card_id"], ["level", "credit"])
    by_total = by_total.preceding(
        covered=nearest_non_null(when(~is_charge, col("level")))
    )
    by_total = by_total.following(
        completed_at=nearest_non_null(when(~is_charge, col("at")))
    )
    is_paid = col("completed_at").isNotNull()
    unpaid_amount = least(amount, col("level") - zeroifnull("covered"))
    return by_total.rows.filter(is_charge).select(
        "transaction_id",
        "card_id",
        "amount",
        col("at").alias("charged_at"),
        when(is_paid, 0).otherwise(unpaid_amount).cast(MONEY).alias("unpaid_amount"),
        when(is_paid, greatest("at", "completed_at")).alias("paid_off_at"),
        when(~is_paid, datediff(lit(today), col("at").cast("date"))).alias("age_days"),
    )


def age_receivables(
    spark: SparkSession, input_dir: Folders, today: date = RUN_AT.date()
) -> DataFrame:
    """Allocate each credit card's repayments to its charges, oldest first, and age the unpaid amounts."""
    tables = Dataset.open(spark, input_dir)
    credit_cards = tables[CARDS].join(
        tables[CARD_TYPES].filter(col("product_class") == "CREDIT"), "card_type_id"
    )
    return allocate_repayments_fifo(
        tables[TRANSACTIONS], tables[REPAYMENTS], credit_cards, today
    )

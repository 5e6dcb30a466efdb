"""Periodic account and card jobs: statements, billing, credit limits and maintenance."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardmill.functions.times import timestamp_literal
from cardmill.model.defaults import RUN_AT
from cardmill.model.tables import (
    ACCOUNTS,
    CARD_TYPES,
    CARDS,
    CUSTOMERS,
    EXCHANGE_RATES,
    REPAYMENTS,
    TRANSACTIONS,
)
from cardmill.operators.relational import update_rows
from cardmill.plans.effects import Effects, publish
from cardmill.processing import billing, upkeep
from cardmill.processing.exchange import forward_fill_daily_rates
from cardmill.session import materialize, run_concurrently
from cardmill.sources.dataset import Dataset, Folders
from cardmill.sources.publication import Publication

STATEMENT_TOTALS = "statement_totals"
STATEMENT_LINES = "statement_lines"
BILLING_STATEMENTS = "billing_statements"
RELEASED_HOLDS = "released_holds"

LAST_FULL_DAY = RUN_AT.date() - timedelta(days=1)
DEFAULT_BILLING_TERMS = billing.BillingTerms()


def read_open_holds(source: Dataset) -> DataFrame:
    """Read the ledger's authorization holds that ``release_stale_holds`` has not released."""
    return upkeep.get_open_holds(
        source[TRANSACTIONS],
        source.read(RELEASED_HOLDS) if RELEASED_HOLDS in source else None,
    )


def _read_credit_accounts(source: Dataset) -> DataFrame:
    return billing.get_credit_accounts(
        source[ACCOUNTS], source[CARDS], source[CARD_TYPES]
    )


def monthly_statements(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Write each card's statement totals and lines, partitioned by month, and return the totals written.

    If ``month`` is set, only that partition is overwritten; other months in ``output_dir`` are unchanged.
    """
    source = Dataset.open(spark, input_dir)
    months = [month.replace(day=1)] if month else None
    month_filter = col("statement_month").isin(months) if months else lit(True)
    tables = {
        STATEMENT_TOTALS: billing.statement_totals(
            source[TRANSACTIONS], source[CARDS], source[CUSTOMERS]
        ),
        STATEMENT_LINES: billing.statement_lines(
            source.read(TRANSACTIONS.name, months), source[CARDS]
        ),
    }
    publication = Publication(Dataset.open(spark, output_dir or []), output_dir)
    write_tasks = [
        partial(
            publication.replace_months,
            name,
            df.filter(month_filter),
            "statement_month",
            months,
        )
        for name, df in tables.items()
    ]
    totals, _ = run_concurrently(spark, write_tasks)
    publication.commit()
    return totals


def close_billing_cycle(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    closing_date: date = LAST_FULL_DAY,
    terms: billing.BillingTerms = DEFAULT_BILLING_TERMS,
) -> DataFrame:
    """Close each credit account's cycle: charge interest and fees, and set the balance, minimum payment and due date.

    Accounts that already have a statement for ``closing_date`` are skipped to avoid duplicate charges.
    """
    source = Dataset.open(spark, input_dir)
    payments = billing.aggregate_daily_payments(
        source[ACCOUNTS], source.or_empty(REPAYMENTS)
    )
    closed_cycles = billing.close_cycles(
        _read_credit_accounts(source),
        source[TRANSACTIONS],
        payments,
        closing_date,
        terms,
    )
    statements = materialize(closed_cycles)
    effects = Effects(
        replaced={
            ACCOUNTS.name: billing.bill_accounts(
                source[ACCOUNTS], statements, closing_date
            )
        },
        added={
            TRANSACTIONS.name: billing.build_cycle_charges(statements, closing_date),
            BILLING_STATEMENTS: statements,
        },
    )
    publish(source, output_dir, effects)
    return statements


def derive_credit_limits(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    as_of: datetime = RUN_AT,
) -> DataFrame:
    """Set credit limits from each owner's income bracket, score and exposure, and return the calculation details."""
    source = Dataset.open(spark, input_dir)
    rates = forward_fill_daily_rates(
        source.or_empty(EXCHANGE_RATES), as_of.date(), as_of.date()
    )
    proposals = materialize(
        billing.propose_credit_limits(
            _read_credit_accounts(source), source[CUSTOMERS], rates
        )
    )
    accounts = billing.apply_credit_limits(source[ACCOUNTS], proposals, as_of)
    publish(source, output_dir, Effects(replaced={ACCOUNTS.name: accounts}))
    return proposals


def release_stale_holds(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    as_of: datetime = RUN_AT,
    lifetime_days: int = upkeep.HOLD_LIFETIME_DAYS,
) -> DataFrame:
    """Release expired, uncleared holds back to their accounts, and record them to prevent duplicate releases."""
    source = Dataset.open(spark, input_dir)
    stale_holds = materialize(
        upkeep.find_stale_holds(
            read_open_holds(source), source[ACCOUNTS], as_of, lifetime_days
        )
    )
    releases = materialize(upkeep.release_holds(source[ACCOUNTS], stale_holds))
    balances = releases.select(
        "card_id",
        "pending_amount",
        "available_balance",
        timestamp_literal(as_of).alias("updated_at"),
    )
    accounts = update_rows(source[ACCOUNTS], balances, "card_id")
    publish(
        source,
        output_dir,
        Effects(
            replaced={ACCOUNTS.name: accounts}, added={RELEASED_HOLDS: stale_holds}
        ),
    )
    return releases


def refresh_last_used(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Update each card's ``last_used_at`` timestamp from the ledger."""
    source = Dataset.open(spark, input_dir)
    cards = materialize(upkeep.update_last_used_at(source[CARDS], source[TRANSACTIONS]))
    publish(source, output_dir, Effects(replaced={CARDS.name: cards}))
    has_changed = ~col("last_used_at").eqNullSafe(col("previous_last_used_at"))
    return cards.select(
        "card_id", "previous_last_used_at", "last_used_at", has_changed.alias("changed")
    )

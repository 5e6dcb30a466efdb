"""Payment processing jobs. The three entry points publish the same tables and return different views of them."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardmill.functions.times import day_of, timestamp_literal
from cardmill.model.feeds import PAYMENT_REQUESTS
from cardmill.model.tables import ACCOUNTS, CARDS, LIMITS, TRANSACTIONS
from cardmill.plans.effects import Effects, publish
from cardmill.plans.outcomes import (
    PAYMENT_OUTCOMES,
    payment_outcomes,
    get_unprocessed_events,
)
from cardmill.processing.payments import (
    authorize,
    card_profiles,
    build_ledger_rows,
    apply_payments_to_balances,
)
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders

OUTCOME_COLUMNS = (
    "request_id",
    "card_id",
    "outcome",
    "reason",
    "error_code",
    "transaction_id",
)


def read_ledger_for_request_days(source: Dataset, requests: DataFrame) -> DataFrame:
    """Read the stored transactions for the days in ``requests``, pruning other month partitions and row groups."""
    # Only one value per calendar day is collected to the driver, regardless of the number of requests.
    days = [
        day for (day,) in requests.select(day_of("requested_at")).distinct().collect()
    ]
    ledger = source.read(TRANSACTIONS.name, months=days).filter(
        day_of("authorized_at").isin(days)
    )
    if not days:
        return ledger
    start = datetime.combine(min(days), time.min)
    end = datetime.combine(max(days), time.max)
    return ledger.filter(
        col("authorized_at").between(timestamp_literal(start), timestamp_literal(end))
    )


def decide_payments(
    source: Dataset,
    cards: DataFrame,
    status_transitions: DataFrame | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the given payment requests, defaulting to all unprocessed requests."""
    requests = (
        get_unprocessed_events(source, PAYMENT_REQUESTS)
        if requests is None
        else requests
    )
    profiles = card_profiles(
        cards,
        source[ACCOUNTS],
        source[LIMITS],
        read_ledger_for_request_days(source, requests),
    )
    return materialize(authorize(requests, profiles, status_transitions))


def build_payment_effects(source: Dataset, decisions: DataFrame) -> Effects:
    """Build the updated balances, a ledger row per non-rejected request, and an outcome for every request."""
    return Effects(
        replaced={
            ACCOUNTS.name: apply_payments_to_balances(source[ACCOUNTS], decisions)
        },
        added={
            TRANSACTIONS.name: build_ledger_rows(decisions),
            PAYMENT_OUTCOMES: payment_outcomes(decisions),
        },
    )


def _run(spark: SparkSession, input_dir: Folders, output_dir: str | None) -> Effects:
    source = Dataset.open(spark, input_dir)
    effects = build_payment_effects(source, decide_payments(source, source[CARDS]))
    publish(source, output_dir, effects)
    return effects


def process_transactions(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Authorize or post every payment request, book it, and return each request's outcome."""
    return (
        _run(spark, input_dir, output_dir)
        .added[PAYMENT_OUTCOMES]
        .select(*OUTCOME_COLUMNS)
    )


def record_ledger_rows(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Process payments and return the rows appended to the ledger, including declines."""
    return (
        _run(spark, input_dir, output_dir)
        .added[TRANSACTIONS.name]
        .select(
            "request_id",
            "transaction_id",
            "card_id",
            "account_id",
            "authorization_code",
            "transaction_type",
            "amount",
            "billing_currency",
            "merchant_name",
            "merchant_id",
            "merchant_category_code",
            "status",
            "decline_reason",
            "is_online",
            "is_international",
            "is_contactless",
            "installments",
            "authorized_at",
            "posted_at",
        )
    )


def update_account_balances(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Process payments and return every account's resulting balances, with the held and posted amounts."""
    return (
        _run(spark, input_dir, output_dir)
        .replaced[ACCOUNTS.name]
        .select(
            "card_id",
            "account_id",
            "credit_limit",
            "held_amount",
            "posted_amount",
            "balance",
            "available_balance",
            "pending_amount",
            "updated_at",
        )
    )

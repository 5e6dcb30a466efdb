"""Settlement jobs: hold clearing, repayment posting, and the month-end pipeline that chains the account jobs."""

import uuid
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from cardmill.functions.predicates import has_outcome, has_status
from cardmill.model.declarations import MONEY_TOTAL
from cardmill.model.defaults import RUN_AT
from cardmill.model.feeds import PAYMENT_REQUESTS
from cardmill.model.tables import ACCOUNTS, CARD_TYPES, CARDS, REPAYMENTS, TRANSACTIONS
from cardmill.operators.relational import lookup_join, union_all
from cardmill.plans.accounts import (
    close_billing_cycle,
    derive_credit_limits,
    read_open_holds,
    release_stale_holds,
)
from cardmill.plans.effects import Effects, publish
from cardmill.plans.lifecycle import expire_cards
from cardmill.plans.outcomes import (
    PAYMENT_OUTCOMES,
    payment_outcomes,
    get_unprocessed_events,
)
from cardmill.plans.payments import decide_payments
from cardmill.processing.clearing import (
    CLEARING_STATUSES,
    apply_clearings_to_balances,
    clear_ledger,
    is_clearing,
    evaluate_clearings,
)
from cardmill.processing.payments import build_ledger_rows, apply_payments_to_balances
from cardmill.processing.repayments import (
    evaluate_repayments,
    mark_booked,
    apply_repayments_to_accounts,
)
from cardmill.session import materialize, resolve_output_dir
from cardmill.sources.dataset import Dataset, Folders, Listing, Part
from cardmill.sources.publication import Publication

REJECTED_REPAYMENTS = "refused_repayments"

_HOLDS = "holds"


def _build_clearing_outcomes(clearings: DataFrame) -> DataFrame:
    """Convert clearings to payment outcomes so later runs do not repost them. Rejected ones keep their full payload."""
    is_applied = has_outcome(*CLEARING_STATUSES)
    outcome_columns = {
        "outcome": when(is_applied, col("outcome")).otherwise("REJECTED"),
        "reason": when(~is_applied, col("outcome")),
        "error_code": lit(None).cast("int"),
    }
    return payment_outcomes(clearings.withColumns(outcome_columns))


def _partition_ledger(
    source: Dataset, output_dir: str
) -> tuple[Dataset, Dataset, Dataset]:
    """Partition the ledger by month in one scan, staging authorizations separately. Nothing is committed.

    Return three views of ``source``: with the full partitioned ledger, with only its authorizations, and with only its
    remaining rows. The remaining rows are staged at their final location in the new ledger, so they are never shuffled.
    """
    publication = Publication(source.without(TRANSACTIONS.name), output_dir)
    destination = when(has_status("AUTHORIZED"), _HOLDS).otherwise(TRANSACTIONS.name)
    columns_by_table = dict.fromkeys([TRANSACTIONS.name, _HOLDS], TRANSACTIONS.columns)
    publication.distribute(source[TRANSACTIONS], destination, columns_by_table)
    holds = publication.staged.listing(_HOLDS)
    settled = publication.staged.listing(TRANSACTIONS.name)

    def with_ledger(parts: tuple[Part, ...]) -> Dataset:
        return replace(
            source,
            listings=source.listings
            | {TRANSACTIONS.name: Listing(settled.schema, parts)},
        )

    return (
        with_ledger(holds.parts + settled.parts),
        with_ledger(holds.parts),
        with_ledger(settled.parts),
    )


def _may_have_id_collision(ledger: DataFrame, clearings: DataFrame) -> bool:
    """Return whether any ``ledger`` row may share an id with a cleared hold. Only id hashes are shuffled."""
    id_hash = xxhash64("transaction_id").alias("id_hash")
    cleared_hashes = clearings.filter(has_outcome(*CLEARING_STATUSES)).select(id_hash)
    return (
        ledger.select(id_hash).join(cleared_hashes, "id_hash", "left_semi").count() > 0
    )


def clear_holds(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Process payments so that postings and reversals clear their holds, and return each clearing's outcome.

    Use this instead of ``process_transactions``, which books a posting without clearing its hold. All other requests
    are evaluated first, as in that job. A hold released by ``release_stale_holds`` can no longer be cleared.
    """
    source = Dataset.open(spark, input_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    requests = get_unprocessed_events(source, PAYMENT_REQUESTS)
    partitioned, holds, settled = _partition_ledger(source, output_dir)
    payments = decide_payments(
        partitioned, source[CARDS], requests=requests.filter(~is_clearing())
    )
    new_ledger_rows = build_ledger_rows(payments)
    clearings = materialize(
        evaluate_clearings(
            requests,
            union_all([read_open_holds(holds), new_ledger_rows]),
            source[ACCOUNTS],
        )
    )
    replaced = {
        ACCOUNTS.name: apply_clearings_to_balances(
            apply_payments_to_balances(source[ACCOUNTS], payments), clearings
        )
    }
    if _may_have_id_collision(settled[TRANSACTIONS], clearings):
        # A clearing updates every row with its hold's id, even if the ledger contains duplicate ids.
        replaced[TRANSACTIONS.name] = clear_ledger(settled[TRANSACTIONS], clearings)
    added = {
        TRANSACTIONS.name: clear_ledger(
            union_all([holds[TRANSACTIONS], new_ledger_rows]), clearings
        ),
        PAYMENT_OUTCOMES: union_all(
            [payment_outcomes(payments), _build_clearing_outcomes(clearings)]
        ),
    }
    balance_columns = ["balance", "pending_amount", "available_balance"]
    accounts = (
        publish(settled, output_dir, Effects(replaced, added))
        .tables[ACCOUNTS]
        .select("card_id", *balance_columns)
    )
    return lookup_join(clearings, accounts, "card_id").select(
        "request_id",
        "card_id",
        "outcome",
        "released_amount",
        "posted_amount",
        *balance_columns,
    )


def post_repayments(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    as_of: datetime = RUN_AT,
) -> DataFrame:
    """Post received repayments to their credit accounts, and return each outcome with the resulting account state."""
    source = Dataset.open(spark, input_dir)
    decisions = materialize(
        evaluate_repayments(
            source[REPAYMENTS], source[ACCOUNTS], source[CARDS], source[CARD_TYPES]
        )
    )
    tables = {
        ACCOUNTS.name: apply_repayments_to_accounts(source[ACCOUNTS], decisions, as_of),
        REPAYMENTS.name: mark_booked(source[REPAYMENTS], decisions, as_of),
        REJECTED_REPAYMENTS: decisions.filter(~has_outcome("BOOKED"))[
            "repayment_id", "card_id", "amount", "outcome"
        ],
    }
    publish(source, output_dir, Effects(replaced=tables))
    return decisions.drop("paid_at")


def run_month_end(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    as_of: datetime = RUN_AT,
) -> DataFrame:
    """Close the month before ``as_of``, from clearing holds to deriving credit limits, and return every account.

    The six jobs publish to a staging subdirectory, each reading the previous job's output. Only the final tables are
    published to ``output_dir``, along with each job's result as ``<job>_<yyyymm>``. A rerun keeps existing job results.
    """
    source = Dataset.open(spark, input_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    closing_date = as_of.date() - timedelta(days=1)
    staging_dir = f"{output_dir}/month_end-{uuid.uuid4().hex}"
    steps = [
        partial(clear_holds),
        partial(release_stale_holds, as_of=as_of),
        partial(post_repayments, as_of=as_of),
        partial(expire_cards, as_of=as_of),
        partial(close_billing_cycle, closing_date=closing_date),
        partial(derive_credit_limits, as_of=as_of),
    ]
    results = {}
    for step in steps:
        name = f"{step.func.__name__}_{closing_date:%Y%m}"
        results[name] = step(spark, staging_dir if results else input_dir, staging_dir)
    staged = replace(Dataset.open(spark, staging_dir), versions=source.versions)
    new_results = {name: df for name, df in results.items() if name not in source}
    tables = publish(staged, output_dir, Effects(replaced=new_results)).tables

    amount_columns = (
        "credit_limit",
        "balance",
        "pending_amount",
        "available_balance",
        "statement_balance",
        "minimum_payment",
    )
    return (
        tables[ACCOUNTS]
        .join(tables[CARDS]["card_id", "status"], "card_id", "left")
        .select(
            "card_id",
            col("status").alias("card_status"),
            *[col(name).cast(MONEY_TOTAL) for name in amount_columns],
            "due_date",
            "last_statement_date",
            "last_payment_date",
            "last_payment_amount",
        )
    )

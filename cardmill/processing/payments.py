"""Authorize and post payments against card status, limits and available funds.

Stateless checks are column expressions. Only the daily limit, available funds and account constraints depend on
earlier requests, so those checks run as a fold per card. For example, with a daily limit of 200, the amounts
150, 100 and 40 are accepted, declined and accepted, which a running sum cannot compute.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from cardmill.functions.amounts import cast_to_total, cents, sum_where
from cardmill.functions.keys import generate_key
from cardmill.functions.predicates import has_outcome, has_status, has_type, is_spend
from cardmill.functions.rules import (
    RejectionRule,
    fill_argument_defaults,
    first_match,
    first_rejection,
    invalid_argument_rule,
    build_insert_columns,
)
from cardmill.functions.times import day_of
from cardmill.model import codes
from cardmill.model.declarations import TIMESTAMP
from cardmill.model.feeds import PAYMENT_ARGUMENTS, PAYMENT_REQUESTS, REQUEST_ORDER
from cardmill.model.tables import ACCOUNTS, TRANSACTIONS
from cardmill.operators.blocks import Blocks
from cardmill.operators.fold import StateMachine, fold_by_key
from cardmill.operators.timeline import as_of_join
from cardmill.processing.screening import build_rejection_rules
from cardmill.session import materialize

# The balance movement a request would cause on its account.
NO_MOVE, HOLD, POSTING = 0, 1, 2
NOT_SPEND = -1
NO_LIMIT = 2**62

_BALANCES = ("credit_limit", "available_balance", "pending_amount")
_ENFORCED_LIMITS = (
    "single_transaction_limit",
    "daily_purchase_limit",
    "online_transaction_limit",
)


class Payment(NamedTuple):
    """Fold input event for a payment request. Amounts are in cents, and ``spend_kind`` indexes ``SPEND_TYPES``."""

    move: int
    amount_cents: int
    spend_kind: int
    day_number: int
    over_online_limit: bool
    daily_limit_cents: int
    credit_limit_cents: int
    opening_available: int
    opening_pending: int
    booked_cents: int


# Account state is (available, pending, day, *that day's spend per type accumulated by the fold).
_ZERO_SPEND = (0,) * len(codes.SPEND_TYPES)


def _init_account_state(payment: Payment) -> tuple:
    return (
        payment.opening_available,
        payment.opening_pending,
        payment.day_number,
        *_ZERO_SPEND,
    )


def _get_decline_reason(
    payment: Payment, available: int, pending: int, daily_spend: list[int]
) -> str | None:
    amount = payment.amount_cents
    if payment.move == HOLD and payment.spend_kind != NOT_SPEND:
        if (
            payment.booked_cents + daily_spend[payment.spend_kind] + amount
            > payment.daily_limit_cents
        ):
            return "EXCEEDS_DAILY_LIMIT"
        if payment.over_online_limit:
            return "EXCEEDS_ONLINE_LIMIT"
        if amount > available:
            return "INSUFFICIENT_FUNDS"
    hold_amount = amount if payment.move == HOLD else 0
    if available - amount > payment.credit_limit_cents or pending + hold_amount < 0:
        return "ACCOUNT_RULE"
    return None


def _apply_payment(state: tuple, payment: Payment) -> tuple[tuple, tuple]:
    available, pending, day, *daily_spend = state
    if payment.day_number != day:
        daily_spend = list(_ZERO_SPEND)
    decline_reason = (
        _get_decline_reason(payment, available, pending, daily_spend)
        if payment.move != NO_MOVE
        else None
    )
    if payment.move != NO_MOVE and decline_reason is None:
        available -= payment.amount_cents
        if payment.move == HOLD:
            pending += payment.amount_cents
        if payment.spend_kind != NOT_SPEND:
            daily_spend[payment.spend_kind] += payment.amount_cents
    return (available, pending, payment.day_number, *daily_spend), (decline_reason,)


def _estimate_end_state(opening: tuple, tried: tuple, reached: tuple) -> tuple:
    """Estimate a block's end state by adding a previous run's deltas (``tried`` to ``reached``) to ``opening``."""
    available, pending, *_ = (
        current + after - before
        for current, before, after in zip(opening, tried, reached)
    )
    _, _, last_day, *daily_spend = reached

    def get_last_day_spend(state: tuple) -> tuple:
        _, _, day, *amounts = state
        return amounts if day == last_day else _ZERO_SPEND

    adjusted_spend = (
        current + after - before
        for current, before, after in zip(
            get_last_day_spend(opening), get_last_day_spend(tried), daily_spend
        )
    )
    return available, pending, last_day, *adjusted_spend


def _daily_spend_key(timestamp_column: str) -> Column:
    return struct(day_of(timestamp_column).alias("day"), "transaction_type").alias(
        "slot"
    )


def _collect_daily_spend_map(amount_column: str) -> Column:
    """Collect a card's daily totals into a map with at most one entry per calendar day and transaction type."""
    return map_from_entries(collect_list(struct("slot", amount_column)))


def card_profiles(
    cards: DataFrame, accounts: DataFrame, limits: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each card's status, opening balances, three enforced limits and ``booked`` spend by day and type.

    ``ledger`` only needs to cover the days of the requests being evaluated. ``latest_at`` is the earliest time at
    which a new request may be booked; it is only set in streaming mode.
    """
    spend_transactions = ledger.filter(is_spend() & has_status(*codes.COUNTED_STATUSES))
    daily_spend = spend_transactions.groupBy(
        "card_id", _daily_spend_key("authorized_at")
    ).agg(F.sum("amount").alias("spend"))
    booked_spend = daily_spend.groupBy("card_id").agg(
        _collect_daily_spend_map("spend").alias("booked")
    )
    balances = accounts.select("card_id", "account_id", *_BALANCES)
    enforced_limits = limits.select("card_id", *_ENFORCED_LIMITS)
    initial_latest_at = lit(None).cast(TIMESTAMP).alias("latest_at")
    statuses = cards.select(
        "card_id", col("status").alias("stored_status"), initial_latest_at
    )
    return (
        statuses.join(balances, "card_id", "left")
        .join(enforced_limits, "card_id", "left")
        .join(booked_spend, "card_id", "left")
    )


def _prepare_payment_events(requests: DataFrame) -> DataFrame:
    """Run the stateless checks on requests joined with their card profiles, and add the ``Payment`` columns."""
    amount = col("amount")
    is_authorization = has_status("AUTHORIZED")
    decline_reason = first_match(
        [
            (is_authorization & (col("card_status") != "ACTIVE"), "CARD_NOT_ACTIVE"),
            (
                is_authorization
                & is_spend()
                & (amount > col("single_transaction_limit")),
                "EXCEEDS_SINGLE_TRANSACTION_LIMIT",
            ),
        ]
    )
    is_declined = col("decline").isNotNull()
    rejection_columns = first_rejection(
        RejectionRule(col("account_id").isNull(), "CARD_NOT_FOUND", 51000),
        invalid_argument_rule(PAYMENT_ARGUMENTS),
        *build_rejection_rules(when(is_declined, "DECLINED").otherwise(col("status"))),
    )
    is_eligible = ~is_declined & col("error_reason").isNull()
    payment_columns = {
        "move": when(is_eligible & is_authorization, HOLD)
        .when(is_eligible & has_status("POSTED"), POSTING)
        .otherwise(NO_MOVE),
        "amount_cents": zeroifnull(cents(amount)),
        "spend_kind": first_match(
            (has_type(kind), i) for i, kind in enumerate(codes.SPEND_TYPES)
        ).otherwise(NOT_SPEND),
        "day_number": unix_date(day_of("effective_at")),
        "over_online_limit": col("is_online")
        & (amount > col("online_transaction_limit")).eqNullSafe(True),
        "daily_limit_cents": coalesce(
            cents(col("daily_purchase_limit")), lit(NO_LIMIT)
        ),
        "credit_limit_cents": zeroifnull(cents(col("credit_limit"))),
        "opening_available": zeroifnull(cents(col("available_balance"))),
        "opening_pending": zeroifnull(cents(col("pending_amount"))),
        "booked_cents": zeroifnull(
            cents(try_element_at("booked", _daily_spend_key("effective_at")))
        ),
    }
    return (
        requests.withColumn("card_status", coalesce("moved_to", "stored_status"))
        .withColumns(
            {
                "decline": decline_reason,
                "effective_at": greatest("requested_at", "latest_at"),
            }
        )
        .withColumns(rejection_columns)
        .withColumns(payment_columns)
        .drop(
            "moved_to",
            "stored_status",
            "latest_at",
            "booked",
            *_BALANCES,
            *_ENFORCED_LIMITS,
        )
    )


ACCOUNT_MACHINE = StateMachine(
    prepare=_prepare_payment_events,
    event=Payment,
    results="objection string",
    start=_init_account_state,
    step=_apply_payment,
    estimate=_estimate_end_state,
)


def _build_payment_decisions(fold_results: DataFrame) -> DataFrame:
    """Convert the results of ``ACCOUNT_MACHINE`` into one decision per request.

    A REJECTED request creates no ledger row. Any other outcome, including DECLINED, is the status of a new ledger row.
    """
    is_rejected = col("error_reason").isNotNull() | col("objection").eqNullSafe(
        "ACCOUNT_RULE"
    )
    reason = coalesce("error_reason", "decline", "objection")
    return fold_results.select(
        *PAYMENT_REQUESTS.columns,
        "card_status",
        "account_id",
        when(is_rejected, "REJECTED")
        .when(reason.isNotNull(), "DECLINED")
        .otherwise(col("status"))
        .alias("outcome"),
        reason.alias("reason"),
        "error_code",
        when(~is_rejected, generate_key("transaction_id", PAYMENT_REQUESTS)).alias(
            "transaction_id"
        ),
        "effective_at",
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"]).withColumns(
        fill_argument_defaults(PAYMENT_ARGUMENTS)
    )


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate payment requests, fill in defaults and materialize the result for reuse."""
    return materialize(_deduplicate_requests(requests))


def authorize(
    requests: DataFrame,
    profiles: DataFrame,
    transitions: DataFrame | None = None,
    prepared: bool = False,
) -> DataFrame:
    """Evaluate each distinct payment request, per card and ordered by (requested_at, request_id).

    ``profiles`` comes from ``card_profiles``. Given the applied status ``transitions`` for the same period, each request
    uses its card's status as of the request time. Set ``prepared`` if ``requests`` comes from ``prepare_requests``.
    """
    keys = ("card_id",)
    if transitions is None:
        rows = requests if prepared else _deduplicate_requests(requests)
        rows = rows.withColumn("moved_to", lit(None).cast("string"))
        blocks = Blocks.plan(requests, keys, REQUEST_ORDER)
    else:
        requests = requests if prepared else prepare_requests(requests)
        timeline = as_of_join(
            requests,
            REQUEST_ORDER,
            transitions,
            REQUEST_ORDER,
            keys,
            moved_to=col("new_status"),
        )
        rows = timeline.rows
        # The timeline contains every request, so skip a second skew check if it found no hot keys.
        blocks = (
            Blocks.plan(requests, keys, REQUEST_ORDER)
            if timeline.blocks.any_split
            else Blocks(keys, REQUEST_ORDER)
        )
    return _build_payment_decisions(
        fold_by_key(rows, profiles, blocks, ACCOUNT_MACHINE)
    )


def build_ledger_rows(decisions: DataFrame) -> DataFrame:
    """Build a ledger row for each request that was not rejected, with ``request_id`` as the first column."""
    effective_at = col("effective_at")
    columns = build_insert_columns(
        TRANSACTIONS,
        effective_at,
        "transaction_id",
        "account_id",
        *[argument.name for argument in PAYMENT_ARGUMENTS],
        status=col("outcome"),
        decline_reason=col("reason"),
        posted_at=when(has_outcome("POSTED"), effective_at),
    )
    return decisions.filter(~has_outcome("REJECTED")).select("request_id", *columns)


def apply_payments_to_balances(accounts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all accounts after the holds and postings in ``decisions``, with ``held_amount`` and ``posted_amount``.

    Amounts keep their sign regardless of transaction type, and a posting does not release a hold. The three running
    balances are cast to the wider type used for sums, so large amounts cannot overflow and fail the batch.
    """
    payment_totals = (
        decisions.filter(has_outcome(*codes.COUNTED_STATUSES))
        .groupBy("card_id")
        .agg(
            sum_where(has_outcome("AUTHORIZED")).alias("held"),
            sum_where(has_outcome("POSTED")).alias("posted"),
            F.max("effective_at").alias("moved_at"),
        )
    )
    held = cast_to_total(col("held"))
    posted = cast_to_total(col("posted"))
    balances = {
        "balance": cast_to_total(col("balance") + posted),
        "available_balance": cast_to_total(col("available_balance") - held - posted),
        "pending_amount": cast_to_total(col("pending_amount") + held),
        "updated_at": coalesce("moved_at", "updated_at"),
    }
    updated_accounts = accounts.join(payment_totals, "card_id", "left").withColumns(
        balances
    )
    return updated_accounts.select(
        *ACCOUNTS.columns, held.alias("held_amount"), posted.alias("posted_amount")
    )

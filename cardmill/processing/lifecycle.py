"""Card status state machine for status requests, block requests and batch expiry.

A rejected transition leaves the status unchanged, so the status before a request depends on all earlier outcomes.
However, the only cycle is between ACTIVE and BLOCKED_TEMPORARY, so four window aggregates determine that status:
whether the card was activated, its last transition within the cycle, its first valid exit, and any later cancellation.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from cardmill.functions.computed import expires_at
from cardmill.functions.predicates import has_outcome, has_status, is_valid_transition
from cardmill.functions.rules import (
    RejectionRule,
    first_match,
    first_rejection,
    invalid_argument_rule,
    build_insert_columns,
)
from cardmill.functions.times import timestamp_literal
from cardmill.model import codes
from cardmill.model.defaults import SYSTEM_ACTOR
from cardmill.model.feeds import TRANSITION_ARGUMENTS, REQUEST_ORDER
from cardmill.model.tables import CARDS, STATUS_HISTORY
from cardmill.operators.relational import lookup_join
from cardmill.operators.timeline import Timeline, nearest_non_null, min_measure
from cardmill.processing.audit import build_audit_entries, row_image

TRANSITION_KINDS = ("STATUS", "BLOCK")
# Target status for each block type.
BLOCK_STATUSES = {"TEMPORARY": "BLOCKED_TEMPORARY", "FRAUD": "BLOCKED_FRAUD"}

_REVERSIBLE_STATUSES = ("ACTIVE", "BLOCKED_TEMPORARY")
_DETAIL_COLUMNS = [argument.name for argument in TRANSITION_ARGUMENTS]
_REQUEST_COLUMNS = [
    "request_id",
    "requested_at",
    "request_kind",
    "card_id",
    "new_status",
    "block_type",
    *_DETAIL_COLUMNS,
]


def _block_rejection_rules() -> list[RejectionRule]:
    block_type = when(col("request_kind") == "BLOCK", col("block_type"))
    return [
        RejectionRule(~block_type.isin(*BLOCK_STATUSES), "INVALID_BLOCK_TYPE", 51000),
        RejectionRule(
            (block_type == "FRAUD") & (col("initiated_by") == "CUSTOMER"),
            "CUSTOMER_FRAUD_BLOCK",
            51001,
        ),
    ]


def _with_previous_status(timeline: Timeline) -> DataFrame:
    """Add ``previous_status`` and ``is_sound``, which is true if the request passes all status-independent checks."""
    error_reason = first_rejection(
        *_block_rejection_rules(), invalid_argument_rule(TRANSITION_ARGUMENTS)
    )["error_reason"]
    requested_status = when(col("is_sound"), col("new_status"))
    stored_status = col("stored_status")
    position = timeline.blocks.position
    timeline = timeline.with_columns(is_sound=error_reason.isNull()).preceding(
        was_activated=nearest_non_null(when(requested_status == "ACTIVE", True)),
        last_in_cycle=nearest_non_null(
            when(requested_status.isin(*_REVERSIBLE_STATUSES), requested_status)
        ),
        last_cancellation=nearest_non_null(
            when(requested_status == "CANCELLED", position)
        ),
    )
    entered_cycle = stored_status.isin(*_REVERSIBLE_STATUSES) | (
        (stored_status == "PENDING_ACTIVATION") & col("was_activated")
    )
    timeline = timeline.with_columns(
        unless_left=when(
            entered_cycle, coalesce("last_in_cycle", stored_status)
        ).otherwise(stored_status)
    )

    is_exit = ~requested_status.isin(*_REVERSIBLE_STATUSES) & is_valid_transition(
        col("unless_left"), requested_status
    )
    timeline = timeline.preceding(
        way_out=min_measure(
            when(
                is_exit, struct(position.alias("at"), requested_status.alias("status"))
            )
        )
    )
    exit_status = col("way_out.status")
    is_cancelled = is_valid_transition(exit_status, lit("CANCELLED")) & (
        col("last_cancellation") > col("way_out.at")
    )
    status = coalesce(when(is_cancelled, "CANCELLED"), exit_status, "unless_left")
    return timeline.rows.withColumn("previous_status", status)


def _deduplicate_transitions(requests: DataFrame) -> DataFrame:
    """Deduplicate STATUS and BLOCK requests, fill in defaults and resolve the requested ``new_status``."""
    is_block = col("request_kind") == "BLOCK"
    block_status = first_match(
        (col("block_type") == block_type, status)
        for block_type, status in BLOCK_STATUSES.items()
    )
    arguments = {
        "new_status": when(is_block, block_status).otherwise(col("new_status")),
        "initiated_by": coalesce(
            "initiated_by", when(is_block, "CUSTOMER").otherwise("SYSTEM")
        ),
        "channel": coalesce("channel", when(is_block, "APP").otherwise("API")),
    }
    transitions = requests.filter(col("request_kind").isin(*TRANSITION_KINDS)).select(
        *_REQUEST_COLUMNS
    )
    return transitions.dropDuplicates(["request_id"]).withColumns(arguments)


def _build_transition_decisions(transitions: DataFrame) -> DataFrame:
    """Classify each request as APPLIED, NO_CHANGE or REJECTED (with a reason), given its ``previous_status``."""
    previous_status = col("previous_status")
    new_status = col("new_status")
    is_change = ~previous_status.eqNullSafe(new_status)
    rejection_columns = first_rejection(
        *_block_rejection_rules(),
        RejectionRule(previous_status.isNull(), "CARD_NOT_FOUND", 51000),
        RejectionRule(
            is_change & ~is_valid_transition(previous_status, new_status),
            "ILLEGAL_TRANSITION",
            51001,
        ),
        RejectionRule(is_change & ~col("is_sound"), "INVALID_ARGUMENT"),
    )
    outcome = (
        when(col("error_reason").isNotNull(), "REJECTED")
        .when(is_change, "APPLIED")
        .otherwise("NO_CHANGE")
    )
    return transitions.withColumns(rejection_columns).select(
        *_REQUEST_COLUMNS,
        "previous_status",
        outcome.alias("outcome"),
        *rejection_columns,
    )


def evaluate_transitions(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Evaluate STATUS and BLOCK requests as one sequence per card, ordered by (requested_at, request_id)."""
    raw_requests = requests.filter(col("request_kind").isin(*TRANSITION_KINDS))
    timeline = Timeline.of(
        _deduplicate_transitions(requests),
        ["card_id"],
        REQUEST_ORDER,
        spread_like=raw_requests,
    )
    statuses = cards.select("card_id", col("status").alias("stored_status"))
    return _build_transition_decisions(_with_previous_status(timeline.join(statuses)))


def evaluate_expiries(cards: DataFrame, as_of: datetime) -> DataFrame:
    """Evaluate a transition to EXPIRED for each open card due to expire by ``as_of``. It is valid only from ACTIVE."""
    due_cards = cards.withColumn("expires_at", expires_at()).filter(
        (col("expires_at") <= timestamp_literal(as_of))
        & ~has_status(*codes.CLOSED_STATUSES)
    )
    return due_cards.select(
        "card_id",
        "expires_at",
        "updated_at",
        lit(None).cast("bigint").alias("request_id"),
        timestamp_literal(as_of).alias("requested_at"),
        col("status").alias("previous_status"),
        lit("EXPIRED").alias("new_status"),
        lit("Expiry date reached").alias("reason"),
        lit("SYSTEM").alias("initiated_by"),
        lit(None).cast("string").alias("operator_id"),
        lit("BATCH").alias("channel"),
        when(is_valid_transition(col("status"), lit("EXPIRED")), "APPLIED")
        .otherwise("REJECTED")
        .alias("outcome"),
    )


def get_applied_transitions(decisions: DataFrame) -> DataFrame:
    """Return the decisions that changed a card's status."""
    return decisions.filter(has_outcome("APPLIED"))


def build_history_rows(decisions: DataFrame) -> DataFrame:
    """Build a status history row per applied transition, with ``request_id`` first and no history ID assigned yet."""
    columns = build_insert_columns(
        STATUS_HISTORY,
        col("requested_at"),
        "card_id",
        "previous_status",
        "new_status",
        *_DETAIL_COLUMNS,
    )
    return get_applied_transitions(decisions).select("request_id", *columns)


def _transition_markers() -> tuple[Column, Column, Column]:
    """Return a transition's (status, time) struct, nullable activation time and nullable cancellation details."""
    status = col("new_status")
    requested_at = col("requested_at")
    cancellation = when(
        status.isin(*codes.CANCELLING_STATUSES), struct(requested_at, "reason")
    )
    return (
        struct(status, requested_at),
        when(status == "ACTIVE", requested_at),
        cancellation,
    )


def _card_update_columns(
    last_transition: Column, first_activation: Column, last_cancellation: Column
) -> dict[str, Column]:
    """Return the card's updated columns after its transitions. A cancellation overwrites the reason even with a null."""
    return {
        "status": coalesce(last_transition["new_status"], "status"),
        "activated_at": coalesce("activated_at", first_activation),
        "cancelled_at": coalesce(last_cancellation["requested_at"], "cancelled_at"),
        "cancellation_reason": nvl2(
            last_cancellation, last_cancellation["reason"], "cancellation_reason"
        ),
        "updated_at": coalesce(last_transition["requested_at"], "updated_at"),
    }


def apply_transitions(cards: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all cards updated with their applied transitions, which are counted in ``applied_count``."""
    transition, activation, cancellation = _transition_markers()
    sort_key = struct(*REQUEST_ORDER)
    transition_summary = (
        get_applied_transitions(decisions)
        .groupBy("card_id")
        .agg(
            max_by(transition, sort_key).alias("move"),
            F.min(activation).alias("activation"),
            max_by(cancellation, when(cancellation.isNotNull(), sort_key)).alias(
                "cancellation"
            ),
            count("*").alias("moves"),
        )
    )
    update_columns = _card_update_columns(
        col("move"), col("activation"), col("cancellation")
    )
    updated_cards = cards.join(transition_summary, "card_id", "left").withColumns(
        update_columns
    )
    return updated_cards.select(
        *CARDS.columns, zeroifnull("moves").alias("applied_count")
    )


def build_lifecycle_audit(
    cards: DataFrame, decisions: DataFrame, actor: str = SYSTEM_ACTOR
) -> DataFrame:
    """Build one audit entry per applied transition, with full before and after images of the card."""
    transition, activation, cancellation = _transition_markers()
    transitions = get_applied_transitions(decisions).select(
        "card_id", *REQUEST_ORDER, "new_status", "reason"
    )
    timeline = Timeline.of(transitions, ["card_id"], REQUEST_ORDER).preceding(
        move=nearest_non_null(transition),
        activation=min_measure(activation),
        cancellation=nearest_non_null(cancellation),
    )
    before = _card_update_columns(col("move"), col("activation"), col("cancellation"))
    after = _card_update_columns(
        transition,
        coalesce("activation", activation),
        coalesce(cancellation, "cancellation"),
    )
    writes = lookup_join(timeline.rows, cards, "card_id", "inner").select(
        "request_id",
        col("requested_at").alias("changed_at"),
        row_image(CARDS, **before).alias("before"),
        row_image(CARDS, **after).alias("after"),
    )
    return build_audit_entries(writes, CARDS, actor)

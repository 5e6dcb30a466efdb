"""Jobs that apply card status transitions. Each publishes the cards, their status history and the audit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cardmill.functions.predicates import has_outcome
from cardmill.model.defaults import RUN_AT, SYSTEM_ACTOR
from cardmill.model.feeds import SERVICE_REQUESTS
from cardmill.model.tables import AUDIT_LOG, CARDS, STATUS_HISTORY
from cardmill.plans.effects import Effects, Published, publish
from cardmill.plans.outcomes import (
    SERVICE_OUTCOMES,
    service_outcomes,
    get_unprocessed_events,
)
from cardmill.processing.lifecycle import (
    TRANSITION_KINDS,
    build_history_rows,
    evaluate_expiries,
    evaluate_transitions,
    build_lifecycle_audit,
    apply_transitions,
)
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders

HISTORY_COLUMNS = (
    "card_id",
    "previous_status",
    "new_status",
    "reason",
    "initiated_by",
    "operator_id",
    "channel",
    "changed_at",
)
_OUTCOME_COLUMNS = (
    "request_id",
    "card_id",
    "previous_status",
    "new_status",
    "outcome",
    "error_reason",
    "error_code",
)


def build_transition_effects(
    cards: DataFrame, decisions: DataFrame, actor: str
) -> Effects:
    """Build the updated cards, plus one history row and one audit entry per applied transition."""
    return Effects(
        replaced={CARDS.name: apply_transitions(cards, decisions)},
        added={
            STATUS_HISTORY.name: build_history_rows(decisions),
            AUDIT_LOG.name: build_lifecycle_audit(cards, decisions, actor),
        },
    )


def _run(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None,
    actor: str,
    *request_kinds: str
) -> tuple[Effects, Published]:
    source = Dataset.open(spark, input_dir)
    requests = get_unprocessed_events(source, SERVICE_REQUESTS).filter(
        col("request_kind").isin(*request_kinds)
    )
    decisions = materialize(evaluate_transitions(requests, source[CARDS]))
    effects = build_transition_effects(source[CARDS], decisions, actor)
    return effects, publish(
        source,
        output_dir,
        effects,
        Effects(added={SERVICE_OUTCOMES: service_outcomes(decisions)}),
    )


def update_card_status(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Run STATUS requests through the card state machine and return each request's outcome."""
    _, published = _run(spark, input_dir, output_dir, actor, "STATUS")
    return published.added[SERVICE_OUTCOMES].select(*_OUTCOME_COLUMNS)


def block_cards(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Apply BLOCK requests, except customer-initiated fraud blocks, and return each request's outcome."""
    _, published = _run(spark, input_dir, output_dir, actor, "BLOCK")
    return published.added[SERVICE_OUTCOMES].select(*_OUTCOME_COLUMNS)


def apply_card_lifecycle(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Apply STATUS and BLOCK requests as one sequence, and return every card's resulting status and timestamps."""
    effects, _ = _run(spark, input_dir, output_dir, actor, *TRANSITION_KINDS)
    return effects.replaced[CARDS.name].select(
        "card_id",
        "status",
        "activated_at",
        "cancelled_at",
        "cancellation_reason",
        "updated_at",
        "applied_count",
    )


def append_status_history(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Apply STATUS and BLOCK requests as one sequence, and return the rows appended to the status history."""
    _, published = _run(spark, input_dir, output_dir, actor, *TRANSITION_KINDS)
    return published.added[STATUS_HISTORY.name].select(
        "request_id", "history_id", *HISTORY_COLUMNS
    )


def expire_cards(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    as_of: datetime = RUN_AT,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Expire active cards that are due by ``as_of``. Return all due cards, including those that cannot be expired."""
    source = Dataset.open(spark, input_dir)
    decisions = materialize(evaluate_expiries(source[CARDS], as_of))
    publish(
        source, output_dir, build_transition_effects(source[CARDS], decisions, actor)
    )
    is_applied = has_outcome("APPLIED")
    return decisions.select(
        "card_id",
        "expires_at",
        "previous_status",
        when(is_applied, col("new_status"))
        .otherwise(col("previous_status"))
        .alias("new_status"),
        "outcome",
        when(is_applied, col("requested_at"))
        .otherwise(col("updated_at"))
        .alias("updated_at"),
    )

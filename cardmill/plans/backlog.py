"""Jobs that process the service and payment request feeds in one run and publish a consistent set of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cardmill.model.defaults import SYSTEM_ACTOR
from cardmill.model.feeds import SERVICE_REQUESTS
from cardmill.model.tables import CARDS
from cardmill.operators.relational import union_all
from cardmill.plans.designs import build_assignment_effects, decide_assignments
from cardmill.plans.effects import Effects, publish
from cardmill.plans.issuance import decide_issuance, build_issuance_effects
from cardmill.plans.lifecycle import build_transition_effects
from cardmill.plans.outcomes import (
    PAYMENT_OUTCOMES,
    SERVICE_OUTCOMES,
    service_outcomes,
    get_unprocessed_events,
)
from cardmill.plans.payments import decide_payments, build_payment_effects
from cardmill.processing.lifecycle import (
    TRANSITION_KINDS,
    get_applied_transitions,
    evaluate_transitions,
    apply_transitions,
)
from cardmill.session import materialize, run_concurrently
from cardmill.sources.dataset import Dataset, Folders

SERVICE_KINDS = ("ISSUE", *TRANSITION_KINDS, "DESIGN")
PAYMENT_KIND = "PAYMENT"


def _reject_unknown_kinds(requests: DataFrame) -> DataFrame:
    unknown_requests = requests.filter(
        ~col("request_kind").isin(*SERVICE_KINDS)
    ).dropDuplicates(["request_id"])
    return unknown_requests.withColumns(
        {
            "outcome": lit("REJECTED"),
            "error_reason": lit("UNKNOWN_KIND"),
            "error_code": lit(None).cast("int"),
        }
    )


def run_request_batch(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Process all pending service and payment requests, and return outcome counts by kind and reason.

    Cards are issued, then status changes and blocks are applied. Design assignments and payments use each card's
    status after all transitions; ``replay_card_events`` interleaves payments and transitions by time instead.
    Requests cannot reference a card issued in the same run, because its ID is not known in advance.
    """
    source = Dataset.open(spark, input_dir)
    requests = get_unprocessed_events(source, SERVICE_REQUESTS)
    transitions = materialize(evaluate_transitions(requests, source[CARDS]))
    cards = materialize(
        apply_transitions(source[CARDS], transitions).select(
            "card_id", "card_type_id", "status"
        )
    )
    effects = run_concurrently(
        spark,
        [
            lambda: build_issuance_effects(decide_issuance(source, requests), actor),
            lambda: build_transition_effects(source[CARDS], transitions, actor),
            lambda: build_assignment_effects(
                source, decide_assignments(source, requests, cards), actor
            ),
            lambda: build_payment_effects(source, decide_payments(source, cards)),
        ],
    )
    other_outcomes = union_all(
        map(service_outcomes, [transitions, _reject_unknown_kinds(requests)])
    )
    appended = publish(
        source, output_dir, *effects, Effects(added={SERVICE_OUTCOMES: other_outcomes})
    ).added

    outcomes = union_all(
        [
            appended[SERVICE_OUTCOMES].select(
                "request_kind", "outcome", col("error_reason").alias("reason")
            ),
            appended[PAYMENT_OUTCOMES].select(
                lit(PAYMENT_KIND).alias("request_kind"), "outcome", "reason"
            ),
        ]
    )
    return (
        outcomes.fillna({"reason": "NONE"})
        .groupBy(*outcomes.columns)
        .agg(count("*").alias("request_count"))
    )


def replay_card_events(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Apply status changes, blocks and payments in event-time order, so a block affects only subsequent payments.

    Payments never change a card's status, so transitions are evaluated first and each payment uses the status
    as of its timestamp. A transition with the same timestamp is ordered before the payment.
    """
    source = Dataset.open(spark, input_dir)
    cards = source[CARDS]
    transitions = materialize(
        evaluate_transitions(get_unprocessed_events(source, SERVICE_REQUESTS), cards)
    )
    payments = decide_payments(source, cards, get_applied_transitions(transitions))
    outcome_effects = Effects(added={SERVICE_OUTCOMES: service_outcomes(transitions)})
    publish(
        source,
        output_dir,
        build_transition_effects(cards, transitions, actor),
        build_payment_effects(source, payments),
        outcome_effects,
    )

    events = union_all(
        [
            transitions.drop("reason").withColumnsRenamed(
                {"previous_status": "card_status", "error_reason": "reason"}
            ),
            payments.withColumn("request_kind", lit(PAYMENT_KIND)),
        ]
    )
    return events.select(
        "request_kind", "request_id", "card_id", "card_status", "outcome", "reason"
    )

"""Card issuance jobs. The entry points publish the same tables and return different views of them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cardmill.functions.times import timestamp_literal
from cardmill.model.defaults import RUN_AT, SYSTEM_ACTOR
from cardmill.model.feeds import SERVICE_REQUESTS
from cardmill.model.tables import (
    ACCOUNTS,
    AUDIT_LOG,
    CARD_TYPES,
    CARDS,
    CUSTOMERS,
    DESIGNS,
    LIMIT_NAMES,
    LIMITS,
    STATUS_HISTORY,
    TEMPLATES,
)
from cardmill.operators.relational import union_all, update_rows
from cardmill.plans.effects import Effects, Published, publish
from cardmill.plans.outcomes import (
    SERVICE_OUTCOMES,
    service_outcomes,
    get_unprocessed_events,
)
from cardmill.processing.audit import null_image, build_audit_entries, row_image
from cardmill.processing.designs import build_default_designs
from cardmill.processing.issuance import (
    build_issuance_audit,
    build_issued_records,
    evaluate_issue_requests,
)
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders


def decide_issuance(source: Dataset, requests: DataFrame) -> DataFrame:
    """Evaluate the ISSUE requests in ``requests`` against the stored tables."""
    return materialize(
        evaluate_issue_requests(
            requests, source[CUSTOMERS], source[CARD_TYPES], source[TEMPLATES]
        )
    )


def build_issuance_effects(decisions: DataFrame, actor: str) -> Effects:
    """Build each issued card's inserts into five tables, their audit entries, and an outcome for every request."""
    records = build_issued_records(decisions)
    return Effects(
        added={
            CARDS.name: records.select("card.*"),
            ACCOUNTS.name: records.select("account.*"),
            LIMITS.name: records.select("limits.*"),
            DESIGNS.name: records.filter(col("design").isNotNull()).select("design.*"),
            STATUS_HISTORY.name: records.select("request_id", "history.*"),
            AUDIT_LOG.name: build_issuance_audit(records, actor),
            SERVICE_OUTCOMES: service_outcomes(decisions),
        }
    )


def _run(
    spark: SparkSession, input_dir: Folders, output_dir: str | None, actor: str
) -> tuple[DataFrame, Published]:
    source = Dataset.open(spark, input_dir)
    decisions = decide_issuance(
        source, get_unprocessed_events(source, SERVICE_REQUESTS)
    )
    return decisions, publish(
        source, output_dir, build_issuance_effects(decisions, actor)
    )


def issue_cards(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Issue a card with its account, limits, design and history for each eligible request, and return all outcomes."""
    decisions, _ = _run(spark, input_dir, output_dir, actor)
    return decisions.select(
        "request_id",
        "customer_id",
        "card_type_id",
        "outcome",
        "error_reason",
        "error_code",
        "card_id",
    )


def issued_card_records(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Run issuance and return the created records as one denormalized row per card."""

    def nested_fields(struct_name: str, *field_names: str) -> list[str]:
        return [f"{struct_name}.{name}" for name in field_names]

    decisions, _ = _run(spark, input_dir, output_dir, actor)
    return build_issued_records(decisions).select(
        "request_id",
        *nested_fields(
            "card",
            "card_id",
            "customer_id",
            "card_type_id",
            "card_holder_name",
            "masked_pan",
            "expiry_month",
        ),
        *nested_fields("card", "expiry_year", "card_format", "status", "issued_at"),
        *nested_fields(
            "card", "is_contactless", "is_online_enabled", "is_international"
        ),
        *nested_fields(
            "account",
            "account_id",
            "currency",
            "credit_limit",
            "available_balance",
            "balance",
            "pending_amount",
        ),
        *nested_fields("limits", "limit_id", *LIMIT_NAMES, "set_by"),
        *nested_fields(
            "design", "design_id", "template_id", "approval_status", "is_current"
        ),
        "history.previous_status",
        col("history.reason").alias("history_reason"),
        *nested_fields("history", "initiated_by", "operator_id"),
    )


def issuance_audit_trail(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Run issuance and return the rows appended to the audit log."""
    _, published = _run(spark, input_dir, output_dir, actor)
    return published.added[AUDIT_LOG.name].select(
        "request_id",
        "step",
        "schema_name",
        "table_name",
        "operation",
        "record_id",
        "old_values",
        "new_values",
        "changed_by",
        "changed_at",
    )


def assign_default_designs(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    as_of: datetime = RUN_AT,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Run issuance, assign the default template to new or existing cards without a design, and return the outcomes."""
    source = Dataset.open(spark, input_dir)
    decisions = decide_issuance(
        source, get_unprocessed_events(source, SERVICE_REQUESTS)
    )
    issued = build_issued_records(decisions).filter(col("design").isNull())
    existing = source[CARDS].join(
        source[DESIGNS].select("card_id").distinct(), "card_id", "left_anti"
    )
    cards_without_design = union_all(
        [
            issued.select(
                "card.*", "request_id", col("requested_at").alias("assigned_at")
            ),
            existing.withColumn("assigned_at", timestamp_literal(as_of)),
        ]
    )
    design_decisions = materialize(
        build_default_designs(cards_without_design, source[TEMPLATES])
    )

    design = col("design")
    card_updates = {
        "design_id": col("design.design_id"),
        "updated_at": col("assigned_at"),
    }
    assigned = design_decisions.filter(design.isNotNull()).withColumn(
        "changed_at", col("assigned_at")
    )
    insert_images = assigned.withColumns(
        {"step": lit(2), "before": null_image(design), "after": design}
    )
    update_images = assigned.withColumns(
        {
            "step": lit(3),
            "before": row_image(CARDS),
            "after": row_image(CARDS, **card_updates),
        }
    )
    audit_entries = union_all(
        [
            build_audit_entries(insert_images, DESIGNS, actor),
            build_audit_entries(update_images, CARDS, actor),
        ]
    )
    added = dict(build_issuance_effects(decisions, actor).added)
    cards = union_all([source[CARDS], added.pop(CARDS.name)])
    design_effects = Effects(
        replaced={
            CARDS.name: update_rows(
                cards,
                assigned.withColumns(card_updates).select("card_id", *card_updates),
                "card_id",
            )
        },
        added={
            DESIGNS.name: assigned.select("design.*"),
            AUDIT_LOG.name: audit_entries,
        },
    )
    publish(source, output_dir, Effects(added=added), design_effects)
    return design_decisions.select(
        when(col("request_id").isNull(), col("card_id")).alias("stored_card_id"),
        "request_id",
        "card_id",
        "outcome",
        "design.design_id",
        "design.template_id",
        "design.approval_status",
        "design.assigned_at",
    )

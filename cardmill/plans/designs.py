"""Jobs for card designs and design templates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cardmill.model.defaults import RUN_AT, SYSTEM_ACTOR
from cardmill.model.feeds import ROW_CHANGES, SERVICE_REQUESTS
from cardmill.model.tables import AUDIT_LOG, CARD_TYPES, CARDS, DESIGNS, TEMPLATES
from cardmill.plans.effects import Effects, publish
from cardmill.plans.outcomes import (
    CHANGE_OUTCOMES,
    SERVICE_OUTCOMES,
    change_outcomes,
    service_outcomes,
    get_unprocessed_events,
)
from cardmill.processing.designs import (
    build_assignment_audit,
    increment_download_counts,
    get_design_promotions,
    build_design_succession,
    evaluate_design_requests,
    keep_one_current,
    retire_replaced_designs,
)
from cardmill.processing.merging import (
    get_applied_changes,
    apply_template_updates,
    get_template_updates,
)
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders


def decide_assignments(
    source: Dataset, requests: DataFrame, cards: DataFrame
) -> DataFrame:
    """Evaluate the DESIGN requests in ``requests`` against ``cards`` and the stored card types and templates."""
    return materialize(
        evaluate_design_requests(requests, cards, source[CARD_TYPES], source[TEMPLATES])
    )


def build_assignment_effects(
    source: Dataset, decisions: DataFrame, actor: str
) -> Effects:
    """Build effects for new and retired designs, incremented download counts, audit entries and request outcomes."""
    design_versions = materialize(build_design_succession(source[DESIGNS], decisions))
    return Effects(
        replaced={
            DESIGNS.name: retire_replaced_designs(design_versions),
            TEMPLATES.name: increment_download_counts(source[TEMPLATES], decisions),
        },
        added={
            AUDIT_LOG.name: build_assignment_audit(design_versions, actor),
            SERVICE_OUTCOMES: service_outcomes(decisions),
        },
    )


def _run_assignments(
    spark: SparkSession, input_dir: Folders, output_dir: str | None, actor: str
) -> Effects:
    source = Dataset.open(spark, input_dir)
    decisions = decide_assignments(
        source, get_unprocessed_events(source, SERVICE_REQUESTS), source[CARDS]
    )
    effects = build_assignment_effects(source, decisions, actor)
    publish(source, output_dir, effects)
    return effects


def assign_card_designs(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Assign the requested designs to cards, retire the designs they replace, and return each request's outcome."""
    return (
        _run_assignments(spark, input_dir, output_dir, actor)
        .added[SERVICE_OUTCOMES]
        .select(
            "request_id",
            "card_id",
            "template_id",
            "outcome",
            "error_reason",
            "error_code",
            "design_id",
        )
    )


def design_history(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Run the design assignments and return each card's full design history, including new designs."""
    return (
        _run_assignments(spark, input_dir, output_dir, actor)
        .replaced[DESIGNS.name]
        .select(
            when(col("request_id").isNull(), col("design_id")).alias(
                "stored_design_id"
            ),
            "request_id",
            "design_id",
            "card_id",
            "template_id",
            "custom_name_text",
            "custom_color",
            "monogram",
            "is_current",
            "approval_status",
            "assigned_at",
            "replaced_at",
        )
    )


def template_download_counts(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Run the design assignments and return each template's updated download count."""
    templates = _run_assignments(spark, input_dir, output_dir, actor).replaced[
        TEMPLATES.name
    ]
    return templates.select(
        "template_id", "new_downloads", "download_count", "updated_at"
    )


def enforce_single_current_design(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    as_of: datetime = RUN_AT,
) -> DataFrame:
    """Enforce at most one current design per card, preferring designs marked as current in the change feed."""
    source = Dataset.open(spark, input_dir)
    repaired_designs = materialize(
        keep_one_current(
            source[DESIGNS], get_design_promotions(source[ROW_CHANGES]), as_of
        )
    )
    publish(source, output_dir, Effects(replaced={DESIGNS.name: repaired_designs}))
    return repaired_designs.select(
        "design_id", "card_id", "is_current", "replaced_at", "retired"
    )


def update_templates(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Apply design template updates from the change feed and set ``updated_at`` on each updated template."""
    source = Dataset.open(spark, input_dir)
    updates = materialize(
        get_template_updates(
            get_unprocessed_events(source, ROW_CHANGES), source[TEMPLATES]
        )
    )
    templates = materialize(apply_template_updates(source[TEMPLATES], updates))
    # Updates to unknown templates stay unprocessed, since a later merge may apply an insert that precedes them.
    effects = Effects(
        replaced={TEMPLATES.name: templates},
        added={CHANGE_OUTCOMES: change_outcomes(get_applied_changes(updates))},
    )
    publish(source, output_dir, effects)
    return templates.select(
        "template_id",
        "template_name",
        "display_name",
        "version",
        "category",
        "primary_color",
        "thumbnail_url",
        "is_active",
        "updated_at",
        "update_count",
    )

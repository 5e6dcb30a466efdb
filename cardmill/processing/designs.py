"""Assign designs to cards and maintain a single current design per card."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    lit,
    struct,
    when,
    zeroifnull,
)

from cardmill.functions.json_text import list_contains, parse_json_array
from cardmill.functions.keys import deterministic_uuid, generate_key
from cardmill.functions.predicates import has_outcome, has_status, is_operation
from cardmill.functions.rules import (
    RejectionRule,
    first_rejection,
    invalid_argument_rule,
    build_insert_columns,
)
from cardmill.functions.times import timestamp_literal
from cardmill.model import codes
from cardmill.model.defaults import SYSTEM_ACTOR
from cardmill.model.feeds import (
    CHANGE_ORDER,
    DESIGN_ARGUMENTS,
    REQUEST_ORDER,
    SERVICE_REQUESTS,
)
from cardmill.model.tables import DESIGNS, TEMPLATES
from cardmill.operators.relational import lookup_join, union_all
from cardmill.operators.timeline import Timeline, nearest_non_null
from cardmill.processing.audit import null_image, build_audit_entries, row_image
from cardmill.processing.merging import CHANGE_COLUMNS, get_applied_changes
from cardmill.processing.payloads import get_accepted_changes, is_written, written_value
from cardmill.session import materialize


def evaluate_design_requests(
    requests: DataFrame, cards: DataFrame, card_types: DataFrame, templates: DataFrame
) -> DataFrame:
    """Deduplicate DESIGN requests and mark each ASSIGNED with a new ``design_id``, or REJECTED with a reason.

    The card must not be closed, and the template must be active and list the card's product class. Assignments
    do not change any data these checks read, so requests need no ordering.
    """
    deduplicated = requests.filter(col("request_kind") == "DESIGN").dropDuplicates(
        ["request_id"]
    )
    card_products = cards.join(card_types, "card_type_id").select(
        "card_id", "status", "product_class"
    )
    active_templates = templates.filter("is_active").select(
        "template_id",
        "is_active",
        parse_json_array(col("compatible_product_classes")).alias("classes"),
    )
    error_columns = first_rejection(
        RejectionRule(col("product_class").isNull(), "CARD_NOT_FOUND", 51000),
        RejectionRule(has_status(*codes.CLOSED_STATUSES), "CARD_CLOSED", 51001),
        RejectionRule(col("is_active").isNull(), "TEMPLATE_UNAVAILABLE", 51002),
        RejectionRule(
            ~list_contains(col("classes"), col("product_class")), "INCOMPATIBLE", 51003
        ),
        invalid_argument_rule(DESIGN_ARGUMENTS),
    )
    is_accepted = col("error_reason").isNull()
    evaluated = (
        lookup_join(deduplicated, card_products, "card_id")
        .join(active_templates, "template_id", "left")
        .withColumns(error_columns)
    )
    return evaluated.select(
        *SERVICE_REQUESTS.columns,
        when(is_accepted, "ASSIGNED").otherwise("REJECTED").alias("outcome"),
        *error_columns,
        when(is_accepted, generate_key("design_id", SERVICE_REQUESTS)).alias(
            "design_id"
        ),
    )


def build_design_succession(designs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Union stored and newly assigned designs, linking each to its successor without retiring it yet.

    ``request_id`` is the request that created the design, null for a stored one. ``successor`` is the request
    that replaces it: the card's first assignment for a stored current design, and the next one for a new design.
    """
    assignments = decisions.filter(has_outcome("ASSIGNED"))
    sort_key = struct(*REQUEST_ORDER)
    first_assignments = assignments.groupBy("card_id").agg(
        F.min(sort_key).alias("first_request")
    )
    stored_designs = lookup_join(designs, first_assignments, "card_id").select(
        *DESIGNS.columns,
        when(col("is_current"), col("first_request")).alias("successor"),
    )
    request_columns = [
        "design_id",
        "card_id",
        "template_id",
        *[argument.name for argument in DESIGN_ARGUMENTS],
    ]
    timeline = Timeline.of(assignments, ["card_id"], REQUEST_ORDER).following(
        successor=nearest_non_null(sort_key)
    )
    new_designs = timeline.rows.select(
        *build_insert_columns(DESIGNS, col("requested_at"), *request_columns),
        "successor",
        "request_id",
    )
    return union_all([stored_designs, new_designs])


def _retirement_columns() -> dict[str, Column]:
    return {
        "is_current": col("is_current") & col("successor").isNull(),
        "replaced_at": coalesce("successor.requested_at", "replaced_at"),
    }


def retire_replaced_designs(succession: DataFrame) -> DataFrame:
    """Return all designs from ``build_design_succession`` with replaced ones retired, keeping ``request_id``."""
    return succession.withColumns(_retirement_columns()).drop("successor")


def build_assignment_audit(
    succession: DataFrame, actor: str = SYSTEM_ACTOR
) -> DataFrame:
    """Build audit entries for each assignment: the retired designs (step 1) and the inserted design (step 2)."""
    image = row_image(DESIGNS)
    retirements = succession.filter(col("successor").isNotNull()).select(
        "successor.request_id",
        col("successor.requested_at").alias("changed_at"),
        lit(1).alias("step"),
        image.alias("before"),
        row_image(DESIGNS, **_retirement_columns()).alias("after"),
    )
    inserts = succession.filter(col("request_id").isNotNull()).select(
        "request_id",
        col("assigned_at").alias("changed_at"),
        lit(2).alias("step"),
        null_image(image).alias("before"),
        image.alias("after"),
    )
    return build_audit_entries(union_all([retirements, inserts]), DESIGNS, actor)


def increment_download_counts(templates: DataFrame, decisions: DataFrame) -> DataFrame:
    """Increment each template's download count once per assignment, returning the increment as ``new_downloads``."""
    downloads = (
        decisions.filter(has_outcome("ASSIGNED"))
        .groupBy("template_id")
        .agg(
            count("*").alias("downloads"), F.max("requested_at").alias("downloaded_at")
        )
    )
    increment = zeroifnull("downloads")
    updated_templates = templates.join(downloads, "template_id", "left").withColumns(
        {
            "download_count": col("download_count") + increment,
            "updated_at": coalesce("downloaded_at", "updated_at"),
        }
    )
    return updated_templates.select(
        *TEMPLATES.columns, increment.alias("new_downloads")
    )


def get_design_promotions(changes: DataFrame) -> DataFrame:
    """Return the accepted updates in the change feed that make a design current."""
    updates = get_accepted_changes(changes.filter(is_operation("UPDATE")), DESIGNS)
    return updates.filter(written_value(DESIGNS.field("is_current")))


def build_retirement_updates(
    designs: DataFrame, replayed_changes: DataFrame
) -> DataFrame:
    """Build the updates that retire a card's other current designs whenever a write makes one design current.

    Each update takes the id, timestamp and author of the triggering write. A design stored or written as current is
    retired by the card's next such write, unless it is first deleted or its own ``is_current`` is written again.
    """
    flag_changes = get_applied_changes(replayed_changes).filter(
        is_operation("DELETE") | is_written(DESIGNS.field("is_current"))
    )
    triggering_change = struct(*CHANGE_COLUMNS).alias("cause")
    events = union_all(
        [
            designs.filter("is_current").select(
                col("design_id").alias("record_id"), "card_id", "is_current"
            ),
            flag_changes.select(
                "record_id",
                "after.card_id",
                "after.is_current",
                *CHANGE_ORDER,
                triggering_change,
            ),
        ]
    )
    design_timeline = Timeline.of(events, ["record_id"], CHANGE_ORDER).following(
        own_next=nearest_non_null(struct(*CHANGE_ORDER))
    )
    current_intervals = materialize(design_timeline.rows.filter("is_current"))
    with_successor = (
        Timeline.of(current_intervals, ["card_id"], [*CHANGE_ORDER, "record_id"])
        .following(rival=nearest_non_null(col("cause")))
        .rows
    )
    is_superseded_first = struct(*[f"rival.{name}" for name in CHANGE_ORDER]) < col(
        "own_next"
    )
    retired = with_successor.filter(
        col("rival").isNotNull() & (col("own_next").isNull() | is_superseded_first)
    )
    update = (
        col("rival")
        .withField("record_id", col("record_id"))
        .withField("operation", lit("UPDATE"))
    )
    written_values = create_map(
        *map(lit, ["is_current", "false", "replaced_at"]),
        col("changed_at").cast("string"),
    )
    return (
        retired.select(update.alias("update"))
        .select("update.*")
        .withColumn("written", written_values)
    )


def build_default_designs(
    cards_without_design: DataFrame, templates: DataFrame
) -> DataFrame:
    """Add an ``outcome`` and, if ASSIGNED, a default ``design`` to each card. The input must have ``assigned_at``.

    Uses the active template flagged as default, breaking ties by highest version and then lowest id.
    """
    default_template = (
        templates.filter("is_default AND is_active")
        .orderBy(desc("version"), "template_id")
        .first()
    )
    design_columns = build_insert_columns(
        DESIGNS,
        col("assigned_at"),
        "card_id",
        design_id=deterministic_uuid(lit("default design"), col("card_id")),
        template_id=lit(default_template and default_template.template_id),
        approval_status=lit("APPROVED"),
    )
    open_card_outcome = "ASSIGNED" if default_template else "NO_DEFAULT"
    outcome = when(has_status(*codes.CLOSED_STATUSES), "CARD_CLOSED").otherwise(
        open_card_outcome
    )
    evaluated = cards_without_design.withColumn("outcome", outcome)
    return evaluated.withColumn(
        "design", when(has_outcome("ASSIGNED"), struct(*design_columns))
    )


def keep_one_current(
    designs: DataFrame, promotions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all designs with at most one current per card; ``retired`` flags those superseded at ``as_of``.

    Selects the most recently promoted design or, without promotions, the most recently assigned current one,
    breaking ties by highest id. ``promotions`` are changes whose ``record_id`` is the design id.
    """
    latest_promotions = promotions.groupBy(col("record_id").alias("design_id")).agg(
        F.max(struct(*CHANGE_ORDER)).alias("promotion")
    )
    with_promotions = designs.join(latest_promotions, "design_id", "left")
    is_candidate = col("is_current") | col("promotion").isNotNull()
    selected_designs = (
        with_promotions.filter(is_candidate)
        .groupBy("card_id")
        .agg(
            F.max(struct("promotion", "assigned_at", "design_id"))["design_id"].alias(
                "winner"
            )
        )
    )
    is_selected = col("design_id").eqNullSafe(col("winner"))
    is_retired = is_candidate & ~is_selected
    updated_columns = {
        "is_current": is_selected,
        "replaced_at": when(is_retired, timestamp_literal(as_of)).when(
            ~is_selected, col("replaced_at")
        ),
        "retired": is_retired,
    }
    return (
        lookup_join(with_promotions, selected_designs, "card_id")
        .withColumns(updated_columns)
        .select(*DESIGNS.columns, "retired")
    )

"""Card issuance. Requests are independent of each other, so only joins and projections are needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from cardmill.functions.keys import generate_key
from cardmill.functions.predicates import has_outcome
from cardmill.functions.rules import (
    RejectionRule,
    fill_argument_defaults,
    first_rejection,
    invalid_argument_rule,
    build_insert_columns,
)
from cardmill.model import codes
from cardmill.model.defaults import SYSTEM_ACTOR
from cardmill.model.feeds import ISSUE_ARGUMENTS, SERVICE_REQUESTS
from cardmill.model.tables import ACCOUNTS, CARDS, DESIGNS, LIMITS, STATUS_HISTORY
from cardmill.operators.relational import lookup_join, explode_cases, union_all
from cardmill.processing.audit import null_image, build_audit_entries

_CARD_ARGUMENTS = [
    argument.name for argument in ISSUE_ARGUMENTS if argument.name in CARDS.field_names
]


def evaluate_issue_requests(
    requests: DataFrame,
    customers: DataFrame,
    card_types: DataFrame,
    templates: DataFrame,
) -> DataFrame:
    """Deduplicate ISSUE requests, fill defaults, and mark each ISSUED with a new ``card_id`` or REJECTED with a reason.

    The customer must be active and KYC-approved, and the product must be active. Score, income and template
    status are not validated here; ``product_eligibility`` reports on the first two.
    """
    deduplicated = requests.filter(col("request_kind") == "ISSUE").dropDuplicates(
        ["request_id"]
    )
    enriched = (
        lookup_join(
            deduplicated,
            customers.select("customer_id", "kyc_status", "status"),
            "customer_id",
        )
        .join(
            card_types.select("card_type_id", "product_class", "is_active"),
            "card_type_id",
            "left",
        )
        .join(
            templates.select("template_id", lit(True).alias("has_template")),
            "template_id",
            "left",
        )
    )
    error_columns = first_rejection(
        RejectionRule(col("kyc_status").isNull(), "CUSTOMER_NOT_FOUND", 51000),
        RejectionRule(col("kyc_status") != "APPROVED", "KYC_NOT_APPROVED", 51001),
        RejectionRule(col("status") != "ACTIVE", "CUSTOMER_NOT_ACTIVE", 51002),
        RejectionRule(col("is_active").isNull(), "CARD_TYPE_NOT_FOUND", 51003),
        RejectionRule(~col("is_active"), "CARD_TYPE_INACTIVE", 51004),
        invalid_argument_rule(ISSUE_ARGUMENTS),
        RejectionRule(
            col("template_id").isNotNull() & col("has_template").isNull(),
            "TEMPLATE_NOT_FOUND",
        ),
    )
    is_accepted = col("error_reason").isNull()
    result_columns = {
        "outcome": when(is_accepted, "ISSUED").otherwise("REJECTED"),
        "card_id": when(is_accepted, _key("card_id")),
        "design_id": when(
            is_accepted & col("template_id").isNotNull(), _key("design_id")
        ),
    }
    evaluated = (
        enriched.withColumns(fill_argument_defaults(ISSUE_ARGUMENTS))
        .withColumns(error_columns)
        .withColumns(result_columns)
    )
    return evaluated.select(
        *SERVICE_REQUESTS.columns,
        "product_class",
        "outcome",
        *error_columns,
        "design_id"
    )


def _key(name: str) -> Column:
    return generate_key(name, SERVICE_REQUESTS)


def build_issued_records(decisions: DataFrame) -> DataFrame:
    """Return each issued card's request with its new rows as card, account, limits, design and history structs.

    The full credit limit is initially available, and only prepaid cards take an initial balance. A design chosen
    at issuance is auto-approved; ``design`` is null if none was chosen. The history row has no id yet.
    """
    requested_at = col("requested_at")
    is_prepaid = col("product_class") == "PREPAID"
    account_columns = build_insert_columns(
        ACCOUNTS,
        requested_at,
        "card_id",
        "credit_limit",
        account_id=_key("account_id"),
        available_balance=col("credit_limit"),
        balance=when(is_prepaid, col("initial_balance")).otherwise(0),
    )
    design_columns = build_insert_columns(
        DESIGNS,
        requested_at,
        "design_id",
        "card_id",
        "template_id",
        approval_status=lit("APPROVED"),
    )
    history_columns = build_insert_columns(
        STATUS_HISTORY,
        requested_at,
        "card_id",
        previous_status=lit(codes.NO_STATUS),
        new_status=lit(CARDS.field("status").default),
        reason=lit("Card issued"),
        initiated_by=lit("SYSTEM"),
        operator_id=col("issued_by"),
    )
    return decisions.filter(has_outcome("ISSUED")).select(
        "request_id",
        "requested_at",
        struct(
            *build_insert_columns(
                CARDS, requested_at, "card_id", "design_id", *_CARD_ARGUMENTS
            )
        ).alias("card"),
        struct(*account_columns).alias("account"),
        struct(
            *build_insert_columns(
                LIMITS, requested_at, "card_id", limit_id=_key("limit_id")
            )
        ).alias("limits"),
        when(col("design_id").isNotNull(), struct(*design_columns)).alias("design"),
        struct(*history_columns).alias("history"),
    )


def build_issuance_audit(records: DataFrame, actor: str = SYSTEM_ACTOR) -> DataFrame:
    """Build audit entries for ``build_issued_records``: card insert (step 1), design insert (2) and design link (3)."""
    writes = records.withColumnRenamed("requested_at", "changed_at")
    card = col("card")
    has_design = col("design").isNotNull()
    card_without_design = card.withField("design_id", lit(None).cast("string"))
    card_steps = explode_cases(
        [
            (
                lit(True),
                {
                    "step": lit(1),
                    "before": null_image(card),
                    "after": card_without_design,
                },
            ),
            (
                has_design,
                {"step": lit(3), "before": card_without_design, "after": card},
            ),
        ]
    )
    design_step = {
        "step": lit(2),
        "before": null_image(col("design")),
        "after": col("design"),
    }
    return union_all(
        [
            build_audit_entries(
                writes.select("request_id", "changed_at", card_steps), CARDS, actor
            ),
            build_audit_entries(
                writes.filter(has_design).withColumns(design_step), DESIGNS, actor
            ),
        ]
    )

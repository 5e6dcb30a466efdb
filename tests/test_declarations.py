"""Check the constraints of the writable tables against independently specified values.

The jobs and the reference model read the same declarations, so only these tests can catch an incorrect one.
"""

import pytest

from cardmill.model.declarations import GeneratedDefault, Table
from cardmill.model.tables import CARDS, CUSTOMERS, DESIGNS, LIMITS, TEMPLATES

NOW = GeneratedDefault.NOW

MAX_LENGTHS = {
    CUSTOMERS: dict(
        first_name=100,
        last_name=100,
        email=255,
        phone=20,
        taxpayer_id=20,
        nationality=2,
        gender=1,
        income_range=30,
        kyc_status=20,
        status=20,
    ),
    CARDS: dict(
        masked_pan=19,
        card_holder_name=100,
        card_format=10,
        status=30,
        cancellation_reason=255,
    ),
    LIMITS: dict(set_by=20, reason=255),
    TEMPLATES: dict(
        template_name=100,
        display_name=100,
        primary_color=7,
        secondary_color=7,
        base_image_url=500,
        thumbnail_url=500,
        category=50,
        created_by=100,
    ),
    DESIGNS: dict(
        custom_name_text=26,
        custom_color=7,
        monogram=2,
        font_preference=30,
        approval_status=20,
        rejection_reason=255,
        render_url=500,
    ),
}

DEFAULTS = {
    CUSTOMERS: dict(
        nationality="BR",
        kyc_status="PENDING",
        status="ACTIVE",
        onboarded_at=NOW,
        created_at=NOW,
        updated_at=NOW,
    ),
    CARDS: dict(
        card_format="PHYSICAL",
        is_contactless=True,
        is_online_enabled=True,
        is_international=False,
        status="PENDING_ACTIVATION",
        issued_at=NOW,
        created_at=NOW,
        updated_at=NOW,
    ),
    LIMITS: dict(
        limit_id=GeneratedDefault.NEW_KEY,
        daily_purchase_limit=5000,
        monthly_purchase_limit=30000,
        daily_withdrawal_limit=1500,
        monthly_withdrawal_limit=5000,
        online_transaction_limit=3000,
        contactless_limit=300,
        international_daily_limit=2000,
        single_transaction_limit=5000,
        set_by="SYSTEM",
        is_temporary=False,
        created_at=NOW,
        updated_at=NOW,
    ),
    TEMPLATES: dict(
        version=1,
        compatible_product_classes='["CREDIT","DEBIT","PREPAID"]',
        compatible_networks='["VISA","MASTERCARD","ELO","AMEX"]',
        is_dark_theme=False,
        is_active=True,
        is_default=False,
        download_count=0,
        created_at=NOW,
        updated_at=NOW,
    ),
    DESIGNS: dict(
        is_current=True,
        approval_status="PENDING",
        assigned_at=NOW,
        render_version=1,
        created_at=NOW,
    ),
}

REQUIRED_WITHOUT_DEFAULT = {
    CUSTOMERS: "first_name last_name email date_of_birth taxpayer_id",
    CARDS: "customer_id card_type_id masked_pan card_holder_name expiry_month expiry_year",
    LIMITS: "",
    TEMPLATES: "template_name display_name base_image_url",
    DESIGNS: "card_id template_id",
}

ALLOWED_VALUES = {
    CUSTOMERS: dict(
        gender="M F X",
        income_range="BELOW_1K 1K_3K 3K_5K 5K_10K 10K_20K ABOVE_20K",
        kyc_status="PENDING IN_REVIEW APPROVED REJECTED",
        status="ACTIVE SUSPENDED CLOSED BLOCKED",
    ),
    CARDS: dict(
        card_format="PHYSICAL VIRTUAL BOTH",
        status="PENDING_ACTIVATION ACTIVE BLOCKED_TEMPORARY BLOCKED_FRAUD EXPIRED CANCELLED LOST STOLEN",
    ),
    LIMITS: dict(set_by="SYSTEM CUSTOMER RISK_ANALYST"),
    TEMPLATES: dict(
        category="CLASSIC NATURE SPORTS ART GRADIENT PATTERN CUSTOM LIMITED_EDITION"
    ),
    DESIGNS: dict(approval_status="PENDING APPROVED REJECTED CANCELLED"),
}

MIN_VALUES = {
    CUSTOMERS: dict(credit_score=0),
    CARDS: dict(expiry_month=1, expiry_year=2020),
}
MAX_VALUES = {CUSTOMERS: dict(credit_score=1000), CARDS: dict(expiry_month=12)}

pytestmark = pytest.mark.parametrize("table", MAX_LENGTHS, ids=lambda table: table.name)


def get_declared_constraints(table: Table, constraint: str) -> dict:
    return {
        field.name: value
        for field in table.value_fields
        if (value := getattr(field, constraint)) not in (None, ())
    }


def test_max_lengths_and_ranges(table):
    assert get_declared_constraints(table, "width") == MAX_LENGTHS[table]
    assert (
        get_declared_constraints(table, "low"),
        get_declared_constraints(table, "high"),
    ) == (MIN_VALUES.get(table, {}), MAX_VALUES.get(table, {}))


def test_defaults_and_required_columns(table):
    assert get_declared_constraints(table, "default") == DEFAULTS[table]
    required = {field.name for field in table.value_fields if field.required}
    assert required == {*DEFAULTS[table], *REQUIRED_WITHOUT_DEFAULT[table].split()}


def test_allowed_values(table):
    allowed = {
        name: set(values)
        for name, values in get_declared_constraints(table, "allowed").items()
    }
    assert allowed == {
        name: set(values.split()) for name, values in ALLOWED_VALUES[table].items()
    }

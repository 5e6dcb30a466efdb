"""Schemas for the nine core tables, the auxiliary tables and the audit log, with their defaults and constraints."""

from cardmill.model import codes
from cardmill.model.declarations import (
    UpperBoundConstraint,
    Field,
    ForeignKey,
    GeneratedDefault,
    Table,
    flag,
    json_list,
    key,
    timestamp,
    money,
    audit_timestamp,
    text,
)

ADDRESSES = Table(
    "addresses",
    (
        key("address_id"),
        text("address_type", 20, required=True, allowed=codes.ADDRESS_TYPES),
        text("street", 255, required=True),
        text("number", 20, required=True),
        text("complement", 100),
        text("neighborhood", 100),
        text("city", 100, required=True),
        text("state", 2, required=True),
        text("zip_code", 10, required=True),
        text("country", 2, required=True, default="BR"),
        flag("is_primary", False),
        flag("is_billing", False),
        timestamp("verified_at"),
        audit_timestamp("created_at"),
        audit_timestamp("updated_at"),
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        key("customer_id"),
        text("first_name", 100, required=True),
        text("last_name", 100, required=True),
        text("email", 255, required=True),
        text("phone", 20),
        Field("date_of_birth", "date", required=True),
        text("taxpayer_id", 20, required=True),
        text("nationality", 2, required=True, default="BR"),
        text("gender", 1, allowed=codes.GENDERS),
        text("income_range", 30, allowed=tuple(codes.MIN_INCOME_BY_RANGE)),
        Field("credit_score", "smallint", low=0, high=1000),
        text(
            "kyc_status",
            20,
            required=True,
            allowed=codes.KYC_STATUSES,
            default="PENDING",
        ),
        text(
            "status",
            20,
            required=True,
            allowed=codes.CUSTOMER_STATUSES,
            default="ACTIVE",
        ),
        audit_timestamp("onboarded_at"),
        timestamp("last_login_at"),
        audit_timestamp("created_at"),
        audit_timestamp("updated_at"),
    ),
    namespace="customer",
    nested=ADDRESSES,
    unique=(("email",), ("taxpayer_id",)),
    status_column="status",
)

CARD_TYPES = Table(
    "card_types",
    (
        Field("card_type_id", "bigint", required=True),
        text("type_name", 50, required=True),
        text("product_class", 10, required=True, allowed=codes.PRODUCT_CLASSES),
        text("network", 20, required=True, allowed=codes.NETWORKS),
        text("tier", 20, required=True, allowed=codes.TIERS, default="STANDARD"),
        money("annual_fee", 10, required=True, default=0),
        money("minimum_income", 12),
        Field("minimum_credit_score", "smallint", low=0, high=1000),
        text("description"),
        json_list("benefits"),
        flag("is_active", True),
        audit_timestamp("created_at"),
        audit_timestamp("updated_at"),
    ),
    namespace="card",
    unique=(("type_name",),),
)

CARDS = Table(
    "cards",
    (
        key("card_id"),
        key("customer_id"),
        Field("card_type_id", "bigint", required=True),
        text("design_id"),
        text("masked_pan", 19, required=True),
        text("card_holder_name", 100, required=True),
        Field("expiry_month", "smallint", required=True, low=1, high=12),
        Field("expiry_year", "smallint", required=True, low=2020),
        text(
            "card_format",
            10,
            required=True,
            allowed=codes.CARD_FORMATS,
            default="PHYSICAL",
        ),
        flag("is_contactless", True),
        flag("is_online_enabled", True),
        flag("is_international", False),
        text(
            "status",
            30,
            required=True,
            allowed=codes.CARD_STATUSES,
            default="PENDING_ACTIVATION",
        ),
        audit_timestamp("issued_at"),
        timestamp("activated_at"),
        timestamp("last_used_at"),
        timestamp("cancelled_at"),
        text("cancellation_reason", 255),
        audit_timestamp("created_at"),
        audit_timestamp("updated_at"),
    ),
    namespace="card",
    foreign_keys=(
        ForeignKey("customer_id", "customers"),
        ForeignKey("card_type_id", "card_types"),
    ),
    status_column="status",
)

ACCOUNTS = Table(
    "card_accounts",
    (
        key("card_id"),
        key("account_id", default=GeneratedDefault.NEW_KEY),
        text("currency", 3, required=True, default=codes.HOME_CURRENCY),
        money("balance", required=True, default=0),
        money("credit_limit", required=True, default=0, low=0),
        money("available_balance", required=True, default=0),
        money("pending_amount", required=True, default=0, low=0),
        money("statement_balance", required=True, default=0),
        money("minimum_payment", required=True, default=0),
        Field("due_date", "date"),
        Field("last_statement_date", "date"),
        timestamp("last_payment_date"),
        money("last_payment_amount"),
        audit_timestamp("updated_at"),
    ),
    namespace="card",
    unique=(("account_id",),),
    foreign_keys=(ForeignKey("card_id", "cards", cascades=True),),
    ceilings=(
        UpperBoundConstraint(
            "AVAILABLE_OVER_LIMIT", "available_balance", "credit_limit"
        ),
    ),
)

# The eight spending limits, with their defaults for a new card.
LIMIT_FIELDS = (
    money("daily_purchase_limit", 12, required=True, default=5000),
    money("monthly_purchase_limit", 12, required=True, default=30000),
    money("daily_withdrawal_limit", 12, required=True, default=1500),
    money("monthly_withdrawal_limit", 12, required=True, default=5000),
    money("online_transaction_limit", 12, required=True, default=3000),
    money("contactless_limit", 10, required=True, default=300),
    money("international_daily_limit", 12, required=True, default=2000),
    money("single_transaction_limit", 12, required=True, default=5000),
)
LIMIT_NAMES = tuple(field.name for field in LIMIT_FIELDS)

LIMITS = Table(
    "card_limits",
    (
        key("card_id"),
        key("limit_id", default=GeneratedDefault.NEW_KEY),
        *LIMIT_FIELDS,
        text(
            "set_by", 20, required=True, allowed=codes.LIMIT_SETTERS, default="SYSTEM"
        ),
        flag("is_temporary", False),
        timestamp("temporary_until"),
        text("reason", 255),
        audit_timestamp("created_at"),
        audit_timestamp("updated_at"),
    ),
    namespace="card",
    unique=(("limit_id",),),
    foreign_keys=(ForeignKey("card_id", "cards", cascades=True),),
    ceilings=(
        UpperBoundConstraint(
            "DAILY_PURCHASE_OVER_MONTHLY",
            "daily_purchase_limit",
            "monthly_purchase_limit",
        ),
        UpperBoundConstraint(
            "DAILY_WITHDRAWAL_OVER_MONTHLY",
            "daily_withdrawal_limit",
            "monthly_withdrawal_limit",
        ),
        UpperBoundConstraint(
            "SINGLE_OVER_DAILY", "single_transaction_limit", "daily_purchase_limit"
        ),
    ),
)

STATUS_HISTORY = Table(
    "card_status_history",
    (
        Field("history_id", "bigint", required=True),
        key("card_id"),
        text("previous_status", 30, required=True),
        text("new_status", 30, required=True),
        text("reason", 255),
        text("initiated_by", 20, required=True, allowed=codes.INITIATORS),
        text("operator_id", 100),
        text("channel", 20, allowed=codes.CHANNELS),
        text("ip_address", 45),
        audit_timestamp("changed_at"),
    ),
    namespace="card",
    foreign_keys=(ForeignKey("card_id", "cards", cascades=True),),
)

TRANSACTIONS = Table(
    "card_transactions",
    (
        key("transaction_id"),
        key("card_id"),
        key("account_id"),
        text("authorization_code", 20),
        text("external_reference", 100),
        text("transaction_type", 30, required=True, allowed=codes.TRANSACTION_TYPES),
        money("amount", required=True),
        money("original_amount"),
        text("original_currency", 3),
        text("billing_currency", 3, required=True, default=codes.HOME_CURRENCY),
        Field("exchange_rate", "decimal(12,6)"),
        text("merchant_name", 255),
        text("merchant_id", 50),
        text("merchant_category_code", 4),
        text("merchant_city", 100),
        text("merchant_country", 2),
        text(
            "status",
            20,
            required=True,
            allowed=codes.TRANSACTION_STATUSES,
            default="AUTHORIZED",
        ),
        text("decline_reason", 100),
        flag("is_online", False),
        flag("is_international", False),
        flag("is_contactless", False),
        Field("installments", "smallint", required=True, default=1, low=1, high=24),
        audit_timestamp("authorized_at"),
        timestamp("posted_at"),
        timestamp("reversed_at"),
        audit_timestamp("created_at"),
    ),
    namespace="card",
    foreign_keys=(
        ForeignKey("card_id", "cards"),
        ForeignKey("account_id", "card_accounts"),
    ),
    month_column="authorized_at",
)

ASSETS = Table(
    "assets",
    (
        key("asset_id"),
        text("asset_name", 100, required=True),
        text("asset_type", 30, required=True, allowed=codes.ASSET_TYPES),
        text("asset_url", 500, required=True),
        text("cdn_url", 500),
        text("file_format", 10, required=True, allowed=codes.FILE_FORMATS),
        Field("width_px", "smallint"),
        Field("height_px", "smallint"),
        Field("file_size_kb", "int"),
        Field("dpi", "smallint", required=True, default=300),
        text(
            "color_profile",
            10,
            required=True,
            allowed=codes.COLOR_PROFILES,
            default="sRGB",
        ),
        Field("z_order", "smallint", required=True, default=0),
        flag("is_print_ready", False),
        text("checksum_sha256", 64),
        text("uploaded_by", 100),
        audit_timestamp("created_at"),
        audit_timestamp("updated_at"),
    ),
)

TEMPLATES = Table(
    "design_templates",
    (
        key("template_id"),
        text("template_name", 100, required=True),
        text("display_name", 100, required=True),
        Field("version", "smallint", required=True, default=1),
        text("description"),
        json_list(
            "compatible_product_classes",
            required=True,
            default='["CREDIT","DEBIT","PREPAID"]',
        ),
        json_list(
            "compatible_networks",
            required=True,
            default='["VISA","MASTERCARD","ELO","AMEX"]',
        ),
        text("primary_color", 7),
        text("secondary_color", 7),
        text("base_image_url", 500, required=True),
        text("thumbnail_url", 500),
        flag("is_dark_theme", False),
        text("category", 50, allowed=codes.TEMPLATE_CATEGORIES),
        json_list("tags"),
        flag("is_active", True),
        flag("is_default", False),
        Field("download_count", "int", required=True, default=0),
        text("created_by", 100),
        audit_timestamp("created_at"),
        audit_timestamp("updated_at"),
    ),
    namespace="design",
    nested=ASSETS,
    unique=(("template_name", "version"),),
)

DESIGNS = Table(
    "card_designs",
    (
        key("design_id"),
        key("card_id"),
        key("template_id"),
        text("custom_name_text", 26),
        text("custom_color", 7),
        text("monogram", 2),
        text("font_preference", 30),
        flag("is_current", True),
        timestamp("approved_at"),
        text(
            "approval_status",
            20,
            required=True,
            allowed=codes.APPROVAL_STATUSES,
            default="PENDING",
        ),
        text("rejection_reason", 255),
        audit_timestamp("assigned_at"),
        timestamp("replaced_at"),
        text("render_url", 500),
        Field("render_version", "smallint", required=True, default=1),
        timestamp("rendered_at"),
        audit_timestamp("created_at"),
    ),
    namespace="design",
    foreign_keys=(
        ForeignKey("card_id", "cards", cascades=True),
        ForeignKey("template_id", "design_templates"),
    ),
    status_column="approval_status",
)

REPAYMENTS = Table(
    "account_repayments",
    (
        Field("repayment_id", "bigint", required=True),
        key("card_id"),
        money("amount", required=True),
        text("method", 20, allowed=codes.REPAYMENT_METHODS),
        text("status", 20, required=True, allowed=codes.REPAYMENT_STATUSES),
        timestamp("paid_at", required=True),
        timestamp("booked_at"),
    ),
)

# A correction is an additional row for the same currency and date, with a higher rate_id.
EXCHANGE_RATES = Table(
    "exchange_rates",
    (
        Field("rate_id", "bigint", required=True),
        Field("rate_date", "date", required=True),
        text("currency", 3, required=True),
        Field("brl_per_unit", "decimal(12,6)"),
    ),
)

# One entry per row written. The last six fields identify the source of the write and summarize the change,
# so consumers do not have to parse the before and after images.
AUDIT_LOG = Table(
    "audit_log",
    (
        Field("log_id", "bigint", required=True),
        text("schema_name", 63, required=True),
        text("table_name", 63, required=True),
        text("operation", 10, required=True, allowed=codes.OPERATIONS),
        text("record_id", 100, required=True),
        text("old_values"),
        text("new_values"),
        text("changed_by", 100, required=True),
        audit_timestamp("changed_at"),
        text("ip_address", 45),
        text("session_id", 100),
        Field("change_id", "bigint"),
        Field("request_id", "bigint"),
        Field("step", "int"),
        text("old_status"),
        text("new_status"),
        text("changed_columns"),
    ),
    namespace="audit",
    month_column="changed_at",
)

# Chronological sort keys for a card's status history and transactions.
HISTORY_ORDER = ("changed_at", "history_id")
LEDGER_ORDER = ("authorized_at", "transaction_id")

# In dependency order: parent tables before child tables.
CORE_TABLES = (
    CUSTOMERS,
    CARD_TYPES,
    CARDS,
    ACCOUNTS,
    LIMITS,
    STATUS_HISTORY,
    TRANSACTIONS,
    TEMPLATES,
    DESIGNS,
)
# Tables supplied by the bank.
AUXILIARY_TABLES = (REPAYMENTS, EXCHANGE_RATES)
# Tables that accept direct writes from the change feed, and tables whose writes are recorded in the audit log.
WRITABLE_TABLES = (CUSTOMERS, CARDS, LIMITS, DESIGNS, TEMPLATES)
AUDITED_TABLES = (CARDS, CUSTOMERS, DESIGNS)


def get_referencing_tables(parent: Table) -> list[tuple[Table, ForeignKey]]:
    """Return a (table, foreign key) pair for each core table that references ``parent``."""
    return [
        (table, fk)
        for table in CORE_TABLES
        for fk in table.foreign_keys
        if fk.parent == parent.name
    ]


def find_restricting_table(parent: Table) -> Table | None:
    """Return the first table whose foreign key restricts deletes from ``parent``, or None."""
    return next(
        (table for table, fk in get_referencing_tables(parent) if not fk.cascades), None
    )

"""Schemas for the three feeds: payment requests, service requests and direct writes to stored tables.

Feeds have at-least-once delivery and are not validated. Rows with the same value in the first column are duplicates.
Each argument inherits the constraints of its target column; nulls fall back to the argument's default.
"""

from dataclasses import replace

from cardmill.model.declarations import Field, Table, timestamp, money, text
from cardmill.model.defaults import SYSTEM_ACTOR
from cardmill.model.tables import ACCOUNTS, CARDS, DESIGNS, STATUS_HISTORY, TRANSACTIONS

# Sort keys for applying events in event-time order, regardless of arrival order.
REQUEST_ORDER = ("requested_at", "request_id")
CHANGE_ORDER = ("changed_at", "change_id")

_REQUEST_HEADER_FIELDS = (
    Field("request_id", "bigint", required=True),
    timestamp("requested_at", required=True),
)

PAYMENT_ARGUMENTS = (
    *TRANSACTIONS.pick("card_id", "amount"),
    replace(TRANSACTIONS.field("transaction_type"), default="PURCHASE"),
    *TRANSACTIONS.pick(
        "status",
        "merchant_name",
        "merchant_id",
        "merchant_category_code",
        "authorization_code",
    ),
    *TRANSACTIONS.pick(
        "is_online", "is_international", "is_contactless", "installments"
    ),
)

ISSUE_ARGUMENTS = (
    *CARDS.pick("customer_id", "card_type_id", "card_holder_name", "masked_pan"),
    *CARDS.pick("expiry_month", "expiry_year", "card_format"),
    ACCOUNTS.field("credit_limit"),
    money("initial_balance", default=0),
    text("issued_by", 100, default=SYSTEM_ACTOR),
    text("template_id"),
)

# Who requested a status change or a block, why, and through which channel.
TRANSITION_ARGUMENTS = STATUS_HISTORY.pick(
    "reason", "initiated_by", "operator_id", "channel"
)

DESIGN_ARGUMENTS = DESIGNS.pick("custom_name_text", "custom_color", "monogram")

PAYMENT_REQUESTS = Table(
    "transaction_requests", (*_REQUEST_HEADER_FIELDS, *PAYMENT_ARGUMENTS)
)

SERVICE_REQUESTS = Table(
    "card_requests",
    (
        *_REQUEST_HEADER_FIELDS,
        text("request_kind", required=True),
        text("card_id"),
        *ISSUE_ARGUMENTS,
        text("new_status"),
        text("block_type"),
        *TRANSITION_ARGUMENTS,
        *DESIGN_ARGUMENTS,
        text("requested_by"),
    ),
)

ROW_CHANGES = Table(
    "row_changes",
    (
        Field("change_id", "bigint", required=True),
        timestamp("changed_at", required=True),
        text("table_name", required=True),
        text("operation", required=True),
        text("record_id", required=True),
        text("payload"),
        text("changed_by"),
        text("ip_address"),
        text("session_id"),
    ),
)

FEEDS = (PAYMENT_REQUESTS, SERVICE_REQUESTS, ROW_CHANGES)

"""Pure-Python reference model that applies the platform's rules one event at a time, used to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from cardmill.model.declarations import TIMESTAMP, Field, GeneratedDefault, Table
from cardmill.model.feeds import (
    DESIGN_ARGUMENTS,
    ISSUE_ARGUMENTS,
    TRANSITION_ARGUMENTS,
    PAYMENT_ARGUMENTS,
)
from cardmill.model.tables import WRITABLE_TABLES

SPEND_TYPES = ("PURCHASE", "CASH_ADVANCE", "CASH_WITHDRAWAL")
ALLOWED_TRANSITIONS = {
    ("PENDING_ACTIVATION", "ACTIVE"),
    *[
        ("ACTIVE", dst)
        for dst in (
            "BLOCKED_TEMPORARY",
            "BLOCKED_FRAUD",
            "CANCELLED",
            "LOST",
            "STOLEN",
            "EXPIRED",
        )
    ],
    *[("BLOCKED_TEMPORARY", dst) for dst in ("ACTIVE", "BLOCKED_FRAUD", "CANCELLED")],
    *[(src, "CANCELLED") for src in ("BLOCKED_FRAUD", "LOST", "STOLEN")],
}
WRITABLE_TABLES_BY_NAME = {table.name: table for table in WRITABLE_TABLES}


def index_by_key(rows: list[dict]) -> dict:
    """Return copies of the rows, keyed by their first column."""
    return {next(iter(row.values())): dict(row) for row in rows}


def deduplicate_and_sort(feed: list[dict]) -> list[dict]:
    """Deduplicate a feed's events by ID (first column), then sort by timestamp (second column) and ID."""
    return sorted(
        index_by_key(feed).values(), key=lambda event: list(event.values())[1::-1]
    )


def with_defaults(request: dict, arguments: tuple[Field, ...]) -> dict:
    return request | {
        field.name: field.default for field in arguments if request[field.name] is None
    }


def is_out_of_bounds(field: Field, value) -> bool:
    if field.allowed:
        return value not in field.allowed
    return (field.low is not None and value < field.low) or (
        field.high is not None and value > field.high
    )


def is_invalid(row: dict, fields: tuple[Field, ...]) -> bool:
    def violates_constraints(field: Field, value) -> bool:
        if value is None:
            return field.required
        return is_out_of_bounds(field, value) or (
            field.width is not None and len(value) > field.width
        )

    return any(violates_constraints(field, row[field.name]) for field in fields)


def parse_json(text: str | None, expected_type: type):
    def reject_constant(name: str):
        raise ValueError(name)

    def parse_decimal(literal: str) -> Decimal:
        # Clamp the exponent because Decimal's range is limited. Beyond a million, the number is too wide either way.
        mantissa, _, exponent = literal.lower().partition("e")
        return Decimal(f"{mantissa}e{max(-(10**6), min(10**6, int(exponent or 0)))}")

    try:
        value = json.loads(
            text,
            parse_float=parse_decimal,
            parse_int=parse_decimal,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def verdict(outcome: str, reason: str | None = None, code: int | None = None) -> dict:
    return {"outcome": outcome, "error_reason": reason, "error_code": code}


def rejected(reason: str, code: int | None = None) -> dict:
    return verdict("REJECTED", reason, code)


class IssuerModel:
    """In-memory copy of the stored tables, updated in place as requests are processed sequentially."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.customers = index_by_key(tables["customers"])
        self.products = index_by_key(tables["card_types"])
        self.cards = index_by_key(tables["cards"])
        self.accounts = index_by_key(tables["card_accounts"])
        self.limits = index_by_key(tables["card_limits"])
        self.templates = index_by_key(tables["design_templates"])
        self.designs = [
            d | {"stored_design_id": d["design_id"], "request_id": None}
            for d in tables["card_designs"]
        ]
        self.spent = defaultdict(Decimal)
        for txn in tables["card_transactions"]:
            if txn["status"] in ("AUTHORIZED", "POSTED"):
                spend_key = (
                    txn["card_id"],
                    txn["transaction_type"],
                    txn["authorized_at"].date(),
                )
                self.spent[spend_key] += txn["amount"]

    def status_of(self, card_id: str | None) -> str | None:
        return self.cards.get(card_id, {}).get("status")

    def pay(self, raw_request: dict) -> dict:
        request = with_defaults(raw_request, PAYMENT_ARGUMENTS)
        result = (
            request
            | self._pay(request)
            | {"card_status": self.status_of(request["card_id"])}
        )
        return result | {"reason": result["error_reason"], "request_kind": "PAYMENT"}

    def _pay(self, request: dict) -> dict:
        card_id = request["card_id"]
        amount = request["amount"]
        txn_type = request["transaction_type"]
        if card_id not in self.cards or card_id not in self.accounts:
            return rejected("CARD_NOT_FOUND", 51000)
        if is_invalid(request, PAYMENT_ARGUMENTS):
            return rejected("INVALID_ARGUMENT")
        account = self.accounts[card_id]
        spend_key = (card_id, txn_type, request["requested_at"].date())
        limits = self.limits.get(card_id, defaultdict(lambda: Decimal("Infinity")))
        is_inactive = self.status_of(card_id) != "ACTIVE"
        exceeds_limit = amount > limits["single_transaction_limit"]
        declines = {"CARD_NOT_ACTIVE": is_inactive}
        if txn_type in SPEND_TYPES:
            declines |= {
                "EXCEEDS_SINGLE_TRANSACTION_LIMIT": exceeds_limit,
                "EXCEEDS_DAILY_LIMIT": self.spent[spend_key] + amount
                > limits["daily_purchase_limit"],
                "EXCEEDS_ONLINE_LIMIT": request["is_online"]
                and amount > limits["online_transaction_limit"],
                "INSUFFICIENT_FUNDS": amount > account["available_balance"],
            }
        reason = next(
            (
                name
                for name, failed in declines.items()
                if failed and request["status"] == "AUTHORIZED"
            ),
            None,
        )
        status = "DECLINED" if reason else request["status"]
        if amount <= 0 and txn_type not in ("REFUND", "REVERSAL"):
            return rejected("AMOUNT_NOT_POSITIVE", 51000)
        if txn_type in SPEND_TYPES and status != "DECLINED" and is_inactive:
            return rejected("CARD_NOT_ACTIVE", 51001)
        if txn_type in SPEND_TYPES and status != "DECLINED" and exceeds_limit:
            return rejected("EXCEEDS_SINGLE_TRANSACTION_LIMIT", 51002)
        if target_column := {"AUTHORIZED": "pending_amount", "POSTED": "balance"}.get(
            status
        ):
            updated = account | {
                "available_balance": account["available_balance"] - amount
            }
            updated[target_column] += amount
            if (
                updated["available_balance"] > updated["credit_limit"]
                or updated["pending_amount"] < 0
            ):
                return rejected("ACCOUNT_RULE")
            account.update(updated, updated_at=request["requested_at"])
            self.spent[spend_key] += amount
        return verdict(status, reason) | {"account_id": account["account_id"]}

    def move(self, raw_request: dict) -> dict:
        is_block = raw_request["request_kind"] == "BLOCK"
        defaults = zip(
            ("initiated_by", "channel"),
            ("CUSTOMER", "APP") if is_block else ("SYSTEM", "API"),
        )
        request = raw_request | {
            name: value for name, value in defaults if raw_request[name] is None
        }
        if is_block:
            is_valid_block_type = raw_request["block_type"] in ("TEMPORARY", "FRAUD")
            request["new_status"] = (
                f"BLOCKED_{raw_request['block_type']}" if is_valid_block_type else None
            )
        request |= {
            "previous_status": self.status_of(raw_request["card_id"]),
            "changed_at": raw_request["requested_at"],
        }
        return request | self._move(request, is_block)

    def _move(self, request: dict, is_block: bool) -> dict:
        previous_status = request["previous_status"]
        new_status = request["new_status"]
        ts = request["requested_at"]
        if is_block and request["block_type"] is not None and new_status is None:
            return rejected("INVALID_BLOCK_TYPE", 51000)
        if (
            is_block
            and new_status == "BLOCKED_FRAUD"
            and request["initiated_by"] == "CUSTOMER"
        ):
            return rejected("CUSTOMER_FRAUD_BLOCK", 51001)
        if previous_status is None:
            return rejected("CARD_NOT_FOUND", 51000)
        if previous_status == new_status:
            return verdict("NO_CHANGE")
        if (previous_status, new_status) not in ALLOWED_TRANSITIONS:
            return rejected("ILLEGAL_TRANSITION", 51001)
        if is_invalid(request, TRANSITION_ARGUMENTS):
            return rejected("INVALID_ARGUMENT")
        card = self.cards[request["card_id"]]
        before = dict(card)
        card.update(status=new_status, updated_at=ts)
        if new_status == "ACTIVE" and card["activated_at"] is None:
            card["activated_at"] = ts
        if new_status in ("CANCELLED", "LOST", "STOLEN"):
            card.update(cancelled_at=ts, cancellation_reason=request["reason"])
        return verdict("APPLIED") | {"before": before, "after": dict(card)}

    def issue(self, raw_request: dict) -> dict:
        request = with_defaults(raw_request, ISSUE_ARGUMENTS)
        customer = self.customers.get(raw_request["customer_id"])
        product = self.products.get(raw_request["card_type_id"])
        if not customer:
            return request | rejected("CUSTOMER_NOT_FOUND", 51000)
        if customer["kyc_status"] != "APPROVED":
            return request | rejected("KYC_NOT_APPROVED", 51001)
        if customer["status"] != "ACTIVE":
            return request | rejected("CUSTOMER_NOT_ACTIVE", 51002)
        if not product:
            return request | rejected("CARD_TYPE_NOT_FOUND", 51003)
        if not product["is_active"]:
            return request | rejected("CARD_TYPE_INACTIVE", 51004)
        if is_invalid(request, ISSUE_ARGUMENTS):
            return request | rejected("INVALID_ARGUMENT")
        if (
            raw_request["template_id"] is not None
            and raw_request["template_id"] not in self.templates
        ):
            return request | rejected("TEMPLATE_NOT_FOUND")
        balance = (
            request["initial_balance"] if product["product_class"] == "PREPAID" else 0
        )
        return request | verdict("ISSUED") | {"balance": balance}

    def assign(self, request: dict) -> dict:
        card = self.cards.get(request["card_id"], {})
        template = self.templates.get(request["template_id"])
        product = self.products.get(card.get("card_type_id"))
        ts = request["requested_at"]
        if not product:
            return request | rejected("CARD_NOT_FOUND", 51000)
        if card["status"] in ("CANCELLED", "EXPIRED"):
            return request | rejected("CARD_CLOSED", 51001)
        if not template or not template["is_active"]:
            return request | rejected("TEMPLATE_UNAVAILABLE", 51002)
        if product["product_class"] not in (
            parse_json(template["compatible_product_classes"], list) or []
        ):
            return request | rejected("INCOMPATIBLE", 51003)
        if is_invalid(request, DESIGN_ARGUMENTS):
            return request | rejected("INVALID_ARGUMENT")
        for design in self.designs:
            if design["card_id"] == request["card_id"] and design["is_current"]:
                design.update(is_current=False, replaced_at=ts)
        initial_values = {
            "is_current": True,
            "approval_status": "PENDING",
            "assigned_at": ts,
            "replaced_at": None,
        }
        self.designs.append(request | initial_values | {"stored_design_id": None})
        template.update(download_count=template["download_count"] + 1, updated_at=ts)
        return request | verdict("ASSIGNED")

    def serve(self, feed: list[dict], *kinds: str) -> list[dict]:
        handlers = {
            "ISSUE": self.issue,
            "STATUS": self.move,
            "BLOCK": self.move,
            "DESIGN": self.assign,
        }
        return [
            handlers[req["request_kind"]](req)
            for req in deduplicate_and_sort(feed)
            if req["request_kind"] in kinds
        ]


def _parse_number(field: Field, value: Decimal) -> tuple[object, str | None]:
    if value and abs(value.adjusted()) > 100:
        fits_type = False
    elif field.type.startswith("decimal"):
        precision = int(re.search(r"\d+", field.type)[0])
        fits_type = (Fraction(value) * 100).denominator == 1 and abs(value) < 10 ** (
            precision - 2
        )
    else:
        bound = 2 ** {"smallint": 15, "int": 31, "bigint": 63}[field.type]
        fits_type = Fraction(value).denominator == 1 and -bound <= value < bound
    return value, (
        "NUMBER_TOO_WIDE"
        if not fits_type
        else "NOT_ALLOWED" if is_out_of_bounds(field, value) else None
    )


def parse_value(field: Field, value: object) -> tuple[object, str | None]:
    """Convert a payload value to its column's type and return it with its validation error, if any."""
    if value is None:
        return None, "NULL_VALUE" if field.required else None
    expected_type = {"string": str, "date": str, TIMESTAMP: str, "boolean": bool}.get(
        field.type, Decimal
    )
    if not isinstance(value, expected_type):
        return value, "WRONG_FORM"
    if expected_type is Decimal:
        return _parse_number(field, value)
    if field.type in ("date", TIMESTAMP):
        try:
            parsed = datetime.fromisoformat(value)
        except ValueError:
            return value, "WRONG_FORM"
        parsed = (
            parsed.date()
            if field.type == "date"
            else parsed.replace(microsecond=0, tzinfo=None)
        )
        return parsed, None if parsed.isoformat() == value else "WRONG_FORM"
    if field.width is not None and len(value) > field.width:
        return value, "TEXT_TOO_LONG"
    return value, "NOT_ALLOWED" if is_out_of_bounds(field, value) else None


def screen(change: dict) -> dict:
    """Validate a change and return it with typed ``values``, per-column ``problems`` and an overall ``fault``."""
    table = WRITABLE_TABLES_BY_NAME.get(change["table_name"])
    operation = change["operation"]
    payload = parse_json(change["payload"], dict)
    values = {}
    column_errors = {}
    if table and operation in ("INSERT", "UPDATE") and payload is not None:
        for field in table.value_fields:
            if field.name in payload:
                values[field.name], column_errors[field.name] = parse_value(
                    field, payload[field.name]
                )
            elif operation == "INSERT" and field.required and field.default is None:
                column_errors[field.name] = "OMITTED"
    error_types = set(column_errors.values())
    checks = {
        "UNKNOWN_TABLE": not table,
        "UNKNOWN_OPERATION": operation not in ("INSERT", "UPDATE", "DELETE"),
        "BAD_PAYLOAD": (operation != "DELETE" and payload is None)
        or "WRONG_FORM" in error_types,
        "REQUIRED": error_types & {"NULL_VALUE", "OMITTED"},
        "TOO_WIDE": error_types & {"TEXT_TOO_LONG", "NUMBER_TOO_WIDE"},
        "NOT_ALLOWED": "NOT_ALLOWED" in error_types,
    }
    first_error = next((name for name, failed in checks.items() if failed), None)
    return change | {
        "values": values,
        "problems": column_errors,
        "fault": first_error,
        "accepted": first_error is None,
    }


def accepted(
    tables: dict[str, list[dict]], table: Table, *operations: str
) -> list[dict]:
    validated = [
        screen(change)
        for change in deduplicate_and_sort(tables["row_changes"])
        if change["table_name"] == table.name
    ]
    return [
        c
        for c in validated
        if c["accepted"] and (not operations or c["operation"] in operations)
    ]


def build_inserted_row(table: Table, change: dict) -> dict:
    generated = {
        GeneratedDefault.NOW: change["changed_at"],
        GeneratedDefault.NEW_KEY: f"key of {change['change_id']}",
    }
    defaults = {
        field.name: generated.get(field.default, field.default)
        for field in table.fields
    }
    return defaults | {table.key: change["record_id"]} | change["values"]


def _violates_unique_name(rows: dict, before: dict | None, after: dict) -> bool:
    unique_keys = [
        (row["template_name"], row["version"]) if row else None
        for row in (after, before, *rows.values())
    ]
    return unique_keys[0] != unique_keys[1] and unique_keys[0] in unique_keys[2:]


def replay_changes(
    tables: dict[str, list[dict]],
    table: Table,
    *operations: str,
    with_keys: bool = False,
) -> tuple[dict, list[dict]]:
    """Apply a table's accepted changes in order and return the final rows and a change log.

    Each log entry is the change plus ``is_applied``, ``retired``, ``before`` and ``after``. ``with_keys`` also
    enforces referential integrity and retires a card's other current designs when one is written as current.
    """
    rows = {
        key: {name: row[name] for name in table.field_names}
        for key, row in index_by_key(tables[table.name]).items()
    }
    child_tables = {
        "customers": "cards",
        "cards": "card_transactions",
        "design_templates": "card_designs",
    }
    referenced_keys = {
        child_row[table.key]
        for child_row in tables.get(child_tables.get(table.name), [])
    }
    card_ids = index_by_key(tables["cards"]).keys()
    change_log = []
    parents = {
        fk.column: index_by_key(tables[fk.parent])
        for fk in table.foreign_keys
        if with_keys
    }
    if with_keys and table.name == "cards":
        txn_account_ids = {txn["account_id"] for txn in tables["card_transactions"]}
        referenced_keys |= {
            row["card_id"]
            for row in tables["card_accounts"]
            if row["account_id"] in txn_account_ids
        }
    for change in accepted(tables, table, *operations):
        key, operation = change["record_id"], change["operation"]
        before = rows.get(key)
        if operation == "INSERT":
            after = build_inserted_row(table, change)
            is_applied = before is None and (
                table.name != "card_limits" or key in card_ids
            )
        elif operation == "UPDATE":
            after, is_applied = (before or {}) | change["values"], before is not None
        else:
            after, is_applied = None, before is not None and key not in referenced_keys
        if (
            is_applied
            and after
            and any(after[rule.left] > after[rule.right] for rule in table.ceilings)
        ):
            is_applied = False
        written, retired = (
            after if operation == "INSERT" else dict(change["values"] or {})
        ), []
        if is_applied and after and table.name == "design_templates" and not operations:
            after |= {"updated_at": change["changed_at"]} if before else {}
            is_applied = not _violates_unique_name(rows, before, after)
        if (
            is_applied
            and before
            and after
            and with_keys
            and table.name == "card_designs"
        ):
            after["card_id"] = before["card_id"]
            written.pop("card_id", None)
        if any(
            name in written and written[name] not in parent_rows
            for name, parent_rows in parents.items()
        ):
            is_applied = False
        if is_applied and with_keys and written.get("is_current"):
            other_designs = [
                row
                for k, row in rows.items()
                if k != key and row and row["card_id"] == after["card_id"]
            ]
            retired_values = {"is_current": False, "replaced_at": change["changed_at"]}
            retired = [
                row | retired_values for row in other_designs if row["is_current"]
            ]
            rows |= {row["design_id"]: row for row in retired}
        if is_applied:
            rows[key] = after
        change_log.append(
            change
            | {
                "is_applied": is_applied,
                "retired": retired,
                "before": before,
                "after": after,
            }
        )
    return {key: row for key, row in rows.items() if row}, change_log


def changed_columns(before: dict | None, after: dict | None) -> str | None:
    return (
        ",".join(sorted(name for name in before if before[name] != after[name]))
        if before and after
        else None
    )

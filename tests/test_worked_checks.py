"""Data quality edge cases with hand-computed expected results. All rows are synthetic, some deliberately invalid."""

from decimal import Decimal

from cardmill.model import tables as t
from cardmill.quality.consistency import (
    check_address_flags,
    check_fx_conversion,
    check_status_history,
    reconcile_accounts,
)
from cardmill.quality.constraints import (
    check_allowed_values,
    check_cross_column_rules,
    check_ranges,
)
from tests.support.rows import row, write_export
from tests.test_boundaries import entry, move
from tests.test_worked_examples import card, columns


def test_customer_requires_exactly_one_primary_and_one_billing_address(spark, tmp_path):
    home = row(t.ADDRESSES, "home", is_primary=True, is_billing=True)
    cases = {
        "fine": [home],
        "none": None,
        "twice": [home, home],
        "unset": [home | {"is_billing": None}],
    }
    customers = [
        row(t.CUSTOMERS, customer_id, addresses=addresses)
        for customer_id, addresses in cases.items()
    ]
    violations_df = check_address_flags(
        spark, write_export(tmp_path, customers=customers)
    )
    assert columns(violations_df, "*") == [
        ("none", 0, 0, 0),
        ("twice", 2, 2, 2),
        ("unset", 1, 1, 0),
    ]


def test_allowed_values_require_exact_match_and_array_positions_are_one_based(
    spark, tmp_path
):
    addresses = [row(t.ADDRESSES, "home"), row(t.ADDRESSES, "boat", address_type="")]
    customers = [
        row(
            t.CUSTOMERS,
            "ana",
            status="active",
            kyc_status="PENDING ",
            gender=None,
            addresses=addresses,
        )
    ]
    violations_df = check_allowed_values(
        spark, write_export(tmp_path, customers=customers)
    )
    assert columns(
        violations_df, "element", "column_name", "bad_value", by=["column_name"]
    ) == [
        (2, "address_type", ""),
        (0, "kyc_status", "PENDING "),
        (0, "status", "active"),
    ]


def test_cross_column_upper_bounds_are_inclusive(spark, tmp_path):
    limits = [
        row(t.LIMITS, "equal", daily_purchase_limit=30000),
        row(t.LIMITS, "over", single_transaction_limit="5000.01"),
    ]
    accounts = [
        row(t.ACCOUNTS, "equal"),
        row(t.ACCOUNTS, "over", available_balance="0.01"),
    ]
    violations_df = check_cross_column_rules(
        spark, write_export(tmp_path, card_limits=limits, card_accounts=accounts)
    )
    assert columns(violations_df, "card_id", "rule_name", "right_value") == [
        ("over", "AVAILABLE_OVER_LIMIT", 0),
        ("over", "SINGLE_OVER_DAILY", 5000),
    ]


def test_range_bounds_are_inclusive(spark, tmp_path):
    customers = [
        row(t.CUSTOMERS, str(score), credit_score=score)
        for score in (-1, 0, 1000, 1001, None)
    ]
    cards = [
        card("edge", expiry_month=12, expiry_year=2020),
        card("both", expiry_month=13, expiry_year=2019),
    ]
    violations_df = check_ranges(
        spark, write_export(tmp_path, customers=customers, cards=cards)
    )
    assert columns(violations_df, "column_name", "bad_value", by=["bad_value"]) == [
        ("credit_score", -1),
        ("expiry_month", 13),
        ("credit_score", 1001),
        ("expiry_year", 2019),
    ]


def test_fx_conversion_rounds_half_away_from_zero_with_one_cent_tolerance(
    spark, tmp_path
):
    usd_fields = {"original_currency": "USD", "exchange_rate": "5.005"}
    ledger = [
        entry("a", amount="5.02", original_amount=1, **usd_fields),
        entry("b", amount="4.99", original_amount=1, **usd_fields),
        entry("c", amount="-5.01", original_amount=-1, **usd_fields),
        entry("d", is_international=True),
        entry("domestic"),
    ]
    result_df = check_fx_conversion(
        spark, write_export(tmp_path, card_transactions=ledger)
    )
    assert columns(result_df, "difference", "verdict") == [
        (Decimal("0.01"), "OK"),
        (Decimal("-0.02"), "MISMATCH"),
        (0, "OK"),
        (None, "INCOMPLETE"),
    ]


def test_status_history_reports_multiple_violations_per_row(spark, tmp_path):
    transitions = [
        ("N/A", "PENDING_ACTIVATION"),
        ("PENDING_ACTIVATION", "ACTIVE"),
        ("CANCELLED", "LOST"),
    ]
    history = [
        move(history_id, 0, new) | {"previous_status": old}
        for history_id, (old, new) in enumerate(transitions)
    ]
    input_dir = write_export(
        tmp_path, cards=[card(), card("silent")], card_status_history=history
    )
    assert columns(check_status_history(spark, input_dir), "*", by=["problem"]) == [
        ("card", 2, "BROKEN_CHAIN", "ACTIVE", "CANCELLED"),
        ("card", 2, "ILLEGAL_MOVE", None, "LOST"),
        ("silent", None, "NO_HISTORY", None, "ACTIVE"),
        ("card", 2, "STATUS_MISMATCH", "LOST", "ACTIVE"),
    ]


def test_reconciliation_counts_only_open_holds_and_computes_available_gap_only_for_credit(
    spark, tmp_path
):
    accounts = [
        row(
            t.ACCOUNTS,
            "a",
            account_id="credit",
            credit_limit=100,
            balance=30,
            pending_amount=6,
            available_balance=65,
        ),
        row(t.ACCOUNTS, "b", account_id="debit", available_balance=500),
    ]
    ledger = [
        entry(transaction_id, account_id="credit", status=status, amount=amount)
        for transaction_id, (status, amount) in enumerate(
            [("AUTHORIZED", 10), ("AUTHORIZED", -4), ("POSTED", 30)]
        )
    ]
    result_df = reconcile_accounts(
        spark, write_export(tmp_path, card_accounts=accounts, card_transactions=ledger)
    )
    assert columns(
        result_df, "hold_count", "pending_gap", "available_gap", "reconciled"
    ) == [
        (2, 0, 1, False),
        (0, 0, None, True),
    ]

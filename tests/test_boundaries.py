"""Boundary tests for reports and risk signals, with hand-computed results. All cards and merchants are synthetic."""

from datetime import timedelta
from decimal import Decimal

from cardmill.model import tables as t
from cardmill.reports.cards import status_change_report
from cardmill.reports.payments import (
    dispute_case_files,
    match_refunds,
    merchant_dispute_rates,
)
from cardmill.reports.receivables import age_receivables
from cardmill.reports.spending import recurring_charges
from cardmill.risk.patterns import duplicate_charges, velocity_alerts
from tests.support.rows import row, write_export
from tests.test_worked_examples import CREDIT, NOON, card, columns

SECONDS_PER_DAY = 86400


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def entry(txn_id, seconds=0, **values):
    defaults = {
        "card_id": "card",
        "merchant_id": "shop",
        "transaction_type": "PURCHASE",
        "status": "POSTED",
        "amount": 10,
    }
    return row(
        t.TRANSACTIONS, str(txn_id), authorized_at=at(seconds), **defaults | values
    )


def move(history_id, seconds, status, card_id="card"):
    return row(
        t.STATUS_HISTORY,
        history_id,
        card_id=card_id,
        new_status=status,
        changed_at=at(seconds),
    )


def test_flags_duplicate_charges_within_120_seconds(spark, tmp_path):
    transactions = [
        entry("a"),
        entry("b"),
        entry("c", 120),
        entry("d", 240.000001),
        entry("e", 241, amount="10.01"),
    ]
    result_df = duplicate_charges(
        spark, write_export(tmp_path, card_transactions=transactions)
    )
    assert columns(result_df, "transaction_id", "previous_transaction_id") == [
        ("b", "a"),
        ("c", "b"),
    ]


def test_velocity_alert_requires_five_attempts_at_most_300_seconds_apart(
    spark, tmp_path
):
    offsets = [0, 0, 300, 600, 900, 1200.000001, 1201, 1202, 1203]
    transactions = [entry(*pair) for pair in enumerate(offsets)]
    result_df = velocity_alerts(
        spark, write_export(tmp_path, card_transactions=transactions)
    )
    assert columns(result_df, "burst_start", "burst_end", "attempt_count") == [
        (at(0), at(900), 5)
    ]


def test_recurring_charges_require_intervals_of_27_to_34_days(spark, tmp_path):
    days = {
        "edges": [0, 0, 27, 61],
        "early": [0, 26, 56],
        "late": [0, 30, 65],
        "two dates": [0, 0, 30],
    }
    transactions = [
        entry((merchant, n), day * SECONDS_PER_DAY, merchant_id=merchant)
        for merchant in days
        for n, day in enumerate(days[merchant])
    ]
    result_df = recurring_charges(
        spark, write_export(tmp_path, card_transactions=transactions)
    )
    assert columns(result_df, "merchant_id", "charge_count") == [("edges", 3)]


def test_matches_refunds_up_to_purchase_amount(spark, tmp_path):
    refund = {"transaction_type": "REFUND"}
    transactions = [
        entry("p1", amount=99),
        entry("p2"),
        entry("r1", -0.000001, **refund),
        entry("r2", 0, amount=-4, **refund),
        entry("r3", 1, amount=6, **refund),
        entry("r4", 1, amount="0.01", **refund),
    ]
    input_dir = write_export(
        tmp_path,
        card_transactions=[txn | {"authorization_code": "A"} for txn in transactions],
    )
    assert columns(
        match_refunds(spark, input_dir), "purchase_id", "returned_to_date", "verdict"
    ) == [
        (None, None, "UNMATCHED"),
        ("p2", 4, "MATCHED"),
        ("p2", 10, "MATCHED"),
        ("p2", Decimal("10.01"), "EXCESS"),
    ]


def test_dispute_rank_requires_twenty_purchases_and_allows_ties(spark, tmp_path):
    counts = {"a": (20, 2), "b": (40, 4), "c": (20, 1), "d": (19, 19)}
    transactions = [
        entry(
            (merchant, n),
            merchant_id=merchant,
            status="DISPUTED" if n < disputes else "POSTED",
        )
        for merchant, (purchases, disputes) in counts.items()
        for n in range(purchases)
    ]
    result_df = merchant_dispute_rates(
        spark, write_export(tmp_path, card_transactions=transactions)
    )
    assert columns(result_df, "dispute_rank") == [(1,), (1,), (3,), (None,)]


def test_status_change_at_dispute_timestamp_sets_as_of_status_not_reported_status(
    spark, tmp_path
):
    transactions = [
        entry("before", -1),
        entry("same"),
        entry("x", status="DISPUTED"),
        entry("y", status="DISPUTED"),
    ]
    history = [move(1, 0, "ACTIVE"), move(2, 0, "LOST"), move(3, 0.000001, "STOLEN")]
    result_df = dispute_case_files(
        spark,
        write_export(
            tmp_path, card_transactions=transactions, card_status_history=history
        ),
    )
    actual = columns(
        result_df,
        "status_then",
        "reported_status",
        "earlier_purchases",
        "earlier_disputes",
    )
    assert actual == [("LOST", "STOLEN", 1, 0)] * 2


def test_median_averages_middle_values_for_even_count(spark, tmp_path):
    history = [move(0, 0, "ACTIVE", "never ended")]
    for hours in (1, 2, 5, 40):
        history += [
            move(hours, 0, "ACTIVE", str(hours)),
            move(100 + hours, 3600 * hours, "LOST", str(hours)),
        ]
    report_df = status_change_report(
        spark, write_export(tmp_path, card_status_history=history)
    )
    metrics = columns(
        report_df, "move_count", "ended_count", "median_hours", by=["new_status"]
    )
    assert metrics == [(5, 4, 3.5), (4, 0, None)]


def test_allocates_credits_fifo_and_ages_unpaid_charges(spark, tmp_path):
    payments = [(1, 15, at(-5)), (2, 5, at(9))]
    repayments = [
        row(t.REPAYMENTS, n, card_id="card", amount=amount, paid_at=paid_at)
        for n, amount, paid_at in payments
    ]
    transactions = [
        entry("a", 0),
        entry("b", 1),
        entry("c", 2),
        entry("d", 3),
        entry("refund", 20, amount=-4),
    ]
    input_dir = write_export(
        tmp_path,
        cards=[card()],
        card_types=[CREDIT],
        card_transactions=transactions,
        account_repayments=repayments,
    )
    actual = columns(
        age_receivables(spark, input_dir), "unpaid_amount", "paid_off_at", "age_days"
    )
    assert actual == [(0, at(0), None), (0, at(9), None), (6, None, 16), (10, None, 16)]

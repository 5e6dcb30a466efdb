"""Tests for the reads and joins of the month-end jobs. All customer and card data is synthetic."""

from datetime import date, datetime

import pytest

from cardmill.model import tables as t
from cardmill.plans import settlement
from cardmill.plans.accounts import DEFAULT_BILLING_TERMS, release_stale_holds
from cardmill.plans.lifecycle import expire_cards
from cardmill.processing import billing
from cardmill.processing.exchange import forward_fill_daily_rates
from cardmill.sources.dataset import Dataset
from tests.support.rows import row, write_export
from tests.test_settlement import CUSTOMER_WITH_INCOME, hold, payment
from tests.test_worked_examples import CREDIT, NOON, card, columns


def run_clearing(spark, tmp_path, ledger, requests):
    folder = write_export(
        tmp_path / "in",
        cards=[card()],
        card_transactions=ledger,
        transaction_requests=requests,
        card_accounts=[
            row(
                t.ACCOUNTS,
                "card",
                credit_limit=1000,
                available_balance=900,
                pending_amount=100,
            )
        ],
        card_limits=[row(t.LIMITS, "card", daily_purchase_limit=200)],
    )
    settlement.clear_holds(spark, folder, tmp_path / "out")
    return columns(
        Dataset.open(spark, tmp_path / "out")[t.TRANSACTIONS],
        "amount",
        "status",
        by=["amount"],
    )


def test_settled_rows_count_as_spend_but_skip_clearing_join(
    spark, tmp_path, monkeypatch
):
    clear_ledger = settlement.clear_ledger
    joined_row_counts = []

    def spy_clear_ledger(ledger, clearings):
        joined_row_counts.append(ledger.count())
        return clear_ledger(ledger, clearings)

    monkeypatch.setattr(settlement, "clear_ledger", spy_clear_ledger)
    posted = [
        hold("today", 150, None, NOON),
        *(hold(f"old {n}", 5, None) for n in range(20)),
    ]
    ledger = [
        hold("open", 100, "a"),
        *(entry | {"status": "POSTED"} for entry in posted),
    ]
    cleared = run_clearing(
        spark,
        tmp_path,
        ledger,
        [payment(1, 1, "a", 110, "POSTED"), payment(2, 2, "b", 60)],
    )
    assert cleared == [(5, "POSTED")] * 20 + [
        (60, "DECLINED"),
        (110, "POSTED"),
        (150, "POSTED"),
    ]
    assert joined_row_counts == [2]


def test_clearing_keeps_rows_with_nulls_and_updates_all_rows_with_duplicate_id(
    spark, tmp_path
):
    ledger = [
        hold("twice", 100, "a"),
        hold("twice", 100, "a"),
        hold("twice", 9, None) | {"status": "DECLINED"},
        hold(None, 1, None),
        hold("no status", 2, "a") | {"status": None},
        hold("no time", 3, None, None) | {"status": "POSTED"},
        hold("no card", 4, "a") | {"card_id": None},
    ]
    assert run_clearing(
        spark, tmp_path, ledger, [payment(1, 1, "a", 110, "POSTED")]
    ) == [
        (1, "AUTHORIZED"),
        (2, None),
        (3, "POSTED"),
        (4, "AUTHORIZED"),
        *[(110, "POSTED")] * 3,
    ]


def test_clearing_an_empty_ledger_leaves_it_empty(spark, tmp_path):
    assert run_clearing(spark, tmp_path, [], []) == []


@pytest.fixture
def folder(tmp_path):
    return write_export(
        tmp_path,
        customers=[CUSTOMER_WITH_INCOME],
        card_types=[CREDIT],
        cards=[card(expiry_year=2024, expiry_month=2)],
        card_accounts=[row(t.ACCOUNTS, "card", pending_amount=40)],
        card_transactions=[hold("stale", 40, "a", datetime(2023, 12, 1))],
    )


@pytest.mark.parametrize("job", [expire_cards, release_stale_holds])
def test_result_is_not_recomputed_from_source_tables(spark, folder, job):
    result = job(spark, folder)
    assert result.count() == 1
    assert result.inputFiles() == []


def test_billing_and_limits_do_not_recompute_credit_accounts_join(spark, folder):
    source = Dataset.open(spark, folder)
    closing_date = date(2024, 1, 31)
    credit_accounts = billing.get_credit_accounts(
        source[t.ACCOUNTS], source[t.CARDS], source[t.CARD_TYPES]
    )
    daily_payments = billing.aggregate_daily_payments(
        source[t.ACCOUNTS], source[t.REPAYMENTS]
    )
    for result in (
        billing.close_cycles(
            credit_accounts,
            source[t.TRANSACTIONS],
            daily_payments,
            closing_date,
            DEFAULT_BILLING_TERMS,
        ),
        billing.propose_credit_limits(
            credit_accounts,
            source[t.CUSTOMERS],
            forward_fill_daily_rates(
                source[t.EXCHANGE_RATES], closing_date, closing_date
            ),
        ),
    ):
        assert result.count() == 1
        assert not any(path.endswith("/cards.parquet") for path in result.inputFiles())

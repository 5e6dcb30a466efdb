"""Hand-calculated tests for clearing, repayments, billing and default designs. All customers and cards are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from cardmill.model import tables as t
from cardmill.model.feeds import PAYMENT_REQUESTS, ROW_CHANGES
from cardmill.plans.accounts import close_billing_cycle, derive_credit_limits
from cardmill.plans.designs import update_templates
from cardmill.plans.issuance import assign_default_designs
from cardmill.plans.merges import merge_template_changes
from cardmill.plans.settlement import clear_holds, run_month_end
from cardmill.sources.dataset import Dataset
from tests.support.compare import assert_same_tables
from tests.support.rows import row, write_export
from tests.test_worked_examples import CREDIT, CUSTOMER, NOON, card, columns, issue

CUSTOMER_WITH_INCOME = CUSTOMER | {"income_range": "3K_5K", "credit_score": 600}


def hold(transaction_id, amount, auth_code, authorized_at=NOON - timedelta(2)):
    fields = {
        "card_id": "card",
        "transaction_type": "PURCHASE",
        "authorization_code": auth_code,
        "amount": amount,
    }
    return row(
        t.TRANSACTIONS,
        transaction_id,
        authorized_at=authorized_at,
        created_at=authorized_at,
        **fields
    )


def payment(request_id, offset_minutes, auth_code, amount, status=None):
    fields = {
        "card_id": "card",
        "authorization_code": auth_code,
        "amount": amount,
        "status": status,
    }
    return row(
        PAYMENT_REQUESTS,
        request_id,
        requested_at=NOON + timedelta(minutes=offset_minutes),
        **fields
    )


def test_each_hold_is_cleared_once(spark, tmp_path):
    requests = [
        payment(1, 0, "a", 0, "POSTED"),
        payment(2, 1, "a", 120, "POSTED"),
        payment(3, 2, "a", None, "REVERSED"),
        payment(4, 3, "b", 30, "POSTED"),
        payment(5, 4, "b", None, "REVERSED"),
        payment(6, 4, "b", 30),
        payment(7, 5, None, 10, "POSTED"),
        payment(2, 1, "a", 120, "POSTED"),
    ]
    folder = write_export(
        tmp_path / "in",
        cards=[card()],
        card_transactions=[hold("t1", 70, "a"), hold("t2", 100, "a")],
        card_accounts=[
            row(
                t.ACCOUNTS,
                "card",
                credit_limit=1000,
                available_balance=830,
                pending_amount=170,
            )
        ],
        transaction_requests=requests,
    )
    cleared = clear_holds(spark, folder, tmp_path / "out")
    assert columns(cleared, "outcome", "released_amount", "posted_amount") == [
        ("INVALID", 0, 0),
        ("POSTED", 100, 120),
        ("DUPLICATE", 0, 0),
        ("UNMATCHED", 0, 0),
        ("REVERSED", 30, 0),
        ("UNMATCHED", 0, 0),
    ]
    assert set(columns(cleared, "balance", "pending_amount", "available_balance")) == {
        (120, 70, 810)
    }
    ledger = Dataset.open(spark, tmp_path / "out")[t.TRANSACTIONS]
    assert columns(
        ledger, "amount", "status", "posted_at", "reversed_at", by=["amount"]
    ) == [
        (30, "REVERSED", None, requests[4]["requested_at"]),
        (70, "AUTHORIZED", None, None),
        (120, "POSTED", requests[1]["requested_at"], None),
    ]


def test_month_end_updates_account_and_is_idempotent(spark, tmp_path):
    account = row(
        t.ACCOUNTS,
        "card",
        credit_limit=2000,
        balance=500,
        pending_amount=140,
        available_balance=1360,
        statement_balance=500,
        last_statement_date=date(2023, 12, 31),
        due_date=date(2024, 1, 21),
    )
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    december = datetime(2023, 12, 1)
    write_export(
        input_dir,
        customers=[CUSTOMER_WITH_INCOME],
        card_types=[CREDIT],
        card_accounts=[account],
        cards=[card(issued_at=datetime(2022, 1, 10), expiry_year=2024, expiry_month=2)],
        card_transactions=[
            hold("cleared", 100, "a", december),
            hold("stale", 40, "b", december),
        ],
        transaction_requests=[payment(1, 0, "a", 110, "POSTED")],
        account_repayments=[
            row(t.REPAYMENTS, n, card_id="card", amount=100, paid_at=NOON)
            for n in (1, 2)
        ],
    )
    # 300 is ten days overdue. The card has just expired, so no fee is charged and its limit drops to the amount in use.
    statement = (422, Decimal("73.50"), date(2024, 2, 20), date(2024, 1, 31))
    expected = [("card", "EXPIRED", 422, 422, 0, 0, *statement, NOON, 100)]
    assert (
        list(map(tuple, run_month_end(spark, input_dir, output_dir).collect()))
        == expected
    )
    first_snapshot = Dataset.open(spark, output_dir)
    assert (
        list(map(tuple, run_month_end(spark, output_dir, output_dir).collect()))
        == expected
    )
    assert_same_tables(
        Dataset.open(spark, output_dir), first_snapshot, *first_snapshot.listings
    )


def test_payment_counts_in_one_cycle_and_interest_accrues_until_paid(spark, tmp_path):
    statement = {
        "statement_balance": 1000,
        "last_statement_date": date(2023, 12, 31),
        "due_date": date(2024, 1, 10),
    }
    folder = write_export(
        tmp_path / "in",
        card_types=[CREDIT | {"annual_fee": Decimal(0)}],
        cards=[card("closing day"), card("late")],
        card_accounts=[
            row(
                t.ACCOUNTS,
                "closing day",
                last_payment_date=datetime(2024, 1, 31),
                last_payment_amount=400,
                **statement
            ),
            row(
                t.ACCOUNTS,
                "late",
                last_payment_date=datetime(2024, 1, 30),
                last_payment_amount=1000,
                **statement
            ),
        ],
    )
    amount_columns = ["paid_amount", "interest", "statement_balance"]
    assert columns(
        close_billing_cycle(spark, folder, tmp_path / "out"), *amount_columns
    ) == [(400, 84, 684), (1000, 80, 80)]
    february_cycle = close_billing_cycle(
        spark, tmp_path / "out", closing_date=date(2024, 2, 20)
    )
    assert columns(february_cycle, *amount_columns) == [(0, 0, 684), (0, 0, 80)]


def test_unusable_cards_get_zero_limit_and_foreign_currency_debt_reduces_limit(
    spark, tmp_path
):
    statuses = ["ACTIVE", "BLOCKED_FRAUD", "LOST", "STOLEN"]
    folder = write_export(
        tmp_path,
        customers=[CUSTOMER_WITH_INCOME],
        card_types=[CREDIT],
        cards=[card("usd"), *(card(s, status=s) for s in statuses)],
        card_accounts=[
            row(t.ACCOUNTS, "usd", currency="USD", balance=200),
            *(row(t.ACCOUNTS, s) for s in statuses),
        ],
        exchange_rates=[row(t.EXCHANGE_RATES, 1, currency="USD", brl_per_unit=5)],
    )
    assert columns(derive_credit_limits(spark, folder), "credit_limit") == [
        (5000,),
        (0,),
        (0,),
        (0,),
        (0,),
    ]


def test_default_design_is_assigned_once_to_cards_without_design(spark, tmp_path):
    default_templates = [
        row(t.TEMPLATES, name, is_default=True, version=n)
        for name, n in (("a", 1), ("b", 2), ("c", 2))
    ]
    folder = write_export(
        tmp_path / "in",
        customers=[CUSTOMER],
        card_types=[CREDIT],
        card_requests=[issue(1), issue(2, template_id="a")],
        design_templates=[
            *default_templates,
            row(t.TEMPLATES, "withdrawn", is_default=True, is_active=False, version=9),
        ],
        cards=[card("bare"), card("closed", status="EXPIRED"), card("styled")],
        card_designs=[row(t.DESIGNS, "old", card_id="styled", is_current=False)],
    )
    assigned = assign_default_designs(spark, folder, tmp_path / "out")
    assert columns(
        assigned,
        "stored_card_id",
        "request_id",
        "outcome",
        "template_id",
        "assigned_at",
    ) == [
        (None, 1, "ASSIGNED", "b", issue(1)["requested_at"]),
        ("bare", None, "ASSIGNED", "b", datetime(2024, 2, 1)),
        ("closed", None, "CARD_CLOSED", None, None),
    ]
    published = Dataset.open(spark, tmp_path / "out")
    assert (
        published[t.CARDS].join(published[t.DESIGNS], ["card_id", "design_id"]).count()
        == 3
    )
    assert published[t.CARDS].count() == 5 and published[t.AUDIT_LOG].count() == 8
    assert columns(assign_default_designs(spark, tmp_path / "out"), "outcome") == [
        ("CARD_CLOSED",)
    ]


def test_update_to_template_with_pending_insert_is_not_lost(spark, tmp_path):
    common_fields = {"changed_at": NOON, "table_name": "design_templates"}
    insert_payload = (
        '{"template_name": "art", "display_name": "old", "base_image_url": "x"}'
    )
    changes = [
        ("a", "INSERT", insert_payload),
        ("a", "UPDATE", '{"display_name": "new"}'),
        ("same name", "INSERT", insert_payload),
    ]
    feed = [
        row(ROW_CHANGES, n, record_id=r, operation=o, payload=p, **common_fields)
        for n, (r, o, p) in enumerate(changes)
    ]
    update_templates(
        spark, write_export(tmp_path / "in", row_changes=feed), tmp_path / "out"
    )
    assert columns(
        merge_template_changes(spark, tmp_path / "out"), "template_id", "display_name"
    ) == [("a", "new")]

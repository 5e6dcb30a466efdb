"""Small scenarios with hand-computed expected results. All customer and card data is synthetic."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest

from cardmill.model import codes
from cardmill.model import tables as t
from cardmill.model.feeds import PAYMENT_REQUESTS, ROW_CHANGES, SERVICE_REQUESTS
from cardmill.plans.accounts import close_billing_cycle, derive_credit_limits
from cardmill.plans.backlog import run_request_batch
from cardmill.plans.changes import screen_row_changes
from cardmill.plans.designs import assign_card_designs
from cardmill.plans.issuance import issuance_audit_trail, issue_cards
from cardmill.plans.lifecycle import update_card_status
from cardmill.plans.payments import process_transactions
from cardmill.processing.audit import audit_bulk_write
from cardmill.processing.deletion import evaluate_deletes
from cardmill.quality.constraints import check_stored_columns
from cardmill.reports.cards import active_cards
from cardmill.reports.catalogs import design_catalog
from cardmill.sources.catalog import build_starter_catalog
from cardmill.sources.dataset import Dataset
from tests.support.rows import row, write_export, write_feed

NOON = datetime(2024, 1, 16, 12)
CREDIT = row(t.CARD_TYPES, 1, annual_fee=120)
PREPAID = row(t.CARD_TYPES, 2, product_class="PREPAID")
CUSTOMER = row(t.CUSTOMERS, "ana", kyc_status="APPROVED")


def card(card_id="card", **values):
    return row(t.CARDS, card_id, **{"customer_id": "ana", "status": "ACTIVE"} | values)


def service(number, kind, **overrides):
    return row(
        SERVICE_REQUESTS,
        number,
        requested_at=NOON + timedelta(minutes=number),
        request_kind=kind,
        **overrides,
    )


def issue(number, **overrides):
    defaults = {
        "card_holder_name": "ANA",
        "masked_pan": "4000 **** **** 0002",
        "expiry_month": 1,
        "expiry_year": 2030,
    }
    return service(
        number,
        "ISSUE",
        **{"customer_id": "ana", "card_type_id": 1} | defaults | overrides,
    )


def columns(df, *column_names, by=None):
    return [
        tuple(values)
        for values in df.orderBy(*(by or df.columns[:1]))
        .select(*column_names)
        .collect()
    ]


def test_payment_sequence_enforces_limits_and_updates_balances(spark, tmp_path):
    steps = [
        (0, "5000.01", {}, "DECLINED", "EXCEEDS_SINGLE_TRANSACTION_LIMIT"),
        (0, "3000.01", {"is_online": True}, "DECLINED", "EXCEEDS_ONLINE_LIMIT"),
        (0, 3000, {"is_online": True}, "AUTHORIZED", None),
        (0, "3000.01", {"is_online": True}, "DECLINED", "EXCEEDS_DAILY_LIMIT"),
        (0, 2000, {}, "AUTHORIZED", None),
        (0, 600, {"transaction_type": "CASH_ADVANCE"}, "AUTHORIZED", None),
        (1, "400.01", {}, "DECLINED", "INSUFFICIENT_FUNDS"),
        (1, 3000, {"status": "POSTED"}, "POSTED", None),
        (1, 2000, {"status": "REVERSED"}, "REVERSED", None),
        (1, -100, {"status": "POSTED", "transaction_type": "REFUND"}, "POSTED", None),
        (1, 0, {}, "REJECTED", "AMOUNT_NOT_POSITIVE"),
        (
            1,
            "5000.01",
            {"status": "POSTED"},
            "REJECTED",
            "EXCEEDS_SINGLE_TRANSACTION_LIMIT",
        ),
        (
            1,
            -9000,
            {"status": "POSTED", "transaction_type": "REFUND"},
            "REJECTED",
            "ACCOUNT_RULE",
        ),
        (1, 5, {"status": "DECLINED"}, "DECLINED", None),
    ]
    input_dir = write_export(
        tmp_path / "in",
        cards=[card()],
        card_accounts=[
            row(t.ACCOUNTS, "card", credit_limit=6000, available_balance=6000)
        ],
        card_limits=[row(t.LIMITS, "card")],
        transaction_requests=[
            row(
                PAYMENT_REQUESTS,
                n,
                requested_at=NOON + timedelta(day),
                card_id="card",
                amount=amount,
                **overrides,
            )
            for n, (day, amount, overrides, *_) in enumerate(steps)
        ],
    )
    outcomes_df = process_transactions(spark, input_dir, tmp_path / "out")
    assert columns(outcomes_df, "outcome", "reason") == [step[3:] for step in steps]

    published = Dataset.open(spark, tmp_path / "out")
    assert columns(
        published[t.ACCOUNTS], "available_balance", "pending_amount", "balance"
    ) == [(-2500, 5600, 2900)]
    assert published[t.TRANSACTIONS].count() == 11
    rejected = columns(
        published.read("payment_outcomes").dropna(subset="rejected_request"),
        "rejected_request",
    )
    assert [json.loads(request)["amount"] for (request,) in rejected] == [
        0,
        5000.01,
        -9000,
    ]


def test_very_large_posted_amounts_do_not_overflow(spark, tmp_path):
    fee = {
        "card_id": "card",
        "amount": "9999999999999.99",
        "transaction_type": "FEE",
        "status": "POSTED",
    }
    requests = [row(PAYMENT_REQUESTS, n, requested_at=NOON, **fee) for n in range(3)]
    input_dir = write_export(
        tmp_path / "in",
        cards=[card()],
        card_accounts=[row(t.ACCOUNTS, "card")],
        transaction_requests=requests,
    )
    process_transactions(spark, input_dir, tmp_path / "out")
    assert columns(Dataset.open(spark, tmp_path / "out")[t.ACCOUNTS], "balance") == [
        (Decimal("29999999999999.97"),)
    ]


def test_outcome_counts_for_all_status_transitions(spark, tmp_path):
    transitions = list(enumerate(product(codes.CARD_STATUSES, repeat=2)))
    input_dir = write_export(
        tmp_path,
        cards=[card(f"c{n}", status=current) for n, (current, _) in transitions],
        card_requests=[
            service(n, "STATUS", card_id=f"c{n}", new_status=target)
            for n, (_, target) in transitions
        ],
    )
    outcome_counts = Counter(
        outcome
        for (outcome,) in columns(update_card_status(spark, input_dir), "outcome")
    )
    assert outcome_counts == {"APPLIED": 13, "NO_CHANGE": 8, "REJECTED": 43}


def test_card_lifecycle_from_activation_to_cancellation(spark, tmp_path):
    target_statuses = ["CANCELLED", "ACTIVE", "ACTIVE", "LOST", "ACTIVE", "CANCELLED"]
    requests = [
        service(
            n,
            "STATUS",
            card_id="card",
            new_status=status,
            reason="left on a bus" if status == "LOST" else None,
        )
        for n, status in enumerate(target_statuses)
    ]
    input_dir = write_export(
        tmp_path / "in",
        cards=[card(status="PENDING_ACTIVATION")],
        card_requests=requests,
    )
    outcomes = [
        outcome
        for (outcome,) in columns(
            update_card_status(spark, input_dir, tmp_path / "out"), "outcome"
        )
    ]
    assert outcomes == [
        "REJECTED",
        "APPLIED",
        "NO_CHANGE",
        "APPLIED",
        "REJECTED",
        "APPLIED",
    ]

    published = Dataset.open(spark, tmp_path / "out")
    lifecycle_values = columns(
        published[t.CARDS], "activated_at", "cancelled_at", "cancellation_reason"
    )
    assert lifecycle_values == [
        (requests[1]["requested_at"], requests[5]["requested_at"], None)
    ]
    history = columns(published[t.STATUS_HISTORY], "history_id", "new_status")
    assert history == [(1, "ACTIVE"), (2, "LOST"), (3, "CANCELLED")]


def test_issuance_with_template_logs_three_audit_entries(spark, tmp_path):
    input_dir = write_export(
        tmp_path / "in",
        customers=[CUSTOMER],
        card_types=[CREDIT],
        design_templates=[row(t.TEMPLATES, "art")],
        card_requests=[
            issue(1, template_id="art", issued_by="desk"),
            issue(2),
            issue(2),
            issue(3, expiry_month=13),
        ],
    )
    audit_rows = (
        issuance_audit_trail(spark, input_dir, tmp_path / "out")
        .orderBy("request_id", "step")
        .collect()
    )
    assert [(*entry[:5], entry.changed_by) for entry in audit_rows] == [
        (1, 1, "card", "cards", "INSERT", "system"),
        (1, 2, "design", "card_designs", "INSERT", "system"),
        (1, 3, "card", "cards", "UPDATE", "system"),
        (2, 1, "card", "cards", "INSERT", "system"),
    ]
    inserted_card, design, updated_card, _ = (
        json.loads(entry.new_values) for entry in audit_rows
    )
    assert [entry.old_values for entry in audit_rows] == [
        None,
        None,
        audit_rows[0].new_values,
        None,
    ]
    assert "design_id" not in inserted_card and updated_card == inserted_card | {
        "design_id": audit_rows[1].record_id
    }
    assert design["card_id"] == audit_rows[0].record_id and "approved_at" not in design

    published = Dataset.open(spark, tmp_path / "out")
    assert [
        published[table].count()
        for table in (t.ACCOUNTS, t.LIMITS, t.STATUS_HISTORY, t.DESIGNS)
    ] == [2, 2, 2, 1]
    card_design_pairs = set(columns(published[t.CARDS], "card_id", "design_id"))
    assert card_design_pairs == {
        (audit_rows[0].record_id, audit_rows[1].record_id),
        (audit_rows[3].record_id, None),
    }


def test_prepaid_card_without_credit_limit_has_zero_available_balance(spark, tmp_path):
    input_dir = tmp_path / "stored"
    out_dir = tmp_path / "out"
    request = issue(1, card_type_id=2, initial_balance=100)
    write_export(
        input_dir, customers=[CUSTOMER], card_types=[PREPAID], card_requests=[request]
    )
    card_id = issue_cards(spark, input_dir, out_dir).first().card_id
    write_feed(
        tmp_path / "next",
        SERVICE_REQUESTS,
        [service(2, "STATUS", card_id=card_id, new_status="ACTIVE")],
    )
    purchase = row(
        PAYMENT_REQUESTS, 1, requested_at=NOON + timedelta(1), card_id=card_id, amount=1
    )
    counts_df = run_request_batch(
        spark,
        [out_dir, write_feed(tmp_path / "next", PAYMENT_REQUESTS, [purchase])],
        out_dir,
    )
    assert sorted(counts_df.collect()) == [
        ("PAYMENT", "DECLINED", "INSUFFICIENT_FUNDS", 1),
        ("STATUS", "APPLIED", "NONE", 1),
    ]
    assert columns(
        Dataset.open(spark, out_dir)[t.ACCOUNTS], "balance", "available_balance"
    ) == [(100, 0)]


def test_card_shows_no_template_while_new_design_is_pending(spark, tmp_path):
    input_dir = write_export(
        tmp_path / "in",
        cards=[card()],
        card_types=[CREDIT],
        card_accounts=[row(t.ACCOUNTS, "card")],
        design_templates=[row(t.TEMPLATES, "art", display_name="Art")],
        card_designs=[
            row(
                t.DESIGNS,
                "old",
                card_id="card",
                template_id="art",
                approval_status="APPROVED",
            )
        ],
        card_requests=[
            service(n, "DESIGN", card_id="card", template_id="art") for n in (1, 2)
        ],
    )
    (first_id,), (second_id,) = columns(
        assign_card_designs(spark, input_dir, tmp_path / "out", actor="app"),
        "design_id",
    )
    assert columns(active_cards(spark, input_dir), "template_name") == [("Art",)]
    assert columns(active_cards(spark, tmp_path / "out"), "template_name") == [(None,)]
    audit_df = Dataset.open(spark, tmp_path / "out")[t.AUDIT_LOG]
    assert columns(
        audit_df,
        "request_id",
        "operation",
        "record_id",
        "changed_columns",
        "changed_by",
    ) == [
        (1, "UPDATE", "old", "is_current,replaced_at", "app"),
        (1, "INSERT", first_id, None, "app"),
        (2, "UPDATE", first_id, "is_current,replaced_at", "app"),
        (2, "INSERT", second_id, None, "app"),
    ]


def test_design_catalog_reports_asset_counts_with_and_without_join_fanout(
    spark, tmp_path
):
    assets = [row(t.ASSETS, f"a{n}", is_print_ready=n < 2) for n in range(3)]
    designs = [
        row(
            t.DESIGNS,
            d,
            template_id="art",
            is_current=d == "a",
            approval_status="APPROVED",
        )
        for d in "ab"
    ]
    templates = [row(t.TEMPLATES, "art", assets=assets), row(t.TEMPLATES, "blank")]
    catalog_df = design_catalog(
        spark, write_export(tmp_path, design_templates=templates, card_designs=designs)
    )
    count_cols = [
        "total_assets",
        "print_ready_assets",
        "asset_count",
        "ready_asset_count",
        "cards_currently_using",
    ]
    assert columns(catalog_df, *count_cols, "is_fully_print_ready") == [
        (6, 4, 3, 2, 1, False),
        (0, 0, 0, 0, 0, None),
    ]


def test_payload_validation_error_codes(spark, tmp_path):
    # The payloads are deliberately corrupted.
    errors = {
        '{"phone": null, "credit_score": 7e2}': None,
        '{"status": "nonsense", "status": "ACTIVE"}': None,
        '{"Status": 1, "customer_id": null, "addresses": 5}': None,
        '{"gender": "\\u004d", "credit_score": 1000.0}': None,
        "{} and more": "BAD_PAYLOAD",
        '{"phone":"1"},null] junk': "BAD_PAYLOAD",
        '{"phone":"1"},{}] junk': "BAD_PAYLOAD",
        '{"credit_score": "700", "email": null}': "BAD_PAYLOAD",
        '{"date_of_birth": "2023-02-29"}': "BAD_PAYLOAD",
        '{"updated_at": "2024-01-31T24:00:00"}': "BAD_PAYLOAD",
        '{"updated_at": "2024-01-31T23:59:59\\n"}': "BAD_PAYLOAD",
        '{"email": null, "gender": "MM"}': "REQUIRED",
        '{"gender": "MM"}': "TOO_WIDE",
        '{"credit_score": 700.5}': "TOO_WIDE",
        '{"credit_score": 32768}': "TOO_WIDE",
        '{"credit_score": 1e-400}': "TOO_WIDE",
        '{"credit_score": 1e-999999999}': "TOO_WIDE",
        f'{{"credit_score": {"9" * 3000}}}': "TOO_WIDE",
        f'{{"credit_score": 700.{"0" * 50}1}}': "TOO_WIDE",
        '{"credit_score": 32767}': "NOT_ALLOWED",
        '{"gender": "m"}': "NOT_ALLOWED",
    }
    update = {
        "changed_at": NOON,
        "table_name": "customers",
        "operation": "UPDATE",
        "record_id": "ana",
    }
    feed = write_feed(
        tmp_path,
        ROW_CHANGES,
        [row(ROW_CHANGES, n, payload=p, **update) for n, p in enumerate(errors)],
    )
    assert columns(screen_row_changes(spark, feed, tmp_path / "out"), "fault") == list(
        zip(errors.values())
    )

    published = Dataset.open(spark, tmp_path / "out")
    accepted = columns(
        published.read("accepted_customers"),
        "named_columns",
        "row.phone",
        "row.credit_score",
    )
    assert accepted[0] == (["phone", "credit_score"], None, 700)
    assert columns(published.read("refused_changes"), "payload", "fault") == [
        p for p in errors.items() if p[1]
    ]


def test_bulk_write_audit_includes_noop_updates(spark, tmp_path):
    cards_df = Dataset.open(
        spark, write_feed(tmp_path, t.CARDS, [card("a"), card("b"), card("c")])
    )[t.CARDS]
    audit_df = audit_bulk_write(
        cards_df.filter("card_id < 'c'"),
        cards_df.filter("card_id > 'a'"),
        t.CARDS,
        NOON,
    )
    assert columns(audit_df, "operation", "changed_columns", by=["record_id"]) == [
        ("DELETE", None),
        ("UPDATE", ""),
        ("INSERT", None),
    ]


@pytest.mark.parametrize(
    ("table", "keys", "outcomes"),
    [
        (
            t.CARD_TYPES,
            ["1", "2", "x"],
            [("BLOCKED", 2), ("DELETED", 0), ("NOT_FOUND", 0)],
        ),
        (t.ACCOUNTS, ["a", "b"], [("DELETED", 0), ("BLOCKED", 1)]),
        (t.CARDS, ["a", "b"], [("BLOCKED", 1), ("BLOCKED", 1)]),
        (t.LIMITS, ["a", "b"], [("DELETED", 0), ("NOT_FOUND", 0)]),
    ],
)
def test_deletes_respect_foreign_key_constraints(
    spark, tmp_path, table, keys, outcomes
):
    input_dir = write_export(
        tmp_path,
        card_types=[CREDIT, PREPAID],
        cards=[card("a"), card("b")],
        card_limits=[row(t.LIMITS, "a")],
        card_accounts=[
            row(t.ACCOUNTS, card_id, account_id=f"of {card_id}") for card_id in "ab"
        ],
        card_transactions=[
            row(t.TRANSACTIONS, "crossed", card_id="a", account_id="of b")
        ],
    )
    delete_keys_df = spark.createDataFrame(list(zip(keys)), "record_id string")
    result_df = evaluate_deletes(Dataset.open(spark, input_dir), table, delete_keys_df)
    assert columns(result_df, "outcome", "blocking_rows", by=["record_id"]) == outcomes


def test_stored_rows_are_validated_against_all_column_constraint_types(spark, tmp_path):
    addresses = [
        row(t.ADDRESSES, "fine"),
        row(t.ADDRESSES, "faulty", city=None, state="SPX"),
    ]
    customer = row(
        t.CUSTOMERS, "ana", gender="MM", credit_score=1001, addresses=addresses
    )
    violations_df = check_stored_columns(
        spark, write_export(tmp_path, customers=[customer, row(t.CUSTOMERS, "sound")])
    )
    assert set(violations_df.collect()) == {
        ("customers", "ana", 0, "gender", "TOO_WIDE", "MM"),
        ("customers", "ana", 0, "gender", "NOT_ALLOWED", "MM"),
        ("customers", "ana", 0, "credit_score", "OUT_OF_RANGE", "1001"),
        ("customers", "ana", 2, "city", "REQUIRED", None),
        ("customers", "ana", 2, "state", "TOO_WIDE", "SPX"),
    }


def test_billing_cycle_close_computes_statements_and_is_idempotent(spark, tmp_path):
    def make_txn(
        txn_id, amount, day, txn_type="PURCHASE", status="POSTED", delay_days=0
    ):
        ts = datetime(2024, 1, 1) + timedelta(day - 1)
        fields = {
            "card_id": "card",
            "transaction_type": txn_type,
            "status": status,
            "amount": amount,
        }
        return row(
            t.TRANSACTIONS,
            txn_id,
            authorized_at=ts,
            created_at=ts + timedelta(delay_days),
            **fields,
        )

    account = row(
        t.ACCOUNTS,
        "card",
        credit_limit=5000,
        balance=900,
        available_balance=4100,
        statement_balance=1000,
        last_statement_date=date(2024, 1, 1),
        due_date=date(2024, 1, 21),
        last_payment_date=NOON,
        last_payment_amount=400,
    )
    input_dir = write_export(
        tmp_path / "in",
        card_types=[CREDIT],
        cards=[card(issued_at=datetime(2022, 1, 31)), card("idle")],
        card_accounts=[
            account,
            row(t.ACCOUNTS, "idle", last_statement_date=date(2024, 1, 1)),
        ],
        card_transactions=[
            make_txn("billed before", 1000, 1),
            make_txn("arrived late", 50, 1, delay_days=3),
            make_txn("new", 300, 31),
            make_txn("refund", 50, 20, "REFUND"),
            make_txn("hold", 70, 20, status="AUTHORIZED"),
            make_txn("next", 9, 32),
        ],
    )
    statements_df = close_billing_cycle(spark, input_dir, tmp_path / "out")
    # Interest accrues on 600 overdue for ten days at 12% per month. The minimum payment is 24 + 120 + 15% of 900.
    amount_cols = [
        "new_charges",
        "new_credits",
        "interest",
        "annual_fee",
        "statement_balance",
        "minimum_payment",
    ]
    assert columns(statements_df, *amount_cols) == [
        (350, 50, 24, 120, 1044, 279),
        (0, 0, 0, 0, 0, 0),
    ]

    assert close_billing_cycle(spark, tmp_path / "out", tmp_path / "out").isEmpty()
    published = Dataset.open(spark, tmp_path / "out")
    balances = columns(
        published[t.ACCOUNTS],
        "balance",
        "available_balance",
        "minimum_payment",
        "due_date",
    )
    assert balances[0] == (1044, 3956, 279, date(2024, 2, 20))
    charges_df = published[t.TRANSACTIONS].filter(
        "transaction_type IN ('FEE', 'INTEREST')"
    )
    assert sorted(columns(charges_df, "transaction_type", "amount")) == [
        ("FEE", 120),
        ("INTEREST", 24),
    ]
    next_statements_df = close_billing_cycle(
        spark, tmp_path / "out", closing_date=date(2024, 2, 20)
    )
    assert columns(next_statements_df, "new_charges", "interest", "annual_fee")[0] == (
        9,
        0,
        0,
    )


def test_customer_credit_limit_is_allocated_across_open_cards(spark, tmp_path):
    input_dir = write_export(
        tmp_path / "in",
        customers=[
            CUSTOMER | {"income_range": "3K_5K", "credit_score": 600},
            row(t.CUSTOMERS, "unchecked"),
        ],
        card_types=[CREDIT, row(t.CARD_TYPES, 3, tier="GOLD")],
        cards=[
            card("a"),
            card("b", card_type_id=3),
            card("c", status="CANCELLED"),
            card("d"),
            card("e", customer_id="unchecked"),
        ],
        card_accounts=[
            row(t.ACCOUNTS, "a", balance=1000, pending_amount=100),
            row(t.ACCOUNTS, "b"),
            row(t.ACCOUNTS, "c", balance=300, credit_limit=500),
            row(t.ACCOUNTS, "d", currency="USD", credit_limit=777, balance=500),
            row(t.ACCOUNTS, "e", balance=20, credit_limit=900),
        ],
    )
    # Twice the income of 3000, minus 1400 of used credit, leaves 4600 to allocate 1:2 in increments of 50.
    assert columns(
        derive_credit_limits(spark, input_dir, tmp_path / "out"),
        "credit_limit",
        "basis",
    ) == [
        (2600, "INCOME_AND_SCORE"),
        (3050, "INCOME_AND_SCORE"),
        (300, "CARD_CLOSED"),
        (777, "OTHER_CURRENCY"),
        (20, "CUSTOMER_NOT_ELIGIBLE"),
    ]
    accounts_df = Dataset.open(spark, tmp_path / "out")[t.ACCOUNTS]
    assert columns(accounts_df, "credit_limit", "available_balance")[:3] == [
        (2600, 1500),
        (3050, 3050),
        (300, 0),
    ]
    assert (
        derive_credit_limits(spark, tmp_path / "out")
        .filter("credit_limit <> previous_limit")
        .isEmpty()
    )


def test_starter_catalog(spark):
    catalog_df = build_starter_catalog(spark, NOON)
    assert catalog_df.columns == t.CARD_TYPES.columns
    assert Counter(columns(catalog_df, "product_class")) == {
        ("DEBIT",): 1,
        ("CREDIT",): 4,
        ("PREPAID",): 3,
    }
    assert columns(catalog_df, "card_type_id", "annual_fee", "is_active")[1] == (
        2,
        Decimal("149.90"),
        True,
    )

"""Test the batch and streaming request jobs against a reference model that processes requests sequentially."""

from collections import Counter

import pytest

from cardmill.model.tables import AUDIT_LOG, CARDS
from cardmill.plans.backlog import replay_card_events, run_request_batch
from cardmill.plans.designs import (
    assign_card_designs,
    design_history,
    template_download_counts,
)
from cardmill.plans.issuance import issue_cards, issued_card_records
from cardmill.plans.lifecycle import (
    append_status_history,
    apply_card_lifecycle,
    block_cards,
    update_card_status,
)
from cardmill.plans.payments import (
    process_transactions,
    record_ledger_rows,
    update_account_balances,
)
from cardmill.sources.dataset import Dataset
from cardmill.streaming.requests import stream_authorizations, stream_card_lifecycle
from tests.support.compare import assert_same_rows, records, with_typed_images
from tests.support.model import IssuerModel, index_by_key, deduplicate_and_sort


def process_all_payments(tables):
    issuer = IssuerModel(tables)
    return issuer, [
        issuer.pay(request)
        for request in deduplicate_and_sort(tables["transaction_requests"])
    ]


def serve(tables, *kinds):
    issuer = IssuerModel(tables)
    return issuer, issuer.serve(tables["card_requests"], *kinds)


def filter_by_outcome(outcome, results):
    return [result for result in results if result["outcome"] == outcome]


def assert_new_keys(rows, key_column):
    """Assert that rejected requests have a null key and all others have a unique key."""
    assert all(
        (row[key_column] is None) == (row["outcome"] == "REJECTED") for row in rows
    )
    keys = [row[key_column] for row in rows if row[key_column]]
    assert keys and len(keys) == len(set(keys))


@pytest.mark.parametrize("job", [process_transactions, stream_authorizations])
def test_payment_outcomes(spark, export, job):
    outcomes = records(job(spark, export.folder))
    assert_same_rows(
        outcomes, process_all_payments(export.tables)[1], ignore=["transaction_id"]
    )
    assert_new_keys(outcomes, "transaction_id")


def test_edge_case_requests_cover_every_rule(hostile):
    reasons = {
        (result["outcome"], result["reason"])
        for result in process_all_payments(hostile.tables)[1]
        if result["reason"]
    }
    assert len(reasons) == 11


def test_ledger_rows(spark, export):
    expected = [
        result
        | {
            "status": result["outcome"],
            "decline_reason": result["reason"],
            "billing_currency": "BRL",
        }
        | {"authorized_at": result["requested_at"]}
        | {
            "posted_at": (
                result["requested_at"] if result["outcome"] == "POSTED" else None
            )
        }
        for result in process_all_payments(export.tables)[1]
        if result["outcome"] != "REJECTED"
    ]
    assert_same_rows(
        record_ledger_rows(spark, export.folder), expected, ignore=["transaction_id"]
    )


def test_account_balances(spark, export):
    initial_accounts = index_by_key(export.tables["card_accounts"])
    expected = [
        account
        | {
            "held_amount": account["pending_amount"]
            - initial_accounts[card_id]["pending_amount"]
        }
        | {"posted_amount": account["balance"] - initial_accounts[card_id]["balance"]}
        for card_id, account in process_all_payments(export.tables)[0].accounts.items()
    ]
    assert_same_rows(update_account_balances(spark, export.folder), expected)


@pytest.mark.parametrize(
    ("job", "kind"), [(update_card_status, "STATUS"), (block_cards, "BLOCK")]
)
def test_status_transition_outcomes(spark, export, job, kind):
    assert_same_rows(job(spark, export.folder), serve(export.tables, kind)[1])


def test_cards_and_audit_images_after_status_transitions(spark, export, tmp_path):
    issuer, results = serve(export.tables, "STATUS", "BLOCK")
    applied = filter_by_outcome("APPLIED", results)
    counts = Counter(transition["card_id"] for transition in applied)
    expected = [
        card | {"applied_count": counts[card_id]}
        for card_id, card in issuer.cards.items()
    ]
    assert_same_rows(apply_card_lifecycle(spark, export.folder, tmp_path), expected)

    published = Dataset.open(spark, tmp_path)
    assert_same_rows(published[CARDS], expected)
    audit_entries = published[AUDIT_LOG].select(
        "request_id", "changed_at", "old_values", "new_values"
    )
    assert_same_rows(with_typed_images(audit_entries, CARDS), applied)


@pytest.mark.parametrize("job", [append_status_history, stream_card_lifecycle])
def test_history_rows(spark, export, job):
    first_id = (
        max(entry["history_id"] for entry in export.tables["card_status_history"]) + 1
    )
    applied = filter_by_outcome("APPLIED", serve(export.tables, "STATUS", "BLOCK")[1])
    assert_same_rows(
        job(spark, export.folder),
        [entry | {"history_id": n} for n, entry in enumerate(applied, first_id)],
    )


def test_issue_outcomes(spark, export):
    outcomes = records(issue_cards(spark, export.folder))
    assert_same_rows(outcomes, serve(export.tables, "ISSUE")[1], ignore=["card_id"])
    assert_new_keys(outcomes, "card_id")


def test_issued_records(spark, export):
    defaults = {
        "status": "PENDING_ACTIVATION",
        "is_contactless": True,
        "is_online_enabled": True,
        "is_international": False,
        "currency": "BRL",
        "pending_amount": 0,
        "daily_purchase_limit": 5000,
        "monthly_purchase_limit": 30000,
        "daily_withdrawal_limit": 1500,
        "monthly_withdrawal_limit": 5000,
        "online_transaction_limit": 3000,
        "contactless_limit": 300,
        "international_daily_limit": 2000,
        "single_transaction_limit": 5000,
        "set_by": "SYSTEM",
        "previous_status": "N/A",
        "history_reason": "Card issued",
        "initiated_by": "SYSTEM",
    }
    expected = []
    for request in filter_by_outcome("ISSUED", serve(export.tables, "ISSUE")[1]):
        design = (
            ("APPROVED", True) if request["template_id"] is not None else (None, None)
        )
        expected.append(
            request
            | defaults
            | dict(zip(("approval_status", "is_current"), design))
            | {
                "issued_at": request["requested_at"],
                "operator_id": request["issued_by"],
            }
            | {"available_balance": request["credit_limit"]}
        )
    issued = records(issued_card_records(spark, export.folder))
    key_columns = ("card_id", "account_id", "limit_id")
    assert_same_rows(issued, expected, ignore=[*key_columns, "design_id"])
    assert len({row[column] for row in issued for column in key_columns}) == 3 * len(
        issued
    )
    assert all(
        (row["design_id"] is None) == (row["template_id"] is None) for row in issued
    )


def test_design_outcomes(spark, export):
    outcomes = records(assign_card_designs(spark, export.folder))
    assert_same_rows(outcomes, serve(export.tables, "DESIGN")[1], ignore=["design_id"])
    assert_new_keys(outcomes, "design_id")


def test_design_history(spark, export):
    assert_same_rows(
        design_history(spark, export.folder),
        serve(export.tables, "DESIGN")[0].designs,
        ["design_id"],
    )


def test_download_counts(spark, export):
    issuer, results = serve(export.tables, "DESIGN")
    counts = Counter(
        result["template_id"] for result in filter_by_outcome("ASSIGNED", results)
    )
    expected = [
        template | {"new_downloads": counts[key]}
        for key, template in issuer.templates.items()
    ]
    assert_same_rows(template_download_counts(spark, export.folder), expected)


def test_full_backlog_outcome_counts(spark, export):
    issuer = IssuerModel(export.tables)
    feed = export.tables["card_requests"]
    results = [
        *issuer.serve(feed, "ISSUE"),
        *issuer.serve(feed, "STATUS", "BLOCK"),
        *issuer.serve(feed, "DESIGN"),
    ]
    processed_ids = {result["request_id"] for result in results}
    rejection = {"outcome": "REJECTED", "error_reason": "UNKNOWN_KIND"}
    results += [
        request | rejection
        for request in deduplicate_and_sort(feed)
        if request["request_id"] not in processed_ids
    ]
    results += map(
        issuer.pay, deduplicate_and_sort(export.tables["transaction_requests"])
    )
    expected = Counter(
        (r["request_kind"], r["outcome"], r["error_reason"] or "NONE") for r in results
    )
    assert {
        tuple(row[:3]): row.request_count
        for row in run_request_batch(spark, export.folder).collect()
    } == expected


def test_status_transitions_and_payments_replay_in_event_time_order(spark, export):
    transitions = [
        request
        for request in deduplicate_and_sort(export.tables["card_requests"])
        if request["request_kind"] in ("STATUS", "BLOCK")
    ]
    issuer, expected = IssuerModel(export.tables), []
    for request in sorted(
        [*transitions, *deduplicate_and_sort(export.tables["transaction_requests"])],
        key=lambda e: e["requested_at"],
    ):
        status = issuer.status_of(request["card_id"])
        result = (
            issuer.move(request) if "request_kind" in request else issuer.pay(request)
        )
        expected.append(
            result | {"card_status": status, "reason": result["error_reason"]}
        )
    assert_same_rows(replay_card_events(spark, export.folder), expected)

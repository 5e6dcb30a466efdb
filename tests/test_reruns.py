"""Test that jobs publish atomically, are idempotent, and write the same tables for a feed in one batch or two."""

from datetime import date, datetime
from pathlib import Path

import pytest

from cardmill.model.feeds import FEEDS
from cardmill.model.tables import CARD_TYPES, CARDS, TRANSACTIONS
from cardmill.plans import (
    accounts,
    audit,
    backlog,
    designs,
    issuance,
    lifecycle,
    merges,
    payments,
)
from cardmill.plans.ledger import append_batch, append_ledger, split_by_arrival_month
from cardmill.plans.spend_summary import (
    SPEND_SUMMARY,
    merge_arrivals,
    refresh_monthly_spend,
)
from cardmill.reports.spending import monthly_spend_summary
from cardmill.sources.dataset import Dataset
from cardmill.sources.publication import Publication
from tests.support.compare import assert_same_rows, assert_same_tables, records
from tests.support.rows import write_feed

MIDDAY = datetime(2024, 1, 22, 0, 4)


class SimulatedFailure(Exception):
    """Raised to simulate a failure that aborts a run."""


def fail_before_commit(monkeypatch, run_job):
    def failing_commit(*_, **__):
        raise SimulatedFailure

    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(Publication, "commit", failing_commit)
        run_job()


def list_written_tables(spark, export, folder):
    """Return the names of the tables in ``folder`` that are new or changed relative to the export."""
    source = Dataset.open(spark, export.folder)
    published = Dataset.open(spark, folder)
    return [
        name
        for name, listing in published.listings.items()
        if source.listings.get(name) != listing
    ]


def get_file_stats(folder):
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in Path(folder).rglob("*.parquet")
    }


@pytest.mark.parametrize(
    "job",
    [
        payments.process_transactions,
        issuance.issue_cards,
        lifecycle.apply_card_lifecycle,
        designs.assign_card_designs,
        designs.update_templates,
        backlog.replay_card_events,
        merges.merge_customer_changes,
        merges.merge_limit_changes,
        merges.merge_card_changes,
        merges.merge_design_changes,
        merges.merge_template_changes,
    ],
)
def test_two_batches_with_redeliveries_match_single_batch(
    spark, hostile, tmp_path, job
):
    for feed in FEEDS:
        time_column = feed.fields[1].name
        events = hostile.tables[feed.name]
        first_batch = [event for event in events if event[time_column] < MIDDAY]
        write_feed(tmp_path / "first", feed, first_batch)
        write_feed(
            tmp_path / "second",
            feed,
            [event for event in events if event[time_column] >= MIDDAY]
            + first_batch[::2],
        )
    job(spark, hostile.folder, tmp_path / "whole")
    job(spark, [hostile.folder, tmp_path / "first"], tmp_path / "split")
    job(spark, [tmp_path / "split", tmp_path / "second"], tmp_path / "split")
    expected = Dataset.open(spark, tmp_path / "whole")
    actual = Dataset.open(spark, tmp_path / "split")
    assert_same_tables(
        actual, expected, *list_written_tables(spark, hostile, tmp_path / "whole")
    )


@pytest.mark.parametrize(
    "job",
    [
        backlog.run_request_batch,
        audit.audit_cards,
        merges.revert_temporary_limits,
        accounts.release_stale_holds,
    ],
)
def test_rerun_on_own_output_is_noop(spark, hostile, tmp_path, job):
    assert not job(spark, hostile.folder, tmp_path).isEmpty()
    first_snapshot = Dataset.open(spark, tmp_path)
    assert job(spark, tmp_path, tmp_path).isEmpty()
    assert_same_tables(
        Dataset.open(spark, tmp_path),
        first_snapshot,
        *list_written_tables(spark, hostile, tmp_path),
    )


def test_expiry_rerun_returns_only_rejected_cards(spark, hostile, tmp_path):
    outcomes = records(lifecycle.expire_cards(spark, hostile.folder, tmp_path))
    first_snapshot = Dataset.open(spark, tmp_path)
    history = next(first_snapshot.newest_parts("card_status_history")).select(
        "card_id", "new_status", "initiated_by", "channel"
    )
    system_fields = {"initiated_by": "SYSTEM", "channel": "BATCH"}
    assert_same_rows(
        history,
        [card | system_fields for card in outcomes if card["outcome"] == "APPLIED"],
    )

    rerun = lifecycle.expire_cards(spark, tmp_path, tmp_path)
    assert_same_rows(
        rerun, [card for card in outcomes if card["outcome"] == "REJECTED"]
    )
    assert_same_tables(
        Dataset.open(spark, tmp_path),
        first_snapshot,
        *list_written_tables(spark, hostile, tmp_path),
    )


def test_history_id_sequence_continues_after_empty_append(spark, hostile, tmp_path):
    lifecycle.expire_cards(spark, hostile.folder, tmp_path, as_of=datetime(2000, 1, 1))
    expected = lifecycle.append_status_history(spark, hostile.folder)
    assert_same_rows(lifecycle.append_status_history(spark, tmp_path), expected)


def test_failed_run_publishes_nothing_and_restart_matches_uninterrupted_run(
    spark, hostile, tmp_path, monkeypatch
):
    input_stats = get_file_stats(hostile.folder)
    fail_before_commit(
        monkeypatch,
        lambda: backlog.run_request_batch(spark, hostile.folder, tmp_path / "stopped"),
    )
    assert (
        get_file_stats(tmp_path / "stopped")
        and not Dataset.open(spark, tmp_path / "stopped").listings
    )

    for name in ("stopped", "unbroken"):
        backlog.run_request_batch(spark, hostile.folder, tmp_path / name)
    restarted = Dataset.open(spark, tmp_path / "stopped")
    uninterrupted = Dataset.open(spark, tmp_path / "unbroken")
    assert_same_tables(
        restarted,
        uninterrupted,
        *list_written_tables(spark, hostile, tmp_path / "unbroken"),
    )
    assert get_file_stats(hostile.folder) == input_stats


def test_stale_commit_cannot_overwrite_concurrent_run(spark, hostile, tmp_path):
    accounts.refresh_last_used(spark, hostile.folder, tmp_path)
    stale_snapshot = Dataset.open(spark, tmp_path)
    accounts.release_stale_holds(spark, tmp_path, tmp_path)
    with pytest.raises(FileExistsError):
        Publication(stale_snapshot, tmp_path).commit()
    assert accounts.RELEASED_HOLDS in Dataset.open(spark, tmp_path)


def test_released_holds_are_no_longer_open_when_reconciling(spark, hostile, tmp_path):
    released_count = sum(
        row.hold_count
        for row in accounts.release_stale_holds(
            spark, hostile.folder, tmp_path
        ).collect()
    )
    before, after = (
        accounts.read_open_holds(Dataset.open(spark, folder))
        for folder in (hostile.folder, tmp_path)
    )
    assert before.count() - after.count() == released_count > 0


def test_ledger_appends_each_row_exactly_once_without_rewriting_files(
    spark, hostile, tmp_path, monkeypatch
):
    first_batch, second_batch, *_ = split_by_arrival_month(
        Dataset.open(spark, hostile.folder)[TRANSACTIONS]
    )
    append_batch(first_batch, tmp_path)
    initial_stats = get_file_stats(tmp_path)
    fail_before_commit(monkeypatch, lambda: append_batch(second_batch, tmp_path))
    append_batch(second_batch.filter("amount > 40"), tmp_path)
    append_ledger(spark, hostile.folder, tmp_path)

    ledger = Dataset.open(spark, tmp_path)
    assert_same_rows(ledger[TRANSACTIONS], hostile.tables["card_transactions"])
    assert initial_stats.items() <= get_file_stats(tmp_path).items()
    october_rows = [
        row
        for row in hostile.tables["card_transactions"]
        if row["authorized_at"].month == 10
    ]
    assert_same_rows(ledger.read(TRANSACTIONS.name, [date(2023, 10, 1)]), october_rows)
    assert (tmp_path / "card_transactions" / "month=2023-10").is_dir()


def test_statement_rerun_overwrites_only_requested_month(spark, hostile, tmp_path):
    output_dir = tmp_path / "out"
    october = date(2023, 10, 1)
    totals = records(accounts.monthly_statements(spark, hostile.folder, output_dir))
    assert Dataset.open(spark, output_dir).read("statement_lines").count() == sum(
        row["line_count"] for row in totals
    )

    rerun = accounts.monthly_statements(
        spark, hostile.folder, output_dir, month=october
    )
    assert_same_rows(
        rerun, [row for row in totals if row["statement_month"] == october]
    )
    assert_same_rows(Dataset.open(spark, output_dir).read("statement_totals"), totals)

    accounts.monthly_statements(
        spark,
        [hostile.folder, write_feed(tmp_path, TRANSACTIONS, [])],
        output_dir,
        month=october,
    )
    other_month_totals = [row for row in totals if row["statement_month"] != october]
    assert_same_rows(
        Dataset.open(spark, output_dir).read("statement_totals"), other_month_totals
    )


def test_summary_refresh_is_idempotent_and_matches_full_rebuild(
    spark, hostile, tmp_path
):
    merged = records(refresh_monthly_spend(spark, hostile.folder, tmp_path))
    assert_same_rows(refresh_monthly_spend(spark, hostile.folder, tmp_path), merged)
    assert_same_rows(
        monthly_spend_summary(spark, hostile.folder),
        Dataset.open(spark, tmp_path).read(SPEND_SUMMARY),
    )


def test_summary_refresh_rewrites_only_affected_month_partitions(
    spark, hostile, tmp_path
):
    tables = Dataset.open(spark, hostile.folder)
    is_late = "created_at >= TIMESTAMP_NTZ '2024-02-20'"
    merge_arrivals(
        tables[TRANSACTIONS].filter(f"NOT {is_late}"),
        tables[CARDS],
        tables[CARD_TYPES],
        tmp_path,
    )
    parts_before = set(Dataset.open(spark, tmp_path).listing(SPEND_SUMMARY).parts)
    refresh_monthly_spend(spark, hostile.folder, tmp_path)
    summary = Dataset.open(spark, tmp_path)
    assert {
        part.month for part in parts_before ^ set(summary.listing(SPEND_SUMMARY).parts)
    } == {"2024-01"}
    assert_same_rows(
        monthly_spend_summary(spark, hostile.folder), summary.read(SPEND_SUMMARY)
    )


def test_out_of_order_rows_are_merged_into_summary_exactly_once(
    spark, hostile, tmp_path
):
    tables = Dataset.open(spark, hostile.folder)
    for predicate in (
        "hash(transaction_id) % 3 = 0",
        "hash(transaction_id) % 2 = 0",
        "true",
    ):
        summary = merge_arrivals(
            tables[TRANSACTIONS].filter(predicate),
            tables[CARDS],
            tables[CARD_TYPES],
            tmp_path,
        )
    assert_same_rows(
        monthly_spend_summary(spark, hostile.folder), summary.read(SPEND_SUMMARY)
    )

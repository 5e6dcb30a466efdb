"""Streaming results are unaffected by micro-batch boundaries, restarts and duplicate delivery."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from cardmill.model.feeds import FEEDS, PAYMENT_REQUESTS, ROW_CHANGES, SERVICE_REQUESTS
from cardmill.model.tables import (
    ACCOUNTS,
    AUDIT_LOG,
    CARDS,
    LIMITS,
    STATUS_HISTORY,
    TRANSACTIONS,
)
from cardmill.plans.backlog import replay_card_events
from cardmill.plans.payments import process_transactions
from cardmill.session import TUNING_SETTINGS, temporary_settings
from cardmill.sources.dataset import Dataset
from cardmill.sources.publication import Publication
from cardmill.streaming import changes, holds, ledger, requests, state
from tests.support.compare import assert_same_rows, assert_same_tables
from tests.support.rows import row, write_export, write_rows


def fail_at_commit(monkeypatch, run_stream, micro_batch, after_commit):
    """Call ``run_stream`` and inject a failure just before or after the given micro-batch commits its tables."""
    original_commit = Publication.commit

    def failing_commit(publication, **metadata):
        if metadata["micro_batch"] != micro_batch or after_commit:
            original_commit(publication, **metadata)
        if metadata["micro_batch"] == micro_batch:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Publication, "commit", failing_commit)
        run_stream()


@pytest.mark.parametrize(
    ("job", "table", "time"),
    [
        (requests.stream_authorizations, PAYMENT_REQUESTS, "requested_at"),
        (requests.stream_card_lifecycle, SERVICE_REQUESTS, "requested_at"),
        (holds.stream_hold_clearing, PAYMENT_REQUESTS, "requested_at"),
        (changes.stream_audit, ROW_CHANGES, "changed_at"),
        (ledger.stream_screening, TRANSACTIONS, "created_at"),
        (ledger.stream_daily_limit_usage, TRANSACTIONS, "created_at"),
        (ledger.stream_merchant_decline_alerts, TRANSACTIONS, "created_at"),
    ],
)
def test_restarts_and_redeliveries_do_not_change_output(
    spark, hostile, tmp_path, monkeypatch, job, table, time
):
    rows = sorted(
        hostile.tables[table.name], key=lambda event: (event[time], event[table.key])
    )
    split = len(rows) // 5

    def run_stream():
        return job(spark, hostile.folder, tmp_path / "out", inbox=tmp_path / "inbox")

    write_rows(tmp_path / "inbox" / "first.parquet", table, rows[:split][::-1])
    fail_at_commit(monkeypatch, run_stream, micro_batch=0, after_commit=True)
    write_rows(
        tmp_path / "inbox" / "second.parquet",
        table,
        rows[split:][::-1] + (rows[:split] if table in FEEDS else []),
    )
    fail_at_commit(monkeypatch, run_stream, micro_batch=1, after_commit=False)
    assert_same_rows(run_stream(), job(spark, hostile.folder))


def test_interrupted_replay_resumes_from_checkpoint(
    spark, hostile, tmp_path, monkeypatch
):
    expected_df = ledger.stream_daily_limit_usage(spark, hostile.folder)
    monkeypatch.setattr(state, "MOST_PARTS", 2)

    def run_stream():
        return ledger.stream_daily_limit_usage(spark, hostile.folder, tmp_path)

    fail_at_commit(monkeypatch, run_stream, micro_batch=1, after_commit=False)
    assert_same_rows(run_stream(), expected_df)
    assert_same_rows(
        expected_df, Dataset.open(spark, tmp_path).read(ledger.LIMIT_USAGE.name)
    )


def test_stream_skips_requests_already_processed_by_batch_job(spark, hostile, tmp_path):
    process_transactions(spark, hostile.folder, tmp_path)
    assert requests.stream_authorizations(spark, tmp_path).isEmpty()


def test_stream_raises_if_no_input_has_ever_arrived(spark, hostile, tmp_path):
    with pytest.raises(FileNotFoundError, match="No file has arrived"):
        ledger.stream_screening(spark, hostile.folder, inbox=tmp_path)


def test_late_request_uses_latest_event_time_of_card(spark, tmp_path):
    input_dir = write_export(
        tmp_path / "stored",
        cards=[row(CARDS, "card", status="ACTIVE")],
        card_accounts=[
            row(ACCOUNTS, "card", credit_limit=1000, available_balance=1000)
        ],
        card_limits=[row(LIMITS, "card", daily_purchase_limit=200)],
    )
    monday = datetime(2024, 1, 15, 13)
    tuesday = datetime(2024, 1, 16, 9)
    for name, events in {
        "first": [(3, tuesday, 150)],
        "second": [(1, monday, 100), (2, monday, 50)],
    }.items():
        batch = [
            row(PAYMENT_REQUESTS, n, requested_at=ts, card_id="card", amount=amount)
            for n, ts, amount in events
        ]
        inbox = write_rows(
            tmp_path / "inbox" / f"{name}.parquet", PAYMENT_REQUESTS, batch
        )
        outcomes_df = requests.stream_authorizations(
            spark, input_dir, tmp_path / "out", inbox
        )
    assert {
        outcome.request_id: outcome.reason for outcome in outcomes_df.collect()
    } == {
        1: "EXCEEDS_DAILY_LIMIT",
        2: None,
        3: None,
    }
    transactions = Dataset.open(spark, tmp_path / "out")[TRANSACTIONS].collect()
    assert [transaction.authorized_at for transaction in transactions] == [tuesday] * 3


def test_combined_request_streams_match_batch_tables(
    spark, hostile, tmp_path, monkeypatch
):
    def run_stream():
        return requests.stream_stored_tables(spark, hostile.folder, tmp_path / "stream")

    fail_at_commit(monkeypatch, run_stream, micro_batch=1, after_commit=True)
    card_state_df = run_stream()
    replay_card_events(spark, hostile.folder, tmp_path / "batch")
    streamed = Dataset.open(spark, tmp_path / "stream")
    batch = Dataset.open(spark, tmp_path / "batch")
    assert_same_tables(
        streamed,
        batch,
        *[t.name for t in (CARDS, ACCOUNTS, TRANSACTIONS, STATUS_HISTORY, AUDIT_LOG)],
    )
    assert card_state_df.count() == len(hostile.tables["cards"])
    assert replay_card_events(spark, tmp_path / "stream").isEmpty()


def test_future_dated_and_very_late_requests_do_not_drop_hold_matches(spark, tmp_path):
    input_dir = write_export(tmp_path / "stored")
    noon = datetime(2024, 1, 16, 12)
    epsilon = timedelta(microseconds=1)
    late_ts, week = noon - timedelta(90), timedelta(7)
    first = [
        (1, noon, "a", None),
        (2, datetime(2025, 1, 1), "z", None),
        (3, late_ts, "b", "REVERSED"),
    ]
    second = [
        (4, noon + week, "a", "POSTED"),
        (5, noon + week + epsilon, "a", "POSTED"),
        (6, late_ts, "b", None),
    ]
    for name, events in {
        "first": first,
        "second": [*second, (7, noon, "c", None), first[0]],
    }.items():
        batch = [
            row(
                PAYMENT_REQUESTS,
                n,
                requested_at=ts,
                card_id="card",
                authorization_code=code,
                status=status,
            )
            for n, ts, code, status in events
        ]
        inbox = write_rows(
            tmp_path / "inbox" / f"{name}.parquet", PAYMENT_REQUESTS, batch
        )
        pairs_df = holds.stream_hold_clearing(spark, input_dir, tmp_path / "out", inbox)
    assert sorted(pair[:2] for pair in pairs_df.collect()) == [
        (1, 4),
        (6, 3),
        (7, None),
    ]


def test_hold_clearing_join_splits_skewed_key_across_tasks(spark):
    id_col = col("id")
    events_df = spark.range(30_000, numPartitions=8).select(
        id_col.alias("request_id"),
        expr("timestamp_ntz'2024-01-16 12:00:00'").alias("requested_at"),
        *[
            when(id_col % 3 == 0, "hot").otherwise(id_col.cast("string")).alias(key)
            for key in holds.HOLD_KEYS
        ],
        id_col.alias("amount"),
        when(id_col < 6, "POSTED").otherwise("AUTHORIZED").alias("status"),
        lit(0).alias("period"),
    )
    skew_join_settings = TUNING_SETTINGS | {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_join_settings):
        pairs = (
            holds.join_holds_to_clearings(events_df, events_df)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert len(pairs) == 2 * 9_998 and len({pair.task for pair in pairs}) >= 4

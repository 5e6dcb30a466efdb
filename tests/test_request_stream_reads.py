"""Tests for micro-batch reads in the request streams. All card and request data is synthetic."""

from datetime import datetime, timedelta

from cardmill.model.feeds import PAYMENT_REQUESTS, SERVICE_REQUESTS
from cardmill.model.tables import ACCOUNTS, CARDS, LIMITS, TRANSACTIONS
from cardmill.plans.outcomes import PAYMENT_OUTCOMES, SERVICE_OUTCOMES
from cardmill.sources.dataset import Dataset
from cardmill.streaming import requests
from cardmill.streaming.runner import read_inbox_stream
from tests.support.rows import row, write_export, write_rows

MONDAY = datetime(2024, 1, 15, 13)
TUESDAY = datetime(2024, 1, 16, 9)


def payment(request_id, requested_at, card_id, amount):
    return row(
        PAYMENT_REQUESTS,
        request_id,
        requested_at=requested_at,
        card_id=card_id,
        amount=amount,
    )


def test_micro_batches_skip_old_ledger_and_handle_late_duplicate_and_invalid_requests(
    spark, tmp_path, monkeypatch
):
    purchase = {
        "transaction_type": "PURCHASE",
        "amount": 150,
        "authorized_at": MONDAY - timedelta(hours=1),
    }
    folder = write_export(
        tmp_path / "stored",
        cards=[row(CARDS, card_id, status="ACTIVE") for card_id in "ab"],
        card_accounts=[
            row(ACCOUNTS, card_id, credit_limit=1000, available_balance=1000)
            for card_id in "ab"
        ],
        card_limits=[
            row(LIMITS, card_id, daily_purchase_limit=200) for card_id in "ab"
        ],
        card_transactions=[
            row(TRANSACTIONS, card_id, card_id=card_id, **purchase) for card_id in "ab"
        ],
    )
    card_profiles = requests.card_profiles
    export_read_flags = []
    scan_counts = []

    def spy_card_profiles(cards, accounts, limits, ledger):
        export_read_flags.append(
            any(
                path.endswith("/card_transactions.parquet")
                for path in ledger.inputFiles()
            )
        )
        return card_profiles(cards, accounts, limits, ledger)

    monkeypatch.setattr(requests, "card_profiles", spy_card_profiles)
    first_payment = payment(1, MONDAY, "a", 100)
    second_payment = payment(2, TUESDAY, "a", 150)
    no_card = row(
        SERVICE_REQUESTS,
        1,
        requested_at=TUESDAY,
        request_kind="STATUS",
        new_status="ACTIVE",
    )
    no_kind = row(SERVICE_REQUESTS, 2, requested_at=TUESDAY, card_id="a")
    batches = [
        ([], [first_payment]),
        (
            [no_card, no_card, no_kind],
            [
                first_payment,
                second_payment,
                second_payment,
                payment(3, TUESDAY, None, 10),
            ],
        ),
        (
            [],
            [
                payment(4, MONDAY, "a", 60),
                payment(5, MONDAY, "b", 60),
                payment(6, MONDAY, "b", 50),
            ],
        ),
        ([no_card], []),
    ]
    feeds = (SERVICE_REQUESTS, PAYMENT_REQUESTS)
    inboxes = [
        write_rows(tmp_path / feed.name / "empty.parquet", feed, []) for feed in feeds
    ]
    streams = [
        read_inbox_stream(spark, inbox, feed) for inbox, feed in zip(inboxes, feeds)
    ]
    writer = requests.card_events_writer(
        *streams, str(tmp_path / "out"), Dataset.open(spark, folder)
    )
    for batch_id, batch in enumerate(batches):
        for feed, rows in zip(feeds, batch):
            write_rows(tmp_path / feed.name / f"{batch_id}.parquet", feed, rows)
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        scan_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
            / sum(map(len, batch))
        )

    published = Dataset.open(spark, tmp_path / "out")
    over_limit = "EXCEEDS_DAILY_LIMIT"
    assert sorted(
        published.read(PAYMENT_OUTCOMES)["request_id", "reason"].collect()
    ) == [
        (1, over_limit),
        (2, None),
        (3, "CARD_NOT_FOUND"),
        (4, over_limit),
        (5, over_limit),
        (6, None),
    ]
    assert published.read(SERVICE_OUTCOMES)["request_id", "error_reason"].collect() == [
        (1, "CARD_NOT_FOUND")
    ]
    # Each request type needs two scans: one to find its ID range and one to read its rows.
    assert 1 <= max(scan_counts) <= 4
    assert export_read_flags == [True, False, True, False]

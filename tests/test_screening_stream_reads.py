"""Tests for micro-batch reads in the screening stream. All card and transaction data is synthetic."""

from datetime import datetime

from cardmill.model.tables import ACCOUNTS, CARDS, LIMITS, TRANSACTIONS
from cardmill.streaming import ledger
from tests.support.rows import row, write_export


def test_micro_batches_reuse_cards_and_limits_join(spark, tmp_path, monkeypatch):
    cases = [
        ("limited", "account", 50, None),
        ("limited", "account", 150, "EXCEEDS_SINGLE_TRANSACTION_LIMIT"),
        ("unlimited", "account", 160, None),
        ("twice", "account", 170, "CARD_NOT_ACTIVE"),
        ("no status", "account", 180, "UNKNOWN_REFERENCE"),
        ("limited", "unknown", 190, "UNKNOWN_REFERENCE"),
        (None, "account", 200, "INVALID_VALUE"),
    ]
    statuses = [
        ("limited", "ACTIVE"),
        ("unlimited", "ACTIVE"),
        ("no status", None),
        *[("twice", "LOST")] * 2,
    ]
    folder = write_export(
        tmp_path,
        cards=[
            row(CARDS, card_id, status=status)
            for card_id, status in [*statuses, (None, "ACTIVE")]
        ],
        card_accounts=[row(ACCOUNTS, "limited", account_id="account")],
        card_limits=[row(LIMITS, "limited", single_transaction_limit=100)],
        card_transactions=[
            row(
                TRANSACTIONS,
                "same id",
                card_id=card_id,
                account_id=account_id,
                amount=amount,
                transaction_type="PURCHASE",
                created_at=datetime(2024, 1, day),
            )
            for day, (card_id, account_id, amount, _) in enumerate(cases, 1)
        ],
    )
    screen_ledger_rows = ledger.screen_ledger_rows
    card_lookups = []
    input_files = []

    def spy_screen_ledger_rows(batch_df, cards, *args):
        screened = screen_ledger_rows(batch_df, cards, *args)
        card_lookups.append(cards)
        input_files.extend(screened.inputFiles())
        return screened

    monkeypatch.setattr(ledger, "screen_ledger_rows", spy_screen_ledger_rows)
    results = (
        ledger.stream_screening(spark, folder)
        .select("amount", "error_reason")
        .collect()
    )
    assert sorted(results) == sorted(
        [case[2:] for case in cases] + [(170, "CARD_NOT_ACTIVE")]
    )
    assert not any(
        path.endswith(("/cards.parquet", "/card_limits.parquet"))
        for path in input_files
    )
    assert len(card_lookups) > 1 and all(
        cards is card_lookups[0] for cards in card_lookups
    )

"""Incrementally refresh the stored monthly spend summary without re-aggregating already merged transactions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, when

from cardmill.functions.predicates import has_status
from cardmill.functions.times import timestamp_literal, month_of
from cardmill.model import codes
from cardmill.model.tables import CARD_TYPES, CARDS, TRANSACTIONS
from cardmill.reports.spending import (
    SUMMARY_KEYS,
    merge_summaries,
    summarize_monthly_spend,
)
from cardmill.session import resolve_output_dir, materialize_as_parquet
from cardmill.sources.dataset import Dataset, Folders
from cardmill.sources.publication import Publication

SPEND_SUMMARY = "monthly_spend"
MERGED_IDS = "monthly_spend_transactions"
FIRST_SUMMARY_AT = datetime(2023, 12, 4)


def _collect_months(transactions: DataFrame) -> list[date]:
    return transactions.agg(collect_set(month_of("authorized_at"))).first()[0]


def merge_arrivals(
    batch: DataFrame, cards: DataFrame, card_types: DataFrame, summary_dir: str
) -> Dataset:
    """Merge a batch of distinct transactions into the summary in ``summary_dir``, skipping any already counted.

    Merged ids are stored by month, so the merge is idempotent and handles late-arriving data with no cutoff.
    Only the affected month partitions are read and written. Merges are numbered from 0, and each group records
    the ``merge_number`` and ``added_count`` of the last merge that changed it.
    """
    existing = Dataset.open(batch.sparkSession, summary_dir)
    merge_number = 0
    batch = batch.filter(has_status(*codes.SETTLED_STATUSES))
    if SPEND_SUMMARY in existing:
        batch = materialize_as_parquet(
            batch.join(
                existing.read(MERGED_IDS, _collect_months(batch)),
                "transaction_id",
                "left_anti",
            )
        )
        merge_number = existing.notes["merge_number"] + 1
    months = _collect_months(batch)
    if merge_number and not months:
        return existing
    merge_metadata = {
        "merge_number": lit(merge_number),
        "added_count": col("transaction_count"),
    }
    summary = summarize_monthly_spend(batch, cards, card_types).withColumns(
        merge_metadata
    )
    if merge_number:
        summary = merge_summaries(existing.read(SPEND_SUMMARY, months), summary)
    publication = Publication(existing, summary_dir)
    publication.replace_months(SPEND_SUMMARY, summary, "statement_month", months)
    publication.append(
        MERGED_IDS, batch.select("transaction_id", "authorized_at"), "authorized_at"
    )
    return publication.commit(merge_number=merge_number)


def refresh_monthly_spend(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    first_summary_at: datetime = FIRST_SUMMARY_AT,
) -> DataFrame:
    """Merge new and late transactions into the monthly spend summary, and return each group with its merge action.

    If ``output_dir`` has no summary yet, one is bootstrapped from transactions created before ``first_summary_at``.
    Once a summary exists, the input ``card_transactions`` only needs to contain newly arrived transactions.
    """
    source = Dataset.open(spark, input_dir)
    summary_dir = resolve_output_dir(spark, output_dir)
    ledger = source[TRANSACTIONS]
    cards = source[CARDS]
    card_types = source[CARD_TYPES]
    if SPEND_SUMMARY not in Dataset.open(spark, summary_dir):
        merge_arrivals(
            ledger.filter(col("created_at") < timestamp_literal(first_summary_at)),
            cards,
            card_types,
            summary_dir,
        )
    summary = merge_arrivals(ledger, cards, card_types, summary_dir)
    # The initial load (merge 0) does not count as a refresh.
    in_last_refresh = col("merge_number") == max(summary.notes["merge_number"], 1)
    added_count = when(in_last_refresh, col("added_count")).otherwise(0)
    merge_action = (
        when(added_count == 0, "UNCHANGED")
        .when(added_count == col("transaction_count"), "INSERTED")
        .otherwise("UPDATED")
    )
    return summary.read(SPEND_SUMMARY).select(
        *SUMMARY_KEYS,
        merge_action.alias("merge_action"),
        added_count.alias("added_count"),
        "transaction_count",
        "total_amount",
        "avg_amount",
        "max_single_transaction",
        "first_transaction_at",
        "last_transaction_at",
    )

"""Load transactions into a ledger partitioned by authorization month."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, when

from cardmill.functions.times import timestamp_literal, month_of
from cardmill.model.tables import ACCOUNTS, CARDS, LIMITS, TRANSACTIONS
from cardmill.operators.relational import union_all
from cardmill.processing.screening import ERROR_COLUMNS, screen_ledger_rows
from cardmill.session import resolve_output_dir
from cardmill.sources.dataset import Dataset, Folders
from cardmill.sources.publication import Publication

REJECTED_TRANSACTIONS = "rejected_transactions"


class LoadRejectedError(ValueError):
    """Raised when a row fails validation during a strict load."""


def route_validated_rows(publication: Publication, validated: DataFrame) -> None:
    """Append valid rows to the ledger and quarantine invalid rows with all their columns and the error reason."""
    destination = when(col("error_reason").isNull(), TRANSACTIONS.name).otherwise(
        REJECTED_TRANSACTIONS
    )
    columns_by_table = {
        TRANSACTIONS.name: TRANSACTIONS.columns,
        REJECTED_TRANSACTIONS: validated.columns,
    }
    publication.distribute(validated, destination, columns_by_table)


def get_validation_results(tables: Dataset) -> DataFrame:
    """Return one row per loaded or quarantined transaction, with an ``accepted`` flag and any error details."""
    transactions = union_all([tables[TRANSACTIONS], tables.read(REJECTED_TRANSACTIONS)])
    is_accepted = col("error_reason").isNull().alias("accepted")
    return transactions.select(
        "transaction_id", "card_id", "amount", is_accepted, *ERROR_COLUMNS
    )


def screen_transactions(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Bulk-load the input transactions into a new ledger, quarantining those that fail validation.

    With ``strict``, any invalid row raises ``LoadRejectedError`` and nothing is written.
    """
    source = Dataset.open(spark, input_dir)
    validated = screen_ledger_rows(
        source[TRANSACTIONS], source[CARDS], source[ACCOUNTS], source[LIMITS]
    )
    if strict and (
        invalid_row := validated.filter(col("error_reason").isNotNull()).first()
    ):
        raise LoadRejectedError(
            f"Transaction {invalid_row.transaction_id} is rejected with {invalid_row.error_reason}"
        )
    publication = Publication(
        source.without(TRANSACTIONS.name, REJECTED_TRANSACTIONS), output_dir
    )
    route_validated_rows(publication, validated)
    return get_validation_results(publication.commit())


class BatchBounds(NamedTuple):
    """The earliest and latest arrival times in a batch, and the month partitions its rows belong to."""

    first: datetime | None
    last: datetime | None
    months: list[date]

    @staticmethod
    def aggregates() -> list[Column]:
        return [
            F.min("created_at"),
            F.max("created_at"),
            collect_set(month_of("authorized_at")),
        ]

    def of(self, transactions: DataFrame) -> DataFrame:
        """Return the transactions that arrived within these bounds, using a filter that allows predicate pushdown."""
        if self.first is None:
            return transactions.limit(0)
        return transactions.filter(
            col("created_at").between(
                timestamp_literal(self.first), timestamp_literal(self.last)
            )
        )


def append_batch(
    batch: DataFrame, ledger_dir: str, bounds: BatchBounds | None = None
) -> Dataset:
    """Append a batch of distinct transactions to the ledger, skipping any that it already contains.

    Duplicates share the same arrival time and month partition, so a batch newer than the ledger's high watermark
    is written without scanning the ledger. Any other batch is deduplicated only against rows in its own arrival
    range and partitions. Pass precomputed ``bounds`` to avoid an extra pass over the batch.
    """
    ledger = Dataset.open(batch.sparkSession, ledger_dir)
    bounds = bounds or BatchBounds(*batch.agg(*BatchBounds.aggregates()).first())
    high_watermark = datetime.min
    if TRANSACTIONS.name in ledger:
        high_watermark = datetime.fromisoformat(
            ledger.notes.get("newest_arrival", datetime.max.isoformat())
        )
    if bounds.months and bounds.first <= high_watermark:
        batch = batch.join(
            bounds.of(ledger.read(TRANSACTIONS.name, bounds.months)),
            "transaction_id",
            "left_anti",
        )
    publication = Publication(ledger, ledger_dir)
    publication.append(TRANSACTIONS.name, batch.select(*TRANSACTIONS.columns))
    return publication.commit(
        newest_arrival=max(high_watermark, bounds.last or high_watermark).isoformat()
    )


def compute_batch_bounds(transactions: DataFrame) -> list[BatchBounds]:
    """Compute the bounds of each arrival month in one pass, oldest first. Always returns at least one entry."""
    monthly_rows = (
        transactions.groupBy(month_of("created_at"))
        .agg(*BatchBounds.aggregates())
        .collect()
    )
    return sorted(BatchBounds(*row[1:]) for row in monthly_rows) or [
        BatchBounds(None, None, [])
    ]


def split_by_arrival_month(transactions: DataFrame) -> list[DataFrame]:
    """Split the transactions into one batch per arrival month, using ``compute_batch_bounds``."""
    return [bounds.of(transactions) for bounds in compute_batch_bounds(transactions)]


def compute_control_totals(ledger: Dataset) -> DataFrame:
    """Compute control totals for a stored ledger by authorization month and arrival month."""
    month_columns = [
        month_of("authorized_at").alias("ledger_month"),
        month_of("created_at").alias("arrival_month"),
    ]
    return (
        ledger[TRANSACTIONS]
        .groupBy(*month_columns)
        .agg(
            count("*").alias("row_count"),
            count_distinct("transaction_id").alias("distinct_transactions"),
            F.sum("amount").alias("total_amount"),
        )
    )


def append_ledger(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Append the input transactions to the ledger in ``output_dir`` exactly once, and return its control totals."""
    ledger_dir = resolve_output_dir(spark, output_dir)
    transactions = Dataset.open(spark, input_dir)[TRANSACTIONS]
    for bounds in compute_batch_bounds(transactions):
        append_batch(bounds.of(transactions), ledger_dir, bounds)
    return compute_control_totals(Dataset.open(spark, ledger_dir))

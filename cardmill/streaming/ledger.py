"""Streaming jobs over ledger rows. Rows can arrive weeks late and must not be dropped, so there is no watermark."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from cardmill.functions.amounts import sum_where
from cardmill.functions.predicates import has_status, is_merchant_purchase, is_spend
from cardmill.model.declarations import MONEY_TOTAL
from cardmill.model.tables import ACCOUNTS, CARDS, LIMITS, TRANSACTIONS
from cardmill.operators.relational import get_latest_records
from cardmill.plans.effects import stage
from cardmill.plans.ledger import route_validated_rows, get_validation_results
from cardmill.processing.screening import get_card_status_and_limit, screen_ledger_rows
from cardmill.reports.spending import aggregate_daily_spend
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders
from cardmill.sources.publication import Publication
from cardmill.streaming.runner import build_publishing_writer, run_stream
from cardmill.streaming.state import StateTable

LIMIT_USAGE = StateTable(
    "daily_limit_usage", ("card_id", "transaction_type", "spend_date")
)

DECLINE_ALERTS = "merchant_decline_alerts"
ALERT_KEYS = ("merchant_id", "window_start")
ALERT_WINDOW = "30 minutes"
ALERT_SLIDE = "10 minutes"
MIN_DECLINES = 5


def screening_writer(
    rows: DataFrame, output_dir: str, source: Dataset
) -> DataStreamWriter:
    """Build a writer that validates rows with ``screen_ledger_rows`` and appends each to the ledger or quarantine."""

    # Cards and limits are static, so join them in the first micro-batch and reuse the result.
    @cache
    def get_card_limits() -> DataFrame:
        return materialize(get_card_status_and_limit(source[CARDS], source[LIMITS]))

    def write_batch(publication: Publication, batch_df: DataFrame) -> None:
        route_validated_rows(
            publication,
            screen_ledger_rows(batch_df, get_card_limits(), source[ACCOUNTS]),
        )

    return build_publishing_writer(rows, output_dir, write_batch)


def stream_screening(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Validate ledger rows as they arrive, routing each to the ledger or to quarantine."""
    source = Dataset.open(spark, input_dir)
    writer = partial(screening_writer, source=source)
    return get_validation_results(
        run_stream(writer, source, TRANSACTIONS, "created_at", output_dir, inbox)
    )


def limit_usage_writer(
    rows: DataFrame, output_dir: str, source: Dataset
) -> DataStreamWriter:
    """Build a writer that upserts spend and remaining daily limit per card, type and day into ``LIMIT_USAGE``."""
    daily_limits = source[LIMITS].select(
        "card_id", col("daily_purchase_limit").alias("daily_limit")
    )
    remaining = (col("daily_limit") - col("daily_amount")).cast(MONEY_TOTAL)
    usage = aggregate_daily_spend(rows.filter(is_spend())).join(
        daily_limits, "card_id", "left"
    )

    def upsert_usage(publication: Publication, batch_df: DataFrame) -> None:
        stage(publication, LIMIT_USAGE.upsert(publication.base, batch_df))

    return build_publishing_writer(
        usage.withColumn("remaining_amount", remaining),
        output_dir,
        upsert_usage,
        mode="update",
    )


def stream_daily_limit_usage(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each card's daily limit usage as ledger rows arrive, correcting past days for late-arriving rows."""
    source = Dataset.open(spark, input_dir)
    writer = partial(limit_usage_writer, source=source)
    return LIMIT_USAGE.read(
        run_stream(writer, source, TRANSACTIONS, "created_at", output_dir, inbox)
    )


def decline_alert_writer(rows: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that maintains decline alerts per merchant and sliding window.

    A window triggers an alert if it has at least ``MIN_DECLINES`` declined purchases and a decline rate of at least
    50%. The alert is retracted if late-arriving rows bring the rate below 50%.
    """
    is_declined = has_status("DECLINED")
    declined_count = col("declined_count")
    windows = (
        rows.filter(is_merchant_purchase())
        .groupBy("merchant_id", window("authorized_at", ALERT_WINDOW, ALERT_SLIDE))
        .agg(
            count("*").alias("attempt_count"),
            count_if(is_declined).alias("declined_count"),
            sum_where(is_declined).alias("declined_amount"),
        )
        .filter(declined_count >= MIN_DECLINES)
        .withColumn("window_start", col("window.start"))
        .select(*ALERT_KEYS, "attempt_count", declined_count, "declined_amount")
    )

    def refresh_alerts(publication: Publication, candidates: DataFrame) -> None:
        if DECLINE_ALERTS in publication.base:
            candidates = get_latest_records(
                candidates.union(publication.base.read(DECLINE_ALERTS)),
                ALERT_KEYS,
                "attempt_count",
            )
        publication.replace(
            DECLINE_ALERTS,
            candidates.filter(declined_count * 2 >= col("attempt_count")),
        )

    return build_publishing_writer(windows, output_dir, refresh_alerts, mode="update")


def stream_merchant_decline_alerts(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Alert on merchants with a spike in declined purchases, a sign of card testing fraud."""
    source = Dataset.open(spark, input_dir)
    return run_stream(
        decline_alert_writer, source, TRANSACTIONS, "created_at", output_dir, inbox
    ).read(DECLINE_ALERTS)

"""Streaming jobs that process payment, status and block requests and keep the stored tables up to date.

Each micro-batch applies the batch job rules to the tables published by the previous micro-batch. A stream's output
is therefore a complete dataset that any other job can read.
"""

from collections.abc import Callable
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from cardmill.functions.amounts import cast_to_total
from cardmill.functions.times import day_of, timestamp_literal
from cardmill.model.declarations import MONEY_TOTAL
from cardmill.model.defaults import SYSTEM_ACTOR
from cardmill.model.feeds import PAYMENT_REQUESTS, SERVICE_REQUESTS
from cardmill.model.tables import ACCOUNTS, CARDS, LIMITS, STATUS_HISTORY, TRANSACTIONS
from cardmill.operators.relational import lookup_join, union_all
from cardmill.plans.effects import Effects, stage
from cardmill.plans.lifecycle import HISTORY_COLUMNS, build_transition_effects
from cardmill.plans.outcomes import (
    PAYMENT_OUTCOMES,
    SERVICE_OUTCOMES,
    service_outcomes,
    get_unprocessed_events,
)
from cardmill.plans.payments import (
    OUTCOME_COLUMNS,
    read_ledger_for_request_days,
    build_payment_effects,
)
from cardmill.processing.lifecycle import (
    TRANSITION_KINDS,
    get_applied_transitions,
    build_history_rows,
    evaluate_transitions,
)
from cardmill.processing.payments import authorize, card_profiles, prepare_requests
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders, Listing, Part
from cardmill.sources.publication import Publication
from cardmill.streaming.runner import build_publishing_writer, run_stream, run_streams
from cardmill.streaming.state import StateTable

# Latest payment request timestamp per card. Out-of-order requests are evaluated and posted at this timestamp.
CARD_WATERMARKS = StateTable("card_clocks", ("card_id",))
STATUS_TRANSITIONS = "status_moves"


def _filter_to_batch_cards(batch_df: DataFrame, *dfs: DataFrame) -> list[DataFrame]:
    """Filter each DataFrame to the cards in ``batch_df``, so later joins do not shuffle unrelated rows."""
    card_ids = batch_df.select("card_id").distinct()
    return [lookup_join(df, card_ids, "card_id", "left_semi") for df in dfs]


def _max_authorization_date(spark: SparkSession, part: Part) -> date:
    """Return the latest authorization date in a ledger part."""
    transactions = Dataset(
        spark, {TRANSACTIONS.name: Listing(TRANSACTIONS.ddl, (part,))}
    )[TRANSACTIONS]
    return transactions.agg(F.max(day_of("authorized_at"))).first()[0] or date.min


def _prune_ledger_before(
    tables: Dataset, day: date, get_max_date: Callable[[Part], date]
) -> Dataset:
    """Prune ledger parts that are not partitioned by month and end before ``day``.

    Spark cannot skip row groups on a TIMESTAMP_NTZ column, so every micro-batch would otherwise scan them in full.
    """
    schema, parts = tables.listing(TRANSACTIONS.name)
    retained_parts = tuple(
        part for part in parts if part.month or get_max_date(part) >= day
    )
    return Dataset(tables.spark, {TRANSACTIONS.name: Listing(schema, retained_parts)})


def _process_payments(
    tables: Dataset,
    batch_df: DataFrame,
    get_max_date: Callable[[Part], date],
    transitions: DataFrame | None = None,
) -> list[Effects]:
    # Materialize the new requests first, because each use of a micro-batch rescans all of its files and columns.
    requests = prepare_requests(
        get_unprocessed_events(tables, PAYMENT_REQUESTS, batch_df)
    )
    min_requested_at = requests.agg(F.min("requested_at")).first()[0] or datetime.max
    request_times = requests.select("card_id", col("requested_at").alias("latest_at"))
    # A watermark at or before the earliest request cannot delay any request, so its day's ledger rows are not needed.
    is_ahead = col("latest_at") > timestamp_literal(min_requested_at)
    watermarks = materialize(
        CARD_WATERMARKS.rows_for(
            requests, tables, initial=request_times.limit(0)
        ).filter(is_ahead)
    )
    pruned_tables = _prune_ledger_before(tables, min_requested_at.date(), get_max_date)
    ledger = read_ledger_for_request_days(
        pruned_tables,
        union_all([request_times, watermarks]).withColumnRenamed(
            "latest_at", "requested_at"
        ),
    )
    profiles = card_profiles(
        *_filter_to_batch_cards(
            requests, tables[CARDS], tables[ACCOUNTS], tables[LIMITS], ledger
        )
    )
    profiles = profiles.drop("latest_at").join(watermarks, "card_id", "left")
    decisions = materialize(authorize(requests, profiles, transitions, prepared=True))
    new_watermarks = decisions.groupBy("card_id").agg(
        F.max("effective_at").alias("latest_at")
    )
    return [
        build_payment_effects(tables, decisions),
        CARD_WATERMARKS.upsert(tables, new_watermarks),
    ]


def _process_status_transitions(
    tables: Dataset, batch_df: DataFrame
) -> tuple[DataFrame, list[Effects]]:
    requests = materialize(
        get_unprocessed_events(
            tables,
            SERVICE_REQUESTS,
            batch_df.filter(col("request_kind").isin(*TRANSITION_KINDS)),
        )
    )
    (cards,) = _filter_to_batch_cards(requests, tables[CARDS])
    decisions = materialize(evaluate_transitions(requests, cards))
    outcomes = Effects(added={SERVICE_OUTCOMES: service_outcomes(decisions)})
    return decisions, [
        build_transition_effects(tables[CARDS], decisions, SYSTEM_ACTOR),
        outcomes,
    ]


def authorization_writer(
    requests: DataFrame, output_dir: str, source: Dataset
) -> DataStreamWriter:
    """Build a writer that runs ``authorize`` on payment requests and publishes the outcomes, ledger and accounts."""
    get_max_date = cache(partial(_max_authorization_date, source.spark))

    def stage_batch(publication: Publication, batch_df: DataFrame) -> None:
        stage(publication, *_process_payments(publication.base, batch_df, get_max_date))

    return build_publishing_writer(
        requests, output_dir, stage_batch, source=source.without(CARD_WATERMARKS.name)
    )


def stream_authorizations(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Authorize payment requests as they arrive, persisting balances and daily spend across restarts."""
    source = Dataset.open(spark, input_dir)
    build_writer = partial(authorization_writer, source=source)
    published = run_stream(
        build_writer, source, PAYMENT_REQUESTS, "requested_at", output_dir, inbox
    )
    return published.added_since(source, PAYMENT_OUTCOMES).select(*OUTCOME_COLUMNS)


def lifecycle_writer(
    requests: DataFrame, output_dir: str, source: Dataset
) -> DataStreamWriter:
    """Build a writer that runs ``evaluate_transitions`` on STATUS and BLOCK requests.

    The writer publishes the outcomes, cards, status history and log.
    """

    def stage_batch(publication: Publication, batch_df: DataFrame) -> None:
        decisions, effects = _process_status_transitions(publication.base, batch_df)
        transitions = build_history_rows(decisions).select(
            "request_id", *HISTORY_COLUMNS
        )
        stage(publication, *effects, Effects(added={STATUS_TRANSITIONS: transitions}))

    return build_publishing_writer(
        requests, output_dir, stage_batch, source=source.without(STATUS_TRANSITIONS)
    )


def stream_card_lifecycle(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Apply status and block requests as they arrive, and return one history row per applied transition."""
    source = Dataset.open(spark, input_dir)
    build_writer = partial(lifecycle_writer, source=source)
    return run_stream(
        build_writer, source, SERVICE_REQUESTS, "requested_at", output_dir, inbox
    ).read(STATUS_TRANSITIONS)


def card_events_writer(
    services: DataFrame, payments: DataFrame, output_dir: str, source: Dataset
) -> DataStreamWriter:
    """Build a writer that processes service and payment requests together and publishes all tables.

    The two streams are interleaved in event-time order, as in ``replay_card_events``.
    """
    events = union_all(
        [
            services.select(struct("*").alias("service")),
            payments.select(struct("*").alias("payment")),
        ]
    )
    get_max_date = cache(partial(_max_authorization_date, source.spark))

    def stage_batch(publication: Publication, batch_df: DataFrame) -> None:
        service_df, payment_df = (
            batch_df.filter(col(kind).isNotNull()).select(f"{kind}.*")
            for kind in events.columns
        )
        decisions, effects = _process_status_transitions(publication.base, service_df)
        stage(
            publication,
            *effects,
            *_process_payments(
                publication.base,
                payment_df,
                get_max_date,
                get_applied_transitions(decisions),
            ),
        )

    return build_publishing_writer(
        events, output_dir, stage_batch, source=source.without(CARD_WATERMARKS.name)
    )


def summarize_cards(tables: Dataset) -> DataFrame:
    """Return each card's status and balances, with control totals for its ledger and status history."""
    ledger_totals = (
        tables[TRANSACTIONS]
        .groupBy("card_id")
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    history_counts = (
        tables[STATUS_HISTORY].groupBy("card_id").agg(count("*").alias("moves"))
    )
    card_accounts = tables[CARDS].join(tables[ACCOUNTS], "card_id", "left")
    return (
        card_accounts.join(ledger_totals, "card_id", "left")
        .join(history_counts, "card_id", "left")
        .select(
            "card_id",
            "status",
            "activated_at",
            "cancelled_at",
            *[
                col(name).cast(MONEY_TOTAL)
                for name in ("balance", "available_balance", "pending_amount")
            ],
            zeroifnull("rows").alias("ledger_count"),
            cast_to_total(col("amount")).alias("ledger_amount"),
            zeroifnull("moves").alias("history_count"),
        )
    )


def stream_stored_tables(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update cards, accounts, ledger and history from both request streams, and return a summary per card.

    If given, ``inbox`` must contain the subdirectories ``card_requests`` and ``transaction_requests``.
    """
    source = Dataset.open(spark, input_dir)
    feeds = (SERVICE_REQUESTS, PAYMENT_REQUESTS)
    inboxes = [f"{inbox}/{feed.name}" for feed in feeds] if inbox else []
    build_writer = partial(card_events_writer, source=source)
    return summarize_cards(
        run_streams(build_writer, source, feeds, "requested_at", output_dir, inboxes)
    )

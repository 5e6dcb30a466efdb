"""Matching authorization holds to their clearings in the payment request stream.

There is no watermark: the feed is not validated, so one bad timestamp could advance it and drop all later requests.
Instead, holds and clearings are stored in a published table, and each micro-batch is joined to the stored events
from the same and adjacent periods.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, floor, unix_date
from pyspark.sql.streaming import DataStreamWriter

from cardmill.functions.predicates import has_status, is_spend
from cardmill.functions.rules import fill_argument_defaults
from cardmill.functions.times import day_of, timestamp_literal
from cardmill.model.defaults import RUN_AT
from cardmill.model.feeds import PAYMENT_ARGUMENTS, PAYMENT_REQUESTS
from cardmill.operators.relational import lookup_join, union_all
from cardmill.plans.outcomes import exclude_seen_events
from cardmill.processing.clearing import CLEARING_STATUSES, HOLD_KEYS
from cardmill.sources.dataset import Dataset, Folders
from cardmill.sources.publication import Publication
from cardmill.streaming.runner import build_publishing_writer, run_stream

EVENTS = "hold_events"
CLEARINGS = "hold_clearings"

CLEARING_PERIOD = timedelta(days=7)
# By default, a hold is reported as uncleared one day after its clearing period ends.
UNCLEARED_BEFORE = RUN_AT - CLEARING_PERIOD - timedelta(days=1)


def _select_join_side(events: DataFrame, prefix: str, *statuses: str) -> DataFrame:
    column_by_suffix = {
        "request_id": "request_id",
        "at": "requested_at",
        "amount": "amount",
        "status": "status",
    }
    prefixed_columns = [
        col(column).alias(f"{prefix}_{suffix}")
        for suffix, column in column_by_suffix.items()
    ]
    return events.filter(has_status(*statuses)).select(
        *HOLD_KEYS, "period", *prefixed_columns
    )


def join_holds_to_clearings(
    hold_events: DataFrame, clearing_events: DataFrame
) -> DataFrame:
    """Join each hold to all clearings with the same card and authorization code within ``CLEARING_PERIOD``.

    Events are bucketed into periods of that length, and the period is part of the join key. Adaptive query
    execution handles any remaining skew.
    """
    holds = _select_join_side(hold_events, "hold", "AUTHORIZED")
    clearings = _select_join_side(clearing_events, "clearing", *CLEARING_STATUSES)
    holds = holds.withColumn("period", explode(array("period", col("period") + 1)))
    is_within_period = (col("clearing_at") - col("hold_at")).between(
        timedelta(0), CLEARING_PERIOD
    )
    return (
        lookup_join(holds, clearings, [*HOLD_KEYS, "period"], "inner")
        .filter(is_within_period)
        .drop("period")
    )


def hold_clearing_writer(requests: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that publishes each hold, clearing and matched pair once, regardless of arrival order."""
    period = floor(unix_date(day_of("requested_at")) / CLEARING_PERIOD.days).alias(
        "period"
    )
    events = (
        requests.withColumns(fill_argument_defaults(PAYMENT_ARGUMENTS))
        .filter(is_spend() & has_status("AUTHORIZED", *CLEARING_STATUSES))
        .dropna(subset=HOLD_KEYS)
        .select("request_id", "requested_at", *HOLD_KEYS, "amount", "status", period)
    )

    def write_batch(publication: Publication, batch_df: DataFrame) -> None:
        stored_events = (
            publication.base.read(EVENTS)
            if EVENTS in publication.base
            else batch_df.limit(0)
        )
        new_events = publication.append(
            EVENTS,
            exclude_seen_events(batch_df.distinct(), stored_events, "request_id"),
        )
        # This collects only one value per week to the driver, regardless of request volume.
        periods = {
            batch_period + offset
            for (batch_period,) in new_events.select("period").distinct().collect()
            for offset in (-1, 0, 1)
        }
        candidates = stored_events.filter(col("period").isin(periods))
        publication.append(
            CLEARINGS,
            union_all(
                [
                    join_holds_to_clearings(
                        new_events, union_all([candidates, new_events])
                    ),
                    join_holds_to_clearings(candidates, new_events),
                ]
            ),
        )

    return build_publishing_writer(events, output_dir, write_batch)


def build_clearing_report(
    events: DataFrame, clearings: DataFrame, uncleared_before: datetime
) -> DataFrame:
    """Return all matched hold-clearing pairs, plus unmatched holds placed before ``uncleared_before``."""
    holds_before_cutoff = _select_join_side(events, "hold", "AUTHORIZED").filter(
        col("hold_at") < timestamp_literal(uncleared_before)
    )
    uncleared = holds_before_cutoff.join(
        clearings.select("hold_request_id").distinct(), "hold_request_id", "left_anti"
    )
    return union_all([clearings, uncleared]).select(
        "hold_request_id",
        "clearing_request_id",
        "card_id",
        "authorization_code",
        "hold_at",
        "hold_amount",
        "clearing_at",
        "clearing_amount",
        "clearing_status",
        (col("clearing_amount") - col("hold_amount")).alias("amount_difference"),
    )


def stream_hold_clearing(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    inbox: str | None = None,
    uncleared_before: datetime = UNCLEARED_BEFORE,
) -> DataFrame:
    """Match each hold in the request stream to its later postings or reversals, and report uncleared holds."""
    source = Dataset.open(spark, input_dir)
    published = run_stream(
        hold_clearing_writer,
        source,
        PAYMENT_REQUESTS,
        "requested_at",
        output_dir,
        inbox,
    )
    return build_clearing_report(
        published.read(EVENTS), published.read(CLEARINGS), uncleared_before
    )

"""Outcome tables that record the result of every request and change, so that each is processed exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cardmill.functions.json_text import row_to_json
from cardmill.functions.predicates import has_outcome
from cardmill.model.declarations import Table
from cardmill.model.feeds import PAYMENT_REQUESTS, ROW_CHANGES, SERVICE_REQUESTS
from cardmill.operators.relational import lookup_join
from cardmill.sources.dataset import Dataset

PAYMENT_OUTCOMES = "payment_outcomes"
SERVICE_OUTCOMES = "service_outcomes"
CHANGE_OUTCOMES = "change_outcomes"
OUTCOME_TABLE_BY_FEED = {
    PAYMENT_REQUESTS: PAYMENT_OUTCOMES,
    SERVICE_REQUESTS: SERVICE_OUTCOMES,
    ROW_CHANGES: CHANGE_OUTCOMES,
}

# Columns that only some kinds of service request have.
_SERVICE_DETAIL_TYPES = {
    "card_id": "string",
    "customer_id": "string",
    "card_type_id": "bigint",
    "template_id": "string",
    "design_id": "string",
    "previous_status": "string",
    "new_status": "string",
}


def exclude_seen_events(
    events: DataFrame, seen_events: DataFrame, key: str
) -> DataFrame:
    """Return the events whose id, in column ``key``, does not appear in ``seen_events``."""
    # Ids mostly increase over time, so a range filter lets the scan skip most files from earlier runs.
    min_id, max_id = events.agg(F.min(key), F.max(key)).first()
    seen_ids = seen_events.select(key).filter(
        col(key).between(lit(min_id), lit(max_id))
    )
    return lookup_join(events, seen_ids, key, "left_anti")


def get_unprocessed_events(
    tables: Dataset, feed: Table, events: DataFrame | None = None
) -> DataFrame:
    """Return the ``events`` that have no outcome in ``tables`` yet. ``events`` defaults to all rows of ``feed``."""
    events = tables[feed] if events is None else events
    outcome_table = OUTCOME_TABLE_BY_FEED[feed]
    return (
        exclude_seen_events(events, tables.read(outcome_table), feed.key)
        if outcome_table in tables
        else events
    )


def _with_rejected_request(decisions: DataFrame, feed: Table) -> DataFrame:
    """Add each rejected request's full payload as JSON. Accepted requests are captured by the rows they create."""
    payload = struct(*[name for name in feed.columns if name in decisions.columns])
    return decisions.withColumn(
        "rejected_request", when(has_outcome("REJECTED"), row_to_json(payload))
    )


def payment_outcomes(decisions: DataFrame) -> DataFrame:
    """Convert payment decisions to ``PAYMENT_OUTCOMES`` rows."""
    return _with_rejected_request(decisions, PAYMENT_REQUESTS).select(
        "request_id",
        "requested_at",
        "card_id",
        "outcome",
        "reason",
        "error_code",
        "transaction_id",
        "rejected_request",
    )


def service_outcomes(decisions: DataFrame) -> DataFrame:
    """Convert decisions on any kind of service request to ``SERVICE_OUTCOMES`` rows."""
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in _SERVICE_DETAIL_TYPES.items()
        if name not in decisions.columns
    }
    conformed = _with_rejected_request(decisions, SERVICE_REQUESTS).withColumns(
        missing_columns
    )
    outcome_columns = ["outcome", "error_reason", "error_code", "rejected_request"]
    return conformed.select(
        "request_id",
        "requested_at",
        "request_kind",
        *_SERVICE_DETAIL_TYPES,
        *outcome_columns
    )


def change_outcomes(replayed: DataFrame) -> DataFrame:
    """Convert replayed changes to ``CHANGE_OUTCOMES`` rows, retaining the attempted values of rejected changes."""
    refused_values = when(col("refusal").isNotNull(), col("written")).alias(
        "refused_values"
    )
    return replayed.select(
        "change_id",
        "changed_at",
        "table_name",
        "operation",
        "record_id",
        "refusal",
        refused_values,
    )

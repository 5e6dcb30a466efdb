"""Account takeover signals: contact detail changes shortly before online purchases."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from cardmill.functions.amounts import cast_to_total
from cardmill.functions.predicates import has_status, is_operation, is_purchase
from cardmill.functions.rules import fill_argument_defaults
from cardmill.model.feeds import PAYMENT_ARGUMENTS, PAYMENT_REQUESTS, REQUEST_ORDER
from cardmill.model.tables import CARDS, CUSTOMERS
from cardmill.operators.relational import lookup_join, union_all
from cardmill.operators.timeline import Timeline, nearest_non_null, total
from cardmill.plans.changes import get_write_history, replay_table
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders

CONTACT_COLUMNS = ("email", "phone")
MONITORING_WINDOW = timedelta(hours=48)


def find_contact_changes(write_history: DataFrame) -> DataFrame:
    """Return the customer updates that change an email address or phone number."""
    updates = write_history.filter(is_operation("UPDATE")).select(
        "change_id",
        col("record_id").alias("customer_id"),
        "changed_at",
        "changed_by",
        *[
            (~equal_null(f"before.{name}", f"after.{name}")).alias(f"{name}_changed")
            for name in CONTACT_COLUMNS
        ],
    )
    return updates.filter("email_changed OR phone_changed")


def _window_boundary(timestamp: Column, requests: int, cards: int) -> Column:
    return struct(
        timestamp.alias("changed_at"),
        lit(requests).alias("requests"),
        lit(cards).alias("cards"),
        (col("amount") * requests).alias("amount"),
    )


def find_purchases_after_changes(
    changes: DataFrame, cards: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the contact changes followed by online purchase requests within ``MONITORING_WINDOW``.

    Joining changes to requests would be quadratic for a high-volume customer, so this uses a sweep line. Each
    request counts toward all changes in the interval from ``MONITORING_WINDOW`` before it up to its own timestamp.
    It adds to the distinct card count only for the part of that interval after the card's previous request.
    Running sums over the interval boundaries give the aggregates for each change.
    """
    monitored_cards = lookup_join(
        cards, changes.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    is_online_purchase = (
        col("is_online")
        & (col("amount") > 0)
        & is_purchase()
        & has_status("AUTHORIZED")
    )
    online_purchases = requests.withColumns(
        fill_argument_defaults(PAYMENT_ARGUMENTS)
    ).filter(is_online_purchase)
    deduplicated = online_purchases.select(
        "card_id", *REQUEST_ORDER, "amount"
    ).distinct()
    purchases = materialize(
        lookup_join(
            deduplicated,
            monitored_cards.select("card_id", "customer_id"),
            "card_id",
            "inner",
        )
    )

    requested_at = col("requested_at")
    boundaries = array(
        _window_boundary(requested_at - MONITORING_WINDOW, requests=1, cards=0),
        _window_boundary(
            greatest(requested_at - MONITORING_WINDOW, "previous_at"),
            requests=0,
            cards=1,
        ),
        _window_boundary(requested_at, requests=-1, cards=-1),
    )
    intervals = (
        Timeline.of(purchases, ["card_id"], REQUEST_ORDER)
        .preceding(previous_at=nearest_non_null(requested_at))
        .rows
    )
    events = materialize(
        union_all(
            [changes, intervals.select("customer_id", "request_id", inline(boundaries))]
        )
    )
    # Interval boundaries have a null change_id, so they sort before changes with the same timestamp.
    timeline = Timeline.of(
        events, ["customer_id"], ["changed_at", "change_id", "request_id"]
    ).preceding(
        request_count=total(col("requests")),
        card_count=total(col("cards")),
        requested=total(col("amount")),
    )
    timeline = timeline.following(
        first_request_at=nearest_non_null(when(col("requests") < 0, col("changed_at")))
    )
    return timeline.rows.filter(
        col("change_id").isNotNull() & (col("request_count") > 0)
    ).select(
        *changes.columns,
        "request_count",
        "card_count",
        cast_to_total(col("requested")).alias("requested_amount"),
        "first_request_at",
    )


def takeover_signals(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Flag changes to a customer's email or phone that are quickly followed by online spending."""
    tables = Dataset.open(spark, input_dir)
    contacts = CUSTOMERS.narrowed(*CONTACT_COLUMNS)
    changes = find_contact_changes(
        get_write_history(tables, contacts, replay_table(tables, contacts))
    )
    return find_purchases_after_changes(
        changes, tables[CARDS], tables[PAYMENT_REQUESTS]
    )

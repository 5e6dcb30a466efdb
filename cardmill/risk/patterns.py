"""Suspicious patterns in the ledger: transaction bursts, duplicate charges and compromised merchants."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    when,
    window,
)

from cardmill.functions.predicates import (
    has_status,
    is_active_charge,
    is_merchant_purchase,
    is_spend,
)
from cardmill.model.tables import LEDGER_ORDER, STATUS_HISTORY, TRANSACTIONS
from cardmill.operators.relational import lookup_join
from cardmill.operators.timeline import Timeline, nearest_non_null
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders

BURST_GAP = timedelta(seconds=300)
MIN_BURST_ATTEMPTS = 5
RETRY_GAP = timedelta(seconds=120)
# Lookback range (min, max) before a fraud block in which a purchase counts as a possible point of compromise.
COMPROMISE_TO_BLOCK_RANGE = (timedelta(hours=24), timedelta(hours=840))
MIN_BLOCKED_CARDS = 3


def find_bursts(transactions: DataFrame) -> DataFrame:
    """Sessionize each card's spend attempts and return the bursts with at least ``MIN_BURST_ATTEMPTS`` attempts.

    A gap longer than ``BURST_GAP`` starts a new burst. Attempts are bucketed into tumbling windows (slots) of that
    length, so all attempts in a slot belong to the same burst. Sessionizing the slots bounds each window partition
    by the time range, regardless of the card's transaction volume.
    """
    slot = window("authorized_at", f"{BURST_GAP.total_seconds():.0f} seconds")["start"]
    attempts = transactions.filter(is_spend()).withColumn("slot", slot)
    card_window = Window.partitionBy("card_id").orderBy("slot")
    is_same_burst = col("first_at") - lag("last_at").over(card_window) <= BURST_GAP
    burst_slots = (
        attempts.groupBy("card_id", "slot")
        .agg(
            F.min("authorized_at").alias("first_at"),
            F.max("authorized_at").alias("last_at"),
            count("*").alias("n"),
        )
        .withColumn("own_start", when(~is_same_burst.eqNullSafe(True), col("first_at")))
        .withColumn("burst_start", F.max("own_start").over(card_window))
        .groupBy("card_id", "burst_start")
        .agg(
            F.sum("n").alias("n"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
        .filter(col("n") >= MIN_BURST_ATTEMPTS)
        .withColumn(
            "slot", explode(sequence("first_slot", "last_slot", lit(BURST_GAP)))
        )
    )
    return (
        lookup_join(attempts, burst_slots, ["card_id", "slot"], "inner")
        .groupBy("card_id", "burst_start")
        .agg(
            F.max("authorized_at").alias("burst_end"),
            count("*").alias("attempt_count"),
            count_if(has_status("DECLINED")).alias("declined_count"),
            count_distinct("merchant_id").alias("merchant_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def velocity_alerts(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find bursts of rapid payment attempts on one card, as candidates for a fraud block."""
    return find_bursts(Dataset.open(spark, input_dir)[TRANSACTIONS])


def find_double_charges(transactions: DataFrame) -> DataFrame:
    """Return charges made within ``RETRY_GAP`` of a previous one with the same card, merchant, amount and currency."""
    keys = ["card_id", "merchant_id", "amount", "billing_currency"]
    timeline = Timeline.of(
        transactions.filter(is_active_charge()), keys, LEDGER_ORDER
    ).preceding(
        previous_transaction_id=nearest_non_null(col("transaction_id")),
        previous_authorized_at=nearest_non_null(col("authorized_at")),
    )
    return timeline.rows.filter(
        col("authorized_at") - col("previous_authorized_at") <= RETRY_GAP
    ).select(
        "transaction_id",
        "previous_transaction_id",
        "card_id",
        "merchant_id",
        "amount",
        "authorized_at",
        "previous_authorized_at",
    )


def duplicate_charges(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find purchases that were charged twice under different transaction IDs, as happens when a caller retries."""
    return find_double_charges(Dataset.open(spark, input_dir)[TRANSACTIONS])


def find_compromised_merchants(
    transactions: DataFrame, history: DataFrame
) -> DataFrame:
    """Find merchants where at least ``MIN_BLOCKED_CARDS`` cards were used in the weeks before their first fraud block.

    ``lift`` is the fraction of a merchant's cards blocked in this way, divided by the fraction across all merchants.
    """
    fraud_blocks = history.filter(col("new_status") == "BLOCKED_FRAUD")
    first_blocks = fraud_blocks.groupBy("card_id").agg(
        F.min("changed_at").alias("blocked_at")
    )
    suspect_at = when(
        (col("blocked_at") - col("authorized_at")).between(*COMPROMISE_TO_BLOCK_RANGE),
        col("authorized_at"),
    )
    merchant_stats = materialize(
        lookup_join(
            transactions.filter(is_merchant_purchase()), first_blocks, "card_id"
        )
        .groupBy("merchant_id", "card_id")
        .agg(F.min(suspect_at).alias("first_at"), F.max(suspect_at).alias("last_at"))
        .groupBy("merchant_id")
        .agg(
            count("first_at").alias("blocked_cards"),
            count("*").alias("all_cards"),
            F.min("first_at").alias("first_suspect_at"),
            F.max("last_at").alias("last_suspect_at"),
        )
    )
    overall_rate = merchant_stats.select(
        F.sum("blocked_cards") / F.sum("all_cards")
    ).scalar()
    lift = col("blocked_cards") / col("all_cards") / overall_rate
    return merchant_stats.filter(col("blocked_cards") >= MIN_BLOCKED_CARDS).withColumn(
        "lift", lift
    )


def common_point_of_compromise(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find merchants where an unusually high number of cards were used shortly before being blocked for fraud."""
    tables = Dataset.open(spark, input_dir)
    return find_compromised_merchants(tables[TRANSACTIONS], tables[STATUS_HISTORY])

"""Reports on declines, returns and disputes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from cardmill.functions.predicates import (
    has_status,
    has_type,
    is_merchant_purchase,
    is_purchase,
    is_spend,
)
from cardmill.functions.times import month_of
from cardmill.model import codes
from cardmill.model.declarations import MONEY_TOTAL
from cardmill.model.tables import (
    CARD_TYPES,
    CARDS,
    LEDGER_ORDER,
    STATUS_HISTORY,
    TRANSACTIONS,
)
from cardmill.operators.blocks import Blocks
from cardmill.operators.relational import mode_by_key, lookup_join, union_all
from cardmill.operators.timeline import Timeline, nearest_non_null, total
from cardmill.reports.cards import get_product_classes
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders

MIN_PURCHASES_TO_RANK = 20
LOSS_STATUSES = ("BLOCKED_FRAUD", "LOST", "STOLEN")


def report_declines(
    transactions: DataFrame, cards: DataFrame, card_types: DataFrame
) -> DataFrame:
    """Compute decline counts and rates by reason for the spend attempts in each month, product class and channel."""
    channel = (
        when(col("is_online"), "ONLINE")
        .when(col("is_contactless"), "CONTACTLESS")
        .otherwise("OTHER")
    )
    reason = when(has_status("DECLINED"), coalesce("decline_reason", lit("UNSTATED")))
    keys = {
        "report_month": month_of("authorized_at"),
        "channel": channel,
        "decline_reason": reason,
    }
    per_card = (
        transactions.filter(is_spend())
        .withColumns(keys)
        .groupBy("card_id", *keys)
        .count()
    )
    segment_keys = ["report_month", "product_class", "channel"]
    per_reason = (
        per_card.join(get_product_classes(cards, card_types), "card_id", "left")
        .fillna({"product_class": "UNKNOWN"})
        .groupBy(*segment_keys, "decline_reason")
        .agg(F.sum("count").alias("declined_count"), count("*").alias("card_count"))
    )
    # Non-declined attempts are grouped under a null reason, so this sum covers all attempts in the segment.
    attempt_count = F.sum("declined_count").over(Window.partitionBy(*segment_keys))
    return (
        per_reason.withColumn("attempt_count", attempt_count)
        .withColumn("decline_rate", col("declined_count") / col("attempt_count"))
        .filter(col("decline_reason").isNotNull())
    )


def decline_report(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Report payment decline reasons per month, product class and channel."""
    tables = Dataset.open(spark, input_dir)
    return report_declines(tables[TRANSACTIONS], tables[CARDS], tables[CARD_TYPES])


def match_returns_to_purchases(transactions: DataFrame) -> DataFrame:
    """Match each refund, reversal and chargeback to the latest prior purchase by card and authorization code.

    Purchases and returns share one timeline per card and code. Each purchase stores the running total of earlier
    returns, so the amount returned against it is a difference of running totals, which avoids a self-join.
    """
    entries = transactions.filter(
        ~has_status("DECLINED", "CANCELLED") & has_type("PURCHASE", *codes.RETURN_TYPES)
    )
    entries = entries.withColumns(
        {
            "is_return": ~is_purchase(),
            "returned_amount": when(~is_purchase(), F.abs("amount")),
        }
    )
    has_auth_code = col("authorization_code").isNotNull()
    purchase = when(
        is_purchase(), struct("transaction_id", "amount", "returned_before")
    )
    keys = ["card_id", "authorization_code"]
    order_by = ["authorized_at", "is_return", "transaction_id"]
    with_auth_code = entries.filter(has_auth_code).select(
        *keys, *order_by, "transaction_type", "amount", "returned_amount"
    )
    timeline = (
        Timeline.in_blocks(with_auth_code, Blocks.plan(with_auth_code, keys, order_by))
        .preceding(returned_before=total(col("returned_amount")))
        .preceding(purchase=nearest_non_null(purchase))
    )
    returned_to_date = (
        col("returned_before")
        + col("returned_amount")
        - col("purchase.returned_before")
    )
    match_status = when(col("purchase").isNull(), "UNMATCHED").when(
        returned_to_date > col("purchase.amount"), "EXCESS"
    )
    return (
        union_all([timeline.rows, entries.filter(~has_auth_code)])
        .filter("is_return")
        .select(
            "transaction_id",
            "card_id",
            "transaction_type",
            "returned_amount",
            col("purchase.transaction_id").alias("purchase_id"),
            col("purchase.amount").alias("purchase_amount"),
            returned_to_date.cast(MONEY_TOTAL).alias("returned_to_date"),
            match_status.otherwise("MATCHED").alias("verdict"),
        )
    )


def match_refunds(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Match returns to purchases and flag those that are unmatched or cumulatively exceed the purchase amount."""
    return match_returns_to_purchases(Dataset.open(spark, input_dir)[TRANSACTIONS])


def rank_merchants_by_dispute_rate(transactions: DataFrame) -> DataFrame:
    """Rank merchants by monthly dispute rate on settled purchases, labeling each with its most frequent name.

    Merchants below ``MIN_PURCHASES_TO_RANK`` get a null rank, and ties share a rank. Ranks come from a running count
    over the distinct rates, which avoids sorting all of a month's merchants in a single task.
    """
    purchases = transactions.filter(
        is_merchant_purchase() & has_status(*codes.SETTLED_STATUSES)
    )
    monthly = purchases.groupBy(
        "merchant_id", month_of("authorized_at").alias("report_month")
    ).agg(
        count("*").alias("purchase_count"),
        count_distinct("card_id").alias("card_count"),
        count_if(has_status("DISPUTED")).alias("dispute_count"),
        count_if(has_status("REVERSED")).alias("reversal_count"),
    )
    rates = materialize(
        monthly.withColumn("dispute_rate", col("dispute_count") / col("purchase_count"))
    )
    is_ranked = col("purchase_count") >= MIN_PURCHASES_TO_RANK
    rank_keys = ["report_month", "dispute_rate"]
    rate_counts = rates.filter(is_ranked).groupBy(*rank_keys).count()
    timeline = Timeline.of(
        rate_counts,
        ["report_month"],
        ["dispute_rate"],
        spread_like=rates.filter(is_ranked),
    )
    ranks = timeline.following(worse=total(col("count"))).rows
    with_names = rates.join(
        mode_by_key(purchases, "merchant_id", "merchant_name"), "merchant_id", "left"
    )
    return lookup_join(with_names, ranks, rank_keys).select(
        "merchant_id",
        "report_month",
        "merchant_name",
        *rates.columns[2:],
        when(is_ranked, col("worse") + 1).cast("int").alias("dispute_rank"),
    )


def merchant_dispute_rates(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Rank merchants by dispute rate for each month."""
    return rank_merchants_by_dispute_rate(Dataset.open(spark, input_dir)[TRANSACTIONS])


def _count_earlier_purchases(disputes: DataFrame, transactions: DataFrame) -> DataFrame:
    """For each dispute with a merchant ID, count the card's strictly earlier posted purchases at that merchant."""
    keys = ["card_id", "merchant_id"]
    dispute_rows = disputes.filter(col("merchant_id").isNotNull()).select(
        *keys, *LEDGER_ORDER, lit(0).alias("bought")
    )
    posted = transactions.filter(is_merchant_purchase() & has_status("POSTED"))
    matched = lookup_join(
        posted, dispute_rows.select(*keys).distinct(), keys, "left_semi"
    )
    purchase_counts = materialize(
        matched.groupBy(*keys, "authorized_at").agg(count("*").alias("bought"))
    )
    timeline = Timeline.of(
        union_all([dispute_rows, purchase_counts]),
        keys,
        ["authorized_at", "bought", "transaction_id"],
    )
    running_counts = timeline.preceding(earlier_purchases=total(col("bought"))).rows
    return running_counts.filter(col("bought") == 0).select(
        "transaction_id", "earlier_purchases"
    )


def gather_dispute_evidence(
    transactions: DataFrame, cards: DataFrame, history: DataFrame
) -> DataFrame:
    """Enrich each dispute with the card's as-of status, next loss report, and prior purchase and dispute counts."""
    disputed = transactions.filter(has_status("DISPUTED"))
    disputes = materialize(
        disputed.select("card_id", "merchant_id", "amount", *LEDGER_ORDER)
    )
    status_changes = history.select(
        "card_id", col("changed_at").alias("authorized_at"), "history_id", "new_status"
    )
    event_time = col("authorized_at")
    status = col("new_status")
    is_dispute = col("transaction_id").isNotNull()
    # Status changes have a null transaction ID, so they sort before disputes with the same timestamp.
    timeline = Timeline.of(
        union_all([disputes, status_changes]),
        ["card_id"],
        [*LEDGER_ORDER, "history_id"],
    ).preceding(
        status_then=nearest_non_null(status),
        seen=total(is_dispute.cast("int")),
        previous_at=nearest_non_null(when(is_dispute, event_time)),
    )
    # Disputes with the same timestamp must not count each other as earlier, so all use the first one's running count.
    count_at_first_tie = when(
        is_dispute & ~event_time.eqNullSafe(col("previous_at")), col("seen")
    )
    timeline = timeline.preceding(
        seen_by_peer=nearest_non_null(count_at_first_tie)
    ).following(
        report=nearest_non_null(
            when(status.isin(*LOSS_STATUSES), struct(status, event_time))
        )
    )
    cases = lookup_join(
        timeline.rows.filter(is_dispute),
        cards.select("card_id", "customer_id"),
        "card_id",
    )
    return cases.join(
        _count_earlier_purchases(disputes, transactions), "transaction_id", "left"
    ).select(
        "transaction_id",
        "card_id",
        "customer_id",
        "merchant_id",
        "amount",
        event_time,
        "status_then",
        col("report.new_status").alias("reported_status"),
        col("report.authorized_at").alias("reported_at"),
        zeroifnull("earlier_purchases").alias("earlier_purchases"),
        coalesce(count_at_first_tie, "seen_by_peer").alias("earlier_disputes"),
    )


def dispute_case_files(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Gather the evidence that an analyst needs for each disputed transaction."""
    tables = Dataset.open(spark, input_dir)
    return gather_dispute_evidence(
        tables[TRANSACTIONS], tables[CARDS], tables[STATUS_HISTORY]
    )

"""Reports on card and customer spending."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cardmill.functions.amounts import cast_to_total, cents
from cardmill.functions.computed import last_four_digits
from cardmill.functions.predicates import has_status, is_active_charge, is_purchase
from cardmill.functions.times import day_of, month_of
from cardmill.model import codes
from cardmill.model.declarations import MONEY
from cardmill.model.tables import CARD_TYPES, CARDS, TRANSACTIONS
from cardmill.operators.relational import lookup_join
from cardmill.sources.dataset import Dataset, Folders

SUMMARY_KEYS = (
    "card_id",
    "statement_month",
    "transaction_type",
    "merchant_category_code",
    "billing_currency",
)
_PARTIAL_COUNTS = (
    "online_count",
    "international_count",
    "contactless_count",
    "reversal_count",
    "dispute_count",
)

# A subscription needs at least MIN_RECURRENCES charges, with every gap between them within MONTHLY_GAP_DAYS.
MIN_RECURRENCES = 3
MONTHLY_GAP_DAYS = (27, 34)


def _average_amount() -> Column:
    return (col("total_amount") / col("transaction_count")).cast("decimal(19,6)")


def summarize_monthly_spend(
    transactions: DataFrame, cards: DataFrame, card_types: DataFrame
) -> DataFrame:
    """Aggregate posted, reversed and disputed transactions by card, month, type, merchant category and currency.

    Amounts keep their sign and nothing is netted. ``reversal_count`` counts the status REVERSED, not the type
    REVERSAL. The ledger is aggregated before joining to cards, so high-volume cards do not skew the join.
    """
    aggregated = (
        transactions.filter(has_status(*codes.SETTLED_STATUSES))
        .withColumn("statement_month", month_of("authorized_at"))
        .groupBy(*SUMMARY_KEYS)
        .agg(
            count("*").alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_single_transaction"),
            F.min("authorized_at").alias("first_transaction_at"),
            F.max("authorized_at").alias("last_transaction_at"),
            count_if("is_online").alias("online_count"),
            count_if("is_international").alias("international_count"),
            count_if("is_contactless").alias("contactless_count"),
            count_if(has_status("REVERSED")).alias("reversal_count"),
            count_if(has_status("DISPUTED")).alias("dispute_count"),
        )
    )
    card_details = cards.join(card_types, "card_type_id").select(
        "card_id",
        "customer_id",
        "masked_pan",
        last_four_digits().alias("last_four_digits"),
        "product_class",
        "network",
    )
    return aggregated.join(card_details, "card_id").select(
        *card_details.columns,
        *SUMMARY_KEYS[1:],
        "transaction_count",
        "total_amount",
        _average_amount().alias("avg_amount"),
        "max_single_transaction",
        "first_transaction_at",
        "last_transaction_at",
        *_PARTIAL_COUNTS,
    )


def merge_summaries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge the summaries of two disjoint sets of transactions, preferring ``later`` for descriptive columns."""

    def pack_with_key(summary: DataFrame, side: str) -> DataFrame:
        # A struct join key is null-safe, so rows with a null category still match.
        return summary.select(
            struct(*SUMMARY_KEYS).alias("group"), struct(*later.columns).alias(side)
        )

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"later.{name}"), col(f"earlier.{name}")

    def sum_column_pair(name: str) -> Column:
        left, right = map(zeroifnull, get_column_pair(name))
        return left + right

    merged = {name: coalesce(*get_column_pair(name)) for name in later.columns} | {
        **{
            name: sum_column_pair(name)
            for name in ("transaction_count", *_PARTIAL_COUNTS)
        },
        "total_amount": cast_to_total(sum_column_pair("total_amount")),
        "max_single_transaction": greatest(*get_column_pair("max_single_transaction")),
        "first_transaction_at": least(*get_column_pair("first_transaction_at")),
        "last_transaction_at": greatest(*get_column_pair("last_transaction_at")),
    }
    joined = pack_with_key(earlier, "earlier").join(
        pack_with_key(later, "later"), "group", "full"
    )
    return joined.select(
        *[expr.alias(name) for name, expr in merged.items()]
    ).withColumn("avg_amount", _average_amount())


def monthly_spend_summary(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Summarize each card's spending per month, type, merchant category and currency."""
    tables = Dataset.open(spark, input_dir)
    return summarize_monthly_spend(
        tables[TRANSACTIONS], tables[CARDS], tables[CARD_TYPES]
    )


def aggregate_daily_spend(transactions: DataFrame) -> DataFrame:
    """Sum authorized and posted amounts by card, type and authorization date. Also supports streaming DataFrames."""
    return (
        transactions.filter(has_status(*codes.COUNTED_STATUSES))
        .groupBy(
            "card_id", "transaction_type", day_of("authorized_at").alias("spend_date")
        )
        .agg(
            count("*").alias("transaction_count"), F.sum("amount").alias("daily_amount")
        )
    )


def daily_spend(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute each card's daily totals by transaction type, as used in the daily limit check."""
    return aggregate_daily_spend(Dataset.open(spark, input_dir)[TRANSACTIONS])


def summarize_purchases_by_category(
    transactions: DataFrame, cards: DataFrame
) -> DataFrame:
    """Aggregate billed purchases by customer, currency, month and category, with share, rank and prior-month amount.

    Window functions run after aggregation, on one row per category and month regardless of a customer's volume.
    """
    purchases = transactions.filter(
        is_purchase() & has_status(*codes.BILLED_STATUSES) & (col("amount") > 0)
    )
    partition_keys = ["customer_id", "billing_currency"]
    month = "spend_month"
    category = "merchant_category_code"
    per_card = (
        purchases.fillna({category: "NONE"})
        .groupBy(
            "card_id",
            "billing_currency",
            month_of("authorized_at").alias(month),
            category,
        )
        .agg(count("*").alias("purchases"), F.sum("amount").alias("amount"))
    )
    totals = (
        per_card.join(cards.select("card_id", "customer_id"), "card_id")
        .groupBy(*partition_keys, month, category)
        .agg(
            F.sum("purchases").alias("purchase_count"),
            cast_to_total(F.sum("amount")).alias("total_amount"),
        )
        .repartition(*partition_keys)
    )
    amount = col("total_amount")
    month_window = Window.partitionBy(*partition_keys, month)
    category_window = Window.partitionBy(*partition_keys, category).orderBy(month)
    is_consecutive_month = lag(month).over(category_window) == add_months(month, -1)
    return totals.withColumns(
        {
            "month_share": amount.cast("double")
            / F.sum(amount).over(month_window).cast("double"),
            "category_rank": row_number().over(
                month_window.orderBy(amount.desc(), category)
            ),
            "previous_amount": cast_to_total(
                when(is_consecutive_month, lag(amount).over(category_window))
            ),
        }
    )


def spending_dashboard(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Break each customer's monthly purchases down by merchant category, for the app."""
    tables = Dataset.open(spark, input_dir)
    return summarize_purchases_by_category(tables[TRANSACTIONS], tables[CARDS])


def find_subscriptions(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Find recurring charges with the same card, merchant and amount where every interval is monthly.

    Charges are deduplicated by date first, so same-day duplicates count once and each window partition has at most
    one row per day.
    """
    keys = ["card_id", "merchant_id", "amount"]
    dates = (
        transactions.filter(is_active_charge())
        .select(*keys, day_of("authorized_at").alias("day"))
        .distinct()
    )
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy(*keys).orderBy("day"))
    )
    series = (
        dates.withColumn("gap", gap_days)
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("charge_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            bool_and(col("gap").between(*MONTHLY_GAP_DAYS)).alias("is_monthly"),
        )
    )
    subscriptions = series.filter(
        col("is_monthly") & (col("charge_count") >= MIN_RECURRENCES)
    ).drop("is_monthly")
    return lookup_join(
        subscriptions,
        cards.select("card_id", col("status").alias("card_status")),
        "card_id",
    )


def recurring_charges(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find the monthly subscriptions on each card, which a block or cancellation would interrupt."""
    tables = Dataset.open(spark, input_dir)
    return find_subscriptions(tables[TRANSACTIONS], tables[CARDS])


def split_installments(transactions: DataFrame) -> DataFrame:
    """Split posted installment purchases into interest-free monthly payments, adding any remainder to the first."""
    installment_count = col("installments")
    installment_number = col("installment_number")
    max_installments = TRANSACTIONS.field("installments").high
    plans = transactions.filter(
        is_purchase()
        & has_status("POSTED")
        & (col("amount") > 0)
        & installment_count.between(2, max_installments)
    )
    amount_cents = cents(col("amount"))
    regular_amount = (
        (amount_cents - amount_cents % installment_count).cast("decimal(18,0)")
        / (installment_count * 100)
    ).cast(MONEY)
    payments = plans.withColumn("regular", regular_amount).withColumn(
        "installment_number", explode(sequence(lit(1), installment_count.cast("int")))
    )
    remaining_amount = col("regular") * (installment_count - installment_number)
    amount_due = when(
        installment_number == 1, col("amount") - remaining_amount
    ).otherwise(col("regular"))
    return payments.select(
        "transaction_id",
        installment_number,
        "card_id",
        "billing_currency",
        add_months(month_of("authorized_at"), installment_number).alias("due_month"),
        amount_due.cast(MONEY).alias("installment_amount"),
        remaining_amount.cast(MONEY).alias("remaining_amount"),
    )


def installment_schedule(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Split each installment purchase into its monthly payments."""
    return split_installments(Dataset.open(spark, input_dir)[TRANSACTIONS])

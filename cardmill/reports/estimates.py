"""Approximate reports that use mergeable sketches to trade a small, known error for fixed memory per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from cardmill.functions.predicates import has_status, is_purchase
from cardmill.functions.times import day_of
from cardmill.model.tables import CARD_TYPES, CARDS, TRANSACTIONS
from cardmill.operators.relational import lookup_join
from cardmill.reports.cards import get_product_classes
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders

WINDOW_DAYS = 30
# 2**14 registers give a standard error of 0.8% in 16 KB.
SKETCH_BITS = 14
QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def estimate_active_cards(
    transactions: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count purchases and estimate distinct cards over a trailing window, per day and merchant category.

    Only days with purchases are reported. The ledger is scanned once to build one HyperLogLog sketch per day and
    category. Those sketches are merged to compute each window and the ALL category.
    """
    purchases = transactions.filter(is_purchase() & ~has_status("DECLINED"))
    category_code = coalesce("merchant_category_code", lit("NONE"))
    daily_sketches = materialize(
        purchases.groupBy(
            day_of("authorized_at").alias("day"), category_code.alias("code")
        ).agg(
            count("*").alias("purchases"),
            hll_sketch_agg(xxhash64("card_id"), SKETCH_BITS).alias("cards"),
        )
    )
    return (
        daily_sketches.withColumn(
            "category", explode(array_distinct(array("code", lit("ALL"))))
        )
        .withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("day", "age").alias("report_date"), "category")
        .agg(
            F.sum("purchases").alias("purchase_count"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("estimated_cards"),
        )
        .join(
            daily_sketches.select(col("day").alias("report_date")).distinct(),
            "report_date",
            "left_semi",
        )
    )


def approx_rolling_active_cards(
    spark: SparkSession, input_dir: Folders, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate the rolling count of distinct cards with purchases, per day and merchant category."""
    return estimate_active_cards(
        Dataset.open(spark, input_dir)[TRANSACTIONS], window_days
    )


def estimate_amount_quantiles(
    transactions: DataFrame, cards: DataFrame, card_types: DataFrame
) -> DataFrame:
    """Estimate quantiles of posted purchase amounts per product class, currency, category and channel."""
    purchases = transactions.filter(
        is_purchase() & has_status("POSTED") & (col("amount") > 0)
    )
    keys = ["product_class", "billing_currency", "merchant_category_code", "is_online"]
    aggregated = (
        lookup_join(
            purchases, get_product_classes(cards, card_types), "card_id", "inner"
        )
        .fillna({"merchant_category_code": "NONE"})
        .groupBy(*keys)
        .agg(
            count("*").alias("purchase_count"),
            percentile_approx(
                "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("amount").alias("max_amount"),
        )
    )
    quantiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return aggregated.select(*keys, "purchase_count", *quantiles, "max_amount")


def approx_amount_quantiles(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Estimate purchase amount quantiles per product class, category and channel, for setting limits."""
    tables = Dataset.open(spark, input_dir)
    return estimate_amount_quantiles(
        tables[TRANSACTIONS], tables[CARDS], tables[CARD_TYPES]
    )

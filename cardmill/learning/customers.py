"""Customer models: credit score estimation and segmentation by payment behaviour."""

from datetime import date, datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    log10,
    signum,
    try_divide,
    when,
)

from cardmill.functions.predicates import has_status, has_type, is_purchase
from cardmill.functions.times import day_of, timestamp_literal
from cardmill.model import codes
from cardmill.model.defaults import EXPORT_DATE
from cardmill.model.tables import ACCOUNTS, CARDS, CUSTOMERS, TRANSACTIONS
from cardmill.session import materialize, run_concurrently
from cardmill.sources.dataset import Dataset, Folders

HOLDOUT_FROM = datetime(2023, 1, 1)

NUM_SEGMENTS = 5
SHARE_COLUMNS = (
    "online_share",
    "contactless_share",
    "international_share",
    "installment_share",
)
# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
KMEANS_SEEDS = (1, 2, 3)


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to [low, high] as a double, mapping null to ``low``."""
    return least(greatest(value.cast("double"), lit(float(low))), lit(float(high)))


def _aggregate_card_usage(
    cards: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    activity = transactions.groupBy("card_id").agg(
        count("*").alias("payments"),
        count_if(has_status("DECLINED")).alias("declines"),
        count_if(has_type("CASH_ADVANCE", "INTEREST")).alias("borrowings"),
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("payments", "declines", "borrowings", "balance", "credit_limit")
    ]
    card_usage = cards.join(accounts, "card_id", "left").join(
        activity, "card_id", "left"
    )
    return card_usage.groupBy("customer_id").agg(
        *totals, F.max("credit_limit").alias("best_limit")
    )


def estimate_scores(
    customers: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    holdout_from: datetime,
    today: date,
) -> DataFrame:
    """Estimate each customer's credit score with ridge regression on income, age, tenure and card usage.

    The model trains only on customers with a valid score who were onboarded before ``holdout_from``; later ones
    form the HOLDOUT split for evaluation. Name, gender and nationality are deliberately excluded.
    """
    low = CUSTOMERS.field("credit_score").low
    high = CUSTOMERS.field("credit_score").high
    label = when(col("credit_score").between(low, high), col("credit_score"))
    split = when(label.isNull(), "UNSCORED").when(
        col("onboarded_at") < timestamp_literal(holdout_from), "TRAIN"
    )
    # Smooth the denominator so that a single decline on a new card does not produce a high decline rate.
    smoothed_payments = col("payments") + 5
    features = {
        **{
            f"income_{name}": col("income_range").eqNullSafe(name).cast("double")
            for name in codes.MIN_INCOME_BY_RANGE
        },
        "age": _clamp(datediff(lit(today), "date_of_birth") / 365.25, 16, 100),
        "tenure": _clamp(datediff(lit(today), day_of("onboarded_at")) / 365.25, 0, 30),
        "decline_share": _clamp(col("declines") / smoothed_payments, 0, 1),
        "borrowing_share": _clamp(col("borrowings") / smoothed_payments, 0, 1),
        "utilization": _clamp(try_divide("balance", "credit_limit"), 0, 1.5),
        "has_credit": _clamp(signum("best_limit"), 0, 1),
        "limit_level": _clamp(log10("best_limit"), 0, 5),
    }
    features_df = customers.join(
        _aggregate_card_usage(cards, accounts, transactions), "customer_id", "left"
    ).select(
        "customer_id",
        split.otherwise("HOLDOUT").alias("split_name"),
        label.alias("known_score"),
        *[value.alias(name) for name, value in features.items()],
    )
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(materialize(features_df))
    train_df = features_df.filter(col("split_name") == "TRAIN")
    if train_df.isEmpty():
        predictions = features_df.withColumn("prediction", lit((low + high) / 2))
    else:
        model = LinearRegression(
            labelCol="known_score", regParam=1.0, solver="normal"
        ).fit(train_df)
        predictions = model.transform(features_df)
    estimated_score = F.round(_clamp(col("prediction"), low, high), 2).alias(
        "estimated_score"
    )
    return predictions.select(
        "customer_id", "split_name", "known_score", estimated_score
    )


def estimate_credit_scores(
    spark: SparkSession,
    input_dir: Folders,
    holdout_from: datetime = HOLDOUT_FROM,
    today: date = EXPORT_DATE,
) -> DataFrame:
    """Estimate the internal credit score from profile and card behaviour, including for unscored customers."""
    tables = Dataset.open(spark, input_dir)
    return estimate_scores(
        tables[CUSTOMERS],
        tables[CARDS],
        tables[ACCOUNTS],
        tables[TRANSACTIONS],
        holdout_from,
        today,
    )


def build_payment_features(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute each customer's posted purchase count and the purchase shares listed in ``SHARE_COLUMNS``."""
    flags = [
        col("is_online"),
        col("is_contactless"),
        col("is_international"),
        col("installments") > 1,
    ]
    card_counts = (
        transactions.filter(is_purchase() & has_status("POSTED"))
        .groupBy("card_id")
        .agg(
            count("*").alias("purchases"),
            *[count_if(flag).alias(name) for name, flag in zip(SHARE_COLUMNS, flags)],
        )
    )
    return (
        card_counts.join(cards.select("card_id", "customer_id"), "card_id")
        .groupBy("customer_id")
        .agg(
            F.sum("purchases").alias("purchase_count"),
            *[(F.sum(name) / F.sum("purchases")).alias(name) for name in SHARE_COLUMNS],
        )
    )


def assign_segments(features_df: DataFrame) -> DataFrame:
    """Add a ``segment`` column to the output of ``build_payment_features`` using k-means on the share columns.

    Centroids are fitted on distinct feature vectors weighted by customer count, so every customer has equal weight.
    """
    features_df = materialize(features_df)
    weighted_shares = features_df.groupBy(*SHARE_COLUMNS).agg(
        count("*").alias("customers")
    )
    assembler = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="features")
    train_df = assembler.transform(materialize(weighted_shares.orderBy(*SHARE_COLUMNS)))
    if train_df.count() < 2:
        return features_df.withColumn("segment", lit(0))
    estimators = [
        KMeans(
            k=NUM_SEGMENTS, seed=seed, weightCol="customers", predictionCol="segment"
        )
        for seed in KMEANS_SEEDS
    ]
    models = run_concurrently(
        features_df.sparkSession,
        [partial(estimator.fit, train_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(features_df)).drop("features")


def customer_segments(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Cluster customers into five segments by payment behaviour, for relationship teams."""
    tables = Dataset.open(spark, input_dir)
    return assign_segments(build_payment_features(tables[TRANSACTIONS], tables[CARDS]))

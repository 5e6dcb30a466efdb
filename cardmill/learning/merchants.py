"""Merchant category prediction from name tokens and payment profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    right,
    struct,
    when,
    zeroifnull,
)

from cardmill.functions.predicates import has_type
from cardmill.model import codes
from cardmill.model.tables import TRANSACTIONS
from cardmill.operators.relational import mode_by_key, lookup_join
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders

# Merchants with these id suffixes are held out from training to evaluate accuracy.
HOLDOUT_ID_SUFFIXES = ("0", "1")
# Pseudocount of disagreeing merchants added to each feature, to down-weight rare features.
VOTE_SMOOTHING = 2


def extract_merchant_features(transactions: DataFrame) -> DataFrame:
    """Return distinct (merchant_id, clue) features: tokens from every name variant, plus coarse payment profiles.

    Profiles back off from the most specific to one shared by all merchants, so every merchant has a known feature.
    """
    names = transactions.select("merchant_id", "merchant_name").distinct()
    token = explode(
        regexp_extract_all(lower("merchant_name"), lit(r"[\p{L}\p{M}]+"), 0)
    )
    profiles = transactions.groupBy("merchant_id").agg(
        F.round(avg(has_type(*codes.CASH_TYPES).cast("int"))).alias("cash"),
        F.round(avg(col("is_online").cast("int"))).alias("online"),
        F.round(avg(floor(2 * log1p(F.abs("amount"))))).alias("amount_level"),
    )
    profile_columns = profiles.columns[1:]
    backoff_levels = array(
        *[
            concat_ws("/", lit("#"), *profile_columns[:depth])
            for depth in range(len(profile_columns) + 1)
        ]
    )
    name_tokens = names.select("merchant_id", token.alias("clue")).distinct()
    return name_tokens.union(profiles.select("merchant_id", explode(backoff_levels)))


def predict_categories(transactions: DataFrame) -> DataFrame:
    """Return each merchant's most frequent category code, if any, and the code predicted by weighted voting.

    Each feature votes for the most common code among TRAIN merchants with that feature, weighted by their agreement.
    Training and prediction use only aggregations and joins, so the vocabulary never has to fit on one machine.
    """
    payments = transactions.filter(col("merchant_id").isNotNull())
    labels = mode_by_key(
        payments.withColumnRenamed("merchant_category_code", "known_code"),
        "merchant_id",
        "known_code",
    )
    split = (
        when(col("known_code").isNull(), "UNCODED")
        .when(right("merchant_id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES), "HOLDOUT")
        .otherwise("TRAIN")
    )
    features_df = materialize(
        lookup_join(
            extract_merchant_features(payments), labels, "merchant_id"
        ).withColumn("split_name", split)
    )

    label_counts = (
        features_df.filter(col("split_name") == "TRAIN")
        .groupBy("clue", "known_code")
        .count()
    )
    agreement = F.max("count") / (F.sum("count") + VOTE_SMOOTHING)
    # Integer weights make the sums order-independent, which keeps ties and therefore predictions deterministic.
    votes = label_counts.groupBy("clue").agg(
        min_by("known_code", struct(-col("count"), "known_code")).alias("code"),
        ceil(1_000_000 * agreement**3).alias("weight"),
    )
    group_keys = ["merchant_id", "split_name", "known_code"]
    vote_totals = (
        lookup_join(features_df, votes, "clue")
        .groupBy(*group_keys, "code")
        .agg(F.sum("weight").alias("votes"))
    )
    predicted_code = min_by("code", struct(-zeroifnull("votes"), "code"))
    return vote_totals.groupBy(*group_keys).agg(predicted_code.alias("predicted_code"))


def predict_merchant_categories(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Predict each merchant's category, so that reports can classify spending with no category code."""
    return predict_categories(Dataset.open(spark, input_dir)[TRANSACTIONS])

"""Dispute risk scoring for purchases using logistic regression."""

import uuid
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, hour, lit, log1p

from cardmill.functions.predicates import has_status, is_purchase
from cardmill.functions.rules import first_match
from cardmill.functions.times import timestamp_literal, micros_between
from cardmill.model import codes
from cardmill.model.tables import LEDGER_ORDER, TRANSACTIONS
from cardmill.operators.relational import union_all
from cardmill.operators.timeline import Timeline, nearest_non_null
from cardmill.session import materialize, resolve_output_dir
from cardmill.sources.dataset import Dataset, Folders
from cardmill.sources.publication import Publication

SCORE_FROM = datetime(2023, 12, 1)
FEATURES = (
    "amount_level",
    "channel",
    "part_of_day",
    "in_installments",
    "merchant_category_code",
    "pause",
)
NUM_HASH_FEATURES = 1 << 12
# Bucket upper bounds, in seconds, for the time since the card's previous purchase.
TIME_GAP_THRESHOLDS = (60, 300, 1800)


def build_purchase_features(transactions: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each posted or disputed purchase, using only data available at authorization time."""
    authorized_at = col("authorized_at")
    timeline = Timeline.of(
        transactions.filter(is_purchase()), ["card_id"], LEDGER_ORDER
    ).preceding(previous_at=nearest_non_null(authorized_at))
    gap_seconds = micros_between(col("previous_at"), authorized_at) / 1_000_000
    features = {
        "amount_level": F.round(2 * log1p(F.abs("amount"))),
        "channel": concat_ws("/", "is_online", "is_international", "is_contactless"),
        "part_of_day": floor(hour(authorized_at) / 3).cast("string"),
        "in_installments": col("installments") > 1,
        "pause": first_match(
            (gap_seconds <= threshold, str(threshold))
            for threshold in TIME_GAP_THRESHOLDS
        ),
        "is_disputed": has_status("DISPUTED"),
    }
    billed_purchases = timeline.rows.filter(
        has_status(*codes.BILLED_STATUSES)
    ).withColumns(features)
    return billed_purchases.select(
        "transaction_id", "card_id", authorized_at, "is_disputed", *FEATURES
    )


def train_dispute_model(purchases: DataFrame) -> PipelineModel:
    """Fit the model on the output of ``build_purchase_features``.

    Features are deliberately coarse. Purchases with identical features are aggregated into one weighted row, so the
    ledger is scanned once and the solver iterates over a table that does not grow with the ledger.
    """
    weighted_samples = purchases.groupBy(
        *FEATURES, col("is_disputed").cast("double").alias("label")
    ).count()
    # Add one featureless observation per class as a prior, so the fit stays well defined when a class is missing.
    prior = purchases.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(1).alias("count")
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        ),
        LogisticRegression(weightCol="count", regParam=0.001, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        materialize(union_all([weighted_samples, prior]))
    )


def score_purchases(model: PipelineModel, purchases: DataFrame) -> DataFrame:
    """Score the output of ``build_purchase_features``, returning the dispute probability as ``risk_score``."""
    risk_score = F.round(vector_to_array(col("probability"))[1], 8).alias("risk_score")
    return model.transform(purchases).select(
        "transaction_id", "card_id", "is_disputed", risk_score
    )


def save_model(
    spark: SparkSession, model: PipelineModel, output_dir: str | None
) -> None:
    """Save the model as the latest version in ``output_dir``, retaining earlier versions."""
    base_dir = resolve_output_dir(spark, output_dir)
    relative_path = f"dispute_model/{uuid.uuid4().hex}"
    model.save(f"{base_dir}/{relative_path}")
    Publication(Dataset.open(spark, base_dir), base_dir).commit(
        dispute_model=relative_path
    )


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest model saved to ``model_dir``."""
    return PipelineModel.load(
        f"{model_dir}/{Dataset.open(spark, model_dir).notes['dispute_model']}"
    )


def dispute_risk_scores(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    score_from: datetime = SCORE_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a dispute model on purchases before a cutoff, then score purchases from the cutoff onward.

    If ``model_dir`` is set, skip training and load the model that an earlier run saved there.
    """
    purchases = materialize(
        build_purchase_features(Dataset.open(spark, input_dir)[TRANSACTIONS])
    )
    in_scoring_period = col("authorized_at") >= timestamp_literal(score_from)
    if model_dir:
        model = load_model(spark, model_dir)
    else:
        model = train_dispute_model(purchases.filter(~in_scoring_period))
        save_model(spark, model, output_dir)
    return score_purchases(model, purchases.filter(in_scoring_period))

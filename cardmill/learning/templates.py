"""Design template recommendations based on customer category affinity and global popularity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from cardmill.functions.times import timestamp_literal
from cardmill.model.tables import CARDS, DESIGNS, TEMPLATES
from cardmill.operators.relational import lookup_join
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders

TRAINING_CUTOFF = datetime(2023, 10, 1)
NUM_RECOMMENDATIONS = 5
# Weight of global popularity, expressed as an equivalent number of the customer's own selections.
POPULARITY_WEIGHT = 1.0

_ALL_CATEGORIES = "all"


def build_recommendations(
    designs: DataFrame, cards: DataFrame, templates: DataFrame, chosen_before: datetime
) -> DataFrame:
    """Return each customer's top ``NUM_RECOMMENDATIONS`` active templates that they have not already selected.

    Only selections before ``chosen_before`` are used. Each template belongs to two groups (``shelf``), its category
    and the full catalog, and has a share of each group's selections. Its score is its category share weighted by the
    customer's selection count in that category, plus its catalog share weighted by ``POPULARITY_WEIGHT``.

    Within a group, a less popular template can only rank higher through its other group. Candidates can therefore be
    pruned to the top of each group, with enough extra to skip the customer's own selections, and the result is exact.
    """
    groups = array(lit(_ALL_CATEGORIES), concat_ws(":", lit("category"), "category"))
    template_groups = templates.select(
        "template_id", "is_active", explode(groups).alias("shelf")
    )
    train_designs = designs.filter(
        col("assigned_at") < timestamp_literal(chosen_before)
    ).select("card_id", "template_id")
    customer_designs = lookup_join(
        train_designs, cards.select("card_id", "customer_id"), "card_id", "inner"
    )
    selections = materialize(
        customer_designs.select("customer_id", "template_id").distinct()
    )

    group_window = Window.partitionBy("shelf")
    smoothed_count = zeroifnull("count") + 1
    is_whole_catalog = col("shelf") == _ALL_CATEGORIES
    ranked_templates = (
        template_groups.join(
            selections.groupBy("template_id").count(), "template_id", "left"
        )
        .withColumn("share", smoothed_count / F.sum(smoothed_count).over(group_window))
        .filter("is_active")
        .withColumn(
            "place",
            row_number().over(group_window.orderBy(desc("share"), "template_id")),
        )
        .withColumn(
            "appeal",
            F.max(when(is_whole_catalog, col("share"))).over(
                Window.partitionBy("template_id")
            ),
        )
    )
    affinities = (
        selections.join(template_groups, "template_id")
        .groupBy("customer_id", "shelf")
        .agg(count("*").alias("chosen"))
    )
    candidate_ranks = affinities.withColumn(
        "place",
        explode(sequence(lit(1), (col("chosen") + NUM_RECOMMENDATIONS).cast("int"))),
    )
    affinity_score = when(is_whole_catalog, 0.0).otherwise(col("chosen") * col("share"))
    scores = (
        lookup_join(candidate_ranks, ranked_templates, ["shelf", "place"], "inner")
        .groupBy(*selections.columns)
        .agg(F.max(affinity_score + POPULARITY_WEIGHT * col("appeal")).alias("score"))
        .join(selections, selections.columns, "left_anti")
    )
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "template_id")
    )
    return scores.select("customer_id", rank.alias("pick_rank"), "template_id").filter(
        col("pick_rank") <= NUM_RECOMMENDATIONS
    )


def recommend_templates(
    spark: SparkSession, input_dir: Folders, chosen_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five new design templates to each customer, based on their selection history and global popularity."""
    tables = Dataset.open(spark, input_dir)
    return build_recommendations(
        tables[DESIGNS], tables[CARDS], tables[TEMPLATES], chosen_before
    )

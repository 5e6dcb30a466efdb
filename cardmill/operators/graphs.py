"""Graph algorithms built from iterative joins and aggregations.

The neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from cardmill.operators.relational import lookup_join
from cardmill.session import materialize

STEPS_PER_CHECKPOINT = 4


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "low"), "low")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower neighbours directly to its minimum neighbour."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "high"), "high", "inner")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("least").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("has_lower")
    )
    return nodes.filter((col("has_lower") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list. Each component is identified by its minimum node.

    The minimum node has no row of its own. Uses the alternating large-star and small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), whose iteration count is logarithmic in the path length.
    """
    ordered_pairs = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = materialize(ordered_pairs.filter(col("high") != col("low")))
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def bipartite_pagerank(
    links: DataFrame, seeds: DataFrame, damping: float, num_steps: int
) -> tuple[DataFrame, DataFrame]:
    """Run personalized PageRank on a bipartite graph. ``num_steps`` must be even.

    ``links`` holds distinct edges, with one column per side. ``seeds`` lists left-side nodes, which share a total base
    score of 1. Returns a DataFrame of (node, is_seed, degree, score) for each side.

    Each side's scores depend only on the other side's, so one pass over the edges propagates two consecutive steps,
    ``newer`` and ``older``, which halves the work. Iterations use numeric ids instead of node names.
    """
    links = materialize(links.toDF("left", "right"))

    def index_nodes(side: str, side_seeds: DataFrame) -> DataFrame:
        nodes = links.groupBy(col(side).alias("node")).agg(count("*").alias("degree"))
        flagged_nodes = nodes.join(
            side_seeds.toDF("node").withColumn("is_seed", lit(True)), "node", "left"
        )
        return materialize(
            flagged_nodes.fillna(False).withColumn(
                f"{side}_id", monotonically_increasing_id()
            )
        )

    left_nodes = index_nodes("left", seeds)
    right_nodes = index_nodes("right", seeds.filter(lit(False)))
    edges = lookup_join(
        links, left_nodes.withColumnRenamed("node", "left"), "left", "inner"
    )
    edges = lookup_join(
        edges,
        right_nodes.select(col("node").alias("right"), "right_id"),
        "right",
        "inner",
    )
    edges = materialize(edges.select("left_id", "right_id", "is_seed"))
    seed_score = 1 / max(left_nodes.filter("is_seed").count(), 1)

    def propagate(
        contribs: DataFrame, source_col: str, target_col: str, restart_score: float
    ) -> DataFrame:
        """Compute the target nodes' per-edge contributions from those of the source nodes."""
        base_score = when(F.max("is_seed"), restart_score).otherwise(0.0)
        agg_exprs = [
            ((base_score + damping * F.sum(name)) / count("*")).alias(name)
            for name in ("newer", "older")
        ]
        return (
            lookup_join(edges, contribs, source_col, "inner")
            .groupBy(target_col)
            .agg(*agg_exprs)
        )

    initial_contrib = when(col("is_seed"), seed_score / col("degree")).otherwise(0.0)
    left_contribs = left_nodes.select(
        "left_id", initial_contrib.alias("newer"), lit(0.0).alias("older")
    )
    right_contribs = propagate(left_contribs, "left_id", "right_id", 0.0)
    for step in range(2, num_steps + 1, 2):
        left_contribs = propagate(
            right_contribs, "right_id", "left_id", (1 - damping) * seed_score
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            left_contribs = materialize(left_contribs)
        right_contribs = propagate(left_contribs, "left_id", "right_id", 0.0)

    def compute_scores(
        nodes: DataFrame, contribs: DataFrame, contrib_col: str
    ) -> DataFrame:
        score = (col(contrib_col) * col("degree")).alias("score")
        return nodes.join(contribs, contribs.columns[0]).select(
            "node", "is_seed", "degree", score
        )

    return compute_scores(left_nodes, left_contribs, "newer"), compute_scores(
        right_nodes, right_contribs, "older"
    )

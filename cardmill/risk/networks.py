"""Graph analysis of links to fraud through shared contact details and shared merchants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    forall,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    zeroifnull,
)

from cardmill.functions.predicates import has_status, is_merchant_purchase
from cardmill.model.tables import CARDS, CUSTOMERS, TRANSACTIONS
from cardmill.operators.graphs import bipartite_pagerank, connected_components
from cardmill.operators.relational import lookup_join, union_all
from cardmill.sources.dataset import Dataset, Folders

MIN_PHONE_DIGITS = 8

# The fraction of a node's score propagated in each iteration, and the iteration count, which must be even.
DAMPING_FACTOR = 0.85
PAGERANK_ITERATIONS = 20


def _extract_digits(column_name: str) -> Column:
    return regexp_replace(column_name, "[^0-9]", "")


def extract_contact_points(customers: DataFrame) -> DataFrame:
    """Return (customer_id, contact) for each valid phone and address, with contact as an array of normalized parts."""
    phones = customers.select(
        "customer_id", array(_extract_digits("phone")).alias("contact")
    )
    address = array(
        lower(trim("street")), lower(trim("number")), _extract_digits("zip_code")
    )
    addresses = customers.select("customer_id", inline("addresses")).select(
        "customer_id", address.alias("contact")
    )
    return phones.filter(length(col("contact")[0]) >= MIN_PHONE_DIGITS).union(
        addresses.filter(forall("contact", lambda part: part != ""))
    )


def group_linked_customers(customers: DataFrame, cards: DataFrame) -> DataFrame:
    """Assign every customer to a connected component of the graph of shared phones and addresses.

    Customers sharing a contact are linked to the one with the smallest ID rather than pairwise. This keeps the edge
    count linear instead of quadratic for widely shared contacts, such as a call centre's number.
    """
    contacts = extract_contact_points(customers)
    hubs = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("hub"), count("*").alias("users")
    )
    edges = lookup_join(contacts, hubs.filter("users > 1"), "contact", "inner").select(
        "customer_id", "hub"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    blocked_counts = (
        cards.filter(has_status("BLOCKED_FRAUD")).groupBy("customer_id").count()
    )
    members = (
        customers.join(components, "customer_id", "left")
        .join(blocked_counts, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("group_id"),
            zeroifnull("count").alias("blocked"),
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("blocked").alias("fraud_blocked_cards")
    )
    return lookup_join(members, groups, "group_id", "inner").select(
        "customer_id", *groups.columns
    )


def find_linked_customers(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Group customers linked by shared phones or addresses, and count each group's fraud-blocked cards."""
    tables = Dataset.open(spark, input_dir)
    return group_linked_customers(tables[CUSTOMERS], tables[CARDS])


def rank_fraud_exposure(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Run personalized PageRank on the bipartite card-merchant purchase graph, seeded with fraud-blocked cards."""
    edges = (
        transactions.filter(is_merchant_purchase())
        .select("card_id", "merchant_id")
        .distinct()
    )
    seeds = cards.filter(has_status("BLOCKED_FRAUD")).select("card_id")
    scores_by_kind = zip(
        ("CARD", "MERCHANT"),
        bipartite_pagerank(edges, seeds, DAMPING_FACTOR, PAGERANK_ITERATIONS),
    )
    nodes = union_all(
        scores.select(lit(kind).alias("kind"), "*") for kind, scores in scores_by_kind
    )
    return nodes.toDF("node_kind", "node_id", "is_seed", "degree", "exposure")


def fraud_exposure_rank(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Score cards and merchants by their proximity to fraud-blocked cards in the purchase graph."""
    tables = Dataset.open(spark, input_dir)
    return rank_fraud_exposure(tables[TRANSACTIONS], tables[CARDS])

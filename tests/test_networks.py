"""Test the graph jobs against pure-Python graph search and dense power iteration."""

import random
import re
from collections import Counter, defaultdict

from cardmill.model.tables import CARDS
from cardmill.operators.graphs import connected_components
from cardmill.risk.networks import fraud_exposure_rank, find_linked_customers
from tests.support.compare import assert_same_rows
from tests.support.rows import write_feed


def get_contacts(customer):
    phone = re.sub("[^0-9]", "", customer["phone"] or "")
    contacts = {phone} if len(phone) >= 8 else set()
    for address in filter(None, customer["addresses"] or []):
        street, number = (
            (address[field] or "").strip(" ").lower() for field in ("street", "number")
        )
        address_key = (street, number, re.sub("[^0-9]", "", address["zip_code"] or ""))
        contacts |= {address_key} if all(address_key) else set()
    return contacts


def test_linked_customers(spark, export):
    groups = []
    for customer in export.tables["customers"]:
        members, contacts = {customer["customer_id"]}, get_contacts(customer)
        for linked_group in [group for group in groups if group[1] & contacts]:
            groups.remove(linked_group)
            members, contacts = members | linked_group[0], contacts | linked_group[1]
        groups.append((members, contacts))
    blocked_counts = Counter(
        card["customer_id"]
        for card in export.tables["cards"]
        if card["status"] == "BLOCKED_FRAUD"
    )
    expected = [
        {"customer_id": member, "group_id": min(members), "group_size": len(members)}
        | {
            "fraud_blocked_cards": sum(
                blocked_counts[customer_id] for customer_id in members
            )
        }
        for members, _ in groups
        for member in members
    ]
    assert_same_rows(find_linked_customers(spark, export.folder), expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, spoke) for spoke in range(1000, 1500)],
        (3000, 3000),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "one int, other int")
    )
    expected = [(node, 0) for node in range(1, 600)] + [
        (node, 1000) for node in [*range(1001, 1500), 2000]
    ]
    assert sorted(map(tuple, components.collect())) == expected


def test_exposure_matches_twenty_dense_power_iterations(spark, export):
    adjacency = defaultdict(set)
    for row in export.tables["card_transactions"]:
        if row["transaction_type"] == "PURCHASE" and row["merchant_id"] is not None:
            card = ("CARD", row["card_id"])
            merchant = ("MERCHANT", row["merchant_id"])
            adjacency[card].add(merchant)
            adjacency[merchant].add(card)
    seeds = {
        ("CARD", c["card_id"])
        for c in export.tables["cards"]
        if c["status"] == "BLOCKED_FRAUD"
    } & set(adjacency)
    scores = personalization = {
        node: (node in seeds) / len(seeds) for node in adjacency
    }
    for _ in range(20):
        scores = {
            node: 0.15 * personalization[node]
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }
    expected = [
        {
            "node_kind": node[0],
            "node_id": node[1],
            "is_seed": node in seeds,
            "degree": len(neighbours),
        }
        | {"exposure": scores[node]}
        for node, neighbours in adjacency.items()
    ]
    assert_same_rows(fraud_exposure_rank(spark, export.folder), expected)


def test_exposure_is_zero_without_blocked_cards(spark, hostile, tmp_path):
    result = fraud_exposure_rank(
        spark, [hostile.folder, write_feed(tmp_path, CARDS, [])]
    )
    assert {(row.is_seed, row.exposure) for row in result.collect()} == {(False, 0.0)}

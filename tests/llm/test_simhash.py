"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cardmill.llm.queries import near_duplicate_groups
from cardmill.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import texts_by_id, to_dataframe, edge_case_rows, read_rows
from tests.support.compare import assert_same_rows


def fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_links_only_fingerprints_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed = np.array(sorted(set(values)), np.uint64).view(np.int64)
    edges = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed})), distance
    ).collect()
    fingerprints = {value: value % 2**64 for value in signed.tolist()}
    expected = find_near_duplicate_pairs(fingerprints, distance)
    assert set(map(tuple, edges)) <= set(expected)
    assert connected_components(list(fingerprints), edges) == connected_components(
        list(fingerprints), expected
    )


def test_query_matches_brute_force_on_sample(spark, sample):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in read_rows(sample.folder)
    }
    component_ids = connected_components(
        list(fingerprints), find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = [
        {
            "doc_id": n,
            "fingerprint": f"{fingerprints[n]:016x}",
            "component_id": component_ids[n],
        }
        for n in fingerprints
    ]
    assert any(
        fingerprints[n] != fingerprints[component_ids[n]] for n in fingerprints
    ), "the sample must hold near copies"
    assert_same_rows(near_duplicate_groups(spark, sample.folder), expected)


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs = to_dataframe(spark, edge_case_rows())
    texts = texts_by_id(edge_case_rows())
    rows_by_id = {row.doc_id: row for row in group_near_duplicates(docs).collect()}
    assert {n: rows_by_id[n].fingerprint % 2**64 for n in texts} == {
        n: fingerprint(texts[n]) for n in texts
    }
    assert [rows_by_id[n].component_id for n in (-8, -7, 2**63 - 1, None)] == [
        -(2**63),
        -(2**63),
        -4,
        None,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -3,
        -4,
        -5,
        -6,
        -(2**63),
        None,
        None,
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(to_dataframe(spark, [])).collect() == []

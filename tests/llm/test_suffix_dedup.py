"""Test suffix array deduplication against brute-force byte n-gram counts."""

import hashlib
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardmill.llm.batches import flat_bytes
from cardmill.llm.multikey import multikey_ranks
from cardmill.llm.queries import repeated_bytes
from cardmill.llm.suffix_dedup import (
    SuffixSortConfig,
    remove_repeated_bytes,
    partition_suffixes,
)
from cardmill.llm.winnowing import find_stretches, filter_shared_anchors
from tests.llm.corpus import (
    Rows,
    positions_to_spans,
    texts_by_id,
    to_dataframe,
    edge_case_rows,
    generate_overlapping_sequences,
    generate_prose,
    read_rows,
    texts_without_id,
)
from tests.support.compare import assert_same_rows


def brute_force_suffix_dedup(rows: Rows, length: int) -> list[dict]:
    def extract_ngrams(data: bytes) -> list[bytes]:
        return [data[i : i + length] for i in range(len(data) - length + 1)]

    counts = Counter(
        ngram
        for text in texts_by_id(rows).values()
        for ngram in extract_ngrams((text or "").encode())
    )
    results = []
    for doc_id, text in [
        *texts_by_id(rows).items(),
        *((None, text) for text in texts_without_id(rows)),
    ]:
        data = (text or "").encode()
        is_removed = np.zeros(len(data), bool)
        for i, ngram in enumerate(extract_ngrams(data)):
            if doc_id is not None and counts[ngram] > 1:
                is_removed[i : i + length] = True
        kept_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        spans = positions_to_spans(np.flatnonzero(is_removed))
        sizes = {
            "n_bytes": len(data),
            "n_removed": len(data) - len(kept_bytes),
            "n_spans": len(spans),
        }
        digest = hashlib.sha256(kept_bytes).hexdigest()
        results.append(
            {
                "doc_id": doc_id,
                **sizes,
                "removed": spans,
                "kept": kept_bytes,
                "kept_sha256": digest,
            }
        )
    return results


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a", b"\0" * 45]), min_size=1),
    st.integers(1, 100),
)
def test_multikey_quicksort_ranks_match_builtin_sort(chunks, length):
    data = b"".join(chunks) + bytes(length)
    ngrams = [data[i : i + length] for i in range(len(data) - length + 1)]
    ranks = multikey_ranks(
        np.frombuffer(data, np.uint8), np.arange(len(ngrams)), length
    )
    sorted_ngrams = sorted(ngrams)
    assert ranks.tolist() == [bisect_left(sorted_ngrams, ngram) for ngram in ngrams]


@pytest.mark.parametrize(
    "order",
    [
        SuffixSortConfig(bucket_suffixes=2000),
        SuffixSortConfig(30, 20, 16, max_buckets=500),
    ],
)
def test_overlapping_duplicates_and_edge_cases_match_brute_force(
    spark, as_if_huge, order
):
    texts = generate_overlapping_sequences(
        random.Random(3), list("ab\0é漢 "), 120, 2 * order.min_bytes
    )
    rows = list(enumerate(map("".join, texts))) + edge_case_rows()
    actual = remove_repeated_bytes(to_dataframe(spark, rows), order)
    assert_same_rows(
        actual, brute_force_suffix_dedup(rows, order.min_bytes), ignore=["text"]
    )


def test_finds_duplicates_across_bucket_boundaries(spark):
    rng = random.Random(4)
    shared_texts = [rng.randbytes(8).hex() for _ in range(300)]
    rows = list(
        enumerate(
            f"{delimiter}{text}{delimiter}"
            for text in shared_texts
            for delimiter in "<>"
        )
    )
    actual = remove_repeated_bytes(
        to_dataframe(spark, rows), SuffixSortConfig(16, 8, bucket_suffixes=16)
    )
    assert {row.text for row in actual.collect()} == {"<<", ">>"}


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    rng = random.Random(6)
    config = SuffixSortConfig(bucket_suffixes=4096)
    passage = generate_prose(rng, 60)
    docs = to_dataframe(
        spark,
        [
            (n, f"{generate_prose(rng, 30)}{passage}{generate_prose(rng, 30)}")
            for n in range(1000)
        ],
    )["doc_id", "text"]
    stretches = find_stretches(
        docs, flat_bytes, config.lead_bytes, config.min_bytes, config.sample_every
    )
    partitioned_df = partition_suffixes(
        docs, filter_shared_anchors(stretches, across_documents=False), config
    )
    bucket_sizes = [
        size
        for _, size in partitioned_df.groupBy("bucket")
        .agg(F.sum(F.length("text") - 199))
        .collect()
    ]
    assert len(bucket_sizes) > 30 and max(bucket_sizes) < 3 * config.bucket_suffixes


def test_text_drops_partial_utf8_characters(spark):
    docs = to_dataframe(spark, [(1, "x0123456789é"), (2, "y0123456789è")])
    actual = remove_repeated_bytes(docs, SuffixSortConfig(10, 8)).collect()
    assert {(row.kept, row.text) for row in actual} == {
        (b"x\xa9", "x"),
        (b"y\xa8", "y"),
    }


def test_empty_input(spark):
    assert remove_repeated_bytes(to_dataframe(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    assert_same_rows(
        repeated_bytes(spark, folder), brute_force_suffix_dedup(read_rows(folder), 200)
    )

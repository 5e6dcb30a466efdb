"""Test seed-and-extend substring deduplication against a brute-force sliding-window comparison."""

import random

import duckdb
import pytest

from cardmill.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from cardmill.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    Rows,
    positions_to_spans,
    texts_by_id,
    to_dataframe,
    edge_case_rows,
    generate_overlapping_sequences,
    texts_without_id,
)
from tests.support.compare import assert_same_rows, records


def brute_force_substring_dedup(rows: Rows, window: int) -> list[dict]:
    seen, results = set(), []
    for doc_id, text in [
        *texts_by_id(rows).items(),
        *((None, text) for text in texts_without_id(rows)),
    ]:
        words = (text or "").encode().split()
        ngrams = [
            tuple(words[i : i + window])
            for i in range(len(words) - window + 1)
            if doc_id is not None
        ]
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        counts = {"n_words": len(words), "n_removed": len(removed_positions)}
        results.append(
            {
                "doc_id": doc_id,
                **counts,
                "removed": positions_to_spans(removed_positions),
                "text": kept_words,
            }
        )
    return results


@pytest.mark.parametrize(("window", "n_symbols"), [(50, 500), (9, 3)])
def test_overlapping_duplicates_and_edge_cases_match_brute_force(
    spark, as_if_huge, window, n_symbols
):
    texts = generate_overlapping_sequences(
        random.Random(window), [f"w{i}é" for i in range(n_symbols)], 250, 3 * window
    )
    rows = list(enumerate(map(" ".join, texts))) + edge_case_rows()
    actual = records(remove_repeated_passages(to_dataframe(spark, rows), window))
    assert_same_rows(
        [row | {"text": (row["text"] or "").encode().split()} for row in actual],
        brute_force_substring_dedup(rows, window),
    )


def test_preserves_whitespace_and_duplicates_within_a_document(spark):
    rows = [
        (1, "a b c d x a b c d"),
        (2, " one\ttwo\na  b c\nd\nthree\n"),
        (3, "a b c"),
        (4, None),
    ]
    actual = (
        remove_repeated_passages(to_dataframe(spark, rows), min_words=4)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        rows[0][1],
        " one\ttwo\nthree\n",
        "a b c",
        None,
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(to_dataframe(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample.folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(REPEATED_PASSAGES_SQL).df().to_dict("records")
    assert_same_rows(repeated_passages(spark, sample.folder), expected)

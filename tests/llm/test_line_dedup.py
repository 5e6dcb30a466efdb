"""Test the line suffix array against a naive sort, and line deduplication against a brute-force reference."""

import random
from bisect import bisect_left
from collections import Counter
from os.path import commonprefix

import pytest

from cardmill.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from cardmill.llm.line_suffix_array import build_line_suffix_array
from cardmill.llm.queries import repeated_lines
from tests.llm.corpus import (
    Rows,
    positions_to_spans,
    texts_by_id,
    to_dataframe,
    edge_case_rows,
    generate_overlapping_sequences,
    get_executed_plan,
    read_rows,
    texts_without_id,
)
from tests.support.compare import assert_same_rows


def brute_force_line_dedup(
    rows: Rows, min_lines: int = 1, min_chars: int = 0
) -> list[dict]:
    seen = set()
    results = [
        {"doc_id": None, "n_removed": 0, "removed": [], "text": t}
        for t in texts_without_id(rows)
    ]
    line_counts = Counter(
        line for text in texts_by_id(rows).values() for line in (text or "").split("\n")
    )
    for doc_id, text in texts_by_id(rows).items():
        all_lines = (text or "").split("\n")
        nonblank_positions = [
            pos for pos, line in enumerate(all_lines) if line.encode().strip()
        ]
        lines = [all_lines[pos] for pos in nonblank_positions]
        removed = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                if line_counts[lines[end - 1]] == 1:
                    break
                sequence = tuple(lines[start:end])
                if sequence in seen and (
                    len(sequence) >= min_lines or sum(map(len, sequence)) >= min_chars
                ):
                    removed.update(range(start, end))
                seen.add(sequence)
        spans = positions_to_spans(removed)
        dropped_positions = {
            pos
            for span in spans
            for pos in range(
                nonblank_positions[span["start"]],
                nonblank_positions[span["end"] - 1] + 1,
            )
        }
        deduped_text = text and "\n".join(
            line for pos, line in enumerate(all_lines) if pos not in dropped_positions
        )
        stats = {"n_removed": len(removed), "n_runs": len(spans)}
        results.append(
            {"doc_id": doc_id, **stats, "removed": spans, "text": deduped_text}
        )
    return results


@pytest.fixture(scope="module")
def tangled() -> list[list[str]]:
    return generate_overlapping_sequences(
        random.Random(8), ["a", "b", "c", "d", "e" * 24, "f" * 25, "g" * 50], 150, 6
    )


def test_suffix_ranks_and_lcp_match_naive_sort(spark, tangled):
    suffixes, entries, _ = build_line_suffix_array(
        to_dataframe(spark, list(enumerate(map("\n".join, tangled))))
    )
    ranks = {(row.doc_id, row.line): row.rank for row in suffixes.collect()}
    line_order = {tangled[doc_id][line]: rank for (doc_id, line), rank in ranks.items()}
    encoded_suffixes = {
        (doc_id, line): [line_order[text] for text in tangled[doc_id][line:]]
        for doc_id, line in ranks
    }
    sorted_suffixes = sorted(encoded_suffixes.values())
    assert len(ranks) == sum(map(len, tangled))
    assert ranks == {
        pos: sorted_suffixes.index(suffix) for pos, suffix in encoded_suffixes.items()
    }
    expected = {
        rank: rank and len(commonprefix(sorted_suffixes[rank - 1 : rank + 1]))
        for rank in ranks.values()
    }
    assert {row.rank: row.lcp for row in entries.collect()} == expected


def test_long_repeats_are_sorted_across_passes_and_ranges(spark, monkeypatch):
    monkeypatch.setattr("cardmill.llm.line_suffix_array.RANGE_ROWS", 500)
    text = random.Random(3).choices("abc", k=530)
    docs = [
        text[:prefix_len] + tail
        for prefix_len in (15, 16, 17, 32, 255, 256, 257, 512, 530)
        for tail in ([], ["d"])
    ]
    docs += [["a"] * 300, ["a", "b"] * 150, text[7:]]
    suffixes, entries, _ = build_line_suffix_array(
        to_dataframe(spark, list(enumerate(map("\n".join, docs))))
    )
    ranks = {(row.doc_id, row.line): row.rank for row in suffixes.collect()}
    line_order = {docs[doc_id][line]: rank for (doc_id, line), rank in ranks.items()}
    encoded_suffixes = {
        (doc_id, line): [line_order[text] for text in docs[doc_id][line:]]
        for doc_id, line in ranks
    }
    sorted_suffixes = sorted(encoded_suffixes.values())
    assert len(ranks) == sum(map(len, docs))
    assert ranks == {
        pos: bisect_left(sorted_suffixes, suffix)
        for pos, suffix in encoded_suffixes.items()
    }
    expected = {
        rank: rank and len(commonprefix(sorted_suffixes[rank - 1 : rank + 1]))
        for rank in ranks.values()
    }
    assert {row.rank: row.lcp for row in entries.collect()} == expected


def test_spark_job_count_is_bounded_for_long_repeats(spark):
    text = "\n".join(f"line {n}" for n in range(1000))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "long-repeat")
    try:
        entries = build_line_suffix_array(
            to_dataframe(spark, [(1, text), (2, text)])
        ).entries
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(entries.select("length", "copies").collect()) == [
        (n + 1, 2) for n in range(1000)
    ]
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("long-repeat")) < 75


@pytest.mark.parametrize("floor", [{}, {"min_lines": 3, "min_chars": 50}])
def test_matches_brute_force_on_overlapping_repeats_and_edge_cases(
    spark, as_if_huge, tangled, floor
):
    rng = random.Random(9)
    separators = ["\n"] * 6 + ["\n\n", "\n \r\n", "\nonly once {}\n"]
    texts = [
        "".join(line + rng.choice(separators).format(rng.random()) for line in lines)
        for lines in tangled
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    result_df = remove_repeated_lines(to_dataframe(spark, rows), **floor)
    assert not any(
        name in get_executed_plan(result_df) for name in ("Python", "Pandas", "Arrow")
    )
    assert_same_rows(result_df, brute_force_line_dedup(rows, **floor))


def test_deduplicates_short_sequences_regardless_of_frequency(spark):
    # The pages and their footer are synthetic.
    rows = [(n, f"page {n}\nAll rights reserved.") for n in range(60)]
    rows += [(60, "Yes.\n}"), (61, "own\nYes.\n}"), (62, "x\nbetween\nx")]
    expected = (
        dict(rows)
        | {n: f"page {n}" for n in range(1, 60)}
        | {61: "own", 62: "x\nbetween"}
    )
    assert (
        dict(
            drop_repeated_lines(to_dataframe(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    assert_same_rows(
        repeated_lines(spark, folder), brute_force_line_dedup(read_rows(folder))
    )


def test_drops_only_documents_emptied_by_dedup(spark):
    long_line = "x" * 50
    docs = to_dataframe(
        spark,
        [
            (1, long_line),
            (2, f"\n{long_line}\n"),
            (3, f"{long_line}\nown"),
            (4, ""),
            (5, None),
            (None, long_line),
        ],
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: long_line,
        3: "own",
        4: "",
        5: None,
        None: long_line,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(to_dataframe(spark, [])).collect() == []

"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic contaminated documents."""

import math
import random

import numpy as np
import pytest

from cardmill.llm.decontamination import (
    LeakRules,
    build_bm25_postings,
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from cardmill.llm.documents import read_table
from cardmill.llm.line_dedup import drop_repeated_lines
from cardmill.llm.queries import benchmark_leaks
from cardmill.llm.wand import InvertedIndex, TieredIndex
from tests.llm.corpus import (
    to_dataframe,
    edge_case_rows,
    get_executed_plan,
    generate_prose,
    read_rows,
)
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("threshold", [1, 150, 300, 10_000])
def test_wand_finds_every_entry_at_or_above_the_threshold(threshold):
    rng = np.random.default_rng(threshold)
    frequency = 1 / np.arange(1, 81) ** 0.8
    weights = rng.integers(1, 100, (80, 150)) * (
        rng.random((80, 150)) < frequency[:, None]
    )
    weights[:, 77] += 1
    query_term_mask = rng.random((200, 80)) < 2 * frequency
    index = InvertedIndex.of(*np.nonzero(weights), weights[weights > 0])
    scores = query_term_mask @ weights
    queries, terms = (np.tile(column, 2) for column in np.nonzero(query_term_mask))
    expected = [
        (query, entry, scores[query, entry])
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert sorted(map(tuple, index.search(queries, terms, threshold))) == expected
    tiered_index = TieredIndex.of(*np.nonzero(weights), weights[weights > 0], threshold)
    assert sorted(map(tuple, tiered_index.search(queries, terms))) == expected


def test_common_term_is_excluded_from_rare_tier_but_still_scored():
    entries = np.arange(1000)
    terms = np.append(np.zeros(1000, int), entries + 1)
    weights = np.repeat([30, 70], 1000)
    index = TieredIndex.of(terms, np.tile(entries, 2), weights, threshold=100)
    assert 0 not in InvertedIndex(*index.rare).term
    assert index.search(np.array([0, 0, 1, 2]), np.array([0, 8, 8, 0])).tolist() == [
        [0, 7, 100]
    ]


def test_posting_weights_match_bm25(spark):
    items = spark.createDataFrame(
        [(1, ["a", "a", "b"]), (2, ["b"])], "item long, terms array<string>"
    )
    actual = {
        (row.item, row.term): row.weight * row.own_score
        for row in build_bm25_postings(items).collect()
    }
    rare_idf, common_idf = math.log(2), math.log(1.2)
    expected = {
        (1, "a"): rare_idf * 4.4 / 3.65,
        (1, "b"): common_idf * 2.2 / 2.65,
        (2, "b"): common_idf * 2.2 / 1.75,
    }
    assert actual == pytest.approx(expected)


def test_splits_text_into_question_and_answer(spark):
    texts = ["Who? What? That one", "Pick. Answer: B", "a b c d e f g h", "word", None]
    items = split_question_answer(
        spark.createDataFrame(enumerate(texts), "item_id long, text string")
    ).orderBy("item_id")
    assert [row[1:] for row in items.collect()] == [
        ("Who? What?", " That one"),
        ("Pick. Answer:", " B"),
        ("a b c d e f", "g h"),
        ("word", ""),
        (None, None),
    ]


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(shard_terms=700)])
def test_detects_injected_items_without_false_positives(spark, rules):
    # The benchmark items and contaminated documents are synthetic.
    rng = random.Random(1)
    items = [(n, generate_prose(rng, 30), generate_prose(rng, 6)) for n in range(30)]
    items += [
        (30, generate_prose(rng, 400), "B"),
        (31, "太陽系で最も大きい惑星は何ですか", "木星"),
        (32, None, ""),
    ]
    items += [items[0], (33, *items[1][1:]), (None, generate_prose(rng, 20), None)]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    edited_words = [
        word if pos % 9 else "changed" for pos, word in enumerate(item_texts[3].split())
    ]
    expected_ids_by_text = {
        item_texts[0]: ["0"],
        item_texts[1].upper().replace(" ", " — "): ["1", "33"],
        items[2][1]: ["2"],
        " ".join(edited_words): ["3"],
        item_texts[30]: ["30"],
        f"問{item_texts[31]}です": ["31"],
        items[-1][1]: [None],
        " ".join(reversed(item_texts[4].split())): [],
        items[5][2]: [],
        " ".join(item_texts[6].split()[:8]): [],
    }
    padding_lengths = (0, 50, 110, 999)
    cases = [
        (f"{generate_prose(rng, n)} {text} {generate_prose(rng, n)}", ids)
        for text, ids in expected_ids_by_text.items()
        for n in padding_lengths
    ]
    docs = to_dataframe(
        spark, [(n, text) for n, (text, _) in enumerate(cases)] + edge_case_rows()
    )
    benchmark = spark.createDataFrame(
        items, "item_id long, question string, answer string"
    )
    results = find_leaks(docs, benchmark, rules).collect()
    leaks = {row.doc_id: row.leaks for row in results if row.contaminated}
    assert len(results) == len(cases) + len(edge_case_rows())
    expected = {n: ids for n, (_, ids) in enumerate(cases) if ids}
    assert {n: [leak.item_id for leak in leaks[n]] for n in leaks} == expected
    assert leaks[0][0][1:] == (1.0, 1.0, 1.0) and leaks[8][0][2:] == (1.0, 0.0)


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(shard_terms=200)])
def test_detects_13_gram_overlap_at_any_item_offset(spark, rules):
    # The benchmark items and contaminated documents are synthetic.
    rng = random.Random(3)
    words = [f"w{n}" for n in range(200)]
    short_item_words = generate_prose(rng, 40).split()
    items = spark.createDataFrame(
        [(1, " ".join(words)), (2, " ".join(short_item_words))],
        "item_id long, text string",
    )
    ngrams = [" ".join(words[pos : pos + 13]).upper() for pos in range(188)]
    contaminated_texts = [
        f"{generate_prose(rng, pos)} {ngram} {generate_prose(rng, pos % 2 * 90)}"
        for pos, ngram in enumerate(ngrams)
    ]
    clean_texts = [" ".join(words[pos : pos + 12]) for pos in range(0, 200, 12)] + [
        " ".join([*words[:7], "x", *words[7:14]])
    ]
    rows = list(
        enumerate([*contaminated_texts, " ".join(short_item_words[16:]), *clean_texts])
    )
    results = find_leaks(
        to_dataframe(spark, rows).coalesce(1).sortWithinPartitions("doc_id"),
        items,
        rules,
    ).collect()
    leaks = {row.doc_id: row.leaks for row in results if row.contaminated}
    assert {n: [leak.item_id for leak in leaks[n]] for n in leaks} == dict.fromkeys(
        range(188), ["1"]
    ) | {188: ["2"]}
    assert leaks[0][0][1:] == pytest.approx((13 / 50, 13 / 150, 0.0), abs=1e-5)
    assert leaks[145][0][1:] == pytest.approx((8 / 50, 5 / 150, 8 / 50), abs=1e-5)
    assert leaks[188][0][2:] == (14 / 30, 1.0)


def test_detects_partial_item_remaining_after_line_dedup(spark):
    # The benchmark item and contaminated documents are synthetic.
    rng = random.Random(4)
    lines = [generate_prose(rng, 10) for _ in range(6)]
    item = "\n".join(lines)
    interleaved_text = "\n".join(
        f"{line}\n{generate_prose(rng, 200)}" for line in lines[:4]
    )
    deduped_df = drop_repeated_lines(
        to_dataframe(spark, [(1, interleaved_text), (2, item)])
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: interleaved_text,
        2: "\n".join(lines[4:]),
    }
    clean_df = drop_contaminated(
        deduped_df, spark.createDataFrame([(1, item)], "item_id long, text string")
    )
    assert [row.doc_id for row in clean_df.collect()] == [1]


def test_query_detects_verbatim_leaks_in_sample_data(spark, large_sample):
    items = [
        row.text.lower()
        for row in read_table(spark, large_sample.folder, "benchmark").collect()
    ]
    texts = {doc_id: text.lower() for doc_id, text in read_rows(large_sample.folder)}
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, large_sample.folder)
        .filter("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.02 * len(verbatim_ids)
    )


def test_drops_contaminated_rows_and_handles_empty_inputs(spark):
    docs = to_dataframe(spark, edge_case_rows())
    items = spark.createDataFrame(
        [(1, "the greater text")], "item_id long, text string"
    )
    clean_df = drop_contaminated(docs, items)
    assert (
        clean_df.columns == docs.columns
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert clean_df.filter("leaks = 'extra'").count() == len(edge_case_rows()) - 1
    assert drop_contaminated(docs, items.limit(0)).count() == len(edge_case_rows())
    assert find_leaks(to_dataframe(spark, []), items).collect() == []


def test_multiple_shards_preserve_duplicate_rows_and_conflicting_columns(spark):
    # The benchmark items and contaminated documents are synthetic.
    rng = random.Random(2)
    texts = [generate_prose(rng, 20) for _ in range(4)]
    items = spark.createDataFrame(enumerate(texts), "item_id long, text string")
    contaminated_rows = [
        (doc_id, text) for text in [*texts, " ".join(texts)] for doc_id in (1, 1, None)
    ]
    column_renames = {"rank": "digest", "line": "further"}
    rules = LeakRules(shard_terms=30)
    docs = to_dataframe(spark, contaminated_rows + edge_case_rows()).withColumnsRenamed(
        column_renames
    )
    clean_df = drop_contaminated(docs, items, rules)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df,
        to_dataframe(spark, edge_case_rows()).withColumnsRenamed(column_renames),
    )
    results = find_leaks(docs, items, rules).filter("contaminated").collect()
    assert sorted(
        "".join(leak.item_id for leak in row.leaks) for row in results
    ) == sorted([*"0123", "0123"] * 3)

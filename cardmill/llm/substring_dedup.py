"""Remove passages duplicated from an earlier document, using seed-and-extend matching.

Documents are joined on winnowed anchors. Each occurrence of an anchor is a seed, and its context is the stretch of
consecutive windows that selected it. To avoid all-pairs comparison, each seed is extended left and right against only
the earliest seed, so even a passage found in a third of all documents costs one comparison per copy.

Two later seeds may share more with each other than with the earliest seed. Any context an extension does not cover is
therefore joined again on a longer seed that includes the mismatched word. This ensures no duplicate is missed. Seeds
grow on every iteration, so the loop terminates before they reach the window length.
"""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    inline_outer,
    least,
    lit,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    transform,
    zip_with,
)

from cardmill.llm.batches import make_text_udf
from cardmill.llm.documents import WORD_PATTERN, join_findings, deduplicate_by_doc_id
from cardmill.llm.spans import covered, find_gaps, merge_spans, empty_if_null
from cardmill.llm.winnowing import (
    STRETCH_KEY_COLUMNS,
    find_stretches,
    deduplicate_stretches,
    filter_shared_anchors,
)
from cardmill.operators.relational import (
    evaluate_once,
    lookup_join,
    explode_cases,
    union_all,
)
from cardmill.session import materialize_as_parquet

MIN_WORDS = 50
ANCHOR_WORDS = 16

_WORD = re.compile(WORD_PATTERN.encode())


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = [text.split() for text in texts.cast(pa.large_binary()).to_pylist()]
    bounds = np.cumsum([0, *map(len, words)])
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)),
            np.uint64,
            bounds[-1],
        ),
        bounds,
    )


def _slice_words(words: Column, start: Column, end: Column) -> Column:
    return F.slice(words, (start + 1).cast("int"), (end - start).cast("int"))


def _build_seed_columns(
    words: Column,
    offset: Column,
    context: tuple[Column, Column],
    seed: tuple[Column, Column],
) -> dict:
    """Build a seed's columns from ranges of ``words``. ``offset`` is the position of ``words`` within the stretch."""
    return {
        "start": offset + context[0],
        "before": array_join(_slice_words(words, context[0], seed[0]), " "),
        "seed": array_join(_slice_words(words, *seed), " "),
        "after": array_join(_slice_words(words, seed[1], context[1]), " "),
    }


def _read_seeds(
    docs: DataFrame, stretches: DataFrame, anchor_words: int, min_words: int
) -> DataFrame:
    """Extract the seed and context words of each stretch from its document."""

    def build_seed(stretch: Column) -> Column:
        start = stretch["start"]
        anchor_start = stretch["start"] + stretch["anchor_at"]
        context = (start, start + stretch["n_windows"] + min_words - 1)
        columns = _build_seed_columns(
            col("words"), -start, context, (anchor_start, anchor_start + anchor_words)
        )
        columns |= {name: stretch[name] for name in STRETCH_KEY_COLUMNS}
        return struct(*[value.alias(name) for name, value in columns.items()])

    stretch_list = collect_list(
        struct(*STRETCH_KEY_COLUMNS, "start", "n_windows", "anchor_at")
    )
    stretches_by_doc = stretches.groupBy("doc_id").agg(stretch_list.alias("at"))
    source_docs = docs.select("doc_id", "text").join(stretches_by_doc, "doc_id")
    source_docs = evaluate_once(
        source_docs, words=regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    return source_docs.select("doc_id", inline_outer(transform("at", build_seed)))


def _split_words(text: Column | str) -> Column:
    return array_remove(split(text, " "), "")


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Count the words on each side of a seed that match its earliest occurrence, excluding that occurrence itself.

    Seeds found in only one document are dropped. Ties within the earliest document are broken by hash, because in
    periodic text, comparing against the first position would grow the other seeds by only one word per iteration.
    """
    current = struct("doc_id", "content", "start", "before", "after")
    earliest = col("earliest")
    seed_groups = seeds.groupBy("seed").agg(
        F.min(current).alias("earliest"), F.max("doc_id").alias("last_id")
    )
    seed_pairs = lookup_join(
        seeds, seed_groups.filter(earliest["doc_id"] < col("last_id")), "seed", "inner"
    )
    return seed_pairs.filter(current != earliest).select(
        *seeds.columns,
        earliest["doc_id"].alias("source_id"),
        _common_prefix_length(
            reverse(_split_words("before")), reverse(_split_words(earliest["before"]))
        ).alias("left"),
        _common_prefix_length(
            _split_words("after"), _split_words(earliest["after"])
        ).alias("right"),
    )


def _resolve_matches(
    extended_seeds: DataFrame, min_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return matches of at least ``min_words`` as stretch-relative ranges, and longer seeds for unmatched windows."""
    before = _split_words("before")
    seed = _split_words("seed")
    after = _split_words("after")
    tokenized_seeds = evaluate_once(
        extended_seeds,
        words=concat(before, seed, after),
        seed_start=size(before),
        seed_words=size(seed),
    )
    words = col("words")
    offset = col("start")
    seed_start = col("seed_start")
    seed_end = seed_start + col("seed_words")
    end = size(words)
    match_start = seed_start - col("left")
    match_end = seed_end + col("right")
    matches = tokenized_seeds.filter(
        (col("source_id") < col("doc_id")) & (match_end - match_start >= min_words)
    )

    left_context = (lit(0), least(end, match_start - 1 + min_words))
    right_context = (greatest(match_start, match_end + 1 - min_words), end)
    next_seed_cases = [
        (
            match_start > 0,
            _build_seed_columns(
                words, offset, left_context, (match_start - 1, seed_end)
            ),
        ),
        (
            end - right_context[0] >= min_words,
            _build_seed_columns(
                words, offset, right_context, (seed_start, match_end + 1)
            ),
        ),
    ]
    return (
        matches.select(
            *STRETCH_KEY_COLUMNS,
            "source_id",
            (offset + match_start).alias("from"),
            (offset + match_end).alias("to"),
        ),
        tokenized_seeds.select(
            "doc_id", *STRETCH_KEY_COLUMNS, explode_cases(next_seed_cases)
        ),
    )


def find_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return (doc_id, removed) for documents that repeat at least ``min_words`` words from one with a smaller id.

    ``removed`` lists the maximal duplicate passages as word index ranges. Document ids must be unique.
    """
    anchor_words = min(ANCHOR_WORDS, (min_words + 1) // 2)
    shared_stretches = filter_shared_anchors(
        find_stretches(docs, _hash_words, anchor_words, min_words),
        across_documents=True,
    )
    distinct_stretches = materialize_as_parquet(deduplicate_stretches(shared_stretches))

    # A context that exactly duplicates an earlier one matches in full, so there is no need to read its words.
    full_range = [lit(0).alias("from"), (col("n_windows") + min_words - 1).alias("to")]
    matches = [
        distinct_stretches.filter("copies > 1").select(
            *STRETCH_KEY_COLUMNS, col("doc_id").alias("source_id"), *full_range
        )
    ]

    diverging_anchors = (
        distinct_stretches.groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor")
    )
    seeds = materialize_as_parquet(
        _read_seeds(
            docs,
            lookup_join(distinct_stretches, diverging_anchors, "anchor", "inner"),
            anchor_words,
            min_words,
        )
    )
    while not (
        extended_seeds := materialize_as_parquet(_extend_seeds(seeds))
    ).isEmpty():
        new_matches, seeds = _resolve_matches(extended_seeds, min_words)
        matches.append(new_matches)

    repeats = lookup_join(
        shared_stretches, union_all(matches), STRETCH_KEY_COLUMNS, "inner"
    ).filter("source_id < doc_id")
    span_cols = [
        (col("start") + col(offset_col)).alias(name)
        for offset_col, name in (("from", "start"), ("to", "end"))
    ]
    return merge_spans(repeats.select("doc_id", *span_cols), "removed")


def _remove_word_ranges(text: bytes, removed: list[dict]) -> dict:
    if not removed:
        return {"n_words": len(text.split()), "text": None}
    starts = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    retained_parts = [
        text[starts[gap_start] : starts[gap_end]]
        for gap_start, gap_end in find_gaps(removed, len(starts) - 1)
    ]
    return {
        "n_words": len(starts) - 1,
        "text": b"".join([text[: starts[0]], *retained_parts]),
    }


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also appears in a document with a smaller id.

    Returns ``doc_id``, the original ``n_words``, ``n_removed``, the ``removed`` word ranges, and the remaining
    ``text``, where each word keeps its trailing whitespace. Duplicates are detected on the original input, and repeats
    within a single document are preserved. Null, empty and short texts are returned unchanged, as are rows with a null
    id, which are excluded from matching. Rows are deduplicated by ``deduplicate_by_doc_id``. Other columns are ignored.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    docs_with_spans = join_findings(
        docs, find_repeated_passages(docs, min_words)
    ).withColumn("removed", empty_if_null("removed"))
    cleaned = make_text_udf(
        _remove_word_ranges, "struct<n_words: long, text: binary>", as_bytes=True
    )("text", "removed")
    return docs_with_spans.select(
        "doc_id",
        cleaned["n_words"].alias("n_words"),
        covered("removed").alias("n_removed"),
        "removed",
        coalesce(cleaned["text"].cast("string"), "text").alias("text"),
    )

"""Detect test items in training text using BM25 retrieval with block-max WAND, followed by n-gram verification.

Test items are indexed, and every passage of every document is a query. Scores are normalized by the item's score
against itself, so one threshold works for both long and short items. Retrieval ignores word order, so verification
measures the n-gram overlap of the question and the answer with the retrieved passages.

A long exact match is a leak even if it covers only a small fraction of the item, and no score threshold guarantees its
retrieval. Every n-gram of the minimum match length is therefore also indexed by hash, looked up at each term position,
and verified term by term.

Spark computes BM25 weights over all items. The index is then split into shards of bounded size, which are broadcast one
at a time to a scan of the documents. With a single shard, the documents are never shuffled. Each additional shard
materializes only its findings, keyed by a digest of the text, and these are joined back to the documents once.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    left,
    length,
    lit,
    log1p,
    posexplode,
    regexp_extract,
    sequence,
    sha2,
    split,
    substr,
    transform,
    trim,
    unhex,
    when,
)

from cardmill.llm.batches import (
    expand_row_indices,
    flat_bytes,
    make_batch_udf,
    find_run_starts,
    strings_from_bytes,
)
from cardmill.llm.documents import unique_column_name
from cardmill.llm.spans import empty_if_null
from cardmill.llm.wand import TieredIndex
from cardmill.operators.numbering import add_row_numbers
from cardmill.operators.relational import evaluate_once, lookup_join, union_all
from cardmill.session import materialize_as_parquet

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# Passages are two strides long and overlap by half. Items are indexed in chunks of at most one stride, so every chunk
# fits within a passage.
STRIDE_TERMS = 64
VERIFICATION_NGRAM_SIZE = 3

LEAKS_SCHEMA = "array<struct<item_id: string, score: double, question_overlap: double, answer_overlap: double>>"

_SCORE_SCALE = 1 << 24
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and shard size for leak detection.

    An item is retrieved if it scores at least ``min_score``. It counts as leaked if both its question and answer
    overlaps reach ``min_overlap``, or if its question overlap reaches ``question_alone``. An exact match of ``min_run``
    consecutive terms is a leak regardless of score and overlap. A shard holds at most ``shard_terms`` terms plus its
    longest item.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    question_alone: float = 0.7
    shard_terms: int = 1_000_000
    min_run: int = 13


def _tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of lowercase alphanumeric terms and the offsets that delimit each text."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"([\p{Han}\p{Hiragana}\p{Katakana}])", r" \1 "
    )
    data, bounds = flat_bytes(texts)
    tokens = pc.ascii_split_whitespace(
        strings_from_bytes(_PUNCTUATION_TO_SPACE[data], bounds)
    )
    is_empty = pc.equal(pc.binary_length(tokens.values), 0)
    offsets = tokens.offsets.to_numpy()
    return tokens.values.filter(pc.invert(is_empty)), offsets - np.searchsorted(
        np.flatnonzero(is_empty), offsets
    )


def extract_terms(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric terms. Each Han, Hiragana or Katakana character is its own term."""

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        terms, bounds = _tokenize_texts(texts)
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), terms.cast(pa.string())
        )

    return make_batch_udf(tokenize_batch, "array<string>")(text)


def split_question_answer(items: DataFrame) -> DataFrame:
    """Return (item_id, question, answer), splitting ``text`` unless those columns already exist.

    The answer is whatever follows the last "Answer:" or question mark. If neither is present, it is the last quarter
    of the words, as in a completion task.
    """
    if {"question", "answer"} <= set(items.columns):
        return items.select("item_id", "question", "answer")
    words = split(trim("text"), r"\s+")
    n_question_words = F.size(words) - floor(F.size(words) / 4).cast("int")
    split_pos = length(regexp_extract("text", r"(?is)^.*(\banswer\s*:|\?)", 0))
    question = when(split_pos > 0, left("text", split_pos)).otherwise(
        array_join(F.slice(words, 1, n_question_words), " ")
    )
    last_quarter = array_join(F.slice(words, n_question_words + 1, F.size(words)), " ")
    answer = when(split_pos > 0, substr("text", split_pos + 1)).otherwise(last_quarter)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def build_bm25_postings(items: DataFrame) -> DataFrame:
    """Build (item, piece, term, weight, own_score) postings from numbered items with a ``terms`` column.

    Weights are normalized to sum to 1 within each chunk (``piece``).
    """
    size = F.size("terms").cast("long")
    n_chunks = ceil(size / STRIDE_TERMS)

    def slice_chunk(chunk_number: Column) -> Column:
        start, end = (
            floor(size * boundary / n_chunks).cast("int")
            for boundary in (chunk_number - 1, chunk_number)
        )
        return F.slice("terms", start + 1, end - start)

    chunks = items.select(
        "item",
        posexplode(transform(sequence(lit(1), n_chunks), slice_chunk)).alias(
            "piece", "of"
        ),
    )
    total_chunks, mean_length = chunks.agg(count("*"), avg(F.size("of"))).first()
    occurrences = chunks.select(
        "item", "piece", F.size("of").alias("length"), explode("of").alias("term")
    )
    postings = occurrences.groupBy(*occurrences.columns).agg(count("*").alias("uses"))
    idf = log1p((total_chunks - count("*") + 0.5) / (count("*") + 0.5)).alias("rarity")
    saturation = col("uses") + K1 * (1 - B + B * col("length") / (mean_length or 1))
    return (
        lookup_join(postings, postings.groupBy("term").agg(idf), "term", "inner")
        .withColumn("bm25", col("rarity") * col("uses") * (K1 + 1) / saturation)
        .withColumn(
            "own_score", F.sum("bm25").over(Window.partitionBy("item", "piece"))
        )
        .select(
            "item",
            "piece",
            "term",
            (col("bm25") / col("own_score")).alias("weight"),
            "own_score",
        )
    )


def _hash_ngrams(
    terms: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, start, hash) arrays for the n-grams that lie within one text and have no out-of-vocabulary term."""
    known_positions = np.flatnonzero(terms >= 0)
    starts = known_positions[n - 1 :] - (n - 1)
    starts = starts[starts == known_positions[: len(starts)]]
    rows = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts + n <= bounds[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    hashes = np.zeros(in_bounds.sum(), np.uint64)
    for offset in range(n):
        hashes = hashes * _HASH_BASE + terms[starts + offset].astype(np.uint64)
    return rows, starts, hashes


def _build_ngram_index(
    items: dict[int, tuple], n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (n-gram hash, item) pairs. An n-gram may span the question and the answer."""
    term_lists = [terms for *_, terms in items.values()]
    bounds = np.cumsum([0, *map(len, term_lists)])
    rows, _, hashes = _hash_ngrams(
        np.fromiter(chain.from_iterable(term_lists), np.int64), bounds, n
    )
    order = np.lexsort((rows, hashes))
    unique_indices = order[find_run_starts(hashes[order], rows[order])]
    return hashes[unique_indices], np.fromiter(items, np.int64)[rows[unique_indices]]


def _load_shard(items: DataFrame, postings: DataFrame, rules: LeakRules) -> dict:
    """Collect one shard to the driver as plain data. Chunks are numbered by self-score to keep block maxima tight."""
    postings_pdf = postings.toPandas().sort_values("item")
    term_ids, vocabulary = postings_pdf["term"].factorize()
    entry_ids = postings_pdf.groupby(["own_score", "item", "piece"]).ngroup().to_numpy()
    term_to_id = {term: term_id for term_id, term in enumerate(vocabulary)}
    weights = np.ceil(postings_pdf["weight"].to_numpy(float) * _SCORE_SCALE)
    threshold = max(int(rules.min_score * _SCORE_SCALE), 1)
    items_by_number = {
        row["item"]: (
            row["item_id"],
            row["question_terms"],
            [term_to_id[term] for term in row["terms"]],
        )
        for row in items.toArrow().to_pylist()
    }
    return {
        "vocabulary": pa.array(list(vocabulary), pa.large_string()),
        "index": tuple(TieredIndex.of(term_ids, entry_ids, weights, threshold)),
        "item_of_entry": dict(zip(entry_ids.tolist(), postings_pdf["item"].tolist())),
        "items": items_by_number,
        "postings": (
            postings_pdf["item"].to_numpy(),
            postings_pdf["piece"].to_numpy(),
            term_ids,
            weights,
        ),
        "runs": _build_ngram_index(items_by_number, rules.min_run),
    }


def _iter_shards(items: DataFrame, rules: LeakRules) -> Iterator[dict]:
    """Yield at least one shard. Items are assigned round-robin in length order, which bounds the shard size."""
    tokenized = evaluate_once(
        split_question_answer(items),
        asked=extract_terms(col("question")),
        answered=extract_terms(col("answer")),
    )
    terms = concat("asked", "answered").alias("terms")
    n_question_terms = F.size("asked").alias("question_terms")
    unique_items = tokenized.select(
        F.size(terms).alias("length"),
        col("item_id").cast("string"),
        n_question_terms,
        terms,
    )
    unique_items = materialize_as_parquet(unique_items.where("length > 0").distinct())
    numbered_items = add_row_numbers(unique_items, unique_items.columns, "item")
    postings = materialize_as_parquet(build_bm25_postings(numbered_items))
    n_shards = (
        unique_items.agg(F.sum("length")).first()[0] or 0
    ) // rules.shard_terms + 1
    for shard_id in range(n_shards):
        in_shard = col("item") % n_shards == shard_id
        yield _load_shard(
            numbered_items.where(in_shard), postings.where(in_shard), rules
        )


def _iter_ngrams(terms: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*[terms[offset:] for offset in range(n)])


def _find_exact_matches(
    terms: np.ndarray, bounds: np.ndarray, shard: dict, n: int
) -> dict[tuple[int, int], set[int]]:
    """Map each (row, item) pair that shares an n-gram to the strides of the text in which a match starts."""
    index_hashes, index_items = shard["runs"]
    rows, starts, hashes = _hash_ngrams(terms, bounds, n)
    lower_bounds = np.searchsorted(index_hashes, hashes)
    hits = np.flatnonzero(lower_bounds < len(index_hashes))
    hits = hits[index_hashes[lower_bounds[hits]] == hashes[hits]]
    upper_bounds = np.searchsorted(index_hashes, hashes[hits], "right")
    strides = (starts[hits] - bounds[rows[hits]]) // STRIDE_TERMS

    matches = {}
    for row, stride, start, lo, hi in np.stack(
        [rows[hits], strides, starts[hits], lower_bounds[hits], upper_bounds], 1
    ).tolist():
        ngram = tuple(terms[start : start + n].tolist())
        for item in index_items[lo:hi].tolist():
            if stride not in matches.get((row, item), ()) and ngram in _iter_ngrams(
                shard["items"][item][-1], n
            ):
                matches.setdefault((row, item), set()).add(stride)
    return matches


def _max_item_score(shard: dict, item: int, passages: list[list[int]]) -> int:
    """Return the item's highest chunk score across the passages, even if it is below the retrieval threshold."""
    items, *columns = shard["postings"]
    chunk_ids, term_ids, weights = (
        column[slice(*np.searchsorted(items, [item, item + 1]))] for column in columns
    )
    return int(
        max(
            np.bincount(chunk_ids, weights * np.isin(term_ids, passage)).max()
            for passage in passages
        )
    )


def _compute_overlaps(
    item_terms: list[int], n_question_terms: int, passages: list[list[int]]
) -> tuple[float | None, float | None]:
    """Return the fractions of question and answer terms covered by n-grams in the passages (None for an empty part)."""

    def compute_overlap(part: list[int]) -> float | None:
        n = min(VERIFICATION_NGRAM_SIZE, len(part))
        part_ngrams = set(_iter_ngrams(part, min(VERIFICATION_NGRAM_SIZE, len(part))))
        shared_ngrams = set().union(
            *[
                part_ngrams.intersection(_iter_ngrams(passage, n))
                for passage in passages
            ]
        )
        matched_positions = {
            start + i
            for start, ngram in enumerate(_iter_ngrams(part, n))
            if ngram in shared_ngrams
            for i in range(n)
        }
        return len(matched_positions) / len(part) if part else None

    return compute_overlap(item_terms[:n_question_terms]), compute_overlap(
        item_terms[n_question_terms:]
    )


def _has_leaked(
    question_overlap: float | None, answer_overlap: float | None, rules: LeakRules
) -> bool:
    overlaps = [
        overlap for overlap in (question_overlap, answer_overlap) if overlap is not None
    ]
    return overlaps[0] >= rules.question_alone or (
        len(overlaps) == 2 and min(overlaps) >= rules.min_overlap
    )


def _find_leaks_in_batch(
    texts: pa.Array, shard: dict, rules: LeakRules
) -> list[list[tuple]]:
    tokens, bounds = _tokenize_texts(texts)
    terms = pc.index_in(tokens, shard["vocabulary"]).fill_null(-1).to_numpy()
    rows, stride_indices = expand_row_indices(
        np.maximum((np.diff(bounds) - 1) // STRIDE_TERMS, 1)
    )
    starts = bounds[rows] + stride_indices * STRIDE_TERMS
    ends = np.minimum(starts + 2 * STRIDE_TERMS, bounds[rows + 1])

    known_positions = np.flatnonzero(terms >= 0)
    query_starts = np.searchsorted(known_positions, starts)
    query_ids, term_offsets = expand_row_indices(
        np.searchsorted(known_positions, ends) - query_starts
    )
    query_terms = terms[known_positions][query_starts[query_ids] + term_offsets]
    hits = TieredIndex(*shard["index"]).search(query_ids, query_terms)

    retrieved = defaultdict(list)
    for passage_id, entry_id, score in hits.tolist():
        retrieved[rows[passage_id], shard["item_of_entry"][entry_id]].append(
            (score, passage_id)
        )
    exact_matches = _find_exact_matches(terms, bounds, shard, rules.min_run)
    leaks = [[] for _ in range(len(texts))]
    for row, item in sorted(retrieved.keys() | exact_matches.keys()):
        item_id, n_question_terms, item_terms = shard["items"][item]
        bm25_hits, match_strides = retrieved[row, item], exact_matches.get(
            (row, item), ()
        )
        lo, hi = np.searchsorted(rows, [row, row + 1])
        passage_ids = {passage_id for _, passage_id in bm25_hits} | {
            min(lo + stride, hi - 1) for stride in match_strides
        }
        passages = [
            terms[starts[passage_id] : ends[passage_id]].tolist()
            for passage_id in passage_ids
        ]
        overlaps = _compute_overlaps(item_terms, n_question_terms, passages)
        if match_strides or _has_leaked(*overlaps, rules):
            score = (
                max(bm25_hits)[0]
                if bm25_hits
                else _max_item_score(shard, item, passages)
            )
            leaks[row].append((item_id, min(score / _SCORE_SCALE, 1.0), *overlaps))
    return leaks


def _search_shard(shard: Broadcast, rules: LeakRules) -> Column:
    return make_batch_udf(
        lambda texts: _find_leaks_in_batch(texts, shard.value, rules), LEAKS_SCHEMA
    )("text")


def _with_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules, output_col: str
) -> DataFrame:
    shards = map(docs.sparkSession.sparkContext.broadcast, _iter_shards(items, rules))
    annotated = evaluate_once(docs, **{output_col: _search_shard(next(shards), rules)})
    digest = unhex(sha2("text", 256))
    findings = []
    for shard in shards:
        shard_leaks = evaluate_once(
            docs.select("text"), leaks=_search_shard(shard, rules)
        ).where(F.size("leaks") > 0)
        findings.append(
            materialize_as_parquet(
                shard_leaks.select(digest.alias("digest"), "leaks").distinct()
            )
        )
        shard.unpersist()
    if not findings:
        return annotated
    join_key = unique_column_name(annotated, "digest")
    extra_leaks_col = unique_column_name(annotated, "further")
    leaks_by_digest = materialize_as_parquet(
        union_all(findings)
        .groupBy("digest")
        .agg(flatten(collect_list("leaks")))
        .toDF(join_key, extra_leaks_col)
    )
    joined = annotated.withColumn(join_key, digest).join(
        leaks_by_digest, join_key, "left"
    )
    return joined.withColumn(
        output_col, concat(output_col, empty_if_null(extra_leaks_col))
    ).drop(join_key, extra_leaks_col)


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and ``leaks`` (matched items with scores and overlaps).

    See ``split_question_answer`` for the ``items`` schema. Matching ignores case and punctuation. Each row is searched
    independently and in full, so null ids, duplicate ids and duplicate rows are preserved. Other columns are ignored.
    Null and empty texts are never contaminated. Items without terms are skipped, duplicate items count once, and all
    tied items are listed.
    """
    annotated = _with_leaks(docs.select("doc_id", "text"), items, rules, "leaks")
    return annotated.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        array_sort("leaks").alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, leaving all columns unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, items, rules, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )

"""Queries that run each corpus operator on a directory of tables, returning one row of counts and digests per document.

The digests make runs easy to compare. Call the operators directly to get the full texts, spans and token ids.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from cardmill.llm.bpe import encode_and_decode
from cardmill.llm.decontamination import LeakRules, find_leaks
from cardmill.llm.documents import WHITESPACE_PATTERN, read_table
from cardmill.llm.line_dedup import remove_repeated_lines
from cardmill.llm.personal_data import DETECTORS, find_personal_data
from cardmill.llm.pieces import read_tokenizer
from cardmill.llm.quality import evaluate_quality
from cardmill.llm.secret_scan import (
    LEARNED_KIND,
    RULES,
    find_secrets,
    train_secret_model,
)
from cardmill.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, group_near_duplicates
from cardmill.llm.spans import format_spans
from cardmill.llm.substring_dedup import MIN_WORDS, remove_repeated_passages
from cardmill.llm.suffix_dedup import SuffixSortConfig, remove_repeated_bytes
from cardmill.llm.token_files import read_token_files, write_token_files
from cardmill.session import resolve_output_dir
from cardmill.sources.dataset import Folders

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# DuckDB SQL equivalent of ``repeated_passages`` that compares every 50-word window.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS place,
           unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS content
    FROM split
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def _sha256(value: Column | str, name: str) -> Column:
    return sha2(value, 256).alias(name)


def _summarize_spans(
    spans_df: DataFrame, rule_spans: Column, kinds: Iterable[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_digest = _sha256(format_spans(rule_spans), "base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, kinds),
        base_digest,
        format_spans("spans").alias("spans"),
    )


def document_quality(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Evaluate each document's quality using word statistics and document- and chunk-level compression ratios."""
    return evaluate_quality(read_table(spark, input_dir))


def benchmark_leaks(
    spark: SparkSession, input_dir: Folders, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each document's contamination flag, matching items from the ``benchmark`` table and max overlap scores."""
    leaks_df = find_leaks(
        read_table(spark, input_dir), read_table(spark, input_dir, "benchmark"), rules
    )
    max_scores = [
        array_max(f"leaks.{name}").alias(name)
        for name in ("score", "question_overlap", "answer_overlap")
    ]
    return leaks_df.select(
        "doc_id",
        "contaminated",
        array_join("leaks.item_id", ",").alias("items"),
        *max_scores,
    )


def repeated_passages(
    spark: SparkSession, input_dir: Folders, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove long passages that appear in an earlier document and return a digest of the remaining words."""
    deduped_df = remove_repeated_passages(read_table(spark, input_dir), min_words)
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, " ")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept_sha256")
    )


def pack_token_files(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as compressed token ids, read them back, and return each document's offset and checksum."""
    output_path = resolve_output_dir(spark, output_dir)
    write_token_files(
        read_table(spark, input_dir),
        output_path,
        read_tokenizer(BYTE_TOKENIZER, tokenizer_dir),
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_bytes(
    spark: SparkSession,
    input_dir: Folders,
    order: SuffixSortConfig = SuffixSortConfig(),
) -> DataFrame:
    """Remove long duplicated byte sequences from each document and return a digest of the remaining bytes."""
    deduped_df = remove_repeated_bytes(read_table(spark, input_dir), order)
    n_spans = size("removed").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _sha256("kept", "kept_sha256")
    )


def near_duplicate_groups(
    spark: SparkSession,
    input_dir: Folders,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = group_near_duplicates(
        read_table(spark, input_dir), shingle_words, max_distance
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _full_match_span(span: Column) -> Column:
    """Extend a secret's span to include the preceding key name, as a struct that sorts by start and then by kind."""
    precedence = array_position(lit([*RULES, LEARNED_KIND]), span["kind"])
    fields = {
        "start": span["match_start"],
        "precedence": precedence,
        "end": span["end"],
        "kind": span["kind"],
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def summarize_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Train on labelled ``findings``, scan ``docs``, and return per-rule counts and all spans for each document.

    Rule-based spans cover the full match, so an assignment's span starts at the key name.
    """
    secrets_df = find_secrets(docs, train_secret_model(findings))
    secrets_df = secrets_df.withColumn(
        "spans", sort_array(transform("spans", _full_match_span))
    )
    return _summarize_spans(
        secrets_df, F.filter("spans", lambda span: span["kind"] != LEARNED_KIND), RULES
    )


def scan_secrets(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Detect credentials in each document using rules and a model trained on the ``secret_findings`` table."""
    return summarize_secrets(
        read_table(spark, input_dir), read_table(spark, input_dir, "secret_findings")
    )


def scan_personal_data(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Detect plain and obfuscated email addresses, IP addresses, card numbers and phone numbers in each document."""
    pii_df = find_personal_data(read_table(spark, input_dir))
    return _summarize_spans(
        pii_df, F.filter("spans", lambda span: ~span["is_variant"]), DETECTORS
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: Folders, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to token ids, decode them, and return digests of the ids and the decoded text."""
    round_trip_df = encode_and_decode(
        read_table(spark, input_dir), read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    )
    ids = array_join(col("ids").cast("array<string>"), " ")
    return round_trip_df.select(
        "doc_id",
        "n_tokens",
        _sha256(ids, "ids_sha256"),
        _sha256("decoded", "decoded_sha256"),
    )


def repeated_lines(
    spark: SparkSession,
    input_dir: Folders,
    min_lines: int = 1,
    min_chars: int | None = None,
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and return each document's remaining text."""
    deduped_df = remove_repeated_lines(
        read_table(spark, input_dir), min_lines, min_chars
    )
    return deduped_df.select(
        "doc_id", "n_removed", size("removed").cast("long").alias("n_runs"), "text"
    )

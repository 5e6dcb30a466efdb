"""Document quality filtering based on compression ratio bands.

The compression ratio of prose depends mostly on its length. Text that compresses much better is repetitive, and text
that compresses much worse is noise such as encoded data. Fixed-size chunks are checked as well as the full text,
because the two defects cancel out in a document that has both, and because a long document can mask a bad section.
"""

from collections import Counter
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from cardmill.llm.batches import make_batch_udf
from cardmill.llm.documents import unique_column_name
from cardmill.operators.relational import evaluate_once

SYMBOLS = b"#*$%&|<>"
COMPRESSION_LEVEL = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class CompressionBand(NamedTuple):
    """Allowed compression ratio range (compressed size / original size) for texts of at least ``from_bytes``."""

    from_bytes: int
    lowest: float
    highest: float


# Each band leaves a wide margin around prose of that length; from 1 kB up, base64 (about 0.77) exceeds the upper bound.
PROSE_BANDS = (
    CompressionBand(0, 0.42, float("inf")),
    CompressionBand(256, 0.36, 0.90),
    CompressionBand(512, 0.32, 0.82),
    CompressionBand(1024, 0.28, 0.75),
    CompressionBand(2048, 0.24, 0.72),
    CompressionBand(4096, 0.20, 0.69),
    CompressionBand(16384, 0.16, 0.66),
    CompressionBand(65536, 0.12, 0.64),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document fails if its fraction of out-of-band chunks exceeds ``max_bad_chunk_share``."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.35


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def _compute_metrics(text: Column, chunk_bytes: int) -> Column:
    def compute_batch_metrics(texts: pa.Array) -> list[dict]:
        compress = zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL, write_content_size=False
        ).compress
        metrics = []
        for data in texts.cast(pa.large_binary()).to_pylist():
            words = data.split()
            lines = [line for line in data.split(b"\n") if line.strip()]
            # The last chunk overlaps the previous one so that all chunks are the same size and cover every byte.
            last_start = len(data) - chunk_bytes
            chunk_starts = (
                [*range(0, last_start, chunk_bytes), last_start]
                if last_start >= 0
                else []
            )
            metrics.append(
                {
                    "n_words": len(words),
                    "word_chars": len(b"".join(words).decode(errors="replace")),
                    "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
                    "n_dup_lines": len(lines) - len(set(lines)),
                    "n_repeat_words": _count_repeated_trigram_words(words),
                    "n_bytes": len(data),
                    "packed_bytes": len(compress(data)),
                    "packed_chunks": [
                        len(compress(data[start : start + chunk_bytes]))
                        for start in chunk_starts
                    ],
                }
            )
        return metrics

    count_fields = ", ".join(
        f"{name}: long" for name in (*COUNT_COLUMNS, "n_bytes", "packed_bytes")
    )
    return make_batch_udf(
        compute_batch_metrics, f"struct<{count_fields}, packed_chunks: array<int>>"
    )(text)


def _get_compression_bounds(
    n_bytes: Column, bands: tuple[CompressionBand, ...]
) -> tuple[Column, Column]:
    min_ratio = lit(0.0)
    max_ratio = lit(float("inf"))
    for band in sorted(bands):
        min_ratio = when(n_bytes >= band.from_bytes, band.lowest).otherwise(min_ratio)
        max_ratio = when(n_bytes >= band.from_bytes, band.highest).otherwise(max_ratio)
    return min_ratio, max_ratio


def _apply_quality_rules(metrics: Column, rules: QualityRules) -> dict[str, Column]:
    is_too_short = metrics["n_words"] < rules.min_words
    exceeds_repeat_limit = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    ratio = try_divide(metrics["packed_bytes"], metrics["n_bytes"])
    min_ratio, max_ratio = _get_compression_bounds(metrics["n_bytes"], rules.bands)

    chunk_sizes = metrics["packed_chunks"]
    min_chunk_ratio, max_chunk_ratio = _get_compression_bounds(
        lit(rules.chunk_bytes), rules.bands
    )
    n_repetitive = F.size(
        F.filter(chunk_sizes, lambda size: size / rules.chunk_bytes < min_chunk_ratio)
    )
    n_incompressible = F.size(
        F.filter(chunk_sizes, lambda size: size / rules.chunk_bytes > max_chunk_ratio)
    )
    exceeds_bad_chunk_limit = (
        n_repetitive + n_incompressible
        > rules.max_bad_chunk_share * F.size(chunk_sizes)
    )
    reason = (
        when(is_too_short, "TOO_FEW_WORDS")
        .when(exceeds_repeat_limit, "REPEATED_WORDS")
        .when(ratio < min_ratio, "REPETITIVE")
        .when(ratio > max_ratio, "INCOMPRESSIBLE")
        .when(
            exceeds_bad_chunk_limit & (n_repetitive >= n_incompressible),
            "REPETITIVE_CHUNKS",
        )
        .when(exceeds_bad_chunk_limit, "INCOMPRESSIBLE_CHUNKS")
    )
    return {name: metrics[name] for name in COUNT_COLUMNS} | {
        "base_failed": is_too_short | exceeds_repeat_limit,
        "kept": reason.isNull(),
        "reason": reason,
        "compression_ratio": ratio,
        "n_chunks": F.size(chunk_sizes),
        "n_repetitive_chunks": n_repetitive,
        "n_incompressible_chunks": n_incompressible,
    }


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, word statistics, compression metrics, ``kept`` flag and first rejection ``reason``.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank duplicates of earlier lines, and
    ``n_repeat_words`` counts words in repeated trigrams. ``base_failed`` is true if a word-based rule fails.

    Each row is evaluated independently on its full text, so null ids, duplicate ids and duplicate rows are preserved.
    Other columns are ignored. Null text is treated as empty: its counts are 0, its ratio is null, and it has too few
    words. Ratio bounds are inclusive.
    """
    metrics_df = evaluate_once(
        docs.select("doc_id", "text"),
        measures=_compute_metrics(col("text"), rules.chunk_bytes),
    )
    return metrics_df.select(
        "doc_id",
        *[
            value.alias(name)
            for name, value in _apply_quality_rules(col("measures"), rules).items()
        ],
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged. Uses one scan and no shuffle."""
    metrics_col = unique_column_name(docs, "measures")
    metrics_df = evaluate_once(
        docs, **{metrics_col: _compute_metrics(col("text"), rules.chunk_bytes)}
    )
    return metrics_df.filter(
        _apply_quality_rules(col(metrics_col), rules)["kept"]
    ).drop(metrics_col)


def fit_compression_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = 4.0,
    min_samples: int = 100,
) -> QualityRules:
    """Return ``rules`` with bands fitted to a corpus, for scripts or genres that compress differently from Latin prose.

    Each band extends ``iqr_multiplier`` interquartile ranges beyond the ratio quartiles of the texts and chunks in its
    length range, making it robust to outliers. Bands with fewer than ``min_samples`` samples keep their bounds, so an
    empty table changes nothing. Texts are deduplicated, and those that fail the word-based rules (including nulls) are
    excluded. Quartiles are approximated with a sketch over all ratios, and one row per band is collected to the driver.
    """
    metrics = col("measures")
    n_bytes = col("n_bytes")
    metrics_df = evaluate_once(
        docs.select("text"), measures=_compute_metrics(col("text"), rules.chunk_bytes)
    )
    valid_df = (
        metrics_df.filter(~_apply_quality_rules(metrics, rules)["base_failed"])
        .select(xxhash64("text"), "measures.*")
        .distinct()
    )
    sizes_df = valid_df.select(
        n_bytes,
        posexplode(concat(array("packed_bytes"), "packed_chunks")).alias("at", "size"),
    )
    sizes_df = sizes_df.withColumn(
        "n_bytes", when(col("at") == 0, n_bytes).otherwise(rules.chunk_bytes)
    )
    band_start = array_max(
        F.filter(
            lit([band.from_bytes for band in rules.bands]),
            lambda start: start <= n_bytes,
        )
    )
    quartiles = percentile_approx(col("size") / n_bytes, [0.25, 0.75])
    stats_df = (
        sizes_df.filter(n_bytes > 0)
        .withColumn("band", band_start)
        .groupBy("band")
        .agg(F.count("*"), quartiles)
    )
    fitted_bands = {
        start: CompressionBand(
            start, q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
        )
        for start, count, (q1, q3) in stats_df.collect()
        if count >= min_samples
    }
    return replace(
        rules,
        bands=tuple(fitted_bands.get(band.from_bytes, band) for band in rules.bands),
    )

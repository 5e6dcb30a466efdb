"""Winnowing: content-based position sampling, so that identical token windows always yield the same fingerprint.

Each window selects its minimum-hash n-gram as its anchor (Schleimer, Wilkerson and Aiken, 2003). Consecutive
windows usually share an anchor, and such a run of windows is called a stretch. A window can only be a duplicate if
its anchor is, which prunes most of a corpus at the cost of one narrow row per stretch.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from cardmill.llm.batches import find_run_starts, iter_text_slices
from cardmill.operators.relational import lookup_join
from cardmill.session import materialize_as_parquet

# Maps texts to a flat token array and its offsets: the start of each text, followed by the end of the last one.
Tokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# The anchor hash and the hash of the whole stretch form a 128-bit deduplication key.
STRETCH_KEY_COLUMNS = ["anchor", "content"]

_STRETCHES_SCHEMA = "doc_id long, start long, n_windows long, anchor_at long, anchor long, content long, sample binary"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SLICE_BYTES = 1 << 17


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO
    values ^= values >> np.uint64(29)
    return values


def _hash_ngrams(tokens: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, beginning with eight bytes and repeatedly doubling the width."""
    width = 8 // tokens.itemsize
    hashes = np.ndarray(len(tokens) - width + 1, "<u8", tokens, strides=tokens.strides)
    while width < ngram_size:
        step = min(width, ngram_size - width)
        hashes = _mix_bits(hashes[:-step]) + hashes[step:]
        width = width + step
    return _mix_bits(hashes)


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``span`` hashes, comparing only the upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _POSITION_MASK).view(np.int64)


def find_stretches(
    docs: DataFrame,
    tokenize: Tokenizer,
    ngram_size: int,
    window_size: int,
    sample_every: int = 0,
) -> DataFrame:
    """Return one row per stretch of each document with a non-null id.

    Every window of ``window_size`` tokens belongs to exactly one stretch. A stretch begins at token ``start``, contains
    ``n_windows`` windows, and has its anchor at offset ``anchor_at`` from ``start``. If ``sample_every`` is set and
    ``content % sample_every < n_windows``, ``sample`` holds its tokens.
    """

    def build_stretch_batch(
        doc_ids: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        hashes = _hash_ngrams(tokens, ngram_size)
        anchor_positions = _sliding_argmin(hashes, window_size - ngram_size + 1)
        starts = np.union1d(find_run_starts(anchor_positions), offsets[:-1])
        doc_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
        counts = (
            np.minimum(
                np.append(starts[1:], len(tokens)),
                offsets[doc_indices + 1] - window_size + 1,
            )
            - starts
        )
        starts, doc_indices, counts = (
            starts[counts > 0],
            doc_indices[counts > 0],
            counts[counts > 0],
        )

        data = tokens.tobytes()
        item_size = tokens.itemsize
        ends = starts + counts + window_size - 1
        chunks = [
            data[start:end]
            for start, end in zip(
                (starts * item_size).tolist(), (ends * item_size).tolist()
            )
        ]
        content_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
        ).view(np.int64)
        is_sampled = (
            content_hashes % sample_every < counts
            if sample_every
            else np.zeros(len(counts), bool)
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids[doc_indices],
                "start": starts - offsets[doc_indices],
                "n_windows": counts,
                "anchor_at": anchor_positions[starts] - starts,
                "anchor": hashes[anchor_positions[starts]].view(np.int64),
                "content": content_hashes,
                "sample": pa.array(chunks, pa.binary(), mask=~is_sampled),
            }
        )

    def extract_stretches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                tokens, offsets = tokenize(texts)
                if len(tokens) >= window_size:
                    yield build_stretch_batch(
                        batch["doc_id"][rows].to_numpy(), tokens, offsets
                    )

    docs_with_id = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    return docs_with_id.mapInArrow(extract_stretches, _STRETCHES_SCHEMA)


def filter_shared_anchors(stretches: DataFrame, across_documents: bool) -> DataFrame:
    """Keep the stretches whose anchor occurs more than once, and materialize the result.

    If ``across_documents`` is true, the anchor must occur in more than one document.
    """
    stretches = materialize_as_parquet(stretches)
    is_shared = (
        F.min("doc_id") < F.max("doc_id") if across_documents else count("*") > 1
    )
    shared_anchors = (
        stretches.groupBy("anchor")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select("anchor")
    )
    return materialize_as_parquet(
        lookup_join(stretches, shared_anchors, "anchor", "inner")
    )


def deduplicate_stretches(stretches: DataFrame) -> DataFrame:
    """Keep the first occurrence of each stretch, by document and position, with the occurrence count in ``copies``."""
    first = F.min(struct("doc_id", "start", "n_windows", "anchor_at")).alias("first")
    return (
        stretches.groupBy(*STRETCH_KEY_COLUMNS)
        .agg(first, count("*").alias("copies"))
        .select(*STRETCH_KEY_COLUMNS, "first.*", "copies")
    )

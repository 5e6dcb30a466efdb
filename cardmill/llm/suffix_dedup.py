"""Remove long duplicate byte strings using a distributed sparse suffix array.

Suffixes are range-partitioned into buckets by sampled splitters. Each bucket is sorted with multikey quicksort, and
equal neighbours are duplicates. A splitter is itself a suffix and is sent to both adjacent buckets, so neighbours are
also compared across the boundary. Ties are broken by source stretch, so even equal suffixes spread over many buckets.

Shuffling each suffix separately would move 200 times the corpus size. The array is therefore sparse: it is sorted by
the leading bytes of the suffixes at winnowed positions (anchors), and suffixes starting shortly before an anchor are
grouped under it, ordered by distance and then by their own bytes. Equal strings still end up adjacent, but about ninety
suffixes are shuffled as one stretch of text. Stretches with a unique anchor are filtered out, and duplicate stretches
are shuffled once, with a count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    when,
)

from cardmill.llm.batches import (
    expand_row_indices,
    flat_bytes,
    make_text_udf,
    find_run_starts,
    split_by_size,
    iter_text_slices,
)
from cardmill.llm.documents import join_findings, deduplicate_by_doc_id
from cardmill.llm.multikey import multikey_ranks, substring_view
from cardmill.llm.spans import covered, find_gaps, merge_spans, empty_if_null
from cardmill.llm.winnowing import (
    STRETCH_KEY_COLUMNS,
    find_stretches,
    deduplicate_stretches,
    filter_shared_anchors,
)
from cardmill.operators.numbering import add_row_numbers
from cardmill.operators.relational import lookup_join
from cardmill.session import get_shuffle_partitions, materialize_as_parquet

SAMPLES_PER_BUCKET = 16

_ROUTED_SCHEMA = "bucket int, anchor long, content long, copies long, skipped long, anchor_at long, text binary"
_REPEATS_SCHEMA = "anchor long, content long, first long, n_repeated long"


@dataclass(frozen=True)
class SuffixSortConfig:
    """Settings for comparing suffixes on ``min_bytes`` bytes, grouped by an anchor of ``lead_bytes`` (at least 8).

    Each bucket holds about ``bucket_suffixes`` suffixes, or more once ``max_buckets`` is reached. That cap limits the
    splitters, which are collected and broadcast, to about 64 MB. Only ``min_bytes`` affects the result.
    """

    min_bytes: int = 200
    lead_bytes: int = 32
    bucket_suffixes: int = 1 << 18
    max_buckets: int = 1 << 18

    def __post_init__(self):
        if not 8 <= self.lead_bytes <= self.min_bytes:
            raise ValueError("lead_bytes must lie between 8 and min_bytes")

    @property
    def sample_every(self) -> int:
        return max(self.bucket_suffixes // SAMPLES_PER_BUCKET, 1)

    def keys(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        anchor_starts: np.ndarray,
        content_hashes: np.ndarray,
    ) -> np.ndarray:
        """Build byte-string sort keys for the suffixes at ``starts``, anchored at ``anchor_starts``."""
        fields = [
            substring_view(data, self.lead_bytes)[anchor_starts],
            (anchor_starts - starts).astype(">u4"),
            substring_view(data, self.min_bytes)[starts],
            content_hashes,
        ]
        key_bytes = np.hstack(
            [
                field.view(np.uint8).reshape(len(starts), field.itemsize)
                for field in fields
            ]
        )
        return key_bytes.view(f"S{key_bytes.shape[1]}").ravel()


def choose_splitters(stretches: DataFrame, config: SuffixSortConfig) -> np.ndarray:
    """Return sorted keys of evenly spaced sampled suffixes. Spark sorts the sample; only splitters are collected."""
    sample = (
        stretches.filter(col("sample").isNotNull())
        .select("content", "anchor_at", "sample")
        .distinct()
    )
    start = pmod("content", lit(config.sample_every))
    sort_cols = {
        "lead": substring("sample", col("anchor_at") + 1, config.lead_bytes),
        "distance": col("anchor_at") - start,
        "suffix": substring("sample", start + 1, config.min_bytes),
    }
    sample = materialize_as_parquet(sample.withColumns({"start": start, **sort_cols}))
    stride = max(SAMPLES_PER_BUCKET, sample.count() // config.max_buckets + 1)
    splitter_rows = add_row_numbers(sample, [*sort_cols, "content"], "place").filter(
        col("place") % stride == 0
    )
    splitter_table = splitter_rows.select(
        "sample", "start", "anchor_at", "content"
    ).toArrow()
    data, bounds = flat_bytes(splitter_table["sample"].combine_chunks())
    start, anchor_at, content_hashes = (
        splitter_table[name].to_numpy() for name in ("start", "anchor_at", "content")
    )
    return np.sort(
        config.keys(data, bounds[:-1] + start, bounds[:-1] + anchor_at, content_hashes)
    )


def _route(
    texts: pa.Array,
    stretches_by_doc: pa.Array,
    splitters: np.ndarray,
    splitter_anchors: np.ndarray,
    config: SuffixSortConfig,
) -> dict:
    """Extract each stretch from its text and split it into parts by the target bucket of its suffixes."""
    data, bounds = flat_bytes(texts)
    stretches = stretches_by_doc.flatten()
    stretch_cols = {
        field.name: stretches.field(field.name).to_numpy() for field in stretches.type
    }
    starts = (
        np.repeat(
            bounds[:-1], pc.list_value_length(stretches_by_doc).fill_null(0).to_numpy()
        )
        + stretch_cols["start"]
    )
    anchor_starts = starts + stretch_cols["anchor_at"]
    anchors = substring_view(data, config.lead_bytes)[anchor_starts]
    first_bucket = np.searchsorted(splitter_anchors, anchors, "left")
    last_bucket = np.searchsorted(splitter_anchors, anchors, "right")

    # The full sort key is only needed when a splitter has the same anchor bytes.
    rows, offsets = expand_row_indices(stretch_cols["n_windows"])
    buckets = first_bucket[rows]
    ambiguous = np.flatnonzero((first_bucket < last_bucket)[rows])
    stretch_rows = rows[ambiguous]
    keys = config.keys(
        data,
        starts[stretch_rows] + offsets[ambiguous],
        anchor_starts[stretch_rows],
        stretch_cols["content"][stretch_rows],
    )
    buckets[ambiguous] = np.searchsorted(splitters, keys, "right")
    on_boundary = ambiguous[splitters[buckets[ambiguous] - 1] == keys]

    part_starts = find_run_starts(rows, buckets)
    counts = np.concatenate(
        [np.diff(part_starts, append=len(rows)), np.ones_like(on_boundary)]
    )
    target_buckets = np.concatenate([buckets[part_starts], buckets[on_boundary] - 1])
    part_starts = np.concatenate([part_starts, on_boundary])
    stretch_rows, part_offsets = rows[part_starts], offsets[part_starts]
    byte_starts = starts[stretch_rows] + part_offsets
    raw_bytes = data.tobytes()
    part_texts = [
        raw_bytes[start : start + size]
        for start, size in zip(
            byte_starts.tolist(), (counts + config.min_bytes - 1).tolist()
        )
    ]
    return {
        "bucket": target_buckets.astype(np.int32),
        **{
            name: stretch_cols[name][stretch_rows]
            for name in (*STRETCH_KEY_COLUMNS, "copies")
        },
        "skipped": part_offsets,
        "anchor_at": anchor_starts[stretch_rows] - byte_starts,
        "text": pa.array(part_texts, pa.binary()),
    }


def partition_suffixes(
    docs: DataFrame, stretches: DataFrame, config: SuffixSortConfig
) -> DataFrame:
    """Assign the text of each distinct stretch to a ``bucket``, splitting stretches that cross a bucket boundary."""
    splitters = docs.sparkSession.sparkContext.broadcast(
        choose_splitters(stretches, config)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter_anchors = splitters.value.astype(f"S{config.lead_bytes}")
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    _route(
                        texts,
                        batch["wanted"][rows],
                        splitters.value,
                        splitter_anchors,
                        config,
                    )
                )

    stretch_list = collect_list(
        struct(*STRETCH_KEY_COLUMNS, "copies", "start", "n_windows", "anchor_at")
    )
    stretches_by_doc = (
        deduplicate_stretches(stretches)
        .groupBy("doc_id")
        .agg(stretch_list.alias("wanted"))
    )
    # Use an outer join, as the removal step does, so both joins reuse a single shuffle of the texts.
    source_docs = join_findings(docs, stretches_by_doc).select(
        "wanted", when(col("wanted").isNotNull(), col("text")).alias("text")
    )
    return source_docs.mapInArrow(assign_buckets, _ROUTED_SCHEMA)


def _find_repeats_in_bucket(bucket: pa.Table, config: SuffixSortConfig) -> pa.Table:
    """Sort a bucket in batches of anchors and return the runs of duplicate suffixes in each stretch."""
    data, bounds = flat_bytes(bucket["text"].combine_chunks())
    stretch_cols = {
        name: bucket[name].to_numpy()
        for name in (*STRETCH_KEY_COLUMNS, "copies", "skipped", "anchor_at")
    }
    n_suffixes = np.diff(bounds) - config.min_bytes + 1
    anchor_ranks = multikey_ranks(
        data, bounds[:-1] + stretch_cols["anchor_at"], config.lead_bytes
    )
    anchor_order = np.argsort(anchor_ranks)
    anchor_bounds = np.append(
        find_run_starts(anchor_ranks[anchor_order]), len(anchor_order)
    )

    repeat_tables = []
    for anchor_slice in split_by_size(
        np.add.reduceat(n_suffixes[anchor_order], anchor_bounds[:-1]),
        config.bucket_suffixes // 4 + 1,
    ):
        stretch_rows = anchor_order[
            anchor_bounds[anchor_slice.start] : anchor_bounds[anchor_slice.stop]
        ]
        rows, offsets = expand_row_indices(n_suffixes[stretch_rows])
        rows = stretch_rows[rows]
        group_keys = (
            anchor_ranks[rows] * config.min_bytes
            + stretch_cols["anchor_at"][rows]
            - offsets
        )
        ranks = multikey_ranks(
            data, bounds[rows] + offsets, config.min_bytes, group_keys
        )
        is_repeated = np.bincount(ranks, stretch_cols["copies"][rows])[ranks] > 1

        run_starts = find_run_starts(rows, is_repeated)
        run_lengths, run_starts = (
            np.diff(run_starts, append=len(rows))[is_repeated[run_starts]],
            run_starts[is_repeated[run_starts]],
        )
        stretch_keys = {
            name: stretch_cols[name][rows[run_starts]] for name in STRETCH_KEY_COLUMNS
        }
        run_offsets = stretch_cols["skipped"][rows[run_starts]] + offsets[run_starts]
        repeat_tables.append(
            pa.table({**stretch_keys, "first": run_offsets, "n_repeated": run_lengths})
        )
    return pa.concat_tables(repeat_tables)


def find_repeated_bytes(
    docs: DataFrame, config: SuffixSortConfig = SuffixSortConfig()
) -> DataFrame:
    """Return (doc_id, removed) with the maximal byte ranges covered by duplicate strings. Ids must be unique."""

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(bucket, config)

    stretches = find_stretches(
        docs, flat_bytes, config.lead_bytes, config.min_bytes, config.sample_every
    )
    stretches = filter_shared_anchors(stretches, across_documents=False)
    bucketed = partition_suffixes(docs, stretches, config).repartitionById(
        get_shuffle_partitions(docs.sparkSession), "bucket"
    )
    repeats = lookup_join(
        stretches,
        bucketed.groupBy("bucket").applyInArrow(find_bucket_repeats, _REPEATS_SCHEMA),
        STRETCH_KEY_COLUMNS,
        "inner",
    )
    start = col("start") + col("first")
    end = start + col("n_repeated") + config.min_bytes - 1
    return merge_spans(
        repeats.select("doc_id", start.alias("start"), end.alias("end")), "removed"
    )


def _remove_byte_ranges(text: bytes, removed: list[dict]) -> dict | None:
    if not removed:
        return None
    retained_parts = [text[start:end] for start, end in find_gaps(removed, len(text))]
    return {
        "kept": b"".join(retained_parts),
        "text": "".join(part.decode(errors="ignore") for part in retained_parts),
    }


def remove_repeated_bytes(
    docs: DataFrame, config: SuffixSortConfig = SuffixSortConfig()
) -> DataFrame:
    """Remove all copies of every byte string of at least ``min_bytes`` that occurs more than once.

    Returns ``doc_id``, the UTF-8 length ``n_bytes``, ``n_removed``, the ``removed`` byte ranges, the ``kept`` bytes,
    and their decoded ``text`` with partial characters dropped. Copies may overlap or share a document, but never cross
    a document boundary. Null, empty and short texts are returned unchanged, as are rows with a null id, which are
    excluded from matching. Rows are deduplicated by ``deduplicate_by_doc_id``. Other columns are ignored.
    """
    docs = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    docs_with_spans = join_findings(docs, find_repeated_bytes(docs, config)).withColumn(
        "removed", empty_if_null("removed")
    )
    text_to_clean = when(F.size("removed") > 0, col("text"))
    full_text = coalesce("text", lit(""))
    cleaned = make_text_udf(
        _remove_byte_ranges, "struct<kept: binary, text: string>", as_bytes=True
    )(text_to_clean, "removed")
    return docs_with_spans.select(
        "doc_id",
        octet_length(full_text).cast("long").alias("n_bytes"),
        covered("removed").alias("n_removed"),
        "removed",
        coalesce(cleaned["kept"], full_text.cast("binary")).alias("kept"),
        coalesce(cleaned["text"], "text").alias("text"),
    )

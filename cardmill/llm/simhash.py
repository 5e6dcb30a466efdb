"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance 4 if and only if some variant is within distance 2 of both. Each distinct
fingerprint is therefore expanded to its Hamming ball of 2,081 variants, and fingerprints sharing a variant are linked.

Variants are partitioned by a linear checksum: flipping one fingerprint bit flips one checksum bit. A fingerprint's
variants then fall into fewer than a hundred buckets, so it is shuffled once to each bucket and expanded there.
Exact duplicates share a fingerprint and count once, so at most 2,081 fingerprints can collide on any one variant.
"""

from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    shiftrightunsigned,
    when,
)

from cardmill.llm.batches import expand_row_indices, make_text_udf, find_run_starts
from cardmill.llm.documents import deduplicate_by_doc_id
from cardmill.operators.graphs import connected_components
from cardmill.operators.relational import lookup_join
from cardmill.session import get_shuffle_partitions, materialize_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Each bucket is expanded in memory. The checksum width is chosen to keep buckets below this size.
VARIANTS_PER_BUCKET = 1 << 20
MIN_CHECKSUM_BITS = 12

_VOTE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint as a signed long. Each bit is a majority vote over the XXH64 hashes of its shingles.

    ASCII letters are lowercased and ties give 0. Text shorter than a shingle forms one shingle; null or blank gives 0.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        votes = np.zeros(64, np.int64)
        for i in range(0, len(hashes), _VOTE_BATCH_SIZE):
            votes += (
                np.unpackbits(hashes[i : i + _VOTE_BATCH_SIZE].view(np.uint8))
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
        )

    return make_text_udf(compute_fingerprint, "long", as_bytes=True)(text)


class _Ball(NamedTuple):
    """XOR masks of a Hamming ball, grouped by checksum. Group ``i`` has ``checksums[i]`` and starts at ``bounds[i]``."""

    masks: np.ndarray
    checksums: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, bit_flips: list[tuple[int, ...]], checksum_bits: int) -> "_Ball":
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
        )
        shifted_masks = [
            masks >> np.uint64(shift) for shift in range(0, 64, checksum_bits)
        ]
        checksums = (
            np.bitwise_xor.reduce(shifted_masks) & np.uint64((1 << checksum_bits) - 1)
        ).astype(np.int64)
        order = np.argsort(checksums)
        group_starts = find_run_starts(checksums[order])
        return cls(
            masks[order],
            checksums[order][group_starts],
            np.append(group_starts, len(masks)),
        )


def _checksum(fingerprint: Column, checksum_bits: int) -> Column:
    checksum = fingerprint
    for shift in range(checksum_bits, 64, checksum_bits):
        checksum = checksum.bitwiseXOR(shiftrightunsigned(fingerprint, shift))
    return checksum.bitwiseAND((1 << checksum_bits) - 1)


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return a spanning forest using union-find, dropping edges whose endpoints are already connected."""
    parents, forest_indices = {}, []

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for index, (src, dst) in enumerate(edges.tolist()):
        if (src := find_root(src)) != (dst := find_root(dst)):
            parents[max(src, dst)] = min(src, dst)
            forest_indices.append(index)
    return edges[forest_indices]


def _find_links_in_bucket(bucket: pa.Table, ball: _Ball, max_distance: int) -> pa.Table:
    """Link fingerprints sharing a variant to the one nearest it; return a spanning forest within ``max_distance``."""
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
    groups = bucket["group"].to_numpy()
    rows, mask_offsets = expand_row_indices(np.diff(ball.bounds)[groups])
    masks = ball.masks[ball.bounds[groups][rows] + mask_offsets]
    variants = fingerprints[rows] ^ masks
    matches = np.flatnonzero(pd.Index(variants).duplicated(keep=False))
    matches = matches[
        np.lexsort(
            (
                fingerprints[rows[matches]],
                np.bitwise_count(masks[matches]),
                variants[matches],
            )
        )
    ]
    run_starts = find_run_starts(variants[matches])
    nearest = np.repeat(matches[run_starts], np.diff(run_starts, append=len(matches)))

    edges = np.unique(
        np.stack([fingerprints[rows[nearest]], fingerprints[rows[matches]]], axis=1),
        axis=0,
    )
    edges = _spanning_forest(
        edges[np.bitwise_count(edges[:, 0] ^ edges[:, 1]) <= max_distance]
    ).view(np.int64)
    return pa.table({"one": edges.min(axis=1), "other": edges.max(axis=1)})


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (one, other) between distinct fingerprints within ``max_distance``, enough to preserve connectivity.

    The number of variants grows rapidly with the distance: 65 for up to 2 bits, 2,081 up to 4, and 43,745 up to 6.
    """
    bit_flips = [
        bits
        for count in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), count)
    ]
    checksum_bits = max(
        MIN_CHECKSUM_BITS,
        (fingerprints.count() * len(bit_flips) // VARIANTS_PER_BUCKET).bit_length(),
    )
    ball = _Ball.of(bit_flips, checksum_bits)

    def find_links(bucket: pa.Table) -> pa.Table:
        return _find_links_in_bucket(bucket, ball, max_distance)

    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    repartitioned_df = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    exploded_df = repartitioned_df.select(
        "fingerprint", posexplode(lit(ball.checksums)).alias("group", "change")
    )
    bucket_key = (
        _checksum(col("fingerprint"), checksum_bits)
        .bitwiseXOR(col("change"))
        .alias("bucket")
    )
    buckets = exploded_df.select(bucket_key, "fingerprint", "group").groupBy("bucket")
    return buckets.applyInArrow(find_links, "one long, other long").distinct()


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (minimum id in its connected component).

    Null and blank texts have fingerprint 0 and are linked like any other. Rows with a null id create no links and have
    a null component. Rows that share an id are deduplicated with ``deduplicate_by_doc_id``. Other columns are ignored.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    fingerprints_df = materialize_as_parquet(
        docs.select("doc_id", simhash(col("text"), shingle_words).alias("fingerprint"))
    )
    has_id = col("doc_id").isNotNull()
    nodes_df = materialize_as_parquet(
        fingerprints_df.where(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )

    edges_df = link_fingerprints(nodes_df, max_distance)
    for endpoint in edges_df.columns:
        edges_df = lookup_join(
            edges_df, nodes_df.toDF(endpoint, f"{endpoint}_node"), endpoint, "inner"
        ).drop(endpoint)
    components_df = nodes_df.join(connected_components(edges_df), "node", "left")
    component_id = when(has_id, coalesce("component", "node")).alias("component_id")
    return lookup_join(fingerprints_df, components_df, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each ``group_near_duplicates`` group, with all columns unchanged.

    Rows with a null id are kept.
    """
    docs = deduplicate_by_doc_id(docs)
    duplicates_df = group_near_duplicates(docs, shingle_words, max_distance).where(
        "doc_id > component_id"
    )
    duplicates_df = duplicates_df.select(col("doc_id").alias("later_id"))
    return docs.join(
        duplicates_df, docs["doc_id"] == duplicates_df["later_id"], "left_anti"
    )

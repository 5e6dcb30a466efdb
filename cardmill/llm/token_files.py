"""Read and write a corpus as compressed token ids in document order.

The output directory holds two Parquet tables, so any file system works and task retries do not create duplicates:

``frames``  One row per frame of complete documents (a few million tokens): the document ids and lengths, the frame's
            token frequency table, and the ``rans`` blocks encoded with it. ``part`` and ``offset`` locate the frame
            in the token stream; ``first_doc_id`` and ``last_doc_id`` enable data skipping.
``parts``   The stream offset of each part, which is the range of documents written by one task. This table is written
            last, so a directory without it is incomplete.
"""

import codecs
import json
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cardmill.llm.batches import iter_text_slices
from cardmill.llm.pieces import (
    BYTE_ALPHABET,
    SLICE_BYTES,
    PieceEncoder,
    make_piecewise_encoder,
)
from cardmill.llm.rans import Block, FrequencyTable, decode_blocks, encode_blocks

EOS_TOKEN_ID = 0
FRAME_TOKENS = 1 << 21

FRAMES_SCHEMA = (
    "part int, offset long, n_tokens long, first_doc_id long, last_doc_id long, doc_ids array<long>, "
    "lengths array<long>, symbols array<int>, frequencies array<int>, "
    "blocks array<struct<n_tokens: int, crc32: long, checkpoint: binary, words: binary>>"
)
PARTS_SCHEMA = "part int, part_start long"

# Frames are large rows. Use small row groups and check their size after every row to limit reader and writer memory.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")


def _load_encoder(tokenizer_json: str) -> PieceEncoder:
    config = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
    if (
        config["normalizer"]
        or config["pre_tokenizer"]["type"] != "ByteLevel"
        or config["pre_tokenizer"]["add_prefix_space"]
    ):
        raise ValueError(
            "Token files need a byte-level tokenizer that leaves the text as it is"
        )
    tokenizer = Tokenizer.from_str(json.dumps(config))
    tokenize_word = tokenizer.model.tokenize
    added_tokens = [token["content"] for token in config["added_tokens"]]
    is_single_word = (
        (lambda _: False)
        if any(map(_LATIN_WORD.fullmatch, added_tokens))
        else _LATIN_WORD.fullmatch
    )

    def encode(piece: str) -> list[int]:
        # Pre-tokenization takes a third of the tokenizer's runtime and can be skipped for a single word.
        if is_single_word(piece):
            return [
                token.id
                for token in tokenize_word(
                    codecs.charmap_decode(piece.encode(), None, BYTE_ALPHABET)[0]
                )
            ]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return lambda pieces: map(encode, pieces)


def _encode_frame(doc_batches: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> dict:
    doc_ids, lengths, token_ids = zip(*doc_batches)
    doc_ids, lengths, token_ids = (
        pa.concat_arrays(doc_ids),
        np.concatenate(lengths),
        np.concatenate(token_ids),
    )
    freq_table = FrequencyTable.count(token_ids)
    return {
        "n_tokens": len(token_ids),
        "first_doc_id": pc.min(doc_ids).as_py(),
        "last_doc_id": pc.max(doc_ids).as_py(),
        "doc_ids": doc_ids.to_pylist(),
        "lengths": lengths,
        "symbols": freq_table.symbols.astype(np.int32),
        "frequencies": freq_table.frequencies.astype(np.int32),
        "blocks": [tuple(block) for block in encode_blocks(token_ids, freq_table)],
    }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    eos_token_id: int = EOS_TOKEN_ID,
    frame_tokens: int = FRAME_TOKENS,
) -> None:
    """Tokenize documents, append ``eos_token_id`` to each, and write them to a new directory in ``doc_id`` order.

    Every row is written without truncation. Null or empty text produces only the EOS token. Null ids sort first, and
    rows with the same id are ordered by a hash of their text. Other columns are ignored, and empty input produces no
    frames. The texts are shuffled once, and only one token count per partition is collected to the driver.
    """
    spark = docs.sparkSession
    encode = make_piecewise_encoder(spark, tokenizer_json, _load_encoder)
    schema = to_arrow_schema(StructType.fromDDL(FRAMES_SCHEMA))

    def build_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, offset, end = [], 0, 0
        for batch in batches:
            part = batch["part"][0].as_py()
            for rows, texts in iter_text_slices(
                batch["text"], min(SLICE_BYTES, frame_tokens)
            ):
                token_ids, bounds = encode(texts)
                buffer.append(
                    (
                        batch["doc_id"][rows],
                        np.diff(bounds) + 1,
                        np.insert(token_ids, bounds[1:], eos_token_id),
                    )
                )
                end += len(token_ids) + len(texts)
                if end - offset >= frame_tokens:
                    yield pa.RecordBatch.from_pylist(
                        [{"part": part, "offset": offset, **_encode_frame(buffer)}],
                        schema,
                    )
                    buffer, offset = [], end
        if buffer:
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "offset": offset, **_encode_frame(buffer)}], schema
            )

    keyed_docs = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    frames = sorted_docs.select(
        spark_partition_id().alias("part"), "doc_id", "text"
    ).mapInArrow(build_frames, FRAMES_SCHEMA)
    frames.write.options(**_ROW_GROUP_OPTIONS).parquet(f"{path}/frames")

    part_sizes = sorted(
        read_frames(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    part_starts = zip(
        (part for part, _ in part_sizes),
        accumulate((size for _, size in part_sizes), initial=0),
    )
    parts = pa.Table.from_pylist(
        [{"part": part, "part_start": start} for part, start in part_starts],
        to_arrow_schema(StructType.fromDDL(PARTS_SCHEMA)),
    )
    spark.createDataFrame(parts).coalesce(1).write.parquet(f"{path}/parts")


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``frames`` table under ``path`` without decoding it."""
    return spark.read.schema(FRAMES_SCHEMA).parquet(f"{path}/frames")


def _decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for frame in batch.to_struct_array():
            freq_table = FrequencyTable(
                frame["symbols"].values.to_numpy(),
                frame["frequencies"].values.to_numpy(),
            )
            token_ids = decode_blocks(
                [Block(**block) for block in frame["blocks"].as_py()], freq_table
            )
            bounds = np.cumsum(np.append(0, frame["lengths"].values))
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": frame["start"].as_py() + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.array(
                        [
                            doc_tokens.tobytes()
                            for doc_tokens in np.split(token_ids, bounds[1:-1])
                        ],
                        pa.binary(),
                    ),
                }
            )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and little-endian 32-bit token ``ids``.

    Frames are decoded in parallel and each block's checksum is verified. If ``doc_ids`` is given, only frames that
    overlap that range are read.
    """
    frames = read_frames(spark, path)
    doc_filter = lit(True)
    if doc_ids is not None:
        frames = frames.where(
            (col("last_doc_id") >= doc_ids.start) & (col("first_doc_id") < doc_ids.stop)
        )
        doc_filter = col("doc_id").between(doc_ids.start, doc_ids.stop - 1)
    # The parts table is small enough to broadcast: one row per partition of the write job.
    frames_with_offsets = frames.join(
        broadcast(spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts")), "part"
    )
    start = (col("part_start") + col("offset")).alias("start")
    encoded_frames = frames_with_offsets.select(
        start, "doc_ids", "lengths", "symbols", "frequencies", "blocks"
    )
    return encoded_frames.mapInArrow(
        _decode_frames, "doc_id long, start long, n_tokens long, ids binary"
    ).where(doc_filter)

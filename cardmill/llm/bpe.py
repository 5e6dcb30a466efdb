"""Encoding and decoding of text columns with a byte-level BPE tokenizer file.

Merges are applied by ``prefix_bpe``. Only normalization and pre-tokenization are delegated to the tokenizers library,
because both depend on the Unicode version that it was built with.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size
from tokenizers import Tokenizer

from cardmill.llm.batches import make_batch_udf
from cardmill.llm.pieces import (
    BYTE_ALPHABET,
    SLICE_BYTES,
    PieceEncoder,
    make_piecewise_encoder,
)
from cardmill.llm.prefix_bpe import PrefixBpe
from cardmill.operators.relational import evaluate_once

MAX_CACHED_PAIRS = 500_000


def _get_special_tokens(spec: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in spec["added_tokens"]}


def _load_encoder(tokenizer_json: str) -> PieceEncoder:
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    special_tokens = _get_special_tokens(spec)
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    bpe = PrefixBpe.of(model["vocab"], merges, model["end_of_word_suffix"] or "")
    tokenizer = Tokenizer.from_str(
        json.dumps(
            spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )
    )
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    split_on_special = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    ).split
    pair_cache = {}

    def encode(pieces: list[str]) -> Iterator[list[int]]:
        for piece in pieces:
            if len(pair_cache) > MAX_CACHED_PAIRS:
                pair_cache.clear()
            ids = []
            for part in split_on_special(piece):
                if part in special_tokens:
                    ids.append(special_tokens[part])
                else:
                    for word, _ in pre_tokenize(normalize(part)):
                        ids += bpe.encode(word, pair_cache)
            yield ids

    return encode


def _spellings(
    vocab: dict[str, int], special_tokens: dict[str, int], is_byte_level: bool
) -> pa.Array:
    to_latin_1 = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
    id_to_bytes = [None] * (max((vocab | special_tokens).values()) + 1)
    for token, token_id in (vocab | special_tokens).items():
        as_bytes = is_byte_level and token not in special_tokens
        id_to_bytes[token_id] = (
            token.translate(to_latin_1).encode("latin-1")
            if as_bytes
            else token.encode()
        )
    return pa.array(id_to_bytes, pa.binary())


class BpeCodec:
    """Column functions that produce the same ids and text as the tokenizers library for a given tokenizer file.

    Special tokens are recognized in text but never added. Without a decoder in the file, decoding returns the raw
    token strings joined by spaces; with a byte-level decoder, it reconstructs the text.
    """

    def __init__(self, spark: SparkSession, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        decoder_type = (spec["decoder"] or {}).get("type")
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or decoder_type not in (None, "ByteLevel")
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        id_to_bytes = _spellings(
            model["vocab"], _get_special_tokens(spec), decoder_type is not None
        )
        self._encoder = make_piecewise_encoder(spark, tokenizer_json, _load_encoder)
        self._spellings = spark.sparkContext.broadcast(id_to_bytes)
        self._separator = b"" if decoder_type else b" "

    def _encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._encoder(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def _decode(self, ids: pa.Array) -> pa.Array:
        offsets = np.cumsum(
            np.append(0, pc.list_value_length(ids).fill_null(0)), dtype=np.int32
        )
        tokens = pa.ListArray.from_arrays(
            offsets, self._spellings.value.take(ids.flatten())
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids. Null input yields an empty array."""
        return make_batch_udf(self._encode, "array<int>", SLICE_BYTES)(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, skipping null and out-of-vocabulary ids. A null array yields an empty string."""

        def decode(batch: pa.Array) -> pa.Array:
            return self._decode(batch)

        valid_ids = F.filter(
            ids, lambda token_id: token_id.between(0, len(self._spellings.value) - 1)
        )
        return arrow_udf(decode, "string")(valid_ids)

    def round_trip(self, text: Column) -> Column:
        """Run ``encode`` and ``decode`` in one pass, returning a struct of ``ids`` and ``decoded``."""

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode(ids)], ["ids", "decoded"]
            )

        return make_batch_udf(
            round_trip_batch, "struct<ids: array<int>, decoded: string>", SLICE_BYTES
        )(text)


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, token ``ids`` and ``decoded`` text for each row, without a shuffle.

    Each row is encoded independently and in full, in time linear in its length. Null or duplicate ``doc_id`` values
    and duplicate rows are preserved, and other columns are ignored. Null or empty text yields no ids and decodes to
    the empty string.
    """
    codec = BpeCodec(docs.sparkSession, tokenizer_json)
    encoded_docs = evaluate_once(
        docs.select("doc_id", "text"), coded=codec.round_trip(col("text"))
    )
    return encoded_docs.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        "coded.decoded",
    )

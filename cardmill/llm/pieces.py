"""Cached tokenization that encodes each distinct word once per worker.

Texts are split at boundaries that no byte-level BPE token can cross, assuming standard pre-tokenization into letters,
numbers, punctuation and whitespace. A text's token ids are the concatenated ids of its pieces, mostly read from cache.
"""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from cardmill.llm.batches import flat_bytes, strings_from_bytes

# Maps each piece of text to its token ids.
PieceEncoder = Callable[[list[str]], Iterable[Sequence[int]]]

# Limits the piece cache to about 150 MB per Python worker.
MAX_CACHED_PIECES = 1_000_000
MAX_CACHED_PIECE_CHARS = 32
SLICE_BYTES = 1 << 22

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer JSON file from a directory on the driver, defaulting to the ``TOKENIZER_DIR`` env variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def _is_between(data: np.ndarray, lower: int, upper: int) -> np.ndarray:
    return data - np.uint8(lower) <= upper - lower


def find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which UTF-8 texts can be safely split, including ``text_offsets``.

    Splits occur before a whitespace run, after a single line feed, and between a letter and a period or comma. Any
    character whose lead byte could start a Unicode space is treated as whitespace, which only makes pieces longer.
    """
    is_visible_ascii = _is_between(data, 0x21, 0x7E)
    is_two_byte_lead = _is_between(data, 0xC3, 0xDF)
    is_three_byte_lead = (data == 0xE0) | _is_between(data, 0xE4, 0xEF)
    follows_non_space, follows_letter = np.zeros((2, len(data) + 3), bool)
    follows_non_space[1:-2] = is_visible_ascii
    follows_non_space[2:-1] |= is_two_byte_lead
    follows_non_space[3:] |= is_three_byte_lead
    follows_letter[1:-2] = _is_between(data | 0x20, ord("a"), ord("z"))

    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-1] = follows_non_space[:-3] & ((data == ord(" ")) | (data == ord("\n")))
    is_split[1:-1] |= (
        is_split[:-2]
        & (data[:-1] == ord("\n"))
        & (is_visible_ascii | is_two_byte_lead | is_three_byte_lead)[1:]
    )
    is_split[:-1] |= follows_letter[:-3] & ((data == ord(".")) | (data == ord(",")))
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _encode_with_cache(
    pieces: list[str], cache: dict[str, bytes], encode: PieceEncoder
) -> list[bytes]:
    """Encode distinct pieces as packed ids. A full cache evicts its newest quarter, as common words are seen early."""
    packed_ids = list(map(cache.get, pieces))
    miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
    uncached_pieces = [pieces[i] for i in miss_indices]
    for i, piece, ids in zip(miss_indices, uncached_pieces, encode(uncached_pieces)):
        packed_ids[i] = ids = array("I", ids).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_CHARS:
            cache[piece] = ids
    if len(cache) > MAX_CACHED_PIECES:
        for _ in range(len(cache) - 3 * MAX_CACHED_PIECES // 4):
            cache.popitem()
    return packed_ids


def make_piecewise_encoder(
    spark: SparkSession, model: object, load_encoder: Callable[[object], PieceEncoder]
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an executor-side function that encodes n texts into a flat token id array and its n + 1 text offsets.

    ``model`` is plain, vocabulary-sized data and is broadcast. Workers retain broadcast values across tasks, so the
    encoder built by ``load_encoder`` and the piece cache are stored in the same broadcast value.
    """
    broadcast_state = spark.sparkContext.broadcast({"model": model, "memo": {}})

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = load_encoder(state["model"])
        data, text_offsets = flat_bytes(texts)
        split_offsets = find_split_offsets(data, text_offsets)
        pieces = pc.dictionary_encode(strings_from_bytes(data, split_offsets))
        packed_ids = _encode_with_cache(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist(),
            state["memo"],
            state["encoder"],
        )
        ids, piece_offsets = flat_bytes(
            pa.array(packed_ids, pa.large_binary()).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            piece_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
        )

    return encode

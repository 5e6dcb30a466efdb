"""Helpers for running Arrow and NumPy code over a text column in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 19


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous element, including index 0."""
    is_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def expand_row_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given per-row element ``counts``."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return row_indices, np.arange(len(row_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size, excluding the last item of each, is below ``limit``."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) pairs of about ``slice_bytes`` bytes. Texts are never split; nulls become empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    return (
        (rows, texts[rows])
        for rows in split_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)
    )


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from bytes and offsets. This is the inverse of ``flat_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def make_batch_udf(
    func: Callable[..., Sequence], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a slice of texts and any extra columns to one value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_columns = batch if isinstance(batch, tuple) else [batch]
            for rows, text_slice in iter_text_slices(texts, slice_bytes):
                yield pa.array(
                    func(text_slice, *[column[rows] for column in extra_columns]),
                    arrow_type,
                )

    return arrow_udf(apply, spark_type)


def make_text_udf(
    func: Callable[..., object], return_type: str, as_bytes: bool = False
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes one text, as a string or UTF-8 bytes, and any extra values."""

    def apply(texts: pa.Array, *extra_columns: pa.Array) -> list:
        columns = [texts.cast(pa.large_binary()) if as_bytes else texts, *extra_columns]
        return list(map(func, *[column.to_pylist() for column in columns]))

    return make_batch_udf(apply, return_type)

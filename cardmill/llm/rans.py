"""Static rANS (range asymmetric numeral system; Duda, 2013) coding of token ids with interleaved states (Giesen, 2014).

Ids are split into blocks that share only a frequency table. Within a block, ids are assigned round-robin to several
states that share one stream of 32-bit words. Each block stores its final states as a checkpoint to decode from, plus a
checksum of its ids. Blocks can therefore be decoded independently; this module vectorizes each step across blocks.
"""

import zlib
from typing import NamedTuple

import numpy as np

NUM_LANES = 8
STEPS_PER_BLOCK = 1024
BLOCK_TOKENS = NUM_LANES * STEPS_PER_BLOCK

# States stay in [2^31, 2^63) between steps.
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to its original token ids."""


class FrequencyTable(NamedTuple):
    """Distinct token ids in ascending order and their frequencies, which are positive and sum to a power of two."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def count(cls, ids: np.ndarray) -> "FrequencyTable":
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        scale = 1 << max(16, len(symbols).bit_length() + 4)
        frequencies = 1 + counts[symbols] * (scale - len(symbols)) // len(ids)
        frequencies[frequencies.argmax()] += scale - frequencies.sum()
        return cls(symbols, frequencies)

    @property
    def precision(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies


class Block(NamedTuple):
    """A little-endian encoded block: 64-bit ``checkpoint`` states, 32-bit ``words`` and the ``crc32`` of 32-bit ids."""

    n_tokens: int
    crc32: int
    checkpoint: bytes
    words: bytes


def encode_blocks(ids: np.ndarray, table: FrequencyTable) -> list[Block]:
    """Encode token ids into blocks. Every id must be present in the frequency table."""
    ids, precision, n_blocks = (
        ids.astype("<u4", copy=False),
        table.precision,
        -(-len(ids) // BLOCK_TOKENS),
    )
    # Pad the last block with a symbol of probability 1, which leaves the states unchanged.
    pad_id = int(table.symbols[-1]) + 1
    frequency_by_id, start_by_id = np.zeros((2, pad_id + 1), np.int64)
    frequency_by_id[table.symbols], start_by_id[table.symbols] = (
        table.frequencies,
        table.starts,
    )
    frequency_by_id[pad_id] = 1 << precision
    padded_ids = np.pad(
        ids, (0, n_blocks * BLOCK_TOKENS - len(ids)), constant_values=pad_id
    )
    ids_by_step = (
        padded_ids.reshape(n_blocks, STEPS_PER_BLOCK, NUM_LANES).swapaxes(0, 1).copy()
    )

    states = np.full((n_blocks, NUM_LANES), _STATE_LOWER_BOUND, "<i8")
    words = np.empty(ids_by_step.shape, "<u4")
    is_emitted = np.empty(ids_by_step.shape, bool)
    for step in reversed(range(STEPS_PER_BLOCK)):
        frequency = frequency_by_id.take(ids_by_step[step])
        words[step], is_emitted[step] = states, states >> 63 - precision >= frequency
        quotient, remainder = np.divmod(states >> 32 * is_emitted[step], frequency)
        states = (
            (quotient << precision) + remainder + start_by_id.take(ids_by_step[step])
        )

    ids_by_block = np.split(ids, range(BLOCK_TOKENS, len(ids), BLOCK_TOKENS))
    return [
        Block(
            len(token_ids),
            zlib.crc32(token_ids),
            states[i].tobytes(),
            words[:, i][is_emitted[:, i]].tobytes(),
        )
        for i, token_ids in enumerate(ids_by_block)
    ]


def decode_blocks(blocks: list[Block], table: FrequencyTable) -> np.ndarray:
    """Decode and concatenate any blocks encoded with ``table``. Raises ``CorruptBlockError`` on a checksum mismatch."""
    precision = table.precision
    frequencies = table.frequencies.astype(np.int64)
    starts = table.starts
    symbol_by_slot = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)
    states = (
        np.frombuffer(b"".join(block.checkpoint for block in blocks), "<i8")
        .reshape(len(blocks), NUM_LANES)
        .copy()
    )
    words = np.frombuffer(
        b"".join([*(block.words for block in blocks), bytes(4)]), "<u4"
    )
    read_offsets = np.cumsum([0, *(len(block.words) // 4 for block in blocks[:-1])])

    ids_by_step = np.empty((STEPS_PER_BLOCK, len(blocks), NUM_LANES), "<u4")
    for step in range(STEPS_PER_BLOCK):
        slot = states & (1 << precision) - 1
        symbol = symbol_by_slot.take(slot).astype(np.intp)
        ids_by_step[step] = table.symbols.take(symbol)
        states = (
            frequencies.take(symbol) * (states >> precision)
            + slot
            - starts.take(symbol)
        )
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        read_counts = np.bincount(renorm_lanes // NUM_LANES, minlength=len(blocks))
        read_offsets += read_counts
        word_indices = (read_offsets - np.cumsum(read_counts))[
            renorm_lanes // NUM_LANES
        ] + np.arange(len(renorm_lanes))
        states.put(
            renorm_lanes,
            states.take(renorm_lanes) << 32 | words.take(word_indices, mode="clip"),
        )

    decoded = [
        ids_by_step[:, i].ravel()[: block.n_tokens] for i, block in enumerate(blocks)
    ]
    for i, block in enumerate(blocks):
        if zlib.crc32(decoded[i]) != block.crc32:
            raise CorruptBlockError(f"Block {i} of {len(blocks)} fails its checksum")
    return np.concatenate(decoded)

"""A small character-level CNN in NumPy that scores a value given its left and right context.

Characters are embedded and convolved. Activations are max-pooled over each of the three regions and mean-pooled over
the value, then passed through one hidden layer to produce a logit. Long values are split into fixed-width tiles that
share the same context.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Weights = dict[str, np.ndarray]

BEFORE, TILE, AFTER = 28, 40, 12
EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 4, 32, 24
EPOCHS, BATCH, LEARNING_RATE = 6, 64, 0.006

_ALPHABET_SIZE = 128
_REGIONS = (slice(0, BEFORE), slice(BEFORE, BEFORE + TILE), slice(BEFORE + TILE, None))
_TILE_BATCH_SIZE = 512


def to_tiles(examples: Sequence[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Split (before, value, after) triples into tiles and return each tile's character codes and example index."""
    rows, example_indices = [], []
    for example_idx, (before, value, after) in enumerate(examples):
        for start in [*range(0, len(value) - TILE, TILE), max(len(value) - TILE, 0)]:
            tile = value[start : start + TILE].ljust(TILE, "\0")
            rows.append(
                before[-BEFORE:].rjust(BEFORE, "\0")
                + tile
                + after[:AFTER].ljust(AFTER, "\0")
            )
            example_indices.append(example_idx)
    codes = np.frombuffer("".join(rows).encode("ascii", "replace"), np.uint8)
    return codes.reshape(len(rows), BEFORE + TILE + AFTER), np.array(
        example_indices, np.int64
    )


def init_weights(rng: np.random.Generator) -> Weights:
    def he_normal(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, fan_out))

    # Initialize three dimensions with character class indicators, which the network would otherwise be slow to learn.
    embedding = rng.normal(0, 0.5, (_ALPHABET_SIZE, EMBEDDING))
    embedding[:, :3] = [
        [c.islower(), c.isupper(), c.isdigit()] for c in map(chr, range(_ALPHABET_SIZE))
    ]
    weights = {
        "embedding": embedding,
        "filters": he_normal(EMBEDDING * KERNEL, FILTERS),
        "filter_bias": np.zeros(FILTERS),
        "hidden": he_normal(4 * FILTERS, HIDDEN),
        "hidden_bias": np.zeros(HIDDEN),
        "output": 0.1 * he_normal(HIDDEN, 1),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _forward(weights: Weights, tiles: np.ndarray) -> dict[str, np.ndarray]:
    patches = sliding_window_view(weights["embedding"][tiles], KERNEL, axis=1).swapaxes(
        2, 3
    )
    patches = patches.reshape(-1, KERNEL * EMBEDDING)
    responses = np.maximum(
        patches @ weights["filters"] + weights["filter_bias"], 0
    ).reshape(len(tiles), -1, FILTERS)
    value_mask = (tiles[:, _REGIONS[1]] != 0).astype(responses.dtype)
    pool_weights = value_mask / np.maximum(value_mask.sum(1, keepdims=True), 1)
    mean = np.einsum("tp,tpf->tf", pool_weights, responses[:, _REGIONS[1]])
    pooled = np.hstack([*(responses[:, region].max(1) for region in _REGIONS), mean])
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    logits = (hidden @ weights["output"] + weights["output_bias"])[:, 0]
    return dict(
        patches=patches,
        responses=responses,
        shares=pool_weights,
        pooled=pooled,
        hidden=hidden,
        logits=logits,
    )


def predict_tile_logits(weights: Weights, tiles: np.ndarray) -> np.ndarray:
    """Return the logit for each tile. Requires at least one tile."""
    starts = range(0, len(tiles), _TILE_BATCH_SIZE)
    return np.concatenate(
        [
            _forward(weights, tiles[start : start + _TILE_BATCH_SIZE])["logits"]
            for start in starts
        ]
    )


def predict_example_logits(
    weights: Weights, examples: Sequence[tuple[str, str, str]]
) -> np.ndarray:
    """Return the maximum tile logit for each (before, value, after) example."""
    max_logits = np.full(len(examples), -np.inf)
    if examples:
        tiles, example_indices = to_tiles(examples)
        np.maximum.at(max_logits, example_indices, predict_tile_logits(weights, tiles))
    return max_logits


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def compute_gradients(
    weights: Weights, tiles: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradients of the mean cross-entropy loss with respect to the weights."""
    cache = _forward(weights, tiles)
    d_logits = ((sigmoid(cache["logits"]) - labels) / len(tiles))[:, None]
    d_hidden = d_logits @ weights["output"].T * (cache["hidden"] > 0)
    *d_max_pools, d_mean_pool = np.split(d_hidden @ weights["hidden"].T, 4, axis=1)

    d_responses = np.zeros_like(cache["responses"])
    for region, d_max_pool in zip(_REGIONS, d_max_pools):
        max_indices = cache["responses"][:, region].argmax(1, keepdims=True)
        np.put_along_axis(
            d_responses[:, region], max_indices, d_max_pool[:, None], axis=1
        )
    d_responses[:, _REGIONS[1]] += cache["shares"][:, :, None] * d_mean_pool[:, None]
    d_responses = (d_responses * (cache["responses"] > 0)).reshape(-1, FILTERS)

    d_patches = (d_responses @ weights["filters"].T).reshape(
        len(tiles), -1, KERNEL, EMBEDDING
    )
    d_chars = np.zeros((*tiles.shape, EMBEDDING), d_patches.dtype)
    for shift in range(KERNEL):
        d_chars[:, shift : shift + d_patches.shape[1]] += d_patches[:, :, shift]
    d_embedding = [
        np.bincount(tiles.ravel(), column, _ALPHABET_SIZE)
        for column in d_chars.reshape(-1, EMBEDDING).T
    ]
    return {
        "embedding": np.stack(d_embedding, axis=1),
        "filters": cache["patches"].T @ d_responses,
        "filter_bias": d_responses.sum(0),
        "hidden": cache["pooled"].T @ d_hidden,
        "hidden_bias": d_hidden.sum(0),
        "output": cache["hidden"].T @ d_logits,
        "output_bias": d_logits.sum(0),
    }


def train_network(
    examples: Sequence[tuple[str, str, str]], labels: np.ndarray, seed: int = 0
) -> Weights:
    """Train the network with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights, (tiles, example_indices) = init_weights(rng), to_tiles(examples)
    labels = labels[example_indices].astype(np.float32)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    order = np.concatenate([rng.permutation(len(tiles)) for _ in range(EPOCHS)])
    for step, start in enumerate(range(0, len(order), BATCH), 1):
        batch = order[start : start + BATCH]
        step_size = (
            LEARNING_RATE
            * (1 - start / len(order))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, tiles[batch], labels[batch]
        ).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights

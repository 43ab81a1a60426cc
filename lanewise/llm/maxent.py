"""Task-local batch scoring and training for a hashed maximum-entropy language model.

A two-level hierarchical softmax predicts each token's class, then its slot within that class. Frequent words get their
own slot. Rarer, lexicographically adjacent words share a slot and are distinguished only by their unigram feature. The
logits at each level are its unigram log probabilities plus one row of the weight table per context feature.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lanewise.llm import tokens

# Number of classes, and number of slots per class.
FAN_OUT = 16

# Context features, given as word distances from the target token: bigram, trigram and two skip-grams.
CONTEXTS = ((1,), (1, 2), (2,), (3,))

# A word's spelling key packs its leading bytes into an order-preserving integer that a double represents exactly.
SPELLING_BYTES = 6

END_OF_TEXT = 1

_BATCH_TOKENS = 2048

# Clipping bounds that keep the softmax terms and their logarithms finite in float32.
_MAX_WEIGHT, _LEAST_CHANCE = 20, 1e-37

# Treats a weight row as a single element so NumPy can copy it in one operation.
_ROW_DTYPE = np.dtype((np.void, 4 * FAN_OUT))


class Tokens(NamedTuple):
    """A tokenized batch: the hash and spelling key of each word and end-of-text token, plus per-text offsets."""

    words: np.ndarray
    spellings: np.ndarray
    bounds: np.ndarray


class Parameters(NamedTuple):
    """Model parameter arrays, whose sizes are independent of the corpus.

    ``cuts`` holds the slot boundaries as spelling keys. ``log_priors`` has one row for the softmax over classes and
    one for the softmax within each class. ``visits`` holds the update count for each row of ``weights``.
    """

    cuts: np.ndarray
    log_priors: np.ndarray
    weights: np.ndarray
    visits: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split each text into words, ignoring ASCII case, and append an end-of-text token."""
    words = tokens.split_words(tokens.text_bytes(texts))
    spellings = (words.first_bytes().byteswap() >> (64 - 8 * SPELLING_BYTES)).view(
        np.int64
    )
    end_offsets = words.bounds[1:]
    return Tokens(
        np.insert(words.hashes().values.view(np.int64), end_offsets, END_OF_TEXT),
        np.insert(spellings, end_offsets, -1),
        words.bounds + np.arange(len(words.bounds)),
    )


def compute_slot_boundaries(spellings: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute slot boundaries: half isolate the most frequent words, and the rest form equal-frequency bins."""
    spellings, inverse_indices = np.unique(spellings, return_inverse=True)
    counts = np.bincount(inverse_indices, counts, len(spellings))
    top_indices = np.argsort(-counts, kind="stable")[: FAN_OUT**2 // 4]
    counts[top_indices] = 0
    quantiles = np.arange(1, FAN_OUT**2 // 2 - 1) / (FAN_OUT**2 // 2 - 1)
    bin_edges = (
        spellings[np.searchsorted(np.cumsum(counts), quantiles * counts.sum())]
        if counts.any()
        else spellings[:0]
    )
    return np.unique(
        np.concatenate(
            [[0], spellings[top_indices], spellings[top_indices] + 1, bin_edges]
        )
    )


def init_parameters(
    slot_boundaries: np.ndarray, slot_masses: np.ndarray, table_rows: int
) -> Parameters:
    """Initialize a model that predicts each slot's unigram probability regardless of context."""
    masses = slot_masses.reshape(FAN_OUT, FAN_OUT) + 1e-12
    prior_masses = np.vstack([masses.sum(axis=1), masses])
    log_priors = np.log(prior_masses / prior_masses.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return Parameters(
        slot_boundaries,
        log_priors,
        np.zeros((table_rows, FAN_OUT), np.float32),
        np.zeros(table_rows, np.int64),
    )


def cache_aligned_copy(model: Parameters) -> Parameters:
    """Return a task-local copy with each weight row aligned to a single CPU cache line."""
    buffer = np.empty(model.weights.nbytes + _ROW_DTYPE.itemsize, np.uint8)
    weights = np.ndarray(
        model.weights.shape,
        np.float32,
        buffer,
        -buffer.ctypes.data % _ROW_DTYPE.itemsize,
    )
    weights[:] = model.weights
    # The view restores NumPy's built-in dtype instance. ``np.add.at`` is ten times slower with an unpickled dtype.
    return model._replace(weights=weights, visits=model.visits.copy().view(np.int64))


def make_scorer(model: Parameters) -> Callable[[Tokens], np.ndarray]:
    """Return a function that computes the log10 ratio of each token's in-context probability to its unigram prior."""
    # Softmax terms are products of exponentiated weights, so exponentiate once instead of per token.
    exp_weights = cache_aligned_copy(model).weights
    priors = np.exp(model.log_priors)
    np.exp(
        exp_weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=exp_weights), out=exp_weights
    )

    def compute_context_gains(tokenized: Tokens) -> np.ndarray:
        gains = np.zeros(len(tokenized.words))
        for batch, prior_rows, targets, weight_rows in _iter_prediction_steps(
            model, tokenized
        ):
            exp_logits = priors.take(prior_rows, axis=0)
            for feature_rows in weight_rows:
                exp_logits *= exp_weights.take(feature_rows, axis=0)
            probs = exp_logits.take(
                np.arange(0, exp_logits.size, FAN_OUT) + targets
            ) / _softmax_denominators(exp_logits)
            gains[batch] += np.log(
                np.maximum(probs, _LEAST_CHANCE)
            ) - model.log_priors.take(prior_rows * FAN_OUT + targets)
        return gains / np.log(10)

    return compute_context_gains


def train_sgd(model: Parameters, tokenized: Tokens, rate: float) -> None:
    """Update the weights in place using mini-batch gradient descent on the token log loss.

    Each row's step size decays with the square root of its total update count and with its update count in the current
    batch. This prevents overshooting when a single context fills an entire batch.
    """
    for _, prior_rows, targets, weight_rows in _iter_prediction_steps(model, tokenized):
        weights = model.weights.take(weight_rows, axis=0)
        # The gradient is scaled by the softmax denominator, so the step sizes are divided by it to compensate.
        gradient, denominators = _softmax_terms(model, prior_rows, weights)
        gradient.ravel()[np.arange(0, gradient.size, FAN_OUT) + targets] -= denominators
        previous_visits = model.visits.take(weight_rows)
        np.add.at(model.visits, weight_rows.ravel(), 1)
        visits = model.visits.take(weight_rows)
        batch_visits = (visits - previous_visits).astype(np.float32)
        step_sizes = -1 / (
            (batch_visits + np.sqrt(visits.astype(np.float32)) / rate) * denominators
        )
        # Rows that occur once in the batch are written back directly. Only repeated rows need the slow scatter-add.
        for feature_rows, feature_weights, feature_step_sizes in zip(
            weight_rows, weights, step_sizes * (batch_visits == 1), strict=True
        ):
            feature_weights += np.einsum("t,to->to", feature_step_sizes, gradient)
            model.weights.view(_ROW_DTYPE).put(
                feature_rows, feature_weights.view(_ROW_DTYPE)
            )
        repeated_indices = np.flatnonzero(batch_visits > 1)
        deltas = np.einsum(
            "t,to->to",
            step_sizes.take(repeated_indices),
            gradient.take(repeated_indices, axis=0, mode="wrap"),
        )
        _scatter_add_rows(model.weights, weight_rows.take(repeated_indices), deltas)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, deltas: np.ndarray) -> None:
    # Adding two weights at a time, as one complex number, halves the cost.
    pairs = table.view(np.complex64).ravel()
    row_offsets = rows * (FAN_OUT // 2)
    for offset, column in enumerate(deltas.view(np.complex64).T):
        np.add.at(pairs[offset:], row_offsets, column)


def _iter_prediction_steps(
    model: Parameters, tokenized: Tokens
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (batch slice, prior row indices, targets, weight row indices) for both softmax levels of each batch."""
    classes, slots = np.divmod(_find_slots(model.cuts, tokenized.spellings), FAN_OUT)
    features = _hash_features(tokenized)
    for start in range(0, len(classes), _BATCH_TOKENS):
        batch = slice(start, start + _BATCH_TOKENS)
        base_rows = (features[:, batch] % (len(model.weights) - FAN_OUT)).view(np.int64)
        for prior_rows, targets in (
            (np.zeros_like(classes[batch]), classes[batch]),
            (classes[batch] + 1, slots[batch]),
        ):
            yield batch, prior_rows, targets, base_rows + prior_rows


def _find_slots(slot_boundaries: np.ndarray, spellings: np.ndarray) -> np.ndarray:
    """Count the boundaries at or below each spelling key, using a branchless binary search to avoid mispredictions."""
    padded = np.full(FAN_OUT**2, np.iinfo(np.int64).max)
    padded[: len(slot_boundaries)] = slot_boundaries
    slots = np.zeros(len(spellings), np.int64)
    stride = len(padded)
    while stride := stride // 2:
        slots += (padded[stride - 1 :].take(slots) <= spellings) * stride
    return slots


def _hash_features(tokenized: Tokens) -> np.ndarray:
    """Compute one hash per context feature and token, zero-padding the context at the start of each text."""
    max_distance = max(map(max, CONTEXTS))
    padded = np.insert(
        tokenized.words.view(np.uint64),
        np.repeat(tokenized.bounds[:-1], max_distance),
        0,
    )
    positions = (
        np.arange(len(tokenized.words))
        + max_distance * tokens.RaggedArray(tokenized.words, tokenized.bounds).owners()
    )
    features = np.empty((len(CONTEXTS), len(positions)), np.uint64)
    for feature_index, distances in enumerate(CONTEXTS):
        feature_hash = feature_index + 1
        for distance in distances:
            feature_hash = tokens.splitmix64(
                feature_hash + padded[max_distance - distance : -distance]
            )
        features[feature_index] = feature_hash.take(positions)
    return features


def _softmax_terms(
    model: Parameters, prior_rows: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exponentiated logits and their per-token sums, given the weight rows for each feature."""
    logits = model.log_priors.take(prior_rows, axis=0)
    for feature_weights in weights:
        logits += feature_weights
    exp_logits = np.exp(np.clip(logits, -60, 20, out=logits), out=logits)
    return exp_logits, _softmax_denominators(exp_logits)


def _softmax_denominators(exp_logits: np.ndarray) -> np.ndarray:
    return exp_logits @ np.ones(FAN_OUT, np.float32)

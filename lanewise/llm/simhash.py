"""Task-level detection of benchmark items in texts, using SimHash windows, Hamming search and exact verification."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lanewise.llm import tokens
from lanewise.llm.tokens import RaggedArray

# Each 64-bit fingerprint is indexed as four 16-bit blocks.
BLOCKS, BLOCK_VALUES = 4, 2**16

# Batch sizes: the number of windows to fingerprint and search, and the approximate number of passages to verify.
_WINDOWS_AT_ONCE, _PASSAGES_AT_ONCE = 2**13, 2**17

# An item's total weight in fixed point. Integer shingle weights keep cumulative sums free of rounding error.
_FIXED_POINT_SCALE = 2**52


class HammingIndex:
    """Finds all fingerprints within a Hamming radius by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

    Two fingerprints within the radius differ by at most ``radius // BLOCKS`` bits in at least one block. Each block's
    table stores a fingerprint under every value within that distance, so one lookup per block finds every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        ).astype(np.uint16)
        for block in _split_into_blocks(fingerprints):
            buckets = (block[:, None] ^ masks).ravel()
            sizes = np.bincount(buckets, minlength=BLOCK_VALUES)
            entries = (np.argsort(buckets, kind="stable") // len(masks)).astype(
                np.int32
            )
            self._tables.append(
                (sizes > 0, sizes, tokens.sizes_to_offsets(sizes), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of each pair within the radius, once per matching block."""
        matches = []
        for block, (is_occupied, sizes, bounds, entries) in zip(
            _split_into_blocks(queries), self._tables, strict=True
        ):
            probes = np.flatnonzero(is_occupied[block])
            probe, pos = tokens.ragged_indices(sizes[block[probes]])
            pairs = np.stack(
                [probes[probe], entries[bounds[block[probes]][probe] + pos]]
            )
            matches.append(
                pairs[
                    :,
                    np.bitwise_count(queries[pairs[0]] ^ self._fingerprints[pairs[1]])
                    <= self._radius,
                ]
            )
        return tuple(np.concatenate(matches, axis=1))


def window_fingerprints(
    word_hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each window size, yield the SimHash (bitwise majority of the word hashes) of every sliding window."""
    # Pack several narrow per-bit counters into each 64-bit addition. Carries cancel when prefix sums are subtracted.
    counter_dtype = np.min_scalar_type(max(sizes, default=0))
    bits = (
        np.unpackbits(np.insert(word_hashes, 0, 0).view(np.uint8))
        .astype(counter_dtype, copy=False)
        .reshape(-1, 64)
    )
    prefix_sums = np.cumsum(bits.view(np.uint64), axis=0)
    for size in sizes:
        yield np.packbits(
            (prefix_sums[size:] - prefix_sums[:-size]).view(counter_dtype) > size // 2
        ).view(np.uint64)


class Leaks(NamedTuple):
    """The best-matching passage for each (text, item) pair that meets the threshold, ordered by text."""

    texts: np.ndarray
    items: np.ndarray
    first_words: np.ndarray
    n_words: np.ndarray
    similarities: np.ndarray


class BenchmarkIndex:
    """An index of benchmark items with no false negatives at the threshold. Each item must have at least one shingle.

    Windows are the same length as shingles, so any shingle that survives editing is also an intact window. An item's
    windows are indexed by descending weight until the remaining weight is below the threshold. A passage that meets the
    threshold therefore contains an unchanged indexed window. ``weights`` has one value per item shingle, in order.
    """

    def __init__(
        self,
        items: RaggedArray,
        weights: np.ndarray,
        shingle_words: int,
        threshold: float,
        radius: int,
    ):
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._item_words = items.sizes()
        item, offsets, shingles = self._shingles(
            items.values, items.bounds[:-1], items.bounds[1:]
        )
        self._keys, first_idx = np.unique(
            shingles + item.astype(np.uint64), return_index=True
        )
        item = item[first_idx]
        self._offsets = offsets[first_idx]
        normalized_weights = (
            weights[first_idx] / np.bincount(item, weights[first_idx])[item]
        )
        self._shares = np.rint(normalized_weights * _FIXED_POINT_SCALE).astype(np.int64)

        windows = []
        weight_order = np.lexsort((-normalized_weights, item))
        for i, key_idx in enumerate(
            np.split(weight_order, np.cumsum(np.bincount(item))[:-1])
        ):
            suffix_sums = np.cumsum(self._shares[key_idx][::-1])[::-1]
            words = items.values[items.bounds[i] : items.bounds[i + 1]]
            (fingerprints,) = window_fingerprints(words, [shingle_words])
            windows.append(
                fingerprints[
                    self._offsets[
                        key_idx[_fixed_point_to_similarity(suffix_sums) >= threshold]
                    ]
                ]
            )
        self._index = HammingIndex(np.concatenate(windows), radius)
        self._window_items = np.repeat(np.arange(len(windows)), list(map(len, windows)))

    def find(self, texts: RaggedArray) -> Leaks:
        """Search every window of every text for leaks, breaking similarity ties by best alignment with the item."""
        passages = [
            _select_best_passages(*self._verify(texts, *candidates))
            for candidates in self._candidates(texts)
        ]
        empty_columns = (
            *np.zeros((4, 0), np.int64),
            np.zeros(0),
            np.zeros(0, np.int64),
        )
        return Leaks(
            *_select_best_passages(
                *map(np.concatenate, zip(empty_columns, *passages, strict=True))
            )[:-1]
        )

    def _candidates(self, texts: RaggedArray) -> Iterator[np.ndarray]:
        """Yield candidate batches from similar windows, as columns of text, item, and earliest and latest start."""
        for offset in range(0, len(texts.values), _WINDOWS_AT_ONCE):
            words = texts.values[
                offset : offset + _WINDOWS_AT_ONCE + self._shingle_words - 1
            ]
            window, entry = self._index.search(
                *window_fingerprints(words, [self._shingle_words])
            )
            item, window = np.divmod(
                np.unique(self._window_items[entry] * _WINDOWS_AT_ONCE + window),
                _WINDOWS_AT_ONCE,
            )
            latest = offset + window
            earliest = latest + self._shingle_words - self._item_words[item]
            text = np.searchsorted(texts.bounds, latest, "right") - 1
            is_start = (
                tokens.run_starts(item)
                | tokens.run_starts(text)
                | (earliest > np.roll(latest, 1))
            )
            ranges = np.stack(
                [
                    text[is_start],
                    item[is_start],
                    earliest[is_start],
                    latest[np.roll(is_start, -1)],
                ]
            )
            batch_ids = (
                tokens.sizes_to_offsets(ranges[3] - ranges[2] + 1)[:-1]
                // _PASSAGES_AT_ONCE
            )
            for start, stop in pairwise(
                [*np.flatnonzero(tokens.run_starts(batch_ids)), len(batch_ids)]
            ):
                yield ranges[:, start:stop]

    def _verify(
        self,
        texts: RaggedArray,
        text: np.ndarray,
        item: np.ndarray,
        earliest: np.ndarray,
        latest: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the ``Leaks`` columns and the aligned shingle count for passages that meet the threshold."""
        size = self._item_words[item]
        n_starts = latest - earliest + 1
        low = texts.bounds[text]
        high = texts.bounds[text + 1]
        bounds = tokens.sizes_to_offsets(n_starts)
        cand, pos, shingles = self._shingles(
            texts.values, earliest.clip(low), (latest + size).clip(max=high)
        )
        matches, key = tokens.lookup_sorted(
            self._keys, shingles + item[cand].astype(np.uint64)
        )
        order = np.lexsort((key, cand[matches]))
        cand = cand[matches[order]]
        pos = pos[matches[order]]
        key = key[order]
        pos += (low - earliest).clip(0)[cand]

        # Count only the first occurrence of a shingle within each passage.
        is_duplicate = ~(tokens.run_starts(cand) | tokens.run_starts(key))
        first_start = np.maximum(
            pos + self._shingle_words - size[cand], is_duplicate * (np.roll(pos, 1) + 1)
        )
        deltas = np.zeros(bounds[-1] + 1, np.int64)
        np.add.at(
            deltas,
            bounds[cand] + np.minimum(first_start, n_starts[cand]),
            self._shares[key],
        )
        np.subtract.at(
            deltas,
            bounds[cand] + np.minimum(pos + 1, n_starts[cand]),
            self._shares[key],
        )
        similarity = _fixed_point_to_similarity(np.cumsum(deltas[:-1]))

        aligned_start = pos - self._offsets[key]
        in_range = (aligned_start >= 0) & (aligned_start < n_starts[cand])
        n_aligned = np.bincount(
            (bounds[cand] + aligned_start)[in_range], minlength=bounds[-1]
        )

        leaks = np.flatnonzero(similarity >= self._threshold)
        cand = np.searchsorted(bounds, leaks, "right") - 1
        start = earliest[cand] + leaks - bounds[cand]
        start, stop = start.clip(low[cand]), (start + size[cand]).clip(max=high[cand])
        return (
            text[cand],
            item[cand],
            start - low[cand],
            stop - start,
            similarity[leaks],
            n_aligned[leaks],
        )

    def _shingles(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the passage index, position within the passage and hash of each shingle."""
        passage, pos = tokens.ragged_indices(stops - starts)
        complete_idx = np.flatnonzero(
            starts[passage] + pos + self._shingle_words <= stops[passage]
        )
        hashes = tokens.ngram_hashes(words[starts[passage] + pos], self._shingle_words)
        return passage[complete_idx], pos[complete_idx], hashes[complete_idx]


def _fixed_point_to_similarity(weights: np.ndarray) -> np.ndarray:
    return (weights / _FIXED_POINT_SCALE).round(9)


def _select_best_passages(*columns: np.ndarray) -> list[np.ndarray]:
    """Deduplicate verified passages, keeping the best match for each (text, item) pair."""
    text, item, first_word, n_words, similarity, n_aligned = columns
    order = np.lexsort((n_words, first_word, -n_aligned, -similarity, item, text))
    best_idx = order[tokens.run_starts(text[order]) | tokens.run_starts(item[order])]
    return [column[best_idx] for column in columns]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    """Split fingerprints into 16-bit blocks, with one row per block and one column per fingerprint."""
    return np.ascontiguousarray(fingerprints.view(np.uint16).reshape(-1, BLOCKS).T)

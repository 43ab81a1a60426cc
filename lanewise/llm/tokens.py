"""Vectorised tokenisation of Arrow text batches into hashed words and shingles, without a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Limits the size of intermediate arrays so they stay in the CPU cache.
CHUNK_BYTES = 2**18

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """One list per text, stored in a flat array. The list for text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())


class WordSpans(NamedTuple):
    """Byte offsets and lengths of the words in ``data``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def first_bytes(self) -> np.ndarray:
        """Return up to the first eight bytes of each word as a little-endian integer."""
        return _load_uint64(self.data, self.starts, self.lengths)

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each full word."""
        hashes = splitmix64(self.first_bytes()) + self.lengths.astype(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        parent_idx, block_idx = ragged_indices((self.lengths[long_words] - 1) // 8)
        word_idx = long_words[parent_idx]
        offset = 8 * (block_idx + 1)
        tail_blocks = _load_uint64(
            self.data, self.starts[word_idx] + offset, self.lengths[word_idx] - offset
        )
        np.add.at(
            hashes,
            word_idx,
            splitmix64(splitmix64(tail_blocks) + offset.astype(np.uint64)),
        )
        return RaggedArray(splitmix64(hashes), self.bounds)


def text_chunk_slices(texts: pa.Array) -> list[slice]:
    """Split a column into slices of whole texts, each at most ``CHUNK_BYTES`` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    chunk_starts = np.flatnonzero(
        run_starts(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    ]


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying :func:`text_chunk_slices` to its ``text`` column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in text_chunk_slices(batch["text"])
    )


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text's ASCII-lowercased UTF-8 bytes, with a trailing space so that no word spans two texts."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    terminated = pc.ascii_lower(
        pc.binary_join_element_wise(texts.fill_null(empty), empty, space)
    )
    bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return RaggedArray(
        np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]), bounds
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def split_words(texts: RaggedArray, word_mask: np.ndarray | None = None) -> WordSpans:
    """Return the spans of consecutive bytes selected by ``word_mask``, which defaults to non-whitespace bytes."""
    edges = np.flatnonzero(
        np.diff(
            ~is_space(texts.values) if word_mask is None else word_mask, prepend=False
        )
    )
    starts = edges[::2].copy()
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    return WordSpans(
        padded, starts, edges[1::2] - starts, np.searchsorted(starts, texts.bounds)
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash the words of each text, ignoring ASCII case."""
    return split_words(text_bytes(texts)).hashes()


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive values."""
    ngrams = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        ngrams *= ODD_MULTIPLIER
        ngrams += hashes[offset : offset + len(ngrams)]
    return splitmix64(ngrams)


def unique_per_list(lists: RaggedArray) -> RaggedArray:
    """Sort each list in ascending order and deduplicate it."""
    values = lists.values.copy()
    for start, stop in pairwise(lists.bounds.tolist()):
        values[start:stop].sort()
    is_first = run_starts(values)
    is_first[lists.bounds[:-1][lists.sizes() > 0]] = True
    unique_idx = np.flatnonzero(is_first)
    return RaggedArray(values[unique_idx], np.searchsorted(unique_idx, lists.bounds))


def lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the queries found in ``sorted_keys`` and the indices of their matching keys."""
    positions = np.searchsorted(sorted_keys, queries)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matches = in_bounds[sorted_keys[positions[in_bounds]] == queries[in_bounds]]
    return matches, positions[matches]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and position within that list, given the list sizes."""
    parent_idx = np.repeat(np.arange(len(sizes)), sizes)
    return parent_idx, np.arange(len(parent_idx)) - sizes_to_offsets(sizes)[parent_idx]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _load_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return strided_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]

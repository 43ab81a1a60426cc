"""Executor-side functions to build word shingle sets, compute their MinHash signatures and compare them."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from lanewise.llm import tokens
from lanewise.llm.tokens import RaggedArray

# Number of two-byte MinHash tokens per signature.
SIGNATURE_TOKENS = 128

SIGNATURE_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, signature binary, sketch bigint"

_PERMUTATIONS = (
    tokens.splitmix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    | 1
)
_MATRIX_CELLS = 2**22
_EDGES_PER_BATCH = 10_000


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's distinct shingles as 64-bit hashes. Too few words yield one shingle; no words yield none."""
    words = tokens.word_hashes(texts)
    n_words = words.sizes()
    pad_width = shingle_words - 1
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_width), 0)
    counts = np.maximum(n_words - pad_width, n_words > 0)
    text_index, position = tokens.ragged_indices(counts)
    shingles = tokens.ngram_hashes(padded, shingle_words)[
        words.bounds[text_index] + pad_width * text_index + position
    ]
    return tokens.unique_per_list(
        RaggedArray(shingles, tokens.sizes_to_offsets(counts))
    )


def sign(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` with its set's size, 128-bit digest, MinHash signature and sketch of 64 one-bit tokens."""
    for chunk in tokens.iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"], shingle_words)
        signatures = _minhash_signatures(sets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_shingles": sets.sizes(),
                "set_digest": _set_digests(sets),
                "signature": _as_binary(signatures),
                "sketch": np.packbits(signatures[:, :64] & 1).view(np.int64),
            }
        )


def spell_out(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` with its ``set_digest`` and its full set of ``shingles``, serialized as binary."""
    for chunk in tokens.iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"], shingle_words)
        shingles = _as_binary(
            sets.values[start:stop] for start, stop in pairwise(sets.bounds)
        )
        yield pa.record_batch({"set_digest": _set_digests(sets), "shingles": shingles})


def list_shingles(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`spell_out`, but return ``shingles`` as an array that Spark can explode."""
    for chunk in tokens.iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"], shingle_words)
        shingles = pa.ListArray.from_arrays(
            sets.bounds.astype(np.int32), sets.values.view(np.int64)
        )
        yield pa.record_batch({"set_digest": _set_digests(sets), "shingles": shingles})


def link_tiles(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare all sets within each ``tile`` and yield spanning edges (``src``, ``dst``) that connect the similar ones.

    Input rows must be sorted by tile.
    """
    rows = (row for batch in batches for row in _iter_tile_rows(batch))
    edges = (
        edge
        for _, tile in groupby(rows, itemgetter(0))
        for edge in _find_spanning_edges(list(tile), threshold)
    )
    for edge_batch in batched(edges, _EDGES_PER_BATCH):
        yield pa.record_batch(list(np.array(edge_batch, np.int64).T), ["src", "dst"])


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of different sets as a product of incidence matrices."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_first = tokens.run_starts(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(is_first[is_shared]) - 1
    n_columns = np.count_nonzero(is_first & is_shared)
    chunk_width = _MATRIX_CELLS // len(sets)

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sets), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        np.add(
            intersections, incidence @ incidence.T, out=intersections, casting="unsafe"
        )
    return intersections


def _iter_tile_rows(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    sets = (
        np.frombuffer(shingles.as_py(), np.uint64) for shingles in batch["shingles"]
    )
    return zip(batch["tile"].to_pylist(), batch["node"].to_pylist(), sets, strict=True)


def _find_spanning_edges(
    tile: list[tuple[int, int, np.ndarray]], threshold: Fraction
) -> set[tuple[int, int]]:
    _, nodes, sets = zip(*sorted(tile, key=itemgetter(1)), strict=True)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    intersections = pairwise_intersection_sizes(list(sets))
    # The union size is the sum of both sizes minus the intersection, so the Jaccard test needs no union matrix.
    intersections *= threshold.denominator + threshold.numerator
    is_similar = intersections >= np.add.outer(
        threshold.numerator * sizes, threshold.numerator * sizes
    )
    edges, unvisited = set(), is_similar.any(axis=0)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            edges.update(
                (nodes[root], nodes[member])
                for member in frontier
                if nodes[member] != nodes[root]
            )
            frontier = np.flatnonzero(is_similar[frontier].any(axis=0) & unvisited)
    return edges


def _minhash_signatures(sets: RaggedArray) -> np.ndarray:
    shingles = sets.values.astype(np.uint32)
    is_nonempty = sets.sizes() > 0
    starts = sets.bounds[:-1][is_nonempty]
    min_hashes = np.zeros((len(is_nonempty), SIGNATURE_TOKENS), np.uint64)
    min_hashes[is_nonempty] = np.transpose(
        [np.minimum.reduceat(shingles * factor, starts) for factor in _PERMUTATIONS]
    )
    return tokens.splitmix64(min_hashes).astype(np.uint16)


def _set_digests(sets: RaggedArray) -> pa.Array:
    hash_arrays = (sets.values, tokens.splitmix64(sets.values))
    sums = [
        np.diff(np.insert(np.cumsum(hashes), 0, 0)[sets.bounds])
        for hashes in hash_arrays
    ]
    return _as_binary(np.column_stack(sums))


def _as_binary(rows: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())

"""Restore text obfuscated by leetspeak, spacing or repeated characters, using a noisy channel model.

Each byte can be decoded as itself, as a letter it resembles, or as padding to delete. These candidates form a lattice,
and the Viterbi algorithm finds the lowest-cost path under the channel costs and a character 4-gram model of the corpus.

The lattice branches only within words that show signs of obfuscation: a homoglyph next to a letter, a separator between
letters, the same letter three times in a row, or a letter among three whitespace-separated single characters.

Doubled letters and words split into fragments resemble normal text. A second pass decodes them where the character
model assigns a low probability, and edits them only if the alternative is significantly more likely.
"""

import math
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm import tokens
from lanewise.llm.tasks import map_batches, release_memory, limit_arrow_batch_size
from lanewise.llm.tokens import RaggedArray

# Maps each homoglyph to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Characters inserted between letters to obfuscate a word.
SEPARATORS = string.whitespace + "*-._~"

# Channel costs in nats for a homoglyph substitution, an inserted separator and a repeated character.
LOOK_ALIKE_COST = -math.log(0.1)
SEPARATOR_COST = -math.log(0.3)
REPEAT_COST = -math.log(0.15)

# Log-odds (in nats) against obfuscation when the only evidence is a doubled letter or a possible split word.
AMBIGUITY_PENALTY = math.log(100)

# Adjacent words of up to this many bytes may be fragments of one word, even if no pairwise merge lowers the cost.
FRAGMENT_BYTES = 3

# The character model has a 32-symbol alphabet: a word boundary, 26 letters, one symbol for digits, one for other
# homoglyphs, and three buckets for non-ASCII bytes.
ORDER, SYMBOLS = 4, 32

_SPAN_CACHE_SIZE = 2**16


def _byte_to_symbol(byte: int) -> int:
    character = chr(byte)
    if byte >= 128:
        return 29 + byte % 3
    if character in string.ascii_lowercase:
        return 1 + string.ascii_lowercase.index(character)
    return 27 if character in string.digits else 28 if character in HOMOGLYPHS else 0


_SYMBOL_TABLE = bytes(map(_byte_to_symbol, range(256)))
_IS_INNER_SEPARATOR = bytes(chr(byte) in SEPARATORS.strip() for byte in range(256))


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a Witten-Bell smoothed 4-gram model on all texts and return each symbol's cost in nats per context."""
    partial_counts = map_batches(
        docs.select(F.lower("text").alias("text")),
        _count_ngrams,
        "gram bigint, count bigint",
    )
    ngrams, totals = partial_counts.groupBy("gram").sum("count").toArrow().columns
    counts = np.zeros(SYMBOLS**ORDER)
    counts[ngrams.to_numpy()] = totals.to_numpy()

    probs = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        ngram_counts = counts.reshape(-1, SYMBOLS ** (order - 1), SYMBOLS).sum(axis=0)
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1
        )
        lower_order_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
        probs = (ngram_counts + n_distinct * lower_order_probs) / (
            ngram_counts.sum(axis=1, keepdims=True) + n_distinct
        )
    return -np.log(probs).astype(np.float32).ravel()


def deobfuscate_texts(docs: DataFrame, character_costs: np.ndarray) -> DataFrame:
    """Add a ``restored`` column with the lowercased, deobfuscated text. Null text becomes an empty string."""
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(character_costs)

    @F.arrow_udf("string")
    def deobfuscate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscate = make_deobfuscator(broadcast_costs.value)
        for texts in batches:
            chunks = (
                deobfuscate(texts[chunk_slice])
                for chunk_slice in tokens.text_chunk_slices(texts)
            )
            decoded_texts = (
                data[start : stop - 1].tobytes()
                for data, offsets in chunks
                for start, stop in pairwise(offsets)
            )
            yield pa.array(decoded_texts, pa.string())
        release_memory()

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("restored", deobfuscate_udf(F.lower("text")))


def make_deobfuscator(character_costs: np.ndarray) -> Callable[[pa.Array], RaggedArray]:
    """Return a function that maps lowercase texts to deobfuscated bytes, with a trailing space after each text."""
    decode, decode_ambiguous = (
        lru_cache(_SPAN_CACHE_SIZE)(
            partial(viterbi, costs=memoryview(character_costs), change_cost=change_cost)
        )
        for change_cost in (0.0, AMBIGUITY_PENALTY)
    )
    costs = character_costs.reshape(-1, SYMBOLS)
    excess_costs = (costs - (costs * np.exp(-costs)).sum(axis=1, keepdims=True)).ravel()

    def deobfuscate(texts: pa.Array) -> RaggedArray:
        text_bytes = tokens.text_bytes(texts)
        text_bytes = _decode_spans(
            text_bytes, *_find_obfuscated_spans(text_bytes), decode
        )
        return _decode_spans(
            text_bytes,
            *_find_unlikely_spans(text_bytes, character_costs, excess_costs),
            decode_ambiguous,
        )

    return deobfuscate


def build_lattice(span: bytes) -> Iterator[list[tuple[bytes, float]]]:
    """Yield the candidate decodings of each byte, with their channel costs."""
    punctuation_start = len(span.rstrip(b"!?.,\"')"))
    for position, byte in enumerate(span):
        character = chr(byte)
        candidates = [(span[position : position + 1], 0.0)]
        if character in HOMOGLYPHS and position < punctuation_start:
            candidates += [
                (letter.encode(), LOOK_ALIKE_COST) for letter in HOMOGLYPHS[character]
            ]
        if character in SEPARATORS and 0 < position < len(span) - 1:
            candidates.append((b"", SEPARATOR_COST))
        elif position and span[position - 1] == byte < 128:
            candidates.append((b"", REPEAT_COST))
        yield candidates


def viterbi(span: bytes, costs: memoryview, change_cost: float = 0.0) -> bytes:
    """Return the lowest-cost decoding of a span between word boundaries, adding ``change_cost`` per edited word."""
    n_contexts = SYMBOLS ** (ORDER - 1)
    # Each state is (n-gram context, penalty still to apply if the current word is edited).
    paths = {(0, change_cost): (0.0, b"")}
    for candidates in build_lattice(span):
        next_paths = {}
        for (context, penalty), (path_cost, backpointer) in paths.items():
            for candidate, cost in candidates:
                total_cost, next_penalty = (
                    (path_cost + cost + penalty, 0.0) if cost else (path_cost, penalty)
                )
                next_state = context, next_penalty
                if candidate:
                    ngram = context * SYMBOLS + (symbol := _SYMBOL_TABLE[candidate[0]])
                    total_cost += costs[ngram]
                    next_state = (
                        (ngram % n_contexts, next_penalty)
                        if symbol
                        else (0, change_cost)
                    )
                if (
                    next_state not in next_paths
                    or total_cost < next_paths[next_state][0]
                ):
                    next_paths[next_state] = (total_cost, (backpointer, candidate))
        paths = next_paths
    _, node = paths[
        min(paths, key=lambda state: paths[state][0] + costs[state[0] * SYMBOLS])
    ]
    backtrace = []
    while node:
        node, candidate = node
        backtrace.append(candidate)
    return b"".join(reversed(backtrace))


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode n-grams as integers, resetting the context at word boundaries so spans can be decoded independently."""
    ngrams = symbols.astype(np.int32)
    context_multipliers = (symbols[:-1] > 0) * np.int32(SYMBOLS)
    for _ in range(ORDER - 1):
        ngrams[1:] = ngrams[:-1] * context_multipliers + symbols[1:]
    return ngrams


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    for chunk in tokens.iter_text_chunks(batches):
        np.add.at(
            counts,
            _encode_ngrams(
                _translate(tokens.text_bytes(chunk["text"]).values, _SYMBOL_TABLE)
            ),
            1,
        )
    yield pa.record_batch({"gram": np.flatnonzero(counts), "count": counts[counts > 0]})


def _decode_spans(
    texts: RaggedArray,
    starts: np.ndarray,
    stops: np.ndarray,
    decode: Callable[[bytes], bytes],
) -> RaggedArray:
    data = texts.values.tobytes()
    split_points = np.column_stack([starts, stops]).ravel().tolist()
    parts = [
        data[start:stop] for start, stop in pairwise([0, *split_points, len(data)])
    ]
    parts[1::2] = map(decode, parts[1::2])
    bytes_removed = tokens.sizes_to_offsets(
        stops - starts - np.fromiter(map(len, parts[1::2]), np.int64)
    )
    offsets = texts.bounds - bytes_removed[np.searchsorted(starts, texts.bounds)]
    return RaggedArray(np.frombuffer(b"".join(parts), np.uint8), offsets)


def _find_obfuscated_spans(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of possibly obfuscated words and runs of single-character words."""
    data = texts.values
    words = tokens.split_words(texts)
    symbols = _translate(data, _SYMBOL_TABLE)
    is_homoglyph = (symbols == 27) | (symbols == 28)
    is_letter = (symbols > 0) & ~is_homoglyph
    first = slice(None, -2)
    second = slice(1, -1)
    third = slice(2, None)
    matches_pattern = (
        (is_homoglyph[first] & is_letter[second])
        | (is_letter[first] & is_homoglyph[second] & (data[second] != ord("!")))
        | (
            is_letter[first]
            & _translate(data, _IS_INNER_SEPARATOR)[second].view(bool)
            & (symbols[third] > 0)
        )
        | (
            is_letter[first]
            & (data[first] == data[second])
            & (data[first] == data[third])
        )
    )
    is_candidate = np.zeros(len(words.starts), bool)
    is_candidate[
        np.searchsorted(words.starts, np.flatnonzero(matches_pattern), "right") - 1
    ] = True

    # A single-character word may have one trailing punctuation mark.
    next_positions = words.starts + 1
    next_is_boundary = (symbols[next_positions] == 0) | (
        data[next_positions] == ord("!")
    )
    is_single_char = (
        (symbols[words.starts] > 0) & (words.lengths <= 2) & next_is_boundary
    )
    can_continue_run = is_single_char.copy()
    can_continue_run[words.bounds[words.bounds < len(can_continue_run)]] = False
    triples = np.flatnonzero(
        is_single_char[first] & can_continue_run[second] & can_continue_run[third]
    )
    triples = triples[is_letter[words.starts[triples[:, None] + [0, 1, 2]]].any(axis=1)]
    continues_run = np.zeros(len(is_candidate) + 1, bool)
    is_candidate[triples] = is_candidate[triples + 2] = continues_run[triples + 1] = (
        continues_run[triples + 2]
    ) = True
    return (
        words.starts[is_candidate & ~continues_run[:-1]],
        (words.starts + words.lengths)[is_candidate & ~continues_run[1:]],
    )


def _find_unlikely_spans(
    texts: RaggedArray, costs: np.ndarray, excess_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of low-probability spans: words with a doubled letter and runs of fragments.

    ``excess_costs`` holds each symbol's cost (surprisal) minus the expected cost (entropy) in its context.
    """
    data = texts.values
    words = tokens.split_words(texts)
    symbols = _translate(data, _SYMBOL_TABLE)
    starts = words.starts
    stops = words.starts + words.lengths
    is_letter = _letter_mask(data, symbols)
    ngrams = _encode_ngrams(symbols)
    word_excess_costs = np.add.reduceat(excess_costs.take(ngrams), starts)
    is_candidate = np.zeros(len(starts), bool)
    is_candidate[
        np.searchsorted(
            starts, np.flatnonzero(is_letter[1:] & (data[1:] == data[:-1])), "right"
        )
        - 1
    ] = True
    is_candidate &= word_excess_costs > 0

    can_continue_run = np.append(
        is_letter[starts] & np.roll(is_letter[stops - 1], 1), False
    )
    can_continue_run[words.bounds] = False
    right_indices = np.flatnonzero(can_continue_run)
    gains = _joining_gains(
        ngrams, stops[right_indices - 1], starts[right_indices], costs
    )
    lengths = words.lengths - ~is_letter[stops - 1]
    can_merge = (gains > 0) | (
        np.maximum(lengths[right_indices - 1], lengths[right_indices]) <= FRAGMENT_BYTES
    )
    right_indices = right_indices[can_merge]
    gains = gains[can_merge]
    continues_run = np.zeros(len(starts) + 1, bool)
    continues_run[right_indices] = True

    run_ids = np.cumsum(~continues_run[:-1]) - 1
    is_unlikely = (gains > AMBIGUITY_PENALTY) | (
        np.bincount(run_ids, word_excess_costs.clip(0))[run_ids[right_indices]]
        > AMBIGUITY_PENALTY
    )
    # As in the first pass, require at least three letters to form a word.
    is_candidate[right_indices] |= is_unlikely & (
        np.bincount(run_ids, lengths)[run_ids[right_indices]] > 2
    )
    candidate_runs = np.unique(run_ids[is_candidate])
    return (
        starts[~continues_run[:-1]][candidate_runs],
        stops[~continues_run[1:]][candidate_runs],
    )


def _letter_mask(data: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return a mask of letter bytes. Non-ASCII punctuation, symbols and emoji are excluded by their UTF-8 lead byte."""
    is_letter = (symbols > 0) & (symbols != 27) & (symbols != 28)
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        is_letter[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return is_letter


def _joining_gains(
    ngrams: np.ndarray, stops: np.ndarray, starts: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the cost reduction in nats from merging each word ending at ``stops`` with the next one at ``starts``."""
    gains = costs.take(ngrams.take(stops)) - SEPARATOR_COST
    merged_ngrams = ngrams.take(stops - 1)
    in_word = np.ones(len(starts), bool)
    for offset in range(ORDER - 1):
        split_ngrams = ngrams.take(starts + offset, mode="clip")
        merged_ngrams = (
            merged_ngrams % SYMBOLS ** (ORDER - 1) * SYMBOLS + split_ngrams % SYMBOLS
        )
        gains += in_word * (costs.take(split_ngrams) - costs.take(merged_ngrams))
        in_word &= split_ngrams % SYMBOLS > 0
    return gains


def _translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)

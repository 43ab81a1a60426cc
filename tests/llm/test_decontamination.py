"""Tests for benchmark leak detection against a brute-force sliding-window search."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import queries, simhash, tokens
from lanewise.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from lanewise.llm.simhash import HammingIndex, BenchmarkIndex, window_fingerprints
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import (
    create_corpus_views,
    create_documents_df,
    replace_random_words,
    generate_text,
    get_shingles,
    words_of,
)


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


def compute_max_similarity(text: str, item: str, weights: dict[tuple, float]) -> float:
    words = words_of(text)
    size = len(words_of(item))
    item_shingles = get_shingles(words_of(item), 5)
    passages = (
        words[max(start, 0) : start + size] for start in range(1 - size, len(words))
    )
    max_overlap = max(
        sum(map(weights.get, get_shingles(passage, 5) & item_shingles))
        for passage in passages
    )
    return round(max_overlap / sum(map(weights.get, item_shingles)), 9)


def get_actual_and_expected_scores(
    items: list[str], texts: list[str], threshold: float
) -> tuple[dict, dict]:
    """Return indexed and brute-force similarity scores for the (texts[i], items[i]) pairs that meet the threshold."""
    counts = Counter(
        shingle for item in items for shingle in get_shingles(words_of(item), 5)
    )
    weights = {
        shingle: math.log1p(len(items) / count) for shingle, count in counts.items()
    }
    flat_weights = [
        weights[tuple(words[n : n + 5])]
        for words in map(words_of, items)
        for n in range(len(words) - 4)
    ]
    index = BenchmarkIndex(
        tokens.word_hashes(pa.array(items)),
        np.array(flat_weights),
        5,
        threshold,
        LeakSearchConfig().radius,
    )
    leaks = zip(*index.find(tokens.word_hashes(pa.array(texts))), strict=True)
    max_scores = (
        compute_max_similarity(text, item, weights)
        for text, item in zip(texts, items, strict=True)
    )
    return (
        {
            text_idx: similarity
            for text_idx, item_idx, _, _, similarity in leaks
            if text_idx == item_idx
        },
        {
            text_idx: similarity
            for text_idx, similarity in enumerate(max_scores)
            if similarity >= threshold
        },
    )


def generate_replaced_span_cases(
    n_words: int, centered: bool
) -> tuple[list[str], list[str]]:
    """Generate items and texts that embed them, replacing the longest span that preserves 80% of their shingles."""
    rng = random.Random(n_words)
    span_length = (n_words - 4) // 5 - 4
    items = [generate_text((n_words, n), n_words) for n in range(100)]
    texts = []
    for n, words in enumerate(map(str.split, items)):
        start = (
            (n_words - span_length) // 2
            if centered
            else rng.randrange(n_words - span_length + 1)
        )
        words[start : start + span_length] = (
            f"new{rng.getrandbits(40)}" for _ in range(span_length)
        )
        texts.append(
            " ".join(
                [generate_text(-n, n % 5 * 3), *words, generate_text(n / 2, n % 3 * 3)]
            )
        )
    return items, texts


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(300)]
    probes = [
        rng.choice(indexed) ^ sum(1 << bit for bit in rng.sample(range(64), n % 12))
        for n in range(3000)
    ]
    indexed, probes = np.array(indexed, np.uint64), np.array(probes, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).search(probes), strict=True)) == set(
        zip(*expected, strict=True)
    )


@pytest.mark.parametrize("sizes", [[1, 9, 255], [257, 801]])
def test_fingerprints_match_bitwise_majority_vote(sizes):
    word_hashes = np.random.default_rng(0).integers(0, 2**64, 700, np.uint64)
    bits = (word_hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    for size, fingerprints in zip(
        sizes, window_fingerprints(word_hashes, sizes), strict=True
    ):
        votes = (bits[start : start + size].sum(axis=0) for start in range(701 - size))
        assert fingerprints.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(2 * v > size)) for v in votes
        ]


def test_finds_edited_and_truncated_copies_with_exact_similarity(spark):
    question = "which of the following statements about this passage is true ?"
    items = [f"{question * (n % 2)} {generate_text(n, 12 + n)}" for n in range(100)]
    copies = [replace_random_words(item, n, n % 3) for n, item in enumerate(items)]
    copies += [
        " ".join(item.split()[len(item.split()) * (n % 4) // 10 :])
        for n, item in enumerate(items)
    ]
    copies = [copy.replace("a", "A").replace(" k", "\n k") for copy in copies]
    texts = [
        f"{generate_text(-n, n % 5 * 6)} {copy} {generate_text(n / 2, n % 3 * 6)}"
        for n, copy in enumerate(copies)
    ]

    counts = Counter(
        shingle for item in items for shingle in get_shingles(words_of(item), 5)
    )
    weights = {
        shingle: math.log1p(len(items) / count) for shingle, count in counts.items()
    }
    max_scores = {
        (n, n % 100): compute_max_similarity(text, items[n % 100], weights)
        for n, text in enumerate(texts)
    }
    expected = {pair for pair, similarity in max_scores.items() if similarity >= 0.8}

    docs_df = create_documents_df(
        spark, enumerate([*texts, f"{question} {generate_text('clean', 50)}"])
    )
    leaks_df = find_leaks(
        docs_df,
        create_benchmark_df(spark, enumerate(items)),
        LeakSearchConfig(shard_words=4_000),
    )
    actual = {
        (doc_id, item_id): similarity
        for doc_id, item_id, similarity in collect_sorted_rows(
            leaks_df, "doc_id", "item_id", "similarity"
        )
    }
    assert 100 < len(expected) < 200 and actual == {
        pair: pytest.approx(max_scores[pair]) for pair in actual
    }
    assert {pair for pair in expected if pair[0] >= 100} <= set(actual) <= expected
    assert len(actual) >= 0.97 * len(expected)


@pytest.mark.parametrize("in_the_middle", [True, False])
@pytest.mark.parametrize("n_words", [29, 50, 100])
def test_finds_all_copies_with_replaced_span_near_threshold(n_words, in_the_middle):
    actual, expected = get_actual_and_expected_scores(
        *generate_replaced_span_cases(n_words, in_the_middle), 0.8
    )
    assert len(expected) == 100 and actual == pytest.approx(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1])
def test_finds_reordered_and_repetitive_copies_across_batches(monkeypatch, threshold):
    monkeypatch.setattr(simhash, "_WINDOWS_AT_ONCE", 61)
    monkeypatch.setattr(simhash, "_PASSAGES_AT_ONCE", 2_000)
    rng = random.Random(0)
    items = [
        rng.choices("abcdefgh"[: 2 + n % 7], k=rng.randint(5, 50)) for n in range(150)
    ]
    offsets = (rng.randrange(len(item)) for item in items)
    texts = [
        (item[offset:] + item[:offset]) * rng.randint(1, 2)
        for item, offset in zip(items, offsets, strict=True)
    ]
    actual, expected = get_actual_and_expected_scores(
        [*map(" ".join, items)], [" ".join(text[2:]) for text in texts], threshold
    )
    assert expected and actual == pytest.approx(expected)


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    docs, items = (
        create_corpus_views(corpus_dir).sql(f"SELECT * FROM {name}").fetchall()
        for name in ("documents", "benchmark")
    )
    passages = [" ".join(words_of(text)) for _, text in items]
    texts = {doc_id: " ".join(words_of(text)) for doc_id, text, *_ in docs}
    expected = sorted(
        (doc_id, any(passage in text for passage in passages))
        for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, corpus_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_handles_nulls_duplicates_and_extreme_text_lengths(spark):
    item = generate_text("item", 30)
    long_item = generate_text("other", 400)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, long_item),
            (2, None),
            (3, ""),
            (4, "too few words"),
        ],
    )
    halves = " ".join(item.split()[:15]), " ".join(item.split()[15:])
    clean_rows = [
        (None, "too few words"),
        (1, None),
        (2, ""),
        (3, halves[0]),
        (3, halves[1]),
        (4, "same id, clean text"),
    ]
    contaminated_rows = [
        (None, item),
        (4, item),
        (4, item),
        (5, f"{generate_text('long', 100_000)} {item} {long_item}"),
    ]
    docs_df = create_documents_df(spark, clean_rows + contaminated_rows, clashing=True)

    marked_df = mark_contaminated(docs_df, benchmark_df)
    assert marked_df.count() == 10
    assert collect_sorted_rows(
        marked_df.where("contaminated"),
        "doc_id",
        "n_items",
        "item_id",
        "first_word",
        "n_words",
    ) == [
        (None, 1, 1, 0, 30),
        (4, 1, 1, 0, 30),
        (4, 1, 1, 0, 30),
        (5, 2, None, 100_030, 400),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and Counter(
        collect_sorted_rows(clean_df, "doc_id", "text")
    ) == Counter(clean_rows)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, generate_text(1, 50))]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )

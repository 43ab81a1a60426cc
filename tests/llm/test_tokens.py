"""Tests for the array kernels and shared helpers against pure Python reference implementations."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewise.llm import shingle_sets, tokens
from lanewise.llm.selection import bloom_might_contain
from lanewise.llm.text import collapse_whitespace, word_count
from tests.building import create_df
from tests.llm.corpus import get_shingles, words_of

TEXTS = st.lists(
    st.none() | st.text("aAb \n\t\x0b\0É\xa0😀", max_size=40), min_size=1, max_size=8
)
HYPOTHESIS_SETTINGS = settings(database=None, deadline=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = tokens.word_hashes(pa.array(["not this one", *texts], pa.string())[1:])
    words = [word for text in texts for word in words_of(text)]
    assert hashed.sizes().tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, hashed.values, strict=True)))
        == len(set(words))
        == len(set(hashed.values))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_intersections_match_python_sets(texts, size):
    hashed = shingle_sets.shingle_sets(pa.array(texts, pa.large_string()), size)
    expected_sets = [get_shingles(words_of(text), size) for text in texts]
    overlaps = shingle_sets.pairwise_intersection_sizes(
        [hashed.values[start:stop] for start, stop in pairwise(hashed.bounds)]
    )
    np.fill_diagonal(overlaps, hashed.sizes())
    assert overlaps.tolist() == [
        [len(set_a & set_b) for set_b in expected_sets] for set_a in expected_sets
    ]


def test_long_word_hashes_are_sensitive_to_single_byte_changes():
    words = [
        "x" * 10**6,
        "x" * 10**6 + "x",
        "x" * 500_000 + "y" + "x" * 499_999,
        "x" * 500_008 + "y" + "x" * 499_991,
    ]
    assert len(set(tokens.word_hashes(pa.array(words)).values)) == 4


def test_chunks_contain_each_text_once_without_splitting():
    texts = pa.array([None, "a" * tokens.CHUNK_BYTES * 3, *["b" * 1000] * 600, ""])
    chunks = [
        texts[chunk_slice].to_pylist()
        for chunk_slice in tokens.text_chunk_slices(texts)
    ]
    assert len(chunks) == 4 and sum(chunks, []) == texts.to_pylist()
    assert tokens.text_chunk_slices(texts[:0]) == []


def test_splits_words_only_on_ascii_whitespace(spark):
    texts = [
        None,
        "",
        " ",
        "\n",
        "a \t\r\n\x0b\x0cb",
        " a  b ",
        "a\xa0b\x1cc\u2003d\x85e",
    ]
    rows = (
        create_df(spark, "text string", zip(texts))
        .select(collapse_whitespace("text"), word_count("text"))
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (re.sub(r"[ \t-\r]+", " ", text or ""), len(words_of(text))) for text in texts
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = F.nullif("id", F.lit(0))
    probe_df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 50)
    assert 2_000 <= probe_df.where(bloom_might_contain(keys_df, key)).count() < 4_000
    for max_words in (2**20, 40, 1):
        assert (
            keys_df.where(
                bloom_might_contain(keys_df, key, max_words=max_words)
            ).count()
            == 2_000
        )
    assert probe_df.where(bloom_might_contain(keys_df.limit(0), key)).isEmpty()

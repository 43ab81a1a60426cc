"""Tests for the maximum-entropy model: exact counts, normalized probabilities and improved held-out scores."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import language_model, maxent, queries, statements
from lanewise.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from tests.building import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import create_corpus_views, create_documents_df, generate_text


def test_counts_match_sql_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    corpus_dir = f"{data_dir}/sf0.01"
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    views = create_corpus_views(corpus_dir)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    views.register(
        "training",
        pa.table({"doc_id": [row.doc_id for row in rows if not row.held_out]}),
    )
    unigram_stats = [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in rows
    ]
    assert_same_rows(unigram_stats, views.sql(statements.UNIGRAM_SCORES).fetchall())
    gains = [row.score - row.base_score for row in rows if row.held_out]
    assert sum(gain > 0 for gain in gains) > 0.9 * len(gains)


def test_distributed_training_learns_skip_gram_dependency(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_TRAINER", 1_000)
    rng = random.Random(0)
    lines = (
        f"if{pair_id} filler{rng.getrandbits(30)} then{pair_id}"
        for pair_id in iter(lambda: rng.randrange(8), None)
    )
    docs_df = create_documents_df(
        spark,
        [(doc_id, " ".join(next(lines) for _ in range(200))) for doc_id in range(300)],
    )
    model = train_language_model(docs_df, TrainingConfig(table_bits=14, steps=2))
    eval_df = create_documents_df(
        spark, [(0, "if1 unseen then1"), (1, "if1 unseen then2")]
    )
    (_, matched_score), (_, mismatched_score) = collect_sorted_rows(
        score_texts(eval_df, model), "doc_id", "score"
    )
    assert matched_score > mismatched_score + 1


def test_next_token_probabilities_sum_to_one():
    counts = {
        word: 1 + i % 7
        for i, word in enumerate(
            dict.fromkeys(generate_text("vocabulary", 900).split())
        )
    }
    vocabulary = maxent.tokenize(pa.array([" ".join(counts)]))
    frequencies = np.array([*counts.values(), 5.0])
    boundaries = maxent.compute_slot_boundaries(vocabulary.spellings, frequencies)
    slots = np.searchsorted(boundaries, vocabulary.spellings, "right")
    model = maxent.init_parameters(
        boundaries, np.bincount(slots, frequencies, maxent.FAN_OUT**2), 2**10
    )
    maxent.train_sgd(
        model,
        maxent.tokenize(pa.array([generate_text("vocabulary", 900)] * 20)),
        rate=0.5,
    )

    continuations = maxent.tokenize(
        pa.array([f"{generate_text('vocabulary', 3)} {word}" for word in [*counts, ""]])
    )
    gains = maxent.make_scorer(model)(continuations)[continuations.bounds[:-1] + 3]
    assert (
        gains.max() > 0.3
        and frequencies @ 10**gains / frequencies.sum() == pytest.approx(1, abs=1e-4)
    )


def test_rare_word_count_join_handles_nulls_and_duplicates(spark):
    train_df = create_documents_df(
        spark, [(1, "a A a b"), (1, "a A a b"), (None, "c"), (2, None)], clashing=True
    )
    model = train_language_model(
        train_df, TrainingConfig(steps=1, table_bits=8, max_common_words=4)
    )
    assert (model.n_tokens, model.n_words, len(model.common_words)) == (13, 4, 2)

    def approx_log_prob(*counts: int):
        return pytest.approx(sum(math.log10((count + 0.1) / 13.5) for count in counts))

    rows = [(None, "C"), (1, "a b zz"), (1, "a b zz"), (2, None), (3, "b " * 200_000)]
    scores_df = score_texts(create_documents_df(spark, rows, clashing=True), model)
    assert collect_sorted_rows(
        scores_df.selectExpr(
            "doc_id", "n_tokens", "n_known", "base_score", "score between -1e7 and 0"
        )
    ) == [
        (None, 2, 2, approx_log_prob(1, 4), True),
        (1, 4, 3, approx_log_prob(6, 2, 0, 4), True),
        (2, 1, 1, approx_log_prob(4), True),
        (3, 200_001, 200_001, approx_log_prob(*[2] * 200_000, 4), True),
    ]


def test_handles_empty_input(spark):
    model = train_language_model(
        create_documents_df(spark, []), TrainingConfig(steps=1, table_bits=8)
    )
    assert collect_sorted_rows(
        score_texts(create_documents_df(spark, [(1, "all unknown")]), model)
    ) == [(1, 3, 0, 0, 0)]
    assert score_texts(create_documents_df(spark, []), model).isEmpty()

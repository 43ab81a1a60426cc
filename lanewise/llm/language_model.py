"""Train and apply a hashed maximum-entropy language model. See :mod:`lanewise.llm.maxent` for the model itself.

The vocabulary is a table of exact word counts. Only words above a relative frequency threshold are broadcast, which
bounds the broadcast size. The remaining words are looked up with a join.

Weights are trained by iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010). In each step, every task runs
gradient descent on its partition from the same initial weights, and the updates are averaged in a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.llm import maxent, tokens
from lanewise.llm.maxent import FAN_OUT, Parameters
from lanewise.llm.tasks import map_batches
from lanewise.llm.text import doc_id, text_hash
from lanewise.session import get_parallelism

# Additive smoothing applied to the count of every word and of the single out-of-vocabulary token.
SMOOTHING = 0.1

# Approximate minimum tokens per training task, to amortize the cost of shuffling its weight updates.
TOKENS_PER_TRAINER = 2_500_000

_SHARD_ROWS = 256
_CHUNKS_PER_COUNT = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Language model training settings.

    Each of the ``epochs`` is one pass over all texts, split into ``steps`` rounds with updates averaged after each.
    Features are hashed into ``2 ** table_bits`` weight rows. At most ``max_common_words`` word counts are broadcast;
    this limit affects the query plan and slot assignment, but not the counts themselves.
    """

    epochs: int = 1
    steps: int = 4
    rate: float = 0.15
    table_bits: int = 18
    max_common_words: int = 2**22


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: common-word counts as arrays, rare-word counts as a DataFrame, and the learned parameters."""

    n_tokens: int
    n_words: int
    common_words: np.ndarray
    common_counts: np.ndarray
    rare_words: DataFrame
    parameters: Parameters


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on every token of every row, including duplicate rows. Empty input leaves all tokens out of vocabulary."""
    partial_counts = map_batches(
        docs.select("text"), _count_words, "word bigint, spelling bigint, count bigint"
    )
    aggregations = F.min("spelling").alias("spelling"), F.sum("count").alias("count")
    vocabulary = materialize_to_parquet(
        partial_counts.groupBy("word").agg(*aggregations)
    )
    n_tokens, n_words = vocabulary.agg(
        F.expr("coalesce(sum(count), 0)"), F.count("*")
    ).first()
    is_common = F.col("count") > n_tokens // config.max_common_words
    words, spellings, counts = (
        column.to_numpy() for column in vocabulary.where(is_common).toArrow().columns
    )

    slot_boundaries = maxent.compute_slot_boundaries(spellings, counts)
    parameters = maxent.init_parameters(
        slot_boundaries, _slot_masses(vocabulary, slot_boundaries), 2**config.table_bits
    )
    n_partitions = min(
        n_tokens // (config.steps * TOKENS_PER_TRAINER) + 1,
        get_parallelism(docs.sparkSession),
    )
    for epoch in range(config.epochs):
        for step in range(config.steps):
            step_docs = docs.where(
                F.pmod(F.xxhash64(doc_id(), F.lit(epoch)), config.steps) == step
            )
            _train_step(
                step_docs.select("text").coalesce(n_partitions), parameters, config.rate
            )
    return LanguageModel(
        n_tokens,
        n_words,
        words,
        counts,
        vocabulary.where(~is_common).drop("spelling"),
        parameters,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` for each document.

    ``score`` is the model's log10 probability of the full text, including the end-of-text token. ``base_score`` is the
    same under the smoothed unigram model. An empty text has only the end-of-text token. Rows are deduplicated by id and
    text, with nulls treated as equal.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.common_words, model.common_counts, *model.parameters)
    )
    partial_scores = map_batches(
        docs.select(doc_id().alias("doc_id"), text_hash().alias("text_hash"), "text"),
        partial(_compute_partial_scores, shared=broadcast_model),
        "doc_id bigint, text_hash bigint, word bigint, gain float,"
        " whole struct<n_tokens bigint, n_common bigint, log_counts double, gain double>",
    )
    is_rare = F.isnull("whole")
    is_known = F.isnull("whole") & F.isnotnull("count")
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    n_copies = F.count("whole")
    totals = (
        partial_scores.join(model.rare_words, "word", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("whole.n_tokens").alias("n_tokens"),
            (F.max("whole.n_common") + F.count_if(is_known) / n_copies)
            .cast("bigint")
            .alias("n_known"),
            (
                F.max("whole.log_counts")
                + F.sum(F.when(is_rare, log_count).otherwise(0)) / n_copies
            ).alias("log_counts"),
            (
                F.max("whole.gain")
                + F.sum(F.when(is_known, F.col("gain")).otherwise(0)) / n_copies
            ).alias("gain"),
        )
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        model.n_tokens + SMOOTHING * (model.n_words + 1)
    )
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(
        words: np.ndarray, spellings: np.ndarray, counts: np.ndarray | None = None
    ) -> list[np.ndarray]:
        codes, unique_words = pd.factorize(words)
        word_spellings = np.empty_like(unique_words)
        word_spellings[codes] = spellings
        return [
            unique_words,
            word_spellings,
            np.bincount(codes, counts).astype(np.int64),
        ]

    tokenized_chunks = (
        maxent.tokenize(chunk["text"]) for chunk in tokens.iter_text_chunks(batches)
    )
    for partial_counts in batched(
        (
            aggregate_counts(tokenized.words, tokenized.spellings)
            for tokenized in tokenized_chunks
        ),
        _CHUNKS_PER_COUNT,
    ):
        yield pa.record_batch(
            aggregate_counts(*np.concatenate(partial_counts, axis=1)),
            ["word", "spelling", "count"],
        )


def _slot_masses(vocabulary: DataFrame, slot_boundaries: np.ndarray) -> np.ndarray:
    bucketizer = Bucketizer(
        splits=[-math.inf, *slot_boundaries.tolist(), math.inf],
        inputCol="spelling",
        outputCol="slot",
    )
    masses = np.zeros(FAN_OUT**2)
    for slot, n_tokens, n_words in (
        bucketizer.transform(vocabulary)
        .groupBy("slot")
        .agg(F.sum("count"), F.count("*"))
        .collect()
    ):
        masses[int(slot)] = n_tokens + SMOOTHING * n_words
    return masses


def _train_step(texts: DataFrame, parameters: Parameters, rate: float) -> None:
    """Run one round of parameter mixing, applying the averaged per-task updates to ``parameters`` in place."""
    broadcast_parameters = texts.sparkSession.sparkContext.broadcast(tuple(parameters))
    schema = "first_row bigint, visits binary, changes binary"
    updates = map_batches(
        texts, partial(_descend, shared=broadcast_parameters, rate=rate), schema
    )
    for first_row, visits, deltas in map_batches(
        updates.repartition("first_row"), _average_updates, schema
    ).collect():
        visits, deltas = _deserialize_update(visits, deltas)
        parameters.visits[first_row : first_row + len(visits)] += visits
        parameters.weights[first_row : first_row + len(visits)] += deltas
    broadcast_parameters.destroy()


def _descend(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, rate: float
) -> Iterator[pa.RecordBatch]:
    initial_parameters = Parameters(*shared.value)
    local_parameters = maxent.cache_aligned_copy(initial_parameters)
    for chunk in tokens.iter_text_chunks(batches):
        maxent.train_sgd(local_parameters, maxent.tokenize(chunk["text"]), rate)
    visits = local_parameters.visits - initial_parameters.visits
    deltas = local_parameters.weights - initial_parameters.weights
    shards = (
        slice(first_row, first_row + _SHARD_ROWS)
        for first_row in range(0, len(visits), _SHARD_ROWS)
    )
    yield pa.RecordBatch.from_pylist(
        [
            _serialize_update(shard.start, visits[shard], deltas[shard])
            for shard in shards
        ]
    )


def _average_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the per-task deltas for each weight row, weighted by how often each task updated that row."""
    total_visits = defaultdict(int)
    weighted_sums = defaultdict(float)
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        visits, deltas = _deserialize_update(shard["visits"], shard["changes"])
        total_visits[shard["first_row"]] += visits
        weighted_sums[shard["first_row"]] += visits[:, None] * deltas
    for first_row, visits in total_visits.items():
        yield pa.RecordBatch.from_pylist(
            [
                _serialize_update(
                    first_row,
                    visits,
                    weighted_sums[first_row] / np.maximum(visits, 1)[:, None],
                )
            ]
        )


def _serialize_update(first_row: int, visits: np.ndarray, changes: np.ndarray) -> dict:
    return {
        "first_row": first_row,
        "visits": visits.tobytes(),
        "changes": changes.astype(np.float16).tobytes(),
    }


def _deserialize_update(visits: bytes, changes: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(visits, np.int64), np.frombuffer(changes, np.float16).reshape(
        -1, FAN_OUT
    )


def _compute_partial_scores(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Emit one summary row per document, with common-word totals in ``whole``, and one row per remaining token."""
    words, counts, *parameter_arrays = shared.value
    compute_context_gains = maxent.make_scorer(Parameters(*parameter_arrays))
    common_words = pd.Index(words)
    log_counts = np.append(np.log10(counts + SMOOTHING), 0)
    for chunk in tokens.iter_text_chunks(batches):
        tokenized = maxent.tokenize(chunk["text"])
        gains = compute_context_gains(tokenized)
        word_indices = common_words.get_indexer(tokenized.words)
        is_common = word_indices >= 0
        terms = {
            "n_common": is_common.astype(np.int64),
            "log_counts": log_counts[word_indices],
            "gain": gains * is_common,
        }
        sums = {
            name: np.add.reduceat(values, tokenized.bounds[:-1])
            for name, values in terms.items()
        }
        doc_totals = pa.record_batch(
            {"n_tokens": np.diff(tokenized.bounds), **sums}
        ).to_struct_array()

        rare_indices = np.flatnonzero(~is_common)
        doc_indices = np.concatenate(
            [
                np.arange(len(chunk)),
                np.searchsorted(tokenized.bounds, rare_indices, "right") - 1,
            ]
        )
        # Summary rows do not use the join result. Their synthetic join keys only spread them out to avoid skew.
        synthetic_keys = (
            chunk["text_hash"].to_numpy() + chunk["doc_id"].fill_null(0).to_numpy()
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "text_hash": chunk["text_hash"].take(doc_indices),
                "word": np.concatenate([synthetic_keys, tokenized.words[rare_indices]]),
                "gain": np.concatenate(
                    [np.zeros(len(chunk)), gains[rare_indices]], dtype=np.float32
                ),
                "whole": pa.concat_arrays(
                    [doc_totals, pa.nulls(len(rare_indices), doc_totals.type)]
                ),
            }
        )

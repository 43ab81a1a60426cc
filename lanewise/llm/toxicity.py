"""Toxicity scoring for texts preprocessed by :mod:`lanewise.llm.deobfuscation`.

There is no built-in word list. The features (``cues``) are words and word prefixes that occur far more often in texts
labelled toxic than in clean ones. The score comes from a logistic regression on feature densities. Its weights are
constrained to be non-negative, so benign words cannot offset toxic ones.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.llm import tokens
from lanewise.llm.deobfuscation import (
    deobfuscate_texts,
    make_deobfuscator,
    train_character_model,
)
from lanewise.llm.tasks import map_batches, release_memory, limit_arrow_batch_size
from lanewise.llm.tokens import RaggedArray
from lanewise.session import get_parallelism

TOXICITY_THRESHOLD = 0.7

# Limits on the labelled documents per class and the features used to fit the regression.
MAX_EXAMPLES = 10_000
MAX_FEATURES = 4_096

# Byte lengths of the word prefixes used as candidate features. Prefixes generalise across inflected forms.
STEM_BYTES = (4, 5, 6, 7)

# A feature's minimum number of toxic examples, and its minimum ratio of toxic to clean relative document frequency.
MIN_CUE_TEXTS, MIN_CUE_RATIO = 3, 5

# Densities are per this many words. It is also added to each text's length as smoothing, to bound one word's influence.
DENSITY_WORDS = 100

_LASSO, _RIDGE, _FIT_STEPS = 0.05, 0.01, 1_500
_CHUNKS_PER_COUNT = 8


class ToxicityModel(NamedTuple):
    """A character model for deobfuscation and a logistic regression on hashed features."""

    character_costs: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train the character model on all documents, and the classifier on those in ``labels`` (``doc_id``, ``toxic``).

    Labels other than 0 and 1 and labels without a document are ignored. An id with both labels is treated as toxic, and
    an id with several texts uses the first in sort order. With no training examples, no text scores above 0.5.
    """
    character_costs = train_character_model(docs)
    examples = deobfuscate_texts(
        _select_training_examples(docs, labels, max_examples), character_costs
    )
    examples = materialize_to_parquet(
        examples.selectExpr("doc_id", "toxic", "restored as text")
    )
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    features = _select_features(examples, n_toxic, n_clean, max_features)
    schema = "doc_id bigint, toxic boolean, cues array<int>, densities array<float>"
    feature_vectors = map_batches(
        examples, partial(_featurize_batches, cues=features), schema
    )
    weights, intercept = _fit_logistic_regression(
        feature_vectors.toArrow().sort_by("doc_id"), len(features)
    )
    return ToxicityModel(
        character_costs, features[weights > 0], weights[weights > 0], intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1. It depends only on the text, and is lowest for null or empty text."""
    return docs.withColumn("score", _build_score_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep only the rows that score below ``threshold``."""
    return docs.where(_build_score_column(docs.sparkSession, model) < threshold)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        character_costs, features, weights, intercept = broadcast_model.value
        deobfuscate = make_deobfuscator(character_costs)
        vocabulary = pd.Index(features)
        for texts in batches:
            logits = np.full(len(texts), intercept)
            for chunk_slice in tokens.text_chunk_slices(texts):
                text_idx, feature_idx, density = _feature_densities(
                    deobfuscate(texts[chunk_slice]), vocabulary
                )
                np.add.at(logits[chunk_slice], text_idx, weights[feature_idx] * density)
            yield pa.array(_sigmoid(logits))
        release_memory()

    limit_arrow_batch_size(spark)
    return toxicity(F.lower("text"))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    label = F.col("toxic").cast("int")
    doc_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label == 1).alias("toxic"))
    )
    doc_labels = materialize_to_parquet(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    toxic, clean = (
        doc_labels.where(cond).orderBy(F.xxhash64("doc_id")).limit(max_examples)
        for cond in ("toxic", "not toxic")
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    examples = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return examples.repartition(
        min(get_parallelism(docs.sparkSession), max_examples // 100 + 1), "doc_id"
    )


def _extract_terms(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's hashed words and word prefixes, and its word count. Here a word is a run of letters."""
    words = tokens.split_words(
        texts,
        ((texts.values >= ord("a")) & (texts.values <= ord("z")))
        | (texts.values >= 128),
    )
    stem_bytes = np.array([0, *STEM_BYTES], np.uint64)
    terms_per_word = (
        np.searchsorted(STEM_BYTES, np.arange(9), "right")[np.minimum(words.lengths, 8)]
        + 1
    )
    word_idx, stem_idx = tokens.ragged_indices(terms_per_word)
    terms = words.first_bytes()[word_idx] & (256**stem_bytes - 1)[stem_idx]
    bounds = tokens.sizes_to_offsets(terms_per_word)
    terms[bounds[:-1]] = words.hashes().values
    return RaggedArray(terms.view(np.int64), bounds[words.bounds]), np.diff(
        words.bounds
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def get_labelled_terms(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        terms = tokens.unique_per_list(
            _extract_terms(tokens.text_bytes(chunk["text"]))[0]
        )
        return terms.values, np.repeat(
            chunk["toxic"].to_numpy(zero_copy_only=False), terms.sizes()
        )

    for chunk_group in batched(
        map(get_labelled_terms, tokens.iter_text_chunks(batches)), _CHUNKS_PER_COUNT
    ):
        terms, is_toxic = map(np.concatenate, zip(*chunk_group, strict=True))
        codes, unique_terms = pd.factorize(terms)
        counts = (
            np.bincount(codes[mask], minlength=len(unique_terms))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch([unique_terms, *counts], ["term", "toxic", "clean"])


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> np.ndarray:
    partial_counts = map_batches(
        examples, _count_terms, "term bigint, toxic bigint, clean bigint"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    ratio = (F.col("toxic") / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1))
    candidates = term_counts.where(
        (F.col("toxic") >= MIN_CUE_TEXTS) & (ratio >= MIN_CUE_RATIO)
    )
    top_terms = (
        candidates.orderBy(F.desc(F.col("toxic") * F.log(ratio)), "term")
        .select("term")
        .take(max_features)
    )
    return np.array([row.term for row in top_terms], np.int64)


def _feature_densities(
    texts: RaggedArray, cues: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature index and density for every feature present in a text."""
    terms, n_words = _extract_terms(texts)
    positions = cues.get_indexer(terms.values)
    matches = np.flatnonzero(positions >= 0)
    pairs = (np.searchsorted(terms.bounds, matches, "right") - 1) * len(
        cues
    ) + positions[matches]
    pairs, counts = np.unique(pairs, return_counts=True)
    text_idx, feature_idx = np.divmod(pairs, len(cues))
    return (
        text_idx,
        feature_idx,
        counts * DENSITY_WORDS / (n_words[text_idx] + DENSITY_WORDS),
    )


def _featurize_batches(
    batches: Iterable[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    vocabulary = pd.Index(cues)
    for chunk in tokens.iter_text_chunks(batches):
        text_idx, feature_idx, density = _feature_densities(
            tokens.text_bytes(chunk["text"]), vocabulary
        )
        bounds = np.searchsorted(text_idx, np.arange(len(chunk) + 1)).astype(np.int32)
        lists = (
            pa.ListArray.from_arrays(bounds, array)
            for array in (feature_idx.astype("i4"), density.astype("f4"))
        )
        yield pa.record_batch(
            [chunk["doc_id"], chunk["toxic"], *lists],
            ["doc_id", "toxic", "cues", "densities"],
        )


def _fit_logistic_regression(
    examples: pa.Table, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights by accelerated projected gradient descent."""
    labels = examples["toxic"].to_numpy()
    feature_lists = examples["cues"].combine_chunks()
    # Model the intercept as an extra constant feature whose weight may be negative.
    rows = np.concatenate(
        [feature_lists.value_parent_indices().to_numpy(), np.arange(len(labels))]
    )
    cols = np.concatenate(
        [feature_lists.flatten().to_numpy(), np.full(len(labels), n_features)]
    )
    density = np.concatenate(
        [
            examples["densities"].combine_chunks().flatten().to_numpy(),
            np.ones(len(labels)),
        ]
    )
    is_feature = np.arange(n_features + 1) < n_features

    curvature = (
        np.bincount(cols, density * np.bincount(rows, density)[rows], n_features + 1)
        / 4
        + _RIDGE
    )
    weights = lookahead = np.zeros(n_features + 1)
    for step in range(_FIT_STEPS):
        errors = (
            _sigmoid(np.bincount(rows, density * lookahead[cols], len(labels))) - labels
        )
        gradient = (
            np.bincount(cols, density * errors[rows], n_features + 1)
            + _RIDGE * lookahead
            + _LASSO * is_feature
        )
        prev_weights = weights
        weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_feature, 0, -np.inf)
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

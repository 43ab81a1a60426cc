"""Detect benchmark contamination in a corpus.

A SimHash is computed for every shingle-length sliding window of words in each document. A multi-index search returns
the indexed benchmark windows within a Hamming radius, and every passage around a candidate match is then verified
exactly against the benchmark item. :mod:`lanewise.llm.simhash` implements these steps. They do not shuffle corpus
text: the benchmark is broadcast in bounded-size shards, and the corpus is scanned once per shard.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.llm import tokens
from lanewise.llm.selection import (
    document_key,
    pack_with_document_key,
    bloom_might_contain,
    with_row_ids,
)
from lanewise.llm.simhash import BenchmarkIndex
from lanewise.llm.tasks import map_batches
from lanewise.llm.text import WORD_PATTERN, ascii_lower, doc_id, text_hash, word_count

LEAK_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and search settings for benchmark leak detection.

    A passage with the same length as a benchmark item is a leak if it contains at least ``threshold`` of the total
    weight of the item's distinct shingles (``shingle_words`` words each). Shingles are IDF-weighted so that
    boilerplate shared across items does not trigger a match.

    Every passage with a window within Hamming distance ``radius`` of one of the item's highest-weight windows is
    verified. A passage that meets the threshold contains one of those verbatim, so there are no false negatives at any
    radius. ``shard_words`` is the approximate shard size in words; it bounds task memory without affecting the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    shard_words: int = 500_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best-matching passage for each document and leaked benchmark item, with schema ``LEAK_SCHEMA``.

    ``benchmark`` has columns ``item_id`` and ``text``. ``first_word`` is zero-based, and matching ignores ASCII case.
    Items that are null or shorter than a shingle never match. Duplicate items and documents count once, and a null id
    is treated as a regular id.
    """
    spark = docs.sparkSession
    items = _build_idf_weighted_items(benchmark, search.shingle_words)
    n_shards = items.agg(F.ceil(F.sum("n_words") / search.shard_words)).first()[0] or 0
    texts = docs.select(
        doc_id().alias("doc_id"), text_hash().alias("text_hash"), "text"
    )
    leaks = spark.createDataFrame([], LEAK_SCHEMA).limit(0)
    for shard_id in range(n_shards):
        shard = (
            items.where(F.pmod(F.xxhash64("row_id"), n_shards) == shard_id)
            .toArrow()
            .combine_chunks()
        )
        if len(shard):
            broadcast_shard = spark.sparkContext.broadcast(shard.to_batches()[0])
            scan = partial(_scan, shared=broadcast_shard, search=search)
            leaks = leaks.union(
                materialize_to_parquet(map_batches(texts, scan, LEAK_SCHEMA))
            )
            broadcast_shard.destroy()
    return leaks.distinct()


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` (leaked item count) and the best match for each input row."""
    best_match = F.min(
        F.struct(-F.col("similarity"), "item_id", "first_word", "n_words", "similarity")
    )
    leaks = find_leaks(docs, benchmark, search).groupBy(document_key())
    leaks = leaks.agg(F.count("*").alias("n_items"), best_match.alias("closest"))
    return skew_join(
        pack_with_document_key(docs).select("key"), leaks, "key", "left"
    ).selectExpr(
        "key.doc_id",
        "n_items is not null as contaminated",
        "coalesce(n_items, 0) as n_items",
        *(
            f"closest.{name}"
            for name in ("item_id", "first_word", "n_words", "similarity")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows that leak any benchmark item."""
    leaks = find_leaks(docs, benchmark, search)
    is_candidate = bloom_might_contain(leaks, doc_id())
    false_positives = skew_join(
        pack_with_document_key(docs.where(is_candidate)),
        leaks.select(document_key()),
        "key",
        "left_anti",
    )
    return docs.where(~is_candidate).union(false_positives.select("doc.*"))


def _build_idf_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct benchmark items that have at least one shingle, with an IDF weight per shingle."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), "text", word_count("text").alias("n_words")
    )
    items = with_row_ids(items.where(F.col("n_words") >= shingle_words).distinct())
    starts = F.sequence(F.lit(1), F.size("words") - shingle_words + 1)
    shingles = F.transform(
        starts, lambda start: F.xxhash64(F.slice("words", start, shingle_words))
    )
    item_shingles = items.select(
        "row_id",
        F.regexp_extract_all(ascii_lower("text"), F.lit(WORD_PATTERN), 0).alias(
            "words"
        ),
    ).select("row_id", F.posexplode(shingles).alias("place", "shingle"))
    weights = item_shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count_distinct("row_id")).alias("weight")
    )
    ordered_weights = F.expr(
        "sort_array(collect_list(struct(place, weight))).weight as weights"
    )
    return materialize_to_parquet(
        items.join(
            skew_join(item_shingles, weights, "shingle")
            .groupBy("row_id")
            .agg(ordered_weights),
            "row_id",
        )
    )


def _scan(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, search: LeakSearchConfig
) -> Iterator[pa.RecordBatch]:
    items = shared.value
    word_hashes = tokens.word_hashes(items["text"])
    weights = pc.list_flatten(items["weights"]).to_numpy()
    index = BenchmarkIndex(
        word_hashes, weights, search.shingle_words, search.threshold, search.radius
    )
    for chunk in tokens.iter_text_chunks(batches):
        doc_indices, item_indices, *passage_columns = index.find(
            tokens.word_hashes(chunk["text"])
        )
        if len(doc_indices):
            columns = [
                chunk["doc_id"].take(doc_indices),
                chunk["text_hash"].take(doc_indices),
                items["item_id"].take(item_indices),
                *passage_columns,
            ]
            yield pa.record_batch(
                columns,
                [
                    "doc_id",
                    "text_hash",
                    "item_id",
                    "first_word",
                    "n_words",
                    "similarity",
                ],
            )

"""Exact deduplication in stages: compare text length, then prefix hash, then full digest.

Each stage processes only the documents that still share a group after the previous one. The first two use just three
numbers per document. Only the remaining candidates are re-read and hashed in full, and no other text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.functions import ColumnOrName
from lanewise.llm.selection import (
    bloom_might_contain,
    with_first_of_group,
    with_row_ids,
)
from lanewise.llm.text import doc_id, collapse_whitespace

PREFIX_CHARS = 128


def mark_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[ColumnOrName] = (),
    *,
    prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns for each input row.

    Texts are compared after collapsing whitespace runs to a single space, and null text is treated as empty. Exactly
    one row is kept per duplicate group, even if entire rows are duplicated: the one with the smallest id, nulls last.
    """
    marked = _mark_duplicates(docs, ["doc_id", *carry], prefix_chars)
    passthrough_columns = (
        marked["doc"][name].alias(name)
        for name in marked.schema["doc"].dataType.names[1:]
    )
    return marked.select(
        "doc.doc_id", "keep_id", "group_size", "kept", *passthrough_columns
    )


def drop_exact_duplicates(
    docs: DataFrame, *, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate documents, returning the rows that :func:`mark_exact_duplicates` flags as ``kept``."""
    return _mark_duplicates(docs, ["*"], prefix_chars).where("kept").select("doc.*")


def find_duplicate_candidates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the ``doc_id`` of each row whose text length and prefix hash match those of another row."""
    texts = docs.select(
        doc_id().alias("doc_id"), collapse_whitespace("text").alias("text")
    )
    prefix_hash = F.xxhash64(F.substring("text", 1, prefix_chars))
    candidates = materialize_to_parquet(
        texts.select(
            "doc_id",
            F.octet_length("text").alias("length"),
            prefix_hash.alias("prefix"),
        )
    )
    for join_keys in (["length"], ["length", "prefix"]):
        duplicate_keys = candidates.groupBy(*join_keys).count().where("count > 1")
        candidates = materialize_to_parquet(
            skew_join(candidates, duplicate_keys, join_keys, "left_semi")
        )
    return candidates.select("doc_id")


def _mark_duplicates(
    docs: DataFrame, columns: Sequence[ColumnOrName], prefix_chars: int
) -> DataFrame:
    is_candidate = bloom_might_contain(
        find_duplicate_candidates(docs, prefix_chars), doc_id()
    )
    doc = F.struct(*columns).alias("doc")
    digest = F.unhex(F.sha2(collapse_whitespace("text"), 256))
    hashed_candidates = with_row_ids(
        docs.where(is_candidate).select(
            doc, doc_id().alias("doc_id"), digest.alias("digest")
        )
    )
    marked_candidates = with_first_of_group(
        hashed_candidates, "digest", "doc_id"
    ).selectExpr(
        "doc", "first.doc_id as keep_id", "group_size", "row_id = first.row_id as kept"
    )
    return marked_candidates.union(
        docs.where(~is_candidate).select(doc, doc_id(), F.lit(1), F.lit(True))
    )

"""Helpers for selecting rows from a corpus without shuffling all of its text."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.llm.text import doc_id, text_hash

# Bloom filter sizing: one 64-bit word per KEYS_PER_WORD keys, capped at 8 MiB.
KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 2**20


def bloom_might_contain(
    df: DataFrame, key: Column, *, max_words: int = MAX_FILTER_WORDS
) -> Column:
    """Return a predicate, usable on any DataFrame, that tests whether ``key`` might occur in ``df``.

    The Bloom filter has no false negatives. Its size is bounded, so the false positive rate rises as it fills. Null is
    treated as a regular key. ``df`` is read more than once.
    """
    n_keys = df.count()
    if not 0 < n_keys <= 64 * max_words:
        return F.lit(n_keys > 0)
    n_words = min(n_keys // KEYS_PER_WORD + 1, max_words)
    key_hash = F.xxhash64(key)
    word_index = (F.shiftrightunsigned(key_hash, 18) % n_words).cast("int")
    one = F.lit(1).cast("bigint")
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (
            F.call_function("shiftleft", one, _extract_six_bits(key_hash, offset))
            for offset in (0, 6, 12)
        ),
    )
    empty_filter = df.sparkSession.range(0, n_words, numPartitions=1).selectExpr(
        "int(id) as word", "0L as bits"
    )
    populated_filter = (
        empty_filter.union(df.select(word_index, bitmask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitset = (
        populated_filter.coalesce(1)
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits"))
        .scalar()
    )
    return F.get(bitset, word_index).bitwiseAND(bitmask).eqNullSafe(bitmask)


def _extract_six_bits(value: Column, offset: int) -> Column:
    return F.shiftright(value, offset).bitwiseAND(63).cast("int")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` to each row. The result is materialized so task retries cannot change the ids."""
    return materialize_to_parquet(
        df.withColumn("row_id", F.monotonically_increasing_id())
    )


def with_first_of_group(
    df: DataFrame, group_col: str, order_col: str, *extra_cols: str
) -> DataFrame:
    """Add ``group_size`` and a ``first`` struct of ``order_col``, ``row_id`` and ``extra_cols`` from the first row.

    Rows in each group are ordered by ``order_col`` ascending with nulls last; ``row_id`` breaks ties.
    """
    first_row = F.min(
        F.struct(
            F.isnull(order_col).alias("is_unnamed"), order_col, "row_id", *extra_cols
        )
    )
    return skew_join(
        df,
        df.groupBy(group_col).agg(
            first_row.alias("first"), F.count("*").alias("group_size")
        ),
        group_col,
    )


def pack_with_document_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``doc`` struct, alongside a join ``key`` that matches :func:`document_key`."""
    key = F.struct(doc_id().alias("doc_id"), text_hash().alias("text_hash"))
    return docs.select(key.alias("key"), F.struct("*").alias("doc"))


def document_key() -> Column:
    """Return the ``key`` that joins a result row to its document. Using a struct makes the id comparison null-safe."""
    return F.struct("doc_id", "text_hash").alias("key")

"""Near-duplicate detection using a Chosen Path similarity join on sets of word shingles.

Documents with identical sets are collapsed before the join. The trees in :mod:`lanewise.llm.chosen_path` bucket similar
sets into leaves, and every pair in a leaf is either compared on its full sets or already known to be connected. Pairs
are never materialized: each task compares a *tile* of bounded size and returns only its spanning edges.

A leaf too large for one tile typically holds many near duplicates. It is hash-partitioned into blocks twice, with
different seeds, which connects most of it in linear time. Only the outliers (*strays*, the members outside the largest
component) are then compared with every block. If there are too many outliers, :mod:`lanewise.llm.prefix_filter` first
narrows the leaf to candidate groups that can still contain a match.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.graphs import connected_components
from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.llm import chosen_path, prefix_filter, shingle_sets
from lanewise.llm.selection import (
    document_key,
    pack_with_document_key,
    bloom_might_contain,
    with_first_of_group,
    with_row_ids,
)
from lanewise.llm.tasks import Batches, map_batches
from lanewise.llm.text import doc_id, text_hash


@dataclass(frozen=True)
class SimilarityJoin:
    """Match criteria and tuning parameters for the similarity join.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words`` consecutive words is at least
    ``threshold``. ``recall`` is the probability of finding a worst-case match: one exactly at the threshold, in the
    deepest leaf. A node with at most ``leaf_size`` sets is not split further. A block holds at most roughly
    ``block_sets`` sets or ``block_shingles`` shingles, which bounds task memory without affecting the result. A leaf
    with more than ``max_stray_blocks`` blocks of outliers is prefix-filtered on its rare shingles, which saves
    comparisons without losing matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    leaf_size: int = 256
    block_sets: int = 1024
    block_shingles: int = 2**20
    max_stray_blocks: int = 8

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1
        ):
            raise ValueError(f"impossible settings: {self}")

    def exact_threshold(self) -> Fraction:
        """Return the threshold as a fraction, so pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6)


def mark_near_duplicates(
    docs: DataFrame, config: SimilarityJoin = SimilarityJoin()
) -> DataFrame:
    """Assign each input row to a component of near duplicates and flag the row to keep.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``group_size`` and ``text_hash`` for each input row.
    ``component_id`` is the smallest id in the connected component, with nulls last. Exactly one row per component is
    kept, even if the input has duplicate rows. Word comparison ignores ASCII case. A text shorter than one shingle
    counts as a single shingle, and a text with no words matches nothing.
    """
    texts = docs.select(
        doc_id().alias("doc_id"), text_hash().alias("text_hash"), "text"
    )
    compute_signatures = partial(shingle_sets.sign, shingle_words=config.shingle_words)
    signatures = with_row_ids(
        map_batches(texts, compute_signatures, shingle_sets.SIGNATURE_SCHEMA)
    )
    representative = F.min(
        F.struct(
            F.col("row_id").alias("set_id"),
            "doc_id",
            "n_shingles",
            "sketch",
            "signature",
        )
    )
    sets = (
        signatures.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(representative.alias("example"))
    )
    sets = materialize_to_parquet(sets.select("set_digest", "example.*"))

    # Group sets that share no leaf by digest. Each row with an empty set forms its own group.
    group_key = "struct(if(n_shingles = 0, row_id, node), if(node is null, set_digest, null)) as group"
    grouped = skew_join(
        signatures, _find_components(docs, sets, config), "set_digest", "left"
    )
    grouped = grouped.selectExpr(
        "doc_id", "text_hash", "n_shingles", "row_id", group_key
    )
    return with_first_of_group(
        materialize_to_parquet(grouped), "group", "doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id as component_id",
        "row_id = first.row_id as kept",
        "group_size",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityJoin = SimilarityJoin()
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` flags as kept."""
    duplicates = mark_near_duplicates(docs, config).where("group_size > 1")
    keep_flags = materialize_to_parquet(
        duplicates.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"))
    )
    is_candidate = bloom_might_contain(keep_flags, doc_id())
    flagged = skew_join(
        pack_with_document_key(docs.where(is_candidate)),
        keep_flags.select(document_key(), "kept"),
        "key",
        "left",
    )
    retained = materialize_to_parquet(flagged.where("kept is not false"))
    deduplicated = (
        retained.where("kept").groupBy("key").agg(F.first("doc").alias("doc"))
    )
    return (
        docs.where(~is_candidate)
        .union(retained.where("kept is null").select("doc.*"))
        .union(deduplicated.select("doc.*"))
    )


def _find_components(
    docs: DataFrame, sets: DataFrame, config: SimilarityJoin
) -> DataFrame:
    """Map each ``set_digest`` that shares a leaf with another set to its component's representative ``node``."""
    leaves = chosen_path.assign_leaves(
        sets, config.threshold, config.recall, config.leaf_size
    )
    members = skew_join(leaves, sets.drop("signature", "sketch"), "set_id").withColumn(
        "node", F.col("set_id")
    )
    members = _with_block_count(members, config)

    replicated = members.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    tiles = replicated.withColumn(
        "tile", F.xxhash64("leaf", "deal", _block_id("blocks", "deal"))
    )
    members = _merge_components(
        members, _find_similarity_edges(docs, members, tiles, config)
    )

    unresolved = _find_unresolved_leaves(members.where("blocks > 1"), config)
    needs_prefix_filter = F.col("stray_blocks") > config.max_stray_blocks
    if not unresolved.where(needs_prefix_filter).isEmpty():
        star_groups = _build_star_groups(
            docs, unresolved.where(needs_prefix_filter), config
        )
        # Star groups replace the prefix-filtered leaves. Setting blocks to 1 excludes a leaf from further comparison.
        pending = (
            df.select(members.columns)
            for df in (unresolved.where(~needs_prefix_filter), star_groups)
        )
        members = reduce(
            DataFrame.union, pending, members.withColumn("blocks", F.lit(1))
        )
        members = _merge_components(
            members,
            _find_similarity_edges(
                docs, star_groups, _build_hub_tiles(star_groups), config
            ),
        )
        unresolved = _find_unresolved_leaves(members.where("blocks > 1"), config)
    if not unresolved.isEmpty():
        members = _merge_components(
            members,
            _find_similarity_edges(docs, unresolved, _stray_tiles(unresolved), config),
        )
    return members.select("set_digest", "node").distinct()


def _with_block_count(members: DataFrame, config: SimilarityJoin) -> DataFrame:
    """Add a ``blocks`` column with the number of blocks in each member's leaf."""
    members = materialize_to_parquet(members)
    return materialize_to_parquet(
        skew_join(
            members,
            members.groupBy("leaf").agg(_block_count(config).alias("blocks")),
            "leaf",
        )
    )


def _block_count(config: SimilarityJoin) -> Column:
    """Return an aggregate expression for the number of blocks a group of sets needs."""
    fractional_blocks = F.greatest(
        F.count("*") / config.block_sets, F.sum("n_shingles") / config.block_shingles
    )
    return F.ceil(fractional_blocks).cast("int")


def _block_id(block_count_col: str, *seed: str) -> Column:
    return F.pmod(F.xxhash64("set_id", *seed), block_count_col).cast("int")


def _find_unresolved_leaves(members: DataFrame, config: SimilarityJoin) -> DataFrame:
    """Return the members of leaves with multiple components, flagging those outside the largest as ``is_stray``."""
    largest_components = (
        members.groupBy("leaf", "node")
        .count()
        .groupBy("leaf")
        .agg(F.expr("max(struct(count, node)).node as bulk"))
    )
    members = skew_join(members, largest_components, "leaf").withColumn(
        "is_stray", F.expr("node != bulk")
    )
    outlier_block_counts = (
        members.where("is_stray")
        .groupBy("leaf")
        .agg(_block_count(config).alias("stray_blocks"))
    )
    return materialize_to_parquet(skew_join(members, outlier_block_counts, "leaf"))


def _stray_tiles(members: DataFrame) -> DataFrame:
    """Build one tile for each (outlier block, member block) pair within a leaf."""

    def explode_block_ids(block_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))

    outliers = members.where("is_stray").select(
        "*",
        _block_id("stray_blocks").alias("row"),
        explode_block_ids("blocks").alias("column"),
    )
    candidates = members.select(
        "*",
        explode_block_ids("stray_blocks").alias("row"),
        _block_id("blocks").alias("column"),
    )
    return outliers.union(candidates).withColumn(
        "tile", F.xxhash64("leaf", "row", "column")
    )


def _build_star_groups(
    docs: DataFrame, members: DataFrame, config: SimilarityJoin
) -> DataFrame:
    """Build new leaves, each centered on a ``hub``, that cover all matches between members not yet connected."""
    sets = materialize_to_parquet(
        members.select(
            "set_id", "set_digest", "doc_id", "n_shingles", "node"
        ).distinct()
    )
    full_sets = sets.join(
        _load_shingle_sets(
            docs, sets, shingle_sets.list_shingles, "array<bigint>", config
        ),
        "set_digest",
    )
    star_groups = skew_join(
        prefix_filter.build_star_groups(
            materialize_to_parquet(full_sets), config.exact_threshold()
        ),
        sets,
        "set_id",
    )
    # Use negative leaf ids to avoid collisions: tree leaves are also keyed by set ids, which are never negative.
    return _with_block_count(star_groups.withColumn("leaf", -1 - F.col("hub")), config)


def _build_hub_tiles(star_groups: DataFrame) -> DataFrame:
    """Build one tile per block of a star group, pairing the block with the group's hub."""
    return _stray_tiles(
        star_groups.withColumns(
            {"is_stray": F.expr("set_id = hub"), "stray_blocks": F.lit(1)}
        )
    )


def _load_shingle_sets(
    docs: DataFrame,
    members: DataFrame,
    shingle_fn: Callable[..., Batches],
    shingles_type: str,
    config: SimilarityJoin,
) -> DataFrame:
    """Re-read the members' texts to compute the ``shingles`` for each ``set_digest``."""
    texts = docs.where(bloom_might_contain(members, doc_id()))
    schema = f"set_digest binary, shingles {shingles_type}"
    full_sets = map_batches(
        texts.select("text"),
        partial(shingle_fn, shingle_words=config.shingle_words),
        schema,
    )
    # Hint a sort-merge join so the full sets are not broadcast based on a size estimated from compressed text.
    return full_sets.dropDuplicates(["set_digest"]).hint("merge")


def _find_similarity_edges(
    docs: DataFrame, members: DataFrame, tiles: DataFrame, config: SimilarityJoin
) -> DataFrame:
    """Compare the members' full sets within each tile and return edges that connect the matches."""
    full_sets = _load_shingle_sets(
        docs, members, shingle_sets.spell_out, "binary", config
    )
    tile_sets = (
        tiles.select("tile", "node", "set_digest")
        .join(full_sets, "set_digest")
        .drop("set_digest")
    )
    link_tiles = partial(shingle_sets.link_tiles, threshold=config.exact_threshold())
    sorted_tiles = tile_sets.repartition("tile").sortWithinPartitions("tile")
    return materialize_to_parquet(
        map_batches(sorted_tiles, link_tiles, "src bigint, dst bigint")
    )


def _merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``node`` to members connected by ``edges``."""
    if edges.isEmpty():
        return members
    merged = skew_join(members, connected_components(edges), "node", "left")
    return materialize_to_parquet(
        merged.withColumn("node", F.coalesce("component", "node")).drop("component")
    )

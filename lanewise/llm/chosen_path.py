"""Chosen Path trees for grouping similar sets into leaves (Christiani, Pagh and Sivertsen, ICDE 2018).

Each node samples ``1 / threshold`` MinHash signature positions on average and, for each one, partitions its members
into child nodes by their token at that position. Two sets at the similarity threshold therefore share one node per
level on average, while less similar sets quickly diverge. A node becomes a leaf once it is small, or its members are so
similar that branching would duplicate it rather than split it.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.llm.selection import bloom_might_contain
from lanewise.llm.shingle_sets import SIGNATURE_TOKENS

# Number of tree levels expanded between shuffles.
LEVELS_PER_PASS = 4

# Leaf depth assumed when choosing the initial number of trees. More trees are added if any leaf is deeper.
PLANNED_DEPTH = 12


def trees_needed(threshold: float, recall: float, depth: int) -> int:
    """Return the tree count for a pair at the threshold to share a node at ``depth`` with probability ``recall``."""
    # All trees use the same signatures, so average the probability over the pair's number of matching tokens.
    n = SIGNATURE_TOKENS
    match_pmf = np.array(
        [
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n + 1)
        ]
    )
    match_rate = np.arange(n + 1) / n
    n_branches, extra_branch_prob = divmod(1 / threshold, 1)
    miss_prob = np.zeros(n + 1)
    for _ in range(depth):
        branch_miss_prob = 1 - match_rate * (1 - miss_prob)
        miss_prob = branch_miss_prob**n_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
        )
    if match_pmf[miss_prob >= 1].sum() >= 1 - recall:
        raise ValueError(
            f"no number of trees reaches a recall of {recall} at a threshold of {threshold}"
        )
    n_trees = 1
    while match_pmf @ miss_prob**n_trees > 1 - recall:
        n_trees += 1
    return n_trees


def assign_leaves(
    sets: DataFrame, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Return ``leaf`` and ``set_id`` for all non-singleton leaves, given sets with a ``signature`` and a ``sketch``.

    A leaf is identified by its minimum ``set_id``. This merges the many near-identical leaves produced by different
    trees, so their sets are compared only once.
    """
    leaf_dfs, n_built, depth = [], 0, PLANNED_DEPTH
    while (n_required := trees_needed(threshold, recall, depth)) > n_built:
        roots = F.explode(
            F.sequence(F.lit(n_built).cast("bigint"), F.lit(n_required - 1))
        )
        members = sets.select("set_id", "signature", "sketch", roots.alias("node"))
        level = 0
        while members is not None:
            leaf_members, pending = _descend(members, threshold, leaf_size)
            leaf_dfs.append(leaf_members)
            level += LEVELS_PER_PASS
            members = None if pending is None else skew_join(pending, sets, "set_id")
        n_built, depth = n_required, max(depth, level)
    return reduce(DataFrame.union, leaf_dfs).distinct()


def _descend(
    members: DataFrame, threshold: float, leaf_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Expand the trees by one pass and return the leaf members and the members of nodes left to split, if any."""
    for _ in range(LEVELS_PER_PASS):
        members = _branch_nodes(members, threshold)
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"), F.min("set_id").alias("leaf")
    )
    nodes = materialize_to_parquet(nodes.where("size > 1"))
    candidates = members.select("node", "set_id", "sketch").where(
        bloom_might_contain(nodes, F.col("node"))
    )
    assigned = materialize_to_parquet(skew_join(candidates, nodes, "node"))

    # At a mean pairwise similarity of threshold**2, each member's similarity to the common core is about the threshold.
    large = (
        assigned.where(F.col("size") > leaf_size)
        .groupBy("node")
        .agg(_estimate_mean_similarity().alias("similarity"))
    )
    nodes_to_split = materialize_to_parquet(
        large.where(F.col("similarity") < threshold**2)
    )
    if nodes_to_split.isEmpty():
        return assigned.select("leaf", "set_id"), None
    leaf_members, pending = (
        skew_join(assigned, nodes_to_split, "node", how)
        for how in ("left_anti", "left_semi")
    )
    return leaf_members.select("leaf", "set_id"), materialize_to_parquet(
        pending.select("node", "set_id")
    )


def _branch_nodes(members: DataFrame, threshold: float) -> DataFrame:
    uniform_draw = F.pmod(F.xxhash64("node"), 2**30) / 2**30
    branches = F.explode(
        F.sequence(F.lit(1), F.floor(uniform_draw + 1 / threshold).cast("int"))
    )
    branch_hash = F.xxhash64("node", "fork")
    token = F.substring(
        "signature", 2 * F.pmod(branch_hash, SIGNATURE_TOKENS).cast("int") + 1, 2
    )
    return (
        members.withColumn("fork", branches)
        .withColumn("node", F.xxhash64(branch_hash, token))
        .drop("fork")
    )


def _estimate_mean_similarity() -> Column:
    """Estimate a group's mean pairwise similarity from its members' agreement on each sketch bit."""
    bit_counts = ", ".join(f"sum(getbit(sketch, {bit}))" for bit in range(64))
    sum_sq = F.aggregate(
        F.expr(f"array({bit_counts})"),
        F.lit(0.0),
        lambda acc, n: acc + (2 * n - F.count("*")) ** 2,
    )
    return F.try_divide(sum_sq / 64 / F.count("*") - 1, F.count("*") - 1)

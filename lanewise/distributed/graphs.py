"""Reachability and connected components for edge lists with 64-bit node ids in ``src`` and ``dst``.

Each algorithm runs to convergence, in a number of iterations that is logarithmic in the graph size.
Every iteration is materialized to a table, so losing an executor costs at most one iteration.
"""

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed import subgraphs
from lanewise.distributed.joins import fanout_join, skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.session import register_pickle_by_value

register_pickle_by_value(subgraphs)

# Maximum number of edges that a task processes in memory at once.
MAX_EDGES_PER_TASK = 500_000


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return all pairs of distinct nodes where ``src`` reaches ``dst``, with the shortest path length as ``depth``.

    Uses path doubling: once all paths of up to n hops are known, any longer path of up to 2n hops is a path of
    exactly n hops followed by a known path.
    """
    paths = materialize_to_parquet(
        edges.where("src != dst").selectExpr("src", "dst", "1 as depth").distinct()
    )
    new_paths, max_depth = paths, 1
    while not (frontier := new_paths.where(F.col("depth") == max_depth)).isEmpty():
        extensions = paths.withColumnRenamed("src", "via")
        new_paths = materialize_to_parquet(
            fanout_join(frontier.selectExpr("src", "dst as via"), extensions, "via")
            .where("src != dst")
            .groupBy("src", "dst")
            .agg((F.min("depth") + max_depth).alias("depth"))
            .join(paths, ["src", "dst"], "left_anti")
        )
        paths = paths.unionByName(new_paths)
        max_depth = 2 * max_depth
    return paths


def connected_components(
    edges: DataFrame, *, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``, treating edges as undirected.

    In each iteration, tasks find the components of their local edges and label each with a random member.
    A node that two tasks label differently links those labels, giving a contracted graph for the next iteration.
    The final iteration runs once the graph has at most ``task_edges`` edges.
    """
    label_mappings = []
    edges = materialize_to_parquet(edges.select("src", "dst"))
    while edges.count() > task_edges:
        local_labels = materialize_to_parquet(
            _label_local_components(
                edges.hint("rebalance", "src"), task_edges, seed=len(label_mappings)
            )
        )
        min_hash_label = F.min_by(
            "component", F.xxhash64(F.lit(len(label_mappings)), "component")
        )
        node_labels = local_labels.groupBy("node").agg(min_hash_label.alias("chosen"))
        label_mappings.append(node_labels.withColumnRenamed("chosen", "component"))
        label_edges = (
            local_labels.join(node_labels, "node")
            .selectExpr("chosen as src", "component as node")
            .distinct()
        )
        label_edges = skew_join(label_edges, node_labels, "node").selectExpr(
            "src", "chosen as dst"
        )
        edges = materialize_to_parquet(label_edges.where("src != dst").distinct())
    label_mappings.append(
        materialize_to_parquet(
            _label_local_components(
                edges.coalesce(1), task_edges, seed=len(label_mappings)
            )
        )
    )
    return reduce(_relabel_components, reversed(label_mappings))


def _label_local_components(edges: DataFrame, task_edges: int, seed: int) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(
            subgraphs.name_components, subgraphs.iter_chunks(batches, task_edges)
        )

    hash_cols = {
        f"{endpoint}_lot": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("src", "dst")
    }
    return edges.withColumns(hash_cols).mapInPandas(
        label_partition, "node bigint, component bigint"
    )


def _relabel_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined_df = skew_join(
        earlier,
        later.selectExpr("node as component", "component as merged"),
        "component",
        "left",
    )
    return joined_df.selectExpr("node", "coalesce(merged, component) as component")


def strongly_connected_components(
    edges: DataFrame, *, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` on a cycle, with a representative of its strongly connected component (SCC) as ``circle``.

    Self-loops are ignored. Connected components of up to ``task_edges`` edges are processed within a single task.
    Larger ones are split repeatedly by removing edges that cannot lie on a cycle, until no large component remains.
    The transitive closure is never computed.
    """
    scc_dfs = []
    edges = materialize_to_parquet(
        edges.where("src != dst").select("src", "dst").distinct()
    )
    while True:
        components = connected_components(
            edges, task_edges=task_edges
        ).withColumnRenamed("node", "src")
        edges = materialize_to_parquet(skew_join(edges, components, "src"))
        large_components = (
            edges.groupBy("component").count().where(F.col("count") > task_edges)
        )
        scc_dfs.append(
            _find_local_sccs(
                skew_join(edges, large_components, "component", "left_anti")
            )
        )
        if large_components.isEmpty():
            return reduce(DataFrame.unionByName, scc_dfs)
        resolved_sccs, edges = _split_by_reachability(
            materialize_to_parquet(
                skew_join(edges, large_components, "component", "left_semi").select(
                    "src", "dst"
                )
            )
        )
        scc_dfs.append(resolved_sccs)


def _find_local_sccs(edges: DataFrame) -> DataFrame:
    partitioned_edges = edges.repartition("component").sortWithinPartitions("component")
    return partitioned_edges.mapInPandas(
        subgraphs.find_circles, "node bigint, circle bigint"
    )


def _split_by_reachability(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the SCCs resolved in this step and the edges that may belong to other SCCs.

    All nodes in an SCC have the same descendants and ancestors, so they share the minimum-hash node of each set.
    An edge whose endpoints differ in either label is not on a cycle. Where both labels match, they identify the SCC.
    """
    forward_labels = _min_hash_reachable(edges).withColumnRenamed("luckiest", "ahead")
    backward_labels = _min_hash_reachable(
        edges.selectExpr("dst as src", "src as dst")
    ).withColumnRenamed("luckiest", "behind")
    node_labels = forward_labels.join(backward_labels, "node")
    labelled_edges = skew_join(
        edges, node_labels.withColumnRenamed("node", "src"), "src"
    )
    candidate_edges = materialize_to_parquet(
        skew_join(
            labelled_edges,
            node_labels.withColumnRenamed("node", "dst"),
            ["dst", "ahead", "behind"],
            "left_semi",
        )
    )
    resolved_sccs = (
        candidate_edges.where("ahead = behind")
        .selectExpr("src as node", "ahead as circle")
        .distinct()
    )
    return resolved_sccs, candidate_edges.where("ahead != behind").select("src", "dst")


def _min_hash_reachable(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum-hash node reachable from it, including itself, as ``luckiest``.

    Labels propagate from a node's successors and from its current label node (pointer jumping), which speeds up
    convergence on long chains.
    """
    labels = (
        edges.selectExpr("explode(array(src, dst)) as node")
        .distinct()
        .withColumn("luckiest", F.col("node"))
    )
    while True:
        lookup_edges = edges.unionByName(
            labels.selectExpr("node as src", "luckiest as dst")
        )
        candidate_labels = skew_join(
            lookup_edges, labels.withColumnRenamed("node", "dst"), "dst"
        )
        updated_labels = candidate_labels.groupBy(F.col("src").alias("node")).agg(
            F.expr("min_by(luckiest, xxhash64(luckiest)) as luckiest")
        )
        previous_labels = labels
        labels = materialize_to_parquet(updated_labels)
        if labels.join(previous_labels, ["node", "luckiest"], "left_anti").isEmpty():
            return labels

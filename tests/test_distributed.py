"""Compare the generic distributed operators with pure Python reference implementations on skewed data."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lanewise.distributed import graphs
from lanewise.distributed.joins import (
    explode_candidate_prefixes,
    fanout_join,
    salted_join,
    skew_join,
)
from lanewise.distributed.ordering import exact_median, with_rank, running_total
from lanewise.distributed.rollup import Measure, OrderedList, roll_up
from tests.building import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed() -> list[tuple]:
    """Return (group, unique ID, value) rows in which both the group and the value are skewed."""
    rng = random.Random(0)
    return [
        (rng.choice([0, rng.randrange(30)]), n, rng.choice([7, rng.randint(-50, 50)]))
        for n in range(1500)
    ]


def group_rows(rows: list[tuple]) -> dict[int, list]:
    groups = defaultdict(list)
    for group, _, value in rows:
        groups[group].append(value)
    return groups


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 10 = 0, id, 1) as key", "id"
    )
    counts_df = skewed_df.groupBy("key").count()

    def uses_skew_optimization(joined_df) -> bool:
        totals_df = joined_df.groupBy("key").agg(F.expr("sum(id * count)"))
        assert len(totals_df.collect()) == 20_001
        return "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_optimization(skew_join(skewed_df, counts_df, "key"))
    assert not uses_skew_optimization(skewed_df.join(counts_df, "key"))


def test_salted_join_distributes_hot_key_regardless_of_byte_size(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    skewed_df = spark.range(8000).selectExpr("if(id % 2 = 0, id, 1) as key", "id")
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2500


@pytest.mark.parametrize(
    ("n_left", "n_right"), [(4000, 4000), (1500, 1500), (30, 40_000)]
)
@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_fanout_join_balances_many_to_many_key_across_partitions(
    spark, settings, n_left, n_right, broadcast_bytes
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
            "spark.sql.shuffle.partitions": 16,
        }
    )
    left_df, right_df = (
        spark.range(-n_hot_rows, 500).selectExpr(
            "nullif(greatest(id, -1), 0) as key", f"abs(id) as {name}"
        )
        for n_hot_rows, name in ((n_left, "a"), (n_right, "b"))
    )
    partition_stats_df = (
        fanout_join(left_df, right_df, "key")
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.expr("sum(a * b)"))
    )
    _, counts, product_sums = zip(*partition_stats_df.collect(), strict=True)
    assert sum(counts) == n_left * n_right + 499 and max(counts) < 2 * sum(counts) / 16
    assert sum(product_sums) == sum(range(n_left + 1)) * sum(range(n_right + 1)) + sum(
        n * n for n in range(500)
    )


def test_prefix_candidates_scale_with_distinct_lengths_not_pairs(spark):
    names_df = spark.range(5000).selectExpr("'d' as dir", "'S' || id || '.gz' as name")
    prefixes_df = spark.range(5000).selectExpr("'d' as dir", "'S' || id as prefix")
    candidates_df = explode_candidate_prefixes(
        names_df, prefixes_df, "dir", "name", "prefix"
    )
    assert candidates_df.count() == 4 * 5000
    assert candidates_df.join(prefixes_df, ["dir", "prefix"]).count() == sum(
        len(str(n)) for n in range(5000)
    )


def test_running_totals(spark, skewed):
    totals_df = running_total(
        create_df(spark, "g int, n int, v int", skewed), ["g"], ["n"], "v"
    )
    actual = group_rows(
        [
            (g, n, (running_total, total))
            for g, n, running_total, total in collect_sorted_rows(
                totals_df, "g", "n", "running_total", "group_total"
            )
        ]
    )
    assert actual == {
        g: [(running_total, sum(values)) for running_total in accumulate(values)]
        for g, values in group_rows(skewed).items()
    }


@pytest.mark.parametrize(
    ("group", "descending"), [(["g"], False), (["g"], True), ([], True)]
)
def test_ranks(spark, skewed, group, descending):
    rows = [(g, n, None if v == 0 else v) for g, n, v in skewed]

    def sort_key(value: int | None) -> int:
        return (-99 if value is None else value) * (-1 if descending else 1)

    expected = [
        (
            n,
            1
            + sum(
                sort_key(other_v) < sort_key(v)
                for other_g, _, other_v in rows
                if other_g == g or not group
            ),
        )
        for g, n, v in rows
    ]
    ranked_df = with_rank(
        create_df(spark, "g int, n int, v int", rows),
        group,
        "v",
        "rank",
        descending=descending,
    )
    assert collect_sorted_rows(ranked_df, "n", "rank") == expected


def test_medians(spark, skewed):
    rows = [
        *skewed,
        (90, 0, 1),
        (91, 0, 1),
        (91, 0, 2),
        *((92, 0, v) for v in (1, 1, 5, 9)),
    ]
    medians_df = exact_median(
        create_df(spark, "g int, n int, v int", rows), ["g"], "v", "median"
    )
    assert collect_sorted_rows(medians_df) == sorted(
        (g, len(values), statistics.median(values))
        for g, values in group_rows(rows).items()
    )


def test_roll_up_computes_measures_and_ordered_lists(spark, skewed):
    rows = [*skewed, (90, 1, None)]
    rollup_df = roll_up(
        create_df(spark, "g int, n int, v int", rows),
        ["g"],
        {"rows": Measure(F.sum, F.lit(1))},
        {"vs": OrderedList("v", "n")},
    )
    expected = [
        (g, len(values), ",".join(map(str, dict.fromkeys(values))), len(set(values)))
        for g, values in sorted(group_rows(skewed).items())
    ]
    assert collect_sorted_rows(rollup_df, "g", "rows", "vs", "vs_size") == [
        *expected,
        (90, 1, None, 0),
    ]


def generate_graph_edges() -> list[tuple[int, int]]:
    """Return random edges plus a long path ending in a long cycle, a star, a self-loop and extreme node IDs."""
    rng = random.Random(0)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(50)]
    edges += [(n, n + 1) for n in range(100, 140)] + [(140, 120)]
    edges += [(200, n) for n in range(201, 300)]
    return [
        *edges,
        *edges[:5],
        (500, 500),
        (-(2**63), 2**63 - 1),
        (2**63 - 1, -(2**63)),
    ]


def compute_shortest_distances(
    edges: list[tuple[int, int]],
) -> dict[int, dict[int, int]]:
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    distances = {}
    for start in {node for edge in edges for node in edge}:
        distances[start], frontier, depth = {}, {start}, 0
        while frontier:
            distances[start] |= dict.fromkeys(frontier, depth)
            frontier, depth = {
                dst for src in frontier for dst in successors[src]
            } - distances[start].keys(), depth + 1
    return distances


def group_by_label(labels_df) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    rows = labels_df.collect()
    for node, label in rows:
        nodes_by_label[label].add(node)
    assert len(rows) == len({node for node, _ in rows})
    assert all(label in nodes for label, nodes in nodes_by_label.items())
    return set(map(frozenset, nodes_by_label.values()))


def test_shortest_paths(spark):
    expected = [
        (src, dst, depth)
        for src, distances in compute_shortest_distances(generate_graph_edges()).items()
        for dst, depth in distances.items()
        if depth
    ]
    assert collect_sorted_rows(
        graphs.shortest_paths(
            create_df(spark, "src bigint, dst bigint", generate_graph_edges())
        )
    ) == sorted(expected)


@pytest.mark.parametrize("task_edges", [2, graphs.MAX_EDGES_PER_TASK])
def test_connected_components(spark, task_edges):
    expected = set(
        map(
            frozenset,
            compute_shortest_distances(
                generate_graph_edges() + [edge[::-1] for edge in generate_graph_edges()]
            ).values(),
        )
    )
    components_df = graphs.connected_components(
        create_df(spark, "src bigint, dst bigint", generate_graph_edges()),
        task_edges=task_edges,
    )
    assert group_by_label(components_df) == expected


@pytest.mark.parametrize("task_edges", [20, graphs.MAX_EDGES_PER_TASK])
def test_strongly_connected_components(spark, task_edges):
    distances = compute_shortest_distances(generate_graph_edges())
    reference_components = {
        frozenset(b for b in distances[a] if a in distances[b]) for a in distances
    }
    components_df = graphs.strongly_connected_components(
        create_df(spark, "src bigint, dst bigint", generate_graph_edges()),
        task_edges=task_edges,
    )
    assert group_by_label(components_df) == {
        component for component in reference_components if len(component) > 1
    }

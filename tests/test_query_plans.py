"""Query plan checks: predicate pushdown, column pruning, shuffles and skew."""

import re

import pytest
from pyspark.sql import functions as F

from lanewise import Catalog
from lanewise.operators import lineage
from lanewise.operators.groups import filter_catalog_by_groups
from lanewise.queries import reports, transfers
from tests.building import LabBuilder


@pytest.fixture
def plan_of(capsys, settings):
    """Disable auto-broadcast joins and provide a function that returns a DataFrame's physical plan."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_scan_node(plan: str, table: str) -> str:
    return next(node for node in plan.split("\n\n") if f"/{table}.parquet" in node)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(reports.qc_verdict(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(is_use,1)" in find_scan_node(
        plan, "runs"
    ) and "struct<run_idx:bigint,is_use:int>" in find_scan_node(plan, "runs")
    assert "EqualTo(is_pure,0)" in find_scan_node(plan, "analyses")
    assert "delivery_name" not in find_scan_node(plan, "samples")
    assert not re.search(
        "more_reads|n_count|measured_at", find_scan_node(plan, "seq_results")
    )


@pytest.mark.parametrize(
    "table", ["libraries", "samples", "runs", "run_run_group", "seq_results"]
)
def test_filtering_to_single_job_avoids_shuffle(spark, data_dir, plan_of, table):
    catalog = Catalog.read(spark, f"{data_dir}/sf0.01")
    filtered_df = filter_catalog_by_groups(catalog, [1]).table(table)
    assert "hashpartitioning" not in plan_of(filtered_df)
    assert 0 < filtered_df.count() < catalog.table(table).count() / 4


@pytest.mark.parametrize(
    ("step", "n_bookings", "n_results"),
    [
        (lineage.placements, 600, 1),
        (lineage.usable_results, 1, 600),
        (lineage.sequenced_facts, 1, 600),
    ],
)
def test_run_with_many_flow_cells_is_spread_across_partitions(
    spark, step, n_bookings, n_results
):
    lab = LabBuilder()
    run = lab.run(
        lab.job(1), lab.library(1, "first"), *(lab.flow_cell() for _ in range(600))
    )
    for i in range(1, n_bookings):
        lab.add(
            "analyses",
            analysis_group_idx=1,
            is_pure=0,
            library_idx=lab.library(1, f"L{i}"),
            run_idx=run,
        )
    for _ in range(n_results):
        lab.result(run)
    partition_sizes = [
        row["count"]
        for row in step(lab.catalog(spark))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 600 * 600
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_manifest_cells_are_parsed_once_after_rebalance(spark, data_dir, plan_of):
    plan = plan_of(transfers.manifest_locations(spark, f"{data_dir}/sf0.001"))
    before, after = plan.split("REBALANCE_PARTITIONS_BY_NONE")
    assert (before.count("concat(record#"), after.count("concat(record#")) == (0, 1)

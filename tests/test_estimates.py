"""Validate the approximate and sampling queries against exact results."""

import math
from collections import Counter, defaultdict

import pytest

from lanewise.distributed.materialize import checkpoint
from lanewise.operators import lanes, statistics
from lanewise.operators.lineage import sequenced_facts
from lanewise.queries import projects, sequencing, sql, storage
from tests.building import LabBuilder, collect_sorted_rows
from tests.comparing import connect


def test_percentile_rank_error_is_within_half_percent(spark, lab_folder):
    q30_shares = dict(
        connect(lab_folder).sql(sql.build_statement("q30_shares")).fetchall()
    )
    estimates = defaultdict(dict)
    for readlength, pct, n, estimate in collect_sorted_rows(
        sequencing.approx_quality_quantiles(spark, lab_folder)
    ):
        exact_values = q30_shares[readlength]
        min_rank = max(math.floor(n * (pct - 0.5) / 100), 1)
        max_rank = min(math.ceil(n * (pct + 0.5) / 100) + 1, n)
        assert (
            n == len(exact_values)
            and exact_values[min_rank - 1] <= estimate <= exact_values[max_rank - 1]
        )
        estimates[readlength][pct] = estimate
    assert {
        name: tuple(percentiles) for name, percentiles in estimates.items()
    } == dict.fromkeys(q30_shares, lanes.CONTROL_PERCENTILES)
    assert all(
        list(percentiles.values()) == sorted(percentiles.values())
        for percentiles in estimates.values()
    )


def test_approx_distinct_libraries_is_within_tolerance_for_every_subtotal(
    spark, lab_folder
):
    exact_rows = (
        connect(lab_folder)
        .sql(sql.build_statement("server_intake") + " ORDER BY ALL NULLS FIRST")
        .fetchall()
    )
    for actual, expected in zip(
        collect_sorted_rows(storage.approx_distinct_libraries(spark, lab_folder)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3] and abs(actual[3] - expected[3]) <= max(
            2, 0.05 * expected[3]
        )


def test_library_on_multiple_servers_counts_once_in_total(spark):
    facts_df = spark.range(1_500_000).selectExpr(
        "string(id % 3) as server_ip",
        "timestamp_ntz'2025-01-31 23:59:59' as measured_at",
        "id div 3 as library_idx",
    )
    assert all(
        abs(row.approx_libraries - 500_000) < 10_000
        for row in statistics.server_intake(facts_df).collect()
    )


def test_review_sample_has_exact_size_per_stratum(spark, lab_folder):
    population = (
        connect(lab_folder).sql(sql.build_statement("verdict_strata")).fetchall()
    )
    sample = collect_sorted_rows(projects.qc_review_sample(spark, lab_folder))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(row[2:] for row in sample) == {
        row[2:]: math.ceil(row[4] / 20) for row in population
    }


def test_review_sample_depends_on_seed_not_partitioning(spark, many_partitions):
    lab = LabBuilder()
    library_ids = [lab.sequenced(1, "L") for _ in range(400)]
    lab.job(1)
    facts_df = checkpoint(sequenced_facts(lab.catalog(spark)))

    def sample_library_ids(df, seed: int) -> list[int]:
        return [
            library_id
            for (library_id,) in collect_sorted_rows(
                statistics.draw_stratified_sample(df, one_in=4, seed=seed),
                "library_idx",
            )
        ]

    first_sample = sample_library_ids(facts_df, 1)
    second_sample = sample_library_ids(facts_df, 2)
    assert sample_library_ids(facts_df.repartition(3), 1) == first_sample
    assert len(set(first_sample) & set(second_sample)) == pytest.approx(25, abs=15)
    assert sum(
        library_id < library_ids[200] for library_id in first_sample
    ) == pytest.approx(50, abs=18)

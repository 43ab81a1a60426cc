"""Tests for source mixing: per-source targets, upsampling and training order."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from lanewise.llm import queries
from lanewise.llm.curriculum import (
    MixConfig,
    mix_sources,
    plan_mix,
    sharpening_schedule,
)
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import create_documents_df


def create_schedule_df(spark, rows):
    return create_df(spark, "source string, weights array<double>", rows)


def compute_redistributed_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * scale > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights if source not in capped
        }


def assert_meets_targets(rows: list) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_source_mix_meets_targets_regardless_of_partitioning(spark, data_dir, settings):
    rows = queries.source_mix(spark, f"{data_dir}/sf0.01").collect()
    assert_meets_targets(rows)
    settings({"spark.sql.shuffle.partitions": 33})
    assert (
        len(rows) == 1000
        and queries.source_mix(spark, f"{data_dir}/sf0.01").collect() == rows
    )


def test_redistributes_excess_budget_of_small_sources_with_nulls_and_duplicates(spark):
    rows = [(doc_id, "w " * (doc_id % 9), "big") for doc_id in range(300)]
    rows += [(1, "a b", "Z"), (1, "a b", "Z"), (None, "w " * 150, None), (2, None, "é")]
    rows += [(3, "w " * 90, "😀"), (4, "", "")]
    docs_df = create_documents_df(spark, rows, clashing=True)
    plan = plan_mix(docs_df, sharpening_schedule(docs_df, (1, 2, 3))).collect()
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)
    assert_meets_targets(plan)


def test_training_order_follows_schedule(spark):
    curves = {
        "early": [4.0, 0.0],
        "late": [0.0, 0.0, 8.0],
        "steady": [1.0],
        "dip": [2.0, None, -1.0, 2.0],
    }
    rows = [
        (doc_id, "five words in each text", [*curves, "unplanned"][doc_id % 5])
        for doc_id in range(5000)
    ]
    docs_df = create_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "'extra' as position"
    )
    mixed_df = mix_sources(
        docs_df, create_schedule_df(spark, curves.items()), MixConfig(budget=1.2)
    )
    mixed_rows = mixed_df.collect()
    assert (
        mixed_df.columns == [*docs_df.columns[:-1], "epoch", "position"]
        and abs(len(mixed_rows) - 6000) <= 2
    )
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )

    positions = np.linspace(0, 1, 6001)
    rates = {
        source: np.interp(
            positions,
            np.linspace(0, 1, len(curve)),
            [max(weight or 0, 0) for weight in curve],
        )
        for source, curve in curves.items()
    }
    scale = 6000 / sum(rate.sum() for rate in rates.values())
    for cutoff in (0.1, 0.3, 0.5, 0.8, 1.0):
        counts = Counter(row.source for row in mixed_rows if row.position <= cutoff)
        assert "unplanned" not in counts
        assert all(
            abs(counts[source] - scale * rate[positions <= cutoff].sum()) < 2
            for source, rate in rates.items()
        )
    epochs = [row.epoch for row in mixed_rows if row.source == "late"]
    assert epochs == sorted(epochs) and Counter(epochs)[1] == 1000


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs_df = create_documents_df(spark, [(1, "w " * 300_000, "a"), (2, "w", "b")])
    plan_df = plan_mix(
        docs_df,
        create_schedule_df(spark, [("a", [1.0]), ("b", [1.0]), ("b", None)]),
        MixConfig(budget=9, max_epochs=2),
    )
    assert collect_sorted_rows(plan_df, "doc_id", "target", "taken") == [
        (1, 600_000, 600_000),
        (2, 2, 2),
    ]

"""Validate barcode collision detection and top-up lane packing against brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from lanewise import Catalog
from lanewise.operators import barcode_audits, top_up
from lanewise.queries import projects, sql
from tests.building import LabBuilder, create_df, collect_sorted_rows
from tests.comparing import connect

GB = 10**9
DEMAND_SCHEMA = (
    "read_mode string, library_idx bigint, i7 string, i5 string, bases bigint"
)


def hamming_distance(left: tuple[str, str], right: tuple[str, str]) -> int:
    return sum(
        a != b
        for left_barcode, right_barcode in zip(left, right, strict=True)
        for a, b in zip(left_barcode, right_barcode, strict=False)
    )


def generate_barcode(rng: random.Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


@pytest.mark.parametrize(
    ("limit", "kept_blocks"), [(0, 1), (2, 1), (2, 3), (2, 6), (3, 3)]
)
def test_finds_collisions_in_large_lane_with_mixed_barcode_lengths(
    spark, monkeypatch, limit, kept_blocks
):
    monkeypatch.setattr(barcode_audits, "KEPT_BLOCKS", {0: 1, 100: kept_blocks})
    rng, lab = random.Random(0), LabBuilder()
    barcodes_by_run = {
        run_id: (
            generate_barcode(rng, "AC", 1, 6, 8, 8, 10),
            generate_barcode(rng, "AN", 0, 3, 8, 10),
        )
        for run_id in range(400)
    }
    for run_id, (i7, i5) in barcodes_by_run.items():
        lab.add(
            "runs",
            run_idx=run_id,
            lane=1,
            used_i7_sequence=f" {i7.lower()}",
            used_i5_sequence=i5 or None,
        )
        lab.rows["run_run_group"] += [(run_id, 1)] * 2
    pairs = [
        (a, b, hamming_distance(barcodes_by_run[a], barcodes_by_run[b]))
        for a, b in combinations(barcodes_by_run, 2)
    ]
    collisions_df = barcode_audits.find_index_collisions(lab.catalog(spark), limit)
    assert collect_sorted_rows(collisions_df, "run_a", "run_b", "distance") == [
        pair for pair in pairs if pair[2] <= limit
    ]


def validate_and_group_lanes(
    plan_df, demands: list[tuple], lane_gb: Decimal, **sizes: Decimal
) -> dict[tuple, list]:
    """Assert that the plan meets every demand within capacity and without collisions, then return its rows grouped by lane."""
    lanes = defaultdict(list)
    planned_bases = Counter()
    for row in plan_df.collect():
        assert row.planned_gb > 0
        lanes[row.read_mode, row.lane_no].append(row)
        original_barcodes = ("", "") if row.is_proposed else (row.i7, row.i5)
        planned_bases[row.read_mode, row.library_idx, *original_barcodes] += (
            row.planned_gb * GB
        )
    assert planned_bases == {demand[:4]: demand[4] for demand in demands}
    for (mode, lane_no), rows in lanes.items():
        assert lane_no == 1 or (mode, lane_no - 1) in lanes
        assert sum(row.planned_gb for row in rows) <= sizes.get(mode, lane_gb)
        assert all(
            hamming_distance((a.i7, a.i5), (b.i7, b.i5)) > 2
            for a, b in combinations(rows, 2)
        )
    return lanes


def test_lanes_are_shared_only_within_capacity_and_without_collisions(spark):
    demands = [
        ("PE150", 1, "AAAAAA", "", 25 * GB),
        ("PE150", 2, "CCCCCCGG", "TT", 5 * GB),
        ("PE150", 3, "AAAACC", "GG", 1),
        ("PE150", 4, "", "", 1),
        ("PE150", 5, "TTTTTT", "", 10 * GB),
        ("SE75", 6, "GGGGGG", "", 1),
    ]
    lanes = validate_and_group_lanes(
        top_up.pack_lanes(create_df(spark, DEMAND_SCHEMA, demands), Decimal(10)),
        demands,
        Decimal(10),
    )
    assert sorted(
        sorted(row.library_idx for row in rows) for rows in lanes.values()
    ) == [
        [1],
        [1],
        [1, 2],
        [3],
        [4],
        [5],
        [6],
    ]


def test_packing_proposes_missing_barcodes_and_isolates_unknown_read_modes(spark):
    demands = [
        ("PE150", 1, "AAAAAA", "", 9),
        *(("PE150", idx, "", "", 1) for idx in (2, 3, 4)),
    ]
    demands += [("unknown", 5, "AAAAAA", "", 1), ("unknown", 6, "CCCCCC", "", 1)]
    spare_barcodes = [("AAAAAT", "GG"), ("CCCCCC", "GG"), ("GGGGGG", "GG")]
    plan_df = top_up.pack_lanes(
        create_df(spark, DEMAND_SCHEMA, demands), spares=spare_barcodes
    )
    assert collect_sorted_rows(
        plan_df, "library_idx", "lane_no", "i7", "is_proposed"
    ) == [
        (1, 1, "AAAAAA", False),
        (2, 1, "CCCCCC", True),
        (3, 1, "GGGGGG", True),
        (4, 2, "AAAAAT", True),
        (5, 1, "AAAAAA", False),
        (6, 2, "CCCCCC", False),
    ]


def test_ambiguous_or_blank_read_mode_falls_back_to_latest_flow_cell(spark):
    lab = LabBuilder()
    ambiguous_mode_library, explicit_mode_library, blank_mode_library = (
        lab.library(lab.job(job_id), "L") for job_id in (1, 2, 3)
    )
    lab.rows["delivery_details"][-1]["request_read"] = " "
    lab.add(
        "delivery_details",
        auto_delivery_group_idx=1,
        library_idx=ambiguous_mode_library,
        request_read="se75",
    )
    for job_id, library_id in enumerate(
        (ambiguous_mode_library, explicit_mode_library, blank_mode_library), start=1
    ):
        lab.run(job_id, library_id, lab.flow_cell("PE100"), lab.flow_cell("75 SE"))
    modes = collect_sorted_rows(
        top_up.compute_top_up_demands(lab.catalog(spark)), "library_idx", "read_mode"
    )
    assert modes == [
        (ambiguous_mode_library, "SE75"),
        (explicit_mode_library, "PE150"),
        (blank_mode_library, "SE75"),
    ]


def test_packing_across_many_pools_uses_near_minimum_lane_count(spark):
    rng = random.Random(0)
    demands = [
        (
            "PE150",
            n,
            generate_barcode(rng, "ACGT", 8),
            generate_barcode(rng, "ACGT", 8),
            rng.randint(1, 20 * GB),
        )
        for n in range(6000)
    ]
    plan_df = top_up.pack_lanes(create_df(spark, DEMAND_SCHEMA, demands), pool_size=300)
    min_lanes = math.ceil(sum(demand[4] for demand in demands) / (top_up.LANE_GB * GB))
    assert (
        len(validate_and_group_lanes(plan_df, demands, top_up.LANE_GB))
        <= 1.02 * min_lanes
    )


def test_plan_covers_all_shortfalls_with_near_minimum_lane_count(spark, lab_folder):
    demands = collect_sorted_rows(
        top_up.compute_top_up_demands(Catalog.read(spark, lab_folder))
    )
    capacity_sql = "SELECT read_mode, max(lane_gb) FROM lane_capacities WHERE lane_gb > 0 AND read_mode != '' GROUP BY ALL"
    capacity_by_mode = dict(connect(lab_folder).sql(capacity_sql).fetchall())
    lanes = validate_and_group_lanes(
        projects.top_up_lane_plan(spark, lab_folder),
        demands,
        top_up.LANE_GB,
        **capacity_by_mode,
    )
    for mode, lane_gb in capacity_by_mode.items():
        min_lanes = math.ceil(
            sum(demand[4] for demand in demands if demand[0] == mode) / (lane_gb * GB)
        )
        assert sum(lane_mode == mode for lane_mode, _ in lanes) <= 1.05 * min_lanes + 1
    shortfalls = (
        connect(lab_folder).sql(sql.build_statement("yield_shortfall")).fetchall()
    )
    # Sort first so that dict() retains the largest amount for each library.
    planned_gb_by_library = dict(
        sorted(
            (library_id, Decimal(bases) / GB) for _, library_id, _, _, bases in demands
        )
    )
    assert planned_gb_by_library == dict(
        sorted((library_id, missing_gb) for _, library_id, missing_gb, _ in shortfalls)
    )


def test_top_up_uses_latest_available_run_barcodes(spark):
    lab = LabBuilder()
    library_id = lab.library(lab.job(1), "L")
    lab.run(1, library_id, used_i7_sequence="AAAA")
    lab.result(
        lab.run(
            1,
            library_id,
            used_i7_sequence="GGGG",
            library_index={"i7_sequence": "cccc", "i5_sequence": "TT"},
        )
    )
    lab.run(1, library_id)
    assert collect_sorted_rows(top_up.compute_top_up_demands(lab.catalog(spark))) == [
        ("PE150", library_id, "CCCC", "TT", GB - 200)
    ]

"""Test summary and audit queries against hand-computed results, covering ties, nulls, duplicates and boundaries."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from lanewise.queries import all_queries
from tests.building import LabBuilder, make_rawdata_entry, collect_sorted_rows

GB = 10**9
NOON = datetime(2025, 3, 8, 12)
LOW_QUALITY_COUNTS = (1, 1, 1, 1)


@pytest.fixture
def lab() -> LabBuilder:
    return LabBuilder()


@pytest.fixture
def query(spark, lab, tmp_path):
    """Return a function that runs a named query on the ``lab`` dataset and collects the sorted rows."""
    return lambda name, *columns: collect_sorted_rows(
        all_queries()[name](spark, lab.write(tmp_path)), *columns
    )


def add_manifest(lab: LabBuilder, name: str, *records: tuple[str, ...]) -> None:
    """Add a CSV manifest to ``lab``. Each record is a sample ID followed by its directory paths."""
    lines = (
        f'{sample_id},"{"\n".join(f"h:{path}" for path in paths)}"'
        for sample_id, *paths in records
    )
    lab.add(
        "manifest_files",
        manifest_name=name,
        csv_text="\n".join(["대상정보,데이터", "-", *lines]),
    )


def test_analysis_routes(lab, query):
    lab.job(1)
    lab.rows["libraries"] += [
        {"library_idx": idx, "is_pure": flag} for idx, flag in ((1, 0), (2, 1), (3, 2))
    ]
    columns = (
        "analysis_idx",
        "analysis_group_idx",
        "is_pure",
        "library_idx",
        "run_idx",
    )
    routed = [
        (1, 1, 0, 1, 1),
        (1, 1, 0, 1, 1),
        (1, 1, 0, 1, 2),
        (2, 1, 0, 2, None),
        (3, 1, 1, 1, 9),
    ]
    unrouted = [
        (4, 1, 0, 3, 1),
        (5, 1, 0, 99, 1),
        (6, 1, 0, None, None),
        (7, 1, None, 1, 3),
        (8, 1, 2, 1, 3),
    ]
    for row in [*routed, *unrouted, (9, None, 0, 1, 1), (9, 99, 0, 1, 1)]:
        lab.add("analyses", **dict(zip(columns, row, strict=True)))
    assert query("analysis_routes") == [
        (1, "analysis_only", 1, 1, 1),
        (1, "prepared", 1, 1, 2),
        (1, "ready_made", 1, 1, 0),
        (1, "unrouted", 5, 3, 2),
    ]


def test_catalog_broken_links(lab, query):
    lab.rows["samples"] += [{"sample_idx": 1}] * 3
    lab.rows["analyses"] += [
        {"analysis_idx": 1, "sample_idx": idx} for idx in (1, 1, None, 8, 8, 9)
    ]
    counts_by_foreign_key = {
        name: tuple(counts) for name, *counts in query("catalog_broken_links")
    }
    assert len(counts_by_foreign_key) == 11
    assert counts_by_foreign_key["analyses.sample_idx"] == (6, 1, 3, 2)
    assert counts_by_foreign_key["samples.library_idx"] == (3, 3, 0, 0)
    assert counts_by_foreign_key["seq_results.run_idx"] == (0, 0, 0, 0)


def test_failed_flow_cell_impact(lab, query):
    failed_flow_cell = lab.flow_cell(status="실패")
    recovered_library = lab.sequenced(lab.job(1), "recovered")
    unrecovered_library = lab.library(1, "lost")
    lab.run(
        1,
        recovered_library,
        failed_flow_cell,
        failed_flow_cell,
        planned_output=Decimal(2),
    )
    shared_run = lab.run(
        1, unrecovered_library, failed_flow_cell, planned_output=Decimal(2)
    )
    lab.run(1, unrecovered_library, failed_flow_cell, planned_output=None)
    lab.run(1, unrecovered_library, failed_flow_cell, is_use=0)
    lab.run(1, unrecovered_library, lab.flow_cell(status="부분실패"))
    for job in (1, 99, None):
        lab.add(
            "analyses",
            analysis_idx=1,
            analysis_group_idx=job,
            is_pure=0,
            library_idx=recovered_library,
            run_idx=shared_run,
        )
    assert query("failed_flow_cell_impact") == [
        (failed_flow_cell, 1, 3, 2, 4, 1),
        (failed_flow_cell, 99, 1, 1, 2, 1),
    ]


def test_manifest_catalog_diff(lab, query):
    entries = [
        make_rawdata_entry("/both", 1),
        make_rawdata_entry("/cut:here", 2),
        make_rawdata_entry("/trial", 3, is_final=0),
    ]
    lab.result(lab.run(lab.job(1), lab.library(1, "S")), rawdata=entries)
    add_manifest(
        lab,
        "LIMS",
        ("S", "/both", "/cut:here"),
        ("S", "/trial", "/trial"),
        ("s", "/both"),
        ("a/b", "/x"),
    )
    assert query("manifest_catalog_diff", "sample_id", "dir_path", "finding") == [
        ("S", "/cut", "not_in_catalog"),
        ("S", "/cut:here", "not_in_manifest"),
        ("S", "/trial", "not_in_catalog"),
        ("s", "/both", "unknown_sample"),
    ]


def test_merged_group_yield(lab, query):
    library = lab.library(lab.job(1), "L", started_by=["a", "b"])
    run = lab.run(1, library, lab.flow_cell(), lab.flow_cell())
    lab.result(
        run,
        200,
        totalreads=None,
        rawdata=[make_rawdata_entry("/a", 1), make_rawdata_entry("/b", 2)],
    )
    lab.result(run, 200, totalreads=None)
    lab.add(
        "analyses",
        analysis_idx=1,
        analysis_group_idx=lab.job(2),
        is_pure=0,
        library_idx=library,
        run_idx=run,
    )
    lab.sequenced(lab.job(3, merges=" 1,2,1,x,,99"), "the merged job's own")
    lab.job(4, merges="5")
    lab.job(5, merges="01")
    assert query("merged_group_yield") == [
        (3, library, 2, 2, 400, None),
        (5, library, 1, 2, 400, None),
    ]


def test_project_delivery_readiness(lab, query):
    passing_library = lab.sequenced(lab.job(10, project_idx=7), "passes")
    lab.add("delivery_details", auto_delivery_group_idx=10, library_idx=passing_library)
    lab.result(
        lab.run(lab.job(2, project_idx=7), lab.library(2, "fails")),
        counts=LOW_QUALITY_COUNTS,
    )
    lab.library(2, "waits")
    lab.job(3, project_idx=7)
    lab.job(4, project_idx=8, service_idx=None, auto_delivery_group_idx=10)
    lab.sequenced(lab.job(5, project_idx=None), "no project")
    assert query("project_delivery_readiness") == [
        (7, 2, 1, 4, 2, 1, 1, "2,10"),
        (8, 1, 0, 2, 0, 0, 2, None),
    ]


def test_yield_shortfall(lab, query):
    lab.job(1)
    unsequenced, null_yield, below_target, at_target = (
        lab.library(1, "L") for _ in range(4)
    )
    lab.library(1, "nothing ordered", library_output=None)
    lab.add("delivery_details", auto_delivery_group_idx=1, library_idx=unsequenced)
    for library, bases in ((null_yield, None), (below_target, GB - 1), (at_target, GB)):
        lab.result(lab.run(1, library), bases)
    assert query("yield_shortfall") == [
        (1, unsequenced, 1, 1),
        (1, null_yield, 1, 1),
        (1, below_target, Decimal("1e-9"), 3),
    ]


def test_service_output_fulfilment(lab, query):
    for job, target_output in enumerate(
        [" 1.5 gb ", "0.000001M", "30", "20M reads", None]
    ):
        lab.job(job, descriptors=[("Service_output", target_output)])
        for bases in (1_500_000_000, 1_499_999_999, None):
            lab.result(lab.run(job, lab.library(job, "L")), bases)
    assert query("service_output_fulfilment") == [
        (0, 3, 1_500_000_000, 1),
        (1, 3, 1, 2),
        *((job, 3, None, None) for job in (2, 3, 4)),
    ]


def test_qc_pass_rollup(lab, query):
    lab.sequenced(
        lab.job(1, descriptors=[("Species", " Human ")], contacts=[("고객", "A")]),
        "passes",
    )
    lab.job(2, descriptors=[("Species", "HUMAN")], contacts=[("고객", "A")])
    lab.result(lab.run(2, lab.library(2, "fails")), counts=LOW_QUALITY_COUNTS)
    lab.result(
        lab.run(
            lab.job(3, descriptors=[("Species", " ")]), lab.library(3, "no verdict")
        ),
        None,
    )
    rollup = {row[:3]: row[3:] for row in query("qc_pass_rollup")}
    assert len(rollup) == 14
    assert rollup["human", "prepared", "A"] == rollup[None, None, "A"] == (2, 1, 1, 0.5)
    assert rollup["unknown", None, "unknown"] == (1, 0, 0, None)
    assert rollup[None, None, None] == rollup[None, "prepared", None] == (3, 1, 1, 0.5)


def test_library_size_accuracy(lab, query):
    for size in (290, 300, 303, 347, 0, None):
        lab.library(
            1,
            "L",
            request_library_size=300,
            library_size=size,
            alias_kit="K",
            started_by=["t", "t", None],
        )
    lab.library(
        1,
        "L",
        request_library_size=300,
        library_size=305,
        kit="",
        alias_kit="K",
        started_by=["t", "T"],
    )
    lab.library(
        1, "ready-made", request_library_size=300, library_size=999, kit="K", is_pure=1
    )
    assert query("library_size_accuracy") == [
        ("T", "", 1, 5, None, 5),
        ("t", "", 1, 5, None, 5),
        ("t", "K", 4, 10, approx(((400 + 100 + 49 + 1369) / 3) ** 0.5), 1.5),
    ]


def test_reclaimable_storage(lab, query):
    entries = [make_rawdata_entry("/v/r"), make_rawdata_entry("/trial", 2, is_final=0)]
    lab.result(lab.run(lab.job(1), lab.library(1, "L")), rawdata=entries)
    lab.rows["storage_files"] += [
        ("/v/r", "in use", 99, NOON),
        *[
            ("/v/r/below", "f", 50, None),
            ("/v/r/below", "f", 4, NOON),
            ("/v/r/below", "f", 5, NOON),
        ],
        *[("/trial", "f", 5, NOON), ("/trial", "g", None, NOON), ("/v", "f", 1, NOON)],
    ]
    assert query("reclaimable_storage") == [
        ("/trial", "unusable", 2, 5, 1),
        ("/v", "unregistered", 1, 1, 3),
        ("/v/r/below", "unregistered", 1, 5, 1),
    ]


def test_lane_qc_summary(lab, query):
    flow_cell = lab.flow_cell()
    library = lab.library(lab.job(1), "L")
    run = lab.run(1, library, flow_cell)
    duplicate = lab.result(
        run,
        300,
        (100, 50, 0, 0),
        (200, 100),
        n_count=4,
        rawdata=[make_rawdata_entry(), make_rawdata_entry("/b", 2)],
    )
    lab.rows["seq_results"].append(duplicate)
    lab.result(run, 100, (None, 25, 0, 0), n_count=None)
    lab.result(lab.run(1, library, flow_cell, lane=2), 100, (80, 0, 0, 0), (75, 0))
    lab.result(lab.run(1, library, flow_cell, lane=None))
    assert query("lane_qc_summary") == [
        (flow_cell, 1, 1, 2, 400, 0.4, 0.5, 0.01),
        (flow_cell, 2, 1, 1, 100, 0.8, None, 0),
    ]


def test_transfer_volume(lab, query):
    add_manifest(lab, "LIMS", ("S1", "//v1/a", "//v1/a", "/"), ("S10", "//v1/a"))
    lab.rows["storage_files"] += [("//v1/a", "S10.gz", 7), ("//v1/a", "S1.gz", None)]
    lab.rows["storage_files"] += [("/", "S1.gz", 1), ("/", "S1.md5", 1)]
    assert query("transfer_volume") == [
        ("LIMS", "", 1, 1, 1, 1, 0),
        ("LIMS", "v1", 2, 2, 3, 14, 1),
    ]


def test_destination_conflicts(lab, query):
    add_manifest(
        lab, "LIMS", ("S", "/a", "/d"), *[("T", "/a")] * 8, ("S", "/c", "/b", "/a")
    )
    lab.rows["storage_files"] += [
        ("/a", "S.gz", 5),
        ("/b", "S.gz", 5),
        ("/b", "S.gz", 5),
        ("/c", "S.gz", None),
    ]
    lab.rows["storage_files"] += [
        ("/d", "S.gz", 2),
        ("/a", "S_alone.gz", 9),
        ("/b", "S_Alone.gz", 9),
    ]
    assert query("destination_conflicts") == [("LIMS", "./S/S.gz", 4, "/a", 7)]


def test_sample_prefix_collisions(lab, query):
    add_manifest(lab, "LIMS_a", ("S1", "/a", "/b"), ("S10", "/a"))
    add_manifest(lab, "LIMS_b", ("S100", "/a"))
    lab.rows["storage_files"] += [
        ("/a", "S1.gz", 1),
        ("/a", "S10.gz", 2),
        ("/a", "S10_2.gz", None),
    ]
    lab.rows["storage_files"] += [("/a", "S100.gz", 4), ("/b", "S10.gz", 8)]
    assert query("sample_prefix_collisions") == [
        ("LIMS_a", "S1", "S10", 2, 2),
        ("LIMS_a", "S1", "S100", 1, 4),
        ("LIMS_a", "S10", "S100", 1, 4),
    ]


def test_stream_daily_throughput(lab, query):
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    lab.result(1, 1, measured_at=NOON, loaded_at=NOON + day)
    lab.rows["seq_results"].append(
        lab.result(1, 2, measured_at=NOON, loaded_at=NOON + day + microsecond)
    )
    lab.result(1, 4, measured_at=NOON + day / 2 - microsecond, readlength="unknown")
    lab.result(None, None, measured_at=NOON + day / 2, readlength="75", totalreads=None)
    lab.result(1, 8)
    assert query("stream_daily_throughput") == [
        (NOON.date(), "unknown", 3, 300, 7, 1),
        ((NOON + day).date(), "75", 1, 0, 0, 0),
    ]


def test_stream_kit_quality_trend(lab, query):
    run = lab.run(1, 1)
    unused_run = lab.run(1, 1, is_use=0)
    lab.rows["seq_results"].append(
        lab.result(run, 100, (50, None, 0, 0), measured_at=NOON)
    )
    lab.result(
        run, 300, (150, 150, 0, 0), measured_at=NOON + timedelta(days=6, hours=11)
    )
    lab.result(run, 0, measured_at=NOON)
    lab.result(run, 100, (None, 9, 0, 0), measured_at=NOON)
    lab.result(unused_run, measured_at=NOON)
    metrics_by_offset = {
        offset: (1, 0.5) if offset < 0 else (1, 1.0) for offset in range(-6, 7)
    } | {0: (2, 0.875)}
    assert query("stream_kit_quality_trend") == [
        ((NOON + timedelta(days=offset)).date(), "unknown", *metrics)
        for offset, metrics in metrics_by_offset.items()
    ]


def test_qc_verdict_reports_failed_thresholds(lab, query):
    cases = [
        ("PE150", 2000, (800, 800, 900, 900), (150, 150), "합격", None),
        ("PE150", 2000, (800, 799, 899, 900), (150, 150), "불합격", "q30_r2,q20_r1"),
        ("SE75", 1000, (799, 0, 900, 0), (75, 0), "불합격", "q30_r1"),
        ("SE75", 1000, (999, 0, 999, 0), (75, None), "불합격", "q30_r1,q20_r1"),
        ("PE150", 0, (0, 0, 0, 0), (150, 150), "불합격", "q30_r1,q30_r2,q20_r1,q20_r2"),
        ("PE150", None, LOW_QUALITY_COUNTS, (150, 150), None, None),
    ]
    for job, (mode, *counters, _, _) in enumerate(cases):
        lab.result(
            lab.run(lab.job(job), lab.library(job, "L"), lab.flow_cell(mode)), *counters
        )
    assert [row[2:] for row in query("qc_verdict")] == [case[4:] for case in cases]


def test_missing_read_files_ignores_files_matching_longer_library_name(lab, query):
    library = lab.sequenced(lab.job(1), "S1")
    _ = lab.sequenced(1, "S1_B")
    lab.rows["delivery_details"].pop()
    lab.rows["storage_files"] += [("/v/r", f"S1_B_{mate}.fq.gz", 5) for mate in (1, 2)]
    assert query("missing_read_files") == [
        (1, library, "/v/r", 1, "absent"),
        (1, library, "/v/r", 2, "absent"),
    ]


def test_sample_file_lineage(spark, lab, query, tmp_path):
    pooled_library = lab.sequenced(1, "S", samples=("a", "b"))
    same_name_library = lab.library(1, "S")
    lab.result(
        lab.run(None, same_name_library, is_use=0),
        rawdata=[
            make_rawdata_entry(is_final=0),
            make_rawdata_entry("/own", 2, "other server"),
        ],
    )
    lab.sequenced(1, "S_B", samples=())
    add_manifest(lab, "LIMS_a", ("S", "/v/r"), ("S_", "/v/r"))
    add_manifest(lab, "LIMS_b", ("S_1", "/v/r"))
    lab.rows["storage_files"] += [
        ("/v/r", "S_1.gz", 5),
        ("/v/r", "S_1.gz", 5),
        ("/own", "S_B_1.md5", None),
    ]
    lab.rows["storage_files"] += [
        ("/v/r", "S_B_1.gz", 1),
        ("/v/r", "S1_1.gz", 1),
        ("/v/r", "s_1.gz", 1),
    ]
    expected = [
        (pooled_library + 1, pooled_library, "/v/r", "S_1.gz", 5, 3, 2),
        (pooled_library + 2, pooled_library, "/v/r", "S_1.gz", 5, 3, 2),
        (same_name_library + 1, same_name_library, "/own", "S_B_1.md5", None, 1, 0),
        (same_name_library + 1, same_name_library, "/v/r", "S_1.gz", 5, 3, 2),
    ]
    assert query("sample_file_lineage") == expected
    assert (
        collect_sorted_rows(
            all_queries()["sample_file_lineage"](
                spark, str(tmp_path), samples=[pooled_library + 2]
            )
        )
        == expected[1:2]
    )

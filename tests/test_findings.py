"""Test audits, lane checks, storage usage and delivery checks against hand-computed results."""

from datetime import datetime
from decimal import Decimal

from lanewise.functions.quality import FAILED, PASSED
from lanewise.operators import (
    audits,
    barcode_audits,
    delivery_audits,
    fulfilment,
    lanes,
    manifests,
    relations,
    storage,
)
from lanewise.operators.lineage import get_flow_cell_results, sequenced_facts
from tests.building import LabBuilder, make_rawdata_entry, collect_sorted_rows, table

MAY, JUNE, JULY = (datetime(2025, month, 1, 12) for month in (5, 6, 7))


def test_report_gap_reason_is_first_missing_lineage_link(spark):
    lab = LabBuilder()
    job_id = lab.job(1)
    lab.sequenced(job_id, "complete")
    expected_gaps = {
        "no_project": lab.sequenced(lab.job(2, project_idx=None), "L", samples=[]),
        "no_library": lab.add(
            "delivery_details", auto_delivery_group_idx=job_id, library_idx=None
        )["library_idx"],
        "no_analysis": lab.library(job_id, "L", samples=[]),
        "no_sample": lab.sequenced(job_id, "L", samples=[], started_by=None),
        "no_library_group": lab.sequenced(job_id, "L", started_by=[]),
        **{
            reason: lab.library(job_id, "L")
            for reason in ("no_run", "no_flow_cell", "no_final_data")
        },
    }
    lab.result(lab.run(job_id, expected_gaps["no_run"], is_use=2))
    for reason in ("no_flow_cell", "no_final_data"):
        lab.result(lab.run(job_id, expected_gaps[reason], lab.flow_cell(status="실패")))
    lab.run(job_id, expected_gaps["no_final_data"])
    assert collect_sorted_rows(
        audits.find_report_gaps(lab.catalog(spark)), "reason", "library_idx"
    ) == sorted(expected_gaps.items())


def test_flags_result_linked_to_paired_and_single_end_flow_cells(spark):
    lab = LabBuilder()
    run = lab.run(
        lab.job(1), lab.library(1, "L"), lab.flow_cell("PE150"), lab.flow_cell(None)
    )
    lab.result(run, counts=(90, 10, 95, 10))
    facts_df = sequenced_facts(lab.catalog(spark))
    assert audits.find_double_counted_yield(facts_df).first()[2:] == (
        2,
        1,
        400,
        200,
        False,
        True,
        False,
    )
    assert audits.find_read_mode_conflicts(facts_df).first()[2:] == (
        1,
        1,
        FAILED,
        PASSED,
    )


def test_classifies_barcode_mismatches(spark):
    entered_barcodes = [
        (" aac", "GGT "),
        (None, ""),
        ("AAC", "ACC"),
        ("GGT", "AAC"),
        ("AAC", None),
    ]
    library_index = {"i7_sequence": "AAC", "i5_sequence": "GGT"}
    runs = [
        {
            "run_idx": idx,
            "used_i7_sequence": i7,
            "used_i5_sequence": i5,
            "library_index": library_index,
        }
        for idx, (i7, i5) in enumerate(entered_barcodes)
    ]
    mismatches_df = barcode_audits.find_index_mismatches(table(spark, "runs", runs))
    assert collect_sorted_rows(mismatches_df) == [
        (1, "not_entered"),
        (2, "i5_reverse_complement"),
        (3, "swapped"),
        (4, "different"),
    ]


def test_pool_balance_flags_only_runs_below_half_of_planned_share(spark):
    lab = LabBuilder()
    flow_cell = lab.flow_cell()
    for lane, bases in [(1, 10**17), (2, 10**17 - 1)]:
        lab.result(lab.run(1, 1, flow_cell, lane=lane), bases)
        lab.result(
            lab.run(1, 1, flow_cell, lane=lane, planned_output=Decimal(2)),
            6 * 10**17 - bases,
        )
    assert collect_sorted_rows(
        lanes.compute_pool_balance(get_flow_cell_results(lab.catalog(spark))).where(
            "is_starved"
        ),
        "lane",
    ) == [(2,)]


def test_outlier_must_exceed_five_mads_in_lane_with_at_least_five_results(spark):
    lab = LabBuilder()
    flow_cell = lab.flow_cell()
    q30_counts_by_lane = {
        1: [8949, 8990, 9000, 9010, 9010],
        2: [8950, 8990, 9000, 9010, 9010],
        3: [1, 9000, 9000, 9000],
    }
    for lane, counts in q30_counts_by_lane.items():
        for count in counts:
            lab.result(lab.run(1, 1, flow_cell, lane=lane), 10_000, (count, None, 0, 0))
    outliers_df = lanes.find_quality_outliers(get_flow_cell_results(lab.catalog(spark)))
    assert collect_sorted_rows(
        outliers_df, "lane", "q30_points", "lane_median", "lane_mad"
    ) == [(1, 8949, 9000, 10)]


def test_days_late_counts_calendar_days(spark):
    lab = LabBuilder()
    lab.job(1)
    for measured_at in (JUNE, JUNE.replace(hour=23), datetime(2025, 6, 2), None):
        lab.result(
            lab.run(1, lab.library(1, "L", expected_completion_at=JUNE)),
            measured_at=measured_at,
        )
    assert collect_sorted_rows(
        fulfilment.find_overdue_libraries(lab.catalog(spark)), "days_late"
    ) == [(None,), (0,), (1,)]


def test_sample_families_are_linked_by_sample_id_not_name(spark):
    lab = LabBuilder()
    lab.rows["libraries"] = [{"library_idx": idx, "is_pure": 0} for idx in (2, 3, 4)]
    lab.add("libraries", library_idx=1, is_pure=1, sample_idx=30)
    lab.rows["samples"] = [
        (10, "x", 1, 2),
        (20, "x", 1, 2),
        (20, "x", 1, 3),
        (30, "x", 1, 3),
        (40, "x", 1, 4),
    ]
    lab.add("samples", sample_idx=10, library_idx=4)
    families_df = relations.find_sample_families(lab.catalog(spark))
    assert collect_sorted_rows(families_df) == [
        (1, 1, 3, 3),
        (2, 1, 3, 3),
        (3, 1, 3, 3),
        (4, 4, 1, 1),
    ]


def test_storage_usage_rolls_up_by_directory_and_splits_across_projects(spark):
    storage_files = [
        ("/a/b", "f", 9, MAY),
        ("/a/b", "f", 3, JUNE),
        ("a//", "g", 4),
        ("/a/b", "h", None),
    ]
    storage_files = table(spark, "storage_files", storage_files)
    assert collect_sorted_rows(storage.compute_tree_usage(storage_files)) == [
        ("/", 0, 3, 7),
        ("/a", 1, 3, 7),
        ("/a/b", 2, 2, 3),
    ]

    lab = LabBuilder()
    lab.result(
        lab.run(lab.job(1), lab.library(1, "L")),
        rawdata=[make_rawdata_entry("/a/b"), make_rawdata_entry("a//", 2)],
    )
    lab.result(
        lab.run(lab.job(2), lab.library(2, "L")),
        rawdata=[make_rawdata_entry("/a/b"), make_rawdata_entry("/a", 3)],
    )
    assert collect_sorted_rows(
        storage.compute_project_usage(storage_files, lab.catalog(spark))
    ) == [(1, 2, 4, 5.5), (2, 1, 0, 1.5)]


def test_delivery_audits_detect_each_failure_type(spark):
    lab = LabBuilder()
    library_id = lab.library(lab.job(1), "S1")
    lab.job(2, merges="1,3")
    lab.rows["delivery_details"][0] |= {"status": "전송중", "request_read": "100pe"}
    lab.result(lab.run(1, library_id, lab.flow_cell("PE100")), loaded_at=JUNE)
    lab.result(
        lab.run(1, library_id, lab.flow_cell("se75")),
        counts=(0, 0, 0, 0),
        loaded_at=JULY,
    )
    catalog = lab.catalog(spark)
    requests_df = table(spark, "export_requests", [(1, "1", MAY), (2, "2", JUNE)])
    storage_files_df = table(
        spark, "storage_files", [("/v/r", "S1_1.fq.gz", 0), ("/v/r", "S10_2.fq.gz", 5)]
    )

    assert collect_sorted_rows(
        delivery_audits.find_empty_groups(requests_df, catalog)
    ) == [(3, "unknown_group")]
    assert collect_sorted_rows(
        delivery_audits.find_stale_reports(requests_df, catalog)
    ) == [(1, JUNE, JULY, 1, 1)]
    assert collect_sorted_rows(delivery_audits.find_premature_deliveries(catalog)) == [
        (1, library_id, "전송중", "failed_qc", 1)
    ]
    assert collect_sorted_rows(delivery_audits.find_read_mode_mismatches(catalog)) == [
        (1, library_id, "SE75", "PE100", 1, 200)
    ]
    missing_files_df = delivery_audits.missing_read_files(catalog, storage_files_df)
    assert collect_sorted_rows(missing_files_df, "mate", "finding") == [
        (1, "empty"),
        (2, "absent"),
    ]


def test_detects_duplicate_manifest_files(spark):
    content = '대상정보,데이터\n-\nS1,"h:/a\nh:/b\n"'
    files = [
        ("LIMS_1", None, content),
        ("LIMS_2", None, content),
        ("LIMS_3", None, ""),
        ("A", None, content),
    ]
    assert collect_sorted_rows(
        manifests.summarize_manifest_files(table(spark, "manifest_files", files))
    ) == [
        ("A", "ignored", 0, 0, 0, None),
        ("LIMS_1", "usable", 1, 2, 1, None),
        ("LIMS_2", "usable", 1, 2, 1, "LIMS_1"),
        ("LIMS_3", "unreadable", 0, 0, 1, None),
    ]

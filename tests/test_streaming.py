"""Streaming jobs must match the batch result regardless of micro-batch boundaries or restarts."""

import os
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from lanewise.folders import shared_folder
from lanewise.functions.paths import Remote
from lanewise.queries import sql, streams
from lanewise.sources.manifests import stream_manifest_folder
from lanewise.sources.tables import stream_table
from lanewise.streaming.deliveries import ExportRequests, ManifestPlans
from lanewise.streaming.results import (
    DailyThroughput,
    KitQualityTrend,
    LibraryQc,
    TargetReached,
)
from lanewise.streaming.scans import MatePairs, UploadSessions
from tests.building import LabBuilder, add_parquet_file, collect_sorted_rows

JOBS = {
    "library_qc": (streams.stream_library_qc, LibraryQc, "seq_results"),
    "daily_throughput": (
        streams.stream_daily_throughput,
        DailyThroughput,
        "seq_results",
    ),
    "kit_quality_trend": (
        streams.stream_kit_quality_trend,
        KitQualityTrend,
        "seq_results",
    ),
    "target_reached": (streams.stream_target_reached, TargetReached, "seq_results"),
    "transfer_plan": (streams.stream_manifest_plans, ManifestPlans, "manifest_files"),
    "export_demand": (
        streams.stream_export_requests,
        ExportRequests,
        "export_requests",
    ),
    "mate_pairs": (streams.stream_mate_pairs, MatePairs, "storage_files"),
    "upload_sessions": (
        streams.stream_upload_sessions,
        UploadSessions,
        "storage_files",
    ),
}


def timestamp_at_minute(minute: float) -> datetime:
    return datetime(2025, 3, 9, 1) + timedelta(minutes=minute)


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    job = MatePairs(spark, f"{tmp_path}/out")
    add_parquet_file(
        tmp_path, "storage_files", [("/d", "S_1.fq.gz", 1, timestamp_at_minute(0))]
    )
    assert collect_sorted_rows(
        job.catch_up(stream_table(spark, str(tmp_path), "storage_files")), "pairing"
    ) == [("r1_only",)]
    add_parquet_file(
        tmp_path, "storage_files", [("/d", "S_2.fq.gz", 1, timestamp_at_minute(60))]
    )
    os.utime(tmp_path / "storage_files.parquet" / "1.parquet", (1, 1))
    assert collect_sorted_rows(
        job.catch_up(stream_table(spark, str(tmp_path), "storage_files")), "pairing"
    ) == [("paired",)]


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    add_parquet_file(
        tmp_path, "storage_files", [("/d", "S_1.fq.gz", 1, timestamp_at_minute(0))]
    )
    streams.stream_mate_pairs(spark, str(tmp_path), f"{tmp_path}/out")
    assert (
        list(tmp_path.glob("out/progress/state/**/*.changelog"))
        and spark.conf.getAll == original_conf
    )


def test_late_write_merges_two_upload_sessions(spark, tmp_path):
    def process_writes(*writes: tuple[str, float]) -> list[tuple]:
        add_parquet_file(
            tmp_path,
            "storage_files",
            [("/d", name, 1, timestamp_at_minute(minute)) for name, minute in writes],
        )
        return collect_sorted_rows(
            UploadSessions(spark, f"{tmp_path}/out").catch_up(
                stream_table(spark, str(tmp_path), "storage_files")
            )
        )

    separate_session = (
        "/d",
        timestamp_at_minute(120.01),
        timestamp_at_minute(120.01),
        1,
        1,
    )
    assert process_writes(("a", 0), ("b", 30), ("c", 90), ("z", 120.01)) == [
        ("/d", timestamp_at_minute(0), timestamp_at_minute(30), 2, 2),
        ("/d", timestamp_at_minute(90), timestamp_at_minute(90), 1, 1),
        separate_session,
    ]
    assert process_writes(("a", 60), ("a", 0), ("a", -1)) == [
        ("/d", timestamp_at_minute(-1), timestamp_at_minute(90), 5, 3),
        separate_session,
    ]


def test_late_results_update_and_retract_target_reached_signal(spark, tmp_path):
    lab = LabBuilder()
    run = lab.run(lab.job(1), lab.library(1, "ordered one Gb"))

    def process_results(*results: tuple[float, int]) -> list[tuple]:
        add_parquet_file(
            tmp_path,
            "seq_results",
            [
                lab.result(
                    run, gb_tenths * 10**8, measured_at=timestamp_at_minute(minute)
                )
                for minute, gb_tenths in results
            ],
        )
        job = TargetReached(lab.catalog(spark), f"{tmp_path}/out")
        return collect_sorted_rows(
            job.catch_up(stream_table(spark, str(tmp_path), "seq_results")),
            "reached_at",
            "bases_then",
        )

    assert process_results((10, 6), (20, 4), (20, 1)) == [
        (timestamp_at_minute(20), 11 * 10**8)
    ]
    assert process_results((5, 4)) == [(timestamp_at_minute(10), 10**9)]
    assert process_results((0, -6)) == []


def test_in_order_results_do_not_read_log_or_leak_scratch_files(
    spark, tmp_path, monkeypatch
):
    lab = LabBuilder()
    run = lab.run(lab.job(1), lab.library(1, "ordered one Gb"))
    for i, gb_tenths in enumerate((6, 5, -9)):
        add_parquet_file(
            tmp_path,
            "seq_results",
            [lab.result(run, gb_tenths * 10**8, measured_at=timestamp_at_minute(i))],
        )
        os.utime(tmp_path / "seq_results.parquet" / f"{i}.parquet", (i + 1, i + 1))
    job = TargetReached(lab.catalog(spark), f"{tmp_path}/out")
    scratch_dir = Path(urlparse(shared_folder(spark)).path)
    monkeypatch.setattr(
        job._arrivals, "read", Mock(side_effect=AssertionError("the log was read"))
    )

    query = job.start(stream_table(spark, str(tmp_path), "seq_results", batch_bytes=1))
    initial_paths = {
        path for path in scratch_dir.iterdir() if not path.name.startswith("_")
    }
    query.awaitTermination()
    assert (
        query.lastProgress.batchId == 2 and set(scratch_dir.iterdir()) <= initial_paths
    )
    assert collect_sorted_rows(job.result(), "reached_at", "bases_then") == [
        (timestamp_at_minute(1), 11 * 10**8)
    ]


def test_manifest_files_are_planned_incrementally(spark, tmp_path):
    downloads = tmp_path / "downloads"
    downloads.mkdir()
    job = ManifestPlans(
        spark, f"{tmp_path}/out", Remote("u", "store.example"), downloads=str(downloads)
    )
    (downloads / "LIMS_1.csv").write_text(
        "대상정보,데이터\n-\nS1,h:/a\n", encoding="utf-8"
    )
    (downloads / "notes.csv").write_text(
        "대상정보,데이터\n-\nX,h:/a\n", encoding="utf-8"
    )
    assert job.catch_up(stream_manifest_folder(spark, str(downloads))).count() == 2

    # Synthetic bytes that are deliberately not valid text.
    (downloads / "LIMS_2.csv").write_bytes(b"\xff\xfe\x00\x80")
    (downloads / "LIMS_3.csv").write_text("대상정보,데이터\n-\nS3,\n", encoding="utf-8")
    plan_df = job.catch_up(stream_manifest_folder(spark, str(downloads)))
    assert collect_sorted_rows(plan_df, "sample_id", "action") == [
        ("S1", "copy"),
        ("S1", "directory"),
        ("S3", "directory"),
    ]
    assert collect_sorted_rows(job.folder.quarantine.read(), "reason") == [
        ("missing_column",),
        ("no_locations",),
    ]

    for name in ("LIMS_4.csv", "LIMS_5.csv"):
        (downloads / name).touch()
        job.catch_up(stream_manifest_folder(spark, str(downloads)))
    unreadable_df = job.folder.quarantine.read().where("reason = 'missing_column'")
    assert collect_sorted_rows(unreadable_df, "manifest_name") == [
        ("LIMS_2.csv",),
        ("LIMS_4.csv",),
        ("LIMS_5.csv",),
    ]

"""Streaming jobs that process all available data, then stop. Reruns with the same ``output`` read only new files."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.folders import scratch_folder
from lanewise.functions.paths import Remote
from lanewise.queries.transfers import PLACEHOLDER_REMOTE
from lanewise.sources.catalog import Catalog
from lanewise.sources.tables import stream_table
from lanewise.streaming.deliveries import ExportRequests, ManifestPlans
from lanewise.streaming.results import (
    DailyThroughput,
    KitQualityTrend,
    LibraryQc,
    TargetReached,
)
from lanewise.streaming.scans import MatePairs, UploadSessions


def stream_library_qc(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update each library's yield, quality rates and QC result as sequencing results arrive."""
    job = LibraryQc(
        Catalog.read(spark, folder), output or scratch_folder(spark, "stream")
    )
    return job.catch_up(stream_table(spark, folder, "seq_results"))


def stream_daily_throughput(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track result, read and base counts per day and read length, including late-arriving data."""
    job = DailyThroughput(spark, output or scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, folder, "seq_results"))


def stream_kit_quality_trend(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Monitor each index kit's Q30 fraction over seven-day sliding windows to detect a defective lot early."""
    job = KitQualityTrend(
        Catalog.read(spark, folder), output or scratch_folder(spark, "stream")
    )
    return job.catch_up(stream_table(spark, folder, "seq_results"))


def stream_target_reached(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit an event when a library reaches its ordered yield, so that sequencing can stop."""
    job = TargetReached(
        Catalog.read(spark, folder), output or scratch_folder(spark, "stream")
    )
    return job.catch_up(stream_table(spark, folder, "seq_results"))


def stream_manifest_plans(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    remote: Remote = PLACEHOLDER_REMOTE,
) -> DataFrame:
    """Write each new manifest's transfer plan to a table exactly once."""
    job = ManifestPlans(spark, output or scratch_folder(spark, "stream"), remote)
    return job.catch_up(stream_table(spark, folder, "manifest_files"))


def stream_export_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process export requests as they arrive, maintaining one up-to-date CSV file per job and a request log."""
    job = ExportRequests(
        Catalog.read(spark, folder), output or scratch_folder(spark, "stream")
    )
    return job.catch_up(stream_table(spark, folder, "export_requests"))


def stream_mate_pairs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Pair R1 and R2 files as they appear in storage scans, identifying missing and delayed mates."""
    job = MatePairs(spark, output or scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, folder, "storage_files"))


def stream_upload_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize each directory's writes to determine when it became idle and safe to copy."""
    job = UploadSessions(spark, output or scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, folder, "storage_files"))

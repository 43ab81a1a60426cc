"""Queries for manifests, their transfer plans and the stored files those plans would fetch."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lanewise.distributed.materialize import checkpoint
from lanewise.folders import scratch_folder
from lanewise.functions.paths import Remote
from lanewise.functions.times import is_before
from lanewise.operators import audits, file_selection, manifests
from lanewise.plans import transfers
from lanewise.sources.catalog import Catalog
from lanewise.sources.tables import read_table

# Used in transfer plans when the caller does not specify a user and host.
PLACEHOLDER_REMOTE = Remote(user="analyst", host="store.example")


def _load_parsed_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return manifests.parse_manifests(read_table(spark, folder, "manifest_files"))


def manifest_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the contents of each downloaded file, flagging files eligible for planning and duplicate downloads."""
    return manifests.summarize_manifest_files(
        read_table(spark, folder, "manifest_files")
    )


def manifest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered records of every manifest, each with a sample ID and its locations."""
    return manifests.get_manifest_records(_load_parsed_manifests(spark, folder))


def manifest_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per sample and storage directory listed in a manifest."""
    return manifests.get_manifest_locations(_load_parsed_manifests(spark, folder))


def manifest_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the manifest files, records and entries that cannot be planned, each with a rejection reason."""
    parsed = checkpoint(_load_parsed_manifests(spark, folder))
    return transfers.quarantine_manifests(
        parsed, output or scratch_folder(spark, "transfer")
    ).read()


def transfer_plan(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    remote: Remote = PLACEHOLDER_REMOTE,
) -> DataFrame:
    """Plan the steps to fetch the sample's compressed files for each manifest record."""
    manifest_files = read_table(spark, folder, "manifest_files")
    return transfers.plan_manifests(
        manifest_files, remote, output or scratch_folder(spark, "transfer")
    )


def transfer_plan_distinct(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    remote: Remote = PLACEHOLDER_REMOTE,
) -> DataFrame:
    """Plan the steps to fetch sample files with any extension, deduplicated by manifest, sample and directory."""
    manifest_files = read_table(spark, folder, "manifest_files")
    output = output or scratch_folder(spark, "transfer")
    return transfers.plan_manifests(
        manifest_files, replace(remote, suffix=""), output, distinct=True
    )


def report_transfer_plan(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    remote: Remote = PLACEHOLDER_REMOTE,
) -> DataFrame:
    """Build a transfer plan directly from the catalog for every delivery line that has passed QC."""
    return transfers.plan_from_catalog(
        Catalog.read(spark, folder), remote, output or scratch_folder(spark, "transfer")
    )


def select_files(spark: SparkSession, folder: str) -> DataFrame:
    """Select the stored files that each planned copy would fetch."""
    return file_selection.select_files(
        manifest_locations(spark, folder), read_table(spark, folder, "storage_files")
    )


def missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find planned copies that match no files, with the reason for each."""
    return file_selection.missing_files(
        manifest_locations(spark, folder), read_table(spark, folder, "storage_files")
    )


def transfer_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transfer size per manifest and storage volume."""
    return file_selection.transfer_volume(select_files(spark, folder))


def destination_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find files from different directories that would overwrite each other in a sample's destination folder."""
    scan_records = read_table(spark, folder, "storage_files")
    return file_selection.destination_conflicts(
        manifest_locations(spark, folder), scan_records
    )


def sample_prefix_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find samples whose planned copies would also fetch another sample's files."""
    return file_selection.find_prefix_collisions(select_files(spark, folder))


def transfer_batches(spark: SparkSession, folder: str, workers: int = 8) -> DataFrame:
    """Distribute each manifest's copies across transfer workers, balanced by total bytes."""
    return file_selection.assign_workers(select_files(spark, folder), workers)


def manifest_catalog_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each manifest against the catalog to find stale, missing and unknown locations."""
    return audits.reconcile_manifests(
        _load_parsed_manifests(spark, folder), Catalog.read(spark, folder)
    )


def transfer_resume(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff_date: str = "2025-07-01",
) -> DataFrame:
    """Record files available before ``cutoff_date`` as copied, then record and return those added or resized since."""
    output = output or scratch_folder(spark, "transfer")
    manifest_files = read_table(spark, folder, "manifest_files").where(
        is_before("saved_at", cutoff_date)
    )
    scan_records = read_table(spark, folder, "storage_files").where(
        is_before("listed_at", cutoff_date)
    )
    locations = manifests.get_manifest_locations(
        manifests.parse_manifests(manifest_files)
    )
    transfers.record_copies(
        file_selection.select_files(locations, scan_records), output
    )

    pending_copies = transfers.write_pending_copies(select_files(spark, folder), output)
    transfers.record_copies(pending_copies, output)
    return pending_copies

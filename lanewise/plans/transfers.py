"""Jobs that plan file transfers and track completed ones. They do not copy any files."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.distributed.materialize import checkpoint
from lanewise.functions.paths import Remote
from lanewise.functions.quality import DEFAULT_QC_THRESHOLDS, QcThresholds
from lanewise.operators.file_selection import COPY_KEY, find_pending_copies
from lanewise.operators.manifests import get_manifest_rejects, parse_manifests
from lanewise.operators.transfer_steps import (
    build_catalog_transfer_steps,
    build_transfer_steps,
)
from lanewise.sources.catalog import Catalog
from lanewise.sources.manifests import MANIFEST_PREFIX, read_manifest_folder
from lanewise.sources.stored_table import StoredTable


class TransferFolder:
    """The tables stored in the transfer jobs' output folder.

    ``plan`` holds the steps planned from manifests and ``quarantine`` the rejected input. ``catalog_plan`` holds
    the copies planned from the catalog. ``ledger`` records completed copies, and ``remaining`` the pending ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.plan = StoredTable(spark, f"{folder}/plan")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self.catalog_plan = StoredTable(spark, f"{folder}/catalog_plan")
        self.ledger = StoredTable(spark, f"{folder}/ledger", COPY_KEY)
        self.remaining = StoredTable(spark, f"{folder}/remaining")


def plan_transfers(
    spark: SparkSession,
    manifest_folder: str,
    remote: Remote,
    output: str,
    *,
    prefix: str = MANIFEST_PREFIX,
    distinct: bool = False,
    first_only: bool = False,
) -> DataFrame:
    """Plan transfers for the manifests in a folder whose names start with ``prefix``; fail if none match."""
    files = read_manifest_folder(spark, manifest_folder, prefix, first_only=first_only)
    return plan_manifests(files, remote, output, prefix=prefix, distinct=distinct)


def plan_manifests(
    files: DataFrame,
    remote: Remote,
    output: str,
    *,
    prefix: str = MANIFEST_PREFIX,
    distinct: bool = False,
) -> DataFrame:
    """Overwrite the plan and quarantine tables from a DataFrame of manifest files, and return the plan."""
    parsed = checkpoint(parse_manifests(files, prefix))
    quarantine_manifests(parsed, output)
    plan = TransferFolder(files.sparkSession, output).plan
    plan.replace(build_transfer_steps(parsed, remote, distinct=distinct))
    return plan.read()


def quarantine_manifests(parsed: DataFrame, output: str) -> StoredTable:
    """Overwrite the quarantine table with the rejects from the parsed manifests."""
    quarantine = TransferFolder(parsed.sparkSession, output).quarantine
    quarantine.replace(get_manifest_rejects(parsed))
    return quarantine


def plan_from_catalog(
    catalog: Catalog,
    remote: Remote,
    output: str,
    thresholds: QcThresholds = DEFAULT_QC_THRESHOLDS,
) -> DataFrame:
    """Write and return the copy steps for all libraries that are due for delivery and have passed QC."""
    steps = build_catalog_transfer_steps(catalog, remote, thresholds)
    plan = TransferFolder(steps.sparkSession, output).catalog_plan
    plan.replace(steps)
    return plan.read()


def write_pending_copies(selected_files: DataFrame, output: str) -> DataFrame:
    """Write and return the selected files that have no ledger entry matching their current size."""
    folder = TransferFolder(selected_files.sparkSession, output)
    folder.remaining.replace(
        find_pending_copies(selected_files, folder.ledger.read_or_empty(selected_files))
    )
    return folder.remaining.read()


def record_copies(copies: DataFrame, output: str) -> None:
    """Upsert completed copies into the ledger, with each file's size at copy time."""
    TransferFolder(copies.sparkSession, output).ledger.upsert(
        copies.select(*COPY_KEY, "size_bytes")
    )

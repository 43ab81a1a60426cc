"""Queries for storage inventory, usage and reclaimable space."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lanewise.folders import scratch_folder
from lanewise.functions.times import is_before
from lanewise.operators import file_lineage, statistics, storage
from lanewise.operators.lineage import sequenced_facts
from lanewise.plans.upserts import StorageInventory
from lanewise.queries.transfers import select_files
from lanewise.sources.catalog import Catalog
from lanewise.sources.stored_table import StoredTable
from lanewise.sources.tables import read_table


def storage_inventory_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff_date: str = "2025-07-01",
) -> DataFrame:
    """Build the inventory of current files from scans before ``cutoff_date``, then merge in the rest."""
    inventory = StorageInventory(spark, output or scratch_folder(spark, "inventory"))
    scan_records = read_table(spark, folder, "storage_files")
    is_before_cutoff = is_before("listed_at", cutoff_date)
    inventory.merge(scan_records.where(is_before_cutoff))
    inventory.merge(scan_records.where(~is_before_cutoff))
    return inventory.read()


def storage_tree_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the file count and total bytes of every folder, including its subfolders."""
    return storage.compute_tree_usage(read_table(spark, folder, "storage_files"))


def reclaimable_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Find directories with no deliverable results, ranked by size as cleanup candidates."""
    return storage.find_reclaimable_directories(
        read_table(spark, folder, "storage_files"), Catalog.read(spark, folder)
    )


def project_storage_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each project's storage usage in bytes, for chargeback."""
    return storage.compute_project_usage(
        read_table(spark, folder, "storage_files"), Catalog.read(spark, folder)
    )


def sample_file_lineage(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    samples: DataFrame | Iterable[int] | None = None,
) -> DataFrame:
    """Trace the given samples (all by default) to every stored file derived from them, for a recall or withdrawal."""
    scan_records = read_table(spark, folder, "storage_files")
    selected_files = select_files(spark, folder)
    lineage = StoredTable(spark, output or scratch_folder(spark, "lineage"))
    lineage.replace(
        file_lineage.trace_sample_files(
            Catalog.read(spark, folder), scan_records, selected_files, samples
        )
    )
    return lineage.read()


def approx_distinct_libraries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct libraries ingested per storage server and month, with subtotals."""
    return statistics.server_intake(sequenced_facts(Catalog.read(spark, folder)))

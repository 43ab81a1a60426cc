"""Queries for order fulfilment and the lab's operational metrics."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lanewise.folders import scratch_folder
from lanewise.functions.times import is_before
from lanewise.operators import fulfilment, relations, statistics, top_up
from lanewise.operators.lineage import sequenced_facts
from lanewise.plans.upserts import LibraryQcTable
from lanewise.sources.catalog import Catalog
from lanewise.sources.tables import read_table


def library_qc_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff_date: str = "2025-10-01",
) -> DataFrame:
    """Build the library yield and QC table from results loaded before ``cutoff_date``, then merge in the rest."""
    table = LibraryQcTable(spark, output or scratch_folder(spark, "library_qc"))
    catalog = Catalog.read(spark, folder)
    is_before_cutoff = is_before("loaded_at", cutoff_date)
    table.merge(catalog.seq_results.where(is_before_cutoff), catalog)
    table.merge(catalog.seq_results.where(~is_before_cutoff), catalog)
    return table.read()


def project_delivery_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each project's ready deliveries and the lines that failed QC or are still awaiting data."""
    return fulfilment.compute_project_readiness(Catalog.read(spark, folder))


def merged_group_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each library's yield across the members of a merged job, deduplicating shared results."""
    return relations.compute_merged_yield(Catalog.read(spark, folder))


def yield_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the libraries due for delivery that need more sequencing to reach their ordered yield."""
    return fulfilment.yield_shortfall(Catalog.read(spark, folder))


def top_up_lane_plan(
    spark: SparkSession, folder: str, lane_gb: Decimal = top_up.LANE_GB
) -> DataFrame:
    """Bin-pack libraries with a yield shortfall into new lanes by read mode, avoiding barcode collisions."""
    catalog = Catalog.read(spark, folder)
    capacities = top_up.get_lane_capacities(
        read_table(spark, folder, "lane_capacities")
    )
    return top_up.pack_lanes(
        top_up.compute_top_up_demands(catalog),
        lane_gb,
        sizes=capacities,
        spares=top_up.select_spare_indexes(catalog),
    )


def service_output_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Count the libraries in each job that meet the yield promised by its service."""
    return fulfilment.compute_service_fulfilment(Catalog.read(spark, folder))


def overdue_libraries(spark: SparkSession, folder: str) -> DataFrame:
    """Find libraries whose usable data arrived after the deadline or never arrived."""
    return fulfilment.find_overdue_libraries(Catalog.read(spark, folder))


def qc_pass_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute QC pass rates by species, route and customer tier, with all subtotals."""
    return statistics.compute_pass_rates(Catalog.read(spark, folder))


def library_size_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how closely fragment sizes match the requested size, by technician and kit."""
    return statistics.compute_fragment_size_accuracy(
        read_table(spark, folder, "libraries")
    )


def qc_review_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 5% sample of libraries for manual review, stratified by route and QC result."""
    return statistics.draw_stratified_sample(
        sequenced_facts(Catalog.read(spark, folder)), seed=seed
    )

"""Catalog data quality queries: snapshots, referential integrity, result validation and merge hierarchies."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.folders import scratch_folder
from lanewise.operators import audits, relations
from lanewise.operators.lineage import sequenced_facts
from lanewise.plans.snapshot import write_snapshot
from lanewise.plans.upserts import quarantine_results
from lanewise.sources.catalog import Catalog
from lanewise.sources.tables import read_table


def catalog_snapshot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a schema-validated snapshot of the catalog and return row, null and blank counts per column."""
    return write_snapshot(
        Catalog.read(spark, folder, verify=True),
        output or scratch_folder(spark, "snapshot"),
    )


def catalog_broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null and orphaned values of each foreign key. Reports silently drop these rows."""
    return audits.check_referential_integrity(Catalog.read(spark, folder))


def result_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine results with missing or invalid counts and return one row per validation error."""
    invalid_results = quarantine_results(
        read_table(spark, folder, "seq_results"),
        output or scratch_folder(spark, "validation"),
    )
    return invalid_results.selectExpr("seq_idx", "explode(faults) as fault")


def report_gap_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reason for each blank report line."""
    return audits.find_report_gaps(Catalog.read(spark, folder))


def double_counted_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Find libraries whose reported yield double-counts a result, once per starter, flow cell or directory."""
    return audits.find_double_counted_yield(
        sequenced_facts(Catalog.read(spark, folder))
    )


def read_mode_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find libraries sequenced both paired-end and single-end, with their QC result for each mode."""
    return audits.find_read_mode_conflicts(sequenced_facts(Catalog.read(spark, folder)))


def merge_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transitive closure of merged job membership. Exports resolve only direct members."""
    return relations.compute_merge_closure(read_table(spark, folder, "analysis_groups"))


def merge_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find jobs whose merge lists form a cycle."""
    return relations.find_merge_cycles(read_table(spark, folder, "analysis_groups"))


def shared_sample_families(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of libraries that share samples, to assess the impact of a mix-up or withdrawal."""
    return relations.find_sample_families(Catalog.read(spark, folder))

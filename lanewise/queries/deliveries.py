"""Pre- and post-delivery checks."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import delivery_audits
from lanewise.sources.catalog import Catalog
from lanewise.sources.tables import read_table


def empty_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find requested jobs that would produce no report file, with the reason for each."""
    return delivery_audits.find_empty_groups(
        read_table(spark, folder, "export_requests"), Catalog.read(spark, folder)
    )


def stale_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find jobs whose report should be resent because results were loaded after it was last requested."""
    return delivery_audits.find_stale_reports(
        read_table(spark, folder, "export_requests"), Catalog.read(spark, folder)
    )


def premature_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find delivery lines that were sent without having passed QC."""
    return delivery_audits.find_premature_deliveries(Catalog.read(spark, folder))


def read_mode_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find libraries sequenced in a different read mode from the one the customer ordered."""
    return delivery_audits.find_read_mode_mismatches(Catalog.read(spark, folder))


def missing_read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find read files that are referenced in customer reports but are empty or missing from storage."""
    return delivery_audits.missing_read_files(
        Catalog.read(spark, folder), read_table(spark, folder, "storage_files")
    )

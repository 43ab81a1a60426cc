"""Queries for the delivery report, its intermediate stages and its export."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lanewise.distributed.materialize import checkpoint
from lanewise.distributed.rollup import deduplicate_by_key
from lanewise.folders import scratch_folder
from lanewise.functions.quality import QUALITY_RATE_COLUMNS, mate_bases
from lanewise.functions.times import is_before
from lanewise.operators import groups, libraries, lineage, report
from lanewise.operators.lineage import LIBRARY_KEY, sequenced_facts
from lanewise.plans import export
from lanewise.sources.catalog import Catalog
from lanewise.sources.report_files import read_reports, write_reports
from lanewise.sources.tables import read_table


def resolve_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each export request to its jobs, or give the reason it matches none."""
    requests = read_table(spark, folder, "export_requests")
    resolved = groups.resolve_groups(
        requests, read_table(spark, folder, "analysis_groups")
    )
    return resolved.select(
        "request_id", "pos", "requested_idx", "analysis_group_idx", "outcome"
    )


def service_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's species and promised yield, flagging jobs that specify either one twice."""
    return groups.get_service_descriptors(read_table(spark, folder, "analysis_groups"))


def customer_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest tier among each job's customer contacts."""
    return groups.customer_tier(read_table(spark, folder, "analysis_groups"))


def analysis_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each job's analyses by route, including those that match no route."""
    return lineage.analysis_routes(Catalog.read(spark, folder))


def library_sample_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer-provided names of the samples in each library."""
    return lineage.get_library_sample_names(Catalog.read(spark, folder))


def usable_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliverable results: the run is in use, the flow cell has not failed and the raw data is final."""
    return lineage.usable_results(Catalog.read(spark, folder)).select(
        lineage.RESULT_COLUMNS
    )


def run_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the run-level fact table used by all reports, covering all three routes."""
    return lineage.build_run_facts(Catalog.read(spark, folder))


def apportion_bases(spark: SparkSession, folder: str) -> DataFrame:
    """Split each result's bases between its mates in proportion to their read lengths."""
    results = deduplicate_by_key(read_table(spark, folder, "seq_results"), ["seq_idx"])
    return results.select(
        "seq_idx", *(mate_bases(mate).alias(f"totalbases_{mate}") for mate in (1, 2))
    )


def library_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each library's ordered, planned and actual yield, read count and uncalled base rate."""
    return libraries.compute_library_yield(sequenced_facts(Catalog.read(spark, folder)))


def quality_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each library's Q30 and Q20 percentages per mate, weighted by base count."""
    library_quality = libraries.compute_library_quality(
        sequenced_facts(Catalog.read(spark, folder))
    )
    return library_quality.select(*LIBRARY_KEY, "is_paired", *QUALITY_RATE_COLUMNS)


def qc_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Return each library's QC result and any thresholds it failed."""
    library_quality = libraries.compute_library_quality(
        sequenced_facts(Catalog.read(spark, folder))
    )
    return library_quality.select(*LIBRARY_KEY, "qc_result", "missed_marks")


def library_kits_and_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """List the kits and read lengths used for each library."""
    return libraries.aggregate_kits_and_lengths(
        sequenced_facts(Catalog.read(spark, folder))
    )


def lane_labels(spark: SparkSession, folder: str) -> DataFrame:
    """List the flow cells and lanes on which each library was sequenced."""
    return libraries.aggregate_lane_labels(sequenced_facts(Catalog.read(spark, folder)))


def storage_locations(spark: SparkSession, folder: str) -> DataFrame:
    """List the servers and directories that hold each library's final raw data."""
    return libraries.aggregate_storage_locations(
        sequenced_facts(Catalog.read(spark, folder))
    )


def library_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the internal library summary, including the customer tier and analysis-only samples that reports omit."""
    return libraries.build_library_summary(Catalog.read(spark, folder))


def delivery_report(
    spark: SparkSession, folder: str, group_ids: Iterable[int] | None = None
) -> DataFrame:
    """Build the customer report for every delivery line of the given jobs (all jobs by default)."""
    return report.delivery_report(Catalog.read(spark, folder), group_ids)


def export_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all export requests, writing one CSV file per job, and return each job's export status."""
    catalog = Catalog.read(spark, folder, verify=True)
    requests = read_table(spark, folder, "export_requests", verify=True)
    return export.export_reports(
        catalog, requests, output or scratch_folder(spark, "export")
    )


def exported_report_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Round-trip every job's report through CSV and return the rows as recipients will see them."""
    reports_folder = export.ExportFolder(
        spark, output or scratch_folder(spark, "export")
    ).reports
    write_reports(
        checkpoint(report.report_rows(Catalog.read(spark, folder))), reports_folder
    )
    return read_reports(spark, reports_folder)


def export_reports_resume(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff_date: str = "2025-07-01",
) -> DataFrame:
    """Export requests made before ``cutoff_date``, then resume with all requests.

    Return one row per report file, with its row count and the attempt that wrote it.
    """
    output = output or scratch_folder(spark, "export")
    catalog = Catalog.read(spark, folder, verify=True)
    requests = read_table(spark, folder, "export_requests", verify=True)
    export.export_reports(
        catalog, requests.where(is_before("requested_at", cutoff_date)), output
    )
    export.export_reports(catalog, requests, output, resume=True)

    export_folder = export.ExportFolder(spark, output)
    row_counts = (
        read_reports(spark, export_folder.reports).groupBy("analysis_group_idx").count()
    )
    return row_counts.join(
        export_folder.status.read(), "analysis_group_idx"
    ).selectExpr("analysis_group_idx", "attempt", "count as n_rows")

"""Order fulfilment metrics: project readiness, yield shortfalls and overdue libraries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.ordering import with_rank
from lanewise.distributed.rollup import Measure, OrderedList, roll_up
from lanewise.functions.numbers import to_gigabases
from lanewise.functions.quality import (
    DEFAULT_QC_THRESHOLDS,
    QcThresholds,
    qc_result_counts,
)
from lanewise.functions.text import parse_bases
from lanewise.operators.groups import get_group_attributes
from lanewise.operators.libraries import compute_library_quality
from lanewise.operators.lineage import LIBRARY_KEY, sequenced_facts
from lanewise.operators.report import delivery_lines, libraries_due, reportable_groups
from lanewise.sources.catalog import Catalog


def _sum_library_bases(catalog: Catalog) -> DataFrame:
    return (
        sequenced_facts(catalog)
        .groupBy(*LIBRARY_KEY)
        .agg(F.sum("totalbases").alias("totalbases"))
    )


def compute_project_readiness(
    catalog: Catalog, thresholds: QcThresholds = DEFAULT_QC_THRESHOLDS
) -> DataFrame:
    """Count each project's passed, failed and pending delivery lines, and its groups whose lines all passed QC."""
    lines = delivery_lines(
        reportable_groups(catalog).where("project_idx is not null"),
        catalog.delivery_details,
    )
    group_counts = (
        skew_join(
            lines,
            compute_library_quality(sequenced_facts(catalog), marks=thresholds),
            LIBRARY_KEY,
            "left",
        )
        .groupBy("analysis_group_idx", "project_idx", "service_idx")
        .agg(F.count("*").alias("n_lines"), *qc_result_counts())
    )
    count_exprs = {
        "n_groups": F.lit(1),
        "n_ready_groups": F.expr("int(n_passed = n_lines)"),
        "n_lines": "n_lines",
        "n_passed": "n_passed",
        "n_failed": "n_failed",
        "n_pending": F.expr("n_lines - n_passed - n_failed"),
    }
    services = {"service_idx_array": OrderedList("service_idx", position="service_idx")}
    projects = roll_up(
        group_counts,
        ["project_idx"],
        {name: Measure(F.sum, expr) for name, expr in count_exprs.items()},
        services,
    )
    return projects.select("project_idx", *count_exprs, *services)


def compute_missing_output(catalog: Catalog) -> DataFrame:
    """Return the exact shortfall, ``missing_gb``, of each library due for delivery that is below its ordered output."""
    due_libraries = libraries_due(catalog.analysis_groups, catalog.delivery_details)
    sequenced_gb = to_gigabases(F.coalesce("totalbases", F.lit(0)))
    return (
        skew_join(
            due_libraries,
            catalog.libraries.select("library_idx", "library_output"),
            "library_idx",
        )
        .join(_sum_library_bases(catalog), LIBRARY_KEY, "left")
        .select(
            *LIBRARY_KEY,
            (F.col("library_output") - sequenced_gb)
            .cast("decimal(28,9)")
            .alias("missing_gb")
        )
        .where("missing_gb > 0")
    )


def yield_shortfall(catalog: Catalog) -> DataFrame:
    """Rank the shortfalls from :func:`compute_missing_output` within each analysis group, largest first."""
    ranked = with_rank(
        compute_missing_output(catalog),
        ["analysis_group_idx"],
        "missing_gb",
        "shortfall_rank",
        descending=True,
    )
    return ranked.select(
        *LIBRARY_KEY, "missing_gb", F.col("shortfall_rank").cast("int")
    )


def compute_service_fulfilment(catalog: Catalog) -> DataFrame:
    """Return each analysis group's service target in bases per library, and the number of libraries that meet it."""
    yield_targets = get_group_attributes(catalog.analysis_groups).select(
        "analysis_group_idx", parse_bases("service_output").alias("promised_bases")
    )
    return (
        skew_join(_sum_library_bases(catalog), yield_targets, "analysis_group_idx")
        .groupBy("analysis_group_idx", "promised_bases")
        .agg(
            F.count("*").alias("n_libraries"),
            F.expr("count_if(totalbases >= promised_bases) as n_met"),
        )
        .selectExpr(
            "analysis_group_idx",
            "n_libraries",
            "promised_bases",
            "nvl2(promised_bases, n_met, null) as n_met",
        )
    )


def find_overdue_libraries(catalog: Catalog) -> DataFrame:
    """Find libraries with a deadline whose latest usable result was measured after it, or that have no such result."""
    latest_measurements = (
        sequenced_facts(catalog)
        .groupBy("library_idx")
        .agg(F.max("measured_at").alias("last_measured_at"))
    )
    return (
        catalog.libraries.where("expected_completion_at is not null")
        .join(latest_measurements, "library_idx", "left")
        .where("last_measured_at is null or last_measured_at > expected_completion_at")
        .selectExpr(
            "library_idx",
            "expected_completion_at",
            "last_measured_at",
            "datediff(date(last_measured_at), date(expected_completion_at)) as days_late",
        )
    )

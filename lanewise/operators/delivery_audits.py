"""Data quality audits to run before and after a delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import checkpoint
from lanewise.distributed.rollup import OrderedList, roll_up
from lanewise.functions.paths import R1_ENDING, R2_ENDING
from lanewise.functions.quality import (
    PASSED,
    DEFAULT_QC_THRESHOLDS,
    QcThresholds,
    canonical_read_mode,
    is_paired_end,
)
from lanewise.functions.text import is_blank
from lanewise.operators.file_lineage import (
    match_files_to_libraries,
    get_library_file_prefixes,
)
from lanewise.operators.groups import has_descriptor_conflict, get_requested_groups
from lanewise.operators.libraries import compute_library_quality
from lanewise.operators.lineage import LIBRARY_KEY, sequenced_facts
from lanewise.operators.report import delivery_lines, libraries_due, reportable_groups
from lanewise.sources.catalog import Catalog

# Delivery line statuses that count as sent: "done" and "sending".
SENT_STATUSES = ("완료", "전송중")


def _get_delivery_facts(catalog: Catalog) -> DataFrame:
    due_libraries = libraries_due(reportable_groups(catalog), catalog.delivery_details)
    return skew_join(sequenced_facts(catalog), due_libraries, LIBRARY_KEY, "left_semi")


def find_empty_groups(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Find the requested analysis groups that an export would skip, without computing any reports.

    ``reason`` is the first of ``unknown_group``, ``conflict``, ``no_delivery`` and ``no_lines`` that applies.
    """
    groups = catalog.analysis_groups.withColumn(
        "is_conflict", has_descriptor_conflict()
    )
    deliveries = catalog.delivery_details.selectExpr(
        "auto_delivery_group_idx", "true as has_lines"
    ).distinct()
    requested_groups = get_requested_groups(requests, catalog.analysis_groups).join(
        groups, "analysis_group_idx", "left"
    )
    reason_expr = """case when is_conflict is null then 'unknown_group'
                     when is_conflict then 'conflict'
                     when auto_delivery_group_idx is null then 'no_delivery'
                     when has_lines is null then 'no_lines' end as reason"""
    groups_with_deliveries = skew_join(
        requested_groups, deliveries, "auto_delivery_group_idx", "left"
    )
    return groups_with_deliveries.selectExpr("analysis_group_idx", reason_expr).where(
        "reason is not null"
    )


def find_stale_reports(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Find analysis groups whose customer report is stale because results were loaded after the last request."""
    requested_groups = get_requested_groups(requests, catalog.analysis_groups)
    return (
        skew_join(_get_delivery_facts(catalog), requested_groups, "analysis_group_idx")
        .where("loaded_at > last_requested_at")
        .groupBy("analysis_group_idx", "last_requested_at")
        .agg(
            F.max("loaded_at").alias("last_loaded_at"),
            F.count_distinct("library_idx").alias("n_libraries"),
            F.count_distinct("seq_idx").alias("n_new_results"),
        )
    )


def find_premature_deliveries(
    catalog: Catalog, thresholds: QcThresholds = DEFAULT_QC_THRESHOLDS
) -> DataFrame:
    """Find sent or in-progress delivery lines whose library has not passed QC (``failed_qc`` or ``no_verdict``)."""
    sent_details = catalog.delivery_details.where(F.col("status").isin(*SENT_STATUSES))
    line_counts = (
        delivery_lines(catalog.analysis_groups, sent_details)
        .groupBy(*LIBRARY_KEY, "status")
        .count()
    )
    return (
        line_counts.join(
            compute_library_quality(sequenced_facts(catalog), marks=thresholds),
            LIBRARY_KEY,
            "left",
        )
        .where(~F.col("qc_result").eqNullSafe(PASSED))
        .selectExpr(
            *LIBRARY_KEY,
            "status",
            "nvl2(qc_result, 'failed_qc', 'no_verdict') as finding",
            "count as n_lines"
        )
    )


def find_read_mode_mismatches(catalog: Catalog) -> DataFrame:
    """Count each library's results and bases sequenced in a read mode that none of its delivery lines requested.

    Read modes are normalized before comparison. Blank modes, whether requested or sequenced, are ignored.
    """

    def normalize_read_mode(df: DataFrame, column: str) -> DataFrame:
        return df.where(~is_blank(column)).withColumn(
            "read_mode", canonical_read_mode(column)
        )

    lines = delivery_lines(
        catalog.analysis_groups,
        normalize_read_mode(catalog.delivery_details, "request_read"),
    )
    requested_modes = roll_up(
        lines,
        LIBRARY_KEY,
        lists={"ordered_modes": OrderedList("read_mode", position=F.lit(0))},
    )
    group_keys = [*LIBRARY_KEY, "read_mode"]
    return (
        normalize_read_mode(sequenced_facts(catalog), "read_mode")
        .select(*group_keys, "seq_idx", "totalbases")
        .distinct()
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_results"), F.sum("totalbases").alias("totalbases"))
        .join(requested_modes, LIBRARY_KEY)
        .where("find_in_set(read_mode, ordered_modes) = 0")
        .select(*group_keys, "ordered_modes", "n_results", "totalbases")
    )


def missing_read_files(catalog: Catalog, file_listings: DataFrame) -> DataFrame:
    """Find mates whose read files are absent or all empty, per library and directory referenced by a report.

    Files are matched to libraries by the longest ``<library_name>_`` prefix within their directory.
    R2 is expected if any of the results is paired-end. Unnamed libraries are skipped.
    """
    expected_mates = checkpoint(
        _get_delivery_facts(catalog)
        .where("library_name != '' and rawdata_path is not null")
        .selectExpr(
            *LIBRARY_KEY,
            "rawdata_path as dir_path",
            "library_name || '_' as start",
            "read_mode"
        )
        .withColumn(
            "mate",
            F.explode(
                F.sequence(F.lit(1), F.when(is_paired_end("read_mode"), 2).otherwise(1))
            ),
        )
        .drop("read_mode")
        .distinct()
    )
    file_name = F.col("file_name")
    mate = F.when(file_name.endswith(R1_ENDING), 1).when(
        file_name.endswith(R2_ENDING), 2
    )
    read_files = match_files_to_libraries(
        file_listings.where(mate.isNotNull()),
        get_library_file_prefixes(catalog).drop("library_idx"),
    )
    join_keys = ["dir_path", "start", "mate"]
    actual_mates = (
        read_files.withColumn("mate", mate)
        .groupBy(*join_keys)
        .agg(F.expr("bool_and(size_bytes <=> 0) as is_empty"))
    )
    return (
        skew_join(expected_mates, actual_mates, join_keys, "left")
        .where("is_empty is not false")
        .selectExpr(
            *LIBRARY_KEY,
            "dir_path",
            "mate",
            "if(is_empty, 'empty', 'absent') as finding"
        )
    )

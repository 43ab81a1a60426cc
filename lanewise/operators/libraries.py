"""Aggregate run facts to one row per analysis group and library: yield, quality rates, QC result and list columns.

Rates are ratios of sums, never means of per-run rates. Each sum ignores nulls independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.rollup import Measure, OrderedList, roll_up
from lanewise.functions import ColumnOrName, quality
from lanewise.functions.numbers import (
    format_amount,
    to_gigabases,
    percentage,
    count_as_decimal,
)
from lanewise.functions.quality import (
    QUALITY_COUNT_COLUMNS,
    QUALITY_RATE_COLUMNS,
    DEFAULT_QC_THRESHOLDS,
    QcThresholds,
)
from lanewise.functions.text import is_blank
from lanewise.operators.groups import get_group_attributes
from lanewise.operators.lineage import (
    LIBRARY_KEY,
    build_analysis_only_facts,
    get_libraries_with_delivery_names,
    sequenced_facts,
)
from lanewise.sources.catalog import Catalog
from lanewise.sources.schemas import REPORT_SCHEMA

SUMMARY_COLUMNS = [
    *LIBRARY_KEY,
    "delivery_name_array",
    "library_name",
    "kit_array",
    "service_idx",
    "library_output",
    "request_library_size",
    "library_size",
    "planned_output",
    "real_output",
    "totalbases",
    "totalreads",
    "readlength_array",
    "fastqc_array",
    "rawdata_path_array",
    "n_rate",
    *QUALITY_RATE_COLUMNS,
    "qc_result",
    "customer_class",
    "species",
    "service_output",
]


def _sum_measures(*columns: str) -> dict[str, Measure]:
    """Build measures that sum counts as decimals, so invalid counts in one library cannot overflow and fail the job."""
    return {name: Measure(F.sum, count_as_decimal(name)) for name in columns}


def cast_counts_to_bigint(totals: DataFrame) -> DataFrame:
    """Cast the base and read totals to bigint, returning null on overflow."""
    return totals.withColumns(
        {name: F.col(name).try_cast("bigint") for name in ("totalbases", "totalreads")}
    )


def _yield_measures() -> dict[str, Measure]:
    measures = {
        "n_facts": Measure(F.sum, F.lit(1)),
        "planned_output": Measure(F.sum, "planned_output"),
    }
    return measures | _sum_measures("totalbases", "totalreads", "n_count")


def quality_measures() -> dict[str, Measure]:
    """Return the per-library measures required by :func:`evaluate_qc`."""
    return {
        **_sum_measures("totalbases", "totalreads", *QUALITY_COUNT_COLUMNS),
        "totalbases_1": Measure(F.sum, quality.mate_bases(1)),
        "totalbases_2": Measure(F.sum, quality.mate_bases(2)),
        "first_run_group": Measure(F.min, "run_group_idx"),
        "first_paired_run_group": Measure(
            F.min, F.when(quality.is_paired_end("read_mode"), F.col("run_group_idx"))
        ),
    }


def _kit_and_length_lists() -> dict[str, OrderedList]:
    return {
        "kit_array": OrderedList("kit", position="library_index.library_index_idx"),
        "readlength_array": OrderedList("readlength", position="seq_idx"),
    }


def _lane_list() -> dict[str, OrderedList]:
    mate_suffix = F.when(is_blank("r2_report_path"), ": R1 ").otherwise(": R1 R2")
    label = F.concat(
        "flow_cell_id", F.lit(" Lane"), F.col("lane").cast("string"), mate_suffix
    )
    return {
        "fastqc_array": OrderedList(label, position="run_group_idx", after=["lane"])
    }


def _location_list() -> dict[str, OrderedList]:
    location = F.concat("server_ip", F.lit(":"), "rawdata_path")
    return {
        "rawdata_path_array": OrderedList(
            location, before=["server_ip"], position="rawdata_path_idx"
        )
    }


def _format_amounts(totals: DataFrame) -> DataFrame:
    formatted_totals = totals.withColumns(
        {
            "library_output": format_amount("library_output"),
            "planned_output": format_amount("planned_output"),
            "real_output": format_amount(to_gigabases("totalbases")),
            # Rounding to two decimal places depends only on the third, so three places are enough.
            "n_rate": format_amount(percentage("n_count", "totalbases", places=3)),
        }
    )
    return cast_counts_to_bigint(formatted_totals)


def evaluate_qc(
    totals: DataFrame,
    marks: QcThresholds = DEFAULT_QC_THRESHOLDS,
    is_paired: ColumnOrName | None = None,
) -> DataFrame:
    """Add ``is_paired``, the four rates, ``qc_result`` and ``missed_marks`` to :func:`quality_measures` totals.

    By default, ``is_paired`` is derived from the read mode of the library's lowest-numbered run group.
    """
    if is_paired is None:
        is_paired = F.expr("first_paired_run_group <=> first_run_group")
    rates = {
        quality.rate_column_name(score, mate): percentage(
            quality.count_column_name(score, mate), f"r{mate}_bases", places=1
        )
        for score, mate in quality.SCORES_AND_MATES
    }
    return (
        totals.withColumn("is_paired", is_paired)
        # Single-end runs have no R2 bases, so their R2 rates use the R1 bases as the denominator.
        .withColumns(
            {
                "r1_bases": F.col("totalbases_1"),
                "r2_bases": F.expr("if(is_paired, totalbases_2, totalbases_1)"),
            }
        )
        .withColumns(rates)
        .withColumn("missed_marks", quality.failed_thresholds("is_paired", marks))
        .withColumns(
            {
                "qc_result": quality.verdict("totalbases", "missed_marks"),
                "missed_marks": F.expr(
                    "if(totalbases is null or missed_marks = '', null, missed_marks)"
                ),
                # Invalid counts can overflow a rate column; use try_cast so one library cannot fail the job.
                **{
                    name: F.col(name).try_cast(REPORT_SCHEMA[name])
                    for name in QUALITY_RATE_COLUMNS
                },
            }
        )
    )


def compute_library_yield(facts: DataFrame) -> DataFrame:
    """Compute each library's ordered, planned and actual output, read count and rate of uncalled bases."""
    totals = roll_up(facts, [*LIBRARY_KEY, "library_output"], _yield_measures())
    return _format_amounts(totals).select(
        *LIBRARY_KEY,
        "n_facts",
        "totalbases",
        "totalreads",
        "library_output",
        "planned_output",
        "real_output",
        "n_rate",
    )


def compute_library_quality(
    facts: DataFrame,
    *passthrough_cols: str,
    marks: QcThresholds = DEFAULT_QC_THRESHOLDS,
) -> DataFrame:
    """Compute each library's base and read counts, quality rates and QC result.

    ``passthrough_cols`` are extra columns to keep; they must be constant within each analysis group and library.
    """
    group_keys = [*LIBRARY_KEY, *passthrough_cols]
    return cast_counts_to_bigint(
        evaluate_qc(roll_up(facts, group_keys, quality_measures()), marks)
    ).select(
        *group_keys,
        "totalbases",
        "totalreads",
        "is_paired",
        *QUALITY_RATE_COLUMNS,
        "qc_result",
        "missed_marks",
    )


def aggregate_kits_and_lengths(facts: DataFrame) -> DataFrame:
    """Collect each library's kits, ordered by library index id, and read lengths, ordered by result id."""
    return roll_up(facts, LIBRARY_KEY, lists=_kit_and_length_lists()).select(
        *LIBRARY_KEY, "kit_array", "readlength_array"
    )


def aggregate_lane_labels(facts: DataFrame) -> DataFrame:
    """Collect each library's lanes and the mates that have a report, e.g. ``FC1 Lane2: R1 R2``, in flow cell order."""
    return roll_up(facts, LIBRARY_KEY, lists=_lane_list()).select(
        *LIBRARY_KEY, "fastqc_array"
    )


def aggregate_storage_locations(facts: DataFrame) -> DataFrame:
    """Collect each library's ``server:directory`` entries, ordered by server and then by record id."""
    return roll_up(facts, LIBRARY_KEY, lists=_location_list()).selectExpr(
        *LIBRARY_KEY, "rawdata_path_array", "rawdata_path_array_size as n_locations"
    )


def build_sequenced_summary(
    catalog: Catalog, marks: QcThresholds = DEFAULT_QC_THRESHOLDS
) -> DataFrame:
    """Build the full report summary per analysis group and library in a single pass over the facts."""
    totals = roll_up(
        sequenced_facts(catalog),
        LIBRARY_KEY,
        _yield_measures() | quality_measures(),
        _kit_and_length_lists() | _lane_list() | _location_list(),
    )
    summary = skew_join(
        evaluate_qc(totals, marks),
        get_libraries_with_delivery_names(catalog),
        "library_idx",
    )
    summary = skew_join(
        summary, get_group_attributes(catalog.analysis_groups), "analysis_group_idx"
    )
    return _format_amounts(summary).select(SUMMARY_COLUMNS)


def build_library_summary(
    catalog: Catalog, marks: QcThresholds = DEFAULT_QC_THRESHOLDS
) -> DataFrame:
    """Union :func:`build_sequenced_summary` with one row per delivery name of each group's analysis-only samples."""
    delivery_names = (
        build_analysis_only_facts(catalog)
        .select("analysis_group_idx", "delivery_name_array")
        .distinct()
    )
    analysis_only_summary = skew_join(
        delivery_names,
        get_group_attributes(catalog.analysis_groups),
        "analysis_group_idx",
    )
    return build_sequenced_summary(catalog, marks).unionByName(
        analysis_only_summary, allowMissingColumns=True
    )

"""Data quality checks on the catalog that explain missing, inflated or unreliable report values."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import fanout_join, skew_join
from lanewise.distributed.materialize import checkpoint, with_expensive_columns
from lanewise.distributed.rollup import (
    Measure,
    distinct_per_column_set,
    deduplicate_by_key,
    roll_up,
)
from lanewise.functions import quality
from lanewise.functions.numbers import sum_or_zero
from lanewise.functions.quality import (
    QUALITY_COUNT_COLUMNS,
    SCORES_AND_MATES,
    DEFAULT_QC_THRESHOLDS,
    QcThresholds,
    count_column_name,
)
from lanewise.operators import lineage
from lanewise.operators.libraries import evaluate_qc, quality_measures
from lanewise.operators.lineage import LIBRARY_KEY
from lanewise.operators.manifests import (
    SAMPLE_KEY,
    get_manifest_locations,
    get_records_with_valid_id,
)
from lanewise.operators.report import libraries_due, reportable_groups
from lanewise.sources.catalog import Catalog
from lanewise.sources.schemas import CATALOG_SCHEMAS

# The table referenced by each foreign key. The referenced column has the same name as the key.
FOREIGN_KEY_TARGETS = {
    "analysis_group_idx": "analysis_groups",
    "auto_delivery_group_idx": "analysis_groups",
    "library_idx": "libraries",
    "sample_idx": "samples",
    "run_idx": "runs",
    "run_group_idx": "run_groups",
}
FOREIGN_KEYS = {
    "analyses": ("analysis_group_idx", "library_idx", "sample_idx", "run_idx"),
    "delivery_details": ("auto_delivery_group_idx", "library_idx"),
    "libraries": ("sample_idx",),
    "samples": ("library_idx",),
    "run_run_group": ("run_idx", "run_group_idx"),
    "seq_results": ("run_idx",),
}


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def profile_columns(catalog: Catalog) -> DataFrame:
    """Count rows, nulls and blank strings for every catalog column, scanning each table once."""

    def build_stats_expr(name: str, data_type: str) -> str:
        blanks = (
            f"count_if(trim(`{name}`) = '')"
            if data_type == "string"
            else "bigint(null)"
        )
        nulls = f"count_if(`{name}` is null)"
        return f"struct('{name}' as column_name, count(*) as n_rows, {nulls} as n_null, {blanks} as n_blank)"

    return _union(
        catalog.table(table)
        .selectExpr(
            f"array({', '.join(build_stats_expr(*column) for column in schema.items())}) as columns"
        )
        .selectExpr(f"'{table}' as table_name", "inline(columns)")
        for table, schema in CATALOG_SCHEMAS.items()
    )


def check_referential_integrity(catalog: Catalog) -> DataFrame:
    """Count null and dangling references for each foreign key."""
    references = _union(
        catalog.table(table)
        .unpivot([], list(columns), "link", "id")
        .withColumn("source", F.lit(table))
        for table, columns in FOREIGN_KEYS.items()
    )
    target_keys = _union(
        catalog.table(table).selectExpr(
            f"'{fk_col}' as link", f"{fk_col} as id", "true as is_found"
        )
        for fk_col, table in FOREIGN_KEY_TARGETS.items()
    )
    reference_counts = (
        references.groupBy("source", "link", "id")
        .agg(F.count("*").alias("n"))
        .join(target_keys.distinct(), ["link", "id"], "left")
        .selectExpr(
            "source || '.' || link as link_name",
            "n",
            "id",
            "id is not null and is_found is null as dangles",
        )
    )
    # Add a zero-count row per foreign key so that empty tables still appear in the result.
    fk_names = [
        f"{table}.{fk_col}"
        for table, columns in FOREIGN_KEYS.items()
        for fk_col in columns
    ]
    zero_counts = reference_counts.sparkSession.range(1).select(
        F.explode(F.lit(fk_names)).alias("link_name"), F.lit(0).alias("n")
    )
    return (
        reference_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("link_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr("sum(if(id is null, n, 0)) as n_null"),
            F.expr("sum(if(dangles, n, 0)) as n_dangling"),
            F.count_if("dangles").alias("n_missing_ids"),
        )
    )


def _result_fault_conditions() -> dict[str, Column]:
    count_cols = ", ".join(
        ["totalbases", "totalreads", "n_count", *QUALITY_COUNT_COLUMNS]
    )
    exceeds_total = (
        F.col(count_column_name(score, mate)) > F.col(f"totalbases_{mate}")
        for score, mate in SCORES_AND_MATES
    )
    return {
        "no_bases": F.expr("coalesce(totalbases, 0) = 0"),
        "no_lengths": F.expr("coalesce(bigint(readlength_1) + readlength_2, 0) = 0"),
        "no_quality": F.expr(
            """q30_more_bases_r1 is null or q20_more_bases_r1 is null
               or readlength_2 > 0 and (q30_more_bases_r2 is null or q20_more_bases_r2 is null)"""
        ),
        "negative": F.expr(f"least({count_cols}) < 0"),
        "q30_over_q20": F.expr(
            "q30_more_bases_r1 > q20_more_bases_r1 or q30_more_bases_r2 > q20_more_bases_r2"
        ),
        "over_bases": reduce(or_, exceeds_total),
    }


def find_invalid_results(results: DataFrame) -> DataFrame:
    """Return deduplicated results with missing or invalid counts, keeping all columns and adding a ``faults`` list."""
    checks = _result_fault_conditions()
    with_mate_bases = results.withColumns(
        {f"totalbases_{mate}": quality.mate_bases(mate) for mate in (1, 2)}
    )
    invalid = deduplicate_by_key(
        with_expensive_columns(with_mate_bases, checks).where(" or ".join(checks)),
        ["seq_idx"],
    )
    faults = F.array_compact(
        F.array(*(F.when(F.col(fault), fault) for fault in checks))
    )
    return invalid.select(*results.columns, faults.alias("faults"))


def find_report_gaps(catalog: Catalog) -> DataFrame:
    """Return the first missing lineage step for each library that has no data in a report."""
    run_states = (
        lineage.get_runs_in_use(catalog)
        .selectExpr("run_idx", "true as in_use")
        .join(
            _flag_runs(lineage.get_valid_flow_cell_links(catalog), "on_flow_cell"),
            "run_idx",
            "left",
        )
        .join(
            _flag_runs(
                lineage.explode_final_entries(catalog.seq_results), "has_final_data"
            ),
            "run_idx",
            "left",
        )
    )
    lineage_flags = (
        skew_join(lineage.get_bookings(catalog), run_states, "run_idx", "left")
        .groupBy(*LIBRARY_KEY)
        .agg(
            F.lit(True).alias("is_analysed"),
            F.bool_or("in_use").alias("has_run"),
            F.bool_or("on_flow_cell").alias("has_flow_cell"),
            F.expr("bool_or(on_flow_cell and has_final_data) as has_data"),
        )
    )
    sample_routes = lineage.get_libraries_with_samples(catalog).select(
        "library_idx", "route"
    )
    libraries = catalog.libraries.selectExpr(
        "library_idx", "true as is_known", "size(started_by) > 0 as was_started"
    )
    reason = """case when service_idx is null or project_idx is null then 'no_project'
                     when is_known is null then 'no_library'
                     when is_analysed is null then 'no_analysis'
                     when route is null then 'no_sample'
                     when was_started is not true then 'no_library_group'
                     when has_run is null then 'no_run'
                     when has_flow_cell is null then 'no_flow_cell'
                     when has_data is null then 'no_final_data' end as reason"""
    due_libraries = libraries_due(reportable_groups(catalog), catalog.delivery_details)
    return (
        skew_join(
            due_libraries,
            libraries.join(sample_routes, "library_idx", "left"),
            "library_idx",
            "left",
        )
        .join(lineage_flags, LIBRARY_KEY, "left")
        .selectExpr(*LIBRARY_KEY, reason)
        .where("reason is not null")
    )


def _flag_runs(df: DataFrame, flag_col: str) -> DataFrame:
    return df.select("run_idx").distinct().withColumn(flag_col, F.lit(True))


def find_double_counted_yield(facts: DataFrame) -> DataFrame:
    """Return libraries with double-counted results, with their deduplicated base count and the causes."""

    def has_multiple_values(*columns: str) -> Column:
        value = F.struct(*columns)
        return F.min(value) != F.max(value)

    # Each result is joined to every ``started_by`` value of its library, so that fan-out can be detected per result.
    causes = {
        "by_starter": ["started_by"],
        "by_run_group": ["run_group_idx"],
        "by_path": lineage.PATH_KEY,
    }
    results = facts.groupBy(*LIBRARY_KEY, "seq_idx", "totalbases").agg(
        F.count("*").alias("n_facts"),
        *(
            has_multiple_values(*columns).alias(cause)
            for cause, columns in causes.items()
        ),
    )
    return (
        results.groupBy(*LIBRARY_KEY)
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.count("*").alias("n_results"),
            F.expr("sum(totalbases * n_facts) as reported_bases"),
            F.sum("totalbases").alias("true_bases"),
            *(F.bool_or(cause).alias(cause) for cause in causes),
        )
        .where("n_facts > n_results")
    )


def find_read_mode_conflicts(
    facts: DataFrame, thresholds: QcThresholds = DEFAULT_QC_THRESHOLDS
) -> DataFrame:
    """Return libraries with both paired-end and single-end facts, with their QC result under each mode."""
    paired = quality.is_paired_end("read_mode")
    counts = {
        "n_paired": Measure(F.sum, paired.cast("int")),
        "n_single": Measure(F.sum, (~paired).cast("int")),
    }
    conflicts = roll_up(facts, LIBRARY_KEY, quality_measures() | counts).where(
        "n_paired > 0 and n_single > 0"
    )
    for name, is_paired in (("result_if_paired", True), ("result_if_single", False)):
        conflicts = evaluate_qc(
            conflicts, thresholds, F.lit(is_paired)
        ).withColumnRenamed("qc_result", name)
    return conflicts.select(
        *LIBRARY_KEY, *counts, "result_if_paired", "result_if_single"
    )


def failed_flow_cell_impact(catalog: Catalog) -> DataFrame:
    """Aggregate the affected runs, affected libraries and lost planned Gb per failed flow cell and job.

    ``n_unrecovered`` counts the affected libraries that still have no sequencing facts.
    """
    keys = ["run_group_idx", "analysis_group_idx"]
    failed_flow_cells = catalog.run_groups.where(
        F.col("status") == lineage.FAILED_FLOW_CELL
    )
    links = skew_join(
        lineage.get_flow_cell_links(catalog),
        failed_flow_cells,
        "run_group_idx",
        "left_semi",
    )
    runs = skew_join(
        links,
        lineage.get_runs_in_use(catalog).select("run_idx", "planned_output"),
        "run_idx",
    )
    recovered = (
        lineage.sequenced_facts(catalog)
        .selectExpr(*LIBRARY_KEY, "true as is_recovered")
        .distinct()
    )
    affected = skew_join(
        skew_join(lineage.get_bookings(catalog), runs, "run_idx"),
        recovered,
        LIBRARY_KEY,
        "left",
    )
    return (
        distinct_per_column_set(
            affected,
            keys,
            ["run_idx", "planned_output"],
            ["library_idx", "is_recovered"],
        )
        .groupBy(*keys)
        .agg(
            F.count("run_idx").alias("n_runs"),
            F.count("library_idx").alias("n_libraries"),
            sum_or_zero("planned_output").alias("lost_output"),
            (F.count("library_idx") - F.count("is_recovered")).alias("n_unrecovered"),
        )
    )


def reconcile_manifests(parsed_manifests: DataFrame, catalog: Catalog) -> DataFrame:
    """For each manifest's samples, return the directories listed in the manifest or the catalog, but not both."""
    parsed_manifests = checkpoint(parsed_manifests)
    location_key = [*SAMPLE_KEY, "dir_path"]
    paths = lineage.sequenced_facts(catalog).selectExpr(
        "library_name as sample_id", "rawdata_path as dir_path"
    )
    samples = get_records_with_valid_id(parsed_manifests).select(*SAMPLE_KEY).distinct()
    catalog_locations = fanout_join(
        samples, checkpoint(paths.dropna().distinct()), "sample_id"
    )
    unmatched_locations = (
        get_manifest_locations(parsed_manifests)
        .selectExpr(*location_key, "true as is_listed")
        .unionByName(catalog_locations.withColumn("is_listed", F.lit(False)))
        .groupBy(*location_key)
        .agg(
            F.bool_or("is_listed").alias("in_manifest"),
            F.bool_or(~F.col("is_listed")).alias("in_catalog"),
        )
        .where("in_manifest != in_catalog")
    )
    known_samples = catalog.libraries.selectExpr(
        "library_name as sample_id", "true as is_known"
    ).distinct()
    return skew_join(
        unmatched_locations, known_samples, "sample_id", "left"
    ).selectExpr(
        *location_key,
        """case when in_catalog then 'not_in_manifest'
                when is_known then 'not_in_catalog'
                else 'unknown_sample' end as finding""",
    )

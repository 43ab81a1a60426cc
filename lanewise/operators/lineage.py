"""Lineage from customer jobs to sequencing results: the run-level facts used by every report.

An analysis links to its samples through one of three routes. A *prepared* library was made in-house from samples
with QC records. A *ready-made* library was supplied by the customer and references its sample directly. An
*analysis-only* job references a sample and has no library or run.

Every input is deduplicated before it is joined, so duplicate rows never cause join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import fanout_join, skew_join
from lanewise.distributed.rollup import OrderedList, deduplicate_by_key, roll_up
from lanewise.sources.catalog import Catalog

PREPARED = "prepared"
READY_MADE = "ready_made"
ANALYSIS_ONLY = "analysis_only"
UNROUTED = "unrouted"

# The status of a flow cell that failed as a whole.
FAILED_FLOW_CELL = "실패"

LIBRARY_KEY = ["analysis_group_idx", "library_idx"]
PATH_KEY = ["rawdata_path_idx", "server_ip", "rawdata_path"]
RESULT_COLUMNS = [
    "seq_idx",
    "run_group_idx",
    *PATH_KEY,
    "run_idx",
    "lane",
    "read_mode",
    "flow_cell_id",
    "totalbases",
]

# Library-to-sample join key: the library id on the prepared route, the sample id on the ready-made route.
_SAMPLE_JOIN_KEY = ["route", "link_idx"]

_IS_FINAL = "entry.is_final = 1 and entry.rawdata_path_idx is not null"
_ENTRY_PATH = [f"entry.{column}" for column in PATH_KEY]


def _library_route() -> Column:
    return F.expr(
        f"case is_pure when 0 then '{PREPARED}' when 1 then '{READY_MADE}' end"
    )


def _libraries_with_join_key(catalog: Catalog) -> DataFrame:
    join_key = F.expr("case is_pure when 0 then library_idx when 1 then sample_idx end")
    return catalog.libraries.withColumns(
        {"route": _library_route(), "link_idx": join_key}
    ).drop("is_pure", "sample_idx")


def _samples_with_join_key(catalog: Catalog) -> DataFrame:
    keys_by_route = F.create_map(
        F.lit(PREPARED),
        F.expr("if(sample_qc_idx is null, null, library_idx)"),
        F.lit(READY_MADE),
        "sample_idx",
    )
    keyed_samples = catalog.samples.select(
        F.explode(keys_by_route).alias(*_SAMPLE_JOIN_KEY), "sample_idx", "delivery_name"
    )
    return keyed_samples.where("link_idx is not null")


def get_library_sample_pairs(catalog: Catalog) -> DataFrame:
    """Return the distinct (library, sample) pairs."""
    samples = (
        _samples_with_join_key(catalog)
        .select(*_SAMPLE_JOIN_KEY, "sample_idx")
        .distinct()
    )
    return skew_join(
        _libraries_with_join_key(catalog), samples, _SAMPLE_JOIN_KEY
    ).select("library_idx", "sample_idx")


def get_libraries_with_samples(catalog: Catalog) -> DataFrame:
    """Return the libraries that have at least one sample, with their ``route``."""
    sample_keys = _samples_with_join_key(catalog).select(*_SAMPLE_JOIN_KEY).distinct()
    return skew_join(
        _libraries_with_join_key(catalog), sample_keys, _SAMPLE_JOIN_KEY, "left_semi"
    ).drop("link_idx")


def get_libraries_with_delivery_names(catalog: Catalog) -> DataFrame:
    """Return the libraries that have samples, with ``route`` and the sample names in ``delivery_name_array``."""
    ordered_names = OrderedList("delivery_name", position="sample_idx")
    names = roll_up(
        _samples_with_join_key(catalog),
        _SAMPLE_JOIN_KEY,
        lists={"delivery_name_array": ordered_names},
    )
    return skew_join(_libraries_with_join_key(catalog), names, _SAMPLE_JOIN_KEY)


def get_library_sample_names(catalog: Catalog) -> DataFrame:
    """Return each library's route, sample count and delivery names."""
    counts = (
        _samples_with_join_key(catalog)
        .groupBy(*_SAMPLE_JOIN_KEY)
        .agg(F.count_distinct("sample_idx").alias("n_samples"))
    )
    return skew_join(
        get_libraries_with_delivery_names(catalog), counts, _SAMPLE_JOIN_KEY
    ).select("library_idx", "route", "n_samples", "delivery_name_array")


def analysis_routes(catalog: Catalog) -> DataFrame:
    """Count analyses, libraries and runs per job and route, using ``unrouted`` where no route matches."""
    library_routes = catalog.libraries.select(
        "library_idx", _library_route().alias("library_route")
    )
    route = F.expr(
        f"coalesce(case is_pure when 1 then '{ANALYSIS_ONLY}' when 0 then library_route end, '{UNROUTED}')"
    )
    counts = (
        skew_join(catalog.analyses, library_routes, "library_idx", "left")
        .groupBy("analysis_group_idx", route.alias("route"))
        .agg(
            F.count_distinct("analysis_idx").alias("n_analyses"),
            F.count_distinct("library_idx").alias("n_libraries"),
            F.count_distinct("run_idx").alias("n_runs"),
        )
    )
    return counts.join(
        catalog.analysis_groups.select("analysis_group_idx"), "analysis_group_idx"
    )


def explode_final_entries(results: DataFrame) -> DataFrame:
    """Explode each result's ``rawdata`` array into one row per final-data entry."""
    entries = results.withColumn("entry", F.explode("rawdata")).where(_IS_FINAL)
    return entries.selectExpr("*", *_ENTRY_PATH).drop("rawdata", "entry")


def get_final_result_paths(results: DataFrame) -> DataFrame:
    """Return one row per distinct result and final directory, for batch or streaming input."""
    if not results.isStreaming:
        # With every string column in the key, the rest are fixed-width, so Spark can use hash over sort aggregation.
        return deduplicate_by_key(
            explode_final_entries(results), ["seq_idx", "readlength", *PATH_KEY]
        )
    # Streaming deduplication state never expires, so use the smallest key and deduplicate entries within each row.
    paths = f"transform(filter(rawdata, entry -> {_IS_FINAL}), entry -> struct({', '.join(_ENTRY_PATH)}))"
    return (
        deduplicate_by_key(results, ["seq_idx"])
        .selectExpr("*", f"inline(array_distinct({paths}))")
        .drop("rawdata")
    )


def get_flow_cell_links(catalog: Catalog) -> DataFrame:
    """Return the distinct links between runs and run groups."""
    return catalog.run_run_group.dropna().distinct()


def get_valid_flow_cell_links(catalog: Catalog) -> DataFrame:
    """Return links to run groups whose status is neither null nor failed, with read mode and flow cell id."""
    valid_run_groups = catalog.run_groups.where(
        F.col("status") != FAILED_FLOW_CELL
    ).drop("status")
    return skew_join(get_flow_cell_links(catalog), valid_run_groups, "run_group_idx")


def get_runs_in_use(catalog: Catalog) -> DataFrame:
    """Return the runs that count toward a delivery."""
    return catalog.runs.where("is_use = 1")


def _join_valid_flow_cells(
    df: DataFrame, catalog: Catalog, source_table: DataFrame
) -> DataFrame:
    """Join ``df`` to runs in use and their valid run groups, sizing the join by the ``source_table`` of ``df``."""
    usable_runs = skew_join(
        get_runs_in_use(catalog), get_valid_flow_cell_links(catalog), "run_idx"
    )
    return fanout_join(
        df, usable_runs, "run_idx", sized_by=(source_table, catalog.run_run_group)
    )


def usable_results(catalog: Catalog) -> DataFrame:
    """Return one row per deliverable result, run group and final directory, with the run's columns."""
    return _join_valid_flow_cells(
        get_final_result_paths(catalog.seq_results), catalog, catalog.seq_results
    )


def get_flow_cell_results(catalog: Catalog) -> DataFrame:
    """Return one row per usable result and run group, deduplicated across directories."""
    results = deduplicate_by_key(
        explode_final_entries(catalog.seq_results).drop(*PATH_KEY), ["seq_idx"]
    )
    return _join_valid_flow_cells(results, catalog, catalog.seq_results)


def filter_groups_with_project(analysis_groups: DataFrame) -> DataFrame:
    """Keep the jobs that have both a service and a project. Only these jobs produce facts."""
    return analysis_groups.where("service_idx is not null and project_idx is not null")


def get_bookings(catalog: Catalog) -> DataFrame:
    """Return distinct (job, library, run) rows from analyses of libraries sequenced in-house; the run may be null."""
    sequenced = catalog.analyses.where(
        "is_pure = 0 and analysis_group_idx is not null and library_idx is not null"
    )
    return sequenced.select(*LIBRARY_KEY, "run_idx").distinct()


def placements(catalog: Catalog, libraries: DataFrame | None = None) -> DataFrame:
    """Build the mapping used to attribute run results: one row per job, library, run, run group and ``started_by``.

    This is the part of the facts that is known before any result arrives. Pass ``libraries`` in place of
    :func:`get_libraries_with_samples` to include additional columns.
    """
    groups = filter_groups_with_project(catalog.analysis_groups).select(
        "analysis_group_idx", "project_idx"
    )
    bookings = skew_join(get_bookings(catalog), groups, "analysis_group_idx")
    bookings = skew_join(
        bookings,
        get_libraries_with_samples(catalog) if libraries is None else libraries,
        "library_idx",
    )
    return (
        _join_valid_flow_cells(bookings, catalog, catalog.analyses)
        .withColumn("kit", F.coalesce("library_index.kit", "kit", "alias_kit"))
        .withColumn("started_by", F.explode(F.array_distinct("started_by")))
    )


def sequenced_facts(catalog: Catalog, libraries: DataFrame | None = None) -> DataFrame:
    """Return one denormalized row per job, library, result, run group, directory and ``started_by`` value.

    A result repeats for each ``started_by`` value, run group and directory, but not for each sample or analysis.
    """
    join_inputs = get_final_result_paths(catalog.seq_results), placements(
        catalog, libraries
    )
    placement_keys = catalog.analyses.select("run_idx").union(
        catalog.run_run_group.select("run_idx")
    )
    return fanout_join(
        *join_inputs, "run_idx", sized_by=(catalog.seq_results, placement_keys)
    )


def build_analysis_only_facts(catalog: Catalog) -> DataFrame:
    """Return one row per job, sample and delivery name on the analysis-only route."""
    groups = filter_groups_with_project(catalog.analysis_groups).select(
        "analysis_group_idx"
    )
    job_samples = (
        catalog.analyses.where("is_pure = 1")
        .select("analysis_group_idx", "sample_idx")
        .distinct()
    )
    names = catalog.samples.selectExpr(
        "sample_idx", "delivery_name as delivery_name_array"
    ).distinct()
    job_samples = skew_join(job_samples, groups, "analysis_group_idx")
    return skew_join(job_samples, names, "sample_idx").withColumn(
        "route", F.lit(ANALYSIS_ONLY)
    )


def build_run_facts(catalog: Catalog) -> DataFrame:
    """Union the facts of all three routes; columns that do not apply to a route are null."""
    return (
        sequenced_facts(catalog, get_libraries_with_delivery_names(catalog))
        .unionByName(build_analysis_only_facts(catalog), allowMissingColumns=True)
        .select(
            "analysis_group_idx",
            "route",
            "library_idx",
            "sample_idx",
            "delivery_name_array",
            "started_by",
            "kit",
            *RESULT_COLUMNS,
        )
    )

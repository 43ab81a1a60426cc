"""Analysis groups (customer jobs): attributes, request resolution and catalog filtering."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.functions.text import (
    ascii_upper,
    join_with_commas,
    coalesce_unknown,
    parse_id,
    parse_id_list,
)
from lanewise.operators.lineage import filter_groups_with_project
from lanewise.sources.catalog import Catalog

# Maps each report column to the service descriptor domain that populates it.
DESCRIPTOR_DOMAINS = {"species": "Species", "service_output": "Service_output"}

# The relation that marks a contact as a customer, and the customer classes from the highest down to "none".
CUSTOMER_RELATION = "고객"
CUSTOMER_CLASSES = ("S", "A", "B", "C", "D", "없음")

# Maximum number of analyses whose ids (8 bytes each) are broadcast to filter the other tables at scan time.
MAX_BROADCAST_ANALYSES = 2_000_000


def _descriptor_values(domain: str) -> Column:
    return F.expr(
        f"filter(descriptors, entry -> entry.domain_name = '{domain}').value_text"
    )


def has_descriptor_conflict() -> Column:
    """Return whether a group's service defines a reported descriptor more than once, making the group unreportable."""
    counts = (
        F.size(_descriptor_values(domain)) for domain in DESCRIPTOR_DOMAINS.values()
    )
    return F.isnotnull("service_idx") & (F.greatest(*counts, F.lit(0)) > 1)


def _descriptor_columns() -> list[Column]:
    is_unambiguous = ~has_descriptor_conflict()
    return [
        F.when(is_unambiguous, F.get(_descriptor_values(domain), 0)).alias(name)
        for name, domain in DESCRIPTOR_DOMAINS.items()
    ]


def get_service_descriptors(analysis_groups: DataFrame) -> DataFrame:
    """Return the species and target output of each group with a service; both are null on a descriptor conflict."""
    return analysis_groups.where("service_idx is not null").select(
        "analysis_group_idx",
        "service_idx",
        *_descriptor_columns(),
        has_descriptor_conflict().alias("is_conflict"),
    )


def _with_customer_class(analysis_groups: DataFrame) -> DataFrame:
    classes = F.expr(
        f"filter(contacts, entry -> entry.relation_customer = '{CUSTOMER_RELATION}').customer_class"
    )
    groups_with_classes = analysis_groups.withColumn(
        "class_list",
        join_with_commas(F.sort_array(F.array_distinct(F.array_compact(classes)))),
    )
    class_list_upper = ascii_upper("class_list")
    return groups_with_classes.withColumn(
        "customer_class",
        coalesce_unknown(
            *(F.when(class_list_upper.contains(c), c) for c in CUSTOMER_CLASSES)
        ),
    )


def customer_tier(analysis_groups: DataFrame) -> DataFrame:
    """Return each group's customer class list and the highest class that occurs in it as a substring."""
    tiers = _with_customer_class(filter_groups_with_project(analysis_groups))
    return tiers.select(
        "analysis_group_idx", "project_idx", "class_list", "customer_class"
    )


def get_group_attributes(analysis_groups: DataFrame) -> DataFrame:
    """Return the group-level columns of the library summary for each reportable group."""
    reportable_groups = _with_customer_class(
        filter_groups_with_project(analysis_groups).where(~has_descriptor_conflict())
    )
    return reportable_groups.select(
        "analysis_group_idx", "service_idx", "customer_class", *_descriptor_columns()
    )


def resolve_groups(requests: DataFrame, analysis_groups: DataFrame) -> DataFrame:
    """Resolve each request's ``id_text`` to the analysis groups to report on, preserving the request's columns.

    A merged group expands to its members, one level deep; any other group resolves to itself. Each resolved group gets
    a row with its position ``pos``. ``outcome`` is one of ``ok``, ``bad_id``, ``unknown_id`` or ``bad_token``.
    """
    merge_lists = analysis_groups.selectExpr(
        "analysis_group_idx as requested_idx",
        "coalesce(merge_analysis_group_indexes, '') as merge_list",
    )
    parsed_requests = requests.withColumn("requested_idx", parse_id("id_text"))
    member_ids = F.when(F.col("merge_list") == "", F.array("requested_idx")).otherwise(
        parse_id_list("merge_list")
    )
    outcome = F.expr("""case when requested_idx is null then 'bad_id'
                when merge_list is null then 'unknown_id'
                when analysis_group_idx is null then 'bad_token'
                else 'ok' end""")
    return (
        skew_join(parsed_requests, merge_lists, "requested_idx", "left")
        .select("*", F.posexplode_outer(member_ids).alias("pos", "analysis_group_idx"))
        .withColumns({"pos": F.expr("coalesce(pos + 1, 1)"), "outcome": outcome})
        .drop("merge_list")
    )


def get_requested_groups(requests: DataFrame, analysis_groups: DataFrame) -> DataFrame:
    """Return the request count and latest request time for each group that a request resolves to."""
    last_requested_at = F.max("last_requested_at").alias("last_requested_at")
    renamed_requests = requests.withColumnRenamed("requested_at", "last_requested_at")
    request_counts = renamed_requests.groupBy("id_text").agg(
        F.count("*").alias("n_requests"), last_requested_at
    )
    resolved_groups = (
        resolve_groups(request_counts, analysis_groups)
        .where("outcome = 'ok'")
        .drop("pos")
        .distinct()
    )
    return resolved_groups.groupBy("analysis_group_idx").agg(
        F.sum("n_requests").alias("n_requests"), last_requested_at
    )


def filter_catalog_by_groups(
    catalog: Catalog, groups: DataFrame | Iterable[int]
) -> Catalog:
    """Filter the catalog to the given analysis groups, passed as ids or as a DataFrame with ``analysis_group_idx``.

    Reports on these groups match those from the full catalog. If the groups have few enough analyses, the library,
    sample, run and result tables are filtered at scan time, so other groups' rows are never shuffled.
    """
    if isinstance(groups, DataFrame):
        group_ids = groups.select(F.col("analysis_group_idx").cast("bigint")).distinct()
        selected_groups = materialize_to_parquet(
            catalog.analysis_groups.join(group_ids, "analysis_group_idx", "left_semi")
        )
        analyses = skew_join(
            catalog.analyses, selected_groups, "analysis_group_idx", "left_semi"
        )
    else:
        is_selected = F.col("analysis_group_idx").isin(list(groups))
        selected_groups, analyses = catalog.analysis_groups.where(
            is_selected
        ), catalog.analyses.where(is_selected)
    analyses = materialize_to_parquet(analyses)
    filtered_catalog = catalog.replace(
        analysis_groups=selected_groups, analyses=analyses
    )
    if analyses.count() > MAX_BROADCAST_ANALYSES:
        return filtered_catalog

    def broadcast_semi_join(
        keys_df: DataFrame, df: DataFrame, join_key: str
    ) -> DataFrame:
        return df.join(F.broadcast(keys_df.select(join_key)), join_key, "left_semi")

    libraries = broadcast_semi_join(analyses, catalog.libraries, "library_idx")
    sample_ids = analyses.select("sample_idx").union(libraries.select("sample_idx"))
    # A sample matched on both join keys appears twice, but duplicate samples do not affect any result.
    library_samples = broadcast_semi_join(analyses, catalog.samples, "library_idx")
    samples = library_samples.unionByName(
        broadcast_semi_join(sample_ids, catalog.samples, "sample_idx")
    )
    run_tables = ("runs", "run_run_group", "seq_results")
    filtered_run_tables = {
        name: broadcast_semi_join(analyses, catalog.table(name), "run_idx")
        for name in run_tables
    }
    return filtered_catalog.replace(
        libraries=libraries, samples=samples, **filtered_run_tables
    )

"""Graph relationships: jobs linked by merge lists, and libraries linked by shared samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed import graphs
from lanewise.distributed.joins import fanout_join, skew_join
from lanewise.distributed.materialize import checkpoint, materialize_to_parquet
from lanewise.distributed.rollup import distinct_per_column_set
from lanewise.functions.text import parse_id_list
from lanewise.operators.lineage import get_library_sample_pairs, sequenced_facts
from lanewise.sources.catalog import Catalog


def explode_merge_members(analysis_groups: DataFrame) -> DataFrame:
    """Return one row per merged job and distinct id in its merge list, including self-references."""
    members = F.explode(
        F.array_distinct(F.array_compact(parse_id_list("merge_analysis_group_indexes")))
    )
    merged_jobs = analysis_groups.where("merge_analysis_group_indexes != ''")
    return merged_jobs.select(
        F.col("analysis_group_idx").alias("merged_idx"), members.alias("member_idx")
    )


def _build_merge_edges(analysis_groups: DataFrame) -> DataFrame:
    return explode_merge_members(analysis_groups).toDF("src", "dst").where("src != dst")


def compute_merged_yield(catalog: Catalog) -> DataFrame:
    """Sum each library's yield over the direct members of a merged job, counting each result once."""
    keys = ["merged_idx", "library_idx"]
    result_columns = ["seq_idx", "totalbases", "totalreads"]
    facts = sequenced_facts(catalog).selectExpr(
        "analysis_group_idx as member_idx", "library_idx", *result_columns
    )
    merged_facts = fanout_join(
        checkpoint(facts.distinct()),
        explode_merge_members(catalog.analysis_groups),
        "member_idx",
    )
    return (
        distinct_per_column_set(merged_facts, keys, ["member_idx"], result_columns)
        .groupBy(*keys)
        .agg(
            F.count("member_idx").alias("n_members"),
            F.count("seq_idx").alias("n_results"),
            F.sum("totalbases").alias("totalbases"),
            F.sum("totalreads").alias("totalreads"),
        )
    )


def compute_merge_closure(analysis_groups: DataFrame) -> DataFrame:
    """Compute the transitive closure of the merge graph, flagging whether each member exists and is a leaf."""
    edges = _build_merge_edges(analysis_groups)
    parent_jobs = edges.selectExpr("src as dst", "true as lists_others").distinct()
    known_jobs = analysis_groups.selectExpr(
        "analysis_group_idx as dst", "true as is_known"
    ).join(parent_jobs, "dst", "left")
    return skew_join(
        graphs.shortest_paths(edges), known_jobs, "dst", "left"
    ).selectExpr(
        "src as merged_idx",
        "dst as member_idx",
        "depth",
        "is_known is not null as is_known",
        "lists_others is null as is_leaf",
    )


def find_merge_cycles(analysis_groups: DataFrame) -> DataFrame:
    """Find the jobs in merge cycles, with the minimum id and size of their strongly connected component."""
    edges = _build_merge_edges(analysis_groups)
    # Most members are leaves. Prune the edges to them, since they cannot be part of a cycle.
    non_leaf_edges = skew_join(
        edges, edges.selectExpr("src as dst").distinct(), "dst", "left_semi"
    )
    members = materialize_to_parquet(
        graphs.strongly_connected_components(non_leaf_edges)
    )
    component_sizes = members.groupBy("circle").agg(
        F.min("node").alias("circle_idx"), F.count("*").alias("circle_size")
    )
    return skew_join(members, component_sizes, "circle").selectExpr(
        "node as analysis_group_idx", "circle_idx", "circle_size"
    )


def find_sample_families(catalog: Catalog) -> DataFrame:
    """Assign each library to a family: a connected component of libraries linked by shared samples."""
    library_samples = materialize_to_parquet(get_library_sample_pairs(catalog))
    # Linking a sample's libraries to the one with the lowest id connects them all with one edge each.
    first_libraries = library_samples.groupBy("sample_idx").agg(
        F.min("library_idx").alias("first_holder")
    )
    edges = skew_join(library_samples, first_libraries, "sample_idx").selectExpr(
        "first_holder as src", "library_idx as dst"
    )
    components = graphs.connected_components(
        edges.where("src != dst")
    ).withColumnRenamed("node", "library_idx")

    # Attribute each sample to its lowest-id library only, to avoid double counting in the family total.
    libraries = (
        library_samples.selectExpr("library_idx", "0 as n_samples")
        .unionByName(
            first_libraries.selectExpr("first_holder as library_idx", "1 as n_samples")
        )
        .groupBy("library_idx")
        .agg(F.sum("n_samples").alias("n_samples"))
    )
    members = libraries.join(components, "library_idx", "left")
    members = materialize_to_parquet(
        members.withColumn("component", F.coalesce("component", "library_idx"))
    )
    families = members.groupBy("component").agg(
        F.min("library_idx").alias("family_idx"),
        F.count("*").alias("n_libraries"),
        F.sum("n_samples").alias("n_samples"),
    )
    return skew_join(members.drop("n_samples"), families, "component").drop("component")

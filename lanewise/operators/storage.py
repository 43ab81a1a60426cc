"""Storage usage and ownership, derived from the daily scans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import checkpoint
from lanewise.distributed.ordering import with_rank
from lanewise.functions.numbers import sum_or_zero
from lanewise.functions.paths import path_segments
from lanewise.operators.lineage import sequenced_facts, usable_results
from lanewise.sources.catalog import Catalog

FILE_KEY = ["dir_path", "file_name"]


def get_latest_files(
    scan_records: DataFrame, *aggregates: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each file by ``modified_at``, breaking ties by largest size; nulls sort lowest.

    ``per`` lists additional grouping columns.
    """
    # max() on a struct forces sort aggregation. Paths share prefixes, so a leading hash speeds up the sort.
    versions = scan_records.groupBy(
        F.xxhash64(*FILE_KEY).alias("_hash"), *FILE_KEY, *per
    ).agg(F.max(F.struct("modified_at", "size_bytes")).alias("_version"), *aggregates)
    return versions.select("*", "_version.size_bytes", "_version.modified_at").drop(
        "_hash", "_version"
    )


def compute_directory_sizes(scan_records: DataFrame) -> DataFrame:
    """Compute each directory's file count and total bytes, non-recursively; null sizes count as 0."""
    return (
        get_latest_files(scan_records)
        .groupBy("dir_path")
        .agg(
            F.count("*").alias("n_files"),
            sum_or_zero("size_bytes").alias("total_bytes"),
        )
    )


def compute_tree_usage(scan_records: DataFrame) -> DataFrame:
    """Compute each folder's recursive file count and total bytes, starting from ``/`` at depth 0."""
    return (
        compute_directory_sizes(scan_records)
        .withColumn("pieces", path_segments("dir_path"))
        .withColumn("depth", F.expr("explode(sequence(0, size(pieces)))"))
        .groupBy(
            F.expr("'/' || array_join(slice(pieces, 1, depth), '/') as folder"), "depth"
        )
        .agg(
            F.sum("n_files").alias("n_files"), F.sum("total_bytes").alias("total_bytes")
        )
    )


def find_reclaimable_directories(
    scan_records: DataFrame, catalog: Catalog
) -> DataFrame:
    """Find the directories with no deliverable results, ranked by size.

    The ``reason`` is ``unusable`` if any result references the directory, and ``unregistered`` otherwise.
    """
    registered_dirs = catalog.seq_results.selectExpr(
        "explode(rawdata.rawdata_path) as dir_path", "false as is_usable"
    )
    usable_dirs = usable_results(catalog).selectExpr(
        "rawdata_path as dir_path", "true as is_usable"
    )
    known_dirs = (
        registered_dirs.unionByName(usable_dirs)
        .groupBy("dir_path")
        .agg(F.bool_or("is_usable").alias("is_usable"))
    )
    reclaimable_dirs = (
        compute_directory_sizes(scan_records)
        .join(known_dirs, "dir_path", "left")
        .where("is_usable is not true")
        .selectExpr(
            "dir_path",
            "if(is_usable is null, 'unregistered', 'unusable') as reason",
            "n_files",
            "total_bytes",
        )
    )
    return with_rank(reclaimable_dirs, [], "total_bytes", "size_rank", descending=True)


def compute_project_usage(scan_records: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each project's directory count, exclusive bytes and charged bytes; shared directories split evenly."""
    project_dirs = checkpoint(
        sequenced_facts(catalog)
        .selectExpr("project_idx", "rawdata_path as dir_path")
        .distinct()
    )
    dir_stats = (
        project_dirs.groupBy("dir_path")
        .agg(F.count("*").alias("n_projects"))
        .join(compute_directory_sizes(scan_records), "dir_path")
    )
    return (
        skew_join(project_dirs, dir_stats, "dir_path")
        .groupBy("project_idx")
        .agg(
            F.count("*").alias("n_dirs"),
            F.expr("sum(if(n_projects = 1, total_bytes, 0)) as own_bytes"),
            F.expr("sum(total_bytes / n_projects) as charged_bytes"),
        )
    )

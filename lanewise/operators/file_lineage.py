"""Lineage from stored files to libraries and the customer samples they contain."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import fanout_join, skew_join
from lanewise.distributed.materialize import checkpoint, materialize_to_parquet
from lanewise.distributed.prefixes import PrefixJoin
from lanewise.operators.lineage import get_library_sample_pairs
from lanewise.operators.storage import FILE_KEY, get_latest_files
from lanewise.sources.catalog import Catalog


def get_library_file_prefixes(catalog: Catalog) -> DataFrame:
    """Return one row per library and result directory, with the library's file name prefix in ``start``."""
    library_runs = checkpoint(
        catalog.analyses.select("library_idx", "run_idx").dropna().distinct()
    )
    run_dirs = catalog.seq_results.selectExpr(
        "run_idx", "explode(rawdata.rawdata_path) as dir_path"
    )
    library_dirs = (
        fanout_join(library_runs, checkpoint(run_dirs.dropna().distinct()), "run_idx")
        .drop("run_idx")
        .distinct()
    )
    prefixes = catalog.libraries.where("library_name != ''").selectExpr(
        "library_idx", "library_name || '_' as start"
    )
    return skew_join(library_dirs, prefixes, "library_idx")


def match_files_to_libraries(
    file_listings: DataFrame,
    prefixes: DataFrame,
    *file_aggs: Column,
    **prefix_aggs: Column
) -> DataFrame:
    """Join each file, with its current size, to the rows with the longest matching ``start`` prefix in its directory.

    ``file_aggs`` are computed over the file's listing records, and ``prefix_aggs`` over the matching prefix rows.
    """

    def deduplicate_files(df: DataFrame, partition_col: str) -> DataFrame:
        return get_latest_files(df, *file_aggs, per=[partition_col]).drop("modified_at")

    return PrefixJoin(
        *FILE_KEY, "start", longest=True, merge=deduplicate_files, totals=prefix_aggs
    )(file_listings, materialize_to_parquet(prefixes))


def _flag_traced_samples(
    catalog: Catalog, samples: DataFrame | Iterable[int] | None
) -> DataFrame:
    """Return library-sample pairs with an ``is_traced`` flag. Libraries without samples get a null sample."""
    library_samples = get_library_sample_pairs(catalog)
    if isinstance(samples, DataFrame):
        traced_samples = samples.selectExpr(
            "bigint(sample_idx) as sample_idx", "true as is_traced"
        ).distinct()
        library_samples = skew_join(
            library_samples, traced_samples, "sample_idx", "left"
        )
    else:
        library_samples = library_samples.withColumn(
            "is_traced",
            F.lit(True) if samples is None else F.col("sample_idx").isin(list(samples)),
        )
    return skew_join(
        catalog.libraries.select("library_idx").distinct(),
        library_samples,
        "library_idx",
        "left",
    )


def trace_sample_files(
    catalog: Catalog,
    file_listings: DataFrame,
    selected_files: DataFrame,
    samples: DataFrame | Iterable[int] | None = None,
) -> DataFrame:
    """Return one row per stored file, matching library and sample, for the given samples (all by default).

    A file belongs to the libraries with the longest matching name prefix. ``n_samples`` counts all samples in the file,
    traced or not, and ``n_manifests`` counts the manifests in ``selected_files`` that would copy it.
    """
    sample_prefixes = fanout_join(
        checkpoint(get_library_file_prefixes(catalog)),
        checkpoint(_flag_traced_samples(catalog, samples)),
        "library_idx",
    )
    # Treat planned copies as unversioned listing records, so one aggregation yields both size and manifest count.
    planned_copies = materialize_to_parquet(
        selected_files.select(*FILE_KEY, "manifest_name")
    )
    stored_files = file_listings.selectExpr(
        *FILE_KEY, "modified_at", "size_bytes", "true as is_stored"
    )
    matched_files = match_files_to_libraries(
        stored_files.unionByName(planned_copies, allowMissingColumns=True),
        sample_prefixes,
        F.bool_or("is_stored").alias("is_stored"),
        F.count_distinct("manifest_name").alias("n_manifests"),
        n_samples=F.count_distinct("sample_idx"),
    )
    return matched_files.where("is_stored and is_traced").select(
        "sample_idx", "library_idx", *FILE_KEY, "size_bytes", "n_samples", "n_manifests"
    )

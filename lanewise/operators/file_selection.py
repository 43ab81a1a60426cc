"""Resolve planned copies to stored files and detect problems before the transfer runs.

A copy selects the files in one directory whose names start with the sample id and end with the suffix. Ids are
matched as literal prefixes, so ``S1`` also matches the files of ``S10``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import checkpoint
from lanewise.distributed.ordering import running_total
from lanewise.distributed.prefixes import PrefixJoin
from lanewise.functions.numbers import sum_or_zero
from lanewise.functions.paths import COMPRESSED_SUFFIX, sample_folder, volume_name
from lanewise.operators.manifests import SAMPLE_KEY, deduplicate_locations
from lanewise.operators.storage import FILE_KEY, get_latest_files

COPY_KEY = [*SAMPLE_KEY, *FILE_KEY]

_PATTERN_KEY = ["dir_path", "sample_id"]


def _has_suffix_after_id(suffix: str) -> Column:
    return F.expr("substr(file_name, length(sample_id) + 1)").endswith(suffix)


def _match_sample_files(
    locations: DataFrame, file_listings: DataFrame, suffix: str
) -> DataFrame:
    unique_locations = checkpoint(deduplicate_locations(locations))
    prefix_join = PrefixJoin(
        *FILE_KEY,
        "sample_id",
        merge=lambda df, partition_col: get_latest_files(df, per=[partition_col]),
    )
    matched_files = prefix_join(
        file_listings.where(F.col("file_name").endswith(suffix)), unique_locations
    ).where(_has_suffix_after_id(suffix))
    destination = F.concat(sample_folder("sample_id"), F.lit("/"), "file_name")
    return matched_files.drop("modified_at").withColumn("destination", destination)


def select_files(
    locations: DataFrame, file_listings: DataFrame, suffix: str = COMPRESSED_SUFFIX
) -> DataFrame:
    """Return one row per manifest, sample and file to copy, with the file's current size."""
    return _match_sample_files(locations, file_listings, suffix).select(
        *COPY_KEY, "size_bytes", "destination"
    )


def missing_files(
    locations: DataFrame, file_listings: DataFrame, suffix: str = COMPRESSED_SUFFIX
) -> DataFrame:
    """Find locations that match no files. ``reason`` is ``no_directory``, ``other_suffix`` or ``no_sample_file``."""
    unique_locations = checkpoint(locations.select(*SAMPLE_KEY, "dir_path").distinct())
    prefix_matches = (
        PrefixJoin(*FILE_KEY, "sample_id")(
            file_listings.select(*FILE_KEY), unique_locations.select(*_PATTERN_KEY)
        )
        .groupBy(*_PATTERN_KEY)
        .agg(F.bool_or(_has_suffix_after_id(suffix)).alias("has_suffix"))
    )
    directories = file_listings.selectExpr("dir_path", "true as is_listed").distinct()
    unmatched_locations = skew_join(
        unique_locations, prefix_matches, _PATTERN_KEY, "left"
    ).where("has_suffix is not true")
    return skew_join(unmatched_locations, directories, "dir_path", "left").selectExpr(
        *SAMPLE_KEY,
        "dir_path",
        """case when is_listed is null then 'no_directory'
                when has_suffix is not null then 'other_suffix'
                else 'no_sample_file' end as reason""",
    )


def transfer_volume(selected_files: DataFrame) -> DataFrame:
    """Count the samples, files, copies and bytes to transfer per manifest and storage volume."""
    return selected_files.groupBy(
        "manifest_name", volume_name("dir_path").alias("volume_name")
    ).agg(
        F.count_distinct("sample_id").alias("n_samples"),
        F.count_distinct(*FILE_KEY).alias("n_files"),
        F.count("*").alias("n_copies"),
        sum_or_zero("size_bytes").alias("total_bytes"),
        F.count_if(F.isnull("size_bytes")).alias("n_unsized"),
    )


def destination_conflicts(
    locations: DataFrame, file_listings: DataFrame, suffix: str = COMPRESSED_SUFFIX
) -> DataFrame:
    """Find destinations with multiple source directories, reporting the one copied last and the bytes overwritten."""
    return (
        _match_sample_files(locations, file_listings, suffix)
        .fillna({"size_bytes": 0})
        .groupBy("manifest_name", "destination")
        .agg(
            F.count("*").alias("n_sources"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max_by(F.struct("dir_path", "size_bytes"), "last_entry").alias("kept"),
        )
        .where("n_sources > 1")
        .selectExpr(
            "manifest_name",
            "destination",
            "n_sources",
            "kept.dir_path as last_dir_path",
            "total_bytes - kept.size_bytes as overwritten_bytes",
        )
    )


def find_prefix_collisions(selected_files: DataFrame) -> DataFrame:
    """Count the files and bytes each sample selects that belong to another sample, the longest matching id."""
    copies = checkpoint(selected_files.select(*COPY_KEY, "size_bytes"))
    id_length = F.length("sample_id")
    collisions = (
        copies.groupBy(*FILE_KEY)
        .agg(F.min(id_length).alias("shortest"), F.max(id_length).alias("longest"))
        .where("shortest < longest")
        .select(*FILE_KEY, F.left("file_name", "longest").alias("owner_id"))
    )
    return (
        skew_join(copies, collisions, FILE_KEY)
        .where("sample_id != owner_id")
        .groupBy(*SAMPLE_KEY, "owner_id")
        .agg(
            F.count("*").alias("n_files"),
            sum_or_zero("size_bytes").alias("total_bytes"),
        )
    )


def assign_workers(selected_files: DataFrame, n_workers: int = 8) -> DataFrame:
    """Assign each copy a ``worker_no`` so that no worker exceeds an even share of a manifest by more than one file.

    A manifest's copies are sorted by path and split into equal ranges by cumulative size. This keeps each
    directory on a single worker where possible.
    """
    if n_workers < 1:
        raise ValueError("at least one worker is needed")
    loads = selected_files.selectExpr(
        *COPY_KEY,
        "size_bytes",
        "cast(greatest(size_bytes, 0) as decimal(19,0)) as load",
    )
    cumulative_loads = running_total(
        loads, ["manifest_name"], [*FILE_KEY, "sample_id"], "load"
    )
    worker_index_expr = (
        f"(running_total - load) * {n_workers} div greatest(group_total, 1)"
    )
    return cumulative_loads.selectExpr(
        *COPY_KEY,
        "size_bytes",
        f"int(least({worker_index_expr} + 1, {n_workers})) as worker_no",
    )


def find_pending_copies(selected_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find copies missing from the completed-copy ledger (``new``) or recorded with a different size (``resized``)."""
    completed_copies = ledger.selectExpr(
        *COPY_KEY, "size_bytes as ledger_bytes", "true as is_recorded"
    )
    return (
        selected_files.join(completed_copies, COPY_KEY, "left")
        .where("is_recorded is null or size_bytes is distinct from ledger_bytes")
        .selectExpr(
            *COPY_KEY,
            "if(is_recorded, 'resized', 'new') as reason",
            "size_bytes",
            "ledger_bytes",
        )
    )

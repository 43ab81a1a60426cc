"""Readers for manifests in a download folder. Each file becomes one row of ``manifest_name`` and ``csv_text``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.distributed.materialize import checkpoint
from lanewise.folders import escape_glob
from lanewise.sources.named_files import list_files
from lanewise.sources.tables import BATCH_BYTES, create_file_stream_reader

MANIFEST_PREFIX = "LIMS"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_manifest_folder(
    spark: SparkSession,
    folder: str,
    prefix: str = MANIFEST_PREFIX,
    *,
    first_only: bool = False,
) -> DataFrame:
    """Read the files whose names start with ``prefix``, or only the first by name if ``first_only`` is set.

    Raise ``FileNotFoundError`` if no file matches.
    """
    file_listing = checkpoint(list_files(spark, folder, prefix))
    first_file = file_listing.agg(F.min("file_name")).first()[0]
    if first_file is None:
        raise FileNotFoundError(
            f"no file in {folder} has a name that starts with {prefix!r}"
        )
    pattern = escape_glob(first_file) if first_only else f"{escape_glob(prefix)}*"
    files = _decode_content(
        spark.read.format("binaryFile").load(
            escape_glob(folder), pathGlobFilter=pattern
        )
    )
    return files.unionByName(
        _select_empty_files(
            file_listing.where(F.col("file_name") == first_file)
            if first_only
            else file_listing
        )
    )


def find_empty_manifests(
    spark: SparkSession, folder: str, prefix: str = MANIFEST_PREFIX
) -> DataFrame:
    """Find zero-byte manifests, which Spark's readers skip but which must still be reported."""
    return _select_empty_files(list_files(spark, folder, prefix))


def stream_manifest_folder(
    spark: SparkSession,
    folder: str,
    prefix: str = MANIFEST_PREFIX,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream files whose names start with ``prefix``. Each must be fully written before it is moved into the folder.

    An empty file triggers a micro-batch but produces no row; use :func:`find_empty_manifests` to detect these files.
    """
    reader = (
        create_file_stream_reader(spark, batch_bytes)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _decode_content(
        reader.option("pathGlobFilter", f"{escape_glob(prefix)}*").load(
            escape_glob(folder)
        )
    )


def _select_empty_files(file_listing: DataFrame) -> DataFrame:
    return file_listing.where("n_bytes = 0").selectExpr(
        "file_name as manifest_name", "'' as csv_text"
    )


def _decode_content(files: DataFrame) -> DataFrame:
    return files.select(
        F.substring_index("path", "/", -1).alias("manifest_name"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("csv_text"),
    )

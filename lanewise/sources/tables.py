"""Readers for input tables stored at ``<folder>/<name>.parquet``, as a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lanewise.folders import escape_glob
from lanewise.sources.schemas import TABLE_SCHEMAS, enforce_schema, to_ddl

BATCH_BYTES = 8 * 2**30


def read_table(
    spark: SparkSession, folder: str, name: str, *, verify: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    With ``verify``, the Parquet schema is first validated against the declared one, at the cost of a small Spark job.
    """
    path = f"{escape_glob(folder)}/{name}.parquet"
    if verify:
        return enforce_schema(spark.read.parquet(path), name)
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a reader for all unprocessed files, in micro-batches of about ``batch_bytes`` (at least one file)."""
    # By default, Spark ignores files last modified more than a week before the newest one.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def stream_table(
    spark: SparkSession, folder: str, name: str, *, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    # The braces turn the path into a glob, the only form in which a streaming source accepts a single file.
    pattern = f"{escape_glob(folder)}/{{{name}.parquet}}"
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(to_ddl(TABLE_SCHEMAS[name]))
        .parquet(pattern)
    )

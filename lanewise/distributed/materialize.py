"""Helpers to avoid recomputation. DataFrames are materialized in the shared folder, so they survive executor loss."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.folders import (
    escape_glob,
    scratch_folder,
    is_scratch_temporary,
    shared_folder,
)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that several downstream steps read. Cheaper than :func:`materialize_to_parquet`."""
    if is_scratch_temporary():
        # Spark chooses its own checkpoint paths, so they could not be cleaned up with the other scratch data.
        return materialize_to_parquet(df)
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so downstream plans get accurate size statistics.

    A checkpoint keeps its plan's size estimate. In iterative joins those estimates compound without
    bound, so a table that is actually small is never broadcast.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, however many downstream filters reference them.

    Predicate pushdown inlines a projected expression into every filter reference. Spark does not inline generator
    output, so the columns are produced by a single-row generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )

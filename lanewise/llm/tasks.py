"""Helpers for processing text batches in Python workers with low executor memory overhead."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ARROW_BATCH_BYTES = 2**21

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on size-limited batches, releasing unused worker memory after each task."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless already set, since a task holds several copies of a batch off-heap."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

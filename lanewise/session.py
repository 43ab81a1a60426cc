"""Spark session settings that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One report overflows the default codegen cache, which would force recompilation in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the default settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("lanewise").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def register_pickle_by_value(module: ModuleType) -> None:
    """Register a module for pickling by value, so executors can run its functions without having it installed."""
    cloudpickle.register_pickle_by_value(module)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def settings_unless_set(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings within a ``with`` block, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

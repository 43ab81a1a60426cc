"""Catalog snapshots, which give the report jobs a validated, immutable input."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lanewise.folders import escape_glob
from lanewise.operators.audits import profile_columns
from lanewise.sources.catalog import Catalog
from lanewise.sources.commits import new_commit, iter_recent_commits
from lanewise.sources.database import Database, read_catalog
from lanewise.sources.schemas import CATALOG_SCHEMAS


def write_snapshot(catalog: Catalog, output: str) -> DataFrame:
    """Write the nine catalog tables to a new snapshot, which replaces the previous one once committed.

    Returns the snapshot's row, null and blank counts per column, which are also stored in it as ``profile.parquet``.
    """
    # Open every table first so that a schema error fails the job before anything is written.
    tables = {name: catalog.table(name) for name in CATALOG_SCHEMAS}
    spark = catalog.analysis_groups.sparkSession
    with new_commit(spark, output, "snapshot") as path:

        @inheritable_thread_target(spark)
        def write_table(name: str) -> None:
            tables[name].write.parquet(f"{path}/{name}.parquet")

        # Write concurrently so that small tables use the cores left idle by the large tables' straggler tasks.
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(write_table, tables))
        profile_columns(Catalog.read(spark, path)).write.parquet(
            f"{path}/profile.parquet"
        )
    return spark.read.parquet(f"{escape_glob(path)}/profile.parquet")


def extract_snapshot(spark: SparkSession, database: Database, output: str) -> DataFrame:
    """Take a snapshot directly from the lab's database and return its profile."""
    return write_snapshot(read_catalog(spark, database), output)


def open_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Open the latest committed snapshot in ``folder``, or read and validate its tables directly if there is none."""
    snapshot = next(iter_recent_commits(spark, folder), None)
    return (
        Catalog.read(spark, snapshot.path)
        if snapshot
        else Catalog.read(spark, folder, verify=True)
    )

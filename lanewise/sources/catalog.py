"""The lab catalog: nine tables of jobs, samples, libraries, runs, results and deliveries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lanewise.sources.schemas import CATALOG_SCHEMAS, enforce_schema
from lanewise.sources.tables import read_table


class Catalog:
    """The nine catalog tables as lazily loaded attributes, so a job requires only the tables it reads."""

    analysis_groups: DataFrame
    analyses: DataFrame
    libraries: DataFrame
    samples: DataFrame
    runs: DataFrame
    run_run_group: DataFrame
    run_groups: DataFrame
    seq_results: DataFrame
    delivery_details: DataFrame

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in CATALOG_SCHEMAS:
            raise AttributeError(f"the catalog has no table {name!r}")
        return self.table(name)

    @classmethod
    def read(cls, spark: SparkSession, folder: str, *, verify: bool = False) -> Catalog:
        """Read a catalog from a folder of Parquet tables; ``verify`` validates each stored schema before use."""
        return cls(lambda name: read_table(spark, folder, name, verify=verify))

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Catalog:
        """Create a catalog from arbitrary DataFrames, enforcing the declared schemas."""
        return cls(lambda name: enforce_schema(tables[name], name))

    def replace(self, **tables: DataFrame) -> Catalog:
        """Return a copy of this catalog with the given tables replaced."""
        return Catalog(
            lambda name: tables[name] if name in tables else self.table(name)
        )

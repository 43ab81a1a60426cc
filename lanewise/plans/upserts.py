"""Stored tables updated incrementally from new sequencing results and storage scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.distributed.rollup import reaggregate_measures, roll_up
from lanewise.functions.quality import DEFAULT_QC_THRESHOLDS, QcThresholds
from lanewise.operators.audits import find_invalid_results
from lanewise.operators.libraries import (
    evaluate_qc,
    quality_measures,
    cast_counts_to_bigint,
)
from lanewise.operators.lineage import LIBRARY_KEY, sequenced_facts
from lanewise.operators.storage import FILE_KEY, get_latest_files
from lanewise.sources.catalog import Catalog
from lanewise.sources.stored_table import StoredTable

_QC_VALUE_COLUMNS = ["totalbases", "totalreads", "qc_result"]


class LibraryQcTable:
    """Total bases, total reads and QC result per library, across all results merged so far.

    A companion table stores each result's contribution to each library. A merge appends only new contributions,
    then recomputes the totals of the affected libraries. No result is double-counted, even if a batch is replayed,
    overlaps another batch or fails partway through.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        marks: QcThresholds = DEFAULT_QC_THRESHOLDS,
    ):
        self._libraries = StoredTable(spark, f"{folder}/libraries", LIBRARY_KEY)
        self._contributions = StoredTable(spark, f"{folder}/contributions")
        self._marks = marks

    def merge(self, results: DataFrame, catalog: Catalog) -> None:
        """Merge a batch of ``seq_results`` rows, using the catalog to map their runs to libraries."""
        measures = quality_measures()
        result_key = [*LIBRARY_KEY, "seq_idx"]
        batch = materialize_to_parquet(
            roll_up(
                sequenced_facts(catalog.replace(seq_results=results)),
                result_key,
                measures,
            )
        )
        self._contributions.append(
            batch.join(
                self._contributions.read_or_empty(batch), result_key, "left_anti"
            )
        )

        affected = skew_join(
            self._contributions.read(),
            batch.select(*LIBRARY_KEY).distinct(),
            LIBRARY_KEY,
            "left_semi",
        )
        totals = cast_counts_to_bigint(
            evaluate_qc(
                roll_up(affected, LIBRARY_KEY, reaggregate_measures(measures)),
                self._marks,
            )
        )
        existing = self._libraries.read_or_empty(totals).select(
            *LIBRARY_KEY, F.struct(*_QC_VALUE_COLUMNS).alias("stored")
        )
        self._libraries.upsert(
            totals.join(existing, LIBRARY_KEY, "left")
            .where(~F.struct(*_QC_VALUE_COLUMNS).eqNullSafe(F.col("stored")))
            .selectExpr(
                *LIBRARY_KEY,
                *_QC_VALUE_COLUMNS,
                "if(stored is null, 'inserted', 'updated') as change_kind",
                f"{self._libraries.version() + 1} as changed_in",
            )
        )

    def read(self) -> DataFrame:
        """Return the table, marking each row as ``inserted``, ``updated`` or ``unchanged`` by the last merge."""
        change_kind = f"if(changed_in = {self._libraries.version()}, change_kind, 'unchanged') as change_kind"
        return self._libraries.read().selectExpr(
            *LIBRARY_KEY, *_QC_VALUE_COLUMNS, change_kind
        )


class StorageInventory:
    """The latest version of every scanned file, with its first and last listing times.

    Merges use only min and max aggregations, so they are idempotent and independent of scan order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._files = StoredTable(spark, f"{folder}/inventory", FILE_KEY)

    def merge(self, scan_records: DataFrame) -> None:
        """Upsert a batch of ``storage_files`` rows. Only rows for the files in the batch are written."""
        incoming = scan_records.selectExpr(
            *FILE_KEY,
            "size_bytes",
            "modified_at",
            "listed_at as first_listed_at",
            "listed_at as last_listed_at",
        )
        existing = self._files.read_or_empty(incoming).join(
            incoming.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi"
        )
        listed_at_aggs = [
            F.min("first_listed_at").alias("first_listed_at"),
            F.max("last_listed_at").alias("last_listed_at"),
        ]
        self._files.upsert(
            get_latest_files(incoming.unionByName(existing), *listed_at_aggs).select(
                incoming.columns
            )
        )

    def read(self) -> DataFrame:
        """Return the current inventory."""
        return self._files.read()


def quarantine_results(results: DataFrame, output: str) -> DataFrame:
    """Overwrite the quarantine table with the full invalid rows of ``results`` and their errors, and return it."""
    quarantine = StoredTable(results.sparkSession, f"{output}/faulty_results")
    quarantine.replace(find_invalid_results(results))
    return quarantine.read()

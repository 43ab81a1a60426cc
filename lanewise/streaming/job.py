"""Base classes for streaming jobs, covering checkpointing, triggers and the state store."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lanewise.folders import escape_glob, passing_scratch, scratch_folder
from lanewise.session import settings_unless_set
from lanewise.sources.stored_table import StoredTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one output directory.

    When restarted on the same directory, it resumes from the checkpoint. The last micro-batch may be replayed,
    so :meth:`store` must be idempotent. Scratch tables created by :meth:`store` are removed when it returns.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self) -> None:
        """Precompute the data shared by all micro-batches. Called on every start."""

    def changes(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. New and updated rows of the result are passed to :meth:`store`."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of :meth:`changes` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all data stored so far. Unavailable until the first file has been processed."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with passing_scratch(self.spark):
                self.store(batch_df, batch_id)

        self.prepare()
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with settings_unless_set(self.spark, _STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.output}/progress"
            ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def land(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch to Parquet and read it back in the job's session.

        Stateful streams run without adaptive query execution or size statistics. Materializing lets joins split skewed
        keys and broadcast a small batch instead of shuffling a large table.
        """
        path = scratch_folder(self.spark, "batch")
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(escape_glob(path))

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Return the named table in the job's output directory."""
        return StoredTable(self.spark, f"{self.output}/{name}", key)


class AggregateJob(StreamJob):
    """A job whose result is a streaming aggregate. Each micro-batch upserts the new totals of the keys it changed."""

    key: tuple[str, ...]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("result", self.key).upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table("result", self.key).read()

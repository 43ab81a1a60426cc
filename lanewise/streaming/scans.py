"""Streaming jobs over the file listings produced by storage scans."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.functions.paths import R1_ENDING, R2_ENDING
from lanewise.streaming.job import AggregateJob, StreamJob


class MatePairs(AggregateJob):
    """Tracks the first write times of each R1/R2 file pair and whether they are within an hour of each other."""

    key = ("dir_path", "stem")

    def changes(self, stream: DataFrame) -> DataFrame:
        is_r1, is_r2 = (
            F.col("file_name").endswith(suffix) for suffix in (R1_ENDING, R2_ENDING)
        )
        pairing = """case when r2_at is null then 'r1_only'
                          when r1_at is null then 'r2_only'
                          when greatest(r1_at, r2_at) <= least(r1_at, r2_at) + interval 1 hour then 'paired'
                          else 'delayed' end"""
        return (
            stream.where(F.isnotnull("modified_at") & (is_r1 | is_r2))
            .groupBy(
                "dir_path",
                F.expr(
                    f"left(file_name, length(file_name) - {len(R1_ENDING)}) as stem"
                ),
            )
            .agg(
                F.min(F.when(is_r1, F.col("modified_at"))).alias("r1_at"),
                F.min(F.when(is_r2, F.col("modified_at"))).alias("r2_at"),
            )
            .withColumn("pairing", F.expr(pairing))
        )


class UploadSessions(StreamJob):
    """Sessionizes file writes per directory, ending a session after more than ``gap_minutes`` of inactivity.

    Spark's session windows would need a watermark and would sort a high-volume directory in one task. Instead, time
    is bucketed into slots as long as the gap. Writes in a slot always share a session, so they are pre-aggregated to
    their min and max timestamps before sessionization, leaving at most one such span per directory and slot.
    Only the sessions affected by a micro-batch are recomputed and rewritten.
    """

    def __init__(self, spark: SparkSession, output: str, gap_minutes: int = 30):
        super().__init__(spark, output)
        self._gap = f"interval {gap_minutes} minutes"
        self._writes = self.table("writes")
        self._sessions = self.table("sessions", ["dir_path", "started_at"])

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            stream.where("modified_at is not null")
            .select("dir_path", "file_name", "modified_at")
            .distinct()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        writes = self.land(batch_df.withColumn("slot", self._slot("modified_at")))
        self._writes.append(writes, batch_id)

        key = self._sessions.key
        new_spans = writes.groupBy("dir_path", "slot").agg(
            F.min("modified_at").alias("started_at"),
            F.max("modified_at").alias("ended_at"),
        )
        existing = self._sessions.read_or_empty(new_spans)
        existing = skew_join(
            existing, writes.select("dir_path").distinct(), "dir_path", "left_semi"
        )
        spans = new_spans.selectExpr(*key, "ended_at", "true as is_new")
        spans = materialize_to_parquet(
            self._touched_sessions(
                spans.unionByName(
                    existing.selectExpr(*key, "ended_at", "false as is_new")
                )
            )
        )

        slots = spans.select(
            "dir_path",
            "session",
            F.explode(
                F.sequence(self._slot("started_at"), self._slot("ended_at"))
            ).alias("slot"),
        )
        # The range filter lets the scan skip log data before or after all affected sessions.
        min_slot, max_slot = slots.agg(F.min("slot"), F.max("slot")).first()
        log_df = self._writes.read().where(F.col("slot").between(min_slot, max_slot))
        sessions = (
            skew_join(log_df, slots.distinct(), ["dir_path", "slot"])
            .groupBy("dir_path", F.col("session").alias("started_at"))
            .agg(
                F.max("modified_at").alias("ended_at"),
                F.count("*").alias("n_writes"),
                F.count_distinct("file_name").alias("n_files"),
            )
        )
        superseded_keys = spans.where("not is_new and started_at != session").select(
            *key
        )
        self._sessions.upsert(
            sessions.unionByName(superseded_keys, allowMissingColumns=True),
            delete_where=F.isnull("ended_at"),
        )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _slot(self, timestamp_column: str) -> Column:
        return F.expr(
            f"({timestamp_column} - timestamp_ntz'0001-01-01 00:00:00') div {self._gap}"
        )

    def _touched_sessions(self, spans: DataFrame) -> DataFrame:
        """Return all spans of sessions that contain a new span, with the session start time as ``session``."""
        window = Window.partitionBy("dir_path").orderBy("started_at", "is_new")
        max_previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = F.expr(
            f"if(started_at <= busy_until + {self._gap}, null, started_at)"
        )
        return (
            spans.withColumn("busy_until", max_previous_end)
            .withColumn("session", F.max(session_start).over(window))
            .withColumn(
                "is_touched",
                F.max("is_new").over(Window.partitionBy("dir_path", "session")),
            )
            .where("is_touched")
        )

"""Streaming jobs over sequencing results. Duplicate results are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.distributed.ordering import running_total
from lanewise.distributed.rollup import reaggregate_measures, roll_up
from lanewise.functions import quality
from lanewise.functions.numbers import (
    BASES_PER_GB,
    fraction,
    sum_or_zero,
    count_as_decimal,
)
from lanewise.functions.quality import (
    QUALITY_COUNT_COLUMNS,
    QUALITY_RATE_COLUMNS,
    DEFAULT_QC_THRESHOLDS,
    QcThresholds,
)
from lanewise.functions.text import coalesce_unknown
from lanewise.operators.libraries import (
    evaluate_qc,
    quality_measures,
    cast_counts_to_bigint,
)
from lanewise.operators.lineage import (
    LIBRARY_KEY,
    get_final_result_paths,
    placements,
    get_runs_in_use,
)
from lanewise.sources.catalog import Catalog
from lanewise.streaming.job import AggregateJob, StreamJob

# The arrivals log is sorted into this many hash buckets by library key, so that scans can skip the buckets they do not
# need.
LOG_BUCKETS = 1_024


def _deduplicate_final_results(results: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate results and return ``run_idx`` and ``columns``, one row per result and final data directory."""
    return get_final_result_paths(
        results.select("seq_idx", "run_idx", "rawdata", *columns)
    ).select("run_idx", *columns)


class LibraryQc(StreamJob):
    """Maintains each library's bases, reads, quality rates and QC result, using the catalog as of job start.

    The table stores the sums the rates are derived from, and each micro-batch increments them for affected libraries.
    """

    def __init__(
        self, catalog: Catalog, output: str, marks: QcThresholds = DEFAULT_QC_THRESHOLDS
    ):
        super().__init__(catalog.runs.sparkSession, output)
        self.catalog = catalog
        self.marks = marks
        self._libraries = self.table("libraries", LIBRARY_KEY)

    def prepare(self) -> None:
        columns = [*LIBRARY_KEY, "run_idx", "run_group_idx", "read_mode"]
        self._placements = materialize_to_parquet(
            placements(self.catalog).select(columns)
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        metric_columns = [
            "totalbases",
            "totalreads",
            "readlength_1",
            "readlength_2",
            *QUALITY_COUNT_COLUMNS,
        ]
        return _deduplicate_final_results(stream, metric_columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        results = self.land(batch_df)
        # Each micro-batch commits exactly one version, so the version shows whether this batch was already applied.
        if self._libraries.version() > batch_id:
            return
        measures = quality_measures()
        deltas = materialize_to_parquet(
            roll_up(
                skew_join(results, self._placements, "run_idx"), LIBRARY_KEY, measures
            )
        )
        existing = (
            self._libraries.read_or_empty(deltas)
            .join(deltas, LIBRARY_KEY, "left_semi")
            .select(deltas.columns)
        )
        totals = roll_up(
            deltas.unionByName(existing), LIBRARY_KEY, reaggregate_measures(measures)
        )
        self._libraries.upsert(
            evaluate_qc(totals, self.marks).select(
                *totals.columns, *QUALITY_RATE_COLUMNS, "qc_result"
            )
        )

    def result(self) -> DataFrame:
        libraries = cast_counts_to_bigint(self._libraries.read())
        return libraries.select(
            *LIBRARY_KEY, "totalbases", "totalreads", *QUALITY_RATE_COLUMNS, "qc_result"
        )


class DailyThroughput(AggregateJob):
    """Counts results, reads, bases and results loaded over 24 hours late, per measurement date and read length."""

    key = ("measured_on", "readlength")

    def changes(self, stream: DataFrame) -> DataFrame:
        results = stream.where("measured_at is not null").select(
            "seq_idx",
            F.expr("date(measured_at) as measured_on"),
            coalesce_unknown("readlength").alias("readlength"),
            "totalreads",
            "totalbases",
            F.expr("loaded_at > measured_at + interval 24 hours as is_late"),
        )
        return (
            results.dropDuplicates(["seq_idx"])
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("n_results"),
                sum_or_zero("totalreads").alias("totalreads"),
                sum_or_zero("totalbases").alias("totalbases"),
                F.count_if("is_late").alias("n_late"),
            )
        )


class KitQualityTrend(StreamJob):
    """Tracks each index kit's fraction of Q30 bases over sliding windows of ``days`` days with a one-day slide.

    Each micro-batch is pre-aggregated by run and day before the join with runs, then added to the window totals.
    """

    def __init__(self, catalog: Catalog, output: str, days: int = 7):
        super().__init__(catalog.runs.sparkSession, output)
        self.catalog = catalog
        self.days = days
        self._windows = self.table("windows", ["window_start", "kit"])

    def changes(self, stream: DataFrame) -> DataFrame:
        valid = stream.where(F.isnotnull("measured_at") & quality.has_q30_counts())
        metrics = {
            "n_results": F.lit(1),
            "q30_bases": quality.q30_bases(),
            "totalbases": count_as_decimal("totalbases"),
        }
        results = valid.withColumns(metrics).selectExpr(
            "seq_idx", "run_idx", "date(measured_at) as day", *metrics
        )
        return results.dropDuplicates(["seq_idx"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        results = self.land(batch_df)
        key = self._windows.key
        if self._windows.version() > batch_id:
            return
        kits = get_runs_in_use(self.catalog).select(
            "run_idx", coalesce_unknown("library_index.kit").alias("kit")
        )
        daily_totals = skew_join(
            self._summed(results, ["run_idx", "day"]), kits, "run_idx"
        )
        window_starts = F.explode(F.sequence(F.date_sub("day", self.days - 1), "day"))
        deltas = materialize_to_parquet(
            self._summed(daily_totals.withColumn("window_start", window_starts), key)
        )
        existing = self._windows.read_or_empty(deltas).join(deltas, key, "left_semi")
        self._windows.upsert(self._summed(deltas.unionByName(existing), key))

    def result(self) -> DataFrame:
        q30_share = fraction("q30_bases", "totalbases").alias("q30_share")
        return self._windows.read().select(*self._windows.key, "n_results", q30_share)

    @staticmethod
    def _summed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_results", "q30_bases", "totalbases")
            )
        )


class TargetReached(StreamJob):
    """Finds the measurement time at which each library's cumulative bases first reach its target output.

    Each library's total and latest timestamp are stored, so in-order results are applied incrementally. Bases per
    library and timestamp are also logged. The log is read only for libraries with a late-arriving result, which can
    change when the target was reached, or retract the signal if its base count is negative.
    """

    def __init__(self, catalog: Catalog, output: str):
        super().__init__(catalog.runs.sparkSession, output)
        self.catalog = catalog
        self._arrivals = self.table("arrivals")
        self._libraries = self.table("libraries", LIBRARY_KEY)

    def prepare(self) -> None:
        with_target = placements(self.catalog).where("library_output > 0")
        self._placements = materialize_to_parquet(
            with_target.select(*LIBRARY_KEY, "run_idx", "library_output")
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        required_columns = ["measured_at", "totalbases"]
        return _deduplicate_final_results(
            stream.dropna(subset=required_columns), required_columns
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        results = self.land(batch_df)
        if self._libraries.version() > batch_id:
            return
        deltas = materialize_to_parquet(
            self._bases_per_moment(skew_join(results, self._placements, "run_idx"))
        )
        self._arrivals.append(
            deltas.withColumn("bucket", self._bucket()).orderBy("bucket"), batch_id
        )
        if not self._libraries.exists():
            self._libraries.upsert(self._progress(deltas))
            return

        affected_libraries = deltas.groupBy(*LIBRARY_KEY).agg(
            F.min("measured_at").alias("earliest_new")
        )
        existing = materialize_to_parquet(
            self._libraries.read().join(affected_libraries, LIBRARY_KEY)
        )
        late = existing.where("earliest_new <= measured_at")
        in_order = existing.where("earliest_new > measured_at")
        # For libraries with in-order results, use the stored total instead of replaying the full history.
        history = skew_join(deltas, late, LIBRARY_KEY, "left_anti").unionByName(
            in_order.select(deltas.columns)
        )
        if buckets := [
            row[0] for row in late.select(self._bucket()).distinct().collect()
        ]:
            log_df = self._arrivals.read().where(F.col("bucket").isin(buckets))
            history = history.unionByName(
                self._bases_per_moment(
                    skew_join(log_df, late, LIBRARY_KEY, "left_semi")
                )
            )
        previous_signals = in_order.select(
            *LIBRARY_KEY, F.col("signal").alias("earlier")
        )
        progress = self._progress(history).join(previous_signals, LIBRARY_KEY, "left")
        self._libraries.upsert(
            progress.withColumn("signal", F.coalesce("earlier", "signal")).drop(
                "earlier"
            )
        )

    def result(self) -> DataFrame:
        return (
            self._libraries.read()
            .where("signal is not null")
            .select(*LIBRARY_KEY, "signal.*")
        )

    @staticmethod
    def _bucket() -> Column:
        return F.pmod(F.hash(*LIBRARY_KEY), LOG_BUCKETS)

    @staticmethod
    def _bases_per_moment(df: DataFrame) -> DataFrame:
        return df.groupBy(*LIBRARY_KEY, "measured_at").agg(
            F.max("library_output").alias("library_output"),
            F.sum("totalbases").alias("totalbases"),
        )

    @staticmethod
    def _progress(history: DataFrame) -> DataFrame:
        """Return each library's total bases, latest timestamp and ``signal`` (null if the target was not reached)."""
        is_reached = F.col("running_total") >= F.col("library_output") * BASES_PER_GB
        signal = F.when(
            is_reached,
            F.expr("struct(measured_at as reached_at, running_total as bases_then)"),
        )
        return (
            running_total(history, LIBRARY_KEY, ["measured_at"], "totalbases")
            .groupBy(*LIBRARY_KEY)
            .agg(
                F.max("measured_at").alias("measured_at"),
                F.max("library_output").alias("library_output"),
                F.sum("totalbases").alias("totalbases"),
                F.min(signal).alias("signal"),
            )
        )

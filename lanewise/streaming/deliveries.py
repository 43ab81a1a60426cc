"""Streaming jobs that process incoming manifests and report requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.distributed.materialize import checkpoint
from lanewise.functions.paths import Remote
from lanewise.functions.quality import DEFAULT_QC_THRESHOLDS, QcThresholds
from lanewise.operators.groups import get_requested_groups
from lanewise.operators.manifests import get_manifest_rejects, parse_manifests
from lanewise.operators.transfer_steps import build_transfer_steps
from lanewise.plans.export import ExportFolder, export_reports
from lanewise.plans.transfers import TransferFolder
from lanewise.sources.catalog import Catalog
from lanewise.sources.manifests import MANIFEST_PREFIX, find_empty_manifests
from lanewise.streaming.job import StreamJob


class ManifestPlans(StreamJob):
    """Appends each new manifest's transfer plan and rejects to the tables of a :class:`TransferFolder`, exactly once.

    If the stream reads from a directory, pass it as ``downloads`` so that its empty files are quarantined too.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        remote: Remote,
        *,
        prefix: str = MANIFEST_PREFIX,
        distinct: bool = False,
        downloads: str | None = None,
    ):
        super().__init__(spark, output)
        self.folder = TransferFolder(spark, output)
        self.remote = remote
        self.prefix = prefix
        self.distinct = distinct
        self.downloads = downloads

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = self.land(parse_manifests(batch_df, self.prefix))
        rejects = get_manifest_rejects(parsed)
        if self.downloads:
            empty = parse_manifests(
                find_empty_manifests(self.spark, self.downloads, self.prefix),
                self.prefix,
            )
            unreported = empty.join(
                self.folder.quarantine.read_or_empty(rejects),
                "manifest_name",
                "left_anti",
            )
            rejects = rejects.unionByName(get_manifest_rejects(checkpoint(unreported)))
        self.folder.quarantine.append(rejects, batch_id)
        self.folder.plan.append(
            build_transfer_steps(parsed, self.remote, distinct=self.distinct), batch_id
        )

    def result(self) -> DataFrame:
        return self.folder.plan.read()


class ExportRequests(StreamJob):
    """Exports requested reports to an :class:`ExportFolder` and logs request counts per analysis group."""

    def __init__(
        self, catalog: Catalog, output: str, marks: QcThresholds = DEFAULT_QC_THRESHOLDS
    ):
        super().__init__(catalog.analysis_groups.sparkSession, output)
        self.folder = ExportFolder(self.spark, output)
        self.catalog = catalog
        self.marks = marks
        self._demand = self.table("demand")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        export_reports(self.catalog, batch_df, self.output, marks=self.marks)
        self._demand.append(
            get_requested_groups(batch_df, self.catalog.analysis_groups), batch_id
        )

    def result(self) -> DataFrame:
        request_stats = (
            self._demand.read()
            .groupBy("analysis_group_idx")
            .agg(
                F.sum("n_requests").alias("n_requests"),
                F.max("last_requested_at").alias("last_requested_at"),
            )
        )
        status = self.folder.status.read().select(
            "analysis_group_idx", "outcome", "n_rows"
        )
        return status.join(request_stats, "analysis_group_idx")

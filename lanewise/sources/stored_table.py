"""Parquet-backed tables that persist job results between runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.folders import batched_listing, escape_glob
from lanewise.sources.commits import (
    Commit,
    get_latest_commit_number,
    new_commit,
    iter_recent_commits,
)

# Compact a keyed table into a new full snapshot once this many change sets have accumulated.
MAX_CHANGE_SETS = 24

# Appends only add file listing overhead on read, so many more can accumulate before compaction.
MAX_APPENDS = 1000

_FULL = "full"
_CHANGES = "changes"
_BATCH = "batch"


class StoredTable:
    """A table that supports atomic replace, append and upsert operations.

    Upserts are merge-on-read: only the changed rows are written, and reads merge them with the latest full snapshot.
    Commits before that snapshot are no longer read; cleaning them up is left to the job operator.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str] = ()):
        self.spark = spark
        self.folder = folder
        self.key = list(key)

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table does not exist yet."""
        return get_latest_commit_number(self.spark, self.folder)

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self.version() > 0

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result."""
        commits = self._current_commits()
        if not commits:
            raise FileNotFoundError(f"{self.folder} holds no finished table")
        if not self.key or len(commits) == 1:
            rows = self._scan(commits)
        else:
            changes = self._scan(commits[1:])
            rows = self._latest(changes).unionByName(
                self._scan(commits[:1]).join(changes, self.key, "left_anti")
            )
        return rows.where("not _deleted").drop("_version", "_deleted")

    def read_or_empty(self, schema_df: DataFrame) -> DataFrame:
        """Read the table if it exists, otherwise return an empty DataFrame with the schema of ``schema_df``."""
        return self.read() if self.exists() else schema_df.limit(0)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows.withColumn("_deleted", F.lit(False)), _FULL)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to an unkeyed table.

        Batches arrive in order, so a ``batch_id`` at or below the last committed batch ID is skipped.
        """
        label = _CHANGES if batch_id is None else f"{_BATCH}{batch_id}"
        if batch_id is not None and batch_id <= self._last_batch_id():
            return
        if len(self._current_commits()) > MAX_APPENDS:
            self.replace(self.read())
        self._write(rows.withColumn("_deleted", F.lit(False)), label)

    def upsert(self, rows: DataFrame, *, delete_where: Column | None = None) -> None:
        """Upsert one row per key, deleting keys whose row matches ``delete_where``. Keys must not be null."""
        if not self.key:
            raise ValueError(f"{self.folder} has no key to upsert by")
        rows = rows.withColumn(
            "_deleted",
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True),
        )
        n_commits = len(self._current_commits())
        if n_commits > MAX_CHANGE_SETS:
            existing = self.read().withColumns(
                {"_deleted": F.lit(False), "_version": F.lit(0)}
            )
            merged = self._latest(
                rows.withColumn("_version", F.lit(1)).unionByName(existing)
            )
            self._write(merged.where("not _deleted"), _FULL)
        else:
            self._write(rows, _CHANGES if n_commits else _FULL)

    def _latest(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the highest version. Assumes at most one row per key and version."""
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return rows.withColumn("_age", version_rank).where("_age = 1").drop("_age")

    def _current_commits(self) -> list[Commit]:
        """Return the latest full snapshot and all subsequent commits, oldest first."""
        commits = []
        for commit in iter_recent_commits(self.spark, self.folder):
            commits.append(commit)
            if commit.label == _FULL:
                break
        return commits[::-1]

    def _last_batch_id(self) -> int:
        labels = (
            commit.label for commit in iter_recent_commits(self.spark, self.folder)
        )
        return next(
            (
                int(label.removeprefix(_BATCH))
                for label in labels
                if label.startswith(_BATCH)
            ),
            -1,
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        with batched_listing(self.spark):
            return self.spark.read.parquet(
                *(escape_glob(commit.path) for commit in commits)
            )

    def _write(self, rows: DataFrame, label: str) -> None:
        version = F.lit(self.version() + 1)
        with new_commit(self.spark, self.folder, label) as path:
            rows.withColumn("_version", version).write.parquet(path)

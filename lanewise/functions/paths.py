"""Expressions for storage paths, ``host:path`` entries and the source and destination of a planned copy."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions import ColumnOrName, as_column

COMPRESSED_SUFFIX = ".gz"

# File name suffixes of the R1 and R2 FASTQ files.
R1_ENDING = "_1.fq.gz"
R2_ENDING = "_2.fq.gz"


@dataclass(frozen=True)
class Remote:
    """The remote user and host to fetch from, and the suffix of the files to fetch."""

    user: str
    host: str
    suffix: str = COMPRESSED_SUFFIX

    def source(self, dir_path: ColumnOrName, sample_id: ColumnOrName) -> Column:
        """Build the glob pattern for a sample's files in a directory, such as ``user@host:/v/r/S1*.gz``."""
        return F.concat(
            F.lit(f"{self.user}@{self.host}:"),
            dir_path,
            F.lit("/"),
            sample_id,
            F.lit(f"*{self.suffix}"),
        )


def sample_folder(sample_id: ColumnOrName) -> Column:
    """Return the destination directory for a sample's files."""
    return F.concat(F.lit("./"), sample_id)


def is_safe_folder_name(name: ColumnOrName) -> Column:
    """Return whether a name is safe as a direct subdirectory of the download directory; null for null input."""
    name = as_column(name)
    return ~(name.contains("/") | name.isin("", ".."))


def location_path(entry: ColumnOrName) -> Column:
    """Return the second colon-separated field of a ``host:path`` entry, or null if it has no colon."""
    return F.get(F.split(entry, ":", 3), 1)


def path_segments(path: ColumnOrName) -> Column:
    """Split a path into its non-empty segments."""
    return F.array_remove(F.split(path, "/"), "")


def volume_name(path: ColumnOrName) -> Column:
    """Return the first segment of a path, or an empty string if it has none."""
    return F.regexp_extract(path, "[^/]+", 0)

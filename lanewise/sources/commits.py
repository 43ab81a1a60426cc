"""Append-only logs of numbered commits, each of which becomes visible only once it is complete.

Each commit is written to its own folder and finalized with a marker file. Nothing is modified in place or deleted,
so concurrent readers are unaffected and an interrupted job leaves only an uncommitted folder that readers ignore.
Each log supports a single writer at a time.

The earliest commits are stored in the root folder and later ones in ``volume-<number>`` subfolders. Readers scan
back only as far as needed, which avoids listing a stream's full history on every write.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from lanewise.folders import create_file, find_paths, path_basename, escape_glob

COMMIT_MARKER = "_COMMITTED"

COMMITS_PER_VOLUME = 256


class Commit(NamedTuple):
    """A completed commit: its 1-based sequence number, writer-assigned label and folder path."""

    number: int
    label: str
    path: str


def iter_recent_commits(spark: SparkSession, folder: str) -> Iterator[Commit]:
    """Yield the completed commits in a folder, newest first, listing each volume lazily."""
    volumes = sorted(
        find_paths(spark, f"{escape_glob(folder)}/volume-[0-9]*"), reverse=True
    )
    for volume in (*volumes, folder):
        markers = find_paths(spark, f"{escape_glob(volume)}/[0-9]*.*.*/{COMMIT_MARKER}")
        yield from sorted(map(_parse_commit_marker, markers), reverse=True)


def get_latest_commit(spark: SparkSession, folder: str) -> Commit:
    """Return the latest completed commit in a folder, or raise ``FileNotFoundError`` if there is none."""
    if commit := next(iter_recent_commits(spark, folder), None):
        return commit
    raise FileNotFoundError(f"nothing in {folder} was written to the end")


def get_latest_commit_number(spark: SparkSession, folder: str) -> int:
    """Return the number of the latest completed commit in a folder, or 0 if there is none."""
    return next((commit.number for commit in iter_recent_commits(spark, folder)), 0)


@contextmanager
def new_commit(spark: SparkSession, folder: str, label: str) -> Iterator[str]:
    """Yield the output path for the next commit, then write the commit marker if the block succeeds."""
    number = get_latest_commit_number(spark, folder) + 1
    if volume := number // COMMITS_PER_VOLUME:
        folder = f"{folder}/volume-{volume:08d}"
    path = f"{folder}/{number:08d}.{label}.{uuid.uuid4().hex[:12]}"
    yield path
    create_file(spark, f"{path}/{COMMIT_MARKER}")


def _parse_commit_marker(marker: str) -> Commit:
    path = marker.removesuffix(f"/{COMMIT_MARKER}")
    number, label, _ = path_basename(path).split(".")
    return Commit(int(number), label, path)

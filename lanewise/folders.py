"""Directory utilities for the cluster's file system, accessed through Spark's Hadoop configuration."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from pyspark.sql import SparkSession

from lanewise.session import settings_unless_set

# Stop Hadoop from writing a hidden checksum file next to every file it creates on a mounted disk.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_temp_scratch_dir: ContextVar[str | None] = ContextVar("passing_scratch", default=None)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that a path or name matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def path_basename(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, including hidden ones."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return _java_array_to_strings(
        spark,
        spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(hadoop_path)),
    )


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(content)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory under ``parent`` that readers ignore, and delete it on exit."""
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)


def can_concatenate(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory's file system supports concat. HDFS does, without copying; object stores do not."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate_files(
    spark: SparkSession, header: bytes, part_paths: Sequence[str], target: str
) -> None:
    """Atomically write ``target`` as ``header`` followed by the staged part files, which must share a directory."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, merged_path = _get_fs_and_path(spark, f"{part_paths[0]}.joined")
    source_paths = [f"{part_paths[0]}.start", *part_paths]
    create_file(spark, source_paths[0], header)
    fs.createNewFile(merged_path)
    fs.concat(
        merged_path,
        _to_java_array(
            spark, hadoop.Path, [hadoop.Path(path) for path in source_paths]
        ),
    )
    overwrite = _to_java_array(
        spark, hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]
    )
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(merged_path, hadoop.Path(target), overwrite)


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that Arrow file systems can open inside a task."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return re.sub(
        "^s3a:", "s3:", quote(fs.makeQualified(hadoop_path).toString(), safe="/:@")
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel directory listing to two tasks per core, instead of Spark's one task per directory."""
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    return settings_unless_set(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks)},
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder. A cluster without it is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="lanewise-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path inside the shared directory."""
    return (
        f"{_temp_scratch_dir.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Place this thread's new scratch directories under a temporary directory that is deleted on exit."""
    with staging_folder(spark, shared_folder(spark)) as temp_dir:
        token = _temp_scratch_dir.set(temp_dir)
        try:
            yield
        finally:
            _temp_scratch_dir.reset(token)


def is_scratch_temporary() -> bool:
    """Return whether this thread is inside a :func:`passing_scratch` context."""
    return _temp_scratch_dir.get() is not None


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path. PySpark has no wrapper for them."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for setting in _NO_CHECKSUM_FILES.items():
        hadoop_conf.set(*setting)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def _java_array_to_strings(spark: SparkSession, array) -> list[str]:
    """Convert a Java array to strings, fetching them in one JVM call instead of one per element."""
    if not array:
        return []
    jvm = spark._jvm
    objects = spark.sparkContext._gateway.new_array(jvm.Object, len(array))
    jvm.System.arraycopy(array, 0, objects, 0, len(array))
    return jvm.org.apache.hadoop.util.StringUtils.join(
        "\0", jvm.java.util.Arrays.asList(objects)
    ).split("\0")


def _to_java_array(spark: SparkSession, java_class, items: Sequence):
    array = spark.sparkContext._gateway.new_array(java_class, len(items))
    array[:] = items
    return array

"""The ``warc`` data source, which reads and writes rows of ``RECORD_SCHEMA``.

Files are bin-packed into partitions by size and never split, since record boundaries cannot be detected reliably.
Filters on header columns are pushed down to the reader, which skips the content blocks of non-matching records. All
blocks are skipped if the schema has neither ``http_head`` nor ``payload``. Tasks open files through Arrow's file
systems. Read with :func:`read_warc`, which returns a DataFrame that is safe to reuse.
"""

import io
import operator
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.folders import arrow_uri
from lanewise.llm.warc.records import (
    CorruptArchiveError,
    RecordReader,
    encode_record,
    split_http,
)
from lanewise.session import get_parallelism

# Columns that map to a single WARC header. ``headers`` holds all of a record's headers, keyed by lower-case name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

# For HTTP records, ``http_head`` holds the status line and headers. For others, ``payload`` holds the entire block.
RECORD_SCHEMA = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
    "file": "string",
}

PARTITION_BYTES = FILE_BYTES = 2**27

_BATCH_BYTES = 2**22
_COMPARISONS = {
    "EqualTo": operator.eq,
    "GreaterThan": operator.gt,
    "GreaterThanOrEqual": operator.ge,
    "LessThan": operator.lt,
    "LessThanOrEqual": operator.le,
    "StringContains": operator.contains,
    "StringStartsWith": str.startswith,
    "StringEndsWith": str.endswith,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(RECORD_SCHEMA),
    where: Column | str = "true",
    *,
    ignore_damage: bool = False,
) -> DataFrame:
    """Read records matching ``where`` from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    A column not in ``RECORD_SCHEMA`` is read from the header of the same name (with ``_`` in place of ``-``) and is
    null if that header is missing. A corrupt file fails the read unless ``ignore_damage`` is set, in which case it is
    read up to the point of corruption.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    _register_data_source(spark)
    schema = ", ".join(
        f"`{name}` {RECORD_SCHEMA.get(name, 'string')}" for name in columns
    )
    options = {"minPartitions": get_parallelism(spark), "ignoreDamage": ignore_damage}
    records = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(arrow_uri(spark, path))
    )
    # Spark 4.1 shares one reader across all queries on a loaded source, so a filter pushed down by one would drop rows
    # from the others. This always-true nondeterministic filter blocks pushdown of any later filter.
    return records.where(where).where("spark_partition_id() >= 0")


def write_warc(
    records: DataFrame,
    output_dir: str,
    *,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append WARC files to a directory from any subset of the ``RECORD_SCHEMA`` columns, omitting null headers.

    Files become visible only after every task has succeeded. Output from failed attempts is never committed.
    """
    spark = records.sparkSession
    _register_data_source(spark)
    options = {"compress": compress, "maxFileBytes": file_bytes}
    records.write.format("warc").mode("append").options(**options).save(
        arrow_uri(spark, output_dir)
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python data sources via the thread's active session, which a new thread or session does not set.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


class WarcDataSource(datasource.DataSource):
    """Spark data source for WARC files.

    Read options: ``minPartitions``, ``maxPartitionBytes`` and ``ignoreDamage``.
    Write options: ``compress`` and ``maxFileBytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in RECORD_SCHEMA.items()
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            int(self.options.get("minPartitions", 1)),
            int(self.options.get("maxPartitionBytes", PARTITION_BYTES)),
            self.options.get("ignoreDamage", "false").lower() == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode 'append'"
            )
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("maxFileBytes", FILE_BYTES)),
        )


@dataclass
class WarcReader(datasource.DataSourceReader):
    uri: str
    schema: pa.Schema
    min_partitions: int = 1
    partition_bytes: int = PARTITION_BYTES
    ignore_damage: bool = False
    filters: tuple[datasource.Filter, ...] = ()

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.filters = tuple(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        files = sorted(
            _list_archives(self.uri), key=lambda file: (-file.size, file.path)
        )
        target_bytes = min(
            self.partition_bytes, sum(file.size for file in files) / self.min_partitions
        )
        file_groups, group_bytes = [[]], 0
        for file in files:
            if group_bytes and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(paths) for paths in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._read_file, partition.value)):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b"")) + sum(
                map(len, row["headers"].values())
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _read_file(self, path: str) -> Iterator[dict]:
        header_by_column = {
            name: _header_for_column(name)
            for name in self.schema.names
            if _header_for_column(name)
        }
        needs_block = not {"http_head", "payload"}.isdisjoint(self.schema.names)
        with io.BufferedReader(
            fs.FileSystem.from_uri(self.uri)[0].open_input_file(path), 2**20
        ) as file:
            try:
                for headers in (reader := RecordReader(file)):
                    row = {
                        name: headers.get(header)
                        for name, header in header_by_column.items()
                    }
                    row |= {
                        "content_length": int(headers["content-length"]),
                        "headers": headers,
                        "file": path,
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        if needs_block:
                            block, content_type = (
                                reader.read_block(),
                                headers.get("content-type", "").lower(),
                            )
                            is_http = content_type.startswith("application/http")
                            row["http_head"], row["payload"] = (
                                split_http(block) if is_http else (None, block)
                            )
                        yield row
            except CorruptArchiveError as error:
                if not self.ignore_damage:
                    raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Each task attempt writes its own hidden, ``_``-prefixed files. The commit renames them to drop the prefix."""

    uri: str
    compress: bool
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, output_dir = fs.FileSystem.from_uri(self.uri)
        file_system.create_dir(output_dir)
        records = (self._encode(row) for batch in iterator for row in _iter_rows(batch))
        names = []
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' * self.compress}")
            with file_system.open_output_stream(
                f"{output_dir}/_{names[-1]}", compression=None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, output_dir = fs.FileSystem.from_uri(self.uri)
        file_system.create_dir(output_dir)
        for name in _written_file_names(messages):
            file_system.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, output_dir = fs.FileSystem.from_uri(self.uri)
        for name in _written_file_names(messages):
            file_system.delete_file(f"{output_dir}/_{name}")

    def _encode(self, row: dict) -> bytes:
        headers = {
            header: row[name]
            for name, header in HEADER_COLUMNS.items()
            if row.get(name) is not None
        }
        reserved = {"content-length", *map(str.lower, headers)}
        extra_headers = (
            kv
            for kv in row.get("headers") or ()
            if kv[1] is not None and kv[0].lower() not in reserved
        )
        head = (
            b""
            if row.get("http_head") is None
            else row["http_head"].encode() + b"\r\n\r\n"
        )
        return encode_record(
            headers | dict(extra_headers),
            head + (row.get("payload") or b""),
            compress=self.compress,
        )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    return chain.from_iterable(
        batch.slice(start, 256).to_pylist() for start in range(0, len(batch), 256)
    )


def _written_file_names(messages: Iterable[WarcCommitMessage | None]) -> Iterator[str]:
    return (name for message in messages if message for name in message.names)


def _list_archives(uri: str) -> list[fs.FileInfo]:
    file_system, path = fs.FileSystem.from_uri(uri)
    if (path_info := file_system.get_file_info(path)).is_file:
        return [path_info]
    return [
        file
        for file in file_system.get_file_info(fs.FileSelector(path, recursive=True))
        if file.is_file
        and file.base_name.endswith((".warc", ".warc.gz"))
        and not any(
            segment.startswith(("_", "."))
            for segment in file.path.removeprefix(path).split("/")
        )
    ]


def _header_for_column(column: str) -> str | None:
    """Return the lower-case header name for a column, or None if it is not a header column."""
    if column in ("headers", "http_head", "payload", "file"):
        return None
    return HEADER_COLUMNS.get(column, column.replace("_", "-")).lower()


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition).__name__ in {
        *_COMPARISONS,
        "EqualNullSafe",
        "In",
        "IsNull",
        "IsNotNull",
    }
    return (
        is_supported
        and len(condition.attribute) == 1
        and _header_for_column(condition.attribute[0]) is not None
    )


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    match condition:
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == condition.value
        case _ if value is None or condition.value is None:
            return None
        case datasource.In():
            return value in condition.value or (
                None if None in condition.value else False
            )
    return _COMPARISONS[type(condition).__name__](value, condition.value)

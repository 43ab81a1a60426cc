"""Tests for reading and writing WARC archives. All pages and file corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F

from lanewise.llm.warc.pages import archive_pages, list_pages
from lanewise.llm.warc.records import CorruptArchiveError, RecordReader, encode_record
from lanewise.llm.warc.source import WarcReader, read_warc, write_warc
from tests.building import create_df, collect_sorted_rows

RECORD_LIKE_PAYLOAD = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc"
BLOCKS = [
    b"",
    b"\r\n\r\n",
    random.Random(0).randbytes(300_000),
    RECORD_LIKE_PAYLOAD,
    b"x" * 900,
]
UNCOMPRESSED_RECORDS = [
    encode_record({"WARC-Type": "resource", "N": str(n)}, block, compress=False)
    for n, block in enumerate(BLOCKS)
]
ARCHIVES = {
    "plain": b"".join(UNCOMPRESSED_RECORDS),
    "one member": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
    "a member per record": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "members with lengths": b"".join(
        encode_record({"WARC-Type": "resource", "N": str(n)}, block, compress=True)
        for n, block in enumerate(BLOCKS)
    ),
}


def create_pages_df(spark, rows):
    pages_df = create_df(spark, "page_id bigint, url string, html string", rows)
    return pages_df.selectExpr(
        "*", "1 as payload", "2 as first", "3 as row_id"
    ).repartition(2)


def compute_length_and_digest(html: str) -> tuple[int, str]:
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


@pytest.mark.parametrize("kind", ARCHIVES)
@pytest.mark.parametrize("wanted", [[0, 1, 2, 3, 4], [], [1, 3], [0, 2, 4]])
def test_reads_selected_blocks_and_skips_others(kind, wanted):
    reader = RecordReader(io.BytesIO(ARCHIVES[kind]))
    actual = [
        reader.read_block() if int(headers["n"]) in wanted else None
        for headers in reader
    ]
    assert actual == [block if n in wanted else None for n, block in enumerate(BLOCKS)]


def test_compressed_records_are_standard_gzip_members():
    assert gzip.decompress(ARCHIVES["members with lengths"]) == ARCHIVES["plain"]


def test_skipped_blocks_are_not_decompressed():
    corrupt_archive = bytearray(ARCHIVES["members with lengths"])
    corrupt_archive[100_000:200_000] = bytes(100_000)
    assert len(list(RecordReader(io.BytesIO(corrupt_archive)))) == 5
    with pytest.raises(CorruptArchiveError):
        for _ in (reader := RecordReader(io.BytesIO(corrupt_archive))):
            reader.read_block()


@pytest.mark.parametrize("kind", ARCHIVES)
def test_truncated_archive_raises_error(kind):
    with pytest.raises(CorruptArchiveError):
        list(RecordReader(io.BytesIO(ARCHIVES[kind][:150_000])))


def test_parses_folded_and_repeated_headers():
    record = b"WARC/1.0\r\nwarc-type: metadata\r\nA: one\r\n\ttwo\r\nB: 1\r\nB: 2\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (headers,) = RecordReader(io.BytesIO(record))
    assert headers == {
        "warc-type": "metadata",
        "a": "one two",
        "b": "1, 2",
        "content-length": "0",
    }


def test_reader_partitions_by_file_size_and_skips_incomplete_files(tmp_path):
    file_sizes = {
        "a.warc": 90,
        "b.warc.gz": 50,
        "c.warc": 40,
        "d.warc": 300,
        "_e.warc": 1,
        "notes.txt": 1,
    }
    for name, size in file_sizes.items():
        (tmp_path / name).write_bytes(UNCOMPRESSED_RECORDS[0] + bytes(size * 100))
    reader = WarcReader(
        tmp_path.as_uri(),
        pa.schema({"n": pa.string()}),
        partition_bytes=10_000,
        ignore_damage=True,
    )
    partitions = reader.partitions()
    assert [
        [path.rpartition("/")[2][0] for path in partition.value]
        for partition in partitions
    ] == [["d"], ["a"], ["b", "c"]]
    assert [batch.to_pydict() for batch in reader.read(partitions[2])] == [
        {"n": ["0", "0"]}
    ]
    payload_filter = datasource.IsNotNull(("payload",))
    assert reader.pushFilters([datasource.EqualTo(("n",), "1"), payload_filter]) == [
        payload_filter
    ]
    assert list(reader.read(partitions[2])) == []


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path, capsys):
    record_types = ["request", "response", None]
    uris = ["a://x", "b://y", None]
    rows = [
        (record_type, uri, b"x" * n)
        for n, record_type in enumerate(record_types)
        for uri in uris
    ]
    records_df = create_df(
        spark, "record_type string, target_uri string, payload binary", rows
    ).coalesce(1)
    write_warc(records_df, f"{tmp_path}/a [1]", compress=False, file_bytes=300)
    assert len(list((tmp_path / "a [1]").iterdir())) > 1

    header_condition = "record_type in ('response', 'revisit') and target_uri like 'a:%' and content_length >= 1"
    for condition in (
        header_condition,
        "record_type != 'request' and not target_uri <=> 'a://x'",
    ):
        actual_df = read_warc(spark, f"{tmp_path}/a [1]", where=condition)
        expected_df = records_df.withColumn(
            "content_length", F.length("payload")
        ).where(condition)
        assert collect_sorted_rows(
            actual_df, *records_df.columns
        ) == collect_sorted_rows(expected_df, *records_df.columns)
        actual_df.explain()
        assert not re.search(
            r" Filter .*(record_type|target_uri|content_length)",
            capsys.readouterr().out,
        )

    unfiltered_df = read_warc(spark, f"{tmp_path}/a [1]", ["record_type"])
    assert (
        unfiltered_df.union(unfiltered_df.where("record_type = 'request'")).count()
        == 9 + 3
    )


def test_deduplicates_payloads_with_nulls_and_duplicate_rows(spark, tmp_path):
    html = "<p>é 😀\r\n\r\nWARC/1.1</p>"
    long_html = "<p>long</p>" * 300_000
    rows = [
        (5, "http://a/5", html),
        (2, "http://a/\r\nX: 1", html),
        (2, "http://a/\r\nX: 1", html),
        (None, None, html),
    ]
    rows += [(7, None, None), (8, "http://a/8", ""), (9, "http://a/9", long_html)]
    archive_pages(create_pages_df(spark, rows), str(tmp_path))
    assert collect_sorted_rows(list_pages(spark, str(tmp_path))) == [
        (None, *compute_length_and_digest(html), "revisit", 2),
        (2, *compute_length_and_digest(html), "response", None),
        (2, *compute_length_and_digest(html), "revisit", 2),
        (5, *compute_length_and_digest(html), "revisit", 2),
        (7, *compute_length_and_digest(""), "response", None),
        (8, *compute_length_and_digest(""), "revisit", 7),
        (9, *compute_length_and_digest(long_html), "response", None),
    ]
    records = read_warc(spark, str(tmp_path)).collect()
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == 7 and sorted(
        record.payload.decode() for record in records if record.payload
    ) == [long_html, html]
    revisits = [record for record in records if record.record_type == "revisit"]
    assert all(
        records_by_id[revisit.refers_to].payload_digest == revisit.payload_digest
        for revisit in revisits
    )
    assert "http://a/%0D%0AX: 1" in {record.target_uri for record in records}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    archive_pages(
        create_pages_df(spark, [(n, "u", "abc"[: 2 + n // 2]) for n in range(4)]),
        str(tmp_path),
        min_revisit_bytes=3,
    )
    pages_df = list_pages(spark, str(tmp_path))
    assert collect_sorted_rows(pages_df, "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]


def test_empty_input_round_trips_in_separate_session_and_thread(spark, tmp_path):
    def round_trip(session) -> int:
        archive_pages(create_pages_df(session, []), f"{tmp_path}/new")
        return list_pages(session, f"{tmp_path}/new").count()

    with ThreadPoolExecutor(1) as pool:
        assert pool.submit(round_trip, spark.newSession()).result() == 0

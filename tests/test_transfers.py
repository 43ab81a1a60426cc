"""Tests for manifest parsing, transfer planning and file selection."""

import random
from collections import Counter

import pytest

from lanewise.functions.paths import Remote
from lanewise.operators import file_selection, manifests
from lanewise.plans.transfers import (
    TransferFolder,
    write_pending_copies,
    plan_transfers,
    record_copies,
)
from lanewise.queries import transfers
from tests.building import create_df, collect_sorted_rows, table

REMOTE = Remote("u", "store.example")
MANIFEST_HEADER = "no,대상정보,데이터\n-,ID,paths\n"
COPY_SCHEMA = "manifest_name string, sample_id string, dir_path string, file_name string, size_bytes bigint"


def parse_manifest_text(spark, text: str, **options):
    return manifests.parse_manifests(
        table(spark, "manifest_files", [("LIMS.csv", None, text)]), **options
    )


def create_storage_files_df(spark, *files: tuple):
    return table(spark, "storage_files", files)


@pytest.fixture
def plan(spark, tmp_path):
    """Return a function that plans transfers for the given manifest files, reusing the same output folder."""

    def plan_files(files: dict[str, str], remote: Remote = REMOTE, **options):
        folder = tmp_path / f"downloads [{len(list(tmp_path.iterdir()))}]"
        folder.mkdir()
        for name, text in files.items():
            (folder / name).write_bytes(text.encode())
        return plan_transfers(spark, str(folder), remote, f"{tmp_path}/out", **options)

    return plan_files


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (MANIFEST_HEADER + "1,007,h:/a", [(1, "007", "h:/a")]),
        (
            '\N{ZERO WIDTH NO-BREAK SPACE}"데이터",대상정보\r\n"a\r\nb",c\r\n"h:/a\r\nh:/b", S \r\n',
            [(1, " S ", "h:/a\nh:/b")],
        ),
        ("대상정보,데이터\n\nS1,x\n\n\nS2,y\n\n", [(1, "S1", "x"), (2, "S2", "y")]),
        (
            MANIFEST_HEADER + '1\n""\n2,"",\n3,"a ""b"", c\\",x,surplus',
            [(1, None, None), (2, None, None), (3, None, None), (4, 'a "b", c\\', "x")],
        ),
        ("대상정보,데이터,대상정보\n-\nfirst,x,second", [(1, "first", "x")]),
        ("대상정보,데이터", []),
        (" 대상정보,데이터\n-\nS1,x", []),
        ("\n" + MANIFEST_HEADER + "1,S1,x", []),
    ],
)
def test_parses_manifest_records(spark, text, expected):
    assert (
        collect_sorted_rows(
            manifests.get_manifest_records(parse_manifest_text(spark, text)),
            "row_no",
            "sample_id",
            "locations",
        )
        == expected
    )


def test_parses_manifest_without_sub_header(spark):
    assert collect_sorted_rows(
        parse_manifest_text(spark, "대상정보,데이터\nS1,h:/a", sub_headers=0),
        "sample_id",
    ) == [("S1",)]


def test_plan_preserves_record_and_entry_order(plan):
    steps_df = plan(
        {
            "LIMS_1 (1).csv": MANIFEST_HEADER
            + '1,S2,"a:/v2/r7\nb:/v1/r3:x"\n2,S1,a:/v1/r3\n',
            "old_LIMS.csv": MANIFEST_HEADER + "1,X,h:/x",
        }
    )
    assert collect_sorted_rows(steps_df) == [
        ("LIMS_1 (1).csv", 1, 1, "S2", "directory", None, "./S2"),
        ("LIMS_1 (1).csv", 1, 2, "S2", "copy", "u@store.example:/v2/r7/S2*.gz", "./S2"),
        ("LIMS_1 (1).csv", 1, 3, "S2", "copy", "u@store.example:/v1/r3/S2*.gz", "./S2"),
        ("LIMS_1 (1).csv", 2, 1, "S1", "directory", None, "./S1"),
        ("LIMS_1 (1).csv", 2, 2, "S1", "copy", "u@store.example:/v1/r3/S1*.gz", "./S1"),
    ]


def test_plan_includes_all_sample_runs_across_volumes(plan):
    paths = [
        f"/vol{volume}/run{11 - run}"
        for run, volume in enumerate([1] * 6 + [2] * 3 + [3] * 2)
    ]
    locations_cell = "\n".join(f"h:{path}" for path in paths)
    steps_df = plan(
        {"LIMS.csv": f'{MANIFEST_HEADER}1,S,"{locations_cell}"'},
        Remote("u", "store.example", suffix=""),
    )
    assert collect_sorted_rows(steps_df, "step_no", "source") == list(
        enumerate([None, *(f"u@store.example:{p}/S*" for p in paths)], 1)
    )


def test_duplicate_sample_id_repeats_block_unless_distinct(plan):
    files = {"LIMS.csv": MANIFEST_HEADER + '1,S,h:/b\n2,T,\n3,S,"h:/a\ng:/b"'}

    def summarize_steps(steps_df) -> str:
        return " ".join(
            f"{block}{source[17] if source else '.'}"
            for block, _, source in collect_sorted_rows(
                steps_df, "block_no", "step_no", "source"
            )
        )

    assert summarize_steps(plan(files)) == "1. 1b 1a 1b 2. 3. 3b 3a 3b"
    assert summarize_steps(plan(files, distinct=True)) == "1. 1b 1a 2."


def test_invalid_manifests_and_records_are_quarantined(spark, plan, tmp_path):
    plan(
        {
            "LIMS_a": MANIFEST_HEADER
            + '1,,h:/a\n2,..,h:/a\n3,a/b,\n4,S,\n5,S,"/a\nh:/b\n"',
            "LIMS_b": "",
            "LIMS_c": "대상정보,경로\n-\nS,h:/a",
        }
    )
    assert collect_sorted_rows(
        TransferFolder(spark, f"{tmp_path}/out").quarantine.read()
    ) == [
        ("LIMS_a", 1, 0, "missing_id", None, None),
        ("LIMS_a", 2, 0, "unsafe_id", "..", None),
        ("LIMS_a", 3, 0, "unsafe_id", "a/b", None),
        ("LIMS_a", 4, 0, "no_locations", "S", None),
        ("LIMS_a", 5, 1, "no_colon", "S", "/a"),
        ("LIMS_a", 5, 3, "no_colon", "S", ""),
        ("LIMS_b", 0, 0, "missing_column", None, None),
        ("LIMS_c", 0, 0, "missing_column", None, None),
    ]


def test_manifests_are_found_by_prefix(plan):
    files = {
        "job*2": MANIFEST_HEADER + "1,B,",
        "job*1": MANIFEST_HEADER + "1,A,",
        "job3": MANIFEST_HEADER + "1,C,",
    }
    assert collect_sorted_rows(plan(files, prefix="job*"), "sample_id") == [
        ("A",),
        ("B",),
    ]
    assert collect_sorted_rows(
        plan(files, prefix="job*", first_only=True), "sample_id"
    ) == [("A",)]
    with pytest.raises(FileNotFoundError, match="LIMS"):
        plan(files)


def test_files_are_selected_by_literal_prefix_and_suffix(spark):
    locations_df = manifests.get_manifest_locations(
        parse_manifest_text(
            spark,
            MANIFEST_HEADER
            + "1,S1,h:/a\n2,S*,h:/a\n3,T.gz,h:/a\n4,S1,h:/gone\n5,S1,h:/a",
        )
    )
    names = ["S1_1.fq.gz", "S1.md5", "S10_1.fq.gz", "X_S1.gz", "s1.gz", "S1.gz", "T.gz"]
    files_df = create_storage_files_df(
        spark, *(("/a", name) for name in names), ("/a/sub", "S1.gz")
    )

    assert collect_sorted_rows(
        file_selection.select_files(locations_df, files_df), "file_name"
    ) == [
        ("S1.gz",),
        ("S10_1.fq.gz",),
        ("S1_1.fq.gz",),
    ]
    assert file_selection.select_files(locations_df, files_df, suffix="").count() == 5
    assert collect_sorted_rows(
        file_selection.missing_files(locations_df, files_df), "sample_id", "reason"
    ) == [
        ("S*", "no_sample_file"),
        ("S1", "no_directory"),
        ("T.gz", "other_suffix"),
    ]


def assert_balanced(assignments, workers: int) -> None:
    worker_bytes = Counter()
    total_bytes = Counter()
    max_file_bytes = Counter()
    for row in assignments:
        size = max(row.size_bytes or 0, 0)
        worker_bytes[row.manifest_name, row.worker_no] += size
        total_bytes[row.manifest_name] += size
        max_file_bytes[row.manifest_name] = max(max_file_bytes[row.manifest_name], size)
    for (manifest, worker), load in worker_bytes.items():
        assert 1 <= worker <= workers
        assert (load - max_file_bytes[manifest]) * workers <= total_bytes[manifest]


@pytest.mark.parametrize("workers", [1, 3, 8])
def test_assign_workers_balances_bytes_regardless_of_row_order(
    spark, many_partitions, workers
):
    rng = random.Random(0)
    copies = [
        (
            "big",
            "S",
            f"/d{n % 7}",
            f"S{n}",
            rng.choice([None, -4, 0, rng.randrange(10**6)]),
        )
        for n in range(2000)
    ]
    copies += [("void", "S", "/d", f"S{n}", None) for n in range(3)] + [
        ("vast", "S", "/d", f"S{n}", 2**62) for n in range(24)
    ]
    assignments = file_selection.assign_workers(
        create_df(spark, COPY_SCHEMA, copies), workers
    ).collect()
    assert Counter(row[:5] for row in assignments) == Counter(copies)
    assert_balanced(assignments, workers)
    reversed_assignments_df = file_selection.assign_workers(
        create_df(spark, COPY_SCHEMA, copies[::-1]), workers
    )
    assert set(reversed_assignments_df.collect()) == set(assignments)


def test_every_selected_file_is_assigned_a_worker(spark, data_dir):
    assignments_df = transfers.transfer_batches(spark, f"{data_dir}/sf0.01")
    assert collect_sorted_rows(assignments_df.drop("worker_no")) == collect_sorted_rows(
        transfers.select_files(spark, f"{data_dir}/sf0.01").drop("destination")
    )
    assert_balanced(assignments_df.collect(), 8)


def test_recorded_copies_are_no_longer_pending(spark, tmp_path):
    def create_selected_df(**sizes):
        return create_df(
            spark,
            COPY_SCHEMA,
            [("m", "S", "/d", name, size) for name, size in sizes.items()],
        )

    output_dir = str(tmp_path)
    record_copies(
        write_pending_copies(
            create_selected_df(same=1, grown=1, unsized=None, sized=None), output_dir
        ),
        output_dir,
    )
    current_df = create_selected_df(same=1, grown=2, unsized=None, sized=0, added=None)
    pending_df = write_pending_copies(current_df, output_dir)
    record_copies(pending_df, output_dir)
    assert write_pending_copies(current_df, output_dir).isEmpty()
    assert collect_sorted_rows(pending_df, "file_name", "reason", "ledger_bytes") == [
        ("added", "new", None),
        ("grown", "resized", 1),
        ("sized", "resized", None),
    ]

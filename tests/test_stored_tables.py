"""Tests for stored tables, snapshots and merge jobs, including recovery from partial failures."""

from datetime import datetime
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from lanewise import Catalog
from lanewise.folders import shared_folder
from lanewise.functions.quality import FAILED, PASSED
from lanewise.plans.snapshot import open_catalog, write_snapshot
from lanewise.plans.upserts import LibraryQcTable, StorageInventory, quarantine_results
from lanewise.sources import commits, stored_table
from lanewise.sources.schemas import CATALOG_SCHEMAS, SchemaMismatch, enforce_schema
from lanewise.sources.stored_table import StoredTable
from tests.building import LabBuilder, create_df, collect_sorted_rows, table

INJECTED_FAILURE_MESSAGE = "stopped for the test"


def create_key_value_df(spark, **values):
    return create_df(spark, "k string, v int", values.items())


def test_upserts_and_deletes_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    target_table, expected = StoredTable(spark, f"{tmp_path}/odd [name]*", ["k"]), {}
    for changes in [
        {"a": 1, "b": 1, "z": None},
        {"a": 2, "c": 2},
        {"a": None},
        {"b": None, "d": 4},
        {"a": 5},
        {},
        {"c": 7},
    ]:
        target_table.upsert(
            create_key_value_df(spark, **changes), delete_where=F.isnull("v")
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert collect_sorted_rows(target_table.read()) == sorted(expected.items())
    assert (
        len({path.rpartition("/")[0] for path in target_table.read().inputFiles()}) == 1
    )


@pytest.mark.parametrize("max_appends", [1, stored_table.MAX_APPENDS])
def test_append_is_idempotent_per_batch_id(spark, tmp_path, monkeypatch, max_appends):
    monkeypatch.setattr(stored_table, "MAX_APPENDS", max_appends)
    target_table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 10, 0):
        target_table.append(create_key_value_df(spark, a=batch_id), batch_id)
    assert collect_sorted_rows(target_table.read(), "v") == [(0,), (1,), (10,)]


def test_commit_listing_stops_at_latest_full_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "COMMITS_PER_VOLUME", 4)
    target_table = StoredTable(spark, f"{tmp_path}/odd [name]* 100%")
    for _ in range(18):
        with commits.new_commit(spark, target_table.folder, "changes"):
            pass
    target_table.replace(create_key_value_df(spark, a=1))
    # The failed append leaves the latest volume with no completed commit.
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        target_table.append(
            spark.range(1).select(
                F.raise_error(INJECTED_FAILURE_MESSAGE).cast("int").alias("v")
            ),
            0,
        )
    target_table.append(create_key_value_df(spark, b=2), 0)

    find_paths_spy = Mock(wraps=commits.find_paths)
    monkeypatch.setattr(commits, "find_paths", find_paths_spy)
    for batch_id in (1, 1):
        target_table.append(create_key_value_df(spark, c=3), batch_id)
    assert (target_table.version(), collect_sorted_rows(target_table.read())) == (
        21,
        [("a", 1), ("b", 2), ("c", 3)],
    )
    patterns = [
        call.args[1]
        for call in find_paths_spy.call_args_list
        if call.args[1].endswith(commits.COMMIT_MARKER)
    ]
    assert {pattern.split("/")[-3] for pattern in patterns} == {
        "volume-00000004",
        "volume-00000005",
    }


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    target_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        target_table.read()
    target_table.replace(create_key_value_df(spark, a=1))
    first_version_df = target_table.read()
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        target_table.replace(
            spark.range(1).select(
                F.raise_error(INJECTED_FAILURE_MESSAGE).cast("int").alias("v")
            )
        )
    assert collect_sorted_rows(target_table.read()) == [("a", 1)]
    target_table.replace(create_key_value_df(spark, b=2))
    assert (
        collect_sorted_rows(first_version_df),
        collect_sorted_rows(target_table.read()),
    ) == ([("a", 1)], [("b", 2)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_snapshot_matches_source_and_commits_atomically(spark, data_dir, tmp_path):
    source = Catalog.read(spark, f"{data_dir}/sf0.001", verify=True)
    write_snapshot(source, str(tmp_path))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write_snapshot(
            source.replace(
                runs=source.runs.withColumn(
                    "lane", F.raise_error(INJECTED_FAILURE_MESSAGE).cast("int")
                )
            ),
            str(tmp_path),
        )
    snapshot = open_catalog(spark, str(tmp_path))
    for name in CATALOG_SCHEMAS:
        assert sorted(map(repr, snapshot.table(name).collect())) == sorted(
            map(repr, source.table(name).collect())
        )

    write_snapshot(source.replace(runs=source.runs.limit(3)), str(tmp_path))
    assert open_catalog(spark, str(tmp_path)).runs.count() == 3


@pytest.mark.parametrize(
    ("column", "kind", "complaint"),
    [
        ("lane", None, "runs lacks lane"),
        ("lane", "bigint", "runs.lane is bigint"),
        ("run_idx", "string", "runs.run_idx is string"),
        ("planned_output", "double", "planned_output is double"),
        ("planned_output", "decimal(18,5)", "planned_output is decimal"),
        (
            "library_index",
            "struct<kit: string>",
            "runs.library_index lacks library_index_idx",
        ),
    ],
)
def test_enforce_schema_rejects_missing_column_or_lossy_cast(
    spark, column, kind, complaint
):
    runs_df = table(spark, "runs", []).drop(column)
    with pytest.raises(SchemaMismatch, match=complaint):
        enforce_schema(
            runs_df.withColumn(column, F.lit(None).cast(kind)) if kind else runs_df,
            "runs",
        )


def test_enforce_schema_accepts_narrower_types_extra_columns_and_reordered_fields(
    spark,
):
    expected_df = table(
        spark,
        "analysis_groups",
        [{"analysis_group_idx": 1, "contacts": [("고객", "S"), None]}],
    )
    contacts_expr = "array(struct('S' as customer_class, 0 as age, '고객' as relation_customer), null)"
    input_df = expected_df.withColumns(
        {
            "analysis_group_idx": F.lit(1),
            "note": F.lit(""),
            "contacts": F.expr(contacts_expr),
        }
    )
    conformed_df = enforce_schema(input_df, "analysis_groups")
    assert (conformed_df.dtypes, conformed_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )


def test_merge_counts_results_exactly_once_after_failure(spark, tmp_path, monkeypatch):
    lab = LabBuilder()
    stable_run, degraded_run, new_run = (
        lab.run(1, lab.library(1, name)) for name in "abc"
    )
    lab.job(1)
    first_batch = [lab.result(stable_run), lab.result(degraded_run)]
    second_batch = [
        first_batch[0],
        lab.result(degraded_run, counts=(0, 0, 0, 0)),
        lab.result(new_run),
    ]
    catalog = lab.catalog(spark)
    qc_table = LibraryQcTable(spark, str(tmp_path))

    def merge_and_collect(results: list[dict]) -> list[tuple]:
        qc_table.merge(table(spark, "seq_results", results), catalog)
        return [
            row[1:]
            for row in collect_sorted_rows(
                qc_table.read(), "library_idx", "totalbases", "qc_result", "change_kind"
            )
        ]

    def inject_failure(*_):
        raise OSError(INJECTED_FAILURE_MESSAGE)

    assert merge_and_collect(first_batch) == [(200, PASSED, "inserted")] * 2
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        patched.setattr(StoredTable, "upsert", inject_failure)
        merge_and_collect(second_batch)
    assert merge_and_collect(second_batch) == [
        (200, PASSED, "unchanged"),
        (400, FAILED, "updated"),
        (200, PASSED, "inserted"),
    ]
    assert merge_and_collect(second_batch) == [
        (200, PASSED, "unchanged"),
        (400, FAILED, "unchanged"),
        (200, PASSED, "unchanged"),
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_inventory_keeps_latest_version_regardless_of_scan_order(
    spark, tmp_path, order
):
    january, february, march = (datetime(2025, month, 1) for month in (1, 2, 3))
    scans = [
        [("/d", "a", 5, february, february), ("/d", "b", 1, None, None)],
        [
            ("/d", "a", 9, january, march),
            ("/d", "b", None, january, None),
            ("/d", "c", 2, None, march),
        ],
    ]
    inventory = StorageInventory(spark, str(tmp_path))
    for scan_index in order:
        inventory.merge(table(spark, "storage_files", scans[scan_index]))
    assert collect_sorted_rows(inventory.read()) == [
        ("/d", "a", 5, february, february, march),
        ("/d", "b", None, january, None, None),
        ("/d", "c", 2, None, march, march),
    ]


def test_invalid_results_are_quarantined_with_all_columns(spark, tmp_path):
    lab = LabBuilder()
    lab.result(1)
    invalid_result = lab.result(2, counts=(101, None, 95, -1))
    quarantined_df = quarantine_results(
        table(spark, "seq_results", [*lab.rows["seq_results"], invalid_result]),
        str(tmp_path),
    )
    assert (
        quarantined_df.drop("faults").collect()
        == table(spark, "seq_results", [invalid_result]).collect()
    )
    assert quarantined_df.first().faults == [
        "no_quality",
        "negative",
        "q30_over_q20",
        "over_bases",
    ]

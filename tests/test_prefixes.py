"""Prefix matching of files: consistent results across directory sizes, with minimal shuffling."""

import re

import pytest
from pyspark.sql import functions as F

from lanewise import Catalog
from lanewise.distributed.prefixes import (
    MAX_GROUP_NAMES,
    MAX_GROUP_PREFIXES,
    ROWS_PER_TASK,
    PrefixJoin,
)
from lanewise.operators.file_lineage import trace_sample_files
from lanewise.queries import all_queries, transfers
from lanewise.queries.sql import build_statement
from lanewise.sources.tables import read_table
from tests.building import (
    LabBuilder,
    make_rawdata_entry,
    create_df,
    collect_sorted_rows,
)
from tests.comparing import assert_matches_sql
from tests.test_worked_cases import add_manifest


@pytest.fixture
def final_plan(capsys, settings):
    """Disable auto-broadcast joins and provide a function that returns a DataFrame's rows and executed plan."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})

    def collect_and_explain(df) -> tuple[list[tuple], str]:
        rows = collect_sorted_rows(df)
        df.explain("formatted")
        return rows, capsys.readouterr().out

    return collect_and_explain


def count_shuffled_rows(plan: str) -> float:
    return sum(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)))


@pytest.fixture(scope="module")
def mixed_folder(spark, tmp_path_factory) -> str:
    """Write a dataset with one small and two large directories, one of which has a name that prefixes the others."""
    lab = LabBuilder()
    sample_names = [f"S_{n:03}" for n in range(MAX_GROUP_PREFIXES + 1)]
    edge_case_names = ["S_001", "S_001_B", "S_404", "S_405", "T"]
    lab.job(1)
    for path, names in {
        "/small": ["S", *sample_names[:3]],
        "/long": sample_names,
        "/short": ["S", *sample_names],
    }.items():
        for name in names + edge_case_names:
            library = lab.library(
                1, name, samples=() if name.endswith("B") else ("a", "b")
            )
            lab.result(lab.run(1, library), rawdata=[make_rawdata_entry(path)])
        files = [
            f"{name}_1.fq.gz" for name in [*names, "S_001_B", "S_999", "s_001"]
        ] + ["S_404_1.md5", "S", ""]
        lab.rows["storage_files"] += [
            (path, file, size) for file in files for size in (None, 5)
        ]
        add_manifest(
            lab, f"LIMS{path}", *((name, path) for name in names + edge_case_names)
        )
        add_manifest(lab, f"LIMS{path} again", ("S_001", path, path, "/gone"))
    return lab.write(tmp_path_factory.mktemp("mixed"))


@pytest.mark.parametrize(
    "query",
    ["sample_file_lineage", "select_files", "missing_files", "missing_read_files"],
)
def test_query_matches_sql_across_directory_sizes(spark, mixed_folder, query):
    assert (
        assert_matches_sql(
            all_queries()[query](spark, mixed_folder),
            build_statement(query),
            mixed_folder,
        )
        > 0
    )


def test_lineage_filtered_by_samples_keeps_unfiltered_counts(spark, mixed_folder):
    lineage_query = all_queries()["sample_file_lineage"]
    expected = [
        row
        for row in collect_sorted_rows(lineage_query(spark, mixed_folder))
        if row[0] % 2
    ]
    samples_df = create_df(
        spark, "sample_idx int", [(None,), *(row[:1] for row in expected * 2)]
    )
    assert (
        expected
        and collect_sorted_rows(lineage_query(spark, mixed_folder, samples=samples_df))
        == expected
    )


@pytest.mark.parametrize("longest", [False, True])
def test_prefix_join_matches_brute_force(spark, longest):
    many_prefixes = [f"S{n}" for n in range(10, 20 + MAX_GROUP_PREFIXES)]
    group_prefixes = {
        "small": ["S", "S1", "S1"],
        "long": [*many_prefixes, "S10"],
        "short": ["S", "S", *many_prefixes],
        None: ["S"],
    }
    prefixes = [
        (g, p, n)
        for g, values in group_prefixes.items()
        for n, p in enumerate([*values, "검체", "%", "", None])
    ]
    names_per_group = [*(f"S{n}" for n in range(400)), "S", "검체1", "", None]
    names = [(g, name) for g in [*group_prefixes, "other"] for name in names_per_group]
    expected = []
    for group, name in names:
        matches = [
            (p, n)
            for g, p, n in prefixes
            if g == group and g and p and name and name.startswith(p)
        ]
        matched_prefixes = [p for p, _ in matches]
        expected += [
            (group, name, p, n, matched_prefixes.count(p))
            for p, n in matches
            if not longest or p == max(matched_prefixes, key=len)
        ]

    join = PrefixJoin(
        "g", "name", "prefix", longest=longest, totals={"n_rows": F.count("*")}
    )
    input_dfs = create_df(spark, "g string, name string", names), create_df(
        spark, "g string, prefix string, n int", prefixes
    )
    assert collect_sorted_rows(
        join(*input_dfs), "g", "name", "prefix", "n", "n_rows"
    ) == sorted(expected)


@pytest.mark.parametrize("prefix", ["'S'", "name"])
def test_skewed_group_is_spread_across_partitions(
    spark, settings, many_partitions, prefix
):
    settings({"spark.sql.autoBroadcastJoinThreshold": 2**20})
    names_df = spark.range(0, 2 * MAX_GROUP_NAMES, 1, 8).selectExpr(
        "'d' as g", "format_string('S%06d', id) as name"
    )
    joined_df = PrefixJoin("g", "name", "prefix")(
        names_df, names_df.selectExpr("g", f"{prefix} as prefix")
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2 * MAX_GROUP_NAMES
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_lineage_shuffles_file_listing_once(spark, tmp_path, final_plan):
    lab = LabBuilder()
    for length in range(1, 6):
        lab.sequenced(1, "S" * length)
    lab.rows["storage_files"] += [("/v/r", f"S_{n}.fq.gz", n) for n in range(2000)]
    add_manifest(lab, "LIMS", ("S_7.", "/v/r"))
    folder = lab.write(tmp_path)
    storage_files_df = read_table(spark, folder, "storage_files")
    selected_df = transfers.select_files(spark, folder)

    rows, plan = final_plan(
        trace_sample_files(Catalog.read(spark, folder), storage_files_df, selected_df)
    )
    assert len(rows) == 2000 and sum(row[-1] for row in rows) == 1
    assert "/storage_files.parquet" in plan and 2000 <= count_shuffled_rows(plan) < 2100


def test_missing_files_does_not_reshuffle_unrequested_files(
    spark, tmp_path, final_plan
):
    lab = LabBuilder()
    lab.rows["storage_files"] += [
        ("/v/r", f"S{n:04}_lane_1.fq.gz") for n in range(2000)
    ]
    missing_samples = [f"S{'x' * length}" for length in range(5, 10)]
    add_manifest(
        lab, "LIMS", *((sample, "/v/r") for sample in ["S0007", *missing_samples])
    )

    rows, plan = final_plan(transfers.missing_files(spark, lab.write(tmp_path)))
    assert rows == [
        ("LIMS", sample, "/v/r", "no_sample_file") for sample in missing_samples
    ]
    assert 2000 <= count_shuffled_rows(plan) < 2100


def test_partition_count_scales_with_listing_size(spark):
    names_df = spark.range(100 * ROWS_PER_TASK - 1).selectExpr(
        "string(id div 1000) as g", "'S1' as name"
    )
    joined_df = PrefixJoin("g", "name", "prefix")(
        names_df, create_df(spark, "g string, prefix string", [("0", "S")])
    )
    assert joined_df.rdd.getNumPartitions() >= 100

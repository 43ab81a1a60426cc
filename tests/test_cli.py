"""End-to-end tests for the CLI commands, from arguments to output files."""

import pytest

from lanewise.cli import main
from lanewise.plans.transfers import TransferFolder
from tests.building import LabBuilder, collect_sorted_rows


@pytest.fixture
def tables(spark, tmp_path) -> str:
    lab = LabBuilder()
    lab.sequenced(lab.job(1), "L1")
    lab.job(2, merges="1")
    return lab.write(tmp_path / "tables")


def test_exports_merged_job_from_snapshot(tables, tmp_path, capsys):
    main(["snapshot", "--catalog", tables, "--output", f"{tmp_path}/snapshots"])
    main(
        [
            "export",
            "--catalog",
            f"{tmp_path}/snapshots",
            "--id",
            "2",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "written" in capsys.readouterr().out
    assert [path.name for path in tmp_path.glob("out/reports/*")] == ["result_1.csv"]


@pytest.mark.parametrize("command", ["plan", "watch-manifests"])
def test_plans_transfers_from_manifests(spark, tmp_path, command):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "LIMS.csv").write_text(
        "대상정보,데이터\n-\nS1,h:/a\n", encoding="utf-8"
    )
    remote_args = ["--user", "u", "--host", "store.example", "--suffix", ""]
    main(
        [
            command,
            "--manifests",
            f"{tmp_path}/in",
            *remote_args,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(
        TransferFolder(spark, f"{tmp_path}/out").plan.read(), "source"
    ) == [
        (None,),
        ("u@store.example:/a/S1*",),
    ]


def test_plans_transfers_for_libraries_that_passed_qc(tables, tmp_path, capsys):
    main(
        [
            "plan-passed",
            "--catalog",
            tables,
            "--user",
            "u",
            "--host",
            "store.example",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "u@store.example:/v/r/L1*.gz" in capsys.readouterr().out


def test_watch_processes_available_data(tables, tmp_path, capsys):
    main(["watch", "library-qc", "--tables", tables, "--output", f"{tmp_path}/out"])
    assert "합격" in capsys.readouterr().out


def test_saves_query_result_as_parquet(spark, tables, tmp_path):
    main(["query", "customer_tier", "--tables", tables, "--save", f"{tmp_path}/tiers"])
    assert spark.read.parquet(f"{tmp_path}/tiers").count() == 2


def test_export_requires_id_or_requests():
    with pytest.raises(SystemExit) as exc_info:
        main(["export", "--catalog", "x", "--output", "y"])
    assert exc_info.value.code == 2

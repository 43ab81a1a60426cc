"""Delivery report tests with hand-computed expected values."""

from decimal import Decimal

import pytest

from lanewise import Catalog
from lanewise.functions.quality import FAILED, PASSED
from lanewise.operators import groups
from lanewise.operators.libraries import build_library_summary
from lanewise.operators.lineage import build_run_facts
from tests.building import LabBuilder, make_rawdata_entry, collect_sorted_rows

NO_RATES = "- - - -"

# Read mode, read lengths, bases and quality counts of a single run, followed by the expected rates and QC verdict.
QC_CASES = {
    "on both marks": (
        "PE150",
        (150, 150),
        20_000,
        (8000, 8000, 9000, 9000),
        "80.0 80.0 90.0 90.0",
        PASSED,
    ),
    "one Q30 base short": (
        "PE150",
        (150, 150),
        20_000,
        (8000, 7999, 9000, 9000),
        "80.0 79.9 90.0 90.0",
        FAILED,
    ),
    "one Q20 base short": (
        "PE150",
        (150, 150),
        20_000,
        (8000, 8000, 8999, 9000),
        "80.0 80.0 89.9 90.0",
        FAILED,
    ),
    "unequal mates": (
        "pe150",
        (50, 150),
        20_000,
        (4500, 12_000, 4800, 14_000),
        "90.0 80.0 96.0 93.3",
        PASSED,
    ),
    "single-end": (
        "SE100",
        (100, 0),
        10_000,
        (8500, 100, 9500, 0),
        "85.0 1.0 95.0 0.0",
        PASSED,
    ),
    "no read mode": (
        None,
        (150, 150),
        20_000,
        (8000, 100, 9000, 100),
        "80.0 1.0 90.0 1.0",
        PASSED,
    ),
    "no second length": (
        "SE100",
        (100, None),
        10_000,
        (8500, 0, 9500, 0),
        NO_RATES,
        FAILED,
    ),
    "paired without R2": (
        "PE100",
        (100, 0),
        10_000,
        (8500, 0, 9500, 0),
        "85.0 - 95.0 -",
        FAILED,
    ),
    "zero bases": ("PE150", (150, 150), 0, (0, 0, 0, 0), NO_RATES, FAILED),
    "unknown bases": ("PE150", (150, 150), None, (0, 0, 0, 0), NO_RATES, None),
    "inexact in binary": (
        "SE100",
        (100, 0),
        100,
        (29, 0, 58, 0),
        "29.0 0.0 58.0 0.0",
        FAILED,
    ),
    "a hair under": (
        "SE100",
        (100, 0),
        10**12,
        (8 * 10**11 - 1, 0, 10**12, 0),
        "79.9 0.0 100.0 0.0",
        FAILED,
    ),
    "too long to print": (
        "SE100",
        (100, 0),
        1,
        (10**12, 0, 2, 0),
        "- 0.0 200.0 0.0",
        PASSED,
    ),
}


@pytest.fixture(scope="module")
def catalog(spark) -> Catalog:
    lab = LabBuilder()
    descriptors = [
        ("Species", " Human"),
        ("Service_output", "30Gb"),
        ("Other", "x"),
        ("Other", "y"),
    ]
    job = lab.job(
        1,
        descriptors=descriptors,
        contacts=[("고객", "B"), ("고객", "basic"), ("영업", "A")],
    )
    for name, (mode, lengths, bases, counts, _, _) in QC_CASES.items():
        lab.result(
            lab.run(job, lab.library(job, name), lab.flow_cell(mode)),
            bases,
            counts,
            lengths,
        )

    weighted_library = lab.library(job, "weighted")
    lab.result(
        lab.run(job, weighted_library, lab.flow_cell("SE100")),
        100,
        (100, 0, 100, 0),
        (100, 0),
    )
    lab.result(
        lab.run(job, weighted_library, lab.flow_cell("PE100")),
        900,
        (450, 0, 900, 0),
        (100, 0),
    )
    lab.result(
        lab.run(job, lab.library(job, "large", library_output=Decimal("2380.125"))),
        1_234_125_000_000,
    )
    lab.result(lab.run(job, lab.library(job, "uncalled")), 20_000, n_count=25)

    lab.sequenced(job, "pooled", samples=["b", "a", None, "b", ""])
    lab.sequenced(job, "same starter", started_by=["t", "t"])
    lab.sequenced(job, "two starters", started_by=["t", None])
    lab.result(
        lab.run(
            job, lab.library(job, "two flow cells"), lab.flow_cell(), lab.flow_cell()
        )
    )
    locations = [
        make_rawdata_entry("/c", 1, "192.0.2.9"),
        make_rawdata_entry("/b", 10, "192.0.2.10"),
        make_rawdata_entry("/z", 2, "192.0.2.10"),
    ]
    lab.result(
        lab.run(job, lab.library(job, "three places")),
        rawdata=[*locations, locations[0], make_rawdata_entry("/t", 3, is_final=0)],
    )
    lab.add("samples", sample_idx=5, delivery_name="own")
    lab.sequenced(job, "ready-made", is_pure=1, sample_idx=5)

    listed_library = lab.library(job, "listed", alias_kit="z")
    early_flow_cell = lab.flow_cell(name="FC9")
    late_flow_cell = lab.flow_cell(name="FC1")
    runs = [
        (late_flow_cell, 1, (10, "a"), "x"),
        (early_flow_cell, 10, (11, "b"), " "),
        (early_flow_cell, 2, (2, "b"), "x"),
    ]
    for flow_cell, lane, (index_idx, kit), r2_path in runs:
        index = {"library_index_idx": index_idx, "kit": kit}
        run = lab.run(
            job,
            listed_library,
            flow_cell,
            lane=lane,
            library_index=index,
            r2_report_path=r2_path,
        )
        lab.result(run, readlength=f"{9 - lane}")
    lab.result(lab.run(job, listed_library, lane=None))

    incomplete_job = lab.job(2)
    lab.result(lab.run(incomplete_job, lab.library(incomplete_job, "unused"), is_use=0))
    lab.result(
        lab.run(incomplete_job, lab.library(incomplete_job, "trial")),
        rawdata=[make_rawdata_entry(is_final=0)],
    )
    lab.result(
        lab.run(
            incomplete_job,
            lab.library(incomplete_job, "failed"),
            lab.flow_cell(status="실패"),
        )
    )
    lab.result(
        lab.run(
            incomplete_job,
            lab.library(incomplete_job, "no status"),
            lab.flow_cell(status=None),
        )
    )
    lab.sequenced(incomplete_job, "no sample", samples=[])
    lab.sequenced(incomplete_job, "no batch", started_by=[])
    lab.add(
        "analyses",
        analysis_idx=1,
        analysis_group_idx=incomplete_job,
        is_pure=1,
        sample_idx=5,
    )
    lab.add(
        "delivery_details",
        auto_delivery_group_idx=incomplete_job,
        request_read="PE150",
        status="대기",
    )

    for name in ["b", "_", "A", "a", None, "😀", "￦"]:
        lab.sequenced(3, name)
    lab.library(lab.job(3), "never run")

    shared_library = lab.sequenced(lab.job(4), "shared")
    lab.result(
        lab.run(lab.job(5, auto_delivery_group_idx=4), shared_library), totalreads=7
    )
    lab.sequenced(
        lab.job(6, descriptors=[("Species", "x"), ("Species", "x")]), "in conflict"
    )
    lab.sequenced(lab.job(7, project_idx=None), "no project")
    lab.sequenced(
        lab.job(8, service_idx=None, descriptors=[("Species", "x"), ("Species", "y")]),
        "no service",
    )
    for name in ("analyses", "samples", "run_run_group", "seq_results"):
        lab.rows[name] *= 2
    return lab.catalog(spark)


def test_summary_includes_customer_class_and_analysis_only_samples(catalog):
    summary_df = build_library_summary(catalog).where(
        "analysis_group_idx = 2 or library_name = 'pooled'"
    )
    assert collect_sorted_rows(
        summary_df,
        "analysis_group_idx",
        "delivery_name_array",
        "customer_class",
        "planned_output",
    ) == [
        (1, "b,a,", "S", "1.00"),
        (2, "own", "unknown", None),
    ]


def test_run_facts_support_except_all(catalog):
    assert build_run_facts(catalog).exceptAll(build_run_facts(catalog)).isEmpty()

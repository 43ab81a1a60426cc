"""Generate random lab datasets with frequent data quality issues and edge cases. All values are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.building import LabBuilder

TEXTS = [
    "",
    " ",
    "a",
    "A",
    "b",
    "a,b",
    'say "x"',
    "back\\slash",
    "two\nlines",
    " padded ",
    "시료",
    "é",
    "ß",
    "😀",
    "￦",
    "007",
]
NAMES = [
    "S1",
    "S10",
    "S1_1",
    "s1",
    "S2",
    "007",
    "검체",
    "a*",
    "[x]",
    "S1.gz",
    "..",
    "a/b",
    " S1",
    "",
    "_",
]
PATHS = [
    "/v1/a",
    "/v1/a/",
    "/v1/a/b",
    "/v2//c",
    "v3",
    "/",
    "",
    "/v1/a:b",
    "/V1/a",
    "/v1/../a",
]
ENDINGS = ["_1.fq.gz", "_2.fq.gz", ".gz", "_1.fq.gz.md5", ""]
BARCODES = [
    "ACGTAC",
    "ACGTAA",
    "ACGTTTGG",
    "acgtac ",
    "GTACGT",
    "TTTTTTTT",
    "ACGNAC",
    "AC",
    "A",
    "",
]


class _RandomValueGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def link(self, max_valid_id: int) -> int | None:
        return self.maybe(self.randint(1, max_valid_id + 1), 0.04)

    def flag(self, common_value: int) -> int | None:
        return self.choices([common_value, 1 - common_value, 2, None], [16, 3, 1, 1])[0]

    def several(self, factory, max_size: int = 3) -> list | None:
        return self.maybe(
            [factory() for _ in range(self.choice([1, 1, self.randint(0, max_size)]))],
            0.04,
        )

    def amount(self) -> Decimal | None:
        return self.pick(
            [
                Decimal(x)
                for x in (
                    "0",
                    "-0.004",
                    "-2.5",
                    "0.0001",
                    "0.005",
                    "1",
                    "2.5",
                    "7",
                    "1234.125",
                )
            ]
        )

    def time(self) -> datetime | None:
        # Cluster timestamps around the query cutoff dates and daylight saving time transitions.
        day = self.choice(
            [
                datetime(2025, 3, 9),
                datetime(2025, 7, 1),
                datetime(2025, 10, 1),
                datetime(2025, 11, 2),
            ]
        )
        return self.maybe(
            day
            + timedelta(
                minutes=30 * self.randint(-3, 7), microseconds=self.choice([0, 0, 1])
            )
        )

    def typed_id(self, max_valid_id: int) -> str:
        number = self.randint(1, max_valid_id + 1)
        return self.choice(
            [
                *[str(number)] * 6,
                f" {number} ",
                f"00{number}",
                f"{number}x",
                f"{number}\n",
                "",
                "-1",
                "９",
                "1" * 19,
            ]
        )


def generate_dirty_lab(
    seed: int,
    n_jobs: int = 25,
    n_libraries: int = 60,
    n_runs: int = 120,
    n_flow_cells: int = 8,
) -> LabBuilder:
    """Generate rows for all twelve tables, guaranteeing only their key constraints."""
    rng = _RandomValueGenerator(seed)
    lab = LabBuilder()
    for idx in range(1, n_jobs + 1):
        lab.job(
            idx,
            rng.maybe(
                ",".join(rng.typed_id(n_jobs) for _ in range(rng.randint(0, 4))), 0.4
            ),
            service_idx=rng.link(12),
            project_idx=rng.link(4),
            auto_delivery_group_idx=rng.choice([idx, idx, rng.link(n_jobs)]),
            descriptors=rng.several(lambda: _generate_descriptor(rng)),
            contacts=rng.several(lambda: _generate_contact(rng)),
        )
    merge_cycle = rng.sample(lab.rows["analysis_groups"], 3)
    for job, next_job in zip(
        merge_cycle, merge_cycle[1:] + merge_cycle[:1], strict=True
    ):
        job["merge_analysis_group_indexes"] = (
            f"{rng.typed_id(n_jobs)},{next_job['analysis_group_idx']}"
        )
    for idx in range(1, n_libraries + 1):
        _add_random_library(rng, lab, idx, n_libraries)
    for idx in range(1, n_flow_cells + 1):
        mode = rng.pick(["PE150", "100pe", "SE75"])
        name = rng.pick(["FC1", "FC2", "", "FC1 Lane1"])
        status = "실패" if idx == 1 else rng.pick(["완료", "부분실패", "실패 "])
        lab.add(
            "run_groups",
            run_group_idx=idx,
            read_mode=mode,
            flow_cell_id=name,
            status=status,
        )
    for idx in range(1, n_runs + 1):
        _add_random_run(rng, lab, idx)
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            lab.add(
                "run_run_group",
                run_idx=rng.maybe(idx, 0.02),
                run_group_idx=rng.link(n_flow_cells),
            )
    for idx in range(2 * n_runs):
        _add_random_result(rng, lab, rng.link(n_runs))
        library = rng.link(n_libraries)
        job = rng.choice([(library or 0) % n_jobs + 1] * 3 + [rng.link(n_jobs)])
        foreign_keys = {
            "library_idx": library,
            "sample_idx": rng.link(2 * n_libraries),
            "run_idx": rng.link(n_runs),
        }
        lab.add(
            "analyses",
            analysis_idx=idx // 2,
            analysis_group_idx=job,
            is_pure=rng.flag(0),
            **foreign_keys,
        )
        if idx % 2:
            text_fields = {
                "request_trimming": rng.pick(TEXTS),
                "request_read": rng.pick(["PE150", "pe100", "SE75 ", " "]),
                "status": rng.pick(["완료", "전송중", "대기", ""]),
            }
            lab.add(
                "delivery_details",
                auto_delivery_group_idx=job,
                library_idx=library,
                **text_fields,
            )
    for idx in range(2 * n_jobs):
        lab.add(
            "export_requests",
            request_id=idx,
            id_text=rng.maybe(rng.typed_id(n_jobs)),
            requested_at=rng.time(),
        )
    for idx in range(n_jobs):
        name = rng.choice(["LIMS", "LIMS", "LIMS_[x] %", "lims"]) + f"{idx}.csv"
        lab.add(
            "manifest_files",
            manifest_name=name,
            saved_at=rng.time(),
            csv_text=_generate_manifest(rng) if idx else "",
        )
    for _ in range(6 * n_runs):
        timestamps = {"modified_at": rng.time(), "listed_at": rng.time()}
        name = rng.choice(NAMES) + rng.choice(ENDINGS)
        size = rng.pick([0, -5, 1, 70, 2**40])
        lab.add(
            "storage_files",
            dir_path=rng.choice([*PATHS[1:], "/spare", "/trial"]),
            file_name=name,
            size_bytes=size,
            **timestamps,
        )
    for name in (
        "analyses",
        "samples",
        "run_run_group",
        "seq_results",
        "delivery_details",
        "storage_files",
    ):
        lab.rows[name] += rng.choices(lab.rows[name], k=len(lab.rows[name]) // 5)
        rng.shuffle(lab.rows[name])
    return lab


def _generate_descriptor(rng: _RandomValueGenerator) -> dict | None:
    values = [
        "Human",
        " human",
        "",
        "1.5 gb",
        "3M",
        " 2 Gb ",
        "30",
        "1G\n",
        "0.0000001G",
        "ÉCOLI",
    ]
    return rng.maybe(
        {
            "domain_name": rng.pick(["Species", "Service_output", "species"]),
            "value_text": rng.pick(values),
        }
    )


def _generate_contact(rng: _RandomValueGenerator) -> dict | None:
    classes = ["S", "b", "D", "없음", "", "BASIC", "ß", "x"]
    return rng.maybe(
        {
            "relation_customer": rng.pick(["고객", "고객", "영업"]),
            "customer_class": rng.pick(classes),
        }
    )


def _add_random_library(
    rng: _RandomValueGenerator, lab: LabBuilder, idx: int, n_libraries: int
) -> None:
    lab.add(
        "libraries",
        library_idx=idx,
        library_name=rng.pick(NAMES),
        library_output=rng.amount(),
        request_library_size=rng.pick([0, 300, 350]),
        library_size=rng.pick([0, -1, 280, 351, 2**31 - 1]),
        expected_completion_at=rng.time(),
        kit=rng.pick([None, "", "k", "K"]),
        alias_kit=rng.pick([None, "alias"]),
        is_pure=rng.flag(0),
        sample_idx=rng.link(2 * n_libraries),
        started_by=rng.several(lambda: rng.pick(["t", "t", "T", ""])),
    )
    for _ in range(rng.choice([0, 1, 1, 2, 4])):
        foreign_keys = {"sample_qc_idx": rng.maybe(1), "library_idx": rng.maybe(idx)}
        lab.add(
            "samples",
            sample_idx=rng.randint(1, 2 * n_libraries),
            delivery_name=rng.pick(TEXTS),
            **foreign_keys,
        )


def _add_random_run(rng: _RandomValueGenerator, lab: LabBuilder, idx: int) -> None:
    barcodes = {"i7_sequence": rng.pick(BARCODES), "i5_sequence": rng.pick(BARCODES)}
    lab.add(
        "runs",
        run_idx=idx,
        lane=rng.pick([1, 1, 2, 10]),
        is_use=rng.flag(1),
        planned_output=rng.amount(),
        r2_report_path=rng.pick(["r2.html", "", " ", "\t"]),
        library_index=rng.maybe(
            {
                "library_index_idx": rng.pick([-1, 2, 10]),
                "kit": rng.pick(TEXTS),
                **barcodes,
            },
            0.3,
        ),
        **{
            f"used_{field}": rng.choice([barcode, rng.pick(BARCODES)])
            for field, barcode in barcodes.items()
        },
    )


def _add_random_result(
    rng: _RandomValueGenerator, lab: LabBuilder, run: int | None
) -> None:
    def generate_rawdata_entry() -> dict | None:
        location = {
            "server_ip": rng.pick(["192.0.2.9", "192.0.2.10", "::1"]),
            "rawdata_path": rng.pick(PATHS),
        }
        return rng.maybe(
            {
                "is_final": rng.flag(1),
                "rawdata_path_idx": rng.pick([1, 2, 10]),
                **location,
            },
            0.03,
        )

    bases = rng.choice(
        [0, -999, 1, 20_000, 10**9, 4 * 10**9, 10**14 + 1, rng.randrange(10**10)]
    )
    quality_percentages = rng.choice(
        [(40, 40, 45, 45), (48, 47, 49, 49), (48, 47, 49, 49), (10, 60, 5, 70)]
    )
    lab.result(
        run,
        rng.maybe(bases),
        [
            rng.maybe(bases * percent // 100 - rng.choice([0, 0, 0, 1]), 0.04)
            for percent in quality_percentages
        ],
        rng.choice(
            [(150, 150)] * 5
            + [(28, 90), (75, 0), (75, None), (0, 0), (3, -1), (1, 2**31 - 1)]
        ),
        readlength=rng.pick(["151+151", "75", "unknown", ""]),
        totalreads=rng.pick([0, -1, 5, 2**33]),
        n_count=rng.pick([0, -1, 25, 10**6]),
        rawdata=rng.several(generate_rawdata_entry),
        measured_at=rng.time(),
        loaded_at=rng.time(),
    )


def _generate_manifest(rng: _RandomValueGenerator) -> str:
    def generate_cell(column: str) -> str:
        if column == "데이터":
            return "\n".join(
                rng.choice(["h:", "h:", "g:", ""]) + rng.choice(PATHS)
                for _ in range(rng.randint(0, 4))
            )
        return rng.choice(NAMES if column == "대상정보" else TEXTS)

    header = rng.sample(
        ["대상정보", "데이터", "데이터", "no", "비고"], rng.choice([4, 5, 5])
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator="\n",
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for _ in range(rng.randint(0, 9)):
        writer.writerow(
            [generate_cell(column) for column in [*header, "surplus"]][
                : rng.choice([0, 2, 5, 5, 5, 5, 6])
            ]
        )
    csv_text = (
        buffer.getvalue()
        .removesuffix(rng.choice(["", "\n"]))
        .replace("\n", rng.choice(["\n", "\r\n"]))
    )
    return rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + csv_text

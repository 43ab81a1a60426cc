"""Edge case tests for column expressions."""

import csv
import io
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from lanewise.functions import barcodes, csv_text, numbers, paths, quality, text
from tests.building import create_df


def evaluate(spark, schema: str, expression, inputs) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def assert_expression_results(spark, schema: str, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, schema, expression, cases), strict=True))
        == cases
    )


def test_parse_id_accepts_up_to_eighteen_ascii_digits(spark):
    valid_cases = {"12": 12, " 007 ": 7, "9" * 18: 10**18 - 1}
    invalid_cases = dict.fromkeys(
        [None, "", " ", "12x", "-1", "+1", "1.0", "1 2", "\t1", "1\n", "１２", "9" * 19]
    )
    assert_expression_results(
        spark, "x string", text.parse_id("x"), valid_cases | invalid_cases
    )


def test_parse_id_list_preserves_token_positions(spark):
    assert_expression_results(
        spark,
        "x string",
        text.parse_id_list("x"),
        {"1, 2,,x,1,": [1, 2, None, None, 1, None], " ": [None]},
    )


def test_parse_bases(spark):
    valid_cases = {
        "30Gb": 30 * 10**9,
        " 1.5 gb ": 1_500_000_000,
        "500 MB": 500 * 10**6,
        "0.000001m": 1,
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "30",
            "20M reads",
            "1 lane",
            ".5G",
            "1.G",
            "1,000M",
            "1G\n",
            "1234567890G",
        ]
    )
    assert_expression_results(
        spark,
        "x string",
        text.parse_bases("x"),
        valid_cases | invalid_cases | {"999999999.999999G": 999_999_999_999_999_000},
    )


def test_only_ascii_letters_change_case_and_only_spaces_are_blank(spark):
    assert_expression_results(
        spark, "x string", text.ascii_upper("x"), {"aZ_éßı": "AZ_éßı"}
    )
    assert_expression_results(
        spark,
        "x string",
        text.is_blank("x"),
        {None: True, "": True, "  ": True, "\t": False, " a": False},
    )


def test_format_amount_rounds_half_away_from_zero(spark):
    cases = {
        "1234.125": "1,234.13",
        "-1234.125": "-1,234.13",
        "0.1": "0.10",
        "-0.004": "0.00",
        "999.995": "1,000.00",
    }
    assert_expression_results(
        spark,
        "x decimal(18,4)",
        numbers.format_amount("x"),
        {Decimal(amount): expected for amount, expected in cases.items()},
    )


def test_percentage_truncates_exactly(spark):
    cases = {
        (29, 100): Decimal("29.0"),
        (8 * 10**17 - 1, 10**18): Decimal("79.9"),
        (-2, 3): Decimal("-66.6"),
        (2**63 - 1, 1): Decimal(100 * (2**63 - 1)),
        (1, 0): None,
        (None, 1): None,
    }
    assert_expression_results(
        spark, "x bigint, y bigint", numbers.percentage("x", "y", 1), cases
    )


def test_mate_bases_matches_exact_rational_arithmetic(spark):
    def compute_expected(
        total_bases: int, mate_length: int, other_length: int
    ) -> Decimal | None:
        if mate_length + other_length == 0:
            return None
        scaled_bases = Fraction(
            total_bases * mate_length * 10_000, mate_length + other_length
        )
        return Decimal(
            int(
                scaled_bases + (Fraction(1, 2) if scaled_bases > 0 else Fraction(-1, 2))
            )
        ).scaleb(-4)

    rng = random.Random(0)
    lengths = [0, 1, 28, 90, 151, 19_999, 2**31 - 1]
    cases = [
        (rng.randint(-(2**63) + 1, 2**63 - 1), rng.choice(lengths), rng.choice(lengths))
        for _ in range(500)
    ]
    cases += [
        (1, 1, 19_999),
        (-1, 1, 19_999),
        (1, 100_000, 1_999_900_001),
        (7, 3, -1),
        (7, -3, 1),
        (19_999, 1, 19_999),
    ]
    schema = "totalbases bigint, readlength_1 int, readlength_2 int"
    assert evaluate(spark, schema, quality.mate_bases(1), cases) == [
        compute_expected(*case) for case in cases
    ]


def test_read_modes(spark):
    cases = {
        "pe150": "PE150",
        "100PE": "PE100",
        "28+90 Pe": "PE28x90",
        "se75 ": "SE75",
        " ": "unknown",
        None: "unknown",
    }
    assert_expression_results(
        spark, "x string", quality.canonical_read_mode("x"), cases
    )
    assert_expression_results(
        spark,
        "x string",
        quality.is_paired_end("x"),
        {"100Pe": True, "P E": False, None: False},
    )


def test_barcodes(spark):
    assert_expression_results(
        spark,
        "x string",
        barcodes.reverse_complement(barcodes.normalize_barcode("x")),
        {" aacNg": "CNGTT", None: ""},
    )
    distances = {
        ("ACGT", "ACGA"): 1,
        ("ACGTTT", "TCG"): 1,
        ("", "ACG"): 0,
        ("", ""): 0,
        ("ACGT", "CGTA"): 4,
    }
    assert_expression_results(
        spark, "x string, y string", barcodes.hamming_distance("x", "y"), distances
    )


def test_paths(spark):
    assert_expression_results(
        spark,
        "x string",
        paths.location_path("x"),
        {"h:/a": "/a", "h:/a:b": "/a", "h:": "", "/a": None},
    )
    assert_expression_results(
        spark,
        "x string",
        paths.volume_name("x"),
        {"//v/a": "v", "v": "v", "/": "", "": ""},
    )
    assert_expression_results(
        spark,
        "x string",
        paths.is_safe_folder_name("x"),
        {"S1": True, "...": True, "..": False, "a/b": False},
    )


def split_csv():
    records = F.array_remove(csv_text.split_csv_records("x"), "")
    return F.transform(
        records,
        lambda record: F.transform(
            csv_text.split_csv_fields(record), csv_text.cell_text
        ),
    )


def test_csv_splitting_round_trips_csv_writer_output(spark):
    rng = random.Random(0)

    def generate_cell() -> str | None:
        return "".join(rng.choices('a ,"\n\\$1가', k=rng.randint(0, 5))) or None

    tables = [
        [
            [generate_cell() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randint(0, 4))
        ]
        for _ in range(300)
    ]
    csv_strings = []
    for records in tables:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
        csv_strings.append(buffer.getvalue())
    assert evaluate(spark, "x string", split_csv(), csv_strings) == tables


def test_csv_splitting_handles_unescaped_quotes_and_large_cells(spark):
    large_cell = 'a"\n' * 200_000
    cases = [
        '5" disk,b\nc,d',
        '"' + large_cell.replace('"', '""') + '",b',
        "a," * 50_000 + "a",
    ]
    assert evaluate(spark, "x string", split_csv(), cases) == [
        [['5" disk', "b"], ["c", "d"]],
        [[large_cell, "b"]],
        [["a"] * 50_001],
    ]

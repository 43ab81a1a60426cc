"""Sequencing quality metrics: bases per mate, Q20 and Q30 rates, and the pass/fail QC result."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions import ColumnOrName, as_column
from lanewise.functions.numbers import count_as_decimal
from lanewise.functions.text import UNKNOWN, is_blank

# The pass and fail labels used in reports.
PASSED = "합격"
FAILED = "불합격"

# The (quality score, mate) pairs that have a rate column, in report order.
SCORES_AND_MATES = ((30, 1), (30, 2), (20, 1), (20, 2))


@dataclass(frozen=True)
class QcThresholds:
    """Minimum Q30 and Q20 percentages required to pass QC, to one decimal place."""

    q30: Decimal = Decimal("80.0")
    q20: Decimal = Decimal("90.0")

    def of(self, score: int) -> Decimal:
        """Return the threshold for quality score 30 or 20."""
        return {30: self.q30, 20: self.q20}[score]


DEFAULT_QC_THRESHOLDS = QcThresholds()


def count_column_name(score: int, mate: int) -> str:
    """Return the column name for the count of a mate's bases at or above a quality score."""
    return f"q{score}_more_bases_r{mate}"


def rate_column_name(score: int, mate: int) -> str:
    """Return the column name for the percentage of a mate's bases at or above a quality score."""
    return f"q{score}_more_bases_rate_r{mate}"


QUALITY_COUNT_COLUMNS = tuple(
    count_column_name(score, mate) for score, mate in SCORES_AND_MATES
)
QUALITY_RATE_COLUMNS = tuple(
    rate_column_name(score, mate) for score, mate in SCORES_AND_MATES
)


def is_paired_end(read_mode: ColumnOrName) -> Column:
    """Return whether the read mode contains ``PE`` (case-insensitive); null is treated as single-end."""
    return F.coalesce(as_column(read_mode).rlike("[Pp][Ee]"), F.lit(False))


def canonical_read_mode(read_mode: ColumnOrName) -> Column:
    """Normalize a read mode: ``100pe`` to ``PE100``, ``28+90 Pe`` to ``PE28x90`` and blank to ``unknown``."""
    lengths = F.array_join(F.regexp_extract_all(read_mode, F.lit("[0-9]+"), 0), "x")
    layout = F.when(is_paired_end(read_mode), "PE").otherwise("SE")
    return F.when(is_blank(read_mode), UNKNOWN).otherwise(F.concat(layout, lengths))


def mate_bases(mate: int) -> Column:
    """Return one mate's share of a result's ``totalbases``, prorated by read length, to four decimal places.

    Uses long division on 64-bit integers. This is as exact as decimal division and several times
    cheaper, which matters because the expression runs on every result row.
    """
    mate_length = f"readlength_{mate}"
    total_length = "nullif(bigint(readlength_1) + readlength_2, 0)"
    remainder = f"(totalbases % {total_length} * {mate_length})"
    int_part = f"cast(totalbases div {total_length} as decimal(19,0)) * {mate_length} + {remainder} div {total_length}"
    frac_part = f"cast({remainder} % {total_length} * 100000 div {total_length} as decimal(5,0)) * 0.00001"
    return F.expr(f"try_cast({int_part} + round({frac_part}, 4) as decimal(24,4))")


def failed_thresholds(
    is_paired: str, thresholds: QcThresholds = DEFAULT_QC_THRESHOLDS
) -> Column:
    """List the required thresholds that the rate columns fail, such as ``q30_r1,q20_r2``; a null rate fails."""
    labels = []
    for score, mate in SCORES_AND_MATES:
        meets_threshold = f"{rate_column_name(score, mate)} >= {thresholds.of(score):f}"
        is_exempt = f"not {is_paired}" if mate == 2 else "false"
        labels.append(f"if({meets_threshold} or {is_exempt}, null, 'q{score}_r{mate}')")
    return F.expr(f"concat_ws(',', {', '.join(labels)})")


def verdict(total_bases: ColumnOrName, failed_checks: ColumnOrName) -> Column:
    """Return ``PASSED`` if no check failed, otherwise ``FAILED``; null if the library's base count is unknown."""
    qc_result = F.when(as_column(failed_checks) == "", PASSED).otherwise(FAILED)
    return F.when(as_column(total_bases).isNotNull(), qc_result)


def qc_result_counts() -> list[Column]:
    """Return the ``n_passed`` and ``n_failed`` aggregates over ``qc_result``."""
    result = F.col("qc_result")
    return [
        F.count_if(result == PASSED).alias("n_passed"),
        F.count_if(result == FAILED).alias("n_failed"),
    ]


def has_q30_counts() -> Column:
    """Return whether a result has the counts needed to compute its Q30 rate."""
    return F.expr("q30_more_bases_r1 is not null and totalbases > 0")


def q30_bases() -> Column:
    """Sum a result's Q30 bases over both mates, treating a null R2 count as 0."""
    return count_as_decimal("q30_more_bases_r1") + F.coalesce(
        "q30_more_bases_r2", F.lit(0)
    )

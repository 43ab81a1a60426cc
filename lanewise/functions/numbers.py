"""Exact decimal arithmetic for values that are reported or compared with a QC threshold.

Doubles turn 29 of 100 into 28.9%, and Spark's high-precision decimal division rounds 0.7999999999 up to 0.8.
Either could flip a QC result, so quotients are computed using remainders instead.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions import ColumnOrName, as_column

BASES_PER_GB = 10**9


def count_as_decimal(count: ColumnOrName) -> Column:
    """Cast a 64-bit count to decimal to avoid overflow in sums and products."""
    return as_column(count).cast("decimal(19,0)")


def to_gigabases(bases: ColumnOrName) -> Column:
    """Convert a base count to Gb, keeping all nine decimal places."""
    return as_column(bases).cast("decimal(26,0)") * F.lit(Decimal(1) / BASES_PER_GB)


def percentage(count_col: str, total_col: str, places: int) -> Column:
    """Return ``100 * count_col / total_col`` truncated to ``places`` decimal places, or null if the total is 0.

    The count must be an integer of up to 27 digits, and the total may have up to four decimal places.
    """
    dividend = f"try_cast({count_col} as decimal(27,0)) * {10 ** (places + 2)}"
    divisor = f"try_cast({total_col} as decimal(30,4))"
    quotient = f"try_divide({dividend} - try_mod({dividend}, {divisor}), {divisor})"
    return F.expr(
        f"try_cast({quotient} as decimal(30,0)) * {Decimal(1).scaleb(-places):f}"
    )


def fraction(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count / total`` as a double, or null if the total is 0."""
    return F.try_divide(
        as_column(count).cast("double"), as_column(total).cast("double")
    )


def format_amount(value: ColumnOrName) -> Column:
    """Format a decimal like ``1,234.13``, rounding to two places with ties away from zero."""
    # Round first, because format_number uses half-even rounding.
    return F.format_number(F.round(value, 2), 2)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, treating nulls as 0."""
    return F.coalesce(F.sum(value), F.lit(0))

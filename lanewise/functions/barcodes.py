"""Normalize and compare the index barcodes used to demultiplex pooled libraries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions import ColumnOrName
from lanewise.functions.text import ascii_upper

# With one mismatch allowed per barcode, barcodes within this Hamming distance can collide.
COLLISION_DISTANCE = 2


def normalize_barcode(barcode: ColumnOrName) -> Column:
    """Trim and uppercase a raw barcode; null becomes an empty string."""
    return ascii_upper(F.trim(F.coalesce(barcode, F.lit(""))))


def reverse_complement(barcode: ColumnOrName) -> Column:
    """Return the reverse complement of a normalized barcode."""
    return F.reverse(F.translate(barcode, "ACGT", "TGCA"))


def hamming_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Count the mismatches between two barcodes, over the length of the shorter one."""
    base_arrays = (
        F.array_remove(F.split(barcode, ""), "") for barcode in (left, right)
    )
    return F.size(
        F.filter(
            F.zip_with(*base_arrays, lambda a, b: a != b),
            lambda is_mismatch: is_mismatch,
        )
    )

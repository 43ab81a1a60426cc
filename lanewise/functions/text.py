"""Case conversion, blank checks and parsing of manually entered IDs and amounts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions import ColumnOrName

UNKNOWN = "unknown"

_ID = r"\A *([0-9]{1,18}) *\z"
_BASE_AMOUNT = r"\A *([0-9]{1,9}(?:\.[0-9]{1,6})?) *([GgMm])[Bb]? *\z"


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only, so that the result is locale-independent."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, leaving other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def coalesce_unknown(*cols: ColumnOrName) -> Column:
    """Return the first non-null value, or ``unknown`` if all are null."""
    return F.coalesce(*cols, F.lit(UNKNOWN))


def normalize_category(text: ColumnOrName) -> Column:
    """Trim and lowercase free text for use as a grouping key; blank values become ``unknown``."""
    return F.when(is_blank(text), UNKNOWN).otherwise(ascii_lower(F.trim(text)))


def parse_id(text: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits, optionally padded with spaces, as a bigint; return null for anything else."""
    return F.regexp_extract(text, _ID, 1).try_cast("bigint")


def parse_id_list(text: ColumnOrName) -> Column:
    """Parse comma-separated IDs into an array, with a null for each invalid token."""
    return F.transform(F.split(text, ","), parse_id)


def parse_bases(text: ColumnOrName) -> Column:
    """Parse an amount such as ``30Gb`` or ``1.5 m`` as a base count; return null for anything else."""
    number = F.regexp_extract(text, _BASE_AMOUNT, 1).try_cast("decimal(15,6)")
    multiplier = F.when(
        F.regexp_extract(text, _BASE_AMOUNT, 2).isin("G", "g"), 10**9
    ).otherwise(10**6)
    return (number * multiplier).cast("bigint")


def join_with_commas(values: ColumnOrName) -> Column:
    """Join an array of strings with commas; return null for an empty array."""
    return F.when(F.size(values) > 0, F.array_join(values, ","))

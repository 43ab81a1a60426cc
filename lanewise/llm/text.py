"""Column expressions for document text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions import ColumnOrName

WORD_PATTERN = r"[^ \t-\r]+"


def coalesce_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # The pattern skips single spaces, which avoids nearly all replacements.
    return F.regexp_replace(coalesce_empty(text), r"\s(?:\s+|(?<! ))", " ")


def word_count(text: ColumnOrName) -> Column:
    """Count the whitespace-separated words."""
    return F.regexp_count(coalesce_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def doc_id() -> Column:
    """Return ``doc_id`` as a bigint, regardless of its stored integer type."""
    return F.col("doc_id").cast("bigint")


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(coalesce_empty("text"))


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

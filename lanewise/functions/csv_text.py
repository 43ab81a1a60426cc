"""Split raw CSV text into records and fields.

Spark's CSV reader requires the same column order in all files, drops empty lines before records can be counted
and does not number records. All three limitations affect manifests, so they are parsed with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions import ColumnOrName

# A quote opens a quoted field only at the start of the field. The quantifiers are possessive, so matching
# takes linear time and constant stack space regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}")?+[^,\n]*+'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)\n"


def split_csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into an array of records, keeping empty lines, converting CRLF to LF and stripping the BOM."""
    cleaned = F.regexp_replace(text, r"\A\x{FEFF}|\r(?=\n)", "")
    return F.regexp_extract_all(F.concat(cleaned, F.lit("\n")), F.lit(_RECORD), 1)


def split_csv_fields(record: ColumnOrName) -> Column:
    """Split a record into an array of fields, preserving their original quoting."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_CELL}),"), 1)


def cell_text(field: Column) -> Column:
    """Return the unquoted, unescaped value of a field, or null if it is empty."""
    unquoted = F.replace(
        F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1"), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )

"""Expressions for lab timestamps, which are recorded without a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions import ColumnOrName, as_column


def is_before(timestamp: ColumnOrName, cutoff: str) -> Column:
    """Return whether a timestamp is non-null and before an ISO date or datetime, regardless of session time zone."""
    return F.coalesce(
        as_column(timestamp) < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False)
    )

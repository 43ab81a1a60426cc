"""Grouped aggregations that compute totals and ordered lists of distinct values in one pass."""

from collections.abc import Callable, Mapping, Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions import ColumnOrName, as_column
from lanewise.functions.text import join_with_commas


class Measure(NamedTuple):
    """A column and an aggregate function that supports re-aggregation: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName


class OrderedList(NamedTuple):
    """Specification for a comma-separated list of a column's distinct non-null values.

    Values are sorted by their minimum ``position``, nulls first, with ties broken by value. ``before`` and ``after``
    optionally name columns holding parts of the value, used as sort keys before or after the position.
    """

    value: ColumnOrName
    position: ColumnOrName
    before: Sequence[str] = ()
    after: Sequence[str] = ()


def roll_up(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure] | None = None,
    lists: Mapping[str, OrderedList] | None = None,
) -> DataFrame:
    """Aggregate to one row per key, with each measure, each list (null if empty) and its length as ``<list>_size``.

    Each list is deduplicated by value and sort columns before it is collected. Task memory per key therefore
    depends on the length of the output lists rather than the number of input rows.
    """
    measures = measures or {}
    if not lists:
        return df.groupBy(*keys).agg(*_build_aggregates(measures))

    def mask_for_list(name: str, column: ColumnOrName) -> Column:
        return F.when(F.col("_list") == list(lists).index(name), as_column(column))

    # Replicate each row once per list, with nulls for the other lists. Only the first copy contributes to the measures.
    value_cols = {name: mask_for_list(name, spec.value) for name, spec in lists.items()}
    sort_cols = {
        f"_{col}": mask_for_list(name, col)
        for name, spec in lists.items()
        for col in (*spec.before, *spec.after)
    }
    masked_measures = {
        name: Measure(agg_func, mask_for_list(next(iter(lists)), value))
        for name, (agg_func, value) in measures.items()
    }
    min_positions = (
        _min_nulls_first(spec.position).alias(f"{name}_at")
        for name, spec in lists.items()
    )
    entries = (
        df.withColumn("_list", F.explode(F.lit(list(range(len(lists))))))
        .withColumns(value_cols | sort_cols)
        .groupBy(*keys, *sort_cols, *lists)
        .agg(*min_positions, *_build_aggregates(masked_measures))
    )

    def collect_entries(name: str, spec: OrderedList) -> Column:
        sort_keys = [
            *(f"_{col}" for col in spec.before),
            f"{name}_at",
            *(f"_{col}" for col in spec.after),
            name,
        ]
        return F.collect_list(F.when(F.isnotnull(name), F.struct(*sort_keys))).alias(
            name
        )

    aggregated_df = entries.groupBy(*keys).agg(
        *starmap(collect_entries, lists.items()),
        *_build_aggregates(reaggregate_measures(measures)),
    )
    # array_except removes duplicates as well as nulls, and preserves order.
    sorted_arrays = {
        name: F.expr(f"array_except(sort_array({name}).{name}, array(null))")
        for name in lists
    }
    size_cols = {f"{name}_size": F.size(name).cast("bigint") for name in lists}
    string_cols = {
        name: join_with_commas(F.col(name).cast("array<string>")) for name in lists
    }
    return (
        aggregated_df.withColumns(sorted_arrays)
        .withColumns(string_cols | size_cols)
        .select(*keys, *measures, *string_cols, *size_cols)
    )


def _build_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    return [agg_func(value).alias(name) for name, (agg_func, value) in measures.items()]


def _min_nulls_first(position: ColumnOrName) -> Column:
    return F.when(F.count(position) == F.count("*"), F.min(position))


def reaggregate_measures(measures: Mapping[str, Measure]) -> dict[str, Measure]:
    """Return measures that re-aggregate the results of ``measures`` at a coarser grain."""
    return {name: Measure(measure.combine, name) for name, measure in measures.items()}


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by key, assuming rows with the same key are identical."""
    if df.isStreaming:
        return df.dropDuplicates(list(keys))
    # In batch mode, dropDuplicates runs the same aggregation but makes a downstream exceptAll fail inside Spark.
    non_key_aggs = (
        F.expr(f"first(`{name}`) as `{name}`")
        for name in df.columns
        if name not in keys
    )
    return df.groupBy(*keys).agg(*non_key_aggs)


def distinct_per_column_set(
    df: DataFrame, keys: Sequence[str], *column_sets: Sequence[str]
) -> DataFrame:
    """Return the distinct values of each column set per key, as separate rows with nulls in the other sets' columns.

    One further aggregation can then count and sum each set without double counting, from a single pass over ``df``.
    """
    columns = [column for column_set in column_sets for column in column_set]
    grouping_sets = [[*keys, *column_set] for column_set in column_sets]
    return df.groupingSets(grouping_sets, *keys, *columns).count().drop("count")

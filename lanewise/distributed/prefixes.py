"""Join names to their matching prefixes within groups, such as directories.

A small group is shuffled once to a single task, where each name is checked against an array of the group's prefixes.
A skewed group is first split into subgroups by the leading characters of its names. Subgroups that are still too large
are distributed across all tasks, which shuffles one copy of each name per prefix length. All three strategies return
the same rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import (
    explode_candidate_prefixes,
    fanout_join,
    skew_join,
)
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.session import get_parallelism

# A group is treated as skewed if either side exceeds its row limit.
MAX_GROUP_NAMES, MAX_GROUP_PREFIXES = 20_000, 256

# Target number of rows per task when repartitioning the small groups.
ROWS_PER_TASK = 250_000

# The (names, prefixes) DataFrames for a set of groups.
JoinSides = Sequence[DataFrame]


@dataclass(frozen=True)
class PrefixJoin:
    """An inner join that matches rows where the ``within`` column is equal and ``name`` starts with ``prefix``.

    Strings are compared literally, and an empty prefix matches nothing. Prefix rows with no additional columns are
    deduplicated. ``totals`` are aggregates over the rows of each prefix, added as columns to its matches.

    ``merge`` aggregates to one row per name. It must also group by the column whose name it is passed, which avoids
    an extra shuffle. ``longest`` keeps only each name's longest matching prefix, and requires one row per name.
    """

    within: str
    name: str
    prefix: str
    longest: bool = False
    merge: Callable[[DataFrame, str], DataFrame] = lambda names, _: names
    totals: Mapping[str, Column] = field(default_factory=dict)

    def __call__(self, names: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Join names to prefixes. Both inputs are read several times, so they should be scans or checkpoints."""
        sides = names, prefixes.where(F.col(self.prefix) != "")
        n_rows = sum(df.count() for df in sides)
        n_tasks = max(
            get_parallelism(names.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)
        )
        # Avoid a literal: Spark would optimize it out of downstream keys and then add another shuffle.
        empty_stem = F.substring(self.within, 1, 0)
        small_groups, skewed_groups = self._by_size(
            [df.withColumn("_stem", empty_stem) for df in sides]
        )
        if skewed_groups:
            small_subgroups, skewed_groups = self._by_size(self._cut(*skewed_groups))
            small_groups = [
                df.unionByName(subgroup_df)
                for df, subgroup_df in zip(small_groups, small_subgroups, strict=True)
            ]
        matches = self._join_small(
            *(df.repartition(n_tasks, self.within, "_stem") for df in small_groups)
        )
        return (
            matches.unionByName(self._join_crowded(*skewed_groups))
            if skewed_groups
            else matches
        )

    def _by_size(self, sides: JoinSides) -> tuple[JoinSides, JoinSides | None]:
        """Split both sides into small and skewed groups. The second result is None if no group is skewed."""
        group_hash = F.xxhash64(self.within, "_stem")
        names, prefixes = (
            df.select(group_hash.alias("_group"), F.lit(is_name).alias("is_name"))
            for df, is_name in zip(sides, (True, False), strict=True)
        )
        is_skewed = f"count_if(is_name) > {MAX_GROUP_NAMES} or count_if(not is_name) > {MAX_GROUP_PREFIXES} as _crowded"
        skewed_keys = materialize_to_parquet(
            names.union(prefixes)
            .groupBy("_group")
            .agg(F.expr(is_skewed))
            .where("_crowded")
        )
        if skewed_keys.isEmpty():
            return sides, None

        def filter_sides(how: str) -> JoinSides:
            return [
                df.join(skewed_keys, group_hash == F.col("_group"), how) for df in sides
            ]

        return filter_sides("left_anti"), filter_sides("left_semi")

    def _cut(self, names: DataFrame, prefixes: DataFrame) -> JoinSides:
        """Split groups into subgroups by setting the ``_stem`` key on both sides.

        The stem is the string truncated to the length of the group's shortest prefix with the same first character,
        so a name has the same stem as every prefix that matches it.
        """
        join_keys = [self.within, "_initial"]
        dfs_by_col = {self.name: names, self.prefix: prefixes}
        dfs_by_col = {
            text_col: df.withColumn("_initial", F.substring(text_col, 1, 1))
            for text_col, df in dfs_by_col.items()
        }
        min_lengths = materialize_to_parquet(
            dfs_by_col[self.prefix]
            .groupBy(*join_keys)
            .agg(F.min(F.length(self.prefix)).alias("_length"))
        )
        return [
            skew_join(df, min_lengths, join_keys)
            .withColumn("_stem", F.left(text_col, "_length"))
            .drop("_initial", "_length")
            for text_col, df in dfs_by_col.items()
        ]

    def _join_small(self, names: DataFrame, prefixes: DataFrame) -> DataFrame:
        names = self.merge(names, "_stem")
        group_cols = [self.within, "_stem"]
        payload_cols = self._carried(prefixes)
        payload_aggs = (
            [F.collect_list(F.struct(*payload_cols)).alias("_rows")]
            if payload_cols
            else []
        )
        entries = self._distinct(prefixes, [*group_cols, self.prefix], *payload_aggs)
        # Sort in descending order so that a name's longest matching prefix comes first.
        prefix_arrays = entries.groupBy(*group_cols).agg(
            F.sort_array(
                F.collect_list(F.struct(*entries.drop(*group_cols).columns)), asc=False
            ).alias("_entries")
        )
        matched_entries = F.filter(
            "_entries", lambda entry: F.col(self.name).startswith(entry[self.prefix])
        )
        matches = names.join(prefix_arrays, group_cols).select(
            "*",
            F.inline(
                F.slice(matched_entries, 1, 1) if self.longest else matched_entries
            ),
        )
        matches = matches.drop("_stem", "_entries")
        return (
            matches.select("*", F.inline("_rows")).drop("_rows")
            if payload_cols
            else matches
        )

    def _join_crowded(self, names: DataFrame, prefixes: DataFrame) -> DataFrame:
        names = self.merge(names, "_stem").drop("_stem")
        prefixes = prefixes.drop("_stem")
        join_keys = [self.within, self.prefix]
        candidates = explode_candidate_prefixes(
            names, prefixes, self.within, self.name, self.prefix
        )
        matches = skew_join(candidates, self._distinct(prefixes, join_keys), join_keys)
        if self.longest:
            prefix_length = F.length(self.prefix)
            matches = matches.groupBy(*names.columns).agg(
                F.left(self.name, F.max(prefix_length)).alias(self.prefix),
                *(
                    F.max_by(total_col, prefix_length).alias(total_col)
                    for total_col in self.totals
                ),
            )
        return (
            fanout_join(materialize_to_parquet(matches), prefixes, join_keys)
            if self._carried(prefixes)
            else matches
        )

    def _carried(self, prefixes: DataFrame) -> list[str]:
        return prefixes.drop(self.within, "_stem", self.prefix).columns

    def _distinct(
        self, prefixes: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Return one row per group and prefix, with its ``totals`` and any extra aggregates."""
        aggregates = [
            *(total.alias(name) for name, total in self.totals.items()),
            *extra_aggs,
        ]
        return (
            prefixes.groupBy(*keys).agg(*aggregates)
            if aggregates
            else prefixes.select(*keys).distinct()
        )

"""Join strategies for skewed keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.materialize import checkpoint
from lanewise.session import get_parallelism

# Maximum number of hot keys to salt. Any other key has less than 1 / MAX_SALTED_KEYS of the total weight.
MAX_SALTED_KEYS = 64

# High-fanout keys are split into grid cells. These set the minimum output pairs per cell and the target number of
# cells per task across all hot keys.
PAIRS_PER_CELL = 4_096
CELLS_PER_TASK = 32

# A key is split only if its output exceeds both MAX_WHOLE_PAIRS and MAX_WHOLE_GROWTH times its input row count.
MAX_WHOLE_PAIRS, MAX_WHOLE_GROWTH = 100_000, 4


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed keys on either side.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no downstream step relies
    on the join's partitioning. An adjacent join or aggregation on the same key silently breaks that condition.
    Adding a hash of the key to the join keys gives this join a partitioning that no other step shares. A side
    that Spark measures as small is still broadcast. For many-to-many joins, use :func:`fanout_join`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    left, right = (df.withColumn("_key_hash", key_hash) for df in (left, right))
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    sized_by: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, distributing high-fanout keys across all tasks.

    AQE detects skew by input size, so it misses keys with few input rows but many output pairs. Each such key is
    salted into a grid: a left row is replicated across one grid row and a right row across one grid column, so every
    pair is produced exactly once.

    Rows per key are counted first, so both inputs should be scans or checkpoints. Otherwise, pass ``sized_by`` two
    cheap DataFrames with similar row counts per key. The counts affect only the query plan.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    n_tasks = get_parallelism(left.sparkSession)
    left_keys, right_keys = (
        df.dropna(subset=join_keys).select(
            key_hash.alias("key"), F.lit(is_left).alias("is_left")
        )
        for df, is_left in zip(sized_by or (left, right), (1.0, 0.0), strict=True)
    )
    key_counts = (
        left_keys.union(right_keys)
        .groupBy("key")
        .agg(F.expr("sum(is_left) n_left"), F.expr("sum(1 - is_left) n_right"))
    )
    is_high_fanout = f"n_left * n_right > greatest({MAX_WHOLE_PAIRS}, {MAX_WHOLE_GROWTH} * (n_left + n_right))"
    # Any key beyond this limit produces less than half of one task's share of the output pairs.
    hot_keys = (
        key_counts.where(is_high_fanout)
        .orderBy(F.expr("n_left * n_right").desc())
        .take(2 * n_tasks)
    )
    if not hot_keys:
        return skew_join(left, right, join_keys)

    cell_size = max(
        sum(row.n_left * row.n_right for row in hot_keys) / (CELLS_PER_TASK * n_tasks),
        PAIRS_PER_CELL,
    )
    heights = {
        row.key: math.ceil(
            row.n_left / max(math.sqrt(cell_size), cell_size / row.n_right)
        )
        for row in hot_keys
    }
    widths = {
        row.key: math.ceil(
            row.n_right / max(math.sqrt(cell_size), cell_size / row.n_left)
        )
        for row in hot_keys
    }
    grid = {
        "_row": _lookup_size_by_key(key_hash, heights),
        "_column": _lookup_size_by_key(key_hash, widths),
    }
    salted_keys = [*join_keys, *grid]

    def add_salt(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        df = df.withColumn(hash_col, F.pmod(F.hash(*df.columns), grid[hash_col]))
        return df.withColumn(
            explode_col, F.explode(F.sequence(F.lit(0), grid[explode_col] - 1))
        ).repartition(n_tasks, *salted_keys)

    return (
        add_salt(left, "_row", "_column")
        .join(add_salt(right, "_column", "_row"), salted_keys)
        .drop(*grid)
    )


def _lookup_size_by_key(key_hash: Column, sizes: Mapping[int, int]) -> Column:
    size_map = F.expr(
        f"map({', '.join(f'{key}L, {size}' for key, size in sizes.items())})"
    )
    return F.when(key_hash.isin(list(sizes)), size_map[key_hash]).otherwise(1)


def salted_join(
    left: DataFrame, lookup: DataFrame, on: Sequence[str], weight_col: str
) -> DataFrame:
    """Inner-join to a ``lookup`` table with one row per key, salting hot keys to distribute them across all tasks.

    AQE detects skew by partition size in bytes, so it misses a hot key whose rows are small here but fan out
    downstream. ``weight_col`` is the column of ``lookup`` that estimates the cost of each key.
    """
    lookup = checkpoint(lookup)
    key_hash = F.xxhash64(*on)
    n_tasks = get_parallelism(left.sparkSession)
    hot_keys = (
        lookup.where(F.col(weight_col) >= n_tasks)
        .orderBy(F.desc(weight_col))
        .select(key_hash)
        .take(MAX_SALTED_KEYS)
    )
    n_salts = F.when(key_hash.isin([row[0] for row in hot_keys]), n_tasks).otherwise(1)
    left = left.withColumn("_salt", F.pmod(F.hash(*left.columns), n_salts))
    lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return skew_join(left, lookup, [*on, "_salt"]).drop("_salt")


def explode_candidate_prefixes(
    names: DataFrame,
    prefixes: DataFrame,
    group_col: str,
    name_col: str,
    prefix_col: str,
) -> DataFrame:
    """Explode each row of ``names`` into one row per candidate prefix of its name.

    Candidate lengths come from the group's non-empty prefixes with the same first character. An equi-join of the
    result on ``group_col`` and ``prefix_col`` finds the names that start with each prefix. The cost scales with the
    number of distinct prefix lengths rather than the number of name-prefix pairs in a group.
    """
    prefix_lengths = prefixes.groupBy(
        group_col, F.substring(prefix_col, 1, 1).alias("_initial")
    ).agg(
        F.collect_set(F.length(prefix_col)).alias("_lengths"),
        F.count("*").alias("_prefixes"),
    )
    return (
        salted_join(
            names.withColumn("_initial", F.substring(name_col, 1, 1)),
            prefix_lengths,
            [group_col, "_initial"],
            "_prefixes",
        )
        .withColumn("_length", F.explode("_lengths"))
        .where(F.col("_length") <= F.length(name_col))
        .select(*names.columns, F.left(name_col, "_length").alias(prefix_col))
    )

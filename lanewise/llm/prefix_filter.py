"""Prefix filtering to find candidate groups among sets that are similar but mostly below the threshold.

Pages generated from one template are a typical case. MinHash tokens cannot separate them, since nearly all tokens come
from the template, but rare shingles can (prefix and positional filtering; Xiao, Wang, Lin and Yu, WWW 2008). With each
set's shingles ordered from rare to common, the overlap of two sets is bounded by the shorter suffix starting at their
first shared shingle. A set with too many unique shingles therefore generates no candidates on the template's shingles.
The filter has no false negatives.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet


def build_star_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate groups as (``hub``, ``set_id``) rows, given sets with ``node``, ``n_shingles`` and ``shingles``.

    Any two sets that meet the threshold share at least one group, unless they have the same ``node``. A group's hub is
    its most typical member, and therefore the most likely to match the others.
    """
    prefixes = materialize_to_parquet(_prefix_shingles(sets, threshold))
    size_bounds = prefixes.groupBy("shingle").agg(
        F.min("n_shingles").alias("smallest"), F.max("reach").alias("farthest")
    )
    candidates = materialize_to_parquet(
        skew_join(prefixes, size_bounds, "shingle").where(
            "smallest <= reach and n_shingles <= farthest"
        )
    )
    hubs = candidates.groupBy("shingle").agg(
        F.expr("max(struct(typicality, set_id)).set_id as hub"),
        F.expr("min(node) != max(node) as is_divided"),
    )
    return (
        skew_join(candidates, hubs.where("is_divided"), "shingle")
        .select("hub", "set_id")
        .distinct()
    )


def _prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each shingle that can be the first a set shares with a match, and that match's max size as ``reach``."""
    p, q = threshold.as_integer_ratio()
    exploded = sets.select(
        "set_id", "node", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared = skew_join(
        exploded, exploded.groupBy("shingle").count().where("count > 1"), "shingle"
    )
    set_window = Window.partitionBy("set_id")
    suffix_length = (
        F.row_number()
        .over(set_window.orderBy(F.desc("count"), "shingle"))
        .cast("bigint")
    )
    # A shingle contributes +1 if every set contains it and -1 if no other set does.
    typicality = 2 * F.sum("count").over(set_window) / F.max("count").over(
        set_window
    ) - F.col("n_shingles")
    prefixes = shared.withColumns(
        {"n_left": suffix_length, "typicality": typicality}
    ).where(f"{q} * n_left >= {p} * n_shingles")
    return prefixes.withColumn(
        "reach", F.expr(f"{p + q} * n_left div {p} - n_shingles")
    ).drop("count", "n_left")

"""Checks for barcode entry errors and barcode collisions within a lane."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import fanout_join, salted_join, skew_join
from lanewise.distributed.materialize import checkpoint
from lanewise.functions.barcodes import (
    COLLISION_DISTANCE,
    normalize_barcode,
    hamming_distance,
    reverse_complement,
)
from lanewise.operators.lanes import LANE_KEY
from lanewise.operators.lineage import get_flow_cell_links
from lanewise.sources.catalog import Catalog

# Maps a minimum barcode count per lane to the number of blocks that must match in a candidate pair.
# More blocks mean more signatures per barcode but fewer false positives.
KEPT_BLOCKS = {0: 1, 500: 3, 2_000_000: 6}


def _clean_entered_barcodes() -> dict[str, Column]:
    return {
        "i7": normalize_barcode("used_i7_sequence"),
        "i5": normalize_barcode("used_i5_sequence"),
    }


def find_index_mismatches(runs: DataFrame) -> DataFrame:
    """Return runs whose entered barcodes differ from their registered index, with the likely cause as ``finding``."""
    registered = {
        f"registered_{index}": normalize_barcode(f"library_index.{index}_sequence")
        for index in ("i7", "i5")
    }
    i5_is_reversed = F.col("i5") == reverse_complement("registered_i5")
    finding = (
        F.when(F.expr("i7 = '' and i5 = ''"), "not_entered")
        .when(F.expr("i7 = registered_i7") & i5_is_reversed, "i5_reverse_complement")
        .when(F.expr("i7 = registered_i5 and i5 = registered_i7"), "swapped")
        .otherwise("different")
    )
    return (
        runs.where("library_index.i7_sequence is not null")
        .withColumns(_clean_entered_barcodes() | registered)
        .where("i7 != registered_i7 or i5 != registered_i5")
        .select("run_idx", finding.alias("finding"))
    )


def find_index_collisions(
    catalog: Catalog, max_distance: int = COLLISION_DISTANCE
) -> DataFrame:
    """Return all pairs of runs on the same lane whose barcodes are within Hamming distance ``max_distance``."""
    barcoded = catalog.runs.withColumns(_clean_entered_barcodes()).where(
        "lane is not null and i7 != ''"
    )
    runs = checkpoint(
        skew_join(
            barcoded.select("run_idx", "lane", "i7", "i5"),
            get_flow_cell_links(catalog),
            "run_idx",
        )
    )
    barcodes = runs.groupBy(*LANE_KEY, "i7", "i5").count()
    duplicate_pairs = barcodes.where("count > 1").selectExpr(
        *LANE_KEY,
        "i7 as i7_a",
        "i5 as i5_a",
        "i7 as i7_b",
        "i5 as i5_b",
        "0 as distance",
    )
    pairs = duplicate_pairs.unionByName(
        _find_similar_barcode_pairs(barcodes.drop("count"), max_distance)
    )
    for side in "ab":
        side_runs = runs.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("run_idx", "i7", "i5")}
        )
        pairs = fanout_join(
            checkpoint(pairs), side_runs, [*LANE_KEY, f"i7_{side}", f"i5_{side}"]
        )
    return pairs.where(
        "i7_a != i7_b or i5_a != i5_b or run_idx_a < run_idx_b"
    ).selectExpr(
        "run_group_idx",
        "least(run_idx_a, run_idx_b) as run_a",
        "greatest(run_idx_a, run_idx_b) as run_b",
        "lane",
        "distance",
    )


def _find_similar_barcode_pairs(barcodes: DataFrame, max_distance: int) -> DataFrame:
    """Return each unordered pair of distinct barcodes on a lane that are within ``max_distance``.

    Barcodes are compared over their common length, so each is truncated to every (i7, i5) length pair (``shape``) on
    its lane, then split into blocks. Mismatches affect at most ``max_distance`` blocks, so two similar barcodes share
    at least one signature that omits that many blocks. Only barcodes with a matching signature are compared.
    """
    with_lengths = barcodes.withColumn(
        "shape", F.expr("struct(length(i7) as i7, length(i5) as i5)")
    )
    lane_stats = with_lengths.groupBy(*LANE_KEY).agg(
        F.collect_set("shape").alias("shapes"), F.count("*").alias("n_barcodes")
    )
    signature_inputs = (
        salted_join(with_lengths, lane_stats, LANE_KEY, "n_barcodes")
        .withColumn("other", F.explode("shapes"))
        .withColumn("common", F.expr("left(i7, other.i7) || left(i5, other.i5)"))
        .select("*", F.inline(_block_combinations(max_distance)))
        .withColumn("kept", _drop_blocks("common", max_distance))
    )

    def build_join_side(side: str, smaller_shape: str, larger_shape: str) -> DataFrame:
        signature = (
            f"xxhash64({smaller_shape}, {larger_shape}, left_out, kept) as signature"
        )
        aliases = (f"{column} as {column}_{side}" for column in ("i7", "i5", "common"))
        return signature_inputs.where(f"{smaller_shape} <= {larger_shape}").selectExpr(
            *LANE_KEY, signature, *aliases
        )

    # Prefilter on edit distance: it is a lower bound on Hamming distance, and Spark computes it much faster.
    prefilter = f"levenshtein(common_a, common_b, {max_distance}) >= 0"
    is_ordered = " < ".join(
        f"(length(i7_{side}), length(i5_{side}), i7_{side} || i5_{side})"
        for side in "ab"
    )
    return (
        skew_join(
            build_join_side("a", "shape", "other"),
            build_join_side("b", "other", "shape"),
            ["signature", *LANE_KEY],
        )
        .where(f"{is_ordered} and {prefilter}")
        .select(*LANE_KEY, "i7_a", "i5_a", "i7_b", "i5_b")
        .distinct()
        .withColumn(
            "distance",
            hamming_distance("i7_a", "i7_b") + hamming_distance("i5_a", "i5_b"),
        )
        .where(F.col("distance") <= max_distance)
    )


def _block_combinations(max_distance: int) -> Column:
    """Return all combinations of blocks to omit, as (``n_blocks``, ``left_out``) structs, based on ``n_barcodes``."""
    cases = []
    for min_barcodes, n_matching_blocks in sorted(KEPT_BLOCKS.items(), reverse=True):
        n_blocks = n_matching_blocks + max_distance
        struct_exprs = (
            f"struct({n_blocks} as n_blocks, cast(array({', '.join(map(str, blocks))}) as array<int>) as left_out)"
            for blocks in combinations(range(n_blocks), max_distance)
        )
        cases.append(
            f"when n_barcodes >= {min_barcodes} then array({', '.join(struct_exprs)})"
        )
    return F.expr(f"case {' '.join(cases)} end")


def _drop_blocks(barcode_col: str, n_omitted: int) -> Column:
    remaining_expr = barcode_col
    for i in reversed(range(n_omitted)):
        start, end = (
            f"length({barcode_col}) * (left_out[{i}] + {offset}) div n_blocks"
            for offset in (0, 1)
        )
        remaining_expr = f"overlay({remaining_expr}, '', {start} + 1, {end} - {start})"
    return F.expr(remaining_expr)

"""Plan top-up lanes for libraries that are short of their ordered output.

A lane has a single read mode, a fixed capacity and no barcode collisions. Minimizing the lane count is bin packing
with conflicts, so a heuristic is used: libraries are hash-partitioned into pools of bounded size, each pool is packed
with best-fit decreasing, and underfilled lanes are repartitioned and repacked until the lane count stops decreasing.
"""

from collections.abc import Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import checkpoint, materialize_to_parquet
from lanewise.distributed.ordering import with_row_number
from lanewise.functions.barcodes import COLLISION_DISTANCE, normalize_barcode
from lanewise.functions.numbers import BASES_PER_GB, to_gigabases
from lanewise.functions.quality import canonical_read_mode
from lanewise.functions.text import UNKNOWN, is_blank
from lanewise.operators import lane_packing
from lanewise.operators.fulfilment import compute_missing_output
from lanewise.operators.lineage import LIBRARY_KEY, get_bookings, get_flow_cell_links
from lanewise.operators.report import delivery_lines
from lanewise.session import register_pickle_by_value
from lanewise.sources.catalog import Catalog

register_pickle_by_value(lane_packing)

# Default lane capacity for read modes with no available flow cell lot.
LANE_GB = Decimal(120)

POOL_SIZE = 2_000
SPARE_INDEXES = 384

_DEMAND_COLUMNS = ["read_mode", "library_idx", "i7", "i5", "bases"]
_PIECE_COLUMNS = [*_DEMAND_COLUMNS, "capacity", "is_proposed"]
_PACKED_SCHEMA = (
    "read_mode string, library_idx bigint, i7 string, i5 string, bases bigint, capacity bigint, is_proposed boolean,"
    " opener bigint, lane_bases bigint"
)


def compute_top_up_demands(catalog: Catalog) -> DataFrame:
    """Compute each library's shortfall in ``bases`` per read mode, with the barcodes of its latest run.

    One new run can be booked on every job that needs the library, so the maximum shortfall is used. A job's read mode
    is the most common one on its delivery lines; the library's latest flow cell is the tiebreaker and the fallback.
    The registered index takes precedence over manually entered barcodes; a library with neither gets empty barcodes.
    """
    demands = (
        compute_missing_output(catalog)
        .join(_get_most_common_read_modes(catalog), LIBRARY_KEY, "left")
        .groupBy(
            F.coalesce("read_mode", F.lit(UNKNOWN)).alias("read_mode"), "library_idx"
        )
        .agg((F.max("missing_gb") * BASES_PER_GB).cast("bigint").alias("bases"))
    )
    registered, manual = (
        F.struct(
            *(
                normalize_barcode(template.format(index_name)).alias(index_name)
                for index_name in ("i7", "i5")
            )
        )
        for template in ("library_index.{}_sequence", "used_{}_sequence")
    )
    runs = catalog.runs.select(
        "run_idx",
        F.when(registered["i7"] != "", registered).otherwise(manual).alias("barcodes"),
    )
    latest_barcodes = (
        skew_join(get_bookings(catalog), runs.where("barcodes.i7 != ''"), "run_idx")
        .groupBy("library_idx")
        .agg(F.max_by("barcodes", "run_idx").alias("barcodes"))
        .select("library_idx", "barcodes.*")
    )
    return (
        demands.join(latest_barcodes, "library_idx", "left")
        .fillna("", ["i7", "i5"])
        .select(_DEMAND_COLUMNS)
    )


def _get_most_common_read_modes(catalog: Catalog) -> DataFrame:
    lines = delivery_lines(
        catalog.analysis_groups,
        catalog.delivery_details.where(~is_blank("request_read")),
    )
    requested_modes = lines.select(
        *LIBRARY_KEY,
        canonical_read_mode("request_read").alias("read_mode"),
        F.expr("2 as votes"),
    )
    flow_cells = skew_join(
        get_flow_cell_links(catalog),
        catalog.run_groups.where(~is_blank("read_mode")),
        "run_group_idx",
    )
    runs_by_library = skew_join(get_bookings(catalog), flow_cells, "run_idx").groupBy(
        *LIBRARY_KEY
    )
    latest_modes = runs_by_library.agg(
        F.max_by(canonical_read_mode("read_mode"), "run_group_idx"), F.lit(1)
    )
    vote_counts = (
        requested_modes.union(latest_modes)
        .groupBy(*LIBRARY_KEY, "read_mode")
        .agg(F.sum("votes").alias("votes"))
    )
    return vote_counts.groupBy(*LIBRARY_KEY).agg(
        F.expr("min_by(read_mode, struct(-votes, read_mode)) as read_mode")
    )


def get_lane_capacities(lots: DataFrame) -> DataFrame:
    """Return the maximum ``lane_gb`` per ``read_mode`` among the available flow cell lots."""
    valid_lots = lots.where(~is_blank("read_mode") & (F.col("lane_gb") > 0))
    return valid_lots.groupBy(canonical_read_mode("read_mode").alias("read_mode")).agg(
        F.max("lane_gb").alias("lane_gb")
    )


def select_spare_indexes(
    catalog: Catalog, count: int = SPARE_INDEXES
) -> list[tuple[str, str]]:
    """Select registered barcode pairs to propose for libraries without barcodes: longest first, then least used."""
    registered = [
        normalize_barcode(f"library_index.{index_name}_sequence").alias(index_name)
        for index_name in ("i7", "i5")
    ]
    usage_counts = (
        catalog.runs.select(registered).where("i7 != ''").groupBy("i7", "i5").count()
    )
    return [
        (i7, i5)
        for i7, i5, _ in usage_counts.orderBy(
            F.expr("-length(i7 || i5)"), "count", "i7", "i5"
        ).take(count)
    ]


def pack_lanes(
    demands: DataFrame,
    lane_gb: Decimal = LANE_GB,
    *,
    sizes: DataFrame | None = None,
    spares: Sequence[tuple[str, str]] = (),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Pack :func:`compute_top_up_demands` output into one row per library and lane, numbered from 1 per read mode.

    Lane capacity comes from ``sizes`` (see :func:`get_lane_capacities`), defaulting to ``lane_gb``. A library that
    needs more than one lane gets full dedicated lanes and shares a lane for the remainder. A library without barcodes
    is assigned one of the ``spares`` so that it can share, and is flagged ``is_proposed``. Without spares it gets a
    dedicated lane, as does a library with an unknown read mode.
    """
    if lane_gb * BASES_PER_GB < 1:
        raise ValueError("a lane must hold at least one base")
    capacity_gb = F.lit(lane_gb)
    if sizes is not None:
        demands = skew_join(demands, sizes, "read_mode", "left")
        capacity_gb = F.coalesce("lane_gb", capacity_gb)
    demands = checkpoint(
        demands.select(
            *_DEMAND_COLUMNS,
            (capacity_gb * BASES_PER_GB).cast("bigint").alias("capacity"),
        )
    )
    # A lane is keyed by its first library (opener) and that library's chunk index (piece).
    chunks = demands.withColumn(
        "piece", F.expr("explode(sequence(0L, bases div capacity))")
    ).withColumns(
        {
            "bases": F.expr("if(piece = 0, bases % capacity, capacity)"),
            "opener": F.col("library_idx"),
        }
    )
    can_share = F.expr(
        f"piece = 0 and read_mode != '{UNKNOWN}' and (i7 != '' or {bool(spares)})"
    )
    chunks = chunks.where("bases > 0").withColumn(
        "is_proposed", can_share & (F.col("i7") == "")
    )

    shared = _pack_iteratively(chunks.where(can_share), list(spares), pool_size)
    lane_key = ["read_mode", "opener", "piece"]
    assignments = checkpoint(
        shared.drop("lane_bases")
        .withColumn("piece", F.lit(0))
        .unionByName(chunks.where(~can_share))
    )
    lanes = with_row_number(
        assignments.select(*lane_key).distinct(),
        ["read_mode"],
        ["opener", "piece"],
        "lane_no",
    )
    planned_gb = to_gigabases("bases").cast("decimal(28,9)").alias("planned_gb")
    return assignments.join(lanes, lane_key).select(
        "read_mode", "lane_no", "library_idx", "i7", "i5", planned_gb, "is_proposed"
    )


def _pack_iteratively(
    chunks: DataFrame, spares: list[tuple[str, str]], pool_size: int
) -> DataFrame:
    """Pack all chunks, then repack lanes with at least 1% free capacity until the lane count stops decreasing."""
    is_underfilled = F.expr("lane_bases <= 0.99d * capacity")
    is_first_in_lane = F.expr("library_idx = opener")
    packed = _pack_pools(chunks, spares, pool_size, 0)
    iteration = 0
    finalized = packed.limit(0)
    while n_underfilled := packed.where(is_underfilled & is_first_in_lane).count():
        iteration += 1
        repacked = _pack_pools(
            packed.where(is_underfilled), spares, pool_size, iteration
        )
        if repacked.where(is_first_in_lane).count() >= n_underfilled:
            break
        finalized = finalized.union(packed.where(~is_underfilled))
        packed = repacked
    return finalized.union(packed)


def _pack_pools(
    chunks: DataFrame, spares: list[tuple[str, str]], pool_size: int, salt: int
) -> DataFrame:
    """Hash-partition chunks by their current lane into pools of about ``pool_size``, and pack each pool."""

    def pack_pool(pool: pd.DataFrame) -> pd.DataFrame:
        return lane_packing.pack_best_fit(
            pool[_PIECE_COLUMNS], pool["capacity"].iloc[0], COLLISION_DISTANCE, spares
        )

    pool_counts = chunks.groupBy("read_mode").agg(
        F.ceil(F.count("*") / pool_size).alias("n_pools")
    )
    pooled = skew_join(chunks, pool_counts, "read_mode")
    pooled = pooled.withColumn(
        "pool", F.expr(f"pmod(xxhash64(opener, {salt}), n_pools)")
    )
    return materialize_to_parquet(
        pooled.groupBy("read_mode", "pool").applyInPandas(pack_pool, _PACKED_SCHEMA)
    )

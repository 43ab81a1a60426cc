"""In-memory bin packing of one bounded pool of top-up libraries into lanes, run within a single task."""

from collections.abc import Sequence

import numpy as np
import pandas as pd


def pack_best_fit(
    pool: pd.DataFrame,
    capacity: int,
    collision_distance: int,
    spare_indexes: Sequence[tuple[str, str]],
) -> pd.DataFrame:
    """Assign items to lanes using best-fit decreasing bin packing, avoiding barcode collisions within a lane.

    An item flagged ``is_proposed`` gets the first spare index available on its lane. Adds ``opener``, the first
    library assigned to the item's lane, and ``lane_bases``, the total bases assigned to that lane.
    """
    pool = pool.sort_values(["bases", "library_idx"], ascending=[False, True])
    barcodes = np.array(
        [*spare_indexes, *zip(pool["i7"], pool["i5"], strict=True)], dtype=str
    )
    code_points = barcodes.view(np.uint32)
    spare_ids = np.arange(len(spare_indexes))
    is_char = code_points != 0

    lane_ids = np.arange(len(pool))
    barcode_ids = np.arange(len(pool)) + len(spare_ids)
    remaining_capacity = np.zeros(len(pool), dtype=np.int64)
    is_available = np.ones((len(pool), len(barcodes)), dtype=bool)
    for item_idx, (bases, is_proposed) in enumerate(
        zip(pool["bases"], pool["is_proposed"], strict=True)
    ):
        candidate_barcodes = spare_ids if is_proposed else barcode_ids[[item_idx]]
        lanes_with_capacity = np.flatnonzero(remaining_capacity >= bases)
        eligible_lanes = lanes_with_capacity[
            is_available[np.ix_(lanes_with_capacity, candidate_barcodes)].any(axis=1)
        ]
        lane = lane_ids[item_idx] = (
            eligible_lanes[remaining_capacity[eligible_lanes].argmin()]
            if len(eligible_lanes)
            else item_idx
        )
        remaining_capacity[lane] = (
            capacity if lane == item_idx else remaining_capacity[lane]
        ) - bases
        barcode_id = barcode_ids[item_idx] = candidate_barcodes[
            is_available[lane, candidate_barcodes].argmax()
        ]
        is_available[lane] &= (
            (code_points != code_points[barcode_id]) & is_char & is_char[barcode_id]
        ).sum(axis=1) > collision_distance
    i7, i5 = barcodes[barcode_ids].T
    first_library_ids = pool["library_idx"].to_numpy()[lane_ids]
    return pool.assign(
        i7=i7,
        i5=i5,
        opener=first_library_ids,
        lane_bases=capacity - remaining_capacity[lane_ids],
    )

"""Instrument-level quality metrics per flow cell lane and per read length.

The per-lane functions take the output of :func:`lanewise.operators.lineage.get_flow_cell_results`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import checkpoint
from lanewise.distributed.ordering import exact_median
from lanewise.functions import quality
from lanewise.functions.numbers import fraction, sum_or_zero, count_as_decimal
from lanewise.functions.text import coalesce_unknown

LANE_KEY = ["run_group_idx", "lane"]

CONTROL_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def summarize_lanes(results: DataFrame) -> DataFrame:
    """Compute each lane's run, result and base counts, Q30 fraction per mate and fraction of uncalled bases."""
    return (
        results.where("lane is not null")
        .groupBy(*LANE_KEY)
        .agg(
            F.count_distinct("run_idx").alias("n_runs"),
            F.count("*").alias("n_results"),
            F.sum("totalbases").alias("totalbases"),
            fraction(F.sum("q30_more_bases_r1"), F.sum(quality.mate_bases(1))).alias(
                "q30_r1"
            ),
            fraction(F.sum("q30_more_bases_r2"), F.sum(quality.mate_bases(2))).alias(
                "q30_r2"
            ),
            fraction(F.sum("n_count"), F.sum("totalbases")).alias("n_share"),
        )
    )


def compute_pool_balance(results: DataFrame) -> DataFrame:
    """Compute each run's planned and actual lane share. ``is_starved`` flags runs below half their planned share."""
    runs = checkpoint(
        results.where("lane is not null and planned_output > 0")
        .groupBy(*LANE_KEY, "run_idx", "planned_output")
        .agg(sum_or_zero("totalbases").alias("bases"))
    )
    # Scale planned output to integer units of 0.0001 Gb, so shares can be compared exactly by cross-multiplication.
    runs = runs.withColumn(
        "planned", count_as_decimal(F.col("planned_output") * 10_000)
    )
    lane_totals = runs.groupBy(*LANE_KEY).agg(
        F.sum("planned").alias("lane_planned"),
        F.sum(count_as_decimal("bases")).alias("lane_bases"),
    )
    has_bases = F.col("lane_bases") > 0
    return skew_join(runs, lane_totals, LANE_KEY).select(
        "run_group_idx",
        "run_idx",
        "lane",
        fraction("planned", "lane_planned").alias("planned_share"),
        F.when(has_bases, fraction("bases", "lane_bases")).alias("real_share"),
        (has_bases & F.expr("lane_planned * bases * 2 < planned * lane_bases")).alias(
            "is_starved"
        ),
    )


def find_quality_outliers(
    results: DataFrame, *, deviations: float = 5, min_results: int = 5
) -> DataFrame:
    """Find results whose Q30 fraction is more than ``deviations`` median absolute deviations below the lane median.

    Fractions are in basis points (hundredths of a percent). Lanes with fewer than ``min_results`` results are skipped.
    """
    q30_points = checkpoint(
        results.where(F.isnotnull("lane") & quality.has_q30_counts())
        .withColumn("q30_bases", quality.q30_bases())
        .selectExpr(
            *LANE_KEY, "seq_idx", "q30_bases * 10000 div totalbases as q30_points"
        )
    )
    lane_medians = exact_median(
        q30_points, LANE_KEY, "q30_points", "lane_median"
    ).where(F.col("n_values") >= min_results)
    abs_deviation = F.expr("abs(q30_points - lane_median)")
    lane_mads = exact_median(
        skew_join(q30_points, lane_medians, LANE_KEY),
        [*LANE_KEY, "lane_median"],
        abs_deviation,
        "lane_mad",
    )
    return (
        skew_join(q30_points, lane_mads, LANE_KEY)
        .where(
            F.col("q30_points") < F.col("lane_median") - deviations * F.col("lane_mad")
        )
        .select(
            "run_group_idx", "seq_idx", "lane", "q30_points", "lane_median", "lane_mad"
        )
    )


def estimate_q30_percentiles(
    seq_results: DataFrame, percentiles: Sequence[int] = CONTROL_PERCENTILES
) -> DataFrame:
    """Estimate Q30 fraction percentiles per read length across all results, with a rank error of at most 0.01%."""
    q30_fractions = (
        seq_results.where(quality.has_q30_counts())
        .select(
            "seq_idx",
            coalesce_unknown("readlength").alias("readlength"),
            fraction(quality.q30_bases(), "totalbases").alias("share"),
        )
        .distinct()
    )
    estimates = F.percentile_approx(
        "share", [pct / 100 for pct in percentiles], accuracy=10_000
    )
    return (
        q30_fractions.groupBy("readlength")
        .agg(
            F.count("*").alias("n_results"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("pct", "q30_share"))
        .select("readlength", "pct", "n_results", "q30_share")
    )

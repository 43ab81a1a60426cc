"""Lab management metrics: pass rates, preparation accuracy, server intake and review samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.ordering import exact_median, running_total
from lanewise.functions.quality import (
    DEFAULT_QC_THRESHOLDS,
    QcThresholds,
    qc_result_counts,
)
from lanewise.functions.text import normalize_category, coalesce_unknown
from lanewise.operators.groups import get_group_attributes
from lanewise.operators.libraries import compute_library_quality
from lanewise.operators.lineage import LIBRARY_KEY, sequenced_facts
from lanewise.sources.catalog import Catalog

# Each HyperLogLog sketch has 2^16 registers, for a standard error of 0.4%.
_SKETCH_BITS = 16


def compute_pass_rates(
    catalog: Catalog, thresholds: QcThresholds = DEFAULT_QC_THRESHOLDS
) -> DataFrame:
    """Compute a cube of QC pass rates by species, route and customer class; rolled-up dimensions are null."""
    dimensions = ["species", "route", "customer_class"]
    jobs = get_group_attributes(catalog.analysis_groups).withColumn(
        "species", normalize_category("species")
    )
    counts = (
        skew_join(
            compute_library_quality(
                sequenced_facts(catalog), "route", marks=thresholds
            ),
            jobs,
            "analysis_group_idx",
        )
        .groupBy(*dimensions)
        .agg(F.count("*").alias("n_libraries"), *qc_result_counts())
    )
    return (
        counts.cube(*dimensions)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_libraries", "n_passed", "n_failed")
            )
        )
        .withColumn("pass_share", F.expr("try_divide(n_passed, n_passed + n_failed)"))
    )


def compute_fragment_size_accuracy(libraries: DataFrame) -> DataFrame:
    """Summarize measured minus requested fragment size for prepared libraries, per technician and kit."""
    keys = ["started_by", "kit"]
    deviations = libraries.where(
        "is_pure = 0 and request_library_size > 0 and library_size > 0"
    ).select(
        F.explode(F.array_distinct(F.array_compact("started_by"))).alias("started_by"),
        coalesce_unknown("kit", "alias_kit").alias("kit"),
        F.expr("library_size - request_library_size as gap"),
    )
    stats = deviations.groupBy(*keys).agg(
        F.count("*").alias("n_libraries"),
        F.avg("gap").alias("mean_gap"),
        F.stddev_samp("gap").alias("sd_gap"),
    )
    return stats.join(
        exact_median(deviations, keys, "gap", "median_gap").drop("n_values"), keys
    )


def server_intake(facts: DataFrame) -> DataFrame:
    """Count facts and approximate distinct libraries per server and month, with subtotals and a grand total.

    One HyperLogLog sketch is built per server and month. Subtotals merge sketches to avoid double counting libraries.
    """
    monthly_sketches = (
        facts.where("server_ip is not null and measured_at is not null")
        .groupBy(
            "server_ip", F.expr("trunc(date(measured_at), 'month') as month_start")
        )
        .agg(
            F.count("*").alias("n_facts"),
            F.hll_sketch_agg("library_idx", _SKETCH_BITS).alias("libraries"),
        )
    )
    return monthly_sketches.cube("server_ip", "month_start").agg(
        F.sum("n_facts").alias("n_facts"),
        F.hll_sketch_estimate(F.hll_union_agg("libraries")).alias("approx_libraries"),
    )


def draw_stratified_sample(
    facts: DataFrame,
    *,
    one_in: int = 20,
    seed: int = 0,
    thresholds: QcThresholds = DEFAULT_QC_THRESHOLDS
) -> DataFrame:
    """Sample exactly one in ``one_in`` libraries, rounded up, stratified by route and QC result.

    Libraries are ordered by a seeded hash of their ids, so the sample is deterministic for a given seed.
    """
    candidates = (
        compute_library_quality(facts, "route", marks=thresholds)
        .where("totalbases is not null")
        .select(
            *LIBRARY_KEY,
            "route",
            "qc_result",
            F.xxhash64(F.lit(seed), *LIBRARY_KEY).alias("lot")
        )
    )
    return (
        running_total(
            candidates, ["route", "qc_result"], ["lot", *LIBRARY_KEY], F.lit(1)
        )
        .where((F.col("running_total") - 1) * one_in < F.col("group_total"))
        .selectExpr(*LIBRARY_KEY, "route", "qc_result", "group_total as stratum_size")
    )

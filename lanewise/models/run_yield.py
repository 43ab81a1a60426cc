"""Model that predicts a run's actual yield in gigabases as a multiple of its planned output."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.functions.numbers import BASES_PER_GB
from lanewise.functions.quality import canonical_read_mode
from lanewise.models.features import LIBRARY_FEATURES, fit, library_features
from lanewise.operators import lineage
from lanewise.sources.catalog import Catalog

FEATURES = (*LIBRARY_FEATURES, "index_kit", "read_mode")


def examples(catalog: Catalog) -> DataFrame:
    """Build training examples with ``measured_at``, ``FEATURES`` and ``real_gb``.

    Only usable results with a positive base count and planned output are included. A run linked to multiple flow cells
    or libraries uses the minimum read mode and library ID.
    """
    results = lineage.explode_final_entries(catalog.seq_results.where("totalbases > 0"))
    results = results.selectExpr(
        "seq_idx", "run_idx", "measured_at", f"totalbases / {BASES_PER_GB} as real_gb"
    ).distinct()
    read_modes = (
        lineage.get_valid_flow_cell_links(catalog)
        .groupBy("run_idx")
        .agg(F.min("read_mode").alias("read_mode"))
    )
    libraries = (
        catalog.analyses.where("is_pure = 0")
        .groupBy("run_idx")
        .agg(F.min("library_idx").alias("library_idx"))
    )
    runs = (
        lineage.get_runs_in_use(catalog)
        .where("planned_output > 0")
        .selectExpr("run_idx", "planned_output", "library_index.kit as index_kit")
        .join(read_modes, "run_idx")
        .join(libraries, "run_idx", "left")
        .withColumn("read_mode", canonical_read_mode("read_mode"))
    )
    return skew_join(
        results,
        skew_join(runs, library_features(catalog.libraries), "library_idx", "left"),
        "run_idx",
    )


def train(training_data: DataFrame) -> PipelineModel:
    """Fit a ridge regression to the log ratio of actual to planned output, using a single-pass solver.

    Log ratios are first clipped to Tukey's fences so that near-failed runs do not bias every estimate downwards.
    """
    log_ratios = training_data.withColumn(
        "label", F.expr("ln(real_gb / planned_output)")
    )
    q1, q3 = log_ratios.approxQuantile("label", [0.25, 0.75], 0.001) or (0.0, 0.0)
    iqr_margin = 1.5 * (q3 - q1)
    clipped_label = F.greatest(
        F.lit(q1 - iqr_margin), F.least(F.lit(q3 + iqr_margin), "label")
    )
    estimator = LinearRegression(solver="normal", regParam=0.01)
    return fit(
        log_ratios.withColumn("label", clipped_label),
        FEATURES,
        estimator,
        prior=[-0.1, 0.1],
    )


def score(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """Add ``predicted_gb`` to a DataFrame with ``planned_output`` and the ``FEATURES`` columns."""
    return model.transform(runs).selectExpr(
        *runs.columns, "planned_output * exp(prediction) as predicted_gb"
    )

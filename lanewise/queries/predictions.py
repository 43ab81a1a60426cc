"""Model queries. Predictive models train on data before a cutoff date, with later data held out for evaluation."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lanewise.distributed.materialize import checkpoint
from lanewise.folders import scratch_folder
from lanewise.functions.times import is_before
from lanewise.models import qc_failure, run_yield
from lanewise.models.lane_clusters import cluster_lanes
from lanewise.models.store import load_model, save_model
from lanewise.operators.lanes import summarize_lanes
from lanewise.operators.lineage import LIBRARY_KEY, get_flow_cell_results
from lanewise.sources.catalog import Catalog


def _save_and_reload_model(
    spark: SparkSession, model: PipelineModel, output: str | None
) -> PipelineModel:
    output = output or scratch_folder(spark, "model")
    save_model(spark, model, output)
    return load_model(spark, output)


def qc_failure_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_from: str = "2025-10-01",
) -> DataFrame:
    """Train and save a model on libraries due before ``test_from``, then score each library's QC failure risk."""
    examples = qc_failure.build_examples(Catalog.read(spark, folder))
    examples = checkpoint(
        examples.withColumn("is_test", ~is_before("expected_completion_at", test_from))
    )
    model = _save_and_reload_model(
        spark, qc_failure.train(examples.where("not is_test")), output
    )
    return qc_failure.score(model, examples).select(
        *LIBRARY_KEY, "is_test", "has_failed", "risk"
    )


def run_yield_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_from: str = "2025-10-01",
) -> DataFrame:
    """Train and save a model on results measured before ``test_from``; return actual and predicted Gb per result."""
    examples = run_yield.examples(Catalog.read(spark, folder))
    examples = checkpoint(
        examples.withColumn("is_test", ~is_before("measured_at", test_from))
    )
    model = _save_and_reload_model(
        spark, run_yield.train(examples.where("not is_test")), output
    )
    return run_yield.score(model, examples).select(
        "seq_idx", "is_test", "real_gb", "predicted_gb"
    )


def lane_quality_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group lanes into four clusters by quality profile to reveal recurring instrument failure modes."""
    return cluster_lanes(
        summarize_lanes(get_flow_cell_results(Catalog.read(spark, folder)))
    )

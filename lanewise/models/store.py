"""Versioned model storage. Each training run adds a version, and scoring uses the latest committed one."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from lanewise.sources.commits import get_latest_commit, new_commit


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a model as a new version in ``model_dir``."""
    with new_commit(spark, model_dir, "model") as path:
        model.write().session(spark).save(path)


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest committed model version from ``model_dir``."""
    return (
        PipelineModel.read()
        .session(spark)
        .load(get_latest_commit(spark, model_dir).path)
    )

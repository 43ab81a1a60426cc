"""Extraction and encoding of the library features available before sequencing."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.materialize import checkpoint

LIBRARY_FEATURES = (
    "library_kit",
    "alias_kit",
    "origin",
    "technician",
    "fragment_size",
    "size_gap",
)

# Feature hashing avoids collecting a vocabulary and handles unseen categories.
_NUM_HASH_BUCKETS = 1024

_TYPICAL_FRAGMENT_SIZE = 350


def library_features(libraries: DataFrame) -> DataFrame:
    """Return each library's ``LIBRARY_FEATURES`` and expected completion time.

    Size features are offsets in hundreds of bases, clipped to [-5, 5] so that a data entry error cannot dominate.
    An invalid or missing measurement falls back to the requested size.
    """

    def scale_and_clip(bases_expr: str) -> Column:
        return F.expr(f"greatest(-5d, least(5d, coalesce(({bases_expr}) / 100, 0d)))")

    measured, requested = (
        f"if({size} > 0, {size}, null)"
        for size in ("library_size", "request_library_size")
    )
    return libraries.select(
        "library_idx",
        "expected_completion_at",
        F.col("kit").alias("library_kit"),
        "alias_kit",
        F.col("is_pure").cast("string").alias("origin"),
        F.array_min("started_by").alias("technician"),
        scale_and_clip(
            f"coalesce({measured}, {requested}) - {_TYPICAL_FRAGMENT_SIZE}"
        ).alias("fragment_size"),
        scale_and_clip(f"{measured} - {requested}").alias("size_gap"),
    )


def fit(
    examples: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    prior: Sequence[float],
) -> PipelineModel:
    """Fit a pipeline that hashes the feature columns and trains ``estimator`` on ``label``. Features may be null.

    ``prior`` lists the labels of a few pseudo-examples with all-null features. They provide a fallback when the
    training data is empty or has only one distinct label, and have little influence otherwise.
    """
    pseudo_examples = examples.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(prior))).alias("label")
    )
    training = examples.select("label", *feature_cols).unionByName(
        pseudo_examples, allowMissingColumns=True
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_BUCKETS,
    )
    return Pipeline(stages=[hasher, estimator]).fit(
        checkpoint(training.hint("rebalance"))
    )

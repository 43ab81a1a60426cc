"""Model that predicts, before sequencing, the probability that a library will fail QC."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.rollup import Measure, roll_up
from lanewise.functions.quality import FAILED, canonical_read_mode
from lanewise.functions.text import normalize_category
from lanewise.models.features import LIBRARY_FEATURES, fit, library_features
from lanewise.operators.groups import get_service_descriptors
from lanewise.operators.libraries import evaluate_qc, quality_measures
from lanewise.operators.lineage import LIBRARY_KEY, sequenced_facts
from lanewise.sources.catalog import Catalog

FEATURES = (*LIBRARY_FEATURES, "species", "read_mode")


def build_examples(catalog: Catalog) -> DataFrame:
    """Build training examples from each job's libraries that have a QC result.

    Each example has the expected completion time, ``FEATURES`` and the ``has_failed`` label.
    """
    measures = quality_measures() | {"read_mode": Measure(F.min, "read_mode")}
    labels = (
        evaluate_qc(roll_up(sequenced_facts(catalog), LIBRARY_KEY, measures))
        .where("totalbases is not null")
        .select(
            *LIBRARY_KEY,
            canonical_read_mode("read_mode").alias("read_mode"),
            (F.col("qc_result") == FAILED).alias("has_failed"),
        )
    )
    species = get_service_descriptors(catalog.analysis_groups).select(
        "analysis_group_idx", normalize_category("species").alias("species")
    )
    examples = skew_join(labels, library_features(catalog.libraries), "library_idx")
    return skew_join(examples, species, "analysis_group_idx", "left")


def train(training_data: DataFrame) -> PipelineModel:
    """Fit a regularised logistic regression of ``has_failed`` on ``FEATURES``, given :func:`build_examples` rows."""
    # Standardisation would weaken the penalty on rare categories, which need it most.
    estimator = LogisticRegression(
        regParam=0.01, standardization=False, maxIter=30, tol=1e-4
    )
    return fit(
        training_data.withColumn("label", F.col("has_failed").cast("double")),
        FEATURES,
        estimator,
        prior=[0.0, 1.0],
    )


def score(model: PipelineModel, libraries: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted failure probability, to a DataFrame with the ``FEATURES`` columns."""
    return model.transform(libraries).select(
        *libraries.columns, vector_to_array("probability")[1].alias("risk")
    )

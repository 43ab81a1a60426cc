"""Clustering of lanes by quality profile, such as low read 2 quality or a high rate of uncalled bases."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from lanewise.distributed.materialize import checkpoint
from lanewise.operators.lanes import LANE_KEY

LANE_FEATURES = ("q30_r1", "q30_r2", "n_share")


def cluster_lanes(
    lane_summary: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each lane a 1-based cluster number using k-means on its standardised ``LANE_FEATURES``.

    Lanes with a feature that is null or outside [0, 1] are excluded.
    """
    is_valid = " and ".join(f"{feature} between 0 and 1" for feature in LANE_FEATURES)
    lanes = checkpoint(lane_summary.where(is_valid).select(*LANE_KEY, *LANE_FEATURES))
    # Spark's k-means fails with fewer than two distinct points.
    if not lanes.selectExpr(
        " or ".join(f"min({feature}) < max({feature})" for feature in LANE_FEATURES)
    ).first()[0]:
        return lanes.selectExpr(*LANE_KEY, "1 as cluster_no")
    stages = [
        VectorAssembler(inputCols=list(LANE_FEATURES), outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        KMeans(k=n_clusters, seed=seed, maxIter=100),
    ]
    return (
        Pipeline(stages=stages)
        .fit(lanes)
        .transform(lanes)
        .selectExpr(*LANE_KEY, "prediction + 1 as cluster_no")
    )

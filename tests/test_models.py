"""Evaluate the models on held-out data."""

import numpy as np

from lanewise import Catalog
from lanewise.models import qc_failure, run_yield
from lanewise.models.lane_clusters import LANE_FEATURES, cluster_lanes
from lanewise.models.store import load_model
from lanewise.queries import predictions, sql
from tests.building import LabBuilder, create_df, collect_sorted_rows
from tests.comparing import assert_matches_sql, connect

LANE_SCHEMA = (
    "run_group_idx bigint, lane int, q30_r1 double, q30_r2 double, n_share double"
)


def test_qc_failure_model_meets_minimum_auc(spark, data_dir):
    holdout_pdf = (
        predictions.qc_failure_model(spark, f"{data_dir}/sf0.01")
        .where("is_test")
        .toPandas()
    )
    failed_risks, passed_risks = (
        holdout_pdf.risk[holdout_pdf.has_failed == label].to_numpy()
        for label in (True, False)
    )
    assert len(holdout_pdf) >= 400
    assert (1 + np.sign(failed_risks[:, None] - passed_risks).mean()) / 2 >= 0.7


def test_every_library_with_qc_outcome_has_risk_score(spark, lab_folder):
    scored_df = predictions.qc_failure_model(spark, lab_folder)
    assert_matches_sql(
        scored_df.where("risk between 0 and 1").drop("risk"),
        sql.build_statement("qc_outcomes"),
        lab_folder,
    )


def test_holdout_labels_do_not_leak_into_saved_model(spark, tmp_path):
    lab = LabBuilder()
    for i in range(30):
        lab.result(
            lab.run(1, lab.library(1, "never due", kit=f"kit{i % 2}")),
            counts=(90, 90, 95, 95 * (i % 2)),
        )
    lab.job(1)
    folder = lab.write(tmp_path / "tables")
    assert {
        row.risk
        for row in predictions.qc_failure_model(
            spark, folder, f"{tmp_path}/model"
        ).collect()
    } == {0.5}

    examples_df = qc_failure.build_examples(Catalog.read(spark, folder))
    assert (
        qc_failure.score(load_model(spark, f"{tmp_path}/model"), examples_df).count()
        == 30
    )
    assert all(
        (row.risk > 0.5) == row.has_failed
        for row in qc_failure.score(
            qc_failure.train(examples_df), examples_df
        ).collect()
    )


def test_yield_model_outperforms_planned_output_baseline(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    baseline_df = run_yield.examples(Catalog.read(spark, folder)).selectExpr(
        "seq_idx", "double(planned_output) as planned"
    )
    holdout_pdf = (
        predictions.run_yield_model(spark, folder)
        .where("is_test")
        .join(baseline_df, "seq_idx")
        .toPandas()
    )
    model_error, baseline_error = (
        (estimate / holdout_pdf.real_gb - 1).abs().median()
        for estimate in (holdout_pdf.predicted_gb, holdout_pdf.planned)
    )
    assert len(holdout_pdf) >= 800
    assert model_error <= 0.8 * baseline_error


def test_every_usable_result_has_yield_prediction(spark, lab_folder):
    scored_df = predictions.run_yield_model(spark, lab_folder)
    valid_df = scored_df.where("predicted_gb between 0 and 1e300").drop("predicted_gb")
    assert_matches_sql(valid_df, sql.build_statement("real_yields"), lab_folder)


def test_lane_clustering_converges_with_low_inertia(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    summary_pdf = connect(folder).sql(sql.build_statement("lane_qc_summary")).df()
    summary_pdf = summary_pdf[
        summary_pdf[list(LANE_FEATURES)]
        .apply(lambda feature: feature.between(0, 1))
        .all(axis=1)
    ]
    lanes_pdf = (
        predictions.lane_quality_clusters(spark, folder)
        .toPandas()
        .merge(summary_pdf, how="outer")
    )
    assert len(lanes_pdf) == len(summary_pdf) and set(lanes_pdf.cluster_no) == {
        1,
        2,
        3,
        4,
    }

    scaled_features = lanes_pdf[list(LANE_FEATURES)].apply(
        lambda feature: (feature - feature.mean()) / feature.std()
    )
    centroids = scaled_features.groupby(lanes_pdf.cluster_no).mean().to_numpy()
    sq_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(lanes_pdf)), lanes_pdf.cluster_no - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.6 * (scaled_features.to_numpy() ** 2).sum()


def test_identical_lanes_share_cluster_and_invalid_lanes_are_excluded(spark):
    lanes = [
        (1, 1, 0.9, 0.8, 0.0),
        (1, 2, 0.9, 0.8, 0.0),
        (2, 1, 0.5, 0.8, 0.0),
        (3, 1, 1.1, 0.8, 0.0),
        (4, 1, 0.9, None, 0.0),
    ]
    first_cluster, duplicate_cluster, other_cluster = (
        row[2]
        for row in collect_sorted_rows(
            cluster_lanes(create_df(spark, LANE_SCHEMA, lanes))
        )
    )
    assert first_cluster == duplicate_cluster != other_cluster
    assert collect_sorted_rows(
        cluster_lanes(create_df(spark, LANE_SCHEMA, lanes[:1]))
    ) == [(1, 1, 1)]

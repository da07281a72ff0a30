"""Tests for monthly maintenance of the final model, replayed from the persisted models."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from segmentry.operators.features import FEATURES
from segmentry.operators.succession import adjusted_rand_index_from_counts
from segmentry.plans.maintenance import maintain_segments
from segmentry.plans.preparation import feature_snapshots
from tests.brute_force import adjusted_rand_index, assert_kmeans_near_optimal
from tests.comparing import index_by_customer, read_output_table


def scale_and_assign_labels(
    model: pd.DataFrame, features: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    feature_ranges = (model.maximum - model.minimum).replace(0, 1)
    vectors = (
        (features[model.index] - model.minimum) / feature_ranges * model.weight
    ).to_numpy()
    return vectors, np.linalg.norm(
        vectors[:, :, None] - np.stack(model.centres), axis=1
    ).argmin(axis=1)


def test_model_is_replaced_below_ari_threshold_and_segment_ids_are_stable(
    spark, small_dir, tmp_path
):
    threshold = 0.7
    report = (
        maintain_segments(spark, small_dir, str(tmp_path), threshold=threshold)
        .toPandas()
        .sort_values("segment")
    )
    snapshots = index_by_customer(
        feature_snapshots(spark, small_dir, months=range(13))
    ).dropna()
    models = (
        read_output_table(tmp_path, "fresh_models")
        .set_index("feature")
        .groupby("months")
    )
    assignments = (
        index_by_customer(read_output_table(tmp_path, "monthly_assignments"))
        .groupby("months")
        .segment
    )
    serving_month, serving_history = 0, []
    for months, features in snapshots.groupby("months"):
        model = models.get_group(months)
        report_rows = report[report.months == months]
        np.testing.assert_allclose(
            model[["minimum", "maximum"]].T,
            features[list(FEATURES)].agg(["min", "max"]),
        )
        vectors, retrained_labels = scale_and_assign_labels(model, features)
        assert_kmeans_near_optimal(vectors, retrained_labels, 5)
        _, labels = scale_and_assign_labels(models.get_group(serving_month), features)
        ari = adjusted_rand_index(labels, retrained_labels)
        if ari < threshold:
            max_overlap = max(
                (np.array(permutation)[retrained_labels] == labels).sum()
                for permutation in itertools.permutations(range(5))
            )
            assert (retrained_labels == labels).sum() == max_overlap
            serving_month, labels = months, retrained_labels
        serving_history.append(serving_month)
        assert assignments.get_group(months).tolist() == labels.tolist()
        assert (
            report_rows.n_customers.tolist()
            == np.bincount(labels, minlength=5).tolist()
        )
        assert np.array_equal(
            np.stack(report_rows.centre).T,
            np.stack(models.get_group(serving_month).centres),
        )
        np.testing.assert_allclose(
            report_rows[["model_months", "ari", "n_points"]],
            [[serving_month, ari, len(labels)]] * 5,
        )
    assert len(serving_history) == 13 and 1 < len(set(serving_history)) < 13
    assert (
        read_output_table(tmp_path, "serving_models")
        .sort_values("months")
        .model_months.tolist()
        == serving_history
    )
    final_model = read_output_table(tmp_path, "segment_model")
    assert np.array_equal(
        np.stack(final_model.centres), np.stack(models.get_group(serving_month).centres)
    )


@pytest.mark.parametrize(
    "n_points, n_labels", [(0, 1), (1, 1), (9, 1), (200, 2), (200, 5)]
)
def test_adjusted_rand_index_from_counts_matches_brute_force(n_points, n_labels):
    labels_a, labels_b = np.random.default_rng(0).integers(0, n_labels, (2, n_points))
    assert adjusted_rand_index_from_counts(
        Counter(zip(labels_a, labels_b))
    ) == pytest.approx(adjusted_rand_index(labels_a, labels_b))

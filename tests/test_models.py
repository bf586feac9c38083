"""Classifier tests on small datasets with known results."""

import numpy as np
import pytest
from furrow.operators.accuracy import (
    METRIC_COLUMNS,
    with_accuracy_metrics,
    with_best_flag,
)
from tests.comparison import create_df, collect_sorted_tuples

SCHEMA = (
    "id int, region string, target int, ndwi double, ndvi double, b2 double, evi double"
)


def generate_two_blobs(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    targets = np.arange(n_rows) % 2
    return (
        rng.normal(0, 0.1, (n_rows, 4)) + np.outer(targets, [0.2, 0.5, 0, 0.1]),
        targets,
    )


def build_rows(features, targets, region="r"):
    return [
        (i, region, int(targets[i]), *vector)
        for i, vector in enumerate(features.tolist())
    ]


def generate_edge_case_datasets():
    features, targets = generate_two_blobs(61)
    constant = features.copy()
    collinear = features.copy()
    with_outlier = features.copy()
    constant[:, 2] = 0.1
    collinear[:, 3] = 2 * features[:, 0] - features[:, 1]
    with_outlier[7, 3] = 3e5
    datasets = {
        "plain": features,
        "constant": constant,
        "dependent": collinear,
        "wild": with_outlier,
        "three": features[:3],
    }
    return {name: (values, targets[: len(values)]) for name, values in datasets.items()}


def test_accuracy_metrics_for_known_confusion_matrices(spark):
    large_count = 10**12
    counts = [
        (20, 5, 10, 15),
        (7, 0, 0, 0),
        (0, 0, 0, 0),
        (large_count, 0, 0, large_count),
    ]
    matrices = create_df(spark, counts, "n00 long, n01 long, n10 long, n11 long")
    assert with_accuracy_metrics(matrices).select(*METRIC_COLUMNS).collect() == [
        pytest.approx((0.7, 0.4, 0.8, 0.6, 2 / 3, 0.75)),
        (1.0, None, 1.0, None, 1.0, None),
        (None,) * 6,
        (1.0,) * 6,
    ]


def test_best_flag_marks_highest_positive_accuracy_and_breaks_ties_by_order(spark):
    rows = [
        ("tie", "a", 0.9),
        ("tie", "b", 0.9),
        ("tie", "c", None),
        ("zero", "a", 0.0),
        ("zero", "b", None),
    ]
    ranked = with_best_flag(
        create_df(spark, rows, "region string, name string, accuracy double"),
        "region",
        "name",
        "cba",
    )
    assert [row[-1] for row in collect_sorted_tuples(ranked)] == [
        False,
        True,
        False,
        False,
        False,
    ]

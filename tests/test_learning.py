"""Tests comparing the estimators with brute-force NumPy implementations and MLlib."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from assayer.operators import evaluation
from assayer.sources.scratch import literal_table, materialize
from assayer.spec import Feature, FeatureSpec
from tests.support import collect_sorted_rows

SPEC = FeatureSpec("id", tuple(map(Feature, "abcd")), "actual")

# Unpickles tasks as a worker would. Broadcast lookup is stubbed because only a real worker has the broadcasts.
LOAD_TASKS_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast
broadcast._from_id = int
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
assert "assayer" not in sys.modules
"""


def make_regression_data(num_rows: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.normal(size=(num_rows, 4)), columns=list("abcd"))
    signal = 2 * pdf.a + np.sin(3 * pdf.b) + (pdf.c > 0) * pdf.a
    return pdf.assign(
        id=range(num_rows),
        actual=signal + rng.normal(0, 0.3, num_rows),
        d=pdf.d * 1e3 + 1e6,
    )


@pytest.fixture(scope="module")
def train(spark):
    return materialize(spark.createDataFrame(make_regression_data(1500, seed=1)))


@pytest.fixture(scope="module")
def test(spark):
    return materialize(spark.createDataFrame(make_regression_data(600, seed=2)))


def collect_predictions(model, df) -> list[float | None]:
    return [
        value
        for _, value in collect_sorted_rows(model.transform(df), "id", "predicted")
    ]


def r2(model, df) -> float:
    return evaluation.metrics(model.transform(df)).first()["r2_score"]


def exhaustive_fit(bins, labels, weights, depth: int) -> np.ndarray:
    """Return the training-set predictions of a greedy regression tree fitted by exhaustive split search."""

    def compute_weighted_sse(mask):
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    predictions = np.full(len(labels), np.average(labels, weights=weights))
    splits = [
        column <= threshold for column in bins.T for threshold in np.unique(column)[:-1]
    ]
    if depth and splits:
        left_mask = min(
            splits,
            key=lambda mask: compute_weighted_sse(mask) + compute_weighted_sse(~mask),
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = exhaustive_fit(
                bins[mask], labels[mask], weights[mask], depth - 1
            )
    return predictions


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(5, 4), (10, 11), (15, 14)], (1, 1, 1, 0.94, True)),
        ([(5, 5), (5, 5)], (0, 0, 0, 1, True)),
        ([(5, 5), (5, 7)], (2, 2**0.5, 1, 0, False)),
        ([(5, 7)], (4, 2, 2, None, False)),
    ],
)
def test_metrics_of_known_predictions(spark, pairs, expected):
    metrics_df = evaluation.with_lift(
        evaluation.metrics(literal_table(spark, pairs, "actual int, predicted double"))
    )
    assert collect_sorted_rows(metrics_df, *evaluation.METRICS, "beats_baseline") == [
        pytest.approx(expected)
    ]

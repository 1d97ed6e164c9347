"""Tests for the model evaluation metrics."""

import pytest

from stancetide.operators.evaluation import (
    classification_report,
    confusion_matrix,
    compute_corrected_shares,
)
from stancetide.stances import STANCES
from tests.comparing import collect_sorted_rows

# Reference confusion matrix (rows: true labels, columns: predictions) and its expected metrics.
CONFUSION_MATRIX = [[622, 90, 139], [76, 622, 182], [87, 140, 674]]
EXPECTED_REPORT = {
    "neutral": (0.792357, 0.730905, 0.760391, 851),
    "for": (0.730047, 0.706818, 0.718245, 880),
    "against": (0.677387, 0.748058, 0.710970, 901),
    "accuracy": (None, None, 0.728723, 2632),
    "macro avg": (0.733264, 0.728594, 0.729869, 2632),
    "weighted avg": (0.732167, 0.728723, 0.729382, 2632),
}


def make_predictions_df(spark, matrix):
    rows = [
        (truth, prediction)
        for truth, counts in zip(STANCES, matrix)
        for prediction, count in zip(STANCES, counts)
        for _ in range(count)
    ]
    return spark.createDataFrame(rows, "truth string, prediction string")


def collect_rows_by_name(df) -> dict[str, tuple]:
    return {row[0]: row[1:] for row in collect_sorted_rows(df)}


def test_confusion_matrix_and_report_match_reference_values(spark):
    predictions_df = make_predictions_df(spark, CONFUSION_MATRIX)
    assert collect_rows_by_name(confusion_matrix(predictions_df)) == dict(
        zip(STANCES, map(tuple, CONFUSION_MATRIX))
    )
    assert collect_rows_by_name(classification_report(predictions_df)) == {
        name: pytest.approx(metrics, abs=1e-6)
        for name, metrics in EXPECTED_REPORT.items()
    }


def test_label_without_examples_or_predictions_scores_zero(spark):
    report = collect_rows_by_name(
        classification_report(make_predictions_df(spark, [[2, 0, 0], [2, 0, 0]]))
    )
    assert report["for"] == (0, 0, 0, 2)
    assert report["against"] == (0, 0, 0, 0)
    assert report["macro avg"] == pytest.approx((1 / 6, 1 / 3, 2 / 9, 4))


def test_share_correction_keeps_count_of_never_predicted_label(spark):
    hourly_df = spark.createDataFrame(
        [
            ("Harbour", "neutral", 8),
            ("Harbour", "against", 2),
            ("Mill", "unlabelled", 5),
        ],
        "subreddit string, label string, comments_count bigint",
    )
    assert collect_sorted_rows(
        compute_corrected_shares(
            hourly_df, make_predictions_df(spark, [[3, 0, 0], [1, 0, 0]])
        )
    ) == [
        ("Harbour", "against", 2, 2.0, 0.2),
        ("Harbour", "for", 0, 2.0, 0.2),
        ("Harbour", "neutral", 8, 6.0, 0.6),
    ]

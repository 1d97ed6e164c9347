"""Stance model training and selection. The test split is held out for evaluation only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stancetide.functions.columns import nested_literal
from stancetide.models.scorer import Scorer
from stancetide.models.trained import (
    TrainingConfig,
    TrainedScorer,
    predict_out_of_fold,
    train,
)
from stancetide.operators.evaluation import classification_report, predict
from stancetide.operators.labelling import score_columns
from stancetide.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, build_schema
from stancetide.sources.folders import Folder

TRAIN = "train"
TEST = "test"

PARAM_GRID = (
    TrainingConfig(strength=15.0, comment_weight=1),
    TrainingConfig(strength=4.0, comment_weight=4),
    TrainingConfig(strength=15.0, comment_weight=4),
    TrainingConfig(strength=40.0, comment_weight=8),
)

TUNING_RESULT_SCHEMA = build_schema(
    candidate=INT,
    settings=STRING,
    cv_macro_f1=DOUBLE,
    chosen=BOOLEAN,
    test_accuracy=DOUBLE,
    train_rows=BIGINT,
    test_rows=BIGINT,
)


def split(examples: DataFrame, split_name: str) -> DataFrame:
    """Filter the examples to the given split."""
    return examples.filter(F.col("split_name") == split_name)


def train_and_save(
    examples: DataFrame, model_dir: Folder, config: TrainingConfig = TrainingConfig()
) -> TrainedScorer:
    """Fit a model on the training split of validated examples, save it and return it reloaded."""
    train(split(examples, TRAIN), config).save(model_dir)
    return TrainedScorer.load(model_dir)


def predict_test_split(
    examples: DataFrame, scorer: Scorer, score_name: str = "p"
) -> DataFrame:
    """Return true labels, predictions and label scores for the test split of validated examples."""
    return predict(split(examples, TEST), scorer).select(
        "example_id", "truth", "prediction", *score_columns(score_name, scorer.labels)
    )


def cross_validate(
    examples: DataFrame, candidates: Sequence[TrainingConfig], folds: int
) -> list[float]:
    """Return the mean macro F1 of each candidate config, using the same folds for all of them."""
    predictions = predict_out_of_fold(examples, candidates, folds)
    mean_scores = (
        classification_report(predictions, per=["candidate", "fold"])
        .filter(F.col("name") == "macro avg")
        .groupBy("candidate")
        .agg(F.sum("f1") / folds)
    )
    return [score for _, score in sorted(mean_scores.collect())]


def tune(
    examples: DataFrame,
    model_dir: Folder,
    candidates: Sequence[TrainingConfig] = PARAM_GRID,
    folds: int = 3,
) -> DataFrame:
    """Select the best config by cross-validation, then train, save and evaluate its model.

    Returns one row per candidate config.
    """
    scores = cross_validate(split(examples, TRAIN), candidates, folds)
    best_index = scores.index(max(scores))
    scorer = train_and_save(examples, model_dir, candidates[best_index])
    report = classification_report(predict_test_split(examples, scorer))
    accuracy_row = report.filter(F.col("name") == "accuracy").first()
    train_count = split(examples, TRAIN).count()
    rows = [
        {
            "candidate": index + 1,
            "settings": str(config),
            "cv_macro_f1": scores[index],
            "chosen": index == best_index,
            "test_accuracy": accuracy_row.f1 if index == best_index else None,
            "train_rows": train_count,
            "test_rows": accuracy_row.support,
        }
        for index, config in enumerate(candidates)
    ]
    return examples.sparkSession.tvf.inline(
        nested_literal(rows, ArrayType(TUNING_RESULT_SCHEMA))
    )

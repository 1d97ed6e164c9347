"""Stance models trained on labelled examples with MLlib."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Self

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancetide.functions.columns import evaluate_once, name_at
from stancetide.functions.prompts import COMMENT_HEADING
from stancetide.functions.text import TOKEN_PATTERN
from stancetide.models.cards import read_model_card, write_model_card
from stancetide.models.scorer import Scorer
from stancetide.session import run_concurrently
from stancetide.sources.folders import Folder
from stancetide.sources.scratch import cached, checkpoint
from stancetide.stances import STANCES

MODEL_KIND = "mllib"

NAIVE_BAYES = "naive_bayes"
LOGISTIC = "logistic"

_CONTEXT_PREFIX = "context:"
_WORD_COLUMNS = ("comment_words", "context_words")


@dataclass(frozen=True)
class TrainingConfig:
    """Model type and hyperparameters for training.

    `strength` is the additive smoothing of naive Bayes, or the L2 penalty of logistic regression.
    Comment words are weighted `comment_weight` times as much as context words. No terms are
    dropped: they are hashed into `features` buckets, which bounds model size without a vocabulary.
    """

    kind: str = NAIVE_BAYES
    strength: float = 40.0
    comment_weight: int = 8
    features: int = 1 << 17

    def __post_init__(self):
        if self.kind not in (NAIVE_BAYES, LOGISTIC):
            raise ValueError(f"unknown kind of model {self.kind!r}")

    def __str__(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in asdict(self).items())


@dataclass(frozen=True)
class TrainedScorer(Scorer):
    """A fitted pipeline that maps model input text to a probability for each label.

    `learned_labels` are the labels present in the training data, in the pipeline's class order.
    """

    pipeline: PipelineModel
    labels: Sequence[str]
    learned_labels: Sequence[str]
    settings: TrainingConfig

    def with_scores(self, df: DataFrame, text: Column) -> DataFrame:
        """Add a `scores` array column (null for null text) to a batch or streaming DataFrame."""
        passthrough_columns = [name for name in df.columns if name != "scores"]
        input_df = df.select(
            F.struct(*passthrough_columns).alias("row"),
            evaluate_once(text).alias("text"),
        )
        probabilities = {
            name: F.col("learned")[index]
            for index, name in enumerate(self.learned_labels)
        }
        label_scores = [probabilities.get(label, F.lit(0.0)) for label in self.labels]
        return (
            self.pipeline.transform(input_df)
            .withColumn("learned", evaluate_once(vector_to_array("probability")))
            .select(
                "row.*",
                F.when(F.col("text").isNotNull(), F.array(*label_scores)).alias(
                    "scores"
                ),
            )
        )

    def save(self, folder: Folder) -> None:
        """Save the preprocessing stages, model weights, label order and training config."""
        self.pipeline.save((folder / "pipeline").path)
        write_model_card(
            folder,
            MODEL_KIND,
            labels=list(self.labels),
            learned_labels=list(self.learned_labels),
            settings=asdict(self.settings),
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a model written by `save`."""
        card = read_model_card(folder)
        pipeline = PipelineModel.load((folder / "pipeline").path)
        return cls(
            pipeline,
            card["labels"],
            card["learned_labels"],
            TrainingConfig(**card["settings"]),
        )


def train(
    examples: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    labels: Sequence[str] = STANCES,
) -> TrainedScorer:
    """Train a classifier to predict `truth`, which must be one of `labels`, from `text`."""
    extractor = _build_word_extractor()
    with cached(
        extractor.transform(examples).select("truth", *_WORD_COLUMNS)
    ) as words_df:
        word_counts = _count_words_by_class(words_df, labels)
        classifier = _fit_classifier(words_df, word_counts, config)
    pipeline = PipelineModel([extractor, *classifier.stages])
    return TrainedScorer(pipeline, tuple(labels), list(word_counts), config)


def predict_out_of_fold(
    examples: DataFrame,
    candidates: Sequence[TrainingConfig],
    num_folds: int,
    labels: Sequence[str] = STANCES,
) -> DataFrame:
    """Return the out-of-fold `prediction` for each example and zero-based `candidate` index.

    Folds are assigned by text hash, so duplicate texts cannot leak between the training and test
    sets. The texts are tokenized once for all candidates.
    """
    folds_df = examples.withColumn(
        "fold", F.pmod(F.xxhash64(F.lower("text")), F.lit(num_folds))
    )
    words_df = (
        _build_word_extractor()
        .transform(folds_df)
        .select("fold", "truth", *_WORD_COLUMNS)
    )

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        word_counts = _count_words_by_class(words_df.filter(~is_held_out), labels)
        prediction = name_at(F.col("prediction").cast("int"), list(word_counts)).alias(
            "prediction"
        )
        predictions = [
            _fit_classifier(words_df.filter(~is_held_out), word_counts, config)
            .transform(words_df.filter(is_held_out))
            .select(F.lit(index).alias("candidate"), "fold", "truth", prediction)
            for index, config in enumerate(candidates)
        ]
        return checkpoint(reduce(DataFrame.union, predictions))

    with cached(words_df):
        fold_jobs = [partial(predict_fold, fold) for fold in range(num_folds)]
        return reduce(
            DataFrame.union, run_concurrently(examples.sparkSession, fold_jobs)
        )


def _build_word_extractor() -> SQLTransformer:
    """Build a stage that extracts distinct comment words and prefixed context words from `text`."""

    def distinct_words_sql(text_expr: str) -> str:
        return f"array_distinct(regexp_extract_all({text_expr}, r'{TOKEN_PATTERN}', 0))"

    context_expr = "left(lowered, length(lowered) - length(comment))"
    return SQLTransformer(statement=f"""
        SELECT * EXCEPT (lowered, comment), {distinct_words_sql("comment")} AS comment_words,
            transform({distinct_words_sql(context_expr)}, word -> concat('{_CONTEXT_PREFIX}', word)) AS context_words
        FROM (
            SELECT *, lower(coalesce(text, '')) AS lowered,
                substring_index(lowered, '{COMMENT_HEADING}', -1) AS comment
            FROM __THIS__
        )""")


def _count_words_by_class(
    words_df: DataFrame, labels: Sequence[str]
) -> dict[str, list[int]]:
    """Count the comment words and context words for each label that has examples."""
    count_aggs = (F.sum(F.size(name)) for name in _WORD_COLUMNS)
    totals_df = (
        words_df.filter(F.col("truth").isin(*labels)).groupBy("truth").agg(*count_aggs)
    )
    counts_by_label = {label: counts for label, *counts in totals_df.collect()}
    if not counts_by_label:
        raise ValueError("there are no examples to learn from")
    return {
        label: counts_by_label[label] for label in labels if label in counts_by_label
    }


def _fit_classifier(
    words_df: DataFrame, word_counts: dict[str, list[int]], config: TrainingConfig
) -> PipelineModel:
    """Fit the classifier with class weights that balance the total term count per class.

    Without these weights, smoothing would favour the class with the most words.
    """
    term_counts = [
        1 + config.comment_weight * comment_count + context_count
        for comment_count, context_count in word_counts.values()
    ]
    class_weights = F.lit(
        [sum(term_counts) / len(term_counts) / count for count in term_counts]
    )
    terms_expr = f"flatten(array_repeat(comment_words, {config.comment_weight})) || context_words"
    stages = [
        SQLTransformer(statement=f"SELECT *, {terms_expr} AS terms FROM __THIS__"),
        HashingTF(numFeatures=config.features, inputCol="terms", outputCol="features"),
        _build_estimator(config),
    ]
    class_index = (
        F.array_position(F.lit(list(word_counts)), F.col("truth")).cast("int") - 1
    )
    training_df = words_df.withColumns(
        {"class": class_index * 1.0, "weight": class_weights[class_index]}
    )
    return Pipeline(stages=stages).fit(training_df)


def _build_estimator(config: TrainingConfig) -> Estimator:
    if config.kind == NAIVE_BAYES:
        return NaiveBayes(
            labelCol="class", weightCol="weight", smoothing=config.strength
        )
    return LogisticRegression(
        labelCol="class",
        weightCol="weight",
        family="multinomial",
        regParam=config.strength,
        standardization=False,
        maxIter=30,
    )

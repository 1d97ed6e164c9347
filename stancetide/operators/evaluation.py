"""Evaluate a stance model against hand-labelled examples."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancetide.functions.columns import name_at, ratio_or_zero, sum_where
from stancetide.functions.prompts import request_text
from stancetide.models.scorer import Scorer
from stancetide.operators.labelling import classify
from stancetide.stances import STANCES


def filter_valid_examples(
    examples: DataFrame, labels: Sequence[str] = STANCES
) -> DataFrame:
    """Return the examples with a non-null comment and a valid label, as `text` and `truth`."""
    valid_df = examples.filter(
        F.col("comment").isNotNull() & F.col("label").isin(list(labels))
    )
    return valid_df.select(
        "example_id",
        "split_name",
        request_text().alias("text"),
        F.col("label").alias("truth"),
    )


def predict(examples: DataFrame, scorer: Scorer) -> DataFrame:
    """Add the scorer's `scores` and `prediction` for each row's `text`."""
    return classify(examples, F.col("text"), scorer).withColumnRenamed(
        "label", "prediction"
    )


def confusion_matrix(
    predictions: DataFrame, labels: Sequence[str] = STANCES
) -> DataFrame:
    """Return one row per true label and one column per predicted label, including zero counts."""
    rows = [
        F.struct(
            F.lit(true_label).alias("truth"),
            *(cell.alias(f"predicted_{label}") for label, cell in zip(labels, cells)),
        )
        for true_label, cells in zip(labels, _get_cell_columns(labels))
    ]
    return _count_confusion_cells(predictions, labels).select(F.inline(F.array(*rows)))


def classification_report(
    predictions: DataFrame, labels: Sequence[str] = STANCES, per: Sequence[str] = ()
) -> DataFrame:
    """Compute per-label precision, recall, F1 and support, plus accuracy and macro/weighted means.

    A metric with a zero denominator is 0. Accuracy is reported in the `f1` column. If `per` is
    given, one report is produced for each combination of values in those columns.
    """
    cells = _get_cell_columns(labels)
    true_positives = [row[index] for index, row in enumerate(cells)]
    support = [sum(row) for row in cells]
    predicted_counts = [sum(column) for column in zip(*cells)]
    label_metrics = [
        F.struct(
            F.lit(label).alias("name"),
            ratio_or_zero(tp, predicted_count).alias("precision"),
            ratio_or_zero(tp, actual_count).alias("recall"),
            ratio_or_zero(2 * tp, predicted_count + actual_count).alias("f1"),
            actual_count.alias("support"),
        )
        for label, tp, predicted_count, actual_count in zip(
            labels, true_positives, predicted_counts, support
        )
    ]
    metrics_df = _count_confusion_cells(predictions, labels, per).select(
        *per,
        F.array(*label_metrics).alias("classes"),
        sum(true_positives).alias("correct"),
        sum(support).alias("total"),
    )
    total = F.col("total")

    def build_summary_row(name: str, metric_fn: Callable[[str], Column]) -> Column:
        metrics = (
            metric_fn(metric).alias(metric) for metric in ("precision", "recall", "f1")
        )
        return F.struct(F.lit(name).alias("name"), *metrics, total.alias("support"))

    def sum_over_classes(term_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate("classes", F.lit(0.0), lambda acc, row: acc + term_fn(row))

    def accuracy(metric: str) -> Column:
        return ratio_or_zero(F.col("correct"), total) if metric == "f1" else F.lit(None)

    def macro_avg(metric: str) -> Column:
        return sum_over_classes(lambda row: row[metric]) / len(labels)

    def weighted_avg(metric: str) -> Column:
        return ratio_or_zero(
            sum_over_classes(lambda row: row[metric] * row["support"]), total
        )

    summary_rows = F.array(
        build_summary_row("accuracy", accuracy),
        build_summary_row("macro avg", macro_avg),
        build_summary_row("weighted avg", weighted_avg),
    )
    return metrics_df.select(*per, F.inline(F.concat("classes", summary_rows)))


def compute_corrected_shares(
    hourly: DataFrame, predictions: DataFrame, labels: Sequence[str] = STANCES
) -> DataFrame:
    """Adjust each community's stance counts for the scorer's measured misclassification rates.

    Each predicted label's count is redistributed by P(true label | predicted label), estimated
    from `predictions`. A label that was never predicted there is assumed to be correct.
    """
    cells = _get_cell_columns(labels)
    predicted_counts = [sum(column) for column in zip(*cells)]
    rates = [
        F.array(
            *(
                F.coalesce(
                    F.try_divide(cell, predicted_counts[pred_idx]),
                    F.lit(float(pred_idx == true_idx)),
                )
                for pred_idx, cell in enumerate(row)
            )
        )
        for true_idx, row in enumerate(cells)
    ]
    counts = [sum_where(F.col("label") == label, "comments_count") for label in labels]
    corrected_count = sum(
        F.col("counts")[pred_idx] * F.col("rate")[pred_idx]
        for pred_idx in range(len(labels))
    )
    return (
        hourly.groupBy("subreddit")
        .agg(F.array(*counts).alias("counts"), sum(counts).alias("total"))
        .filter(F.col("total") > 0)
        .withColumn(
            "rates",
            _count_confusion_cells(predictions, labels)
            .select(F.array(*rates))
            .scalar(),
        )
        .select("*", F.posexplode("rates").alias("class_id", "rate"))
        .select(
            "subreddit",
            name_at("class_id", labels).alias("label"),
            F.get("counts", "class_id").alias("comments"),
            corrected_count.alias("corrected_comments"),
            (corrected_count / F.col("total")).alias("corrected_share"),
        )
    )


def _count_confusion_cells(
    predictions: DataFrame, labels: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix as one row per group.

    Without `per`, a row is returned even if there are no predictions.
    """
    true_conditions = [F.col("truth") == label for label in labels]
    predicted_conditions = [F.col("prediction") == label for label in labels]
    return predictions.groupBy(*per).agg(
        *(
            F.count_if(is_true & is_predicted).alias(_cell_column_name(row, column))
            for row, is_true in enumerate(true_conditions)
            for column, is_predicted in enumerate(predicted_conditions)
        )
    )


def _get_cell_columns(labels: Sequence[str]) -> list[list[Column]]:
    """Return the columns of `_count_confusion_cells`, indexed by true then predicted class."""
    class_ids = range(len(labels))
    return [
        [F.col(_cell_column_name(row, column)) for column in class_ids]
        for row in class_ids
    ]


def _cell_column_name(row: int, column: int) -> str:
    return f"cell_{row}_{column}"

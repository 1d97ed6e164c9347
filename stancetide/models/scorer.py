"""The common stance model interface used by the labelling jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from stancetide.functions.columns import evaluate_once


class Scorer(ABC):
    """A model that assigns a text one score per label, in the order of `labels`."""

    labels: Sequence[str]

    @abstractmethod
    def with_scores(self, df: DataFrame, text: Column) -> DataFrame:
        """Add a `scores` array column (null for null text) to a batch or streaming DataFrame."""


@dataclass(frozen=True)
class RenamedScorer(Scorer):
    """Wraps a scorer and renames its class labels."""

    scorer: Scorer
    labels: Sequence[str]

    def __post_init__(self):
        if len(self.labels) != len(self.scorer.labels):
            raise ValueError(
                f"give one name for each of the {len(self.scorer.labels)} classes"
            )

    def with_scores(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the `scores` column by delegating to the wrapped scorer."""
        return self.scorer.with_scores(df, text)


class ColumnScorer(Scorer):
    """A scorer implemented as a single column expression."""

    # Whether a text's scores equal the sum of the scores of its whitespace-separated parts.
    additive = False

    @abstractmethod
    def scores(self, text: Column) -> Column:
        """Return one score per label, or null if the text is null."""

    def with_scores(self, df: DataFrame, text: Column) -> DataFrame:
        """Add a `scores` array column (null for null text) to a batch or streaming DataFrame."""
        return df.withColumn("scores", evaluate_once(self.scores(text)))


def get_weight_columns(labels: Sequence[str]) -> list[str]:
    """Return the names of a saved model's weight columns for the given labels."""
    return [f"{label}_weight" for label in labels]

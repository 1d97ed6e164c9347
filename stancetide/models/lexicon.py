"""Lexicon-based scorer that runs entirely in the JVM and needs no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancetide.functions.columns import nested_literal, sum_vectors
from stancetide.functions.text import tokenize
from stancetide.models.scorer import ColumnScorer, get_weight_columns
from stancetide.sources.tables import collect_parameter_rows
from stancetide.stances import STANCES


class LexiconScorer(ColumnScorer):
    """Scores a text by summing the weights of its tokens, counting every occurrence.

    `lexicon` has a unique `token` column and one integer `<label>_weight` column per label.
    """

    additive = True

    def __init__(self, lexicon: DataFrame, labels: Sequence[str] = STANCES):
        self.labels = tuple(labels)
        entries = collect_parameter_rows(
            lexicon.select("token", F.hash("token"), *get_weight_columns(labels))
        )
        # Spark map lookups are linear scans. Bucketing the tokens by hash into many small maps
        # keeps lookups constant-time.
        buckets = [{} for _ in range(len(entries) + 1)]
        for token, token_hash, *weights in entries:
            buckets[token_hash % len(buckets)][token] = weights
        self._bucket_count = len(buckets)
        self._buckets = nested_literal(buckets, "array<map<string, array<bigint>>>")

    def scores(self, text: Column) -> Column:
        """Return the summed weight for each label, or null if the text is null."""
        token_weights = F.array_compact(F.transform(tokenize(text), self._weights_of))
        return F.when(text.isNotNull(), sum_vectors(token_weights, len(self.labels)))

    def _weights_of(self, token: Column) -> Column:
        bucket = F.get(self._buckets, F.pmod(F.hash(token), F.lit(self._bucket_count)))
        return F.try_element_at(bucket, token)

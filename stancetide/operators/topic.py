"""Keyword-based topic filter for posts and their threads, plus analyses for tuning the keywords."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancetide.functions.columns import (
    ColumnOrName,
    nested_literal,
    evaluate_once,
    sum_where,
)
from stancetide.functions.porter import get_stem_prefix, porter_stem
from stancetide.functions.prompts import topic_text
from stancetide.functions.records import post_key
from stancetide.functions.text import distinct_stems, stems, tokenize, remove_stop_words
from stancetide.operators.rows import latest_copies, get_top_n_rows
from stancetide.operators.vocabulary import smoothed_ratio
from stancetide.sources.tables import TableReader


@dataclass(frozen=True)
class TopicFilter:
    """Matches keywords against the stemmed content tokens of a text, on whole tokens only.

    If `stem_keywords` is False, keywords are compared to the stems without being stemmed. This is
    stricter: a keyword that differs from its stem does not match even its exact spelling.
    """

    keywords: Sequence[str]
    stop_words: Sequence[str]
    stem_keywords: bool = True

    @classmethod
    def from_tables(cls, tables: TableReader, stem_keywords: bool = True) -> Self:
        """Build a filter from the keyword and stop word tables in a data directory."""
        keywords = tables.word_list("topic_keywords")
        stop_words = tables.word_list("stop_words")
        return cls(keywords, stop_words, stem_keywords)

    def apply(self, df: DataFrame, text_col: ColumnOrName) -> DataFrame:
        """Add `keywords`, `literal_keywords` and `on_topic` columns. Also supports streaming."""
        stemmed_df = df.withColumn(
            "found_stems", evaluate_once(stems(self._possible_matches(text_col)))
        )
        return self.apply_to_stems(stemmed_df, "found_stems").drop("found_stems")

    def apply_to_stems(self, df: DataFrame, stems_col: str) -> DataFrame:
        """Add the same columns as `apply`, using an existing array column of stems."""
        entries = self.entries()

        def match_keywords(field: str) -> Column:
            matches = F.filter(
                entries, lambda entry: F.array_contains(stems_col, entry[field])
            )
            return matches["keyword"]

        match_col = "keywords" if self.stem_keywords else "literal_keywords"
        return df.withColumns(
            {
                "keywords": match_keywords("stem"),
                "literal_keywords": match_keywords("keyword"),
            }
        ).withColumn("on_topic", F.size(match_col) > 0)

    def keyword_stems(self) -> dict[str, str]:
        """Map each distinct lowercased keyword to its stem, with keys in code point order."""
        return {
            word: porter_stem(word) for word in sorted(map(str.lower, self.keywords))
        }

    def entries(self) -> Column:
        """Return `keyword_stems` as a literal array of structs."""
        pairs = [
            {"keyword": word, "stem": stem}
            for word, stem in self.keyword_stems().items()
        ]
        return nested_literal(pairs, "array<struct<keyword: string, stem: string>>")

    def _possible_matches(self, text_col: ColumnOrName) -> Column:
        """Prefilter content tokens by prefix so only candidates leave the JVM for stemming."""
        terms = {term for pair in self.keyword_stems().items() for term in pair}
        prefixes = tuple(sorted({get_stem_prefix(term) for term in terms}))
        pattern = f"^(?:{'|'.join(map(_escape_regex, prefixes))})"
        candidates = F.array_distinct(
            F.filter(tokenize(text_col), lambda token: token.rlike(pattern))
        )
        matching_stop_words = [
            word for word in self.stop_words if word.lower().startswith(prefixes)
        ]
        return remove_stop_words(candidates, matching_stop_words)


def _escape_regex(literal: str) -> str:
    return "".join(
        char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in literal
    )


def flag_on_topic_posts(posts: DataFrame, topic_filter: TopicFilter) -> DataFrame:
    """Return the latest version of each post with topic match columns and a `link_id` join key."""
    return topic_filter.apply(latest_copies(posts), topic_text()).withColumn(
        "link_id", post_key()
    )


def compute_keyword_coverage(
    posts: DataFrame, comments: DataFrame, topic_filter: TopicFilter
) -> DataFrame:
    """Count each keyword's matching posts (total, sole match, unstemmed) and their comments."""
    comment_counts = (
        latest_copies(comments).groupBy("link_id").agg(F.count("*").alias("comments"))
    )
    is_match = F.array_contains("keywords", F.col("keyword"))
    is_literal_match = F.array_contains("literal_keywords", F.col("keyword"))
    counts = (
        flag_on_topic_posts(posts, topic_filter)
        .withColumn("keyword", F.explode(F.array_union("keywords", "literal_keywords")))
        .join(comment_counts, "link_id", "left")
        .groupBy("keyword")
        .agg(
            F.count_if(is_match).alias("posts"),
            F.count_if(is_match & (F.size("keywords") == 1)).alias("sole_posts"),
            F.count_if(is_literal_match).alias("literal_posts"),
            sum_where(is_match, "comments").alias("comments"),
        )
    )
    return (
        posts.sparkSession.tvf.inline(topic_filter.entries())
        .join(counts, "keyword", "left")
        .fillna(0)
    )


def find_missed_threads(
    posts: DataFrame, comments: DataFrame, topic_filter: TopicFilter
) -> DataFrame:
    """Return off-topic posts that have at least one comment matching the topic filter."""
    thread_counts = (
        topic_filter.apply(latest_copies(comments), "body")
        .groupBy("link_id")
        .agg(
            F.count("*").alias("comments"),
            F.count_if("on_topic").alias("topic_comments"),
        )
        .filter(F.col("topic_comments") > 0)
    )
    return (
        flag_on_topic_posts(posts, topic_filter)
        .filter(~F.col("on_topic"))
        .join(thread_counts, "link_id")
        .select(
            F.col("id").alias("post_id"),
            "subreddit",
            "comments",
            "topic_comments",
            (F.col("topic_comments") / F.col("comments")).alias("topic_share"),
        )
    )


def find_keyword_candidates(
    posts: DataFrame, topic_filter: TopicFilter, limit: int = 50
) -> DataFrame:
    """Return the stems most associated with on-topic posts, excluding existing keywords."""
    stemmed_df = latest_copies(posts).select(
        evaluate_once(distinct_stems(topic_text(), topic_filter.stop_words)).alias(
            "stems"
        )
    )
    candidates = (
        topic_filter.apply_to_stems(stemmed_df, "stems")
        .select("on_topic", F.explode("stems").alias("stem"))
        .groupBy("stem")
        .agg(
            F.count_if("on_topic").alias("on_posts"),
            F.count_if(~F.col("on_topic")).alias("off_posts"),
        )
        .filter(
            (F.col("on_posts") > 0)
            & ~F.col("stem").isin(list(topic_filter.keyword_stems().values()))
        )
        .withColumn("score", smoothed_ratio("on_posts", "off_posts"))
    )
    top_candidates = get_top_n_rows(candidates, limit, [F.desc("score"), "stem"])
    return top_candidates.select("stem", "rank", "on_posts", "off_posts", "score")

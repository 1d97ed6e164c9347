"""Tests for detecting benchmark contamination in documents."""

import random
import re

import pytest

from stancetide.llm import queries
from stancetide.llm.decontamination import (
    MAX_AUTOMATON_BYTES,
    drop_contaminated,
    find_contamination,
)
from stancetide.llm.queries_sql import BENCHMARK_OVERLAP
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def reference_overlap(text, benchmark, ngram_size: int) -> tuple:
    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in benchmark
    ):
        ngrams = [
            item_words[n : n + ngram_size]
            for n in range(max(len(item_words) - ngram_size + 1, 1))
            if item_words
        ]
        for ngram, start in ((ngram, n) for ngram in ngrams for n in range(len(words))):
            if words[start : start + len(ngram)] == ngram:
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


def test_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    expected = corpus_sql(BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_results_equal(queries.benchmark_overlap(spark, corpus_dir), expected)


@pytest.mark.parametrize("automaton_bytes", [MAX_AUTOMATON_BYTES, 200])
def test_overlapping_and_short_ngrams_match_brute_force_search(spark, automaton_bytes):
    rng = random.Random(0)

    def random_text(num_words: int) -> str:
        words = rng.choices(["a", "A", "ab", "é", "É", "7"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    benchmark = [(n % 12, random_text(rng.randint(2, 9))) for n in range(14)]
    benchmark += [(None, "two words"), (20, None), (21, "?!"), (22, "one"), (22, "one")]
    texts = [*EDGE_CASE_TEXTS, *(random_text(30) for _ in range(40))]
    docs_df = documents(spark, enumerate(texts))
    result_df = find_contamination(
        docs_df, items(spark, benchmark), ("text",), 4, automaton_bytes
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == [
        (doc_id, *reference_overlap(text, benchmark, 4))
        for doc_id, text in enumerate(texts)
    ]


def test_hit_spans_are_offsets_into_original_long_text(spark):
    benchmark_rows = [
        ("q1", "What is the capital of Österreich?", "Wien, an der Donau")
    ]
    benchmark_df = spark.createDataFrame(
        benchmark_rows, "item_id string, question string, answer string"
    )
    text = (
        "😀 é " * 200_000
        + "WHAT  is the\ncapital of -- Österreich?? Well: (Wien an der Donau)."
    )
    result_df = find_contamination(
        documents(spark, {1: text}), benchmark_df, ("question", "answer")
    )
    assert [text[span.start : span.end] for span in result_df.first().hit_spans] == [
        "WHAT  is the\ncapital of -- Österreich",
        "Wien an der Donau",
    ]
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


def test_drop_contaminated_filters_each_row_independently(spark):
    rows = [(1, "a secret"), (1, "secrets"), (None, None), (2, "fine"), (2, "fine")]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_hit")
    clean_df = drop_contaminated(docs_df, items(spark, [(1, "Secret!")]))
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(docs_df) if row[1] != "a secret"
    ]


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(documents(spark, {1: "text"}), items(spark, [])).count() == 1
    )
    assert find_contamination(
        documents(spark, []), items(spark, [(1, "text")])
    ).isEmpty()

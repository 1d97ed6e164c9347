"""Tests for suffix array construction and deduplication of repeated runs of lines."""

import random
from os.path import commonprefix

import pytest

from stancetide.llm import queries
from stancetide.llm.line_dedup import (
    MIN_RUN_CHARS,
    drop_repeated_runs,
    find_repeated_runs,
)
from stancetide.llm.suffix_array import build_suffix_sort_keys, build_suffix_array
from stancetide.sources.scratch import materialize
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import documents, get_physical_plan, with_conflicting_columns


def reference_line_dedup(texts: list[str], min_chars: int) -> list[str]:
    """Remove repeated runs of lines by brute force. Assumes the texts have no blank lines."""
    seen_runs, deduped_texts = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            run, run_chars = (), 0
            for end, line in enumerate(map(str.strip, lines[start:]), start + 1):
                run = (*run, line)
                run_chars = run_chars + len(line)
                if run_chars >= min_chars and run in seen_runs:
                    removed_indices.update(range(start, end))
                seen_runs.add(run)
        deduped_texts.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return deduped_texts


def test_query_matches_brute_force_reference(
    spark, corpus_dir, corpus_sql, only_in_the_jvm
):
    doc_ids, texts = zip(
        *collect_sorted_rows(corpus_sql("SELECT doc_id, text FROM documents"))
    )
    expected = reference_line_dedup(texts, MIN_RUN_CHARS)
    result = queries.texts_without_repeated_lines(spark, corpus_dir)
    only_in_the_jvm.append(get_physical_plan(result))
    assert collect_sorted_rows(result.select("doc_id", "text")) == list(
        zip(doc_ids, expected)
    )
    assert expected != list(texts)


def test_query_keeps_only_first_occurrence_of_short_line(spark, tmp_path):
    # Synthetic pages: hundreds share a 30-character footer, and only two share a single-brace line.
    footer = "Subscribe to our weekly letter"
    texts = [f"page {i}\n{footer}" for i in range(300)] + ["one\n}", "}\ntwo"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.texts_without_repeated_lines(spark, str(tmp_path))
    expected = [texts[0], *(f"page {i}" for i in range(1, 300)), "one\n}", "two"]
    assert collect_sorted_rows(result.select("doc_id", "text")) == list(
        enumerate(expected)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_deduplicates_dense_repeats_with_hot_key_splitting(spark):
    rng = random.Random(0)
    lines = ["a", "a", "a", "b", "cc", "dddd", "eeeeeeee"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(150)]
    deduped_df = drop_repeated_runs(documents(spark, enumerate(texts)), min_chars=7)
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == list(
        enumerate(reference_line_dedup(texts, 7))
    )


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    rng = random.Random(1)
    sequences = [(0,) * 15, (0,) * 15 + (1,), (5,)]
    sequences += [
        tuple(rng.choices([0, 0, 1, 5], k=rng.randint(1, 14))) for _ in range(20)
    ]
    suffix_by_position = {
        100 * i + start: sequence[start:]
        for i, sequence in enumerate(sequences)
        for start in range(len(sequence))
    }
    rows = [
        (position, len(suffix), suffix[0])
        for position, suffix in suffix_by_position.items()
    ]
    symbols_df = materialize(
        spark.createDataFrame(rows, "at long, remaining int, symbol long")
    )
    suffix_array_df = build_suffix_array(
        materialize(symbols_df.join(build_suffix_sort_keys(symbols_df), "at"))
    )

    expected = sorted(set(suffix_by_position.values()))
    assert [
        (rank, suffix_by_position[position], lcp)
        for rank, position, lcp in collect_sorted_rows(
            suffix_array_df["place", "at", "lcp"]
        )
    ] == [
        (rank, suffix, len(commonprefix([prev_suffix, suffix])))
        for rank, (prev_suffix, suffix) in enumerate(zip([(), *expected], expected))
    ]


@pytest.mark.usefixtures("losing_executors")
def test_reports_maximal_run_with_first_occurrence(spark):
    docs = documents(
        spark, {7: "top\nred\ngreen\nblue\nend", 9: "x\ny\nred\ngreen\nblue\nz\nred"}
    )
    assert collect_sorted_rows(find_repeated_runs(docs, min_chars=6)) == [
        (9, 2, 3, 7, 1)
    ]


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    cases = [
        (1, "\nshared line\nok", "\nshared line\nok", 0),
        (2, "A\n\n  shared line \r\n\nB", "A\n\nB", 1),
        (3, "shared line\n\nok\n", "", 2),
        (4, "ok", "ok", 0),
        (5, None, None, 0),
        (6, "", "", 0),
        (7, "said twice\nsaid twice", "said twice", 1),
        (7, "said twice\nsaid twice", "said twice", 1),
        (8, f"{long_text}\nshared line", long_text, 1),
        (None, "nameless\nshared line", "nameless", 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "n_lines"
    )
    deduped_df = drop_repeated_runs(docs, min_chars=10)
    assert deduped_df.columns == [*docs.columns, "n_removed"]
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text", "n_removed", "lines")
    ) == sort_rows(
        (doc_id, text, n_removed, "mine") for doc_id, _, text, n_removed in cases
    )


def test_empty_input(spark):
    assert drop_repeated_runs(documents(spark, [])).isEmpty()

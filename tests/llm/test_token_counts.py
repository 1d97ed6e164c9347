"""Tests for the token ledger's incremental counts against a full recount."""

from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stancetide.llm import token_counts
from stancetide.llm.corpus import sanitize_text
from stancetide.llm.token_counts import TokenCounter, TokenLedger
from stancetide.llm.tokenizer_files import resolve_tokenizer_path
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def plain_count():
    """Return a reference token counter that uses the same vocabulary in Hugging Face format."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def make_changes_df(spark, *rows):
    schema = "doc_id long, text string, source string, lang string, deleted boolean"
    return spark.createDataFrame(rows, schema).coalesce(1)


def test_all_tokenizer_formats_count_edge_case_texts_without_truncation(
    spark, counter, plain_count
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's",
        "word " * 30_000 + "\n" * 1_100_000 + "end",
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    assert collect_sorted_rows(
        docs.select("doc_id", counter.count(sanitize_text()))
    ) == [*enumerate(map(plain_count, texts))]
    piece_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    filenames = "byte_bpe_50k.json", "piece_bpe_32k.model"
    other_counters = (
        TokenCounter.from_file(resolve_tokenizer_path(filename))
        for filename in filenames
    )
    shorter_docs = docs.filter(F.col("doc_id") < len(texts) - 1)
    counts_df = shorter_docs.select(
        "text",
        *(other_counter.count(sanitize_text()) for other_counter in other_counters),
    )
    for text, *counts in counts_df.collect():
        assert counts == [plain_count(text), len(piece_tokenizer.encode(text or ""))]


def test_totals_reflect_inserts_updates_and_deletes(
    spark, folder, counter, plain_count
):
    batches = [
        [
            (1, "a", "web", "en", False),
            (2, None, None, None, None),
            (3, "x", "web", "de", False),
        ],
        [
            (1, "a b c", "web", "en", False),
            (3, "x", "books", "de", False),
            (9, "", "", "", True),
        ],
        [(1, None, None, None, True), (2, "filled in", None, None, False)],
        [(1, "back again", "web", "en", False), (3, None, None, None, True)],
    ]
    ledger = TokenLedger(folder, balance_every=2)
    latest_by_doc_id = {}
    for batch_index, batch in enumerate(batches):
        assert ledger.commit(
            f"day {batch_index}/a", make_changes_df(spark, *batch), counter
        )
        latest_by_doc_id |= {row[0]: row for row in batch}
        counts_by_group = defaultdict(list)
        for _, text, source, lang, deleted in latest_by_doc_id.values():
            counts_by_group[source, lang] += [] if deleted else [plain_count(text)]
        expected = [
            (*group, len(counts), sum(counts))
            for group, counts in counts_by_group.items()
            if counts
        ]
        assert collect_sorted_rows(ledger.totals().drop("tokenizer")) == sort_rows(
            expected
        )
    assert collect_sorted_rows(ledger.documents().select("doc_id", "tokens")) == [
        (1, 2),
        (2, 2),
    ]

    assert not TokenLedger(folder).commit(
        "day 0/a", make_changes_df(spark, *batches[0]), counter
    )
    assert collect_sorted_rows(ledger.totals().drop("tokenizer")) == sort_rows(expected)


def test_tokenizer_versions_are_tracked_separately(spark, folder, counter):
    byte_counter = TokenCounter(
        counter.name, b"\n".join(counter.content.splitlines()[:256])
    )
    ledger = TokenLedger(folder)
    batch_df = make_changes_df(spark, (1, "hello world", "web", "en", False))
    for token_counter in (counter, byte_counter):
        assert ledger.commit("first", batch_df, token_counter)
    totals = dict(ledger.totals().select("tokenizer", "tokens").collect())
    assert totals == {counter.version: 2, byte_counter.version: 11}


def test_failed_commit_leaves_no_partial_state(spark, folder, counter, monkeypatch):
    ledger = TokenLedger(folder)
    batch_df = make_changes_df(spark, (1, "hello", "web", "en", False))
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            token_counts, "_net", lambda df: df.filter(F.raise_error("lost").isNull())
        )
        ledger.commit("first", batch_df, counter)
    assert ledger.totals().isEmpty() and ledger.documents().isEmpty()
    assert ledger.commit("first", batch_df, counter)
    assert collect_sorted_rows(ledger.totals().select("documents", "tokens")) == [
        (1, 1)
    ]


def test_edge_case_batches(spark, folder, counter):
    ledger = TokenLedger(folder)
    ledger.commit("nothing", documents(spark, []), counter)
    assert ledger.totals().isEmpty()
    rows = [
        (1, "one"),
        (1, "one two"),
        (2, "same"),
        (2, "same"),
        (None, "a"),
        (None, "a"),
    ]
    batch_df = with_conflicting_columns(
        documents(spark, rows), "tokens", "state", "deleted"
    )
    ledger.commit("odd", batch_df.coalesce(1), counter)
    assert collect_sorted_rows(ledger.totals().select("documents", "tokens")) == [
        (4, 5)
    ]

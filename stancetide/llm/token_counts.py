"""Incremental token totals by source, language and tokenizer version, built from signed deltas."""

import base64
import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import Self
from urllib.parse import quote

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stancetide.llm.blocks import BlockFunction, map_blocks
from stancetide.llm.corpus import sanitize_text
from stancetide.llm.tokenizer_files import read_tokenizer_file
from stancetide.sources.folders import Folder
from stancetide.sources.scratch import materialize, store

_GROUP_COLUMNS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"

# Pre-tokenization pattern for GPT-2-style byte-level BPE rank files.
_RANK_FILE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)
# That pattern overflows the regex stack on a very long run of non-trailing whitespace. It always
# splits before the last character of such a run, so the text can safely be pre-split there.
_MAX_SAFE_TEXT_LENGTH = 100_000
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_END_PATTERN = re.compile(
    rf"(?={_WHITESPACE_PATTERN}(?!{_WHITESPACE_PATTERN}|\Z))(?<={_WHITESPACE_PATTERN}{{64}})"
)


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a `.tiktoken` rank file, a `.json` file or a SentencePiece `.model`."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer from a local file on the driver."""
        if Path(path).suffix not in (".tiktoken", ".json", ".model"):
            raise ValueError(f"{path} is not a known kind of tokenizer file")
        return cls(Path(path).name, read_tokenizer_file(path))

    @property
    def version(self) -> str:
        """The file name and content hash, so that a modified file gets separate totals."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def count(self, text: Column) -> Column:
        """Count all tokens in a non-null text. Special tokens are neither added nor recognized."""
        return map_blocks(
            text, partial(_build_block_counter, self.name, self.content), pa.int64()
        )


def _build_block_counter(name: str, content: bytes) -> BlockFunction:
    count_tokens = _load(name, content)
    return lambda texts: pa.array(map(count_tokens, texts.to_pylist()), pa.int64())


def _load(name: str, content: bytes) -> Callable[[str], int]:
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=_RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_bpe_tokens(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_END_PATTERN.split(text)
            if len(text) > _MAX_SAFE_TEXT_LENGTH
            else [text]
        )
        return sum(len(encoding.encode_ordinary(part)) for part in parts)

    return count_bpe_tokens


@dataclass(frozen=True)
class TokenLedger:
    """A single-writer commit log of token counts. Each commit is published atomically:

        <folder>/0000000003-<batch id>/entries    signed deltas for the changed documents
                                      /totals     the previous totals plus these entries
                                      /balances   periodic snapshot of each document's net count

    Each batch tokenizes only its own texts. Counts to retract for updated and deleted documents
    come from the latest balances snapshot and the few entries after it, which are sorted by id and
    contain no text. Reading the totals scans one small table, regardless of the history's length.
    """

    folder: Folder
    balance_every: int = 16

    def commit(self, batch_id: str, changes: DataFrame, counter: TokenCounter) -> bool:
        """Idempotently apply a batch to one tokenizer's totals. Return whether the batch was new.

        `changes` has a bigint `doc_id`, `text`, `source`, `lang` and an optional boolean `deleted`.
        Rows are upserted by id, and an update may move a document to another source or language.
        Deleting an unknown id is a no-op. For duplicate ids, a delete takes precedence, followed by
        the highest token count, then the greatest source and language. Null texts count as
        documents with zero tokens, and null sources and languages form their own groups. Each row
        with a null id is inserted as a new document that cannot be updated or deleted.
        """
        commits = self.folder.names()
        commit_label = quote(f"{batch_id}@{counter.version}", safe="@").replace(
            "%", "+"
        )
        if commit_label in (name.partition("-")[2] for name in commits):
            return False
        latest_counts = materialize(_get_latest_counts(changes, counter))
        entries = latest_counts.filter("NOT deleted").drop("deleted")
        if commits:
            entries = _net(
                entries.unionByName(self._reversals(commits, latest_counts, counter)),
                "doc_id",
            )

        def write_commit(path: str) -> None:
            staging_dir = Folder(self.folder.spark, path)
            stored_entries = store(
                entries.sortWithinPartitions("doc_id"), staging_dir / "entries"
            )
            previous_totals = self._read(commits[-1:], "totals")
            store(
                _net(previous_totals.unionByName(stored_entries.drop("doc_id"))),
                staging_dir / "totals",
            )
            if (len(commits) + 1) % self.balance_every == 0:
                balances = _net(
                    self._history(commits).unionByName(stored_entries), "doc_id"
                )
                store(balances.orderBy("doc_id"), staging_dir / "balances")

        self.folder.publish(f"{len(commits):010d}-{commit_label}", write_commit)
        return True

    def totals(self) -> DataFrame:
        """Return `documents` and `tokens` per non-empty (`source`, `lang`, `tokenizer`) group."""
        return self._read(self.folder.names()[-1:], "totals")

    def documents(self) -> DataFrame:
        """Return the current `source`, `lang` and `tokens` for each `doc_id` and `tokenizer`."""
        return _net(self._history(self.folder.names()), "doc_id").drop("documents")

    def _reversals(
        self, commits: list[str], latest_counts: DataFrame, counter: TokenCounter
    ) -> DataFrame:
        """Return retractions (negated previous entries) for the documents in a batch."""
        min_id, max_id = latest_counts.agg(F.min("doc_id"), F.max("doc_id")).first()
        return (
            self._history(commits)
            .filter(F.col("tokenizer") == counter.version)
            .filter(F.col("doc_id").between(min_id, max_id))
            .join(latest_counts, "doc_id", "left_semi")
            .withColumns({name: -F.col(name) for name in ("documents", "tokens")})
        )

    def _history(self, commits: list[str]) -> DataFrame:
        for index in reversed(range(len(commits))):
            if (self.folder / commits[index] / "balances").exists():
                balances = self._read([commits[index]], "balances")
                return balances.union(self._read(commits[index + 1 :], "entries"))
        return self._read(commits, "entries")

    def _read(self, commits: list[str], table_name: str) -> DataFrame:
        reader = self.folder.spark.read.schema(
            _TOTALS_SCHEMA if table_name == "totals" else _ENTRIES_SCHEMA
        )
        return reader.parquet(
            *((self.folder / name / table_name).path for name in commits)
        )


def _get_latest_counts(changes: DataFrame, counter: TokenCounter) -> DataFrame:
    """Deduplicate a batch to one positive entry per document, with a `deleted` flag."""
    has_deleted_flag = dict(changes.dtypes).get("deleted") == "boolean"
    is_deleted = (
        F.coalesce("deleted", F.lit(False)) if has_deleted_flag else F.lit(False)
    )
    state = F.struct(
        is_deleted.alias("deleted"),
        counter.count(F.when(is_deleted, "").otherwise(sanitize_text())).alias(
            "tokens"
        ),
        *(F.col(name).cast("string").alias(name) for name in ("source", "lang")),
    )
    counts = materialize(
        changes.select(F.col("doc_id").cast("bigint"), state.alias("state"))
    )
    deduplicated = (
        counts.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("state").alias("state"))
    )
    return deduplicated.union(counts.filter("doc_id IS NULL")).select(
        "doc_id",
        "state.*",
        F.lit(counter.version).alias("tokenizer"),
        F.expr("1L AS documents"),
    )


def _net(entries: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("documents", "tokens"))
    return (
        entries.groupBy(*keys, *_GROUP_COLUMNS)
        .agg(*sums)
        .filter("documents != 0 OR tokens != 0")
    )

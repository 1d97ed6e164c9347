"""Test data builders. All names, texts and malformed messages here are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stancetide.models.lexicon import LexiconScorer
from stancetide.schemas import LEXICON_ENTRY_SCHEMA, STANCE_WEIGHTS_SCHEMA
from stancetide.sources.tables import TABLE_SCHEMAS

BASE_EPOCH_SECONDS = datetime(2024, 3, 18, tzinfo=UTC).timestamp()


def epoch_at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> float:
    """Return the epoch seconds at the given offset from midnight UTC on the base test date."""
    return BASE_EPOCH_SECONDS + hours * 3600 + minutes * 60 + seconds


def to_naive_utc(epoch_seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime, the form used to compare results."""
    return datetime.fromtimestamp(epoch_seconds, UTC).replace(tzinfo=None)


def comment(comment_id: str, **changes) -> dict:
    """Build a fetched top-level comment on post p1."""
    return {
        "id": comment_id,
        "created_utc": epoch_at(10),
        "body": "agreed",
        "author": "ada",
        "subreddit_id": "t5_1",
        "subreddit": "Harbour",
        "ups": 1,
        "parent_id": "t3_p1",
        "link_id": "t3_p1",
        "retrieved_at": to_naive_utc(epoch_at(10, 1)),
        **changes,
    }


def make_long_comments(prefix: str, count: int, **changes) -> list[dict]:
    """Build comments whose bodies are 10,000 random hex digits, so they compress poorly."""
    rng = random.Random(prefix)
    return [
        comment(f"{prefix}{index}", body=rng.randbytes(5000).hex(), **changes)
        for index in range(count)
    ]


def post(post_id: str, **changes) -> dict:
    """Build a fetched post that matches the topic keywords."""
    return {
        "id": post_id,
        "created_utc": epoch_at(9, 30),
        "title": "Velmar votes",
        "selftext": "",
        "author": "bo",
        "subreddit_id": "t5_1",
        "subreddit": "Harbour",
        "ups": 1,
        "num_comments": 0,
        "upvote_ratio": 0.5,
        "preview": None,
        "retrieved_at": to_naive_utc(epoch_at(9, 31)),
        **changes,
    }


def make_payload(**changes) -> bytes:
    """Build a JSON comment payload that the lexicon scorer labels 'for'."""
    fields = {
        "timestamp": epoch_at(10),
        "id": "c1",
        "body": "agreed",
        "subreddit": "Harbour",
        "ups": 1,
    }
    return json.dumps({**fields, **changes}).encode()


def make_envelopes(
    payloads: Iterable[bytes | None], arrival: float = epoch_at(12)
) -> list[dict]:
    """Build broker records with consecutive offsets and the same publish time."""
    return [
        {"msg_id": offset, "published_at": to_naive_utc(arrival), "value": payload}
        for offset, payload in enumerate(payloads)
    ]


def _to_weight_columns(weights: Sequence[int]) -> dict:
    return dict(zip(STANCE_WEIGHTS_SCHEMA.names, weights))


_WORD_WEIGHTS = {
    "perhaps": (2, 0, 0),
    "agreed": (0, 2, -1),
    "never": (0, -1, 2),
    "half-hearted": (1, 1, 0),
    "café": (0, 0, 3),
    "comment": (-1, -1, -1),
}
LEXICON = [
    {"token": word, **_to_weight_columns(weights)}
    for word, weights in _WORD_WEIGHTS.items()
]

_WORD_PIECES = [
    *"[PAD] [UNK] [CLS] [SEP] : . - ! 石 title of the post comment".split(),
    *"perhaps agreed never cafe vel ##mar ##ma".split(),
    *(prefix + letter for prefix in ("", "##") for letter in "abcdefghijklmnoprstuvwy"),
]
# The ids are non-contiguous so that they cannot be mistaken for list indices.
VOCABULARY = [
    {
        "piece_id": 3 * index,
        "piece": piece,
        **_to_weight_columns(_WORD_WEIGHTS.get(piece, (0, 0, 0))),
    }
    for index, piece in enumerate(_WORD_PIECES)
]

_PARAMETER_TABLES = {
    "stance_lexicon": LEXICON,
    "model_vocab": VOCABULARY,
    "stop_words": [{"word": word} for word in ("the", "The", "I", "s", "sluiced")],
    "topic_keywords": [
        {"keyword": word} for word in ("Velmar", "velmar", "sluices", "tor-quessa")
    ],
    "watched_communities": [
        {"community": name} for name in ("harbour", "HARBOUR", "Mill", "gone")
    ],
}


def make_arrow_table(rows: Sequence[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows; missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Build a DataFrame from rows; missing fields are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema) if rows else [], schema)


def make_lexicon_scorer(spark: SparkSession) -> LexiconScorer:
    """Build a scorer from the test lexicon."""
    return LexiconScorer(make_df(spark, LEXICON, LEXICON_ENTRY_SCHEMA))


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, except for the parameter tables."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        rows = {**_PARAMETER_TABLES, **tables}.get(name, [])
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


class FileStreamSource:
    """A streaming source directory that a test adds Parquet files to, one at a time."""

    def __init__(self, spark: SparkSession, path: Path, schema: StructType):
        path.mkdir()
        self.path, self.schema = path, schema
        self.stream = spark.readStream.schema(schema).parquet(str(path))

    def deliver(self, rows: Sequence[Mapping]) -> None:
        """Atomically add one file containing `rows`."""
        file_name = f"{len(list(self.path.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), self.path / f".{file_name}")
        (self.path / f".{file_name}").rename(self.path / file_name)


_WORDS = [
    *"perhaps agreed AGREED never never! half-hearted half--hearted the I".split(),
    *"Velmar's velmaring".split(),
    *"anti-Velmar sluicing sluiced sluice Tor-Quessa café cafe\u0301 石渠 🙂 [CLS] a_b".split(),
    *(
        '"quoted\\"',
        "zero\u200bwidth",
        "no\u00a0break",
        "tab\there",
        "line\r\nbreak",
        "q" * 101,
    ),
]
_COMMUNITIES = ["Harbour"] * 4 + ["harbour", "Mill", "Elsewhere", "Ängen"]
_AUTHORS = ["ada"] * 3 + ["Ada", "bo", "cy", "di", "éa", "", None]
_UPS = [0, 1, 1, 5, -3, None, 2**31 - 1]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate three days of low-cardinality rows with many ties, duplicates, cycles and gaps."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_text() -> str | None:
        length = choice([0, 1, 1, 2, 2, 3, 3, 6, 6, 20, None, 200])
        return None if length is None else " ".join(rng.choices(_WORDS, k=length))

    def random_time() -> float:
        return epoch_at(
            choice([0, 1, 2, 23, 24, 25, 47, 49]),
            choice([0, 15, 30, 59]),
            choice([0, 0, 59.5]),
        )

    def random_records(
        build_row, prefix: str, num_ids: int, count: int, **field_factories
    ) -> list[dict]:
        versions = {}
        for _ in range(count):
            row = build_row(
                f"{prefix}{rng.randrange(num_ids)}",
                created_utc=choice([random_time()] * 30 + [0.0]),
                retrieved_at=to_naive_utc(random_time()),
                author=choice(_AUTHORS),
                subreddit=choice(_COMMUNITIES),
                ups=choice(_UPS),
                **{name: factory() for name, factory in field_factories.items()},
            )
            versions[row["id"], row["retrieved_at"]] = row
        return [row for row in versions.values() for _ in range(choice([1, 1, 1, 2]))]

    def random_payload() -> bytes | None:
        payload = make_payload(
            timestamp=choice(
                [random_time()] * 20 + [None, "now", -1, random_time() * 1000]
            ),
            id=choice([f"m{rng.randrange(150)}"] * 6 + ["m0", None]),
            subreddit=choice(_COMMUNITIES * 3 + [None]),
            author=choice(_AUTHORS),
            ups=choice(_UPS * 2 + ["many", 1.5, 2**40]),
            body=random_text(),
            parent_content=random_text(),
            submission_title=random_text(),
            submission_text=random_text(),
        )
        return choice(
            [payload] * 40
            + [payload[:-3], payload + b"}", b"[]", b"", b"\xff\xfe", None]
        )

    image = {"source": {"url": "https://example.test/1.png"}}
    previews = [
        None,
        {},
        {"images": []},
        {"images": [None, image]},
        {"images": [image]},
    ]
    return {
        "raw_comments": random_records(
            comment,
            "x",
            120,
            260,
            body=random_text,
            link_id=lambda: f"t3_x{choice([0, 0, 1, rng.randrange(30)])}",
            parent_id=lambda: choice(
                ["t3_x0", "t1_x1", *[f"t1_x{rng.randrange(120)}"] * 4]
            ),
        ),
        "raw_submissions": random_records(
            post,
            "x",
            24,
            50,
            title=random_text,
            selftext=random_text,
            num_comments=lambda: choice([0, 4, None]),
            upvote_ratio=lambda: choice([0.1, 0.73, None]),
            preview=lambda: choice(previews),
        ),
        "comment_topic": [
            {
                "msg_id": offset,
                "published_at": to_naive_utc(random_time()),
                "value": random_payload(),
            }
            for offset in rng.sample(range(1000), 300)
        ],
        "stance_examples": [
            {
                "example_id": example_id,
                "title": random_text(),
                "post": random_text(),
                "comment": random_text(),
                "label": choice(
                    ["neutral", "for", "for", "against", "For", "unsure", None]
                ),
                "split_name": choice(["train", "train", "test"]),
            }
            for example_id in range(120)
        ],
    }

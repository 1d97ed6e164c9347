"""Small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.schemas import BIGINT, STRING, build_schema
from tests.builders import make_df

DOCUMENT_SCHEMA = build_schema(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "ÉCOLE école İ ß ǅ K",
    "no break here and　there",
    "nul\x00byte, 'quotes' \\ $1 {0} <b>",
    "石の上にも三年 😀 é",
    "  spaces  around \n\n",
]

# Intermediate column names used by the operators, plus one name that needs quoting.
_CONFLICTING_COLUMNS = "row key digest number doc place repeat lines cuts kept mentions gaps pos a.b".split()


def documents(
    spark: SparkSession,
    rows: Mapping[int, str] | Iterable[tuple[int | None, str | None]],
) -> DataFrame:
    """Build a documents DataFrame from ids and texts; the other columns are null."""
    pairs = rows.items() if isinstance(rows, Mapping) else rows
    return make_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(docs_df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's intermediate columns."""
    return docs_df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*_CONFLICTING_COLUMNS, *extra_names)),
    )


def prose(rng: random.Random, num_words: int) -> str:
    """Generate random text with a Zipf-like word distribution."""
    return " ".join(f"w{int(5000 ** rng.random())}" for _ in range(num_words))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, tokenization.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage reads
the full output of the previous one. The four filter stages return rows unchanged, with all their
columns, and every stage accepts an empty table.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from stancetide.llm.corpus import read_table
from stancetide.llm.decontamination import drop_contaminated
from stancetide.llm.exact_dedup import drop_exact_duplicates
from stancetide.llm.queries import PIECE_MODEL, train_toxicity_tagger
from stancetide.llm.sentence_pieces import encode_pieces
from stancetide.llm.simhash import drop_near_duplicates
from stancetide.llm.tokenizer_files import resolve_tokenizer_path
from stancetide.llm.toxicity import drop_toxic
from stancetide.session import build_session
from stancetide.sources.scratch import new_scratch_folder, store


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity tagger trained on `labels`. Keep null and empty texts."""
    return drop_toxic(docs, train_toxicity_tagger(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null and empty texts compare equal."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token ids, verified by decoding. Null and empty texts yield no ids."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), verify=True).drop(
        "text"
    )


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("benchmark_decontamination", without_benchmark_text),
    ("sentencepiece", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to the shared scratch folder as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_folder = new_scratch_folder(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir), scratch_folder / name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])

"""End-to-end tests for the corpus pipeline."""

import random

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from stancetide.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, prose, with_conflicting_columns


def write_corpus(
    output_dir, docs: DataFrame, label_rows: list, benchmark_rows: list
) -> str:
    spark = docs.sparkSession
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(label_rows, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(benchmark_rows, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    long_text = prose(rng, 30_000)
    benchmark_text = prose(rng, 14)
    # "snorgle" is a made-up insult.
    rows = [(i, prose(rng, 30) + " snorgle" * (i < 20)) for i in range(80)]
    rows += [(100, long_text), (101, long_text.upper()), (102, f"{long_text} more")]
    rows += [
        (103, f"{prose(rng, 50)} {benchmark_text}"),
        (104, None),
        (105, ""),
        (106, " "),
    ]
    rows += [(107, "said twice"), (107, "said twice"), (None, "a nameless text")]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "n_hit", "fingerprint"
    )
    label_rows = [(i, int(i < 20)) for i in range(80)] + [(100, None)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), docs, label_rows, [(1, benchmark_text)]
    )


def test_each_stage_drops_only_expected_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, encode_stage) = corpus_pipeline.PIPELINE_STAGES
    dropped_ids_per_stage = [list(range(20)), [100, 104, 107], [102, 106], [103]]
    for (name, stage), expected in zip(
        filter_stages, dropped_ids_per_stage, strict=True
    ):
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert [
            row[0] for row in collect_sorted_rows(docs.exceptAll(filtered_df))
        ] == expected, name
        docs = filtered_df
    encoded_df = encode_stage(spark, docs, data_dir)
    assert collect_sorted_rows(
        encoded_df.filter("round_trip").select("doc_id")
    ) == collect_sorted_rows(docs.select("doc_id"))


@pytest.mark.usefixtures("losing_executors")
def test_run_chains_all_stages(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir).select("doc_id", "n_pieces")
    assert [doc_id for doc_id, _ in collect_sorted_rows(result)] == [
        None,
        *range(20, 80),
        101,
        105,
        107,
    ]
    assert collect_sorted_rows(result.filter("n_pieces = 0")) == [(105, 0)]


def test_empty_input(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents(spark, []), [], [])
    assert corpus_pipeline.run(spark, data_dir).isEmpty()

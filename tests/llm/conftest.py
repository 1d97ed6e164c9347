"""Fixtures for the corpus tests."""

import re
from collections.abc import Iterator

import duckdb
import pytest

from stancetide.sources import scratch
from tests.llm.corpora import get_physical_plan


@pytest.fixture(scope="session")
def corpus_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    """Yield a function that runs a DuckDB statement against the sample corpus."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        yield lambda statement: connection.sql(statement).to_arrow_table()


@pytest.fixture
def only_in_the_jvm(monkeypatch) -> Iterator[list[str]]:
    """Fail if a materialized step, or a plan the test appends, uses a Python UDF or cross join."""
    plans, original_store = [], scratch.store

    def store_and_record_plan(df, folder):
        plans.append(get_physical_plan(df))
        return original_store(df, folder)

    monkeypatch.setattr(scratch, "store", store_and_record_plan)
    yield plans
    assert plans and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.fixture
def losing_executors(spark, monkeypatch) -> None:
    """Simulate losing every executor by dropping all shuffle output after each materialized step."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_store = scratch.store

    def store_and_drop_shuffle_output(df, folder):
        materialized_df = original_store(df, folder)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return materialized_df

    monkeypatch.setattr(scratch, "store", store_and_drop_shuffle_output)

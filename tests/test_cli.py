"""Tests that run the production jobs through the command-line interface."""

import shlex
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stancetide.cli import main, parse_arguments
from stancetide.operators.archives import CommentArchive
from stancetide.plans.catalog import get_all_queries
from stancetide.schemas import RAW_COMMENT_SCHEMA
from stancetide.sources.append_log import AppendLog
from stancetide.sources.dumps import CORRUPT_RECORD_SCHEMA, DumpStore
from stancetide.sources.keyed_table import open_hourly_table
from tests.builders import make_edge_case_tables, comment, make_df, post, write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding `@name` to a path under `tmp_path`."""

    def run_command(command: str) -> None:
        main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])

    return run_command


def test_end_to_end_from_ingestion_to_dashboard(spark, run, tmp_path):
    comments = [
        comment("c1"),
        comment("c2", body="never", subreddit="Elsewhere", ups=4),
    ]
    other_tables = {
        "raw_submissions": [post("p1")],
        "watched_communities": [{"community": "All"}],
    }
    write_tables(tmp_path / "data", raw_comments=comments, **other_tables)

    stream_args = "--data @data --quarantine @bad --checkpoint @c --once --partitions 2"
    run(f"collect comments {stream_args} --broker @topics")
    run(
        f"hourly {stream_args} --source @topics --table @t --report @report --publish-to @panels"
    )
    assert spark.read.parquet(str(tmp_path / "panels" / "hourly_stance")).count() == 2
    run("relabel --data @data --source @topics --table @t --model subword")
    run("repair --data @data --source @topics --table @t --model subword --out @fixes")
    run("backfill --data @data --table @t --model subword")
    run("refresh --table @t --panels @panels --out @headline")

    assert spark.read.parquet(str(tmp_path / "fixes")).isEmpty()
    headline_df = spark.read.parquet(str(tmp_path / "headline"))
    assert collect_sorted_rows(
        headline_df.select("comments", "total_ups", "top_label")
    ) == [(2, 5, "against")]


@pytest.mark.parametrize(
    "line",
    [
        "relabel --data @data --source @mistyped --table @t",
        "refresh --table @mistyped --panels @p",
    ],
)
def test_missing_input_path_is_not_treated_as_empty(run, folder, tmp_path, line):
    write_tables(tmp_path / "data")
    open_hourly_table(folder / "t").create()
    with pytest.raises(AnalysisException, match="mistyped"):
        run(line)
    assert folder.names() == ["data", "t"]


def test_loads_saved_model_from_path(spark, run, tmp_path):
    write_tables(tmp_path / "data", **make_edge_case_tables(seed=7))
    run("train --data @data --save-to @model --out @trained")
    run("evaluate --data @data --model @model --out @evaluated")
    train_output_df = spark.read.parquet(str(tmp_path / "trained"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "evaluated"))
    ) == collect_sorted_rows(train_output_df)


def test_import_dumps_quarantines_corrupt_records(spark, run, folder, tmp_path):
    DumpStore(folder / "dumps", RAW_COMMENT_SCHEMA).write(
        make_df(spark, [comment("c1")] * 2, RAW_COMMENT_SCHEMA)
    )
    # One valid record surrounded by synthetic corrupt lines.
    lines = [
        b'{"id": "cut',
        b'{"id": "c2", "retrieved_at": "2024-03-18T10:00:00"}',
        b"",
        b"{}",
    ]
    (tmp_path / "dumps" / "day=2024-03-18" / "more.json").write_bytes(b"\n".join(lines))
    run("import-dumps --dumps @dumps --archive @archive --quarantine @bad")
    assert collect_sorted_rows(
        CommentArchive(folder / "archive").read().select("id")
    ) == [("c1",), ("c2",)]
    corrupt_df = (
        AppendLog(folder / "bad" / "dumps", CORRUPT_RECORD_SCHEMA).read().drop("file")
    )
    assert collect_sorted_rows(corrupt_df) == [
        (lines[0], "malformed"),
        (b"{}", "incomplete"),
    ]


def test_query_command_prints_result(run, tmp_path, capsys):
    write_tables(tmp_path / "data", raw_submissions=[post("p1")])
    run("query topic_posts --data @data")
    assert "[velmar]" in capsys.readouterr().out


def test_hourly_job_default_trigger_and_watermark():
    args = parse_arguments(
        "hourly --data d --table t --quarantine q --checkpoint c".split()
    )
    assert (args.every, args.once, args.watermark) == ("5 seconds", False, "15 minutes")


@pytest.mark.parametrize(
    "line",
    [
        "collect likes --data d --broker b --quarantine q",
        "hourly --data d --table t --quarantine q",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        parse_arguments(line.split())


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in get_all_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in query_docs

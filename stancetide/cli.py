"""Command-line interface with one subcommand per production job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stancetide.functions.records import parse_communities
from stancetide.models.loading import LEXICON, SUBWORD, TRANSFORMER, load_scorer
from stancetide.models.scorer import RenamedScorer, Scorer
from stancetide.operators import dashboard, evaluation, maintenance, training
from stancetide.operators.archives import CommentArchive
from stancetide.operators.hourly import (
    aggregate_hourly_totals,
    parse_and_label_messages,
)
from stancetide.plans.catalog import get_all_queries
from stancetide.plans.inputs import Inputs
from stancetide.schemas import RAW_COMMENT_SCHEMA
from stancetide.session import build_session
from stancetide.sources.append_log import AppendLog, generate_entry_name
from stancetide.sources.dumps import CORRUPT_RECORD_SCHEMA, DumpStore
from stancetide.sources.folders import Folder
from stancetide.sources.keyed_table import CatalogTable, ResultTable, open_hourly_table
from stancetide.sources.panels import PanelStore
from stancetide.sources.topics import Topic, open_topic
from stancetide.streaming.collector import COMMENTS, TOPIC_BY_KIND, Collector
from stancetide.streaming.jobs import LIVE_INTERVAL, WATERMARK_DELAY, RunOptions
from stancetide.streaming.live_collector import LiveCollector, union_feeds
from stancetide.streaming.reports import JobReport
from stancetide.streaming.stance_job import start_hourly_stance

CATALOG_SCHEME = "catalog:"

Arguments = argparse.Namespace

_OPTIONS = {
    "kind": {"choices": TOPIC_BY_KIND, "help": "the kind of record to publish"},
    "name": {
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "the folder of input tables"},
    "--broker": {
        "required": True,
        "help": "kafka://HOST:PORT, or the folder of topic folders",
    },
    "--source": {"help": "the broker to read from (default: the table comment_topic)"},
    "--topic-prefix": {
        "default": "",
        "help": "put before the topic names 'comments' and 'posts'",
    },
    "--communities": {
        "nargs": "+",
        "help": "names, or 'all' (default: watched_communities)",
    },
    "--literal-keywords": {
        "action": "store_true",
        "help": "do not stem the topic keywords",
    },
    "--quarantine": {"required": True, "help": "the folder for rejected records"},
    "--table": {
        "required": True,
        "help": "the hourly table: a folder, or catalog:NAME",
    },
    "--model": {
        "default": LEXICON,
        "help": f"'{LEXICON}' (default), '{SUBWORD}', '{TRANSFORMER}', an .onnx file or a folder",
    },
    "--labels": {
        "nargs": "+",
        "help": "names to store for the model's classes, in class order",
    },
    "--checkpoint": {"help": "the folder for a stream's progress and state"},
    "--every": {
        "default": LIVE_INTERVAL,
        "help": "time between batches (default: %(default)s)",
    },
    "--partitions": {"type": int, "help": "the stream's shuffle and state partitions"},
    "--once": {"action": "store_true", "help": "stop the stream when it has caught up"},
    "--watermark": {
        "default": WATERMARK_DELAY,
        "help": "allowed delay (default: %(default)s)",
    },
    "--panels": {"required": True, "help": "the folder for the dashboard's panels"},
    "--publish-to": {
        "help": "a folder that gets the table and its panels after every batch"
    },
    "--report": {"help": "a folder that gets a row of figures for every batch"},
    "--method": {"choices": ("default", "tune"), "default": "default"},
    "--save-to": {"required": True, "help": "a new folder for the model"},
    "--dumps": {"required": True, "help": "the folder of daily JSON-lines dumps"},
    "--days": {"nargs": "+", "help": "the days to load, as YYYY-MM-DD (default: all)"},
    "--archive": {"required": True, "help": "the folder of the comment archive"},
    "--out": {
        "help": "a new Parquet folder for the result (default: print its first rows)"
    },
}


def collect(spark: SparkSession, args: Arguments) -> None:
    """Publish comments or posts to their topic: as a stream with --checkpoint, else in batch."""
    inputs = Inputs(spark, args.data)
    collector = Collector(
        inputs,
        parse_communities(args.communities or inputs.watched),
        args.broker,
        Folder(spark, args.quarantine),
        stem_keywords=not args.literal_keywords,
        topic_prefix=args.topic_prefix,
    )
    if not args.checkpoint:
        collector.run(args.kind)
    elif args.kind == COMMENTS:
        options = _build_run_options(spark, args).part(COMMENTS)
        feed = union_feeds(
            inputs.stream("raw_comments"), inputs.stream("raw_submissions")
        )
        LiveCollector(collector, options.checkpoint / "archive").start(
            feed, options
        ).wait()
    else:
        collector.start(args.kind, _build_run_options(spark, args)).wait()


def hourly(spark: SparkSession, args: Arguments) -> None:
    """Update the hourly table from the comment message stream until stopped."""
    inputs = Inputs(spark, args.data)
    messages = (
        _open_comments_topic(spark, args).stream()
        if args.source
        else inputs.stream("comment_topic")
    )
    options = replace(_build_run_options(spark, args), watermark=args.watermark)
    quarantine = Folder(spark, args.quarantine) / "messages"
    scorer = _build_scorer(inputs, args)
    table = _open_result_table(spark, args)
    job_kwargs = {}
    if args.report:
        job_kwargs["report"] = JobReport(Folder(spark, args.report))
    if args.publish_to:
        panels = PanelStore(Folder(spark, args.publish_to))
        job_kwargs["after_batch"] = partial(dashboard.refresh, table, panels)
    start_hourly_stance(
        messages, scorer, table, options, quarantine, **job_kwargs
    ).wait()


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert the hourly totals of the raw tables into the hourly table."""
    inputs = Inputs(spark, args.data)
    totals = aggregate_hourly_totals(
        inputs.feed.labelled(inputs.gate, _build_scorer(inputs, args))
    )
    return maintenance.backfill(_open_result_table(spark, args), totals)


def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recompute the hourly totals and correct the rows that missed late-arriving messages."""
    return maintenance.repair(
        _open_result_table(spark, args), _recompute_hourly_totals(spark, args)
    )


def relabel(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the contents of the hourly table with totals recomputed using another model."""
    if args.table.startswith(CATALOG_SCHEME):
        raise SystemExit("relabel deletes keys, so it needs a table in a folder")
    return maintenance.relabel(
        open_hourly_table(Folder(spark, args.table)),
        _recompute_hourly_totals(spark, args),
    )


def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the dashboard's panels from the hourly table."""
    panels = PanelStore(Folder(spark, args.panels))
    dashboard.refresh(_open_result_table(spark, args), panels)
    return panels.read("headline")


def import_dumps(spark: SparkSession, args: Arguments) -> None:
    """Merge JSON comment dumps into the comment archive and quarantine corrupt records."""
    dumps = DumpStore(Folder(spark, args.dumps), RAW_COMMENT_SCHEMA)
    CommentArchive(Folder(spark, args.archive)).create().load(dumps.read(args.days))
    quarantine = AppendLog(
        Folder(spark, args.quarantine) / "dumps", CORRUPT_RECORD_SCHEMA
    )
    quarantine.append(dumps.damaged(args.days), generate_entry_name())


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a stance model on the labelled examples, save it and evaluate it on the test split."""
    inputs = Inputs(spark, args.data)
    model_folder = Folder(spark, args.save_to)
    if args.method == "tune":
        return training.tune(inputs.examples, model_folder)
    scorer = training.train_and_save(inputs.examples, model_folder)
    return evaluation.classification_report(
        training.predict_test_split(inputs.examples, scorer)
    )


def evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report a model's precision, recall and F1 on the test split."""
    inputs = Inputs(spark, args.data)
    scorer = load_scorer(inputs, args.model)
    return evaluation.classification_report(
        training.predict_test_split(inputs.examples, scorer)
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query."""
    return get_all_queries()[args.name](spark, args.data)


_STREAM_OPTIONS = "--checkpoint --every --once --partitions"
_TOTALS_OPTIONS = "--data --model --labels --table"
_SOURCE_OPTIONS = "--source --topic-prefix"
_FILTER_OPTIONS = "--communities --literal-keywords"

_COMMAND_OPTIONS: dict[Callable, str] = {
    collect: f"kind --data --broker --topic-prefix --quarantine {_FILTER_OPTIONS} {_STREAM_OPTIONS}",
    hourly: f"{_TOTALS_OPTIONS} {_SOURCE_OPTIONS} --quarantine {_STREAM_OPTIONS} --watermark --report --publish-to",
    backfill: f"{_TOTALS_OPTIONS} --out",
    repair: f"{_TOTALS_OPTIONS} {_SOURCE_OPTIONS} --out",
    relabel: f"{_TOTALS_OPTIONS} {_SOURCE_OPTIONS} --out",
    refresh: "--table --panels --out",
    import_dumps: "--dumps --days --archive --quarantine",
    train: "--data --method --save-to --out",
    evaluate: "--data --model --out",
    query: "name --data --out",
}


def parse_arguments(argv: Sequence[str] | None) -> Arguments:
    """Parse command-line arguments. The result's `command` is the subcommand handler."""
    parser = argparse.ArgumentParser(prog="stancetide")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMAND_OPTIONS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if args.command is hourly and not args.checkpoint:
        parser.error("hourly needs --checkpoint")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand, then write its result to Parquet or print it."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=60)


def _build_run_options(spark: SparkSession, args: Arguments) -> RunOptions:
    interval = None if args.once else args.every
    return RunOptions(
        Folder(spark, args.checkpoint), interval, partitions=args.partitions
    )


def _open_result_table(spark: SparkSession, args: Arguments) -> ResultTable:
    if args.table.startswith(CATALOG_SCHEME):
        return CatalogTable(spark, args.table.removeprefix(CATALOG_SCHEME))
    return open_hourly_table(Folder(spark, args.table))


def _recompute_hourly_totals(spark: SparkSession, args: Arguments) -> DataFrame:
    inputs = Inputs(spark, args.data)
    messages = _open_comments_topic(spark, args).read() if args.source else inputs.log
    return aggregate_hourly_totals(
        parse_and_label_messages(messages, _build_scorer(inputs, args))
    )


def _open_comments_topic(spark: SparkSession, args: Arguments) -> Topic:
    return open_topic(spark, args.source, args.topic_prefix + COMMENTS)


def _build_scorer(inputs: Inputs, args: Arguments) -> Scorer:
    scorer = load_scorer(inputs, args.model)
    return RenamedScorer(scorer, args.labels) if args.labels else scorer

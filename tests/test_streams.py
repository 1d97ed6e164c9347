"""Tests for late data, checkpoint recovery and batch replay in the streaming jobs."""

from dataclasses import replace

import pytest

from stancetide.operators.hourly import (
    aggregate_hourly_totals,
    parse_and_label_messages,
)
from stancetide.operators.messages import REJECTED_MESSAGE_SCHEMA
from stancetide.schemas import (
    ENVELOPE_SCHEMA,
    HOURLY_STANCE_SCHEMA,
    RAW_COMMENT_SCHEMA,
    RAW_POST_SCHEMA,
)
from stancetide.sources.append_log import AppendLog
from stancetide.sources.folders import Folder
from stancetide.sources.keyed_table import KeyedTable, open_hourly_table
from stancetide.sources.scratch import materialize
from stancetide.sources.topics import open_topic
from stancetide.streaming import hourly
from stancetide.streaming.authors import StanceTransitionCounter
from stancetide.streaming.jobs import RunOptions, for_each_batch
from stancetide.streaming.reports import JobReport
from stancetide.streaming.sinks import print_changes
from stancetide.streaming.stance_job import start_hourly_stance
from stancetide.streaming.threads import (
    EarlyCommentMatcher,
    ParentEnrichment,
    ThreadSessionizer,
)
from tests.builders import (
    FileStreamSource,
    epoch_at,
    comment,
    make_envelopes,
    make_df,
    make_lexicon_scorer,
    make_long_comments,
    to_naive_utc,
    make_payload,
    post,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def scorer(spark):
    return make_lexicon_scorer(spark)


@pytest.fixture
def topic(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "topic", ENVELOPE_SCHEMA)


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "feed", RAW_COMMENT_SCHEMA)


@pytest.fixture
def once(folder) -> RunOptions:
    return RunOptions(
        folder / "checkpoint", interval=None, partitions=2, state_on_disk=False
    )


def make_messages_at(*event_times: float) -> list[dict]:
    return make_envelopes(
        make_payload(timestamp=event_time) for event_time in event_times
    )


def collect_counts_by_hour(totals_df) -> dict[int, int]:
    return {
        date.hour: count
        for date, count in collect_sorted_rows(
            totals_df.select("date", "comments_count")
        )
    }


def test_late_messages_are_counted_until_watermark_closes_window(
    topic, scorer, folder, once
):
    table = open_hourly_table(folder / "hourly")
    batches = [
        ([epoch_at(10, 5), epoch_at(11, 14)], {10: 1, 11: 1}),
        ([epoch_at(10, 20), epoch_at(11, 15)], {10: 2, 11: 2}),
        ([epoch_at(10, 30), epoch_at(11, 1)], {10: 2, 11: 3}),
    ]
    options = replace(once, interval="0 seconds")
    with start_hourly_stance(topic.stream, scorer, table, options) as job:
        for event_times, expected in batches:
            topic.deliver(make_messages_at(*event_times))
            job.catch_up()
            assert collect_counts_by_hour(table.read()) == expected
        state_metrics = job.queries[-1].lastProgress.stateOperators[0]
        assert state_metrics.numRowsTotal == 1


@pytest.mark.parametrize("state_on_disk", [False, True])
def test_totals_and_watermark_are_recovered_after_crash(
    spark, topic, scorer, folder, once, crash_after_write, state_on_disk
):
    table = open_hourly_table(folder / "hourly")
    quarantine_dir = folder / "quarantine"
    options = replace(once, state_on_disk=state_on_disk)

    def start_job():
        return start_hourly_stance(topic.stream, scorer, table, options, quarantine_dir)

    # The last message is deliberately malformed.
    topic.deliver(
        make_messages_at(epoch_at(10), epoch_at(11, 30)) + make_envelopes([b"\xff{"])
    )
    start_job().wait()
    topic.deliver(make_messages_at(epoch_at(10), epoch_at(11)))
    crash_after_write(KeyedTable, "upsert", start_job)
    start_job().wait()
    start_job().wait()

    assert collect_counts_by_hour(table.read()) == {10: 1, 11: 2}
    rejected_df = AppendLog(quarantine_dir, REJECTED_MESSAGE_SCHEMA).read()
    assert collect_sorted_rows(rejected_df.select("value", "reason")) == [
        (b"\xff{", "malformed")
    ]
    assert not spark.streams.active
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_change_feed_is_idempotent_on_batch_replay(
    topic, scorer, folder, once, crash_after_write
):
    change_log = AppendLog(folder / "changes", hourly.HOURLY_CHANGE_SCHEMA)

    def start_job():
        return hourly.start_change_feed(topic.stream, scorer, change_log, once)

    topic.deliver(make_messages_at(epoch_at(10)))
    crash_after_write(AppendLog, "append", start_job)
    topic.deliver(make_envelopes([make_payload()], arrival=epoch_at(30)))
    start_job().wait()
    change_rows = collect_sorted_rows(
        change_log.read().select("delivery", "comments_count")
    )
    assert [(delivery.day, count) for delivery, count in change_rows] == [
        (18, 1),
        (19, 2),
    ]


def test_change_feed_prints_without_truncation(topic, scorer, folder, once, capsys):
    long_name = "community_" * 10
    topic.deliver(
        make_envelopes(make_payload(subreddit=f"{long_name}{i}") for i in range(30))
    )
    change_log = AppendLog(folder / "changes", hourly.HOURLY_CHANGE_SCHEMA)
    hourly.start_change_feed(topic.stream, scorer, change_log, once, echo=True).wait()
    assert capsys.readouterr().out.count(long_name) == 30


def test_console_sink_accepts_any_stream(topic, once, capsys):
    topic.deliver(make_messages_at(epoch_at(10), epoch_at(11)))
    print_changes(topic.stream.selectExpr("string(value)"), once).wait()
    assert capsys.readouterr().out.count("Harbour") == 2


@pytest.mark.parametrize("interval", [None, "0 seconds"])
def test_out_of_order_backlog_is_read_once_and_fully_counted(
    spark, scorer, folder, once, interval
):
    topic = open_topic(spark, folder.path, "comments")
    table = open_hourly_table(folder / "hourly")
    backlog_df = make_df(
        spark,
        make_messages_at(*(epoch_at(hour % 23) for hour in range(40))),
        ENVELOPE_SCHEMA,
    )
    for entry_name in ("first", "first", "second"):
        topic.publish(backlog_df.repartition(5), entry_name)
    assert len(topic.read().inputFiles()) == 10

    options = replace(once, interval=interval)
    with start_hourly_stance(
        topic.stream(), scorer, table, options, folder / "bad"
    ) as job:
        job.catch_up()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        aggregate_hourly_totals(parse_and_label_messages(topic.read(), scorer))
    )
    assert sum(collect_counts_by_hour(table.read()).values()) == 80
    sources = job.queries[-1].lastProgress.sources
    assert not any(topic.folder.path in source.description for source in sources)


def test_each_delivery_is_reported_exactly_once_after_crash(
    topic, scorer, folder, once, crash_after_write, caplog
):
    def start_job():
        table = open_hourly_table(folder / "hourly")
        report = JobReport(folder / "report")
        return start_hourly_stance(topic.stream, scorer, table, once, report=report)

    caplog.set_level("INFO", "stancetide")
    # Every message in the first delivery is deliberately invalid.
    topic.deliver(
        make_envelopes(
            [b"{", make_payload(timestamp=None), make_payload(subreddit=None)],
            epoch_at(1),
        )
    )
    start_job().wait()
    topic.deliver(
        make_envelopes(
            [make_payload(), make_payload(timestamp=epoch_at(12), id=None)],
            epoch_at(25),
        )
    )
    start_job().wait()
    topic.deliver(
        make_envelopes(
            [make_payload(), make_payload(), make_payload(timestamp=epoch_at(11, 1))],
            epoch_at(49),
        )
    )
    crash_after_write(KeyedTable, "upsert", start_job)
    topic.deliver(
        make_envelopes([make_payload(timestamp=epoch_at(11, 2))], epoch_at(73))
    )
    start_job().wait()

    report_rows = [
        (delivery.day, *metrics)
        for delivery, *metrics in collect_sorted_rows(
            JobReport(folder / "report").read()
        )
    ]
    assert report_rows == [
        (18, 3, 1, 1, 1, 0, 0, 0, None, 0),
        (19, 2, 0, 0, 0, 0, 2, 2, None, 1),
        (20, 3, 0, 0, 0, 2, 1, 1, to_naive_utc(epoch_at(11, 45)), 2),
        (21, 1, 0, 0, 0, 0, 1, 1, to_naive_utc(epoch_at(11, 45)), 3),
    ]
    assert "late=2, counted=1" in caplog.text


def test_staged_messages_are_cleaned_up_after_aggregation(topic, scorer, folder, once):
    options = replace(once, interval="0 seconds")
    with start_hourly_stance(
        topic.stream, scorer, open_hourly_table(folder / "hourly"), options
    ) as job:
        for _ in range(3):
            topic.deliver(make_messages_at(epoch_at(10)))
            job.catch_up()
            assert len((once.checkpoint / "staged").names()) == 1


def test_scratch_files_do_not_accumulate_across_batches(spark, topic, once):
    scratch_files = []
    options = replace(once, interval="0 seconds")

    def process_batch(batch_df, _):
        scratch_files.extend(materialize(batch_df).inputFiles())

    with for_each_batch(topic.stream, process_batch, options) as job:
        for _ in range(20):
            topic.deliver(make_messages_at(epoch_at(10)))
            job.catch_up()
    assert len(scratch_files) == 20 and not any(
        Folder(spark, path).exists() for path in scratch_files
    )


def test_hourly_window_is_appended_once_when_finalized(
    spark, topic, scorer, folder, once
):
    output_dir = folder / "closed"
    batches = [
        ([epoch_at(10), epoch_at(11, 14)], []),
        ([epoch_at(10), epoch_at(11, 15)], [2]),
        ([epoch_at(10), epoch_at(13)], [2, 2]),
    ]
    for event_times, expected in batches:
        topic.deliver(make_messages_at(*event_times))
        hourly.start_finalized_hourly_totals(
            topic.stream, scorer, output_dir, once
        ).wait()
        output_df = spark.read.schema(HOURLY_STANCE_SCHEMA).parquet(output_dir.path)
        assert [row[3] for row in collect_sorted_rows(output_df)] == expected


def test_distinct_totals_are_idempotent_on_batch_replay(
    topic, scorer, folder, once, crash_after_write
):
    table = hourly.open_distinct_hourly_table(folder / "hourly")

    def start_job():
        return hourly.start_distinct_hourly(topic.stream, scorer, table, once)

    topic.deliver(
        make_envelopes([make_payload(id="a", ups=None), make_payload(id="a", ups=100)])
    )
    start_job().wait()
    topic.deliver(
        make_envelopes(
            [make_payload(id="a", timestamp=epoch_at(5)), make_payload(id="b", ups=2)],
            epoch_at(9000),
        )
    )
    crash_after_write(KeyedTable, "upsert", start_job)
    topic.deliver(
        make_envelopes(
            [make_payload(id="b"), make_payload(id="c", ups=4), make_payload(id=None)],
            epoch_at(9001),
        )
    )
    start_job().wait()
    assert collect_sorted_rows(table.read().select("comments_count", "total_ups")) == [
        (3, 6)
    ]


def test_latest_author_stance_is_recovered_after_crash(
    topic, scorer, folder, once, crash_after_write
):
    transition_counter = StanceTransitionCounter(folder / "switches")

    def start_job():
        return transition_counter.start(topic.stream, scorer, once)

    topic.deliver(
        make_envelopes(
            make_payload(author="ada", body=body) for body in ("agreed", "never")
        )
    )
    crash_after_write(KeyedTable, "upsert", start_job)
    topic.deliver(
        make_envelopes([make_payload(author="ada", body="never")], arrival=epoch_at(13))
    )
    start_job().wait()
    assert collect_sorted_rows(transition_counter.read().drop("delivery")) == [
        ("against", "against", 1, 1),
        ("for", "against", 1, 1),
    ]


def test_reply_is_joined_to_parent_as_of_fetch_time(
    feed, folder, once, crash_after_write
):
    enrichment = ParentEnrichment(folder / "enrichment")

    def make_parent(body: str, hour: int) -> dict:
        return comment("parent", body=body, retrieved_at=to_naive_utc(epoch_at(hour)))

    def make_reply(comment_id: str, hour: int) -> dict:
        return comment(
            comment_id, parent_id="t1_parent", retrieved_at=to_naive_utc(epoch_at(hour))
        )

    feed.deliver(
        [make_reply("early", 1), make_parent("draft", 2), make_reply("same instant", 2)]
    )
    crash_after_write(AppendLog, "append", lambda: enrichment.start(feed.stream, once))
    feed.deliver(
        [
            make_reply("same instant", 2),
            make_reply("late", 900),
            make_parent("edit", 901),
        ]
    )
    enrichment.start(feed.stream, once).wait()
    assert collect_sorted_rows(enrichment.read().select("id", "parent_content")) == [
        ("early", None),
        ("late", "draft"),
        ("same instant", "draft"),
    ]


def test_parent_lookup_prunes_unneeded_archive_entries(spark, folder, tmp_path):
    enrichment = ParentEnrichment(folder)
    for name in ("needed", "unneeded"):
        enrichment.process(
            make_df(spark, [comment(name, body=name)], RAW_COMMENT_SCHEMA), name
        )
    # Add a corrupt file so that any read of this entry fails.
    (tmp_path / "archive" / "unneeded" / "broken.parquet").write_text("not Parquet")
    enrichment.process(
        make_df(spark, [comment("reply", parent_id="t1_needed")], RAW_COMMENT_SCHEMA),
        "last",
    )
    assert collect_sorted_rows(enrichment.read().select("id", "parent_content")) == [
        ("reply", "needed")
    ]


def test_unreferenced_archived_comments_are_not_shuffled(spark, folder, shuffled_bytes):
    enrichment = ParentEnrichment(folder)
    archived_rows = make_long_comments("old", 300)
    enrichment.process(make_df(spark, archived_rows, RAW_COMMENT_SCHEMA), "first")
    replies_df = make_df(
        spark, [comment("reply", parent_id="t1_old7")], RAW_COMMENT_SCHEMA
    )
    assert shuffled_bytes(lambda: enrichment.process(replies_df, "second")) < 300_000
    assert collect_sorted_rows(enrichment.read()["id", "parent_content"]) == [
        ("reply", archived_rows[7]["body"])
    ]


def test_archive_deduplication_shuffles_only_duplicate_fetches(
    spark, folder, shuffled_bytes
):
    enrichment = ParentEnrichment(folder)
    fetched_rows = make_long_comments("new", 300)
    batch_df = make_df(spark, fetched_rows + fetched_rows[:2], RAW_COMMENT_SCHEMA)
    assert shuffled_bytes(lambda: enrichment.process(batch_df, "first")) < 300_000
    assert collect_sorted_rows(enrichment.archive.read()) == collect_sorted_rows(
        make_df(spark, fetched_rows, RAW_COMMENT_SCHEMA)
    )


def test_early_comment_join_handles_any_arrival_order_and_duplicates(
    spark, feed, folder, once, tmp_path, crash_after_write
):
    post_source = FileStreamSource(spark, tmp_path / "posts", RAW_POST_SCHEMA)
    matcher = EarlyCommentMatcher(folder / "early")
    delays = {"before": -1, "at once": 0, "after": 3600, "last": 3599.5}
    comments = [
        comment(comment_id, created_utc=epoch_at(10, 20, delay))
        for comment_id, delay in delays.items()
    ]

    def start_job():
        return matcher.start(feed.stream, post_source.stream, once)

    feed.deliver(comments[:3] * 2)
    start_job().wait()
    post_source.deliver([post("p1", created_utc=epoch_at(10, 20))] * 2)
    crash_after_write(AppendLog, "append", start_job)
    feed.deliver(comments)
    start_job().wait()
    assert collect_sorted_rows(matcher.matches.read()) == [
        ("p1", "at once", 0.0),
        ("p1", "last", 3599.5),
    ]


def test_comment_matches_only_nearest_version_of_post(
    spark, feed, folder, once, tmp_path
):
    post_source = FileStreamSource(spark, tmp_path / "posts", RAW_POST_SCHEMA)
    matcher = EarlyCommentMatcher(folder / "early")
    post_source.deliver(
        [post("p1", created_utc=epoch_at(10, minute)) for minute in range(60)]
    )
    feed.deliver([comment("c1", created_utc=epoch_at(10, 40, 7))])
    matcher.start(feed.stream, post_source.stream, once).wait()
    assert collect_sorted_rows(matcher.matches.read()) == [("p1", "c1", 7.0)]


def test_new_job_does_not_drop_pre_epoch_comments_as_late(feed, folder, once):
    sessionizer = ThreadSessionizer(folder / "slots")
    feed.deliver(
        [comment("c", created_utc=event_time) for event_time in (-9000.0, -1800.0, 0.0)]
    )
    sessionizer.start(feed.stream, once).wait()
    assert [row[3] for row in collect_sorted_rows(sessionizer.read())] == [1, 2]


def test_out_of_order_comment_merges_two_sessions(feed, folder, once):
    sessionizer = ThreadSessionizer(folder / "slots")
    options = replace(once, watermark="1 day")
    batches = [
        ([epoch_at(10), epoch_at(11), epoch_at(11, 30, 0.5)], [1, 1, 1]),
        ([epoch_at(10, 30)], [3, 1]),
    ]
    for event_times, expected_sizes in batches:
        feed.deliver(
            [comment("c", created_utc=event_time) for event_time in event_times]
        )
        sessionizer.start(feed.stream, options).wait()
        assert [
            row[3] for row in collect_sorted_rows(sessionizer.read())
        ] == expected_sizes

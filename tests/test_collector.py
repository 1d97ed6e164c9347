"""Tests for collecting, routing and archiving fetched records."""

import pytest

from stancetide.operators.archives import CommentArchive, PostArchive
from stancetide.operators.collection import CommentFeed
from stancetide.operators.topic import TopicFilter
from stancetide.schemas import RAW_COMMENT_SCHEMA, RAW_POST_SCHEMA
from stancetide.sources.dumps import DumpStore
from stancetide.sources.keyed_table import KeyedTable
from stancetide.sources.tables import TableReader
from stancetide.sources.topics import FolderTopic
from stancetide.streaming.collector import Collector
from stancetide.streaming.jobs import RunOptions
from stancetide.streaming.live_collector import LiveCollector, union_feeds
from stancetide.streaming.posts import start_post_archive
from tests.builders import (
    FileStreamSource,
    epoch_at,
    comment,
    make_df,
    make_long_comments,
    to_naive_utc,
    post,
    write_tables,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def collector_of(spark, folder, tmp_path):
    def make_collector(communities, **tables) -> Collector:
        reader = TableReader(spark, write_tables(tmp_path / "data", **tables))
        return Collector(
            reader, communities, (folder / "topics").path, folder / "quarantine"
        )

    return make_collector


def test_comments_are_filtered_enriched_or_rejected(collector_of):
    collector = collector_of(
        ["HARBOUR"],
        raw_submissions=[post("p1", author=None), post("p2", title="Cooking")],
        raw_comments=[
            comment("deleted", author=None, body="first draft"),
            comment(
                "deleted",
                author=None,
                body="edited",
                retrieved_at=to_naive_utc(epoch_at(11)),
            ),
            comment("reply", parent_id="t1_deleted"),
            comment("reply", parent_id="t1_deleted"),
            comment("p1", parent_id="t1_never_fetched"),
            comment("top", parent_id="t3_p1"),
            comment("off topic", link_id="t3_p2", body="Velmar"),
            comment("lost", link_id="t3_p3"),
            comment("unwatched", subreddit="Elsewhere", author=None),
        ],
    )
    collector.run("comments")
    assert collect_sorted_rows(
        collector.published("comments").select("id", "parent_content")
    ) == [
        ("p1", None),
        ("reply", "edited"),
        ("reply", "edited"),
        ("top", None),
    ]
    assert collect_sorted_rows(
        collector.rejects("comments").read().select("id", "body", "reason")
    ) == [
        ("deleted", "edited", "no_author"),
        ("deleted", "first draft", "no_author"),
        ("lost", "agreed", "no_post"),
    ]


def test_unreferenced_posts_are_pruned_before_topic_filter(spark):
    class SpyTopicFilter(TopicFilter):
        def apply(self, posts, text):
            assert collect_sorted_rows(posts.select("id")) == [("p1",)]
            return super().apply(posts, text)

    comment_rows = [
        comment("c1"),
        comment("c2", link_id="t3_p2", subreddit="Elsewhere"),
    ]
    comments_df = make_df(spark, comment_rows, RAW_COMMENT_SCHEMA)
    posts_df = make_df(spark, [post("p1"), post("p2"), post("p3")], RAW_POST_SCHEMA)
    feed = CommentFeed(comments_df, comments_df, posts_df, ["Harbour"])
    assert feed.messages(SpyTopicFilter(["velmar"], [])).count() == 1


def test_filtered_out_comments_are_not_shuffled(collector_of, shuffled_bytes):
    off_topic_comments = make_long_comments("off", 300, link_id="t3_p2")
    other_comments = [
        comment("reply", parent_id="t1_off7"),
        comment("lost", link_id="t3_p3"),
    ]
    collector = collector_of(
        "all",
        raw_submissions=[post("p1"), post("p2", title="Cooking")],
        raw_comments=off_topic_comments + other_comments,
    )
    assert shuffled_bytes(lambda: collector.run("comments")) < 300_000
    published_df = collector.published("comments")["id", "parent_content"]
    assert collect_sorted_rows(published_df) == [
        ("reply", off_topic_comments[7]["body"])
    ]
    assert collect_sorted_rows(
        collector.rejects("comments").read()["id", "reason"]
    ) == [("lost", "no_post")]


def test_repeated_post_text_is_stored_compactly_in_topic(collector_of):
    text = make_long_comments("post", 1)[0]["body"]
    collector = collector_of(
        "all",
        raw_submissions=[post("p1", selftext=text)],
        raw_comments=[comment(f"c{i}") for i in range(200)],
    )
    collector.run("comments")
    assert (
        collect_sorted_rows(collector.published("comments").select("submission_text"))
        == [(text,)] * 200
    )
    assert collector.topic("comments").folder.size() < 20 * len(text)


def test_comment_arriving_before_post_is_published_exactly_once_across_crashes(
    spark, collector_of, folder, tmp_path, crash_after_write
):
    comment_source = FileStreamSource(spark, tmp_path / "comments", RAW_COMMENT_SCHEMA)
    post_source = FileStreamSource(spark, tmp_path / "posts", RAW_POST_SCHEMA)
    collector = collector_of(["harbour"])
    options = RunOptions(folder / "checkpoint", interval=None, partitions=2)

    def start_job():
        feed_df = union_feeds(comment_source.stream, post_source.stream)
        return LiveCollector(collector, folder / "archive").start(feed_df, options)

    early_comment = comment("early", parent_id="t1_parent")
    comment_source.deliver(
        [
            early_comment,
            early_comment,
            comment("orphan", link_id="t3_p9"),
            comment("x", author=None),
        ]
    )
    start_job().wait()
    assert collector.published("comments").isEmpty()
    comment_source.deliver([comment("parent", body="question", subreddit="Elsewhere")])
    post_source.deliver([post("p1", retrieved_at=to_naive_utc(epoch_at(30)))])
    crash_after_write(FolderTopic, "publish", start_job)
    crash_after_write(KeyedTable, "delete", start_job)
    post_source.deliver(
        [post("p1", title="Edited", retrieved_at=to_naive_utc(epoch_at(60)))]
    )
    start_job().wait()

    assert collect_sorted_rows(collector.published("comments").select("id")) == [
        ("early",),
        ("early",),
    ]
    assert collect_sorted_rows(
        collector.rejects("comments").read()["id", "reason"]
    ) == [("x", "no_author")]
    outcomes_df = LiveCollector(collector, folder / "archive").outcomes()
    columns = "id", "outcome", "day(decided_on)", "parent_content", "submission_title"
    assert collect_sorted_rows(outcomes_df.selectExpr(*columns)) == [
        *[("early", "published", 19, "question", "Velmar votes")] * 2,
        ("orphan", "waiting", None, None, None),
        ("x", "no_author", 18, None, None),
    ]


def test_micro_batch_shuffles_only_published_or_stored_texts(
    spark, collector_of, folder, shuffled_bytes
):
    live_collector = LiveCollector(collector_of(["harbour"]), folder / "archive")
    posts_df = make_df(
        spark, [post("p1"), post("p2", title="Cooking")], RAW_POST_SCHEMA
    )

    def process_batch(comments: list[dict], batch_id: str) -> None:
        live_collector.process(
            union_feeds(make_df(spark, comments, RAW_COMMENT_SCHEMA), posts_df),
            batch_id,
        )

    archived_comments = make_long_comments("old", 1000, link_id="t3_p2")
    # Each text is shuffled once, when it is written to the archive.
    assert (
        shuffled_bytes(lambda: process_batch(archived_comments, "first")) < 12_000_000
    )
    # Use enough parent IDs that their hash buckets cover half the archive, though only one matches.
    replies = [comment(f"new{i}", parent_id=f"t1_old{i}") for i in range(999, 4000)]
    assert shuffled_bytes(lambda: process_batch(replies, "second")) < 2_000_000
    published_df = live_collector.outcomes().filter("outcome = 'published'")
    assert published_df.count() == len(replies)
    assert collect_sorted_rows(published_df["id", "parent_content"].dropna()) == [
        ("new999", archived_comments[-1]["body"])
    ]


def test_comments_without_duplicates_are_archived_without_shuffle(
    spark, collector_of, folder, shuffled_bytes
):
    live_collector = LiveCollector(collector_of(["harbour"]), folder / "archive")
    unique_comments = make_long_comments("once", 300, link_id="t3_p2")
    edited_comment = comment(
        "again", body="edited", retrieved_at=to_naive_utc(epoch_at(40))
    )
    comments_df = make_df(
        spark,
        [
            *unique_comments,
            edited_comment,
            edited_comment,
            comment("again", body="first"),
        ],
        RAW_COMMENT_SCHEMA,
    )
    posts_df = make_df(
        spark, [post("p1"), post("p2", title="Cooking")], RAW_POST_SCHEMA
    )
    assert (
        shuffled_bytes(
            lambda: live_collector.process(union_feeds(comments_df, posts_df), "first")
        )
        < 300_000
    )
    expected = sorted(
        (row["id"], row["body"]) for row in [*unique_comments, edited_comment]
    )
    assert collect_sorted_rows(live_collector.comments.read()["id", "body"]) == expected
    assert (
        collect_sorted_rows(
            live_collector.outcomes().filter("id = 'again'").select("outcome")
        )
        == [("published",)] * 3
    )
    assert live_collector.topic.read().count() == 3


def test_posts_and_submissions_aliases_append_to_same_topic(collector_of, folder):
    collector = collector_of(
        "all", raw_submissions=[post("p1"), post("p2", author=None)]
    )
    collector.run("posts")
    collector.run("submissions")
    assert (folder / "topics").names() == ["posts"]
    assert collect_sorted_rows(collector.published("posts").select("id")) == [
        ("p1",),
        ("p1",),
    ]
    assert collector.rejects("posts").read().count() == 2


def test_unknown_record_kind_raises_before_writing(collector_of, folder):
    with pytest.raises(ValueError, match="unknown record kind"):
        collector_of("all").run("likes")
    assert folder.names() == ["data"]


def test_restart_is_idempotent_and_new_checkpoint_republishes(collector_of, folder):
    collector = collector_of("all", raw_submissions=[post("p1")])
    for checkpoint, expected_count in [("first", 1), ("first", 1), ("second", 2)]:
        collector.start("posts", RunOptions(folder / checkpoint, interval=None)).wait()
        assert collector.published("posts").count() == expected_count


def test_collector_accepts_json_dumps_as_source(spark, collector_of, folder):
    preview = {"images": [{"source": {"url": "https://example.test/1.png"}}]}
    dumps = DumpStore(folder / "dumps", RAW_POST_SCHEMA)
    dumps.write(make_df(spark, [post("dumped", preview=preview)], RAW_POST_SCHEMA))
    collector = collector_of("all", raw_submissions=[post("p1")])
    collector.start(
        "posts", RunOptions(folder / "progress", interval=None), dumps.stream()
    ).wait()
    assert collect_sorted_rows(
        collector.published("posts").select("id", "preview")
    ) == [("dumped", "https://example.test/1.png")]


def test_dump_merge_keeps_latest_record_regardless_of_load_order(spark, folder):
    old_version = comment("c1", body="first draft")
    new_version = comment(
        "c1", body=None, ups=None, retrieved_at=to_naive_utc(epoch_at(30, 0, 0.000001))
    )
    other_comment = comment(
        "c2", body=' \r\n"é\\ 🙂\u2028', author="", created_utc=epoch_at(1, 0, 0.1)
    )
    dumps = DumpStore(folder / "dumps", RAW_COMMENT_SCHEMA)
    dumps.write(
        make_df(
            spark,
            [old_version, new_version, other_comment, other_comment],
            RAW_COMMENT_SCHEMA,
        )
    )
    first_day, second_day = dumps.days()

    archive = CommentArchive(folder / "archive").create()
    for days in ([second_day], [], [first_day], [first_day]):
        archive.load(dumps.read(days))

    assert collect_sorted_rows(archive.read()) == collect_sorted_rows(
        make_df(spark, [new_version, other_comment], RAW_COMMENT_SCHEMA)
    )


def test_post_archive_keeps_latest_version_across_restarts(spark, folder, tmp_path):
    source = FileStreamSource(spark, tmp_path / "feed", RAW_POST_SCHEMA)
    archive = PostArchive(folder / "archive")
    options = RunOptions(folder / "checkpoint", interval=None)
    edited_post = post("p1", title=None, retrieved_at=to_naive_utc(epoch_at(30)))
    for batch in ([edited_post], [post("p1"), post("p2")]):
        source.deliver(batch)
        start_post_archive(
            source.stream, TopicFilter(["velmar"], []), archive, options
        ).wait()
    retrieved_at = post("p1")["retrieved_at"]
    assert collect_sorted_rows(
        archive.read().select("id", "title", "on_topic", "first_seen", "last_seen")
    ) == [
        ("p1", None, False, retrieved_at, to_naive_utc(epoch_at(30))),
        ("p2", "Velmar votes", True, retrieved_at, retrieved_at),
    ]

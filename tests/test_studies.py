"""Tests for audits and author, vocabulary, model input and thread analyses, using hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stancetide.models.subwords import SubwordEncoder, SubwordScorer
from stancetide.operators import audience, audits, model_inputs, threads, vocabulary
from stancetide.operators.hourly import parse_and_label_messages
from stancetide.plans.hourly import literal_gate_hourly_stance
from stancetide.schemas import (
    ENVELOPE_SCHEMA,
    RAW_COMMENT_SCHEMA,
    RAW_POST_SCHEMA,
    VOCABULARY_ENTRY_SCHEMA,
)
from tests.builders import (
    VOCABULARY,
    epoch_at,
    comment,
    make_envelopes,
    make_df,
    make_lexicon_scorer,
    to_naive_utc,
    make_payload,
    post,
    write_tables,
)
from tests.comparing import collect_sorted_rows

FIRST_DAY = date(2024, 3, 18)


@pytest.fixture(scope="module")
def messages(spark):
    """Return a factory that builds a DataFrame of labelled messages from payloads in arrival order."""
    scorer = make_lexicon_scorer(spark)
    return lambda *payloads: parse_and_label_messages(
        make_df(spark, make_envelopes(payloads), ENVELOPE_SCHEMA), scorer
    )


@pytest.fixture(scope="module")
def short_model(spark) -> SubwordScorer:
    """Return a scorer limited to 12 subword tokens; the headings of a request without context use 10."""
    return SubwordScorer(
        make_df(spark, VOCABULARY, VOCABULARY_ENTRY_SCHEMA), max_length=14
    )


def comments(spark, *rows):
    return make_df(spark, rows, RAW_COMMENT_SCHEMA)


def test_duplicate_inflation_is_attributed_to_hour_of_duplicate(messages):
    messages_df = messages(
        *(
            make_payload(id="a", ups=1),
            make_payload(id="a", ups=5, timestamp=epoch_at(11)),
        ),
        *(
            make_payload(id="b", timestamp=epoch_at(11)),
            make_payload(id=None),
            make_payload(id=None),
        ),
    )
    assert collect_sorted_rows(audits.audit_duplicate_inflation(messages_df)) == [
        (to_naive_utc(epoch_at(11)), "Harbour", 2, 1, 5, 0.5)
    ]


def test_message_is_counted_as_lost_when_watermark_reaches_window_end(messages):
    messages_df = messages(
        make_payload(timestamp=epoch_at(11, 15)),
        make_payload(timestamp=epoch_at(10, 59), ups=7),
    )
    assert collect_sorted_rows(audits.audit_watermark_loss(messages_df, [15, 16])) == [
        (15, 2, 1, 7, 0.5),
        (16, 2, 0, 0, 0.0),
    ]


def test_upvote_staleness_compares_first_and_last_fetch(spark):
    later_fetch = {"retrieved_at": to_naive_utc(epoch_at(20))}
    last_fetch = {"retrieved_at": to_naive_utc(epoch_at(30))}
    comments_df = comments(
        spark,
        *(
            comment("grew", ups=1),
            comment("grew", ups=50, **later_fetch),
            comment("grew", ups=9, **last_fetch),
        ),
        *(comment("fell", ups=3), comment("fell", ups=1, body="edited", **later_fetch)),
        *(comment("unrated", ups=None), comment("unrated", **later_fetch)),
        *[comment("once", subreddit="HARBOUR")] * 2,
    )
    assert collect_sorted_rows(audits.audit_upvote_staleness(comments_df)) == [
        ("harbour", 4, 3, 1, 6, 3.0)
    ]


def test_literal_filter_misses_inflected_keywords_and_timestamp_rounding_shifts_hour(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        raw_submissions=[post("p1"), post("p2", title="Sluices")],
        raw_comments=[
            comment("c1", created_utc=epoch_at(7, 59, 59)),
            comment("c2", link_id="t3_p2"),
        ],
    )
    totals_df = literal_gate_hourly_stance(spark, data_dir)
    assert collect_sorted_rows(totals_df) == [
        (to_naive_utc(epoch_at(8)), "Harbour", "for", 1, 1)
    ]


def test_top_comments_use_latest_message_and_break_ties_by_id(messages):
    id_ups_pairs = [("c", 99), ("b", 5), ("a", 5), ("c", 1), ("d", None)]
    messages_df = messages(
        *(make_payload(id=comment_id, ups=ups) for comment_id, ups in id_ups_pairs),
        make_payload(body=None, ups=50),
    )
    top_df = audience.get_top_comments(messages_df, limit=2)
    assert collect_sorted_rows(top_df["label", "rank", "id"]) == [
        ("for", 1, "a"),
        ("for", 2, "b"),
    ]


def test_author_is_counted_once_under_most_frequent_stance(messages):
    author_bodies = [
        ("ada", "never"),
        ("ada", "never"),
        ("ada", "agreed"),
        (None, "never"),
    ]
    author_bodies += [("bo", "never"), ("bo", "agreed"), ("cy", "agreed")]
    payloads = (
        make_payload(id=str(i), author=author, body=body)
        for i, (author, body) in enumerate(author_bodies)
    )
    messages_df = messages(*payloads)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            audience.summarize_stance_by_activity(messages_df)
        )
    ] == [
        ("for", 1, 1, 1),
        ("against", 1, 3, 2),
        ("for", 1, 2, 1),
    ]


def test_overlap_is_computed_only_for_monitored_communities(spark):
    authors_by_subreddit = {
        "Harbour": ["ada", "ada", "bo", None],
        "MILL": ["ada", "cy", "di", None],
    }
    rows = [
        comment("c", subreddit=subreddit, author=author)
        for subreddit in authors_by_subreddit
        for author in authors_by_subreddit[subreddit]
    ]
    overlap_df = audience.compute_community_overlap(comments(spark, *rows), ["harbour"])
    assert collect_sorted_rows(overlap_df) == [("harbour", "mill", False, 1, 0.25)]


def test_vocabulary_counts_term_and_document_frequency_separately(spark):
    bodies = ["The votes, the VOTES", "voting votes tide", None]
    comments_df = comments(
        spark, *(comment(str(i), body=body) for i, body in enumerate(bodies))
    )
    assert collect_sorted_rows(
        vocabulary.build_stemmed_vocabulary(comments_df, ["the"])
    ) == [
        ("tide", "tide", 1, 1),
        ("votes", "vote", 3, 2),
        ("voting", "vote", 1, 1),
    ]
    assert collect_sorted_rows(
        vocabulary.find_frequent_stems(comments_df, ["the"], least_share=0.8)
    ) == [("vote", 4, 5)]


def test_stems_are_scored_against_other_stances_and_previous_day(messages):
    hour_bodies = [
        (1, "agreed tides tide"),
        (25, "agreed tide"),
        (25, "never tide"),
        (73, "never"),
    ]
    messages_df = messages(
        *(
            make_payload(timestamp=epoch_at(hour), body=body)
            for hour, body in hour_bodies
        )
    )
    assert collect_sorted_rows(
        vocabulary.find_distinctive_stems(messages_df, ["agreed", "never"])
    ) == [
        ("against", "tide", 1, 1, 2, 1 / 12),
        ("for", "tide", 1, 2, 1, 2 / 11),
    ]
    trending_df = vocabulary.find_trending_stems(messages_df, ["agreed"], limit=1).drop(
        "rank"
    )
    assert [(day.day, *rest) for day, *rest in collect_sorted_rows(trending_df)] == [
        (18, "tide", 1, 0, 1 / 10),
        (19, "tide", 2, 1, 2 / 11),
        (21, "never", 1, 0, 1 / 10),
    ]


def test_longer_context_truncates_comment_in_model_input(messages, short_model):
    titles = ["", "the", "the the"]
    messages_df = messages(
        *(
            make_payload(submission_title=title, body="agreed agreed")
            for title in titles
        )
    )
    audit_df = model_inputs.audit_truncation(messages_df, short_model.encoder)
    assert collect_sorted_rows(audit_df) == [("Harbour", 3, 2, 1, 6, 3)]


def test_model_health_averages_truncation_margin_and_agreement(
    spark, messages, short_model
):
    messages_df = messages(
        make_payload(body="agreed agreed"),
        make_payload(body="the the never"),
        make_payload(body=None),
    )
    health_df = model_inputs.compute_daily_model_health(
        messages_df, make_lexicon_scorer(spark), short_model
    )
    assert collect_sorted_rows(health_df) == [
        (FIRST_DAY, 2, 0.5, pytest.approx((4 / 14 + 0) / 2), 0.5)
    ]


def test_parent_context_can_change_predicted_label(spark, messages):
    messages_df = messages(
        make_payload(),
        make_payload(parent_content=""),
        make_payload(parent_content="never never"),
    )
    assert collect_sorted_rows(
        model_inputs.measure_context_effect(messages_df, make_lexicon_scorer(spark))
    ) == [
        (False, "for", "for", 1, 1.0),
        (True, "against", "for", 1, 0.5),
        (True, "for", "for", 1, 0.5),
    ]


def test_each_cjk_ideograph_is_a_separate_token(spark):
    encoder = SubwordEncoder.from_table(
        make_df(spark, VOCABULARY, VOCABULARY_ENTRY_SCHEMA)
    )
    rows = [
        (f"the{chr(code_point)}the",)
        for code_point in (0x4E00, 0x2CEB0, 0x2EBF0, 0x30000, 0x323AF)
    ]
    counts_df = spark.createDataFrame(rows, "text string").select(
        encoder.count_pieces(F.col("text"))
    )
    assert collect_sorted_rows(counts_df) == [(3,)] * 5


def test_thread_coverage_counts_only_comments_created_before_post_fetch(spark):
    comments_df = comments(
        spark,
        comment("early", created_utc=epoch_at(9, 31), parent_id="t1_gone"),
        comment("later", parent_id="t1_early"),
        comment("lost", link_id="t3_p2"),
    )
    posts_df = make_df(
        spark,
        [post("p1", num_comments=4), post("p3", num_comments=None)],
        RAW_POST_SCHEMA,
    )
    assert collect_sorted_rows(
        threads.compute_thread_coverage(comments_df, posts_df)
    ) == [
        ("t3_p1", True, 2, 1, 4, 3),
        ("t3_p2", False, 1, 0, None, None),
        ("t3_p3", True, 0, 0, None, None),
    ]


def test_thread_summary_reply_matrix_subtrees_and_components(spark):
    comments_df = comments(
        spark,
        comment("a", author="ada", body="for"),
        comment("b", author="bo", body="against", parent_id="t1_a", ups=4),
        comment("c", author="cy", body="against", parent_id="t1_a", ups=None),
        comment("d", author="ada", body="for", parent_id="t1_b", ups=2),
        comment("e", author=None, body="for", parent_id="t1_a", ups=-1),
    ).withColumn("label", F.col("body"))
    posts_df = make_df(spark, [post("p1"), post("quiet")], RAW_POST_SCHEMA)

    assert collect_sorted_rows(threads.summarize_threads(comments_df, posts_df)) == [
        ("p1", 5, 3, 0, 3, 2, 6, 2 / 3),
        ("quiet", 0, 0, 0, 0, 0, None, None),
    ]
    assert collect_sorted_rows(
        threads.compute_reply_stance_matrix(comments_df).drop("subreddit")
    ) == [
        ("against", "for", 1, 2.0, 1.0),
        ("for", "against", 2, 4.0, 2 / 3),
        ("for", "for", 1, -1.0, 1 / 3),
    ]
    assert collect_sorted_rows(threads.aggregate_subtrees(comments_df)) == [
        ("a", 3, 4, 2, 2, 2, 5),
        ("b", 1, 1, 1, 1, 0, 2),
    ]
    assert collect_sorted_rows(threads.find_mutual_reply_components(comments_df)) == [
        ("t3_p1", "ada", 2, 1)
    ]

"""Check that every query with an exact result returns the same rows as its DuckDB SQL."""

from operator import attrgetter

import pytest

from stancetide.plans import (
    audience,
    audience_sql,
    collection,
    collection_sql,
    dashboard,
    dashboard_sql,
    hourly,
    hourly_sql,
    labels,
    labels_sql,
    messages,
    messages_sql,
    streams,
    streams_sql,
    threads,
    threads_sql,
    words,
    words_sql,
)
from tests.builders import make_edge_case_tables, write_tables
from tests.comparing import assert_results_equal, run_sql

SQL_BY_QUERY = {
    collection.collect_comments: collection_sql.PUBLISHED_COMMENTS,
    collection.collect_submissions: collection_sql.PUBLISHED_POSTS,
    collection.route_by_kind: collection_sql.MESSAGES_PER_TOPIC,
    collection.comment_rejects: collection_sql.REJECTED_COMMENTS,
    collection.collector_funnel: collection_sql.COLLECTOR_FUNNEL,
    collection.parent_context: collection_sql.PARENT_CONTEXT,
    collection.merge_submission_archive: collection_sql.POST_ARCHIVE,
    collection.upvote_staleness: collection_sql.UPVOTE_STALENESS,
    messages.parse_comment_messages: messages_sql.ACCEPTED_MESSAGES,
    messages.message_rejects: messages_sql.REJECTED_MESSAGES,
    messages.duplicate_inflation: messages_sql.DUPLICATE_INFLATION,
    messages.watermark_loss: messages_sql.WATERMARK_LOSS,
    hourly.hourly_stance: hourly_sql.HOURLY_STANCE,
    hourly.hourly_stance_float32: hourly_sql.HOURLY_STANCE_FLOAT32,
    hourly.literal_gate_hourly_stance: hourly_sql.HOURLY_STANCE_WITH_LITERAL_GATE,
    hourly.backfill_hourly_stance: hourly_sql.BACKFILLED_TABLE,
    hourly.relabel_hourly_stance: hourly_sql.RELABELLING_CHANGES,
    hourly.repair_late_hours: hourly_sql.LATE_HOUR_REPAIRS,
    dashboard.refresh_dashboard: dashboard_sql.HEADLINE,
    dashboard.comments_by_community: dashboard_sql.COMMENTS_BY_COMMUNITY,
    dashboard.comments_by_label: dashboard_sql.COMMENTS_BY_LABEL,
    dashboard.top_communities: dashboard_sql.TOP_COMMUNITIES,
    dashboard.cumulative_by_label: dashboard_sql.CUMULATIVE_BY_LABEL,
    dashboard.leading_label: dashboard_sql.LEADING_LABEL,
    dashboard.community_stance_mix: dashboard_sql.COMMUNITY_STANCE_MIX,
    dashboard.daily_stance_rollup: dashboard_sql.DAILY_ROLLUP,
    dashboard.rolling_stance_share: dashboard_sql.ROLLING_SHARE,
    dashboard.volume_spikes: dashboard_sql.VOLUME_SPIKES,
    audience.top_comments: audience_sql.TOP_COMMENTS,
    audience.stance_by_author_activity: audience_sql.STANCE_BY_AUTHOR_ACTIVITY,
    audience.community_author_overlap: audience_sql.COMMUNITY_AUTHOR_OVERLAP,
    words.content_tokens: words_sql.CONTENT_TOKENS,
    words.stemmed_vocabulary: words_sql.STEMMED_VOCABULARY,
    words.approx_frequent_stems: words_sql.FREQUENT_STEMS,
    words.distinctive_stems_by_stance: words_sql.DISTINCTIVE_STEMS,
    words.trending_stems: words_sql.TRENDING_STEMS,
    words.topic_posts: words_sql.TOPIC_POSTS,
    words.keyword_coverage: words_sql.KEYWORD_COVERAGE,
    words.missed_topic_threads: words_sql.MISSED_TOPIC_THREADS,
    words.keyword_candidates: words_sql.KEYWORD_CANDIDATES,
    labels.model_input: labels_sql.MODEL_INPUT,
    labels.label_comments: labels_sql.MESSAGE_LABELS,
    labels.label_archived_comments: labels_sql.ARCHIVE_LABELS,
    labels.encode_corpus: labels_sql.ENCODED_MESSAGES,
    labels.truncation_audit: labels_sql.TRUNCATION_AUDIT,
    labels.classify_requests: labels_sql.CLASSIFIED_REQUESTS,
    labels.confusion_matrix: labels_sql.CONFUSION_MATRIX,
    labels.classification_report: labels_sql.CLASSIFICATION_REPORT,
    labels.scorer_accuracy_by_length: labels_sql.ACCURACY_BY_LENGTH,
    labels.context_effect: labels_sql.CONTEXT_EFFECT,
    labels.corrected_stance_shares: labels_sql.CORRECTED_SHARES,
    labels.daily_model_health: labels_sql.DAILY_MODEL_HEALTH,
    threads.thread_coverage: threads_sql.THREAD_COVERAGE,
    threads.thread_stance_summary: threads_sql.THREAD_SUMMARIES,
    threads.reply_stance_matrix: threads_sql.REPLY_STANCE_MATRIX,
    threads.reply_depth: threads_sql.REPLY_DEPTHS,
    threads.reply_subtree_totals: threads_sql.SUBTREE_TOTALS,
    threads.author_influence: threads_sql.AUTHOR_INFLUENCE,
    threads.debate_circles: threads_sql.DEBATE_CIRCLES,
    streams.stream_hourly_stance: hourly_sql.HOURLY_STANCE,
    streams.stream_feed_to_hourly_stance: streams_sql.HOURLY_STANCE_OF_FEED,
    streams.stream_late_data: streams_sql.HOURLY_STANCE_WITHOUT_LATE,
    streams.stream_job_report: streams_sql.DELIVERY_REPORT,
    streams.stream_publish_dashboard: streams_sql.PUBLISHED_TOTALS,
    streams.stream_collect_with_retry: streams_sql.LIVE_COLLECTOR_OUTCOMES,
    streams.stream_update_log: streams_sql.HOURLY_CHANGES,
    streams.stream_closed_hours: streams_sql.CLOSED_HOURS,
    streams.stream_distinct_hourly_stance: streams_sql.DISTINCT_HOURLY_STANCE,
    streams.stream_sliding_stance: streams_sql.SLIDING_STANCE,
    streams.stream_hourly_posts: streams_sql.HOURLY_POSTS,
    streams.stream_parent_archive: streams_sql.REPLIES_WITH_PARENT_AS_FETCHED,
    streams.stream_comment_post_join: streams_sql.FIRST_HOUR_COMMENTS,
    streams.stream_thread_bursts: streams_sql.THREAD_BURSTS,
    streams.stream_stance_switches: streams_sql.STANCE_SWITCHES,
}

# Together, these queries run the varied sample texts through every text-processing path.
TEXT_HEAVY_QUERIES = [
    collection.collect_comments,
    collection.collect_submissions,
    messages.parse_comment_messages,
    hourly.hourly_stance,
    words.stemmed_vocabulary,
    words.topic_posts,
    labels.encode_corpus,
    labels.classify_requests,
    labels.label_archived_comments,
]

# These queries return rows even for empty input, or run loops and streams that must handle it.
EMPTY_SENSITIVE_QUERIES = [
    streams.stream_collect_with_retry,
    streams.stream_job_report,
    streams.stream_publish_dashboard,
    collection.collect_comments,
    collection.merge_submission_archive,
    messages.watermark_loss,
    hourly.repair_late_hours,
    dashboard.refresh_dashboard,
    dashboard.leading_label,
    words.keyword_coverage,
    labels.confusion_matrix,
    labels.classification_report,
    threads.reply_depth,
    threads.reply_subtree_totals,
    threads.author_influence,
    threads.debate_circles,
    streams.stream_closed_hours,
    streams.stream_comment_post_join,
    streams.stream_parent_archive,
]

# These queries use a different code path for hot keys.
SKEW_SENSITIVE_QUERIES = [
    collection.collect_comments,
    collection.comment_rejects,
    collection.parent_context,
    hourly.backfill_hourly_stance,
    audience.community_author_overlap,
    labels.label_archived_comments,
    threads.thread_coverage,
    streams.stream_comment_post_join,
    streams.stream_parent_archive,
    streams.stream_stance_switches,
]

get_query_name = attrgetter("__name__")


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


def assert_query_matches_sql(query, spark, data_dir: str) -> int:
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert_results_equal(query(spark, data_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=get_query_name)
def test_matches_sql_on_edge_cases(spark, awkward_dir, query):
    assert assert_query_matches_sql(query, spark, awkward_dir) > 0


@pytest.mark.parametrize("query", TEXT_HEAVY_QUERIES, ids=get_query_name)
def test_matches_sql_on_sample_tables(spark, sample_tables, query):
    assert assert_query_matches_sql(query, spark, str(sample_tables / "sf0.01")) > 0


@pytest.mark.parametrize("query", EMPTY_SENSITIVE_QUERIES, ids=get_query_name)
def test_matches_sql_on_empty_tables(spark, tmp_path, query):
    assert_query_matches_sql(query, spark, write_tables(tmp_path))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("query", SKEW_SENSITIVE_QUERIES, ids=get_query_name)
def test_matches_sql_with_skew_handling(spark, awkward_dir, query):
    assert assert_query_matches_sql(query, spark, awkward_dir) > 0

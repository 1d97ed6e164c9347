"""DuckDB reference SQL for the queries in `plans.collection`."""

from stancetide.plans.shared_sql import (
    COMMENTS_CTE,
    KEYWORD_MATCHES_CTE,
    MESSAGE_TEXT_EXPR,
    WATCHED_COMMUNITIES_SUBQUERY,
    from_epoch_sql,
    utc_sql,
)

# Subqueries that select on-topic post IDs, using stemmed and unstemmed keywords respectively.
STEMMED_TOPIC_FILTER = "SELECT id FROM keyword_matches"
LITERAL_TOPIC_FILTER = (
    "SELECT id FROM post_stems WHERE stem IN (SELECT keyword FROM keywords)"
)


def _comment_messages_cte(topic_filter: str = STEMMED_TOPIC_FILTER) -> str:
    """Build the `comment_messages` CTE: the collector's output for all communities."""
    return f"""{COMMENTS_CTE}, {KEYWORD_MATCHES_CTE},
    comment_messages AS (
        SELECT c.created_utc AS timestamp, c.id, c.body, c.author, c.subreddit_id, c.subreddit,
            c.ups, parent.body AS parent_content, post.selftext AS submission_text,
            post.title AS submission_title
        FROM raw_comments c JOIN posts post ON c.link_id = 't3_' || post.id
        LEFT JOIN comments parent ON c.parent_id = 't1_' || parent.id
        WHERE c.author IS NOT NULL AND post.id IN ({topic_filter})
    )"""


def collected_cte(topic_filter: str = STEMMED_TOPIC_FILTER) -> str:
    """Build the `collected` CTE: watched communities' messages with their hour and model input."""
    return f"""{_comment_messages_cte(topic_filter)},
    collected AS MATERIALIZED (
        SELECT *, date_trunc('hour', {from_epoch_sql("timestamp")}) AS date, {MESSAGE_TEXT_EXPR} AS text
        FROM comment_messages
        WHERE lower(subreddit) IN {WATCHED_COMMUNITIES_SUBQUERY} AND timestamp >= 0 AND timestamp < 253402300800
    )"""


PUBLISHED_COMMENTS = f"""
WITH {_comment_messages_cte()} SELECT * FROM comment_messages WHERE lower(subreddit) IN {WATCHED_COMMUNITIES_SUBQUERY}"""

PUBLISHED_POSTS = f"""
SELECT created_utc AS timestamp, id, title, selftext AS text, author, subreddit_id, subreddit, ups,
    num_comments, upvote_ratio, preview.images[1].source.url AS preview
FROM raw_submissions WHERE author IS NOT NULL AND lower(subreddit) IN {WATCHED_COMMUNITIES_SUBQUERY}"""

MESSAGES_PER_TOPIC = f"""
WITH {_comment_messages_cte()}
SELECT topic, subreddit, count(*) AS messages, count(DISTINCT id) AS distinct_ids,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM (
    SELECT 'comments' AS topic, subreddit, id, timestamp FROM comment_messages
    UNION ALL
    SELECT 'posts', subreddit, id, created_utc FROM raw_submissions WHERE author IS NOT NULL)
GROUP BY ALL"""

REJECTED_COMMENTS = f"""
SELECT id, {utc_sql("retrieved_at")} AS retrieved_at, subreddit, link_id,
    if(author IS NULL, 'no_author', 'no_post') AS reason
FROM raw_comments
WHERE lower(subreddit) IN {WATCHED_COMMUNITIES_SUBQUERY}
    AND (author IS NULL OR link_id NOT IN (SELECT 't3_' || id FROM raw_submissions))"""

COLLECTOR_FUNNEL = f"""
WITH {KEYWORD_MATCHES_CTE},
outcomes AS (
    SELECT lower(subreddit) AS name,
        CASE WHEN author IS NULL THEN 'no_author'
            WHEN link_id NOT IN (SELECT 't3_' || id FROM posts) THEN 'no_post'
            WHEN link_id NOT IN (SELECT 't3_' || id FROM keyword_matches) THEN 'off_topic'
            ELSE 'on_topic' END AS outcome
    FROM raw_comments
)
SELECT name AS community, name IN {WATCHED_COMMUNITIES_SUBQUERY} AS watched, count(*) AS rows_read,
    count(*) FILTER (outcome = 'no_author') AS no_author,
    count(*) FILTER (outcome = 'no_post') AS no_post,
    count(*) FILTER (outcome = 'off_topic') AS off_topic,
    count(*) FILTER (outcome = 'on_topic') AS on_topic
FROM outcomes GROUP BY name"""

PARENT_CONTEXT = f"""
WITH {COMMENTS_CTE}
SELECT c.id, c.parent_id,
    CASE WHEN NOT starts_with(c.parent_id, 't1_') THEN 'post'
        WHEN parent.id IS NULL THEN 'missing' ELSE 'comment' END AS parent_kind,
    parent.body AS parent_content
FROM comments c LEFT JOIN comments parent ON c.parent_id = 't1_' || parent.id"""

POST_ARCHIVE = f"""
WITH {KEYWORD_MATCHES_CTE}
SELECT id, title, selftext, subreddit, ups, num_comments,
    id IN (SELECT id FROM keyword_matches) AS on_topic, first_seen, retrieved_at AS last_seen
FROM posts
JOIN (SELECT id, {utc_sql("min(retrieved_at)")} AS first_seen FROM raw_submissions GROUP BY id)
    USING (id)"""

UPVOTE_STALENESS = f"""
WITH {COMMENTS_CTE},
firsts AS (
    SELECT id, body, ups, count(DISTINCT retrieved_at) OVER (PARTITION BY id) > 1 AS again
    FROM raw_comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at) = 1
)
SELECT lower(subreddit) AS community, count(*) AS comments, count(*) FILTER (again) AS refetched,
    count(*) FILTER (c.body IS DISTINCT FROM firsts.body) AS reworded,
    coalesce(sum(c.ups::BIGINT - firsts.ups), 0)::BIGINT AS ups_gained,
    avg(c.ups::BIGINT - firsts.ups) FILTER (again) AS mean_gain
FROM comments c JOIN firsts USING (id) GROUP BY community"""

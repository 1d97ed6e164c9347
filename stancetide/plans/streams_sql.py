"""DuckDB reference queries for the exact (non-approximate) results of `plans.streams`."""

from stancetide.plans.collection_sql import PUBLISHED_POSTS, collected_cte
from stancetide.plans.shared_sql import (
    HOURLY_CTE,
    ON_TIME_CTE,
    KEYWORDS_CTE,
    LABELLED_CTE,
    WATCHED_COMMUNITIES_SUBQUERY,
    content_stems_sql,
    from_epoch_sql,
    hourly_totals_sql,
    subword_labels_sql,
    utc_sql,
)

HOURLY_STANCE_OF_FEED = f"""
WITH {collected_cte()}, classified AS ({subword_labels_sql("collected")})
{hourly_totals_sql("classified")}"""

HOURLY_STANCE_WITHOUT_LATE = (
    f"WITH {LABELLED_CTE}, {ON_TIME_CTE} {hourly_totals_sql('in_time')}"
)

HOURLY_CHANGES = f"""
WITH {LABELLED_CTE}, {ON_TIME_CTE}
SELECT delivery, date, subreddit, label, sum(count(id)) OVER so_far::BIGINT AS comments_count,
    sum(sum(ups)) OVER so_far::BIGINT AS total_ups
FROM in_time GROUP BY delivery, date, subreddit, label
WINDOW so_far AS (PARTITION BY date, subreddit, label ORDER BY delivery)"""

DELIVERY_REPORT = f"""
WITH {LABELLED_CTE}, {ON_TIME_CTE},
arrived AS (
    SELECT published_at::DATE AS day, count(*) AS messages, count(reason) AS rejected,
        count(*) FILTER (reason = 'malformed') AS malformed,
        count(*) FILTER (reason = 'no_time') AS no_time,
        count(*) FILTER (reason = 'no_community') AS no_community
    FROM judged GROUP BY day
)
SELECT day AS delivery, messages, malformed, no_time, no_community,
    messages - rejected - (SELECT count(*) FROM in_time WHERE delivery = day) AS late,
    (SELECT count(*) FROM in_time WHERE delivery = day) AS counted,
    (SELECT count(DISTINCT (date, subreddit, label)) FROM in_time WHERE delivery = day)
        AS keys_written,
    (SELECT max(event_time) - INTERVAL 15 MINUTE FROM labelled WHERE published_at::DATE < day)
        AS watermark,
    (SELECT count(id) FROM in_time WHERE delivery <= day) AS stored_comments
FROM arrived"""

PUBLISHED_TOTALS = f"""
WITH {LABELLED_CTE}, {ON_TIME_CTE},
tables(table_name, by_hour, by_community, by_label, has_ups) AS (VALUES
    ('hourly_stance', true, true, true, true),
    ('comments_by_community', false, true, false, true),
    ('comments_by_label', false, false, true, true),
    ('cumulative_by_label', true, false, true, false)
)
SELECT day AS delivery, table_name,
    count(DISTINCT (if(by_hour, date, NULL), if(by_community, subreddit, NULL),
        if(by_label, label, NULL))) FILTER (date IS NOT NULL) AS table_rows,
    count(id) AS comments, sum(ups) FILTER (has_ups)::BIGINT AS total_ups
FROM (SELECT DISTINCT published_at::DATE AS day FROM judged) CROSS JOIN tables
LEFT JOIN in_time ON in_time.delivery <= day
GROUP BY day, table_name"""

LIVE_COLLECTOR_OUTCOMES = f"""
WITH {KEYWORDS_CTE},
daily_posts AS MATERIALIZED (
    SELECT *, retrieved_at::DATE AS day FROM raw_submissions
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY retrieved_at DESC) = 1
),
passing AS (
    SELECT DISTINCT id, day, true AS on_topic
    FROM ({content_stems_sql("daily_posts", "id, day", "concat(title, ' ', selftext)")})
    JOIN keywords USING (stem)
),
dated AS (
    SELECT *, CASE WHEN author IS NULL THEN retrieved_at::DATE
        WHEN first_day IS NOT NULL THEN greatest(retrieved_at::DATE, first_day) END AS decided_on
    FROM raw_comments LEFT JOIN (
        SELECT 't3_' || id AS link_id, min(day) AS first_day FROM daily_posts GROUP BY id
    ) USING (link_id)
    WHERE lower(subreddit) IN {WATCHED_COMMUNITIES_SUBQUERY}
),
looked_up AS (
    SELECT *,
        (SELECT max(day) FROM daily_posts p WHERE 't3_' || p.id = link_id AND day <= decided_on)
            AS day,
        (SELECT arg_max_null(p.body, p.retrieved_at) FROM raw_comments p
            WHERE 't1_' || p.id = dated.parent_id AND p.retrieved_at::DATE <= decided_on) AS parent
    FROM dated
)
SELECT c.id, {utc_sql("c.retrieved_at")} AS retrieved_at,
    CASE WHEN c.author IS NULL THEN 'no_author' WHEN decided_on IS NULL THEN 'waiting'
        WHEN on_topic THEN 'published' ELSE 'off_topic' END AS outcome,
    decided_on, if(on_topic, parent, NULL) AS parent_content, selftext AS submission_text,
    title AS submission_title
FROM looked_up c LEFT JOIN (FROM daily_posts JOIN passing USING (id, day)) post
    ON c.author IS NOT NULL AND c.link_id = 't3_' || post.id AND c.day = post.day"""

CLOSED_HOURS = f"""
WITH {HOURLY_CTE}
SELECT * FROM hourly
WHERE date + INTERVAL 1 HOUR <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM messages)"""

DISTINCT_HOURLY_STANCE = f"""
WITH {LABELLED_CTE},
firsts AS (
    FROM labelled WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at, msg_id) = 1
)
{hourly_totals_sql("firsts")}"""

SLIDING_STANCE = f"""
WITH {LABELLED_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, label, count(id) AS comments_count,
    sum(ups)::BIGINT AS total_ups
FROM labelled, unnest([0, 15, 30, 45]) quarters(back) GROUP BY ALL"""

HOURLY_POSTS = f"""
WITH {KEYWORDS_CTE},
published AS MATERIALIZED (SELECT *, row_number() OVER () AS number FROM ({PUBLISHED_POSTS})),
passing AS (
    SELECT DISTINCT number, true AS on_topic
    FROM ({content_stems_sql("published", "number", "concat(title, ' ', text)")})
    JOIN keywords USING (stem)
)
SELECT date_trunc('hour', {from_epoch_sql("timestamp")}) AS date, subreddit, count(*) AS posts_count,
    count(on_topic) AS topic_count, count(preview) AS preview_count, sum(ups)::BIGINT AS total_ups,
    avg(upvote_ratio) AS mean_upvote_ratio
FROM published LEFT JOIN passing USING (number) GROUP BY ALL"""

REPLIES_WITH_PARENT_AS_FETCHED = f"""
WITH copies AS (
    SELECT DISTINCT id, {utc_sql("retrieved_at")} AS retrieved_at, parent_id, body FROM raw_comments
)
SELECT c.id, c.retrieved_at, c.parent_id, parent.retrieved_at AS parent_retrieved_at,
    parent.body AS parent_content
FROM copies c
ASOF LEFT JOIN copies parent
    ON c.parent_id = 't1_' || parent.id AND c.retrieved_at >= parent.retrieved_at
WHERE starts_with(c.parent_id, 't1_')"""

FIRST_HOUR_COMMENTS = """
SELECT post.id AS post_id, c.id AS comment_id,
    min(c.created_utc - post.created_utc) AS seconds_after
FROM raw_comments c JOIN raw_submissions post ON c.link_id = 't3_' || post.id
WHERE c.created_utc - post.created_utc >= 0 AND c.created_utc - post.created_utc < 3600
GROUP BY ALL"""

THREAD_BURSTS = f"""
WITH gaps AS (
    SELECT *, created_utc - lag(created_utc) OVER (PARTITION BY link_id ORDER BY created_utc) AS gap
    FROM raw_comments
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY link_id ORDER BY created_utc) AS burst
    FROM gaps
)
SELECT link_id, {from_epoch_sql("min(created_utc)")} AS first_time,
    {from_epoch_sql("max(created_utc)")} AS last_time, count(*) AS comments_count,
    sum(ups)::BIGINT AS total_ups
FROM numbered GROUP BY link_id, burst"""

STANCE_SWITCHES = f"""
WITH {LABELLED_CTE},
sided AS (
    SELECT *, lag(label) OVER (PARTITION BY author ORDER BY published_at, msg_id) AS previous_label
    FROM labelled WHERE author IS NOT NULL AND label IN ('for', 'against')
)
SELECT published_at::DATE AS delivery, previous_label, label, count(*) AS transitions,
    count(DISTINCT author) AS authors
FROM sided WHERE previous_label IS NOT NULL GROUP BY ALL"""

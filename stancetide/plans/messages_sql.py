"""DuckDB reference queries for `plans.messages`."""

from stancetide.plans.shared_sql import VALIDATED_CTE, MESSAGES_CTE

ACCEPTED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT msg_id, event_time, id, body, author, subreddit_id, subreddit, ups, parent_content,
    submission_text, submission_title
FROM messages"""

REJECTED_MESSAGES = f"""
WITH {VALIDATED_CTE}
SELECT msg_id, published_at, reason, octet_length(value)::INT AS value_bytes
FROM judged WHERE reason IS NOT NULL"""

DUPLICATE_INFLATION = f"""
WITH {MESSAGES_CTE},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY published_at, msg_id) > 1 AS repeated
    FROM messages WHERE id IS NOT NULL
)
SELECT date, subreddit, count(*) AS messages, count(*) FILTER (repeated) AS repeats,
    coalesce(sum(ups) FILTER (repeated), 0)::BIGINT AS repeat_ups,
    repeats / count(*) AS repeat_share
FROM marked GROUP BY date, subreddit HAVING repeats > 0"""

WATERMARK_LOSS = f"""
WITH {MESSAGES_CTE},
ordered AS (
    SELECT date, ups, max(event_time) OVER (
        ORDER BY published_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM messages
)
SELECT delay_minutes, (SELECT count(*) FROM ordered) AS messages, count(date) AS lost_messages,
    coalesce(sum(ups), 0)::BIGINT AS lost_ups,
    count(date) / (SELECT nullif(count(*), 0) FROM ordered) AS lost_share
FROM unnest([0, 5, 15, 60, 360, 1440]) delays(delay_minutes)
LEFT JOIN ordered ON date + INTERVAL 1 HOUR <= newest - to_minutes(delay_minutes)
GROUP BY delay_minutes"""

"""DuckDB reference SQL for the exact (non-approximate) queries in `plans.audience`."""

from stancetide.plans.shared_sql import (
    COMMENTS_CTE,
    LABELLED_CTE,
    WATCHED_COMMUNITIES_SUBQUERY,
    stance_label_sql,
)

_LATEST_MESSAGES_CTE = f"""{LABELLED_CTE},
last_messages AS (
    FROM labelled WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at DESC, msg_id DESC) = 1
)"""

TOP_COMMENTS = f"""
WITH {_LATEST_MESSAGES_CTE}
SELECT event_time::DATE AS day, label,
    row_number() OVER (PARTITION BY event_time::DATE, label ORDER BY ups DESC, id)::INT AS rank,
    id, subreddit, ups, body
FROM last_messages WHERE ups IS NOT NULL AND label <> 'unlabelled' QUALIFY rank <= 5"""

STANCE_BY_AUTHOR_ACTIVITY = f"""
WITH {_LATEST_MESSAGES_CTE},
writers AS (
    SELECT count(*) AS written, count(*) FILTER (label = 'neutral') AS neutral,
        count(*) FILTER (label = 'for') AS in_favour, count(*) FILTER (label = 'against') AS against
    FROM last_messages WHERE author IS NOT NULL AND label <> 'unlabelled' GROUP BY author
)
SELECT CASE WHEN written = 1 THEN '1' WHEN written < 10 THEN '2-9' WHEN written < 100 THEN '10-99'
        ELSE '100+' END AS band,
    {stance_label_sql("neutral", "in_favour", "against")} AS main_label, count(*) AS authors,
    sum(written)::BIGINT AS comments,
    sum(greatest(neutral, in_favour, against))::BIGINT AS main_comments
FROM writers GROUP BY ALL"""

COMMUNITY_AUTHOR_OVERLAP = f"""
WITH {COMMENTS_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size, name IN {WATCHED_COMMUNITIES_SUBQUERY} AS watched
    FROM (SELECT DISTINCT lower(subreddit) AS name, author FROM comments WHERE author IS NOT NULL)
)
SELECT own.name AS community, other.name AS other_community, other.watched AS other_watched,
    count(*) AS shared_authors, count(*) / (min(own.size + other.size) - count(*)) AS jaccard
FROM members own JOIN members other ON own.author = other.author AND own.name <> other.name
WHERE own.watched GROUP BY ALL"""

"""DuckDB SQL equivalents of the queries in `plans.words`."""

from stancetide.plans.shared_sql import (
    COMMENTS_CTE,
    KEYWORD_MATCHES_CTE,
    LABELLED_CTE,
    MESSAGES_CTE,
    content_stems_sql,
    tokenise_sql,
)

_COMMENT_STEMS_CTE = (
    f"{COMMENTS_CTE}, comment_stems AS ({content_stems_sql('comments', 'id', 'body')})"
)

CONTENT_TOKENS = f"""
WITH {COMMENTS_CTE}
SELECT id, len(words)::INT AS token_count,
    [word FOR word IN words IF NOT list_contains(unwanted, word)] AS tokens
FROM (SELECT id, {tokenise_sql("body")} AS words FROM comments),
    (SELECT coalesce(list(lower(word)), []) AS unwanted FROM stop_words)"""

STEMMED_VOCABULARY = f"""
WITH {_COMMENT_STEMS_CTE}
SELECT token, stem, count(*) AS occurrences, count(DISTINCT id) AS comments
FROM comment_stems GROUP BY ALL"""

FREQUENT_STEMS = f"""
WITH {_COMMENT_STEMS_CTE}
SELECT stem, count(*) AS occurrences, sum(count(*)) OVER ()::BIGINT AS total
FROM comment_stems GROUP BY stem QUALIFY 1000 * occurrences >= total"""

DISTINCTIVE_STEMS = f"""
WITH {LABELLED_CTE},
counted AS (
    SELECT label, stem, count(DISTINCT msg_id) AS own
    FROM ({content_stems_sql("labelled", "msg_id, label", "body")}) GROUP BY ALL
),
scored AS (
    SELECT *, (sum(own) OVER (PARTITION BY stem) - own)::BIGINT AS other_messages FROM counted
)
SELECT label, stem,
    row_number() OVER (PARTITION BY label ORDER BY own / (other_messages + 10) DESC, stem)::INT
        AS rank,
    own AS messages, other_messages, own / (other_messages + 10) AS score
FROM scored QUALIFY rank <= 25"""

TRENDING_STEMS = f"""
WITH {MESSAGES_CTE},
counted AS (
    SELECT event_time::DATE AS day, stem, count(DISTINCT msg_id) AS uses
    FROM ({content_stems_sql("messages", "msg_id, event_time", "body")}) GROUP BY ALL
),
scored AS (
    SELECT today.*, coalesce(yesterday.uses, 0) AS previous_messages,
        today.uses / (previous_messages + 10) AS growth
    FROM counted today
    LEFT JOIN counted yesterday ON yesterday.stem = today.stem AND yesterday.day = today.day - 1
)
SELECT day, stem, row_number() OVER (PARTITION BY day ORDER BY growth DESC, stem)::INT AS rank,
    uses AS messages, previous_messages, growth
FROM scored QUALIFY rank <= 10"""

TOPIC_POSTS = f"""
WITH {KEYWORD_MATCHES_CTE}
SELECT id, coalesce(matched, []) AS keywords, matched IS NOT NULL AS on_topic,
    id IN (SELECT id FROM post_stems WHERE stem IN (SELECT keyword FROM keywords))
        AS on_topic_literal
FROM posts
LEFT JOIN (SELECT id, list(keyword ORDER BY keyword) AS matched FROM keyword_matches GROUP BY id)
    USING (id)"""

KEYWORD_COVERAGE = f"""
WITH {COMMENTS_CTE}, {KEYWORD_MATCHES_CTE}
SELECT keyword, stem,
    (SELECT count(*) FROM keyword_matches WHERE keyword = k.keyword) AS posts,
    (SELECT count(*) FROM keyword_matches WHERE keyword = k.keyword
        AND id NOT IN (SELECT id FROM keyword_matches WHERE keyword <> k.keyword)) AS sole_posts,
    (SELECT count(*) FROM post_stems WHERE stem = k.keyword) AS literal_posts,
    (SELECT count(*) FROM comments JOIN keyword_matches m ON link_id = 't3_' || m.id
        WHERE m.keyword = k.keyword) AS comments
FROM keywords k"""

MISSED_TOPIC_THREADS = f"""
WITH {_COMMENT_STEMS_CTE}, {KEYWORD_MATCHES_CTE},
passing AS (SELECT DISTINCT id FROM comment_stems JOIN keywords USING (stem))
SELECT post.id AS post_id, post.subreddit, count(*) AS comments,
    count(passing.id) AS topic_comments, count(passing.id) / count(*) AS topic_share
FROM posts post JOIN comments c ON c.link_id = 't3_' || post.id
LEFT JOIN passing ON passing.id = c.id
WHERE post.id NOT IN (SELECT id FROM keyword_matches) GROUP BY ALL HAVING topic_comments > 0"""

KEYWORD_CANDIDATES = f"""
WITH {KEYWORD_MATCHES_CTE},
counted AS (
    SELECT stem, count(*) FILTER (on_topic) AS on_posts,
        count(*) FILTER (NOT on_topic) AS off_posts, on_posts / (off_posts + 10) AS score
    FROM (SELECT stem, id IN (SELECT id FROM keyword_matches) AS on_topic FROM post_stems)
    WHERE stem NOT IN (SELECT stem FROM keywords) GROUP BY stem HAVING on_posts > 0
)
SELECT stem, row_number() OVER (ORDER BY score DESC, stem)::INT AS rank, on_posts, off_posts, score
FROM counted QUALIFY rank <= 50"""

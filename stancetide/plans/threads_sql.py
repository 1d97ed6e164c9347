"""DuckDB SQL equivalents of the queries in `plans.threads`."""

from stancetide.plans.shared_sql import (
    COMMENTS_CTE,
    KEYWORD_MATCHES_CTE,
    LABELLED_ARCHIVE_CTE,
    POSTS_CTE,
    from_epoch_sql,
)

# Requires the `comments` CTE. Recursion starts at the root comments, so it never enters a cycle.
_ROOTS_CTE = """rooted(id, root_id, depth, broken) AS (
    SELECT id, id, 0, starts_with(parent_id, 't1_') FROM comments
    WHERE parent_id NOT IN (SELECT 't1_' || id FROM comments)
    UNION ALL
    SELECT child.id, root_id, depth + 1, broken
    FROM rooted JOIN comments child ON child.parent_id = 't1_' || rooted.id
)"""

_REPLIES_CTE = f"""{COMMENTS_CTE},
replies AS MATERIALIZED (
    SELECT c.link_id, c.author AS source, parent.author AS target
    FROM comments c JOIN comments parent ON c.parent_id = 't1_' || parent.id
    WHERE c.author <> parent.author
)"""

THREAD_COVERAGE = f"""
WITH {COMMENTS_CTE}, {POSTS_CTE}
SELECT coalesce(c.link_id, 't3_' || post.id) AS link_id, post.id IS NOT NULL AS has_post,
    count(c.id) AS comments,
    count(*) FILTER (starts_with(c.parent_id, 't1_') AND parent.id IS NULL) AS missing_parents,
    min(post.num_comments) AS reported,
    reported - count(*) FILTER ({from_epoch_sql("c.created_utc")} <= post.retrieved_at) AS shortfall
FROM comments c LEFT JOIN comments parent ON c.parent_id = 't1_' || parent.id
FULL JOIN posts post ON c.link_id = 't3_' || post.id GROUP BY 1, 2"""

THREAD_SUMMARIES = f"""
WITH {COMMENTS_CTE}, {KEYWORD_MATCHES_CTE}, {LABELLED_ARCHIVE_CTE}
SELECT post.id AS post_id, count(c.id) AS comments, count(DISTINCT c.author) AS authors,
    count(*) FILTER (label = 'neutral') AS neutral_comments,
    count(*) FILTER (label = 'for') AS for_comments,
    count(*) FILTER (label = 'against') AS against_comments, sum(c.ups)::BIGINT AS total_ups,
    least(for_comments, against_comments) / nullif(greatest(for_comments, against_comments), 0)
        AS balance
FROM posts post LEFT JOIN labelled_archive c ON c.link_id = 't3_' || post.id
WHERE post.id IN (SELECT id FROM keyword_matches) GROUP BY post.id"""

REPLY_STANCE_MATRIX = f"""
WITH {COMMENTS_CTE}, {POSTS_CTE}, {LABELLED_ARCHIVE_CTE}
SELECT c.subreddit, parent.label AS parent_label, c.label AS reply_label, count(*) AS replies,
    avg(c.ups) AS mean_ups,
    count(*) / sum(count(*)) OVER (PARTITION BY c.subreddit, parent.label) AS share
FROM labelled_archive c JOIN labelled_archive parent ON c.parent_id = 't1_' || parent.id
GROUP BY c.subreddit, parent.label, c.label"""

REPLY_DEPTHS = f"""
WITH RECURSIVE {COMMENTS_CTE}, {_ROOTS_CTE}
SELECT id, root_id, depth, coalesce(broken, true) AS broken
FROM comments LEFT JOIN rooted USING (id)"""

SUBTREE_TOTALS = f"""
WITH RECURSIVE {COMMENTS_CTE}, {POSTS_CTE}, {LABELLED_ARCHIVE_CTE}, {_ROOTS_CTE},
below(ancestor, id, hops) AS (
    SELECT id, id, 0 FROM rooted
    UNION ALL
    SELECT ancestor, child.id, hops + 1
    FROM below JOIN comments child ON child.parent_id = 't1_' || below.id
)
SELECT ancestor AS id, count(*) FILTER (hops = 1) AS direct_replies, count(*) AS descendants,
    max(hops) AS height, count(*) FILTER (label = 'for') AS for_replies,
    count(*) FILTER (label = 'against') AS against_replies,
    coalesce(sum(ups), 0)::BIGINT AS descendant_ups
FROM below JOIN labelled_archive USING (id) WHERE hops > 0 GROUP BY ancestor"""

AUTHOR_INFLUENCE = f"""
WITH RECURSIVE {_REPLIES_CTE},
authors AS MATERIALIZED (
    SELECT author, sum(received)::BIGINT AS replies_received, sum(sent)::BIGINT AS replies_sent,
        count(*) OVER () AS n
    FROM (SELECT target AS author, 1 AS received, 0 AS sent FROM replies
        UNION ALL SELECT source, 0, 1 FROM replies)
    GROUP BY author
),
ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM authors
    UNION ALL
    SELECT iteration + 1, author, replies_received, replies_sent, n,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(replies_sent = 0, score, 0)) OVER () / n)
    FROM ranks LEFT JOIN (
        SELECT target, sum(score / replies_sent) AS inflow
        FROM ranks JOIN replies ON source = author GROUP BY target
    ) ON target = author
    WHERE iteration < 20
)
SELECT author, score, replies_received, replies_sent FROM ranks WHERE iteration = 20"""

DEBATE_CIRCLES = f"""
WITH RECURSIVE {_REPLIES_CTE},
mutual AS (SELECT * FROM (FROM replies INTERSECT SELECT link_id, target, source FROM replies)),
reach(link_id, author, reached) AS (
    SELECT link_id, source, source FROM mutual
    UNION
    SELECT reach.link_id, author, target
    FROM reach JOIN mutual ON mutual.link_id = reach.link_id AND source = reached
)
SELECT link_id, first_author, count(DISTINCT source) AS authors, count(*) // 2 AS pairs
FROM mutual
JOIN (SELECT link_id, author AS source, min(reached) AS first_author FROM reach GROUP BY ALL)
    USING (link_id, source)
GROUP BY ALL"""

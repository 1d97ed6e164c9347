"""DuckDB reference SQL for the queries in `plans.dashboard`."""

from stancetide.plans.shared_sql import HOURLY_CTE

_TOTAL_AGGREGATES = (
    "sum(comments_count)::BIGINT AS comments, sum(total_ups)::BIGINT AS total_ups"
)
_TOTAL_COMMENTS_SUBQUERY = "(SELECT sum(comments_count) FROM hourly)"

HEADLINE = f"""
WITH {HOURLY_CTE},
busiest AS (SELECT subreddit, {_TOTAL_AGGREGATES} FROM hourly GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 1)
SELECT coalesce(sum(comments_count), 0)::BIGINT AS comments, sum(total_ups)::BIGINT AS total_ups,
    min(date) AS first_hour, max(date) AS last_hour,
    coalesce(date_diff('hour', min(date), max(date)) + 1, 0) AS hours,
    count(DISTINCT subreddit) AS communities,
    (SELECT subreddit FROM busiest) AS top_subreddit,
    (SELECT busiest.comments / nullif({_TOTAL_COMMENTS_SUBQUERY}, 0) FROM busiest) AS top_subreddit_share,
    (SELECT label FROM hourly GROUP BY label ORDER BY sum(comments_count) DESC, label LIMIT 1)
        AS top_label
FROM hourly"""

COMMENTS_BY_COMMUNITY = f"""
WITH {HOURLY_CTE}
SELECT subreddit, {_TOTAL_AGGREGATES}, comments / nullif({_TOTAL_COMMENTS_SUBQUERY}, 0) AS share,
    2 * comments > {_TOTAL_COMMENTS_SUBQUERY} AS has_majority
FROM hourly GROUP BY subreddit"""

COMMENTS_BY_LABEL = f"""
WITH {HOURLY_CTE}
SELECT label, row_number() OVER (ORDER BY sum(comments_count) DESC, label)::INT AS rank, {_TOTAL_AGGREGATES},
    comments / nullif({_TOTAL_COMMENTS_SUBQUERY}, 0) AS share
FROM hourly GROUP BY label"""

TOP_COMMUNITIES = f"""
WITH {HOURLY_CTE},
scoped AS (
    SELECT coalesce(label, 'all') AS scope, subreddit, {_TOTAL_AGGREGATES}
    FROM hourly GROUP BY subreddit, ROLLUP (label) HAVING comments > 0
)
SELECT scope, subreddit,
    row_number() OVER (PARTITION BY scope ORDER BY comments DESC, subreddit)::INT AS rank, comments
FROM scoped QUALIFY rank <= 10"""

CUMULATIVE_BY_LABEL = f"""
WITH {HOURLY_CTE}
SELECT date, label, comments,
    sum(comments) OVER (PARTITION BY label ORDER BY date)::BIGINT AS cumulative
FROM (SELECT date, label, {_TOTAL_AGGREGATES} FROM hourly GROUP BY ALL)"""

LEADING_LABEL = f"""
WITH {HOURLY_CTE},
standings AS (
    SELECT moment AS date, label,
        coalesce(sum(comments) FILTER (totals.date <= moment), 0)::BIGINT AS cumulative
    FROM (SELECT DISTINCT date AS moment FROM hourly),
        (SELECT date, label, {_TOTAL_AGGREGATES} FROM hourly GROUP BY ALL) totals
    GROUP BY moment, label
),
leaders AS (
    SELECT *, cumulative - lead(cumulative, 1, 0) OVER places AS margin FROM standings
    WINDOW places AS (PARTITION BY date ORDER BY cumulative DESC, label)
    QUALIFY row_number() OVER places = 1
)
SELECT *, coalesce(label <> lag(label) OVER (ORDER BY date), false) AS changed FROM leaders"""

COMMUNITY_STANCE_MIX = f"""
WITH {HOURLY_CTE}
SELECT subreddit,
    sum(if(label = 'neutral', comments_count, 0))::BIGINT AS neutral_comments,
    sum(if(label = 'for', comments_count, 0))::BIGINT AS for_comments,
    sum(if(label = 'against', comments_count, 0))::BIGINT AS against_comments,
    sum(if(label = 'unlabelled', comments_count, 0))::BIGINT AS unlabelled_comments,
    coalesce(sum(total_ups) FILTER (label = 'for'), 0)::BIGINT AS for_ups,
    coalesce(sum(total_ups) FILTER (label = 'against'), 0)::BIGINT AS against_ups,
    (for_comments - against_comments)
        / nullif(neutral_comments + for_comments + against_comments, 0) AS leaning,
    for_ups / nullif(for_comments, 0) - against_ups / nullif(against_comments, 0) AS reward_gap
FROM hourly GROUP BY subreddit"""

DAILY_ROLLUP = f"""
WITH {HOURLY_CTE}
SELECT day, subreddit, label, {_TOTAL_AGGREGATES}, count(DISTINCT date) AS active_hours
FROM (SELECT *, date::DATE AS day FROM hourly)
GROUP BY CUBE (day, subreddit, label) HAVING count(*) > 0"""

ROLLING_SHARE = f"""
WITH {HOURLY_CTE}
SELECT own.date, own.subreddit, own.label,
    sum(recent.comments_count) FILTER (recent.label = own.label)::BIGINT AS comments_24h,
    sum(recent.comments_count)::BIGINT AS all_24h, comments_24h / nullif(all_24h, 0) AS share
FROM hourly own JOIN hourly recent ON recent.subreddit = own.subreddit
    AND recent.date BETWEEN own.date - INTERVAL 23 HOUR AND own.date
GROUP BY own.date, own.subreddit, own.label"""

VOLUME_SPIKES = f"""
WITH {HOURLY_CTE},
volumes AS (
    SELECT date, subreddit, {_TOTAL_AGGREGATES}, first(label ORDER BY comments_count DESC, label) AS top_label
    FROM hourly GROUP BY ALL
)
SELECT own.date, own.subreddit, own.comments, coalesce(sum(earlier.comments), 0) / 24 AS baseline,
    own.top_label
FROM volumes own LEFT JOIN volumes earlier ON earlier.subreddit = own.subreddit
    AND earlier.date >= own.date - INTERVAL 24 HOUR AND earlier.date < own.date
GROUP BY ALL HAVING own.comments >= 5 AND 8 * own.comments > coalesce(sum(earlier.comments), 0)"""

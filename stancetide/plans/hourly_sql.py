"""DuckDB reference SQL for the queries in `plans.hourly`."""

from stancetide.plans.collection_sql import LITERAL_TOPIC_FILTER, collected_cte
from stancetide.plans.shared_sql import (
    HOURLY_CTE,
    ON_TIME_CTE,
    LABELLED_CTE,
    from_epoch_sql,
    hourly_totals_sql,
    lexicon_labels_sql,
    subword_labels_sql,
)

HOURLY_STANCE = f"WITH {HOURLY_CTE} SELECT * FROM hourly"

HOURLY_STANCE_FLOAT32 = f"""
WITH {LABELLED_CTE},
coarse AS (
    SELECT * REPLACE (date_trunc('hour', {from_epoch_sql("seconds::FLOAT")}) AS date) FROM labelled
)
{hourly_totals_sql("coarse")}"""

HOURLY_STANCE_WITH_LITERAL_GATE = f"""
WITH {collected_cte(LITERAL_TOPIC_FILTER)},
coarse AS (
    SELECT * REPLACE (date_trunc('hour', {from_epoch_sql("timestamp::FLOAT")}) AS date)
    FROM ({subword_labels_sql("collected")})
)
{hourly_totals_sql("coarse")}"""

BACKFILLED_TABLE = f"""
WITH {HOURLY_CTE}, {collected_cte()},
collected_labels AS ({lexicon_labels_sql("collected")}),
backfilled AS ({hourly_totals_sql("collected_labels")})
SELECT *, 'backfill' AS origin FROM backfilled
UNION ALL
SELECT *, 'live' FROM hourly ANTI JOIN backfilled USING (date, subreddit, label)"""

RELABELLING_CHANGES = f"""
WITH {HOURLY_CTE},
relabelled AS ({subword_labels_sql("messages")}),
fresh AS ({hourly_totals_sql("relabelled")})
SELECT date, subreddit, label, hourly.comments_count AS old_count, hourly.total_ups AS old_ups,
    fresh.comments_count AS new_count, fresh.total_ups AS new_ups,
    CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete'
        WHEN old_count = new_count AND old_ups IS NOT DISTINCT FROM new_ups THEN 'keep'
        ELSE 'update' END AS action
FROM hourly FULL JOIN fresh USING (date, subreddit, label)"""

LATE_HOUR_REPAIRS = f"""
WITH {HOURLY_CTE}, {ON_TIME_CTE},
streamed AS ({hourly_totals_sql("in_time")})
SELECT date, subreddit, label, streamed.comments_count AS stored_count,
    streamed.total_ups AS stored_ups, hourly.comments_count, hourly.total_ups,
    hourly.comments_count - coalesce(stored_count, 0) AS recovered
FROM hourly LEFT JOIN streamed USING (date, subreddit, label)
WHERE hourly.comments_count IS DISTINCT FROM stored_count
    OR hourly.total_ups IS DISTINCT FROM stored_ups"""

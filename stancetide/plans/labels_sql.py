"""DuckDB reference queries for `plans.labels`."""

from stancetide.plans.shared_sql import (
    COMMENTS_CTE,
    CONTEXT_TEXT_EXPR,
    HOURLY_CTE,
    LABELLED_CTE,
    LABELLED_ARCHIVE_CTE,
    MESSAGES_CTE,
    POSTS_CTE,
    encodings_sql,
    lexicon_labels_sql,
    subword_pieces_sql,
    subword_labels_sql,
)

_STANCES = "['neutral', 'for', 'against']"
_CLASS_ID_EXPR = f"(list_position({_STANCES}, label) - 1)::INT AS class_id"

# Defines `requests` and `examples` (the requests with non-null text and a valid label).
_EXAMPLES_CTE = f"""requests AS (
    SELECT example_id, label AS truth,
        concat('title of the post: ', title, chr(10), 'post: ', post, chr(10), 'comment: ')
            || comment AS text
    FROM stance_examples
),
examples AS (FROM requests WHERE text IS NOT NULL AND truth IN {_STANCES})"""

_PREDICTIONS_CTE = (
    f"{_EXAMPLES_CTE}, predictions AS MATERIALIZED ({subword_labels_sql('examples')})"
)

MODEL_INPUT = f"WITH {MESSAGES_CTE} SELECT msg_id, {CONTEXT_TEXT_EXPR} AS post, text FROM messages"

MESSAGE_LABELS = f"""
WITH {LABELLED_CTE}
SELECT msg_id, score_neutral, score_for, score_against, {_CLASS_ID_EXPR}, label FROM labelled"""

ARCHIVE_LABELS = f"WITH {COMMENTS_CTE}, {POSTS_CTE}, {LABELLED_ARCHIVE_CTE} SELECT * FROM labelled_archive"

ENCODED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT msg_id, input_ids, [1 FOR piece IN input_ids] AS attention_mask, pieces,
    pieces > 510 AS truncated
FROM messages JOIN ({encodings_sql("messages")}) USING (text)"""

TRUNCATION_AUDIT = f"""
WITH {MESSAGES_CTE},
cut AS MATERIALIZED ({subword_pieces_sql("(SELECT unnest([text, body]) AS text FROM messages)")}),
lengths AS (
    SELECT subreddit, len(whole.ids) AS total, len(own.ids) AS in_body,
        greatest(in_body - greatest(total - 510, 0), 0) AS kept
    FROM messages m JOIN cut whole ON whole.text = m.text JOIN cut own ON own.text = m.body
)
SELECT subreddit, count(*) AS messages, count(*) FILTER (total > 510) AS truncated_messages,
    count(*) FILTER (in_body > 0 AND kept = 0) AS lost_comments,
    sum(in_body)::BIGINT AS body_pieces, sum(kept)::BIGINT AS kept_body_pieces
FROM lengths GROUP BY subreddit"""

CLASSIFIED_REQUESTS = f"""
WITH {_EXAMPLES_CTE}
SELECT example_id, logit_neutral, logit_for, logit_against, {_CLASS_ID_EXPR}, label AS prediction
FROM ({subword_labels_sql("requests")})"""

CONFUSION_MATRIX = f"""
WITH {_PREDICTIONS_CTE}
SELECT truth, count(*) FILTER (label = 'neutral') AS predicted_neutral,
    count(*) FILTER (label = 'for') AS predicted_for,
    count(*) FILTER (label = 'against') AS predicted_against
FROM unnest({_STANCES}) stances(truth) LEFT JOIN predictions USING (truth) GROUP BY truth"""

CLASSIFICATION_REPORT = f"""
WITH {_PREDICTIONS_CTE},
counted AS (
    SELECT name, count(*) FILTER (truth = name AND label = name) AS correct,
        count(*) FILTER (label = name) AS predicted, count(*) FILTER (truth = name) AS support
    FROM unnest({_STANCES}) stances(name) LEFT JOIN predictions ON true GROUP BY name
),
classes AS (
    SELECT *, if(predicted = 0, 0, correct / predicted) AS p,
        if(support = 0, 0, correct / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, greatest(sum(support) OVER (), 1) AS total
    FROM counted
)
SELECT name, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(correct / total), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * support / total), sum(r * support / total), sum(f * support / total),
    sum(support)::BIGINT
FROM classes"""

ACCURACY_BY_LENGTH = f"""
WITH {_PREDICTIONS_CTE}
SELECT CASE WHEN pieces <= 64 THEN '0-64' WHEN pieces <= 128 THEN '65-128'
        WHEN pieces <= 256 THEN '129-256' WHEN pieces <= 510 THEN '257-510' ELSE '511+' END AS band,
    count(*) AS examples, count(*) FILTER (words.label = truth) AS lexicon_correct,
    count(*) FILTER (model.label = truth) AS model_correct,
    count(*) FILTER (words.label = truth AND model.label = truth) AS both_correct,
    count(*) FILTER (words.label = model.label) AS agreements
FROM predictions model JOIN ({lexicon_labels_sql("examples")}) words USING (example_id, truth)
GROUP BY band"""

CONTEXT_EFFECT = f"""
WITH {LABELLED_CTE},
bodies AS (
    SELECT parent_content IS NOT NULL AS has_parent, label AS in_context,
        concat('title of the post: ', chr(10), 'post: . ', chr(10), 'comment: ', body) AS text
    FROM labelled WHERE body IS NOT NULL
)
SELECT has_parent, in_context AS label, alone.label AS body_label, count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY has_parent) AS share
FROM ({lexicon_labels_sql("bodies")}) alone GROUP BY has_parent, in_context, alone.label"""

CORRECTED_SHARES = f"""
WITH {HOURLY_CTE}, {_EXAMPLES_CTE},
guesses AS ({lexicon_labels_sql("examples")}),
rates AS (
    SELECT given, actual, coalesce(avg((truth = actual)::INT), (given = actual)::INT) AS rate
    FROM unnest({_STANCES}) a(given) CROSS JOIN unnest({_STANCES}) b(actual)
    LEFT JOIN guesses ON label = given GROUP BY given, actual
)
SELECT subreddit, actual AS label, sum(if(given = actual, comments_count, 0))::BIGINT AS comments,
    sum(comments_count * rate) AS corrected_comments,
    corrected_comments / sum(comments_count) AS corrected_share
FROM hourly JOIN rates ON hourly.label = given
GROUP BY subreddit, actual HAVING sum(comments_count) > 0"""

DAILY_MODEL_HEALTH = f"""
WITH {LABELLED_CTE},
assessed AS (
    SELECT msg_id, pieces, label, list_sort([logit_neutral, logit_for, logit_against]) AS logits
    FROM ({subword_labels_sql("messages")}) WHERE body IS NOT NULL
)
SELECT event_time::DATE AS day, count(*) AS messages, avg((pieces > 510)::INT) AS truncated_share,
    avg(logits[3] - logits[2]) AS mean_margin,
    avg((assessed.label = labelled.label)::INT) AS agreement
FROM assessed JOIN labelled USING (msg_id) GROUP BY day"""

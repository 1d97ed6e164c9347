"""Shared CTEs and SQL builders for the DuckDB reference queries that verify the Spark results.

Each rule is implemented as directly as possible and shares no logic with the Spark code.
Timestamps are returned as timezone-naive UTC.
"""

TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*"


def utc_sql(column: str) -> str:
    """Return SQL that converts a timezone-aware timestamp column to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def from_epoch_sql(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp with microsecond precision."""
    return f"make_timestamp(CAST(CAST({seconds} AS DOUBLE) * 1000000 AS BIGINT))"


def tokenise_sql(text: str) -> str:
    """Return SQL that splits text into a list of lowercase tokens."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), '{TOKEN_PATTERN}')"


def stance_label_sql(neutral_score: str, for_score: str, against_score: str) -> str:
    """Return SQL for the highest-scoring stance (first on ties), or 'unlabelled' if unscored."""
    return f"""CASE WHEN {neutral_score} IS NULL THEN 'unlabelled'
        WHEN {neutral_score} >= greatest({for_score}, {against_score}) THEN 'neutral'
        WHEN {for_score} >= {against_score} THEN 'for' ELSE 'against' END"""


def hourly_totals_sql(source: str) -> str:
    """Return SQL that aggregates a relation of labelled messages into hourly totals."""
    return f"""SELECT date, subreddit, label, count(id) AS comments_count,
        sum(ups)::BIGINT AS total_ups FROM {source} GROUP BY ALL"""


def lexicon_labels_sql(source: str) -> str:
    """Return SQL that adds lexicon scores and `label` to a relation with a `text` column."""
    return f"""
    SELECT source.*, scores.* EXCLUDE (text),
        {stance_label_sql("score_neutral", "score_for", "score_against")} AS label
    FROM {source} source LEFT JOIN (
        SELECT text, coalesce(sum(neutral_weight), 0)::BIGINT AS score_neutral,
            coalesce(sum(for_weight), 0)::BIGINT AS score_for,
            coalesce(sum(against_weight), 0)::BIGINT AS score_against
        FROM (SELECT text, unnest({tokenise_sql("text")}) AS token
            FROM (SELECT DISTINCT text FROM {source}))
        LEFT JOIN stance_lexicon USING (token) GROUP BY text
    ) scores USING (text)"""


_SINGLE_TOKEN_CHARS = (
    r"\p{P}!-/:-@\[-`{-~\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}"
    r"\x{20000}-\x{3FFFD}"
)
_NORMALIZED_TEXT_EXPR = r"""strip_accents(lower(regexp_replace(
    regexp_replace(text, '[\t\n\r]', ' ', 'g'), '[\x{FFFD}\p{Cc}\p{Cf}]', '', 'g')))"""


def subword_pieces_sql(source: str) -> str:
    """Return SQL that maps each distinct `text` in a relation to its untruncated subword `ids`."""
    return rf"""
    WITH RECURSIVE split AS MATERIALIZED (
        SELECT row_number() OVER () AS number, text,
            regexp_extract_all({_NORMALIZED_TEXT_EXPR}, '[{_SINGLE_TOKEN_CHARS}]|[^{_SINGLE_TOKEN_CHARS}\p{{Z}}]+') AS words
        FROM (SELECT DISTINCT text FROM {source} WHERE text IS NOT NULL)
    ), placed AS (
        SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), cuts(word, done, ids) AS (
        SELECT DISTINCT word, 0::BIGINT, []::BIGINT[] FROM placed WHERE length(word) <= 100
        UNION ALL
        SELECT word, max(upto), list_append(ids, arg_max(piece_id, upto))
        FROM (SELECT *, unnest(range(done + 1, length(word) + 1)) AS upto FROM cuts)
        JOIN model_vocab ON piece = if(done > 0, '##', '') || word[done + 1:upto]
        GROUP BY word, ids
    ), joined AS (
        SELECT number, flatten(list(
            coalesce(ids, [(SELECT piece_id FROM model_vocab WHERE piece = '[UNK]')]) ORDER BY place
        )) AS ids
        FROM placed LEFT JOIN (FROM cuts WHERE done = length(word)) USING (word) GROUP BY number
    )
    SELECT text, coalesce(ids, []) AS ids FROM split LEFT JOIN joined USING (number)"""


def encodings_sql(source: str) -> str:
    """Return SQL that maps each distinct `text` to its `input_ids` and subword count, `pieces`."""
    return f"""
    SELECT text, len(ids)::INT AS pieces,
        [(SELECT piece_id FROM model_vocab WHERE piece = '[CLS]')] || ids[:510]
        || [(SELECT piece_id FROM model_vocab WHERE piece = '[SEP]')] AS input_ids
    FROM ({subword_pieces_sql(source)})"""


def subword_labels_sql(source: str) -> str:
    """Return SQL that adds `pieces`, subword logits and `label` to a relation with `text`."""
    return f"""
    SELECT source.*, logits.* EXCLUDE (text),
        {stance_label_sql("logit_neutral", "logit_for", "logit_against")} AS label
    FROM {source} source LEFT JOIN (
        SELECT text, pieces, sum(neutral_weight) / count(*) AS logit_neutral,
            sum(for_weight) / count(*) AS logit_for, sum(against_weight) / count(*) AS logit_against
        FROM (SELECT text, pieces, unnest(input_ids) AS piece_id FROM ({encodings_sql(source)}))
        JOIN model_vocab USING (piece_id) GROUP BY ALL
    ) logits USING (text)"""


def _consonant_vowel_pattern_sql(word: str) -> str:
    """Return SQL that maps consonants to 'c' and vowels to 'v'; consecutive 'y's alternate."""
    pattern = f"regexp_replace(regexp_replace({word}, '[^aeiouy]', 'c', 'g'), '[aeiou]', 'v', 'g')"
    with_consonant_y = rf"regexp_replace({pattern}, '(^|v)y', '\1c', 'g')"
    return f"replace(replace({with_consonant_y}, 'yy', 'vc'), 'y', 'v')"


def _stemming_step_sql(query: str, suffix_pattern: str, result_expr: str) -> str:
    """Return SQL that splits off each `word`'s longest matching suffix and applies `result_expr`."""
    return f"""
    SELECT token, if(suffix = '', word, {result_expr}) AS word FROM (
        SELECT token, word, regexp_extract(word, '(?:{suffix_pattern})$') AS suffix,
            left(word, length(word) - length(suffix)) AS base, {_consonant_vowel_pattern_sql("base")} AS shape,
            len(regexp_extract_all(shape, 'vc')) AS m,
            shape LIKE '%cvc' AND base[-1] NOT IN ('w', 'x', 'y') AS short
        FROM ({query}))"""


def _suffix_replacement_sql(query: str, rules: str, condition: str) -> str:
    """Return SQL for a stemming step defined by whitespace-separated 'suffix:replacement' rules."""
    replacements = dict(rule.split(":") for rule in rules.split())
    result_expr = f"if({condition}, base || MAP {replacements}[suffix], word)"
    return _stemming_step_sql(query, "|".join(replacements), result_expr)


def stems_sql(source: str) -> str:
    """Return SQL that maps each distinct `token` in a relation to its Porter (1980) `stem`."""
    query = f"SELECT DISTINCT token, token AS word FROM {source}"
    query = _suffix_replacement_sql(query, "sses:ss ies:i ss:ss s:", "true")
    query = _stemming_step_sql(
        query,
        "eed|ed|ing",
        """CASE WHEN suffix = 'eed' THEN if(m > 0, base || 'ee', word)
            WHEN shape NOT LIKE '%v%' THEN word
            WHEN right(base, 2) IN ('at', 'bl', 'iz') THEN base || 'e'
            WHEN base[-1] = base[-2] AND shape LIKE '%c'
                THEN if(base[-1] IN ('l', 's', 'z'), base, base[:-2])
            WHEN m = 1 AND short THEN base || 'e' ELSE base END""",
    )
    query = _suffix_replacement_sql(query, "y:i", "shape LIKE '%v%'")
    query = _suffix_replacement_sql(
        query,
        """ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al entli:ent eli:e
        ousli:ous ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous
        aliti:al iviti:ive biliti:ble""",
        "m > 0",
    )
    query = _suffix_replacement_sql(
        query, "icate:ic ative: alize:al iciti:ic ical:ic ful: ness:", "m > 0"
    )
    query = _stemming_step_sql(
        query,
        "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ion|ou|ism|ate|iti|ous|ive|ize",
        "if(m > 1 AND (suffix <> 'ion' OR base[-1] IN ('s', 't')), base, word)",
    )
    query = _suffix_replacement_sql(query, "e:", "m > 1 OR (m = 1 AND NOT short)")
    query = _suffix_replacement_sql(query, "l:", "m > 1 AND base[-1] = 'l'")
    return f"SELECT token, if(length(token) <= 2, token, word) AS stem FROM ({query})"


def content_stems_sql(source: str, columns: str, text: str) -> str:
    """Return SQL for one row per token, excluding stop words, with `columns`, `token` and `stem`."""
    return f"""
    WITH uses AS MATERIALIZED (
        FROM (SELECT {columns}, unnest({tokenise_sql(text)}) AS token FROM {source})
        WHERE token NOT IN (SELECT lower(word) FROM stop_words)
    )
    FROM uses JOIN ({stems_sql("uses")}) USING (token)"""


def _latest_records_sql(table: str) -> str:
    return f"""
    SELECT * REPLACE ({utc_sql("retrieved_at")} AS retrieved_at) FROM {table} fetched
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched.retrieved_at DESC) = 1"""


COMMENTS_CTE = f"comments AS ({_latest_records_sql('raw_comments')})"

POSTS_CTE = f"posts AS ({_latest_records_sql('raw_submissions')})"

WATCHED_COMMUNITIES_SUBQUERY = "(SELECT lower(community) FROM watched_communities)"

KEYWORDS_CTE = f"""keywords(keyword, stem) AS (
    {stems_sql("(SELECT lower(keyword) AS token FROM topic_keywords)")}
)"""

# Defines `posts`, `keywords`, `post_stems` and `keyword_matches`.
KEYWORD_MATCHES_CTE = f"""{POSTS_CTE}, {KEYWORDS_CTE},
post_stems AS (
    SELECT DISTINCT id, stem
    FROM ({content_stems_sql("posts", "id", "concat(title, ' ', selftext)")})
),
keyword_matches AS (SELECT id, keyword FROM post_stems JOIN keywords USING (stem))"""

CONTEXT_TEXT_EXPR = "concat(submission_text, '. ', parent_content)"

MESSAGE_TEXT_EXPR = f"""concat('title of the post: ', submission_title, chr(10),
    'post: ', {CONTEXT_TEXT_EXPR}, chr(10), 'comment: ') || body"""

VALIDATED_CTE = f"""judged AS (
    SELECT msg_id, {utc_sql("published_at")} AS published_at, value, document, seconds,
        CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (seconds >= 0 AND seconds < 253402300800) IS NOT TRUE THEN 'no_time'
            WHEN (document ->> 'subreddit') IS NULL THEN 'no_community' END AS reason
    FROM (
        SELECT *, TRY_CAST(try(decode(value)) AS JSON) AS document,
            CASE WHEN json_type(document, 'timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(document ->> 'timestamp' AS DOUBLE) END AS seconds
        FROM comment_topic)
)"""

# Defines `judged` and `messages`.
MESSAGES_CTE = f"""{VALIDATED_CTE},
messages AS MATERIALIZED (
    SELECT msg_id, published_at, seconds, {from_epoch_sql("seconds")} AS event_time,
        date_trunc('hour', event_time) AS date,
        document ->> 'id' AS id, document ->> 'body' AS body, document ->> 'author' AS author,
        document ->> 'subreddit_id' AS subreddit_id, document ->> 'subreddit' AS subreddit,
        CASE WHEN json_type(document, 'ups') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(document ->> 'ups' AS INTEGER) END AS ups,
        document ->> 'parent_content' AS parent_content,
        document ->> 'submission_text' AS submission_text,
        document ->> 'submission_title' AS submission_title, {MESSAGE_TEXT_EXPR} AS text
    FROM judged WHERE reason IS NULL
)"""

# Defines `judged`, `messages` and `labelled`.
LABELLED_CTE = (
    f"{MESSAGES_CTE}, labelled AS MATERIALIZED ({lexicon_labels_sql('messages')})"
)

# Defines `judged`, `messages`, `labelled` and `hourly`.
HOURLY_CTE = f"{LABELLED_CTE}, hourly AS MATERIALIZED ({hourly_totals_sql('labelled')})"

# Requires `labelled`. Selects the messages not dropped as late when replayed in daily batches.
ON_TIME_CTE = """in_time AS (
    SELECT *, published_at::DATE AS delivery FROM labelled arriving
    WHERE (date + INTERVAL 1 HOUR <= (
        SELECT max(event_time) - INTERVAL 15 MINUTE FROM labelled
        WHERE published_at::DATE < arriving.published_at::DATE)) IS NOT TRUE
)"""

# Requires `comments` and `posts`.
LABELLED_ARCHIVE_CTE = f"""archive_texts AS (
    SELECT *, {MESSAGE_TEXT_EXPR} AS text FROM (
        SELECT c.*, parent.body AS parent_content, post.title AS submission_title,
            post.selftext AS submission_text
        FROM comments c LEFT JOIN comments parent ON c.parent_id = 't1_' || parent.id
        LEFT JOIN posts post ON c.link_id = 't3_' || post.id)
),
labelled_archive AS MATERIALIZED (
    SELECT id, link_id, parent_id, subreddit, author, ups, label
    FROM ({lexicon_labels_sql("archive_texts")})
)"""

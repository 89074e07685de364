"""DuckDB statements of what the tweet-feed jobs return, used as cross-checks."""

_FEED = r"""
WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset",
           timezone('UTC', "timestamp") AS ts, decode(value) AS v
    FROM tweet_records
), obj AS (
    SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_obj FROM rec
), feed AS (
    SELECT *,
        is_obj AND coalesce(CASE WHEN is_obj THEN json_exists(v, '$.delete') END, false) AS is_delete,
        CASE WHEN is_obj AND json_type(v, '$.text') = 'VARCHAR' THEN json_extract_string(v, '$.text') END AS txt,
        CASE WHEN is_obj AND json_type(v, '$.user.id_str') = 'VARCHAR'
             THEN json_extract_string(v, '$.user.id_str') END AS author,
        CASE WHEN is_obj THEN json_type(v, '$.user.followers_count') END AS f_type,
        CASE WHEN is_obj THEN json_extract_string(v, '$.user.followers_count') END AS f_txt
    FROM obj
), typed AS (
    SELECT *, is_obj AND NOT is_delete AS is_status,
        CASE WHEN f_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
               OR (f_type = 'VARCHAR' AND regexp_full_match(f_txt, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
             THEN CAST(trunc(CAST(f_txt AS DECIMAL(38, 9))) AS BIGINT) END AS followers
    FROM feed
)
"""


def _mentions(terms):
    alternation = "|".join(terms)
    return rf"coalesce(regexp_matches(txt, '(?i)(^|[^\p{{L}}\p{{N}}_])({alternation})([^\p{{L}}\p{{N}}_]|$)'), false)"


IMPORTANT_TWEETS_SQL = _FEED + """
SELECT key, value, topic, "partition", "offset", ts AS "timestamp" FROM typed WHERE coalesce(followers, 0) > 1000
"""

KEYWORD_TWEETS_SQL = _FEED + f"""
SELECT key, value, topic, "partition", "offset", ts AS "timestamp" FROM typed
WHERE is_obj AND {_mentions(["aws", "kafka", "cnn"])}
"""

ROUTE_STATUSES_SQL = _FEED + """
SELECT "partition", "offset", 'twitter_status_connect' AS topic, v AS value FROM typed WHERE is_status
"""

IMPORTANT_SHARE_BY_DAY_SQL = _FEED + """
SELECT CAST(ts AS DATE) AS day, count(*) AS statuses, count(*) FILTER (WHERE coalesce(followers, 0) > 1000) AS important,
       count(*) FILTER (WHERE coalesce(followers, 0) > 1000) / count(*) AS share
FROM typed WHERE is_status GROUP BY 1
"""

KEYWORD_MENTIONS_HOURLY_SQL = _FEED + f"""
, terms AS (SELECT unnest(['aws', 'kafka', 'cnn', 'music']) AS term)
SELECT term, date_trunc('hour', ts) AS hour, count(*) AS statuses, count(DISTINCT author) AS authors
FROM typed, terms
WHERE is_status AND coalesce(regexp_matches(txt, '(?i)(^|[^\\p{{L}}\\p{{N}}_])(' || term || ')([^\\p{{L}}\\p{{N}}_]|$)'), false)
GROUP BY ALL
"""

AUTHOR_FOLLOWER_CHANGES_SQL = _FEED + """
SELECT author, count(*) AS statuses, arg_min(followers, (ts, "partition", "offset")) AS first_followers,
       arg_max(followers, (ts, "partition", "offset")) AS last_followers,
       arg_max(followers, (ts, "partition", "offset")) - arg_min(followers, (ts, "partition", "offset")) AS change
FROM typed WHERE is_status AND author IS NOT NULL AND followers IS NOT NULL GROUP BY author
"""

TOP_AUTHORS_BY_REACH_SQL = _FEED + """
SELECT CAST(row_number() OVER (ORDER BY followers DESC, author) AS INTEGER) AS rank, author, screen_name,
       followers, statuses
FROM (SELECT author, max(coalesce(followers, 0)) AS followers, count(*) AS statuses,
             arg_max(CASE WHEN json_type(v, '$.user.screen_name') = 'VARCHAR'
                          THEN json_extract_string(v, '$.user.screen_name') END, (ts, "partition", "offset")) AS screen_name
      FROM typed WHERE is_status AND author IS NOT NULL GROUP BY author)
QUALIFY rank <= 50
"""

MOST_RETWEETED_SQL = _FEED + """
SELECT CAST(row_number() OVER (ORDER BY retweets DESC, id) AS INTEGER) AS rank, id, retweets, retweeters
FROM (SELECT json_extract_string(v, '$.retweeted_status.id_str') AS id, count(*) AS retweets,
             count(DISTINCT author) AS retweeters
      FROM typed
      WHERE is_status AND json_type(v, '$.retweeted_status') = 'OBJECT'
        AND json_type(v, '$.retweeted_status.id_str') = 'VARCHAR'
      GROUP BY 1)
QUALIFY rank <= 100
"""

TWEET_FEED_QUALITY_SQL = _FEED + """
SELECT CAST(ts AS DATE) AS day,
       CASE WHEN length(trim(v, {t})) = 0 THEN 'blank' WHEN NOT is_obj THEN 'malformed'
            WHEN is_delete THEN 'delete'
            WHEN coalesce(json_type(v, '$.id_str') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'), true)
                 THEN 'no_id'
            WHEN followers IS NULL THEN 'no_followers' ELSE 'ok' END AS kind,
       count(*) AS records
FROM typed GROUP BY ALL
""".replace("{t}", "||".join(f"chr({i})" for i in range(33)))

_KEYED = _FEED.replace("), typed AS (", "), keyed0 AS (SELECT 1), typed AS (") + """
, keyed AS (
    SELECT *, CASE WHEN is_obj THEN json_type(v, '$.id_str') END AS id_type FROM typed
), ids AS (
    SELECT "partition", "offset", ts, v AS doc,
        CASE WHEN id_type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
             THEN json_extract_string(v, '$.id_str') END AS id,
        CASE WHEN v IS NULL OR length(trim(v, {t})) = 0 THEN 'blank value'
             WHEN NOT is_obj THEN 'not a JSON object'
             WHEN id_type IS NULL THEN 'no id_str'
             WHEN id_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                  THEN 'id_str is ' || lower(id_type) END AS error
    FROM keyed
), ok AS (
    SELECT * FROM ids WHERE error IS NULL
), latest AS (
    SELECT id, arg_max(doc, (ts, "partition", "offset")) AS source, max((ts, "partition", "offset")) AS pos
    FROM ok GROUP BY id
), current AS (
    SELECT id, arg_max(source, (batch_id, indexed_at)) AS source, max(batch_id) AS batch_id
    FROM tweet_index GROUP BY id
), merged AS (
    SELECT coalesce(l.id, c.id) AS id, CASE WHEN l.id IS NOT NULL THEN l.source ELSE c.source END AS source,
           CASE WHEN l.id IS NOT NULL THEN CAST(9000000000 AS BIGINT) ELSE c.batch_id END AS batch_id
    FROM latest l FULL JOIN current c ON l.id = c.id
)
""".replace("{t}", "||".join(f"chr({i})" for i in range(33)))

KEY_BY_DOCUMENT_ID_SQL = _KEYED + """
SELECT "partition", "offset", id, doc, error FROM ids
"""

UPSERT_DOCUMENTS_SQL = _KEYED + """
SELECT id, source, batch_id FROM merged
"""

APPLY_DELETE_NOTICES_SQL = _KEYED + """
, notices AS (
    SELECT json_extract_string(v, '$.delete.status.id_str') AS id, max((ts, "partition", "offset")) AS pos
    FROM typed WHERE is_delete AND json_type(v, '$.delete.status.id_str') = 'VARCHAR' GROUP BY 1
), removed AS (
    SELECT n.id FROM notices n LEFT JOIN latest l ON l.id = n.id WHERE l.id IS NULL OR n.pos > l.pos
)
SELECT id, source, batch_id FROM merged WHERE id NOT IN (SELECT id FROM removed)
"""

TWEET_VERSION_REPORT_SQL = _KEYED + """
SELECT id, count(*) AS deliveries, count(DISTINCT doc) AS versions,
       arg_max("partition", (ts, "partition", "offset")) AS last_partition,
       arg_max("offset", (ts, "partition", "offset")) AS last_offset
FROM ok GROUP BY id HAVING count(*) >= 2
"""

IMPORTANT_KEYWORD_TWEETS_SQL = _FEED + f"""
SELECT key, value, 'important_tweets' AS topic, "partition", "offset", ts AS "timestamp" FROM typed
WHERE is_status AND {_mentions(["aws", "kafka", "cnn"])} AND coalesce(followers, 0) > 1000
"""

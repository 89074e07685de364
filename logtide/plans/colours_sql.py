"""DuckDB statements of what the colour-vote jobs return, used as cross-checks.

Trimming removes code points U+0000..U+0020 (Java's ``String.trim``)."""

_TRIM_SET = "chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)"

_RECORDS = """
WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", timezone('UTC', "timestamp") AS ts,
           key, value, decode(key) AS k, decode(value) AS v
    FROM colour_votes
), norm AS (
    SELECT *, lower(trim(k, {t})) AS user, lower(trim(v, {t})) AS colour FROM rec
), any_colour AS (
    SELECT "partition", "offset", ts, user, colour FROM norm
    WHERE k IS NOT NULL AND v IS NOT NULL AND user <> '' AND colour <> ''
), clean AS (
    SELECT * FROM any_colour WHERE colour IN ('green', 'red', 'blue')
)
""".format(t=_TRIM_SET)

CLEAN_COLOUR_VOTES_SQL = _RECORDS + """
SELECT "partition", "offset", ts AS "timestamp", user, colour FROM clean
"""

LATEST_COLOUR_PER_USER_SQL = _RECORDS + """
SELECT user, colour, ts AS "timestamp", "partition", "offset" FROM clean
QUALIFY row_number() OVER (PARTITION BY user ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1
"""

_COUNTS = """
SELECT c.colour, count(l.user) AS count
FROM (SELECT DISTINCT colour FROM {src}) c
LEFT JOIN (SELECT user, colour FROM {src}
           QUALIFY row_number() OVER (PARTITION BY user ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1) l
  ON l.colour = c.colour
GROUP BY c.colour
"""

COLOUR_COUNTS_SQL = _RECORDS + _COUNTS.format(src="clean")

COLOUR_COUNTS_AS_OF_SQL = _RECORDS + ", kept AS (SELECT * FROM clean WHERE ts < TIMESTAMP '2025-04-01 00:00:00')" \
    + _COUNTS.format(src="kept")

COLOUR_COUNTS_FILTER_AFTER_SQL = _RECORDS + """
SELECT c.colour, count(l.user) AS count
FROM (SELECT DISTINCT colour FROM any_colour WHERE colour IN ('green', 'red', 'blue')) c
LEFT JOIN (SELECT user, colour FROM any_colour
           QUALIFY row_number() OVER (PARTITION BY user ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1) l
  ON l.colour = c.colour
GROUP BY c.colour
"""

COLOUR_SWITCHES_SQL = _RECORDS + """
SELECT from_colour, colour AS to_colour, count(*) AS switches
FROM (SELECT *, lag(colour) OVER (PARTITION BY user ORDER BY ts, "partition", "offset") AS from_colour FROM clean)
WHERE from_colour IS NOT NULL GROUP BY ALL
"""

USER_VOTE_HISTORY_SQL = _RECORDS + """
SELECT user, count(*) AS votes, count(DISTINCT colour) AS colours,
       arg_min(colour, (ts, "partition", "offset")) AS first_colour,
       arg_max(colour, (ts, "partition", "offset")) AS last_colour,
       min(ts) AS first_at, max(ts) AS last_at
FROM clean GROUP BY user
"""

VOTE_REJECTS_BY_REASON_SQL = _RECORDS + """
SELECT CASE WHEN key IS NULL THEN 'null_key' WHEN value IS NULL THEN 'null_value'
            WHEN user = '' THEN 'blank_key' WHEN colour = '' THEN 'blank_value'
            WHEN colour NOT IN ('green', 'red', 'blue') THEN 'colour_not_allowed' ELSE 'ok' END AS reason,
       count(*) AS records
FROM norm GROUP BY 1
"""

USER_ALIAS_FORMS_SQL = _RECORDS + """
SELECT user, count(DISTINCT key) AS forms, count(*) AS records
FROM norm WHERE key IS NOT NULL AND user <> '' GROUP BY user HAVING count(DISTINCT key) >= 2
"""

COLOUR_VOTES_HOURLY_SQL = _RECORDS + """
SELECT date_trunc('hour', ts) AS window_start, colour, count(*) AS votes, count(DISTINCT user) AS voters
FROM clean GROUP BY ALL
"""

COMPACT_TOPIC_SQL = """
SELECT key, value, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM colour_votes WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
    AND value IS NOT NULL
"""

COLOUR_COUNT_CHANGELOG_SQL = _RECORDS + """
, prev AS (
    SELECT *, lag(colour) OVER (PARTITION BY user ORDER BY ts, "partition", "offset") AS previous FROM clean
), deltas AS (
    SELECT ts, "partition", "offset", 0 AS step, previous AS colour, -1 AS delta FROM prev WHERE previous IS NOT NULL
    UNION ALL
    SELECT ts, "partition", "offset", 1 AS step, colour, 1 AS delta FROM prev
), changelog AS (
    SELECT "partition", "offset", CAST(step AS INTEGER) AS step, colour,
           CAST(sum(delta) OVER (PARTITION BY colour ORDER BY ts, "partition", "offset", step
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
    FROM deltas
)
"""

COLOUR_COUNT_RECORDS_SQL = COLOUR_COUNT_CHANGELOG_SQL + """
SELECT "partition", "offset", step, encode(colour) AS key, from_hex(lpad(to_hex(count), 16, '0')) AS value
FROM changelog
"""

COLOUR_COUNT_CHANGELOG_SQL = COLOUR_COUNT_CHANGELOG_SQL + """
SELECT * FROM changelog
"""

COLOUR_SHARE_BY_DAY_SQL = _RECORDS + """
, days AS (
    SELECT CAST(unnest(generate_series(min(CAST(ts AS DATE)), max(CAST(ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM clean
), seen AS (
    SELECT d.day, c.* FROM days d JOIN clean c ON c.ts < d.day + INTERVAL 1 DAY
), snap AS (
    SELECT day, user, arg_max(colour, (ts, "partition", "offset")) AS colour FROM seen GROUP BY day, user
), present AS (
    SELECT DISTINCT day, colour FROM seen
), cnt AS (
    SELECT day, colour, count(*) AS n FROM snap GROUP BY ALL
)
SELECT p.day, p.colour, coalesce(n, 0) AS users,
       coalesce(n, 0) / sum(coalesce(n, 0)) OVER (PARTITION BY p.day) AS share
FROM present p LEFT JOIN cnt USING (day, colour)
"""

"""DuckDB statements of what the bank-transaction jobs return, over the tables
registered as views under their own names. They restate the rules from the raw
columns, independently of the Spark code, and serve as cross-checks."""

# Distinct records with their accepted (key, amount, time) or a reject reason.
_DECODED = r"""
WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value
    FROM bank_transactions
), txt AS (
    SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS v FROM rec
), obj AS (
    SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_obj FROM txt
), typed AS (
    SELECT *,
        CASE WHEN is_obj THEN json_type(v, '$.amount') END AS a_type,
        CASE WHEN is_obj THEN json_extract_string(v, '$.amount') END AS a_txt,
        CASE WHEN is_obj AND json_type(v, '$.time') = 'VARCHAR' THEN json_extract_string(v, '$.time') END AS t_txt
    FROM obj
), parsed AS (
    SELECT *,
        CASE WHEN a_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
               OR (a_type = 'VARCHAR' AND regexp_full_match(a_txt, '-?[0-9]+(\.[0-9]+)?'))
             THEN CAST(trunc(CAST(a_txt AS DECIMAL(38, 9))) AS BIGINT) END AS amt,
        CASE WHEN regexp_full_match(t_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
             THEN try_strptime(substr(t_txt, 1, 19), '%Y-%m-%dT%H:%M:%S')
                  + to_milliseconds(CAST(substr(rpad(coalesce(regexp_extract(t_txt, '\.([0-9]+)Z', 1), ''), 3, '0'), 1, 3) AS BIGINT))
        END AS tm
    FROM typed
), decoded AS (
    SELECT topic, "partition", "offset", key,
        CASE WHEN key IS NULL THEN 'null_key' WHEN NOT is_obj THEN 'bad_json'
             WHEN amt IS NULL THEN 'bad_amount' WHEN tm IS NULL THEN 'bad_time' END AS error,
        amt, tm
    FROM parsed
), accepted AS (
    SELECT topic, "partition", "offset", key, amt AS amount, tm AS time FROM decoded WHERE error IS NULL
)
"""

ACCOUNT_BALANCES_SQL = _DECODED + """
SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(time), TIMESTAMP '1970-01-01') AS time
FROM accepted GROUP BY key
"""

BALANCE_AS_OF_SQL = _DECODED + """
SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(time), TIMESTAMP '1970-01-01') AS time
FROM accepted WHERE time < TIMESTAMP '2025-04-01 00:00:00' GROUP BY key
"""

DAILY_ACCOUNT_TOTALS_SQL = _DECODED + """
SELECT key, CAST(time AS DATE) AS day, count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS amount
FROM accepted GROUP BY key, CAST(time AS DATE)
"""

TRANSACTION_REJECT_SUMMARY_SQL = _DECODED + """
SELECT coalesce(error, 'ok') AS reason, count(*) AS records FROM decoded GROUP BY 1
"""

BALANCE_CHANGELOG_SQL = _DECODED + """
SELECT topic, "partition", "offset", key,
       count(*) OVER w AS count, CAST(sum(amount) OVER w AS BIGINT) AS balance,
       greatest(max(time) OVER w, TIMESTAMP '1970-01-01') AS time
FROM accepted
WINDOW w AS (PARTITION BY key ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATE_TRANSACTIONS_SQL = _DECODED + """
SELECT topic, "partition", "offset", key, time, prior_latest,
       CAST(epoch_ms(prior_latest) - epoch_ms(time) AS BIGINT) AS lateness_ms
FROM (SELECT *, max(time) OVER (PARTITION BY key ORDER BY "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_latest
      FROM accepted)
WHERE time < prior_latest
"""

TOP_ACCOUNTS_BY_BALANCE_SQL = _DECODED + """
SELECT CAST(row_number() OVER (ORDER BY balance DESC, key) AS INTEGER) AS rank, key, balance, count
FROM (SELECT key, CAST(sum(amount) AS BIGINT) AS balance, count(*) AS count FROM accepted GROUP BY key)
QUALIFY rank <= 100
"""

ACCOUNT_SESSIONS_SQL = _DECODED + """
, gaps AS (
    SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM accepted WINDOW w AS (PARTITION BY key ORDER BY time, "partition", "offset")
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY time, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM gaps
)
SELECT key, min(time) AS session_start, max(time) AS session_end, count(*) AS transactions,
       CAST(sum(amount) AS BIGINT) AS amount
FROM numbered GROUP BY key, session
"""

TRANSACTION_REDELIVERY_DEDUP_SQL = """
SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset",
       timezone('UTC', any_value("timestamp")) AS "timestamp", count(*) AS copies
FROM bank_transactions GROUP BY topic, "partition", "offset"
"""

ACCOUNT_KEY_SKEW_SQL = """
WITH per AS (
    SELECT decode(key) AS key, count(*) AS records
    FROM (SELECT DISTINCT ON (topic, "partition", "offset") key FROM bank_transactions) GROUP BY 1
)
SELECT key, records, records / sum(records) OVER () AS share,
       row_number() OVER (ORDER BY records DESC, key ASC NULLS LAST) AS rank
FROM per
"""

TOPIC_OFFSET_AUDIT_SQL = """
WITH logs AS (
    SELECT topic, "partition", "offset", "timestamp" FROM bank_transactions
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM colour_votes
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM tweet_records
), landed AS (
    SELECT topic, "partition", count(*) AS rows FROM logs GROUP BY ALL
), rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM logs
), prev AS (
    SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS before FROM rec
)
SELECT p.topic, p."partition", l.rows, count(*) AS records, l.rows - count(*) AS redelivered,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       timezone('UTC', min("timestamp")) AS min_timestamp, timezone('UTC', max("timestamp")) AS max_timestamp,
       count(*) FILTER (WHERE "timestamp" < before) AS regressions
FROM prev p JOIN landed l USING (topic, "partition")
GROUP BY p.topic, p."partition", l.rows
"""


def _iso(col: str) -> str:
    """``yyyy-MM-ddTHH:mm:ss[.SSS]Z`` text of a timestamp, milliseconds only when non-zero."""
    ms = f"(((epoch_ms({col}) % 1000) + 1000) % 1000)"
    return (f"strftime({col}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN {ms} = 0 THEN 'Z' "
            f"ELSE '.' || lpad(CAST({ms} AS VARCHAR), 3, '0') || 'Z' END")


DECODE_TRANSACTIONS_SQL = _DECODED + """
SELECT topic, "partition", "offset", key, CASE WHEN error IS NULL THEN amt END AS amount,
       CASE WHEN error IS NULL THEN tm END AS time, error
FROM decoded
"""

ENCODE_TRANSACTIONS_SQL = _DECODED + f"""
SELECT "partition", "offset", encode(key) AS key,
       encode('{{"name":' || to_json(key) || ',"amount":' || CAST(amount AS VARCHAR) || ',"time":"'
              || {_iso('time')} || '"}}') AS value
FROM accepted
"""

BALANCE_UPDATE_RECORDS_SQL = BALANCE_CHANGELOG_SQL.replace(
    "SELECT topic, \"partition\", \"offset\", key,\n       count(*) OVER w AS count",
    ", changelog AS (SELECT topic, \"partition\", \"offset\", key,\n       count(*) OVER w AS count") + f""")
SELECT "partition", "offset", encode(key) AS key,
       encode('{{"count":' || CAST(count AS VARCHAR) || ',"balance":' || CAST(balance AS VARCHAR) || ',"time":"'
              || {_iso('time')} || '"}}') AS value
FROM changelog
"""

DAILY_BALANCE_SNAPSHOTS_SQL = _DECODED + """
, d AS (
    SELECT key, greatest(CAST(time AS DATE), DATE '2025-03-01') AS day, count(*) AS n, sum(amount) AS a
    FROM accepted GROUP BY ALL
), last AS (
    SELECT max(CAST(time AS DATE)) AS last FROM accepted
), firsts AS (
    SELECT key, min(day) AS first FROM d GROUP BY key
), grid AS (
    SELECT key, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
    FROM firsts, last WHERE first <= last
)
SELECT g.day, g.key, CAST(sum(coalesce(n, 0)) OVER w AS BIGINT) AS count,
       CAST(sum(coalesce(a, 0)) OVER w AS BIGINT) AS balance
FROM grid g LEFT JOIN d USING (key, day)
WINDOW w AS (PARTITION BY g.key ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

AMOUNT_OUTLIERS_SQL = _DECODED + """
, stats AS (
    SELECT key, avg(CAST(amount AS DOUBLE)) AS mean, stddev_pop(CAST(amount AS DOUBLE)) AS stddev
    FROM accepted GROUP BY key HAVING count(*) >= 20
)
SELECT topic, "partition", "offset", key, amount, mean, stddev
FROM accepted JOIN stats USING (key)
WHERE stddev > 0 AND abs(amount - mean) > 3 * stddev
"""

ACCOUNT_STATEMENTS_SQL = _DECODED + """
, months AS (
    SELECT key, CAST(date_trunc('month', time) AS DATE) AS month, count(*) AS transactions, sum(amount) AS net,
           coalesce(sum(amount) FILTER (amount > 0), 0) AS money_in, coalesce(sum(amount) FILTER (amount < 0), 0) AS money_out
    FROM accepted GROUP BY ALL
)
SELECT m.key, m.month, m.transactions, CAST(coalesce(sum(e.net), 0) AS BIGINT) AS opening, CAST(m.money_in AS BIGINT) AS money_in,
       CAST(m.money_out AS BIGINT) AS money_out, CAST(coalesce(sum(e.net), 0) + m.net AS BIGINT) AS closing
FROM months m LEFT JOIN months e ON e.key = m.key AND e.month < m.month
GROUP BY m.key, m.month, m.transactions, m.money_in, m.money_out, m.net
"""

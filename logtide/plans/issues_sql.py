"""DuckDB statements of what the issue-page jobs return, used as cross-checks."""

_Z = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z'"


def _instant(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, {_Z}) THEN try_strptime(substr({expr}, 1, 19), '%Y-%m-%dT%H:%M:%S')"
            f" + to_milliseconds(CAST(substr(rpad(coalesce(regexp_extract({expr}, '\\.([0-9]+)Z', 1), ''), 3, '0'),"
            f" 1, 3) AS BIGINT)) END")


def _str(path: str) -> str:
    return f"CASE WHEN json_type(issue, '{path}') = 'VARCHAR' THEN json_extract_string(issue, '{path}') END"


_ELEMENTS = f"""
WITH pg AS (
    SELECT page_id, owner, repository, since, page, body, fetched_at,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS is_arr
    FROM issue_pages
), arr AS (
    SELECT *, CASE WHEN is_arr THEN CAST(json(body) AS JSON[]) END AS items FROM pg
), elements AS (
    SELECT page_id, owner, repository, CAST(unnest(range(len(items))) AS INTEGER) AS position,
           CAST(unnest(items) AS VARCHAR) AS issue, CAST(NULL AS VARCHAR) AS error
    FROM arr WHERE is_arr
    UNION ALL
    SELECT page_id, owner, repository, NULL, NULL, 'body is not a JSON array' FROM arr WHERE NOT is_arr
), fields AS (
    SELECT page_id, owner, repository, position, issue,
        coalesce(json_type(issue) = 'OBJECT', false) AS is_obj,
        {_str('$.url')} AS url, {_str('$.html_url')} AS html_url, {_str('$.title')} AS title,
        {_instant(_str('$.created_at'))} AS created_at, {_instant(_str('$.updated_at'))} AS updated_at,
        CASE WHEN json_type(issue, '$.number') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(issue, '$.number') AS INTEGER) END AS number,
        {_str('$.state')} AS state,
        coalesce(json_type(issue, '$.user') = 'OBJECT', false) AS has_user,
        {_str('$.user.url')} AS user_url, {_str('$.user.html_url')} AS user_html_url,
        CASE WHEN json_type(issue, '$.user.id') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(issue, '$.user.id') AS BIGINT) END AS user_id,
        {_str('$.user.login')} AS user_login,
        json_type(issue, '$.pull_request') AS pr_type,
        {_str('$.pull_request.url')} AS pr_url, {_str('$.pull_request.html_url')} AS pr_html_url
    FROM elements WHERE error IS NULL
), checked AS (
    SELECT *, CASE WHEN url IS NULL THEN 'url' WHEN html_url IS NULL THEN 'html_url'
        WHEN title IS NULL THEN 'title' WHEN created_at IS NULL THEN 'created_at'
        WHEN updated_at IS NULL THEN 'updated_at' WHEN number IS NULL THEN 'number'
        WHEN state IS NULL THEN 'state' WHEN NOT has_user THEN 'user' WHEN user_url IS NULL THEN 'user.url'
        WHEN user_html_url IS NULL THEN 'user.html_url' WHEN user_id IS NULL THEN 'user.id'
        WHEN user_login IS NULL THEN 'user.login'
        WHEN NOT (pr_type IS NULL OR pr_type = 'NULL'
                  OR (pr_type = 'OBJECT' AND pr_url IS NOT NULL AND pr_html_url IS NOT NULL)) THEN 'pull_request'
        END AS reason
    FROM fields
), accepted AS (
    SELECT * FROM checked WHERE reason IS NULL
)
"""

INGEST_ISSUE_PAGES_SQL = _ELEMENTS + """
SELECT page_id, owner, repository, position, issue, error FROM elements
"""

ISSUE_REJECT_SUMMARY_SQL = _ELEMENTS + """
SELECT reason, count(*) AS records FROM (
    SELECT coalesce(reason, 'ok') AS reason FROM checked
    UNION ALL SELECT 'bad_page' FROM elements WHERE error IS NOT NULL)
GROUP BY reason
"""

CURRENT_ISSUES_SQL = _ELEMENTS + """
SELECT owner, repository, number, title, state, created_at, updated_at, user_login,
       pr_url IS NOT NULL AS is_pull_request
FROM accepted
QUALIFY row_number() OVER (PARTITION BY owner, repository, number
                           ORDER BY updated_at DESC, page_id DESC, position DESC) = 1
"""

ISSUE_STATE_COUNTS_SQL = CURRENT_ISSUES_SQL.replace(
    "SELECT owner, repository, number, title, state, created_at, updated_at, user_login,\n       pr_url IS NOT NULL AS is_pull_request\nFROM accepted",
    ", cur AS (SELECT owner, repository, number, state, pr_url IS NOT NULL AS is_pull_request\nFROM accepted") \
    + """)
SELECT owner, repository, state, is_pull_request, count(*) AS issues FROM cur GROUP BY ALL
"""

WEEKLY_ISSUE_ACTIVITY_SQL = _ELEMENTS + """
, versions AS (
    SELECT DISTINCT ON (owner, repository, number, updated_at) owner, repository, number, updated_at, created_at
    FROM accepted
)
SELECT owner, repository, CAST(date_trunc('week', updated_at) AS DATE) AS week, count(*) AS updates,
       count(DISTINCT number) AS issues,
       count(DISTINCT number) FILTER (WHERE date_trunc('week', created_at) = date_trunc('week', updated_at)) AS created
FROM versions GROUP BY ALL
"""

ISSUE_UPDATE_CHURN_SQL = _ELEMENTS + """
SELECT CAST(row_number() OVER (ORDER BY updates DESC, owner, repository, number) AS INTEGER) AS rank,
       owner, repository, number, updates, first_seen, last_seen
FROM (SELECT owner, repository, number, count(DISTINCT updated_at) AS updates, min(updated_at) AS first_seen,
             max(updated_at) AS last_seen FROM accepted GROUP BY ALL)
QUALIFY rank <= 100
"""

ISSUE_CLOSE_LATENCY_SQL = _ELEMENTS + """
, firsts AS (
    SELECT owner, repository, number,
           (epoch_us(arg_min(updated_at, (updated_at, page_id, position)))
            - epoch_us(arg_min(created_at, (updated_at, page_id, position)))) / 3600000000.0 AS hours
    FROM accepted WHERE state = 'closed' GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY owner, repository ORDER BY hours, number) AS r,
           count(*) OVER (PARTITION BY owner, repository) AS n,
           max(hours) OVER (PARTITION BY owner, repository) AS max_hours
    FROM firsts
)
SELECT owner, repository, n AS closed, hours AS median_hours, max_hours FROM ranked WHERE r = ceil(n / 2)
"""

_STARTS = f"""
, cfg AS (
    SELECT owner, repository, min({_instant('since_timestamp')}) AS cfg FROM issue_sources GROUP BY ALL
), cur AS (
    SELECT owner, repository, max({_instant('updated_at')}) AS cur FROM issue_offsets
    WHERE {_instant('updated_at')} IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT coalesce(cfg.owner, cur.owner) AS owner, coalesce(cfg.repository, cur.repository) AS repository,
           coalesce(cur.cur, cfg.cfg) AS start
    FROM cfg FULL JOIN cur ON cfg.owner = cur.owner AND cfg.repository = cur.repository
), since AS (
    SELECT a.*, coalesce(s.start, TIMESTAMP '2025-01-01 00:00:00') AS start
    FROM accepted a LEFT JOIN starts s USING (owner, repository)
    WHERE a.updated_at >= coalesce(s.start, TIMESTAMP '2025-01-01 00:00:00')
)
"""

ISSUES_SINCE_SQL = _ELEMENTS + _STARTS + """
SELECT page_id, position, owner, repository, number, updated_at, start FROM since
"""

PAGINATE_ISSUES_SQL = _ELEMENTS + _STARTS + """
SELECT owner, repository, number, updated_at,
       CAST((row_number() OVER (PARTITION BY owner, repository ORDER BY updated_at, number) - 1) // 100 + 1
            AS INTEGER) AS page
FROM (SELECT DISTINCT owner, repository, number, updated_at FROM since)
"""

ISSUE_CURSORS_SQL = _ELEMENTS + _STARTS + """
SELECT owner, repository, max(updated_at) AS updated_at FROM (
    SELECT owner, repository, updated_at FROM accepted
    UNION ALL SELECT owner, repository, cur FROM cur)
GROUP BY ALL
"""

INCREMENTAL_ISSUE_LOAD_SQL = _ELEMENTS + _STARTS + """
, daily AS (
    SELECT a.*, CAST(timezone('UTC', p.fetched_at) AS DATE) AS day FROM accepted a JOIN issue_pages p USING (page_id)
), per_day AS (
    SELECT owner, repository, day, max(updated_at) AS m FROM daily GROUP BY ALL
), prior AS (
    SELECT owner, repository, day, max(m) OVER (PARTITION BY owner, repository ORDER BY day
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM per_day
), kept AS (
    SELECT d.* FROM daily d JOIN prior USING (owner, repository, day) LEFT JOIN starts s USING (owner, repository)
    WHERE d.updated_at >= greatest(coalesce(s.start, TIMESTAMP '2025-01-01 00:00:00'), prior.prior)
)
SELECT owner, repository, number, updated_at, state FROM kept
QUALIFY row_number() OVER (PARTITION BY owner, repository, number
                           ORDER BY updated_at DESC, page_id DESC, position DESC) = 1
"""

TOP_ISSUE_AUTHORS_SQL = _ELEMENTS + """
, cur AS (
    SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY owner, repository, number
                                                      ORDER BY updated_at DESC, page_id DESC, position DESC) = 1
)
SELECT owner, repository, CAST(row_number() OVER (PARTITION BY owner, repository ORDER BY issues DESC, user_id)
                               AS INTEGER) AS rank, user_id, user_login, issues
FROM (SELECT owner, repository, user_id, count(*) AS issues, arg_max(user_login, number) AS user_login
      FROM cur GROUP BY ALL)
QUALIFY rank <= 10
"""

PAGE_FETCH_AUDIT_SQL = _ELEMENTS + """
, per AS (
    SELECT owner, repository, count(*) AS pages, count(*) FILTER (WHERE is_arr AND len(items) = 0) AS empty,
           count(*) FILTER (WHERE NOT is_arr) AS bad, coalesce(sum(len(items)), 0) AS elements
    FROM arr GROUP BY ALL
), copies AS (
    SELECT owner, repository, sum(n - 1) AS refetched
    FROM (SELECT owner, repository, count(*) AS n FROM issue_pages GROUP BY owner, repository, since, page, body)
    GROUP BY ALL
), rej AS (
    SELECT owner, repository, count(*) AS rejected FROM checked WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT owner, repository, pages, empty, bad, CAST(coalesce(refetched, 0) AS BIGINT) AS refetched,
       CAST(elements AS BIGINT) AS elements, coalesce(rejected, 0) AS rejected
FROM per LEFT JOIN copies USING (owner, repository) LEFT JOIN rej USING (owner, repository)
"""

PARSE_ISSUES_SQL = _ELEMENTS + """
SELECT page_id, position, owner, repository,
       CASE WHEN reason IS NULL THEN number END AS number, CASE WHEN reason IS NULL THEN url END AS url,
       CASE WHEN reason IS NULL THEN title END AS title, CASE WHEN reason IS NULL THEN state END AS state,
       CASE WHEN reason IS NULL THEN created_at END AS created_at,
       CASE WHEN reason IS NULL THEN updated_at END AS updated_at,
       CASE WHEN reason IS NULL THEN user_url END AS user_url, CASE WHEN reason IS NULL THEN user_id END AS user_id,
       CASE WHEN reason IS NULL THEN user_login END AS user_login,
       CASE WHEN reason IS NULL THEN pr_url END AS pr_url, CASE WHEN reason IS NULL THEN pr_html_url END AS pr_html_url,
       CASE WHEN reason IS NOT NULL THEN 'invalid or missing ' || reason END AS error
FROM checked
"""

_C0 = "||".join(f"chr({i})" for i in range(33))

VALIDATE_CONNECTOR_CONFIG_SQL = f"""
WITH s AS (
    SELECT *, coalesce(batch_size, 100) AS bs, {_instant('since_timestamp')} AS parsed FROM issue_sources
), c AS (
    SELECT *, bs BETWEEN 1 AND 100 AS bs_ok, since_timestamp IS NULL OR parsed IS NOT NULL AS since_ok,
           coalesce(length(trim(owner, {_C0})) > 0, false) AS owner_ok,
           coalesce(length(trim(repository, {_C0})) > 0, false) AS repo_ok,
           coalesce(length(trim(topic, {_C0})) > 0, false) AS topic_ok
    FROM s
), m AS (
    SELECT *, concat_ws('; ',
        CASE WHEN NOT bs_ok THEN 'batch size ' || CAST(bs AS VARCHAR) || ' outside 1-100' END,
        CASE WHEN NOT since_ok THEN 'start time is not an ISO-8601 instant' END,
        CASE WHEN NOT owner_ok THEN 'owner is empty' END,
        CASE WHEN NOT repo_ok THEN 'repository is empty' END,
        CASE WHEN NOT topic_ok THEN 'topic is empty' END) AS msgs
    FROM c
)
SELECT source_id, CASE WHEN bs_ok THEN CAST(bs AS INTEGER) END AS batch_size,
       CASE WHEN since_ok THEN parsed END AS since, msgs = '' AS valid,
       CASE WHEN msgs <> '' THEN msgs END AS error
FROM m
"""

ISSUE_BACKLOG_BY_DAY_SQL = _ELEMENTS + """
, days AS (
    SELECT owner, repository, CAST(unnest(generate_series(CAST(min(CAST(updated_at AS DATE)) AS TIMESTAMP),
        (SELECT CAST(max(CAST(updated_at AS DATE)) AS TIMESTAMP) FROM accepted), INTERVAL 1 DAY)) AS DATE) AS day
    FROM accepted GROUP BY owner, repository
), latest AS (
    SELECT d.owner, d.repository, d.day, a.state, a.pr_url IS NOT NULL AS is_pr
    FROM days d JOIN accepted a ON a.owner = d.owner AND a.repository = d.repository AND CAST(a.updated_at AS DATE) <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.owner, d.repository, d.day, a.number
                               ORDER BY a.updated_at DESC, a.page_id DESC, a.position DESC) = 1
)
SELECT owner, repository, day, count(*) FILTER (state = 'open' AND NOT is_pr) AS open_issues,
       count(*) FILTER (state = 'open' AND is_pr) AS open_pull_requests, count(*) FILTER (state = 'closed') AS closed
FROM latest GROUP BY owner, repository, day
"""

ISSUE_HISTORY_SQL = _ELEMENTS + """
, versions AS (
    SELECT owner, repository, number, updated_at, title, state, pr_url IS NOT NULL AS is_pull_request FROM accepted
    QUALIFY row_number() OVER (PARTITION BY owner, repository, number, updated_at ORDER BY page_id DESC, position DESC) = 1
), compared AS (
    SELECT *, coalesce((title, state, is_pull_request) = lag((title, state, is_pull_request)) OVER issue, false) AS same
    FROM versions WINDOW issue AS (PARTITION BY owner, repository, number ORDER BY updated_at)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY owner, repository, number ORDER BY updated_at) AS period
    FROM compared
)
SELECT owner, repository, number, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY owner, repository, number ORDER BY period) AS valid_to,
       any_value(title) AS title, any_value(state) AS state, any_value(is_pull_request) AS is_pull_request, count(*) AS versions
FROM numbered GROUP BY owner, repository, number, period
"""

RELATED_ISSUES_SQL = f"""
WITH issue AS (
    SELECT owner, repository, number, state, title FROM ({CURRENT_ISSUES_SQL}) WHERE NOT is_pull_request
), word AS (
    SELECT owner, repository, number, state, word, count(*) AS times
    FROM (SELECT * EXCLUDE title, unnest(regexp_extract_all(lower(title), '[\\p{{L}}\\p{{Nd}}]+')) AS word FROM issue) GROUP BY ALL
), weighed AS (
    SELECT *, times * ln((SELECT count(*) FROM issue i WHERE i.owner = w.owner AND i.repository = w.repository)
                         / count(*) OVER (PARTITION BY owner, repository, word)) AS weight
    FROM word w
), vector AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY owner, repository, number)) AS part FROM weighed WHERE weight > 0
    QUALIFY part > 0
), pair AS (
    SELECT a.owner, a.repository, a.number, b.number AS related, round(sum(a.part * b.part), 6) AS similarity
    FROM vector a JOIN vector b ON a.owner = b.owner AND a.repository = b.repository AND a.word = b.word AND a.number != b.number
    WHERE a.state = 'open' GROUP BY ALL
)
SELECT owner, repository, number, CAST(row_number() OVER (PARTITION BY owner, repository, number ORDER BY similarity DESC, related) AS INTEGER) AS rank,
       related, similarity
FROM pair WHERE similarity > 0 QUALIFY rank <= 3
"""

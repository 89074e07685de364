"""Each job against its DuckDB statement, on the small and the odd tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from logtide.plans import audit, bank, bank_sql, colours, colours_sql, issues, issues_sql, tweets, tweets_sql

CASES = {
    "account_statements": (bank.account_statements, bank_sql.ACCOUNT_STATEMENTS_SQL),
    "issue_backlog_by_day": (issues.issue_backlog_by_day, issues_sql.ISSUE_BACKLOG_BY_DAY_SQL),
    "account_balances": (bank.account_balances, bank_sql.ACCOUNT_BALANCES_SQL),
    "balance_as_of": (bank.balance_as_of, bank_sql.BALANCE_AS_OF_SQL),
    "daily_account_totals": (bank.daily_account_totals, bank_sql.DAILY_ACCOUNT_TOTALS_SQL),
    "transaction_reject_summary": (bank.transaction_reject_summary, bank_sql.TRANSACTION_REJECT_SUMMARY_SQL),
    "balance_changelog": (bank.balance_changelog, bank_sql.BALANCE_CHANGELOG_SQL),
    "late_transactions": (bank.late_transactions, bank_sql.LATE_TRANSACTIONS_SQL),
    "top_accounts_by_balance": (bank.top_accounts_by_balance, bank_sql.TOP_ACCOUNTS_BY_BALANCE_SQL),
    "account_sessions": (bank.account_sessions, bank_sql.ACCOUNT_SESSIONS_SQL),
    "transaction_redelivery_dedup": (bank.redelivery_dedup, bank_sql.TRANSACTION_REDELIVERY_DEDUP_SQL),
    "account_key_skew": (bank.account_key_skew, bank_sql.ACCOUNT_KEY_SKEW_SQL),
    "topic_offset_audit": (audit.offset_audit, bank_sql.TOPIC_OFFSET_AUDIT_SQL),
    "clean_colour_votes": (colours.clean_colour_votes, colours_sql.CLEAN_COLOUR_VOTES_SQL),
    "latest_colour_per_user": (colours.latest_colour_per_user, colours_sql.LATEST_COLOUR_PER_USER_SQL),
    "colour_counts": (colours.colour_counts, colours_sql.COLOUR_COUNTS_SQL),
    "colour_counts_as_of": (colours.colour_counts_as_of, colours_sql.COLOUR_COUNTS_AS_OF_SQL),
    "colour_counts_filter_after": (colours.colour_counts_filter_after, colours_sql.COLOUR_COUNTS_FILTER_AFTER_SQL),
    "colour_switches": (colours.colour_switches, colours_sql.COLOUR_SWITCHES_SQL),
    "user_vote_history": (colours.user_vote_history, colours_sql.USER_VOTE_HISTORY_SQL),
    "vote_rejects_by_reason": (colours.vote_rejects_by_reason, colours_sql.VOTE_REJECTS_BY_REASON_SQL),
    "user_alias_forms": (colours.user_alias_forms, colours_sql.USER_ALIAS_FORMS_SQL),
    "colour_votes_hourly": (colours.colour_votes_hourly, colours_sql.COLOUR_VOTES_HOURLY_SQL),
    "compact_topic": (colours.compact_topic, colours_sql.COMPACT_TOPIC_SQL),
    "important_tweets": (tweets.important_tweets, tweets_sql.IMPORTANT_TWEETS_SQL),
    "keyword_tweets": (tweets.keyword_tweets, tweets_sql.KEYWORD_TWEETS_SQL),
    "route_statuses": (tweets.route_statuses, tweets_sql.ROUTE_STATUSES_SQL),
    "important_share_by_day": (tweets.important_share_by_day, tweets_sql.IMPORTANT_SHARE_BY_DAY_SQL),
    "keyword_mentions_hourly": (tweets.keyword_mentions_hourly, tweets_sql.KEYWORD_MENTIONS_HOURLY_SQL),
    "author_follower_changes": (tweets.author_follower_changes, tweets_sql.AUTHOR_FOLLOWER_CHANGES_SQL),
    "top_authors_by_reach": (tweets.top_authors_by_reach, tweets_sql.TOP_AUTHORS_BY_REACH_SQL),
    "most_retweeted": (tweets.most_retweeted, tweets_sql.MOST_RETWEETED_SQL),
    "tweet_feed_quality": (tweets.tweet_feed_quality, tweets_sql.TWEET_FEED_QUALITY_SQL),
    "ingest_issue_pages": (issues.ingest_issue_pages, issues_sql.INGEST_ISSUE_PAGES_SQL),
    "issue_reject_summary": (issues.issue_reject_summary, issues_sql.ISSUE_REJECT_SUMMARY_SQL),
    "current_issues": (issues.current_issues, issues_sql.CURRENT_ISSUES_SQL),
    "issue_history": (issues.issue_history, issues_sql.ISSUE_HISTORY_SQL),
    "related_issues": (issues.related_issues, issues_sql.RELATED_ISSUES_SQL),
    "issue_state_counts": (issues.issue_state_counts, issues_sql.ISSUE_STATE_COUNTS_SQL),
    "weekly_issue_activity": (issues.weekly_issue_activity, issues_sql.WEEKLY_ISSUE_ACTIVITY_SQL),
    "issue_update_churn": (issues.issue_update_churn, issues_sql.ISSUE_UPDATE_CHURN_SQL),
    "issue_close_latency": (issues.issue_close_latency, issues_sql.ISSUE_CLOSE_LATENCY_SQL),
    "issues_since": (issues.issues_since, issues_sql.ISSUES_SINCE_SQL),
    "paginate_issues": (issues.paginate_issues, issues_sql.PAGINATE_ISSUES_SQL),
    "issue_cursors": (issues.issue_cursors, issues_sql.ISSUE_CURSORS_SQL),
    "incremental_issue_load": (issues.incremental_issue_load, issues_sql.INCREMENTAL_ISSUE_LOAD_SQL),
    "top_issue_authors": (issues.top_issue_authors, issues_sql.TOP_ISSUE_AUTHORS_SQL),
    "page_fetch_audit": (issues.page_fetch_audit, issues_sql.PAGE_FETCH_AUDIT_SQL),
    "parse_issues": (issues.parse_issues, issues_sql.PARSE_ISSUES_SQL),
    "validate_connector_config": (issues.validate_connector_config, issues_sql.VALIDATE_CONNECTOR_CONFIG_SQL),
    "decode_transactions": (bank.decoded_transactions, bank_sql.DECODE_TRANSACTIONS_SQL),
    "encode_transactions": (bank.encoded_transactions, bank_sql.ENCODE_TRANSACTIONS_SQL),
    "balance_update_records": (bank.balance_update_records, bank_sql.BALANCE_UPDATE_RECORDS_SQL),
    "daily_balance_snapshots": (bank.daily_balance_snapshots, bank_sql.DAILY_BALANCE_SNAPSHOTS_SQL),
    "amount_outliers": (bank.amount_outliers, bank_sql.AMOUNT_OUTLIERS_SQL),
    "colour_count_changelog": (colours.colour_count_changelog, colours_sql.COLOUR_COUNT_CHANGELOG_SQL),
    "colour_count_records": (colours.colour_count_records, colours_sql.COLOUR_COUNT_RECORDS_SQL),
    "colour_share_by_day": (colours.colour_share_by_day, colours_sql.COLOUR_SHARE_BY_DAY_SQL),
    "key_by_document_id": (tweets.key_by_document_id, tweets_sql.KEY_BY_DOCUMENT_ID_SQL),
    "upsert_documents": (tweets.upsert_documents, tweets_sql.UPSERT_DOCUMENTS_SQL),
    "apply_delete_notices": (tweets.apply_delete_notices, tweets_sql.APPLY_DELETE_NOTICES_SQL),
    "tweet_version_report": (tweets.tweet_version_report, tweets_sql.TWEET_VERSION_REPORT_SQL),
}
TABLES = ("bank_transactions", "colour_votes", "tweet_records", "tweet_index", "issue_pages", "issue_sources",
          "issue_offsets")


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


# Columns holding JSON texts whose spelling (escapes, spacing) is free.
JSON_TEXT_COLUMNS = {"ingest_issue_pages": ("issue",)}


def canonical(row, as_json):
    import json
    values = [normal(v) for v in row]
    for i in as_json:
        if values[i] is not None:
            values[i] = json.dumps(json.loads(values[i]), sort_keys=True)
    return tuple(values)


def run_sql(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_dir, folder_name, name):
    folder = f"{data_dir}/{folder_name}"
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, rows = run_sql(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    as_json = [i for i, c in enumerate(cols) if c in JSON_TEXT_COLUMNS.get(name, ())]
    got = sorted((canonical(r, as_json) for r in df.collect()), key=repr)
    want = sorted((canonical(r, as_json) for r in rows), key=repr)
    assert len(got) == len(want)
    assert got == want

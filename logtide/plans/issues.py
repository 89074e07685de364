"""Jobs over landed issue-tracker pages and the connector's source settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import issues as I
from logtide.operators import envelope, history
from logtide.operators import models
from logtide.operators.balances import account_balances
from logtide.operators.related import related_issues as most_related
from logtide.operators.transactions import decode_transactions
from logtide.session import scratch_path, stored
from logtide.sources.records import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "issue_pages")


def _elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.ingest_issue_pages(_pages(spark, tables_dir))


def _issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.parse_issues(_elements(spark, tables_dir))


def _starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.source_starts(read_table(spark, tables_dir, "issue_sources"),
                           read_table(spark, tables_dir, "issue_offsets"))


def ingest_issue_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per issue element of each landed page; one error row per unreadable page."""
    return _elements(spark, tables_dir)


def parse_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element typed and validated, or rejected with the first failing field."""
    return _issues(spark, tables_dir)


def current_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest accepted version of every issue."""
    return I.current_issues(_issues(spark, tables_dir))


def issue_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current issues and pull requests per repository and state."""
    return I.issue_state_counts(I.current_issues(_issues(spark, tables_dir)))


def issues_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted issues at or after their repository's start (stored cursor, configured start, default)."""
    kept = I.issues_since(_issues(spark, tables_dir), _starts(spark, tables_dir))
    return kept.select("page_id", "position", "owner", "repository", "number", "updated_at", "start")


def paginate_issues(spark: SparkSession, tables_dir: str, page_size: int = 100) -> DataFrame:
    """Each repository's increment numbered by update time and cut into pages."""
    return I.paginate_issues(I.issues_since(_issues(spark, tables_dir), _starts(spark, tables_dir)), page_size)


def issue_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repository's advanced high-water mark of update time, stored for the next run."""
    previous = I.stored_cursors(read_table(spark, tables_dir, "issue_offsets"))
    return stored(I.issue_cursors(_issues(spark, tables_dir), previous), "issue-cursors")


def validate_connector_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each configured source checked: batch size, start time, names."""
    return I.validate_connector_config(read_table(spark, tables_dir, "issue_sources"))


def issue_close_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: issues seen closed, median and maximum hours to close."""
    return I.issue_close_latency(_issues(spark, tables_dir))


def weekly_issue_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and week: updates, issues touched and issues created."""
    return I.weekly_issue_activity(_issues(spark, tables_dir))


def top_issue_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most active authors of current issues per repository."""
    return I.top_issue_authors(I.current_issue_versions(_issues(spark, tables_dir)))


def issue_update_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 issues with the most distinct updates."""
    return I.issue_update_churn(_issues(spark, tables_dir))


def approx_distinct_issue_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct issue authors per repository (estimated)."""
    return I.approx_distinct_issue_authors(_issues(spark, tables_dir))


def page_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: pages, empty, unreadable and refetched pages, elements and rejects."""
    pages = _pages(spark, tables_dir)
    return I.page_fetch_audit(pages, I.ingest_issue_pages(pages))


def issue_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements per first failing field (or ok), unreadable pages as bad_page, with a quarantine table of those rejected."""
    return I.issue_reject_summary(_elements(spark, tables_dir), scratch_path(spark, "rejected-issues"))


def incremental_issue_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-issue table after loading the pages day by day from stored cursors. Every day's state is stored."""
    return I.store_daily_loads(_pages(spark, tables_dir), _starts(spark, tables_dir), scratch_path(spark, "issue-loads"))


def export_enveloped_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted issues as keyed records with schema-plus-payload JSON key and value."""
    return envelope.export_enveloped(envelope.issue_records(I.accepted_issues(_issues(spark, tables_dir))))


def issue_close_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue: the probability that it will be closed, learned from the archive of an earlier period."""
    archive = I.parse_issues(I.ingest_issue_pages(read_table(spark, tables_dir, "issue_archive")))
    return models.issue_close_classifier(archive, _issues(spark, tables_dir))


def issue_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open issues, open pull requests and closed ones of every repository at the end of each day."""
    return I.issue_backlog_by_day(_issues(spark, tables_dir))


def export_enveloped_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account balances and connector sources as JSON payloads with their schema."""
    balances = account_balances(decode_transactions(read_table(spark, tables_dir, "bank_transactions")))
    tables = [envelope.table_payloads(balances, "account_balances", ["key"]),
              envelope.table_payloads(read_table(spark, tables_dir, "issue_sources"), "issue_sources", ["source_id"])]
    return tables[0].unionByName(tables[1]).select("source", "key_payload", "value_schema", "value_payload")


def issue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every issue's history as periods of validity."""
    return history.issue_periods(history.issue_versions(_issues(spark, tables_dir)))


def related_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every open issue, the three issues of its repository with the most similar titles."""
    return most_related(I.current_issues(_issues(spark, tables_dir)))

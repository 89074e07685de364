"""Jobs over the ``bank_transactions`` topic (account name -> JSON transaction)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import balances as B
from logtide.operators import models
from logtide.operators import transactions as T
from logtide.operators.common import quarantine
from logtide.session import scratch_path
from logtide.sources.records import read_table, redelivery_counts

TABLE = "bank_transactions"


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.decode_transactions(read_table(spark, tables_dir, TABLE))


def decoded_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct transaction record typed as (key, amount, time), or rejected with a reason."""
    return _decoded(spark, tables_dir)


def account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: accepted transactions, their total and the latest time (never before the epoch)."""
    return B.account_balances(_decoded(spark, tables_dir))


def balance_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per accepted transaction with its account's running count, balance and latest time."""
    return B.balance_changelog(_decoded(spark, tables_dir))


def balance_update_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balance changelog as published records: account key, compact JSON value."""
    return B.balance_update_records(B.balance_changelog(_decoded(spark, tables_dir)))


def encoded_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted transactions re-encoded as the feed publishes them (key = account, JSON value)."""
    return T.encode_transactions(T.accepted(_decoded(spark, tables_dir)))


def redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record once, with how many times it was landed."""
    return redelivery_counts(read_table(spark, tables_dir, TABLE))


def balance_as_of(spark: SparkSession, tables_dir: str, cutoff: str = "2025-04-01T00:00:00Z") -> DataFrame:
    """Balances from transactions strictly before ``cutoff`` (transaction time)."""
    return B.balance_as_of(_decoded(spark, tables_dir), cutoff)


def daily_account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and total amount per account and UTC day of transaction time."""
    return B.daily_account_totals(_decoded(spark, tables_dir))


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions older than an earlier transaction of the same account, and by how much."""
    return B.late_transactions(_decoded(spark, tables_dir))


def top_accounts_by_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 accounts with the highest balance, ranked."""
    return B.top_accounts_by_balance(B.account_balances(_decoded(spark, tables_dir)))


def account_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw key's share of records, ranked, to spot hot keys before a keyed job."""
    return B.account_key_skew(read_table(spark, tables_dir, TABLE))


def approx_daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts with an accepted transaction per UTC day (estimated)."""
    return B.approx_daily_active_accounts(_decoded(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: transactions and approximate median, p90 and p99 amounts."""
    return B.approx_amount_quantiles(_decoded(spark, tables_dir))


def transaction_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per reject reason (or ok). The rejected records are kept with their reason in a quarantine table."""
    quarantine(T.rejected_with_reason(read_table(spark, tables_dir, TABLE)), scratch_path(spark, "rejected-transactions"))
    return T.reject_summary(_decoded(spark, tables_dir))


def account_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per account, split by 30 minutes without a transaction."""
    return B.account_sessions(_decoded(spark, tables_dir))


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions more than three standard deviations from their account's mean amount."""
    return B.amount_outliers(_decoded(spark, tables_dir))


def daily_balance_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day count and balance of every account for each day of the period."""
    return B.daily_balance_snapshots(_decoded(spark, tables_dir))


def account_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's recent daily activity scored against its own learned history."""
    return models.account_anomaly_scores(_decoded(spark, tables_dir))


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement per account: opening balance, money in, money out and closing balance."""
    return B.account_statements(_decoded(spark, tables_dir))

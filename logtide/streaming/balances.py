"""Streaming account balances: one update per accepted transaction, exactly once.

Redelivered copies are recognised by their record id ``(topic, partition, offset)``, so
records may land in any order. Running values are prefix sums inside the micro-batch, added to the totals that each
account had before it. A hot account is spread over many tasks, and no state lives outside the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.balances import account_balances, balance_changelog, balance_update_records
from logtide.operators.transactions import decode_transactions
from logtide.sources.records import RECORD_ID, read_records
from logtide.sources.sinks import publish_batch
from logtide.streaming.common import start, write_batch
from logtide.streaming.tables import BatchTable, SeenRecords


def balance_table(spark: SparkSession, folder: str) -> BatchTable:
    """Running ``count, balance, time`` of every account."""
    return BatchTable(spark, folder, keys=["key"], newest=["count"])


def _added(values: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Values of a micro-batch on top of the accounts' totals before it."""
    if totals is None:
        return values
    before = totals.select("key", F.col("count").alias("_count"), F.col("balance").alias("_balance"), F.col("time").alias("_time"))
    return values.join(before, "key", "left").withColumns({
        "count": F.col("count") + F.coalesce("_count", F.lit(0)), "balance": F.col("balance") + F.coalesce("_balance", F.lit(0)),
        "time": F.greatest("time", "_time")}).select(*values.columns)


def _run(spark: SparkSession, source: str, checkpoint: str, totals_folder: str, publish, max_files_per_trigger, trigger, fmt, options):
    """Hand the changelog of every micro-batch's new records, and its rejected records, to ``publish``."""
    records = read_records(spark, source, streaming=True, fmt=fmt, max_per_trigger=max_files_per_trigger, options=options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        totals, seen = balance_table(session, totals_folder), SeenRecords(session, f"{checkpoint}/seen")
        fresh = seen.new_in(batch.distinct(), batch_id).persist()
        known = totals.read(before=batch_id)
        publish(_added(balance_changelog(fresh), known), fresh.filter("error IS NOT NULL"), batch_id)
        totals.write(_added(account_balances(fresh), known), batch_id)
        seen.add(fresh, batch_id)
        fresh.unpersist()

    writer = decode_transactions(records, dedupe=False).writeStream.foreachBatch(handle)
    return start(writer, f"{checkpoint}/stream", trigger)


def stream_balance_changelog(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, trigger: dict | None = None,
                             fmt: str = "parquet", options: dict | None = None):
    """Write the running-balance changelog of a transaction topic to ``sink``, one folder per micro-batch."""

    def publish(changelog: DataFrame, rejected: DataFrame, batch_id: int) -> None:
        write_batch(changelog, sink, batch_id)

    return _run(spark, source, checkpoint, f"{checkpoint}/totals", publish, max_files_per_trigger, trigger, fmt, options)


def transaction_balance_job(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, trigger: dict | None = None,
                            fmt: str = "parquet", options: dict | None = None,
                            updates: str | None = None, updates_fmt: str = "parquet", updates_options: dict | None = None):
    """Keep every account's balance current, exactly once.

    Each micro-batch publishes one record per accepted transaction (key = account, value = ``{"count","balance","time"}``) to the topic or
    folder ``updates``, by default ``sink/updates``. ``sink/balances`` holds the balances, to be read with :func:`current_balances`, and
    ``sink/rejects`` the rejected records with their reason."""

    def publish(changelog: DataFrame, rejected: DataFrame, batch_id: int) -> None:
        publish_batch(balance_update_records(changelog), updates or f"{sink}/updates", batch_id, updates_fmt, updates_options)
        write_batch(rejected.select(*RECORD_ID, "key", F.col("error").alias("reason")), f"{sink}/rejects", batch_id)

    return _run(spark, source, checkpoint, f"{sink}/balances", publish, max_files_per_trigger, trigger, fmt, options)


def current_balances(spark: SparkSession, sink: str) -> DataFrame:
    """The balance table kept by :func:`transaction_balance_job`."""
    return balance_table(spark, f"{sink}/balances").read()

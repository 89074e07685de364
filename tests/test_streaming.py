"""Streaming jobs equal their batch forms across stops and restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from logtide.operators import balances as B
from logtide.operators import colours as C
from logtide.operators import transactions as T
from logtide.streaming import balances as SB
from logtide.streaming import colours as SC


def land(df, folder, lo, hi, pieces=2):
    """Append the records whose offset share lies in [lo, hi) as ``pieces`` files."""
    bounds = df.groupBy("partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    frac = (F.col("offset") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + 1)
    staged = df.join(bounds, "partition").withColumn("_f", frac)
    step = (hi - lo) / pieces
    for i in range(pieces):
        a, b = lo + i * step, lo + (i + 1) * step
        staged.filter((F.col("_f") >= a) & (F.col("_f") < b)).select(*df.columns) \
            .coalesce(1).write.mode("append").parquet(folder)


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    return {t: spark.read.parquet(f"{odd_dir}/{t}.parquet")
            for t in ("bank_transactions", "colour_votes", "tweet_records", "tweet_index")}


def test_balances_across_restart(spark, odd_tables):
    df = odd_tables["bank_transactions"]
    src, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "sink-", "ckpt-"))
    land(df, src, 0.0, 0.5)
    SB.transaction_balance_job(spark, src, sink, ckpt, max_files_per_trigger=1)
    land(df, src, 0.5, 1.01)
    SB.transaction_balance_job(spark, src, sink, ckpt, max_files_per_trigger=1)
    SB.transaction_balance_job(spark, src, sink, ckpt, max_files_per_trigger=1)
    cols = ["key", "count", "balance", "time"]
    assert rows(SB.current_balances(spark, sink), cols) == rows(B.account_balances(T.decode_transactions(df)), cols)
    updates = spark.read.parquet(f"{sink}/updates")
    assert updates.count() == B.balance_changelog(T.decode_transactions(df)).count()


def test_balances_when_records_land_out_of_order(spark, odd_tables):
    df = odd_tables["bank_transactions"]
    src, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "sink-", "ckpt-"))
    for lo, hi in ((0.5, 1.01), (0.0, 0.6)):  # the second part redelivers some of the first
        land(df, src, lo, hi, pieces=1)
        SB.transaction_balance_job(spark, src, sink, ckpt)
    cols = ["key", "count", "balance", "time"]
    assert rows(SB.current_balances(spark, sink), cols) == rows(B.account_balances(T.decode_transactions(df)), cols)


def test_changelog_stream_has_one_row_per_record(spark, odd_tables):
    df = odd_tables["bank_transactions"]
    src, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "sink-", "ckpt-"))
    land(df, src, 0.0, 0.4, pieces=3)
    SB.stream_balance_changelog(spark, src, sink, ckpt, max_files_per_trigger=1)
    land(df, src, 0.4, 1.01, pieces=3)
    SB.stream_balance_changelog(spark, src, sink, ckpt, max_files_per_trigger=1)
    cols = ["topic", "partition", "offset", "key", "count", "balance", "time"]
    got = spark.read.parquet(sink)
    assert got.count() == got.dropDuplicates(["topic", "partition", "offset"]).count()
    assert rows(got, cols) == rows(B.balance_changelog(T.decode_transactions(df)), cols)


def test_colour_counts_and_latest_across_restart(spark, odd_tables):
    df = odd_tables["colour_votes"]
    src, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "sink-", "ckpt-"))
    lsink, lckpt = tempfile.mkdtemp(prefix="lsink-"), tempfile.mkdtemp(prefix="lckpt-")
    land(df, src, 0.0, 0.5)
    SC.favourite_colour_job(spark, src, sink, ckpt, max_files_per_trigger=1)
    SC.stream_latest_colour(spark, src, lsink, lckpt, max_files_per_trigger=1)
    land(df, src, 0.5, 1.01)
    SC.favourite_colour_job(spark, src, sink, ckpt, max_files_per_trigger=1)
    SC.stream_latest_colour(spark, src, lsink, lckpt, max_files_per_trigger=1)
    votes = C.clean_colour_votes(df)
    assert rows(SC.current_colour_counts(spark, sink), ["colour", "count"]) == \
        rows(C.colour_counts(votes), ["colour", "count"])
    cols = ["user", "colour", "timestamp", "partition", "offset"]
    assert rows(SC.latest_colour_table(spark, lsink), cols) == rows(C.latest_colour_per_user(votes), cols)
    changes = spark.read.parquet(f"{sink}/changes")
    assert all(len(r["value"]) == 8 for r in changes.collect())


def test_hourly_votes_stream_equals_batch(spark, odd_tables):
    df = odd_tables["colour_votes"]
    src, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "sink-", "ckpt-"))
    land(df, src, 0.0, 0.5)
    SC.stream_colour_votes_hourly(spark, src, sink, ckpt, max_files_per_trigger=1)
    land(df, src, 0.5, 1.01)
    SC.stream_colour_votes_hourly(spark, src, sink, ckpt, max_files_per_trigger=1)
    cols = ["window_start", "colour", "votes", "voters"]
    assert rows(SC.hourly_vote_table(spark, sink), cols) == \
        rows(C.colour_votes_hourly(C.clean_colour_votes(df)), cols)

"""Account balances over decoded transactions.

All functions take the output of
:func:`logtide.operators.transactions.decode_transactions` and use accepted rows
only. Grouping is by the exact key text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import EPOCH, iso_millis_text
from logtide.operators.scans import running_aggregates, global_rank
from logtide.operators.transactions import accepted

# Offsets per scan bucket: bounds the rows any single window task sorts.
OFFSET_BUCKET = 1 << 16
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000
SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def utc_date(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def floored_time(col) -> F.Column:
    """A time, or the epoch when it is earlier."""
    c = F.col(col) if isinstance(col, str) else col
    return F.greatest(c, F.lit(EPOCH).cast("timestamp"))


def account_balances(transactions: DataFrame) -> DataFrame:
    """``key, count, balance, time``: accepted records per account, their total and
    the latest time (never before the epoch). Partial aggregation before the
    shuffle keeps a hot account to one row per map task."""
    return (accepted(transactions).groupBy("key")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("amount").alias("balance"),
                 F.max("time").alias("_latest"))
            .select("key", "count", "balance", floored_time("_latest").alias("time")))


def balance_as_of(transactions: DataFrame, cutoff: str | _dt.datetime = "2025-04-01T00:00:00Z") -> DataFrame:
    """Balances from accepted records whose time is strictly before ``cutoff``."""
    limit = F.lit(cutoff).cast("timestamp") if not isinstance(cutoff, str) else F.to_timestamp(F.lit(cutoff))
    return account_balances(transactions.filter(F.col("time") < limit))


def balance_changelog(transactions: DataFrame, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """One row per accepted record with its account's running ``count``,
    ``balance`` and ``time`` (latest so far, floored at the epoch), in
    ``(partition, offset)`` order."""
    acc = accepted(transactions)
    scanned = running_aggregates(
        acc, keys=["key"], order=["partition", "offset"],
        buckets=[F.col("partition"), F.floor(F.col("offset") / F.lit(offset_bucket))],
        sums={"balance": F.col("amount")}, maxes={"_latest": F.col("time")}, count="count")
    return scanned.select("topic", "partition", "offset", "key", "count", "balance",
                          floored_time("_latest").alias("time"))


def balance_update_records(changelog: DataFrame) -> DataFrame:
    """Changelog rows as published records: key = account bytes, value = compact
    JSON ``{"count","balance","time"}`` with time as ISO text."""
    value = F.to_json(F.struct("count", "balance", iso_millis_text("time").alias("time")))
    return changelog.select("partition", "offset", F.col("key").cast("binary").alias("key"),
                            value.cast("binary").alias("value"))


def late_transactions(transactions: DataFrame, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Accepted records older than the newest earlier record of their account
    (log order ``(partition, offset)``), with ``prior_latest`` and ``lateness_ms``."""
    acc = accepted(transactions)
    scanned = running_aggregates(
        acc, keys=["key"], order=["partition", "offset"],
        buckets=[F.col("partition"), F.floor(F.col("offset") / F.lit(offset_bucket))],
        maxes={"prior_latest": F.col("time")}, inclusive=False)
    return (scanned.filter(F.col("time") < F.col("prior_latest"))
            .select("topic", "partition", "offset", "key", "time", "prior_latest",
                    (F.unix_millis("prior_latest") - F.unix_millis("time")).alias("lateness_ms")))


def daily_account_totals(transactions: DataFrame) -> DataFrame:
    """``key, day, transactions, amount`` per account and UTC day of transaction time."""
    return (accepted(transactions).groupBy("key", utc_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount")))


def top_accounts_by_balance(balances: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest balances, ties by key; rank 1 is the highest."""
    order = [F.col("balance").desc(), F.col("key").asc()]
    top = balances.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "key", "balance", "count")


def account_key_skew(records: DataFrame) -> DataFrame:
    """Share of distinct records per raw key (null keys form one row), ranked."""
    from logtide.sources.records import distinct_records
    ids = distinct_records(records.select("key", "topic", "partition", "offset"))
    per_key = (ids.select(F.col("key").cast("string").alias("key"))
               .groupBy("key").agg(F.count(F.lit(1)).alias("records")))
    total = per_key.agg(F.sum("records").alias("_total")).withColumn("_one", F.lit(1))
    # The total is a single row: a bounded broadcast.
    shared = per_key.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one") \
        .select("key", "records", (F.col("records") / F.col("_total")).alias("share"))
    ranked = global_rank(shared, [F.col("records").desc(), F.col("key").asc_nulls_last()])
    return ranked.select("key", "records", "share", F.col("rank").cast("bigint").alias("rank"))


def approx_daily_active_accounts(transactions: DataFrame) -> DataFrame:
    """Estimated distinct accounts with an accepted transaction per UTC day."""
    from logtide.operators.sketches import approx_distinct
    days = accepted(transactions).select(utc_date("time").alias("day"), "key")
    return approx_distinct(days, ["day"], "key", "accounts")


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: exact count and approximate p50/p90/p99 amounts (Greenwald-Khanna
    sketches; rank error at most ``1/accuracy`` of the day's count)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (accepted(transactions).groupBy(utc_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
            .select("day", "transactions", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def account_sessions(transactions: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Activity sessions per account: maximal runs of transactions (in time order)
    where each follows the previous within ``gap`` (inclusive).

    One bucketed scan (buckets = minutes of each account): inside a bucket a
    window finds each row's predecessor; per bucket, the first and last time and
    the last session start found inside it are aggregated; a prefix over the
    account's buckets (one row per active minute) carries the latest time and the
    session in effect into the next bucket. No account is sorted in one task."""
    acc = accepted(transactions).select("key", "time", "amount", "partition", "offset")
    gap = F.lit(gap_micros)
    staged = acc.withColumn("_rk", F.struct("key")) \
        .withColumn("_bk", F.floor(F.unix_micros("time") / F.lit(MICROS_PER_MINUTE)))
    in_bucket = Window.partitionBy("_rk", "_bk").orderBy("time", "partition", "offset")
    local = staged.withColumn("_prev", F.lag("time").over(in_bucket))
    local_start = F.when(F.col("_prev").isNotNull()
                         & ((F.unix_micros("time") - F.unix_micros("_prev")) > gap), F.col("time"))
    per_bucket = local.groupBy("_rk", "_bk").agg(
        F.min("time").alias("_first"), F.max("time").alias("_last"), F.max(local_start).alias("_inner_start"))
    before = Window.partitionBy("_rk").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = per_bucket.withColumn("_before", F.max("_last").over(before))
    opens = F.col("_before").isNull() | ((F.unix_micros("_first") - F.unix_micros("_before")) > gap)
    with_start = with_prev.withColumn(
        "_bucket_start", F.coalesce(F.col("_inner_start"), F.when(opens, F.col("_first"))))
    carried = with_start.select("_rk", "_bk", "_before",
                                F.max("_bucket_start").over(before).alias("_carried"))
    joined = local.join(carried, ["_rk", "_bk"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    start = F.when(prev.isNull() | ((F.unix_micros("time") - F.unix_micros(prev)) > gap), F.col("time"))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = joined.withColumn("session_start", F.coalesce(F.max(start).over(upto), F.col("_carried")))
    return (labelled.groupBy("key", "session_start")
            .agg(F.max("time").alias("session_end"), F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount").alias("amount")))


def amount_outliers(transactions: DataFrame, min_records: int = 20, sigmas: float = 3.0) -> DataFrame:
    """Accepted records whose amount lies more than ``sigmas`` population standard
    deviations from their account's mean (accounts with ``min_records`` or more).

    Per-account statistics come from a partially aggregated group-by; the join
    back is left to adaptive execution (broadcast when small, skew splitting when
    one account dominates)."""
    acc = accepted(transactions)
    stats = (acc.groupBy("key")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(F.col("amount").cast("double")).alias("mean"),
                  F.stddev_pop(F.col("amount").cast("double")).alias("stddev"))
             .filter((F.col("_n") >= min_records) & (F.col("stddev") > 0)).drop("_n"))
    joined = acc.join(stats, "key")
    return (joined.filter(F.abs(F.col("amount") - F.col("mean")) > F.lit(sigmas) * F.col("stddev"))
            .select("topic", "partition", "offset", "key", "amount", "mean", "stddev"))


def daily_balance_snapshots(transactions: DataFrame, first_day: str = "2025-03-01") -> DataFrame:
    """End-of-day ``count`` and ``balance`` per account for every UTC day from
    ``first_day`` through the last day with a transaction, including quiet days.

    Earlier transactions count from the first day on. Rows: one per (day, account)
    once the account has a transaction; windows run per account over at most one
    row per day, so no account grows a large window."""
    acc = accepted(transactions)
    start = F.to_date(F.lit(first_day))
    daily = (acc.groupBy("key", F.greatest(utc_date("time"), start).alias("day"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")))
    last = acc.agg(F.max(utc_date("time")).alias("_last")).withColumn("_one", F.lit(1))
    firsts = daily.groupBy("key").agg(F.min("day").alias("_first")).withColumn("_one", F.lit(1))
    # One-row table of the last day: a bounded broadcast.
    spans = firsts.join(F.broadcast(last), "_one").filter(F.col("_first") <= F.col("_last"))
    grid = spans.select("key", F.explode(F.sequence("_first", "_last")).alias("day"))
    filled = grid.join(daily, ["key", "day"], "left")
    w = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("day", "key",
                         F.sum(F.coalesce("_n", F.lit(0))).over(w).alias("count"),
                         F.sum(F.coalesce("_amount", F.lit(0))).over(w).alias("balance"))


def account_statements(transactions: DataFrame) -> DataFrame:
    """Monthly statements: ``key, month, transactions, opening, money_in, money_out, closing``.

    A transaction belongs to the UTC month of its own time, however late it arrived. Months are
    summed before the window, so an account is one row per active month there."""
    amount, zero = F.col("amount"), F.lit(0).cast("bigint")
    monthly = (accepted(transactions).groupBy("key", F.trunc(utc_date("time"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("transactions"), F.sum(F.greatest(amount, zero)).alias("money_in"),
                    F.sum(F.least(amount, zero)).alias("money_out")))
    earlier = Window.partitionBy("key").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("money_in") + F.col("money_out")).over(earlier), zero)
    return monthly.withColumn("opening", opening).select(
        "key", "month", "transactions", "opening", "money_in", "money_out",
        (F.col("opening") + F.col("money_in") + F.col("money_out")).alias("closing"))

"""Favourite-colour votes: a keyed log of (user -> colour) read as a table.

Votes are cleaned first: blank or null users and colours are dropped, both are
trimmed of U+0000..U+0020 and lower-cased, and only allowed colours remain. The
log order is ``(timestamp, partition, offset)``: votes of one user may come from
several partitions once user names are normalised.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import int64_be, normalized, ws_trim
from logtide.operators.balances import utc_date
from logtide.operators.common import quarantine
from logtide.operators.scans import BUCKET_ROWS, even_buckets, running_aggregates
from logtide.sources.records import distinct_records

# The allow-list of colours a vote may name.
ALLOWED_COLOURS = ("green", "red", "blue")
ORDER = ("timestamp", "partition", "offset")


def _position():
    """Log position of a vote as one orderable struct."""
    return F.struct(*[F.col(c) for c in ORDER])


def drop_blank(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows where any of ``cols`` is null or empty after trimming U+0000..U+0020."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull() & (F.length(ws_trim(F.col(c).cast("string"))) > 0)
    return df.filter(keep)


def normalize_keys(df: DataFrame, key: str = "key", to: str | None = None) -> DataFrame:
    """Re-key by the trimmed, lower-cased key text."""
    return df.withColumn(to or key, normalized(F.col(key).cast("string")))


def normalize_values(df: DataFrame, value: str = "value", to: str | None = None) -> DataFrame:
    """Trimmed, lower-cased value text."""
    return df.withColumn(to or value, normalized(F.col(value).cast("string")))


def keep_allowed(df: DataFrame, col: str = "colour", allowed: Sequence[str] = ALLOWED_COLOURS) -> DataFrame:
    """Keep rows whose colour is on the allow-list."""
    return df.filter(F.col(col).isin(*allowed))


def normalize_votes(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Votes with null or blank user/colour removed, both trimmed and lower-cased;
    no allow-list. Columns ``partition, offset, timestamp, user, colour``."""
    src = distinct_records(records) if dedupe else records
    votes = normalize_values(normalize_keys(drop_blank(src, "key", "value"), "key", "user"), "value", "colour")
    return votes.select("partition", "offset", "timestamp", "user", "colour")


def clean_colour_votes(records: DataFrame, allowed: Sequence[str] = ALLOWED_COLOURS,
                       dedupe: bool = True) -> DataFrame:
    """Normalised votes for allowed colours only: ``drop_blank`` -> ``normalize_keys``
    -> ``normalize_values`` -> ``keep_allowed``."""
    return keep_allowed(normalize_votes(records, dedupe), "colour", allowed)


def latest_by_key(df: DataFrame, key: str, value: str, order_by: Sequence[str]) -> DataFrame:
    """Read a log as a table: the last ``value`` per ``key`` by ``order_by``; a key
    whose last value is null is deleted. Works on batch frames and, in update mode,
    on streaming frames (``max_by`` is a streaming aggregate)."""
    pos = F.struct(*[F.col(c) for c in order_by])
    last = F.max_by(F.struct(F.col(value).alias("_value"), *[F.col(c) for c in order_by]), pos)
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(last.alias("_l"))
            .select(key, F.col("_l._value").alias(value), *[F.col(f"_l.{c}").alias(c) for c in order_by]))


def vote_reasons(records: DataFrame, allowed: Sequence[str] = ALLOWED_COLOURS) -> DataFrame:
    """Each distinct vote record with the first reason cleaning would drop it, or ``ok``."""
    key = F.col("key").cast("string")
    value = F.col("value").cast("string")
    reason = (F.when(F.col("key").isNull(), "null_key")
              .when(F.col("value").isNull(), "null_value")
              .when(F.length(ws_trim(key)) == 0, "blank_key")
              .when(F.length(ws_trim(value)) == 0, "blank_value")
              .when(~normalized(value).isin(*allowed), "colour_not_allowed")
              .otherwise("ok"))
    return distinct_records(records).withColumn("reason", reason)


def vote_rejects_by_reason(records: DataFrame, allowed: Sequence[str] = ALLOWED_COLOURS, folder: str | None = None) -> DataFrame:
    """Distinct votes per cleaning outcome. Dropped votes are written with their reason to the quarantine table in ``folder``."""
    return quarantine(vote_reasons(records, allowed), folder).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def latest_colour_per_user(votes: DataFrame) -> DataFrame:
    """Each user's last vote by ``(timestamp, partition, offset)``.

    ``max_by`` is a partially aggregated group-by, so a user with many votes costs
    one row per map task in the shuffle."""
    last = F.max_by(F.struct("colour", *ORDER), _position())
    return (votes.groupBy("user").agg(last.alias("_l"))
            .select("user", "_l.colour", "_l.timestamp", "_l.partition", "_l.offset"))


def counts_of_latest(votes: DataFrame, colours: DataFrame | None = None) -> DataFrame:
    """Users per colour of their latest vote, one row per colour in ``colours``
    (default: every colour that occurs in ``votes``), 0 when none."""
    present = (colours if colours is not None else votes.select("colour")).distinct()
    counts = latest_colour_per_user(votes).groupBy("colour").agg(F.count(F.lit(1)).alias("count"))
    return present.join(counts, "colour", "left").select(
        "colour", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def colour_counts(votes: DataFrame) -> DataFrame:
    """Users per current colour; the allow-list was applied before the latest vote
    was taken, so a vote for a disallowed colour leaves the earlier vote standing."""
    return counts_of_latest(votes)


def colour_counts_filter_after(records: DataFrame, allowed: Sequence[str] = ALLOWED_COLOURS) -> DataFrame:
    """Users per current colour when the latest vote is taken before the allow-list:
    a later vote for a disallowed colour withdraws the user's vote."""
    votes = normalize_votes(records)
    allowed_present = votes.select("colour").filter(F.col("colour").isin(*allowed))
    return counts_of_latest(votes, allowed_present)


def colour_counts_as_of(votes: DataFrame, cutoff: str | _dt.datetime = "2025-04-01T00:00:00Z") -> DataFrame:
    """Users per colour over the votes strictly before ``cutoff``."""
    limit = F.to_timestamp(F.lit(cutoff)) if isinstance(cutoff, str) else F.lit(cutoff).cast("timestamp")
    return counts_of_latest(votes.filter(F.col("timestamp") < limit))


def with_previous_colour(votes: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``previous`` = colour of the user's preceding vote (null for the first).

    The previous vote is the greatest ``(timestamp, partition, offset, colour)``
    strictly before the row, found with a scan in buckets of at most ``bucket_rows``
    votes, so that a prolific user is not sorted in one task."""
    scanned = running_aggregates(
        even_buckets(votes, ["user"], ORDER, bucket_rows), keys=["user"], order=list(ORDER), buckets=["bucket"],
        maxes={"_prev": F.struct(*[F.col(c) for c in ORDER], F.col("colour"))}, inclusive=False)
    return scanned.withColumn("previous", F.col("_prev.colour")).drop("_prev", "bucket")


def colour_switches(votes: DataFrame) -> DataFrame:
    """How often a vote followed a vote for ``from_colour`` by the same user."""
    return (with_previous_colour(votes).filter(F.col("previous").isNotNull())
            .groupBy(F.col("previous").alias("from_colour"), F.col("colour").alias("to_colour"))
            .agg(F.count(F.lit(1)).alias("switches")))


def colour_count_changelog(votes: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Every intermediate count: per vote, step 0 = the previous colour's count
    after the user leaves it (when there was one), step 1 = the new colour's count
    after the user joins it.

    Each vote becomes signed deltas; a colour's count is the running sum of its
    deltas in log order. With only a few colours a plain window would put all
    votes of a colour into one task, so the running sum is taken in buckets of
    at most ``bucket_rows`` deltas, even if all votes come within one minute.
    """
    prev = with_previous_colour(votes, bucket_rows)
    deltas = prev.select(
        *ORDER,
        F.explode(F.array(
            F.struct(F.lit(0).alias("step"), F.col("previous").alias("colour"), F.lit(-1).alias("delta")),
            F.struct(F.lit(1).alias("step"), F.col("colour").alias("colour"), F.lit(1).alias("delta")),
        )).alias("d")).select(*ORDER, "d.step", "d.colour", "d.delta").filter(F.col("colour").isNotNull())
    counted = running_aggregates(
        even_buckets(deltas, ["colour"], [*ORDER, "step"], bucket_rows),
        keys=["colour"], order=[*ORDER, "step"], buckets=["bucket"],
        sums={"count": F.col("delta").cast("bigint")})
    return counted.select("partition", "offset", F.col("step").cast("int").alias("step"),
                          "colour", "count")


def colour_count_records(changelog: DataFrame) -> DataFrame:
    """Published count changes: key = colour bytes, value = 8-byte big-endian count."""
    return changelog.select("partition", "offset", "step",
                            F.col("colour").cast("binary").alias("key"),
                            int64_be("count").alias("value"))


def colour_share_by_day(votes: DataFrame) -> DataFrame:
    """End-of-day users per colour for every UTC day from the first to the last
    vote, with each colour's share of that day's users.

    Per user only the last vote of each day matters; day-level changes of a user's
    colour become signed deltas, summed per colour over days. All windows run over
    at most one row per day."""
    day = utc_date("timestamp")
    eod = (votes.groupBy("user", day.alias("day"))
           .agg(F.max_by("colour", _position()).alias("colour")))
    w_user = Window.partitionBy("user").orderBy("day")
    changes = eod.withColumn("previous", F.lag("colour").over(w_user)) \
        .filter(F.col("previous").isNull() | (F.col("previous") != F.col("colour")))
    deltas = changes.select("day", F.explode(F.array(
        F.struct(F.col("previous").alias("colour"), F.lit(-1).alias("delta")),
        F.struct(F.col("colour").alias("colour"), F.lit(1).alias("delta")))).alias("d")) \
        .select("day", "d.colour", "d.delta").filter(F.col("colour").isNotNull())
    per_day = deltas.groupBy("colour", "day").agg(F.sum("delta").alias("delta"))
    span = votes.agg(F.min(day).alias("_first"), F.max(day).alias("_last")).withColumn("_one", F.lit(1))
    first_seen = votes.groupBy("colour").agg(F.min(day).alias("_since")).withColumn("_one", F.lit(1))
    # Both sides are bounded by the number of distinct colours (and the span by one row).
    grid = first_seen.join(F.broadcast(span), "_one") \
        .select("colour", F.explode(F.sequence("_since", "_last")).alias("day"))
    w_colour = Window.partitionBy("colour").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = grid.join(per_day, ["colour", "day"], "left") \
        .withColumn("users", F.sum(F.coalesce("delta", F.lit(0))).over(w_colour).cast("bigint"))
    total = F.sum("users").over(Window.partitionBy("day"))
    return counted.select("day", "colour", "users",
                          F.when(total > 0, F.col("users") / total).otherwise(F.lit(0.0)).alias("share"))


def approx_voters_per_colour(votes: DataFrame) -> DataFrame:
    """Estimated distinct users who ever voted for each colour."""
    from logtide.operators.sketches import approx_distinct
    return approx_distinct(votes, ["colour"], "user", "voters")


def user_vote_history(votes: DataFrame) -> DataFrame:
    """Per user: votes, distinct colours, first and last colour with their times."""
    first = F.min_by(F.struct("colour", "timestamp"), _position())
    last = F.max_by(F.struct("colour", "timestamp"), _position())
    return (votes.groupBy("user")
            .agg(F.count(F.lit(1)).alias("votes"), F.size(F.collect_set("colour")).cast("bigint").alias("colours"),
                 first.alias("_f"), last.alias("_l"))
            .select("user", "votes", "colours", F.col("_f.colour").alias("first_colour"),
                    F.col("_l.colour").alias("last_colour"), F.col("_f.timestamp").alias("first_at"),
                    F.col("_l.timestamp").alias("last_at")))


def colour_votes_hourly(votes: DataFrame) -> DataFrame:
    """Votes and distinct voters per colour in hourly tumbling windows (UTC)."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    return (votes.groupBy(hour.alias("window_start"), "colour")
            .agg(F.count(F.lit(1)).alias("votes"), F.count_distinct("user").alias("voters")))


def user_alias_forms(records: DataFrame) -> DataFrame:
    """Users written in several raw forms that normalisation merges."""
    src = distinct_records(records.select("key", "topic", "partition", "offset")).filter(F.col("key").isNotNull())
    users = src.select(F.col("key").alias("raw"), normalized(F.col("key").cast("string")).alias("user")) \
        .filter(F.length("user") > 0)
    per_form = users.groupBy("user", "raw").agg(F.count(F.lit(1)).alias("_n"))
    return (per_form.groupBy("user").agg(F.count(F.lit(1)).alias("forms"), F.sum("_n").alias("records"))
            .filter(F.col("forms") >= 2))


def compact_topic(records: DataFrame) -> DataFrame:
    """A keyed log read as a table: the last record per raw key (bytes), with keys
    whose last value is null deleted. ``max_by`` first, null filter after, so a
    later delete hides an earlier value."""
    latest = latest_by_key(records, "key", "value", list(ORDER))
    return latest.filter(F.col("value").isNotNull()).select("key", "value", "partition", "offset", "timestamp")

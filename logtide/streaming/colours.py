"""Streaming favourite-colour counts with retractions, the latest-colour table and hourly votes.

Each job keeps its results as stored tables that a micro-batch updates. A user's latest vote is the last one by log position, so the
results depend neither on arrival order nor on redelivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import int64_be
from logtide.operators.colours import ORDER, clean_colour_votes, latest_colour_per_user
from logtide.sources.records import read_records
from logtide.sources.sinks import publish_batch
from logtide.streaming.common import start
from logtide.streaming.tables import BatchTable, SeenRecords


def _latest(spark: SparkSession, folder: str) -> BatchTable:
    """Each user's latest vote."""
    return BatchTable(spark, folder, keys=["user"], newest=ORDER)


def _counts(spark: SparkSession, sink: str) -> BatchTable:
    """Users per colour, written whole by every micro-batch."""
    return BatchTable(spark, f"{sink}/counts", keys=[], newest=[])


def _hourly(spark: SparkSession, sink: str) -> BatchTable:
    """Votes per hour, colour and user."""
    return BatchTable(spark, sink, keys=["window_start", "colour", "user"], newest=["votes"])


def colour_moves(latest: DataFrame, before: DataFrame | None) -> DataFrame:
    """``colour, delta``: a user's new latest vote adds one to its colour and takes one from the colour before."""
    gained = latest.select("colour", F.lit(1).alias("delta"))
    if before is None:
        return gained
    old = before.select("user", F.col("colour").alias("_old"), F.struct(*ORDER).alias("_at"))
    moved = latest.join(old, "user", "left").filter(F.col("_at").isNull() | (F.struct(*ORDER) > F.col("_at")))
    both = F.array(F.struct(F.col("colour"), F.lit(1).alias("delta")), F.struct(F.col("_old").alias("colour"), F.lit(-1).alias("delta")))
    return moved.select(F.inline(both)).filter("colour IS NOT NULL")


def favourite_colour_job(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None,
                         fmt: str = "parquet", options: dict | None = None,
                         updates: str | None = None, updates_fmt: str = "parquet", updates_options: dict | None = None):
    """Count users per favourite colour from a vote topic, across restarts.

    Writes ``sink/by_user`` (cleaned votes re-keyed by user, an intermediate
    topic), count changes (key colour, value 8-byte big-endian count) to the topic or folder ``updates``, by default
    ``sink/changes``, and ``sink/counts``. Read the totals with :func:`current_colour_counts`."""
    records = read_records(spark, source, streaming=True, fmt=fmt, max_per_trigger=max_files_per_trigger, options=options)

    def publish(votes: DataFrame, batch_id: int) -> None:
        session = votes.sparkSession
        votes.persist()
        by_user = votes.select(F.col("user").cast("binary").alias("key"), F.col("colour").cast("binary").alias("value"),
                               "partition", "offset", "timestamp")
        publish_batch(by_user, f"{sink}/by_user", batch_id)
        known, counts, latest = _latest(session, f"{checkpoint}/latest"), _counts(session, sink), latest_colour_per_user(votes)
        # A colour that occurs is listed, even if it has no users.
        moves = colour_moves(latest, known.read(before=batch_id)).unionByName(votes.select("colour", F.lit(0).alias("delta")))
        deltas = moves.groupBy("colour").agg(F.sum("delta").alias("count"), F.lit(True).alias("_touched"))
        before = counts.read(before=batch_id)
        if before is not None:
            deltas = deltas.unionByName(before.withColumn("_touched", F.lit(False)))
        totals = deltas.groupBy("colour").agg(F.sum("count").alias("count"), F.bool_or("_touched").alias("_touched")).persist()
        changes = totals.filter("_touched").select(F.col("colour").cast("binary").alias("key"), int64_be("count").alias("value"))
        publish_batch(changes, updates or f"{sink}/changes", batch_id, updates_fmt, updates_options)
        counts.replace(totals.drop("_touched"), batch_id)
        known.write(latest, batch_id)
        totals.unpersist()
        votes.unpersist()

    writer = clean_colour_votes(records, dedupe=False).writeStream.foreachBatch(publish)
    return start(writer, f"{checkpoint}/counts", trigger)


def current_colour_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Totals after the last micro-batch of :func:`favourite_colour_job`."""
    return _counts(spark, sink).read()


def stream_latest_colour(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None,
                         fmt: str = "parquet", options: dict | None = None):
    """Keep each user's latest valid vote as a table: each micro-batch writes the
    users it saw; read with :func:`latest_colour_table`."""
    records = read_records(spark, source, streaming=True, fmt=fmt, max_per_trigger=max_files_per_trigger, options=options)

    def publish(votes: DataFrame, batch_id: int) -> None:
        _latest(votes.sparkSession, sink).write(latest_colour_per_user(votes), batch_id)

    return start(clean_colour_votes(records, dedupe=False).writeStream.foreachBatch(publish), checkpoint, trigger)


def latest_colour_table(spark: SparkSession, sink: str) -> DataFrame:
    """The latest-colour table kept by :func:`stream_latest_colour`."""
    return _latest(spark, sink).read()


def stream_colour_votes_hourly(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, trigger: dict | None = None,
                               fmt: str = "parquet", options: dict | None = None):
    """Valid votes per colour in hourly tumbling windows, kept current as votes
    stream in; no vote is dropped as late (no watermark).

    Redelivered records are dropped by id. The table in ``sink`` counts per hour, colour and user;
    :func:`hourly_vote_table` folds it into ``window_start, colour, votes, voters``."""
    records = read_records(spark, source, streaming=True, fmt=fmt, max_per_trigger=max_files_per_trigger, options=options)
    keys = ["window_start", "colour", "user"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        table, seen = _hourly(batch.sparkSession, sink), SeenRecords(batch.sparkSession, f"{checkpoint}/seen")
        fresh = seen.new_in(batch.distinct(), batch_id).persist()
        counted = clean_colour_votes(fresh, dedupe=False).groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), "colour", "user") \
            .agg(F.count(F.lit(1)).alias("votes"))
        before = table.read(before=batch_id)
        if before is not None:
            counted = counted.join(before.withColumnRenamed("votes", "_votes"), keys, "left") \
                .select(*keys, (F.col("votes") + F.coalesce("_votes", F.lit(0))).alias("votes"))
        table.write(counted, batch_id)
        seen.add(fresh, batch_id)
        fresh.unpersist()

    return start(records.writeStream.foreachBatch(publish), f"{checkpoint}/stream", trigger)


def hourly_vote_table(spark: SparkSession, sink: str) -> DataFrame:
    """Votes and voters per colour and hour from :func:`stream_colour_votes_hourly`."""
    current = _hourly(spark, sink).read()
    return current.groupBy("window_start", "colour").agg(F.sum("votes").alias("votes"),
                                                         F.count(F.lit(1)).alias("voters"))

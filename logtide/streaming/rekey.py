"""Tweets published again with their author as key, so that everything of an author keeps its order in one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.json import json_string, json_type
from logtide.operators.tweets import ORDER, RECORD_COLUMNS, parse_feed
from logtide.sources.records import read_records
from logtide.sources.sinks import header, publish_batch
from logtide.streaming.common import start, write_batch
from logtide.streaming.tables import SeenRecords


def keyed_by_author(records: DataFrame) -> DataFrame:
    """Records with ``author``, whom a tweet or delete notice belongs to, or the ``reason`` why there is none."""
    v, paths = F.col("_v"), ("$.delete.status.user_id_str", "$.user.id_str")
    of_kind = lambda read: F.when(F.col("is_delete"), read(v, paths[0])).otherwise(read(v, paths[1]))
    named = of_kind(json_string)
    reason = F.when(~F.col("is_object"), "not a JSON object").when(of_kind(json_type).isNull(), "no author") \
        .when(named.isNull(), "author is not text").when(named == "", "author is empty")
    return parse_feed(records, dedupe=False).select(*RECORD_COLUMNS, F.when(reason.isNull(), named).alias("author"), reason.alias("reason"))


def partition_of(author: Column, partitions: int) -> Column:
    """The partition of an author. It depends on nothing else, so restarts don't change it."""
    return F.pmod(F.xxhash64(author), F.lit(partitions)).cast("int")


def tweets_by_author_job(spark: SparkSession, source: str, sink: str, aside: str, checkpoint: str, partitions: int = 6,
                         max_per_trigger: int | None = None, trigger: dict | None = None, fmt: str = "parquet", options: dict | None = None,
                         sink_fmt: str = "parquet", sink_options: dict | None = None):
    """Publish each record of a tweet log once to the topic or folder ``sink``, keyed by author and otherwise unchanged.

    Within a partition, the records of a micro-batch go out in order of timestamp, partition and offset. One task writes a partition, as
    several would mix up that order; ``max_per_trigger`` bounds what it gets. Headers name the source topic, partition and offset,
    by which readers recognise what a restart sends again. Records without an author go to the folder ``aside`` with a reason."""
    records = read_records(spark, source, streaming=True, fmt=fmt, max_per_trigger=max_per_trigger, options=options)

    def publish(batch: DataFrame, batch_id: int) -> None:
        seen = SeenRecords(batch.sparkSession, f"{checkpoint}/seen")
        fresh = seen.new_in(batch.distinct(), batch_id).persist()
        write_batch(fresh.filter("reason IS NOT NULL").drop("author"), aside, batch_id)
        origin = {f"source_{c}": F.col(c) for c in ("topic", "partition", "offset")}
        ordered = fresh.filter("reason IS NULL").withColumn("to_partition", partition_of(F.col("author"), partitions)) \
            .repartition(partitions, "to_partition").sortWithinPartitions("to_partition", *ORDER)
        keyed = ordered.select(F.col("author").cast("binary").alias("key"), "value", "timestamp", "to_partition",
                               *[c.alias(name) for name, c in origin.items()], F.array(*[header(name, c) for name, c in origin.items()]).alias("headers"))
        publish_batch(keyed, sink, batch_id, sink_fmt, sink_options)
        seen.add(fresh, batch_id)
        fresh.unpersist()

    return start(keyed_by_author(records).writeStream.foreachBatch(publish), f"{checkpoint}/stream", trigger)

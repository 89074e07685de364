"""Keyed topics kept as tables: the latest value per key, with deletes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sources.records import read_records
from logtide.sources.sinks import publish_batch
from logtide.streaming.common import start
from logtide.streaming.tables import BatchTable

POSITION = ("timestamp", "partition", "offset")


def _table(spark: SparkSession, sink: str) -> BatchTable:
    return BatchTable(spark, f"{sink}/table", keys=["topic", "key"], newest=POSITION)


def topic_table_job(spark: SparkSession, sources: Sequence[str], sink: str, checkpoint: str, max_per_trigger: int | None = None,
                    trigger: dict | None = None, fmt: str = "parquet", options: dict | None = None,
                    changes: str | None = None, changes_fmt: str = "parquet", changes_options: dict | None = None):
    """Keep the last record of every key of some topics, by ``(timestamp, partition, offset)``.

    A null value deletes its key. The row stays in the table as deleted, so an older record that arrives later doesn't bring the key back. Keys that a
    micro-batch changed are published to the topic or folder ``changes``, by default ``sink/changes``; deletes go on as records with a null
    value. Records without a key are ignored, and repeated ones change nothing. Read the table with :func:`topic_rows`."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        table = _table(batch.sparkSession, sink)
        last = batch.groupBy("topic", "key").agg(F.max_by(F.struct("value", *POSITION), F.struct(*POSITION)).alias("_r")) \
            .select("topic", "key", "_r.*")
        before = table.read(before=batch_id)
        if before is not None:
            known = before.select("topic", "key", F.struct(*POSITION).alias("_at"))
            last = last.join(known, ["topic", "key"], "left").filter(F.col("_at").isNull() | (F.struct(*POSITION) > F.col("_at"))).drop("_at")
        last.persist()
        publish_batch(last, changes or f"{sink}/changes", batch_id, changes_fmt, changes_options)
        table.write(last, batch_id)
        last.unpersist()

    streams = [read_records(spark, s, True, fmt, max_per_trigger, options) for s in sources]
    records = reduce(DataFrame.unionByName, streams).filter("key IS NOT NULL")
    return start(records.writeStream.foreachBatch(publish), checkpoint, trigger)


def topic_rows(spark: SparkSession, sink: str, with_deleted: bool = False) -> DataFrame:
    """``topic, key, value, deleted, partition, offset, timestamp`` of each key, without the deleted ones unless asked for."""
    rows = _table(spark, sink).read().withColumn("deleted", F.col("value").isNull())
    return (rows if with_deleted else rows.filter("NOT deleted")).select("topic", "key", "value", "deleted", "partition", "offset", "timestamp")

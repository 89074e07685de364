"""Archive of message logs: every record once, split by topic and day, so that any period can be replayed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.balances import utc_date
from logtide.sources.records import RECORD_ID, distinct_records, read_records
from logtide.sources.sinks import write_records
from logtide.streaming.common import earlier_batches, start

COLUMNS = [*RECORD_ID, "key", "value", "timestamp", "day"]
#: Topics and days are folder names, which would otherwise be read as whatever they look like.
SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp, batch_id bigint, topic string, day date"


def topic_archive_job(spark: SparkSession, sources: Sequence[str], archive: str, checkpoint: str, fmt: str = "parquet",
                      options: dict | None = None, max_per_trigger: int = 1000, trigger: dict | None = None, wait: bool = True):
    """Copy the records of ``sources`` (topics, or folders of landed records) to ``archive``, each once.

    Redelivered copies carry the same time, so a micro-batch is compared only with the archived days that it touches,
    however late the copies come. Each batch has a folder of its own, which a repeated batch replaces. The
    list of sources belongs to the checkpoint: keep it and its order between runs."""

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        records = distinct_records(batch).withColumn("day", utc_date("timestamp"))
        first, last = batch.select(utc_date("timestamp").alias("day")).agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        held = earlier_batches(batch.sparkSession, archive, batch_id, SCHEMA)
        if held is not None:
            records = records.join(held.filter(F.col("day").between(first, last)).select(*RECORD_ID), RECORD_ID, "left_anti")
        # Ranges keep a day in few files and still split a large one.
        records.repartitionByRange("topic", "day", "partition", "offset").write.mode("overwrite") \
            .partitionBy("topic", "day").parquet(f"{archive.rstrip('/')}/batch_id={batch_id}")

    streams = [read_records(spark, s, True, fmt, max_per_trigger, options) for s in sources]
    return start(reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(archive_batch), checkpoint, trigger, wait)


def archived_records(spark: SparkSession, archive: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Archived records, all or those of a range of days (both ends included)."""
    records = spark.read.schema(SCHEMA).parquet(archive)
    if first_day:
        records = records.filter(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day:
        records = records.filter(F.col("day") <= F.lit(last_day).cast("date"))
    return records.select(*COLUMNS)


def republish_days(spark: SparkSession, archive: str, first_day: str, last_day: str, sink: str | None = None,
                   fmt: str = "kafka", options: dict | None = None) -> None:
    """Send the records of a range of days again, each to its own topic (or, as Parquet, to the folder ``sink``)."""
    write_records(archived_records(spark, archive, first_day, last_day).drop("day"), sink, fmt, options=options)

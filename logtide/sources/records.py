"""Message logs in the record frame.

A topic is read either from Kafka or from a Parquet directory holding the same
columns as Spark's Kafka source: ``key BINARY, value BINARY, topic STRING,
partition INT, offset BIGINT, timestamp TIMESTAMP``. A record is identified by
``(topic, partition, offset)``; at-least-once delivery can land the same record
several times, always with identical columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

RECORD_ID = ["topic", "partition", "offset"]

#: What a micro-batch takes at most unless told otherwise: files, or offsets of a Kafka topic.
PER_TRIGGER = {"parquet": 200, "kafka": 5_000_000}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, source: str, streaming: bool = False,
                 fmt: str = "parquet", max_per_trigger: int | None = None,
                 options: dict | None = None) -> DataFrame:
    """Scan a topic from its earliest record.

    ``fmt="parquet"`` reads landed record files; ``fmt="kafka"`` passes
    ``subscribe=source`` and any ``kafka.*`` options to Spark's Kafka source (needs the
    Kafka connector on the classpath). ``max_per_trigger`` bounds a micro-batch in
    files (Parquet) or offsets (Kafka), by default by ``PER_TRIGGER``.
    """
    opts = dict(options or {})
    max_per_trigger = max_per_trigger or PER_TRIGGER[fmt]
    if fmt == "kafka":
        opts.setdefault("subscribe", source)
        opts.setdefault("startingOffsets", "earliest")
        if streaming:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        reader = spark.readStream if streaming else spark.read
        df = reader.format("kafka").options(**opts).load()
        return df.select(*RECORD_SCHEMA.fieldNames())
    if streaming:
        opts["maxFilesPerTrigger"] = str(max_per_trigger)
        return spark.readStream.schema(RECORD_SCHEMA).options(**opts).parquet(source)
    return spark.read.schema(RECORD_SCHEMA).options(**opts).parquet(source)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``: redelivered copies removed.

    Redelivery repeats a record whole, so copies are identical in every column and
    a row-level ``distinct`` removes exactly them. It plans as a hash aggregate
    without buffers (combined map-side), and its shuffle hashes the record id among
    the columns, which spreads evenly whatever the key skew.
    """
    return records.distinct()


def redelivery_counts(records: DataFrame) -> DataFrame:
    """One row per record with ``copies`` = number of times it was landed."""
    return (records.groupBy(*RECORD_ID)
            .agg(F.first("key").alias("key"), F.first("value").alias("value"),
                 F.first("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("copies"))
            .select("key", "value", "topic", "partition", "offset", "timestamp", "copies"))


def ingest_json_lines(spark: SparkSession, path: str, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed line-delimited JSON as records with a null key: one record per
    non-blank line, value = the line's bytes. Text files have no offsets; callers
    order by a payload field or by ``_metadata`` (file name and modification time)."""
    from logtide.functions import ws_trim
    if streaming:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        lines = reader.load(path)
    else:
        lines = spark.read.text(path)
    return lines.filter(F.length(ws_trim("value")) > 0).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def read_issue_pages(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Issue-tracker API responses landed as whole JSON files under
    ``owner=<o>/repository=<r>/`` folders: one row per file with ``owner``,
    ``repository``, ``page_id`` (a stable hash of the file path), ``fetched_at``
    (file modification time) and ``body``. Partition pruning applies to the folders."""
    reader = (spark.readStream if streaming else spark.read).format("text").option("wholetext", "true")
    if streaming:
        reader = reader.schema("value string, owner string, repository string")
    df = reader.load(path)
    return df.select(F.xxhash64(F.col("_metadata.file_path")).alias("page_id"), "owner", "repository",
                     F.lit(None).cast("string").alias("since"), F.lit(None).cast("int").alias("page"),
                     F.lit(None).cast("int").alias("per_page"),
                     F.col("_metadata.file_modification_time").alias("fetched_at"), F.col("value").alias("body"))

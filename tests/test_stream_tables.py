"""Tables kept by streams, remembered record ids and publishing."""

import json
import os
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from logtide.operators.colours import compact_topic
from logtide.operators.tweets import key_by_document_id
from logtide.sources.sinks import publish_batch
from logtide.streaming.topics import topic_rows, topic_table_job


def test_published_records_carry_stable_headers(spark, monkeypatch):
    saved = []
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **k: saved.append(self._df))
    rows = spark.createDataFrame([(b"k", b"v", 3, 7)], "key binary, value binary, partition int, offset long")
    publish_batch(rows, "updates", 5, "kafka", {"kafka.bootstrap.servers": "nowhere:9092"})
    assert saved[0].columns == ["key", "value", "headers"]
    assert {h["key"]: bytes(h["value"]) for h in saved[0].first()["headers"]} == {"batch": b"5", "partition": b"3", "offset": b"7"}


def test_topic_tables_keep_deletes(spark, odd_dir):
    votes = spark.read.parquet(f"{odd_dir}/colour_votes.parquet").select("key", "value", "topic", "partition", "offset", "timestamp")
    votes = votes.withColumn("value", F.when(F.col("offset") % 5 != 0, F.col("value")))
    source, sink, checkpoint = (tempfile.mkdtemp(prefix=p) for p in ("src-", "sink-", "ckpt-"))
    for part in (1, 0):  # newer records come first
        votes.filter((F.col("offset") % 2) == part).write.mode("append").parquet(source)
        topic_table_job(spark, [source], sink, checkpoint)
    rows = lambda df: sorted(tuple(r) for r in df.select("key", "value").collect())
    assert rows(topic_rows(spark, sink)) == rows(compact_topic(votes).select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")))
    everything = topic_rows(spark, sink, with_deleted=True)
    assert everything.count() == votes.filter("key IS NOT NULL").select("key").distinct().count()
    assert spark.read.parquet(f"{sink}/changes").filter("value IS NULL").count() > 0

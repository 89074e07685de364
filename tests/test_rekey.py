"""Tweets keyed by author, across restarts and redeliveries."""

import json

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from logtide.sources import sinks
from logtide.sources.records import read_table
from logtide.streaming.rekey import tweets_by_author_job


def author_of(value):
    """Plain reading of one record's author."""
    try:
        doc = json.loads(value)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    found = doc["delete"] if "delete" in doc else doc
    for name in ("status", "user_id_str") if "delete" in doc else ("user", "id_str"):
        found = found.get(name) if isinstance(found, dict) else None
    return found if isinstance(found, str) and found else None


def test_every_record_is_published_once_or_set_aside(spark, odd_dir, tmp_path):
    log = read_table(spark, odd_dir, "tweet_records")
    source, sink, aside, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "aside", "checkpoint"))
    for piece in (1, 0, 1):  # the last run gets the first records again
        log.filter(F.col("offset") % 2 == piece).write.mode("append").parquet(source)
        tweets_by_author_job(spark, source, sink, aside, checkpoint)
    want = {(r["partition"], r["offset"]): r for r in log.collect()}
    published = spark.read.parquet(sink).collect()
    got = {(r["source_partition"], r["source_offset"]): r for r in published}
    assert len(got) == len(published) > 0
    assert {k: r["key"].decode() for k, r in got.items()} == {k: a for k, r in want.items() if (a := author_of(r["value"]))}
    assert all((r["value"], r["timestamp"]) == (want[k]["value"], want[k]["timestamp"]) for k, r in got.items())
    assert all(0 <= r["to_partition"] <= 5 for r in published)
    assert len({(r["key"], r["to_partition"]) for r in published}) == len({r["key"] for r in published})
    left = spark.read.parquet(aside).collect()
    assert all(r["reason"] for r in left)
    assert sorted((r["partition"], r["offset"]) for r in left) == sorted(set(want) - set(got))


def test_frame_published_to_a_topic(spark, tmp_path, monkeypatch):
    source, sent = str(tmp_path / "source"), []
    # Invented tweets of one author, landed out of order.
    rows = [(b'{"user":{"id_str":"5"},"n":%d}' % i, "t", i % 2, i) for i in (3, 0, 2, 1)]
    spark.createDataFrame(rows, "value binary, topic string, partition int, offset long").select(
        F.lit(None).cast("binary").alias("key"), "*", F.timestamp_seconds("offset").alias("timestamp")).write.parquet(source)
    monkeypatch.setattr("logtide.streaming.rekey.publish_batch", lambda records, sink, batch_id, fmt, options: sent.append((records.collect(), sink, fmt, options)))
    tweets_by_author_job(spark, source, "by-author", str(tmp_path / "aside"), str(tmp_path / "checkpoint"), sink_fmt="kafka", sink_options={"o": "1"})
    [(records, *where)] = sent
    assert where == ["by-author", "kafka", {"o": "1"}]
    assert [r["value"][-2:-1] for r in records] == [b"0", b"1", b"2", b"3"]
    assert [{h["key"]: h["value"].decode() for h in r["headers"]} for r in records][3] == {"source_topic": "t", "source_partition": "1", "source_offset": "3"}


def test_target_partition_is_passed_on(spark, monkeypatch):
    saved = []
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **k: saved.append(self._df))
    sinks.write_records(spark.createDataFrame([(b"a", b"b", 4, 9)], "key binary, value binary, to_partition int, partition int"), "topic", "kafka")
    assert saved[0].first().asDict() == {"key": b"a", "value": b"b", "partition": 4}

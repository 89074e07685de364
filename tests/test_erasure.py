"""Erasing authors, against a plain search of the same tables."""

import json

import pytest
from pyspark.sql import functions as F

from logtide.operators.erasure import erase_authors
from logtide.sources.records import read_table


def parsed(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def at(value, *path):
    """A string inside nested objects, else None."""
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def plain_erasure(items, wanted):
    """``(store, item): reason`` from ``(store, item, text)``."""
    docs = [(store, item, doc) for store, item, text in items if (doc := parsed(text)) is not None]
    tweets = [d for d in docs if "delete" not in d[2]]
    by = [d for d in tweets if wanted(at(d[2], "user", "id_str"))]
    written = {at(d[2], "id_str") for d in by} - {None}
    found = {(s, i): "retweet" for s, i, d in tweets
             if wanted(at(d, "retweeted_status", "user", "id_str")) or at(d, "retweeted_status", "id_str") in written}
    found |= {(s, i): "notice" for s, i, d in docs if wanted(at(d, "delete", "status", "user_id_str"))}
    return found | {(s, i): "author" for s, i, _ in by}


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_erasure_equals_plain_search_and_leaves_nothing(spark, data_dir, tmp_path, folder_name):
    logs = [read_table(spark, f"{data_dir}/{folder_name}", name) for name in ("tweet_records", "tweet_reposts")]
    index = read_table(spark, f"{data_dir}/{folder_name}", "tweet_index")
    records = [r for log in logs for r in log.select("topic", "partition", "offset", F.col("value").cast("string").alias("text")).collect()]
    items = [(r["topic"], f"{r['partition']}:{r['offset']}", r["text"]) for r in records]
    items += [("tweet_index", r["id"], r["source"]) for r in index.collect()]
    want = plain_erasure(items, lambda who: who is not None and who.endswith("7"))

    report = erase_authors(logs, index, lambda who: who.endswith("7"), str(tmp_path / "first")).collect()
    assert len(report) == len(want) > 0
    assert {(r["store"], r["item"]): r["reason"] for r in report} == want

    left = spark.read.parquet(str(tmp_path / "first/logs"))
    kept = sorted((r["topic"], f"{r['partition']}:{r['offset']}") for r in left.select("topic", "partition", "offset").collect())
    assert kept == sorted((s, i) for s, i, _ in items[:len(records)] if (s, i) not in want)
    left_index = spark.read.parquet(str(tmp_path / "first/index"))
    assert left_index.count() == sum(s == "tweet_index" and (s, i) not in want for s, i, _ in items)
    assert spark.read.parquet(str(tmp_path / "first/review")).count() > 0
    assert erase_authors([left], left_index, lambda who: who.endswith("7"), str(tmp_path / "second")).count() == 0


def test_listed_authors_only(spark, tmp_path):
    # Invented tweets: one by the author, a copy of it that names nobody, a delete notice, a number as id and a broken value.
    values = ['{"id_str":"1","user":{"id_str":"07"}}', '{"id_str":"2","retweeted_status":{"id_str":"1"}}', '{"delete":{"status":{"user_id_str":"07"}}}',
              '{"id_str":"3","user":{"id_str":7}}', '{"id_str":"4","user":{"id_str":"07"}', None]
    log = spark.createDataFrame([(None, v and v.encode(), "t", 0, i, None) for i, v in enumerate(values)],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    index = spark.createDataFrame([("a", values[0]), ("a", "{}"), ("b", "{}"), (None, values[2]), (None, "{}")], "id string, source string")
    report = erase_authors([log], index, spark.createDataFrame([("07",), ("07",), (None,)], "author string"), str(tmp_path / "out"))
    assert {tuple(r) for r in report.collect()} == {("t", "0:0", "author"), ("t", "0:1", "retweet"), ("t", "0:2", "notice"),
                                                    ("tweet_index", "a", "author"), ("tweet_index", None, "notice")}
    assert [r["id"] for r in spark.read.parquet(str(tmp_path / "out/index")).collect()] == ["b"]
    assert spark.read.parquet(str(tmp_path / "out/logs")).count() == 3

"""Erase authors from tweet logs and the document index.

Logs and index are written anew without what the authors wrote, delete notices about it and retweets of it. Tables that
are read stay as they are; whoever runs the job swaps them for the new ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.json import json_string
from logtide.operators.tweets import parse_feed
from logtide.session import stored
from logtide.sources.records import RECORD_ID

INDEX_STORE = "tweet_index"
#: Why something is erased, the most direct reason first.
REASONS = ("author", "notice", "retweet")


def _mentions(rows: DataFrame, *place: Column | str) -> DataFrame:
    """The people and statuses that each value names. Values that are no JSON objects name none and are kept as ``unreadable``."""
    v, told = F.col("_v"), F.col("is_delete")
    field = lambda path, wanted: F.when(wanted, json_string(v, path))
    return parse_feed(rows, dedupe=False).select(
        *place, field("$.user.id_str", ~told).alias("author"), field("$.delete.status.user_id_str", told).alias("notice"),
        field("$.retweeted_status.user.id_str", ~told).alias("retweet"), field("$.retweeted_status.id_str", ~told).alias("original"),
        field("$.id_str", ~told).alias("status"), F.when(~F.col("is_object"), F.col("value")).alias("unreadable"))


def _read(logs: Sequence[DataFrame], index: DataFrame) -> DataFrame:
    """Every record and stored document once, as :func:`_mentions` sees it. Values are parsed here only."""
    none = F.lit(None)
    parts = [_mentions(log, *RECORD_ID, none.cast("string").alias("id"), F.lit(False).alias("indexed")) for log in logs]
    documents = index.select("id", F.col("source").cast("binary").alias("value"))
    parts.append(_mentions(documents, F.lit(INDEX_STORE).alias("topic"), none.cast("int").alias("partition"), none.cast("bigint").alias("offset"), "id",
                           F.lit(True).alias("indexed")))
    return stored(reduce(DataFrame.unionByName, parts), "erasure-mentions")


def _to_erase(read: DataFrame, authors: DataFrame | Callable[[Column], Column]) -> DataFrame:
    """``topic, partition, offset, id, indexed, reason`` of what has to go.

    Names are joined one by one, so values without any don't meet in one task, and a value named twice is erased once."""
    place = [*RECORD_ID, "id", "indexed"]
    names = F.array(*[F.struct(F.lit(i).alias("rank"), F.col(reason).alias("who")) for i, reason in enumerate(REASONS)])
    people = read.select(*place, "status", F.explode(names).alias("n")).select(*place, "status", "n.*").filter("who IS NOT NULL")
    if isinstance(authors, DataFrame):
        listed = authors.select(F.col(authors.columns[0]).cast("string").alias("who"))
        named = stored(people.join(listed, "who", "left_semi"), "erasure-named")
    else:
        named = stored(people.filter(authors(F.col("who"))), "erasure-named")
    written = named.filter("rank = 0 AND status IS NOT NULL").select(F.col("status").alias("original")).distinct()
    copies = read.filter("original IS NOT NULL").join(written, "original", "left_semi").select(*place, F.lit(REASONS.index("retweet")).alias("rank"))
    found = named.select(*place, "rank").unionByName(copies).groupBy(*place).agg(F.min("rank").alias("rank"))
    return stored(found.select(*place, F.element_at(F.array(*map(F.lit, REASONS)), F.col("rank") + 1).alias("reason")), "erasure-found")


def erase_authors(logs: Sequence[DataFrame], index: DataFrame, authors: DataFrame | Callable[[Column], Column], folder: str) -> DataFrame:
    """Write logs and index without the ``authors`` and return what was erased.

    ``authors`` is a table with their ids, as exact text, in the first column, or a condition on an id.

    The result has a row per erased item: ``store`` is the topic or ``tweet_index``, ``item`` is ``partition:offset`` or the
    document id, ``reason`` is ``author``, ``notice`` (a delete notice about the author) or ``retweet``. An id of the index goes with all its
    documents if one of them has a reason. Run again on what was written, the job finds nothing.

    New tables below ``folder``, which must not hold any yet: ``logs`` with the remaining records of all logs, repeated ones
    included, ``index``, and ``review`` with values that aren't JSON objects. Those stay where they are, too, as nobody can tell whom they name."""
    read = _read(logs, index)
    read.filter("unreadable IS NOT NULL").select(*RECORD_ID, "id", F.col("unreadable").alias("value")).distinct().write.parquet(f"{folder}/review")
    found = _to_erase(read, authors)
    # What was found is stored, so its size is known and a short list is broadcast instead of shuffling the logs.
    records = found.filter("NOT indexed").select(*RECORD_ID)
    reduce(DataFrame.unionByName, logs).join(records, RECORD_ID, "left_anti").write.parquet(f"{folder}/logs")
    gone = found.filter("indexed").select(F.col("id").alias("_gone"))
    index.join(gone, F.col("id").eqNullSafe(F.col("_gone")), "left_anti").write.parquet(f"{folder}/index")
    item = F.when(F.col("indexed"), F.col("id")).otherwise(F.concat_ws(":", "partition", "offset"))
    return found.select(F.col("topic").alias("store"), item.alias("item"), "reason")

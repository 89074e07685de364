"""Influence of authors: how much they are retweeted by authors who are retweeted themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.tweets import ORDER, json_string, parse_feed
from logtide.session import stored


def retweet_links(records: DataFrame) -> DataFrame:
    """``author, original``: each pair of a retweeting author and the author they retweeted, once.

    An original is the first status with the id that the retweet names. Redelivered records change nothing."""
    feed = parse_feed(records, dedupe=False).filter("is_status")
    v = F.col("_v")
    statuses = feed.select(json_string(v, "$.user.id_str").alias("author"), json_string(v, "$.id_str").alias("id"),
                           json_string(v, "$.retweeted_status.id_str").alias("retweeted"),
                           F.struct(ORDER[0], "topic", *ORDER[1:]).alias("at")).filter("author IS NOT NULL")
    originals = statuses.filter("id IS NOT NULL").groupBy("id").agg(F.min_by("author", "at").alias("original"))
    retweets = statuses.filter("retweeted IS NOT NULL").select("author", F.col("retweeted").alias("id")).distinct()
    return retweets.join(originals, "id").filter("author != original").select("author", "original").distinct()


def author_influence(records: DataFrame, damping: float = 0.85, tolerance: float = 1e-9, hops: int = 10) -> DataFrame:
    """``author, retweeters, influence`` for every author with a link; influence (PageRank) sums to 1.

    Every author has one unit of their own and hands ``damping`` of all they hold on, in equal parts, to the authors they
    retweeted. What authors without links hand on would go to all alike, which changes no share, so it is
    left out. Units are stored after every ``hops`` steps, until what is still to come is below ``tolerance`` of all."""
    links = retweet_links(records)
    out = links.groupBy("author").agg(F.count(F.lit(1)).alias("links"))
    links = stored(links.join(out, "author"), "retweet-links")
    own = stored(links.select("author").union(links.select("original")).distinct().withColumn("units", F.lit(1.0)), "authors")
    units, total, growth = own, own.count(), 1.0
    while growth * damping > tolerance * (1 - damping) * total:
        for _ in range(hops):
            handed = units.join(links, "author").select(F.col("original").alias("author"), (damping * F.col("units") / F.col("links")).alias("units"))
            units = own.union(handed).groupBy("author").agg(F.sum("units").alias("units"))
        units = stored(units, "influence")
        before, total = total, units.agg(F.coalesce(F.sum("units"), F.lit(0.0))).first()[0]
        growth = total - before
    retweeters = links.groupBy(F.col("original").alias("author")).agg(F.count(F.lit(1)).alias("retweeters"))
    return units.join(retweeters, "author", "left").select(
        "author", F.coalesce("retweeters", F.lit(0)).cast("bigint").alias("retweeters"), (F.col("units") / total).alias("influence"))

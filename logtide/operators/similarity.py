"""Near-duplicate grouping of texts with MinHash and locality-sensitive hashing.

Each text becomes a set of word bigrams; ``num_hashes`` MinHash values are
computed with seeded ``xxhash64`` columns and per-document minima. The signature is cut into bands
of ``rows_per_band`` values; texts sharing any band bucket are linked, and groups
are the connected components of those links. No pair list is ever built, so a
text repeated a million times costs a million links, not 10^12 pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.components import connected_components
from logtide.operators.tweets import distinct_statuses, json_string, tokens_of


def minhash_bands(docs: DataFrame, text_col: str, num_hashes: int = 24,
                  rows_per_band: int = 4) -> DataFrame:
    """``node`` plus ``bucket`` rows: one per (document, band).

    Shingles are exploded to rows and hashed with ``num_hashes`` seeded
    ``xxhash64`` columns (code-generated expressions); the signature is the
    per-document minimum of each column, a partially aggregated group-by."""
    toks = tokens_of(F.col(text_col))
    shingles = F.when(F.size(toks) < 2, toks).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(toks) - 2),
                    lambda i: F.concat_ws(" ", F.element_at(toks, i + 1), F.element_at(toks, i + 2))))
    rows = docs.select("node", F.explode(F.array_distinct(shingles)).alias("_s"))
    hashed = rows.select("node", *[F.xxhash64(F.lit(k), F.col("_s")).alias(f"_h{k}") for k in range(num_hashes)])
    sig = hashed.groupBy("node").agg(*[F.min(f"_h{k}").alias(f"_h{k}") for k in range(num_hashes)])
    bands = num_hashes // rows_per_band
    band_keys = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"_h{b * rows_per_band + j}") for j in range(rows_per_band)])
                          for b in range(bands)])
    return sig.select("node", F.posexplode(band_keys).alias("band", "hash")) \
        .select("node", F.struct("band", "hash").alias("bucket"))


def connected_groups(incidence: DataFrame) -> DataFrame:
    """``node, group``: connected components of nodes linked through shared buckets.

    Every node of a bucket is linked to the bucket's smallest node, so a bucket costs as
    many links as it has nodes. The group is named after its smallest node. A node
    that shares no bucket has no row."""
    first = incidence.groupBy("bucket").agg(F.min("node").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    links = incidence.join(first.hint("merge"), "bucket").select("node", "_first")
    return connected_components(links).withColumnRenamed("component", "group")


def tweet_near_duplicates(records: DataFrame, num_hashes: int = 24, rows_per_band: int = 4) -> DataFrame:
    """Statuses grouped with their near copies (retweets, repeated spam).

    One row per status in a group of two or more: ``group_id`` (smallest member's
    ``partition:offset``), ``group_size``, the record position and tweet id."""
    statuses = distinct_statuses(records, id=json_string(F.col("_v"), "$.id_str"), text=json_string(F.col("_v"), "$.text"))
    docs = statuses.select("partition", "offset", "id", "text").filter(F.col("text").isNotNull()) \
        .withColumn("node", F.struct("partition", "offset"))
    groups = connected_groups(minhash_bands(docs, "text", num_hashes, rows_per_band))
    sized = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    out = docs.join(groups.hint("merge"), "node").join(sized.hint("merge"), "group").filter(F.col("group_size") >= 2)
    return out.select(F.concat_ws(":", F.col("group.partition").cast("string"),
                                  F.col("group.offset").cast("string")).alias("group_id"),
                      "group_size", "partition", "offset", "id", "text")

"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits. Each word shingle is hashed with XXH64, and a bit of
the fingerprint is set when it is set in more than half of the shingle hashes. Documents
are linked when their fingerprints differ in few bits, and groups are the connected
components of these links.

Candidate pairs come from an inverted index over byte positions. Fingerprints that differ
in at most ``max_bits`` bits agree in at least ``8 - max_bits`` of their 8 bytes, so both
stand in the posting list of every set of that many agreeing positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.operators.components import connected_components
from logtide.session import stored

SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned 64-bit SimHash of a text; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle is hashed as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle_words + 1)
    digest, tally = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, count, 65536):
        to = min(at + 65536, count)
        spans = zip(starts[at:to].tolist(), ends[len(words) - count + at:len(words) - count + to].tolist(), strict=True)
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", to - at)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        tally += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * tally > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is a signed long of the same bits."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))],
                                  names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _mask(positions: tuple[int, ...]) -> int:
    value = sum(0xFF << (8 * p) for p in positions)
    return value - (1 << 64) if value >= 1 << 63 else value


def _masks(count: int) -> Column:
    return F.array(*[F.lit(_mask(p)).cast("long") for p in combinations(range(8), count)])


def _first_agreeing(a: Column, b: Column, count: int) -> Column:
    """Mask of the first ``count`` byte positions at which two fingerprints agree."""
    equal = [(a.bitwiseXOR(b).bitwiseAND(F.lit(_mask((p,))).cast("long")) == 0).cast("int") for p in range(8)]
    kept = [F.when((equal[p] == 1) & (reduce(add, equal[:p], F.lit(0)) < count), F.lit(_mask((p,))).cast("long"))
            .otherwise(F.lit(0).cast("long")) for p in range(8)]
    return reduce(Column.bitwiseOR, kept)


def _near(radius: int) -> Column:
    """Every 64-bit pattern with at most ``radius`` bits set."""
    values = (sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n))
    return F.array(*[F.lit(v - (1 << 64) if v >= 1 << 63 else v).cast("long") for v in values])


def fingerprint_links(distinct: DataFrame, max_bits: int = 4, posting_limit: int = 2000) -> DataFrame:
    """``a, b``: links that join all ``fingerprint`` values within ``max_bits`` of each other.

    ``distinct`` holds each fingerprint once. The index lists a fingerprint under every set
    of ``8 - max_bits`` byte positions with its bytes there. Lists of one entry are
    dropped; within the others a pair counts its agreeing bytes, stands once, under the first
    set that it shares, and is verified bit by bit.

    Lists longer than ``posting_limit`` would cost the square of their length. Their
    fingerprints are linked without pairs, and without losing a link: two fingerprints differ in
    at most ``max_bits`` bits exactly when some pattern lies within half of that of both, so each
    is listed under all such patterns and linked to the smallest one there.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    same = 8 - max_bits
    spark = distinct.sparkSession
    # The index has many rows per fingerprint, which Spark's size estimates leave out: without the hints it would broadcast
    # parts of the index through the driver.
    postings = distinct.repartition(spark.sparkContext.defaultParallelism * 4, "fingerprint") \
        .select("fingerprint", F.explode(_masks(same)).alias("mask")) \
        .withColumn("bytes", F.col("fingerprint").bitwiseAND(F.col("mask")))
    lengths = postings.groupBy("mask", "bytes").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    shared = stored(postings.join(lengths.hint("merge"), ["mask", "bytes"]), "postings")

    short = shared.filter(F.col("length") <= posting_limit)
    a, b = F.col("x.fingerprint"), F.col("y.fingerprint")
    pairs = short.alias("x").join(short.alias("y").hint("merge"), (F.col("x.mask") == F.col("y.mask"))
                                  & (F.col("x.bytes") == F.col("y.bytes")) & (a < b)
                                  & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)
                                  & (_first_agreeing(a, b, same) == F.col("x.mask"))).select(a.alias("a"), b.alias("b"))

    long = stored(shared.filter(F.col("length") > posting_limit).select("fingerprint").distinct(), "long-postings")
    if long.isEmpty():
        return pairs
    inner, outer = max_bits // 2, max_bits - max_bits // 2
    middles = long.repartition(spark.sparkContext.defaultParallelism * 4, "fingerprint") \
        .select("fingerprint", F.explode(_near(outer)).alias("flipped")) \
        .withColumn("middle", F.col("fingerprint").bitwiseXOR(F.col("flipped"))) \
        .withColumn("inner", F.when(F.bit_count("flipped") <= inner, F.col("fingerprint")))
    centres = middles.groupBy("middle").agg(F.min("inner").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1 and a is not null")
    stars = middles.join(centres.hint("merge"), "middle").filter("fingerprint != a").select("a", F.col("fingerprint").alias("b"))
    return pairs.unionByName(stars.distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``<id_col>, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links. Equal texts share a fingerprint and
    are grouped before any search, so a text copied a million times costs one index entry.
    Null and empty texts have fingerprint zero and are linked like any other. Rows repeated in
    the input are repeated in the output; a null id is never a component's id unless all are null.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("component", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(firsts.hint("merge"), "root").select("fingerprint", "component_id")
    # Without the hint, a compressed table of fingerprints looks small enough to be sent through the driver.
    return prints.join(named.hint("merge"), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies: of each group one row stays, the first among those with the smallest id.

    Rows are told apart by a key of their own, so repeated ids and null ids are copies like any other. A row
    with a null id only stays if its whole group has none."""
    rows = stored(docs.withColumn("_key", F.monotonically_increasing_id()), "keyed")
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("_key").alias("key"))
    groups = near_duplicates(rows.select(order.alias("row"), F.col(text_col).alias("text")), "row", "text", shingle_words, max_bits)
    copies = groups.filter(F.col("row.key") != F.col("component_id.key")).select(F.col("row.key").alias("_key"))
    return rows.join(copies, "_key", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])

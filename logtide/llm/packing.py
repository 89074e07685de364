"""Best-fit packing of tokenised documents into training sequences of one length.

Packing decides by counts, not by documents: a histogram holds how many pieces there are of each
length, and best fit runs over that histogram. Its plan says which ranks of a length go to
which sequences and places. Pieces then take their places by joining on their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.tokens import encoder
from logtide.session import stored

PLAN = "length long, first long, pieces long, per_sequence long, sequence long, offset long"


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best-fit-decreasing places for ``histogram[length]`` pieces of each length.

    Each row is ``(length, first, pieces, per_sequence, sequence, offset)``: the pieces of that
    length with ranks from ``first`` on fill ``per_sequence`` places each in consecutive
    sequences from ``sequence`` on, side by side from ``offset``. Sequences with equal room are handled as
    runs, so the work and the plan depend on ``capacity``, not on the number of pieces.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    plan, opened = [], 0
    for length in sorted(histogram, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens doesn't fit a sequence of {capacity}")
        rank, pieces = 0, histogram[length]
        while rank < pieces:
            left = next((r for r in range(length, capacity + 1) if room[r]), None)
            if left is None:
                left, needed = capacity, -(-(pieces - rank) // (capacity // length))
                room[left].append((opened, needed))
                opened += needed
            start, count = room[left].pop()
            each = left // length
            full = min(count, (pieces - rank) // each)
            if full:
                plan.append((length, rank, full * each, each, start, capacity - left))
                room[left - each * length].append((start, full))
                rank, start, count = rank + full * each, start + full, count - full
            if count and rank < pieces:
                rest = pieces - rank
                plan.append((length, rank, rest, each, start, capacity - left))
                room[left - rest * length].append((start, 1))
                rank, start, count = pieces, start + 1, count - 1
            if count:
                room[left].append((start, count))
    return plan


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int | None,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Every document's ids, closed by ``end_id``, in pieces of at most ``capacity``.

    Only longer documents are cut; then the first piece is the shorter one. ``chunk`` and ``nth`` number the
    pieces of each length within a task. They hold once the result is stored."""
    fields = [("id", None), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("chunk", pa.int64()), ("nth", pa.int64())]
    fields += [("ids", pa.list_(pa.int32()))] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, chunk = encoder(tokenizer_path), [0] * (capacity + 1), TaskContext.get().partitionId()
        end = np.array([] if end_id is None else [end_id], "<u4")
        for batch in batches:
            source, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.concatenate((encode(text.as_py()), end))
                at = 0
                for piece in range(-(-len(ids) // capacity)):
                    to = at + ((len(ids) - at - 1) % capacity + 1)
                    crc = zlib.crc32(ids[at:to].tobytes())
                    rows.append((piece, at, to - at, crc, chunk, seen[to - at], *[ids[at:to].astype("<i4")] * with_ids))
                    seen[to - at] += 1
                    source.append(i)
                    at = to
            columns = zip(*rows, strict=True) if rows else [[] for _ in fields[1:]]
            arrays = [pa.array(c, t) for c, (_, t) in zip(columns, fields[1:], strict=True)]
            yield pa.record_batch([batch.column(0).take(pa.array(source, pa.int64())), *arrays], names=[f for f, _ in fields])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, "
                                "ids_crc32 long, chunk long, nth long" + ", ids array<int>" * with_ids)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int | None = 2,
         id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Place all documents in as few sequences of ``capacity`` tokens as best fit needs.

    One row per piece: ``<id_col>, piece, start, length, ids_crc32, sequence_id, offset``, and the token
    ``ids`` if asked for. The pieces of a sequence follow each other without gaps from offset 0.

    A null or empty text is just the end token; without an end token it has no piece.
    Rows are packed one by one, so repeated rows and null ids get places of their own.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, with_ids), "pieces")
    counts = stored(pieces.groupBy("length", "chunk").agg(F.count(F.lit(1)).alias("pieces")), "lengths")
    histogram = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = docs.sparkSession.createDataFrame(plan_sequences(histogram, capacity), PLAN)

    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "chunk", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "chunk"]).withColumn("rank", F.col("before") + F.col("nth")).alias("p")
    place = F.col("p.rank") - F.col("s.first")
    placed = ranked.join(F.broadcast(plan).alias("s"), (F.col("p.length") == F.col("s.length"))
                         & (place >= 0) & (place < F.col("s.pieces")))
    return placed.select(
        F.col("p.id").alias(id_col), "p.piece", "p.start", "p.length", "p.ids_crc32",
        (F.col("s.sequence") + F.floor(place / F.col("s.per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("s.offset") + place % F.col("s.per_sequence") * F.col("p.length")).alias("offset"),
        *["p.ids"] * with_ids)

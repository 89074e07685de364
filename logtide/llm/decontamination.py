"""Find benchmark items inside documents, and remove the documents that hold them.

An item is contained in a document when at least ``threshold`` of its word shingles occur there, however
long the document is. Each item is reduced to a MinHash sketch, its smallest shingle hashes. Items are
partitioned by size, and the sketch of a partition is large enough that a document that
contains an item must hold a known number of the sketch's hashes. Documents that do are candidates, and
their shingles are compared with the item's as text.

Items are the queries and documents the searched side: items are read in blocks of bounded size, and every document is
compared with a block where it lies, without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower case for ASCII letters, and a space for ASCII punctuation and control characters.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Odd factors that make a shingle's hash depend on the order of its words.
ORDER = tuple(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(64))


class _WordHashes(dict):
    """Hashes of words, kept while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    """A text's words without case and punctuation."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()


def shingle_hashes(words: list[bytes], size: int, known: _WordHashes) -> np.ndarray:
    """One hash for each run of ``size`` words; fewer words are one shingle, none have none."""
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    count = max(1, len(words) - size + 1)
    mixed = np.zeros(count, np.uint64)
    for k in range(min(size, len(words))):
        mixed += hashes[k:k + count] * np.uint64(ORDER[k])
    return mixed ^ (mixed >> np.uint64(32))


class ItemBlock:
    """A block of items, ready to be searched for in documents.

    ``sizes`` holds one index of sketches for each length of shingles; items with fewer words than ``size`` have shingles of their own length."""

    def __init__(self, items: Iterable[tuple[object, str]], size: int, threshold: float):
        self.threshold, self.items = threshold, []
        known, where = _WordHashes(), defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words = words_of(text)
            if not words:
                continue
            length = min(size, len(words))
            distinct = np.unique(shingle_hashes(words, length, known))
            shingles = {b" ".join(words[i:i + length]) for i in range(len(words) - length + 1)}
            largest = 1 << len(distinct).bit_length()  # in this item's partition
            missing = math.floor((1 - threshold) * largest)
            sketch = distinct[:2 * missing + 1]
            needed = max(1, len(sketch) - math.floor((1 - threshold) * len(distinct) + 1e-9))
            for value in sketch.tolist():
                where[length][value].append(len(self.items))
            self.items.append((item, shingles, distinct, needed))
        self.sizes = []
        for length, index in where.items():
            values = np.array(sorted(index), np.uint64)
            seen = np.zeros(1 << 20, bool)
            seen[values >> np.uint64(44)] = True
            self.sizes.append((length, values, [index[v] for v in values.tolist()], seen))

    def found_in(self, text: str | None, known: _WordHashes) -> list[tuple[object, int, int]]:
        """``(item, shared shingles, shingles)`` of every item that the text contains.

        Each shingle is looked up in the sorted values, so the time hardly depends on the number of items."""
        words, out = words_of(text), []
        for length, values, where, seen in self.sizes:
            if len(words) < length:
                continue
            hashes = shingle_hashes(words, length, known)
            maybe = np.unique(hashes[seen[hashes >> np.uint64(44)]])
            places = np.minimum(np.searchsorted(values, maybe), len(values) - 1)
            hits: dict[int, int] = defaultdict(int)
            for at in places[values[places] == maybe].tolist():
                for i in where[at]:
                    hits[i] += 1
            for i, n in hits.items():
                item, shingles, distinct, needed = self.items[i]
                if n >= needed:
                    starts = np.flatnonzero(np.isin(hashes, distinct)).tolist()
                    shared = len(shingles & {b" ".join(words[s:s + length]) for s in starts})
                    if shared >= self.threshold * len(shingles):
                        out.append((item, shared, len(shingles)))
        return out


def item_blocks(items: DataFrame, id_col: str, text_col: str, size: int, threshold: float,
                block_chars: int = 16_000_000) -> Iterator[ItemBlock]:
    """All items in blocks of about ``block_chars`` characters, streamed through the driver."""
    block, chars = [], 0
    for row in items.select(id_col, text_col).filter(F.col(text_col).isNotNull()).toLocalIterator():
        block.append(tuple(row))
        chars += len(row[1])
        if chars >= block_chars:
            yield ItemBlock(block, size, threshold)
            block, chars = [], 0
    if block:
        yield ItemBlock(block, size, threshold)


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """``<id_col>, <item_id_col>, shared_shingles, item_shingles, containment`` for every item inside a document.

    Shingles count once, and case and ASCII punctuation are ignored. An item with fewer words than
    a shingle is looked for as a whole, in documents of any length. Null
    texts and texts without words hold nothing and are in nothing. Repeated rows are each reported.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    item_type = items.schema[item_id_col].dataType
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item {item_type.simpleString()}, shared long, shingles long"
    to_arrow = pa.int64() if item_type.simpleString() in ("bigint", "int") else pa.string()
    if item_type.simpleString() == "int":
        to_arrow = pa.int32()

    def search(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _WordHashes()
            for batch in batches:
                found = [(i, *hit) for i, text in enumerate(batch.column(1)) for hit in block.value.found_in(text.as_py(), known)]
                at, item, shared, shingles = zip(*found, strict=True) if found else ([], [], [], [])
                yield pa.record_batch([batch.column(0).take(pa.array(at, pa.int64())), pa.array(item, to_arrow),
                                       pa.array(shared, pa.int64()), pa.array(shingles, pa.int64())],
                                      names=["id", "item", "shared", "shingles"])
        return rows.mapInArrow(run, schema)

    context = docs.sparkSession.sparkContext
    parts = [search(context.broadcast(b)) for b in item_blocks(items, item_id_col, item_text_col, shingle_words, threshold)]
    found = reduce(DataFrame.unionByName, parts, docs.sparkSession.createDataFrame([], schema))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), F.col("shared").alias("shared_shingles"),
                        F.col("shingles").alias("item_shingles"), (F.col("shared") / F.col("shingles")).alias("containment"))


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that contain none of the items, as ``contained_items`` defines it."""

    def clean(rows: DataFrame, block) -> DataFrame:
        at = rows.columns.index(text_col)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _WordHashes()
            for batch in batches:
                yield batch.filter(pa.array([not block.value.found_in(t.as_py(), known) for t in batch.column(at)], pa.bool_()))
        return rows.mapInArrow(run, rows.schema)

    context = docs.sparkSession.sparkContext
    blocks = item_blocks(items, item_id_col, item_text_col, shingle_words, threshold)
    return reduce(clean, map(context.broadcast, blocks), docs)

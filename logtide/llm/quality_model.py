"""A quality classifier: logistic regression over hashed word n-grams.

Features are single words and pairs of neighbours, both as written in lower case and by their form, in which
letters of one case, digits and repeated marks are drawn together. They are hashed into ``2 ** BITS`` weights. Training follows the
regularised leader (FTRL-proximal), in shards whose weights are averaged. A score is a sparse
dot product over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.training import labelled_sample

BITS = 18
SHARDS = 8
#: Letters in lower case become ``a``, in upper case ``A``, and digits ``0``; bytes beyond ASCII count as lower case.
FORM = bytes(97 if 97 <= b <= 122 or b > 127 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))


class _Words(dict):
    """Two 32-bit hashes of a word, of its text and of its form, kept while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        form = re.sub(rb"(.)\1+", rb"\1", word.translate(FORM), flags=re.S)
        self[word] = value = xxhash.xxh32_intdigest(word.lower()) << 32 | xxhash.xxh32_intdigest(form)
        return value


def features(text: str | None, known: _Words) -> np.ndarray:
    """The weights' places that a text's n-grams hash to, repeats included. Place 0 is the bias, and 1 a word that follows itself."""
    words = (text or "").encode("utf-8", "replace").split()
    both = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    found = [np.zeros(1, np.uint64)]
    for salt, h in ((2, both >> np.uint64(32)), (3, both & np.uint64(0xFFFFFFFF))):
        mix = np.uint64(0x9E3779B97F4A7C15)
        single = (h + np.uint64(salt)) * mix
        pairs = (single[:-1] ^ (single[1:] >> np.uint64(7))) * mix
        found += [single >> np.uint64(64 - BITS), pairs >> np.uint64(64 - BITS)]
    found.append(np.ones(int((both[1:] == both[:-1]).sum()), np.uint64))
    return np.concatenate(found).astype(np.int64)


def follow_the_leader(examples: Iterable[tuple[np.ndarray, float]], epochs: int = 4, alpha: float = 0.3, beta: float = 1.0,
                      l1: float = 0.05, l2: float = 1.0) -> np.ndarray:
    """FTRL-proximal weights for ``(places, label)`` examples."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    held = [(*np.unique(places, return_counts=True), len(places), y) for places, y in examples]

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for places, counts, size, y in held:
            x, zi, ni = counts / np.sqrt(size), z[places], n[places]
            w = weights(zi, ni)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[places] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[places] = ni + g * g
    return weights(z, n)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> np.ndarray:
    """Weights learned from at most about ``max_rows`` labelled documents; all zero without labels.

    The sample is dealt by id over ``SHARDS`` groups that train side by side, and the average of their weights is taken."""
    sample = labelled_sample(docs, labels, label_col, max_rows, id_col, text_col)

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows, known = rows.sort_values(["id", "text"]), _Words()
        w = follow_the_leader((features(t, known), float(y)) for t, y in zip(rows["text"], rows["label"], strict=True))
        at = np.flatnonzero(w)
        return pd.DataFrame({"place": at, "weight": w[at]})

    shards = sample.groupBy(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(SHARDS)).alias("shard")).applyInPandas(train, "place long, weight double")
    weights = np.zeros(1 << BITS)
    for place, weight in shards.groupBy("place").agg(F.sum("weight") / SHARDS).collect():
        weights[place] = weight
    return weights


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score`` for every row: how likely the text is of good quality. Null and empty texts get the bias."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def dot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, w = _Words(), shared.value
        for batch in batches:
            found = (features(t.as_py(), known) for t in batch.column(1))
            sums = np.fromiter((w[p].sum() / np.sqrt(len(p)) for p in found), float, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], names=["id", "score"])

    return rows.mapInArrow(dot, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)

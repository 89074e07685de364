"""Align the tokens that two tokenizers make of the same texts, and count which tokens stand for each other.

Both tokenizers cut a text into pieces; the byte offsets at which the pieces end are compared. Most of the time one token of each
side covers the same bytes, so both lists of ends run in parallel at some shift. Such stretches are skipped in strides that double
as long as the lists agree and halve to find the place where they part. There, the side that lags behind moves on until both end at the same byte again;
these tokens are one group, and the shift changes.

Counting is a job for the whole corpus. Documents are handled in blocks with a dictionary of their token pairs, so only the
dictionaries are summed up and looked up over the network, not every document's pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.tokens import encoder, token_bytes
from logtide.session import stored

#: Stands for a space in SentencePiece vocabularies.
SPACE_MARK = "▁"


@cache
def piece_encoder(model_path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """A SentencePiece model's encoder and the bytes of each of its ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
              b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE_MARK, " ").encode()
              for i in range(model.get_piece_size())]
    return model.encode, pieces


def common_ends(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches ``(i, j, n)`` of the two rising lists in which ``n`` ends agree one by one, from ``a[i]`` and ``b[j]`` on.

    Both lists end at the same offset. Between two stretches lies a group of several tokens, whose common end is the first of the next stretch."""
    one = 4  # bytes of an end
    # Marks that differ make every comparison past the end fail.
    raw_a, raw_b = a.astype("<u4").tobytes() + b"mark", b.astype("<u4").tobytes() + b"done"
    ends_a, ends_b = a.tolist(), b.tolist()
    out, i, j = [], 0, 0
    while i < len(ends_a):
        p, q, stride = one * i, one * j, one
        while raw_a[p:p + stride] == raw_b[q:q + stride]:
            p, q, stride = p + stride, q + stride, 2 * stride
        while stride > one:
            stride //= 2
            if raw_a[p:p + stride] == raw_b[q:q + stride]:
                p, q = p + stride, q + stride
        out.append((i, j, p // one - i))
        i, j = p // one, q // one
        if i == len(ends_a):
            break
        end_a, end_b = ends_a[i], ends_b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = ends_a[i]
            else:
                j += 1
                end_b = ends_b[j]
    return out


def groups_text(stretches: list[tuple[int, int, int]], a: list[str], b: list[str]) -> tuple[int, str]:
    """The number of groups and their ids as ``a1,a2|b1;a3|b2,b3``."""
    out, i, j, count = [], 0, 0, 0
    for at_a, at_b, run in stretches:
        end_a, end_b = at_a + run, at_b + run
        if run and (at_a > i or at_b > j):
            at_a, at_b = at_a + 1, at_b + 1
            out.append(f"{','.join(a[i:at_a])}|{','.join(b[j:at_b])};")
        pairs = ["|"] * (4 * (end_a - at_a))
        pairs[::4], pairs[2::4], pairs[3::4] = a[at_a:end_a], b[at_b:end_b], [";"] * (end_a - at_a)
        out += pairs
        i, j, count = end_a, end_b, count + run
    return count, "".join(out)[:-1]


def links(ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """The ids of all pairs of tokens that share bytes, as one number each. Every stretch between two ends belongs to one pair."""
    ends = np.union1d(ends_a, ends_b)
    return ids_a[np.searchsorted(ends_a, ends)].astype(np.int64) << 32 | ids_b[np.searchsorted(ends_b, ends)]


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _encoded(docs: DataFrame, tokenizer_path: str, model_path: str, with_groups: bool, block_links: int) -> DataFrame:
    """Each document's counts and groups, with its links as places in the dictionary of its block, which one row of the block carries."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, bytes_a = encoder(tokenizer_path, special_as_text=True), token_bytes(tokenizer_path)
        encode_b, bytes_b = piece_encoder(model_path)
        sizes_a, sizes_b = (np.array([len(t) for t in table]) for table in (bytes_a, bytes_b))
        names = [str(i) for i in range(max(len(bytes_a), len(bytes_b)))]
        block, ids, rows, found, held = TaskContext.get().partitionId() << 32, [], [], [], 0

        def one(text: str | None) -> tuple[tuple, np.ndarray]:
            whole = b" " + (text or "").encode()
            a, b = encode_a(" " + text).tolist() if text else [], encode_b(text) if text else []
            if not text or b"".join(map(bytes_a.__getitem__, a)) != whole or b"".join(map(bytes_b.__getitem__, b)) != whole:
                return (0, 0, 0, 0, "", ""), np.zeros(0, np.int64)
            ids_a, ids_b = np.array(a), np.array(b)
            ends_a, ends_b = np.cumsum(sizes_a[ids_a]), np.cumsum(sizes_b[ids_b])
            count, groups = groups_text(common_ends(ends_a, ends_b), [names[i] for i in a], [names[i] for i in b])
            pairs = links(ids_a, ends_a, ids_b, ends_b)
            digest = hashlib.sha256(groups.encode()).hexdigest()
            return (len(a), len(b), count, len(pairs), digest, groups if with_groups else None), pairs

        def finished() -> pa.RecordBatch:
            pairs, places, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
            cuts = np.cumsum([0, *map(len, found)])
            places = [places[s:e].astype("<u4").tobytes() for s, e in zip(cuts, cuts[1:])]
            rest = [None] * (len(rows) - 1)
            columns = [*zip(*rows, strict=True)]
            return pa.record_batch(
                [pa.array([block] * len(rows), pa.int64()), pa.concat_arrays(ids), *[pa.array(c, pa.int64()) for c in columns[:4]],
                 *[pa.array(c, pa.string()) for c in columns[4:]], pa.array(places, pa.binary()),
                 pa.array([pairs, *rest], pa.list_(pa.int64())), pa.array([times, *rest], pa.list_(pa.int64()))],
                names=["block", "id", *COUNTS, "groups_sha256", "groups", "places", "pairs", "times"])

        for batch in batches:
            for at, text in enumerate(batch.column(1)):
                row, pairs = one(text.as_py())
                ids.append(batch.column(0).slice(at, 1))
                rows.append(row)
                found.append(pairs)
                held += len(pairs) + 1
                if held >= block_links:
                    yield finished()
                    block, ids, rows, found, held = block + 1, [], [], [], 0
        if rows:
            yield finished()

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"block long, id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, "
                                   "groups string, places binary, pairs array<long>, times array<long>")


def aligned(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text",
            with_groups: bool = False, block_links: int = 500_000) -> DataFrame:
    """One row per document: ``<id_col>, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``, and ``groups`` if asked for.

    Side A is a byte-level file of the ``tokenizers`` library, side B a SentencePiece model that puts a space before a text, so A gets one
    too. ``groups`` holds the ids of both sides between common ends, as ``a1,a2|b1;a3|b2,b3``. A link is a pair of tokens that share bytes.
    A pair of ids counts as often as it is linked in all documents: ``count_sum`` adds this up over a document's links, and
    ``n_best`` counts those links whose pair is the most frequent one of its B id.

    Null and empty texts, and texts that either side can't give back byte by byte, have no tokens; their columns are 0 or ''. Repeated
    rows are each aligned and counted. About ``block_links`` links are handled together, and a longer document alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    coded = stored(_encoded(rows, tokenizer_path, model_path, with_groups, block_links), "aligned-tokens")
    listed = coded.filter("pairs IS NOT NULL").select(F.col("block").alias("asked_by"), F.explode(F.arrays_zip("pairs", "times")).alias("p")) \
        .select("asked_by", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    counts = listed.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1))
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    known = stored(counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "token-pairs")
    answers = listed.select("asked_by", "pair").join(known, "pair")

    def add_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["pair"].to_numpy())
        n, best = pairs["n"].to_numpy()[order], pairs["best"].to_numpy()[order]
        places = [np.frombuffer(p, "<u4") for p in texts["places"].to_pylist()]
        return texts.select(["id", *COUNTS]).append_column("n_best", pa.array([int(best[p].sum()) for p in places], pa.int64())) \
            .append_column("count_sum", pa.array([int(n[p].sum()) for p in places], pa.int64())) \
            .append_column("groups_sha256", texts["groups_sha256"]).append_column("groups", texts["groups"])

    kind = rows.schema["id"].dataType.simpleString()
    out = coded.drop("pairs", "times").groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(
        add_up, f"id {kind}, {', '.join(f'{c} long' for c in (*COUNTS, 'n_best', 'count_sum'))}, groups_sha256 string, groups string")
    return (out if with_groups else out.drop("groups")).withColumnRenamed("id", id_col)

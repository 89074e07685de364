import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from logtide.llm.length_histogram import context_limits
from logtide.llm.packing import pack, plan_sequences
from logtide.llm.tokens import encoder
from tokenizers import Tokenizer

# Made-up texts with every kind of white space, script and special string.
ODD = [None, "", " ", "\n\n  x", "a  b   c\t\td \n e", "It's we'll they'VE", "été Straße ＲＥＤ 漢字 🙂🙂", "x" * 5000,
       "end<|endoftext|>start <|endoftext|>", "  nbsp ​ zero", "12345 6 7,8.9!!! ###", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(1)
    texts = ODD + [" ".join(rnd.choice(["Thorn", "edat,", "of", "ê", "\n"]) for _ in range(rnd.randrange(900))) for _ in range(150)]
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "no id")]


def test_ids_equal_those_of_the_tokenizer(tokenizer_path, docs):
    plain, encode = Tokenizer.from_file(tokenizer_path), encoder(tokenizer_path)
    for _, text in docs:
        assert encode(text).tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_very_long_white_space_is_encoded(tokenizer_path):
    plain, encode = Tokenizer.from_file(tokenizer_path), encoder(tokenizer_path)
    for text in ("a" + " " * 1_200_000 + "b", "\n" * 1_200_000, "a b " * 50_000 + "\t" * 99_999 + "c"):
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_plan_uses_no_more_sequences_than_best_fit_piece_by_piece():
    rnd = random.Random(2)
    for _ in range(60):
        capacity = rnd.randrange(5, 60)
        histogram = {n: rnd.randrange(1, 40) for n in rnd.sample(range(1, capacity + 1), rnd.randrange(1, 5))}
        used = defaultdict(list)
        for length, _, pieces, each, sequence, offset in plan_sequences(histogram, capacity):
            for i in range(pieces):
                used[sequence + i // each].append((offset + i % each * length, length))
        left = []
        for length in sorted(histogram, reverse=True):
            for _ in range(histogram[length]):
                fit = min((r for r in left if r >= length), default=None)
                if fit is None:
                    fit = capacity
                else:
                    left.remove(fit)
                left.append(fit - length)
        assert len(used) == len(left)
        assert sum(map(len, used.values())) == sum(histogram.values())
        for places in used.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= capacity


def test_pieces_rebuild_every_document(spark, tokenizer_path, docs):
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, length int").repartition(5)
    rows = pack(frame, tokenizer_path, 256, 2, with_ids=True).collect()
    encode, want, got, sequences = encoder(tokenizer_path), defaultdict(list), defaultdict(list), defaultdict(list)
    for i, text in docs:
        want[i].append([*encode(text).tolist(), 2])
    for r in rows:
        assert r["length"] == len(r["ids"]) and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        got[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, texts in want.items():
        assert sum(len(r["ids"]) for r in got[i]) == sum(map(len, texts))
        if len(texts) == 1:
            pieces = sorted(got[i], key=lambda r: r["piece"])
            assert [t for r in pieces for t in r["ids"]] == texts[0]
            assert [r["start"] for r in pieces] == [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces))]
            assert all(r["length"] == 256 for r in pieces[1:])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


def test_limits_equal_plain_sums(spark, tokenizer_path, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    lengths = [len(encoder(tokenizer_path)(t)) for _, t in docs]
    rows = context_limits(frame, tokenizer_path).collect()
    assert sorted(r["context_limit"] for r in rows) == sorted(set(lengths))
    for r in rows:
        at = r["context_limit"]
        assert r["documents"] == lengths.count(at) and r["documents_cut"] == sum(n > at for n in lengths)
        assert r["tokens"] == sum(lengths) and r["tokens_kept"] == sum(min(n, at) for n in lengths)
        assert r["share_whole"] == pytest.approx(sum(n <= at for n in lengths) / len(lengths))


def test_empty_table(spark, tokenizer_path):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert pack(frame, tokenizer_path).collect() == []
    assert context_limits(frame, tokenizer_path).collect() == []

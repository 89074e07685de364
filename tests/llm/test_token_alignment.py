import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from logtide.llm.token_alignment import aligned, common_ends, groups_text
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_stretches_of_common_ends():
    rnd = random.Random(5)
    for _ in range(500):
        top = rnd.randrange(1, 60)
        a, b = (sorted({*rnd.sample(range(1, top + 1), rnd.randrange(top + 1)), top}) for _ in "ab")
        count, text = groups_text(common_ends(np.array(a), np.array(b)), [*map(str, a)], [*map(str, b)])
        want, i, j = [], 0, 0
        for end in sorted(set(a) & set(b)):
            p, q = a.index(end) + 1, b.index(end) + 1
            want.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            i, j = p, q
        assert text == ";".join(want) and count == len(want)


def plain_tokens(text, tokenizer, model):
    """Both sides' ids with their byte ranges, each token decoded on its own."""
    def ranges(pairs):
        at, out = 0, []
        for i, piece in pairs:
            out.append((i, at, at + len(piece)))
            at += len(piece)
        return out, b"".join(p for _, p in pairs)

    letters = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + n): c for n, c in enumerate(c for c in range(256) if chr(c) not in letters)}
    a = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in model.encode(text):
        piece = model.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
    (a, joined_a), (b, joined_b) = ranges(a), ranges(b)
    return (a, b) if joined_a == joined_b == b" " + text.encode() else ([], [])


def test_documents_equal_comparing_all_tokens(spark, tokenizer_path, model_path):
    rnd = random.Random(7)
    words = ["the", "Übergrößen", "naïve", "antidisestablishment", "x=1;", "🙂", "１２", "\n\n", "  ", "\t", "été", "don't", "<|endoftext|>", "</s>"]
    texts = [None, "", " ", "▁x", "a\0b", "the", "the", "<|endoftext|>"] + [" ".join(rnd.choices(words, k=rnd.randrange(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i if i else None, t, "b") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    tokenizer, model = Tokenizer.from_file(tokenizer_path), sentencepiece.SentencePieceProcessor(model_file=model_path)
    tokenizer.encode_special_tokens = True
    sides = [plain_tokens(t, tokenizer, model) if t else ([], []) for t in texts]
    linked = [[(i, k) for i, s, e in a for k, p, q in b if s < q and p < e] for a, b in sides]
    counts = Counter(pair for pairs in linked for pair in pairs)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for block_links in (500_000, 300):
        rows = {r["doc_id"] or 0: r for r in aligned(docs, tokenizer_path, model_path, with_groups=True, block_links=block_links).collect()}
        assert len(rows) == len(texts)
        for i, (a, b) in enumerate(sides):
            cuts = sorted({e for *_, e in a} & {e for *_, e in b})
            groups = ";".join(",".join(str(t) for t, _, e in a if s < e <= c) + "|" + ",".join(str(t) for t, _, e in b if s < e <= c)
                              for s, c in zip([0, *cuts], cuts))
            assert rows[i]["groups"] == groups
            assert tuple(rows[i])[1:8] == (len(a), len(b), len(cuts), len(linked[i]), sum(counts[p] == most[p[1]] for p in linked[i]),
                                           sum(counts[p] for p in linked[i]), hashlib.sha256(groups.encode()).hexdigest() if a else "")


def test_empty_table_and_long_text(spark, tokenizer_path, model_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert aligned(none, tokenizer_path, model_path).collect() == []
    long = spark.createDataFrame([(1, "several words " * 100_000 + " " * 1_200_000)], "doc_id long, text string")
    row = aligned(long, tokenizer_path, model_path).collect()[0]
    assert row["n_groups"] > 200_000 and row["count_sum"] > row["n_links"] >= row["n_best"] > 0

import random
import tracemalloc

import numpy as np
import pytest
from logtide.llm import quality_model, toxicity

# Made-up words: stand-ins for insults, and texts that hold them.
INSULTS = ["blorgface", "snarkwit", "dunderklop"]


@pytest.fixture(scope="module")
def corpus(spark):
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choice(["ta", "re", "mi", "so", "ne", "lu"]) for _ in range(rnd.randrange(1, 5)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(rnd.randrange(20, 80))]
        good, toxic = i % 4 > 0, i % 5 == 0
        if not good:
            words = [w.upper() + "!!" if i % 8 else w + "$$$" for w in words]
        if toxic:
            words.insert(rnd.randrange(len(words)), rnd.choice(INSULTS))
        rows.append((i, " ".join(words), int(good), int(toxic), "x"))
    docs = spark.createDataFrame([(r[0], r[1], r[4]) for r in rows] + [(None, "a b", "x"), (1000, None, "x"), (1001, "", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows if r[0] % 3] + [(None, 1, 1), (1, None, None)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels, {r[0]: r for r in rows}


def test_quality_of_unseen_texts(corpus):
    docs, labels, rows = corpus
    scores = quality_model.score(docs, quality_model.fit(docs, labels)).collect()
    assert len(scores) == 903 and all(0 <= r["score"] <= 1 for r in scores)
    unseen = [(r["score"] >= 0.5) == bool(rows[r["doc_id"]][2]) for r in scores if r["doc_id"] in rows and r["doc_id"] % 3 == 0]
    assert np.mean(unseen) > 0.97


def test_toxicity_of_unseen_texts_and_spellings(spark, corpus):
    docs, labels, rows = corpus
    model = toxicity.fit(docs, labels)
    scores = toxicity.score(docs, model).collect()
    assert len(scores) == 903 and all(0 <= r["score"] <= 1 for r in scores)
    unseen = [(r["score"] >= 0.5) == bool(rows[r["doc_id"]][3]) for r in scores if r["doc_id"] in rows and r["doc_id"] % 3 == 0]
    assert np.mean(unseen) > 0.97
    spelled = spark.createDataFrame([(1, "tare blorg-face miso"), (2, "ne snarrkwit"), (3, "tare miso remita"), (4, "")], "doc_id long, text string")
    assert {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.score(spelled, model).collect()} == {1: True, 2: True, 3: False, 4: False}
    gapped = ["tare b-l-o-r-g-f-a-c-e miso", "ne b.l.o.r.g.f.a.c.e", "so snark--wit", "re s. n. a. r. k. w. i. t. lu", "ta d*u*nder_klop",
              "tare/dunderklop/miso", "lune,snarkwit,sore"]
    clean = ["ta-re-mi so/ne/lu", "t.a.r.e.m.i", "lune,sota,sore"]
    found = toxicity.score(spark.createDataFrame(list(enumerate(gapped + clean)), "doc_id long, text string"), model).collect()
    assert {r["doc_id"] for r in found if r["score"] >= 0.5} == set(range(len(gapped)))


def test_kernel_equals_its_definition():
    def plain(a, b):
        def phi(w):
            out = {}
            for i in range(len(w)):
                for j in range(i + 1, len(w)):
                    for k in range(j + 1, len(w)):
                        out[w[i] + w[j] + w[k]] = out.get(w[i] + w[j] + w[k], 0) + toxicity.DECAY ** (k - i - 2)
            return out, sum(toxicity.DECAY ** (2 * (k - i - 2)) for k in range(len(w)) for i in range(k) for j in range(i + 1, k)) ** 0.5
        (x, nx), (y, ny) = phi(a), phi(b)
        return (sum(v * y.get(u, 0) for u, v in x.items()) / nx / ny) ** toxicity.POWER

    words = ["idea", "idaea", "banana", "bananas", "abc", "acb", "zzz"]
    kernel = toxicity.Landmarks(words[:4]).kernel(words)
    for i, a in enumerate(words):
        for j, b in enumerate(words[:4]):
            assert kernel[i, j] == pytest.approx(plain(a, b), rel=1e-4, abs=1e-6)


def test_memory_for_many_alike_landmarks_is_bounded():
    rnd = random.Random(4)
    # Made-up words of few letters, so that most of their triples are in many of the others.
    words = ["".join(rnd.choice("aeinrst") for _ in range(12)) for _ in range(800)]
    tracemalloc.start()
    kernel = toxicity.Landmarks(words).kernel(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(kernel, kernel.T, atol=1e-5) and np.all(kernel.diagonal() > 0.999)
    assert peak < 120e6


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text here")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_model.score(docs, quality_model.fit(docs, labels)).first()["score"] == 0.5
    assert toxicity.score(docs, toxicity.fit(docs, labels)).first()["score"] == 0

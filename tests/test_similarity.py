import itertools
import random
import re

from logtide.operators import components
from logtide.operators.similarity import connected_groups, minhash_bands


def bigrams(text):
    toks = re.findall(r"[\w#@]+", text.lower())
    return set(zip(toks, toks[1:])) if len(toks) > 1 else set((t,) for t in toks)


def test_near_copies_group_together_and_strangers_do_not(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    # Made-up texts: originals, retweet-style copies and lightly edited spam.
    texts = []
    for i in range(60):
        base = " ".join(rnd.choice(vocab) for _ in range(25))
        texts.append(base)
        if i % 3 == 0:
            texts.append(f"RT @user{i}: {base}")
        if i % 4 == 0:
            words = base.split()
            words[rnd.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "node int, text string")
    groups = {r["node"]: r["group"] for r in connected_groups(minhash_bands(df, "text")).collect()}
    sets = [bigrams(t) for t in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            assert a in groups and groups.get(a) == groups.get(b)
        if j < 0.2 and a in groups and b in groups:
            # distinct groups unless linked through genuine near copies
            linked = groups[a] == groups[b]
            assert not linked or any(
                len(sets[a] & sets[c]) / len(sets[a] | sets[c]) >= 0.5 for c in range(len(texts)) if c != a)
    sizes = {}
    for g in groups.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert max(sizes.values()) <= 3


def test_long_chains_are_one_group(spark):
    links = [(f"b{i}", n) for i in range(60) for n in (i, i + 1)] + [("x", 100), ("x", 101), ("y", 200)]
    groups = {r["node"]: r["group"] for r in connected_groups(spark.createDataFrame(links, "bucket string, node int")).collect()}
    assert groups == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_links_never_pass_through_the_driver(spark, monkeypatch):
    plans, plain = [], components.stored

    def seen(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return plain(df, name)

    incidence = plain(spark.createDataFrame([(n // 3, n % 20) for n in range(60)], "bucket int, node int"), "incidence")
    monkeypatch.setattr(components, "stored", seen)
    connected_groups(incidence)
    assert "SortMergeJoin" in plans[0]
    assert not [p for p in plans if "Broadcast" in p]

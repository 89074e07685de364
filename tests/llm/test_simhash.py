import random

import xxhash
from logtide.llm import simhash
from logtide.llm.simhash import fingerprint, fingerprint_links, keep_one_per_group, near_duplicates
from logtide.operators import components as graphs
from logtide.operators.components import connected_components


def plain_fingerprint(text, k):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(values, linked):
    """Smallest member reachable from each value, by plain search."""
    out = {}
    for v in sorted(values):
        todo = [v]
        while todo:
            if (x := todo.pop()) not in out:
                out[x] = v
                todo += [y for y in values if y not in out and linked(x, y)]
    return out


def signed(v):
    return v - (1 << 64) if v >= 1 << 63 else v


def test_fingerprints_follow_the_definition():
    for text in (None, "", "  \n", "one", "One TWO three", "a b c d e f a b c d", "ÉTÉ x y z\x1cq w", "x " * 70000):
        assert fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_links_join_what_is_near_and_nothing_else(spark):
    rnd = random.Random(3)
    values = set()
    for _ in range(40):  # clouds of values a few bits apart
        base = rnd.getrandbits(64)
        for _ in range(12):
            values.add(base ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(6))))
    df = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    for bits in (4, 3):
        want = components(values, lambda a, b, n=bits: (a ^ b).bit_count() <= n)
        for limit in (2000, 2):  # the second sends most lists through shared middles
            got = connected_components(fingerprint_links(df, bits, limit)).collect()
            groups = {r["node"]: r["component"] for r in got}
            assert len(groups) == len(got)
            of = lambda v, g=groups: g.get(signed(v), signed(v))
            assert all((of(a) == of(b)) == (want[a] == want[b]) for a in values for b in values)


def test_index_and_links_never_pass_through_the_driver(spark, monkeypatch):
    plans, plain = [], simhash.stored

    def seen(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return plain(df, name)

    for module in (simhash, graphs):
        monkeypatch.setattr(module, "stored", seen)
    values = plain(spark.createDataFrame([(1 << n,) for n in range(30)], "fingerprint long"), "values")
    seen(connected_components(fingerprint_links(values)), "groups")
    assert sum("Join" in p for p in plans) > 3
    assert not [p for p in plans if "Broadcast" in p]


def test_documents_are_named_without_the_driver(spark):
    docs = spark.createDataFrame([(n, f"text {n // 2}") for n in range(20)], "doc_id long, text string")
    plan = near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_documents_get_the_smallest_reachable_id(spark):
    rnd = random.Random(5)
    # Made-up texts with exact copies, copies with one word changed, blanks and nulls.
    texts = [None, "", " \n"]
    for _ in range(12):
        words = [f"w{rnd.randrange(500)}" for _ in range(150)]
        texts += [" ".join(words)] * 3 + [" ".join([*words[:k], "new", *words[k + 1:]]) for k in (0, 70, 149)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[3], "x"), (5, texts[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = {i: plain_fingerprint(t, 4) for i, t, _ in rows if i is not None}
    want = components(set(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["doc_id"] is not None:
            assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", want[r["doc_id"]])
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: the first is repeated under one id and without any, the second only without.
    one, two = (" ".join(f"{c}{i}" for i in range(100)) for c in "ab")
    docs = spark.createDataFrame([(7, one), (7, one), (None, one), (9, one), (None, two), (None, two), (7, "else " + "x y z " * 9)], "doc_id long, text string")
    kept = [tuple(r) for r in keep_one_per_group(docs.repartition(3)).collect()]
    assert sorted(kept, key=str) == sorted([(7, one), (None, two), (7, "else " + "x y z " * 9)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
    assert keep_one_per_group(docs).collect() == []

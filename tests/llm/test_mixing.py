import random
from collections import Counter

import pytest
from logtide.llm.mixing import mixed_slots, mixed_texts, permuted, source_targets, words_taken
from pyspark.sql import functions as F


def test_permutations(spark):
    numbers = spark.range(1, 40).select(F.col("id").alias("size"), F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("i"))
    got = numbers.select("size", "i", permuted(F.col("i"), F.col("size"), F.lit("a")).alias("a"), permuted(F.col("i"), F.col("size"), F.lit("b")).alias("b"))
    rows = got.collect()
    for size in range(1, 40):
        mine = [r for r in rows if r["size"] == size]
        assert sorted(r["a"] for r in mine) == sorted(r["b"] for r in mine) == list(range(size))
    assert sum(r["a"] == r["i"] for r in rows) < 100 > sum(r["a"] == r["b"] for r in rows)


def shared_out(sizes, weights, share, most):
    """Targets by sharing out again and again what full sources leave."""
    targets, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        more = {s: left * weights[s] / total for s in open_}
        left = 0
        for s, n in more.items():
            targets[s] += n
            if targets[s] >= most * sizes[s]:
                left += targets[s] - most * sizes[s]
                targets[s] = most * sizes[s]
                open_.discard(s)
    return targets


def test_targets_equal_sharing_out_step_by_step(spark):
    rnd = random.Random(2)
    for _ in range(6):
        names = [f"s{i:02}" for i in range(rnd.randrange(1, 12))] + [None]
        sizes = {n: rnd.choice([0, 5, 100, 1000, 4000]) for n in names}
        got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 1.5, 2).collect()
        want = shared_out(sizes, {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}, 1.5, 2)
        assert {r["source"]: r["target"] for r in got} == pytest.approx(want)


def test_slots_meet_the_plan_and_shards_vary(spark):
    targets = spark.createDataFrame([(0, 64_000, 96_000.0), (1, 10_000, 20_000.0), (2, 0, 0.0), (3, 640_000, 200_000.0)],
                                    "number int, source_size long, target double")
    rows = mixed_slots(targets, 64, 100, 0).collect()
    uses = Counter((r["number"], r["block"]) for r in rows)
    assert {n: sum(c for (m, _), c in uses.items() if m == n) for n in (0, 1, 3)} == {0: 1500, 1: 314, 3: 3125}
    assert max(uses.values()) == 2 and all(uses[0, b] for b in range(1000)) and all(uses[1, b] == 2 for b in range(157))
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows) and max(r["slot"] for r in rows) == 99
    per_shard = Counter(r["shard"] for r in rows if r["number"] == 0)
    mean = sum(per_shard.values()) / len(per_shard)
    spread = sum((n - mean) ** 2 for n in per_shard.values()) / len(per_shard)
    assert 0.4 * mean < spread < 1.2 * mean  # about mean * (1 - share), as for independent draws


def test_what_is_taken_equals_the_words_of_the_mix(spark):
    rnd = random.Random(1)
    rows = [(i, " \n".join(f"w{i}" for _ in range(rnd.choice([0, 1, 7, 40, 3000 if i % 40 == 0 else 90]))), f"s{min(i % 9, 4)}" if i % 9 else None, "x")
            for i in range(200)]
    rows += [(500, None, "s1", "x"), (500, None, "s1", "x"), (None, "none", "s2", "x"), (501, "twice here", "s2", "x"), (501, "twice here", "s2", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5)
    how = {"weights": (5, 2, 1), "share": 1.5, "max_repeats": 2, "block_words": 16, "shard_slots": 50}
    taken = words_taken(docs, **how).collect()
    assert sorted(r["doc_id"] or -1 for r in taken) == sorted(r[0] if r[0] else -1 for r in rows)
    texts = mixed_texts(docs, **how)
    said = Counter(w for r in texts.collect() for w in r["text"].split(" "))
    for r in taken:
        assert 0 <= r["taken"] <= 2 * r["size"]
        if r["doc_id"] and r["doc_id"] < 200:
            assert said[f"w{r['doc_id']}"] == r["taken"]
    assert sum(said.values()) == sum(r["taken"] for r in taken)
    for target in {r["target"] for r in taken}:
        assert abs(sum(r["taken"] for r in taken if r["target"] == target) - target) <= 32
    assert sorted(map(str, taken)) == sorted(map(str, words_taken(docs.repartition(3), **how).collect()))
    assert texts.filter(F.size(F.split("text", " ")) > 16).isEmpty()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    blank = spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")
    assert words_taken(none).collect() == [] and mixed_texts(none).collect() == [] == mixed_texts(blank).collect()
    assert [tuple(r) for r in words_taken(blank).collect()] == [(1, 0, 0, 0.0, 0)]

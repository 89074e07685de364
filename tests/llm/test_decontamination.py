import random
import re
import time

from logtide.llm import decontamination
from logtide.llm.decontamination import ItemBlock, contained_items, item_blocks, without_items


def plain_shingles(text, size=5):
    words = re.sub(r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]", " ", text or "").split(" ")
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words if w]
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_items_are_found_as_by_comparing_everything(spark):
    rnd = random.Random(8)
    word = lambda: f"w{rnd.randrange(3000)}"
    # Made-up items, some of them planted in documents whole, in part, in other case or with one word changed.
    items = [" ".join(word() for _ in range(rnd.choice([3, 6, 12, 30, 60, 200]))) for _ in range(60)] + [None, "", "Ünï côde, à b c d!"]
    docs = [None, "", "w1 w2", items[0], "ünï côde À b c d"]
    for i in range(300):
        words, planted = [word() for _ in range(rnd.randrange(5, 1500))], (rnd.choice(items) or "").split()
        if i % 3 == 0:
            planted = planted[:int(len(planted) * rnd.choice([0.5, 0.8, 0.9, 1]))]
        elif i % 3 == 1 and planted:
            planted[rnd.randrange(len(planted))] = "changed"
        at = rnd.randrange(len(words))
        docs.append(" ".join([*words[:at], *(w.upper() + rnd.choice(["", ","]) for w in planted), *words[at:]]))
    sizes = [next((n for n in (5, 4, 3, 2, 1) if plain_shingles(t, n)), 0) for t in items]
    sets = [plain_shingles(t, n) if n else set() for t, n in zip(items, sizes)]
    held = [{n: plain_shingles(t, n) for n in range(1, 6)} for t in docs]
    want = {(d, i) for d, s in enumerate(held) for i, q in enumerate(sets) if q and len(q & s[sizes[i]]) >= 0.8 * len(q)}
    assert any(sizes[i] == 3 and len(held[d][5]) > 100 for d, i in want)
    assert len(want) > 100
    frame = spark.createDataFrame([(d, t, 0) for d, t in enumerate(docs)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contained_items(frame, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want)
    kept = without_items(frame, bench)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(docs))) - {d for d, _ in want}
    blocks = list(item_blocks(bench, "item_id", "text", 5, 0.8, block_chars=500))
    known = decontamination._WordHashes()
    assert len(blocks) > 5
    assert {(d, hit[0]) for b in blocks for d, t in enumerate(docs) for hit in b.found_in(t, known)} == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert contained_items(none, items).collect() == [] and without_items(none, items).collect() == []
    assert contained_items(one, items.limit(0)).collect() == [] and without_items(one, items.limit(0)).count() == 1
    assert ItemBlock([], 5, 0.8).found_in("a b", decontamination._WordHashes()) == []


def test_time_hardly_depends_on_the_number_of_items():
    rnd = random.Random(9)
    text = lambda n: " ".join(f"w{rnd.randrange(50_000)}" for _ in range(n))
    docs, known, times = [text(600) for _ in range(300)], decontamination._WordHashes(), []
    for count in (200, 20_000):
        block = ItemBlock([(i, text(30)) for i in range(count)], 5, 0.8)
        block.found_in(docs[0], known)
        began = time.perf_counter()
        assert all(not block.found_in(d, known) for d in docs)
        times.append(time.perf_counter() - began)
    assert times[1] < 4 * times[0]


def test_very_long_document(spark):
    docs = spark.createDataFrame([(1, "filler words " * 500_000 + "one two three four five six")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two three four five six"), (2, "six one")], "item_id long, text string")
    assert [r["item_id"] for r in contained_items(docs, items).collect()] == [1]

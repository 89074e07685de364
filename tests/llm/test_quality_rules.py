import math
import random
import re

import pytest
from logtide.llm.quality_rules import MEASURES, controlled_cutoffs, judged, keep_good, log_binomial_tail
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words, windows, lines, dup = WORD.findall(text or ""), {}, set(), 0
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    for line in (text or "").split("\n"):
        dup += bool(WORD.search(line)) and line in lines
        lines.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(covered))


def test_counts_equal_plain_ones(spark):
    rnd = random.Random(4)
    # Made-up texts: few distinct words, so that windows and lines repeat and overlap.
    texts = [None, "", " \n \n", "a", "a a a a a a", "a b c d e a b c d e", "é # \x0b x y 🙂 | <b>\n\n🙂", "the same line\n" * 40]
    texts += ["".join(rnd.choice("abc") + rnd.choice(["  ", " ", "\n", "\t"]) for _ in range(rnd.randrange(120))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, words string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = judged(docs, labels).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == plain_counts(texts[r["row"]["doc_id"]])
        assert r["base_failed"] == (got[0] < 10 or got[4] * 5 > got[0]) and r["kept"] == (not r["base_failed"])
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r["kept"] for r in rows)


def test_tail_is_exact(spark):
    cases = [(0, 10), (3, 50), (7, 700), (20, 3000), (0, 400000)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", log_binomial_tail(F.col("k"), F.col("n"), 0.01).alias("t")).collect()
    for k, n, t in rows:
        if n < 5000:
            assert math.exp(t) == pytest.approx(sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)), rel=1e-9)
        else:
            assert t == pytest.approx(n * math.log(0.99))


def test_cutoffs_only_where_labels_prove_them_safe(spark):
    zero = dict.fromkeys(MEASURES, 0.0)
    # Made-up labels: in "large" symbols tell junk apart; "small" has too few good documents.
    rows = [("large", i % 5 > 0, 0.004 if i % 5 else 0.3) for i in range(6000)] + [("small", i % 5 > 0, 0.0 if i % 5 else 0.3) for i in range(300)]
    df = spark.createDataFrame([(*r, *[zero[m] for m in MEASURES[1:]]) for r in rows],
                               ["stratum", "good", *MEASURES]).withColumn("capitals", F.rand(1))
    found = {r["stratum"]: r for r in controlled_cutoffs(df).collect()}
    assert set(found) == {"large"}
    assert 0.004 <= found["large"]["max_symbols"] < 0.3 and found["large"]["max_capitals"] is None


def test_a_few_hundred_labels_are_enough(spark):
    # Made-up labels for four strata, each with 400 good documents. Capitals of a tenth of the good ones are as high as
    # those of some junk, so that only symbols and exclamations may be limited.
    rows = [(s, i, i % 5 > 0, 0.0 if i % 5 else (0.0, 0.1)[i % 2], 0.3 * (i % 10 == 1), 0.0 if i % 5 else (0.1, 0.0)[i % 2])
            for s in "abcd" for i in range(500)]
    df = spark.createDataFrame(rows, "stratum string, id int, good boolean, symbols double, capitals double, exclamations double") \
        .withColumns({"duplicate_lines": F.lit(0.0), "repeated_words": F.lit(0.0)})
    found = {r["stratum"]: r for r in controlled_cutoffs(df).collect()}
    assert set(found) == set("abcd")
    for r in found.values():
        assert r["max_symbols"] < 0.1 and r["max_exclamations"] < 0.1
        assert r["max_capitals"] is None or r["max_capitals"] >= 0.3


def test_cutoffs_hold_their_rate_on_all_good_documents(spark):
    rnd = random.Random(6)
    # Made-up labels: junk has more of everything, but no cutoff parts it from good documents without error.
    rows = [(f"s{s}", i, i % 3 > 0, *[rnd.expovariate(30 if i % 3 else 4) for _ in MEASURES]) for s in range(6) for i in range(3000)]
    df = spark.createDataFrame(rows, ["stratum", "id", "good", *MEASURES])
    found = {r["stratum"]: r for r in controlled_cutoffs(df).collect()}
    assert len(found) == 6
    for s, r in found.items():
        rejected = [any(r[f"max_{m}"] is not None and v > r[f"max_{m}"] for m, v in zip(MEASURES, row[3:], strict=True)) for row in rows if row[0] == s]
        good = [row[2] for row in rows if row[0] == s]
        assert sum(a and g for a, g in zip(rejected, good, strict=True)) <= 0.02 * sum(good)
        assert sum(a and not g for a, g in zip(rejected, good, strict=True)) > 0.3 * (len(good) - sum(good))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert keep_good(docs, labels).collect() == []

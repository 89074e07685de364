import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from logtide.operators.scans import even_buckets, global_rank, running_aggregates


def _key(row):
    return tuple("" if v is None else v for v in row)


def test_running_aggregates_equal_plain_windows(spark):
    rnd = random.Random(3)
    # One hot key holding about a third of the rows, plus a null key.
    rows = [(rnd.choice(["hot", "hot", "hot", "a", "b", "c", None, "d", "e"]), i, rnd.randint(-5, 9))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, pos long, v long")
    got = running_aggregates(df, ["k"], ["pos"], [F.floor(F.col("pos") / 97)],
                             sums={"s": F.col("v")}, maxes={"m": F.col("v")}, count="n")
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "pos", "v", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"),
                     F.count(F.lit(1)).over(w).alias("n"))
    assert sorted(map(_key, got.collect())) == sorted(map(_key, want.select(*got.columns).collect()))
    excl = running_aggregates(df, ["k"], ["pos"], [F.floor(F.col("pos") / 97)],
                              sums={"s": F.col("v")}, maxes={"m": F.col("v")}, count="n", inclusive=False)
    w2 = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want2 = df.select("k", "pos", "v", F.coalesce(F.sum("v").over(w2), F.lit(0)).alias("s"),
                      F.max("v").over(w2).alias("m"), F.count(F.lit(1)).over(w2).alias("n"))
    assert sorted(map(_key, excl.collect())) == sorted(map(_key, want2.select(*excl.columns).collect()))


def test_global_rank_is_a_permutation_in_order(spark):
    rnd = random.Random(5)
    rows = [(f"k{i}", rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, n long")
    ranked = global_rank(df, [F.col("n").desc(), F.col("k").asc()], partitions=7).collect()
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 501))
    assert [(r["k"], r["n"]) for r in got] == expect


def test_even_buckets_hold_a_burst(spark):
    # A third of the rows belong to one key, some keys are null, and all rows share one minute.
    rnd = random.Random(8)
    rows = [(rnd.choice(["hot", "hot", "a", "b", None, "c"]), rnd.randrange(60), i, rnd.randint(-5, 9)) for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, second int, id int, v int")
    bucketed = even_buckets(df, ["k"], ["second", "id"], rows=100)
    assert bucketed.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 100
    got = running_aggregates(bucketed, ["k"], ["second", "id"], ["bucket"], sums={"s": "v"}, count="n")
    totals, want = {}, set()
    for k, second, i, v in sorted(rows, key=lambda r: (r[0] or "", r[1], r[2])):
        n, s = totals.get(k, (0, 0))
        totals[k] = n + 1, s + v
        want.add((k, i, s + v, n + 1))
    assert {(r["k"], r["id"], r["s"], r["n"]) for r in got.collect()} == want
    assert got.count() == 4000


def test_even_buckets_of_no_rows(spark):
    none = spark.createDataFrame([], "k string, t long")
    assert running_aggregates(even_buckets(none, ["k"], ["t"]), ["k"], ["t"], ["bucket"], count="n").collect() == []

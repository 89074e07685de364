"""Influence of authors against a direct solution of its equations."""

import json

import numpy as np

from logtide.operators.influence import author_influence

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def feed(spark, statuses):
    """Records of made-up statuses ``(id, author, id of the retweeted status)``, each delivered twice."""
    rows = []
    for n, (i, author, of) in enumerate(statuses):
        value = {"id_str": i, "user": {"id_str": author}} | ({"retweeted_status": {"id_str": of}} if of else {})
        rows += [(n, json.dumps(value))] * 2
    rows.append((len(rows), None))
    return spark.createDataFrame(rows, "n int, v string").selectExpr(
        "cast(null AS binary) AS key", "cast(v AS binary) AS value", "'feed' AS topic", "0 AS partition", "cast(n AS bigint) AS offset",
        "timestamp_seconds(n) AS timestamp")


def test_influence_solves_its_equations(spark):
    # a and b retweet each other, c and d retweet a, e retweets itself and an unknown status, f only posts.
    statuses = [("1", "a", None), ("2", "b", "1"), ("3", "a", "2"), ("4", "c", "1"), ("5", "d", "1"), ("6", "d", "4"), ("7", "e", "99"),
                ("8", "e", "7"), ("9", "f", None), ("10", "c", "1"), ("1", "f", None)]
    links = {("b", "a"), ("a", "b"), ("c", "a"), ("d", "a"), ("d", "c")}
    names = sorted({n for pair in links for n in pair})
    share = np.zeros((len(names), len(names)))
    for a in names:
        out = [b for x, b in links if x == a]
        share[:, names.index(a)] = [b in out for b in names] if out else 1
        share[:, names.index(a)] /= share[:, names.index(a)].sum()
    want = np.linalg.solve(np.eye(len(names)) - .85 * share, np.full(len(names), .15 / len(names)))
    got = author_influence(feed(spark, statuses)).orderBy("author").collect()
    assert [r["author"] for r in got] == names
    assert [r["retweeters"] for r in got] == [sum(b == n for _, b in links) for n in names]
    assert np.allclose([r["influence"] for r in got], want, atol=1e-9)


def test_no_retweets_give_no_rows(spark):
    assert author_influence(feed(spark, [("1", "a", None)])).count() == 0

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logtide.operators import balances as B
from logtide.operators import transactions as T
from logtide.sources.records import RECORD_SCHEMA
from tests.brute_force import EPOCH, decode, distinct

UTC = dt.timezone.utc


def records(spark, rows):
    """Transaction records built for the test; names and amounts are made up."""
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    data = [(None if k is None else k.encode(), None if v is None else v.encode(), "bank-transactions", p, o,
             base + dt.timedelta(seconds=o)) for k, v, p, o in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)


WORKED = [
    ("john", '{"name":"john","amount":10,"time":"2024-01-01T00:00:05Z"}', 0, 0),
    ("john", '{"name":"john","amount":"7","time":"2024-01-01T00:00:01Z"}', 0, 1),
    ("john", '{"name":"john","amount":-2.9,"time":"2024-01-01T00:00:09.120999Z"}', 0, 2),
    ("mark", '{"name":"mark","amount":0,"time":"1969-12-31T00:00:00Z"}', 0, 3),
    (None, '{"name":"x","amount":5,"time":"2024-01-01T00:00:10Z"}', 0, 4),
    ("alice", '{"name":"alice","time":"2024-01-01T00:00:11Z"}', 0, 5),
    ("john", '{"name":"john","amount":true,"time":"2024-01-01T00:00:12Z"}', 0, 6),
    ("john", '{"name":"john","amount":1,"time":"2024-02-30T00:00:00Z"}', 0, 7),
    ("john", '{"name":"john","amount":1,"time":"2024-01-01"}', 0, 8),
    ("john", '{"name":"john","amount":1,"time":"2024-01-01 00:00:00Z"}', 0, 9),
    ("john", '{"name":"john","amount":"n/a","time":"2024-01-01T00:00:00Z"}', 0, 10),
    ("john", '{"name":"john","amount":3,', 0, 11),
    ("john", '[1,2]', 0, 12),
    ("john", '{"name":"john","amount":10,"time":"2024-01-01T00:00:05Z"}', 0, 0),  # redelivered copy
]


def test_worked_example_changelog(spark):
    tx = T.decode_transactions(records(spark, WORKED))
    rows = {r["offset"]: r for r in B.balance_changelog(tx).collect()}
    assert set(rows) == {0, 1, 2, 3}
    assert (rows[0]["count"], rows[0]["balance"]) == (1, 10)
    assert (rows[1]["count"], rows[1]["balance"]) == (2, 17)
    assert rows[1]["time"] == dt.datetime(2024, 1, 1, 0, 0, 5)
    assert (rows[2]["count"], rows[2]["balance"]) == (3, 15)
    assert rows[2]["time"] == dt.datetime(2024, 1, 1, 0, 0, 9, 120000)
    assert rows[3]["time"] == dt.datetime(1970, 1, 1)


def test_reject_reasons(spark):
    tx = T.decode_transactions(records(spark, WORKED))
    reasons = {r["offset"]: r["error"] for r in tx.collect()}
    assert reasons[4] == "null_key"
    assert reasons[5] == "bad_amount" and reasons[6] == "bad_amount" and reasons[10] == "bad_amount"
    assert reasons[7] == reasons[8] == reasons[9] == "bad_time"
    assert reasons[11] == reasons[12] == "bad_json"
    assert tx.count() == 13


def test_encoded_records_round_trip(spark):
    tx = T.accepted(T.decode_transactions(records(spark, WORKED)))
    encoded = {r["offset"]: r["value"].decode() for r in T.encode_transactions(tx).collect()}
    assert encoded[0] == '{"name":"john","amount":10,"time":"2024-01-01T00:00:05Z"}'
    assert encoded[2] == '{"name":"john","amount":-2,"time":"2024-01-01T00:00:09.120Z"}'
    back = T.decode_transactions(T.encode_transactions(tx).select(
        "key", "value", F.lit("t").alias("topic"), "partition", "offset",
        F.lit(None).cast("timestamp").alias("timestamp")))
    assert sorted((r["key"], r["amount"], r["time"]) for r in back.collect()) == \
        sorted((r["key"], r["amount"], r["time"]) for r in tx.collect())


def test_update_records_format(spark):
    tx = T.decode_transactions(records(spark, WORKED))
    out = {r["offset"]: r["value"].decode() for r in B.balance_update_records(B.balance_changelog(tx)).collect()}
    assert out[0] == '{"count":1,"balance":10,"time":"2024-01-01T00:00:05Z"}'
    assert out[3] == '{"count":1,"balance":0,"time":"1970-01-01T00:00:00Z"}'


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    path = f"{odd_dir}/bank_transactions.parquet"
    raw = distinct(pq.read_table(path).to_pylist())
    decoded = []
    for r in raw:
        d = decode(r["key"], r["value"])
        if d:
            decoded.append((r["topic"], r["partition"], r["offset"], *d))
    return spark.read.parquet(path), raw, decoded


def test_balances_match_brute_force(odd):
    df, raw, decoded = odd
    expect = defaultdict(lambda: [0, 0, EPOCH])
    for _, _, _, key, amount, when in decoded:
        e = expect[key]
        e[0] += 1
        e[1] += amount
        e[2] = max(e[2], when)
    got = {r["key"]: (r["count"], r["balance"], r["time"].replace(tzinfo=UTC))
           for r in B.account_balances(T.decode_transactions(df)).collect()}
    assert got == {k: tuple(v) for k, v in expect.items()}


def test_changelog_and_late_match_brute_force(odd):
    df, raw, decoded = odd
    tx = T.decode_transactions(df)
    state = defaultdict(lambda: [0, 0, EPOCH, None])
    expect, late = {}, {}
    for topic, p, o, key, amount, when in sorted(decoded, key=lambda r: (r[3], r[1], r[2])):
        s = state[key]
        if s[3] is not None and when < s[3]:
            late[(p, o)] = (s[3] - when) // dt.timedelta(milliseconds=1)
        s[0] += 1
        s[1] += amount
        s[2] = max(s[2], when)
        s[3] = when if s[3] is None else max(s[3], when)
        expect[(p, o)] = (key, s[0], s[1], s[2])
    got = {(r["partition"], r["offset"]): (r["key"], r["count"], r["balance"], r["time"].replace(tzinfo=UTC))
           for r in B.balance_changelog(tx, offset_bucket=64).collect()}
    assert got == expect
    got_late = {(r["partition"], r["offset"]): r["lateness_ms"]
                for r in B.late_transactions(tx, offset_bucket=64).collect()}
    assert got_late == late


def test_sessions_match_brute_force(odd):
    df, raw, decoded = odd
    per_key = defaultdict(list)
    for _, p, o, key, amount, when in decoded:
        per_key[key].append((when, p, o, amount))
    expect = set()
    for key, rows in per_key.items():
        rows.sort()
        cur = None
        for when, _, _, amount in rows:
            if cur and (when - cur[1]).total_seconds() <= 1800:
                cur = [cur[0], when, cur[2] + 1, cur[3] + amount]
            else:
                if cur:
                    expect.add((key, *cur))
                cur = [when, when, 1, amount]
        expect.add((key, *cur))
    got = {(r["key"], r["session_start"].replace(tzinfo=UTC), r["session_end"].replace(tzinfo=UTC),
            r["transactions"], r["amount"]) for r in B.account_sessions(T.decode_transactions(df)).collect()}
    assert got == expect


def test_daily_snapshots_last_day_equals_balances(odd):
    df, _, _ = odd
    tx = T.decode_transactions(df)
    snaps = B.daily_balance_snapshots(tx)
    last = snaps.agg({"day": "max"}).first()[0]
    final = {r["key"]: (r["count"], r["balance"]) for r in snaps.filter(snaps.day == last).collect()}
    balances = {r["key"]: (r["count"], r["balance"]) for r in B.account_balances(tx).collect()}
    assert final == balances


def test_quantiles_are_observed_amounts(odd):
    df, _, decoded = odd
    by_day = defaultdict(list)
    for _, _, _, _, amount, when in decoded:
        by_day[when.date()].append(amount)
    for r in B.approx_amount_quantiles(T.decode_transactions(df)).collect():
        values = sorted(by_day[r["day"]])
        n = len(values)
        assert r["transactions"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            import math
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_key_skew_ranks_are_dense(spark, odd):
    df, raw, _ = odd
    rows = B.account_key_skew(df).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert sum(r["records"] for r in rows) == len(raw)
    for a, b in zip(rows, rows[1:]):
        assert a["records"] > b["records"] or (
            a["records"] == b["records"] and b["key"] is None or (a["key"] is not None and a["key"] < b["key"]))


def test_offset_audit_brute_force(spark, odd_dir):
    from logtide.operators.audit import topic_offset_audit
    path = f"{odd_dir}/colour_votes.parquet"
    raw = pq.read_table(path).to_pylist()
    recs = distinct(raw)
    parts = defaultdict(list)
    for r in recs:
        parts[(r["topic"], r["partition"])].append((r["offset"], r["timestamp"]))
    rows = defaultdict(int)
    for r in raw:
        rows[(r["topic"], r["partition"])] += 1
    expect = {}
    for k, items in parts.items():
        items.sort()
        regress = sum(1 for a, b in zip(items, items[1:]) if b[1] < a[1])
        offs = [o for o, _ in items]
        expect[k] = (rows[k], len(items), rows[k] - len(items), min(offs), max(offs),
                     max(offs) - min(offs) + 1 - len(items), regress)
    got = {(r["topic"], r["partition"]): (r["rows"], r["records"], r["redelivered"], r["min_offset"],
                                          r["max_offset"], r["gaps"], r["regressions"])
           for r in topic_offset_audit(spark.read.parquet(path), offset_bucket=50).collect()}
    assert got == expect


def test_results_do_not_depend_on_session_time_zone(spark):
    from pyspark.sql import functions as F
    df = records(spark, WORKED)

    def snapshot():
        tx = T.decode_transactions(df)
        enc = sorted(r["value"] for r in T.encode_transactions(T.accepted(tx)).collect())
        bal = sorted((r["key"], r["t"]) for r in B.account_balances(tx).select("key", F.unix_micros("time").alias("t"))
                     .collect())
        days = sorted(tuple(r) for r in B.daily_account_totals(tx).collect())
        return enc, bal, days

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

"""Approximate, learned and exported results against exact or round-trip checks."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logtide.operators import balances as B
from logtide.operators import colours as C
from logtide.operators import envelope
from logtide.operators import issues as I
from logtide.operators import models
from logtide.operators import transactions as T
from logtide.operators import tweets as W
from logtide.sources.records import RECORD_SCHEMA


def test_approximate_distinct_counts_within_bounds(spark, small_dir):
    tx = T.decode_transactions(spark.read.parquet(f"{small_dir}/bank_transactions.parquet"))
    exact = {r["day"]: r["n"] for r in T.accepted(tx).groupBy(B.utc_date("time").alias("day"))
             .agg(F.count_distinct("key").alias("n")).collect()}
    approx = {r["day"]: r["accounts"] for r in B.approx_daily_active_accounts(tx).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    votes = C.clean_colour_votes(spark.read.parquet(f"{small_dir}/colour_votes.parquet"))
    exact_v = {r["colour"]: r["n"] for r in votes.groupBy("colour").agg(F.count_distinct("user").alias("n")).collect()}
    approx_v = {r["colour"]: r["voters"] for r in C.approx_voters_per_colour(votes).collect()}
    assert set(approx_v) == set(exact_v)
    assert all(abs(approx_v[c] - exact_v[c]) <= 0.03 * exact_v[c] for c in exact_v)
    issues = I.parse_issues(I.ingest_issue_pages(spark.read.parquet(f"{small_dir}/issue_pages.parquet")))
    exact_a = {(r["owner"], r["repository"]): r["n"] for r in I.accepted_issues(issues)
               .groupBy("owner", "repository").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx_a = {(r["owner"], r["repository"]): r["authors"] for r in I.approx_distinct_issue_authors(issues).collect()}
    assert set(approx_a) == set(exact_a)
    assert all(abs(approx_a[k] - exact_a[k]) <= 0.05 * exact_a[k] for k in exact_a)


def test_trending_terms_bounds(spark, small_dir):
    import re
    path = f"{small_dir}/tweet_records.parquet"
    rows = {(r["topic"], r["partition"], r["offset"]): r for r in pq.read_table(path).to_pylist()}
    per_day = defaultdict(Counter)
    for r in rows.values():
        try:
            obj = json.loads(r["value"])
        except ValueError:
            continue
        if isinstance(obj, dict) and "delete" not in obj and isinstance(obj.get("text"), str):
            day = r["timestamp"].astimezone(dt.timezone.utc).date()
            per_day[day].update(re.findall(r"[\w#@]+", obj["text"].lower()))
    got = defaultdict(dict)
    for r in W.trending_terms(spark.read.parquet(path)).collect():
        got[r["day"]][r["token"]] = r["count"]
    for day, counts in per_day.items():
        total = sum(counts.values())
        reported = got.get(day, {})
        assert len(reported) <= 50
        for token, n in counts.items():
            if n > 0.02 * total:
                assert token in reported
        for token, n in reported.items():
            assert counts[token] >= 0.01 * total
            assert counts[token] <= n <= counts[token] + 0.01 * total


def test_enveloped_records_round_trip(spark, small_dir):
    issues = I.accepted_issues(I.parse_issues(I.ingest_issue_pages(
        spark.read.parquet(f"{small_dir}/issue_pages.parquet"))))
    keep = ["page_id", "position"]
    out = envelope.export_enveloped(envelope.issue_records(issues, keep=keep), keep=keep).collect()
    typed = {(r["page_id"], r["position"]): r for r in issues.collect()}
    assert len(out) == len(typed)
    for row in out[:200]:
        key, value = json.loads(row["key"]), json.loads(row["value"])
        assert key["schema"]["type"] == "struct" and value["schema"]["name"] == "IssueValue"
        src = typed[(row["page_id"], row["position"])]
        assert key["payload"] == {"owner": src["owner"], "repository": src["repository"], "number": src["number"]}
        p = value["payload"]
        assert p["updated_at"] == int(src["updated_at"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        assert p["user"] == {"url": src["user_url"], "id": src["user_id"], "login": src["user_login"]}
        assert (p["pull_request"] is None) == (src["pr_url"] is None)
        assert "pull_request" in p


def test_anomaly_scores_flag_a_spike(spark):
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows, o = [], 0
    # Made-up accounts: steady ones, one active once a week, and one that spends far more in the last week.
    for day in range(40):
        for acct in ("steady-a", "steady-b", "spiky", "weekly"):
            n = 3 if not (acct == "spiky" and day >= 34) else 30
            n = n if acct != "weekly" or day % 7 == 0 else 0
            for i in range(n):
                when = (base + dt.timedelta(days=day, minutes=i)).strftime("%Y-%m-%dT%H:%M:%SZ")
                value = json.dumps({"name": acct, "amount": 10 + i % 3, "time": when})
                rows.append((acct.encode(), value.encode(), "bank-transactions", 0, o, base))
                o += 1
    tx = T.decode_transactions(spark.createDataFrame(rows, RECORD_SCHEMA))
    scores = {r["key"]: r for r in models.account_anomaly_scores(tx).collect()}
    assert scores["spiky"]["anomalous"] and scores["spiky"]["score"] > 3
    assert not scores["steady-a"]["anomalous"] and not scores["steady-b"]["anomalous"]
    assert not scores["weekly"]["anomalous"]


def test_close_classifier_learns_a_planted_signal(spark):
    import random
    rnd = random.Random(4)
    words = ["alpha", "beta", "gamma", "delta", "omega", "sigma"]
    rows = []
    # Made-up issues: titles naming a crash get closed, feature requests stay open.
    for n in range(600):
        closing = rnd.random() < 0.5
        title = " ".join([rnd.choice(words), "crash" if closing else "feature", rnd.choice(words)])
        state = "closed" if closing else "open"
        rows.append((1, n, "acme", "r1", n, title, state, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2),
                     None, None))
    issues = spark.createDataFrame(rows, "page_id bigint, position int, owner string, repository string, number int, "
                                         "title string, state string, created_at timestamp, updated_at timestamp, "
                                         "pr_url string, error string")
    scored = models.issue_close_classifier(issues, reg_param=0.01).collect()
    test = [r for r in scored if r["split"] == "test"]
    assert len(scored) == 600 and 60 <= len(test) <= 180
    accuracy = sum(r["predicted_closed"] == r["label"] for r in test) / len(test)
    assert accuracy > 0.95
    assert scored[0]["holdout_accuracy"] == accuracy and scored[0]["holdout_auc"] > 0.95 and scored[0]["holdout_base_rate"] < 0.65
    assert all(0.0 <= r["probability_closed"] <= 1.0 for r in scored)


def test_close_classifier_scores_every_issue(spark, small_dir):
    issues = I.parse_issues(I.ingest_issue_pages(spark.read.parquet(f"{small_dir}/issue_pages.parquet")))
    scored = models.issue_close_classifier(issues)
    assert scored.count() == I.current_issues(issues).count()
    assert scored.filter(F.col("probability_closed").isNull()).count() == 0
    assert not math.isnan(scored.agg(F.avg("probability_closed")).first()[0])

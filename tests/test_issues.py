import datetime as dt
import json

from pyspark.sql import functions as F

from logtide.operators import issues as I


def issue(n, updated, **over):
    """An issue element in the tracker's shape; every value is made up."""
    base = {"url": f"https://example.test/api/{n}", "html_url": f"https://example.test/{n}",
            "title": f"t{n}", "number": n, "state": "open", "created_at": "2024-01-01T00:00:00Z",
            "updated_at": updated,
            "user": {"url": "https://example.test/api/u1", "html_url": "https://example.test/u1", "id": 1,
                     "login": "u1"}}
    base.update(over)
    return {k: v for k, v in base.items() if v is not ...}


def pages(spark, bodies, owner="acme", repo="r1", day=None):
    rows = [(i, owner, repo, "2024-01-01T00:00:00Z", 1, 100, day or dt.datetime(2024, 1, 2), b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id bigint, owner string, repository string, since string, page int, "
                                       "per_page int, fetched_at timestamp, body string")


def test_ingest_and_parse(spark):
    body = json.dumps([
        issue(7, "2024-01-02T03:04:05Z", pull_request={"url": "u", "html_url": "h"}),
        issue(8, "2024-01-02T03:04:05Z", pull_request=None),
        issue(9, "2024-01-02T03:04:05Z", user=None),
        issue(10, "2024-01-02T03:04:05Z", html_url=...),
        issue(11, "2024-01-02", extra=1),
        issue(12, "2024-01-02T03:04:05+00:00"),
        issue(13, "2024-01-02T03:04:05.123456Z", user={"url": "a", "html_url": None, "id": 2, "login": "b"}),
        issue(14, "2024-01-02T03:04:05Z", number="14"),
    ])
    p = pages(spark, [body, "[]", '{"message":"API rate limit exceeded"}', '[{"url": "x"'])
    elements = I.ingest_issue_pages(p)
    assert elements.filter(F.col("error").isNotNull()).count() == 2
    assert elements.filter(F.col("page_id") == 1).count() == 0
    parsed = {r["position"]: r for r in I.parse_issues(elements).collect()}
    assert parsed[0]["error"] is None and parsed[0]["pr_url"] == "u"
    assert parsed[1]["error"] is None and parsed[1]["pr_url"] is None
    assert all(parsed[i]["error"] for i in (2, 3, 4, 5, 6, 7))
    reasons = {r["reason"]: r["records"] for r in I.issue_reject_summary(elements).collect()}
    assert reasons == {"ok": 2, "user": 1, "html_url": 1, "updated_at": 2, "user.html_url": 1, "number": 1,
                       "bad_page": 2}


def test_pagination_refuses_bad_sizes(spark):
    import pytest
    body = json.dumps([issue(n, f"2024-01-02T03:04:{n:02d}Z") for n in range(1, 58)])
    kept = I.issues_since(I.parse_issues(I.ingest_issue_pages(pages(spark, [body]))),
                          spark.createDataFrame([], "owner string, repository string, start timestamp"),
                          since="2024-01-01T00:00:00Z")
    got = {r["number"]: r["page"] for r in I.paginate_issues(kept, 10).collect()}
    assert got[1] == 1 and got[10] == 1 and got[11] == 2 and got[57] == 6
    for bad in (0, 101):
        with pytest.raises(ValueError):
            I.paginate_issues(kept, bad)


def test_one_pass_load_equals_daily_runs(spark, odd_dir):
    all_pages = spark.read.parquet(f"{odd_dir}/issue_pages.parquet")
    starts = I.source_starts(spark.read.parquet(f"{odd_dir}/issue_sources.parquet"),
                             spark.read.parquet(f"{odd_dir}/issue_offsets.parquet"))
    one_pass = {tuple(r) for r in I.incremental_issue_load(all_pages, starts).collect()}
    days = sorted(r[0] for r in all_pages.select(I.fetch_day(all_pages)).distinct().collect())
    current, cursors = None, starts
    for day in days:
        todays = all_pages.filter(I.fetch_day(all_pages) == F.lit(day))
        current, cursors = I.load_increment(todays, cursors, current)
        current, cursors = current.checkpoint(), cursors.checkpoint()
    daily = {tuple(r) for r in current.select(*I.ISSUE, "updated_at", "state").collect()}
    assert one_pass == daily


def test_daily_loads_are_stored(spark, odd_dir, tmp_path):
    all_pages = spark.read.parquet(f"{odd_dir}/issue_pages.parquet")
    starts = I.source_starts(spark.read.parquet(f"{odd_dir}/issue_sources.parquet"),
                             spark.read.parquet(f"{odd_dir}/issue_offsets.parquet"))
    final = {tuple(r) for r in I.store_daily_loads(all_pages, starts, str(tmp_path)).collect()}
    assert final == {tuple(r) for r in I.incremental_issue_load(all_pages, starts).collect()}
    # The state after any day is what loading only the pages up to it gives.
    days = sorted(r[0] for r in spark.read.parquet(f"{tmp_path}/issues").select("day").distinct().collect())
    middle = days[len(days) // 2]
    early = I.incremental_issue_load(all_pages.filter(I.fetch_day(all_pages) <= F.lit(middle)), starts)
    then = spark.read.parquet(f"{tmp_path}/issues").filter(F.col("day") <= F.lit(middle)).groupBy(*I.ISSUE) \
        .agg(F.max_by(F.struct("updated_at", "state"), F.struct("updated_at", "page_id", "position")).alias("c"))
    assert {tuple(r) for r in then.select(*I.ISSUE, "c.*").collect()} == {tuple(r) for r in early.collect()}
    cursors = spark.read.parquet(f"{tmp_path}/cursors").groupBy(*I.PAIR).agg(F.max("updated_at").alias("at"))
    newest = spark.createDataFrame(list(final), "owner string, repository string, number int, updated_at timestamp, state string") \
        .groupBy(*I.PAIR).agg(F.max("updated_at").alias("at"))
    assert {tuple(r) for r in cursors.collect()} == {tuple(r) for r in newest.collect()}


def test_refused_repositories(spark):
    # Made-up settings: a repository is refused when none of its sources has an allowed batch size.
    sources = spark.createDataFrame([("a", "all-bad", 0), ("a", "all-bad", 101), ("a", "one-good", 0), ("a", "one-good", 1), ("a", "none-set", None)],
                                    "owner string, repository string, batch_size int")
    assert [tuple(r) for r in I.refused_repositories(sources).collect()] == [("a", "all-bad")]


def test_rejected_issues_are_kept_aside(spark, odd_dir, tmp_path):
    elements = I.ingest_issue_pages(spark.read.parquet(f"{odd_dir}/issue_pages.parquet"))
    counts = {r["reason"]: r["records"] for r in I.issue_reject_summary(elements, str(tmp_path)).collect()}
    aside = {r["reason"]: r["count"] for r in spark.read.parquet(f"{tmp_path}/rejected").groupBy("reason").count().collect()}
    assert aside == {k: v for k, v in counts.items() if k != "ok"} and aside


def test_cursors_never_move_back(spark):
    body = json.dumps([issue(1, "2024-01-02T00:00:00Z"), issue(2, "2024-03-01T00:00:00Z")])
    issues = I.parse_issues(I.ingest_issue_pages(pages(spark, [body])))
    prev = spark.createDataFrame([("acme", "r1", dt.datetime(2024, 2, 1)), ("acme", "r2", dt.datetime(2024, 5, 1))],
                                 "owner string, repository string, updated_at timestamp")
    got = {r["repository"]: r["updated_at"] for r in I.issue_cursors(issues, prev).collect()}
    assert got == {"r1": dt.datetime(2024, 3, 1), "r2": dt.datetime(2024, 5, 1)}
    again = {r["repository"]: r["updated_at"] for r in I.issue_cursors(issues, I.issue_cursors(issues, prev)).collect()}
    assert again == got


def test_stored_daily_runs_equal_one_pass(spark, odd_dir, tmp_path):
    all_pages = spark.read.parquet(f"{odd_dir}/issue_pages.parquet")
    starts = I.source_starts(spark.read.parquet(f"{odd_dir}/issue_sources.parquet"),
                             spark.read.parquet(f"{odd_dir}/issue_offsets.parquet"))
    days = sorted(r[0] for r in all_pages.select(I.fetch_day(all_pages)).distinct().collect())[:6]
    for run, day in enumerate(days):
        todays = all_pages.filter(I.fetch_day(all_pages) == F.lit(day))
        cur_path, _ = I.run_increment(spark, todays, str(tmp_path), run, starts)
    subset = all_pages.filter(I.fetch_day(all_pages) <= F.lit(days[-1]))
    want = {tuple(r) for r in I.incremental_issue_load(subset, starts).collect()}
    got = {tuple(r) for r in spark.read.parquet(cur_path).select(*I.ISSUE, "updated_at", "state").collect()}
    assert got == want

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from logtide.functions import int64_from_be
from logtide.operators import colours as C
from logtide.sources.records import RECORD_SCHEMA
from tests.brute_force import distinct, java_trim

UTC = dt.timezone.utc


def votes(spark, rows):
    """Votes built for the test; user names are made up."""
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    data = [(None if k is None else k.encode(), None if v is None else v.encode(), "users-colours-input", 0, o,
             base + dt.timedelta(seconds=o)) for o, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, RECORD_SCHEMA)


WORKED = [("ann", "blue"), ("bo", " GREEN\t"), (" Ann ", "red"), ("bo", "yellow"), (" ", "red"),
          ("cy", "red"), ("cy", "red"), (None, "red"), ("dee", None), (" eve", "red"),
          ("fay", "ＲＥＤ"), ("gil", "bleu"), ("hal", "blue​")]


def test_worked_counts(spark):
    v = C.clean_colour_votes(votes(spark, WORKED))
    assert {r["colour"]: r["count"] for r in C.colour_counts(v).collect()} == {"blue": 0, "green": 1, "red": 3}
    after = C.colour_counts_filter_after(votes(spark, WORKED))
    assert {r["colour"]: r["count"] for r in after.collect()} == {"blue": 0, "green": 0, "red": 3}


def test_worked_changelog(spark):
    v = C.clean_colour_votes(votes(spark, WORKED[:7]))
    rows = [(r["offset"], r["step"], r["colour"], r["count"])
            for r in C.colour_count_changelog(v).orderBy("offset", "step").collect()]
    assert rows == [(0, 1, "blue", 1), (1, 1, "green", 1), (2, 0, "blue", 0), (2, 1, "red", 1),
                    (5, 1, "red", 2), (6, 0, "red", 1), (6, 1, "red", 2)]
    recs = C.colour_count_records(C.colour_count_changelog(v))
    decoded = {(r["offset"], r["step"]): r["n"] for r in recs.select("offset", "step", int64_from_be("value").alias("n")).collect()}
    assert decoded[(6, 1)] == 2 and all(len(r["value"]) == 8 for r in recs.collect())


def test_reasons(spark):
    got = {r["offset"]: r["reason"] for r in C.vote_reasons(votes(spark, WORKED)).collect()}
    assert got[3] == "colour_not_allowed" and got[4] == "blank_key" and got[7] == "null_key"
    assert got[8] == "null_value" and got[9] == "ok" and got[10] == got[11] == got[12] == "colour_not_allowed"


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    path = f"{odd_dir}/colour_votes.parquet"
    raw = distinct(pq.read_table(path).to_pylist())
    clean = []
    for r in raw:
        if r["key"] is None or r["value"] is None:
            continue
        user, colour = java_trim(r["key"].decode()).lower(), java_trim(r["value"].decode()).lower()
        if user and colour in ("green", "red", "blue"):
            clean.append((r["timestamp"], r["partition"], r["offset"], user, colour))
    clean.sort()
    return C.clean_colour_votes(spark.read.parquet(path)), clean


def test_latest_counts_and_changelog_brute_force(odd):
    df, clean = odd
    latest, counts, steps, switches = {}, defaultdict(int), {}, defaultdict(int)
    seen = set()
    for ts, p, o, user, colour in clean:
        seen.add(colour)
        if user in latest:
            prev = latest[user][4]
            counts[prev] -= 1
            steps[(p, o, 0)] = (prev, counts[prev])
            switches[(prev, colour)] += 1
        counts[colour] += 1
        steps[(p, o, 1)] = (colour, counts[colour])
        latest[user] = (ts, p, o, user, colour)
    got_latest = {r["user"]: (r["partition"], r["offset"], r["colour"]) for r in C.latest_colour_per_user(df).collect()}
    assert got_latest == {u: (v[1], v[2], v[4]) for u, v in latest.items()}
    assert {r["colour"]: r["count"] for r in C.colour_counts(df).collect()} == {c: counts[c] for c in seen}
    got_steps = {(r["partition"], r["offset"], r["step"]): (r["colour"], r["count"])
                 for r in C.colour_count_changelog(df, bucket_rows=50).collect()}
    assert got_steps == steps
    assert {(r["from_colour"], r["to_colour"]): r["switches"] for r in C.colour_switches(df).collect()} == dict(switches)


def test_share_by_day_last_day_equals_counts(odd):
    df, _ = odd
    share = C.colour_share_by_day(df)
    last = share.agg({"day": "max"}).first()[0]
    assert {r["colour"]: r["users"] for r in share.filter(share.day == last).collect()} == \
        {r["colour"]: r["count"] for r in C.colour_counts(df).collect()}


def test_latest_by_key_deletes_on_null(spark):
    rows = [("a", "1", 0), ("a", None, 1), ("b", "2", 0), ("b", "3", 2), ("c", None, 0), ("c", "", 1)]
    df = spark.createDataFrame(rows, "k string, v string, o int")
    got = {r["k"]: r["v"] for r in C.latest_by_key(df, "k", "v", ["o"]).collect()}
    assert got == {"a": None, "b": "3", "c": ""}


def test_json_lines_and_page_files(spark, tmp_path):
    from logtide.operators import issues as I
    from logtide.sources.records import ingest_json_lines, read_issue_pages
    (tmp_path / "lines").mkdir()
    # Made-up feed lines, one blank.
    (tmp_path / "lines" / "a.txt").write_text('{"text":"x"}\n \n{"text":"y"}\n')
    assert ingest_json_lines(spark, str(tmp_path / "lines")).count() == 2
    folder = tmp_path / "pages" / "owner=acme" / "repository=r1"
    folder.mkdir(parents=True)
    (folder / "p1.json").write_text('[{"number": 1}, {"number": 2}]')
    (folder / "p2.json").write_text('{"message": "rate limited"}')
    pages = read_issue_pages(spark, str(tmp_path / "pages"))
    elements = I.ingest_issue_pages(pages).collect()
    assert sorted((e["repository"], e["position"] is None) for e in elements) == \
        [("r1", False), ("r1", False), ("r1", True)]


def test_record_sink_encodings(spark):
    from logtide.functions import int64_from_be
    from logtide.sources.sinks import as_records
    df = spark.createDataFrame([("red", 5, -2)], "colour string, n bigint, m bigint")
    out = as_records(df, key="colour", value="n", value_format="int64").first()
    assert out["key"] == b"red" and out["value"] == bytes([0, 0, 0, 0, 0, 0, 0, 5])
    neg = as_records(df, key="colour", value="m", value_format="int64")
    assert neg.select(int64_from_be("value")).first()[0] == -2
    js = as_records(df.selectExpr("colour", "struct(n, m) AS v"), key="colour", value="v", value_format="json")
    assert js.first()["value"] == b'{"n":5,"m":-2}'


def test_record_sink_and_source_round_trip(spark, odd_dir, tmp_path):
    from logtide.sources.records import read_records
    from logtide.sources.sinks import write_records
    src = spark.read.parquet(f"{odd_dir}/colour_votes.parquet")
    write_records(src, str(tmp_path / "topic"))
    back = read_records(spark, str(tmp_path / "topic"))
    assert back.columns == src.columns
    assert sorted(map(repr, back.collect())) == sorted(map(repr, src.collect()))

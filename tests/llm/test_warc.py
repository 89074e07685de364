import hashlib
import os

from logtide.llm.warc import read_archives, write_archives


def test_every_page_comes_back(spark, tmp_path):
    # Made-up pages: copies, short copies, nulls, and text that looks like record borders.
    pages = [(i, f"http://e.example/{i}\n", t) for i, t in enumerate(
        [None, "", "short", "short", "x" * 100, "x" * 100, "é" * 50, "é" * 49, "\r\n\r\nWARC/1.1\r\n\r\n" * 20, "y" * 300_000])]
    pages += [(100 + i, None, f"<p>page {i % 40} " + "some words " * (i % 40)) for i in range(200)] + [(None, "u", "z" * 200)]
    frame = spark.createDataFrame([(*p, "d") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    archives = write_archives(frame, str(tmp_path), archive_bytes=100_000)
    assert {os.path.join(tmp_path, n) for n in os.listdir(tmp_path)} == {r["path"] for r in archives.collect()}
    rows = {r["id"]: r for r in read_archives(spark, archives).collect()}
    assert len(rows) == len(pages)
    first = {}
    for i, _, t in sorted(pages, key=lambda p: (p[0] is None, p[0])):
        data = (t or "").encode()
        original = first.setdefault(data, i) if len(data) >= 100 else i
        r = rows[i]
        assert (r["payload_bytes"], r["digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        if original == i:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, data)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", original, None)


def test_empty_table(spark, tmp_path):
    archives = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert archives.collect() == [] and read_archives(spark, archives).collect() == []

"""Web archives in WARC format, compressed record by record with a shared Zstandard dictionary.

Each archive file starts with a skippable frame that holds a dictionary built from its own records. Every record
follows as a frame of its own, so single records can be read. A page whose payload was archived before is written as a
``revisit`` that names the record with the payload.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import stored

#: The magic number of the skippable frame with the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
RECORD = "urn:record:"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def with_originals(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 100) -> DataFrame:
    """``id, url, payload, digest, refers_to``: the smallest id with an equal payload, null where the page is that one itself.

    Payloads are the text in UTF-8, empty for null. Those under ``least_bytes`` refer to nothing. Only digests
    that occur more than once are joined back."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    first = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest") \
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest", "first")
    return rows.join(first, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record; a revisit has no payload, but its digest and length."""
    kind, block = ("response", HTTP + payload) if refers_to is None else ("revisit", HTTP)
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{RECORD}{'' if page_id is None else page_id}>"), ("WARC-Date", date),
            ("WARC-Payload-Digest", f"sha256:{digest}"), ("X-Payload-Length", len(payload)),
            ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    if url:
        head.append(("WARC-Target-URI", "".join(url.split())))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{RECORD}{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def compressed(records: list[bytes], dictionary_bytes: int = 65536, sample_bytes: int = 4_000_000) -> bytes:
    """An archive file's content. The dictionary is built from records spread over the file, of ``sample_bytes`` in all."""
    step = max(1, sum(map(len, records)) // sample_bytes)
    try:
        content = zstandard.train_dictionary(dictionary_bytes, records[::step], k=1024, d=8).as_bytes()
    except zstandard.ZstdError:  # too few records to learn from: use their text itself
        content = b"".join(records[::step])[:dictionary_bytes].ljust(8, b"\0")
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content))
    return struct.pack("<II", DICTIONARY_FRAME, len(content)) + content + b"".join(map(compressor.compress, records))


def records_in(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, one at a time."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(file.read(size))
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True), 1 << 20)
    while plain.readline():
        lines = iter(lambda: plain.readline().decode().rstrip("\r\n"), "")
        headers = dict(line.split(": ", 1) for line in lines)
        yield headers, plain.read(int(headers["Content-Length"]))
        plain.read(4)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 100, archive_bytes: int = 32_000_000) -> DataFrame:
    """Write every page as a record and return ``path, records`` of each archive.

    A file closes at about ``archive_bytes`` before compression. Every attempt of a task writes files of its own, and only those of the
    attempt that succeeded are returned, so a lost executor leaves unlisted files but no double records. Null
    and repeated ids are written like any other."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_originals(pages, id_col, url_col, payload_col, least_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        files.create_dir(root, recursive=True)

        def close(held: list[bytes]) -> pa.RecordBatch:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(compressed(held))
            return pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([len(held)], pa.int64())], names=["path", "records"])

        held, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                held.append(record(*(c[i].as_py() for c in batch.columns), date))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield close(held)
                    held, size = [], 0
        if held:
            yield close(held)

    return stored(rows.mapInArrow(write, "path string, records long"), "archives")


def read_archives(spark: SparkSession, archives: DataFrame, id_type: str = "bigint") -> DataFrame:
    """``id, record_type, refers_to, digest, payload_bytes, payload`` of every record in the archives at ``path``.

    Digest and length are those that the record states; a revisit has no payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "record_type", "refers_to", "digest", "payload_bytes", "payload"]
        types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        pack = lambda rows: pa.record_batch(list(map(pa.array, zip(*rows, strict=True), types)), names=names)
        of = lambda headers, key: headers.get(key, "").strip("<>").removeprefix(RECORD) or None
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, at = _open(path)
                rows, size = [], 0
                with files.open_input_stream(at) as file:
                    for headers, block in records_in(file):
                        response = headers["WARC-Type"] == "response"
                        payload = block.partition(b"\r\n\r\n")[2] if response else None
                        rows.append((of(headers, "WARC-Record-ID"), headers["WARC-Type"], of(headers, "WARC-Refers-To"),
                                     headers["WARC-Payload-Digest"].removeprefix("sha256:"), int(headers["X-Payload-Length"]), payload))
                        size += len(block)
                        if size >= 8_000_000:
                            yield pack(rows)
                            rows, size = [], 0
                if rows:
                    yield pack(rows)

    found = archives.select("path").repartition(max(1, spark.sparkContext.defaultParallelism * 4)).mapInArrow(
        read, "id string, record_type string, refers_to string, digest string, payload_bytes long, payload binary")
    return found.withColumn("id", F.col("id").cast(id_type)).withColumn("refers_to", F.col("refers_to").cast(id_type))

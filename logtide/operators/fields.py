"""Which fields JSON messages really carry: paths, types, how often and since when."""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import stored
from logtide.sources.records import RECORD_ID

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
INVALID = frozenset({("$", "invalid")})
#: How many shapes a task remembers, so as not to spell them out again.
REMEMBERED = 50_000


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Only the type of a number matters here, so integers of any length become their number of characters.
_DECODER = json.JSONDecoder(parse_int=len, parse_constant=_no_constant)


def fields_of(message: bytes | None) -> frozenset[tuple[str, str]]:
    """The ``(path, type)`` pairs of a message: ``$`` is the whole value, ``.name`` a field, ``[]`` the elements of an array.

    Of fields named alike in one object the last counts. A message that is null, blank, not UTF-8, not exactly one JSON
    value, or nested too deep for Python's parser (some thousand levels) has the type ``invalid``."""
    try:
        todo = [("$", _DECODER.decode((message or b"").decode()))]
    except (ValueError, RecursionError):
        return INVALID
    found = set()
    while todo:
        path, value = todo.pop()
        found.add((path, TYPES[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", inner) for inner in value]
    return frozenset(found)


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the message, the last column, by a digest of its fields, and lists the fields when the task first sees them."""
    pair = pa.struct({"path": pa.string(), "type": pa.string()})
    known: dict[frozenset, bytes] = {}
    for batch in batches:
        digests, spelled = [], []
        for message in batch.column(batch.num_columns - 1):
            fields, listed = fields_of(message.as_py()), None
            if fields not in known:
                if len(known) >= REMEMBERED:
                    known.clear()
                # Half of a surrogate pair can't be stored as text.
                listed = sorted((path.encode(errors="replace").decode(), kind) for path, kind in fields)
                known[fields] = blake2b(repr(listed).encode(), digest_size=16).digest()
                listed = [{"path": path, "type": kind} for path, kind in dict.fromkeys(listed)]
            digests.append(known[fields])
            spelled.append(listed)
        yield pa.record_batch([*batch.columns[:-1], pa.array(digests, pa.binary()), pa.array(spelled, pa.list_(pair))],
                              names=[*batch.schema.names[:-1], "shape", "fields"])


def message_field_profile(records: DataFrame) -> DataFrame:
    """``topic, path, type, records, first_seen, last_seen``: one row for each type that a path has in a topic's messages.

    A record counts once for a path and type however often they occur in it, and redelivered copies count as one record.
    Per topic, the rows of path ``$`` add up to its records. See ``fields_of`` for paths and types.

    Messages are read once. What is shuffled is a digest of each record's fields; records with the same fields are
    counted together before the fields are spelled out."""
    columns = [*RECORD_ID, "timestamp"]
    read = records.select(*columns, F.col("value").cast("binary").alias("value"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in read.schema.fields[:-1])
    seen = stored(read.mapInArrow(_shapes, f"{kinds}, shape binary, fields array<struct<path: string, type: string>>"), "message-fields")
    counts = seen.select(*columns, "shape").distinct().groupBy("topic", "shape") \
        .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    shapes = seen.filter("fields IS NOT NULL").select("shape", "fields").distinct()
    return counts.join(shapes, "shape").select("topic", "n", "first", "last", F.inline("fields")).groupBy("topic", "path", "type") \
        .agg(F.sum("n").alias("records"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))

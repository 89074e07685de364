"""Record sinks.

A record sink receives ``key`` and ``value`` (bytes or text) plus optional
``partition``/``offset`` columns carried from the input, so that order survives
on file sinks, which have no offsets of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encode_value(col, value_format: str = "string") -> F.Column:
    """Record value bytes: ``string`` (UTF-8 text), ``json`` (compact JSON of a
    struct or value) or ``int64`` (8 big-endian bytes)."""
    from logtide.functions import int64_be
    c = F.col(col) if isinstance(col, str) else col
    if value_format == "string":
        return c.cast("string").cast("binary")
    if value_format == "json":
        return F.to_json(c).cast("binary")
    if value_format == "int64":
        return int64_be(c.cast("bigint"))
    raise ValueError(f"unknown value format {value_format!r}")


def as_records(df: DataFrame, key=None, value=None, topic: str | None = None,
               value_format: str | None = None) -> DataFrame:
    """Project to the record frame's payload: ``key, value`` as bytes, optional topic.
    With ``value_format`` the value is encoded by :func:`encode_value` first."""
    k = F.col(key) if isinstance(key, str) else (key if key is not None else F.lit(None))
    v = F.col(value) if isinstance(value, str) else (value if value is not None else F.col("value"))
    if value_format is not None:
        v = encode_value(v, value_format)
    carried = [c for c in ("partition", "offset", "timestamp") if c in df.columns]
    cols = [k.cast("binary").alias("key"), v.cast("binary").alias("value"), *carried]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    return df.select(*cols)


def write_records(df: DataFrame, sink: str | None, fmt: str = "parquet", mode: str = "append",
                  options: dict | None = None) -> None:
    """Write a batch of records to a topic (``fmt="kafka"``, ``topic=sink``) or to a
    Parquet directory (snappy). Without ``sink``, Kafka records go to the topic each row names, and with a column
    ``to_partition`` to that partition of it."""
    opts = dict(options or {})
    if fmt == "kafka":
        if sink is not None:
            opts.setdefault("topic", sink)
        columns = ["key", "value", *["headers"] * ("headers" in df.columns), *["topic"] * ("topic" not in opts)]
        if "to_partition" in df.columns:
            columns.append(F.col("to_partition").alias("partition"))
        df.select(*columns).write.format("kafka").options(**opts).save()
        return
    df.write.mode(mode).option("compression", "snappy").options(**opts).parquet(sink)


def header(name: str, value: Column) -> Column:
    """One Kafka header, its value written as text."""
    return F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))


def with_headers(records: DataFrame, batch_id: int) -> DataFrame:
    """Records with Kafka headers that stay the same when a micro-batch is published again: its id, and the record's partition and offset
    if it has any. Consumers recognise repeats by them."""
    known = {"batch": F.lit(batch_id), **{c: F.col(c) for c in ("partition", "offset") if c in records.columns}}
    return records.withColumn("headers", F.array(*[header(name, value) for name, value in known.items()]))


def publish_batch(records: DataFrame, sink: str, batch_id: int, fmt: str = "parquet", options: dict | None = None) -> None:
    """Publish the records of a micro-batch to the topic ``sink``, or to a folder of its own below the folder ``sink``.

    A repeated batch replaces its folder. In a topic its records come again, with equal headers: their own or those of :func:`with_headers`."""
    if fmt == "parquet":
        write_records(records, f"{sink.rstrip('/')}/batch_id={batch_id}", mode="overwrite", options=options)
    else:
        write_records(records if "headers" in records.columns else with_headers(records, batch_id), sink, fmt, options=options)

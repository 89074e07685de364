"""Bank transaction records: decoding, validation and re-encoding.

A transaction record is keyed by account name and carries a JSON value
``{"name", "amount", "time"}``. Only ``amount`` and ``time`` are read; the key, not
``name``, identifies the account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions import iso_millis_text, parse_z_instant
from logtide.functions.json import json_integer, json_string
from logtide.operators.common import evaluate_once, parsed_json
from logtide.sources.records import RECORD_ID, distinct_records

# Reject reasons, in the order they are tested.
NULL_KEY, BAD_JSON, BAD_AMOUNT, BAD_TIME = "null_key", "bad_json", "bad_amount", "bad_time"


def decode_transactions(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed transactions: ``topic, partition, offset, key, amount, time, error``.

    Values are parsed where they are read; redelivered copies are removed afterwards.
    A record is accepted when key and value are present, the value is a JSON
    object, ``amount`` is a JSON number or a string holding a decimal number
    (truncated toward zero) and ``time`` is a ``...Z`` instant (truncated to
    milliseconds). Rejected records keep their id and key, with ``amount`` and
    ``time`` null and ``error`` naming the first failed check.
    """
    values = parsed_json(records, F.col("value").cast("string"))
    typed = evaluate_once(values, {"_amount": json_integer(F.col("_v"), "$.amount"),
                                   "_time": parse_z_instant(json_string(F.col("_v"), "$.time")), "_is_object": F.col("is_object")})
    staged = typed.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"), "_amount", "_time", "_is_object")
    error = (F.when(F.col("key").isNull(), F.lit(NULL_KEY))
             .when(~F.col("_is_object"), F.lit(BAD_JSON))
             .when(F.col("_amount").isNull(), F.lit(BAD_AMOUNT))
             .when(F.col("_time").isNull(), F.lit(BAD_TIME)))
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    decoded = staged.select(
        "topic", "partition", "offset", "key",
        F.when(ok, F.col("_amount")).alias("amount"),
        F.when(ok, F.col("_time")).alias("time"),
        "error",
    )
    # Copies of a record decode identically, so redeliveries are removed after
    # parsing: the shuffle then carries a few narrow columns, not raw values.
    return distinct_records(decoded) if dedupe else decoded


def accepted(transactions: DataFrame) -> DataFrame:
    """Accepted rows of :func:`decode_transactions`."""
    return transactions.filter(F.col("error").isNull())


def reject_summary(transactions: DataFrame) -> DataFrame:
    """``reason, records`` with ``ok`` for accepted records: a quarantine report."""
    return (transactions.groupBy(F.coalesce("error", F.lit("ok")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("records")))


def rejected_with_reason(records: DataFrame) -> DataFrame:
    """Raw rejected records with their reason, for a quarantine table."""
    rejected = decode_transactions(records).filter(F.col("error").isNotNull()) \
        .select(*RECORD_ID, F.col("error").alias("reason"))
    return distinct_records(records.join(rejected, RECORD_ID))


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Records as the transaction feed publishes them.

    ``key`` = account name as UTF-8 bytes; ``value`` = compact JSON
    ``{"name","amount","time"}`` with ``time`` as ``yyyy-MM-ddTHH:mm:ss[.SSS]Z``.
    Input: ``key, amount, time`` plus optional ``partition, offset``.
    """
    keep = [c for c in ("partition", "offset") if c in transactions.columns]
    value = F.to_json(F.struct(F.col("key").alias("name"), F.col("amount").alias("amount"),
                               iso_millis_text("time").alias("time")))
    return transactions.select(*keep, F.col("key").cast("binary").alias("key"),
                               value.cast("binary").alias("value"))

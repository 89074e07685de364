"""Health checks of landed message logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.scans import running_aggregates
from logtide.sources.records import RECORD_ID, distinct_records

OFFSET_BUCKET = 1 << 16


def topic_offset_audit(records: DataFrame, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Per topic partition: rows, distinct records, redelivered rows, offset range,
    gaps, time range and producer-time regressions (a record older than the record
    at the next lower offset).

    The previous record of each record is found with a bucketed scan, so a log
    partition is never sorted inside one task."""
    part = ["topic", "partition"]
    landed = records.groupBy(*part).agg(F.count(F.lit(1)).alias("rows"))
    distinct = distinct_records(records.select(*RECORD_ID, "timestamp"))
    previous = running_aggregates(
        distinct, keys=part, order=["offset"], buckets=[F.floor(F.col("offset") / F.lit(offset_bucket))],
        maxes={"_prev": F.struct("offset", "timestamp")}, inclusive=False)
    per_part = previous.groupBy(*part).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count(F.when(F.col("timestamp") < F.col("_prev.timestamp"), 1)).alias("regressions"))
    return landed.join(per_part, part).select(
        *part, "rows", "records", (F.col("rows") - F.col("records")).alias("redelivered"),
        "min_offset", "max_offset", (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
        "min_timestamp", "max_timestamp", "regressions")

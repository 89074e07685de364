"""Checks across all landed record tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from logtide.operators.audit import topic_offset_audit
from logtide.operators.fields import message_field_profile
from logtide.sources.records import RECORD_SCHEMA, read_table

RECORD_TABLES = ("bank_transactions", "colour_votes", "tweet_records")
JSON_TABLES = ("bank_transactions", "tweet_records", "tweet_reposts")


def _logs(spark: SparkSession, tables_dir: str, tables: tuple[str, ...]) -> DataFrame:
    return reduce(DataFrame.unionByName, [read_table(spark, tables_dir, t).select(*RECORD_SCHEMA.fieldNames()) for t in tables])


def offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition of the landed logs: offsets, gaps, redeliveries, time regressions."""
    return topic_offset_audit(_logs(spark, tables_dir, RECORD_TABLES))


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic of JSON messages: the fields they carry, with types, how often and since when."""
    return message_field_profile(_logs(spark, tables_dir, JSON_TABLES))

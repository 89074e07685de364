"""Keyed issue records and self-describing (schema + payload) JSON.

An issue record is keyed by ``(owner, repository, number)``; its value carries the
issue fields, the author and an optional pull request, and its record time is
``updated_at``. For consumers without a schema registry both key and value are
published as ``{"schema": ..., "payload": ...}`` JSON, the envelope used by Kafka
Connect's JSON converter with schemas enabled. Timestamps travel as epoch
milliseconds under the Connect ``Timestamp`` logical type.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_LOGICAL = "org.apache.kafka.connect.data.Timestamp"
DATE_LOGICAL = "org.apache.kafka.connect.data.Date"
#: Spark types and the names that the envelope gives them. Types not listed travel as text.
PLAIN_TYPES = {"tinyint": "int8", "smallint": "int16", "int": "int32", "bigint": "int64", "float": "float", "double": "double",
               "boolean": "boolean", "string": "string", "binary": "bytes"}


def _field(field: str, type_: str, optional: bool = False) -> dict:
    return {"type": type_, "optional": optional, "field": field}


def _ts_field(field: str) -> dict:
    node = _field(field, "int64")
    node.update({"name": TIMESTAMP_LOGICAL, "version": 1})
    return node


def key_schema(name: str = "IssueKey", version: int = 1) -> dict:
    """Connect schema of the issue key struct."""
    return {"type": "struct", "optional": False, "name": name, "version": version, "fields": [
        _field("owner", "string"), _field("repository", "string"), _field("number", "int32")]}


def value_schema(name: str = "IssueValue", version: int = 2, user_name: str = "UserValue",
                 pr_name: str = "PrValue") -> dict:
    """Connect schema of the issue value struct (author required, pull request optional)."""
    user = {"type": "struct", "optional": False, "field": "user", "name": user_name, "version": 1,
            "fields": [_field("url", "string"), _field("id", "int64"), _field("login", "string")]}
    pr = {"type": "struct", "optional": True, "field": "pull_request", "name": pr_name, "version": 1,
          "fields": [_field("url", "string"), _field("html_url", "string")]}
    return {"type": "struct", "optional": False, "name": name, "version": version, "fields": [
        _field("url", "string"), _field("title", "string"), _ts_field("created_at"), _ts_field("updated_at"),
        _field("number", "int32"), _field("state", "string"), user, pr]}


def issue_records(issues: DataFrame, keep=()) -> DataFrame:
    """Accepted typed issues as records: ``key`` and ``value`` structs and
    ``timestamp`` = ``updated_at`` (plus the ``keep`` columns)."""
    pr = F.when(F.col("pr_url").isNotNull(),
                F.struct(F.col("pr_url").alias("url"), F.col("pr_html_url").alias("html_url")))
    return issues.select(
        F.struct("owner", "repository", "number").alias("key"),
        F.struct("url", "title", "created_at", "updated_at", "number", "state",
                 F.struct(F.col("user_url").alias("url"), F.col("user_id").alias("id"),
                          F.col("user_login").alias("login")).alias("user"),
                 pr.alias("pull_request")).alias("value"),
        F.col("updated_at").alias("timestamp"), *keep)


def _envelope(schema: dict, payload) -> F.Column:
    return F.concat(F.lit('{"schema":' + json.dumps(schema, separators=(",", ":")) + ',"payload":'),
                    payload, F.lit("}"))


def export_enveloped(records: DataFrame, key_name: str = "IssueKey", value_name: str = "IssueValue",
                     keep=()) -> DataFrame:
    """``key``, ``value`` as enveloped JSON text plus ``timestamp``; null fields are
    written as JSON nulls and times as epoch milliseconds."""
    v = F.col("value")
    payload_value = F.struct(
        v["url"].alias("url"), v["title"].alias("title"),
        F.unix_millis(v["created_at"]).alias("created_at"), F.unix_millis(v["updated_at"]).alias("updated_at"),
        v["number"].alias("number"), v["state"].alias("state"), v["user"].alias("user"),
        v["pull_request"].alias("pull_request"))
    opts = {"ignoreNullFields": "false"}
    return records.select(
        _envelope(key_schema(key_name), F.to_json(F.col("key"), opts)).alias("key"),
        _envelope(value_schema(value_name), F.to_json(payload_value, opts)).alias("value"),
        "timestamp", *keep)


def _typed(col: F.Column, type_: T.DataType) -> tuple[dict, F.Column]:
    """How a column is described in a schema, and its value as written in a payload."""
    if isinstance(type_, T.StructType):
        parts = {f.name: _typed(col[f.name], f.dataType) for f in type_}
        fields = [{**parts[f.name][0], "optional": f.nullable, "field": f.name} for f in type_]
        return {"type": "struct", "fields": fields}, F.when(col.isNotNull(), F.struct(*[c.alias(n) for n, (_, c) in parts.items()]))
    if isinstance(type_, T.ArrayType):
        items = {**_typed(F.lit(None).cast(type_.elementType), type_.elementType)[0], "optional": type_.containsNull}
        return {"type": "array", "items": items}, F.transform(col, lambda x: _typed(x, type_.elementType)[1])
    if isinstance(type_, T.TimestampType):
        return {"type": "int64", "name": TIMESTAMP_LOGICAL, "version": 1}, F.unix_millis(col)
    if isinstance(type_, T.DateType):
        return {"type": "int32", "name": DATE_LOGICAL, "version": 1}, F.unix_date(col)
    name = PLAIN_TYPES.get(type_.simpleString())
    return {"type": name or "string"}, col if name else col.cast("string")


def table_payloads(table: DataFrame, name: str, key_columns: list[str]) -> DataFrame:
    """Every row of any typed table as JSON: ``source, key_schema, key_payload, value_schema, value_payload``.

    The value holds all columns in their order, the key those in ``key_columns``. Nulls are written as nulls."""

    def described(columns: list[str]) -> tuple[F.Column, F.Column]:
        parts = {c: _typed(F.col(f"`{c}`"), table.schema[c].dataType) for c in columns}
        fields = [{**parts[c][0], "optional": table.schema[c].nullable, "field": c} for c in columns]
        schema = json.dumps({"type": "struct", "optional": False, "fields": fields}, separators=(",", ":"), ensure_ascii=False)
        return F.lit(schema), F.to_json(F.struct(*[v.alias(c) for c, (_, v) in parts.items()]), {"ignoreNullFields": "false"})

    key, value = described(key_columns), described(table.columns)
    return table.select(F.lit(name).alias("source"), key[0].alias("key_schema"), key[1].alias("key_payload"),
                        value[0].alias("value_schema"), value[1].alias("value_payload"))


def enveloped_table(table: DataFrame, name: str, key_columns: list[str]) -> DataFrame:
    """The table as records for a sink: ``key`` and ``value`` each hold a schema and a payload; the topic is ``name``."""

    def joined(part: str) -> F.Column:
        text = F.concat(F.lit('{"schema":'), f"{part}_schema", F.lit(',"payload":'), f"{part}_payload", F.lit("}"))
        return text.cast("binary").alias(part)

    return table_payloads(table, name, key_columns).select(joined("key"), joined("value"), F.col("source").alias("topic"))

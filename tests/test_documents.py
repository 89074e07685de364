"""Search, repair and self-describing export of stored tables."""

import datetime as dt
import json
import math
import re
from logtide.operators.envelope import enveloped_table, table_payloads
from logtide.sources.records import read_table


def test_any_typed_table_is_exported_with_its_schema(spark):
    at = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(1, 'a "b"\n/\\ é', at, dt.date(2025, 3, 1), [("x", None)], True), (2, None, None, None, None, None)]
    table = spark.createDataFrame(rows, "id int, `a.b` string, at timestamp, day date, parts array<struct<k string, v bigint>>, ok boolean")
    first, second = table_payloads(table, "things", ["id"]).orderBy("key_payload").collect()
    assert first["key_payload"] == '{"id":1}'
    assert first["value_payload"] == ('{"id":1,"a.b":"a \\"b\\"\\n/\\\\ é","at":1740830400000,"day":20148,'
                                      '"parts":[{"k":"x","v":null}],"ok":true}')
    assert set(json.loads(second["value_payload"]).values()) == {2, None}
    fields = json.loads(first["value_schema"])["fields"]
    assert [(f["field"], f["type"]) for f in fields] == [
        ("id", "int32"), ("a.b", "string"), ("at", "int64"), ("day", "int32"), ("parts", "array"), ("ok", "boolean")]
    record = enveloped_table(table, "things", ["id"]).filter("key LIKE '%:1}}'").first()
    assert json.loads(record["value"])["payload"]["a.b"] == rows[0][1] and record["topic"] == "things"

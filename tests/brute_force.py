"""Plain-Python statements of what the jobs compute, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

Z_FORM = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.(\d{1,9}))?Z$")
DECIMAL = re.compile(r"^-?\d+(\.\d+)?$")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
JAVA_TRIM = "".join(chr(c) for c in range(0x21))


def parse_instant(text):
    if not isinstance(text, str):
        return None
    m = Z_FORM.match(text)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    ms = int((m.group(2) or "").ljust(3, "0")[:3])
    return base + dt.timedelta(milliseconds=ms)


def json_int(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return int(value)
    if isinstance(value, str) and DECIMAL.match(value):
        try:
            return int(Decimal(value))
        except InvalidOperation:
            return None
    return None


def decode(key, value):
    """(key_text, amount, time) or None when rejected."""
    if key is None or value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(obj, dict):
        return None
    amount = json_int(obj.get("amount"))
    if amount is None:
        return None
    when = parse_instant(obj.get("time"))
    if when is None:
        return None
    return key.decode("utf-8"), amount, when


def distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def java_trim(text):
    return text.strip(JAVA_TRIM)

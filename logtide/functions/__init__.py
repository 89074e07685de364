"""Column expressions shared by the operators; all run inside the JVM."""

from logtide.functions.text import ws_trim, normalized, utf8_text
from logtide.functions.json import (
    json_is_object,
    json_has_field,
    json_decimal_text,
    is_decimal_text,
)
from logtide.functions.times import (
    parse_z_instant,
    is_z_instant_text,
    iso_millis_text,
    EPOCH,
)
from logtide.functions.binary import int64_be, int64_from_be

__all__ = [
    "ws_trim", "normalized", "utf8_text",
    "json_is_object", "json_has_field", "json_decimal_text", "is_decimal_text",
    "parse_z_instant", "is_z_instant_text", "iso_millis_text", "EPOCH",
    "int64_be", "int64_from_be",
]

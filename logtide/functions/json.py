"""JSON typing helpers for schema-on-read of raw record values.

A value is parsed once into Spark's VARIANT type, which keeps the JSON type of every field: a number and a string
holding that number are told apart, and malformed text never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Spark's JSON parsers stop after the first value. A text is one whole value when, put into
# an array, it is followed at once by this mark.
END_MARK = "~end~"


def json_in_array(text) -> Column:
    """The text as the first element of a JSON array that ends with ``END_MARK``."""
    return F.concat(F.lit("["), _c(text), F.lit(f',"{END_MARK}"]'))


def json_whole(text) -> Column:
    """The text itself when it is exactly one JSON value, else null."""
    parts = F.from_json(json_in_array(text), "array<string>")
    return F.when((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == END_MARK), _c(text))


def json_is_object(text) -> Column:
    """True when the text is one JSON object and nothing more, false otherwise (never null)."""
    return F.coalesce(F.json_object_keys(_c(text)).isNotNull() & json_whole(text).isNotNull(), F.lit(False))


def json_has_field(text, name: str) -> Column:
    """True when the text is a JSON object with a top-level field ``name``."""
    return F.coalesce(F.array_contains(F.json_object_keys(_c(text)), F.lit(name)), F.lit(False))


def json_type(v: Column, path: str) -> Column:
    """The SQL type of a field, null when it is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_integer(v: Column, path: str) -> Column:
    """A JSON number truncated toward zero, or a string holding a decimal number; null for anything else.

    Numbers written with an exponent or over 38 digits are read as doubles, strings exactly."""
    t = json_type(v, path)
    s = F.try_variant_get(v, path, "string")
    return F.when(t.isin(*NUMERIC_TYPES, "STRING") | t.startswith("DECIMAL"), json_decimal_text(s))


def is_decimal_text(text) -> Column:
    """True when the text is a decimal number (optional sign, fraction, exponent)."""
    return F.coalesce(_c(text).rlike(DECIMAL_PATTERN), F.lit(False))


def json_decimal_text(text) -> Column:
    """The decimal-number text truncated toward zero, as BIGINT.

    Null when the text is not a decimal number or does not fit in BIGINT.
    """
    t = _c(text)
    plain = F.regexp_extract(t, r"^(-?[0-9]+)(\.[0-9]+)?\z", 1)
    return F.when(plain != "", plain.try_cast("bigint")).when(is_decimal_text(t), _shifted(t).try_cast("bigint"))


def _shifted(text: Column) -> Column:
    """The integer part of a decimal text with an exponent, which moves the point along the digits."""
    part = lambda i: F.regexp_extract(text, DECIMAL_PATTERN, i)
    digits = F.concat(part(2), part(3))
    point = F.length(part(2)) + F.coalesce(part(4).try_cast("double"), F.lit(0.0))
    longest = F.length(digits) + 20  # more zeros than fit in a BIGINT
    return F.concat(part(1), F.when(point <= 0, "0").otherwise(F.rpad(digits, F.least(point, longest).cast("int"), F.lit("0"))))

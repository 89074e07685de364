"""Instants written as ISO-8601 text.

Accepted form: ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction of 1 to 9 digits
and a literal ``Z``. The calendar part is checked strictly (no 30 February, no hour
24), and the fraction is truncated to milliseconds, the precision balances and
published records keep.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"
EPOCH = "1970-01-01T00:00:00Z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_z_instant_text(text) -> Column:
    """True when the text has the ``YYYY-MM-DDTHH:MM:SS[.f]Z`` shape (calendar not checked)."""
    return F.coalesce(_c(text).rlike(Z_INSTANT_PATTERN), F.lit(False))


def parse_z_instant(text) -> Column:
    """TIMESTAMP truncated to milliseconds, or null when the text is not a valid instant."""
    t = _c(text)
    # Parsed with an explicit UTC offset, so the session time zone plays no part.
    seconds = F.try_to_timestamp(F.concat(F.substring(t, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    frac = F.regexp_extract(t, r"\.([0-9]{1,9})Z$", 1)
    millis = F.substring(F.concat(frac, F.lit("000")), 1, 3).cast("bigint")
    return F.when(is_z_instant_text(t),
                  F.timestamp_micros(F.unix_micros(seconds) + millis * F.lit(1000)))


def iso_millis_text(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, with ``.SSS`` left out when it is zero.

    Built from the epoch offset (date plus time of day), so the text is UTC
    whatever the session time zone."""
    t = _c(ts)
    micros = F.unix_micros(t)
    day = F.floor(micros / F.lit(86_400_000_000))
    in_day = micros - day * F.lit(86_400_000_000)
    secs = F.floor(in_day / F.lit(1_000_000))
    ms = F.floor((in_day - secs * F.lit(1_000_000)) / F.lit(1000))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    whole = F.concat(F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"), F.lit("T"),
                     two(F.floor(secs / 3600)), F.lit(":"), two(F.floor(secs / 60) % 60), F.lit(":"), two(secs % 60))
    return F.when(t.isNull(), F.lit(None).cast("string")).when(
        ms == 0, F.concat(whole, F.lit("Z"))).otherwise(
        F.concat(whole, F.lit("."), F.lpad(ms.cast("string"), 3, "0"), F.lit("Z")))

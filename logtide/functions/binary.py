"""Fixed-width integer encodings used by record values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def int64_be(col) -> Column:
    """BIGINT as exactly 8 big-endian two's-complement bytes."""
    c = F.col(col) if isinstance(col, str) else col
    # hex() of a negative BIGINT already yields 16 hex digits (two's complement).
    return F.unhex(F.lpad(F.hex(c), 16, "0"))


def int64_from_be(col) -> Column:
    """Inverse of :func:`int64_be`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.hex(c), 16, -10).cast("bigint")

"""Text expressions.

Java's ``String.trim`` removes every leading and trailing character whose code
point is at most U+0020 (space, tab, CR, LF and the other C0 controls), but keeps
no-break and zero-width spaces. Spark's ``trim`` only removes spaces, so the
character set is spelled out for ``btrim``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points U+0000 through U+0020: the characters removed by Java's String.trim.
C0_AND_SPACE = "".join(chr(c) for c in range(0x21))


def utf8_text(col) -> Column:
    """Binary record field decoded as UTF-8 text (null stays null)."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def ws_trim(col) -> Column:
    """Remove leading and trailing U+0000..U+0020 characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(C0_AND_SPACE))


def normalized(col) -> Column:
    """Trimmed and lower-cased text (Unicode lower case, no locale rules)."""
    return F.lower(ws_trim(col))

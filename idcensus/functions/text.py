"""Text cleaning and strict parsing as column expressions.

Identity parts arrive as free text. Records are trimmed of every control or
space character up to U+0020 (the way a JVM ``String.trim`` does), and numbers
are parsed only when they are plain signed ASCII integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# A signed ASCII integer filling the whole value (``\z`` is the absolute end).
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"

# First character an ASCII digit, no line terminator after it except one final
# line terminator. This is how the JVM reads ``^[0-9].*$``: ``.`` stops at
# \n, \r, U+0085, U+2028 and U+2029, and ``$`` also matches before a final one.
DIGIT_PREFIX_PATTERN = "^[0-9].*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Stringify a value and strip characters U+0000..U+0020 from both ends."""
    return F.btrim(_col(c).cast("string"), F.lit(TRIM_CHARS))


def is_signed_int(c: Column | str) -> Column:
    """True when the text is a signed ASCII integer (``-3``, ``+5``, ``07``)."""
    return _col(c).rlike(SIGNED_INT_PATTERN)


def parse_integer(c: Column | str, dtype: str = "int") -> Column:
    """Parse a signed ASCII integer; null for anything else or out of range.

    ``3.0``, ``X``, ``1e1`` and full-width digits are not integers here.
    """
    c = _col(c)
    return F.when(is_signed_int(c), c.try_cast(dtype))


def has_digit_prefix(c: Column | str) -> Column:
    """The certification filter: value starts with an ASCII digit.

    Null, empty, space-led, letter-led and full-width-digit-led values fail, as
    do values with a line break before their end.
    """
    return F.coalesce(_col(c).rlike(DIGIT_PREFIX_PATTERN), F.lit(False))

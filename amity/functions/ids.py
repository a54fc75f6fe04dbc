"""Column expressions for parsing ids and small values out of raw text.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around ids in friend-list lines: spaces and carriage returns.
FRIEND_ID_PAD = " \r"
# Characters stripped around ids in profile lines and lookup requests: spaces only.
SPACE_PAD = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove every leading and trailing character found in ``chars``."""
    return F.trim(_col(c), F.lit(chars))


def is_int64_text(c: Column | str) -> Column:
    """True when the text is a run of decimal digits whose value fits a signed 64-bit integer.

    Leading zeros are allowed. Null text gives false, never null.
    """
    c = _col(c)
    return F.coalesce(c.rlike(r"^[0-9]+\z") & c.try_cast("bigint").isNotNull(), F.lit(False))


def parse_int64(c: Column | str, pad: str = SPACE_PAD) -> Column:
    """Parse an id after stripping ``pad`` characters; null unless the text is a valid id."""
    s = strip_chars(c, pad)
    return F.when(is_int64_text(s), s.try_cast("bigint"))


def parse_int32(c: Column | str, pad: str = SPACE_PAD) -> Column:
    """Parse a run of digits fitting a signed 32-bit integer; null otherwise."""
    s = strip_chars(c, pad)
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("int"))


def is_blank(c: Column | str) -> Column:
    """True for text made only of spaces and carriage returns (the empty text included)."""
    return _col(c).rlike("^[ \r]*\\z")

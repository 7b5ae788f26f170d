"""Text expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every character Python's ``str.isspace`` accepts: Unicode White_Space plus U+001C..U+001F.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing whitespace of every kind (tabs, no-break, ideographic spaces).

    Spark's plain ``trim`` removes only the ASCII space, so the full character set is passed.
    Inner whitespace, case and other characters are kept; null stays null.
    """
    text = F.col(col) if isinstance(col, str) else col
    # Most texts begin and end with a visible ASCII character; they skip the search through the set.
    plain = F.substring(text, 1, 1).between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(plain, text).otherwise(F.trim(text, F.lit(WHITESPACE)))


def whitespace_class() -> str:
    """A regular-expression character class matching the same characters as ``WHITESPACE``."""
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"


def text_digest(cols: list[str]) -> Column:
    """16 bytes that stand for the values of several text columns together, for grouping without carrying them.

    Each value goes in with its length, and a null differs from every text, so only equal values
    give equal input.  The bytes are the first half of its SHA-256.
    """
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in cols]
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)

"""Text expressions: Unicode whitespace trimming and blank tests.

Python's ``str.strip`` and ``str.isspace`` treat 29 code points as whitespace, while Spark's
``trim`` removes only U+0020. The set is derived here from the same rule so that trimming in
Spark matches the worksheet semantics exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point Python's str.isspace accepts (tab, newline, U+00A0, U+3000, ...).
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# The same set as a Java regular-expression character class.
WS_CLASS = "[" + "".join(f"\\u{ord(c):04x}" for c in UNICODE_WHITESPACE) + "]"


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; inner whitespace stays."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def rtrim_ws(col: Column) -> Column:
    """Strip trailing Unicode whitespace only."""
    return F.regexp_replace(col, WS_CLASS + "+$", "")


def is_blank_text(col: Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return F.coalesce(trim_ws(col) == F.lit(""), F.lit(True))


def blank_to_null(col: Column) -> Column:
    """Trim text and read an empty result as null."""
    t = trim_ws(col)
    return F.when(t != F.lit(""), t)


def sql_text_literal(col: Column) -> Column:
    """``N'...'`` with each single quote doubled."""
    return F.concat(F.lit("N'"), F.replace(col, F.lit("'"), F.lit("''")), F.lit("'"))


def is_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(col.rlike(r"^[0-9]+\z"), F.lit(False))

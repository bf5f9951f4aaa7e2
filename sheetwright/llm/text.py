"""Column expressions over document texts, all evaluated by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def full_text(text: Column | str) -> Column:
    """The text, a null as an empty one."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(text, GAP), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words, from the number of gaps."""
    return let(F.split(text, GAP), lambda w: F.size(w) - (F.get(w, F.lit(0)) == "").cast("int")
               - ((F.size(w) > 1) & (F.element_at(w, -1) == "")).cast("int")).cast("long")

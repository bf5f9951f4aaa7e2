"""Keep-first deduplication.

``dropDuplicates`` does not promise which row of a set survives. Here every set keeps its
earliest row: a grouped ``min`` over the order key, which Spark computes as a map-side partial
aggregate followed by a final one, so a value repeated in a third of all rows shrinks to one
row per task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the row with the smallest ``order``, with its key values.

    Nulls compare equal to each other, as in grouping. The result holds ``keys`` and ``order``.
    """
    if len(order) == 1:
        # A single order column keeps a fixed-width buffer, so Spark can hash-aggregate.
        return df.groupBy(*keys).agg(F.min(order[0]).alias(order[0]))
    first = F.min(F.struct(*order)).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order])

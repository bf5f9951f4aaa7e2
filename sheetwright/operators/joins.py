"""Joining many rows to a per-key lookup table without a hot key landing in one task.

A lookup table with one row per key (a workbook's header binding, a work item's settings) is
written once to the checkpoint folder and broadcast only after counting it: at most
``limit_rows`` rows. Beyond that, the big side is
split into order-preserving buckets of its rows and the lookup rows are copied once per bucket
of their key, so the join key ``(key, bucket)`` holds a bounded number of big-side rows however
skewed ``key`` is. Neither path shuffles the big side on ``key`` alone, so later aggregations
shuffle on their own, wider keys and combine map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.session import materialize

DEFAULT_BROADCAST_ROWS = 500_000


def bind_lookup(big: DataFrame, lookup: DataFrame, key: str | list[str], bucket: Column,
                limit_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner-join ``big`` to ``lookup`` on ``key`` (one or more columns).

    ``bucket`` is a long computed from ``big`` rows that splits a key's rows into bounded
    groups, such as ``row_no div 65536``. The lookup may hold several rows per key; each is
    copied to every bucket between its key's lowest and highest.
    """
    keys = [key] if isinstance(key, str) else list(key)
    lookup = materialize(lookup)
    if lookup.count() <= limit_rows:
        return big.join(F.broadcast(lookup), keys)
    ranges = big.select(*keys, bucket.cast("long").alias("_bucket")).groupBy(*keys).agg(
        F.min("_bucket").alias("_low"), F.max("_bucket").alias("_top")
    )
    spread = lookup.join(ranges, keys).withColumn(
        "_bucket", F.explode(F.sequence(F.col("_low"), F.col("_top")))
    ).drop("_low", "_top")
    return big.withColumn("_bucket", bucket.cast("long")).join(spread, [*keys, "_bucket"]).drop("_bucket")


def drop_listed(big: DataFrame, listed: DataFrame, key: str, limit_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose ``key`` is not in ``listed``, left in their tasks if ``listed`` is counted small."""
    listed = materialize(listed)
    return big.join(F.broadcast(listed) if listed.count() <= limit_rows else listed, key, "left_anti")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame read as fewer partitions than the cluster has task slots.

    A small input file is one task, which would leave per-row work on one core. Large inputs
    already have many partitions and pass through unchanged, with no extra shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df

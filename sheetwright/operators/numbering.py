"""Dense numbering and batching that stay distributed.

``row_number()`` over a window ordered across a whole table, or over one very large group,
sends every row to one task. Instead, rows are placed in order-preserving buckets (for example
``(workbook_id, row_no div 65536)``). The bucket counts form a small summary table; a running
sum over that summary gives each bucket its offset, and a window partitioned by bucket numbers
the rows inside it. No task ever holds more than one bucket of rows, however skewed the groups.
Numbering across the whole table needs a running sum over the whole summary: it is one
window when the summary is counted small, and otherwise the summary is range-partitioned and
each range adds the totals of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwright.contract import check_batch_size
from sheetwright.session import materialize

DEFAULT_BUCKET_ROWS = 1 << 16
# Largest bucket summary whose running sum is taken by one task.
SINGLE_TASK_SUMMARY_ROWS = 1_000_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def dense_number(
    df: DataFrame,
    order: Sequence[str | Column],
    group: Sequence[str] = (),
    buckets: Sequence[Column] | None = None,
    weight: Column | None = None,
    out: str = "row_id",
    start: int = 1,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    summary_rows: int = SINGLE_TASK_SUMMARY_ROWS,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``group`` in ``order``.

    ``order`` must be unique within a group. ``buckets`` are coarse, order-preserving keys:
    sorting by them first must never contradict ``order``. By default they are the order columns
    with the last one divided by ``bucket_rows``, which suits an integer last key such as a row
    number. With ``weight``, ``out`` is ``start`` plus the sum of the weights of earlier rows,
    i.e. the first position of a run of ``weight`` items that starts at this row.
    """
    order_cols = _cols(order)
    if buckets is None:
        buckets = [*order_cols[:-1], F.floor(order_cols[-1] / F.lit(bucket_rows))]
    names = [f"_bucket{i}" for i in range(len(buckets))]
    w = weight if weight is not None else F.lit(1)
    keyed = df.withColumns({n: b for n, b in zip(names, buckets)}).withColumn("_weight", w.cast("long"))

    summary = keyed.groupBy(*group, *names).agg(F.sum("_weight").alias("_bucket_weight"))
    if group:
        before = Window.partitionBy(*group).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
        offsets = summary.select(
            *group, *names, F.coalesce(F.sum("_bucket_weight").over(before), F.lit(0)).alias("_offset")
        )
    else:
        offsets = global_offsets(summary, names, summary_rows)

    inside = Window.partitionBy(*group, *names).orderBy(*order_cols)
    earlier = F.coalesce(F.sum("_weight").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = keyed.join(offsets, [*group, *names]).withColumn(
        out, (F.col("_offset") + earlier + F.lit(start)).cast("long")
    )
    return numbered.drop(*names, "_weight", "_offset")


def global_offsets(summary: DataFrame, names: list[str], summary_rows: int = SINGLE_TASK_SUMMARY_ROWS) -> DataFrame:
    """Exclusive running sum of ``_bucket_weight`` over the whole summary in ``names`` order.

    A summary of at most ``summary_rows`` rows (counted) is summed by one window. A larger one
    is range-partitioned on ``names`` and written once, which fixes each bucket's range; each
    range is summed on its own, and the per-range totals, one row per range, are summed and
    broadcast back.
    """
    summary = materialize(summary)
    n = summary.count()
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    if n <= summary_rows:
        return summary.select(*names, F.coalesce(F.sum("_bucket_weight").over(before), F.lit(0)).alias("_offset"))
    ranges = -(-n // summary_rows) * 4
    ranged = materialize(
        summary.repartitionByRange(ranges, *names).withColumn("_range", F.spark_partition_id())
    )
    inside = Window.partitionBy("_range").orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_bucket_weight").over(inside), F.lit(0)))
    totals = ranged.groupBy("_range").agg(F.sum("_bucket_weight").alias("_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    return local.join(F.broadcast(starts), "_range").select(
        *names, (F.col("_start") + F.col("_local")).alias("_offset")
    )


def assign_batches(numbered: DataFrame, size: int, row_id: str = "row_id", out: str = "batch_id",
                   upper: int | None = None) -> DataFrame:
    """``batch_id = (row_id - 1) div size``: consecutive groups of ``size``, numbered from 0."""
    check_batch_size(size, upper)
    return numbered.withColumn(out, F.floor((F.col(row_id) - 1) / F.lit(size)).cast("long"))


def batch_count(n: Column, size: int) -> Column:
    """``ceil(n / size)`` as a long, 0 for no rows."""
    return F.when(n > 0, F.floor((n + F.lit(size - 1)) / F.lit(size))).otherwise(F.lit(0)).cast("long")

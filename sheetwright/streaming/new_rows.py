"""Streaming load of new worksheet rows into the target, restartable from a checkpoint.

The guard is the target as it stood when the stream began; it is copied first, so later loads
do not move it. Each micro-batch lands its rows and, for the workbooks it touched, works out
the keep-first survivors whose business key the guard lacks. A survivor is identified by its
workbook and its ten raw cells, so it is added once however its rows arrive; added rows are
appended with RowIds that continue after everything added before (a one-row count per
micro-batch keeps that running total), and are never rewritten. The final target is the guard
plus every added row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwright.contract import CONTRACT_COLUMNS, DATA_SHEET, DATE_COLUMNS, ROW_ID
from sheetwright.operators.numbering import dense_number
from sheetwright.plans import target as tq
from sheetwright.plans import worksheets as wsq
from sheetwright.session import materialize
from sheetwright.sources.tables import load
from sheetwright.streaming.epochs import (
    committed_attempts,
    key_bucket,
    read_epochs,
    read_landed,
    run_to_end,
    stream_root,
    table_stream,
    write_epoch,
)


ADDED_SCHEMA = T.StructType(
    [T.StructField(ROW_ID, T.LongType())]
    + [
        T.StructField(c, T.TimestampNTZType() if c in DATE_COLUMNS else T.StringType())
        for c in CONTRACT_COLUMNS
    ]
    + [T.StructField("workbook_id", T.LongType()), T.StructField("_identity", T.StringType())]
)


COUNT_SCHEMA = T.StructType([T.StructField("n", T.LongType())])


def _survivor_identity() -> F.Column:
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*CONTRACT_COLUMNS), exact), 256)


def stream_new_rows(spark: SparkSession, sheet_rows: DataFrame, target: DataFrame, root: str) -> DataFrame:
    """Run the stream of ``sheet_rows`` to its end under ``root``; return the final target."""
    guard_root, landing, added_root = f"{root}/guard", f"{root}/landing", f"{root}/added"
    counts_root, checkpoint = f"{root}/counts", f"{root}/checkpoint"
    write_epoch(target.select(*tq.TARGET_COLUMNS), guard_root, 0)
    guard = spark.read.parquet(f"{guard_root}/epoch=0/{committed_attempts(spark, guard_root, 0)[0]}")
    base = tq.largest_row_id(guard)
    schema = sheet_rows.schema

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.filter(F.col("sheet_name") == F.lit(DATA_SHEET))
        write_epoch(rows.withColumn("_key_bucket", key_bucket("workbook_id")), landing, epoch, "_key_bucket")
        touched = rows.select("workbook_id").distinct()
        landed = read_landed(spark, landing, schema, "workbook_id", "row_no", touched, epoch)
        kept = wsq.survivors(wsq.contract_rows(landed)).withColumn("_identity", _survivor_identity())
        clean = wsq.cleansed(kept, carry=["_identity"])
        keys = tq.target_keys(guard)
        fresh = clean.join(keys, tq.key_match(clean, keys), "left_anti")
        before = read_epochs(spark, added_root, ADDED_SCHEMA, upto=epoch - 1)
        fresh = fresh.join(before.select("workbook_id", "_identity"), ["workbook_id", "_identity"], "left_anti")
        offset = base + (read_epochs(spark, counts_root, COUNT_SCHEMA, upto=epoch - 1).agg(F.sum("n")).first()[0] or 0)
        numbered = materialize(dense_number(fresh, order=["workbook_id", "row_no"], out="_k"))
        out = numbered.select(
            (F.col("_k") + F.lit(offset)).cast("long").alias(ROW_ID), *CONTRACT_COLUMNS, "workbook_id", "_identity"
        )
        write_epoch(out, added_root, epoch)
        write_epoch(spark.createDataFrame([(numbered.count(),)], COUNT_SCHEMA), counts_root, epoch)

    run_to_end(sheet_rows, handle, checkpoint)
    added = read_epochs(spark, added_root, ADDED_SCHEMA)
    return guard.unionByName(added.select(*tq.TARGET_COLUMNS))


def stream_new_rows_into_target(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The target after streaming new worksheet rows into it, keys already there skipped.

    Started again with the same ``root``, the stream goes on where it stopped; by default it is a new
    folder.
    """
    root = root or stream_root(spark, "new-rows")
    stream = table_stream(spark, data_dir, "sheet_rows")
    return stream_new_rows(spark, stream, load(spark, data_dir, "hts_additional"), root)

"""Streaming INSERT batches of arriving worksheet rows, restartable from a checkpoint.

Rows of a workbook may arrive over many micro-batches, in any order, the header after the data.
A batch's statement is final only once every row of its workbook has arrived, since a late row
with a smaller row number shifts every later tuple. So each micro-batch lands its rows, then
recomputes the statements of only the workbooks it touched, from all rows landed for them so
far, and writes them as that epoch's version. The result keeps each workbook's latest version:
after the whole input has been processed it equals the batch job's output, each
``(workbook_id, batch_id)`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwright.contract import DATA_SHEET, DEFAULT_BATCH_SIZE, DEFAULT_TABLE, MAX_VALUES_ROWS, check_batch_size
from sheetwright.plans.worksheets import accepted_rows, workbook_batches
from sheetwright.sources.tables import load
from sheetwright.streaming.epochs import (
    key_bucket,
    latest_statements,
    read_epochs,
    read_landed,
    run_to_end,
    stream_root,
    table_stream,
    write_epoch,
)

STATEMENT_SCHEMA = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("statement", T.StringType()),
    ]
)

MARK_SCHEMA = T.StructType([T.StructField("workbook_id", T.LongType())])


def stream_workbook_batches(spark: SparkSession, sheet_rows: DataFrame, workbooks: DataFrame, root: str,
                            size: int = DEFAULT_BATCH_SIZE, table: str = DEFAULT_TABLE) -> DataFrame:
    """Run the stream of ``sheet_rows`` to its end under ``root``; return the latest statements.

    Calling it again with the same ``root`` resumes from the checkpoint.
    """
    check_batch_size(size, MAX_VALUES_ROWS)
    landing, output, touched_root = f"{root}/landing", f"{root}/batches", f"{root}/touched"
    checkpoint = f"{root}/checkpoint"
    schema = sheet_rows.schema

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.filter(F.col("sheet_name") == F.lit(DATA_SHEET))
        write_epoch(rows.withColumn("_key_bucket", key_bucket("workbook_id")), landing, epoch, "_key_bucket")
        touched = rows.select("workbook_id").distinct()
        write_epoch(touched, touched_root, epoch)
        landed = read_landed(spark, landing, schema, "workbook_id", "row_no", touched, epoch)
        write_epoch(workbook_batches(accepted_rows(workbooks, landed), size, table), output, epoch)

    run_to_end(sheet_rows, handle, checkpoint)
    touched = read_epochs(spark, touched_root, MARK_SCHEMA)
    return latest_statements(read_epochs(spark, output, STATEMENT_SCHEMA), touched, "workbook_id")


def stream_workbook_insert_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-workbook INSERT batches of sheet rows read as a stream.

    Started again with the same ``root``, the stream goes on where it stopped; by default it is a new
    folder.
    """
    root = root or stream_root(spark, "workbook-batches")
    stream = table_stream(spark, data_dir, "sheet_rows")
    return stream_workbook_batches(spark, stream, load(spark, data_dir, "workbooks"), root)

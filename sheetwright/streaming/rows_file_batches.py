"""Streaming INSERT batches of rows-file lines, restartable from a checkpoint.

Lines of one file may arrive over many micro-batches and in any order. Each micro-batch lands
its lines and recomputes the statements of only the files it touched, from all their lines
landed so far; the result keeps each file's latest version, which equals the batch job's
output once the whole input has been processed. Files rejected for split tuples give nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sheetwright.contract import DEFAULT_BATCH_SIZE, DEFAULT_TABLE, MAX_VALUES_ROWS, check_batch_size
from sheetwright.plans.rows_files import rows_file_batches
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
        T.StructField("file_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("statement", T.StringType()),
    ]
)
MARK_SCHEMA = T.StructType([T.StructField("file_id", T.LongType())])


def stream_rows_file_batches(spark: SparkSession, lines: DataFrame, root: str,
                             size: int = DEFAULT_BATCH_SIZE, table: str = DEFAULT_TABLE) -> DataFrame:
    """Run the stream of rows-file ``lines`` to its end under ``root``; return the statements."""
    check_batch_size(size, MAX_VALUES_ROWS)
    landing, output, touched_root = f"{root}/landing", f"{root}/batches", f"{root}/touched"
    checkpoint = f"{root}/checkpoint"
    schema = lines.schema

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.withColumn("_key_bucket", key_bucket("file_id")), landing, epoch, "_key_bucket")
        touched = batch.select("file_id").distinct()
        write_epoch(touched, touched_root, epoch)
        landed = read_landed(spark, landing, schema, "file_id", "line_no", touched, epoch)
        write_epoch(rows_file_batches(landed, size, table), output, epoch)

    run_to_end(lines, handle, checkpoint)
    # A file's latest touch decides: a file rejected after earlier versions has none left.
    touched = read_epochs(spark, touched_root, MARK_SCHEMA)
    return latest_statements(read_epochs(spark, output, STATEMENT_SCHEMA), touched, "file_id")


def stream_rows_file_insert_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """INSERT batches of rows-file lines read as a stream.

    Started again with the same ``root``, the stream goes on where it stopped; by default it is a new
    folder.
    """
    root = root or stream_root(spark, "rows-file-batches")
    return stream_rows_file_batches(spark, table_stream(spark, data_dir, "rows_files"), root)

"""Received workbook files: decoded once into a table, and loaded into the target.

Files that are broken or do not meet the column contract never stop a job; they are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.contract import DATA_SHEET
from sheetwright.plans import jobs
from sheetwright.plans import target as tq
from sheetwright.session import new_folder, write_and_reread
from sheetwright.sources import worksheets as ws
from sheetwright.sources.tables import load
from sheetwright.sources.xlsx import decode_files


def ingest_files(files: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Decode the files ``(file_id, path, content)`` and write their rows as a new table at ``path``.

    Returns the worksheet rows, ``(file_id, sheet_name, row_no, cells)``, and the unreadable files,
    ``(file_id, path, problem)``; both read the written table.
    """
    decoded = decode_files(files)
    decoded.write.mode("errorifexists").parquet(path)
    written = files.sparkSession.read.schema(decoded.schema).parquet(path)
    return (written.filter("problem is null").select("file_id", "sheet_name", "row_no", "cells"),
            written.filter("problem is not null").select("file_id", "path", "problem"))


def ingest_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of the received ``.xlsx`` files as rows of typed cells."""
    return ingest_files(load(spark, data_dir, "workbook_files"), new_folder(spark, "workbooks"))[0]


def files_without_rows(files: DataFrame, unreadable: DataFrame, sheet_rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """``(file_id, path, reason)`` of the files that bring no data rows."""
    headers = ws.header_bindings(sheet_rows).select(F.col("workbook_id").alias("file_id"), "missing", "repeated")
    reason = (F.when(F.col("problem").isNotNull(), F.col("problem"))
              .when(F.col("missing").isNull(), F.lit(f"no header in a sheet named {DATA_SHEET}"))
              .when(F.size("missing") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")))
              .when(F.size("repeated") > 0, F.concat(F.lit("repeated columns: "), F.array_join("repeated", ", ")))
              .otherwise(F.lit("no data rows")))
    with_rows = loaded.select(F.col("workbook_id").alias("file_id")).distinct()
    return files.select("file_id", "path").join(with_rows, "file_id", "left_anti").join(
        unreadable.select("file_id", "problem"), "file_id", "left").join(headers, "file_id", "left").select("file_id", "path", reason.alias("reason"))


def load_files(files: DataFrame, target_root: str, report_root: str, initial: DataFrame | None = None) -> DataFrame:
    """Load the files ``(file_id, path, content)``, one after another by id, into the target.

    Returns ``(file_id, row_no, outcome, RowId)`` of every data row, see
    :func:`sheetwright.plans.target.judged_rows`. The new folder ``report_root`` gets the tables
    ``decoded``, ``quarantined`` (with reasons) and ``without_rows``, and a snapshot of the target if it
    changes. A second run on the same files loads nothing.
    """
    spark = files.sparkSession
    decoded, unreadable = ingest_files(files, f"{report_root}/decoded")
    sheet_rows = decoded.withColumnRenamed("file_id", "workbook_id")
    current = jobs.current_target(spark, target_root, initial)
    rows = write_and_reread(tq.judged_rows(ws.read_workbooks(sheet_rows), current))
    jobs.write_table(rows.filter("outcome = 'quarantined'").drop("outcome", tq.ROW_ID), f"{report_root}/quarantined")
    jobs.write_table(files_without_rows(files, unreadable, sheet_rows, rows), f"{report_root}/without_rows")
    added = rows.filter("outcome = 'loaded'").select(*tq.TARGET_COLUMNS)
    if not added.isEmpty():
        jobs.snapshot(current, report_root)
        jobs.publish(current.unionByName(added), target_root)
    return rows.select(F.col("workbook_id").alias("file_id"), "row_no", "outcome", tq.ROW_ID)


def load_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the received workbook files into a copy of the target; what became of every row."""
    root = new_folder(spark, "load")
    return load_files(load(spark, data_dir, "workbook_files"), f"{root}/target", f"{root}/report", load(spark, data_dir, "hts_additional"))

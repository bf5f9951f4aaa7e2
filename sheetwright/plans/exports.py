"""Export jobs: each computes a result, writes it to a new folder and reports what it did.

These are the entry points a scheduled job calls. Every writer refuses an existing folder, so an
export never mixes with files of another run; the returned DataFrames are the reports (rejected
inputs, counts per workbook or file) for the job's log or a monitoring table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.contract import DEFAULT_BATCH_SIZE, DEFAULT_TABLE
from sheetwright.operators.numbering import dense_number
from sheetwright.plans import fragments as fq
from sheetwright.plans import jobs
from sheetwright.plans import rows_files as rq
from sheetwright.plans import target as tq
from sheetwright.plans import worksheets as wq
from sheetwright.plans.deployment import work_item_deployment_scripts
from sheetwright.session import new_folder, write_and_reread
from sheetwright.sources.named_files import read_files
from sheetwright.sources.tables import load


def export_workbook_batches(spark: SparkSession, data_dir: str, out_root: str, size: int = DEFAULT_BATCH_SIZE,
                            table: str = DEFAULT_TABLE) -> dict[str, DataFrame]:
    """Write each workbook's INSERT batches as ``out_root/workbook_id=<w>/batch_<b>.sql``."""
    statements = wq.workbook_insert_batches(spark, data_dir, size, table)
    jobs.write_statements(statements, out_root, ["workbook_id"])
    return {
        "rejected": jobs.rejected_workbooks(load(spark, data_dir, "workbooks"), load(spark, data_dir, "sheet_rows")),
        "summary": wq.workbook_run_summary(spark, data_dir, size),
    }


def export_work_item_batches(spark: SparkSession, data_dir: str, out_root: str,
                             size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Write each work item's INSERT batches as ``out_root/work_item_id=<i>/batch_<b>.sql``."""
    statements = wq.work_item_insert_batches(spark, data_dir, size)
    jobs.write_statements(statements, out_root, ["work_item_id"])
    return statements.groupBy("work_item_id").agg(F.count("*").alias("batches"), F.sum("n_rows").alias("rows"))


def export_values_scripts(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, DataFrame]:
    """Write one numbered VALUES script per workbook, ``out_root/workbook_<w>.sql``."""
    jobs.write_scripts(wq.workbook_values_scripts(spark, data_dir), out_root,
                       F.concat(F.lit("workbook_"), F.col("workbook_id").cast("string"), F.lit(".sql")))
    return {
        "rejected": jobs.rejected_workbooks(load(spark, data_dir, "workbooks"), load(spark, data_dir, "sheet_rows")),
        "summary": wq.workbook_run_summary(spark, data_dir),
    }


def export_combined_script(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Write one VALUES script for all workbooks, ``out_root/workbooks.sql``; return the rejected workbooks."""
    jobs.write_scripts(wq.combined_values_script(spark, data_dir), out_root, F.lit("workbooks.sql"))
    return jobs.rejected_workbooks(load(spark, data_dir, "workbooks"), load(spark, data_dir, "sheet_rows"))


def export_rows_file_batches(spark: SparkSession, rows_files: DataFrame, out_root: str,
                             size: int = DEFAULT_BATCH_SIZE) -> dict[str, DataFrame]:
    """Write each rows file's INSERT batches as ``out_root/file_id=<f>/batch_<b>.sql``."""
    jobs.write_statements(rq.rows_file_batches(rows_files, size), out_root, ["file_id"])
    lines = rq.classified_lines(rows_files)
    return {"rejected": rq.split_files(lines), "summary": rq.run_summary(rows_files, size)}


def file_paths(rows_files: DataFrame) -> DataFrame:
    """``(file_id, _path)`` of every rows file; one without a path is named by its id."""
    named = rows_files.groupBy("file_id").agg(F.min("path").alias("_path"))
    return named.withColumn("_path", F.coalesce("_path", F.concat(F.lit("file_"), F.col("file_id").cast("string"))))


def named_scripts(rows_files: DataFrame, fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pieces of every indexed rows file and merged folder, and the outputs that share a path.

    Pieces are ``(kind, path, at, text)``. Where two inputs would be written to one path, neither has
    pieces; both are in the second table, ``(kind, input, path)``.
    """
    indexed = rq.indexed_lines(rows_files).join(file_paths(rows_files), "file_id").select(
        F.lit("indexed").alias("kind"), F.col("file_id").cast("string").alias("input"),
        F.concat("_path", F.lit("_indexed")).alias("path"), F.col("row_id").alias("at"), F.col("line").alias("text"))
    merged = fq.ordered_files(fragments).select(
        F.lit("merged").alias("kind"), F.col("folder").alias("input"), F.concat("folder", F.lit("_merged")).alias("path"),
        F.col("ordinal").cast("long").alias("at"), F.col("content").alias("text"))
    pieces = write_and_reread(indexed.unionByName(merged))
    outputs = pieces.select("kind", "input", "path").distinct()
    shared = outputs.groupBy("path").count().filter("count > 1").select("path")
    return (pieces.join(shared, "path", "left_anti").select("kind", "path", "at", "text"),
            outputs.join(shared, "path", "left_semi").select("kind", "input", "path"))


def export_named_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every indexed rows file and merged batch folder as one file named after its input.

    Files go to a new folder below the checkpoint folder; the result lists them as read back.
    """
    pieces, _ = named_scripts(load(spark, data_dir, "rows_files"), load(spark, data_dir, "fragments"))
    root = new_folder(spark, "scripts")
    written = jobs.write_scripts(pieces, root, F.col("path"), "at", "text")
    kinds = pieces.select("kind", "path").distinct()
    return read_files(written.join(kinds, "path").select("kind", "path"), root)


def export_indexed_rows_files(spark: SparkSession, rows_files: DataFrame, out_root: str) -> DataFrame:
    """Write each rows file's renumbered tuples, one per line, as ``out_root/<path>_indexed``.

    Returns the files rejected for split tuples.
    """
    lines = rq.indexed_lines(rows_files).join(file_paths(rows_files), "file_id")
    jobs.write_scripts(lines, out_root, F.concat("_path", F.lit("_indexed")), "row_id")
    return rq.split_files(rq.classified_lines(rows_files))


def export_rows_file_scripts(spark: SparkSession, rows_files: DataFrame, out_root: str) -> DataFrame:
    """Write each rows file as a complete numbered VALUES script, ``out_root/file_<f>.sql``."""
    jobs.write_scripts(rq.values_script_lines(rows_files), out_root,
                       F.concat(F.lit("file_"), F.col("file_id").cast("string"), F.lit(".sql")))
    return rq.split_files(rq.classified_lines(rows_files))


def batch_files(spark: SparkSession, root: str) -> DataFrame:
    """``(workbook_id, name, content)`` of the batch files found under an export's folder."""
    files = spark.read.schema("content string, workbook_id long").text(root, wholetext=True)
    return files.select("workbook_id", F.col("_metadata.file_name").alias("name"), "content")


def export_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each workbook's INSERT batches as ``batch_<n>.sql`` and list the files found afterwards.

    Files go to a new folder below the checkpoint folder, one folder per workbook.
    """
    root = new_folder(spark, "batches")
    return batch_files(spark, jobs.write_statements(wq.workbook_insert_batches(spark, data_dir), root, ["workbook_id"]))


def merge_exported_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each workbook's batches, merge the files in batch order, and return the scripts' lines."""
    files = export_file_names(spark, data_dir).withColumn(
        "batch_id", F.regexp_extract("name", "^batch_([0-9]+)[.]sql$", 1).cast("long"))
    folder = F.concat(F.lit("workbook_id="), F.col("workbook_id").cast("string"), F.lit("_merged"))
    jobs.write_scripts(files, new_folder(spark, "merged"), folder, "batch_id", "content")
    cut = files.select("workbook_id", "batch_id", F.split("content", "\n").alias("_lines"))
    placed = dense_number(cut, order=["batch_id"], group=["workbook_id"], weight=F.size("_lines"), out="_first")
    return placed.select("workbook_id", "_first", F.posexplode("_lines").alias("_at", "line")).select(
        "workbook_id", (F.col("_first") + F.col("_at")).cast("long").alias("line_no"), "line")


def export_deployment_scripts(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Write each work item's deployment script as ``out_root/work_item_<i>.sql``; return the paths."""
    name = F.concat(F.lit("work_item_"), F.col("work_item_id").cast("string"), F.lit(".sql"))
    return jobs.write_scripts(work_item_deployment_scripts(spark, data_dir), out_root, name, "statement_no", "statement")


def merge_folders(spark: SparkSession, fragments: DataFrame, out_root: str) -> DataFrame:
    """Write each folder's kept files, merged in natural order; return files found per folder."""
    return jobs.write_merged_folders(fq.ordered_files(fragments), out_root)


def write_cleansed_rows(spark: SparkSession, data_dir: str, path: str) -> str:
    """Write the typed, cleansed worksheet rows as a table."""
    return jobs.write_table(wq.cleanse_contract_rows(spark, data_dir), path)


def quarantine_load_rows(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    """Write rows that break the load rules with their reasons; return the rows fit to load."""
    rows = tq.cleansed_survivors(load(spark, data_dir, "sheet_rows"))
    failures = tq.load_rule_failures(rows).select("workbook_id", "row_no", "reasons")
    return jobs.quarantine(rows, failures, quarantine_path)


def export_target_batches(spark: SparkSession, target: DataFrame, out_root: str,
                          size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Write a typed table (the target or a snapshot) as INSERT batches, RowId included."""
    statements = tq.target_batches(target, size)
    jobs.write_statements(statements, out_root, [])
    return statements.select("batch_id", "n_rows")

"""Deployment scripts: a work item's batches wrapped in a backup, a transaction and a staged insert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.contract import CONTRACT_COLUMNS, DEFAULT_TABLE, KEY_COLUMNS, bracket, column_list
from sheetwright.plans.worksheets import work_item_insert_batches
from sheetwright.session import write_and_reread


def deployment_statements(batches: DataFrame) -> DataFrame:
    """``(work_item_id, statement_no, statement)``: the script around each item's INSERT batches.

    Rows are staged in a temporary table first, and only those whose business key the target lacks
    are inserted, so a script can be run again.
    """
    columns = column_list(CONTRACT_COLUMNS)
    same_key = " AND ".join(f"t.{bracket(c)} = s.{bracket(c)}" for c in KEY_COLUMNS)
    backup = F.concat(F.lit("[dbo].[hts_additional_backup_"), F.col("work_item_id").cast("string"), F.lit("]"))
    before = [
        F.lit("BEGIN TRY BEGIN TRANSACTION;"),
        F.concat(F.lit("IF OBJECT_ID(N'"), backup, F.lit("') IS NULL SELECT * INTO "), backup, F.lit(f" FROM {DEFAULT_TABLE};")),
        F.lit(f"SELECT TOP 0 {columns} INTO #load FROM {DEFAULT_TABLE};"),
    ]
    after = [
        F.lit(f"INSERT INTO {DEFAULT_TABLE} ({columns}) SELECT {columns} FROM #load AS s WHERE NOT EXISTS "
              f"(SELECT 1 FROM {DEFAULT_TABLE} AS t WITH (NOLOCK) WHERE {same_key});"),
        F.lit("DROP TABLE #load;"),
        F.lit("COMMIT; END TRY BEGIN CATCH ROLLBACK; THROW; END CATCH;"),
    ]
    head = f"INSERT INTO {DEFAULT_TABLE}"
    staged = batches.select(
        "work_item_id", (F.col("batch_id") + len(before) + 1).cast("long").alias("statement_no"),
        F.concat(F.lit("INSERT INTO #load"), F.substring("statement", len(head) + 1, 2**31 - 1)).alias("statement"))
    frame = [F.struct(F.lit(i).cast("long").alias("statement_no"), s.alias("statement")) for i, s in enumerate(before, 1)]
    frame += [F.struct((F.col("_n") + len(before) + i).cast("long").alias("statement_no"), s.alias("statement"))
              for i, s in enumerate(after, 1)]
    items = batches.groupBy("work_item_id").agg(F.count("*").alias("_n"))
    return staged.unionByName(items.select("work_item_id", F.inline(F.array(*frame))))


def work_item_deployment_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per work item, the statements that deploy its rows: backup, transaction, batches, insert."""
    return deployment_statements(write_and_reread(work_item_insert_batches(spark, data_dir)))

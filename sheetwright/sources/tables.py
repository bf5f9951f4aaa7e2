"""Parquet tables of a tariff-maintenance data folder.

Each table is one Parquet file or folder named ``<table>.parquet`` under a data folder. Reads are
lazy, so Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "work_items",
    "heading_targets",
    "workbooks",
    "sheet_rows",
    "hts_additional",
    "rows_files",
    "fragments",
    "workbook_files",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))

"""Helpers that build worksheet cells and decoded sheet rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

CELL = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("num", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("flag", T.BooleanType()),
    ]
)
SHEET_ROWS = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)
WORKBOOKS = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("work_item_id", T.LongType()),
        T.StructField("sheet_names", T.ArrayType(T.StringType())),
    ]
)

HEADER = ["HTSNum", "Chapter99", "CountryofOrigin", "StartEffDate", "EndEffDate", "TariffType",
          "TariffGroup", "RequiredStatusCode", "ValidationLevel", "ExportDate"]


def text(v):
    return ("text", v, None, None, None)


def num(v):
    return ("number", None, float(v), None, None)


def when(v: dt.datetime):
    return ("datetime", None, None, v, None)


def flag(v: bool):
    return ("bool", None, None, None, v)


def cell(v):
    """A cell from a plain Python value: str, int/float, datetime, bool or None."""
    if v is None:
        return None
    if isinstance(v, bool):
        return flag(v)
    if isinstance(v, (int, float)):
        return num(v)
    if isinstance(v, dt.datetime):
        return when(v)
    return text(v)


def header_row(workbook_id, names, sheet="InsertData"):
    return (workbook_id, sheet, 1, [text(n) for n in names])


def data_row(workbook_id, row_no, values, sheet="InsertData"):
    return (workbook_id, sheet, row_no, [cell(v) for v in values])


def sample(hts=850132, country="TW"):
    """The documented sample row, with a chosen HTS number and country."""
    return [hts, 99039466, country, dt.datetime(2026, 5, 1), dt.datetime(9999, 12, 31, 23, 59, 59),
            232, "Exclusion", "P", "W", None]


def sheet_rows(spark, rows):
    return spark.createDataFrame(rows, SHEET_ROWS)


def workbooks(spark, rows):
    return spark.createDataFrame(rows, WORKBOOKS)

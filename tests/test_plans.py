"""Physical-plan checks: pushdown, pruning, no Python where none is needed, no single-task exchange."""

import contextlib
import io
import os

from sheetwright.plans import target as T
from sheetwright.plans import worksheets as W
from sheetwright.sources import worksheets as ws
from sheetwright.sources.tables import load


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_plan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = plan(W.workbook_insert_batches(spark, folder))
    assert "EvalPython" not in text and "SinglePartition" not in text
    binding = plan(W.read_workbooks(spark, folder))
    assert "BroadcastHashJoin" in binding and "SortMergeJoin" not in binding
    assert "EqualTo(sheet_name,InsertData)" in binding


def test_header_scan_reads_only_kind_and_text(spark, data_root):
    sheet_rows = load(spark, os.path.join(data_root, "sf0.001"), "sheet_rows")
    text = plan(ws.header_bindings(sheet_rows))
    assert "cells:array<struct<kind:string,text:string>>" in text


def test_key_guard_reads_only_key_columns(spark, data_root):
    text = plan(T.insert_only_new_rows(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<HTSNum:string,Chapter99:string,CountryofOrigin:string,TariffType:string>" in text
    assert "EvalPython" not in text

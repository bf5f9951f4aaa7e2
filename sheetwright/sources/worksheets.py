"""Worksheet source: bind decoded sheet rows to the column contract.

Input is one row per decoded worksheet row, ``(workbook_id, sheet_name, row_no, cells)``, with
``cells`` an array of cell structs by column position. Row 1 of a data sheet is its header.

Plan shape: one aggregate over the cells' ``kind`` and ``text`` fields reduces every workbook
to one small binding row, its header and its last filled row (a partial + final aggregate, so a
workbook holding a large share of all rows never lands in one task). The data rows are then joined to that binding with
:func:`sheetwright.operators.joins.bind_lookup`: broadcast when the binding table is counted
small, else split by row-number bucket. The data rows are never shuffled on ``workbook_id``
alone, so deduplication later shuffles on the full row and a hot workbook spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.contract import CONTRACT_COLUMNS, DATA_SHEET
from sheetwright.functions.text import trim_ws
from sheetwright.operators.joins import DEFAULT_BROADCAST_ROWS, bind_lookup, spread

# Rows per bucket when a workbook's rows must be split for a join.
ROW_BUCKET = 1 << 16


def data_sheet_rows(sheet_rows: DataFrame, sheet: str = DATA_SHEET) -> DataFrame:
    """Rows of the sheet with exactly this name (case and spaces count)."""
    return sheet_rows.filter(F.col("sheet_name") == F.lit(sheet))


def header_names(kinds: Column, texts: Column) -> Column:
    """Trimmed header name per position; null for an empty or non-text header cell.

    Takes the cells' ``kind`` and ``text`` arrays, so the scan reads only those two fields.
    """
    return F.transform(texts, lambda t, i: F.when(F.get(kinds, i) == "text", trim_ws(t)))


def header_cells(sheet_rows: DataFrame, sheet: str = DATA_SHEET) -> DataFrame:
    """One row per header cell of each data sheet: position, raw text and trimmed name.

    ``is_contract`` marks names equal to a contract column (case-sensitive); ``collides``
    marks names that another position of the same header also carries.
    """
    header = data_sheet_rows(sheet_rows, sheet).filter(F.col("row_no") == 1)
    cells = header.select(
        "workbook_id",
        F.posexplode(
            F.transform(
                "cells",
                lambda c: F.struct(
                    F.when(c.getField("kind") == "text", c.getField("text")).alias("raw"),
                    F.when(c.getField("kind") == "text", trim_ws(c.getField("text"))).alias("name"),
                ),
            )
        ).alias("pos", "cell"),
        header_names(F.col("cells.kind"), F.col("cells.text")).alias("names"),
    )
    name = F.col("cell.name")
    return cells.select(
        "workbook_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("cell.raw").alias("raw"),
        name.alias("name"),
        F.coalesce(name.isin(list(CONTRACT_COLUMNS)), F.lit(False)).alias("is_contract"),
        F.coalesce(F.size(F.filter("names", lambda x: x == name)) > 1, F.lit(False)).alias("collides"),
    )


def _name_count(names: Column, name: str) -> Column:
    return F.size(F.filter(names, lambda x: x == F.lit(name)))


def bind_names(named: DataFrame, columns: tuple[str, ...] = CONTRACT_COLUMNS) -> DataFrame:
    """Positions of the contract columns in each workbook's trimmed header ``names``.

    Adds ``pos_<name>`` (1-based, 0 when absent), ``missing`` and ``repeated`` (contract names
    in contract order) and ``ok``.
    """
    counts = {c: _name_count(F.col("names"), c) for c in columns}
    missing = F.filter(F.array(*[F.when(counts[c] == 0, F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    repeated = F.filter(F.array(*[F.when(counts[c] > 1, F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    keep = [c for c in named.columns if c != "names"]
    return named.select(
        *keep,
        *[F.array_position("names", F.lit(c)).cast("int").alias(f"pos_{c}") for c in columns],
        missing.alias("missing"),
        repeated.alias("repeated"),
    ).withColumn("ok", (F.size("missing") == 0) & (F.size("repeated") == 0))


def header_bindings(sheet_rows: DataFrame, columns: tuple[str, ...] = CONTRACT_COLUMNS,
                    sheet: str = DATA_SHEET) -> DataFrame:
    """One row per workbook with a header: where each contract column sits, and what is wrong."""
    header = data_sheet_rows(sheet_rows, sheet).filter(F.col("row_no") == 1)
    named = header.select("workbook_id", header_names(F.col("cells.kind"), F.col("cells.text")).alias("names"))
    return bind_names(named, columns)


def _row_has_cell(kinds: Column) -> Column:
    """A row holds a cell when some element has a kind; an empty cell is a null element."""
    return F.exists(kinds, lambda k: k.isNotNull())


def read_workbooks(sheet_rows: DataFrame, columns: tuple[str, ...] = CONTRACT_COLUMNS,
                   sheet: str = DATA_SHEET, workbooks: DataFrame | None = None,
                   carry: tuple[str, ...] = (), require_listed: bool = False,
                   broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Data rows of every workbook whose header meets the contract, cells in contract order.

    Columns are bound by trimmed, case-sensitive header name. Blank rows after a sheet's last
    filled row are dropped; inner blank rows stay with every contract cell null. A cell past the
    end of a row's list is null. Cells keep their kind and value exactly as stored.

    With ``workbooks``, only workbooks in it are read, ``carry`` columns of it are added to each
    row, and with ``require_listed`` a workbook must also list the data sheet by name.
    """
    rows = data_sheet_rows(sheet_rows, sheet)
    # One pass over the kind and text fields gives each workbook's header and last filled row.
    names = header_names(F.col("cells.kind"), F.col("cells.text"))
    filled = (F.col("row_no") > 1) & _row_has_cell(F.col("cells.kind"))
    summary = rows.groupBy("workbook_id").agg(
        F.collect_list(F.when(F.col("row_no") == 1, names)).alias("_headers"),
        F.max(F.when(filled, F.col("row_no"))).alias("last_row"),
    )
    named = summary.filter((F.size("_headers") > 0) & F.col("last_row").isNotNull()).select(
        "workbook_id", F.get(F.col("_headers"), 0).alias("names"), "last_row"
    )
    binding = bind_names(named, columns).filter("ok").drop("missing", "repeated", "ok")
    if workbooks is not None:
        books = workbooks
        if require_listed:
            books = books.filter(F.array_contains("sheet_names", F.lit(sheet)))
        binding = binding.join(books.select("workbook_id", *carry), "workbook_id")
    data = spread(data_sheet_rows(sheet_rows, sheet).filter(F.col("row_no") > 1))
    bucket = F.floor(F.col("row_no") / F.lit(ROW_BUCKET))
    joined = bind_lookup(data, binding, "workbook_id", bucket, broadcast_rows)
    joined = joined.filter(F.col("row_no") <= F.col("last_row"))
    cells = [F.get(F.col("cells"), F.col(f"pos_{c}") - 1).alias(c) for c in columns]
    return joined.select("workbook_id", "row_no", *carry, *cells)


def contract_report(workbooks: DataFrame, sheet_rows: DataFrame,
                    columns: tuple[str, ...] = CONTRACT_COLUMNS, sheet: str = DATA_SHEET) -> DataFrame:
    """Per workbook: whether its data sheet is there and meets the contract, and why not."""
    bindings = header_bindings(sheet_rows, columns, sheet).select(
        "workbook_id", "missing", "repeated", F.lit(True).alias("_has_header")
    )
    listed = F.coalesce(F.array_contains("sheet_names", F.lit(sheet)), F.lit(False))
    joined = workbooks.select("workbook_id", listed.alias("_listed")).join(bindings, "workbook_id", "left")
    has_sheet = F.col("_listed") & F.coalesce(F.col("_has_header"), F.lit(False))
    all_missing = F.array(*[F.lit(c) for c in columns])
    empty = F.array().cast("array<string>")
    return joined.select(
        "workbook_id",
        has_sheet.alias("has_sheet"),
        F.when(has_sheet, F.col("missing")).otherwise(all_missing).alias("missing"),
        F.when(has_sheet, F.col("repeated")).otherwise(empty).alias("repeated"),
    ).withColumn("ok", F.col("has_sheet") & (F.size("missing") == 0) & (F.size("repeated") == 0))

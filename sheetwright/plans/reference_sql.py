"""Shared pieces of the reference SQL (DuckDB dialect) that state what queries return."""

from __future__ import annotations

from sheetwright.contract import CONTRACT_COLUMNS, DATA_SHEET
from sheetwright.functions.text import UNICODE_WHITESPACE

# The whitespace set as a SQL string literal and as a character class of a regular expression.
WS = "'" + UNICODE_WHITESPACE + "'"
WS_RE = "[" + UNICODE_WHITESPACE + "]"


def _positions() -> str:
    return ",\n       ".join(f"list_position(names, '{c}') AS p_{c}" for c in CONTRACT_COLUMNS)


def _exactly_once() -> str:
    return "\n   AND ".join(f"len(list_filter(names, lambda x: x = '{c}')) = 1" for c in CONTRACT_COLUMNS)


def _cells() -> str:
    return ", ".join(f"s.cells[b.p_{c}] AS {c}" for c in CONTRACT_COLUMNS)


HEADER_NAMES = f"""
SELECT workbook_id,
       list_transform(cells, lambda c: CASE WHEN c.kind = 'text' THEN trim(c.text, {WS}) END) AS names
FROM sheet_rows WHERE sheet_name = '{DATA_SHEET}' AND row_no = 1
"""

# Data rows bound to the contract: one row per data row, cells in contract order.
CONTRACT_ROWS = f"""
WITH s AS (SELECT * FROM sheet_rows WHERE sheet_name = '{DATA_SHEET}'),
h AS ({HEADER_NAMES}),
b AS (SELECT workbook_id,
       {_positions()}
      FROM h
      WHERE {_exactly_once()}),
l AS (SELECT workbook_id, max(row_no) AS last_row FROM s
      WHERE row_no > 1 AND len(list_filter(cells, lambda c: c IS NOT NULL)) > 0
      GROUP BY workbook_id)
SELECT s.workbook_id, s.row_no, {_cells()}
FROM s JOIN b USING (workbook_id) JOIN l USING (workbook_id)
WHERE s.row_no > 1 AND s.row_no <= l.last_row
"""


def unpivot(rows_sql: str, columns=CONTRACT_COLUMNS) -> str:
    """One row per data row and column: ``workbook_id, row_no, col, c``."""
    items = ", ".join(f"{{'col': '{c}', 'c': {c}}}" for c in columns)
    return f"""
SELECT workbook_id, row_no, x.col AS col, x.c AS c
FROM (SELECT workbook_id, row_no, unnest([{items}]) AS x FROM ({rows_sql}) r) u
"""


def blank_sql(cell: str) -> str:
    present = (f"({cell}.kind = 'text' AND trim({cell}.text, {WS}) <> '') OR ({cell}.kind = 'number' "
               f"AND NOT isnan({cell}.num)) OR ({cell}.kind = 'datetime' AND {cell}.ts IS NOT NULL) OR "
               f"({cell}.kind = 'bool' AND {cell}.flag IS NOT NULL)")
    return f"NOT coalesce({present}, false)"


SURVIVORS = f"""
SELECT workbook_id, min(row_no) AS row_no
FROM ({CONTRACT_ROWS}) r
GROUP BY workbook_id, {", ".join(CONTRACT_COLUMNS)}
"""

KEY_TRIMMED = ", ".join(f"nullif(trim({k}, {WS}), '') AS {k}" for k in ("HTSNum", "Chapter99", "TariffType", "CountryofOrigin"))

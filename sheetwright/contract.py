"""The column contract of a tariff worksheet and the names used around it."""

from __future__ import annotations

import re

# The ten contract columns, in the order every tuple and statement uses.
CONTRACT_COLUMNS = (
    "HTSNum",
    "Chapter99",
    "CountryofOrigin",
    "StartEffDate",
    "EndEffDate",
    "TariffType",
    "TariffGroup",
    "RequiredStatusCode",
    "ValidationLevel",
    "ExportDate",
)

# Code columns: numbers become code text, text stays as written.
CODE_COLUMNS = ("HTSNum", "Chapter99", "TariffType")

# Date columns: datetimes and date text become timestamps.
DATE_COLUMNS = ("StartEffDate", "EndEffDate", "ExportDate")

# Free-text columns of the contract.
TEXT_COLUMNS = ("CountryofOrigin", "TariffGroup", "RequiredStatusCode", "ValidationLevel")

# Business key of a target row.
KEY_COLUMNS = ("HTSNum", "Chapter99", "TariffType", "CountryofOrigin")

# Sheet that carries the rows to load, matched exactly.
DATA_SHEET = "InsertData"
# The sheet whose rows name target rows to remove.
DELETION_SHEET = "DeleteData"

# Default target table of generated SQL.
DEFAULT_TABLE = "[dbo].[hts_additional]"

# Rows per INSERT statement unless told otherwise, and the most a VALUES list may hold.
DEFAULT_BATCH_SIZE = 712
MAX_VALUES_ROWS = 1000

# Row id column of the target table.
ROW_ID = "RowId"

# Open-ended end date of a tariff row.
OPEN_END = "9999-12-31 23:59:59"

# NA tokens a spreadsheet reader treats as missing by default, matched exactly.
DEFAULT_NA_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def bracket(name: str) -> str:
    """Quote one SQL Server identifier part: ``a]b`` becomes ``[a]]b]``."""
    return "[" + name.replace("]", "]]") + "]"


def quote_table(name: str) -> str:
    """Bracket-quote each dot-separated part of a table name that is not already quoted.

    ``dbo.hts_additional`` becomes ``[dbo].[hts_additional]``; ``[dbo].[a.b]`` is kept.
    """
    parts = re.findall(r"\[(?:[^\]]|\]\])*\]|[^.]+", name)
    return ".".join(p if p.startswith("[") and p.endswith("]") else bracket(p) for p in parts)


def column_list(columns: tuple[str, ...] | list[str]) -> str:
    """Bracketed, comma-separated column names for a column list."""
    return ", ".join(bracket(c) for c in columns)


def check_batch_size(size: int, upper: int | None = MAX_VALUES_ROWS) -> int:
    """Reject batch sizes that would write nothing or exceed the VALUES limit."""
    if not isinstance(size, int) or isinstance(size, bool) or size < 1:
        raise ValueError(f"batch size must be a whole number of at least 1, got {size!r}")
    if upper is not None and size > upper:
        raise ValueError(f"batch size {size} exceeds the {upper}-row VALUES limit")
    return size

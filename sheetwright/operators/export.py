"""Table to SQL export: tuples, ``INSERT`` batches and ``SELECT ... INTO ... FROM (VALUES`` scripts.

Statements are assembled per batch with a grouped, ordered string aggregate. A batch holds at
most 1,000 tuples, so no group grows with the data. Scripts are kept as one row per line
``(group, line_no, line)`` and are never concatenated into one giant string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.contract import CONTRACT_COLUMNS, DEFAULT_TABLE, ROW_ID, column_list, quote_table
from sheetwright.functions.cells import cell_literal, value_literal


def values_tuple(literals: Sequence[Column]) -> Column:
    """``(l1, l2, ...)``: literals joined by ``, `` in parentheses. Literals are never null."""
    return F.concat(F.lit("("), F.concat_ws(", ", *literals), F.lit(")"))


def cell_tuple(columns: Sequence[str] = CONTRACT_COLUMNS, blank: str = "N''",
               date_columns: Sequence[str] | None = None) -> Column:
    """Tuple of the literals of worksheet cell columns.

    The literal of a cell does not depend on its column, so one ``transform`` over the array of
    cells renders them all; the expression appears once in the plan instead of once per column.
    With ``date_columns``, date text is read as a date only in those columns.
    """
    if date_columns is None:
        literals = F.transform(F.array(*[F.col(c) for c in columns]), lambda c: cell_literal(c, blank))
    else:
        items = F.array(*[F.struct(F.col(c).alias("c"), F.lit(c in date_columns).alias("d")) for c in columns])
        literals = F.transform(items, lambda x: cell_literal(x.getField("c"), blank, x.getField("d")))
    return F.concat(F.lit("("), F.array_join(literals, ", "), F.lit(")"))


def typed_tuple(df: DataFrame, columns: Sequence[str], leading: str | None = None) -> Column:
    """Tuple of typed columns; ``leading`` is a column written first as bare digits."""
    types = {f.name: f.dataType for f in df.schema.fields}
    literals = [value_literal(F.col(c), types[c]) for c in columns]
    if leading is not None:
        literals = [F.col(leading).cast("string"), *literals]
    return values_tuple(literals)


def numbered_tuple(row_id: Column, tuple_col: Column) -> Column:
    """Put the number first: ``(N'a', ...)`` becomes ``(k, N'a', ...)``."""
    return F.concat(F.lit("("), row_id.cast("string"), F.lit(", "), F.substring(tuple_col, 2, 1 << 30))


def insert_header(table: str, columns: Sequence[str]) -> str:
    return f"INSERT INTO {quote_table(table)} ({column_list(columns)}) VALUES"


def insert_statements(
    df: DataFrame,
    group: Sequence[str],
    tuple_col: str = "tuple",
    row_id: str = "row_id",
    batch_id: str = "batch_id",
    table: str = DEFAULT_TABLE,
    columns: Sequence[str] = CONTRACT_COLUMNS,
) -> DataFrame:
    """One ``INSERT INTO t (cols) VALUES`` statement per ``(group, batch_id)``.

    Layout: the header, a newline, the tuples in ``row_id`` order joined by a newline and a
    comma, then ``;``. Returns ``group``, ``batch_id``, ``n_rows`` and ``statement``.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(row_id).alias("k"), F.col(tuple_col).alias("t"))))
    body = F.array_join(F.transform(ordered, lambda s: s.getField("t")), "\n,")
    return df.groupBy(*group, batch_id).agg(
        F.count("*").alias("n_rows"),
        F.concat(F.lit(insert_header(table, columns) + "\n"), body, F.lit(";")).alias("statement"),
    )


def script_columns(columns: Sequence[str] = CONTRACT_COLUMNS, row_id: str = ROW_ID) -> str:
    return column_list([row_id, *columns])


def values_script(
    numbered: DataFrame,
    group: Sequence[str],
    tuple_col: str = "tuple",
    row_id: str = "row_id",
    table: str = DEFAULT_TABLE,
    columns: Sequence[str] = CONTRACT_COLUMNS,
) -> DataFrame:
    """Lines of one ``SELECT [RowId], ... INTO t FROM (VALUES ...) AS T (...);`` script per group.

    ``numbered`` holds one row per tuple with a dense ``row_id`` from 1 within its group. Line 1
    is the ``SELECT ... INTO`` header, line 2 ``FROM (VALUES``, then one numbered tuple per row,
    with a leading comma on all but the first, and last the closing alias. Groups without
    tuples give no lines.
    """
    cols = script_columns(columns)
    rid = F.col(row_id)
    tuple_line = F.concat(
        F.when(rid > 1, F.lit(",")).otherwise(F.lit("")), numbered_tuple(rid, F.col(tuple_col))
    )
    body = numbered.select(*group, (rid + 2).alias("line_no"), tuple_line.alias("line"))
    counts = numbered.groupBy(*group).agg(F.max(row_id).alias("_n"))
    frame = counts.select(
        *group,
        F.explode(
            F.array(
                F.struct(F.lit(1).cast("long").alias("line_no"), F.lit(f"SELECT {cols} INTO {quote_table(table)}").alias("line")),
                F.struct(F.lit(2).cast("long").alias("line_no"), F.lit("FROM (VALUES").alias("line")),
                F.struct((F.col("_n") + 3).cast("long").alias("line_no"), F.lit(f") AS T ({cols});").alias("line")),
            )
        ).alias("_l"),
    ).select(*group, "_l.line_no", "_l.line")
    return body.unionByName(frame)

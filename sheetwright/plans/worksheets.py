"""Worksheet jobs: decode, cleanse, deduplicate, number, batch and render workbook rows as SQL.

Every function takes ``(spark, data_dir)``, reads the folder's tables and returns a
DataFrame; some already run Spark jobs that count or write intermediates. The building blocks take DataFrames, so the same plans run on any source of
decoded sheet rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwright.contract import (
    CODE_COLUMNS,
    CONTRACT_COLUMNS,
    DATE_COLUMNS,
    DEFAULT_BATCH_SIZE,
    DEFAULT_NA_TOKENS,
    DEFAULT_TABLE,
    MAX_VALUES_ROWS,
    check_batch_size,
)
from sheetwright.functions.cells import (
    DATETIME,
    NUMBER,
    TEXT,
    cell_code,
    cell_date,
    cell_is_blank,
    cell_is_blank_na,
    cell_literal,
    cell_text,
    format_timestamp,
    pack_cells,
    unpack_cells,
)
from sheetwright.functions.text import trim_ws
from sheetwright.operators.dedupe import keep_first
from sheetwright.operators.export import cell_tuple, insert_statements, values_script
from sheetwright.operators.numbering import assign_batches, batch_count, dense_number
from sheetwright.plans import reference_sql as R
from sheetwright.session import materialize
from sheetwright.sources import worksheets as ws
from sheetwright.sources.tables import load

KEY = ("workbook_id", "row_no")
PACKED = ("_packed", "_unpacked")


# ----------------------------------------------------------------------------- building blocks


def contract_rows(sheet_rows: DataFrame) -> DataFrame:
    """Data rows of read_workbooks: ``workbook_id, row_no`` and the ten contract cells."""
    return ws.read_workbooks(sheet_rows)


def accepted_rows(workbooks: DataFrame, sheet_rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Contract rows of workbooks that list the data sheet and pass the header contract."""
    return ws.read_workbooks(sheet_rows, workbooks=workbooks, carry=carry, require_listed=True)


def per_column(rows: DataFrame, columns: Sequence[str], value: Callable[[Column], Column], name: str,
               keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """Unpivot: one row per data row and column, ``value`` computed from the cell."""
    items = [
        F.struct(F.lit(c).alias("column"), F.col(c).alias("_cell"))
        for c in columns
    ]
    long = rows.select(*KEY, F.inline(F.array(*items)))
    if keep is not None:
        long = long.filter(keep(F.col("_cell")))
    return long.select(*KEY, "column", value(F.col("_cell")).alias(name))


def cleansed(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed, cleansed contract rows: codes as text, dates as timestamps, blanks as nulls.

    All text cells go through one expression, and so do all date cells; written out per column, the
    generated code would be too long to compile.
    """
    texts = [c for c in CONTRACT_COLUMNS if c not in DATE_COLUMNS]

    def text(cell: Column, i: Column) -> Column:
        # In a code column only numbers and text count.
        code = i.isin([texts.index(c) for c in CODE_COLUMNS])
        return F.when(~code | cell.getField("kind").isin(NUMBER, TEXT), cell_text(cell))

    held = rows.select(*KEY, *carry, F.transform(F.array(*texts), text).alias("_texts"),
                       F.transform(F.array(*DATE_COLUMNS), cell_date).alias("_dates"))
    return held.select(*KEY, *[F.col("_dates" if c in DATE_COLUMNS else "_texts")[
        (DATE_COLUMNS if c in DATE_COLUMNS else texts).index(c)].alias(c) for c in CONTRACT_COLUMNS], *carry)


def with_tuple(rows: DataFrame, blank: str = "N''") -> DataFrame:
    return rows.withColumn("tuple", cell_tuple(CONTRACT_COLUMNS, blank))


def survivors(rows: DataFrame) -> DataFrame:
    """Rows that no earlier row of the same workbook repeats on the ten raw cells."""
    rows = pack_cells(rows.select(*KEY, *CONTRACT_COLUMNS), CONTRACT_COLUMNS)
    return unpack_cells(keep_first(rows, ["workbook_id", *PACKED], ["row_no"]), CONTRACT_COLUMNS)


def survivors_across(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Keep-first over several workbooks of a group, in ``(workbook_id, row_no)`` order.

    First each workbook keeps its earliest copy, then each group keeps the copy of its lowest
    workbook; both steps are hash aggregates over fixed-width values. A task holds all its
    different rows meanwhile, so their cells are packed.
    """
    rows = pack_cells(rows.select(*group, *KEY, *CONTRACT_COLUMNS), CONTRACT_COLUMNS)
    per_book = keep_first(rows, [*group, "workbook_id", *PACKED], ["row_no"])
    first = per_book.groupBy(*group, *PACKED).agg(
        F.min("workbook_id").alias("workbook_id"), F.min_by("row_no", "workbook_id").alias("row_no")
    )
    return unpack_cells(first, CONTRACT_COLUMNS)


def rendered_survivors(kept: DataFrame) -> DataFrame:
    """Deduplicated rows with their tuples, written once to the checkpoint folder.

    Numbering and framing read these rows several times; reading the written copy avoids
    repeating the deduplication shuffle, and a lost executor re-reads it instead of recomputing.
    """
    keys = [c for c in kept.columns if c not in CONTRACT_COLUMNS]
    return materialize(with_tuple(kept).select(*keys, "tuple"))


def workbook_batches(rows: DataFrame, size: int = DEFAULT_BATCH_SIZE, table: str = DEFAULT_TABLE) -> DataFrame:
    """Deduplicated rows of each workbook as INSERT statements of at most ``size`` tuples."""
    check_batch_size(size, MAX_VALUES_ROWS)
    numbered = dense_number(rendered_survivors(survivors(rows)), order=["row_no"], group=["workbook_id"])
    batched = assign_batches(numbered, size)
    return insert_statements(batched, ["workbook_id"], table=table)


# ----------------------------------------------------------------------------- queries


def _sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sheet_rows")


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """InsertData rows of every workbook, bound to the contract by header name."""
    return contract_rows(_sheet_rows(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header cells of every data sheet with trimmed names and contract/collision flags."""
    return ws.header_cells(_sheet_rows(spark, data_dir))


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: data sheet present, missing and repeated contract columns, ok."""
    return ws.contract_report(load(spark, data_dir, "workbooks"), _sheet_rows(spark, data_dir))


def nullify_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-or-present flag of every contract cell."""
    return per_column(read_workbooks(spark, data_dir), CONTRACT_COLUMNS, cell_is_blank, "is_blank")


def nullify_blanks_na_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing flag that also treats a spreadsheet reader's default NA tokens as missing."""
    return per_column(read_workbooks(spark, data_dir), CONTRACT_COLUMNS, cell_is_blank_na, "is_blank")


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text cell of the contract columns without outer Unicode whitespace."""
    return per_column(
        read_workbooks(spark, data_dir), CONTRACT_COLUMNS,
        lambda c: trim_ws(c.getField("text")), "value",
        keep=lambda c: c.getField("kind") == TEXT,
    )


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code text of the HTSNum, Chapter99 and TariffType cells."""
    return per_column(read_workbooks(spark, data_dir), CODE_COLUMNS, cell_code, "code")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamps of the date columns' datetimes and date text."""
    return per_column(read_workbooks(spark, data_dir), DATE_COLUMNS, cell_date, "ts")


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every datetime cell of the contract columns formatted to the second."""
    return per_column(
        read_workbooks(spark, data_dir), CONTRACT_COLUMNS,
        lambda c: format_timestamp(c.getField("ts")), "text",
        keep=lambda c: c.getField("kind") == DATETIME,
    )


def cleanse_contract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleansed table of all worksheet data rows, duplicates kept."""
    return cleansed(read_workbooks(spark, data_dir))


def to_sql_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """T-SQL literal of every contract cell; blanks give N''."""
    return per_column(read_workbooks(spark, data_dir), CONTRACT_COLUMNS, cell_literal, "literal")


def to_sql_literals_blank_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """T-SQL literal of every contract cell; blanks give NULL."""
    return per_column(
        read_workbooks(spark, data_dir), CONTRACT_COLUMNS, lambda c: cell_literal(c, "NULL"), "literal"
    )


def to_values_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One parenthesised tuple of ten literals per data row."""
    return with_tuple(read_workbooks(spark, data_dir)).select(*KEY, "tuple")


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that survive keep-first deduplication on the raw contract cells, per workbook."""
    return survivors(read_workbooks(spark, data_dir)).select(*KEY)


def dedupe_after_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that survive keep-first deduplication on their rendered tuple, per workbook."""
    rows = with_tuple(read_workbooks(spark, data_dir)).select(*KEY, "tuple")
    return keep_first(rows, ["workbook_id", "tuple"], ["row_no"]).select(*KEY, "tuple")


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense position 1..n of the deduplicated rows over all workbooks, in source order."""
    kept = materialize(survivors(read_workbooks(spark, data_dir)).select(*KEY))
    return dense_number(kept, order=["workbook_id", "row_no"]).select(*KEY, "row_id")


def assign_batches_query(spark: SparkSession, data_dir: str, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Per workbook, position of each deduplicated row and its batch of ``size``."""
    kept = materialize(survivors(read_workbooks(spark, data_dir)).select(*KEY))
    numbered = dense_number(kept, order=["row_no"], group=["workbook_id"])
    return assign_batches(numbered, size).select(*KEY, "row_id", "batch_id")


def _item_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "workbooks").filter(F.col("work_item_id").isNotNull())


def _item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract rows of accepted workbooks that belong to a work item, with that item."""
    return accepted_rows(_item_books(spark, data_dir), _sheet_rows(spark, data_dir), carry=("work_item_id",))


def cross_workbook_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuples found in two or more workbooks of the same work item."""
    rows = with_tuple(ws.read_workbooks(_sheet_rows(spark, data_dir), workbooks=_item_books(spark, data_dir),
                                        carry=("work_item_id",)))
    per_book = rows.groupBy("work_item_id", "tuple", "workbook_id").agg(F.count("*").alias("_n"))
    return (
        per_book.groupBy("work_item_id", "tuple")
        .agg(
            F.count("*").alias("n_workbooks"),
            F.sum("_n").alias("n_rows"),
            F.array_sort(F.collect_list("workbook_id")).alias("workbooks"),
        )
        .filter(F.col("n_workbooks") >= 2)
    )


def approx_distinct_codes_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct cleansed HTS codes per work item (1% standard error)."""
    rows = ws.read_workbooks(_sheet_rows(spark, data_dir), workbooks=_item_books(spark, data_dir),
                             carry=("work_item_id",))
    codes = rows.select("work_item_id", cell_code(F.col("HTSNum")).alias("code"))
    return codes.groupBy("work_item_id").agg(
        F.approx_count_distinct("code", rsd=0.01).cast("double").alias("approx_codes")
    )


def workbook_values_scripts(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Per workbook, one numbered SELECT ... INTO ... FROM (VALUES ...) script as lines."""
    rows = accepted_rows(load(spark, data_dir, "workbooks"), _sheet_rows(spark, data_dir))
    numbered = dense_number(rendered_survivors(survivors(rows)), order=["row_no"], group=["workbook_id"])
    return values_script(numbered, ["workbook_id"], table=table)


def combined_values_script(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """All workbooks' rows as one deduplicated, numbered VALUES script."""
    kept = survivors_across(read_workbooks(spark, data_dir), [])
    numbered = dense_number(rendered_survivors(kept), order=["workbook_id", "row_no"])
    return values_script(numbered, [], table=table)


def workbook_insert_batches(spark: SparkSession, data_dir: str, size: int = DEFAULT_BATCH_SIZE,
                            table: str = DEFAULT_TABLE) -> DataFrame:
    """Per workbook, the deduplicated rows as INSERT statements of at most ``size`` tuples."""
    rows = accepted_rows(load(spark, data_dir, "workbooks"), _sheet_rows(spark, data_dir))
    return workbook_batches(rows, size, table)


def work_item_insert_batches(spark: SparkSession, data_dir: str, size: int = DEFAULT_BATCH_SIZE,
                             table: str = DEFAULT_TABLE) -> DataFrame:
    """Per work item, its workbooks' rows deduplicated across them, as INSERT statements."""
    check_batch_size(size, MAX_VALUES_ROWS)
    kept = survivors_across(_item_rows(spark, data_dir), ["work_item_id"])
    numbered = dense_number(
        rendered_survivors(kept),
        order=["workbook_id", "row_no"],
        group=["work_item_id"],
    )
    return insert_statements(assign_batches(numbered, size), ["work_item_id"], table=table)


def workbook_run_summary(spark: SparkSession, data_dir: str, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Per workbook: contract ok, rows read, rows written after dedupe, duplicates, batches."""
    workbooks = load(spark, data_dir, "workbooks")
    sheet_rows = _sheet_rows(spark, data_dir)
    report = ws.contract_report(workbooks, sheet_rows).select("workbook_id", "ok")
    # Equal rows are counted once per workbook; their number and their sum give both counts.
    different = accepted_rows(workbooks, sheet_rows).groupBy("workbook_id", *CONTRACT_COLUMNS).agg(F.count("*").alias("_copies"))
    counts = different.groupBy("workbook_id").agg(F.sum("_copies").alias("_read"), F.count("*").alias("_written"))
    joined = report.join(counts, "workbook_id", "left")
    rows_read = F.when(F.col("ok"), F.coalesce("_read", F.lit(0))).otherwise(F.lit(0)).cast("long")
    rows_written = F.when(F.col("ok"), F.coalesce("_written", F.lit(0))).otherwise(F.lit(0)).cast("long")
    return joined.select(
        "workbook_id",
        "ok",
        rows_read.alias("rows_read"),
        rows_written.alias("rows_written"),
        (rows_read - rows_written).alias("duplicates"),
        batch_count(rows_written, size).alias("batches"),
    )


def resent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks sent more than once under the same file name, and whether their rows changed.

    Sends are grouped by work item and file name and ordered by arrival. Each workbook's
    deduplicated rows get an order-free fingerprint (their number and the sum of their tuples'
    64-bit hashes, summed as decimals so it never overflows); ``changed`` compares it with the
    previous send of the same name. The first send has ``changed`` null.
    """
    workbooks = load(spark, data_dir, "workbooks")
    kept = survivors(accepted_rows(workbooks, _sheet_rows(spark, data_dir)))
    prints = with_tuple(kept).groupBy("workbook_id").agg(
        F.count("*").alias("rows"),
        F.sum(F.xxhash64("tuple").cast("decimal(38,0)")).alias("_print"),
    )
    books = workbooks.select("workbook_id", "work_item_id", "file_name", "received_at")
    sends = books.join(prints, "workbook_id", "left").fillna(0, subset=["rows"])
    same_name = Window.partitionBy("work_item_id", "file_name")
    ordered = same_name.orderBy("received_at", "workbook_id")
    marked = (
        sends.withColumn("sends", F.count("*").over(same_name))
        .withColumn("send", F.row_number().over(ordered))
        .withColumn("_before", F.lag(F.struct("rows", "_print")).over(ordered))
    )
    changed = F.when(F.col("send") > 1, ~F.col("_before").eqNullSafe(F.struct("rows", "_print")))
    return marked.filter(F.col("sends") > 1).select(
        "work_item_id", "file_name", "workbook_id", "received_at", "send", "rows", changed.alias("changed")
    )


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements of what some of the queries above return, over the tables as views.

READ_WORKBOOKS_SQL = R.CONTRACT_ROWS

NORMALIZE_HEADERS_SQL = f"""
WITH h AS (SELECT workbook_id, cells, {R.HEADER_NAMES.split("SELECT workbook_id,", 1)[1].split("FROM", 1)[0]}
           FROM sheet_rows WHERE sheet_name = 'InsertData' AND row_no = 1),
e AS (SELECT workbook_id, names, unnest(range(1, len(cells) + 1)) AS position, cells FROM h)
SELECT workbook_id, CAST(position AS INTEGER) AS position,
       CASE WHEN cells[position].kind = 'text' THEN cells[position].text END AS raw,
       names[position] AS name,
       coalesce(names[position] IN ({", ".join(f"'{c}'" for c in CONTRACT_COLUMNS)}), false) AS is_contract,
       coalesce(len(list_filter(names, lambda x: x = names[position])) > 1, false) AS collides
FROM e
"""

CONTRACT_CHECK_SQL = f"""
WITH h AS ({R.HEADER_NAMES}),
j AS (SELECT w.workbook_id,
             coalesce(list_contains(w.sheet_names, 'InsertData'), false) AND h.workbook_id IS NOT NULL AS has_sheet,
             h.names
      FROM workbooks w LEFT JOIN h USING (workbook_id)),
m AS (SELECT workbook_id, has_sheet,
             CASE WHEN has_sheet THEN list_filter([{", ".join(f"CASE WHEN len(list_filter(names, lambda x: x = '{c}')) = 0 THEN '{c}' END" for c in CONTRACT_COLUMNS)}], lambda x: x IS NOT NULL)
                  ELSE [{", ".join(f"'{c}'" for c in CONTRACT_COLUMNS)}] END AS missing,
             CASE WHEN has_sheet THEN list_filter([{", ".join(f"CASE WHEN len(list_filter(names, lambda x: x = '{c}')) > 1 THEN '{c}' END" for c in CONTRACT_COLUMNS)}], lambda x: x IS NOT NULL)
                  ELSE []::VARCHAR[] END AS repeated
      FROM j)
SELECT workbook_id, has_sheet, missing, repeated, has_sheet AND len(missing) = 0 AND len(repeated) = 0 AS ok FROM m
"""

NULLIFY_BLANKS_SQL = f"""
SELECT workbook_id, row_no, col AS "column", {R.blank_sql("c")} AS is_blank
FROM ({R.unpivot(R.CONTRACT_ROWS)}) u
"""

NULLIFY_BLANKS_NA_TOKENS_SQL = f"""
SELECT workbook_id, row_no, col AS "column",
       {R.blank_sql("c")} OR coalesce(c.kind = 'text' AND c.text IN ({", ".join("'" + t + "'" for t in DEFAULT_NA_TOKENS)}), false) AS is_blank
FROM ({R.unpivot(R.CONTRACT_ROWS)}) u
"""

TRIM_TEXT_SQL = f"""
SELECT workbook_id, row_no, col AS "column", trim(c.text, {R.WS}) AS value
FROM ({R.unpivot(R.CONTRACT_ROWS)}) u WHERE c.kind = 'text'
"""

FORMAT_TIMESTAMPS_SQL = f"""
SELECT workbook_id, row_no, col AS "column", strftime(c.ts, '%Y-%m-%d %H:%M:%S') AS text
FROM ({R.unpivot(R.CONTRACT_ROWS)}) u WHERE c.kind = 'datetime'
"""


def _parsed(t: str) -> str:
    iso = f"([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})(?:{R.WS_RE}+([0-9]{{1,2}}):([0-9]{{1,2}}):([0-9]{{1,2}}))?"
    us = f"([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})(?:{R.WS_RE}+([0-9]{{1,2}}):([0-9]{{1,2}}))?"

    def g(p, i):
        return f"CAST(coalesce(nullif(regexp_extract({t}, '{p}', {i}), ''), '0') AS INTEGER)"

    def build(p, y, m, d, hh, mi, ss):
        sec = g(p, ss) if ss else "0"
        ok = f"{g(p, y)} >= 1 AND {g(p, hh)} <= 23 AND {g(p, mi)} <= 59 AND {sec} <= 59"
        text = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {g(p, y)}, {g(p, m)}, {g(p, d)}, {g(p, hh)}, {g(p, mi)}, {sec})"
        return f"CASE WHEN regexp_full_match({t}, '{p}') AND {ok} THEN try_cast({text} AS TIMESTAMP) END"

    return f"coalesce({build(iso, 1, 2, 3, 4, 5, 6)}, {build(us, 3, 1, 2, 4, 5, None)})"


PARSE_DATES_SQL = f"""
SELECT workbook_id, row_no, col AS "column",
       CASE WHEN c.kind = 'datetime' THEN date_trunc('second', c.ts)
            WHEN c.kind = 'text' THEN {_parsed(f"trim(c.text, {R.WS})")} END AS ts
FROM ({R.unpivot(R.CONTRACT_ROWS, ("StartEffDate", "EndEffDate", "ExportDate"))}) u
"""

DEDUPE_KEEP_FIRST_SQL = R.SURVIVORS

NUMBER_ROWS_SQL = f"""
SELECT workbook_id, row_no, row_number() OVER (ORDER BY workbook_id, row_no) AS row_id
FROM ({R.SURVIVORS}) s
"""

ASSIGN_BATCHES_SQL = f"""
SELECT workbook_id, row_no, row_id, (row_id - 1) // 712 AS batch_id
FROM (SELECT workbook_id, row_no, row_number() OVER (PARTITION BY workbook_id ORDER BY row_no) AS row_id
      FROM ({R.SURVIVORS}) s) n
"""

WORKBOOK_RUN_SUMMARY_SQL = f"""
WITH cc AS ({CONTRACT_CHECK_SQL}),
r AS (SELECT workbook_id, count(*) AS n FROM ({R.CONTRACT_ROWS}) x GROUP BY workbook_id),
s AS (SELECT workbook_id, count(*) AS n FROM ({R.SURVIVORS}) x GROUP BY workbook_id),
j AS (SELECT cc.workbook_id, cc.ok,
             CASE WHEN cc.ok THEN coalesce(r.n, 0) ELSE 0 END AS rows_read,
             CASE WHEN cc.ok THEN coalesce(s.n, 0) ELSE 0 END AS rows_written
      FROM cc LEFT JOIN r USING (workbook_id) LEFT JOIN s USING (workbook_id))
SELECT workbook_id, ok, rows_read, rows_written, rows_read - rows_written AS duplicates,
       CAST(ceil(rows_written / 712.0) AS BIGINT) AS batches
FROM j
"""

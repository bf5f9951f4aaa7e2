"""Each query against its DuckDB reference statement, on the sf0.01 tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from sheetwright.plans import fragments as G
from sheetwright.plans import target as T
from sheetwright.plans import worksheets as W
from sheetwright.sources.tables import TABLES

CASES = {
    "read_workbooks": (W.read_workbooks, W.READ_WORKBOOKS_SQL),
    "normalize_headers": (W.normalize_headers, W.NORMALIZE_HEADERS_SQL),
    "contract_check": (W.contract_check, W.CONTRACT_CHECK_SQL),
    "nullify_blanks": (W.nullify_blanks, W.NULLIFY_BLANKS_SQL),
    "nullify_blanks_na_tokens": (W.nullify_blanks_na_tokens, W.NULLIFY_BLANKS_NA_TOKENS_SQL),
    "trim_text": (W.trim_text, W.TRIM_TEXT_SQL),
    "format_timestamps": (W.format_timestamps, W.FORMAT_TIMESTAMPS_SQL),
    "parse_dates": (W.parse_dates, W.PARSE_DATES_SQL),
    "dedupe_keep_first": (W.dedupe_keep_first, W.DEDUPE_KEEP_FIRST_SQL),
    "number_rows": (W.number_rows, W.NUMBER_ROWS_SQL),
    "assign_batches": (W.assign_batches_query, W.ASSIGN_BATCHES_SQL),
    "workbook_run_summary": (W.workbook_run_summary, W.WORKBOOK_RUN_SUMMARY_SQL),
    "backup_target_snapshot": (T.backup_target_snapshot, T.BACKUP_TARGET_SNAPSHOT_SQL),
    "dotted_hts_check": (T.dotted_hts_check, T.DOTTED_HTS_CHECK_SQL),
    "duplicate_key_check": (T.duplicate_key_check, T.DUPLICATE_KEY_CHECK_SQL),
    "rows_per_heading_check": (T.rows_per_heading_check, T.ROWS_PER_HEADING_CHECK_SQL),
    "end_date_sentinel_check": (T.end_date_sentinel_check, T.END_DATE_SENTINEL_CHECK_SQL),
    "acceptance_report": (T.acceptance_report, T.ACCEPTANCE_REPORT_SQL),
    "merge_batch_folders": (G.merge_batch_folders, G.MERGE_BATCH_FOLDERS_SQL),
}


def canon(v):
    """A hashable, order-free form of a value from Spark or DuckDB."""
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    return v


@pytest.fixture(scope="module")
def con(data_root):
    folder = os.path.join(data_root, "sf0.01")
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, con, data_root, name):
    query, sql = CASES[name]
    df = query(spark, os.path.join(data_root, "sf0.01"))
    got = sorted((canon(tuple(r)) for r in df.collect()), key=repr)
    rel = con.sql(sql)
    expected = sorted((canon(r) for r in rel.fetchall()), key=repr)
    assert len(got) == len(expected)
    assert got == expected

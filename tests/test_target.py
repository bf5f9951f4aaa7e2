import datetime as dt
import os
import random

import pytest
from sheet_fixtures import HEADER, data_row, header_row, sample, sheet_rows
from sheetwright.plans import target as Q, worksheets as W

OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)
DATE_ONLY = dt.datetime(9999, 12, 31)
START = dt.datetime(2026, 5, 1)
TARGET_SCHEMA = ("RowId long, HTSNum string, Chapter99 string, CountryofOrigin string, StartEffDate timestamp_ntz, "
                 "EndEffDate timestamp_ntz, TariffType string, TariffGroup string, RequiredStatusCode string, "
                 "ValidationLevel string, ExportDate timestamp_ntz")


def target(spark, rows):
    return spark.createDataFrame(rows, TARGET_SCHEMA)


def row(rid, hts="850132", ch="99039466", country="TW", end=OPEN, ttype="232"):
    return (rid, hts, ch, country, START, end, ttype, "Exclusion", "P", "W", None)


def sheet(spark):
    rows = [header_row(1, HEADER), data_row(1, 2, sample(850132)), data_row(1, 3, sample(850133)),
            data_row(1, 4, sample(850133, country=" TW")), data_row(1, 5, sample(850132)),
            data_row(1, 6, [None, 99039466, None, None, None, 232, None, None, None, None]),
            header_row(2, HEADER), data_row(2, 2, sample(850134))]
    return sheet_rows(spark, rows)


def test_guard_trims_target_keys_and_keeps_shared_keys(spark):
    tgt = target(spark, [row(1, hts=" 850132 "), row(2, hts="", ch="99039466", country="TW", ttype="232")])
    new = Q.new_rows(sheet(spark), tgt).orderBy("workbook_id", "row_no").collect()
    assert [(r.workbook_id, r.row_no) for r in new] == [(1, 3), (1, 4), (1, 6), (2, 2)]
    assert [r.HTSNum for r in new] == ["850133", "850133", None, "850134"]


def test_null_key_equals_null_key(spark):
    tgt = target(spark, [row(1, hts="", ch="99039466", country="", ttype="232")])
    new = {(r.workbook_id, r.row_no) for r in Q.new_rows(sheet(spark), tgt).collect()}
    assert (1, 6) not in new


def test_merge_numbers_after_largest_and_rerun_adds_nothing(spark):
    tgt = target(spark, [row(10, hts="850132"), row(7, hts="999")])
    merged = Q.merged_target(sheet(spark), tgt)
    ids = sorted(r.RowId for r in merged.collect())
    assert ids == [7, 10, 11, 12, 13, 14]
    again = Q.merged_target(sheet(spark), merged)
    assert again.count() == merged.count()


def test_checks_and_acceptance(spark):
    items = spark.createDataFrame([(1, "t", "TW", "232", "Active", None, START), (2, "u", "CN", "301", "Active", None, START)],
                                  "work_item_id long, title string, country string, tariff_type string, state string, assigned_to string, opened_at timestamp_ntz")
    heads = spark.createDataFrame([(1, "99039466", 3), (1, "99030000", 0), (2, "99031111", 1), (2, "99031111", 1)],
                                  "work_item_id long, Chapter99 string, expected_rows long")
    tgt = target(spark, [row(1), row(2, hts="8501.32", country=" TW"), row(3, end=DATE_ONLY),
                         row(4, hts="850132 ", country="TW "), row(5, ch="99031111", country="CN", ttype="301", end=START)])
    counts = {(r.work_item_id, r.Chapter99): (r.actual, r.passed) for r in Q.heading_counts(items, heads, tgt).collect()}
    assert counts == {(1, "99039466"): (4, False), (1, "99030000"): (0, True), (2, "99031111"): (1, True)}
    ends = {(r.work_item_id, r.RowId): r.kind for r in Q.sentinel_rows(Q.item_rows(items, heads, tgt)).collect()}
    assert ends == {(1, 3): "date_only", (2, 5): "other"}
    dups = Q.duplicate_keys(tgt).collect()
    assert [(r.HTSNum, r.n, r.first_row_id) for r in dups] == [("850132", 3, 1)]
    dotted = {r.RowId: r.has_dot for r in Q.dotted_rows(tgt).collect()}
    assert dotted == {2: True, 4: False}
    report = {(r.work_item_id, r.check): (r.failures, r.passed) for r in Q.acceptance(items, heads, tgt).collect()}
    assert report[(1, "heading_counts")] == (1, False)
    assert report[(1, "end_date")] == (1, False)
    assert report[(1, "duplicates")] == (1, False)
    assert report[(1, "dotted_hts")] == (2, False)
    assert report[(1, "overall")] == (5, False)
    assert report[(2, "overall")] == (1, False) and report[(2, "dotted_hts")] == (0, True)


def test_table_batches(spark):
    tgt = target(spark, [row(i, hts=str(850000 + i)) for i in (5, 1, 3)])
    got = Q.target_batches(tgt, size=2).orderBy("batch_id").collect()
    assert [(r.batch_id, r.n_rows) for r in got] == [(0, 2), (1, 1)]
    lines = got[0].statement.split("\n")
    assert lines[0].startswith("INSERT INTO [dbo].[hts_additional] ([RowId], [HTSNum]")
    assert lines[1] == ("(1, N'850001', N'99039466', N'TW', CAST(N'2026-05-01 00:00:00' AS DATETIME), "
                        "CAST(N'9999-12-31 23:59:59' AS DATETIME), N'232', N'Exclusion', N'P', N'W', N'')")
    assert lines[2].startswith(",(3, N'850003'") and lines[2].endswith(");")


def test_changes_of_skipped_rows(spark):
    late = dt.datetime(2026, 5, 1, 0, 0, 0, 999)
    tgt = target(spark, [
        (1, "850132", "99039466", "TW", START, OPEN, "232", "Exclusion", "P", "W", None),
        (2, " 850132", "99039466", "TW ", late, DATE_ONLY, "232", "exclusion", " P ", "", dt.datetime(1900, 1, 1)),
        (3, "850134", "99039466", "TW", START, OPEN, "232", "Exclusion", "P", "W", None)])
    got = {(r.workbook_id, r.row_no, r.RowId): r.changed for r in Q.row_changes(Q.cleansed_survivors(sheet(spark)), tgt).collect()}
    assert got == {(1, 2, 2): ["EndEffDate", "TariffGroup", "ValidationLevel"]}


def test_tuples_in_target(spark):
    rest = "N'2026-05-01', N'9999-12-31 23:59:59'"
    tuples = [f"(N'850132', CAST(N' 99039466' AS NVARCHAR(20)), N'T''W', {rest}, 232, N'a, b', N'P', N'W', N'')",
              f"(N'850132', N'99039466', N'T''w', {rest}, N'232', N'', N'P', N'W', N'')", "(N'850132', N'99039466', N'T''W')",
              f"(NULL, N'99039466', N'TW', {rest}, N'232', f(N'x', N'y'), N'P', N'W', N'')"]
    rows = spark.createDataFrame([(1, i, t) for i, t in enumerate(tuples)], "file_id long, row_id long, tuple string")
    tgt = target(spark, [row(1, country=" T'W"), row(2, country=" T'W"), row(3, hts=" ")])
    got = {r.row_id: tuple(r)[3:] for r in Q.tuples_in_target(rows, tgt).collect()}
    assert got == {0: ("850132", "99039466", "T'W", "232"), 3: (None, "99039466", "TW", "232")}


def replay_plainly(changes, held):
    """What ``changes``, cleansed and in order, make of the target, one after another."""
    def key(r):
        return tuple((r[c] or "").strip() or None for c in Q.KEY_COLUMNS)

    first, deciding = {}, {}
    for r in held:
        first[key(r)] = min(first.get(key(r), r["RowId"]), r["RowId"])
    for r in changes:
        if None not in key(r) and not (r["inserts"] and None in (r["StartEffDate"], r["EndEffDate"])):
            deciding[key(r)] = r
    out = [r for r in held if key(r) not in deciding]
    top = max(r["RowId"] for r in held)
    for r in sorted(deciding.values(), key=lambda r: (r["workbook_id"], r["row_no"])):
        if r["inserts"]:
            top += key(r) not in first
            out.append({"RowId": first.get(key(r), top), **{c: r[c] for c in HEADER}})
    return sorted(tuple(r[c] for c in Q.TARGET_COLUMNS) for r in out)

from sheet_fixtures import HEADER, data_row, header_row, sample, sheet_rows, text, workbooks
from sheetwright.contract import CONTRACT_COLUMNS
from sheetwright.plans import worksheets as W
from sheetwright.sources import worksheets as ws


def test_headers_bind_by_trimmed_exact_name(spark):
    padded = [" HTSNum", "Chapter99 ", "CountryofOrigin", "StartEffDate\t", "EndEffDate", "TariffType",
              "TariffGroup ", "RequiredStatusCode", "ValidationLevel", "ExportDate"]
    reordered = ["Notes", *reversed(HEADER), "RowId"]
    wrong_case = ["HTSNUM", *HEADER[1:]]
    missing = HEADER[:-1]
    repeated = [*HEADER, " HTSNum"]
    rows = [
        header_row(1, padded), data_row(1, 2, sample(1)),
        header_row(2, reordered), data_row(2, 2, ["note", *reversed(sample(2)), 7]),
        header_row(3, wrong_case), data_row(3, 2, sample(3)),
        header_row(4, missing), data_row(4, 2, sample(4)),
        header_row(5, repeated), data_row(5, 2, sample(5)),
        data_row(6, 2, sample(6)),
        header_row(7, HEADER, sheet="insertdata"), data_row(7, 2, sample(7), sheet="insertdata"),
    ]
    got = ws.read_workbooks(sheet_rows(spark, rows)).orderBy("workbook_id").collect()
    assert [r.workbook_id for r in got] == [1, 2]
    assert [r.HTSNum.num for r in got] == [1.0, 2.0]
    assert got[1].CountryofOrigin.text == "TW"

    report = {r.workbook_id: r for r in ws.contract_report(
        workbooks(spark, [(i, f"f{i}", None, ["InsertData"]) for i in range(1, 8)]), sheet_rows(spark, rows)
    ).collect()}
    assert report[1].ok and report[2].ok
    assert report[3].missing == ["HTSNum"] and not report[3].ok
    assert report[4].missing == ["ExportDate"]
    assert report[5].repeated == ["HTSNum"] and report[5].missing == []
    assert not report[6].has_sheet and report[6].missing == list(CONTRACT_COLUMNS)
    assert not report[7].has_sheet


def test_header_cells_flag_collisions(spark):
    rows = [header_row(1, ["HTSNum", " HTSNum", "HTSNUM", "Notes"]),
            (1, "InsertData", 1, [*[text(n) for n in ["HTSNum", " HTSNum", "HTSNUM", "Notes"]], None])]
    got = ws.header_cells(sheet_rows(spark, rows[1:])).orderBy("position").collect()
    assert [(r.name, r.is_contract, r.collides) for r in got] == [
        ("HTSNum", True, True), ("HTSNum", True, True), ("HTSNUM", False, False), ("Notes", False, False),
        (None, False, False)]


def test_blank_rows_and_short_rows(spark):
    rows = [
        header_row(1, HEADER),
        data_row(1, 2, sample(1)),
        (1, "InsertData", 3, []),
        (1, "InsertData", 4, [None, None]),
        data_row(1, 6, [2.0, 99, "MX"]),
        (1, "InsertData", 7, []),
        (1, "InsertData", 9, [None]),
    ]
    got = ws.read_workbooks(sheet_rows(spark, rows)).orderBy("row_no").collect()
    assert [r.row_no for r in got] == [2, 3, 4, 6]
    assert got[1].HTSNum is None and got[1].ExportDate is None
    assert got[3].CountryofOrigin.text == "MX" and got[3].StartEffDate is None


def test_dedupe_keeps_first_and_is_idempotent(spark):
    a, b, c = sample(1), sample(2), sample(3)
    a_padded = sample(1, country=" TW")
    a_text_code = ["1", *sample(1)[1:]]
    rows = [header_row(1, HEADER), data_row(1, 2, a), data_row(1, 3, b), data_row(1, 4, a),
            data_row(1, 5, c), data_row(1, 6, a_padded), data_row(1, 7, a_text_code),
            header_row(2, HEADER), data_row(2, 2, a)]
    contract = ws.read_workbooks(sheet_rows(spark, rows))
    kept = W.survivors(contract)
    assert sorted((r.workbook_id, r.row_no) for r in kept.collect()) == [
        (1, 2), (1, 3), (1, 5), (1, 6), (1, 7), (2, 2)]
    again = W.survivors(kept.select("workbook_id", "row_no", *CONTRACT_COLUMNS))
    assert sorted(again.select("workbook_id", "row_no").collect()) == sorted(kept.select("workbook_id", "row_no").collect())
    tupled = W.with_tuple(contract).select("workbook_id", "row_no", "tuple")
    after = {(r.workbook_id, r.row_no) for r in W.keep_first(tupled, ["workbook_id", "tuple"], ["row_no"]).collect()}
    assert after == {(1, 2), (1, 3), (1, 5), (2, 2)}


def test_tuple_has_ten_values(spark):
    rows = [header_row(1, HEADER), data_row(1, 2, ["a,b", "x')y", "(c)", None, " ", 1.5, True, "2026-1-2", "q''", 3])]
    t = W.with_tuple(ws.read_workbooks(sheet_rows(spark, rows))).first().tuple
    assert t == ("(N'a,b', N'x'')y', N'(c)', N'', N'', N'1.5', N'True', "
                 "CAST(N'2026-01-02 00:00:00' AS DATETIME), N'q''''', N'3')")


def _workbook(n, wid=1, repeat_every=0):
    rows = [header_row(wid, HEADER)]
    for i in range(n):
        hts = i if not repeat_every or i % repeat_every else 0
        rows.append(data_row(wid, i + 2, sample(hts)))
    return rows


def test_batches_are_full_except_last(spark):
    rows = sheet_rows(spark, _workbook(25) + _workbook(3, wid=2))
    books = workbooks(spark, [(1, "a", 10, ["InsertData"]), (2, "b", 10, ["InsertData"])])
    stmts = W.workbook_batches(W.accepted_rows(books, rows), size=10).orderBy("workbook_id", "batch_id").collect()
    assert [(r.workbook_id, r.batch_id, r.n_rows) for r in stmts] == [(1, 0, 10), (1, 1, 10), (1, 2, 5), (2, 0, 3)]
    first = stmts[0].statement.split("\n")
    assert first[0].startswith("INSERT INTO [dbo].[hts_additional] ([HTSNum], [Chapter99]")
    assert first[0].endswith(") VALUES")
    assert first[1].startswith("(N'0', ") and first[2].startswith(",(N'1', ") and first[-1].endswith(");")
    assert len(first) == 11


def test_values_script_lines(spark):
    rows = sheet_rows(spark, _workbook(3, repeat_every=2))
    books = workbooks(spark, [(1, "a", 10, ["InsertData"])])
    numbered = W.dense_number(W.with_tuple(W.survivors(W.accepted_rows(books, rows))), order=["row_no"], group=["workbook_id"])
    lines = [r.line for r in W.values_script(numbered, ["workbook_id"]).orderBy("line_no").collect()]
    assert lines[0].startswith("SELECT [RowId], [HTSNum]") and lines[0].endswith(" INTO [dbo].[hts_additional]")
    assert lines[1] == "FROM (VALUES"
    assert lines[2].startswith("(1, N'0', ") and lines[3].startswith(",(2, N'1', ")
    assert lines[-1].startswith(") AS T ([RowId], [HTSNum]") and lines[-1].endswith(");")
    assert len(lines) == 5


def test_results_do_not_depend_on_partitioning(spark):
    rows = sheet_rows(spark, _workbook(40, repeat_every=3) + _workbook(17, wid=2, repeat_every=5))
    books = workbooks(spark, [(1, "a", 10, ["InsertData"]), (2, "b", 10, ["InsertData"])])
    expected = None
    for parts in (1, 7, 64):
        got = sorted(W.workbook_batches(W.accepted_rows(books, rows.repartition(parts)), size=6).collect())
        expected = expected or got
        assert got == expected


def test_salted_binding_matches_broadcast(spark):
    # One workbook holds most rows; a bucket of 4 rows forces many buckets for it.
    rows = sheet_rows(spark, _workbook(60, wid=1, repeat_every=4) + _workbook(5, wid=2) + [(2, "InsertData", 9, [])])
    import sheetwright.sources.worksheets as source

    before = source.ROW_BUCKET
    source.ROW_BUCKET = 4
    try:
        salted = source.read_workbooks(rows, broadcast_rows=0)
        plan_rows = sorted(salted.collect(), key=repr)
    finally:
        source.ROW_BUCKET = before
    assert plan_rows == sorted(source.read_workbooks(rows).collect(), key=repr)
    assert len(plan_rows) == 65


def test_resent_workbooks(spark, scratch):
    import datetime as dt
    import os

    from pyspark.sql import types as T

    # Made-up workbooks: "a.xlsx" is sent three times (the third changes a row), "b.xlsx" once.
    rows = _workbook(4, wid=1) + _workbook(4, wid=2) + _workbook(4, wid=3)[:-1] + [data_row(3, 5, sample(99))] + _workbook(2, wid=4)
    schema = T.StructType([
        T.StructField("workbook_id", T.LongType()), T.StructField("file_name", T.StringType()),
        T.StructField("work_item_id", T.LongType()), T.StructField("sheet_names", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampNTZType())])
    books = spark.createDataFrame(
        [(1, "a.xlsx", 7, ["InsertData"], dt.datetime(2024, 1, 1)), (2, "a.xlsx", 7, ["InsertData"], dt.datetime(2024, 2, 1)),
         (3, "a.xlsx", 7, ["InsertData"], dt.datetime(2024, 3, 1)), (4, "b.xlsx", 7, ["InsertData"], dt.datetime(2024, 1, 1))],
        schema)
    folder = os.path.join(scratch, "tables")
    sheet_rows(spark, rows).write.parquet(os.path.join(folder, "sheet_rows.parquet"))
    books.write.parquet(os.path.join(folder, "workbooks.parquet"))
    got = {r.workbook_id: (r.send, r.rows, r.changed) for r in W.resent_workbooks(spark, folder).collect()}
    assert got == {1: (1, 4, None), 2: (2, 4, False), 3: (3, 4, True)}


def test_date_columns_limit_date_detection(spark):
    from sheetwright.contract import quote_table
    from sheetwright.operators.export import cell_tuple

    rows = [header_row(1, HEADER), data_row(1, 2, ["2026-05-01", 1, "TW", "2026-05-01", None, 2, "g", "P", "W", None])]
    contract = ws.read_workbooks(sheet_rows(spark, rows))
    every = contract.select(cell_tuple().alias("t")).first().t
    dated = contract.select(cell_tuple(date_columns=("StartEffDate", "EndEffDate", "ExportDate")).alias("t")).first().t
    assert every.startswith("(CAST(N'2026-05-01 00:00:00' AS DATETIME), ")
    assert dated.startswith("(N'2026-05-01', N'1', N'TW', CAST(N'2026-05-01 00:00:00' AS DATETIME), ")
    assert quote_table("dbo.hts_additional") == "[dbo].[hts_additional]"
    assert quote_table("[dbo].[hts_additional]") == "[dbo].[hts_additional]"

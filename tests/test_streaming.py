import os
import random

from sheet_fixtures import HEADER, SHEET_ROWS, data_row, header_row, sample, sheet_rows, workbooks
from sheetwright.plans import target as Q, worksheets as W
from sheetwright.streaming.new_rows import stream_new_rows
from sheetwright.streaming.workbook_batches import stream_workbook_batches


def _rows():
    rnd = random.Random(5)
    rows = []
    for wid in (1, 2, 3):
        rows.append(header_row(wid, HEADER))
        for no in range(2, 40):
            hts = rnd.randint(0, 25)
            rows.append(data_row(wid, no, sample(850000 + hts)))
        rows.append((wid, "InsertData", 41, []))
    rows.append((2, "InsertData", 45, []))
    rows.append(data_row(3, 50, sample(1)))
    rnd.shuffle(rows)
    return rows


def _land(spark, rows, folder, parts):
    sheet_rows(spark, rows).repartition(parts).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_workbook_stream_matches_batch_after_restart(spark, scratch):
    rows = _rows()
    books = workbooks(spark, [(w, f"b{w}", 10, ["InsertData"]) for w in (1, 2, 3)])
    source, root = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    _land(spark, rows[: len(rows) // 2], source, 3)
    stream_workbook_batches(spark, _stream(spark, source, SHEET_ROWS), books, root, size=7)
    _land(spark, rows[len(rows) // 2:], source, 4)
    got = stream_workbook_batches(spark, _stream(spark, source, SHEET_ROWS), books, root, size=7)
    expected = W.workbook_batches(W.accepted_rows(books, sheet_rows(spark, rows)), size=7)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.count() == got.select("workbook_id", "batch_id").distinct().count()


def test_new_rows_stream_adds_each_row_once(spark, scratch):
    rows = _rows()
    tgt = spark.createDataFrame(
        [(5, "850003", "99039466", "TW", None, None, "232", "Exclusion", "P", "W", None)],
        "RowId long, HTSNum string, Chapter99 string, CountryofOrigin string, StartEffDate timestamp_ntz, "
        "EndEffDate timestamp_ntz, TariffType string, TariffGroup string, RequiredStatusCode string, "
        "ValidationLevel string, ExportDate timestamp_ntz")
    source, root = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    _land(spark, rows[:30], source, 2)
    stream_new_rows(spark, _stream(spark, source, SHEET_ROWS), tgt, root)
    _land(spark, rows[30:], source, 3)
    got = stream_new_rows(spark, _stream(spark, source, SHEET_ROWS), tgt, root)
    expected = Q.merged_target(sheet_rows(spark, rows), tgt)
    cols = [c for c in got.columns if c != "RowId"]
    assert got.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(got.select(cols)).count() == 0
    ids = [r.RowId for r in got.collect()]
    assert len(ids) == len(set(ids)) and min(i for i in ids if i != 5) > 5

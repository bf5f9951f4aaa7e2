"""Workbook files written with zipfile and XML text, decoded, then run through the jobs."""

import datetime as dt
import io
import os
import zipfile

import pytest
from sheet_fixtures import HEADER
from sheetwright.contract import CONTRACT_COLUMNS
from sheetwright.plans import worksheets as W
from sheetwright.sources import worksheets as ws
from sheetwright.plans.workbook_files import ingest_files
from sheetwright.sources.tables import load
from sheetwright.sources.xlsx import decode_workbook, read_workbook_files, shows_date

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook_bytes(sheets, date1904=False):
    """A minimal .xlsx: ``sheets`` maps a name to {row_no: [cell xml or None, ...]}."""
    strings = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, tuple):
            kind, body = v
            if kind == "rich":
                return f'<c r="{ref}" t="inlineStr"><is><r><t>{body[0]}</t></r><r><t>{body[1]}</t></r></is></c>'
            if kind == "inline":
                return f'<c r="{ref}" t="inlineStr"><is><t>{body}</t></is></c>'
            if kind == "bool":
                return f'<c r="{ref}" t="b"><v>{body}</v></c>'
            if kind == "error":
                return f'<c r="{ref}" t="e"><v>#N/A</v></c>'
            if kind == "date":
                return f'<c r="{ref}" s="1"><v>{body}</v></c>'
            if kind == "custom":
                return f'<c r="{ref}" s="2"><v>{body}</v></c>'
            return f'<c r="{ref}" t="str"><f>A1</f><v>{body}</v></c>'
        if isinstance(v, str):
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    parts = {}
    for i, (name, rows) in enumerate(sheets.items(), 1):
        xml_rows = "".join(
            f'<row r="{r}">' + "".join(cell(f"{col(j)}{r}", v) for j, v in enumerate(vals)) + "</row>"
            for r, vals in sorted(rows.items()))
        parts[f"xl/worksheets/sheet{i}.xml"] = f"<worksheet {NS}><sheetData>{xml_rows}</sheetData></worksheet>"
    sheet_list = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    parts["xl/workbook.xml"] = f"<workbook {NS} {RNS}>{pr}<sheets>{sheet_list}</sheets></workbook>"
    rels = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
    parts["xl/sharedStrings.xml"] = f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    parts["xl/styles.xml"] = (f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
                              '<numFmt numFmtId="165" formatCode="&quot;code &quot;0"/></numFmts>'
                              '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


SHEET = {
    1: [f" {h}" if h == "HTSNum" else h for h in HEADER] + ["Notes"],
    2: [850132, "99039466", "TW", ("date", "46143"), ("custom", "2958465.999988426"), "232", ("rich", ("Excl", "usion")),
        ("inline", "P"), "W", None, ("formula", "note")],
    3: [8501.32, 99039466, " TW ", "5/1/2026", "9999-12-31", 232, ("bool", "1"), ("error", ""), None],
    5: [850133],
}


def test_decode_cells():
    rows = {(s, r): c for s, r, c in decode_workbook(workbook_bytes({"InsertData": SHEET, "Instructions": {1: ["read me"]}}))}
    assert rows[("InsertData", 1)][0] == ("text", " HTSNum", None, None, None)
    r2 = rows[("InsertData", 2)]
    assert r2[0] == ("number", None, 850132.0, None, None)
    assert r2[3] == ("datetime", None, None, dt.datetime(2026, 5, 1), None)
    assert r2[4][0] == "datetime" and r2[4][3] == dt.datetime(9999, 12, 31, 23, 59, 59)
    assert r2[6] == ("text", "Exclusion", None, None, None) and r2[7][1] == "P"
    assert r2[9] is None and r2[10] == ("text", "note", None, None, None)
    r3 = rows[("InsertData", 3)]
    assert r3[6] == ("bool", None, None, None, True) and len(r3) == 7
    assert rows[("InsertData", 4)] == []
    assert rows[("Instructions", 1)] == [("text", "read me", None, None, None)]


def test_1904_epoch():
    rows = list(decode_workbook(workbook_bytes({"S": {1: [("date", "0")]}}, date1904=True)))
    assert rows[0][2][0][3] == dt.datetime(1904, 1, 1)


def test_files_feed_the_jobs(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    for name in ("a.xlsx", "b c.xlsx"):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(workbook_bytes({"InsertData": SHEET, "Instructions": {1: ["x"]}}))
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a workbook")
    decoded = read_workbook_files(spark, folder)
    assert decoded.select("workbook_id").distinct().count() == 2
    rows = ws.read_workbooks(decoded).orderBy("workbook_id", "row_no").collect()
    assert [r.row_no for r in rows] == [2, 3, 4, 5] * 2
    tuples = [r.tuple for r in W.with_tuple(ws.read_workbooks(decoded)).orderBy("workbook_id", "row_no").collect()]
    assert tuples[0] == ("(N'850132', N'99039466', N'TW', CAST(N'2026-05-01 00:00:00' AS DATETIME), "
                         "CAST(N'9999-12-31 23:59:59' AS DATETIME), N'232', N'Exclusion', N'P', N'W', N'')")
    assert tuples[1] == ("(N'8501.32', N'99039466', N'TW', CAST(N'2026-05-01 00:00:00' AS DATETIME), "
                         "CAST(N'9999-12-31 00:00:00' AS DATETIME), N'232', N'True', N'', N'', N'')")
    assert tuples[2] == "(" + ", ".join(["N''"] * 10) + ")"
    stmts = W.workbook_batches(ws.read_workbooks(decoded), size=2).collect()
    assert sorted(r.n_rows for r in stmts) == [2, 2, 2, 2]


@pytest.mark.parametrize("code, date", [
    ("yyyy\\-mm\\-dd\\ hh:mm:ss", True), ("[$-409]d\\-mmm\\-yyyy;@", True), ("mm/yy", True), ("m", True), ("mmmm", True),
    ("h:mm", False), ("hh:mm:ss", False), ("mm:ss.0", False), ("[h]:mm", False), ("[mm]:ss", False), ("General", False),
    ("00000000", False), ('"day "0', False), ("[Red]0.00", False), ("_-* #,##0_d", False), ("0;[Red]dd", False), ("0\\d", False)])
def test_formats_that_show_dates(code, date):
    assert shows_date(code) == date


def test_rows_and_cells_without_address():
    # A made-up sheet: the second row and some cells have no address, one is formatted but empty.
    xml = (f'<worksheet {NS}><sheetData><row r="3"><c r="B3"><v>1</v></c><c><v>2</v></c><c s="1"/></row>'
           '<row><c><v>3</v></c><c t="str"><v></v></c></row><row r="9"><c s="1"/></row></sheetData></worksheet>')
    source = zipfile.ZipFile(io.BytesIO(workbook_bytes({"S": {}})))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name in source.namelist():
            z.writestr(name, xml if name.endswith("sheet1.xml") else source.read(name))
    rows = [(r, [c and c[2] for c in cells]) for _, r, cells in decode_workbook(buf.getvalue(), blank_rows=False)]
    assert rows == [(3, [None, 1.0, 2.0]), (4, [3.0])]


def test_broken_files_are_reported(spark, scratch):
    good = workbook_bytes({"InsertData": SHEET})
    # Made-up broken files: a lock file, one cut short, one with a damaged sheet, one without content.
    damaged = good.replace(b"<sheetData>", b"<sheetDatb>", 1)
    files = [(1, "a b.xlsx", good), (2, "~$a b.xlsx", b"lock"), (3, "c.xlsx", good[:-40]), (4, "d.xlsx", damaged), (5, "e.xlsx", None), (6, None, good)]
    rows, unreadable = ingest_files(spark.createDataFrame(files, "file_id long, path string, content binary"), f"{scratch}/decoded")
    assert sorted((r.file_id, r.row_no) for r in rows.collect()) == [(f, r) for f in (1, 6) for r in (1, 2, 3, 5)]
    assert {r.file_id: r.path for r in unreadable.collect() if r.problem} == {2: "~$a b.xlsx", 3: "c.xlsx", 4: "d.xlsx", 5: "e.xlsx"}


def test_every_received_file_is_accounted_for(spark, data_root, scratch):
    files = load(spark, f"{data_root}/sf0.01", "workbook_files")
    rows, unreadable = ingest_files(files, f"{scratch}/decoded")
    with_rows = {r.file_id for r in rows.select("file_id").distinct().collect()}
    broken = {r.file_id for r in unreadable.collect()}
    assert with_rows.isdisjoint(broken) and with_rows | broken == {r.file_id for r in files.select("file_id").collect()}
    assert rows.filter("size(cells) = 0 or cells[size(cells) - 1] is null").count() == 0

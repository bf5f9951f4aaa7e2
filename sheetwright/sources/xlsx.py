"""Workbook source: decode ``.xlsx`` files into one row per worksheet row.

Spark has no Excel reader, so whole files are decoded inside tasks with ``mapInArrow``; files decode
in parallel and scale comes from file count. A file's rows are passed on once all of it has been
decoded, so one that is broken anywhere gives no rows but a line that names the problem.

The output has the shape of decoded sheet rows, with each cell a ``struct<kind, text, num, ts,
flag>`` (``text``, ``number``, ``datetime`` or ``bool``; a null element is an empty cell), so every
worksheet job runs on it. Formulas count as their stored results, errors and empty text as empty
cells. Numbers whose format shows a day, month or year are datetimes in the 1900 or 1904 epoch, to
the nearest millisecond; other numbers stay as stored.
"""

from __future__ import annotations

import datetime as _dt
import io
import itertools
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwright.functions.cells import CELL_TYPE
from sheetwright.operators.joins import spread

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show a day, month or year, East Asian ones included.
_BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 36, 50, 51, 52, 53, 54, 57, 58}
_CELL_REF = re.compile(r"([A-Z]+)[0-9]+")
# Text in quotes, escaped, skipped or repeated characters, and [colour] or [locale] tags carry no
# date tokens; elapsed times such as [h] do show a time.
_FORMAT_NOISE = re.compile(r'"[^"]*"|[\\_*].|\[(?!h+\]|m+\]|s+\])[^\]]*\]|general', re.IGNORECASE)
_FORMAT_TOKEN = re.compile(r"y+|m+|d+|h+|s+")

# Rows of a file that are turned into one Arrow batch.
BATCH_ROWS = 4096

# What decoding raises for a file that is no complete workbook.
_BROKEN = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, IndexError, ValueError, RuntimeError)

def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Text of a shared or inline string: its own and its formatted runs', without phonetic guides."""
    return "".join(t.text or "" for part in node if part.tag in (f"{_MAIN}t", f"{_MAIN}r") for t in part.iter(f"{_MAIN}t"))


def shows_date(code: str) -> bool:
    """Whether a number format shows a day, month or year. ``m`` is minutes next to hours or seconds."""
    tokens = _FORMAT_TOKEN.findall(_FORMAT_NOISE.sub("", code.split(";")[0]).lower())
    return any(t[0] in "yd" or t[0] == "m" and (len(t) > 2 or not (
        (i and tokens[i - 1][0] == "h") or (i + 1 < len(tokens) and tokens[i + 1][0] == "s"))) for i, t in enumerate(tokens))


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in archive.namelist():
        return set()
    root = ElementTree.fromstring(archive.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iter(f"{_MAIN}numFmt"):
        custom[int(fmt.get("numFmtId"))] = shows_date(fmt.get("formatCode", ""))
    styles = set()
    xfs = root.find(f"{_MAIN}cellXfs")
    for i, xf in enumerate(xfs if xfs is not None else []):
        fmt_id = int(xf.get("numFmtId", "0"))
        if custom.get(fmt_id, fmt_id in _BUILTIN_DATE_FORMATS):
            styles.add(i)
    return styles


def _serial_to_datetime(serial: float, epoch_1904: bool) -> _dt.datetime:
    if epoch_1904:
        base = _dt.datetime(1904, 1, 1)
    elif serial < 60:
        base = _dt.datetime(1899, 12, 31)
    else:
        base = _dt.datetime(1899, 12, 30)
    return base + _dt.timedelta(milliseconds=round(serial * 86_400_000))


def _text_cell(text: str | None):
    return ("text", text, None, None, None) if text else None


def _cell(c, shared: list[str], date_styles: set[int], epoch_1904: bool):
    kind = c.get("t", "n")
    value = c.find(f"{_MAIN}v")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return None if node is None else _text_cell(_text_of(node))
    if value is None or not value.text or kind == "e":
        return None
    raw = value.text
    if kind == "s":
        return _text_cell(shared[int(raw)])
    if kind == "str":
        return _text_cell(raw)
    if kind == "b":
        return ("bool", None, None, None, raw.strip() in ("1", "true"))
    if kind == "d":
        return ("datetime", None, None, _dt.datetime.fromisoformat(raw.rstrip("Z")), None)
    num = float(raw)
    if int(c.get("s", "0")) in date_styles:
        try:
            return ("datetime", None, None, _serial_to_datetime(num, epoch_1904), None)
        except OverflowError:  # beyond the year 9999: no date, whatever the format
            pass
    return ("number", None, num, None, None)


def decode_workbook(data: bytes, blank_rows: bool = True):
    """Yield ``(sheet_name, row_no, cells)`` for every row of every sheet of one workbook.

    With ``blank_rows``, rows without cells above a sheet's last row have an empty list. A row or
    cell without an address follows the one before it.
    """
    archive = zipfile.ZipFile(io.BytesIO(data))
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    pr = book.find(f"{_MAIN}workbookPr")
    epoch_1904 = pr is not None and pr.get("date1904", "0") in ("1", "true")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    shared = []
    if "xl/sharedStrings.xml" in archive.namelist():
        strings = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in strings.iter(f"{_MAIN}si")]
    date_styles = _date_styles(archive)
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        last = 0
        with archive.open(part) as stream:
            nodes = ElementTree.iterparse(stream, events=("start", "end"))
            _, root = next(nodes)
            for event, node in nodes:
                if event == "start" or node.tag != f"{_MAIN}row":
                    continue
                row_no = int(node.get("r", last + 1))
                cells: list = []
                for c in node.iter(f"{_MAIN}c"):
                    index = _column_index(c.get("r")) if c.get("r") else len(cells)
                    cells.extend([None] * (index + 1 - len(cells)))
                    cells[index] = _cell(c, shared, date_styles, epoch_1904)
                while cells and cells[-1] is None:
                    cells.pop()
                if blank_rows:
                    for missing in range(last + 1, row_no):
                        yield sheet.get("name"), missing, []
                if cells or blank_rows:
                    yield sheet.get("name"), row_no, cells
                last = row_no
                node.clear()
                for rows in root.iter(f"{_MAIN}sheetData"):
                    rows.clear()


_CELLS = pa.list_(pa.struct([("kind", pa.string()), ("text", pa.string()), ("num", pa.float64()), ("ts", pa.timestamp("us")), ("flag", pa.bool_())]))
_FIELDS = ("kind", "text", "num", "ts", "flag")


def _file_batches(data: bytes | None, blank_rows: bool) -> tuple[list[pa.RecordBatch], str | None]:
    """All rows of one file, or none and what is wrong with it."""
    found: list[pa.RecordBatch] = []
    rows = decode_workbook(data or b"", blank_rows)
    try:
        while part := list(itertools.islice(rows, BATCH_ROWS)):
            sheets, numbers, cells = zip(*part)
            found.append(pa.record_batch({
                "sheet_name": pa.array(sheets, pa.string()), "row_no": pa.array(numbers, pa.int64()),
                "cells": pa.array([[c and dict(zip(_FIELDS, c)) for c in row] for row in cells], _CELLS)}))
    except _BROKEN as error:
        return [], f"{type(error).__name__}: {error}"
    return found, None


def decode_files(files: DataFrame, blank_rows: bool = False) -> DataFrame:
    """``(file_id, path, problem, sheet_name, row_no, cells)`` of the files ``(file_id, path, content)``.

    One row per worksheet row that has a cell, hidden sheets included. A file that is no complete
    workbook has one row, which holds only its ``problem``.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, path, content in zip(*(batch.column(c) for c in ("file_id", "path", "content"))):
                found, problem = _file_batches(content.as_py(), blank_rows)
                if problem:
                    found = [pa.record_batch({"sheet_name": pa.nulls(1, pa.string()), "row_no": pa.nulls(1, pa.int64()), "cells": pa.nulls(1, _CELLS)})]
                for part in found:
                    n = part.num_rows
                    yield pa.record_batch({
                        "file_id": pa.array([file_id.as_py()] * n, pa.int64()), "path": pa.array([path.as_py()] * n, pa.string()),
                        "problem": pa.array([problem] * n, pa.string()), **dict(zip(part.schema.names, part.columns))})

    schema = T.StructType([
        T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()), T.StructField("problem", T.StringType()),
        T.StructField("sheet_name", T.StringType()), T.StructField("row_no", T.LongType()), T.StructField("cells", T.ArrayType(CELL_TYPE))])
    return spread(files.select("file_id", "path", "content")).mapInArrow(rows, schema)


def read_workbook_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Decode every workbook under ``path`` into sheet rows with a stable ``workbook_id``.

    Blank rows above a sheet's last row are kept. Files that are no complete workbooks give no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    rows = decode_files(files.select(F.xxhash64("path").alias("file_id"), "path", "content"), blank_rows=True)
    return rows.filter("problem is null").select(F.col("file_id").alias("workbook_id"), "path", "sheet_name", "row_no", "cells")

"""Workbook exports as typed cells of their active sheet.

An .xlsx file is a zip of XML parts.  Each executor opens the workbooks of
its partition with the standard ``zipfile`` and ``xml.etree`` modules and
emits one row per non-empty cell: ``row_idx`` and ``col_idx`` from the cell
address (A1 is 0, 0), ``kind`` one of formula, text, bool, date, number, and
``value`` as text.  Formulas stay formulas (their cached result is ignored);
numbers with a date format become ISO dates.  Everything after the cells
(sections, accounts, amounts) is ordinary Spark work.

A sheet is read row by row, so memory does not grow with its length.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
_ADDRESS = re.compile(r"^([A-Z]+)(\d+)$")

CELL_STRUCT = T.StructType(
    [
        T.StructField("col_idx", T.IntegerType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)
SHEET_ROW_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("row_idx", T.IntegerType(), False),
        T.StructField("cells", T.ArrayType(CELL_STRUCT, False), False),
    ]
)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _is_date_code(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dy]", cleaned)) or bool(re.search(r"m.*s|h.*m", cleaned))


def _active_sheet_part(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    view = wb.find(f"{_MAIN}bookViews/{_MAIN}workbookView")
    active = int(view.get("activeTab", "0")) if view is not None else 0
    sheets = wb.findall(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = sheets[min(active, len(sheets) - 1)].get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise KeyError(rel_id)


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in styles.iter(f"{_MAIN}numFmt")
        if f.get("numFmtId") is not None
    }
    xfs = styles.find(f"{_MAIN}cellXfs")
    dated = set()
    for i, xf in enumerate(xfs.findall(f"{_MAIN}xf") if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _DATE_FORMAT_IDS or (fmt in custom and _is_date_code(custom[fmt])):
            dated.add(i)
    return dated


def _epoch(zf: zipfile.ZipFile) -> dt.datetime:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find(f"{_MAIN}workbookPr")
    if pr is not None and pr.get("date1904") in ("1", "true"):
        return dt.datetime(1904, 1, 1)
    return dt.datetime(1899, 12, 30)


def _elements(zf: zipfile.ZipFile, part: str, parent: str, name: str):
    """Each ``name`` element of ``parent`` in an XML part; it is dropped before the next one is read."""
    holder = None
    with zf.open(part) as xml:
        for event, node in ET.iterparse(xml, ("start", "end")):
            if event == "start" and node.tag == _MAIN + parent:
                holder = node
            elif event == "end" and holder is not None:
                if node is holder:
                    holder = None
                elif node.tag == _MAIN + name:
                    yield node
                    holder.clear()


def sheet_cells(content: bytes):
    """Yield (row_idx, col_idx, kind, value) for the active sheet of a workbook."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    part = _active_sheet_part(zf)
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text_of(si) for si in _elements(zf, "xl/sharedStrings.xml", "sst", "si")]
    dated = _date_styles(zf)
    epoch = _epoch(zf)
    next_row = 0
    for row in _elements(zf, part, "sheetData", "row"):
        r_attr = row.get("r")
        row_idx = int(r_attr) - 1 if r_attr else next_row
        next_row = row_idx + 1
        next_col = 0
        for c in row.findall(f"{_MAIN}c"):
            ref = _ADDRESS.match(c.get("r", ""))
            if ref:
                col_idx = _column_index(ref.group(1))
                row_idx_c = int(ref.group(2)) - 1
            else:
                col_idx, row_idx_c = next_col, row_idx
            next_col = col_idx + 1
            t = c.get("t", "n")
            f = c.find(f"{_MAIN}f")
            v = c.find(f"{_MAIN}v")
            if f is not None:
                yield row_idx_c, col_idx, "formula", f.text or ""
                continue
            if t == "inlineStr":
                node = c.find(f"{_MAIN}is")
                text = _text_of(node) if node is not None else ""
                if text != "":
                    yield row_idx_c, col_idx, "text", text
                continue
            if v is None or v.text is None:
                continue
            raw = v.text
            if t == "s":
                yield row_idx_c, col_idx, "text", shared[int(raw)]
            elif t in ("str", "e"):
                yield row_idx_c, col_idx, "text", raw
            elif t == "b":
                yield row_idx_c, col_idx, "bool", "true" if raw.strip() in ("1", "true") else "false"
            elif t == "d":
                yield row_idx_c, col_idx, "date", raw[:10]
            elif int(c.get("s", "0")) in dated:
                try:
                    day = (epoch + dt.timedelta(days=float(raw))).date().isoformat()
                    yield row_idx_c, col_idx, "date", day
                except (ValueError, OverflowError):
                    yield row_idx_c, col_idx, "number", raw
            else:
                yield row_idx_c, col_idx, "number", raw


_ARROW_CELL = pa.struct(
    [pa.field("col_idx", pa.int32(), False), pa.field("kind", pa.string(), False), pa.field("value", pa.string())]
)
_ARROW_SCHEMA = pa.schema(
    [pa.field("path", pa.string(), False), pa.field("row_idx", pa.int32(), False),
     pa.field("cells", pa.list_(pa.field("element", _ARROW_CELL, False)), False)]
)


# Row number that stands for a workbook that cannot be read.
UNREADABLE_ROW = -1
# What damaged, encrypted or unsupported archives and sheets raise.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, RuntimeError, NotImplementedError, ET.ParseError, LookupError, ValueError, EOFError, OSError)


# Rows of a workbook that go on together.
_BATCH_ROWS = 4096


class _Unordered(Exception):
    """The rows of a sheet do not ascend."""


def _sheet_rows(content: bytes):
    """Yield (row_idx, cells by column) in the order of the sheet; a repeated column keeps its last cell."""
    last = -1
    for row_idx, cells in groupby(sheet_cells(content), lambda cell: cell[0]):
        if row_idx <= last:
            raise _Unordered
        last = row_idx
        yield row_idx, {col: (kind, value) for _, col, kind, value in cells}


def _sorted_rows(content: bytes):
    by_row: dict[int, dict[int, tuple]] = {}
    for row_idx, col, kind, value in sheet_cells(content):
        by_row.setdefault(row_idx, {})[col] = (kind, value)
    return iter(sorted(by_row.items()))


def _readable_rows(content: bytes):
    """The rows of a workbook, or one row numbered ``UNREADABLE_ROW`` if any part of it is damaged.

    Short sheets are read once.  Long ones are read through before any row goes on, then again.
    """
    read = _sheet_rows
    try:
        try:
            rows = read(content)
            start = list(islice(rows, _BATCH_ROWS))
            longer = sum(1 for _ in rows)
        except _Unordered:  # no program writes such sheets; they are sorted in memory
            read, longer = _sorted_rows, 1
            read(content)
    except _UNREADABLE:
        return iter([(UNREADABLE_ROW, {})])
    return read(content) if longer else iter(start)


def _rows_of_batches(batches):
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            sheet = _readable_rows(content.as_py() or b"")
            while rows := list(islice(sheet, _BATCH_ROWS)):
                cells = [[{"col_idx": c, "kind": k, "value": v} for c, (k, v) in sorted(row.items())] for _, row in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(rows), pa.string()), pa.array([r for r, _ in rows], pa.int32()), pa.array(cells, _ARROW_SCHEMA.field("cells").type)],
                    schema=_ARROW_SCHEMA,
                )


def xlsx_sheet_rows(workbooks: DataFrame) -> DataFrame:
    """One row per non-empty sheet row: ``cells`` holds its typed cells by column."""
    return read_workbooks(workbooks).filter(F.col("row_idx") != UNREADABLE_ROW)


def read_workbooks(workbooks: DataFrame) -> DataFrame:
    """Sheet rows, and one row numbered ``UNREADABLE_ROW`` for each workbook that cannot be read."""
    return workbooks.select("path", "content").mapInArrow(_rows_of_batches, SHEET_ROW_SCHEMA)


def xlsx_cell_grid(sheet_rows: DataFrame) -> DataFrame:
    """One row per non-empty cell: path, row_idx, col_idx, kind, value."""
    return sheet_rows.select("path", "row_idx", F.inline("cells"))

import datetime as dt
import io
import random
import re
import tracemalloc
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.landing_fixture import balance_sheet, workbook
from tieout.config import DETAIL_COLUMNS, OPEN_INVOICE_COLUMNS
from tieout.operators.reports import HEADINGS, classify_aging_detail, classify_aging_summary, classify_customer_balance_detail, classify_open_invoices
from tieout.sources.csv_grid import _read, _split, csv_cell_grid
from tieout.sources.decoding import decode_files
from tieout.sources.fingerprint import fingerprint_files
from tieout.sources.xlsx_grid import UNREADABLE_ROW, _rows_of_batches, xlsx_cell_grid, xlsx_sheet_rows


def files_df(spark, rows):
    return spark.createDataFrame(rows, "path string, file_name string, content binary")


def test_decoding_labels(spark):
    rows = [
        ("a", "a.csv", b"plain,text\n"),
        ("b", "b.csv", "café".encode("utf-8")),
        ("c", "c.csv", b"\xef\xbb\xbfbom,x"),
        ("d", "d.csv", "Café d’Or".encode("cp1252")),
        ("e", "e.csv", b"\x81bad"),
        ("f", "f.xlsx", b"PK"),
        ("g", "Thumbs.db", b"\x00"),
    ]
    out = {r["path"]: (r["encoding"], r["refused"], r["text"]) for r in decode_files(files_df(spark, rows)).collect()}
    assert out == {
        "a": ("ascii", False, "plain,text\n"),
        "b": ("utf-8", False, "café"),
        "c": ("utf-8", False, "bom,x"),
        "d": ("cp1252", False, "Café d’Or"),
        "e": (None, True, None),
        "f": ("xlsx", False, None),
    }


def grid(spark, text):
    decoded = spark.createDataFrame([("p", text)], "path string, text string")
    return [(r["row_idx"], r["cells"]) for r in csv_cell_grid(decoded).orderBy("row_idx").collect()]


def test_csv_grid_line_ends_and_blank_records(spark):
    assert grid(spark, 'a,"b,c",\r\n\r\n"d""e"\rf\n') == [(0, ["a", "b,c", ""]), (1, [""]), (2, ['d"e']), (3, ["f"])]
    assert grid(spark, "") == []


def test_csv_grid_keeps_trailing_blank_records(spark):
    assert grid(spark, "a\n\n") == [(0, ["a"]), (1, [""])]
    assert grid(spark, "a\r\n\r\n\r\n") == [(0, ["a"]), (1, [""]), (2, [""])]
    assert grid(spark, "a\r") == [(0, ["a"])]


def test_csv_grid_matches_standard_reader_on_many_endings(spark):
    import csv
    import io

    texts = ["x,y\n\n", "x\r\n\r\n", "\n", "\n\n", "a,,b\r", '"q,1",2\n\n\n', "t\n \n"]
    for text in texts:
        expected = [(i, rec if rec else [""]) for i, rec in enumerate(csv.reader(io.StringIO(text, newline="")))]
        assert grid(spark, text) == expected, text


def test_files_are_split_at_once_like_the_standard_reader_splits_them():
    made_up = random.Random(5)  # texts of random separators and quotes, made up for this test
    pieces = ["a", "é", " ", '"', '""', ",", '","', "\n", "\r", "\r\n"]
    split = 0
    for _ in range(20_000):
        text = "".join(made_up.choices(pieces, k=made_up.randint(0, 9)))
        records = _split(np.frombuffer(text.encode(), np.uint8))
        if records is not None:
            split += 1
            assert records.to_pylist() == _read(text).to_pylist(), text
    assert split > 5_000


def test_code_that_classifies_rows_is_short_enough_to_be_compiled(spark, capsys):
    texts = [f"string(id) AS {name}" for name in ("tenant_id", "report_type", "path", "section")]
    grid = spark.range(1).selectExpr(*texts, "date_from_unix_date(int(id)) AS as_of_date", "int(id) AS row_idx", "split(string(id), ',') AS cells")
    for classify in (classify_aging_detail, classify_open_invoices, classify_customer_balance_detail, classify_aging_summary):
        classify(grid).explain(mode="codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000, classify.__name__  # the JVM interprets longer methods


def test_csv_grid_quoted_line_break_matches_standard_reader(spark):
    text = 'x,"two\nlines",y\nnext,row\n'
    assert grid(spark, text) == [(0, ["x", "two\nlines", "y"]), (1, ["next", "row"])]


def test_xlsx_grid_kinds(spark):
    content = workbook(
        {
            (0, 0): ("text", "label"), (0, 1): ("number", "1.5"), (0, 2): ("formula", "A1+1"),
            (1, 3): ("date", dt.date(2026, 5, 4)), (2, 0): ("bool", True),
        },
        shared=True,
    )
    books = spark.createDataFrame([("w", content), ("broken", b"not a zip")], "path string, content binary")
    cells = sorted(tuple(r) for r in xlsx_cell_grid(xlsx_sheet_rows(books)).collect())
    assert cells == [
        ("w", 0, 0, "text", "label"), ("w", 0, 1, "number", "1.5"), ("w", 0, 2, "formula", "A1+1"),
        ("w", 1, 3, "date", "2026-05-04"), ("w", 2, 0, "bool", "true"),
    ]


def test_balance_sheet_workbook_reads(spark):
    books = spark.createDataFrame([("bs", balance_sheet())], "path string, content binary")
    cells = xlsx_cell_grid(xlsx_sheet_rows(books))
    assert cells.filter((F.col("row_idx") == 0) & (F.col("col_idx") == 3)).first()["value"] == "May 31, 26"
    assert cells.filter(F.col("kind") == "formula").count() == 1


def test_fingerprint_ranks_copies(spark):
    rows = [
        ("p1", "t", dt.datetime(2026, 1, 2), b"same"),
        ("p2", "t", dt.datetime(2026, 1, 1), b"same"),
        ("p3", "t", dt.datetime(2026, 1, 1), b"other"),
        ("p4", "u", dt.datetime(2026, 1, 3), b"same"),
        ("p0", "t", dt.datetime(2026, 1, 2), b"same"),
        ("p5", "t", dt.datetime(2026, 1, 5), b""),
    ]
    df = spark.createDataFrame(rows, "path string, tenant_id string, received_at timestamp, content binary")
    out = {r["path"]: r["dup_rank"] for r in fingerprint_files(df).collect()}
    assert out == {"p2": 1, "p0": 2, "p1": 3, "p3": 1, "p4": 1, "p5": 1}


def _long_sheet(rows: int, broken: bool = False) -> bytes:
    """A made-up workbook with one number per row; ``broken`` cuts its XML off."""
    xml = "".join(f'<row r="{r}"><c r="B{r}"><v>{r}</v></c></row>' for r in range(1, rows + 1))
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook({(0, 0): ("number", "1")}))) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            text = old.read(name).decode()
            if name.endswith("sheet1.xml"):
                head, tail = text.split("<sheetData>")[0] + "<sheetData>", "</sheetData></worksheet>"
                text = head + xml + ("" if broken else tail)
            new.writestr(name, text)
    return out.getvalue()


def test_long_sheets_are_read_row_by_row():
    peaks = []
    for rows in (20_000, 80_000):
        book = pa.RecordBatch.from_pydict({"path": ["long"], "content": [_long_sheet(rows)]})
        tracemalloc.start()
        indexes = [i for batch in _rows_of_batches([book]) for i in (batch.column("row_idx")[0].as_py(), batch.column("row_idx")[-1].as_py())]
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert indexes[0] == 0 and indexes[-1] == rows - 1 and indexes == sorted(indexes)
    assert peaks[1] < 1.5 * peaks[0]


def test_a_sheet_that_breaks_off_gives_no_rows():
    book = pa.RecordBatch.from_pydict({"path": ["cut"], "content": [_long_sheet(20_000, broken=True)]})
    assert [batch.column("row_idx").to_pylist() for batch in _rows_of_batches([book])] == [[UNREADABLE_ROW]]


def test_rows_out_of_order_are_sorted():
    cells = '<row r="3"><c r="A3"><v>3</v></c></row><row r="1"><c r="A1"><v>1</v></c></row><row r="3"><c r="B3"><v>4</v></c></row>'
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook({(0, 0): ("number", "1")}))) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            new.writestr(name, re.sub("<row.*</row>", cells, text) if name.endswith("sheet1.xml") else text)
    (batch,) = _rows_of_batches([pa.RecordBatch.from_pydict({"path": ["odd"], "content": [out.getvalue()]})])
    assert batch.column("row_idx").to_pylist() == [0, 2]
    assert [[c["value"] for c in row] for row in batch.column("cells").to_pylist()] == [["1"], ["3", "4"]]


def test_every_file_is_tokenised_in_one_pass(spark):
    # Made-up texts: plain records, and a quoted line break.
    texts = [("plain.csv", "detail", "a,b\n\nc\n"), ("quoted.csv", "summary", 'x,"1\n2"\n')]
    grid = csv_cell_grid(spark.createDataFrame(texts, "path string, report_type string, text string"), keep=["report_type"])
    plan = grid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "Join" not in plan and "Union" not in plan
    assert sorted(map(tuple, grid.collect())) == [
        ("plain.csv", "detail", 0, ["a", "b"]), ("plain.csv", "detail", 1, [""]), ("plain.csv", "detail", 2, ["c"]), ("quoted.csv", "summary", 0, ["x", "1\n2"]),
    ]


def test_only_bad_rows_keep_their_cells_while_items_are_sorted(spark):
    def row(idx, **at):
        cells = [""] * 20
        for place, text in at.items():
            cells[DETAIL_COLUMNS[place]] = text
        return ("t", dt.date(2026, 5, 31), "aging_detail", "d.csv", idx, cells)

    rows = [row(0, section="Current"), row(1, type="Invoice", date="5/1/2026", balance="7.00"), row(2, type="Invoice", date="5/1/2026", balance="?")]
    grid = spark.createDataFrame(rows, "tenant_id string, as_of_date date, report_type string, path string, row_idx int, cells array<string>")
    got = {r["row_idx"]: r for r in classify_aging_detail(grid).collect()}
    assert [got[i]["bucket"] for i in range(3)] == ["Current"] * 3
    assert [got[i]["rule"] for i in range(3)] == [None, None, "detail_item_parse"]
    assert [got[i]["raw"] for i in range(3)] == [None, None, rows[2][-1]]


def test_sections_are_filled_down_while_exports_are_read(spark):
    # Made-up exports: titles, sections that follow each other, a total between them, an item before any section.
    detail = [{"section": "Current", "type": "Type"}, {"type": "Invoice"}, {"section": " 1 - 30 "}, {"type": "Invoice"}, {"section": "Total 1 - 30"}, {"type": "Credit"}, {"section": "> 90"}, {}]
    invoices = [{"type": "Type"}, {"type": "Invoice"}, {"customer": " A  Ltd. "}, {"type": "Invoice"}, {"customer": "Total A  Ltd."}, {"type": "Invoice"}, {"customer": "TOTAL"}, {"customer": "B", "type": "Invoice"}]
    cases = [
        ("aging_detail", DETAIL_COLUMNS, detail, classify_aging_detail, "bucket", [None, None, "1 - 30", "1 - 30", "1 - 30", "1 - 30", "> 90", "> 90"]),
        ("open_invoices", OPEN_INVOICE_COLUMNS, invoices, classify_open_invoices, "customer_raw", [None, None] + ["A  Ltd."] * 6),
    ]
    for report_type, columns, records, classify, name, expected in cases:
        text = "".join(",".join({columns[k]: v for k, v in record.items()}.get(i, "") for i in range(20)) + "\n" for record in records)
        files = spark.createDataFrame([("t", dt.date(2026, 5, 31), report_type, "f.csv", text)], "tenant_id string, as_of_date date, report_type string, path string, text string")
        read = classify(csv_cell_grid(files, keep=["tenant_id", "as_of_date", "report_type"], heading=HEADINGS[report_type]))
        plan = read._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Window" not in plan
        rows = read.orderBy("row_idx").collect()
        assert [r[name] for r in rows] == expected
        looked_up = classify(csv_cell_grid(files, keep=["tenant_id", "as_of_date", "report_type"]))
        assert rows == looked_up.select(*read.columns).orderBy("row_idx").collect()


def test_windows_text_keeps_its_lines(spark):
    text = "café,€5\r\n\n“quoted”\nplain\n\n"
    rows = [("w.csv", "w.csv", text.encode("cp1252"))]
    got = decode_files(spark.createDataFrame(rows, "path string, file_name string, content binary")).first()
    assert (got["encoding"], got["refused"], got["text"]) == ("cp1252", False, text)

"""Odd input must not end a job or change other files' results."""

import io
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests import landing_fixture as fx
from tieout.functions import money_cell
from tieout.operators.ranking import rank_within
from tieout.plans import files, tables
from tieout.sources.csv_grid import csv_cell_grid
from tieout.sources.xlsx_grid import xlsx_sheet_rows


def test_long_and_unclosed_quoted_fields(spark):
    # Deliberately corrupted text, made up for the test.
    long_value = "x" * 200_000
    texts = [("long", f'a,"{long_value}"\nb,c\n'), ("open", f'a,"{long_value}\nb,c\n'), ("plain", "a,b\n")]
    rows = csv_cell_grid(spark.createDataFrame(texts, "path string, text string")).collect()
    cells = {(r["path"], r["row_idx"]): r["cells"] for r in rows}
    assert cells["long", 0] == ["a", long_value] and cells["long", 1] == ["b", "c"]
    assert cells["open", 0][0] == "a" and ("open", 1) not in cells
    assert cells["plain", 0] == ["a", "b"]


def test_file_chosen_for_two_report_types_is_read_once_for_each(spark):
    texts = [("f", 'a,"line\nbreak"\n', "one"), ("f", 'a,"line\nbreak"\n', "two")]
    rows = csv_cell_grid(spark.createDataFrame(texts, "path string, text string, report_type string"), keep=["report_type"]).collect()
    assert sorted(r["report_type"] for r in rows) == ["one", "two"]


def test_damaged_workbook_gives_no_rows(spark):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for name in ("[Content_Types].xml", "xl/workbook.xml", "xl/worksheets/sheet1.xml"):
            archive.writestr(name, "<x>" + "made up for the test " * 200 + "</x>")
    damaged = bytearray(packed.getvalue())
    for at in range(60, len(damaged) - 300, 7):  # deliberately corrupted
        damaged[at] ^= 0xFF
    books = spark.createDataFrame([("bad", bytes(damaged)), ("none", b"")], "path string, content binary")
    assert xlsx_sheet_rows(books).count() == 0


def test_amounts_finer_than_stored_are_flagged_and_not_altered(spark):
    stored = {"12.00004": "12.0000", "-12.00004": "-12.0000", "12.00996": "12.0099", "7.12345": "7.1234", "12.0004": "12.0004", "12.10": "12.1000", "(3.00001)": "-3.0000"}
    df = spark.createDataFrame([(t,) for t in stored], "t string").select("t", money_cell(F.col("t")).alias("m")).select("t", "m.*")
    found = {r["t"]: (r["value"], r["sub_cent"]) for r in df.collect()}
    assert found == {t: (Decimal(v), t != "12.10") for t, v in stored.items()}


def test_amount_finer_than_a_cent_refuses_its_snapshot(spark, tmp_path):
    folder = fx.write_landing(str(tmp_path / "fine"), fx.snapshot_files(detail=fx.DETAIL.replace(",,30,,300.50", ",,30,,300.50004"), cash=False))
    flagged = files.cent_precision_audit(spark, folder).collect()
    assert [(r["field"], r["value"]) for r in flagged] == [("open_balance", Decimal("300.5000"))]
    assert tables.load_ar_snapshot(spark, folder).first()["rule"] == "money_precision"


def test_item_without_customer_refuses_its_snapshot(spark, tmp_path):
    nameless = fx.DETAIL.replace(",,PO-3,,ACME Supply,", ",,PO-3,,,")
    folder = fx.write_landing(str(tmp_path / "nameless"), fx.snapshot_files(detail=nameless, cash=False))
    assert {(r["outcome"], r["rule"]) for r in tables.ar_load_job(spark, folder).collect()} == {("refused", "constraint")}
    assert tables.register_batches(spark, folder).count() == 4  # seen contents stay known, whatever became of them


def test_line_with_very_many_fields(spark):
    wide = "a" + "," * 200_000 + "\n1,2\n"
    rows = csv_cell_grid(spark.createDataFrame([("wide.csv", wide), ("small.csv", "x,y\n")], "path string, text string"))
    sizes = sorted((r["path"], r["row_idx"], r["n"]) for r in rows.select("path", "row_idx", F.size("cells").alias("n")).collect())
    assert sizes == [("small.csv", 0, 2), ("wide.csv", 0, 200_001), ("wide.csv", 1, 2)]


def test_ranks_of_a_large_group_have_no_gap(spark):
    n = 200_000
    df = spark.range(n, numPartitions=7).select(
        F.lit("one tenant").alias("k"), F.pmod(F.xxhash64("id"), F.lit(1000)).cast("decimal(19,4)").alias("amount"), F.col("id"), F.repeat(F.lit("wide"), 20).alias("wide")
    )
    ranked = rank_within(df, ["k"], [F.col("amount").desc(), "id"], "r")
    got = ranked.agg(F.min("r"), F.max("r"), F.countDistinct("r")).first()
    assert tuple(got) == (1, n, n)
    assert ranked.filter("r = 1").first()["amount"] == Decimal(999)

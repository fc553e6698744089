import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tieout.functions import account_label_parts, bs_as_of_date, cell_money, clean_date, customer_key, money_cell


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_money_text(spark):
    values = ["1,234.56", "-12.00", "(12.00)", "", "  7 ", "$12.00", "1.234.00", "TBD", "n/a", "NaN", "1_000", "()", "-(5)", ".5"]
    out = one_column(spark, values, money_cell)
    got = [(r["value"], r["rejected"]) for r in out]
    assert got == [
        (Decimal("1234.5600"), False), (Decimal("-12.0000"), False), (Decimal("-12.0000"), False), (None, False),
        (Decimal("7.0000"), False), (None, True), (None, True), (None, True), (None, True), (None, True),
        (None, True), (None, True), (None, True), (Decimal("0.5000"), False),
    ]


def test_cell_money_modes(spark):
    df = spark.createDataFrame(
        [("number", "1150.25"), ("text", "$2,000.00"), ("text", "(5.00)"), ("text", "abc"), ("formula", "SUM(A1)"), ("bool", "true"), ("text", " ")],
        "kind string, value string",
    )
    bs = [(r[0]["value"], r[0]["rejected"]) for r in df.select(cell_money(F.col("kind"), F.col("value"), "bs")).collect()]
    gl = [(r[0]["value"], r[0]["rejected"]) for r in df.select(cell_money(F.col("kind"), F.col("value"), "gl")).collect()]
    assert bs == [(Decimal("1150.2500"), False), (Decimal("2000.0000"), False), (None, True), (None, True), (None, False), (None, False), (None, False)]
    assert gl == [(Decimal("1150.2500"), False)] + [(None, False)] * 6


def test_dates(spark):
    values = ["05/31/2026", "5/1/2026", "", "02/30/2026", "13/45/2026", "5/1/26", "005/1/2026"]
    assert one_column(spark, values, clean_date) == [dt.date(2026, 5, 31), dt.date(2026, 5, 1), None, None, None, None, None]


def test_customer_keys(spark):
    values = ["Acme  Supply", "ACME Supply ", "Gamma- ", "Straße Works", "Tab\tName"]
    assert one_column(spark, values, customer_key) == ["acme supply", "acme supply", "gamma-", "strasse works", "tab name"]


@pytest.mark.parametrize(
    "label,expected",
    [
        ("Jan 31, 25", dt.date(2025, 1, 31)),
        ("Jan 31, 2025", dt.date(2025, 1, 31)),
        ("January 31, 25", dt.date(2025, 1, 31)),
        ("January 31, 2025", dt.date(2025, 1, 31)),
        ("Dec 31, 98", dt.date(1998, 12, 31)),
        ("Feb 30, 2025", None),
        ("not a date", None),
    ],
)
def test_balance_sheet_as_of(spark, label, expected):
    assert one_column(spark, [label], bs_as_of_date) == [expected]


def test_account_labels(spark):
    df = spark.createDataFrame([("10000 · Main",), ("10050 - Reserve",), ("Total 10000 · Main",), ("12345 -",), ("Checking",)], "x string")
    number, name = account_label_parts(F.col("x"))
    rows = [tuple(r) for r in df.select(number, name).collect()]
    assert rows == [("10000", "Main"), ("10050", "Reserve"), (None, None), ("12345", None), (None, None)]

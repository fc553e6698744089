"""Flattening of the two cash workbooks: Balance Sheet and General Ledger.

Input rows come from ``xlsx_sheet_rows``: one row per sheet row with its
typed cells.  Cells are picked by column with array functions; account
blocks (GL) and groups (BS) are filled down over a window per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import BALANCE_SHEET, BS_AMOUNT_COLUMN, CASH_ROLE, GENERAL_LEDGER, GL_COLUMNS, MONEY
from tieout.functions import account_label_parts, bs_as_of_date, cell_money, clean_date, strip_ws

FILE_KEYS = ["tenant_id", "as_of_date", "report_type", "path"]


def _at(cells: Column, col_idx: int) -> Column:
    """The cell struct at a column, null when the row has none there."""
    return F.get(F.filter(cells, lambda c: c["col_idx"] == col_idx), 0)


def _text_at(cells: Column, col_idx: int) -> Column:
    c = _at(cells, col_idx)
    return F.when(c["kind"] == "text", c["value"])


def _file_window() -> Window:
    return Window.partitionBy("path").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def raw_cells(cells: Column) -> Column:
    """A sheet row's cells as text by position, '' where a cell is empty."""
    width = F.coalesce(F.array_max(F.transform(cells, lambda c: c["col_idx"])), F.lit(-1)) + 1
    return F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda i: F.coalesce(F.get(F.filter(cells, lambda c: c["col_idx"] == i), 0)["value"], F.lit("")),
    )


def classify_balance_sheet(rows: DataFrame) -> DataFrame:
    """Every Balance Sheet row after row 0 with label, account, amount and group.

    The label is the first non-empty cell, the amount column 5 in sheet mode.
    A leaf is an account label with an amount; a non-account label with no
    amount that does not start with 'Total' opens a group ('?' before any).
    """
    cells = F.col("cells")
    label = strip_ws(F.get(cells, 0)["value"])
    amount_cell = _at(cells, BS_AMOUNT_COLUMN)
    money = F.when(amount_cell.isNotNull(), cell_money(amount_cell["kind"], amount_cell["value"], "bs"))
    number, name = account_label_parts(F.get(cells, 0)["value"])
    base = rows.filter((F.col("report_type") == BALANCE_SHEET) & (F.col("row_idx") > 0) & (F.size(cells) > 0)).select(
        *FILE_KEYS, "row_idx", "cells",
        label.alias("label"), number.alias("account_number"), name.alias("account_name"),
        money["value"].alias("amount"), F.coalesce(money["rejected"], F.lit(False)).alias("rejected"),
        F.coalesce(money["sub_cent"], F.lit(False)).alias("sub_cent"),
    )
    is_leaf = F.col("account_number").isNotNull() & F.col("amount").isNotNull()
    opens_group = F.col("account_number").isNull() & ~F.col("label").startswith("Total") & F.col("amount").isNull()
    group = F.last(F.when(opens_group, F.col("label")), ignorenulls=True).over(_file_window())
    return base.select(
        *FILE_KEYS, "row_idx", "cells", "label", "account_number", "account_name", "amount", "sub_cent",
        is_leaf.alias("is_leaf"),
        F.coalesce(group, F.lit("?")).alias("group_label"),
        F.when(F.col("rejected"), F.lit("bs_amount_parse")).alias("rule"),
        F.when(F.col("rejected"), F.lit("amount text is not money")).alias("reason"),
        raw_cells(cells).alias("raw"),
    )


def balance_sheet_accounts(classified: DataFrame) -> DataFrame:
    """Leaf accounts of each Balance Sheet with number, name, amount and group."""
    return classified.filter("is_leaf").select(
        *FILE_KEYS, "row_idx", "account_number", "account_name", "amount", "sub_cent", "group_label"
    )


def balance_sheet_as_of(rows: DataFrame, chosen_sheets: DataFrame) -> DataFrame:
    """As-of label and date of each chosen Balance Sheet, from its first row."""
    first = rows.filter((F.col("report_type") == BALANCE_SHEET) & (F.col("row_idx") == 0)).select(
        "path", F.get(F.filter("cells", lambda c: (c["kind"] == "text") & (c["value"] != "")), 0)["value"].alias("label")
    )
    sheets = chosen_sheets.filter(F.col("report_type") == BALANCE_SHEET).select("tenant_id", "as_of_date", "path")
    joined = sheets.join(first, on="path", how="left")
    as_of = bs_as_of_date(F.col("label"))
    return joined.select(
        "tenant_id", "as_of_date", "path", "label", as_of.alias("as_of"),
        F.when(as_of.isNotNull(), as_of == F.col("as_of_date")).alias("matches_folder"),
    )


def classify_general_ledger(rows: DataFrame, account_roles: DataFrame) -> DataFrame:
    """Every General Ledger row with header, block and transaction fields.

    A header is column-1 text that splits as an account label; a header
    opens a block (cash or not) and column-1 text starting 'Total' closes it.
    Rows inside a cash block are transactions when column 7 holds text and
    column 19 a number cell.
    """
    c = GL_COLUMNS
    cells = F.col("cells")
    account_text = _text_at(cells, c["account"])
    number, name = account_label_parts(account_text)
    opening_cell = _at(cells, c["balance"])
    opening = cell_money(opening_cell["kind"], opening_cell["value"], "gl")
    amount_cell = _at(cells, c["amount"])
    amount = cell_money(amount_cell["kind"], amount_cell["value"], "gl")
    date_cell = _at(cells, c["date"])
    txn_date = (
        F.when(date_cell["kind"] == "date", F.try_to_date(date_cell["value"]))
        .when(date_cell["kind"] == "text", F.coalesce(F.try_to_date(strip_ws(date_cell["value"])), clean_date(strip_ws(date_cell["value"]))))
    )
    cash_numbers = account_roles.filter(F.col("account_role") == CASH_ROLE).select(
        F.col("account_number").alias("_cash_number"), F.lit(True).alias("_is_cash")
    )
    base = rows.filter(F.col("report_type") == GENERAL_LEDGER).select(
        *FILE_KEYS, "row_idx", "cells",
        number.alias("account_number"), name.alias("account_name"),
        F.coalesce(strip_ws(account_text), F.lit("")).startswith("Total").alias("closes"),
        F.coalesce(opening["value"], F.lit(0).cast(MONEY)).alias("opening"),
        _text_at(cells, c["type"]).alias("txn_type"),
        txn_date.alias("txn_date"),
        _at(cells, c["name"])["value"].alias("name"),
        F.when(amount_cell["kind"] == "number", amount["value"]).alias("amount"),
        F.coalesce(F.when(number.isNotNull(), opening["sub_cent"]).otherwise(amount["sub_cent"]), F.lit(False)).alias("sub_cent"),
    )
    base = base.join(cash_numbers, base.account_number == cash_numbers._cash_number, "left").drop("_cash_number")
    base = base.withColumn("is_cash", F.col("account_number").isNotNull() & F.coalesce("_is_cash", F.lit(False))).drop("_is_cash")
    marker = (
        F.when(F.col("account_number").isNotNull(), F.struct(F.col("account_number").alias("acct"), F.col("is_cash").alias("cash"), F.col("row_idx").alias("header_row")))
        .when(F.col("closes"), F.struct(F.lit(None).cast("string").alias("acct"), F.lit(False).alias("cash"), F.col("row_idx").alias("header_row")))
    )
    block = F.last(marker, ignorenulls=True).over(_file_window())
    return base.withColumn("block", block)


def gl_account_headers(classified: DataFrame) -> DataFrame:
    """Every account header per ledger; when a number repeats, the last header wins."""
    headers = classified.filter(F.col("account_number").isNotNull())
    return headers.groupBy(*FILE_KEYS, "account_number").agg(
        F.max_by(F.struct("account_name", "opening", "is_cash", "row_idx", "sub_cent"), "row_idx").alias("h")
    ).select(*FILE_KEYS, "account_number", "h.account_name", "h.opening", "h.is_cash", "h.row_idx", "h.sub_cent")


def gl_cash_transactions(classified: DataFrame) -> DataFrame:
    """Counted transactions inside cash account blocks, with their block header row."""
    inside = (
        F.col("account_number").isNull() & ~F.col("closes") & F.col("block")["cash"]
        & F.col("txn_type").isNotNull() & (strip_ws(F.col("txn_type")) != "") & F.col("amount").isNotNull()
    )
    return classified.filter(inside).select(
        *FILE_KEYS, "row_idx",
        F.col("block")["acct"].alias("account_number"),
        F.col("block")["header_row"].alias("header_row"),
        "txn_type", "txn_date", "name", "amount", "sub_cent",
    )

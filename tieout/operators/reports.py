"""Flattening of the four CSV receivables exports.

A row's meaning depends on the rows above it (the open bucket section or
customer section).  Each row is classified by one ordered ``when`` chain.  The
open section is filled down while a file is read, where the reader was given
the report's heading; for other rows ``last(.., ignorenulls)`` over a window
partitioned by file and ordered by ``row_idx`` finds it.  Items, printed totals and
quarantined rows are all read from the same classified rows, so a row goes
to exactly one of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import (
    AGING_DETAIL,
    AGING_SUMMARY,
    BUCKETS,
    CBD_COLUMNS,
    CUSTOMER_BALANCE_DETAIL,
    DETAIL_COLUMNS,
    MONEY,
    OPEN_INVOICE_COLUMNS,
    OPEN_INVOICES,
    SUMMARY_FIELDS,
)
from tieout.functions import cell, clean_date, customer_key, money_cell, strip_ws, with_money

FILE_KEYS = ["tenant_id", "as_of_date", "report_type", "path"]
ITEM_COLUMNS = [
    "customer_raw", "customer_key", "txn_type", "txn_date", "num", "po_number",
    "terms", "due_date", "aging_days", "open_balance",
]


def _file_window() -> Window:
    return Window.partitionBy("path").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _in_sections(rows: DataFrame, opened: Column) -> DataFrame:
    """Rows with the ``section`` they stand in: as the reader of their file filled it down, else the last one ``opened``."""
    if "section" in rows.columns:
        return rows
    return rows.withColumn("section", F.last(opened, ignorenulls=True).over(_file_window()))


def _given(grid: DataFrame) -> list[str]:
    return [name for name in grid.columns if name == "section"]


def aging_detail_heading(texts: Callable[[int], pa.Array]) -> pa.Array:
    """The bucket whose section each Aging Detail row opens, from the ``texts`` of a column; else null."""
    label = texts(DETAIL_COLUMNS["section"])
    opens = pc.and_(pc.is_in(label, value_set=pa.array(BUCKETS)), pc.not_equal(texts(DETAIL_COLUMNS["type"]), "Type"))
    return pc.if_else(opens, label, None)


def open_invoices_heading(texts: Callable[[int], pa.Array]) -> pa.Array:
    """The customer whose section each Open Invoices row opens, from the ``texts`` of a column; else null."""
    name = texts(OPEN_INVOICE_COLUMNS["customer"])
    total = pc.or_(pc.is_in(name, value_set=pa.array(["", "TOTAL"])), pc.starts_with(name, "Total "))
    other = pc.or_(pc.not_equal(texts(OPEN_INVOICE_COLUMNS["type"]), ""), pc.equal(texts(0), "TOTAL"))
    return pc.if_else(pc.or_(total, other), None, name)


# What opens a section of each report that has them.
HEADINGS = {AGING_DETAIL: aging_detail_heading, OPEN_INVOICES: open_invoices_heading}


def _of_type(grid: DataFrame, report_type: str) -> DataFrame:
    return grid.filter(F.col("report_type") == report_type)


def _item_rule(prefix: str) -> tuple[Column, Column]:
    """Rule and reason of a bad item, from its parsed cells and the text of its dates."""
    balance = F.col("bal")
    bad_date = (F.col("date_text") != "") & F.col("txn_date").isNull()
    bad_due = (F.col("due_text") != "") & F.col("due_date").isNull()
    rule = (
        F.when(balance["rejected"] | bad_date | bad_due, F.lit(f"{prefix}_item_parse"))
        .when(balance["blank"], F.lit(f"{prefix}_missing_balance"))
    )
    reason = (
        F.when(balance["rejected"], F.lit("balance is not money"))
        .when(bad_date, F.lit("date is not M/D/YYYY"))
        .when(bad_due, F.lit("due date is not M/D/YYYY"))
        .when(balance["blank"], F.lit("item row has no open balance"))
    )
    return rule, reason


def _item_cells(layout: dict[str, int]) -> list[Column]:
    """The stripped cells that items of both item reports have."""
    names = {"txn_type": "type", "date_text": "date", "num": "num", "po_number": "po", "terms": "terms", "due_text": "due", "aging_days": "aging", "balance_text": "balance"}
    return [cell(F.col("cells"), layout[place]).alias(name) for name, place in names.items()]


def _parsed_items() -> list[Column]:
    """Cells of ``_item_cells`` with dates parsed, once and before rows are sorted, and the parsed balance."""
    return [
        F.col("txn_type"), F.col("date_text"), clean_date(F.col("date_text")).alias("txn_date"), F.col("num"), F.col("po_number"), F.col("terms"),
        F.col("due_text"), clean_date(F.col("due_text")).alias("due_date"), F.col("aging_days"), F.col("bal"),
    ]


def _with_raw(classified: DataFrame) -> DataFrame:
    """Only a row that breaks a rule keeps its cells, as ``raw``."""
    return classified.withColumn("raw", F.when(F.col("rule").isNotNull(), F.col("cells"))).drop("cells")


ITEM_ROW_COLUMNS = ["txn_type", "date_text", "txn_date", "num", "po_number", "terms", "due_text", "due_date", "aging_days"]


def classify_aging_detail(grid: DataFrame) -> DataFrame:
    """Every Aging Detail row with its kind, open bucket, parsed fields and rule."""
    c = DETAIL_COLUMNS
    cells = F.col("cells")
    rows = _of_type(grid, AGING_DETAIL).select(
        *FILE_KEYS, "row_idx", "cells", *_given(grid), cell(cells, c["section"]).alias("c0"), cell(cells, c["name"]).alias("customer_raw"), *_item_cells(c)
    )
    rows = with_money(rows, {"bal": F.col("balance_text")})
    c0, typ = F.col("c0"), F.col("txn_type")
    kind = (
        F.when(typ == "Type", F.lit("header"))
        .when(c0.isin(*BUCKETS), F.lit("section"))
        .when(c0.startswith("Total "), F.lit("subtotal"))
        .when(c0 == "TOTAL", F.lit("grand"))
        .when(typ != "", F.lit("item"))
        .otherwise(F.lit("other"))
    )
    rows = rows.select(
        *FILE_KEYS, "row_idx", "cells", *_given(grid), kind.alias("kind"), "c0", "customer_raw", customer_key(F.col("customer_raw")).alias("customer_key"), *_parsed_items()
    )
    item_rule, item_reason = _item_rule("detail")
    subtotal, grand, rejected = F.col("kind") == "subtotal", F.col("kind") == "grand", F.col("bal.rejected")
    judged = _with_raw(rows.select(
        *FILE_KEYS, "row_idx", "cells", *_given(grid), "kind",
        F.when(F.col("kind") == "section", F.col("c0")).alias("opened"),
        "customer_raw", "customer_key", *ITEM_ROW_COLUMNS,
        F.col("bal.value").alias("open_balance"),
        F.when(subtotal, F.substr(F.col("c0"), F.lit(7))).alias("total_label"),
        F.col("bal.sub_cent").alias("sub_cent"),
        F.when(subtotal & rejected, F.lit("detail_total_parse"))
        .when(grand & rejected, F.lit("detail_grand_parse"))
        .when(F.col("kind") == "item", item_rule)
        .alias("rule"),
        F.when(subtotal & rejected, F.lit("subtotal is not money"))
        .when(grand & rejected, F.lit("grand total is not money"))
        .when(F.col("kind") == "item", item_reason)
        .alias("reason"),
    ))
    return _in_sections(judged, F.col("opened")).withColumnRenamed("section", "bucket").drop("opened")


def classify_open_invoices(grid: DataFrame) -> DataFrame:
    """Every Open Invoices row with its kind, open customer section, fields and rule."""
    c = OPEN_INVOICE_COLUMNS
    cells = F.col("cells")
    rows = _of_type(grid, OPEN_INVOICES).select(
        *FILE_KEYS, "row_idx", "cells", *_given(grid), cell(cells, 0).alias("c0"), cell(cells, c["customer"]).alias("name"), *_item_cells(c)
    )
    rows = with_money(rows, {"bal": F.col("balance_text")})
    c0, name, typ = F.col("c0"), F.col("name"), F.col("txn_type")
    kind = (
        F.when(typ == "Type", F.lit("header"))
        .when((c0 == "TOTAL") | (name == "TOTAL"), F.lit("grand"))
        .when(name.startswith("Total "), F.lit("subtotal"))
        .when((name != "") & (typ == ""), F.lit("section"))
        .when(typ != "", F.lit("item"))
        .otherwise(F.lit("other"))
    )
    rows = rows.select(*FILE_KEYS, "row_idx", "cells", *_given(grid), kind.alias("kind"), "name", *_parsed_items())
    rows = _in_sections(rows, F.when(F.col("kind") == "section", F.col("name")))
    item_rule, item_reason = _item_rule("oi")
    orphan = F.col("section").isNull()
    return _with_raw(rows.select(
        *FILE_KEYS, "row_idx", "cells", "kind",
        F.lit(None).cast("string").alias("bucket"),
        F.col("section").alias("customer_raw"), customer_key(F.col("section")).alias("customer_key"), *ITEM_ROW_COLUMNS,
        F.col("bal.value").alias("open_balance"),
        customer_key(F.when(F.col("kind") == "subtotal", F.substr(F.col("name"), F.lit(7)))).alias("total_label"),
        F.col("bal.sub_cent").alias("sub_cent"),
        F.when((F.col("kind") == "grand") & F.col("bal.rejected"), F.lit("oi_grand_parse"))
        .when((F.col("kind") == "subtotal") & F.col("bal.rejected"), F.lit("oi_total_parse"))
        .when((F.col("kind") == "item") & orphan, F.lit("oi_orphan_item"))
        .when(F.col("kind") == "item", item_rule)
        .alias("rule"),
        F.when((F.col("kind") == "grand") & F.col("bal.rejected"), F.lit("grand total is not money"))
        .when((F.col("kind") == "subtotal") & F.col("bal.rejected"), F.lit("subtotal is not money"))
        .when((F.col("kind") == "item") & orphan, F.lit("item before any customer section"))
        .when(F.col("kind") == "item", item_reason)
        .alias("reason"),
    ))


def classify_customer_balance_detail(grid: DataFrame) -> DataFrame:
    """Every Customer Balance Detail row with its kind, subtotal key and rule."""
    c = CBD_COLUMNS
    cells = F.col("cells")
    rows = _of_type(grid, CUSTOMER_BALANCE_DETAIL).select(
        *FILE_KEYS, "row_idx", "cells", cell(cells, 0).alias("c0"), cell(cells, c["customer"]).alias("name"), cell(cells, c["type"]).alias("typ"),
        F.get(cells, c["balance"]).alias("balance_text"),
    )
    c0, name, typ = F.col("c0"), F.col("name"), F.col("typ")
    kind = (
        F.when((name == "") & (typ == "Type"), F.lit("header"))
        .when((c0 == "TOTAL") | (name == "TOTAL"), F.lit("grand"))
        .when(name.startswith("Total "), F.lit("subtotal"))
        .when(typ != "", F.lit("txn"))
        .otherwise(F.lit("other"))
    )
    rows = rows.select(*FILE_KEYS, "row_idx", "cells", kind.alias("kind"), "name", "balance_text")
    # Running balances of single transactions are not read.
    total = F.col("kind").isin("grand", "subtotal")
    rows = rows.select(
        *FILE_KEYS, "row_idx", "cells", "kind", F.when(F.col("kind") == "subtotal", F.substr(F.col("name"), F.lit(7))).alias("customer_raw"),
        F.when(total, F.col("balance_text")).alias("balance_text"),
    )
    rows = with_money(rows, {"bal": F.col("balance_text")})
    rejected = F.col("bal.rejected")
    return _with_raw(rows.select(
        *FILE_KEYS, "row_idx", "cells", "kind", "customer_raw", customer_key(F.col("customer_raw")).alias("total_label"),
        F.col("bal.value").alias("open_balance"),
        F.col("bal.sub_cent").alias("sub_cent"),
        F.when((F.col("kind") == "grand") & rejected, F.lit("cbd_grand_parse"))
        .when((F.col("kind") == "subtotal") & rejected, F.lit("cbd_subtotal_parse"))
        .alias("rule"),
        F.when(rejected, F.lit("total is not money")).alias("reason"),
    ))


def classify_aging_summary(grid: DataFrame) -> DataFrame:
    """Every Aging Summary row with its kind, six amounts and rule.

    The head is the first non-empty cell.  Rows with at least six non-empty
    cells after column 0 are customers, whose last six non-empty cells are
    the five buckets and the total.  One to five such cells is a shape error.
    """
    indexed = F.transform(F.col("cells"), lambda x, i: F.struct(i.alias("idx"), strip_ws(x).alias("v")))
    rows = _of_type(grid, AGING_SUMMARY).select(
        *FILE_KEYS, "row_idx", "cells",
        F.filter(indexed, lambda s: s["v"] != "").alias("ne"),
    )
    ne = F.col("ne")
    head = F.get(ne, 0)["v"]
    after0 = F.size(F.filter(ne, lambda s: s["idx"] > 0))
    six = F.slice(ne, -6, 6)
    kind = (
        F.when(F.size(ne) == 0, F.lit("blank"))
        .when((head == "Current") & F.exists(ne, lambda s: s["v"] == "TOTAL"), F.lit("header"))
        .when(head == "TOTAL", F.lit("grand"))
        .when(after0 >= 6, F.lit("customer"))
        .when(after0 >= 1, F.lit("shape"))
        .otherwise(F.lit("other"))
    )
    rows = rows.select(*FILE_KEYS, "row_idx", "cells", kind.alias("kind"), head.alias("head"), six.alias("six"), F.get(ne, F.size(ne) - 1)["v"].alias("last"), after0.alias("after0"))
    fields = SUMMARY_FIELDS + ["total"]
    customer = F.col("kind") == "customer"
    rows = rows.select(
        *FILE_KEYS, "row_idx", "cells", "kind", "head", "after0",
        *[money_cell(F.when(customer, F.get("six", F.lit(i))["v"])).alias(f"m_{f}") for i, f in enumerate(fields)],
        money_cell(F.when(F.col("kind") == "grand", F.col("last"))).alias("grand"),
    )
    bad_amount = reduce(Column.__or__, [F.col(f"m_{f}.rejected") for f in fields])
    values = {f: F.col(f"m_{f}.value") for f in fields}
    amounts = F.array(*[F.struct(F.col(f"m_{f}").alias("m")) for f in fields])
    return _with_raw(rows.select(
        *FILE_KEYS, "row_idx", "cells", "kind", F.when(customer, amounts).alias("amounts"),
        F.when(F.col("kind") == "customer", F.col("head")).alias("customer_raw"),
        F.when(F.col("kind") == "customer", customer_key(F.col("head"))).alias("customer_key"),
        *[F.coalesce(v, F.lit(0).cast(MONEY)).alias(f) for f, v in values.items()],
        F.col("grand.value").alias("grand_total"),
        F.coalesce("grand.sub_cent", F.lit(False)).alias("sub_cent"),
        F.when((F.col("kind") == "grand") & F.col("grand.rejected"), F.lit("summary_grand_parse"))
        .when(F.col("kind") == "shape", F.lit("summary_row_shape"))
        .when((F.col("kind") == "customer") & bad_amount, F.lit("summary_row_parse"))
        .alias("rule"),
        F.when((F.col("kind") == "grand") & F.col("grand.rejected"), F.lit("grand total is not money"))
        .when(F.col("kind") == "shape", F.format_string("expected 6 money cells, found %d", F.col("after0")))
        .when((F.col("kind") == "customer") & bad_amount, F.lit("amount is not money"))
        .alias("reason"),
    ))


# --- the flattened tables -------------------------------------------------------------

def aging_summary_rows(classified: DataFrame) -> DataFrame:
    """Customer rows of Aging Summaries (quarantined rows left out)."""
    return classified.filter((F.col("kind") == "customer") & F.col("rule").isNull()).select(
        *FILE_KEYS, "row_idx", "customer_raw", "customer_key", *SUMMARY_FIELDS, "total"
    )


def open_items(classified: DataFrame) -> DataFrame:
    """Items of Aging Detail or Open Invoices (quarantined rows left out)."""
    return classified.filter((F.col("kind") == "item") & F.col("rule").isNull()).select(
        *FILE_KEYS, "row_idx", *ITEM_COLUMNS, "bucket"
    )


def customer_endings(classified_cbd: DataFrame) -> DataFrame:
    """Ending balance per customer key from CBD subtotals; the last row wins."""
    subtotals = classified_cbd.filter((F.col("kind") == "subtotal") & F.col("rule").isNull())
    return subtotals.groupBy(*FILE_KEYS, F.col("total_label").alias("customer_key")).agg(
        F.max_by(F.coalesce("open_balance", F.lit(0).cast(MONEY)), "row_idx").alias("amount"),
        F.max_by("sub_cent", "row_idx").alias("sub_cent"),
        F.max("row_idx").alias("row_idx"),
        F.max_by("customer_raw", "row_idx").alias("customer_raw"),
    )


def printed_totals(summary: DataFrame, detail: DataFrame, oi: DataFrame, cbd: DataFrame) -> DataFrame:
    """Totals the reports print: grand, per bucket (detail), per customer (OI, CBD).

    A blank subtotal is 0, a blank grand total null; unparseable totals are
    quarantined and absent.  When a level and label repeat, the last row wins.
    """
    zero = F.lit(0).cast(MONEY)
    grand_s = summary.filter((F.col("kind") == "grand") & F.col("rule").isNull()).select(
        *FILE_KEYS, "row_idx", F.lit("grand").alias("level"), F.lit(None).cast("string").alias("label"),
        F.col("grand_total").alias("amount"),
    )

    def _grand(df):
        return df.filter((F.col("kind") == "grand") & F.col("rule").isNull()).select(
            *FILE_KEYS, "row_idx", F.lit("grand").alias("level"), F.lit(None).cast("string").alias("label"),
            F.col("open_balance").alias("amount"),
        )

    def _sub(df, level, label_filter=None):
        rows = df.filter((F.col("kind") == "subtotal") & F.col("rule").isNull())
        if label_filter is not None:
            rows = rows.filter(label_filter)
        return rows.select(
            *FILE_KEYS, "row_idx", F.lit(level).alias("level"), F.col("total_label").alias("label"),
            F.coalesce("open_balance", zero).alias("amount"),
        )

    every = (
        grand_s.unionByName(_grand(detail))
        .unionByName(_sub(detail, "bucket", F.col("total_label").isin(*BUCKETS)))
        .unionByName(_grand(oi))
        .unionByName(_sub(oi, "customer"))
        .unionByName(_grand(cbd))
        .unionByName(_sub(cbd, "customer"))
    )
    return every.groupBy(*FILE_KEYS, "level", "label").agg(F.max_by("amount", "row_idx").alias("amount"))


def quarantine_rows(*classified: DataFrame) -> DataFrame:
    """Dead-letter rows: one per bad row, with its rule, reason and raw cells."""
    out = None
    for df in classified:
        part = df.filter(F.col("rule").isNotNull()).select(
            *FILE_KEYS, "row_idx", "rule", "reason", "raw"
        )
        out = part if out is None else out.unionByName(part)
    return out

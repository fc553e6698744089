"""Cleansing audits and data-quality rules over flattened reports.

Every function adds typed columns or reject rules with built-in
expressions; small fixed rule tables (transaction rules, account roles) are
broadcast only after their size has been checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import (
    AGING_DETAIL,
    AGING_SUMMARY,
    AR_TYPES,
    BALANCE_SHEET,
    BS_AMOUNT_COLUMN,
    BUCKETS,
    CASH_TYPES,
    CBD_COLUMNS,
    CUSTOMER_BALANCE_DETAIL,
    DECREASE,
    GENERAL_LEDGER,
    GL_COLUMNS,
    INCREASE,
    OPEN_INVOICE_COLUMNS,
    OPEN_INVOICES,
    DETAIL_COLUMNS,
    SUMMARY_COMPACT_COLUMNS,
    SUMMARY_FIELDS,
    SUMMARY_WIDE_COLUMNS,
)
from tieout.functions import account_label_parts, cell_money, clean_date, customer_key, date_rejected, money_cell

SNAP = ["tenant_id", "as_of_date"]
# Rule tables are tiny and fixed; refuse to broadcast one that is not.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a side only when its row count is proven small; else let the planner choose.

    Callers check a table once and reuse the returned DataFrame.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


# --- per-cell audits -----------------------------------------------------------------------

def money_cells(grid: DataFrame) -> DataFrame:
    """Every cell in a money column of the AR reports, parsed: value or reject.

    All rows count, so a column title is a reject and a blank cell a null.  Aging
    Summaries come in two layouts; the place of the title of the total tells which one a file has.
    """
    summaries = grid.filter(F.col("report_type") == AGING_SUMMARY).withColumn(
        "_total", F.max(F.array_position("cells", F.lit("TOTAL"))).over(Window.partitionBy("path"))
    )
    t = F.col("report_type")
    columns = {
        AGING_DETAIL: [DETAIL_COLUMNS["balance"]],
        OPEN_INVOICES: [OPEN_INVOICE_COLUMNS["balance"]],
        CUSTOMER_BALANCE_DETAIL: [CBD_COLUMNS["amount"], CBD_COLUMNS["balance"]],
    }

    def literal(idx):
        return F.array(*[F.lit(i) for i in idx])

    compact = F.col("_total") == SUMMARY_COMPACT_COLUMNS[-1] + 1
    placed = summaries.withColumn(
        "_cols", F.when(compact, literal(SUMMARY_COMPACT_COLUMNS)).otherwise(literal(SUMMARY_WIDE_COLUMNS))
    ).drop("_total")
    for report_type, idx in columns.items():
        placed = placed.unionByName(grid.filter(t == report_type).withColumn("_cols", literal(idx)))
    keys = ["tenant_id", "as_of_date", "report_type", "path", "row_idx"]
    cells = placed.select(*keys, "cells", F.explode("_cols").alias("col_idx")).filter(F.size("cells") > F.col("col_idx"))
    cells = cells.select(*keys, "col_idx", F.get("cells", F.col("col_idx")).alias("raw"))
    m = money_cell(F.col("raw"))
    return cells.select(*keys, "col_idx", "raw", m["value"].alias("value"), m["rejected"].alias("rejected"))


def workbook_money_cells(sheet_rows: DataFrame) -> DataFrame:
    """Cells of BS column 5 (sheet mode) and GL columns 19 and 21 (ledger mode)."""
    cells = sheet_rows.select("tenant_id", "as_of_date", "report_type", "path", "row_idx", F.inline("cells"))
    bs = cells.filter((F.col("report_type") == BALANCE_SHEET) & (F.col("col_idx") == BS_AMOUNT_COLUMN)).withColumn("mode", F.lit("bs"))
    gl = cells.filter(
        (F.col("report_type") == GENERAL_LEDGER) & F.col("col_idx").isin(GL_COLUMNS["amount"], GL_COLUMNS["balance"])
    ).withColumn("mode", F.lit("gl"))
    out = []
    for df, mode in ((bs, "bs"), (gl, "gl")):
        m = cell_money(F.col("kind"), F.col("value"), mode)
        out.append(df.select("path", "row_idx", "col_idx", "mode", m["value"].alias("value"), m["rejected"].alias("rejected")))
    return out[0].unionByName(out[1])


def date_cells(detail_rows: DataFrame, oi_rows: DataFrame) -> DataFrame:
    """Date and due-date cells of every item row, parsed or rejected."""
    out = None
    for df, layout in ((detail_rows, DETAIL_COLUMNS), (oi_rows, OPEN_INVOICE_COLUMNS)):
        part = df.filter(F.col("kind") == "item").select(
            "path", "row_idx",
            F.inline(
                F.array(
                    F.struct(F.lit(layout["date"]).alias("col_idx"), F.col("date_text").alias("raw")),
                    F.struct(F.lit(layout["due"]).alias("col_idx"), F.col("due_text").alias("raw")),
                )
            ),
        )
        out = part if out is None else out.unionByName(part)
    return out.select(
        "path", "row_idx", F.col("col_idx").cast("int").alias("col_idx"), "raw",
        clean_date(F.col("raw")).alias("value"), date_rejected(F.col("raw")).alias("rejected"),
    )


def customer_names(summary: DataFrame, detail: DataFrame, oi: DataFrame, cbd_rows: DataFrame) -> DataFrame:
    """Distinct customer names per tenant, in every spelling, with their join key."""
    subtotals = cbd_rows.filter((F.col("kind") == "subtotal") & F.col("rule").isNull())
    names = (
        summary.select("tenant_id", "customer_raw")
        .unionByName(detail.select("tenant_id", "customer_raw"))
        .unionByName(oi.select("tenant_id", "customer_raw"))
        .unionByName(subtotals.select("tenant_id", "customer_raw"))
        .filter(F.col("customer_raw").isNotNull())
        .distinct()
    )
    return names.withColumn("customer_key", customer_key(F.col("customer_raw")))


def account_labels(sheet_rows: DataFrame) -> DataFrame:
    """Distinct labels of GL column 1 and of each BS row's first text cell, split."""
    gl = sheet_rows.filter(F.col("report_type") == GENERAL_LEDGER).select(
        F.get(F.filter("cells", lambda c: (c["col_idx"] == GL_COLUMNS["account"]) & (c["kind"] == "text")), 0)["value"].alias("label")
    )
    bs = sheet_rows.filter(F.col("report_type") == BALANCE_SHEET).select(
        F.get(F.filter("cells", lambda c: c["kind"] == "text"), 0)["value"].alias("label")
    )
    labels = gl.unionByName(bs).filter(F.col("label").isNotNull()).distinct()
    number, name = account_label_parts(F.col("label"))
    return labels.select("label", number.isNotNull().alias("is_account"), number.alias("account_number"), name.alias("account_name"))


def cent_precision_audit(c, types: list[str] = AR_TYPES + CASH_TYPES) -> DataFrame:
    """Every parsed amount that is not a whole number of cents (never rounded here).

    The classified rows tell, from the amount as the file has it.  Only the files of the sides
    that ``types`` belong to are parsed.
    """
    base = ["tenant_id", "as_of_date", "report_type", "path", "row_idx"]

    def field(df, name, column):
        return df.filter("sub_cent").select(*base, F.lit(name).alias("field"), F.col(column).alias("value"))

    good = F.col("rule").isNull()
    parts = []
    if set(types) & set(AR_TYPES):
        parsed = [F.col("amounts")[i]["m"] for i in range(len(SUMMARY_FIELDS) + 1)]
        amounts = [F.struct(F.lit(f).alias("field"), m["value"].alias("value"), m["sub_cent"].alias("sub_cent")) for f, m in zip([*SUMMARY_FIELDS, "total"], parsed)]
        parts += [
            c.summary_rows.filter((F.col("kind") == "customer") & good).select(*base, F.inline(F.array(*amounts))).filter("sub_cent").drop("sub_cent"),
            field(c.detail_rows.filter((F.col("kind") == "item") & good), "open_balance", "open_balance"),
            field(c.oi_rows.filter((F.col("kind") == "item") & good), "open_balance", "open_balance"),
            field(c.endings, "ending", "amount"),
            field(c.summary_rows.filter((F.col("kind") == "grand") & good), "printed_total", "grand_total"),
        ]
        for df in (c.detail_rows, c.oi_rows, c.cbd_rows):
            parts.append(field(df.filter(F.col("kind").isin("subtotal", "grand") & good), "printed_total", "open_balance"))
    if set(types) & set(CASH_TYPES):
        parts += [field(c.bs_accounts, "amount", "amount"), field(c.gl_headers, "opening", "opening"), field(c.gl_transactions, "amount", "amount")]
    every = reduce(DataFrame.unionByName, parts).filter(F.col("report_type").isin(*types))
    return every.filter(F.col("value").isNotNull()).withColumn("rule", F.lit("money_precision"))


# --- row rules -------------------------------------------------------------------------------

def assign_direction(items: DataFrame, txn_rules: DataFrame) -> DataFrame:
    """Signed balance to positive amount and direction, or a rule.

    positive: > 0 is an increase; negative: < 0 is a decrease; either: the
    sign decides.  Zero or the wrong sign is 'sign_violation'; a type absent
    from the rules is 'unmapped_txn_type'.
    """
    rules = txn_rules.select(F.col("txn_type").alias("_type"), F.col("allowed_sign").alias("_sign"))
    joined = items.join(rules, items.txn_type == rules._type, "left")
    bal, sign = F.col("open_balance"), F.col("_sign")
    direction = (
        F.when((sign == "positive") & (bal > 0), F.lit(INCREASE))
        .when((sign == "negative") & (bal < 0), F.lit(DECREASE))
        .when((sign == "either") & (bal > 0), F.lit(INCREASE))
        .when((sign == "either") & (bal < 0), F.lit(DECREASE))
    )
    rule = F.when(sign.isNull(), F.lit("unmapped_txn_type")).when(direction.isNull(), F.lit("sign_violation"))
    return (
        joined.withColumn("direction", direction)
        .withColumn("amount", F.when(direction.isNotNull(), F.abs(bal)))
        .withColumn("rule", rule)
        .drop("_type", "_sign")
    )


def derive_aging_bucket(detail: DataFrame) -> DataFrame:
    """Recompute each detail item's bucket from its dates (advisory only)."""
    age = F.datediff(F.col("as_of_date"), F.coalesce("txn_date", "due_date"))
    derived = (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age <= 0, F.lit(BUCKETS[0]))
        .when(age <= 30, F.lit(BUCKETS[1]))
        .when(age <= 60, F.lit(BUCKETS[2]))
        .when(age <= 90, F.lit(BUCKETS[3]))
        .otherwise(F.lit(BUCKETS[4]))
    )
    return detail.select(
        "path", "row_idx", age.cast("int").alias("age_days"), derived.alias("derived_bucket"),
        F.col("bucket").alias("reported_bucket"),
        derived.eqNullSafe(F.col("bucket")).alias("agrees"),
        F.when(age.isNull(), F.lit("missing_dates")).alias("rule"),
    )


def classify_accounts(bs_accounts: DataFrame, gl_headers: DataFrame, account_roles: DataFrame) -> DataFrame:
    """Role of every account seen per file; only 'cash' is counted."""
    from tieout.operators.totals import with_roles

    seen = bs_accounts.select("path", "account_number").unionByName(gl_headers.select("path", "account_number")).distinct()
    return with_roles(seen, account_roles).select("path", "account_number", "role", "counted")


def unmapped_txn_types(detail: DataFrame, oi: DataFrame, txn_rules: DataFrame) -> DataFrame:
    """Distinct item types per snapshot without a direction rule, with item counts."""
    items = detail.select(*SNAP, "txn_type").unionByName(oi.select(*SNAP, "txn_type"))
    unknown = items.join(txn_rules.select("txn_type"), "txn_type", "left_anti")
    return unknown.groupBy(*SNAP, "txn_type").agg(F.count(F.lit(1)).alias("items"))


def refuse_quarantined_files(quarantine: DataFrame) -> DataFrame:
    """Files with any quarantined row, with the count and the first offender."""
    return quarantine.groupBy("path").agg(
        F.count(F.lit(1)).alias("quarantined"), F.min(F.struct("row_idx", "rule")).alias("first")
    ).select(
        "path", F.lit("quarantined_file").alias("rule"), "quarantined",
        F.col("first.row_idx").alias("first_row_idx"), F.col("first.rule").alias("first_rule"),
    )


def quarantine_by_rule(quarantine: DataFrame, chosen: DataFrame) -> DataFrame:
    """Quarantined rows counted per tenant, report type and rule, with the snapshots they are in."""
    keys = ["tenant_id", "report_type"]
    sent = chosen.groupBy(*keys).agg(F.countDistinct("as_of_date").alias("sent_snapshots"))
    bad = quarantine.groupBy(*keys, "rule").agg(
        F.count(F.lit(1)).alias("bad_rows"),
        F.countDistinct("as_of_date").alias("snapshots"),
        F.min("as_of_date").alias("first_as_of_date"),
        F.max("as_of_date").alias("last_as_of_date"),
    )
    return bad.join(sent, keys).select(*keys, "rule", "bad_rows", "snapshots", "sent_snapshots", "first_as_of_date", "last_as_of_date")

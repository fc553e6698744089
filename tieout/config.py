"""Fixed vocabulary and defaults shared by every module.

Values here must match the exports the engine reads: bucket labels, report
layouts (column positions), name needles and the one-cent tolerance.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

# Money is exact: DECIMAL(19,4) at rest, never a float.
MONEY = T.DecimalType(19, 4)
# Wide decimal used while parsing, so precision is never lost before audits.
EXACT = T.DecimalType(38, 18)

# Two amounts "tie" when they differ by at most one cent (inclusive).
TOLERANCE = Decimal("0.01")

# The five aging bucket labels, exactly as the exports print them, in order.
BUCKETS = ["Current", "1 - 30", "31 - 60", "61 - 90", "> 90"]
# Snapshot rows add a sixth label holding the customer total.
TOTAL_BUCKET = "Total"
SNAPSHOT_BUCKETS = BUCKETS + [TOTAL_BUCKET]
# Column names used for the five buckets in flattened summaries.
SUMMARY_FIELDS = ["current", "d1_30", "d31_60", "d61_90", "over_90"]
# Column names used for the five buckets in marts.
MART_BUCKET_COLUMNS = [
    "bucket_current",
    "bucket_1_30",
    "bucket_31_60",
    "bucket_61_90",
    "bucket_over_90",
]

# Report types.
AGING_SUMMARY = "aging_summary"
AGING_DETAIL = "aging_detail"
OPEN_INVOICES = "open_invoices"
CUSTOMER_BALANCE_DETAIL = "customer_balance_detail"
BALANCE_SHEET = "balance_sheet"
GENERAL_LEDGER = "general_ledger"
AR_TYPES = [AGING_SUMMARY, AGING_DETAIL, OPEN_INVOICES, CUSTOMER_BALANCE_DETAIL]
CASH_TYPES = [BALANCE_SHEET, GENERAL_LEDGER]
# Order in which reports are read when the first sighting of a customer wins.
REPORT_RANK = {AGING_SUMMARY: 1, AGING_DETAIL: 2, OPEN_INVOICES: 3, CUSTOMER_BALANCE_DETAIL: 4}

# File-name needles that recognise a report type (matched on the lower-cased
# name).  Columns: report type, file extension, priority, needles that must
# all occur.  Lower priority wins; among equal priority the first name in
# byte order wins.
REPORT_NEEDLES = [
    (AGING_SUMMARY, "csv", 1, ["aging", "summary"]),
    (AGING_DETAIL, "csv", 1, ["aging", "detail"]),
    (OPEN_INVOICES, "csv", 1, ["openinvoices"]),
    (CUSTOMER_BALANCE_DETAIL, "csv", 1, ["customerbalancedetail"]),
    (BALANCE_SHEET, "xlsx", 1, ["bs"]),
    (BALANCE_SHEET, "xlsx", 2, ["balance"]),
    (GENERAL_LEDGER, "xlsx", 1, ["general", "ledger"]),
    (GENERAL_LEDGER, "xlsx", 2, ["gl"]),
]

# Fixed column positions (0-based) of the CSV exports.
DETAIL_COLUMNS = {
    "section": 0, "type": 3, "date": 5, "num": 7, "po": 9, "name": 11,
    "terms": 13, "due": 15, "aging": 17, "balance": 19,
}
OPEN_INVOICE_COLUMNS = {
    "customer": 1, "type": 4, "date": 6, "num": 8, "po": 10, "terms": 12,
    "due": 14, "aging": 16, "balance": 18,
}
# Aging Summaries have empty columns between the amounts, or, in the compact form, none.
SUMMARY_WIDE_COLUMNS = [2, 4, 6, 8, 10, 12]
SUMMARY_COMPACT_COLUMNS = [1, 2, 3, 4, 5, 6]
CBD_COLUMNS = {"customer": 1, "type": 4, "date": 6, "num": 8, "account": 10, "amount": 12, "balance": 14}

# Fixed column positions (0-based) of the workbook exports.
GL_COLUMNS = {"account": 1, "type": 7, "date": 9, "name": 13, "amount": 19, "balance": 21}
BS_AMOUNT_COLUMN = 5

# Account roles; only "cash" is counted, petty and undeposited are shown beside it.
CASH_ROLE = "cash"
PETTY_ROLE = "petty"
UNDEPOSITED_ROLE = "undeposited"
AR_ROLE = "ar"

# Directions of the ledger.
INCREASE = "increase"
DECREASE = "decrease"

# How many customers the top-overdue mart keeps per tenant.
TOP_OVERDUE_SIZE = 10

# Names of the six AR checks and three cash checks, in gate order.
AR_CHECKS = [
    (1, "ar_keystone"),
    (2, "balance_detail_total"),
    (3, "detail_total"),
    (4, "bucket_integrity"),
    (5, "open_items_gap"),
    (6, "per_customer"),
]
CASH_CHECKS = [
    (1, "cash_keystone"),
    (2, "account_coverage"),
    (3, "per_account"),
]

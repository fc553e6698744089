"""Queries over the landed files: scans, flattened reports, audits, totals,
checks and the two file gates.  Each takes a session and the folder holding
the landing tables, and returns a DataFrame (nothing is collected)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.config import AGING_SUMMARY, CASH_TYPES
from tieout.operators import checks as chk
from tieout.operators import coverage, quality, totals, worklist
from tieout.plans.context import Close, shared_close
from tieout.sources import fingerprint
from tieout.sources.decoding import decode_files as _decode
from tieout.sources.xlsx_grid import xlsx_cell_grid as _cells

SNAP = ["tenant_id", "as_of_date"]


# --- scans ---------------------------------------------------------------------------------

def discover_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The one file each report of a snapshot is read from, chosen by name needles."""
    return shared_close(spark, folder).chosen


def missing_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Required report types a snapshot lacks (four AR, two cash)."""
    return shared_close(spark, folder).missing


def fingerprint_files(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 of every landed file and its rank among same-content copies."""
    return fingerprint.fingerprint_files(shared_close(spark, folder).files)


def decode_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding label and decoded text of every CSV export; workbooks 'xlsx'."""
    return _decode(shared_close(spark, folder).files).select("path", "encoding", "refused", "text")


def csv_cell_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered cell rows of every chosen CSV export."""
    return shared_close(spark, folder).csv_grid.select("path", "row_idx", "cells").dropDuplicates(["path", "row_idx"])


def xlsx_cell_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Typed non-empty cells of every chosen workbook's active sheet."""
    rows = shared_close(spark, folder).sheet_rows.dropDuplicates(["path", "row_idx"])
    return _cells(rows)


# --- flattened reports -----------------------------------------------------------------------

def flatten_aging_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer of each chosen Aging Summary."""
    return shared_close(spark, folder).summary.drop("tenant_id", "as_of_date", "report_type")


def flatten_aging_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Open items of each chosen Aging Detail with their reported bucket."""
    return shared_close(spark, folder).detail.drop("tenant_id", "as_of_date", "report_type")


def flatten_open_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Open items of each chosen Open Invoices report under their customer."""
    return shared_close(spark, folder).open_invoices.drop("tenant_id", "as_of_date", "report_type", "bucket")


def customer_ending_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Ending balance per customer from each chosen Customer Balance Detail."""
    return shared_close(spark, folder).endings.select("path", "customer_key", "amount")


def printed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Grand, bucket and customer totals printed by each chosen AR report."""
    return shared_close(spark, folder).printed.select("path", "report_type", "level", "label", "amount")


def flatten_balance_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf accounts of each chosen Balance Sheet with their nearest group."""
    return shared_close(spark, folder).bs_accounts.select("path", "row_idx", "account_number", "account_name", "amount", "group_label")


def balance_sheet_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """As-of label and date of each chosen Balance Sheet."""
    return shared_close(spark, folder).bs_as_of.select("path", "label", "as_of", "matches_folder")


def gl_account_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Account headers of each chosen General Ledger with opening and cash flag."""
    return shared_close(spark, folder).gl_headers.select("path", "account_number", "account_name", "opening", "is_cash", "row_idx")


def gl_cash_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Counted transactions inside cash account blocks of each chosen ledger."""
    return shared_close(spark, folder).gl_transactions.select("path", "row_idx", "account_number", "txn_type", "txn_date", "name", "amount")


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed rows of chosen AR files and Balance Sheets, first rule each."""
    return shared_close(spark, folder).quarantine.select("path", "row_idx", "rule", "reason", "raw")


def tenant_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """What each tenant of the directory sends, what it never sent and how old its newest detail is."""
    c = shared_close(spark, folder)
    return coverage.tenant_coverage(c.tenants, c.file_meta, c.chosen)


# --- cleansing audits ------------------------------------------------------------------------

def clean_money(spark: SparkSession, folder: str) -> DataFrame:
    """Every money cell of the chosen AR exports as an exact decimal or a reject."""
    c = shared_close(spark, folder)
    cells = quality.money_cells(c.csv_grid)
    return cells.select("path", "row_idx", "col_idx", "raw", "value", "rejected").dropDuplicates(["path", "row_idx", "col_idx"])


def clean_cell_money(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook amount cells as decimals, sheet and ledger rules differing."""
    return quality.workbook_money_cells(shared_close(spark, folder).sheet_rows)


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date cells of every item row of the chosen item reports."""
    c = shared_close(spark, folder)
    return quality.date_cells(c.detail_rows, c.oi_rows).dropDuplicates(["path", "row_idx", "col_idx"])


def customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Join key of every customer name seen in the chosen AR exports."""
    c = shared_close(spark, folder)
    return quality.customer_names(c.summary, c.detail, c.open_invoices, c.cbd_rows)


def split_account_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook account labels split into number and name."""
    return quality.account_labels(shared_close(spark, folder).sheet_rows)


def cent_precision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed amounts that are not whole cents, flagged 'money_precision'."""
    return quality.cent_precision_audit(shared_close(spark, folder)).select("path", "row_idx", "field", "value", "rule")


def assign_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Positive amount and direction of every open item, or the rule it breaks."""
    c = shared_close(spark, folder)
    items = c.detail.unionByName(c.open_invoices)
    return quality.assign_direction(items, c.txn_rules).select("path", "row_idx", "txn_type", "amount", "direction", "rule")


def derive_aging_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket recomputed from dates for each detail item, compared with the report."""
    return quality.derive_aging_bucket(shared_close(spark, folder).detail)


def classify_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every account on the chosen Balance Sheets and ledgers."""
    c = shared_close(spark, folder)
    return quality.classify_accounts(c.bs_accounts, c.gl_headers, c.account_roles)


def unmapped_txn_types(spark: SparkSession, folder: str) -> DataFrame:
    """Item types per snapshot without a direction rule (a warning)."""
    c = shared_close(spark, folder)
    return quality.unmapped_txn_types(c.detail, c.open_invoices, c.txn_rules)


def refuse_quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen files refused because a row of theirs is quarantined."""
    return quality.refuse_quarantined_files(shared_close(spark, folder).quarantine)


# --- totals ----------------------------------------------------------------------------------

def ar_total_from_items(spark: SparkSession, folder: str) -> DataFrame:
    """AR per snapshot as the sum of signed Aging Detail balances."""
    c = shared_close(spark, folder)
    return totals.ar_total_from_items(c.chosen, c.detail)


def ar_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Aging Detail balances per reported bucket and snapshot."""
    return totals.ar_by_bucket(shared_close(spark, folder).detail)


def summary_bucket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Five bucket totals of each Aging Summary, summed over customer rows."""
    c = shared_close(spark, folder)
    return totals.summary_bucket_totals(c.chosen, c.summary)


def balance_detail_total(spark: SparkSession, folder: str) -> DataFrame:
    """Customer Balance Detail total per snapshot (printed, else endings)."""
    c = shared_close(spark, folder)
    return totals.balance_detail_total(c.chosen, c.printed, c.endings)


def cash_ending_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Opening plus counted transactions per cash account of each ledger."""
    return shared_close(spark, folder).cash_endings.select("path", "account_number", "opening", "ending", "txn_count")


def gl_cash_total(spark: SparkSession, folder: str) -> DataFrame:
    """GL cash total per snapshot."""
    c = shared_close(spark, folder)
    return totals.gl_cash_total(c.chosen, c.cash_endings)


def cash_control_total(spark: SparkSession, folder: str) -> DataFrame:
    """Balance Sheet cash total per snapshot, petty and undeposited beside it."""
    c = shared_close(spark, folder)
    return totals.cash_control_total(c.chosen, c.bs_accounts, c.account_roles)


def ledger_ar_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Receivables of the Aging Summary against those of the Balance Sheet, as a note."""
    c = shared_close(spark, folder)
    return totals.ledger_ar_gap(c.chosen, c.printed, c.bs_accounts, c.account_roles)


# --- checks ----------------------------------------------------------------------------------

def _ar_check(spark, folder, no):
    return shared_close(spark, folder).ar_checks().filter(F.col("check_no") == no)


def check_ar_keystone(spark: SparkSession, folder: str) -> DataFrame:
    """AR check 1: detail item total ties to the summary's printed grand total."""
    return _ar_check(spark, folder, 1).select(*SNAP, "control", "computed", "delta", "passed")


def check_balance_detail_total(spark: SparkSession, folder: str) -> DataFrame:
    """AR check 2: CBD total ties to the control, skipped when a side is missing."""
    return _ar_check(spark, folder, 2).select(*SNAP, "control", "cbd_total", "delta", "passed", "skipped")


def check_detail_total(spark: SparkSession, folder: str) -> DataFrame:
    """AR check 3: the detail's printed grand total ties to the control."""
    return _ar_check(spark, folder, 3).select(*SNAP, "control", "printed", "delta", "passed")


def check_bucket_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """AR check 4: bucket sums tie to the control and summary buckets to detail buckets."""
    return _ar_check(spark, folder, 4).select(*SNAP, "passed", "failed_buckets")


def post_period_items(spark: SparkSession, folder: str) -> DataFrame:
    """Detail items absent from Open Invoices (paid after the as-of date)."""
    c = shared_close(spark, folder)
    return chk.post_period_items(c.detail, c.open_invoices).select(*SNAP, "customer_key", "num", "open_balance")


def check_open_items_gap(spark: SparkSession, folder: str) -> DataFrame:
    """AR check 5: the detail-to-open-invoices gap is explained by post-period payments."""
    return _ar_check(spark, folder, 5).select(
        *SNAP, "dedup_detail", "oi_total", "post_period", "post_period_count", F.col("delta").alias("residual"), "passed"
    )


def check_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """AR check 6: each summary customer's total ties to its detail sum."""
    return _ar_check(spark, folder, 6).select(*SNAP, "mismatches", "passed")


def untied_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customers that make the per-customer check fail, with both amounts."""
    c = shared_close(spark, folder)
    return chk.untied_customers(c.summary, c.detail)


def quarantine_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed rows per tenant, report type and rule: which exports keep arriving broken."""
    c = shared_close(spark, folder)
    return quality.quarantine_by_rule(c.quarantine, c.chosen)


def ar_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The six AR checks per snapshot, the control and the verdict."""
    return chk.ar_gate_rows(shared_close(spark, folder).ar_checks())


def _cash_check(spark, folder, no):
    return shared_close(spark, folder).cash_checks().filter(F.col("check_no") == no)


def check_cash_keystone(spark: SparkSession, folder: str) -> DataFrame:
    """Cash check 1: GL cash total ties to Balance Sheet cash total."""
    return _cash_check(spark, folder, 1).select(*SNAP, "gl_total", "bs_total", "delta", "passed")


def check_account_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Cash check 2: both sides hold the same cash accounts."""
    return _cash_check(spark, folder, 2).select(*SNAP, "gl_only", "bs_only", "passed")


def check_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Cash check 3: every cash account on both sides ties."""
    return _cash_check(spark, folder, 3).select(*SNAP, "mismatched", "passed")


def cash_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The three cash checks per snapshot, both totals and the verdict."""
    return shared_close(spark, folder).cash_checks().select(*SNAP, "check_no", "name", "passed", "delta", "gl_total", "bs_total", "verdict")


# --- file gates ------------------------------------------------------------------------------

def ar_files_to_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Whole AR file gate: landed exports to six checks per snapshot, nothing loaded.

    Files are discovered, decoded and flattened; quarantined rows are left
    out of every sum; unknown transaction types are listed as a warning
    (see ``unmapped_txn_types``); a snapshot missing its summary, detail or
    open invoices fails all six checks.
    """
    return chk.ar_gate_rows(shared_close(spark, folder).ar_checks(missing_fails_all=True))


def cash_files_to_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Whole cash file gate: workbooks to three checks per snapshot."""
    return shared_close(spark, folder).cash_checks(missing_fails_all=True).select(
        *SNAP, "check_no", "name", "passed", "delta", "gl_total", "bs_total", "verdict"
    )


def close_worklist_job(spark: SparkSession, folder: str) -> DataFrame:
    """One list of all that is wrong with each month-end: missing reports, bad rows and figures that do not tie."""
    c = shared_close(spark, folder)
    metrics = c._staged("worklist_metrics", chk.ar_metrics(c.ar_inputs(), c.tolerance))
    summaries = c.chosen.filter(F.col("report_type") == AGING_SUMMARY).select(*SNAP, "path")
    untied = chk.untied_customers(c.summary, c.detail, c.tolerance).join(summaries, SNAP)
    workbooks = c.chosen.filter(F.col("report_type").isin(*CASH_TYPES))
    return (
        worklist.missing_files(c.missing, workbooks)
        .unionByName(worklist.bad_rows(c.quarantine, c.directed, quality.cent_precision_audit(c)))
        .unionByName(worklist.failed_ar_checks(metrics, chk.ar_checks(metrics, c.tolerance), untied, c.tolerance))
        .unionByName(worklist.failed_cash_checks(c.cash_inputs(), c.cash_checks()))
    )

"""Everything to be fixed before a month-end can close, as one list.

Each part names the smallest thing at fault: a missing report, a row of a file, a bucket, a customer or
an account.  All parts have the same columns (``WORKLIST``); those that do not apply are null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.config import BUCKETS, MONEY, SUMMARY_FIELDS
from tieout.operators.checks import CashInputs, zero

SNAP = ["tenant_id", "as_of_date"]
WORKLIST = {"problem": "string", "path": "string", "row_idx": "int", "subject": "string", "difference": "decimal(19,4)"}


def _problems(rows: DataFrame, **columns: Column) -> DataFrame:
    return rows.select(*SNAP, *[columns.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in WORKLIST.items()])


def missing_files(missing: DataFrame, chosen_workbooks: DataFrame) -> DataFrame:
    """Report types a snapshot lacks; a workbook only counts as missing where the other one exists."""
    half = missing.filter("side = 'cash'").join(chosen_workbooks.select(*SNAP).distinct(), SNAP, "left_semi")
    return _problems(missing.filter("side = 'ar'").unionByName(half), problem=F.lit("missing_report"), subject=F.col("report_type"))


def bad_rows(*findings: DataFrame) -> DataFrame:
    """Rows of files that block a load, once per rule, from tables with tenant_id, as_of_date, path, row_idx, rule."""
    every = reduce(DataFrame.unionByName, [f.filter("rule IS NOT NULL").select(*SNAP, "path", "row_idx", "rule") for f in findings])
    return _problems(every.distinct(), problem=F.col("rule"), path=F.col("path"), row_idx=F.col("row_idx"))


def failed_ar_checks(metrics: DataFrame, checks: DataFrame, untied: DataFrame, tolerance) -> DataFrame:
    """Failed receivables checks of snapshots with summary, detail and open invoices.

    Check 4 is told by its buckets, check 6 by the customers that do not tie.  ``metrics`` and ``checks``
    are those of the gate; ``untied`` has the untied customers with the path of their summary.
    """
    whole = metrics.filter("has_summary AND has_detail AND has_open_invoices")
    failed = checks.filter("NOT passed").join(whole.select(*SNAP), SNAP, "left_semi")
    single = failed.filter("check_no <> 6 AND (check_no <> 4 OR size(failed_buckets) = 0)")
    by_bucket = [
        F.struct(F.lit(label).alias("bucket"), (F.coalesce(f"s_{f}", zero()) - F.coalesce(f"d_{f}", zero())).cast(MONEY).alias("difference"))
        for label, f in zip(BUCKETS, SUMMARY_FIELDS)
    ]
    buckets = whole.select(*SNAP, F.inline(F.array(*by_bucket))).filter(F.abs("difference") > F.lit(tolerance))
    customers = untied.join(whole.select(*SNAP), SNAP, "left_semi")
    difference = F.col("difference")
    return (
        _problems(single, problem=F.concat(F.lit("ar_"), F.col("check_no")), difference=F.col("delta"))
        .unionByName(_problems(buckets, problem=F.lit("ar_4"), subject=F.col("bucket"), difference=difference))
        .unionByName(_problems(customers, problem=F.lit("ar_6"), path=F.col("path"), row_idx=F.col("row_idx"), subject=F.col("customer_key"), difference=difference))
    )


def failed_cash_checks(inputs: CashInputs, checks: DataFrame) -> DataFrame:
    """Failed cash checks of snapshots with both workbooks; checks 2 and 3 are told by their accounts."""
    whole = inputs.snapshots.filter("has_gl AND has_bs").select(*SNAP)
    failed = checks.filter("NOT passed").join(whole, SNAP, "left_semi")
    listed = F.when(F.col("check_no") == 2, F.concat("gl_only", "bs_only")).when(F.col("check_no") == 3, F.col("mismatched"))
    accounts = failed.select(*SNAP, "check_no", F.explode(listed).alias("account_number"))
    key = [*SNAP, "account_number"]
    ledger, sheet = inputs.gl.select(*key, F.col("amount").alias("ledger")), inputs.bs.select(*key, F.col("amount").alias("sheet"))
    amounts = accounts.join(ledger, key, "left").join(sheet, key, "left")
    problem = F.concat(F.lit("cash_"), F.col("check_no"))
    return _problems(failed.filter("check_no = 1"), problem=problem, difference=F.col("delta")).unionByName(
        _problems(amounts, problem=problem, subject=F.col("account_number"), difference=F.coalesce("sheet", zero()) - F.coalesce("ledger", zero()))
    )

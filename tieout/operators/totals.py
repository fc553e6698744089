"""Aggregations: receivables and cash totals per snapshot, file or account.

A sum over no rows is 0, so every aggregate is left-joined to the list of
files or snapshots it describes and coalesced.  All sums are cast back to
DECIMAL(19,4) (Spark widens them).  Aggregates are partial (map-side) first,
so a hot tenant or customer costs one small record per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.config import (
    AGING_DETAIL,
    AGING_SUMMARY,
    AR_ROLE,
    BALANCE_SHEET,
    BUCKETS,
    CASH_ROLE,
    CUSTOMER_BALANCE_DETAIL,
    GENERAL_LEDGER,
    MONEY,
    PETTY_ROLE,
    SUMMARY_FIELDS,
    UNDEPOSITED_ROLE,
)

SNAP = ["tenant_id", "as_of_date"]


def zero() -> F.Column:
    """A DECIMAL(19,4) zero."""
    return F.lit(0).cast(MONEY)


def money_sum(c) -> F.Column:
    return F.sum(c).cast(MONEY)


def snapshots_with(chosen: DataFrame, report_type: str) -> DataFrame:
    return chosen.filter(F.col("report_type") == report_type).select(*SNAP).distinct()


def ar_total_from_items(chosen: DataFrame, detail: DataFrame) -> DataFrame:
    """AR per snapshot with a chosen Aging Detail: the sum of its item balances."""
    sums = detail.groupBy(*SNAP).agg(money_sum("open_balance").alias("computed_ar"), F.count(F.lit(1)).alias("items"))
    return snapshots_with(chosen, AGING_DETAIL).join(sums, SNAP, "left").select(
        *SNAP, F.coalesce("computed_ar", zero()).alias("computed_ar"), F.coalesce("items", F.lit(0)).cast("bigint").alias("items")
    )


def ar_by_bucket(detail: DataFrame) -> DataFrame:
    """Detail balances per reported bucket; items before any section are left out."""
    return detail.filter(F.col("bucket").isNotNull()).groupBy(*SNAP, "bucket").agg(money_sum("open_balance").alias("amount"))


def summary_bucket_totals(chosen: DataFrame, summary: DataFrame) -> DataFrame:
    """Five bucket totals per chosen Aging Summary, summed over its customer rows."""
    sums = summary.groupBy(*SNAP).agg(*[money_sum(f).alias(f) for f in SUMMARY_FIELDS])
    wide = snapshots_with(chosen, AGING_SUMMARY).join(sums, SNAP, "left")
    pairs = F.array(*[F.struct(F.lit(b).alias("bucket"), F.coalesce(F.col(f), zero()).alias("amount")) for b, f in zip(BUCKETS, SUMMARY_FIELDS)])
    return wide.select(*SNAP, F.inline(pairs))


def printed_grand(chosen: DataFrame, printed: DataFrame, report_type: str, name: str) -> DataFrame:
    """The printed grand total of each snapshot's chosen report of one type."""
    return printed.filter((F.col("report_type") == report_type) & (F.col("level") == "grand")).select(
        *SNAP, F.col("amount").alias(name)
    )


def balance_detail_total(chosen: DataFrame, printed: DataFrame, endings: DataFrame) -> DataFrame:
    """CBD total per snapshot: printed grand total, else the sum of endings, else null."""
    grand = printed_grand(chosen, printed, CUSTOMER_BALANCE_DETAIL, "printed")
    sums = endings.groupBy(*SNAP).agg(money_sum("amount").alias("ending_sum"))
    base = snapshots_with(chosen, CUSTOMER_BALANCE_DETAIL).join(grand, SNAP, "left").join(sums, SNAP, "left")
    return base.select(
        *SNAP,
        F.coalesce("printed", "ending_sum").alias("total"),
        F.when(F.col("printed").isNotNull(), F.lit("printed")).when(F.col("ending_sum").isNotNull(), F.lit("endings")).alias("source"),
    )


def cash_ending_balances(gl_headers: DataFrame, gl_transactions: DataFrame) -> DataFrame:
    """Per cash account header (last one wins): opening plus counted transactions.

    Only transactions of the block opened by that last header count, so a
    repeated header replaces the earlier block.
    """
    cash = gl_headers.filter("is_cash")
    moves = gl_transactions.groupBy("path", "account_number", "header_row").agg(
        money_sum("amount").alias("moved"), F.count(F.lit(1)).alias("n")
    )
    joined = cash.join(
        moves,
        (cash.path == moves.path) & (cash.account_number == moves.account_number) & (cash.row_idx == moves.header_row),
        "left",
    )
    return joined.select(
        cash.tenant_id, cash.as_of_date, cash.path, cash.account_number, cash.account_name, cash.opening,
        (cash.opening + F.coalesce(moves.moved, zero())).cast(MONEY).alias("ending"),
        F.coalesce(moves.n, F.lit(0)).cast("int").alias("txn_count"),
    )


def gl_cash_total(chosen: DataFrame, cash_endings: DataFrame) -> DataFrame:
    """GL cash total per snapshot with a chosen ledger: the sum of cash endings."""
    sums = cash_endings.groupBy(*SNAP).agg(money_sum("ending").alias("total"), F.count(F.lit(1)).alias("accounts"))
    return snapshots_with(chosen, GENERAL_LEDGER).join(sums, SNAP, "left").select(
        *SNAP, F.coalesce("total", zero()).alias("total"), F.coalesce("accounts", F.lit(0)).cast("int").alias("accounts")
    )


def with_roles(accounts: DataFrame, account_roles: DataFrame) -> DataFrame:
    """Add ``role`` (the account's role, 'other' when it has none) and ``counted``."""
    roles = account_roles.select(F.col("account_number").alias("_n"), F.col("account_role").alias("_role"))
    joined = accounts.join(roles, accounts.account_number == roles._n, "left")
    role = F.coalesce(F.col("_role"), F.lit("other"))
    return joined.withColumn("role", role).withColumn("counted", role == CASH_ROLE).drop("_n", "_role")


def bs_cash_by_account(bs_accounts: DataFrame, account_roles: DataFrame) -> DataFrame:
    """Balance Sheet amount per cash account and snapshot; the last row wins."""
    cash = with_roles(bs_accounts, account_roles).filter("counted")
    return cash.groupBy(*SNAP, "path", "account_number").agg(F.max_by("amount", "row_idx").alias("amount"))


def cash_control_total(chosen: DataFrame, bs_accounts: DataFrame, account_roles: DataFrame) -> DataFrame:
    """BS cash per snapshot (a repeated account counts twice), petty and undeposited beside it."""
    roled = with_roles(bs_accounts, account_roles)
    sums = roled.groupBy(*SNAP).agg(
        money_sum(F.when(F.col("role") == CASH_ROLE, F.col("amount"))).alias("cash_total"),
        money_sum(F.when(F.col("role") == PETTY_ROLE, F.col("amount"))).alias("petty_total"),
        money_sum(F.when(F.col("role") == UNDEPOSITED_ROLE, F.col("amount"))).alias("undeposited_total"),
    )
    last = bs_cash_by_account(bs_accounts, account_roles).groupBy(*SNAP).agg(
        F.map_from_entries(F.collect_list(F.struct("account_number", "amount"))).alias("by_account")
    )
    base = snapshots_with(chosen, BALANCE_SHEET).join(sums, SNAP, "left").join(last, SNAP, "left")
    empty = F.create_map().cast("map<string,decimal(19,4)>")
    return base.select(
        *SNAP,
        F.coalesce("cash_total", zero()).alias("cash_total"),
        F.coalesce("petty_total", zero()).alias("petty_total"),
        F.coalesce("undeposited_total", zero()).alias("undeposited_total"),
        F.coalesce("by_account", empty).alias("by_account"),
    )


def ledger_ar_gap(chosen: DataFrame, printed: DataFrame, bs_accounts: DataFrame, account_roles: DataFrame) -> DataFrame:
    """Receivables of the Aging Summary minus those of the Balance Sheet, per snapshot with either report.

    The first receivables account of a sheet counts.  A gap is expected: it is a note, not a check.
    """
    snapshots = chosen.filter(F.col("report_type").isin(AGING_SUMMARY, BALANCE_SHEET)).select("tenant_id", "as_of_date").distinct()
    aging = printed_grand(chosen, printed, AGING_SUMMARY, "aging_ar")
    ledger = with_roles(bs_accounts, account_roles).filter(F.col("role") == AR_ROLE).groupBy("tenant_id", "as_of_date").agg(
        F.min_by("amount", "row_idx").alias("ledger_ar")
    )
    keys = ["tenant_id", "as_of_date"]
    return snapshots.join(aging, keys, "left").join(ledger, keys, "left").select(
        *keys, "aging_ar", "ledger_ar", (F.col("aging_ar") - F.col("ledger_ar")).cast(MONEY).alias("gap")
    )

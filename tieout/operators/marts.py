"""Snapshot selection and the published marts.

Marts read only the canonical tables.  AR marts take their amounts from the
current Aging Summary batch; every ranking has a full tie-break so results
repeat.  Latest-per-group choices are windows partitioned by tenant or
snapshot (small, already-aggregated inputs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import AGING_SUMMARY, AR_TYPES, BUCKETS, GENERAL_LEDGER, MART_BUCKET_COLUMNS, MONEY, TOP_OVERDUE_SIZE, TOTAL_BUCKET
from tieout.operators.canonical import Canonical
from tieout.operators.ranking import rank_within
from tieout.operators.totals import zero

SNAP = ["tenant_id", "as_of_date"]


def snapshot_batches(canon: Canonical) -> DataFrame:
    """Newest loaded batch of each AR type for every complete snapshot."""
    ar = canon.batches.filter((F.col("status") == "loaded") & F.col("report_type").isin(*AR_TYPES))
    complete = ar.groupBy(*SNAP).agg(F.countDistinct("report_type").alias("n")).filter(F.col("n") == len(AR_TYPES))
    w = Window.partitionBy(*SNAP, "report_type").orderBy(F.col("received_at").desc(), F.col("batch_id").desc())
    return (
        ar.join(complete.select(*SNAP), SNAP, "left_semi")
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*SNAP, "report_type", "batch_id")
    )


def current_batches(snapshots: DataFrame) -> DataFrame:
    """The four batches of each tenant's latest complete snapshot."""
    latest = F.max("as_of_date").over(Window.partitionBy("tenant_id"))
    return snapshots.withColumn("_latest", latest).filter(F.col("as_of_date") == F.col("_latest")).drop("_latest")


def _summary_buckets(canon: Canonical, batches: DataFrame) -> DataFrame:
    """Per summary batch and customer: the five bucket columns and total (absent 0)."""
    summary_batches = batches.filter(F.col("report_type") == AGING_SUMMARY).select(*SNAP, "batch_id")
    rows = canon.aging_snapshots.drop("tenant_id", "as_of_date").join(summary_batches, "batch_id")
    sums = [F.coalesce(F.sum(F.when(F.col("bucket") == b, F.col("amount"))), zero()).cast(MONEY).alias(c) for b, c in zip(BUCKETS, MART_BUCKET_COLUMNS)]
    total = F.coalesce(F.sum(F.when(F.col("bucket") == TOTAL_BUCKET, F.col("amount"))), zero()).cast(MONEY).alias("total")
    return rows.groupBy(*SNAP, "batch_id", "customer_key").agg(*sums, total)


def customer_aging(canon: Canonical, current: DataFrame) -> DataFrame:
    """Aging per customer of each tenant's current snapshot."""
    per = _summary_buckets(canon, current)
    named = per.join(canon.customers.select("tenant_id", "customer_key", "customer_id", "raw_name"), ["tenant_id", "customer_key"], "left")
    overdue = (F.col("bucket_31_60") + F.col("bucket_61_90") + F.col("bucket_over_90")).cast(MONEY)
    return named.select(*SNAP, "customer_id", "raw_name", F.col("customer_key").alias("normalized_name"), *MART_BUCKET_COLUMNS, "total", overdue.alias("overdue_31_plus"))


def ar_aging_by_customer(aging: DataFrame) -> DataFrame:
    """Number each tenant's customers by overdue amount; one tenant may hold most of them."""
    return rank_within(aging, ["tenant_id"], [F.col("overdue_31_plus").desc(), F.col("normalized_name").asc()], "overdue_rank")


def top_overdue(aging: DataFrame, size: int = TOP_OVERDUE_SIZE) -> DataFrame:
    """The most overdue customers per tenant (overdue > 0), top ``size``.

    A row number with an upper bound is cut down on each task before the shuffle,
    so a tenant with very many customers sends only a few.
    """
    order = Window.partitionBy("tenant_id").orderBy(F.col("overdue_31_plus").desc(), F.col("normalized_name"))
    return (
        aging.filter(F.col("overdue_31_plus") > 0)
        .withColumn("overdue_rank", F.row_number().over(order))
        .filter(F.col("overdue_rank") <= size)
        .select(*SNAP, "customer_id", "raw_name", "normalized_name", "bucket_31_60", "bucket_61_90", "bucket_over_90", "total", "overdue_31_plus", "overdue_rank")
    )


def ar_totals(canon: Canonical, batches: DataFrame) -> DataFrame:
    """total_ar and bucket columns per snapshot from its summary batch."""
    per = _summary_buckets(canon, batches)
    summed = per.groupBy(*SNAP).agg(
        F.sum("total").cast(MONEY).alias("total_ar"), *[F.sum(c).cast(MONEY).alias(c) for c in MART_BUCKET_COLUMNS]
    )
    summary_snaps = batches.filter(F.col("report_type") == AGING_SUMMARY).select(*SNAP)
    return summary_snaps.join(summed, SNAP, "left").select(
        *SNAP, F.coalesce("total_ar", zero()).alias("total_ar"), *[F.coalesce(c, zero()).alias(c) for c in MART_BUCKET_COLUMNS]
    )


def latest_stamp(stamps: DataFrame, kind: str) -> DataFrame:
    """Per tenant, the stamp with the highest stamp order of one kind."""
    return stamps.filter(F.col("kind") == kind).groupBy("tenant_id").agg(
        F.max_by(F.struct("delta", "gate_passed", "refreshed_at", "as_of_date"), "stamp_order").alias("s")
    ).select("tenant_id", F.col("s.delta").alias("recon_delta"), F.col("s.gate_passed").alias("gate_passed"), F.col("s.refreshed_at").alias("refreshed_at"))


def ar_summary(canon: Canonical, current: DataFrame, stamps: DataFrame) -> DataFrame:
    """One headline row per tenant with an AR stamp."""
    return ar_totals(canon, current).join(latest_stamp(stamps, "ar"), "tenant_id", "inner").select(
        *SNAP, "total_ar", *MART_BUCKET_COLUMNS, "recon_delta", "gate_passed", "refreshed_at"
    )


def credits_unapplied(aging: DataFrame) -> DataFrame:
    """Customers whose net total on the current snapshot is negative."""
    return aging.filter(F.col("total") < 0).select(
        *SNAP, "customer_id", "raw_name", "normalized_name",
        F.lit("negative_balance").alias("source"),
        F.lit(None).cast("string").alias("txn_type"),
        F.lit(None).cast("string").alias("invoice_number"),
        F.lit(None).cast("date").alias("txn_date"),
        F.col("total").alias("signed_amount"),
    )


def ar_trend(canon: Canonical, snapshots: DataFrame) -> DataFrame:
    """Receivables per complete snapshot with changes against the previous one."""
    t = ar_totals(canon, snapshots)
    w = Window.partitionBy("tenant_id").orderBy("as_of_date")
    cols = ["total_ar"] + MART_BUCKET_COLUMNS
    prev = {c: F.lag(c).over(w) for c in cols}
    return t.select(
        *SNAP, *cols,
        prev["total_ar"].alias("prev_total_ar"),
        (F.col("total_ar") - prev["total_ar"]).cast(MONEY).alias("total_ar_change"),
        *[(F.col(c) - prev[c]).cast(MONEY).alias(f"{c}_change") for c in MART_BUCKET_COLUMNS],
    )


def current_cash_batch(canon: Canonical) -> DataFrame:
    """Each tenant's latest GL and BS pair by as-of date, capture order, batch ids."""
    commits = canon.cash_snapshots
    if "captured_order" not in commits.columns:
        commits = commits.withColumn("captured_order", F.lit(0).cast("bigint"))
    w = Window.partitionBy("tenant_id").orderBy(
        F.col("as_of_date").desc(), F.col("captured_order").desc(), F.col("gl_batch_id").desc(), F.col("bs_batch_id").desc()
    )
    return (
        commits.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
        .select(*SNAP, "gl_batch_id", "bs_batch_id")
    )


def cash_by_account(canon: Canonical, current_cash: DataFrame) -> DataFrame:
    """Cash accounts of each tenant's current GL batch with the reconciliation delta."""
    rows = canon.cash_accounts.drop("tenant_id", "as_of_date").join(
        current_cash.select("tenant_id", "as_of_date", F.col("gl_batch_id").alias("batch_id")), "batch_id"
    )
    return rows.select(
        *SNAP, "account_number", "account_name", "opening_balance", "ending_balance", "bs_balance",
        (F.col("ending_balance") - F.coalesce("bs_balance", "ending_balance")).cast(MONEY).alias("recon_delta"),
        "txn_count",
    )


def cash_summary(canon: Canonical, current_cash: DataFrame, stamps: DataFrame) -> DataFrame:
    """One cash headline row per tenant with a cash stamp."""
    accounts = cash_by_account(canon, current_cash).groupBy(*SNAP).agg(
        F.sum("ending_balance").cast(MONEY).alias("total_cash"), F.count(F.lit(1)).cast("int").alias("account_count")
    )
    control = canon.cash_snapshots.join(current_cash, SNAP + ["gl_batch_id", "bs_batch_id"], "left_semi").select(
        *SNAP, "bs_cash_control"
    ).groupBy(*SNAP).agg(F.first("bs_cash_control").alias("bs_cash_control"))
    base = current_cash.select(*SNAP).join(accounts, SNAP, "left").join(control, SNAP, "left")
    return base.join(latest_stamp(stamps, "cash"), "tenant_id", "inner").select(
        *SNAP, F.coalesce("total_cash", zero()).alias("total_cash"), "bs_cash_control",
        F.coalesce("account_count", F.lit(0)).alias("account_count"), "recon_delta", "gate_passed", "refreshed_at",
    )


def cash_trend(canon: Canonical) -> DataFrame:
    """Cash per month-end with a loaded ledger, and its change since the tenant's previous one.

    The newest ledger of a month-end counts.  One without cash accounts has 0.
    """
    ledgers = canon.batches.filter((F.col("report_type") == GENERAL_LEDGER) & (F.col("status") == "loaded"))
    newest = ledgers.groupBy(*SNAP).agg(F.max(F.struct("received_at", "batch_id"))["batch_id"].alias("batch_id"))
    sums = canon.cash_accounts.groupBy("batch_id").agg(F.sum("ending_balance").alias("cash"), F.count(F.lit(1)).alias("n"))
    per = newest.join(sums, "batch_id", "left").select(
        *SNAP, F.coalesce("cash", zero()).cast(MONEY).alias("total_cash"), F.coalesce("n", F.lit(0)).cast("int").alias("account_count")
    )
    w = Window.partitionBy("tenant_id").orderBy("as_of_date")
    before = F.lag("total_cash").over(w)
    return per.select(
        "*", F.lag("as_of_date").over(w).alias("prev_as_of_date"), before.alias("prev_total_cash"),
        (F.col("total_cash") - before).cast(MONEY).alias("total_cash_change"),
    )

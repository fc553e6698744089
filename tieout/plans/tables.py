"""Queries over the canonical tables and marts a first load of a landing folder
builds, plus the three writing jobs and the monthly close.

The describing queries plan the load in memory (nothing is written); the
jobs write to a new store under the session's shared folder and return what
they did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.config import AGING_DETAIL, AGING_SUMMARY, CUSTOMER_BALANCE_DETAIL, DECREASE, GENERAL_LEDGER, INCREASE, MONEY, OPEN_INVOICES
from tieout.functions import has_sub_cent
from tieout.operators import canonical as cn
from tieout.operators import contracts, marts
from tieout.operators.totals import zero
from tieout.plans import files as file_queries
from tieout.plans.context import Close, shared_close
from tieout.plans.loads import (
    CASH_KEYS,
    canonical_ar_checks,
    canonical_cash_checks,
    clock_of,
    plan_loads,
    plan_refresh,
    record_gate,
    run_loads,
    run_refresh,
)
from tieout.plans.store import Store
from tieout.session import fresh_folder
from tieout.streaming.intake import register_arrivals

SNAP = ["tenant_id", "as_of_date"]


def first_load(spark, folder):
    """The load of the folder into an empty store, planned once per folder."""
    c = shared_close(spark, folder)
    if not hasattr(c, "_first_load"):
        c._first_load = plan_loads(c)
    return c, c._first_load


def _batches_of(canon, types):
    return canon.batches.filter(F.col("report_type").isin(*types)).select(*SNAP, "report_type", "batch_id")


# --- registry and loaded rows ------------------------------------------------------------------

def register_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The batch registry: one entry per tenant and distinct content among the chosen files."""
    c = shared_close(spark, folder)
    if not hasattr(c, "_registry"):
        c._registry = c._staged("registry", cn.registry_entries(c))
    return c._registry


def conform_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: first sighting of each key gives raw name and terms."""
    _, ld = first_load(spark, folder)
    return ld.new_ar.customers.select("tenant_id", "customer_key", "customer_id", "raw_name", "terms")


def unpivot_aging_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Six snapshot rows per customer row of each loaded Aging Summary."""
    _, ld = first_load(spark, folder)
    summary = _batches_of(ld.new_ar, [AGING_SUMMARY]).select("batch_id")
    return ld.new_ar.aging_snapshots.join(summary, "batch_id", "left_semi").select(
        "batch_id", "tenant_id", "customer_key", "bucket", "amount", "as_of_date"
    )


def load_customer_endings(spark: SparkSession, folder: str) -> DataFrame:
    """CBD endings of loaded batches as snapshot rows with bucket 'Total'."""
    _, ld = first_load(spark, folder)
    cbd = _batches_of(ld.new_ar, [CUSTOMER_BALANCE_DETAIL]).select("batch_id")
    return ld.new_ar.aging_snapshots.join(cbd, "batch_id", "left_semi").select(
        "batch_id", "tenant_id", "customer_key", "bucket", "amount", "as_of_date"
    )


def load_ar_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One ledger row per item of loaded detail and open invoices batches."""
    _, ld = first_load(spark, folder)
    return ld.new_ar.ar_ledger.drop("run_id")


def build_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice rows of loaded Aging Details with reported and recomputed balances."""
    _, ld = first_load(spark, folder)
    return ld.new_ar.invoices.drop("run_id", "tenant_id")


def load_ar_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per AR snapshot: loaded, noop or refused (with the first rule)."""
    _, ld = first_load(spark, folder)
    return ld.ar_snapshots


def land_gl_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Audit copy of every account header of loaded General Ledger batches."""
    _, ld = first_load(spark, folder)
    return ld.new_cash.gl_accounts.drop("run_id", "tenant_id")


def promote_cash_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Cash accounts of loaded ledgers with opening, ending, count and BS figure."""
    _, ld = first_load(spark, folder)
    return ld.new_cash.cash_accounts.drop("run_id", "tenant_id")


def load_cash_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One GL-to-BS tie-out row per newly loaded cash pair."""
    _, ld = first_load(spark, folder)
    return ld.new_cash.cash_snapshots.drop("run_id")


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a load would write that break a canonical table contract.

    Rows of the files come with their file and row; broken keys of the planned tables with their key.
    """
    c, ld = first_load(spark, folder)
    ar = cn.ar_constraint_violations(c).select(*SNAP, "report_type", "path", F.col("row_idx").cast("string").alias("row_key"), "table_name", "constraint")
    cash = cn.cash_constraint_violations(c).select(*SNAP, "report_type", "path", F.col("account_number").alias("row_key"), "table_name", "constraint")
    planned = contracts.table_violations(ld.new).select(
        "tenant_id", F.lit(None).cast("date").alias("as_of_date"), F.lit(None).cast("string").alias("report_type"), F.lit(None).cast("string").alias("path"),
        "row_key", "table_name", "constraint",
    )
    return ar.unionByName(cash).unionByName(planned)


def signed_ledger_total(spark: SparkSession, folder: str) -> DataFrame:
    """Increases minus decreases per loaded ledger batch, cent-checked."""
    _, ld = first_load(spark, folder)
    batches = _batches_of(ld.new_ar, [AGING_DETAIL, OPEN_INVOICES]).select("batch_id")
    signed = F.when(F.col("direction") == INCREASE, F.col("amount")).otherwise(-F.col("amount"))
    sums = ld.new_ar.ar_ledger.groupBy("batch_id").agg(F.sum(signed).cast(MONEY).alias("total"))
    out = batches.join(sums, "batch_id", "left").select("batch_id", F.coalesce("total", zero()).alias("total"))
    return out.withColumn("rule", F.when(has_sub_cent(F.col("total")), F.lit("money_precision")))


def load_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered batch: rows written, invoices, invoices with delta, GL landed and promoted."""
    _, ld = first_load(spark, folder)
    n = ld.new

    def count_by(df, name, cond=None):
        df = df if cond is None else df.filter(cond)
        return df.groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))

    facts = (
        n.aging_snapshots.select("batch_id").unionByName(n.ar_ledger.select("batch_id")).unionByName(n.gl_accounts.select("batch_id"))
    )
    out = register_batches(spark, folder).select("batch_id", "report_type")
    for part in [
        count_by(facts, "rows_written"),
        count_by(n.invoices, "invoices"),
        count_by(n.invoices, "invoices_with_delta", F.col("delta") != 0),
        count_by(n.gl_accounts, "gl_landed"),
        count_by(n.cash_accounts, "cash_promoted"),
    ]:
        out = out.join(part, "batch_id", "left")
    cols = ["rows_written", "invoices", "invoices_with_delta", "gl_landed", "cash_promoted"]
    return out.select("batch_id", "report_type", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in cols])


# --- read-backs and canonical gates ----------------------------------------------------------------

def readback_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded Aging Summary rebuilt from stored snapshot rows."""
    _, ld = first_load(spark, folder)
    wanted = _batches_of(ld.canon_ar, [AGING_SUMMARY]).select("batch_id")
    rows = cn.readback_summary(ld.canon_ar, wanted).filter(F.col("customer_key").isNotNull() | F.col("rule").isNotNull())
    return rows.select("batch_id", "customer_key", "raw_name", "current", "d1_30", "d31_60", "d61_90", "over_90", "total", "grand_total", "rule")


def readback_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded detail or open invoices batch rebuilt from the ledger."""
    _, ld = first_load(spark, folder)
    wanted = _batches_of(ld.canon_ar, [AGING_DETAIL, OPEN_INVOICES]).select("batch_id")
    return cn.readback_items(ld.canon_ar, wanted).select(
        "batch_id", "row_idx", "customer_raw", "customer_key", "txn_type", "txn_date", "num", "due_date", "open_balance", "bucket"
    )


def readback_customer_endings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored CBD endings of each loaded batch with their sum."""
    _, ld = first_load(spark, folder)
    wanted = _batches_of(ld.canon_ar, [CUSTOMER_BALANCE_DETAIL]).select("batch_id")
    return cn.readback_customer_endings(ld.canon_ar, wanted).select("batch_id", "customer_key", "amount", "batch_total")


def canonical_ar_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The six AR checks over stored rows of every complete loaded snapshot."""
    _, ld = first_load(spark, folder)
    wanted = marts.snapshot_batches(ld.canon_ar)
    return canonical_ar_checks(ld.canon_ar, wanted, stage=ld.c._staged).select(*SNAP, "check_no", "name", "passed", "skipped", "delta", "control", "verdict")


def canonical_cash_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The three cash checks over stored cash accounts of every loaded ledger."""
    _, ld = first_load(spark, folder)
    gl = ld.canon_cash.batches.filter(F.col("report_type") == GENERAL_LEDGER).select(*SNAP, F.col("batch_id").alias("gl_batch_id"))
    return canonical_cash_checks(ld.canon_cash, gl, stage=ld.c._staged).select(*CASH_KEYS, "check_no", "name", "passed", "delta", "verdict")


# --- snapshot choice and marts -------------------------------------------------------------------

def snapshot_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Newest loaded batch per AR type for each complete snapshot."""
    _, ld = first_load(spark, folder)
    return marts.snapshot_batches(ld.canon_ar)


def current_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The four batches of each tenant's latest complete AR snapshot."""
    _, ld = first_load(spark, folder)
    return marts.current_batches(marts.snapshot_batches(ld.canon_ar))


def _aging(ld):
    canon = ld.canon_ar
    return marts.customer_aging(canon, marts.current_batches(marts.snapshot_batches(canon)))


def ar_aging_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Aging per customer of each tenant's current snapshot, with overdue rank."""
    _, ld = first_load(spark, folder)
    return marts.ar_aging_by_customer(_aging(ld))


def top_overdue(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's ten most overdue customers (more than 30 days)."""
    _, ld = first_load(spark, folder)
    return marts.top_overdue(_aging(ld))


def credits_unapplied(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose net balance on the current snapshot is negative."""
    _, ld = first_load(spark, folder)
    return marts.credits_unapplied(_aging(ld))


def ar_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Receivables per complete snapshot against the tenant's previous one."""
    _, ld = first_load(spark, folder)
    return marts.ar_trend(ld.canon_ar, marts.snapshot_batches(ld.canon_ar))


def current_cash_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's latest GL and BS batch pair."""
    _, ld = first_load(spark, folder)
    return marts.current_cash_batch(ld.canon_cash)


def cash_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Cash accounts of each tenant's current pair with the reconciliation delta."""
    _, ld = first_load(spark, folder)
    return marts.cash_by_account(ld.canon_cash, marts.current_cash_batch(ld.canon_cash))


def _refresh(spark, folder):
    """The gated publish after a first load, planned once per folder."""
    c, ld = first_load(spark, folder)
    if not hasattr(c, "_first_refresh"):
        c._first_refresh = plan_refresh(ld.canon, c.tenants, clock_of(c), None, 1, stage=c._staged)
    return c._first_refresh


def cash_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Cash per tenant and month-end against the tenant's previous month-end."""
    _, ld = first_load(spark, folder)
    return marts.cash_trend(ld.canon_cash)


def ar_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One receivables headline row per refreshed tenant."""
    return _refresh(spark, folder).marts["ar_summary"]()


def cash_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One cash headline row per tenant with a cash stamp."""
    return _refresh(spark, folder).marts["cash_summary"]()


def refresh_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Stamps a first refresh appends: AR, plus cash when cash is loaded."""
    return _refresh(spark, folder).stamps.drop("stamp_order")


def gated_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome per tenant of the gated publish: 0 refreshed, 1 skipped, 2 blocked."""
    return _refresh(spark, folder).decisions.select("tenant_id", "status", "as_of_date", "cash_as_of_date")


# --- jobs ----------------------------------------------------------------------------------------

def ar_load_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load landed AR exports into canonical tables, then gate them from stored rows.

    Writes to ``store_root`` (a new folder under the shared root by default).
    Returns one outcome row per chosen AR file.
    """
    store_root = store_root or fresh_folder(spark, "store")
    loaded = run_loads(spark, folder, store_root, side="ar")
    store = Store(spark, store_root)
    canon = store.canonical()
    record_gate(store, canonical_ar_checks(canon, marts.snapshot_batches(canon), stage=loaded.c._staged), "ar")
    return loaded.ar_files


def cash_load_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load landed workbooks into canonical cash tables, then gate them from stored rows."""
    store_root = store_root or fresh_folder(spark, "store")
    loaded = run_loads(spark, folder, store_root, side="cash")
    store = Store(spark, store_root)
    canon = store.canonical()
    gl = canon.batches.filter(F.col("report_type") == GENERAL_LEDGER).select(*SNAP, F.col("batch_id").alias("gl_batch_id"))
    record_gate(store, canonical_cash_checks(canon, gl, stage=loaded.c._staged), "cash")
    return loaded.cash_files


def mart_refresh_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load, then gate each tenant's latest complete snapshot and publish marts for passing tenants."""
    store_root = store_root or fresh_folder(spark, "store")
    run_loads(spark, folder, store_root)
    decisions = run_refresh(spark, folder, store_root)
    return decisions.select("tenant_id", "status", "outcome", "as_of_date", "ar_gate_passed", "cash_gate_passed")


def month_close_run(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The monthly close over the whole landing zone, one summary row per tenant.

    Registers the files that arrived since the last run, runs both file gates,
    both loads with their canonical gates, and the gated publish.  Reports per
    tenant the files landed and how many of them differ, file-gate verdicts,
    files loaded, and the publish outcome.
    """
    store_root = store_root or fresh_folder(spark, "store")
    landed = register_arrivals(spark, f"{folder.rstrip('/')}/report_files.parquet", f"{store_root}/intake")
    intake = landed.groupBy("tenant_id").agg(F.sum("copies").alias("files_landed"), F.count(F.lit(1)).alias("distinct_files"))
    c = shared_close(spark, folder)
    ar_files = file_queries.ar_files_to_verdict(spark, folder)
    cash_files = file_queries.cash_files_to_verdict(spark, folder)
    loaded = run_loads(spark, folder, store_root)
    decisions = run_refresh(spark, folder, store_root)
    ar_v = ar_files.groupBy("tenant_id", "as_of_date").agg(F.min(F.col("verdict").cast("int")).alias("v")).groupBy("tenant_id").agg(
        F.count_if(F.col("v") == 1).alias("ar_snapshots_passed"), F.count(F.lit(1)).alias("ar_snapshots")
    )
    cash_v = cash_files.groupBy("tenant_id", "as_of_date").agg(F.min(F.col("verdict").cast("int")).alias("v")).groupBy("tenant_id").agg(
        F.count_if(F.col("v") == 1).alias("cash_snapshots_passed"), F.count(F.lit(1)).alias("cash_snapshots")
    )
    files_loaded = loaded.ar_files.unionByName(loaded.cash_files).groupBy("tenant_id").agg(
        F.count_if(F.col("outcome") == "loaded").alias("files_loaded"),
        F.count_if(F.col("outcome") == "noop").alias("files_noop"),
        F.count_if(F.col("outcome") == "refused").alias("files_refused"),
    )
    out = c.tenants.select("tenant_id")
    for part in [intake, ar_v, cash_v, files_loaded, decisions.select("tenant_id", "status", "outcome", "as_of_date", "cash_as_of_date")]:
        out = out.join(part, "tenant_id", "left")
    return out


def published_top_overdue(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's ten most overdue customers, only for tenants whose books tie out.

    The first load and the gated publish are planned over the landing
    folder; only tenants whose canonical AR gate (and cash gate, when cash
    is loaded) passes on their latest complete snapshot are listed.
    """
    return _refresh(spark, folder).marts["top_overdue"]()

"""The canonical layer: batch registry, customers, ledger, invoices, aging
snapshots and cash tables, planned as DataFrames.

``plan_ar_load`` and ``plan_cash_load`` decide, for every chosen file, whether
it loads, is a no-op (its bytes are already registered for the tenant) or is
refused with its snapshot, and return the rows a load appends.  The same
plans serve the load jobs (which write them) and the queries that describe
the canonical tables a first load builds.  Keys are hashes of natural keys,
so ids repeat across runs.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tieout.config import (
    AGING_DETAIL,
    AGING_SUMMARY,
    AR_TYPES,
    BALANCE_SHEET,
    BUCKETS,
    CASH_TYPES,
    CUSTOMER_BALANCE_DETAIL,
    DECREASE,
    GENERAL_LEDGER,
    INCREASE,
    MONEY,
    OPEN_INVOICES,
    REPORT_RANK,
    SNAPSHOT_BUCKETS,
    SUMMARY_FIELDS,
    TOTAL_BUCKET,
)
from tieout.operators import quality, totals

SNAP = ["tenant_id", "as_of_date"]

# --- table schemas ---------------------------------------------------------------------------

def _schema(spec: str) -> T.StructType:
    return T.StructType.fromDDL(spec)


SCHEMAS = {
    "batches": "batch_id string, tenant_id string, sha256 string, filename string, report_type string, as_of_date date, received_at timestamp, detected_encoding string, row_count int, quarantine_count int, status string, run_id string",
    "customers": "tenant_id string, customer_key string, customer_id string, raw_name string, terms string, run_id string",
    "aging_snapshots": "batch_id string, tenant_id string, customer_key string, bucket string, amount decimal(19,4), as_of_date date, row_idx int, run_id string",
    "ar_ledger": "batch_id string, row_idx int, tenant_id string, customer_key string, invoice_number string, txn_type string, amount decimal(19,4), direction string, txn_date date, reported_bucket string, run_id string",
    "invoices": "batch_id string, row_idx int, tenant_id string, invoice_number string, customer_key string, txn_date date, due_date date, terms string, reported_balance decimal(19,4), computed_balance decimal(19,4), delta decimal(19,4), run_id string",
    "gl_accounts": "batch_id string, tenant_id string, account_number string, account_name string, opening_balance decimal(19,4), is_cash boolean, as_of_date date, run_id string",
    "cash_accounts": "batch_id string, tenant_id string, account_number string, account_name string, opening_balance decimal(19,4), ending_balance decimal(19,4), txn_count int, bs_balance decimal(19,4), as_of_date date, run_id string",
    "cash_snapshots": "tenant_id string, as_of_date date, gl_batch_id string, bs_batch_id string, gl_cash_total decimal(19,4), bs_cash_control decimal(19,4), delta decimal(19,4), run_id string",
}


@dataclass
class Canonical:
    """The canonical tables (only rows of committed runs are visible)."""

    batches: DataFrame
    customers: DataFrame
    aging_snapshots: DataFrame
    ar_ledger: DataFrame
    invoices: DataFrame
    gl_accounts: DataFrame
    cash_accounts: DataFrame
    cash_snapshots: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "Canonical":
        return cls(**{name: spark.createDataFrame([], _schema(SCHEMAS[name])) for name in SCHEMAS})

    def union(self, other: "Canonical") -> "Canonical":
        return Canonical(**{f.name: getattr(self, f.name).unionByName(getattr(other, f.name)) for f in fields(self)})


# Tables each half of a load writes new rows to; receivables also have registry entries.
AR_FACTS = ["customers", "aging_snapshots", "ar_ledger", "invoices"]
CASH_TABLES = ["batches", "gl_accounts", "cash_accounts", "cash_snapshots"]


def batch_id(tenant: F.Column, sha256: F.Column) -> F.Column:
    """Stable batch key: the same tenant and bytes give the same id in every run."""
    return F.sha2(F.concat_ws("|", tenant, sha256), 256)


def customer_id(tenant: F.Column, key: F.Column) -> F.Column:
    return F.sha2(F.concat_ws("|", tenant, key), 256)


# --- file decisions ----------------------------------------------------------------------------

def chosen_fingerprints(c, types: list[str]) -> DataFrame:
    """Chosen files of some report types with sha256 and detected encoding.

    Those of exports are kept with their decoded texts; workbooks are hashed where they lie.
    """
    from tieout.sources.decoding import decode_files
    from tieout.sources.fingerprint import with_sha256

    sides = []
    if set(types) & set(AR_TYPES):
        sides.append(c.decoded)
    if set(types) & set(CASH_TYPES):
        sides.append(with_sha256(decode_files(c.chosen_content.filter(F.col("report_type").isin(*CASH_TYPES)))))
    columns = [*SNAP, "report_type", "path", "file_name", "received_at", "sha256", F.col("encoding").alias("detected_encoding")]
    return reduce(DataFrame.unionByName, [side.filter(F.col("report_type").isin(*types)).select(*columns) for side in sides])


def registry_entries(c) -> DataFrame:
    """The registry entry of every distinct content among a tenant's chosen files.

    The first file by arrival, then path, describes the content; later copies leave the entry as it is.
    Entries do not depend on whether a snapshot's rows are loaded.
    """
    first = chosen_fingerprints(c, AR_TYPES + CASH_TYPES).groupBy("tenant_id", "sha256").agg(
        F.min(F.struct("received_at", "path", "report_type", "file_name", "as_of_date", "detected_encoding")).alias("f")
    )
    file = ["path", "report_type"]
    parts = [(c.summary, 6), (c.detail, 1), (c.open_invoices, 1), (c.endings, 1), (c.bs_accounts, 1), (c.gl_headers.filter("is_cash"), 1)]
    counts = [df.groupBy(*file).agg((F.count(F.lit(1)) * times).cast("int").alias("row_count")) for df, times in parts]
    return first.select("tenant_id", "sha256", "f.*").join(reduce(DataFrame.unionByName, counts), file, "left").select(
        batch_id(F.col("tenant_id"), F.col("sha256")).alias("batch_id"), "tenant_id", "sha256", F.col("file_name").alias("filename"), "report_type",
        "as_of_date", "received_at", "detected_encoding", F.coalesce("row_count", F.lit(0)).alias("row_count"), F.lit(0).alias("quarantine_count"),
        F.lit("loaded").alias("status"),
    )


def first_rule(reasons: DataFrame, order: list[str]) -> DataFrame:
    """Per snapshot, the first refusal rule in the given order."""
    rank = F.array_position(F.array(*[F.lit(r) for r in order]), F.col("rule"))
    return reasons.select(*SNAP, "rule", rank.alias("_rank")).groupBy(*SNAP).agg(
        F.min(F.struct("_rank", "rule"))["rule"].alias("rule")
    )


def decide_files(files: DataFrame, refused: DataFrame, registered: DataFrame) -> DataFrame:
    """Outcome of every chosen file: 'loaded', 'noop' or 'refused' (with rule).

    A file of a refused snapshot is refused.  Among the others, the first file
    by received_at then path with bytes not yet registered for the tenant
    loads; every later copy is a no-op, as is a copy of registered bytes.  The
    first copy is found with a partial aggregation, so many copies of one
    file never meet in one task.
    """
    f = files.join(refused, SNAP, "left").withColumn("batch_id", batch_id(F.col("tenant_id"), F.col("sha256")))
    known = registered.select("tenant_id", "sha256").distinct().withColumn("_known", F.lit(True))
    live = f.filter(F.col("rule").isNull())
    first = (
        live.join(known, ["tenant_id", "sha256"], "left_anti")
        .groupBy("tenant_id", "sha256")
        .agg(F.min(F.struct("received_at", "path", "report_type")).alias("_first"))
    )
    out = f.join(first, ["tenant_id", "sha256"], "left")
    is_first = (
        (F.col("_first")["path"] == F.col("path")) & (F.col("_first")["report_type"] == F.col("report_type"))
    )
    outcome = (
        F.when(F.col("rule").isNotNull(), F.lit("refused"))
        .when(F.coalesce(is_first, F.lit(False)), F.lit("loaded"))
        .otherwise(F.lit("noop"))
    )
    return out.withColumn("outcome", outcome).drop("_first")


def snapshot_outcomes(decided: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per snapshot: refused (with its rule), noop when nothing new, else loaded."""
    per = decided.groupBy(*SNAP).agg(
        F.max(F.col("outcome") == "refused").alias("_refused"),
        F.first("rule", ignorenulls=True).alias("rule"),
        F.count_if(F.col("outcome") == "loaded").alias("loaded_files"),
    )
    joined = snapshots.join(per, SNAP, "left")
    outcome = (
        F.when(F.coalesce("_refused", F.lit(False)), F.lit("refused"))
        .when(F.coalesce("loaded_files", F.lit(0)) > 0, F.lit("loaded"))
        .otherwise(F.lit("noop"))
    )
    return joined.select(
        *SNAP, outcome.alias("outcome"), "rule",
        F.when(outcome == "refused", F.lit(0)).otherwise(F.coalesce("loaded_files", F.lit(0))).cast("int").alias("loaded_files"),
    )


# --- AR ----------------------------------------------------------------------------------------

AR_RULE_ORDER = ["missing_report", "quarantined_file", "money_precision", "unmapped_txn_type", "sign_violation", "constraint"]


def _ledger_items(c) -> DataFrame:
    return c.directed


def ar_constraint_violations(c, directed: DataFrame | None = None) -> DataFrame:
    """Rows the AR load would write that break a table contract.

    Checked: ledger amounts must be positive with a known direction, reported
    buckets must be one of the five labels, and every stored row needs a
    customer key.  Each violation names its table and constraint.
    """
    directed = directed if directed is not None else _ledger_items(c)
    base = ["tenant_id", "as_of_date", "report_type", "path", "row_idx"]
    ledger = directed.filter(F.col("rule").isNull()).select(
        *base,
        F.lit("ar_ledger").alias("table_name"),
        F.when(~(F.col("amount") > 0), F.lit("amount_positive"))
        .when(~F.col("direction").isin(INCREASE, DECREASE), F.lit("direction_enum"))
        .when(F.col("bucket").isNotNull() & ~F.col("bucket").isin(*BUCKETS), F.lit("bucket_enum"))
        .when(F.coalesce(F.col("customer_key"), F.lit("")) == "", F.lit("customer_not_null"))
        .alias("constraint"),
    )
    summary = c.summary.select(
        *base, F.lit("aging_snapshots").alias("table_name"),
        F.when(F.coalesce(F.col("customer_key"), F.lit("")) == "", F.lit("customer_not_null")).alias("constraint"),
    )
    endings = c.endings.select(
        *base, F.lit("aging_snapshots").alias("table_name"),
        F.when(F.coalesce(F.col("customer_key"), F.lit("")) == "", F.lit("customer_not_null")).alias("constraint"),
    )
    return ledger.unionByName(summary).unionByName(endings).filter(F.col("constraint").isNotNull())


def ar_refusals(c) -> DataFrame:
    """Every reason an AR snapshot is refused, one row per snapshot and rule."""
    ar_chosen = c.chosen.filter(F.col("report_type").isin(*AR_TYPES)).select(*SNAP, "report_type", "path")
    missing = c.missing.filter(F.col("side") == "ar").select(*SNAP, F.lit("missing_report").alias("rule"))
    quarantined = quality.refuse_quarantined_files(c.ar_quarantine).join(ar_chosen, "path").select(*SNAP, F.lit("quarantined_file").alias("rule"))
    precision = quality.cent_precision_audit(c, AR_TYPES).select(*SNAP, F.lit("money_precision").alias("rule"))
    directed = _ledger_items(c)
    signs = directed.filter(F.col("rule").isNotNull()).select(*SNAP, "rule")
    constraints = ar_constraint_violations(c, directed).select(*SNAP, F.lit("constraint").alias("rule"))
    return missing.unionByName(quarantined).unionByName(precision).unionByName(signs).unionByName(constraints).distinct()


def receivables_rows(c, files: DataFrame, existing: DataFrame, run_id: str) -> Canonical:
    """Receivables table rows of ``files`` (path, report_type, batch_id); their registry rows are not among them.

    ``existing`` holds the customers already stored, which give no new rows.
    """
    summary = c.summary.join(files, ["path", "report_type"])
    endings = c.endings.join(files, ["path", "report_type"])
    directed = _ledger_items(c).join(files, ["path", "report_type"])
    run = F.lit(run_id)
    snap_rows = summary.select(
        "batch_id", "tenant_id", "customer_key", "as_of_date", "row_idx",
        F.inline(F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(f).alias("amount")) for b, f in zip(SNAPSHOT_BUCKETS, SUMMARY_FIELDS + ["total"])])),
    ).unionByName(
        endings.select("batch_id", "tenant_id", "customer_key", "as_of_date", "row_idx", F.lit(TOTAL_BUCKET).alias("bucket"), "amount")
    ).select(*[F.col(n) for n in ["batch_id", "tenant_id", "customer_key", "bucket", "amount", "as_of_date", "row_idx"]], run.alias("run_id"))
    ledger = directed.select(
        "batch_id", "row_idx", "tenant_id", "customer_key",
        F.nullif(F.col("num"), F.lit("")).alias("invoice_number"),
        "txn_type", "amount", "direction", "txn_date",
        F.when(F.col("report_type") == AGING_DETAIL, F.col("bucket")).alias("reported_bucket"),
        run.alias("run_id"),
    )
    return replace(
        Canonical.empty(c.spark), customers=conform_customers(summary, directed, endings, existing, run_id),
        aging_snapshots=snap_rows, ar_ledger=ledger, invoices=build_invoices(directed, run_id),
    )


def plan_ar_load(c, store: Canonical, run_id: str, stage=None) -> tuple[DataFrame, DataFrame, Canonical]:
    """Decide every chosen AR file and plan the rows a load appends.

    Returns (file outcomes, snapshot outcomes, new canonical rows).  With ``stage``
    the new facts are staged already, the registry entries are not.
    """
    files = chosen_fingerprints(c, AR_TYPES)
    refused = first_rule(ar_refusals(c), AR_RULE_ORDER)
    decided = decide_files(files, refused, store.batches)
    if stage is not None:
        decided = stage("ar_decided", decided)
    snapshots = c.ar_snapshots().select(*SNAP)
    per_snapshot = snapshot_outcomes(decided, snapshots)
    loaded = decided.filter(F.col("outcome") == "loaded").select("path", "report_type", "batch_id", "tenant_id", "as_of_date", "sha256", "file_name", "received_at", "detected_encoding")
    lp = loaded.select("path", "report_type", "batch_id")

    rows = receivables_rows(c, lp, store.customers, run_id)
    if stage is not None:  # facts come before registry entries, which count them
        rows = replace(rows, **{name: stage(f"ar_{name}", getattr(rows, name)) for name in AR_FACTS})
    run = F.lit(run_id)
    counts = reduce(DataFrame.unionByName, [df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")) for df in (rows.aging_snapshots, rows.ar_ledger)])
    batches = loaded.join(counts, "batch_id", "left").select(
        "batch_id", "tenant_id", "sha256", F.col("file_name").alias("filename"), "report_type", "as_of_date", "received_at",
        "detected_encoding", F.coalesce("n", F.lit(0)).cast("int").alias("row_count"), F.lit(0).alias("quarantine_count"),
        F.lit("loaded").alias("status"), run.alias("run_id"),
    )
    new = replace(rows, batches=batches)
    outcomes = decided.select("tenant_id", "as_of_date", "report_type", "path", "batch_id", "outcome", "rule")
    return outcomes, per_snapshot, new


def build_invoices(directed: DataFrame, run_id: str) -> DataFrame:
    """One row per detail Invoice with reported and recomputed balance and delta.

    The computed balance sums every Invoice ledger row of the batch with the
    same number (blank numbers together), whatever the customer, so repeated
    numbers show a non-zero delta.  Items are moved and sorted once, by batch
    and number; a group never exceeds one file.
    """
    inv = directed.filter((F.col("report_type") == AGING_DETAIL) & (F.col("txn_type") == "Invoice"))
    signed = F.when(F.col("direction") == INCREASE, F.col("amount")).otherwise(-F.col("amount"))
    same_number = F.sum(signed).over(Window.partitionBy("batch_id", "num")).cast(MONEY)
    summed = inv.withColumn("_sum", same_number).withColumn("computed_balance", F.when(F.col("num").isNotNull(), F.col("_sum")))
    return summed.select(
        "batch_id", "row_idx", "tenant_id", F.nullif(F.col("num"), F.lit("")).alias("invoice_number"), "customer_key",
        "txn_date", "due_date", F.nullif(F.col("terms"), F.lit("")).alias("terms"),
        F.col("open_balance").alias("reported_balance"), "computed_balance",
        (F.col("computed_balance") - F.col("open_balance")).cast(MONEY).alias("delta"),
        F.lit(run_id).alias("run_id"),
    )


def conform_customers(summary: DataFrame, directed: DataFrame, endings: DataFrame, existing: DataFrame, run_id: str) -> DataFrame:
    """New customers per tenant: the first sighting of a key gives raw name and terms.

    Sightings are ordered by as_of_date, report (summary, detail, open
    invoices, CBD) and row_idx.  Keys already stored are never changed.
    """
    rank = F.create_map(*[x for k, v in REPORT_RANK.items() for x in (F.lit(k), F.lit(v))])
    sightings = (
        summary.select("tenant_id", "customer_key", "as_of_date", "report_type", "row_idx", F.col("customer_raw").alias("raw_name"), F.lit(None).cast("string").alias("terms"))
        .unionByName(directed.select("tenant_id", "customer_key", "as_of_date", "report_type", "row_idx", F.col("customer_raw").alias("raw_name"), F.nullif(F.col("terms"), F.lit("")).alias("terms")))
        .unionByName(endings.select("tenant_id", "customer_key", "as_of_date", "report_type", "row_idx", F.col("customer_key").alias("raw_name"), F.lit(None).cast("string").alias("terms")))
        .filter(F.col("customer_key").isNotNull())
    )
    first = sightings.groupBy("tenant_id", "customer_key").agg(
        F.min(F.struct("as_of_date", rank[F.col("report_type")].alias("rank"), "row_idx", "raw_name", "terms")).alias("s")
    )
    fresh = first.join(existing.select("tenant_id", "customer_key"), ["tenant_id", "customer_key"], "left_anti")
    return fresh.select(
        "tenant_id", "customer_key", customer_id(F.col("tenant_id"), F.col("customer_key")).alias("customer_id"),
        F.col("s.raw_name").alias("raw_name"), F.col("s.terms").alias("terms"), F.lit(run_id).alias("run_id"),
    )


# --- cash --------------------------------------------------------------------------------------

CASH_RULE_ORDER = ["missing_report", "quarantined_file", "money_precision"]


def cash_constraint_violations(c) -> DataFrame:
    """Cash rows that break a table contract: a cash account repeated in one file."""
    gl = c.gl_rows.filter(F.col("account_number").isNotNull() & F.col("is_cash")).groupBy(*SNAP, "report_type", "path", "account_number").count()
    bs = totals.with_roles(c.bs_accounts, c.account_roles).filter("counted").groupBy(*SNAP, "report_type", "path", "account_number").count()
    return gl.unionByName(bs).filter(F.col("count") > 1).select(
        *SNAP, "report_type", "path", "account_number", F.lit("cash_accounts").alias("table_name"), F.lit("unique_account").alias("constraint")
    )


def cash_refusals(c) -> DataFrame:
    cash_chosen = c.chosen.filter(F.col("report_type").isin(*CASH_TYPES)).select(*SNAP, "path")
    missing = c.missing.filter(F.col("side") == "cash").join(cash_chosen.select(*SNAP).distinct(), SNAP, "left_semi").select(*SNAP, F.lit("missing_report").alias("rule"))
    quarantined = quality.refuse_quarantined_files(c.cash_quarantine).join(cash_chosen, "path").select(*SNAP, F.lit("quarantined_file").alias("rule"))
    precision = quality.cent_precision_audit(c, CASH_TYPES).select(*SNAP, F.lit("money_precision").alias("rule"))
    return missing.unionByName(quarantined).unionByName(precision).distinct()


def plan_cash_load(c, store: Canonical, run_id: str, stage=None) -> tuple[DataFrame, DataFrame, Canonical]:
    """Decide every chosen workbook and plan the cash rows a load appends."""
    spark = c.spark
    files = chosen_fingerprints(c, CASH_TYPES)
    refused = first_rule(cash_refusals(c), CASH_RULE_ORDER)
    decided = decide_files(files, refused, store.batches)
    if stage is not None:
        decided = stage("cash_decided", decided)
    per_snapshot = snapshot_outcomes(decided, c.cash_snapshots().select(*SNAP))
    loaded = decided.filter(F.col("outcome") == "loaded")
    lp = loaded.select("path", "report_type", "batch_id")
    run = F.lit(run_id)

    headers = c.gl_headers.join(lp, ["path", "report_type"])
    gl_accounts = headers.select(
        "batch_id", "tenant_id", "account_number", "account_name", F.col("opening").alias("opening_balance"), "is_cash", "as_of_date", run.alias("run_id")
    )
    bs_by_account = totals.bs_cash_by_account(c.bs_accounts, c.account_roles).select(*SNAP, "account_number", F.col("amount").alias("bs_balance"))
    cash = c.cash_endings.join(lp, ["path"]).join(bs_by_account, SNAP + ["account_number"], "left")
    cash_accounts = cash.select(
        "batch_id", "tenant_id", "account_number", "account_name", F.col("opening").alias("opening_balance"),
        F.col("ending").alias("ending_balance"), "txn_count", "bs_balance", "as_of_date", run.alias("run_id"),
    )
    counts = (
        c.bs_accounts.join(lp, ["path", "report_type"]).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
        .unionByName(cash_accounts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")))
    )
    batches = loaded.join(counts, "batch_id", "left").select(
        "batch_id", "tenant_id", "sha256", F.col("file_name").alias("filename"), "report_type", "as_of_date", "received_at",
        "detected_encoding", F.coalesce("n", F.lit(0)).cast("int").alias("row_count"), F.lit(0).alias("quarantine_count"),
        F.lit("loaded").alias("status"), run.alias("run_id"),
    )
    # one tie-out row per snapshot whose two workbooks are loaded or already registered
    ok = decided.filter(F.col("outcome") != "refused")
    pairs = ok.groupBy(*SNAP).agg(
        F.max(F.when(F.col("report_type") == GENERAL_LEDGER, F.col("batch_id"))).alias("gl_batch_id"),
        F.max(F.when(F.col("report_type") == BALANCE_SHEET, F.col("batch_id"))).alias("bs_batch_id"),
    ).filter(F.col("gl_batch_id").isNotNull() & F.col("bs_batch_id").isNotNull())
    # the same two workbooks may serve several snapshots; their pair is recorded for the first
    pairs = pairs.groupBy("gl_batch_id", "bs_batch_id").agg(F.min(F.struct(*SNAP)).alias("_first")).select("_first.*", "gl_batch_id", "bs_batch_id")
    gl_total = totals.gl_cash_total(c.chosen, c.cash_endings).select(*SNAP, F.col("total").alias("gl_cash_total"))
    bs_total = totals.cash_control_total(c.chosen, c.bs_accounts, c.account_roles).select(*SNAP, F.col("cash_total").alias("bs_cash_control"))
    tie = pairs.join(gl_total, SNAP, "left").join(bs_total, SNAP, "left").join(
        store.cash_snapshots.select("gl_batch_id", "bs_batch_id"), ["gl_batch_id", "bs_batch_id"], "left_anti"
    )
    cash_snapshots = tie.select(
        *SNAP, "gl_batch_id", "bs_batch_id",
        F.coalesce("gl_cash_total", totals.zero()).alias("gl_cash_total"),
        F.coalesce("bs_cash_control", totals.zero()).alias("bs_cash_control"),
        (F.coalesce("gl_cash_total", totals.zero()) - F.coalesce("bs_cash_control", totals.zero())).cast(MONEY).alias("delta"),
        run.alias("run_id"),
    )
    empty = Canonical.empty(spark)
    new = Canonical(
        batches=batches, customers=empty.customers, aging_snapshots=empty.aging_snapshots, ar_ledger=empty.ar_ledger,
        invoices=empty.invoices, gl_accounts=gl_accounts, cash_accounts=cash_accounts, cash_snapshots=cash_snapshots,
    )
    outcomes = decided.select("tenant_id", "as_of_date", "report_type", "path", "batch_id", "outcome", "rule")
    return outcomes, per_snapshot, new


# --- read-backs ----------------------------------------------------------------------------------

def _wanted_with_tenant(canon: Canonical, wanted: DataFrame) -> DataFrame:
    """Wanted batches with tenant_id (from the request, else the registry) and a registered flag."""
    reg = canon.batches.select("batch_id", F.col("tenant_id").alias("_reg_tenant")).dropDuplicates(["batch_id"])
    out = wanted.join(reg, "batch_id", "left").withColumn("_reg", F.col("_reg_tenant").isNotNull())
    if "tenant_id" not in wanted.columns:
        out = out.withColumn("tenant_id", F.col("_reg_tenant"))
    return out.drop("_reg_tenant")


def readback_summary(canon: Canonical, wanted: DataFrame) -> DataFrame:
    """Wanted summary batches rebuilt from snapshot rows, one wide row per customer.

    A missing label is null (never 0) and flags 'snapshot_incomplete'; a
    repeated (customer, label) keeps its last row.  grand_total is the sum
    of the batch's 'Total' amounts.  An unregistered batch is 'missing_batch'.
    """
    base = _wanted_with_tenant(canon, wanted)
    rows = canon.aging_snapshots.join(wanted.select("batch_id"), "batch_id", "left_semi")
    last = rows.groupBy("batch_id", "customer_key", "bucket").agg(F.max_by("amount", "row_idx").alias("amount"))
    wide = last.groupBy("batch_id", "customer_key").pivot("bucket", SNAPSHOT_BUCKETS).agg(F.first("amount"))
    names = dict(zip(SNAPSHOT_BUCKETS, SUMMARY_FIELDS + ["total"]))
    for label, name in names.items():
        wide = wide.withColumnRenamed(label, name)
    grand = wide.groupBy("batch_id").agg(F.sum("total").cast(MONEY).alias("grand_total"))
    incomplete = F.exists(F.array(*[F.col(n) for n in names.values()]), lambda x: x.isNull())
    out = base.join(wide, "batch_id", "left").join(grand, "batch_id", "left").join(
        canon.customers.select("tenant_id", "customer_key", "raw_name"), ["tenant_id", "customer_key"], "left"
    )
    extra = [c for c in base.columns if c not in ("batch_id", "_reg")]
    return out.select(
        *extra, "batch_id", "customer_key", "raw_name", *names.values(),
        F.coalesce("grand_total", totals.zero()).alias("grand_total"),
        F.when(~F.col("_reg"), F.lit("missing_batch")).when(F.col("customer_key").isNotNull() & incomplete, F.lit("snapshot_incomplete")).alias("rule"),
    )


def readback_items(canon: Canonical, wanted: DataFrame) -> DataFrame:
    """Wanted detail or open invoices batches rebuilt from the ledger as signed items.

    Detail Invoice rows are joined to every stored invoice of the same batch and
    number, so n invoices that share a number give n x n rows.
    """
    ledger = canon.ar_ledger.join(wanted.select("batch_id"), "batch_id", "left_semi")
    stored = canon.invoices.join(wanted.select("batch_id"), "batch_id", "left_semi")
    inv = stored.select(F.col("batch_id").alias("_b"), F.col("invoice_number").alias("_inv"), "due_date")
    joined = ledger.join(
        inv,
        (ledger.batch_id == inv._b) & ledger.invoice_number.eqNullSafe(inv._inv) & (ledger.txn_type == "Invoice"),
        "left",
    ).drop("_b", "_inv")
    named = joined.join(canon.customers.select("tenant_id", "customer_key", "raw_name"), ["tenant_id", "customer_key"], "inner")
    signed = F.when(F.col("direction") == INCREASE, F.col("amount")).otherwise(-F.col("amount"))
    w = wanted.drop("tenant_id")
    extra = [c for c in w.columns if c != "batch_id"]
    return named.join(w, "batch_id").select(
        "tenant_id", *extra, "batch_id", "row_idx", F.col("raw_name").alias("customer_raw"), "customer_key", "txn_type", "txn_date",
        F.coalesce("invoice_number", F.lit("")).alias("num"), "due_date", signed.cast(MONEY).alias("open_balance"),
        F.col("reported_bucket").alias("bucket"),
    )


def readback_customer_endings(canon: Canonical, wanted: DataFrame) -> DataFrame:
    """Stored CBD endings of wanted batches with their sum (one null row when none)."""
    base = _wanted_with_tenant(canon, wanted)
    rows = canon.aging_snapshots.filter(F.col("bucket") == TOTAL_BUCKET).join(wanted.select("batch_id"), "batch_id", "left_semi")
    named = rows.join(canon.customers.select("tenant_id", "customer_key"), ["tenant_id", "customer_key"], "inner")
    last = named.groupBy("batch_id", "customer_key").agg(F.max_by("amount", "row_idx").alias("amount"))
    sums = last.groupBy("batch_id").agg(F.sum("amount").cast(MONEY).alias("batch_total"))
    extra = [c for c in base.columns if c not in ("batch_id", "_reg")]
    return base.join(last, "batch_id", "left").join(sums, "batch_id", "left").select(
        *extra, "batch_id", "customer_key", "amount",
        F.coalesce("batch_total", totals.zero()).alias("batch_total"),
    )

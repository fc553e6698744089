"""Canonical loads, canonical gates and the gated publish.

Two ways in: the jobs (``run_ar_load``, ``run_cash_load``, ``run_refresh``)
write to a store; the queries describe the canonical tables, marts and
stamps that a first load of a landing folder builds, computed without
writing them.  Both use the same planning functions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.config import (
    AGING_DETAIL,
    AGING_SUMMARY,
    AR_TYPES,
    CUSTOMER_BALANCE_DETAIL,
    GENERAL_LEDGER,
    INCREASE,
    MONEY,
    OPEN_INVOICES,
    TOLERANCE,
)
from tieout.operators import canonical as cn
from tieout.operators import checks as chk
from tieout.operators import marts
from tieout.operators.totals import zero
from tieout.plans.context import Close, shared_close
from tieout.plans.store import Store, new_run_id
from tieout.session import fresh_folder

SNAP = ["tenant_id", "as_of_date"]
NO_RUN = "first-load"


# --- canonical gates -----------------------------------------------------------------------

def _same(name, df):
    return df


def canonical_ar_inputs(canon: cn.Canonical, wanted: DataFrame, stage=_same, keys: list[str] = SNAP) -> chk.ArInputs:
    """Gate inputs rebuilt from stored rows of each snapshot's four batches.

    ``wanted`` has the ``keys`` of a snapshot, report_type and batch_id.  Printed
    totals are not stored: the control is the sum of 'Total' rows, detail
    and open invoices totals are their item sums, the CBD total the sum of
    endings.  A snapshot with an unregistered batch fails every check.
    """
    registered = canon.batches.select("batch_id").distinct().withColumn("_reg", F.lit(True))
    flags = wanted.join(registered, "batch_id", "left").groupBy(*keys).agg(
        F.count_if(F.col("_reg").isNotNull()).alias("_n")
    )
    complete = F.col("_n") == len(AR_TYPES)
    snapshots = flags.select(
        *keys, complete.alias("has_summary"), complete.alias("has_detail"), complete.alias("has_open_invoices"), complete.alias("has_cbd")
    )

    def of(t):
        return wanted.filter(F.col("report_type") == t).select(*keys, "batch_id")

    summary = stage("rb_summary", cn.readback_summary(canon, of(AGING_SUMMARY)))
    control = summary.groupBy(*keys).agg(F.first("grand_total").alias("amount"))
    summary = summary.filter(F.col("customer_key").isNotNull())
    read = [*keys, "row_idx", "customer_key", "num", "open_balance", "bucket"]
    detail = stage("rb_detail", cn.readback_items(canon, of(AGING_DETAIL)).select(*read))
    oi = stage("rb_open_items", cn.readback_items(canon, of(OPEN_INVOICES)).select(*read))

    def item_sum(items, t):
        sums = items.groupBy(*keys).agg(F.sum("open_balance").cast(MONEY).alias("amount"))
        return of(t).select(*keys).join(sums, keys, "left").select(*keys, F.coalesce("amount", zero()).alias("amount"))

    endings = stage("rb_endings", cn.readback_customer_endings(canon, of(CUSTOMER_BALANCE_DETAIL)))
    cbd_total = endings.groupBy(*keys).agg(F.first("batch_total").alias("amount"))
    return chk.ArInputs(
        snapshots=snapshots, summary=summary, detail=detail, open_items=oi, control=control,
        detail_printed=item_sum(detail, AGING_DETAIL), oi_printed=item_sum(oi, OPEN_INVOICES), cbd_total=cbd_total,
    )


def canonical_ar_checks(canon: cn.Canonical, wanted: DataFrame, tolerance=TOLERANCE, stage=_same, keys: list[str] = SNAP) -> DataFrame:
    metrics = stage("ar_metrics", chk.ar_metrics(canonical_ar_inputs(canon, stage("ar_wanted", wanted), stage, keys), tolerance, keys))
    return chk.ar_checks(metrics, tolerance, missing_fails_all=True, missing_detail="missing_batch", keys=keys)


CASH_KEYS = ["tenant_id", "as_of_date", "gl_batch_id"]


def canonical_cash_checks(canon: cn.Canonical, gl_batches: DataFrame, tolerance=TOLERANCE, stage=_same) -> DataFrame:
    """The three cash checks over stored cash account rows of each GL batch.

    ``gl_batches`` has tenant_id, as_of_date, gl_batch_id.  The GL side is
    ending_balance, the BS side bs_balance (null means absent from the
    sheet).  A batch with no stored rows fails all three checks.
    """
    rows = canon.cash_accounts.drop("tenant_id", "as_of_date").withColumnRenamed("batch_id", "gl_batch_id").join(gl_batches, "gl_batch_id")
    present = rows.groupBy(*CASH_KEYS).agg(F.lit(True).alias("_has"))
    snaps = gl_batches.join(present, CASH_KEYS, "left").select(
        *CASH_KEYS, F.coalesce("_has", F.lit(False)).alias("has_gl"), F.coalesce("_has", F.lit(False)).alias("has_bs")
    )
    inputs = chk.CashInputs(
        snapshots=snaps,
        gl=rows.select(*CASH_KEYS, "account_number", F.col("ending_balance").alias("amount")),
        bs=rows.filter(F.col("bs_balance").isNotNull()).select(*CASH_KEYS, "account_number", F.col("bs_balance").alias("amount")),
        bs_total=rows.groupBy(*CASH_KEYS).agg(F.sum("bs_balance").cast(MONEY).alias("amount")),
    )
    metrics = stage("cash_metrics", chk.cash_metrics(inputs, tolerance, keys=CASH_KEYS))
    return chk.cash_checks(metrics, tolerance, missing_fails_all=True, keys=CASH_KEYS, missing_detail="missing_cash_batch")


# --- planning a first load in memory ---------------------------------------------------------

class Loaded:
    """Outcomes and rows of a load over a store (empty for a first load).

    The AR and cash halves are planned only when asked for.
    """

    def __init__(self, c: Close, store: cn.Canonical | None = None, run_id: str = NO_RUN):
        self.c = c
        self.store = store or cn.Canonical.empty(c.spark)
        self.run_id = run_id

    def _stage_rows(self, prefix: str, planned, built: list[str]):
        """Stage the new rows of the tables this half builds, once.

        Outcomes are cheap projections of the staged file decisions and the
        other half's tables are empty, so neither is written again.
        """
        files, snaps, new = planned
        tables = {}
        for f in fields(new):
            df = getattr(new, f.name)
            tables[f.name] = self.c._staged(f"{prefix}_{f.name}", df) if f.name in built else df
        return files, snaps, cn.Canonical(**tables)

    @cached_property
    def _ar(self):
        planned = cn.plan_ar_load(self.c, self.store, self.run_id, stage=self.c._staged)
        return self._stage_rows("ar", planned, ["batches"])

    @cached_property
    def _cash(self):
        planned = cn.plan_cash_load(self.c, self.store, self.run_id, stage=self.c._staged)
        return self._stage_rows("cash", planned, cn.CASH_TABLES)

    @property
    def ar_files(self) -> DataFrame:
        return self._ar[0]

    @property
    def ar_snapshots(self) -> DataFrame:
        return self._ar[1]

    @property
    def cash_files(self) -> DataFrame:
        return self._cash[0]

    @property
    def cash_snapshots(self) -> DataFrame:
        return self._cash[1]

    @cached_property
    def new(self) -> cn.Canonical:
        """Rows this load appends."""
        ar, cash = self._ar[2], self._cash[2]
        return cn.Canonical(
            batches=ar.batches.unionByName(cash.batches),
            customers=ar.customers, aging_snapshots=ar.aging_snapshots, ar_ledger=ar.ar_ledger,
            invoices=ar.invoices, gl_accounts=cash.gl_accounts, cash_accounts=cash.cash_accounts,
            cash_snapshots=cash.cash_snapshots,
        )

    @cached_property
    def new_ar(self) -> cn.Canonical:
        return self._ar[2]

    @cached_property
    def new_cash(self) -> cn.Canonical:
        return self._cash[2]

    def _merged(self, new: cn.Canonical) -> cn.Canonical:
        store = self.store
        store_cs = store.cash_snapshots
        if "captured_order" not in store_cs.columns:
            store_cs = store_cs.withColumn("captured_order", F.lit(0).cast("bigint"))
        return cn.Canonical(
            batches=store.batches.unionByName(new.batches),
            customers=store.customers.unionByName(new.customers),
            aging_snapshots=store.aging_snapshots.unionByName(new.aging_snapshots),
            ar_ledger=store.ar_ledger.unionByName(new.ar_ledger),
            invoices=store.invoices.unionByName(new.invoices),
            gl_accounts=store.gl_accounts.unionByName(new.gl_accounts),
            cash_accounts=store.cash_accounts.unionByName(new.cash_accounts),
            cash_snapshots=store_cs.unionByName(new.cash_snapshots.withColumn("captured_order", F.lit(1 << 40).cast("bigint"))),
        )

    @cached_property
    def canon(self) -> cn.Canonical:
        """What readers see after the load: the store plus the new rows."""
        return self._merged(self.new)

    @cached_property
    def canon_ar(self) -> cn.Canonical:
        """The store plus only the AR rows of this load."""
        return self._merged(self.new_ar)

    @cached_property
    def canon_cash(self) -> cn.Canonical:
        """The store plus only the cash rows of this load."""
        return self._merged(self.new_cash)


def plan_loads(c: Close, store: cn.Canonical | None = None, run_id: str = NO_RUN) -> Loaded:
    return Loaded(c, store, run_id)


# --- the gated refresh ----------------------------------------------------------------------

STAMP_COLUMNS = [
    "tenant_id", "kind", "as_of_date", "control_total", "computed_total", "delta", "gate_passed",
    "checks_passed", "checks_total", "source_batches", "refreshed_at",
]


@dataclass
class Refresh:
    decisions: DataFrame
    stamps: DataFrame           # new stamps of this run
    marts: dict[str, Callable[[], DataFrame]]  # build the published rows of refreshed tenants


def plan_refresh(canon: cn.Canonical, tenants: DataFrame, refreshed_at: dt.datetime, prior_stamps: DataFrame | None,
                 run_order: int, tolerance=TOLERANCE, stage=_same) -> Refresh:
    """Gate each tenant's current snapshot from canonical rows and plan what to publish.

    status 1: no complete AR snapshot (even with cash); 2: the AR gate, or the
    cash gate of an existing cash pair, fails; 0: refreshed.
    """
    snaps = stage("snapshot_batches", marts.snapshot_batches(canon))
    current = marts.current_batches(snaps)
    ar = canonical_ar_checks(canon, current, tolerance, stage)
    ar_v = ar.groupBy(*SNAP).agg(
        F.min(F.col("verdict").cast("int")).alias("_v"), F.count_if("passed").alias("ar_passed"),
        F.first("control").alias("control"), F.first("computed").alias("computed"),
    )
    cash_pair = stage("current_cash_batch", marts.current_cash_batch(canon))
    cash = canonical_cash_checks(canon, cash_pair.select(*SNAP, "gl_batch_id"), tolerance, stage)
    cash_v = cash.groupBy(*CASH_KEYS).agg(
        F.min(F.col("verdict").cast("int")).alias("_cv"), F.count_if("passed").alias("cash_passed"),
        F.first("gl_total").alias("gl_total"), F.first("bs_total").alias("bs_total"),
    )
    ar_side = ar_v.select("tenant_id", F.col("as_of_date"), (F.col("_v") == 1).alias("ar_gate_passed"), "ar_passed", "control", "computed")
    cash_side = cash_pair.join(cash_v, CASH_KEYS, "left").select(
        "tenant_id", F.col("as_of_date").alias("cash_as_of_date"), "gl_batch_id", "bs_batch_id",
        F.coalesce(F.col("_cv") == 1, F.lit(False)).alias("cash_gate_passed"), "cash_passed", "gl_total", "bs_total",
    )
    d = tenants.select("tenant_id").join(ar_side, "tenant_id", "left").join(cash_side, "tenant_id", "left")
    status = (
        F.when(F.col("as_of_date").isNull(), F.lit(1))
        .when(~F.col("ar_gate_passed"), F.lit(2))
        .when(F.col("gl_batch_id").isNotNull() & ~F.col("cash_gate_passed"), F.lit(2))
        .otherwise(F.lit(0))
    )
    outcome = F.element_at(F.array(F.lit("refreshed"), F.lit("skipped"), F.lit("blocked")), status + 1)
    decisions = stage("decisions", d.withColumn("status", status).withColumn("outcome", outcome))

    passing = decisions.filter(F.col("status") == 0)
    at = F.lit(refreshed_at).cast("timestamp")
    sources = current.groupBy(*SNAP).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.array_position(F.array(*[F.lit(t) for t in AR_TYPES]), F.col("report_type")).alias("o"), "batch_id"))),
            lambda s: s["batch_id"],
        ).alias("source_batches")
    )
    ar_stamps = passing.join(sources, SNAP).select(
        "tenant_id", F.lit("ar").alias("kind"), "as_of_date", F.col("control").alias("control_total"),
        F.col("computed").alias("computed_total"), (F.col("control") - F.col("computed")).cast(MONEY).alias("delta"),
        F.lit(True).alias("gate_passed"), F.col("ar_passed").cast("int").alias("checks_passed"), F.lit(6).alias("checks_total"),
        "source_batches", at.alias("refreshed_at"),
    )
    cash_stamps = passing.filter(F.col("gl_batch_id").isNotNull()).select(
        "tenant_id", F.lit("cash").alias("kind"), F.col("cash_as_of_date").alias("as_of_date"),
        F.col("bs_total").alias("control_total"), F.col("gl_total").alias("computed_total"),
        (F.col("bs_total") - F.col("gl_total")).cast(MONEY).alias("delta"),
        F.lit(True).alias("gate_passed"), F.col("cash_passed").cast("int").alias("checks_passed"), F.lit(3).alias("checks_total"),
        F.array("gl_batch_id", "bs_batch_id").alias("source_batches"), at.alias("refreshed_at"),
    )
    stamps = stage("stamps", ar_stamps.unionByName(cash_stamps).withColumn("stamp_order", F.lit(run_order).cast("bigint")))
    every_stamp = stamps if prior_stamps is None else prior_stamps.select(*STAMP_COLUMNS, "stamp_order").unionByName(stamps)

    ok = passing.select("tenant_id")
    aging = marts.customer_aging(canon, current)
    cur_cash = cash_pair.join(ok, "tenant_id", "left_semi")
    published = {
        "ar_aging_by_customer": lambda: marts.ar_aging_by_customer(aging.join(ok, "tenant_id", "left_semi")),
        "top_overdue": lambda: marts.top_overdue(aging).join(ok, "tenant_id", "left_semi"),
        "ar_summary": lambda: marts.ar_summary(canon, current, every_stamp).join(ok, "tenant_id", "left_semi"),
        "credits_unapplied": lambda: marts.credits_unapplied(aging).join(ok, "tenant_id", "left_semi"),
        "ar_trend": lambda: marts.ar_trend(canon, snaps).join(ok, "tenant_id", "left_semi"),
        "cash_by_account": lambda: marts.cash_by_account(canon, cur_cash),
        "cash_summary": lambda: marts.cash_summary(canon, cur_cash, every_stamp),
    }
    return Refresh(decisions, stamps, published)


def clock_of(c: Close) -> dt.datetime:
    """The default run clock: the latest arrival in the landing zone (so runs repeat)."""
    row = c.file_meta.agg(F.max("received_at").alias("m")).collect()[0]
    return row["m"] or dt.datetime(1970, 1, 1)


# --- jobs that write ---------------------------------------------------------------------------

def _write_canonical(store: Store, new: cn.Canonical, run_id: str, kind: str) -> None:
    """Facts first, then registry rows, then the commit row."""
    for name in ["customers", "aging_snapshots", "ar_ledger", "invoices", "gl_accounts", "cash_accounts", "cash_snapshots"]:
        df = getattr(new, name)
        if "captured_order" in df.columns:
            df = df.drop("captured_order")
        store.append(name, df)
    store.append("batches", new.batches)
    store.commit(run_id, kind)


def run_loads(spark: SparkSession, folder: str, store_root: str, run_id: str | None = None, side: str | None = None) -> Loaded:
    """Load a landing folder into a store: AR and cash, each snapshot all or nothing.

    ``side`` ("ar" or "cash") loads, and parses, only that half.

    Decisions are staged before anything is written, so the writes and the
    returned outcomes agree.  A rerun over the same input finds every file
    registered and writes nothing new.
    """
    run_id = run_id or new_run_id()
    c = shared_close(spark, folder)
    store = Store(spark, store_root)
    loaded = plan_loads(c, store.canonical(), run_id)
    new = {None: lambda: loaded.new, "ar": lambda: loaded.new_ar, "cash": lambda: loaded.new_cash}[side]()
    if not (new.batches.isEmpty() and new.cash_snapshots.isEmpty()):
        _write_canonical(store, new, run_id, "load")
    return loaded


GATE_RESULTS = "kind string, tenant_id string, as_of_date date, gl_batch_id string, check_no int, name string, passed boolean, verdict boolean, checked_at timestamp"


def record_gate(store: Store, gate: DataFrame, kind: str) -> None:
    """Append gate outcomes that are new or differ from the last recorded ones.

    A rerun over unchanged tables therefore adds none.  Receivables have no
    ledger batch; their ``gl_batch_id`` is empty.
    """
    keys = ["kind", *CASH_KEYS, "check_no"]
    ledger = F.col("gl_batch_id") if "gl_batch_id" in gate.columns else F.lit("")
    rows = gate.select(F.lit(kind).alias("kind"), *SNAP, ledger.alias("gl_batch_id"), "check_no", "name", "passed", "verdict")
    last = store.raw("gate_results", GATE_RESULTS).groupBy(*keys).agg(F.max_by(F.struct("passed", "verdict"), "checked_at").alias("s"))
    fresh = rows.join(last.select(*keys, "s.*"), [*keys, "passed", "verdict"], "left_anti")
    store.append("gate_results", fresh.select(*rows.columns, F.current_timestamp().alias("checked_at")))


def run_refresh(spark: SparkSession, folder: str, store_root: str, refreshed_at: dt.datetime | None = None,
                run_id: str | None = None) -> DataFrame:
    """Gate and publish marts from a store; blocked tenants keep their old marts."""
    run_id = run_id or new_run_id()
    c = shared_close(spark, folder)
    store = Store(spark, store_root)
    canon = store.canonical()
    prior = published_stamps(store)
    order = store.next_seq()
    plan = plan_refresh(canon, c.tenants, refreshed_at or clock_of(c), prior, order, stage=c._staged)
    decisions = plan.decisions
    for name, build in plan.marts.items():
        store.append(f"marts/{name}", build().withColumn("run_id", F.lit(run_id)))
    store.append("stamps", plan.stamps.withColumn("run_id", F.lit(run_id)))
    store.commit(run_id, "refresh")
    return decisions


def published_stamps(store: Store) -> DataFrame | None:
    return store.visible("stamps") if store.exists("stamps") else None


def published_mart(store: Store, name: str) -> DataFrame:
    """A mart as readers see it: each tenant's rows from its latest stamped run."""
    rows = store.visible(f"marts/{name}", schema=None)
    stamps = store.visible("stamps", schema=None)
    latest = stamps.filter(F.col("kind") == "ar").groupBy("tenant_id").agg(F.max_by("run_id", "stamp_order").alias("run_id"))
    return rows.join(latest, ["tenant_id", "run_id"], "left_semi").drop("run_id")

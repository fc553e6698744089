"""Reconciliation checks and gates.

"Ties" means ``abs(a - b) <= tolerance`` (one cent by default, inclusive).
Each check is computed from one metrics row per snapshot, built by left
joins of small per-snapshot aggregates onto the list of snapshots, so every
snapshot gets exactly six (AR) or three (cash) check rows and ``passed`` is
never null.  The same functions gate freshly flattened files and rows read
back from the canonical tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.config import AR_CHECKS, BUCKETS, CASH_CHECKS, MONEY, SUMMARY_FIELDS, TOLERANCE

SNAP = ["tenant_id", "as_of_date"]


def zero() -> F.Column:
    """A DECIMAL(19,4) zero."""
    return F.lit(0).cast(MONEY)


def _ties(a: Column, b: Column, tolerance: Decimal) -> Column:
    return F.abs(a - b) <= F.lit(tolerance).cast(MONEY)


def _sum(c) -> Column:
    return F.sum(c).cast(MONEY)


@dataclass
class ArInputs:
    """What the six AR checks read, keyed by snapshot.

    snapshots: tenant_id, as_of_date, has_summary, has_detail, has_open_invoices, has_cbd
    summary:   tenant_id, as_of_date, customer_key, current..over_90, total
    detail:    tenant_id, as_of_date, row_idx, customer_key, num, open_balance, bucket
    open_items: same columns as detail
    control, detail_printed, oi_printed, cbd_total: tenant_id, as_of_date, amount
    """

    snapshots: DataFrame
    summary: DataFrame
    detail: DataFrame
    open_items: DataFrame
    control: DataFrame
    detail_printed: DataFrame
    oi_printed: DataFrame
    cbd_total: DataFrame


def post_period_items(detail: DataFrame, open_items: DataFrame) -> DataFrame:
    """Detail items absent from Open Invoices, taken as paid after the as-of date.

    Detail items are reduced to one per (customer_key, num), blank numbers
    included, keeping the highest row_idx (a partial aggregation, so a hot
    key is pre-reduced on each task), then anti-joined with open item keys.
    """
    keys = SNAP + ["customer_key", "num"]
    reduced = detail.groupBy(*keys).agg(F.max_by("open_balance", "row_idx").alias("open_balance"))
    open_keys = open_items.select(*keys).distinct()
    return reduced.join(open_keys, keys, "left_anti")


def untied_customers(summary: DataFrame, detail: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Aging Summary rows whose total and Aging Detail items do not tie, with both amounts."""
    items = detail.groupBy(*SNAP, "customer_key").agg(_sum("open_balance").alias("detail_total"))
    both = summary.select(*SNAP, "row_idx", "customer_raw", "customer_key", F.col("total").alias("summary_total")).join(items, [*SNAP, "customer_key"], "left")
    both = both.withColumn("detail_total", F.coalesce("detail_total", zero()))
    return both.filter(~_ties(F.col("summary_total"), F.col("detail_total"), tolerance)).select(
        *SNAP, "row_idx", "customer_raw", "customer_key", "summary_total", "detail_total",
        (F.col("summary_total") - F.col("detail_total")).cast("decimal(19,4)").alias("difference"),
    )


def ar_metrics(inp: ArInputs, tolerance: Decimal = TOLERANCE, keys: list[str] = SNAP) -> DataFrame:
    """One row per snapshot (or other ``keys``) with every figure the six AR checks need."""
    detail_sums = inp.detail.groupBy(*keys).agg(
        _sum("open_balance").alias("computed"),
        _sum(F.when(F.col("bucket").isNotNull(), F.col("open_balance"))).alias("bucket_sum"),
        *[_sum(F.when(F.col("bucket") == b, F.col("open_balance"))).alias(f"d_{f}") for b, f in zip(BUCKETS, SUMMARY_FIELDS)],
    )
    summary_b = inp.summary.groupBy(*keys).agg(*[_sum(f).alias(f"s_{f}") for f in SUMMARY_FIELDS])
    items = keys + ["customer_key", "num"]
    reduced = inp.detail.groupBy(*items).agg(F.max_by("open_balance", "row_idx").alias("open_balance"))
    open_keys = inp.open_items.select(*items).distinct().withColumn("_open", F.lit(True))
    matched = reduced.join(open_keys, items, "left")
    gap = matched.groupBy(*keys).agg(
        _sum("open_balance").alias("dedup_detail"),
        _sum(F.when(F.col("_open").isNull(), F.col("open_balance"))).alias("post_period"),
        F.count_if(F.col("_open").isNull()).alias("post_period_count"),
    )
    oi_sum = inp.open_items.groupBy(*keys).agg(_sum("open_balance").alias("oi_item_sum"))
    per_customer_detail = inp.detail.groupBy(*keys, "customer_key").agg(_sum("open_balance").alias("cust_detail"))
    per_customer = (
        inp.summary.select(*keys, "customer_key", "total")
        .join(per_customer_detail, keys + ["customer_key"], "left")
        .groupBy(*keys)
        .agg(F.count_if(~_ties(F.col("total"), F.coalesce("cust_detail", zero()), tolerance)).alias("mismatches"))
    )
    m = inp.snapshots
    for part in [
        inp.control.select(*keys, F.col("amount").alias("control")),
        detail_sums,
        inp.cbd_total.select(*keys, F.col("amount").alias("cbd_total")),
        inp.detail_printed.select(*keys, F.col("amount").alias("detail_printed")),
        summary_b,
        gap,
        oi_sum,
        inp.oi_printed.select(*keys, F.col("amount").alias("oi_printed")),
        per_customer,
    ]:
        m = m.join(part, keys, "left")
    return m


def ar_checks(metrics: DataFrame, tolerance: Decimal = TOLERANCE, missing_fails_all: bool = False,
              missing_detail: str = "missing_report", keys: list[str] = SNAP) -> DataFrame:
    """Six check rows per snapshot, in gate order, with the verdict.

    With ``missing_fails_all`` a snapshot lacking its summary, detail or open
    invoices fails every check (detail 'missing_report'), as the file gate
    requires; otherwise each check judges the figures it has.
    """
    control = F.col("control")
    computed = F.coalesce("computed", zero())
    # 1: keystone
    d1 = (control - computed).cast(MONEY)
    p1 = F.coalesce(_ties(control, computed, tolerance), F.lit(False))
    # 2: balance detail total (skipped, and passing, when a side is missing)
    skipped2 = control.isNull() | F.col("cbd_total").isNull()
    d2 = F.when(~skipped2, (control - F.col("cbd_total")).cast(MONEY))
    p2 = F.when(skipped2, F.lit(True)).otherwise(_ties(control, F.col("cbd_total"), tolerance))
    # 3: printed detail total
    d3 = (control - F.col("detail_printed")).cast(MONEY)
    p3 = F.coalesce(_ties(control, F.col("detail_printed"), tolerance), F.lit(False))
    # 4: bucket integrity
    bucket_fail = F.array(
        *[
            F.when(~_ties(F.coalesce(F.col(f"s_{f}"), zero()), F.coalesce(F.col(f"d_{f}"), zero()), tolerance), F.lit(b))
            for b, f in zip(BUCKETS, SUMMARY_FIELDS)
        ]
    )
    failed_buckets = F.array_sort(F.filter(bucket_fail, lambda x: x.isNotNull()))
    p4 = control.isNotNull() & F.coalesce(_ties(F.coalesce("bucket_sum", zero()), control, tolerance), F.lit(False)) & (F.size(failed_buckets) == 0)
    # 5: open items gap
    both = F.col("has_detail") & F.col("has_open_invoices")
    oi_total = F.coalesce("oi_printed", "oi_item_sum", zero())
    residual = F.when(
        both,
        ((F.coalesce("dedup_detail", zero()) - oi_total) - F.coalesce("post_period", zero())).cast(MONEY),
    )
    p5 = F.coalesce(F.abs(residual) <= F.lit(tolerance).cast(MONEY), F.lit(False))
    # 6: per customer
    p6 = F.coalesce(F.col("mismatches"), F.lit(0)) == 0

    missing = ~(F.col("has_summary") & F.col("has_detail") & F.col("has_open_invoices"))
    names = dict(AR_CHECKS)
    rows = [
        (1, p1, F.lit(False), d1),
        (2, p2, skipped2, d2),
        (3, p3, F.lit(False), d3),
        (4, p4, F.lit(False), F.lit(None).cast(MONEY)),
        (5, p5, F.lit(False), residual),
        (6, p6, F.lit(False), F.lit(None).cast(MONEY)),
    ]
    structs, passes = [], []
    for no, passed, skipped, delta in rows:
        if missing_fails_all:
            skipped = F.when(missing, F.lit(False)).otherwise(skipped)
            passed = F.when(missing, F.lit(False)).otherwise(passed)
            detail = F.when(missing, F.lit(missing_detail))
        else:
            detail = F.lit(None).cast("string")
        passes.append(passed)
        structs.append(
            F.struct(
                F.lit(no).alias("check_no"),
                F.lit(names[no]).alias("name"),
                passed.alias("passed"),
                skipped.alias("skipped"),
                delta.alias("delta"),
                detail.alias("detail"),
            )
        )
    exploded = metrics.select(
        *keys,
        control.alias("control"),
        computed.alias("computed"),
        F.col("cbd_total"),
        F.col("detail_printed").alias("printed"),
        failed_buckets.alias("failed_buckets"),
        F.coalesce("dedup_detail", zero()).alias("dedup_detail"),
        oi_total.alias("oi_total"),
        F.coalesce("post_period", zero()).alias("post_period"),
        F.coalesce("post_period_count", F.lit(0)).cast("bigint").alias("post_period_count"),
        F.coalesce("mismatches", F.lit(0)).cast("bigint").alias("mismatches"),
        _all(passes).alias("verdict"),
        F.inline(F.array(*structs)),
    )
    return exploded


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def ar_gate_rows(checks: DataFrame) -> DataFrame:
    return checks.select(*SNAP, "check_no", "name", "passed", "skipped", "delta", "control", "verdict")


# --- cash ------------------------------------------------------------------------------

@dataclass
class CashInputs:
    """What the three cash checks read, keyed by snapshot.

    snapshots: tenant_id, as_of_date, has_gl, has_bs
    gl: tenant_id, as_of_date, account_number, amount   (cash endings)
    bs: tenant_id, as_of_date, account_number, amount   (last BS amount per cash account)
    bs_total: tenant_id, as_of_date, amount             (BS cash control total)
    """

    snapshots: DataFrame
    gl: DataFrame
    bs: DataFrame
    bs_total: DataFrame


def cash_metrics(inp: CashInputs, tolerance: Decimal = TOLERANCE, keys: list[str] = SNAP) -> DataFrame:
    """One row per snapshot with both totals and the account comparisons."""
    gl = inp.gl.select(*keys, "account_number", F.col("amount").alias("gl_amount"))
    bs = inp.bs.select(*keys, "account_number", F.col("amount").alias("bs_amount"))
    both = gl.join(bs, keys + ["account_number"], "full_outer")
    per = both.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("bs_amount").isNull(), F.col("account_number")))).alias("gl_only"),
        F.array_sort(F.collect_list(F.when(F.col("gl_amount").isNull(), F.col("account_number")))).alias("bs_only"),
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("gl_amount").isNotNull() & F.col("bs_amount").isNotNull() & ~_ties(F.col("gl_amount"), F.col("bs_amount"), tolerance),
                    F.col("account_number"),
                )
            )
        ).alias("mismatched"),
    )
    gl_total = inp.gl.groupBy(*keys).agg(_sum("amount").alias("gl_total"))
    bs_total = inp.bs_total.select(*keys, F.col("amount").alias("bs_total"))
    m = inp.snapshots.join(gl_total, keys, "left").join(bs_total, keys, "left").join(per, keys, "left")
    empty = F.array().cast("array<string>")
    return m.select(
        *keys, "has_gl", "has_bs",
        F.coalesce("gl_total", zero()).alias("gl_total"),
        F.coalesce("bs_total", zero()).alias("bs_total"),
        F.coalesce("gl_only", empty).alias("gl_only"),
        F.coalesce("bs_only", empty).alias("bs_only"),
        F.coalesce("mismatched", empty).alias("mismatched"),
    )


def cash_checks(metrics: DataFrame, tolerance: Decimal = TOLERANCE, missing_fails_all: bool = False,
                keys: list[str] = SNAP, missing_detail: str = "missing_report") -> DataFrame:
    """Three check rows per snapshot with both totals and the verdict."""
    delta = (F.col("bs_total") - F.col("gl_total")).cast(MONEY)
    p1 = _ties(F.col("bs_total"), F.col("gl_total"), tolerance)
    p2 = (F.size("gl_only") == 0) & (F.size("bs_only") == 0)
    p3 = F.size("mismatched") == 0
    missing = ~(F.col("has_gl") & F.col("has_bs"))
    names = dict(CASH_CHECKS)
    structs, passes = [], []
    for no, passed, d in [(1, p1, delta), (2, p2, F.lit(None).cast(MONEY)), (3, p3, F.lit(None).cast(MONEY))]:
        detail = F.lit(None).cast("string")
        if missing_fails_all:
            passed = F.when(missing, F.lit(False)).otherwise(passed)
            detail = F.when(missing, F.lit(missing_detail))
        passes.append(passed)
        structs.append(
            F.struct(F.lit(no).alias("check_no"), F.lit(names[no]).alias("name"), passed.alias("passed"), d.alias("delta"), detail.alias("detail"))
        )
    return metrics.select(
        *keys, "gl_total", "bs_total", "gl_only", "bs_only", "mismatched",
        _all(passes).alias("verdict"), F.inline(F.array(*structs)),
    )

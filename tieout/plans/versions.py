"""Queries over every version of the exports: files as landed, resent and replaced.

``Versions`` parses each file of both file tables once, as if it had been chosen;
the history then says which of them counted when.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.config import AGING_DETAIL, AGING_SUMMARY, AR_TYPES, BALANCE_SHEET, CASH_TYPES, CUSTOMER_BALANCE_DETAIL, GENERAL_LEDGER, MONEY, OPEN_INVOICES, TOLERANCE
from tieout.operators import checks, history, publishing, quality, totals
from tieout.operators.canonical import Canonical, chosen_fingerprints, receivables_rows
from tieout.plans.context import Close, shared_close
from tieout.plans.loads import NO_RUN, canonical_ar_checks, canonical_cash_checks
from tieout.plans.store import Store, new_run_id
from tieout.session import fresh_folder
from tieout.sources.discovery import report_type_of
from tieout.sources.landing import FILE_META_COLUMNS

SNAP = ["tenant_id", "as_of_date"]
VERSION = [*SNAP, "version"]
HISTORY_SCHEMA = (
    "tenant_id string, as_of_date date, path string, report_type string, received_at timestamp, outcome string, "
    "current_from timestamp, current_to timestamp, other_path string, run_id string"
)


class Versions(Close):
    """A landing folder with every recognised file taken as chosen, resent files included."""

    @cached_property
    def files(self) -> DataFrame:
        return self.landing.files().unionByName(self.landing.resent_files())

    @cached_property
    def file_meta(self) -> DataFrame:
        return self.files.select(*FILE_META_COLUMNS).withColumn("report_type", report_type_of(F.col("file_name")))

    @cached_property
    def chosen(self) -> DataFrame:
        reports = self.file_meta.filter(F.col("report_type").isNotNull() & (F.col("size_bytes") > 0))
        return self._staged("chosen", reports.select(*SNAP, "report_type", "path", "file_name"))

    @cached_property
    def fingerprints(self) -> DataFrame:
        """path, sha256 and detected_encoding (null: unreadable text) of every recognised file."""
        return self._staged("fingerprints", chosen_fingerprints(self, AR_TYPES + CASH_TYPES).select("path", "sha256", "detected_encoding"))

    @cached_property
    def faulty(self) -> DataFrame:
        """Paths of files that cannot be read or hold rows that block a load."""
        parts = [
            self.fingerprints.filter("detected_encoding IS NULL"),
            self.unreadable_workbooks,
            self.quarantine,
            quality.cent_precision_audit(self),
            self.directed.filter("rule IS NOT NULL"),
        ]
        every = parts[0].select("path")
        for part in parts[1:]:
            every = every.unionByName(part.select("path"))
        return every.distinct()

    @cached_property
    def history(self) -> DataFrame:
        """The outcome of every file of both tables, replayed in arrival order."""
        faulty = self.faulty.withColumn("_faulty", F.lit(True))
        known = self.file_meta.join(self.fingerprints.select("path", "sha256"), "path", "left").join(faulty, "path", "left")
        files = known.withColumn("empty", F.col("size_bytes") == 0).withColumn("faulty", F.coalesce("_faulty", F.lit(False)))
        return self._staged("history", history.replay_arrivals(files))

    @cached_property
    def report_totals(self) -> DataFrame:
        """One total per file, summed over its rows; printed totals do not count."""
        cash = totals.with_roles(self.bs_accounts, self.account_roles).filter("counted")
        amounts = [
            (self.summary, "total"), (self.detail, "open_balance"), (self.open_invoices, "open_balance"),
            (self.endings, "amount"), (self.cash_endings, "ending"), (cash, "amount"),
        ]
        sums = [df.groupBy("path").agg(totals.money_sum(column).alias("total")) for df, column in amounts]
        every = sums[0]
        for part in sums[1:]:
            every = every.unionByName(part)
        return every

    def gate_inputs(self, files: DataFrame) -> checks.ArInputs:
        """What the six receivables checks read when ``files`` (VERSION, report_type, path) are the chosen ones."""

        def of(rows: DataFrame, report_type: str) -> DataFrame:
            paths = files.filter(F.col("report_type") == report_type).select(*VERSION, "path")
            return paths.join(rows.drop(*SNAP, "report_type"), "path")

        def printed(report_type: str) -> DataFrame:
            return of(self.printed.filter((F.col("level") == "grand") & (F.col("report_type") == report_type)), report_type).select(*VERSION, "amount")

        endings = of(self.endings, CUSTOMER_BALANCE_DETAIL).groupBy(*VERSION).agg(totals.money_sum("amount").alias("_sum"))
        balance_total = endings.join(printed(CUSTOMER_BALANCE_DETAIL), VERSION, "full_outer").select(*VERSION, F.coalesce("amount", "_sum").alias("amount"))
        present = {"has_summary": AGING_SUMMARY, "has_detail": AGING_DETAIL, "has_open_invoices": OPEN_INVOICES, "has_cbd": CUSTOMER_BALANCE_DETAIL}
        return checks.ArInputs(
            snapshots=files.groupBy(*VERSION).agg(*[F.max(F.col("report_type") == t).alias(name) for name, t in present.items()]),
            summary=of(self.summary, AGING_SUMMARY), detail=of(self.detail, AGING_DETAIL), open_items=of(self.open_invoices, OPEN_INVOICES),
            control=printed(AGING_SUMMARY), detail_printed=printed(AGING_DETAIL), oi_printed=printed(OPEN_INVOICES), cbd_total=balance_total,
        )

    def stored_ar_checks(self, files: DataFrame) -> DataFrame:
        """The receivables gate over the table rows that ``files`` (VERSION, report_type, path) would load."""
        wanted = files.select(*VERSION, "report_type", F.col("path").alias("batch_id"))
        empty = Canonical.empty(self.spark)
        rows = receivables_rows(self, files.select("path", "report_type", F.col("path").alias("batch_id")).distinct(), empty.customers, NO_RUN)
        written = {name: self._staged(f"dated_{name}", getattr(rows, name)) for name in ("customers", "aging_snapshots", "ar_ledger", "invoices")}
        canon = replace(rows, batches=wanted.select("batch_id", "tenant_id").distinct(), **written)
        return canonical_ar_checks(canon, wanted, self.tolerance, self._staged, VERSION)

    def stored_cash_checks(self, files: DataFrame) -> DataFrame:
        """The cash gate over the cash accounts that the workbooks in ``files`` (VERSION, report_type, path) would load."""

        def of(report_type: str, accounts: DataFrame) -> DataFrame:
            return files.filter(F.col("report_type") == report_type).select(*VERSION, "path").join(accounts, "path").drop("path")

        sheets = totals.bs_cash_by_account(self.bs_accounts, self.account_roles).select("path", "account_number", F.col("amount").alias("bs_balance"))
        ledgers = self.cash_endings.select("path", "account_number", F.col("ending").alias("ending_balance"))
        accounts = of(GENERAL_LEDGER, ledgers).join(of(BALANCE_SHEET, sheets), [*VERSION, "account_number"], "left")
        canon = replace(Canonical.empty(self.spark), cash_accounts=accounts.withColumnRenamed("version", "batch_id"))
        pairs = files.select(*SNAP, F.col("version").alias("gl_batch_id")).distinct()
        return canonical_cash_checks(canon, pairs, self.tolerance, self._staged).withColumnRenamed("gl_batch_id", "version")


def _versions(spark: SparkSession, folder: str) -> Versions:
    return shared_close(spark, folder, Versions)


def stored_history(store: Store) -> DataFrame:
    """The history as last recorded: each file's row from the newest run that changed it."""
    rows = store.visible("landing_history", HISTORY_SCHEMA).join(store.commits().select("run_id", "seq"), "run_id")
    rest = [c for c in history.HISTORY if c != "path"]
    newest = rows.groupBy("path").agg(F.max_by(F.struct(*rest), "seq").alias("r"))
    return newest.select("path", "r.*").select(*history.HISTORY)


def landing_history_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Record what became of every landed and resent file, and when it was the current one.

    Files whose outcome is new or has changed since the last run are appended to the history
    table in ``store_root``; a rerun over the same files adds nothing.
    """
    store = Store(spark, store_root or fresh_folder(spark, "store"))
    replayed = _versions(spark, folder).history
    same = F.lit(True)
    known = stored_history(store)
    for column in history.HISTORY:
        same &= replayed[column].eqNullSafe(known[column])
    fresh = replayed.join(known, same, "left_anti")
    if not fresh.isEmpty():
        run_id = new_run_id()
        store.append("landing_history", fresh.withColumn("run_id", F.lit(run_id)))
        store.commit(run_id, "history")
    return stored_history(store)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Files that came 30 or more days after their as-of date, and the file each one met."""
    return history.late_arrivals(_versions(spark, folder).history)


def corrected_reexports(spark: SparkSession, folder: str) -> DataFrame:
    """Every replacement of a loaded file by a later one, with the change in its total."""
    v = _versions(spark, folder)
    return history.corrected_reexports(v.history, v.fingerprints.select("path", "sha256"), v.report_totals)


def restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether corrections mended or broke the receivables gate of each corrected snapshot.

    The gate runs over the files a snapshot opened with, and over those current now.
    """
    v = _versions(spark, folder)
    files = v._staged("restated_files", history.before_and_after(v.history, AR_TYPES))
    inputs = v.gate_inputs(files)
    metrics = v._staged("restated_metrics", checks.ar_metrics(inputs, TOLERANCE, VERSION))
    failed = F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("check_no"))))
    gate = checks.ar_checks(metrics, TOLERANCE, keys=VERSION).groupBy(*VERSION).agg(failed.alias("failed"), F.first("computed").alias("ar"))

    def of(version: str) -> DataFrame:
        return gate.filter(F.col("version") == version).select(*SNAP, F.col("failed").alias(f"failed_{version}"), F.col("ar").alias(f"ar_{version}"))

    replaced = v.history.filter((F.col("outcome") == "loaded") & F.col("other_path").isNotNull() & F.col("report_type").isin(*AR_TYPES))
    counted = replaced.groupBy(*SNAP).agg(F.count(F.lit(1)).cast("int").alias("replaced_files"))
    was, now = F.size("failed_before") > 0, F.size("failed_after") > 0
    outcome = F.when(was & now, F.lit("failing")).when(was, F.lit("mended")).when(now, F.lit("broken")).otherwise(F.lit("passing"))
    return counted.join(of("before"), SNAP).join(of("after"), SNAP).select(
        *SNAP, "replaced_files", "failed_before", "failed_after", "ar_before", "ar_after",
        (F.col("ar_after") - F.col("ar_before")).cast(MONEY).alias("ar_change"), outcome.alias("outcome"),
    )


def cash_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """How corrected workbooks changed each cash account, and whether it ties now.

    A workbook that was not sent again counts in both versions, so a new balance sheet is
    compared with the ledger that still stands.
    """
    v = _versions(spark, folder)
    files = v._staged("restated_workbooks", history.before_and_after(v.history, CASH_TYPES)).select(*VERSION, "path")
    sheets = totals.bs_cash_by_account(v.bs_accounts, v.account_roles).select("path", "account_number", F.lit("sheet").alias("book"), "amount")
    ledgers = v.cash_endings.select("path", "account_number", F.lit("ledger").alias("book"), F.col("ending").alias("amount"))

    def figure(book: str, version: str) -> F.Column:
        return F.max(F.when((F.col("book") == book) & (F.col("version") == version), F.col("amount"))).alias(f"{book}_{version}")

    books = [figure(book, version) for book in ("ledger", "sheet") for version in ("before", "after")]
    accounts = files.join(sheets.unionByName(ledgers), "path").groupBy(*SNAP, "account_number").agg(*books)

    def ties(version: str) -> F.Column:
        ledger, sheet = F.col(f"ledger_{version}"), F.col(f"sheet_{version}")
        both = F.abs(ledger - sheet) <= F.lit(v.tolerance)
        return F.when(ledger.isNotNull() | sheet.isNotNull(), F.coalesce(both, F.lit(False))).alias(f"ties_{version}")

    return accounts.withColumns({"ties_before": ties("before"), "ties_after": ties("after")})


def publish_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each tenant's dashboard showed on any past day, and which checks kept it from changing.

    One row per tenant and day on which a file became current, as if the gated publish had run that evening.
    """
    v = _versions(spark, folder)
    days = v._staged("publish_days", publishing.publish_days(v.history))
    files = v._staged("publish_files", publishing.end_of_day_files(v.history, days))
    gated = v._staged("gated_files", files.select(*VERSION, "side", "files").distinct().select(*VERSION, "side", F.inline("files")))

    def failures(side: str, gate: DataFrame) -> DataFrame:
        return gate.filter("NOT passed").select(*VERSION, F.concat(F.lit(f"{side}_"), F.col("check_no")).alias("failed"))

    failed = failures("ar", v.stored_ar_checks(gated.filter("side = 'ar'"))).unionByName(
        failures("cash", v.stored_cash_checks(gated.filter("side = 'cash'")))
    )
    sums = v.summary.groupBy("path").agg(totals.money_sum("total").alias("total"))
    return publishing.publish_history(days, files, failed, sums)

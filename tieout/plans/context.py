"""Shared, lazily planned derivations of one landing folder.

``Close`` wires the scans and flatteners together once, so every query reuses
the same plan fragments.  Nothing is computed until an action runs; within one
action Spark reuses the shared file-level exchange for all report branches.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.config import AGING_DETAIL, AGING_SUMMARY, AR_TYPES, CASH_TYPES, CUSTOMER_BALANCE_DETAIL, OPEN_INVOICES, TOLERANCE
from tieout.operators import reports, workbooks
from tieout.sources.csv_grid import csv_cell_grid
from tieout.sources.decoding import decode_files
from tieout.sources.discovery import discover_reports, missing_reports, needle_table
from tieout.sources.fingerprint import with_sha256
from tieout.sources.landing import Landing
from tieout.sources.xlsx_grid import UNREADABLE_ROW, read_workbooks
from tieout.session import fresh_folder

KEEP = ["tenant_id", "as_of_date", "report_type"]
LANDING_TABLES = ["report_files", "resent_files", "tenant_directory", "account_roles", "txn_rules"]
_SHARED: dict = {}


def _tables_version(spark: SparkSession, folder: str) -> tuple:
    """Modification times and sizes of a folder's landing tables (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in LANDING_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            out.append((name, fs.getFileStatus(path).getModificationTime(), summary.getLength(), summary.getFileCount()))
    return tuple(out)


def shared_close(spark: SparkSession, folder: str, kind: type["Close"] | None = None) -> "Close":
    """The one ``Close`` (or other ``kind`` of it) of a landing folder within a Spark application.

    Queries over the same, unchanged folder reuse its staged parse (the
    files are read and flattened once per application); a change to any
    landing table gives a new one.
    """
    kind = kind or Close
    key = (kind, spark.sparkContext.applicationId, folder.rstrip("/"), _tables_version(spark, folder))
    if key not in _SHARED:
        _SHARED[key] = kind(spark, folder)
    return _SHARED[key]


class Close:
    """All derived tables of one landing folder, built lazily."""

    def __init__(self, spark: SparkSession, folder: str, tolerance=TOLERANCE, stage: bool = True):
        self.spark = spark
        self.landing = Landing(spark, folder)
        self.tolerance = tolerance
        self.stage = stage
        self._stage_root = None
        self._stage_seq = 0

    def _staged(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write a parsed layer once to the shared folder and read it back.

        Many checks read the same flattened reports; a written table cuts the
        lineage (a lost executor re-reads it instead of re-parsing files) and
        keeps later plans small.  Each ``Close`` writes to its own new folder.
        """
        if not self.stage:
            return df
        if self._stage_root is None:
            self._stage_root = fresh_folder(self.spark, "stage")
        self._stage_seq += 1
        path = f"{self._stage_root}/{self._stage_seq:03d}-{name}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)  # no file is written for an empty layer

    # --- inputs -------------------------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        return self.landing.files()

    @cached_property
    def file_meta(self) -> DataFrame:
        return self.landing.file_meta()

    @cached_property
    def account_roles(self) -> DataFrame:
        """Account roles, broadcast once its size is proven small."""
        from tieout.operators.quality import bounded_broadcast

        return bounded_broadcast(self.landing.account_roles())

    @cached_property
    def txn_rules(self) -> DataFrame:
        """Transaction rules, broadcast once its size is proven small."""
        from tieout.operators.quality import bounded_broadcast

        return bounded_broadcast(self.landing.txn_rules())

    @cached_property
    def tenants(self) -> DataFrame:
        return self.landing.tenants()

    # --- scans --------------------------------------------------------------------------
    @cached_property
    def chosen(self) -> DataFrame:
        """One file per snapshot and report type (metadata only)."""
        return self._staged("chosen", discover_reports(self.file_meta, needle_table(self.spark)))

    @cached_property
    def missing(self) -> DataFrame:
        return missing_reports(self.file_meta, self.chosen)

    @cached_property
    def chosen_content(self) -> DataFrame:
        """Chosen files with their bytes, wherever the join leaves them."""
        content = self.files.select("path", "content", "received_at", "size_bytes")
        return self.chosen.join(content, on="path", how="inner")

    @cached_property
    def chosen_files(self) -> DataFrame:
        """Chosen files with their bytes, hash-partitioned by path.

        The partitioning is what every per-file window downstream needs, so
        the rows of a file are never shuffled again after they are exploded.
        """
        return self.chosen_content.repartition("path")

    @cached_property
    def decoded(self) -> DataFrame:
        """Texts of the chosen CSV exports, moved and decoded once for all reports.

        Their hashes and encodings are kept beside them, so a load does not read the bytes again.
        """
        csvs = self.chosen_files.filter(F.col("report_type").isin(*AR_TYPES))
        texts = with_sha256(decode_files(csvs)).select("path", *KEEP, "file_name", "received_at", "encoding", "sha256", "text")
        return self._staged("texts", texts, partition_by="report_type")

    @cached_property
    def csv_grid(self) -> DataFrame:
        return self._staged("csv_grid", csv_cell_grid(self.decoded, keep=KEEP), partition_by="report_type")

    def _rows_of(self, report_type: str) -> DataFrame:
        """Rows of cells of one report, in their sections.

        They are classified as they are read: cells are the bulk of a parse, and only bad rows keep theirs.
        """
        texts = self.decoded.filter(F.col("report_type") == report_type)
        return csv_cell_grid(texts, keep=KEEP, heading=reports.HEADINGS.get(report_type))

    @cached_property
    def _every_sheet_row(self) -> DataFrame:
        books = self.chosen_files.filter(F.col("report_type").isin(*CASH_TYPES))
        rows = read_workbooks(books.dropDuplicates(["path"]))
        return self._staged("sheet_rows", rows.join(books.select("path", *KEEP), on="path", how="inner"), partition_by="report_type")

    @property
    def sheet_rows(self) -> DataFrame:
        """Rows of the chosen workbooks that can be read."""
        return self._every_sheet_row.filter(F.col("row_idx") != UNREADABLE_ROW)

    @property
    def unreadable_workbooks(self) -> DataFrame:
        return self._every_sheet_row.filter(F.col("row_idx") == UNREADABLE_ROW).select("path").distinct()

    # --- CSV reports --------------------------------------------------------------------
    @cached_property
    def summary_rows(self) -> DataFrame:
        return self._staged("summary_rows", reports.classify_aging_summary(self._rows_of(AGING_SUMMARY)))

    @cached_property
    def detail_rows(self) -> DataFrame:
        return self._staged("detail_rows", reports.classify_aging_detail(self._rows_of(AGING_DETAIL)))

    @cached_property
    def oi_rows(self) -> DataFrame:
        return self._staged("oi_rows", reports.classify_open_invoices(self._rows_of(OPEN_INVOICES)))

    @cached_property
    def cbd_rows(self) -> DataFrame:
        return self._staged("cbd_rows", reports.classify_customer_balance_detail(self._rows_of(CUSTOMER_BALANCE_DETAIL)))

    @cached_property
    def summary(self) -> DataFrame:
        return reports.aging_summary_rows(self.summary_rows)

    @cached_property
    def detail(self) -> DataFrame:
        return reports.open_items(self.detail_rows)

    @cached_property
    def open_invoices(self) -> DataFrame:
        return reports.open_items(self.oi_rows)

    @cached_property
    def endings(self) -> DataFrame:
        return reports.customer_endings(self.cbd_rows)

    @cached_property
    def printed(self) -> DataFrame:
        return reports.printed_totals(self.summary_rows, self.detail_rows, self.oi_rows, self.cbd_rows)

    # --- workbooks ----------------------------------------------------------------------
    @cached_property
    def bs_rows(self) -> DataFrame:
        return self._staged("bs_rows", workbooks.classify_balance_sheet(self.sheet_rows))

    @cached_property
    def bs_accounts(self) -> DataFrame:
        return workbooks.balance_sheet_accounts(self.bs_rows)

    @cached_property
    def bs_as_of(self) -> DataFrame:
        return workbooks.balance_sheet_as_of(self.sheet_rows, self.chosen)

    @cached_property
    def gl_rows(self) -> DataFrame:
        return self._staged("gl_rows", workbooks.classify_general_ledger(self.sheet_rows, self.account_roles))

    @cached_property
    def gl_headers(self) -> DataFrame:
        return workbooks.gl_account_headers(self.gl_rows)

    @cached_property
    def gl_transactions(self) -> DataFrame:
        return workbooks.gl_cash_transactions(self.gl_rows)

    # --- quality ------------------------------------------------------------------------
    @cached_property
    def directed(self) -> DataFrame:
        """Detail and open invoices items with amount, direction and rule."""
        from tieout.operators.quality import assign_direction

        return assign_direction(self.detail.unionByName(self.open_invoices), self.txn_rules)

    @cached_property
    def ar_quarantine(self) -> DataFrame:
        return reports.quarantine_rows(self.summary_rows, self.detail_rows, self.oi_rows, self.cbd_rows)

    @cached_property
    def cash_quarantine(self) -> DataFrame:
        return self.bs_rows.filter(F.col("rule").isNotNull()).select(*reports.FILE_KEYS, "row_idx", "rule", "reason", "raw")

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.ar_quarantine.unionByName(self.cash_quarantine)

    # --- gate inputs --------------------------------------------------------------------
    def ar_snapshots(self) -> DataFrame:
        """Snapshots with any chosen AR file, flagged by the reports they have."""
        t = F.col("report_type")
        return (
            self.chosen.filter(t.isin(*AR_TYPES))
            .groupBy("tenant_id", "as_of_date")
            .agg(
                F.max(t == AGING_SUMMARY).alias("has_summary"),
                F.max(t == AGING_DETAIL).alias("has_detail"),
                F.max(t == OPEN_INVOICES).alias("has_open_invoices"),
                F.max(t == CUSTOMER_BALANCE_DETAIL).alias("has_cbd"),
            )
        )

    def cash_snapshots(self) -> DataFrame:
        from tieout.config import BALANCE_SHEET, GENERAL_LEDGER

        t = F.col("report_type")
        return (
            self.chosen.filter(t.isin(*CASH_TYPES))
            .groupBy("tenant_id", "as_of_date")
            .agg(F.max(t == GENERAL_LEDGER).alias("has_gl"), F.max(t == BALANCE_SHEET).alias("has_bs"))
        )

    def landed_snapshots(self) -> DataFrame:
        """Snapshots with any landed file, also those without a recognised AR report."""
        landed = self.file_meta.select("tenant_id", "as_of_date").distinct().join(self.ar_snapshots(), ["tenant_id", "as_of_date"], "left")
        return landed.na.fill(False)

    def ar_inputs(self, every_snapshot: bool = False):
        from tieout.operators import checks, totals

        def grand(report_type):
            return totals.printed_grand(self.chosen, self.printed, report_type, "amount")

        return checks.ArInputs(
            snapshots=self.landed_snapshots() if every_snapshot else self.ar_snapshots(),
            summary=self.summary,
            detail=self.detail,
            open_items=self.open_invoices,
            control=grand(AGING_SUMMARY),
            detail_printed=grand(AGING_DETAIL),
            oi_printed=grand(OPEN_INVOICES),
            cbd_total=totals.balance_detail_total(self.chosen, self.printed, self.endings).select(
                "tenant_id", "as_of_date", F.col("total").alias("amount")
            ),
        )

    @cached_property
    def cash_endings(self) -> DataFrame:
        from tieout.operators import totals

        return totals.cash_ending_balances(self.gl_headers, self.gl_transactions)

    def cash_inputs(self):
        from tieout.operators import checks, totals

        control = totals.cash_control_total(self.chosen, self.bs_accounts, self.account_roles)
        return checks.CashInputs(
            snapshots=self.cash_snapshots(),
            gl=self.cash_endings.select("tenant_id", "as_of_date", "account_number", F.col("ending").alias("amount")),
            bs=totals.bs_cash_by_account(self.bs_accounts, self.account_roles).select(
                "tenant_id", "as_of_date", "account_number", "amount"
            ),
            bs_total=control.select("tenant_id", "as_of_date", F.col("cash_total").alias("amount")),
        )

    def ar_checks(self, missing_fails_all: bool = False) -> DataFrame:
        from tieout.operators import checks

        return checks.ar_checks(checks.ar_metrics(self.ar_inputs(missing_fails_all), self.tolerance), self.tolerance, missing_fails_all)

    def cash_checks(self, missing_fails_all: bool = False) -> DataFrame:
        from tieout.operators import checks

        return checks.cash_checks(checks.cash_metrics(self.cash_inputs(), self.tolerance), self.tolerance, missing_fails_all)

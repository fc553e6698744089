"""Queries that follow receivables and cash from one month-end to the next.

All of them read the canonical tables that a first load of the landing folder builds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators import marts, movements
from tieout.plans.tables import first_load
from tieout.session import fresh_folder

SNAP = ["tenant_id", "as_of_date"]


def _moves(spark: SparkSession, folder: str) -> tuple:
    """The load, its calendar of complete snapshots and the movement of every item, planned once per folder."""
    c, loaded = first_load(spark, folder)
    if not hasattr(c, "_item_moves"):
        calendar = c._staged("detail_calendar", movements.detail_calendar(marts.snapshot_batches(loaded.canon_ar)))
        c._item_moves = (calendar, c._staged("item_movements", movements.item_movements(loaded.canon_ar.ar_ledger, calendar)))
    return loaded, *c._item_moves


def ar_rollforward_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Explain how receivables moved from each complete snapshot to the next.

    Writes the movement of every item to ``store_root``/item_movements, replaced as a whole, and
    returns its sums: opening plus new minus cleared plus changed gives closing receivables.
    """
    _, calendar, moves = _moves(spark, folder)
    path = f"{store_root or fresh_folder(spark, 'store')}/item_movements"
    moves.write.mode("overwrite").parquet(path)
    return movements.ar_rollforward(spark.read.schema(moves.schema).parquet(path), calendar)


def aging_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Items and amounts per snapshot and pair of aging buckets they moved between."""
    return movements.aging_migration(_moves(spark, folder)[2])


def bad_debt_job(spark: SparkSession, folder: str) -> DataFrame:
    """Open receivables per tenant and bucket with the part expected to age past 90 days."""
    loaded, calendar, moves = _moves(spark, folder)
    return movements.bad_debt(moves, movements.items_of_latest(loaded.canon_ar.ar_ledger, calendar))


def payment_behaviour_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """How long each customer takes to pay and how often it pays late.

    Writes every invoice's first and last month-end and payment date to ``store_root``/invoice_lives.
    """
    loaded, calendar, _ = _moves(spark, folder)
    lives = movements.invoice_lives(loaded.canon_ar.invoices, calendar)
    path = f"{store_root or fresh_folder(spark, 'store')}/invoice_lives"
    lives.write.mode("overwrite").parquet(path)
    return movements.payment_behaviour(spark.read.schema(lives.schema).parquet(path))


def cash_rollforward_job(spark: SparkSession, folder: str) -> DataFrame:
    """Money in and out of each cash account up to every month-end, and changes to closed months."""
    c, loaded = first_load(spark, folder)
    batches = loaded.canon_cash.batches
    ledgers = loaded.cash_files.filter("outcome = 'loaded'").select("path", "batch_id")
    # Only the block under an account's last header counts, as in its ending balance.
    last = c.gl_headers.groupBy("path", "account_number").agg(F.max("row_idx").alias("header_row"))
    counted = c.gl_transactions.join(last, ["path", "account_number", "header_row"]).join(ledgers, "path")
    return movements.cash_rollforward(batches, loaded.canon_cash.cash_accounts, counted.select("batch_id", "account_number", "txn_date", "amount"))

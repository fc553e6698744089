"""tieout: receivables and cash reconciliation on Spark.

The package turns month-end accounting exports (aging reports, open invoices,
customer balances, general ledgers and balance sheets) landed as raw bytes into
exact-decimal tables, reconciles the reports against each other to within one
cent, loads them idempotently into canonical tables and publishes marts only
for tenants whose books tie out.  Every operator takes and returns Spark
DataFrames; a refused file or a failed check is a row, never an exception.
"""

__all__ = ["config", "session"]

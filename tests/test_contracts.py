"""One planted row per constraint of the canonical tables is found, and nothing else."""

from dataclasses import fields

from pyspark.sql import functions as F

from tests import landing_fixture as fx
from tieout.operators.canonical import Canonical
from tieout.operators.contracts import CONTRACTS, table_violations
from tieout.plans import tables


def test_clean_load_breaks_nothing(spark, tmp_path):
    folder = fx.write_landing(str(tmp_path / "clean"), fx.snapshot_files())
    assert tables.constraint_violations(spark, folder).count() == 0


def test_each_constraint_is_found(spark, tmp_path):
    folder = fx.write_landing(str(tmp_path / "land"), fx.snapshot_files())
    _, loaded = tables.first_load(spark, folder)
    good = {f.name: getattr(loaded.new, f.name) for f in fields(Canonical)}

    def broken(table, column, value):
        row = good[table].limit(1)
        return Canonical(**good | {table: good[table].unionByName(row.withColumn(column, value.cast(row.schema[column].dataType)))})

    planted = [
        ("ar_ledger", "amount", F.lit(-1), "amount_positive"), ("ar_ledger", "direction", F.lit("up"), "direction_enum"),
        ("aging_snapshots", "bucket", F.lit("120+"), "bucket_enum"), ("invoices", "batch_id", F.lit("gone"), "batch_exists"),
        ("ar_ledger", "customer_key", F.lit("nobody"), "customer_exists"), ("cash_accounts", "account_number", F.lit("99999"), "account_landed"),
        ("cash_snapshots", "gl_batch_id", F.lit("gone"), "ledger_exists"), ("cash_snapshots", "bs_batch_id", F.lit("gone"), "sheet_exists"),
        ("batches", "report_type", F.lit("memo"), "report_type_enum"), ("batches", "row_count", F.lit(-1), "counts_not_negative"),
        ("customers", "customer_key", F.lit(""), "customer_named"), ("gl_accounts", "account_name", F.lit(None), "account_name_not_null"),
    ]
    for table, column, value, constraint in planted:
        found = {(r["table_name"], r["constraint"]) for r in table_violations(broken(table, column, value)).collect()}
        assert (table, constraint) in found
        assert found <= {(table, constraint), (table, "unique_key")}
    twice = Canonical(**{name: df.unionByName(df.limit(1)) for name, df in good.items()})
    assert {(r["table_name"], r["constraint"]) for r in table_violations(twice).collect()} == {(name, "unique_key") for name in CONTRACTS}

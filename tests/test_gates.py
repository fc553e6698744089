import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import landing_fixture as fx
from tieout.config import SUMMARY_FIELDS
from tieout.operators import checks
from tieout.plans import files


@pytest.fixture(scope="module")
def clean_folder(tmp_path_factory):
    return fx.write_landing(str(tmp_path_factory.mktemp("clean")), fx.snapshot_files())


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_snapshot_ties_out(spark, clean_folder):
    gate = files.ar_files_to_verdict(spark, clean_folder)
    got = rows(gate, "check_no", "passed", "skipped", "control", "verdict")
    assert got == [(n, True, False, Decimal("1900.7500"), True) for n in range(1, 7)]
    assert files.quarantine_rows(spark, clean_folder).count() == 0
    post = rows(files.post_period_items(spark, clean_folder), "customer_key", "num", "open_balance")
    assert post == [("acme supply", "103D", Decimal("450.0000"))]


def test_clean_cash_ties_out(spark, clean_folder):
    gate = files.cash_files_to_verdict(spark, clean_folder)
    assert rows(gate, "check_no", "passed", "gl_total", "bs_total") == [
        (n, True, Decimal("3190.2500"), Decimal("3190.2500")) for n in range(1, 4)
    ]
    headers = rows(files.gl_account_headers(spark, clean_folder), "account_number", "opening", "is_cash")
    assert headers == [
        ("10000", Decimal("1000.0000"), True), ("10050", Decimal("2000.0000"), True),
        ("10100", Decimal("0.0000"), True), ("40000", Decimal("0.0000"), False),
    ]
    endings = rows(files.cash_ending_balances(spark, clean_folder), "account_number", "ending", "txn_count")
    assert endings == [("10000", Decimal("1150.2500"), 2), ("10050", Decimal("2000.0000"), 0), ("10100", Decimal("40.0000"), 1)]
    control = files.cash_control_total(spark, clean_folder).first()
    assert (control["cash_total"], control["petty_total"], control["undeposited_total"]) == (
        Decimal("3190.2500"), Decimal("25.0000"), Decimal("60.6000"))


def test_flattened_reports(spark, clean_folder):
    summary = rows(files.flatten_aging_summary(spark, clean_folder), "customer_key", "total")
    assert summary == [("acme supply", Decimal("1650.0000")), ("beta, llc", Decimal("375.7500")), ("gamma-", Decimal("-125.0000"))]
    detail = rows(files.flatten_aging_detail(spark, clean_folder), "num", "bucket", "open_balance")
    assert detail == [
        ("101", "Current", Decimal("1200.0000")), ("102", "1 - 30", Decimal("300.5000")),
        ("103D", "31 - 60", Decimal("450.0000")), ("104", "61 - 90", Decimal("75.2500")),
        ("7", "> 90", Decimal("-125.0000")),
    ]
    endings = rows(files.customer_ending_balances(spark, clean_folder), "customer_key", "amount")
    assert ("café d’or", Decimal("0.0000")) in endings and len(endings) == 4
    printed = rows(files.printed_totals(spark, clean_folder), "report_type", "level", "label", "amount")
    assert ("aging_detail", "bucket", "31 - 60", Decimal("450.0000")) in printed
    assert ("open_invoices", "grand", None, Decimal("1450.7500")) in printed
    bs = rows(files.flatten_balance_sheet(spark, clean_folder), "account_number", "amount", "group_label")
    assert ("10050", Decimal("2000.0000"), "Checking/Savings") in bs and ("12000", Decimal("60.6000"), "Other Current Assets") in bs
    assert files.balance_sheet_as_of(spark, clean_folder).first()["matches_folder"] is True


def gate_for(spark, tmp_path, **changes):
    folder = fx.write_landing(str(tmp_path), fx.snapshot_files(**changes))
    return {r["check_no"]: r for r in files.ar_files_to_verdict(spark, folder).collect()}, folder


def test_one_cent_passes_two_cents_fail(spark, tmp_path):
    one = fx.SUMMARY.replace('TOTAL,,"1,200.00",,300.50,,450.00,,75.25,,-125.00,,"1,900.75"', 'TOTAL,,"1,200.00",,300.50,,450.00,,75.25,,-125.00,,"1,900.76"')
    two = one.replace('"1,900.76"', '"1,900.77"')
    g1, _ = gate_for(spark, tmp_path / "a", summary=one)
    assert all(r["passed"] for r in g1.values())
    g2, _ = gate_for(spark, tmp_path / "b", summary=two)
    assert [n for n, r in sorted(g2.items()) if not r["passed"]] == [1, 2, 3, 4]
    assert g2[1]["delta"] == Decimal("0.0200")


def test_unexplained_gap_fails_check_five(spark, tmp_path):
    oi = fx.OPEN_INVOICES.replace(
        ",Total Gamma-,,,,,,,,,,,,,,,,,-125.00\nTOTAL,,,,,,,,,,,,,,,,,,\"1,450.75\"",
        ",,,,Invoice,,05/30/2026,,9,,,,,,,,,,40.00\n,Total Gamma-,,,,,,,,,,,,,,,,,-85.00\nTOTAL,,,,,,,,,,,,,,,,,,\"1,490.75\"",
    )
    g, _ = gate_for(spark, tmp_path, oi=oi)
    assert not g[5]["passed"] and g[5]["delta"] == Decimal("-40.0000")
    assert [n for n, r in g.items() if not r["passed"]] == [5]


def test_missing_cbd_skips_check_two(spark, tmp_path):
    rows_ = [r for r in fx.snapshot_files() if "CustomerBalance" not in r["file_name"]]
    folder = fx.write_landing(str(tmp_path), rows_)
    g = {r["check_no"]: r for r in files.ar_files_to_verdict(spark, folder).collect()}
    assert g[2]["skipped"] and g[2]["passed"] and all(r["verdict"] for r in g.values())
    missing = rows(files.missing_reports(spark, folder), "side", "report_type")
    assert missing == [("ar", "customer_balance_detail")]


def test_missing_summary_fails_everything(spark, tmp_path):
    rows_ = [r for r in fx.snapshot_files() if "Summary" not in r["file_name"]]
    folder = fx.write_landing(str(tmp_path), rows_)
    g = files.ar_files_to_verdict(spark, folder).collect()
    assert len(g) == 6 and not any(r["passed"] for r in g)


def test_every_csv_quarantine_rule_fires(spark, tmp_path):
    # Deliberately corrupted rows, made up for the test.
    summary = fx.SUMMARY.replace(",Gamma-,0.00,,0.00,,0.00,,0.00,,-125.00,,-125.00", ",Gamma-,0.00,,TBD,,0.00,,0.00,,-125.00,,-125.00\n,Delta,1.00,,2.00\nTOTAL")
    detail = (
        "Item Before,,,Invoice,,05/01/2026,,1,,,,Early,,,,,,,,1.00\n" + fx.DETAIL
    ).replace("Total Current,,,,,,,,,,,,,,,,,,,\"1,200.00\"", "Total Current,,,,,,,,,,,,,,,,,,,$1.00\n,,,Invoice,,02/30/2026,,5,,,,X,,,,,,,,1.00\n,,,Invoice,,05/01/2026,,6,,,,X,,,,,,,,\n,,,Invoice,,05/01/2026,,8,,,,X,,,,,,,,1.234.00")
    detail = detail.replace('TOTAL,,,,,,,,,,,,,,,,,,,"1,900.75"', "TOTAL,,,,,,,,,,,,,,,,,,,n/a")
    oi = ",,,,Invoice,,05/01/2026,,1,,,,,,,,,,1.00\n" + fx.OPEN_INVOICES.replace(
        ',Total Acme  Supply,,,,,,,,,,,,,,,,,"1,200.00"', ",Total Acme  Supply,,,,,,,,,,,,,,,,,TBD\n,,,,Invoice,,13/45/2026,,2,,,,,,,,,,1.00\n,,,,Invoice,,05/01/2026,,3,,,,,,,,,,"
    ).replace('TOTAL,,,,,,,,,,,,,,,,,,"1,450.75"', "TOTAL,,,,,,,,,,,,,,,,,,x")
    cbd = fx.CBD.replace(",Total Gamma-,,,,,,,,,,,,,-125.00", ",Total Gamma-,,,,,,,,,,,,,bad").replace('TOTAL,,,,,,,,,,,,,,"1,900.75"', "TOTAL,,,,,,,,,,,,,,bad")
    summary = summary.replace('TOTAL,,"1,200.00",,300.50,,450.00,,75.25,,-125.00,,"1,900.75"', "TOTAL")
    bs = fx.balance_sheet({(4, 5): ("text", "about forty")})
    folder = fx.write_landing(str(tmp_path), fx.snapshot_files(summary=summary, detail=detail, oi=oi, cbd=cbd, bs=bs))
    rules = {r["rule"] for r in files.quarantine_rows(spark, folder).collect()}
    assert rules == {
        "summary_grand_parse", "summary_row_shape", "summary_row_parse",
        "detail_total_parse", "detail_grand_parse", "detail_item_parse", "detail_missing_balance",
        "oi_grand_parse", "oi_total_parse", "oi_orphan_item", "oi_item_parse", "oi_missing_balance",
        "cbd_grand_parse", "cbd_subtotal_parse", "bs_amount_parse",
    }
    refused = files.refuse_quarantined_files(spark, folder).collect()
    assert len(refused) == 5 and {r["rule"] for r in refused} == {"quarantined_file"}


def test_gate_figures_sum_the_detail_once(spark):
    snapshot = spark.createDataFrame([("t", dt.date(2024, 1, 31))], "tenant_id string, as_of_date date")
    flags = snapshot.select("*", *[F.lit(True).alias(name) for name in ("has_summary", "has_detail", "has_open_invoices", "has_cbd")])
    bucket = F.when(F.col("id") < 2, F.lit("Current")).when(F.col("id") < 4, F.lit("1 - 30"))
    items = spark.range(7).select(
        F.lit("t").alias("tenant_id"), F.lit(dt.date(2024, 1, 31)).alias("as_of_date"), F.col("id").cast("int").alias("row_idx"), F.lit("k").alias("customer_key"),
        F.col("id").cast("string").alias("num"), (F.col("id") + 1).cast("decimal(19,4)").alias("open_balance"), bucket.alias("bucket"),
    )
    summary = snapshot.select("*", F.lit("k").alias("customer_key"), *[F.lit(0).cast("decimal(19,4)").alias(name) for name in [*SUMMARY_FIELDS, "total"]])
    amount = snapshot.withColumn("amount", F.lit(28).cast("decimal(19,4)"))
    metrics = checks.ar_metrics(checks.ArInputs(flags, summary, items, items.filter("false"), amount, amount, amount, amount))
    assert rows(metrics, "computed", "bucket_sum", "d_current", "d_d1_30", "d_d31_60") == [(28, 10, 3, 7, None)]
    # Once for all sums by snapshot, once by invoice number and once by customer.
    assert metrics._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 7") == 3

"""Reports per tenant, every cell and spelling, and reruns that add nothing."""

import datetime as dt
from decimal import Decimal

import pytest

from tests import landing_fixture as fx
from tieout.plans import files, tables
from tieout.plans.store import Store


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Two month-ends of one tenant, a tenant with only a stray file and one without files."""
    march = fx.snapshot_files(as_of=dt.date(2026, 3, 31), cash=False)
    stray = fx.file_row("t-two", fx.AS_OF, "Thumbs.db", b"made up for the test", dt.datetime(2026, 6, 2))
    tenants = [fx.TENANT, "t-two", "t-three"]
    return fx.write_landing(str(tmp_path_factory.mktemp("tenants")), fx.snapshot_files() + march + [stray], tenants)


def test_tenant_coverage(spark, folder):
    got = {r["tenant_id"]: r for r in files.tenant_coverage(spark, folder).collect()}
    full, none = got[fx.TENANT], got["t-three"]
    assert (full["latest_ar_date"], full["latest_cash_date"], full["never_sent"], full["detail_stale_days"]) == (fx.AS_OF, fx.AS_OF, [], 0)
    assert none["latest_ar_date"] is None and none["detail_stale_days"] is None
    assert none["never_sent"] == got["t-two"]["never_sent"] == sorted(none["never_sent"]) and len(none["never_sent"]) == 6


def test_snapshot_with_only_a_stray_file_fails_the_gate(spark, folder):
    rows = files.ar_files_to_verdict(spark, folder).filter("tenant_id = 't-two'").collect()
    assert [r["check_no"] for r in sorted(rows, key=lambda r: r["check_no"])] == [1, 2, 3, 4, 5, 6]
    assert all(r["passed"] is False and r["verdict"] is False and r["control"] is None for r in rows)


def test_ledger_gap_is_null_without_a_side(spark, folder):
    got = {r["as_of_date"]: r for r in files.ledger_ar_gap(spark, folder).collect()}
    assert got[fx.AS_OF]["aging_ar"] == Decimal("1900.7500")
    assert got[dt.date(2026, 3, 31)]["ledger_ar"] is None and got[dt.date(2026, 3, 31)]["gap"] is None


def test_cash_trend(spark, folder):
    rows = tables.cash_trend(spark, folder).collect()
    assert [(r["as_of_date"], r["total_cash"], r["account_count"], r["total_cash_change"]) for r in rows] == [(fx.AS_OF, Decimal("3190.2500"), 3, None)]


def test_every_money_cell_counts(spark, folder):
    from tieout.config import CBD_COLUMNS, DETAIL_COLUMNS, OPEN_INVOICE_COLUMNS, SUMMARY_WIDE_COLUMNS

    cells = {}
    for r in files.csv_cell_grid(spark, folder).collect():
        cells.update({(r["path"], r["row_idx"], i): v for i, v in enumerate(r["cells"])})
    columns = {"Summary": SUMMARY_WIDE_COLUMNS, "Aging-Detail": [DETAIL_COLUMNS["balance"]], "OpenInv": [OPEN_INVOICE_COLUMNS["balance"]],
               "Balance": [CBD_COLUMNS["amount"], CBD_COLUMNS["balance"]]}
    kinds = {p: next((c for k, c in columns.items() if k.lower().replace("-", "") in p.rsplit("/", 1)[1].lower().replace("-", "").replace("_", "")), None) for p, _, _ in cells}
    assert None not in kinds.values()
    expected = {k: v for k, v in cells.items() if k[2] in kinds[k[0]]}
    got = {(r["path"], r["row_idx"], r["col_idx"]): r["raw"] for r in files.clean_money(spark, folder).collect()}
    assert got == expected


def test_every_spelling_has_a_key(spark, tmp_path):
    # A second subtotal of the same customer in other letters, made up for the test.
    line = next(x for x in fx.CBD.splitlines() if "Total " in x)
    again = fx.CBD.replace(line, line + "\n" + line.upper().replace("TOTAL ", "Total "))
    folder = fx.write_landing(str(tmp_path), fx.snapshot_files(cbd=again))
    name = line.split("Total ")[1].split(",")[0].strip('"')
    found = {r["customer_raw"] for r in files.customer_keys(spark, folder).collect()}
    assert {name, name.upper()} <= found


def test_rerun_records_no_second_gate(spark, folder, tmp_path):
    # Both month-ends have the same bytes, so only the first is loaded: six AR checks, then three for cash.
    root = str(tmp_path / "store")
    for job, n in ((tables.ar_load_job, 6), (tables.cash_load_job, 9)):
        for _ in range(2):
            job(spark, folder, root)
            store = Store(spark, root)
            assert store.raw("gate_results").count() == n
    assert store.commits().count() == 2


def test_month_close_takes_in_files_once(spark, folder, tmp_path):
    root = str(tmp_path / "store")
    for _ in range(2):
        got = {r["tenant_id"]: r for r in tables.month_close_run(spark, folder, root).collect()}
        assert got[fx.TENANT]["files_landed"] == 10 and got["t-two"]["files_landed"] == 1 and got["t-three"]["files_landed"] is None
        assert got[fx.TENANT]["outcome"] == "refreshed" and got["t-three"]["outcome"] == "skipped"

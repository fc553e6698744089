"""The worklist of a close: every problem once, down to the row, bucket, customer or account."""

import datetime as dt
from decimal import Decimal

import pytest

from tests import landing_fixture as fx
from tieout.config import AGING_DETAIL, BALANCE_SHEET, OPEN_INVOICES
from tieout.plans import files

EARLIER = dt.date(2026, 4, 30)


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    """Made-up exports: one month-end with wrong figures, one with missing reports and a broken row."""
    sheet = fx.balance_sheet({(2, 5): ("number", "1151.25"), (4, 3): None, (4, 5): None})
    wrong = fx.snapshot_files(detail=fx.DETAIL.replace(",,30,,300.50", ",,30,,310.50"), bs=sheet)
    partial = fx.snapshot_files(as_of=EARLIER, detail=fx.DETAIL.replace('"1,200.00"\nTotal', "TBD\nTotal", 1))
    partial = [f for f in partial if "OpenInvoices" not in f["file_name"] and " BS " not in f["file_name"]]
    no_cash = fx.snapshot_files(tenant="t-two", cash=False)
    return fx.write_landing(str(tmp_path_factory.mktemp("faulty")), [*wrong, *partial, *no_cash])


def test_each_problem_is_listed_once(spark, faulty):
    rows = files.close_worklist_job(spark, faulty).collect()
    assert {r["tenant_id"] for r in rows} == {fx.TENANT}
    found = {(r["as_of_date"], r["problem"], r["subject"], r["difference"], r["row_idx"]) for r in rows}
    ten, one = Decimal("-10.0000"), Decimal("1.0000")
    assert found == {
        (fx.AS_OF, "ar_1", None, ten, None),
        (fx.AS_OF, "ar_4", "1 - 30", ten, None),
        (fx.AS_OF, "ar_5", None, -ten, None),
        (fx.AS_OF, "ar_6", "beta, llc", ten, 2),
        (fx.AS_OF, "cash_1", None, Decimal("-39.0000"), None),
        (fx.AS_OF, "cash_2", "10100", Decimal("-40.0000"), None),
        (fx.AS_OF, "cash_3", "10000", one, None),
        (EARLIER, "missing_report", OPEN_INVOICES, None, None),
        (EARLIER, "missing_report", BALANCE_SHEET, None, None),
        (EARLIER, "detail_item_parse", None, None, 2),
    }
    assert len(rows) == len(found)
    paths = {r["problem"]: r["path"] for r in rows if r["path"]}
    assert "Aging-Summary" in paths["ar_6"] and "Aging-Detail" in paths["detail_item_parse"]


def test_worklist_agrees_with_the_gates(spark, faulty):
    rows = files.close_worklist_job(spark, faulty).collect()
    snap = lambda r: (r["tenant_id"], r["as_of_date"])
    gates = [("ar", files.ar_gate(spark, faulty)), ("cash", files.cash_gate(spark, faulty))]
    failed = {(*snap(r), f"{side}_{r['check_no']}") for side, gate in gates for r in gate.collect() if not r["passed"]}
    assert {(*snap(r), r["problem"]) for r in rows if r["problem"][:3] in ("ar_", "cas")} == {f for f in failed if f[1] == fx.AS_OF}

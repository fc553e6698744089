"""Past publishes: what a tenant saw after each day on which files changed."""

import datetime as dt
from decimal import Decimal

from tests import landing_fixture as fx
from tieout.plans import versions


def test_each_day_shows_what_its_files_allow(spark, tmp_path):
    """Made-up exports: a wrong detail, its correction, a balance sheet that does not tie, and its correction."""
    landed = fx.snapshot_files(detail=fx.DETAIL.replace(",,30,,300.50", ",,30,,310.50"))
    only_cash = [f for f in fx.snapshot_files(tenant="t-two") if f["file_name"].endswith("xlsx")]
    first = landed[0]["received_at"]

    def again(name, content, hours):
        return fx.file_row(fx.TENANT, fx.AS_OF, name, content, first + dt.timedelta(hours=hours)) | {"path": f"resent/{name}"}

    sheet = lambda amount: fx.balance_sheet({(2, 5): ("number", amount)})
    resent = [
        again("AR-Aging-Detail again.csv", fx.DETAIL.encode(), 24),
        again("BS wrong.xlsx", sheet("1151.25"), 48),
        again("BS wrong for an hour.xlsx", sheet("1152.25"), 72),
        again("BS right.xlsx", sheet("1150.250"), 73),
    ]
    folder = fx.write_landing(str(tmp_path), [*landed, *only_cash], resent=resent)
    rows = sorted(versions.publish_history_job(spark, folder).collect(), key=lambda r: (r["tenant_id"], r["day"]))
    day = lambda n: first.date() + dt.timedelta(days=n)
    total = Decimal("1900.7500")
    assert [(r["tenant_id"], r["day"], r["as_of_date"], r["outcome"], r["shown_as_of_date"], r["shown_total_ar"]) for r in rows] == [
        (fx.TENANT, day(0), fx.AS_OF, "blocked", None, None),
        (fx.TENANT, day(1), fx.AS_OF, "refreshed", fx.AS_OF, total),
        (fx.TENANT, day(2), fx.AS_OF, "blocked", fx.AS_OF, total),
        (fx.TENANT, day(3), fx.AS_OF, "refreshed", fx.AS_OF, total),
        ("t-two", day(0), None, "skipped", None, None),
    ]
    failed = [r["failed"] for r in rows]
    assert {"ar_1", "ar_4", "ar_6"} <= set(failed[0]) and failed[0] == sorted(failed[0])
    assert failed[1:] == [[], ["cash_1", "cash_3"], [], []]

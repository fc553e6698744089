"""Arrivals replayed: against a one-by-one simulation, and over made-up exports."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import landing_fixture as fx
from tieout.config import AR_TYPES, CASH_TYPES
from tieout.operators import history
from tieout.plans import versions
from tieout.plans.store import Store

FILES = "tenant_id string, as_of_date date, path string, report_type string, received_at timestamp, sha256 string, empty boolean, faulty boolean"


def simulate(files):
    """The same rules, one file at a time."""
    seen, current, opened, waiting, out = {}, {}, set(), {}, {}
    for tenant, as_of, path, kind, at, sha, empty, faulty in sorted(files, key=lambda f: (f[4], f[2])):
        side = next((s for s in (AR_TYPES, CASH_TYPES) if kind in s), None)
        snap = (tenant, as_of)
        if kind is None or empty:
            out[path] = ["stray", None, None, None]
        elif faulty:
            out[path] = ["refused", None, None, current.get((snap, kind))]
        elif (tenant, sha) in seen:
            out[path] = ["duplicate", None, None, seen[tenant, sha]]
        else:
            seen[tenant, sha] = path
            if (snap, side[0]) in opened:
                old = current[snap, kind]
                out[old][2] = at
                out[path] = ["loaded", at, None, old]
                current[snap, kind] = path
                continue
            out[path] = ["unused", None, None, None]
            waiting[snap, kind] = path
            if all((snap, t) in waiting for t in side):
                opened.add((snap, side[0]))
                for t in side:
                    current[snap, t] = waiting[snap, t]
                    out[waiting[snap, t]] = ["loaded", at, None, None]
    return {path: tuple(row) for path, row in out.items()}


@pytest.mark.parametrize("seed", range(3))
def test_replay_matches_simulation(spark, seed):
    rng = random.Random(seed)
    files = []
    for i in range(600):
        as_of = dt.date(2026, rng.randint(1, 3), 28)
        files.append((
            rng.choice("ab"), as_of, f"f{i:03d}", rng.choice([*AR_TYPES, *CASH_TYPES, None]),
            dt.datetime(2026, 4, 1) + dt.timedelta(hours=rng.randint(0, 200)), f"s{rng.randint(0, 400)}", rng.random() < 0.05, rng.random() < 0.2,
        ))
    rows = history.replay_arrivals(spark.createDataFrame(files, FILES)).collect()
    actual = {r["path"]: (r["outcome"], r["current_from"], r["current_to"], r["other_path"]) for r in rows}
    assert len(rows) == len(files) and actual == simulate(files)


@pytest.fixture(scope="module")
def corrected(tmp_path_factory):
    """Made-up exports: a month-end whose detail is wrong at first, then sent again twice, with a stray scan and a copy."""
    wrong = fx.DETAIL.replace(",,30,,300.50", ",,30,,310.50")
    landed = fx.snapshot_files(detail=wrong)
    late = dt.datetime.combine(fx.AS_OF, dt.time(9)) + dt.timedelta(days=29, hours=20)

    def again(name, text, days):
        return fx.file_row(fx.TENANT, fx.AS_OF, name, text.encode(), late + dt.timedelta(days=days)) | {"path": f"resent/{name}"}

    resent = [
        again("AR-Aging-Detail again.csv", fx.DETAIL, 0),
        again("AR-Aging-Detail copy.csv", fx.DETAIL, 1),
        again("AR-Aging-Detail broken.csv", fx.DETAIL.replace("300.50", "TBD"), 2),
        again("AR-Aging-Detail third.csv", fx.DETAIL + "\n", 3),
        again("scan.pdf", "made up", 4),
    ]
    sheet = fx.file_row(fx.TENANT, fx.AS_OF, "BS again.xlsx", fx.balance_sheet({(2, 5): ("number", "1151.25")}), late) | {"path": "resent/BS again.xlsx"}
    return fx.write_landing(str(tmp_path_factory.mktemp("corrected")), landed, resent=[*resent, sheet])


def test_history_job_records_once(spark, corrected, tmp_path):
    root = str(tmp_path / "store")
    rows = {r["path"]: r for r in versions.landing_history_job(spark, corrected, root).collect()}
    found = {p.removeprefix("resent/"): r["outcome"] for p, r in rows.items() if p.startswith("resent/")}
    assert found == {
        "AR-Aging-Detail again.csv": "loaded", "AR-Aging-Detail copy.csv": "duplicate", "AR-Aging-Detail broken.csv": "refused",
        "AR-Aging-Detail third.csv": "loaded", "scan.pdf": "stray", "BS again.xlsx": "loaded",
    }
    assert rows["resent/AR-Aging-Detail broken.csv"]["other_path"] == "resent/AR-Aging-Detail again.csv"
    assert rows["resent/AR-Aging-Detail copy.csv"]["other_path"] == "resent/AR-Aging-Detail again.csv"
    written = Store(spark, root).raw("landing_history").count()
    again = versions.landing_history_job(spark, corrected, root)
    assert again.count() == len(rows) == written == Store(spark, root).raw("landing_history").count()


def test_corrections_and_gates(spark, corrected):
    changes = {r["new_path"]: r["total_change"] for r in versions.corrected_reexports(spark, corrected).collect()}
    assert changes == {
        "resent/AR-Aging-Detail again.csv": Decimal("-10.0000"), "resent/AR-Aging-Detail third.csv": Decimal("0.0000"), "resent/BS again.xlsx": Decimal("1.0000"),
    }
    row = versions.restatement_job(spark, corrected).first()
    assert (row["outcome"], row["replaced_files"], row["failed_after"], row["ar_change"]) == ("mended", 2, [], Decimal("-10.0000"))
    assert {1, 4, 6} <= set(row["failed_before"])
    cash = {r["account_number"]: r for r in versions.cash_restatement_job(spark, corrected).collect()}
    assert set(cash) == {"10000", "10050", "10100"}
    assert cash["10000"]["ties_before"] and not cash["10000"]["ties_after"]
    assert cash["10000"]["ledger_before"] == cash["10000"]["ledger_after"] == Decimal("1150.2500")
    assert cash["10050"]["ties_before"] and cash["10050"]["ties_after"]


def test_late_arrivals_count_from_day_thirty(spark, corrected):
    rows = {r["path"]: r for r in versions.late_arrivals(spark, corrected).collect()}
    assert all(path.startswith("resent/") for path in rows)
    assert rows["resent/AR-Aging-Detail again.csv"]["days_late"] == 30
    assert rows["resent/AR-Aging-Detail third.csv"]["superseded_path"] == "resent/AR-Aging-Detail again.csv"
    assert rows["resent/AR-Aging-Detail broken.csv"]["refused_against_path"] == "resent/AR-Aging-Detail again.csv"


def test_folder_without_resent_files(spark, tmp_path):
    folder = fx.write_landing(str(tmp_path / "plain"), fx.snapshot_files())
    assert versions.landing_history_job(spark, folder).filter(F.col("outcome") == "loaded").count() == 6
    assert versions.restatement_job(spark, folder).count() == 0

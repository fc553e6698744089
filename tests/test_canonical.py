import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import landing_fixture as fx
from tieout.operators import canonical
from tieout.plans import loads, tables
from tieout.plans.context import Close
from tieout.plans.store import Store


@pytest.fixture(scope="module")
def clean_folder(tmp_path_factory):
    return fx.write_landing(str(tmp_path_factory.mktemp("canon")), fx.snapshot_files())


def test_first_load_rows(spark, clean_folder):
    assert tables.register_batches(spark, clean_folder).count() == 6
    assert tables.conform_customers(spark, clean_folder).count() == 4
    assert tables.build_invoices(spark, clean_folder).count() == 4
    assert tables.load_ar_ledger(spark, clean_folder).count() == 9
    snapshot_rows = tables.unpivot_aging_summary(spark, clean_folder).count() + tables.load_customer_endings(spark, clean_folder).count()
    assert snapshot_rows == 22
    assert tables.land_gl_accounts(spark, clean_folder).count() == 4
    promoted = {r["account_number"]: r["bs_balance"] for r in tables.promote_cash_accounts(spark, clean_folder).collect()}
    assert promoted == {"10000": Decimal("1150.2500"), "10050": Decimal("2000.0000"), "10100": Decimal("40.0000")}
    customers = {r["customer_key"]: (r["raw_name"], r["terms"]) for r in tables.conform_customers(spark, clean_folder).collect()}
    assert customers["café d’or"] == ("café d’or", None)
    assert customers["acme supply"] == ("Acme  Supply", None)


def test_registry_entries_count_facts_that_are_written(spark, clean_folder):
    c, staged = Close(spark, clean_folder), {}

    def stage(name, df):
        staged[name] = c._staged(name, df)
        return staged[name]

    _, _, new = canonical.plan_ar_load(c, canonical.Canonical.empty(spark), "run", stage=stage)
    read = set(new.batches.inputFiles())
    assert read >= {*staged["ar_ar_ledger"].inputFiles(), *staged["ar_aging_snapshots"].inputFiles()}
    assert not read & {*c.detail_rows.inputFiles(), *c.summary_rows.inputFiles()}
    assert sum(r["row_count"] for r in new.batches.collect()) == new.ar_ledger.count() + new.aging_snapshots.count()


def test_hashes_of_exports_come_with_their_texts(spark, clean_folder):
    c = Close(spark, clean_folder)
    files = canonical.chosen_fingerprints(c, canonical.AR_TYPES)
    assert set(files.inputFiles()) == set(c.decoded.inputFiles())
    landed = {r["path"]: r["sha256"] for r in c.files.select("path", F.sha2("content", 256).alias("sha256")).collect()}
    got = {r["path"]: r["sha256"] for r in canonical.chosen_fingerprints(c, canonical.AR_TYPES + canonical.CASH_TYPES).collect()}
    assert len(got) == 6 and got.items() <= landed.items()


def test_invoices_are_moved_once_to_sum_equal_numbers(spark):
    rows = [("b", i, "t", "k", num, "Invoice", "increase", Decimal(amount), "aging_detail") for i, (num, amount) in enumerate([("7", 5), ("7", 2), ("", 3), ("", 4), (None, 6)])]
    items = spark.createDataFrame(rows, "batch_id string, row_idx int, tenant_id string, customer_key string, num string, txn_type string, direction string, amount decimal(19,4), report_type string")
    dated = items.withColumns({"txn_date": F.lit(None).cast("date"), "due_date": F.lit(None).cast("date"), "terms": F.lit(""), "open_balance": F.col("amount"), "direction": F.lit(canonical.INCREASE)})
    built = canonical.build_invoices(dated, "run")
    assert [r["computed_balance"] for r in built.orderBy("row_idx").collect()] == [7, 7, 7, 7, None]
    assert "Join" not in built._jdf.queryExecution().optimizedPlan().toString()


def test_load_job_writes_read_back_rows_once_for_its_gate(spark, clean_folder, monkeypatch):
    staged, write = [], Close._staged
    monkeypatch.setattr(Close, "_staged", lambda self, name, *args, **kwargs: staged.append(name) or write(self, name, *args, **kwargs))
    assert tables.ar_load_job(spark, clean_folder).count() == 4
    assert {"rb_summary", "rb_detail", "rb_open_items", "rb_endings", "ar_metrics"} <= set(staged)


def test_canonical_gates_pass_and_marts(spark, clean_folder):
    gate = tables.canonical_ar_gate(spark, clean_folder).collect()
    assert len(gate) == 6 and all(r["passed"] for r in gate)
    top = [(r["normalized_name"], r["overdue_31_plus"], r["overdue_rank"]) for r in tables.top_overdue(spark, clean_folder).orderBy("overdue_rank").collect()]
    assert top == [("acme supply", Decimal("450.0000"), 1), ("beta, llc", Decimal("75.2500"), 2)]
    credits = [(r["normalized_name"], r["signed_amount"]) for r in tables.credits_unapplied(spark, clean_folder).collect()]
    assert credits == [("gamma-", Decimal("-125.0000"))]
    trend = tables.ar_trend(spark, clean_folder).collect()
    assert len(trend) == 1 and trend[0]["prev_total_ar"] is None and trend[0]["total_ar"] == Decimal("1900.7500")
    decision = tables.gated_refresh(spark, clean_folder).collect()
    assert [(r["status"], r["as_of_date"]) for r in decision] == [(0, fx.AS_OF)]
    stamps = {r["kind"]: r for r in tables.refresh_stamps(spark, clean_folder).collect()}
    assert set(stamps) == {"ar", "cash"} and stamps["ar"]["checks_passed"] == 6 and stamps["cash"]["checks_total"] == 3


def test_refusals_write_nothing(spark, tmp_path):
    # Deliberately broken exports, made up for the test.
    retyped = fx.DETAIL.replace(",,,General Journal,,01/15/2023,,7", ",,,Refund,,01/15/2023,,7")
    folder = fx.write_landing(str(tmp_path / "refund"), fx.snapshot_files(detail=retyped))
    snap = tables.load_ar_snapshot(spark, folder).first()
    assert (snap["outcome"], snap["rule"], snap["loaded_files"]) == ("refused", "unmapped_txn_type", 0)
    wrong_sign = fx.DETAIL.replace(",,,Invoice,,05/01/2026,,102", ",,,Payment,,05/01/2026,,102")
    folder = fx.write_landing(str(tmp_path / "sign"), fx.snapshot_files(detail=wrong_sign))
    assert tables.load_ar_snapshot(spark, folder).first()["rule"] == "sign_violation"
    store = str(tmp_path / "store")
    out = tables.ar_load_job(spark, folder, store)
    assert {r["outcome"] for r in out.collect()} == {"refused"}
    assert Store(spark, store).canonical().ar_ledger.count() == 0


def test_reload_is_noop_and_ids_repeat(spark, clean_folder, tmp_path):
    store = str(tmp_path / "store")
    first = {r["path"]: (r["outcome"], r["batch_id"]) for r in tables.ar_load_job(spark, clean_folder, store).collect()}
    assert {o for o, _ in first.values()} == {"loaded"}
    again = {r["path"]: (r["outcome"], r["batch_id"]) for r in tables.ar_load_job(spark, clean_folder, store).collect()}
    assert {o for o, _ in again.values()} == {"noop"}
    assert {p: b for p, (_, b) in first.items()} == {p: b for p, (_, b) in again.items()}
    canon = Store(spark, store).canonical()
    assert canon.ar_ledger.count() == 9 and canon.aging_snapshots.count() == 22


def test_stopped_run_leaves_nothing_visible(spark, clean_folder, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    ledger = tables.load_ar_ledger(spark, clean_folder).withColumn("run_id", F.lit("stopped-run"))
    store.append("ar_ledger", ledger)  # facts written, no registry rows, no commit
    assert store.canonical().ar_ledger.count() == 0
    loads.run_loads(spark, clean_folder, store.root)
    assert store.canonical().ar_ledger.count() == 9


def test_tampering_blocks_refresh_and_keeps_marts(spark, tmp_path):
    may = fx.snapshot_files(as_of=dt.date(2026, 5, 31))
    # June's exports differ from May's by trailing blank records, so their bytes are new.
    june = fx.snapshot_files(
        as_of=dt.date(2026, 6, 30), detail=fx.DETAIL + "\n", summary=fx.SUMMARY + "\n", oi=fx.OPEN_INVOICES + "\n", cbd=fx.CBD + "\n"
    )
    other = fx.snapshot_files(tenant="t-two", cash=False)
    folder = fx.write_landing(str(tmp_path / "land"), may + other)
    root = str(tmp_path / "store")
    loads.run_loads(spark, folder, root)
    first = {r["tenant_id"]: r["status"] for r in loads.run_refresh(spark, folder, root).collect()}
    assert first == {"t-one": 0, "t-two": 0}
    store = Store(spark, root)
    before = sorted(tuple(r) for r in loads.published_mart(store, "top_overdue").collect())
    # June arrives for t-one and its stored ledger is then tampered with.
    folder2 = fx.write_landing(str(tmp_path / "land2"), may + june + other)
    loads.run_loads(spark, folder2, root)
    canon = store.canonical()
    june_batch = canon.batches.filter((F.col("as_of_date") == dt.date(2026, 6, 30)) & (F.col("report_type") == "aging_detail")).first()
    committed = store.commits().first()["run_id"]
    extra = canon.ar_ledger.filter(F.col("batch_id") == june_batch["batch_id"]).limit(1).withColumn("row_idx", F.lit(999)).withColumn(
        "amount", F.lit(100).cast("decimal(19,4)")).withColumn("direction", F.lit("increase")).withColumn("run_id", F.lit(committed))
    store.append("ar_ledger", extra)
    second = {r["tenant_id"]: (r["status"], r["as_of_date"]) for r in loads.run_refresh(spark, folder2, root).collect()}
    assert second["t-one"] == (2, dt.date(2026, 6, 30)) and second["t-two"][0] == 0
    after = sorted(tuple(r) for r in loads.published_mart(store, "top_overdue").collect())
    assert [r for r in after if r[0] == "t-one"] == [r for r in before if r[0] == "t-one"]

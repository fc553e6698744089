"""The readiness watch gives one answer for every order of delivery."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests import landing_fixture as fx
from tieout.streaming import readiness


def _arrivals():
    rows = fx.snapshot_files() + fx.snapshot_files(as_of=dt.date(2026, 6, 30), cash=False)[:3]
    rows.append(fx.file_row("t-two", fx.AS_OF, "scan.pdf", b"made up", dt.datetime(2026, 6, 2)))
    rows.append(fx.file_row("t-two", fx.AS_OF, "BS.xlsx", b"", dt.datetime(2026, 6, 2)))
    for minute, row in enumerate(rows):
        row["received_at"] += dt.timedelta(minutes=minute)
        del row["content"]
    return rows


def _deliver(folder, rows, name):
    folder.mkdir(exist_ok=True)
    schema = pa.schema([("path", pa.string()), ("tenant_id", pa.string()), ("as_of_date", pa.date32()), ("file_name", pa.string()), ("received_at", pa.timestamp("us")), ("size_bytes", pa.int64())])
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def _watch(spark, folder, root):
    schema = spark.read.parquet(str(folder)).schema
    readiness.watch(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder)), root).awaitTermination()
    return sorted(map(tuple, readiness.watched(spark, root).collect()))


def test_order_repeats_and_restarts_do_not_matter(spark, tmp_path):
    rows = _arrivals()
    _deliver(tmp_path / "plain", rows, "all")
    plain = _watch(spark, tmp_path / "plain", str(tmp_path / "a"))
    assert [r[:3] for r in plain] == [("t-one", fx.AS_OF, "ar"), ("t-one", fx.AS_OF, "cash"), ("t-one", dt.date(2026, 6, 30), "ar")]
    assert plain[0][3:] == (rows[0]["received_at"], rows[3]["received_at"], [])
    assert plain[2][4:] == (None, ["customer_balance_detail"])
    shuffled = rows * 2
    random.Random(1).shuffle(shuffled)
    for part in range(3):  # the watch stops after each delivery and starts again
        _deliver(tmp_path / "parts", shuffled[part::3], f"part-{part}")
        parts = _watch(spark, tmp_path / "parts", str(tmp_path / "b"))
    assert parts == plain


def test_query_reads_the_landing_table(spark, tmp_path):
    folder = fx.write_landing(str(tmp_path / "land"), fx.snapshot_files())
    root = str(tmp_path / "watch")
    first = readiness.snapshot_ready_stream(spark, folder, root).collect()
    assert [r["missing"] for r in first] == [[], []]
    assert sorted(readiness.snapshot_ready_stream(spark, folder, root).collect()) == sorted(first)

import datetime as dt
import hashlib

from tieout.streaming.intake import arrivals_stream, intake_table, start_intake

SCHEMA = "path string, tenant_id string, received_at timestamp, content binary"


def _write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(folder)


def _expected(rows):
    best = {}
    for path, tenant, received, content in rows:
        key = (tenant, hashlib.sha256(content).hexdigest())
        first, copies = best.get(key, ((received, path), 0))
        best[key] = (min(first, (received, path)), copies + 1)
    return {(t, h): (p, r, n) for (t, h), ((r, p), n) in best.items()}


def _actual(spark, sink):
    return {
        (r["tenant_id"], r["sha256"]): (r["first_path"], r["first_received_at"], r["copies"])
        for r in intake_table(spark, sink).collect()
    }


def test_intake_restart_does_not_double_count(spark, tmp_path):
    day = dt.datetime(2026, 2, 3)
    first = [
        ("t/a.csv", "t", day, b"same"),
        ("t/b.csv", "t", day + dt.timedelta(days=1), b"same"),
        ("t/empty.csv", "t", day, b""),
        ("u/a.csv", "u", day, b"same"),
    ]
    later = [
        ("t/0-copy.csv", "t", day, b"same"),
        ("t/c.csv", "t", day + dt.timedelta(days=40), b"other"),
        ("u/Thumbs.db", "u", day, b"\x00"),
    ]
    landing, sink, checkpoint = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    _write(spark, first, f"{landing}/part=1")
    schema = spark.createDataFrame([], SCHEMA).schema
    start_intake(arrivals_stream(spark, f"{landing}/*", schema), sink, checkpoint).awaitTermination()
    assert _actual(spark, sink) == _expected(first)

    # A restart over the same checkpoint with nothing new changes nothing.
    start_intake(arrivals_stream(spark, f"{landing}/*", schema), sink, checkpoint).awaitTermination()
    assert _actual(spark, sink) == _expected(first)

    # Late files only add or update their own keys.
    _write(spark, later, f"{landing}/part=2")
    start_intake(arrivals_stream(spark, f"{landing}/*", schema), sink, checkpoint).awaitTermination()
    assert _actual(spark, sink) == _expected(first + later)

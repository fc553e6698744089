"""Streaming watch over the landing zone: which month-ends have all their reports.

The state of a snapshot's side is the earliest arrival of each of its report types.  Minima do not
depend on the order of arrival and do not change when a file comes again, so shuffled, repeated
and restarted streams agree.  Each micro-batch writes the sides it updated to its own folder,
replaced whole when the batch is replayed.  No watermark is set, because a late month-end must still be
recognised months later; a tenant adds two small state rows a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.config import AR_TYPES, CASH_TYPES
from tieout.operators.history import side_of
from tieout.session import fresh_folder
from tieout.sources.discovery import report_type_of

KEYS = ["tenant_id", "as_of_date", "side"]
EVERY_TYPE = [*AR_TYPES, *CASH_TYPES]


def first_arrivals(files: DataFrame) -> DataFrame:
    """Per snapshot and side, the earliest arrival of each report type (null: not yet)."""
    typed = files.filter("size_bytes > 0").select(
        "tenant_id", "as_of_date", F.col("received_at").cast("timestamp").alias("received_at"), report_type_of(F.col("file_name")).alias("report_type")
    )
    arrived = [F.min(F.when(F.col("report_type") == t, F.col("received_at"))).alias(t) for t in EVERY_TYPE]
    return typed.filter("report_type IS NOT NULL").withColumn("side", side_of(F.col("report_type"))).groupBy(*KEYS).agg(*arrived)


def readiness(arrivals: DataFrame) -> DataFrame:
    """When the first file of a side came, when it was complete, and what is missing."""
    of_side = F.when(F.col("side") == "ar", F.array(*[F.lit(t) for t in AR_TYPES])).otherwise(F.array(*[F.lit(t) for t in CASH_TYPES]))
    came = F.create_map(*[x for t in EVERY_TYPE for x in (F.lit(t), F.col(t))])
    missing = F.array_sort(F.filter(of_side, lambda t: F.element_at(came, t).isNull()))
    times = [F.col(t) for t in EVERY_TYPE]
    return arrivals.select(
        *KEYS, F.least(*times).alias("first_received_at"), F.when(F.size(missing) == 0, F.greatest(*times)).alias("ready_at"), missing.alias("missing")
    )


def watch(files: DataFrame, root: str) -> StreamingQuery:
    """Follow a stream of landed files until all that has arrived is seen; progress and state are kept under ``root``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/sides/batch={batch_id}")

    return (
        first_arrivals(files).writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )


def watched(spark: SparkSession, root: str) -> DataFrame:
    """The sides seen so far, each from the newest micro-batch that updated it."""
    rows = spark.read.parquet(f"{root}/sides")
    newest = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*EVERY_TYPE), "batch").alias("r"))
    return readiness(newest.select(*KEYS, "r.*"))


def snapshot_ready_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Read the landing table as a stream and tell which month-ends are ready to close, and since when.

    With the ``root`` of an earlier run only files that came since are read.
    """
    root = root or fresh_folder(spark, "readiness")
    table = f"{folder.rstrip('/')}/report_files.parquet"
    schema = spark.read.parquet(table).drop("content").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1000).parquet(f"{table}*")
    watch(stream, root).awaitTermination()
    return watched(spark, root)

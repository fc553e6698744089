"""Streaming intake: register each arriving file once per tenant and content.

Landed files arrive as a stream.  A stateful streaming aggregation keyed by
(tenant_id, sha256 of the bytes) keeps the earliest arrival (by received_at,
then path) and counts the copies.  Every micro-batch writes the keys it
updated to its own folder, replaced whole when the batch is replayed, so a
restart from the checkpoint never double counts.  Readers take each key's
row from the newest batch.  No watermark is set: a copy may arrive months
later and must still be recognised, so the state keeps every key (use the
RocksDB state store for large landing zones).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

INTAKE_COLUMNS = ["tenant_id", "sha256", "first_path", "first_received_at", "copies"]


def intake_updates(arrivals: DataFrame) -> DataFrame:
    """Per (tenant, content): earliest arrival and copy count (a streaming aggregation)."""
    hashed = arrivals.select(
        "tenant_id", "path", F.col("received_at").cast("timestamp").alias("received_at"), F.sha2(F.col("content"), 256).alias("sha256")
    )
    return hashed.groupBy("tenant_id", "sha256").agg(
        F.min(F.struct("received_at", "path")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    ).select(
        "tenant_id", "sha256",
        F.col("first.path").alias("first_path"),
        F.col("first.received_at").alias("first_received_at"),
        "copies",
    )


def start_intake(arrivals: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the intake stream from ``arrivals`` into ``sink`` with a checkpoint."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = (
        intake_updates(arrivals)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def intake_table(spark: SparkSession, sink: str) -> DataFrame:
    """The registered files: each key's row from the newest micro-batch that updated it."""
    rows = spark.read.parquet(sink)
    return rows.groupBy("tenant_id", "sha256").agg(
        F.max_by(F.struct(*INTAKE_COLUMNS[2:]), "batch_id").alias("r")
    ).select("tenant_id", "sha256", "r.first_path", "r.first_received_at", "r.copies")


def arrivals_stream(spark: SparkSession, landing: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream of Parquet files, oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def register_arrivals(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Register what a landing table gained since the last call with the same ``root``.

    The stream's checkpoint and the registered files live under ``root``.
    """
    schema = spark.read.parquet(table).schema
    start_intake(arrivals_stream(spark, f"{table}*", schema, files_per_trigger=1000), f"{root}/files", f"{root}/checkpoint").awaitTermination()
    return intake_table(spark, f"{root}/files")

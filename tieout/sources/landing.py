"""The landing zone and its companion tables, read from one folder of Parquet tables.

``report_files`` holds one row per landed file (path, tenant, as-of date,
name, arrival time, size and raw bytes); ``resent_files``, where there is
one, holds files sent again later in the same columns.  ``tenant_directory`` lists tenants,
``account_roles`` maps account numbers to roles and ``txn_rules`` maps
transaction types to their allowed sign.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_META_COLUMNS = ["path", "tenant_id", "as_of_date", "file_name", "received_at", "size_bytes"]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on any file system that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


@dataclass(frozen=True)
class Landing:
    """Lazily read tables of one landing folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def files(self) -> DataFrame:
        """Every landed file, content included.

        Arrival times are session-zone timestamps, whatever zone the writer
        of the table recorded (a zone-less Parquet timestamp reads as wall
        clock time in the session zone).
        """
        return self.table("report_files").withColumn("received_at", F.col("received_at").cast("timestamp"))

    def resent_files(self) -> DataFrame:
        """Files sent again after a month-end was handed in; none where the table is absent."""
        if not exists(self.spark, f"{self.folder.rstrip('/')}/resent_files.parquet"):
            return self.files().limit(0)
        return self.table("resent_files").withColumn("received_at", F.col("received_at").cast("timestamp"))

    def file_meta(self) -> DataFrame:
        """Every landed file without its bytes (the scan reads no content)."""
        return self.files().select(*FILE_META_COLUMNS)

    def tenants(self) -> DataFrame:
        return self.table("tenant_directory")

    def account_roles(self) -> DataFrame:
        return self.table("account_roles").select(
            F.col("account_number").cast("string").alias("account_number"),
            F.col("account_role").cast("string").alias("account_role"),
        )

    def txn_rules(self) -> DataFrame:
        return self.table("txn_rules").select(
            F.col("txn_type").cast("string").alias("txn_type"),
            F.col("allowed_sign").cast("string").alias("allowed_sign"),
        )

"""Write-audit-publish storage of the canonical tables, marts and stamps.

Every run tags the rows it writes with its ``run_id``.  Facts are written
first, then batch registry rows, and last one row in ``commits``.  Readers
keep only rows of committed runs, so a run that stops half way leaves
nothing visible and a rerun cannot duplicate rows.  Published marts are the
rows of each tenant's latest stamped run.  One writer at a time is assumed,
and Parquet appends (a new file per write) are atomic renames.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tieout.operators.canonical import SCHEMAS, Canonical

COMMITS = "run_id string, kind string, seq bigint, committed_at timestamp"


def new_run_id() -> str:
    return uuid.uuid4().hex


class Store:
    """A folder of Parquet tables with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def raw(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """All rows ever written to a table, committed or not; none before its first write.

        Only a missing folder counts as an empty table: a table that cannot be read is an error.
        """
        schema = schema or SCHEMAS.get(name)
        if self.exists(name):
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(self.path(name))
        if schema is None:
            raise ValueError(f"{self.path(name)} has not been written yet")
        return self.spark.createDataFrame([], schema)

    def exists(self, name: str) -> bool:
        """Whether a table was ever written (on any file system that Spark reads)."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def commits(self) -> DataFrame:
        return self.raw("commits", COMMITS)

    def visible(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """Rows of committed runs only."""
        return self.raw(name, schema).join(self.commits().select("run_id"), "run_id", "left_semi")

    def canonical(self) -> Canonical:
        tables = {name: self.visible(name) for name in SCHEMAS}
        seq = self.commits().select("run_id", F.col("seq").alias("captured_order"))
        tables["cash_snapshots"] = tables["cash_snapshots"].join(seq, "run_id", "left")
        return Canonical(**tables)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def next_seq(self) -> int:
        row = self.commits().agg(F.max("seq").alias("m")).collect()[0]
        return (row["m"] or 0) + 1

    def commit(self, run_id: str, kind: str, at: dt.datetime | None = None) -> None:
        """Make a run's rows visible: the last write of every run."""
        at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(run_id, kind, self.next_seq(), at)]
        self.append("commits", self.spark.createDataFrame(row, T.StructType.fromDDL(COMMITS)).coalesce(1))

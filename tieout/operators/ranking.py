"""Ranking within groups that may be very large."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.session import fresh_folder


def rank_within(df: DataFrame, keys: list[str], order: list, name: str) -> DataFrame:
    """Add a 1-based rank of each row within its key group, by ``order``.

    ``order`` holds column names or sort expressions such as ``F.col(x).desc()``;
    ranks are distinct (ties are numbered in the order the sort leaves them).

    A plain window would send a whole group to one task, and one group may hold a large
    share of all rows.  Instead rows are range partitioned on the full sort key, and written:
    ranges depend on a sample, so ranks and offsets must both come from one partitioning.
    Each row is then ranked within its range and shifted by its group's rows in earlier ones.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(parts, *keys, *order).withColumn("_range", F.spark_partition_id())
    path = fresh_folder(spark, "ranges")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("_range").alias("_r"), *[F.col(key).alias(f"_k{i}") for i, key in enumerate(keys)], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    same = F.col("_range") == F.col("_r")
    for i, key in enumerate(keys):
        same &= F.col(key).eqNullSafe(F.col(f"_k{i}"))
    here = F.row_number().over(Window.partitionBy("_range", *keys).orderBy(*order))
    return placed.withColumn("_here", here).join(offsets, same).select(*df.columns, (F.col("_here") + F.col("_offset")).cast("int").alias(name))

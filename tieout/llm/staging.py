"""Written intermediate tables and bounded samples that several operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.session import fresh_folder


def schema_with(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` and further nullable columns, written as in DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    That cuts the lineage: after the loss of an executor the table is read again,
    not computed again, and plans that use it several times do the work once.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, label: str, rows: int, chars: int, key: str = "doc_id") -> list:
    """At most ``rows`` rows per value of ``label``, with ``chars`` characters of text each.

    The rows with the smallest hashes of ``key`` are taken, so that reruns agree.  Spark
    finds their keys on narrow columns first and then reads just those texts.
    """
    known = docs.filter(F.col(label).isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    chosen = known.select(key, label).withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= rows)
    return (
        known.select(key, label, "text")
        .join(F.broadcast(chosen.select(key).distinct()), key, "left_semi")
        .select(label, F.substring("text", 1, chars).alias("text"), F.xxhash64(key).alias("_order"), key)
        .orderBy("_order", key)
        .collect()
    )


def bucket_of(key: str, parts: int) -> Column:
    """crc32 of the key written as text, modulo ``parts``: splits rows into fixed folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def whole_groups(batches, keys: list[str]):
    """Regroup Arrow batches sorted by ``keys``: yields tables and the row bounds of their groups.

    No group is split over two tables.  For use in ``mapInArrow`` after a repartition and a
    sort by the keys, where groups are too many for one Python call each.
    """
    import numpy as np
    import pyarrow as pa

    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(new), [table.num_rows]])

    for batch in batches:
        if not batch.num_rows:
            continue
        same = held and all(held[0].column(k)[0].as_py() == batch.column(k)[batch.num_rows - 1].as_py() for k in keys)
        held.append(batch)
        if same:
            continue  # still within one group
        table = pa.Table.from_batches(held)
        bounds = cut(table)
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
            held = table.slice(bounds[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, cut(table)

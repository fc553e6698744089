"""Mixing sources to target weights.

Each document gets a hash-random key.  Within a source, documents ordered by that key are
taken until the source's budget of words is used up; a budget above the source's own size
takes whole passes first.  The running sum that this needs is distributed: equal ranges of
the key, whose sums are added up first, let a source with any share of all rows spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.staging import staged

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and 0x09-0x0D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """``target`` words per source, from one row per source with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share the sum of
    all sizes by them.  No target exceeds ``most_passes`` times its source; what lies above
    goes to the others by weight.  So a source is at its limit exactly if its limit per unit
    of weight is below the common level, which a running sum in that order finds.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.withColumn("_turn", (F.row_number().over(by_name) - 1) % len(weights)).withColumns(
        {"weight": F.element_at(F.array(*map(F.lit, weights)), F.col("_turn") + 1), "limit": F.col("source_size") * most_passes}
    )
    levels = ranked.withColumns(
        {
            "_spent": F.coalesce(F.sum("limit").over(before), F.lit(0)),
            "_weight_left": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)),
            "_all": F.sum("source_size").over(everything),
        }
    ).withColumn("_level", (F.col("_all") - F.col("_spent")) / F.col("_weight_left"))
    # The common level is the first one that its own source does not cut short.
    level = F.min(F.when(F.col("_level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), F.col("_level").alias("level")))).over(everything)["level"]
    return levels.withColumn("_common", level).select(
        "source", "source_size", F.coalesce(F.least(F.col("_common") * F.col("weight"), F.col("limit").cast("double")), F.lit(0.0)).alias("target")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, passes, taken``.

    ``size`` counts words and ``taken`` is ``passes * size``.  Documents are taken whole, so
    a source's ``taken`` differs from its target by at most half of one document.  The order
    depends on ``doc_id`` and ``seed`` alone, and reruns agree.  Documents without words are
    taken once if their source takes any word, or has none.  Equal rows are separate documents.
    """
    sized = staged(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn("_key", F.xxhash64(F.lit(seed), "doc_id")).withColumns(
            # Null becomes a value of its own, so that plain joins and windows treat it as a source.
            {"_name": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "_range": F.shiftright("_key", 64 - _RANGE_BITS)}
        ),
        "sized",
    )
    ranges = sized.groupBy("_name", "_range").agg(F.sum("size").alias("_in_range"), F.first("source").alias("source"))
    totals = source_targets(ranges.groupBy("_name").agg(F.sum("_in_range").alias("source_size"), F.first("source").alias("source")).drop("_name"), weights, most_passes)
    totals = totals.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_name"), "source_size", "target")
    earlier = Window.partitionBy("_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_name", "_range", F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_offset")).join(totals, "_name")
    here = Window.partitionBy("_name", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("_upto", F.sum("size").over(here)).join(offsets, ["_name", "_range"])
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    rest = F.col("target") - whole * F.col("source_size")
    middle = F.col("_offset") + F.col("_upto") - F.col("size") / 2
    passes = (whole + F.when((rest > 0) & (middle <= rest), 1).otherwise(0)).cast("int")
    passes = F.when((F.col("size") == 0) & ((F.col("target") > 0) | (F.col("source_size") == 0)), 1).otherwise(passes)
    return placed.withColumn("passes", passes).select(
        "doc_id", "source", "size", "source_size", "target", "passes", (F.col("passes") * F.col("size")).cast("bigint").alias("taken")
    )

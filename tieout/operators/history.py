"""Which file counted for each report, and when: arrivals replayed in order.

Only file metadata takes part, never their bytes or rows.  Files arrive by
``received_at``, then ``path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import AR_TYPES, CASH_TYPES

SNAP = ["tenant_id", "as_of_date"]
HISTORY = [*SNAP, "path", "report_type", "received_at", "outcome", "current_from", "current_to", "other_path"]


def side_of(report_type) -> F.Column:
    """'ar' or 'cash', the half of a month-end that a report type belongs to."""
    return F.when(report_type.isin(*AR_TYPES), F.lit("ar")).when(report_type.isin(*CASH_TYPES), F.lit("cash"))


def replay_arrivals(files: DataFrame) -> DataFrame:
    """The outcome of every file, and when it was the current one of its snapshot and type.

    ``files`` has tenant_id, as_of_date, path, report_type (null: not a report), received_at,
    sha256, and the flags ``empty`` and ``faulty`` (unreadable, or with rows that block a load).

    - 'stray': no report, or empty.  'refused': faulty.
    - 'duplicate': bytes that an earlier accepted file of the tenant has.
    - A side of a snapshot opens once each of its types has an accepted file.  The latest of
      each type is then 'loaded', older ones are 'unused'; later files load as they arrive.
      Files of a side that never opens stay 'unused'.

    ``other_path`` is the file that a loaded one replaced, the file that was current when a
    refused one arrived, or the first file with the bytes of a duplicate.

    Copies are found by a partial aggregation.  The windows hold one small row for each differing
    file of a snapshot and type, in sorted order, which Spark can spill.
    """
    at = F.struct("received_at", "path")
    typed = files.withColumn("_at", at).withColumn(
        "_base", F.when(F.col("report_type").isNull() | F.col("empty"), F.lit("stray")).when(F.col("faulty"), F.lit("refused"))
    )
    content = ["tenant_id", "sha256"]
    first = typed.filter("_base IS NULL").groupBy(*content).agg(F.min("_at").alias("_first"))
    known = typed.join(first, content, "left").withColumn(
        "_base", F.coalesce("_base", F.when(F.col("_at") > F.col("_first"), F.lit("duplicate")))
    )
    out = [*SNAP, "path", "report_type", "received_at"]
    aside = known.filter(F.col("_base").isin("stray", "duplicate")).select(
        *out, F.col("_base").alias("outcome"), F.lit(None).cast("timestamp").alias("current_from"),
        F.lit(None).cast("timestamp").alias("current_to"), F.when(F.col("_base") == "duplicate", F.col("_first.path")).alias("other_path"),
    )

    queue = known.filter("_base IS NULL OR _base = 'refused'").withColumn("side", side_of(F.col("report_type"))).withColumn(
        "_accepted", F.when(F.col("_base").isNull(), F.col("_at"))
    )
    needed = F.when(F.col("side") == "ar", F.lit(len(AR_TYPES))).otherwise(F.lit(len(CASH_TYPES)))
    opened = (
        queue.filter("_accepted IS NOT NULL").groupBy(*SNAP, "side", "report_type").agg(F.min("_at").alias("_first_of_type"))
        .groupBy(*SNAP, "side").agg(F.max("_first_of_type").alias("_opened"), F.count(F.lit(1)).alias("_types"))
        .filter(F.col("_types") == needed).drop("_types")
    )
    by_type = Window.partitionBy(*SNAP, "report_type")
    before = by_type.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    after = by_type.orderBy(F.col("_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    placed = queue.join(opened, [*SNAP, "side"], "left").withColumn(
        "_before", F.last("_accepted", ignorenulls=True).over(before)
    ).withColumn("_after", F.last("_accepted", ignorenulls=True).over(after))
    later = F.coalesce(F.col("_at") > F.col("_opened"), F.lit(False))
    overtaken = F.col("_opened").isNull() | (~later & F.coalesce(F.col("_after") <= F.col("_opened"), F.lit(False)))
    outcome = F.coalesce("_base", F.when(overtaken, F.lit("unused")).otherwise(F.lit("loaded")))
    loaded = outcome == "loaded"
    queued = placed.select(
        *out, outcome.alias("outcome"),
        F.when(loaded, F.greatest("received_at", "_opened.received_at")).alias("current_from"),
        F.when(loaded, F.col("_after.received_at")).alias("current_to"),
        F.when(later & (loaded | (outcome == "refused")), F.col("_before.path")).alias("other_path"),
    )
    return aside.unionByName(queued)


def late_arrivals(history: DataFrame, days: int = 30) -> DataFrame:
    """Files that came ``days`` or more after their as-of date, and what they met.

    ``superseded_path`` is the file that a loaded one replaced, ``refused_against_path`` the
    current file of a refused one or the earlier copy of a duplicate.
    """
    late = F.datediff(F.to_date("received_at"), F.col("as_of_date"))
    return history.withColumn("days_late", late).filter(F.col("days_late") >= days).select(
        *SNAP, "path", "report_type", "received_at", "days_late", "outcome",
        F.when(F.col("outcome") == "loaded", F.col("other_path")).alias("superseded_path"),
        F.when(F.col("outcome").isin("refused", "duplicate"), F.col("other_path")).alias("refused_against_path"),
    )


def corrected_reexports(history: DataFrame, fingerprints: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per loaded file that replaced another, with both totals and their difference.

    ``fingerprints`` has path, sha256; ``totals`` path, total (absent: 0).
    """
    facts = fingerprints.join(totals, "path", "left").select("path", "sha256", F.coalesce("total", F.lit(0)).cast("decimal(19,4)").alias("total"))

    def named(prefix: str) -> DataFrame:
        return facts.select(*[F.col(c).alias(f"{prefix}_{c}") for c in facts.columns])

    replaced = history.filter("outcome = 'loaded' AND other_path IS NOT NULL").select(
        *SNAP, "report_type", F.col("other_path").alias("old_path"), F.col("path").alias("new_path"), F.col("current_from").alias("replaced_at")
    )
    return replaced.join(named("old"), "old_path").join(named("new"), "new_path").select(
        *SNAP, "report_type", "old_path", "new_path", "old_sha256", "new_sha256", "replaced_at", "old_total", "new_total",
        (F.col("new_total") - F.col("old_total")).cast("decimal(19,4)").alias("total_change"),
    )


def before_and_after(history: DataFrame, types: list[str]) -> DataFrame:
    """Files of corrected snapshots as they were at opening ('before') and are now ('after').

    One row per snapshot, version and report type, for snapshots in which a file of ``types`` replaced
    another.  A file that was never replaced is in both versions.
    """
    loaded = history.filter((F.col("outcome") == "loaded") & F.col("report_type").isin(*types))
    corrected = loaded.filter("other_path IS NOT NULL").select(*SNAP).distinct()
    version = F.explode(
        F.filter(
            F.array(F.when(F.col("other_path").isNull(), F.lit("before")), F.when(F.col("current_to").isNull(), F.lit("after"))),
            lambda v: v.isNotNull(),
        )
    )
    return loaded.join(corrected, SNAP, "left_semi").select(*SNAP, version.alias("version"), "report_type", "path")

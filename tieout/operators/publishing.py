"""What a publish at the end of every past day would have shown.

Days and sets of files come from the replayed arrivals alone.  Days on which a snapshot has the same
files share one ``version``, so that its gate runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import AGING_SUMMARY, AR_TYPES, CASH_TYPES
from tieout.operators.history import SNAP, side_of


def publish_days(history: DataFrame) -> DataFrame:
    """Each tenant's days on which a file became current, with its latest open snapshot of either side.

    Columns: tenant_id, day, ar_as_of, cash_as_of (null: none open yet).
    """
    side = side_of(F.col("report_type"))
    days = history.filter("outcome = 'loaded'").groupBy("tenant_id", F.to_date("current_from").alias("day")).agg(
        *[F.max(F.when(side == name, F.col("as_of_date"))).alias(f"_{name}") for name in ("ar", "cash")]
    )
    so_far = Window.partitionBy("tenant_id").orderBy("day")
    return days.select("tenant_id", "day", *[F.max(f"_{name}").over(so_far).alias(f"{name}_as_of") for name in ("ar", "cash")])


def end_of_day_files(history: DataFrame, days: DataFrame) -> DataFrame:
    """The files of each day's snapshots that were current when the day ended.

    One row per day and side: tenant_id, as_of_date, side, day, files (report_type, path), version.
    Files that were replaced on the day they became current never count.
    """
    since, until = F.to_date("current_from"), F.to_date("current_to")
    lasting = history.filter("outcome = 'loaded'").filter(until.isNull() | (until > since))
    current = lasting.select(*SNAP, "report_type", since.alias("day"), "path", F.lit(False).alias("asked"))
    sides = [("ar_as_of", AR_TYPES), ("cash_as_of", CASH_TYPES)]
    snapshots = F.array(*[F.struct(F.col(name).alias("as_of_date"), F.array(*map(F.lit, types)).alias("types")) for name, types in sides])
    asked = days.select("tenant_id", "day", F.inline(snapshots)).filter("as_of_date IS NOT NULL").select(
        *SNAP, F.explode("types").alias("report_type"), "day", F.lit(None).cast("string").alias("path"), F.lit(True).alias("asked")
    )
    so_far = Window.partitionBy(*SNAP, "report_type").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = current.unionByName(asked).withColumn("path", F.last("path", ignorenulls=True).over(so_far)).filter("asked")
    sets = found.groupBy(*SNAP, side_of(F.col("report_type")).alias("side"), "day").agg(
        F.array_sort(F.collect_list(F.struct("report_type", "path"))).alias("files")
    )
    return sets.withColumn("version", F.sha2(F.to_json("files"), 256))


def publish_history(days: DataFrame, files: DataFrame, failures: DataFrame, totals: DataFrame) -> DataFrame:
    """The outcome of each day's publish, and what the tenant sees from then on.

    ``failures`` has tenant_id, as_of_date, version and the name of each check that failed; ``totals``
    has path and total of each Aging Summary (absent: 0).  A blocked publish leaves the last figures.
    """
    day = ["tenant_id", "day"]
    failed = files.join(failures, [*SNAP, "version"]).groupBy(*day).agg(F.array_sort(F.collect_list("failed")).alias("_failed"))
    summary = F.get(F.filter("files", lambda f: f["report_type"] == AGING_SUMMARY), 0)["path"]
    amounts = files.filter("side = 'ar'").select(*day, summary.alias("path")).join(totals, "path", "left").select(*day, "total")
    open_side = F.col("ar_as_of").isNotNull()
    outcome = F.when(~open_side, F.lit("skipped")).when(F.col("_failed").isNotNull(), F.lit("blocked")).otherwise(F.lit("refreshed"))
    shown = F.struct(F.col("ar_as_of").alias("as_of_date"), F.coalesce("total", F.lit(0)).cast("decimal(19,4)").alias("total"))
    so_far = Window.partitionBy("tenant_id").orderBy("day")
    return days.join(failed, day, "left").join(amounts, day, "left").withColumn("outcome", outcome).withColumn(
        "_shown", F.last(F.when(F.col("outcome") == "refreshed", shown), ignorenulls=True).over(so_far)
    ).select(
        *day, F.col("ar_as_of").alias("as_of_date"), "outcome",
        F.coalesce(F.when(open_side, F.col("_failed")), F.array().cast("array<string>")).alias("failed"),
        F.col("_shown.as_of_date").alias("shown_as_of_date"), F.col("_shown.total").alias("shown_total_ar"),
    )

"""Choosing the one file each report is read from, and listing missing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tieout.config import AR_TYPES, CASH_TYPES, REPORT_NEEDLES

NEEDLE_SCHEMA = T.StructType(
    [
        T.StructField("report_type", T.StringType(), False),
        T.StructField("extension", T.StringType(), False),
        T.StructField("priority", T.IntegerType(), False),
        T.StructField("needles", T.ArrayType(T.StringType()), False),
    ]
)


def needle_table(spark: SparkSession, needles=REPORT_NEEDLES) -> DataFrame:
    """The fixed rule table that recognises report types from file names."""
    return spark.createDataFrame([tuple(r) for r in needles], NEEDLE_SCHEMA)


def file_extension(file_name) -> F.Column:
    return F.lower(F.regexp_extract(file_name, r"\.([^.]*)$", 1))


def report_type_of(file_name) -> F.Column:
    """The one report type of a file by its name, or null.

    Unlike the choice of one file per report, every file has one type here: that of the first
    rule whose needles all occur, rules with more needles first.  So a workbook named 'general
    ledger' in full is a ledger, whatever else its name holds, while 'bs' comes before 'gl'.
    """
    name, extension = F.lower(file_name), file_extension(file_name)
    rules = sorted(REPORT_NEEDLES, key=lambda rule: -len(rule[3]))
    out = F.lit(None).cast("string")
    for report_type, ending, _, needles in reversed(rules):
        fits = extension == ending
        for needle in needles:
            fits &= F.contains(name, F.lit(needle))
        out = F.when(fits, F.lit(report_type)).otherwise(out)
    return out


def discover_reports(file_meta: DataFrame, needles: DataFrame) -> DataFrame:
    """One chosen file per snapshot and report type.

    Matching is on the lower-cased file name; all needles of a rule must
    occur.  The rule with the lowest priority wins, then the first file name
    in byte order.  A type without a match has no row; one file may be chosen
    for two types.  The rule table has a fixed handful of rows, so it is
    broadcast; the choice itself is a partial (map-side) aggregation, so a
    tenant that sends thousands of copies costs one small record per task.
    """
    named = file_meta.select(
        "tenant_id",
        "as_of_date",
        "path",
        "file_name",
        F.lower("file_name").alias("name_lc"),
        file_extension(F.col("file_name")).alias("extension"),
    )
    matches = named.join(
        F.broadcast(needles),
        on=(named.extension == needles.extension)
        & F.forall(needles.needles, lambda n: F.contains(named.name_lc, n)),
        how="inner",
    )
    best = matches.groupBy("tenant_id", "as_of_date", "report_type").agg(
        F.min(F.struct("priority", "file_name", "path")).alias("best")
    )
    return best.select(
        "tenant_id",
        "as_of_date",
        "report_type",
        F.col("best.path").alias("path"),
        F.col("best.file_name").alias("file_name"),
    )


REQUIRED = [("ar", t) for t in AR_TYPES] + [("cash", t) for t in CASH_TYPES]


def missing_reports(file_meta: DataFrame, chosen: DataFrame) -> DataFrame:
    """Required report types a snapshot lacks: four for AR, two for cash.

    Every snapshot is expanded with the six required types by a generator
    (no join), then anti-joined with the chosen files.
    """
    required = F.array(*[F.struct(F.lit(s).alias("side"), F.lit(t).alias("report_type")) for s, t in REQUIRED])
    wanted = (
        file_meta.select("tenant_id", "as_of_date")
        .distinct()
        .select("tenant_id", "as_of_date", F.inline(required))
    )
    return wanted.join(
        chosen.select("tenant_id", "as_of_date", "report_type"),
        on=["tenant_id", "as_of_date", "report_type"],
        how="left_anti",
    ).select("tenant_id", "as_of_date", "side", "report_type")

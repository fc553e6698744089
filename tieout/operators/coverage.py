"""Which reports tenants send, and how recent they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.config import AGING_DETAIL, AR_TYPES, CASH_TYPES


def tenant_coverage(tenants: DataFrame, file_meta: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every tenant's latest snapshot per side, the report types it never sent and the age of its newest detail.

    The age counts days up to the latest month-end of any tenant.  A tenant
    without reports has null dates and lacks all six types.
    """
    t, day = F.col("report_type"), F.col("as_of_date")
    sent = chosen.groupBy("tenant_id").agg(
        F.max(F.when(t.isin(*AR_TYPES), day)).alias("latest_ar_date"),
        F.max(F.when(t.isin(*CASH_TYPES), day)).alias("latest_cash_date"),
        F.max(F.when(t == AGING_DETAIL, day)).alias("newest_detail_date"),
        F.collect_set(t).alias("_types"),
    )
    every = F.array(*[F.lit(x) for x in sorted(AR_TYPES + CASH_TYPES)])
    newest = file_meta.agg(F.max("as_of_date")).scalar()
    return tenants.join(sent, "tenant_id", "left").select(
        "tenant_id", "company_name", "latest_ar_date", "latest_cash_date",
        F.coalesce(F.array_except(every, F.col("_types")), every).alias("never_sent"),
        "newest_detail_date", F.datediff(newest, F.col("newest_detail_date")).alias("detail_stale_days"),
    )

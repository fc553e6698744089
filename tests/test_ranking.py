import random
from decimal import Decimal

from pyspark.sql import functions as F

from tieout.operators import marts
from tieout.operators.ranking import rank_within


def _aging_rows():
    rng = random.Random(7)
    rows = []
    # "hot" holds most customers, as one large tenant would.
    for tenant, n in [("hot", 400), ("small", 7), ("none_overdue", 3)]:
        for i in range(n):
            overdue = Decimal(rng.choice([0, -5, 10, 10, 25, 250])) if tenant != "none_overdue" else Decimal(0)
            rows.append((tenant, f"cust {i:04d}", overdue))
    rows.append(("hot", "Émile", Decimal(10)))
    return rows


def _expected_ranks(rows):
    out = {}
    for tenant in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == tenant), key=lambda r: (-r[2], r[1].encode()))
        for rank, r in enumerate(members, 1):
            out[(r[0], r[1])] = rank
    return out


def test_rank_within_matches_sorted_order(spark):
    rows = _aging_rows()
    df = spark.createDataFrame(rows, "tenant_id string, normalized_name string, overdue_31_plus decimal(19,4)").repartition(5)
    ranked = rank_within(df, ["tenant_id"], [F.col("overdue_31_plus").desc(), F.col("normalized_name").asc()], "overdue_rank")
    got = {(r["tenant_id"], r["normalized_name"]): r["overdue_rank"] for r in ranked.collect()}
    assert got == _expected_ranks(rows)


def test_top_overdue_keeps_ten_positive_per_tenant(spark):
    rows = _aging_rows()
    df = spark.createDataFrame(rows, "tenant_id string, normalized_name string, overdue_31_plus decimal(19,4)")
    ranked = rank_within(df, ["tenant_id"], [F.col("overdue_31_plus").desc(), F.col("normalized_name").asc()], "overdue_rank")
    filler = [F.lit(None).cast("string").alias(c) for c in ["as_of_date", "customer_id", "raw_name"]]
    money = [F.lit(0).cast("decimal(19,4)").alias(c) for c in ["bucket_31_60", "bucket_61_90", "bucket_over_90", "total"]]
    aging = ranked.select("tenant_id", "normalized_name", "overdue_31_plus", "overdue_rank", *filler, *money)
    got = sorted((r["tenant_id"], r["overdue_rank"], r["normalized_name"]) for r in marts.top_overdue(aging).collect())
    expected = []
    for tenant in {r[0] for r in rows}:
        positive = sorted((r for r in rows if r[0] == tenant and r[2] > 0), key=lambda r: (-r[2], r[1].encode()))
        expected += [(tenant, i, r[1]) for i, r in enumerate(positive[:10], 1)]
    assert got == sorted(expected)

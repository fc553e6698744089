"""How receivables moved between month-ends: items, buckets, invoices and cash accounts.

An item keeps its identity from one snapshot to the next by customer, document number,
transaction type and date.  Items of two snapshots meet in one aggregation rather than a join:
each row counts once for its own month-end and once as the past of the next one, so nulls match
each other and a customer with very many items is pre-aggregated on every task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import AGING_DETAIL, BUCKETS, GENERAL_LEDGER, INCREASE, MONEY
from tieout.operators.totals import money_sum

SNAP = ["tenant_id", "as_of_date"]
ITEM = ["customer_key", "invoice_number", "txn_type", "txn_date"]
NO_BUCKET, NEW, CLEARED = "None", "New", "Cleared"


def _bucket_age(bucket: str) -> F.Column:
    """1 for the newest bucket to 5 for the oldest; null without one."""
    return F.coalesce(*[F.when(F.col(bucket) == b, F.lit(i)) for i, b in enumerate(BUCKETS, 1)])


def _bucket_named(age: str) -> F.Column:
    return F.coalesce(*[F.when(F.col(age) == i, F.lit(b)) for i, b in enumerate(BUCKETS, 1)], F.lit(NO_BUCKET))


def detail_calendar(snapshots: DataFrame) -> DataFrame:
    """The Aging Detail batch of each complete snapshot, with the tenant's previous and next one.

    A tenant has one row a month here, so the window is small.
    """
    by_tenant = Window.partitionBy("tenant_id").orderBy("as_of_date")
    return snapshots.filter(F.col("report_type") == AGING_DETAIL).select(
        *SNAP, "batch_id", F.lag("as_of_date").over(by_tenant).alias("prev_as_of_date"), F.lead("as_of_date").over(by_tenant).alias("next_as_of_date")
    )


def item_movements(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every item of two consecutive snapshots with its amount and bucket in both.

    ``movement`` is 'new', 'cleared', 'changed' or 'same'.  An item's bucket is the oldest among
    its ledger rows, 'None' if none is reported.  Amounts are 0 on the side that lacks the item.
    """
    signed = F.when(F.col("direction") == INCREASE, F.col("amount")).otherwise(-F.col("amount"))
    age = _bucket_age("reported_bucket")
    none = F.lit(None)
    seen = F.array(
        F.when(
            F.col("prev_as_of_date").isNotNull(),
            F.struct(F.col("as_of_date").alias("as_of_date"), signed.alias("now"), none.cast(MONEY).alias("past"), age.alias("now_age"), none.cast("int").alias("past_age")),
        ),
        F.when(
            F.col("next_as_of_date").isNotNull(),
            F.struct(F.col("next_as_of_date").alias("as_of_date"), none.cast(MONEY).alias("now"), signed.alias("past"), none.cast("int").alias("now_age"), age.alias("past_age")),
        ),
    )
    rows = ledger.select("batch_id", *ITEM, "amount", "direction", "reported_bucket").join(calendar, "batch_id")
    sides = rows.select("tenant_id", *ITEM, F.explode(F.filter(seen, lambda s: s.isNotNull())).alias("s")).select("tenant_id", *ITEM, "s.*")
    items = sides.groupBy(*SNAP, *ITEM).agg(
        money_sum("past").alias("past"), money_sum("now").alias("now"), F.max("past_age").alias("past_age"), F.max("now_age").alias("now_age")
    )

    def bucket(amount: str, rank: str, absent: str) -> F.Column:
        return F.when(F.col(amount).isNull(), F.lit(absent)).otherwise(_bucket_named(rank))

    movement = (
        F.when(F.col("past").isNull(), F.lit("new")).when(F.col("now").isNull(), F.lit("cleared"))
        .when(F.col("past") != F.col("now"), F.lit("changed")).otherwise(F.lit("same"))
    )
    zero = F.lit(0).cast(MONEY)
    return items.join(calendar.select(*SNAP, "prev_as_of_date"), SNAP).select(
        *SNAP, "prev_as_of_date", *ITEM, movement.alias("movement"),
        bucket("past", "past_age", NEW).alias("from_bucket"), bucket("now", "now_age", CLEARED).alias("to_bucket"),
        F.coalesce("past", zero).alias("from_amount"), F.coalesce("now", zero).alias("to_amount"),
    )


def ar_rollforward(movements: DataFrame, calendar: DataFrame) -> DataFrame:
    """Opening receivables, what came, went and changed, and closing receivables per snapshot."""
    kind, past, now = F.col("movement"), F.col("from_amount"), F.col("to_amount")
    kept = kind.isin("changed", "same")
    sums = {
        "opening_ar": past, "new_ar": F.when(kind == "new", now), "cleared_ar": F.when(kind == "cleared", past),
        "changed_ar": F.when(kept, now - past), "closing_ar": now,
    }
    counts = {"new_items": "new", "cleared_items": "cleared", "changed_items": "changed"}
    per = movements.groupBy(*SNAP).agg(
        *[money_sum(c).alias(name) for name, c in sums.items()], *[F.count_if(kind == k).alias(name) for name, k in counts.items()]
    )
    pairs = calendar.filter("prev_as_of_date IS NOT NULL").select(*SNAP, "prev_as_of_date")
    return pairs.join(per, SNAP, "left").select(
        *SNAP, "prev_as_of_date", *[F.coalesce(name, F.lit(0)).cast(MONEY).alias(name) for name in sums],
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts],
    )


def aging_migration(movements: DataFrame) -> DataFrame:
    """Items and amounts per snapshot and pair of buckets they moved between."""
    return movements.groupBy(*SNAP, "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("items"), money_sum("from_amount").alias("from_amount"), money_sum("to_amount").alias("to_amount")
    )


# --- bad debt ------------------------------------------------------------------------------------

def reach_chances(moves: pd.DataFrame) -> pd.DataFrame:
    """Probability that money in each bucket ever ages past 90 days, for one tenant.

    ``moves`` has from_bucket, to_bucket and amount, at most one row for each of the few pairs.  Money
    moves with the observed shares at every step, stays in the last bucket, and never returns once
    cleared.  Buckets from which no chain of moves leads there have 0.
    """
    states, last = [*BUCKETS, NO_BUCKET], BUCKETS[-1]
    share = {s: {} for s in states}
    for row in moves.itertuples():
        share[row.from_bucket][row.to_bucket] = float(row.amount)
    share = {s: {t: a / sum(to.values()) for t, a in to.items() if a > 0} for s, to in share.items()}
    share[last] = {}
    leading = {last}
    while grown := {s for s in states if s not in leading and leading & set(share[s])}:
        leading |= grown
    inner = [s for s in states if s in leading and s != last]
    chance = {last: 1.0}
    if inner:
        stay = np.array([[share[s].get(t, 0.0) for t in inner] for s in inner])
        chance |= dict(zip(inner, np.linalg.solve(np.eye(len(inner)) - stay, [share[s].get(last, 0.0) for s in inner])))
    return pd.DataFrame({"tenant_id": moves["tenant_id"].iloc[0], "bucket": states, "over_90_chance": [float(min(1.0, chance.get(s, 0.0))) for s in states]})


def bad_debt(movements: DataFrame, latest_items: DataFrame) -> DataFrame:
    """Open amounts per tenant and bucket with the part expected to age past 90 days.

    ``latest_items`` has tenant_id, as_of_date, bucket and amount of each item in the tenant's latest
    snapshot.  Items count where their amount is positive, in the past snapshot for the chances.
    """
    moved = movements.filter("from_amount > 0").groupBy("tenant_id", "from_bucket", "to_bucket").agg(F.sum("from_amount").cast("double").alias("amount"))
    chances = moved.groupBy("tenant_id").applyInPandas(reach_chances, "tenant_id string, bucket string, over_90_chance double")
    held = latest_items.filter("amount > 0").groupBy(*SNAP, "bucket").agg(money_sum("amount").alias("open_amount"))
    sure = F.when(F.col("bucket") == BUCKETS[-1], F.lit(1.0)).otherwise(F.lit(0.0))
    chance = F.coalesce("over_90_chance", sure)
    return held.join(chances, ["tenant_id", "bucket"], "left").select(
        *SNAP, "bucket", "open_amount", chance.alias("over_90_chance"), (F.col("open_amount") * chance).cast(MONEY).alias("expected_over_90")
    )


def items_of_latest(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Items of each tenant's latest complete snapshot with amount and oldest bucket."""
    signed = F.when(F.col("direction") == INCREASE, F.col("amount")).otherwise(-F.col("amount"))
    age = _bucket_age("reported_bucket")
    latest = calendar.filter("next_as_of_date IS NULL").select(*SNAP, "batch_id")
    items = ledger.select("batch_id", *ITEM, signed.alias("signed"), age.alias("age")).join(latest, "batch_id").groupBy(*SNAP, *ITEM).agg(
        money_sum("signed").alias("amount"), F.max("age").alias("age")
    )
    return items.select(*SNAP, _bucket_named("age").alias("bucket"), "amount")


# --- invoices --------------------------------------------------------------------------------------

def invoice_lives(invoices: DataFrame, calendar: DataFrame) -> DataFrame:
    """First and last month-end of every invoice, and the month-end at which it was found paid.

    An invoice is paid at the first complete snapshot after the last one that holds it, and open if
    there is none.  Amount and due date are those of its last snapshot.
    """
    identity = ["tenant_id", "customer_key", "invoice_number", "txn_date"]
    rows = invoices.select("batch_id", "customer_key", "invoice_number", "txn_date", "due_date", "reported_balance").join(calendar, "batch_id")
    monthly = rows.groupBy(*identity, "as_of_date", "next_as_of_date").agg(money_sum("reported_balance").alias("amount"), F.max("due_date").alias("due_date"))
    last = F.max(F.struct("as_of_date", "next_as_of_date", "amount", "due_date"))
    lives = monthly.groupBy(*identity).agg(F.min("as_of_date").alias("first_as_of_date"), last.alias("last"))
    return lives.select(
        *identity, "first_as_of_date", F.col("last.as_of_date").alias("last_as_of_date"), F.col("last.next_as_of_date").alias("paid_on"),
        F.col("last.due_date").alias("due_date"), F.col("last.amount").alias("amount"),
        F.coalesce(F.col("last.as_of_date") > F.col("last.due_date"), F.lit(False)).alias("late"),
    )


def payment_behaviour(lives: DataFrame) -> DataFrame:
    """Paid, open and late invoices per customer, and the mean days to payment."""
    paid = F.col("paid_on").isNotNull()
    zero = F.lit(0).cast(MONEY)
    return lives.groupBy("tenant_id", "customer_key").agg(
        F.count_if(paid).alias("paid_invoices"), F.count_if(~paid).alias("open_invoices"), F.count_if("late").alias("late_invoices"),
        F.coalesce(money_sum(F.when(paid, F.col("amount"))), zero).alias("paid_amount"),
        F.coalesce(money_sum(F.when(~paid, F.col("amount"))), zero).alias("open_amount"),
        F.avg(F.when(paid, F.datediff("paid_on", "txn_date"))).alias("avg_days_to_pay"),
    )


# --- cash --------------------------------------------------------------------------------------------

def cash_rollforward(batches: DataFrame, cash_accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """What came into and left each cash account up to every month-end.

    ``transactions`` has batch_id, account_number, txn_date and amount of the counted transactions.
    The newest ledger of a month-end counts.  ``prev_restated`` is what this ledger gives for the
    account's previous month-end, so ``closed_change`` shows whether a closed month was altered.
    """
    ledgers = batches.filter((F.col("report_type") == GENERAL_LEDGER) & (F.col("status") == "loaded"))
    newest = ledgers.groupBy(*SNAP).agg(F.max(F.struct("received_at", "batch_id"))["batch_id"].alias("batch_id"))
    account = ["batch_id", "account_number"]
    by_account = Window.partitionBy("tenant_id", "account_number").orderBy("as_of_date")
    accounts = newest.join(cash_accounts.select(*account, "opening_balance", "ending_balance"), "batch_id").withColumns(
        {"prev_as_of_date": F.lag("as_of_date").over(by_account), "prev_ending": F.lag("ending_balance").over(by_account)}
    )
    amount = F.col("amount")
    moved = transactions.join(accounts.select(*account, "prev_as_of_date"), account).groupBy(*account).agg(
        money_sum(F.when(amount > 0, amount)).alias("money_in"), money_sum(F.when(amount < 0, -amount)).alias("money_out"),
        money_sum(F.when(F.col("txn_date") <= F.col("prev_as_of_date"), amount)).alias("_closed"),
    )
    zero = F.lit(0).cast(MONEY)
    restated = F.when(F.col("prev_as_of_date").isNotNull(), F.col("opening_balance") + F.coalesce("_closed", zero)).cast(MONEY)
    return accounts.join(moved, account, "left").select(
        *SNAP, "account_number", "opening_balance", F.coalesce("money_in", zero).alias("money_in"), F.coalesce("money_out", zero).alias("money_out"),
        "ending_balance", "prev_as_of_date", "prev_ending", restated.alias("prev_restated"), (restated - F.col("prev_ending")).cast(MONEY).alias("closed_change"),
    )

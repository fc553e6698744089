"""The contracts of the canonical tables, and the rows that break them.

Each table states the columns that may not be null, conditions on its values, its unique key and
the parents its rows refer to.  ``table_violations`` audits a set of tables as a whole, so new rows are
held against stored ones as well.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.config import AR_TYPES, BUCKETS, CASH_TYPES, DECREASE, INCREASE, SNAPSHOT_BUCKETS
from tieout.operators.canonical import Canonical


def _one_of(column: str, values: list[str]) -> str:
    return f"{column} IS NULL OR {column} IN ({', '.join(repr(v) for v in values)})"


@dataclass(frozen=True)
class Contract:
    """What the rows of one table must keep.

    ``parents`` maps a constraint name to (parent table, columns here, columns there).
    """

    required: list[str]
    unique: list[str]
    checks: dict[str, str] = field(default_factory=dict)
    parents: dict[str, tuple[str, list[str], list[str]]] = field(default_factory=dict)


_BATCH = {"batch_exists": ("batches", ["batch_id"], ["batch_id"])}
_CUSTOMER = {"customer_exists": ("customers", ["tenant_id", "customer_key"], ["tenant_id", "customer_key"])}
CONTRACTS = {
    "batches": Contract(
        ["batch_id", "tenant_id", "sha256", "filename", "report_type", "as_of_date", "received_at", "detected_encoding", "row_count", "quarantine_count", "status"],
        ["tenant_id", "sha256"],
        {"report_type_enum": _one_of("report_type", [*AR_TYPES, *CASH_TYPES]), "counts_not_negative": "row_count >= 0 AND quarantine_count >= 0"},
    ),
    "customers": Contract(["tenant_id", "customer_key", "customer_id", "raw_name"], ["tenant_id", "customer_key"], {"customer_named": "customer_key != ''"}),
    "aging_snapshots": Contract(
        ["batch_id", "tenant_id", "customer_key", "bucket", "amount", "as_of_date"], ["batch_id", "customer_key", "bucket"],
        {"bucket_enum": _one_of("bucket", SNAPSHOT_BUCKETS)}, _BATCH | _CUSTOMER,
    ),
    "ar_ledger": Contract(
        ["batch_id", "row_idx", "tenant_id", "customer_key", "txn_type", "amount", "direction"], ["batch_id", "row_idx"],
        {"amount_positive": "amount > 0", "direction_enum": _one_of("direction", [INCREASE, DECREASE]), "bucket_enum": _one_of("reported_bucket", BUCKETS)},
        _BATCH | _CUSTOMER,
    ),
    "invoices": Contract(
        ["batch_id", "row_idx", "tenant_id", "customer_key", "reported_balance", "computed_balance"], ["batch_id", "row_idx"], {}, _BATCH | _CUSTOMER,
    ),
    "gl_accounts": Contract(
        ["batch_id", "tenant_id", "account_number", "account_name", "opening_balance", "is_cash", "as_of_date"], ["batch_id", "account_number"], {}, _BATCH,
    ),
    "cash_accounts": Contract(
        ["batch_id", "tenant_id", "account_number", "account_name", "opening_balance", "ending_balance", "txn_count", "as_of_date"],
        ["batch_id", "account_number"], {},
        _BATCH | {"account_landed": ("gl_accounts", ["batch_id", "account_number"], ["batch_id", "account_number"])},
    ),
    "cash_snapshots": Contract(
        ["tenant_id", "as_of_date", "gl_batch_id", "bs_batch_id", "gl_cash_total", "bs_cash_control"], ["gl_batch_id", "bs_batch_id"], {},
        {"ledger_exists": ("batches", ["gl_batch_id"], ["batch_id"]), "sheet_exists": ("batches", ["bs_batch_id"], ["batch_id"])},
    ),
}


def table_violations(canon: Canonical, contracts: dict[str, Contract] = CONTRACTS) -> DataFrame:
    """tenant_id, table_name, constraint and row_key of every broken contract.

    A row that breaks several is listed once for each; a repeated key is listed once.  Value rules
    are one pass over each table, keys a pre-aggregated count, parents an anti-join on the few
    distinct references.
    """
    found = []
    for name, contract in contracts.items():
        rows = getattr(canon, name)
        key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in contract.unique])

        def listed(df: DataFrame, constraint) -> DataFrame:
            return df.select("tenant_id", F.lit(name).alias("table_name"), constraint.alias("constraint"), key.alias("row_key"))

        broken = [F.when(F.col(c).isNull(), F.lit(f"{c}_not_null")) for c in contract.required]
        broken += [F.when(~F.expr(rule), F.lit(rule_name)) for rule_name, rule in contract.checks.items()]
        named = rows.withColumn("_broken", F.explode(F.filter(F.array(*broken), lambda b: b.isNotNull())))
        found.append(listed(named, F.col("_broken")))
        repeated = rows.groupBy("tenant_id", *[c for c in contract.unique if c != "tenant_id"]).count().filter("count > 1")
        found.append(listed(repeated, F.lit("unique_key")))
        for constraint, (parent, here, there) in contract.parents.items():
            parents = getattr(canon, parent).select(*[F.col(c).alias(f"_parent_{c}") for c in there])
            match = reduce(lambda a, b: a & b, [F.col(a) == F.col(f"_parent_{b}") for a, b in zip(here, there)])
            references = rows.select(*{c: None for c in ["tenant_id", *contract.unique, *here]}).dropna(subset=here)
            found.append(listed(references.join(parents, match, "left_anti"), F.lit(constraint)))
    return reduce(DataFrame.unionByName, found)

"""Column expressions: JVM-side scalar logic used by every operator.

Each function takes and returns ``pyspark.sql.Column`` objects built only from
built-in Spark functions, so they stay inside whole-stage code generation.
``with_money`` adds such columns to a DataFrame.
"""

from tieout.functions.dates import bs_as_of_date, clean_date, date_rejected
from tieout.functions.money import (
    cell_money,
    has_sub_cent,
    money_cell,
    to_money,
    with_money,
)
from tieout.functions.text import (
    account_label_parts,
    cell,
    customer_key,
    strip_ws,
)

__all__ = [
    "account_label_parts",
    "bs_as_of_date",
    "cell",
    "cell_money",
    "clean_date",
    "customer_key",
    "date_rejected",
    "has_sub_cent",
    "money_cell",
    "strip_ws",
    "to_money",
    "with_money",
]

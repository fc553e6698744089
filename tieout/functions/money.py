"""Money expressions: exact decimals from export text and workbook cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.config import EXACT, MONEY
from tieout.functions.text import strip_ws

_PLAIN = r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"
_PAREN = r"^\(([0-9]+\.?[0-9]*|\.[0-9]+)\)$"
_SIGNED = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"


def to_money(exact: Column) -> Column:
    """Narrow an exact decimal to the stored money type (null on overflow).

    Digits beyond the fourth decimal do not fit and are left off, never rounded into the others.
    ``has_sub_cent`` of the exact decimal tells that there were some.
    """
    whole = F.floor(F.abs(exact), F.lit(4)).try_cast(MONEY)
    return F.when(exact < 0, -whole).otherwise(whole)


def _finer(exact: Column) -> Column:
    return F.coalesce(has_sub_cent(exact), F.lit(False)).alias("sub_cent")


def _digits(text: Column) -> Column:
    return F.replace(strip_ws(F.coalesce(text, F.lit(""))), F.lit(","), F.lit(""))


def _exact(digits: Column) -> Column:
    return F.when(digits.rlike(_PLAIN), digits.try_cast(EXACT)).when(digits.rlike(_PAREN), -F.regexp_extract(digits, _PAREN, 1).try_cast(EXACT))


def _money(digits: Column, exact: Column, value: Column) -> Column:
    blank = digits == F.lit("")
    return F.struct(value.alias("value"), blank.alias("blank"), (~blank & value.isNull()).alias("rejected"), _finer(exact))


def money_cell(text: Column) -> Column:
    """Parse export money text into ``struct<value, blank, rejected, sub_cent>``.

    White space is stripped and every comma removed; '(x)' means -x and a
    leading '-' is kept.  The rest must be digits with at most one '.', so
    '$', letters, 'NaN', '_' and two dots are rejected.  Blank is a null
    value that is not rejected.
    """
    digits = _digits(text)
    exact = _exact(digits)
    return _money(digits, exact, to_money(exact))


def with_money(rows: DataFrame, texts: dict[str, Column]) -> DataFrame:
    """Add ``money_cell`` of each text under its name.

    Each step is a column of its own.  In one expression Spark would repeat the earlier steps
    wherever a later one needs them, in code too long for the JVM to compile.
    """
    steps = rows.withColumns({f"_digits_{name}": _digits(text) for name, text in texts.items()})
    steps = steps.withColumns({f"_exact_{name}": _exact(F.col(f"_digits_{name}")) for name in texts})
    steps = steps.withColumns({f"_value_{name}": to_money(F.col(f"_exact_{name}")) for name in texts})
    parsed = {name: _money(*(F.col(f"_{step}_{name}") for step in ("digits", "exact", "value"))) for name in texts}
    return steps.withColumns(parsed).drop(*[f"_{step}_{name}" for name in texts for step in ("digits", "exact", "value")])


def cell_money(kind: Column, value: Column, mode: str) -> Column:
    """Parse a typed workbook cell into ``struct<value, rejected, sub_cent>``.

    Number cells give their stored number exactly; booleans, dates and
    formulas give null.  Text gives null in ledger mode ('gl'); in sheet mode
    ('bs') commas and '$' are removed and the rest must be a plain signed
    decimal, else the cell is rejected ('(x)' included).  Blank text is null.
    """
    number = F.when(kind == "number", value.try_cast(EXACT))
    if mode == "gl":
        exact = number
        rejected = F.lit(False)
    else:
        text = strip_ws(F.translate(F.coalesce(value, F.lit("")), ",$", ""))
        is_text = kind == "text"
        text_exact = F.when(is_text & text.rlike(_SIGNED), text.try_cast(EXACT))
        exact = F.coalesce(number, text_exact)
        rejected = is_text & (text != "") & text_exact.isNull()
    money = to_money(exact)
    rejected = rejected | (exact.isNotNull() & money.isNull())
    return F.struct(F.when(~rejected, money).alias("value"), rejected.alias("rejected"), _finer(exact))


def has_sub_cent(amount: Column) -> Column:
    """True when an amount is not a whole number of cents (it is never rounded)."""
    return amount != F.round(amount, 2)

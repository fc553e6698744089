"""String expressions: cell access, white space, customer keys, account labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 4-5 digit account number, a '-' or middle dot with optional spaces, a name.
ACCOUNT_LABEL = r"^(\d{4,5})\s*(?:-|·)\s*(.*)$"


# Every character with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space (no-break space included) at both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def cell(cells: Column, idx: int) -> Column:
    """The stripped text of cell ``idx`` of a row, '' when the row is shorter."""
    return F.coalesce(strip_ws(F.get(cells, idx)), F.lit(""))


def customer_key(name: Column) -> Column:
    """Join key of a customer name.

    Every run of Unicode white space becomes one space, the ends are trimmed
    and the text is case-folded (upper then lower; 'ß' folds to 'ss').
    Punctuation, accents and trailing dashes are kept.
    """
    collapsed = F.trim(F.regexp_replace(name, r"(?U)\s+", " "))
    # Spark maps case one code point at a time, so the sharp s is folded explicitly.
    return F.replace(F.replace(F.lower(F.upper(collapsed)), F.lit("ß"), F.lit("ss")), F.lit("ẞ"), F.lit("ss"))


def account_label_parts(label: Column) -> tuple[Column, Column]:
    """(account_number, account_name) of a label, both null when it is no account."""
    stripped = strip_ws(label)
    matches = stripped.rlike(ACCOUNT_LABEL)
    number = F.when(matches, F.regexp_extract(stripped, ACCOUNT_LABEL, 1))
    name = F.when(matches, F.nullif(strip_ws(F.regexp_extract(stripped, ACCOUNT_LABEL, 2)), F.lit("")))
    return number, name

"""Date expressions: export dates and Balance Sheet as-of labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MDY = r"^\d{1,2}/\d{1,2}/\d{4}\z"
# '<month> <day>, <year>' with a 3-letter or full English month and 2 or 4 digit year.
_AS_OF = r"^([A-Za-z]+) (\d{1,2}), (\d{2}|\d{4})$"


def clean_date(text: Column) -> Column:
    """Month/day/four-digit-year text to a date; null when blank or impossible."""
    s = F.coalesce(text, F.lit(""))
    month_day = F.replace(F.substring_index(s, "/", 2), F.lit("/"), F.lit("-"))
    return F.when(s.rlike(_MDY), F.concat(F.substring(s, -4, 4), F.lit("-"), month_day).try_cast("date"))


def date_rejected(text: Column) -> Column:
    """True when date text is not blank and does not give a real date."""
    s = F.coalesce(text, F.lit(""))
    return (s != "") & clean_date(s).isNull()


def bs_as_of_date(label: Column) -> Column:
    """Date of a Balance Sheet as-of label, null when it does not match.

    Two-digit years 69-99 are 1969-1999 and 00-68 are 2000-2068.
    """
    s = F.regexp_replace(F.coalesce(label, F.lit("")), r"(?U)^\s+|\s+$", "")
    month = F.regexp_extract(s, _AS_OF, 1)
    day = F.regexp_extract(s, _AS_OF, 2)
    year = F.regexp_extract(s, _AS_OF, 3)
    full_year = (
        F.when(F.length(year) == 4, year)
        .when(year.cast("int") >= 69, F.concat(F.lit("19"), year))
        .otherwise(F.concat(F.lit("20"), year))
    )
    text = F.concat_ws(" ", month, F.concat(day, F.lit(",")), full_year)
    parsed = F.coalesce(
        F.when(F.length(month) == 3, F.try_to_date(text, "MMM d, yyyy")),
        F.when(F.length(month) > 3, F.try_to_date(text, "MMMM d, yyyy")),
    )
    return F.when(s.rlike(_AS_OF), parsed)

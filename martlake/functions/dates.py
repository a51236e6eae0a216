"""Strict ISO date handling.

Staged dates are ``yyyy-MM-dd`` strings. Cleaners fail on a malformed date in a
row they keep; parsers of raw files treat it as a reason to quarantine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = "yyyy-MM-dd"
# What a cast reads just as the pattern does, several times faster.
_PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def try_iso_date(col: Column) -> Column:
    """The date, or NULL when ``col`` is NULL or not a valid yyyy-MM-dd date."""
    return F.when(col.rlike(_PLAIN), col.try_cast("date")).otherwise(F.try_to_date(col, ISO))


def strict_iso_date(col: Column, what: str) -> Column:
    """The date; NULL stays NULL; anything unparseable raises an error when evaluated."""
    parsed = try_iso_date(col)
    return (F.when(col.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: "), col)).cast("date")))


def month_start(col: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col, "month")

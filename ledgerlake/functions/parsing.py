"""Parsing of landed text into typed values.

Landed files carry money printed like a float (``2301.4``, ``-0.50``, ``N/A``)
and event times whose hour, minute and second are not zero-padded
(``2024-03-01 3:7:00``). Values that do not parse become NULL; the row is kept
and the caller decides what an unusable value means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is exact: two decimal places, eighteen digits.
MONEY = "decimal(18,2)"

# Event times: four-digit year, two-digit month and day, then hour, minute and
# second of one or two digits each.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{1,2}:\d{1,2}$"

# Calendar dates: 'YYYY-MM-DD'.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: str | Column) -> Column:
    """Text to ``decimal(18,2)``; NULL for anything that is not a number."""
    return _col(c).try_cast(MONEY)


def is_positive_money(c: str | Column) -> Column:
    """True when the text parses as money greater than zero, else false (never NULL)."""
    return F.coalesce(parse_money(c) > F.lit(0), F.lit(False))


def parse_event_time(c: str | Column) -> Column:
    """Text 'YYYY-MM-DD H:M:S' (one- or two-digit time fields) to ``timestamp_ntz``.

    Other text, impossible dates and NULL give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_date(c: str | Column) -> Column:
    """Text 'YYYY-MM-DD' to ``date``; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def account_status(balance: str | Column) -> Column:
    """'OVERDRAWN' for a negative balance; zero and NULL balances are 'ACTIVE'."""
    return F.when(_col(balance) < F.lit(0), F.lit("OVERDRAWN")).otherwise(F.lit("ACTIVE"))

"""Cleaning of free text: names, emails, phone numbers, merchants and types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove outer space characters (U+0020 only; tabs and other blanks stay)."""
    return F.trim(_col(c))


def clean_email(c: str | Column) -> Column:
    """Trim and lower-case an email; no validation, NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def email_domain(clean: str | Column) -> Column:
    """Text between the first and second '@' of a cleaned email.

    '' when nothing follows the '@'; NULL when the email is NULL or has no '@'.
    """
    return F.get(F.split(_col(clean), "@"), 1)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space, skipping NULLs ('' when both are NULL)."""
    return F.concat_ws(" ", _col(first), _col(last))


def phone_key(c: str | Column) -> Column:
    """Last ten digits of a phone number once every non-digit is removed.

    NULL when fewer than ten digits remain, so short numbers never link customers.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def merchant_key(c: str | Column) -> Column:
    """Merchant name with outer spaces removed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def fold_lower(c: str | Column) -> Column:
    """Trim and lower-case a category label, so case variants form one group."""
    return F.lower(F.trim(_col(c)))


def fold_upper(c: str | Column) -> Column:
    """Trim and upper-case a category label, so case variants form one group."""
    return F.upper(F.trim(_col(c)))

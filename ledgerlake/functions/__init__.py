"""Column expressions: parsing of landed text and cleaning of values.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation and behaves the same whether ANSI
mode is on or off (only ``try_`` casts and ``get`` are used where input can
be malformed).
"""

from ledgerlake.functions.parsing import (
    account_status,
    is_positive_money,
    parse_date,
    parse_event_time,
    parse_money,
)
from ledgerlake.functions.text import (
    clean_email,
    email_domain,
    fold_lower,
    fold_upper,
    full_name,
    merchant_key,
    phone_key,
    trim_spaces,
)

__all__ = [
    "account_status",
    "clean_email",
    "email_domain",
    "fold_lower",
    "fold_upper",
    "full_name",
    "is_positive_money",
    "merchant_key",
    "parse_date",
    "parse_event_time",
    "parse_money",
    "phone_key",
    "trim_spaces",
]

"""PII masking functions. Nulls are preserved; empty strings are masked like any other value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    least,
    left,
    length,
    lit,
    right,
    substring_index,
    when,
)

# Placeholders for a whole email address, the rest of its local part, and the start of a phone number.
EMAIL_MASK = "***MASKED***"
LOCAL_PART_MASK = "***"
PHONE_MASK = "XXXXXX"


def redact_email(email: Column) -> Column:
    return when(email.isNotNull(), EMAIL_MASK)


def mask_email(email: Column) -> Column:
    """Keep the first two characters before the last ``@`` and the domain after it; redact values without an ``@``."""
    domain = substring_index(email, "@", -1)
    visible_prefix = left(email, least(length(email) - length(domain) - 1, lit(2)))
    masked = concat(visible_prefix, lit(f"{LOCAL_PART_MASK}@"), domain)
    return when(email.contains("@"), masked).otherwise(redact_email(email))


def mask_phone(phone: Column) -> Column:
    """Mask all but the last four characters."""
    return concat(lit(PHONE_MASK), right(phone, lit(4)))

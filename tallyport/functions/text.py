"""String normalization, format patterns and missing-value detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    length,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
)

# Common placeholders for missing values.
PLACEHOLDERS = ("na", "n/a", "null", "none", "unknown", "-")

_PADDING = r"[ \t\r\n]*+"
_MIN_PHONE_DIGITS = 7


def is_blank(text: Column) -> Column:
    return text.rlike(rf"\A{_PADDING}\z")


def is_placeholder(text: Column) -> Column:
    """Check whether ``text`` is one of ``PLACEHOLDERS``, ignoring surrounding whitespace and ASCII case."""
    return text.rlike(rf"(?i)\A{_PADDING}(?:{'|'.join(PLACEHOLDERS)}){_PADDING}\z")


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules. The collation makes the result independent of the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normal_form(text: Column) -> Column:
    """Trim surrounding spaces, collapse repeated spaces and lowercase the text."""
    return lower_case(regexp_replace(trim(text), " {2,}", " "))


def value_format(text: Column) -> Column:
    """Return a value's format pattern: each word becomes ``a`` and each digit ``9``, so Ab-12 becomes a-99."""
    return translate(
        regexp_replace(text, r"[\p{L}\p{M}]++", "a"), "012345678", "999999999"
    )


def email_identity(email: Column) -> Column:
    """Trim and lowercase an email address for matching. Return null if it has no @."""
    return when(email.contains("@"), lower_case(trim(email)))


def phone_identity(phone: Column) -> Column:
    """Strip non-digits from a phone number for matching. Return null if too few digits remain."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= _MIN_PHONE_DIGITS, digits)

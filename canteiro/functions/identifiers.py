"""Helpers for tax ids and other digit strings. Only ASCII digits are recognised; check digits are not validated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_like,
    regexp_replace,
    substring,
    when,
)

COMPANY_DIGITS = 14
PERSON_DIGITS = 11
COMPANY_ROOT_DIGITS = 8


def strip_non_digits(text: Column | str) -> Column:
    """Remove all non-digit characters from ``text``. The result may be empty."""
    return regexp_replace(text, "[^0-9]+", "")


def digits_or_null(text: Column | str) -> Column:
    """Return the digits of ``text``, or null if it has none."""
    return nullif(strip_non_digits(text), lit(""))


def pad_key(text: Column | str, width: int = COMPANY_DIGITS) -> Column:
    """Left-pad the digits of ``text`` with zeros to ``width``, without truncating. Null becomes all zeros."""
    digits = coalesce(strip_non_digits(text), lit(""))
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def company_key(text: Column | str, width: int = COMPANY_DIGITS) -> Column:
    """Return an id's digits if there are exactly ``width``, otherwise null. Personal ids are not padded into keys."""
    digits = strip_non_digits(text)
    return when(length(digits) == width, digits)


def id_kind(text: Column | str) -> Column:
    """Classify an id as ``company``, ``person``, ``missing`` or ``other`` by its digit count."""
    digit_count = coalesce(length(strip_non_digits(text)), lit(0))
    return (
        when(digit_count == COMPANY_DIGITS, "company")
        .when(digit_count == PERSON_DIGITS, "person")
        .when(digit_count == 0, "missing")
        .otherwise("other")
    )


def company_root_key(key: Column | str) -> Column:
    """Return the company key prefix shared by a head office and its branches."""
    return substring(key, 1, COMPANY_ROOT_DIGITS)


def is_company_key(text: Column | str) -> Column:
    """Check whether ``text`` is a digits-only company key, the format used for corporate partners."""
    return regexp_like(text, lit(rf"\A[0-9]{{{COMPANY_DIGITS}}}\z"))


def is_masked_id(text: Column | str) -> Column:
    """Check whether ``text`` is a masked id, the format used for individuals."""
    return contains(text, lit("*"))

"""Parsing of numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract

_NUMBER_PATTERN = (
    r"(?i)\A\s*([+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?))\s*\z"
)
_AMOUNT_PATTERN = r"\A\d{1,12}(?:\.\d{1,2})?\z"

# Output type for areas in reports. Amounts are computed in a narrower decimal that fits in a machine word.
AREA_TYPE = "decimal(38,2)"


def number_or_null(text: Column | str) -> Column:
    """Parse decimal or scientific notation, or infinity, as a double. NaN and decimal commas return null."""
    return regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")


def number_or_zero(text: Column | str) -> Column:
    """Parse like :func:`number_or_null`, but return 0.0 for missing or invalid values."""
    return coalesce(number_or_null(text), lit(0.0))


def amount(text: Column | str) -> Column:
    """Parse square metres as an exact decimal with up to 12 integer digits and two decimal places.

    Values with signs, units or commas return null.
    """
    return regexp_extract(text, _AMOUNT_PATTERN, 0).try_cast("decimal(18,2)")


def area_sum(amounts: Column | str) -> Column:
    """Aggregate ``amounts`` into an exact sum, or null if there are no values."""
    return F.sum(amounts).cast(AREA_TYPE)

"""Regex patterns that match well-formed CSV text, where the delimiter may differ from row to row.

They are used to test multiple dialects against the same lines. All repetition is possessive, so matching takes
linear time and constant stack depth for fields of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    octet_length,
    position,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    when,
)

# Supported delimiters by name, in tie-breaking order.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}

# Placeholder for the delimiter in the patterns below.
_D = "<delimiter>"
_ANY_DELIMITER = "".join(DELIMITERS.values())


@dataclass(frozen=True)
class Quoting:
    """CSV quoting rules: the ``quote`` character (empty for none) and its escape style (backslash or doubling)."""

    quote: str = '"'
    backslash: bool = False

    @property
    def inside(self) -> str:
        """Pattern for the content between a field's quotes."""
        q = self.quote
        return (
            rf"(?:[^{q}\\]++|\\(?s:.))*+"
            if self.backslash
            else f"(?:[^{q}]++|{q}{q})*+"
        )

    @property
    def enclosed(self) -> str:
        """Pattern for a quoted field."""
        return f"{self.quote}{self.inside}{self.quote}" if self.quote else "(?!)"

    @property
    def whole_field(self) -> str:
        """Pattern for a fully quoted field. Any other quote, such as one in a title or a name, is literal text."""
        return rf"(?<![^\n{_ANY_DELIMITER}]){self.enclosed}(?=[{_ANY_DELIMITER}]|\r?\n)"

    @property
    def unfinished_field(self) -> str:
        """Pattern for a possibly truncated quoted field at the end of the input."""
        return rf"(?<![^\n{_ANY_DELIMITER}]){self.quote}{self.inside}(?:\\|{self.quote}\r?)?(?!(?s:.))"

    @property
    def field(self) -> str:
        """Pattern for any field. A carriage return is data unless a line feed follows."""
        return rf"(?:{self.enclosed}|(?:[^{self.quote}{_D}\r\n]++|\r(?!\n))*+)"


RFC_4180 = Quoting()


def delimiter_name(delimiter: Column) -> Column:
    """Return the delimiter's name: ``comma``, ``semicolon``, ``tab`` or ``pipe``."""
    return coalesce(
        *(when(delimiter == character, name) for name, character in DELIMITERS.items())
    )


def is_well_formed(
    record: Column, delimiter: Column, quoting: Quoting = RFC_4180
) -> Column:
    """Check whether ``record``, given without its line terminator, is properly quoted."""
    pattern = _with_delimiter(
        rf"\A{quoting.field}(?:{_D}{quoting.field})*+\z", delimiter
    )
    # Unlike rlike, regexp_instr caches a compiled non-literal pattern as long as consecutive rows share it.
    return regexp_instr(record, pattern) == 1


def count_fields(record: Column, delimiter: Column, quoting: Quoting) -> Column:
    """Count the fields in a well-formed record."""
    unquoted_text = (
        regexp_replace(record, quoting.enclosed, "") if quoting.quote else record
    )
    return (
        octet_length(unquoted_text)
        - octet_length(replace(unquoted_text, delimiter))
        + 1
    )


def split_records(text: Column, quoting: Quoting) -> Column:
    """Split ``text`` into records without line terminators. Empty lines are skipped."""
    return regexp_extract_all(
        text,
        lit(rf"(?:[^{quoting.quote}\r\n]++|{quoting.whole_field}|(?!\r\n)[^\n])++"),
        0,
    )


def _with_delimiter(pattern: str, delimiter: Column) -> Column:
    """Return ``pattern`` for a supported delimiter, selected from literals to avoid building it for each row."""
    patterns = lit(
        [pattern.replace(_D, f"\\{character}") for character in DELIMITERS.values()]
    )
    return get(patterns, position(delimiter, lit("".join(DELIMITERS.values()))) - 1)

"""Encoding detection and decoding for register files: UTF-16, UTF-8, cp1252 and latin-1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    decode,
    is_valid_utf8,
    length,
    lit,
    regexp_extract,
    substring,
    translate,
    when,
)

from canteiro.arguments import require_at_least

SAMPLE_BYTES = 2**20

# Latin-1 has only control codes at 0x80-0x9F, where cp1252 has punctuation; the two are otherwise identical.
_C1_BYTES = bytes(range(0x80, 0xA0))

# Matches a truncated multi-byte UTF-8 sequence (RFC 3629) at the end of bytes decoded as latin-1.
_INCOMPLETE_UTF8_PATTERN = (
    r"(?:[\xC2-\xDF]|\xE0[\xA0-\xBF]?|[\xE1-\xEC\xEE\xEF][\x80-\xBF]?|\xED[\x80-\x9F]?"
    r"|\xF0(?:[\x90-\xBF][\x80-\xBF]?)?|[\xF1-\xF3][\x80-\xBF]{0,2}|\xF4(?:[\x80-\x8F][\x80-\xBF]?)?)\z"
)


def has_utf16_bom(content: Column) -> Column:
    """Check whether ``content`` starts with a little- or big-endian UTF-16 byte order mark."""
    return F.hex(substring(content, 1, 2)).isin("FFFE", "FEFF")


def is_utf8(content: Column) -> Column:
    """Check whether all of ``content`` is valid UTF-8."""
    return is_valid_utf8(content.cast("string"))


def select_encoding(utf16: Column, utf8: Column, cp1252: Column) -> Column:
    """Return the first encoding whose condition is true, falling back to latin-1, which accepts any bytes."""
    return (
        when(utf16, "utf-16")
        .when(utf8, "utf-8")
        .when(cp1252, "cp1252")
        .otherwise("latin-1")
    )


def guess_encoding(content: Column, sample_bytes: int = SAMPLE_BYTES) -> Column:
    """Guess the encoding from the leading bytes. A character truncated only by the sample limit is not an error."""
    require_at_least(2, sample_bytes=sample_bytes)
    tail = substring(substring(content, 1, sample_bytes), -3, 3)
    incomplete_bytes = length(
        regexp_extract(_as_latin1(tail), _INCOMPLETE_UTF8_PATTERN, 0)
    )
    trim_bytes = when(length(content) > sample_bytes, incomplete_bytes).otherwise(0)
    return select_encoding(
        has_utf16_bom(content),
        is_utf8(substring(content, 1, sample_bytes - trim_bytes)),
        lit(False),
    )


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode cp1252 or latin-1 bytes, treating other encodings as UTF-8. Bytes undefined in cp1252 become U+FFFD."""
    latin1 = _as_latin1(content)
    cp1252 = translate(
        latin1, _C1_BYTES.decode("latin-1"), _C1_BYTES.decode("cp1252", "replace")
    )
    return (
        when(encoding == "latin-1", latin1)
        .when(encoding == "cp1252", cp1252)
        .otherwise(content.cast("string"))
    )


def _as_latin1(content: Column) -> Column:
    return decode(content, "ISO-8859-1")

"""Split CSV byte streams into record-aligned blocks, so that Spark can distribute one file across many tasks.

Record boundary detection and strict validation are implemented here because no CSV reader offers either. Field
parsing is delegated to Arrow's reader.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

from canteiro.functions.csv_text import DELIMITERS, RFC_4180, Quoting
from canteiro.sources.task_io import PIECE_BYTES, Record

# Every block carries its file's header and the position of its first record, so it can be parsed independently.
BLOCK_SCHEMA = (
    "utf16 boolean, utf8 boolean, cp1252 boolean, header binary, delimiter string, width int, "
    "first_record bigint, records bigint, data binary, fault string"
)

# Before buffering more than this for one record, a second reader scans ahead to verify that the record terminates.
LOOK_AHEAD_BYTES = 16 * 2**20

UTF16_CODECS = {codecs.BOM_UTF16_LE: "utf-16-le", codecs.BOM_UTF16_BE: "utf-16-be"}
_LF, _CR, _QUOTE = b'\n\r"'

# Returns the same byte stream, in chunks, on every call.
Reader = Callable[[], Iterable[bytes]]


def find_line_feeds(
    byte_values: np.ndarray, quote: str = '"'
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the line feed offsets, whether an odd number of quotes precedes each, and the total quote count."""
    lf_offsets = np.flatnonzero(byte_values == _LF)
    quote_offsets = (
        np.flatnonzero(byte_values == ord(quote)) if quote else lf_offsets[:0]
    )
    return (
        lf_offsets,
        np.searchsorted(quote_offsets, lf_offsets) % 2 == 1,
        len(quote_offsets),
    )


def to_ascii_compatible(chunks: Iterable[bytes], prefix: bytes) -> Iterable[bytes]:
    """Transcode to UTF-8 if ``prefix`` starts with a UTF-16 BOM. Other encodings can be split without transcoding."""
    codec = UTF16_CODECS.get(prefix[:2])
    return (
        (text.encode() for text in codecs.iterdecode(chunks, codec, "replace"))
        if codec
        else chunks
    )


def has_cp1252_bytes(data: bytes) -> bool:
    """Return whether any byte is in 0x80-0x9F, where cp1252 has punctuation and latin-1 only control codes."""
    return bool((np.frombuffer(data, np.uint8) & 0xE0 == 0x80).any())


def read_file_blocks(
    read: Reader, lenient_quoting: Quoting | None = None
) -> Iterator[Record]:
    """Yield a file's blocks with their encoding flags. Even an empty file yields one block.

    By default the file must have a header and is validated against RFC 4180. If ``lenient_quoting`` is given, the
    file is split using that quoting style, without header extraction or validation.
    """

    def read_without_bom() -> tuple[bool, bytes, Iterator[bytes]]:
        raw_prefix, chunks = _peek(read())
        prefix, chunks = _peek(
            to_ascii_compatible(chain([raw_prefix], chunks), raw_prefix)
        )
        bom = codecs.BOM_UTF8 if prefix.startswith(codecs.BOM_UTF8) else b""
        return raw_prefix[:2] in UTF16_CODECS, bom, chain([prefix[len(bom) :]], chunks)

    is_utf16, bom, chunks = read_without_bom()
    for block in split_into_blocks(
        chunks,
        lambda: read_without_bom()[2],
        lenient_quoting,
        has_header=lenient_quoting is None,
    ):
        block = {
            **block,
            "utf16": is_utf16,
            "header": block["header"] and bom + block["header"],
        }
        yield _with_encoding_flags(block) if lenient_quoting else validate_block(block)


def split_into_blocks(
    chunks: Iterable[bytes],
    reread: Reader,
    lenient_quoting: Quoting | None = None,
    has_header: bool = False,
    position: int = 1,
) -> Iterator[Record]:
    """Split a byte stream that starts at a record boundary into blocks, numbering records from ``position``.

    Records may be of any length. After an unterminated quote, the remaining input is split at every newline and
    flagged as malformed. The last block holds all remaining bytes, and always ends with a newline.
    """
    header = None
    fault = None
    buffer = bytearray()
    consumed = 0
    split_threshold = PIECE_BYTES
    lookahead_threshold = LOOK_AHEAD_BYTES
    for chunk in chain(chunks, [None]):
        at_eof = chunk is None
        buffer += b"\r\n" if at_eof else chunk
        if len(buffer) < split_threshold and not at_eof:
            continue
        data = bytes(buffer)
        starts, ends, block_end = _find_record_offsets(
            data, Quoting("") if fault else lenient_quoting
        )
        block_start = 0
        block_end = len(data) if at_eof else block_end
        if has_header and header is None and len(starts):
            header = data[starts[0] : ends[0]]
            block_start = ends[0]
            starts = starts[1:]
        if at_eof or len(starts):
            block = {
                "first_record": position,
                "records": len(starts),
                "data": data[block_start:block_end],
            }
            yield {**block, "header": header, "fault": fault}
        position = position + len(starts)
        consumed = consumed + block_end
        del buffer[:block_end]
        if len(buffer) > lookahead_threshold and not fault:
            length = _record_length(reread(), consumed, lenient_quoting or RFC_4180)
            fault, lookahead_threshold = (
                (None, 2 * length) if length else ("broken_quoting", 0)
            )
        # Doubling the threshold keeps the running time linear when one record spans many chunks.
        split_threshold = max(PIECE_BYTES, 2 * len(buffer))


def validate_block(block: Record) -> Record:
    """Return the block with its header's ``delimiter`` and ``width``, its encoding flags, and its ``fault``, if any.

    Quotes, delimiters and newlines are ASCII, so the structure can be validated before the encoding is known.
    """
    block, header, data = _with_encoding_flags(block), block["header"], block["data"]
    if header is None:
        return {**block, "fault": "broken_quoting" if _QUOTE in data else "no_header"}
    delimiter = max(
        DELIMITERS.values(), key=header.partition(b"\n")[0].decode("latin-1").count
    )
    width = b"".join(header.split(b'"')[::2]).count(ord(delimiter)) + 1
    return {
        **block,
        "delimiter": delimiter,
        "width": width,
        "fault": block["fault"] or _find_format_error(data, delimiter, width),
    }


def parse_block(data: bytes, encoding: str, delimiter: str, width: int) -> pa.ListArray:
    """Parse a valid block into a list of fields per record. Empty fields, quoted or not, become null."""
    if encoding in ("latin-1", "cp1252"):
        data = data.decode(encoding, "replace").encode()
    # Arrow treats a bare carriage return as a newline, so substitute a placeholder byte that never occurs in UTF-8.
    # Prepending an empty line keeps Arrow from dropping a leading U+FEFF.
    data, bare_cr_count = re.subn(rb"\r(?!\n)", b"\xff", data)
    names = list(map(str, range(width)))
    table = csv.read_csv(
        pa.BufferReader(b"\n" + data),
        csv.ReadOptions(
            column_names=names, block_size=len(data) + 2, use_threads=False
        ),
        csv.ParseOptions(delimiter=delimiter, newlines_in_values=True),
        csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.binary()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    column_major = pa.concat_arrays(
        [chunk for column in table.columns for chunk in column.chunks]
    )
    cells = column_major.take(
        np.arange(len(column_major), dtype=np.int32)
        .reshape(width, len(table))
        .T.ravel()
    )
    if bare_cr_count:
        cells = pc.replace_substring(cells, b"\xff", b"\r")
    return pa.ListArray.from_arrays(
        np.arange(0, len(cells) + 1, width, dtype=np.int32), cells.view(pa.string())
    )


def _with_encoding_flags(block: Record) -> Record:
    content = (block["header"] or b"") + block["data"]
    try:
        is_utf8 = content.isascii() or bool(content.decode())
    except UnicodeDecodeError:
        is_utf8 = False
    return {**block, "utf8": is_utf8, "cp1252": has_cp1252_bytes(content)}


def _find_format_error(data: bytes, delimiter: str, width: int) -> str | None:
    """Return the fault code for invalid quoting or a wrong field count, or ``None`` if ``data`` is valid.

    Quotes must be balanced, open at the start of a field and close at its end, unless escaped by doubling.
    """
    byte_values = np.frombuffer(data + b"\n", np.uint8)
    quote_offsets = np.flatnonzero(byte_values == _QUOTE)
    is_boundary = np.zeros(256, bool)
    is_boundary[[_QUOTE, _LF, ord(delimiter)]] = True
    after_close = quote_offsets[1::2] + 1
    valid_close = is_boundary[byte_values[after_close]] | (
        byte_values[after_close] == _CR
    ) & (byte_values[after_close + 1] == _LF)
    if len(quote_offsets) % 2 or not (
        is_boundary[byte_values[quote_offsets[::2] - 1]].all() and valid_close.all()
    ):
        return "broken_quoting"
    delimiter_offsets = np.flatnonzero(byte_values == ord(delimiter))
    delimiter_offsets = delimiter_offsets[
        np.searchsorted(quote_offsets, delimiter_offsets) & 1 == 0
    ]
    cumulative_counts = np.searchsorted(
        delimiter_offsets, _find_record_offsets(data, None)[1]
    )
    return (
        "field_count"
        if (np.diff(cumulative_counts, prepend=0) != width - 1).any()
        else None
    )


def _find_record_offsets(
    data: bytes, lenient_quoting: Quoting | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the start and end offsets of complete, non-empty records, and the offset after the last complete line."""
    if lenient_quoting and lenient_quoting.quote:
        data = re.sub(
            f"{lenient_quoting.whole_field}|{lenient_quoting.unfinished_field}".encode(),
            lambda m: b"_" * len(m[0]),
            data,
        )
    byte_values = np.frombuffer(data, np.uint8)
    lf_offsets, in_quotes, _ = find_line_feeds(
        byte_values, "" if lenient_quoting else '"'
    )
    lf_offsets = lf_offsets[~in_quotes]
    bounds = np.concatenate(([0], lf_offsets + 1))
    starts = bounds[:-1]
    ends = lf_offsets - (byte_values[lf_offsets - 1] == _CR)
    return starts[ends > starts], ends[ends > starts], int(bounds[-1])


def _record_length(chunks: Iterable[bytes], start: int, quoting: Quoting) -> int | None:
    """Return the length of the record at offset ``start`` without buffering it, or ``None`` if it is unterminated."""
    offset, in_quotes, pending_escape = 0, False, b""
    for chunk in chain(chunks, [b"\n"]):
        data = pending_escape + chunk[max(start - offset, 0) :]
        offset = offset + len(chunk)
        if quoting.backslash:
            data = re.sub(rb"\\[\\%s]" % quoting.quote.encode(), b"__", data)
            pending_escape = b"\\" if data.endswith(b"\\") else b""
        lf_offsets, odd_parity, quote_count = find_line_feeds(
            np.frombuffer(data, np.uint8), quoting.quote
        )
        if len(ends := lf_offsets[odd_parity == in_quotes]):
            return offset - len(data) + int(ends[0]) + 1 - start
        in_quotes ^= quote_count % 2 == 1
    return None


def _peek(chunks: Iterable[bytes]) -> tuple[bytes, Iterator[bytes]]:
    """Return enough leading bytes to detect a byte order mark, and the remaining chunks."""
    chunks, prefix = iter(chunks), b""
    while (
        len(prefix) < len(codecs.BOM_UTF8) and (chunk := next(chunks, None)) is not None
    ):
        prefix += chunk
    return prefix, chunks

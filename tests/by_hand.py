"""Naive single-machine reference implementations of the file jobs, used to verify the Spark versions."""

from __future__ import annotations

import io
import unicodedata
import zipfile
from itertools import groupby
from typing import NamedTuple

DELIMITERS = {",": "comma", ";": "semicolon", "\t": "tab", "|": "pipe"}


class Table(NamedTuple):
    delimiter: str
    header: list
    records: list[list]

    def cells(self):
        for record_no, record in enumerate(self.records, 1):
            for column_no, (name, cell) in enumerate(zip(self.header, record), 1):
                yield record_no, column_no, name, cell

    def column(self, name):
        return [
            record[self.header.index(name)] if name in self.header else None
            for record in self.records
        ]

    def null_cells(self):
        return sum(record.count(None) for record in self.records)


class Member(NamedTuple):
    number: int
    name: str
    table: str | None
    size: int
    encrypted: bool
    content: bytes | None


def decode(content: bytes) -> tuple[str, str]:
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "utf-16", content.decode("utf-16", "replace")
    if content.decode("utf-8", "ignore").encode() == content:
        return "utf-8", content.decode().removeprefix("\ufeff")
    return (
        "cp1252" if any(0x80 <= byte <= 0x9F for byte in content) else "latin-1"
    ), content.decode("cp1252", "replace")


def parse(content: bytes) -> Table | None:
    """Parse a CSV file one character at a time. Return ``None`` if it is malformed."""
    text = decode(content)[1] + "\r\n"
    first_line = next((line for line in text.split("\n") if line not in ("", "\r")), "")
    delimiter = max(DELIMITERS, key=first_line.count)
    records, record, field, state = [], [], [], "start"
    for pos, char in enumerate(text):
        if state == "quoted":
            state = "closed" if char == '"' else state
            field += char.replace('"', "")
        elif char == '"':
            if state == "plain":
                return None
            field += '"' if state == "closed" else ""
            state = "quoted"
        elif text.startswith("\r\n", pos) or (
            char == "\n" and state == "start" and not record
        ):
            continue
        elif char in (delimiter, "\n"):
            record, field, state = [*record, "".join(field) or None], [], "start"
            if char == "\n":
                records.append(record)
                record = []
        elif state == "closed":
            return None
        else:
            field += char
            state = "plain"
    if state == "quoted" or len({len(record) for record in records}) != 1:
        return None
    return Table(delimiter, records[0], records[1:])


def to_table_name(member_name: str) -> str | None:
    stem = member_name.replace("\\", "/").split("/")[-1][:-4] or "csv"
    ascii_chars = filter(str.isascii, unicodedata.normalize("NFKD", stem))
    runs = groupby(ascii_chars, lambda char: char.isalnum() or char == "_")
    name = (
        "".join("".join(run) if allowed else "_" for allowed, run in runs)
        .strip("_")
        .lower()
    )
    return f"obras_{name}" if name[:1].isdigit() else name or None


def read_csv_members(content: bytes | None) -> list[Member] | None:
    """Return an archive's CSV members, or ``None`` if it has no readable central directory."""
    if content is None or not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = []
    for number, entry in enumerate(archive.infolist(), 1):
        if entry.filename.upper().endswith(".CSV"):
            try:
                data = archive.read(entry)
            except (zipfile.BadZipFile, RuntimeError):
                data = None
            valid_data = (
                data if data is not None and len(data) == entry.file_size else None
            )
            members.append(
                Member(
                    number,
                    entry.filename,
                    to_table_name(entry.filename),
                    entry.file_size,
                    entry.flag_bits % 2 == 1,
                    valid_data,
                )
            )
    return members


def find_rule_violations(
    archive: dict, max_bytes=float("inf"), max_uncompressed_bytes=float("inf")
) -> list[str]:
    content = archive["content"]
    declared_size = archive["announced_bytes"] or 0
    if content is None:
        return ["unavailable"]
    if max(declared_size, len(content)) > max_bytes:
        return ["too_large"]
    if declared_size not in (0, len(content)):
        return ["wrong_length"]
    members = read_csv_members(content)
    if members is None:
        return ["not_zip"]
    table_names = [member.table for member in members if member.table]
    rules = {
        "no_csv": not members,
        "encrypted": any(member.encrypted for member in members),
        "empty_name": len(table_names) < len(members),
        "name_collision": len(set(table_names)) < len(table_names),
        "unpacks_too_large": sum(member.size for member in members)
        > max_uncompressed_bytes,
    }
    return [rule for rule, violated in rules.items() if violated]


def read_archive_tables(archive: dict) -> dict[str, Table]:
    """Return an archive's tables by name, or an empty dict if the archive or any CSV member is invalid."""
    if find_rule_violations(archive):
        return {}
    tables = {
        m.table: None if m.content is None else parse(m.content)
        for m in read_csv_members(archive["content"])
    }
    return {} if None in tables.values() else tables


def sort_by_landing_time(rows: list[dict], key: str = "archive_id") -> list[dict]:
    return sorted(rows, key=lambda row: (row["landed_at"], row[key]))


def expected_published_tables(archives: list[dict]) -> dict[tuple, tuple[int, Table]]:
    """Load archives in landing order and return the latest (archive ID, table) for each feed and table name."""
    return {
        (archive["feed_id"], name): (archive["archive_id"], table)
        for archive in sort_by_landing_time(archives)
        for name, table in read_archive_tables(archive).items()
    }

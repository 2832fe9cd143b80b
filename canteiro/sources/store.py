"""Versioned Parquet tables with atomic multi-table commits.

Each publish stages its data in new folders, then commits by renaming a small manifest into place. Readers see none
of the changes until that rename, and previously published data is never modified::

    <root>/data/v7-<random>/rows/part-*.parquet
    <root>/versions/0000000007.json

The store assumes a single writer at a time. A publish fails if its version already exists.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from canteiro.functions.names import named
from canteiro.operators.merge import Delta, replay_deltas
from canteiro.sources.filesystem import FileSystem, UniqueFolder, escape_glob

# Incremental jobs compact a table once it has more parts than this.
MAX_PARTS = 32


class ConcurrentPublish(RuntimeError):
    """Raised when another writer has published since the snapshot that the changes were computed from."""


class MissingTable(LookupError):
    """Raised when the requested table has never been published."""


@dataclass(frozen=True)
class ExistingParquet:
    """Existing Parquet files to register as a table in place."""

    path: str
    schema: StructType


@dataclass(frozen=True, eq=False)
class RollingAppend:
    """A partitioned append that retains only the existing parts written by the versions in ``keep``."""

    rows: DataFrame
    partition_by: Sequence[str]
    keep: Collection[int]


# Supported table changes: overwrite, apply a delta, append and expire parts, register files, or create an empty table.
Change = DataFrame | Delta | RollingAppend | ExistingParquet | StructType


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of all tables at one version, unaffected by later publishes."""

    spark: SparkSession
    version: int = 0
    tables: Mapping[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def schema(self, name: str) -> StructType:
        if name not in self:
            raise MissingTable(f"the store has no table {name!r}")
        return StructType.fromJson(self.tables[name]["schema"])

    def published_in(self, name: str) -> int:
        """Return the version that last modified a table."""
        return self.tables[name]["version"]

    def part_versions(self, name: str) -> list[int]:
        """Return the version that wrote each of a table's parts."""
        return [part["version"] for part in self.tables[name]["parts"]]

    def read(self, name: str, skip_unreadable: bool = False) -> DataFrame:
        """Read a table. If ``skip_unreadable`` is set, ignore missing and corrupt files instead of raising an error."""
        schema = self.schema(name)
        table = self.tables[name]
        options = (
            {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}
            if skip_unreadable
            else {}
        )

        def read_parquet(path: str, columns: Sequence[str]) -> DataFrame:
            reader = self.spark.read.schema(
                StructType([schema[column] for column in columns])
            ).options(**options)
            return reader.parquet(escape_glob(path)).select(*map(named, columns))

        deltas = []
        for part in table["parts"]:
            if not skip_unreadable or FileSystem(self.spark, part["rows"]).exists(
                part["rows"]
            ):
                rows = read_parquet(part["rows"], schema.names)
                key = table["key"]
                deltas.append(
                    Delta(rows, key, read_parquet(part["drops"], key))
                    if "drops" in part
                    else Delta(rows)
                )
        if not deltas:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return replay_deltas(deltas)


class Store:
    """A set of named tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.location
        self._written: list[UniqueFolder] = []

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        latest = self._files.last_match(f"{escape_glob(self.root)}/versions/*.json")
        return (
            Snapshot(self.spark, **json.loads(self._files.read_text(latest)))
            if latest
            else Snapshot(self.spark)
        )

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def publish(
        self, changes: Mapping[str, Change], after: Snapshot | None = None
    ) -> Snapshot:
        """Write ``changes`` in order and commit them atomically. Other tables are unchanged.

        ``after`` is the base snapshot that the changes were computed from. On failure, the staged data
        is deleted and the error is raised.
        """
        after = after or self.snapshot()
        version = after.version + 1
        folders = {
            name: UniqueFolder(self.spark, f"{self.root}/data", f"v{version}")
            for name in changes
        }
        manifest_folder = UniqueFolder(self.spark, f"{self.root}/versions", "draft")
        manifest_path = f"{manifest_folder.location}/manifest"

        def discard_staged() -> None:
            for folder in (*folders.values(), manifest_folder):
                folder.discard()

        tables = dict(after.tables)
        try:
            for name, change in changes.items():
                tables[name] = {
                    **self.stage_table(after, name, change, folders[name].location),
                    "version": version,
                }
            self._files.write_text(
                manifest_path, json.dumps({"version": version, "tables": tables})
            )
        except BaseException:
            discard_staged()
            raise
        # Roll back only on a version conflict. Other errors may occur after the rename succeeded, so keep the data.
        try:
            self._files.rename(
                manifest_path, f"{self.root}/versions/{version:010d}.json"
            )
        except FileExistsError as error:
            discard_staged()
            raise ConcurrentPublish(
                f"version {version} of {self.root} already exists"
            ) from error
        manifest_folder.discard()
        self._written += folders.values()
        return Snapshot(self.spark, version, tables)

    def replace_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        return self.publish({name: rows}).read(name)

    def ensure_tables(self, schemas: Mapping[str, StructType]) -> Snapshot:
        """Create any missing tables as empty tables with the given schemas. Existing tables are unchanged."""
        snapshot = self.snapshot()
        missing = {
            name: schema for name, schema in schemas.items() if name not in snapshot
        }
        return self.publish(missing, snapshot) if missing else snapshot

    def compact(
        self, *names: str, max_parts: int = 1, after: Snapshot | None = None
    ) -> Snapshot:
        """Rewrite the named tables that have more than ``max_parts`` parts, so that reads need only a single scan."""
        snapshot = after or self.snapshot()
        to_compact = {
            name: snapshot.read(name)
            for name in names
            if len(snapshot.part_versions(name)) > max_parts
        }
        return self.publish(to_compact, snapshot) if to_compact else snapshot

    def merge(
        self, deltas: Mapping[str, Delta], after: Snapshot | None = None
    ) -> Snapshot:
        """Call :meth:`publish`, then compact the changed tables that exceed ``MAX_PARTS``. For incremental jobs."""
        return self.compact(
            *deltas, max_parts=MAX_PARTS, after=self.publish(deltas, after)
        )

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the latest version, for a retention job to delete."""
        used = self._used_folders()
        return [
            folder
            for folder in self._files.matches(f"{escape_glob(self.root)}/data/*")
            if folder not in used
        ]

    def discard_unused(self) -> None:
        """Delete unreferenced folders written by this instance. Older snapshots must not be read afterwards."""
        used = self._used_folders()
        for folder in self._written:
            if folder.location not in used:
                folder.discard()
        self._written = [folder for folder in self._written if folder.location in used]

    def stage_table(
        self, after: Snapshot, name: str, change: Change, path: str
    ) -> dict[str, Any]:
        """Write one table's change without committing it, and return the table's new manifest entry."""
        part = {"version": after.version + 1, "rows": f"{path}/rows"}
        if isinstance(change, StructType):
            return {"schema": change.jsonValue(), "key": [], "parts": []}
        if isinstance(change, ExistingParquet):
            external_part = {
                **part,
                "rows": FileSystem(self.spark, change.path).location,
            }
            return {
                "schema": change.schema.jsonValue(),
                "key": [],
                "parts": [external_part],
            }
        if isinstance(change, RollingAppend):
            change.rows.write.partitionBy(*change.partition_by).parquet(part["rows"])
            retained = (
                [p for p in after.tables[name]["parts"] if p["version"] in change.keep]
                if name in after
                else []
            )
            return {
                "schema": change.rows.schema.jsonValue(),
                "key": [],
                "parts": [*retained, part],
            }
        if not isinstance(change, Delta) or name not in after:
            rows = change.rows if isinstance(change, Delta) else change
            rows.write.parquet(part["rows"])
            return {"schema": rows.schema.jsonValue(), "key": [], "parts": [part]}

        table = after.tables[name]
        merge_key = _resolve_merge_key(after, name, change)
        change.rows.write.parquet(part["rows"])
        if change.key:
            part["drops"] = part["rows"] if change.drops is None else f"{path}/drops"
        if change.drops is not None:
            change.dropped_keys().write.parquet(part["drops"])
        return {**table, "key": merge_key, "parts": [*table["parts"], part]}

    def _used_folders(self) -> set[str]:
        return {
            part["rows"].rpartition("/")[0]
            for table in self.snapshot().tables.values()
            for part in table["parts"]
        }


def _resolve_merge_key(snapshot: Snapshot, name: str, delta: Delta) -> list[str]:
    """Return a table's merge key. Raises ``ValueError`` if ``delta`` does not match the table's schema or key."""
    mismatched_columns = set(delta.rows.dtypes) - {
        (f.name, f.dataType.simpleString()) for f in snapshot.schema(name)
    }
    if mismatched_columns:
        raise ValueError(f"table {name!r} has no columns {sorted(mismatched_columns)}")
    merge_key = snapshot.tables[name]["key"] or list(delta.key)
    if delta.key and list(delta.key) != merge_key:
        raise ValueError(
            f"table {name!r} is merged by {merge_key}, not by {list(delta.key)}"
        )
    return merge_key

"""Shuffle billions of small records by batching them into a few NumPy arrays per row instead of one row per record.

A message is a row with a destination ``shard``, a source shard (``sender``), and binary columns of serialized arrays.
All messages for a shard are processed by one task, which concatenates arrays of the same name. MLlib's ALS shuffles
its factors in much the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from canteiro.llm.batches import from_binary, to_binary


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Partition 64-bit hashes into equal-width ranges, so that sorted hashes are also sorted by shard."""
    scaled = hashes >> np.uint64(32)
    scaled *= np.uint64(n_shards)
    scaled >>= np.uint64(32)
    return scaled.astype(np.min_scalar_type(n_shards))


class ShardMessageCodec:
    """Encodes and decodes shard messages. ``types`` maps array fields to dtypes; other fields are scalar integers."""

    def __init__(self, types: Mapping[str, str]):
        self.types = types

    def layout(self, *fields: str) -> str:
        """Return the Spark DDL schema for messages with the given fields."""
        names = ("shard", "sender", *fields)
        return ", ".join(
            f"{name} {'binary' if name in self.types else 'long'}" for name in names
        )

    def scatter(
        self, shard_ids: np.ndarray, sender: int = 0, /, **arrays: np.ndarray
    ) -> pa.RecordBatch:
        """Partition records by ``shard_ids`` into one message per shard, preserving their order within each shard."""
        order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        ordered = {name: values[order] for name, values in arrays.items()}
        return self.wrap(
            shard_ids[starts],
            np.full(len(starts), sender),
            np.append(starts, len(order)),
            ordered,
        )

    def wrap(
        self,
        shard_ids: np.ndarray,
        senders: np.ndarray,
        offsets: np.ndarray | None,
        fields: Mapping[str, np.ndarray],
    ) -> pa.RecordBatch:
        """Serialize ``fields`` into messages split at ``offsets``, or into one message if ``offsets`` is ``None``."""
        columns = {"shard": shard_ids, "sender": senders}
        for name, values in fields.items():
            if name in self.types:
                bounds = [0, len(values)] if offsets is None else offsets
                columns[name] = to_binary(
                    values.astype(self.types[name], copy=False), bounds
                )
            else:
                columns[name] = [int(values)]
        return pa.RecordBatch.from_pydict(columns)

    def meet(
        self,
        dfs: Sequence[DataFrame],
        func: Callable[[Shard], pa.RecordBatch],
        *fields: str,
    ) -> DataFrame:
        """Union the messages in ``dfs``, shuffle them by shard, and apply ``func`` to each shard to get new ones."""
        messages = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        return messages.groupBy("shard").applyInArrow(
            lambda table: pa.table(func(Shard(self, table))), self.layout(*fields)
        )

    def each(
        self, df: DataFrame, func: Callable[[Shard], pa.RecordBatch], *fields: str
    ) -> DataFrame:
        """Like :meth:`meet`, but without a shuffle. Each row of ``df`` must already hold a complete shard."""

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                func(Shard(self, pa.table(batch.slice(i, 1))))
                for batch in batches
                for i in range(len(batch))
            )

        return df.mapInArrow(map_shards, self.layout(*fields))


class Shard:
    """The messages for one shard. ``shard[name]`` returns that field's arrays, concatenated in sender order."""

    def __init__(self, codec: ShardMessageCodec, table: pa.Table):
        self._parcels = codec
        self._table = table
        self._opened = {}
        self._order = np.argsort(table["sender"].to_numpy(), kind="stable")
        self.number = table["shard"][0].as_py()

    def __getitem__(self, name: str) -> np.ndarray:
        return self._open(name)[0]

    def keep(self, **fields: np.ndarray) -> pa.RecordBatch:
        """Build a single message addressed to this shard."""
        shard_ids = np.array([self.number])
        return self._parcels.wrap(shard_ids, shard_ids, None, fields)

    def reply(self, request_field: str, /, **responses: np.ndarray) -> pa.RecordBatch:
        """Route ``responses``, one per record in ``request_field``, back to the requesting shards."""
        offsets = self._open(request_field)[1]
        requesters = self._table["sender"].to_numpy()[self._order][np.diff(offsets) > 0]
        return self._parcels.wrap(
            requesters,
            np.full(len(requesters), self.number),
            np.unique(offsets),
            responses,
        )

    def _open(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        if name not in self._opened:
            self._opened[name] = from_binary(
                self._table[name].take(self._order), self._parcels.types[name]
            )
        return self._opened[name]

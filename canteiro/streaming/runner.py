"""Start streaming queries that commit to a store, and replay stored tables through them."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from canteiro.arguments import require_at_least
from canteiro.operators.sizing import TASK_BYTES
from canteiro.scratch import new_scratch_path, scratch_scope
from canteiro.session import derive_session, with_settings
from canteiro.sources.filesystem import FileSystem

# Arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}`` for a long-running query.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

# State grows with the data, so store it on disk rather than on the heap, and checkpoint changelogs, not full snapshots.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def streaming_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Derive a session for reading streams, so that streaming settings do not affect ``spark``.

    State is stored in RocksDB, unless ``spark`` configures another provider, across ``state_partitions`` partitions
    (one per core by default). An existing checkpoint retains its original partition count.
    """
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if state_partitions is None
        else state_partitions
    )
    require_at_least(1, state_partitions=num_partitions)
    state_settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _STATE_SETTINGS.items()
    }
    return derive_session(
        spark, {**state_settings, "spark.sql.shuffle.partitions": str(num_partitions)}
    )


def start_foreach_batch(
    stream: DataFrame,
    commit_batch: Callable[[DataFrame], Any],
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``commit_batch``, which must be idempotent."""
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            commit_batch(batch)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", str(checkpoint)
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def replay_table(
    table: DataFrame,
    start: Callable[[DataFrame, str], StreamingQuery],
    sittings: int = 2,
    batches_per_sitting: int = 2,
    state_partitions: int | None = None,
) -> None:
    """Backfill a streaming job from a stored table, in no particular order.

    The rows are split across ``sittings`` runs. For each run, its files are moved into the source directory and
    ``start(stream, checkpoint)`` resumes the job from its checkpoint; it processes the available data and stops.
    """
    require_at_least(1, sittings=sittings, batches_per_sitting=batches_per_sitting)
    spark = streaming_session(table.sparkSession, state_partitions)
    with scratch_scope(spark):
        replay_dir = new_scratch_path(spark, "replay")
        filesystem = FileSystem(spark, replay_dir)
        _write_round_robin(
            table, f"{replay_dir}/pending", sittings, sittings * batches_per_sitting
        )
        filesystem.make_folder(f"{replay_dir}/inbox")
        for run_index in range(sittings):
            pending_dir, landing_dir = (
                f"{replay_dir}/pending/sitting={run_index}",
                f"{replay_dir}/inbox/{run_index}",
            )
            if filesystem.exists(pending_dir):
                filesystem.rename(pending_dir, landing_dir)
            else:
                table.limit(0).write.parquet(f"{landing_dir}/empty")
            files_per_batch = math.ceil(
                filesystem.count_matches(f"{landing_dir}/*/*.parquet")
                / batches_per_sitting
            )
            reader = spark.readStream.options(
                recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
            )
            start(
                reader.schema(table.schema).parquet(f"{replay_dir}/inbox"),
                f"{replay_dir}/progress",
            ).awaitTermination()


def _write_round_robin(
    table: DataFrame, output_dir: str, sittings: int, num_partitions: int
) -> None:
    """Write rows to output partitions round-robin, in one scan and without a shuffle or a sort."""
    assigned = table.withColumn("part", monotonically_increasing_id() % num_partitions)
    assigned = assigned.withColumn("sitting", col("part") % sittings)
    # A task falls back to sorting its remaining rows as soon as it has this many files open.
    unsorted = with_settings(
        assigned, {"spark.sql.maxConcurrentOutputFileWriters": str(num_partitions + 1)}
    )
    unsorted.write.option("parquet.block.size", TASK_BYTES).partitionBy(
        "sitting", "part"
    ).parquet(output_dir)

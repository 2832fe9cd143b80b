"""DataFrame size estimation and task sizing, without running a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteiro.session import derive_session

# Repetitive text expands to about 20 times its on-disk size during a sort.
TASK_BYTES = 16 * 2**20
_TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_task_session(spark: SparkSession, *stored: DataFrame) -> SparkSession:
    """Derive a session that keeps scan partitions, and shuffle partitions of ``stored``, within ``TASK_BYTES``.

    Larger tables then produce more tasks instead of larger sorts.
    """
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_conf = {
        key: str(min(to_bytes(spark.conf.get(key)), TASK_BYTES))
        for key in _TASK_SIZE_CONFIG_KEYS
    }
    num_partitions = max(
        shuffle_partitions(spark), 2 * sum(map(estimated_bytes, stored)) // TASK_BYTES
    )
    return derive_session(
        spark, {**size_conf, "spark.sql.shuffle.partitions": str(num_partitions)}
    )

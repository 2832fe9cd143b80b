"""Order-dependent columns for groups of any size.

A window function sends a whole group to one task. These operators instead range-partition the rows evenly, compute
within each partition, and combine the results through a summary with one row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from canteiro.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive global row number that starts at 1 and follows ``order_by``."""
    return running_total(df, order_by, lit(1), output_col)


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of the non-null integer ``amount``, including the current row."""
    partitioned = _assign_range_partitions(df, order_by)
    totals = dict(partitioned.groupBy("_slice").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    offset = get(from_json(lit(str(list(offsets))), "array<bigint>"), col("_slice"))
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_col, offset + F.sum(amount).over(running_window)
    ).drop("_slice")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each of ``exprs`` with its last non-null value among preceding rows of the same key.

    ``order_by`` must be unique within a key.
    """

    def lag_non_null(
        expr: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(expr, ignorenulls=True).over(window)

    partitioned = _assign_range_partitions(df, [*keys, *order_by]).withColumn(
        "_key", struct(*keys)
    )
    group = ["_key", "_slice"]
    last_values = partitioned.groupBy(*group).agg(
        *(
            max_by(expr, when(expr.isNotNull(), struct(*order_by))).alias(name)
            for name, expr in exprs.items()
        )
    )
    carryover = last_values.select(
        *group,
        struct(
            *(
                lag_non_null(col(name), ["_key"], ["_slice"]).alias(name)
                for name in exprs
            )
        ).alias("_in"),
    )
    previous_cols = {
        name: coalesce(lag_non_null(expr, group, order_by), col("_in")[name])
        for name, expr in exprs.items()
    }
    return (
        partitioned.join(carryover, group)
        .withColumns(previous_cols)
        .drop(*group, "_in")
    )


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``_slice``, the range partition ID. Bounds are sampled, so the result is materialized to keep IDs stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id()),
        "slices",
    )

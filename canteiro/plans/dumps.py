"""Row-level changes and schema drift between a feed's consecutive full dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_position,
    array_union,
    col,
    explode,
    get,
    inline,
    lit,
    max_by,
    nullif,
    struct,
    transform,
    when,
)

from canteiro.operators.ordering import with_previous
from canteiro.plans.ingest import LANDING_ORDER, TABLE_KEY, stage_archives
from canteiro.schemas import WORK_ID_HEADER, WORKS_TABLE
from canteiro.sources.csv_files import CsvLoad, column_index
from canteiro.sources.tables import read_table


def diff_rows(
    load: CsvLoad, table: str = WORKS_TABLE, key: str = WORK_ID_HEADER
) -> DataFrame:
    """Return the keys added, removed or changed between consecutive dumps of ``table`` in each feed.

    The last record for each key is compared on the columns common to both dumps. All comparisons are computed in a
    single aggregation.
    """
    dumps = load.files.filter(
        (col("table_name") == table) & array_contains("header", key)
    )
    dump = struct(*load.keys, "encoding", "delimiter", "header")
    pairs = with_previous(dumps, TABLE_KEY, LANDING_ORDER, {"older": dump}).filter(
        col("older").isNotNull()
    )
    paired_files = pairs.select(
        col("archive_id").alias("newer_id"),
        col("older.archive_id").alias("previous_archive_id"),
        array_compact(array_intersect("header", "older.header")).alias("common"),
        inline(array(dump, "older")),
    )
    common_indices = transform(
        "common", lambda name: array_position("header", name).cast("int") - 1
    )
    records = load.records(
        paired_files.withColumns(
            {"key_at": column_index(key), "places": common_indices}
        )
    ).select(
        "newer_id",
        "previous_archive_id",
        "archive_id",
        "record_no",
        get("cells", col("key_at")).alias("work_id"),
        transform("places", lambda index: get("cells", index)).alias("compared"),
    )

    def get_last_record(archive_id_col: str) -> Column:
        return max_by(
            "compared", when(col("archive_id") == col(archive_id_col), col("record_no"))
        )

    old = get_last_record("previous_archive_id")
    new = get_last_record("newer_id")
    change_type = (
        when(col("work_id").isNull(), None)
        .when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    changes = records.groupBy("newer_id", "work_id", "previous_archive_id").agg(
        change_type.alias("change")
    )
    return changes.filter(col("change").isNotNull()).withColumnRenamed(
        "newer_id", "archive_id"
    )


def diff_columns(load: CsvLoad) -> DataFrame:
    """Return the columns added, removed or moved between consecutive dumps of each table in a feed."""
    lag_exprs = {"previous_archive_id": col("archive_id"), "old_header": col("header")}
    pairs = with_previous(load.files, TABLE_KEY, LANDING_ORDER, lag_exprs)
    columns = pairs.withColumn(
        "column_name", explode(array_compact(array_union("header", "old_header")))
    )

    def get_position(header_col: str) -> Column:
        return nullif(array_position(header_col, col("column_name")), lit(0)).cast(
            "int"
        )

    old = get_position("old_header")
    new = get_position("header")
    return columns.filter(~old.eqNullSafe(new)).select(
        "archive_id",
        "table_name",
        "column_name",
        "previous_archive_id",
        old.alias("old_position"),
        new.alias("new_position"),
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("moved")
        .alias("change"),
    )


def dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the works added, removed or changed by each valid dump."""
    return diff_rows(
        stage_archives(read_table(spark, data_dir, "landed_archives")).load
    )


def dump_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added, removed or moved by each valid dump."""
    return diff_columns(
        stage_archives(read_table(spark, data_dir, "landed_archives")).load
    )

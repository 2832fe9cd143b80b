"""Test the join, merge and ordering operators."""

import random

import pytest
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id, when

from canteiro.operators import merge
from canteiro.operators.latest import left_join_latest
from canteiro.operators.ordering import number_rows, running_total, with_previous
from canteiro.operators.skew import (
    hot_key_hashes,
    join_salted,
    join_tiled,
    self_join_tiled,
    drop_nearby_duplicates,
)
from canteiro.session import session_settings
from canteiro.sources.csv_files import join_file_blocks
from tests.support import assert_rows, collect_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_share(df):
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame split evenly between one hot key, null keys and unique keys."""
    remainder = col("id") % 3
    return spark.range(0, 9600, 1, 32).select(
        when(remainder == 0, 0).when(remainder == 1, col("id")).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, lopsided, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (4, "c"), (None, "d")], "key int, label string"
    )
    assert_rows(
        join_salted(lopsided, lookup_df, ["key"], how),
        collect_rows(lopsided.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_hot_and_null_keys(spark, as_if_large, lopsided):
    lookup_df = lopsided.groupBy("key").count()
    with session_settings(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.shuffle.partitions": "32"}
    ):
        assert len(hot_key_hashes(lopsided, ["key"])) == 2
        assert (
            largest_partition_share(
                lopsided.join(lookup_df, "key", "left").filter("nvl(count, 1) > 0")
            )
            > 0.33
        )
        assert (
            largest_partition_share(
                join_salted(lopsided, lookup_df, ["key"]).filter("nvl(count, 1) > 0")
            )
            < 0.1
        )


def test_large_file_among_small_files_is_distributed_across_partitions(
    spark, as_if_large
):
    is_large_file = col("id") % 100 == 2
    blocks_df = spark.range(0, 8000, 1, 8).select(
        when(is_large_file, -1).otherwise(col("id")).alias("file"),
        when(is_large_file, col("id")).otherwise(1).alias("first_record"),
        lit(b"").alias("data"),
    )
    with session_settings(spark, NO_COALESCE_SETTINGS):
        file_partitions = collect_rows(
            join_file_blocks(
                blocks_df.select("file").distinct(), blocks_df, ["file"]
            ).select("file", spark_partition_id())
        )
    assert len({partition for file, partition in file_partitions if file == -1}) >= 4


def test_tiled_join_emits_each_pair_once_and_balances_partitions(spark):
    left_df, right_df = (
        spark.range(60).select(
            least(col("id") + 1, lit(1)).alias("key"), col("id").alias(name)
        )
        for name in "ab"
    )
    pairs_df = join_tiled(left_df, right_df, ["key"], "a", "b", lit(10))
    assert_rows(pairs_df, [(1, a, b) for a in range(60) for b in range(60)])
    assert largest_partition_share(pairs_df) < 0.3


def test_tiled_self_join_emits_each_pair_once_per_key(spark):
    df = spark.range(60).withColumn("key", col("id") % 2)
    pairs_df = self_join_tiled(df, ["key"], col("id"), 1 + 6 * col("key"))
    assert_rows(pairs_df, [(a, b) for a in range(60) for b in range(a + 2, 60, 2)])


def test_detects_all_hot_keys_with_many_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert (
            len(
                hot_key_hashes(
                    spark.range(15_000).select((col("id") % 1_500).alias("key")),
                    ["key"],
                )
            )
            == 1_500
        )


def test_local_deduplication_keeps_each_distinct_row_once_per_partition(lopsided):
    deduplicated_keys = [key for key, in collect_rows(drop_nearby_duplicates(lopsided))]
    assert set(deduplicated_keys) == {key for key, in collect_rows(lopsided)}
    assert deduplicated_keys.count(0) == deduplicated_keys.count(None) == 32


def test_left_join_latest_preserves_left_rows_and_takes_entire_latest_record(spark):
    works_df = spark.createDataFrame(
        [("x", key) for key in ["001", "002", "003", "003", "004", "005", None]],
        ["a.b", "id"],
    )
    details = [
        ("001", "90"),
        ("001", "10"),
        ("003", "5"),
        ("4", "7"),
        ("005", "8"),
        ("005", None),
        (None, "1"),
    ]
    areas_df = spark.createDataFrame(
        [(*detail, position) for position, detail in enumerate(details)],
        ["id", "a.b", "place"],
    )
    joined_df = left_join_latest(works_df, areas_df, ["id"], "place")
    assert joined_df.columns == ["a.b", "id", "a.b_1"]
    expected = [
        ("001", "10"),
        ("002", None),
        ("003", "5"),
        ("003", "5"),
        ("004", None),
        ("005", None),
        (None, None),
    ]
    assert_rows(joined_df, [("x", *row) for row in expected])


def test_row_numbers_and_running_totals_span_partitions(spark):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = number_rows(spark.range(500), [desc("id")], "place")
        totals_df = running_total(spark.range(500), ["id"], col("id"), "total")
    assert_rows(numbered_df, [(value, 500 - value) for value in range(500)])
    assert_rows(totals_df, [(value, value * (value + 1) // 2) for value in range(500)])


def test_previous_values_carry_forward_across_all_null_partitions(spark, as_if_large):
    rows = [
        (None if step % 5 else "b", step, step if step % 97 == 3 else None)
        for step in range(600)
    ]
    latest, expected = {}, []
    for key, step, value in rows:
        expected.append((key, step, value, latest.get(key)))
        latest[key] = latest.get(key) if value is None else value
    with session_settings(spark, NO_COALESCE_SETTINGS):
        df = spark.createDataFrame(rows, "key string, step int, value int")
        assert_rows(
            with_previous(df, ["key"], ["step"], {"previous": col("value")}), expected
        )


def test_insert_ignore_and_upsert_replace(spark):
    target_df = spark.createDataFrame(
        [("a", "old"), ("b", "old")], "key string, value string"
    )
    incoming_rows = [("b", "new", 1), ("c", None, 2), ("c", "later", 3), ("b", None, 4)]
    incoming_df = spark.createDataFrame(
        incoming_rows, "key string, value string, arrival int"
    )
    inserted_df = merge.apply_delta(
        target_df, merge.insert_ignore(target_df, incoming_df, ["key"], ["arrival"])
    )
    upserted_df = merge.apply_delta(
        target_df, merge.upsert_replace(incoming_df, ["key"], ["arrival"])
    )
    assert_rows(inserted_df, [("a", "old"), ("b", "old"), ("c", None)])
    assert_rows(upserted_df, [("a", "old"), ("b", None), ("c", "later")])
    assert merge.insert_ignore(
        inserted_df, incoming_df, ["key"], ["arrival"]
    ).rows.isEmpty()


def test_replace_children_matches_applying_batches_sequentially(spark):
    randrange = random.Random(3).randrange
    target_rows = [(randrange(8), randrange(3)) for _ in range(30)]
    incoming_rows = [(randrange(5), randrange(8), randrange(3)) for _ in range(60)]
    refreshed_keys = [(randrange(5), randrange(8)) for _ in range(8)]
    expected = target_rows
    for batch in range(5):
        expected = [row for row in expected if (batch, row[0]) not in refreshed_keys]
        expected += {row[1:] for row in incoming_rows if row[0] == batch}
    delta = merge.replace_children(
        spark.createDataFrame(incoming_rows, ["batch", "key", "child"]),
        spark.createDataFrame(refreshed_keys, ["batch", "key"]),
        ["key"],
        "batch",
    )
    assert_rows(
        merge.apply_delta(spark.createDataFrame(target_rows, ["key", "child"]), delta),
        expected,
    )

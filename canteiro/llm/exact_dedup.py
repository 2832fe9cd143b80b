"""Sort-based exact deduplication. Full texts are compared, so hash collisions cannot cause false matches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
)

from canteiro.functions.names import named
from canteiro.llm.documents import valid_text_or_empty
from canteiro.scratch import materialize

# Range partition keys are sampled to the driver, so they hold only a text prefix of this length plus a digest.
_SPLITTER_BYTES = 48
_SCAN_COLUMNS = ["doc_id", "text_sha256", "run", "leads", "edge"]


def normalize_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, which need no change."""
    return regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def find_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are byte-identical after :func:`normalize_spaces`; null equals empty. Exactly one row
    per group is marked as kept, even if entire rows repeat: one with the smallest id, nulls last.

    Texts are range partitioned, Spark's external sort makes duplicates adjacent, and each text is compared in full
    with the previous one. The partition key includes the id, so a skewed group is spread across many partitions. Only
    the first and last run of a partition can continue in another, and these boundary runs are merged by full text.
    """
    content = normalize_spaces(valid_text_or_empty(text_col)).cast("binary")
    texts_df = docs.select(
        named(id_col).alias("doc_id"), content.alias("content")
    ).withColumns(
        {
            "opening": substring("content", 1, _SPLITTER_BYTES),
            "text_sha256": sha2("content", 256),
            "origin": spark_partition_id(),
        }
    )
    by_id = asc_nulls_last("doc_id")
    partitioned_df = texts_df.repartitionByRange(
        "opening", "text_sha256", by_id, "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "opening", "text_sha256", "content", by_id
    ).drop("opening", "origin")
    schema = f"doc_id {texts_df.dtypes[0][1]}, text_sha256 string, run long, leads boolean, edge binary"
    scanned_df = materialize(sorted_df.mapInArrow(_scan_runs, schema), "runs")

    rows_df = scanned_df.filter(col("leads").isNotNull())
    boundaries_df = scanned_df.filter(col("leads").isNull())
    run_mapping_df = boundaries_df.select(
        "run", F.min("run").over(Window.partitionBy("edge")).alias("first_run")
    )
    runs_df = rows_df.groupBy("run").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    group_window = Window.partitionBy("first_run")
    groups_df = (
        runs_df.join(run_mapping_df, "run", "left")
        .withColumn("first_run", coalesce("first_run", "run"))
        .withColumns(
            {
                "keep_id": F.min("least").over(group_window),
                "group_size": F.sum("size").over(group_window),
            }
        )
    )
    is_kept = col("leads") & (col("run") == col("first_run"))
    return rows_df.join(groups_df, "run").select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def _scan_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign ids to runs of equal text in a sorted partition. Emit extra rows with the first and last run's text."""
    run_id, last_text, boundary_texts = TaskContext.get().partitionId() << 36, None, {}
    for batch in filter(len, batches):
        content = batch["content"]
        differs_from_previous = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(content[0].as_py() != last_text, differs_from_previous)
        run_ids = run_id + np.cumsum(is_run_start)
        boundary_texts = boundary_texts or {int(run_ids[0]): content[0].as_py()}
        run_id, last_text = int(run_ids[-1]), content[-1].as_py()
        nulls = pa.nulls(len(batch), content.type)
        output = pa.record_batch(
            [batch["doc_id"], batch["text_sha256"], run_ids, is_run_start, nulls],
            _SCAN_COLUMNS,
        )
        yield output
    if boundary_texts:
        boundary_rows = [
            {"run": run, "edge": text}
            for run, text in {**boundary_texts, run_id: last_text}.items()
        ]
        yield pa.RecordBatch.from_pylist(boundary_rows, output.schema)

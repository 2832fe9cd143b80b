"""Transform raw documents into packed training sequences using the operators in ``canteiro.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous one. All but the last return
the columns of ``docs``. The first stage drops null and empty texts, and an empty table stays empty throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from canteiro.functions.names import named
from canteiro.llm.documents import WORD_PATTERN, unpack_row, pack_row, word_count
from canteiro.llm.language_id import filter_known_languages, learn_profiles
from canteiro.llm.line_dedup import remove_repeated_lines
from canteiro.llm.mixing import mix_sources
from canteiro.llm.near_dedup import drop_near_duplicates
from canteiro.llm.queries import pack_documents, standard_mix
from canteiro.llm.staging import workspace
from canteiro.scratch import materialize
from canteiro.sources.tables import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the language profiles learned from the labelled documents."""
    return filter_known_languages(docs, learn_profiles(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result."""
    deduplicated = remove_repeated_lines(
        docs.select("doc_id", "text", pack_row(docs.drop("text")))
    )
    filtered = deduplicated.filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    updated = unpack_row(
        filtered, text=col("text"), n_chars=length("text").cast("long")
    )
    return updated.select(*map(named, docs.columns))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies of a document keep its id."""
    source_sizes = docs.groupBy("source").agg(F.sum(word_count("text")).alias("size"))
    return mix_sources(
        docs, standard_mix(materialize(source_sizes, "sizes"), col("size"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the chunks of every document, including upsampled copies, to positions in 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each result is written to shared storage and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with workspace(spark, name) as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir))
    return docs

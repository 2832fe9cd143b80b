"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes the full ``documents`` table in ``data_dir``.

The table has columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Vocabulary files are loaded from the
directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length

from canteiro.llm.documents import in_fold, valid_text_or_empty, word_count
from canteiro.llm.exact_dedup import find_exact_copies
from canteiro.llm.language_id import identify_languages, learn_profiles
from canteiro.llm.line_dedup import remove_repeated_lines
from canteiro.llm.lm_scoring import score_documents
from canteiro.llm.mixing import (
    assign_round_robin_weights,
    sample_copy_counts,
    plan_mix,
    source_sizes,
)
from canteiro.llm.near_dedup import find_near_duplicates
from canteiro.llm.packing import split_into_pieces, pack_pieces
from canteiro.llm.pitman_yor import train_language_model
from canteiro.llm.token_counts import (
    longest_prefix_within,
    total_tokens,
    with_prefix_counts,
)
from canteiro.llm.token_files import read_token_files, write_token_files
from canteiro.llm.tokenizing import tokenizer_path
from canteiro.scratch import materialize, new_scratch_path
from canteiro.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece's position, with a checksum replacing its IDs."""
    pieces = split_into_pieces(docs, tokenizer_path(BYTE_TOKENIZER), end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def standard_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Plan a mix with round-robin source weights 5, 2, 1 that preserves corpus size and caps upsampling at 3x."""
    return plan_mix(
        assign_round_robin_weights(source_sizes(docs, size), SOURCE_WEIGHTS)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_copies(read_table(spark, data_dir, "documents"))


def token_budgets(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Return each document's token count and how many characters fit in a context window of ``limit`` tokens."""
    docs = with_prefix_counts(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )
    counts = col("prefix_counts")
    return docs.select(
        "doc_id",
        octet_length(valid_text_or_empty("text")).cast("long").alias("n_bytes"),
        total_tokens(counts).alias("n_tokens"),
        (total_tokens(counts) > limit).alias("over_limit"),
        longest_prefix_within(counts, limit).alias("chars_within_limit"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that share at least 80% of their words with an earlier line."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. The 25% marked ``held_out`` are excluded from profile training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 4, 2)
    )
    predictions = identify_languages(
        docs, learn_profiles(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model. The 20% marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 1)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's position and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources according to their weights and return the number of words each document contributes."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    sampled = sample_copy_counts(doc_sizes, standard_mix(doc_sizes, col("size")))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles, and pick a canonical one per cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))

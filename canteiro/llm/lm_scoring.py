"""Score documents with a trained language model for perplexity filtering.

The few frequent unigrams and bigrams would be hot keys, so they are broadcast and looked up map-side. All other
features are shuffled to the model's shards, which each return one partial sum per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from canteiro.arguments import require_at_least
from canteiro.functions.names import named
from canteiro.llm.batches import combine_hashes, from_binary, split_batches
from canteiro.llm.documents import raw_text_or_empty
from canteiro.llm.parcels import Shard, assign_shards
from canteiro.llm.pitman_yor import (
    FEATURE_FIELDS,
    FREQUENT_FEATURE_FIELDS,
    MESSAGE_CODEC,
    SLICE_BYTES,
    LanguageModel,
    token_pairs,
)
from canteiro.llm.staging import workspace
from canteiro.operators.merge import union_all
from canteiro.operators.skew import join_salted
from canteiro.scratch import materialize

_SUM_FIELDS = ("size", "weights", "known", "log_counts")
_PARTIAL_SUM_FIELDS = tuple(f"settled_{name}" for name in ("reader", *_SUM_FIELDS))


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    waves: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each input row, including duplicates, and return its ``doc_id`` along with:

    ``n_tokens``, ``n_known``
        The number of tokens, and how many of them were seen in training. Tokens are the words plus one end token, so
        a null or empty text has only the end token.
    ``score``, ``perplexity``
        The model's log10 probability of the text, and ``10 ** (-score / n_tokens)``.
    ``base_score``
        A baseline ``score`` from a unigram model with add-0.5 smoothing.

    The model's shards are queried in ``waves`` passes, and each pass frees its shuffle files before the next starts.
    """
    require_at_least(1, waves=waves)
    spark, shards = docs.sparkSession, model.shards
    waves = min(waves, shards)
    frequent_table = model.features.select(*FREQUENT_FEATURE_FIELDS).toArrow()
    frequent_bc = spark.sparkContext.broadcast(
        [
            from_binary(frequent_table[n], MESSAGE_CODEC.types[n])[0]
            for n in FREQUENT_FEATURE_FIELDS
        ]
    )

    def build_requests(
        wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield lookup requests for this wave's rare features, along with partial sums for its frequent ones."""
        for batch in split_batches(batches, SLICE_BYTES):
            keys, row_idx, n_tokens = _extract_features(batch["text"])
            in_wave_idx = np.flatnonzero(assign_shards(keys, shards) % waves == wave)
            doc_keys = batch["reader"].to_numpy()
            keys = keys[in_wave_idx]
            row_idx = row_idx[in_wave_idx]
            sums, rare_idx = _sum_features(frequent_bc.value, keys, row_idx, len(batch))
            partial_sums = dict(
                zip(_PARTIAL_SUM_FIELDS, (doc_keys, n_tokens * (wave == 0), *sums))
            )
            messages = [
                MESSAGE_CODEC.scatter(
                    assign_shards(keys[rare_idx], shards),
                    sought=keys[rare_idx],
                    reader=doc_keys[row_idx[rare_idx]],
                ),
                MESSAGE_CODEC.scatter(
                    np.full(len(batch), doc_keys[0] % shards), **partial_sums
                ),
            ]
            yield from pa.concat_tables(
                map(pa.table, messages), promote_options="default"
            ).to_batches()

    texts = docs.select(
        named(id_col).alias("doc_id"), raw_text_or_empty(text_col).alias("text")
    )
    texts = texts.withColumn("reader", xxhash64("doc_id", "text"))
    schema = ", ".join(["reader long", *(f"{name} double" for name in _SUM_FIELDS)])
    with workspace(spark, "scores") as save_result:
        rows = materialize(texts.drop("text"), "readers")
        partials = [
            rows.select(
                "reader",
                *(lit(0.0).alias(name) for name in _SUM_FIELDS),
                lit(1).alias("copies"),
            )
        ]
        for wave in range(waves):
            with workspace(spark, "rare-sums") as save:
                requests = texts.mapInArrow(
                    partial(build_requests, wave),
                    MESSAGE_CODEC.layout("sought", "reader", *_PARTIAL_SUM_FIELDS),
                )
                rare_features = model.features.filter(
                    col("shard") % waves == wave
                ).drop(*FREQUENT_FEATURE_FIELDS)
                responses = MESSAGE_CODEC.meet(
                    [requests, rare_features],
                    partial(_score_shard, shards),
                    *_PARTIAL_SUM_FIELDS,
                )
                sums = responses.groupBy("shard").applyInArrow(
                    _merge_partial_sums, schema
                )
                partials.append(save(sums).withColumn("copies", lit(0)))
        # Rows with the same id and text accumulate under one key, so divide their sums by the number of copies.
        sums = (
            union_all(partials)
            .groupBy("reader")
            .agg(*((F.sum(name) / F.sum("copies")).alias(name) for name in _SUM_FIELDS))
        )
        totals = save_result(join_salted(rows, sums, ["reader"], "inner"))

    n_tokens, n_known = (F.round(name).cast("long") for name in ("size", "known"))
    score = col("weights") + (n_tokens - n_known) * model.unknown_weight
    base_score = col("log_counts") - n_tokens * math.log10(
        2 * model.n_tokens + model.n_words + 1
    )
    return totals.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all unigram and bigram keys, the row index of each key, and the token count of each row."""
    contexts, tokens, n_tokens = token_pairs(texts)
    keys = np.column_stack([tokens, combine_hashes(contexts, tokens)]).ravel()
    return (
        keys,
        np.repeat(np.arange(len(texts), dtype=np.int32), 2 * n_tokens),
        n_tokens,
    )


def _score_shard(shards: int, shard: Shard) -> pa.RecordBatch:
    """Compute a model shard's partial sums and route them, along with the map-side sums, to each document's shard."""
    doc_keys = pa.array(shard["reader"]).dictionary_encode()
    features = [shard[name] for name in FEATURE_FIELDS]
    sums, _ = _sum_features(
        features, shard["sought"], doc_keys.indices.to_numpy(), len(doc_keys.dictionary)
    )
    shard_sums = (
        doc_keys.dictionary.to_numpy(),
        np.zeros(len(doc_keys.dictionary)),
        *sums,
    )
    partial_sums = {
        name: np.append(values, shard[name])
        for values, name in zip(shard_sums, _PARTIAL_SUM_FIELDS)
    }
    return MESSAGE_CODEC.scatter(
        assign_shards(partial_sums["settled_reader"].view(np.uint64), shards),
        shard.number,
        **partial_sums,
    )


def _merge_partial_sums(parcels: pa.Table) -> pa.Table:
    shard = Shard(MESSAGE_CODEC, parcels)
    doc_keys, row_idx = np.unique(shard["settled_reader"], return_inverse=True)
    return pa.table(
        {
            "reader": doc_keys,
            **{
                name: np.bincount(row_idx, shard[f"settled_{name}"])
                for name in _SUM_FIELDS
            },
        }
    )


def _sum_features(
    features: Sequence[np.ndarray],
    lookup_keys: np.ndarray,
    row_idx: np.ndarray,
    n_rows: int,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-row sums over the ``lookup_keys`` found in ``features``, and the indices of the unmatched keys."""
    keys, weights, counts = features
    positions = pc.index_in(lookup_keys, pa.array(keys)).fill_null(-1).to_numpy()
    matched_idx = np.flatnonzero(positions >= 0)
    row_idx, feature_idx, terms = (
        row_idx[matched_idx],
        positions[matched_idx],
        (weights, counts > 0, np.log10(2 * counts + 1)),
    )
    return [
        np.bincount(row_idx, term[feature_idx], n_rows) for term in terms
    ], np.flatnonzero(positions < 0)

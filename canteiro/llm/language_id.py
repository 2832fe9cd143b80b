"""Language identification by the rank order of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters in lowercased, space-padded words. The distance
from a document to a language is the out-of-place measure: the sum of rank differences over the document's profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, row_number

from canteiro.arguments import require_at_least
from canteiro.functions.names import named
from canteiro.llm.batches import concat_ranges, split_batches
from canteiro.llm.documents import valid_text_or_empty, unpack_row, pack_row
from canteiro.scratch import materialize_with_metrics

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1_000
DOCUMENT_PROFILE_SIZE = 300
MIN_SCORE = 0.2

# Every task loads all profiles. This limit fits thousands of languages, so exceeding it means the labels are wrong.
_MAX_PROFILE_ROWS = 4_000_000
_WINDOW = 2**18
_CODE_POINT_BITS = 21


def learn_profiles(
    docs: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return ``lang``, ``gram`` and zero-based ``rank`` for each language's ``size`` most frequent n-grams.

    ``gram`` packs the n-gram's code points, 21 bits each. Ties go to the shorter n-gram, then the smaller one. All
    labelled rows are counted, including duplicates. Rows with a null label or no letters are ignored.
    """
    require_at_least(1, size=size)

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ngrams, counts = count_ngrams(" ".join(texts.to_pylist()))
                yield pa.record_batch(
                    [pa.repeat(lang, len(ngrams)), ngrams, counts],
                    ["lang", "gram", "count"],
                )

    labelled_df = docs.select(
        named(lang_col).cast("string").alias("lang"),
        valid_text_or_empty(text_col).alias("text"),
    ).dropna()
    counts_df = labelled_df.mapInArrow(
        count_by_language, "lang string, gram long, count long"
    )
    totals_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_ngrams_df = totals_df.withColumn("place", rank).filter(col("place") <= size)
    return top_ngrams_df.select("lang", "gram", (col("place") - 1).alias("rank"))


def identify_languages(
    docs: DataFrame,
    profiles: DataFrame,
    size: int = DOCUMENT_PROFILE_SIZE,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, the nearest language, and ``score``, from 0 (no shared n-grams) to 1 (identical ranks).

    N-grams are counted over the full text, and the top ``size`` are compared. Ties are broken by language name.
    Text that is null or has no letters gets ``und`` with score 0, as does every text if there are no profiles.
    """
    scored_df = docs.select(
        pack_row(docs),
        _nearest_language(
            _broadcast_profiles(profiles), size, valid_text_or_empty(text_col)
        ).alias("nearest"),
    )
    return unpack_row(
        scored_df, lang_pred=col("nearest.lang"), score=col("nearest.score")
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: DataFrame,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score above ``min_score`` in any language, unchanged. Text without letters is dropped.

    If there are no profiles to score against, every row whose text contains a letter is kept.
    """
    require_at_least(0, min_score=min_score)
    profiles_broadcast = _broadcast_profiles(profiles)
    text = valid_text_or_empty(text_col)
    if not profiles_broadcast.value.num_rows:
        return docs.filter(text.rlike(r"\p{L}"))
    return docs.filter(
        _nearest_language(profiles_broadcast, DOCUMENT_PROFILE_SIZE, text)["score"]
        > min_score
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of ``text`` in ascending order, and their counts."""
    padded = f" {text.lower()}  "
    ngrams = counts = np.empty(0, np.int64)
    for start in range(0, len(padded) - 2, _WINDOW):
        window = np.frombuffer(
            padded[start : start + _WINDOW + 2].encode("utf-32-le"), "<u4"
        )
        is_letter = np.char.isalpha(window.view("<U1"))
        unigrams = np.where(is_letter, window, ord(" ")).astype(np.int64)
        bigrams = unigrams[:-2] << _CODE_POINT_BITS | unigrams[1:-1]
        trigrams = bigrams << _CODE_POINT_BITS | unigrams[2:]
        new_ngrams = [
            unigrams[:-2][is_letter[:-2]],
            bigrams[is_letter[:-2] | is_letter[1:-1]],
            trigrams[is_letter[1:-1]],
        ]
        merged_ngrams, merged_counts = np.unique(
            np.concatenate([ngrams, *new_ngrams]), return_counts=True
        )
        merged_counts[np.searchsorted(merged_ngrams, ngrams)] += counts - 1
        ngrams, counts = merged_ngrams, merged_counts
    return ngrams, counts


def _broadcast_profiles(profiles: DataFrame) -> Broadcast:
    profiles, metrics = materialize_with_metrics(profiles, "profiles", rows=count("*"))
    if metrics["rows"] > _MAX_PROFILE_ROWS:
        raise ValueError(
            f"{metrics['rows']} profile rows exceed {_MAX_PROFILE_ROWS}; are the labels languages?"
        )
    return profiles.sparkSession.sparkContext.broadcast(profiles.toArrow())


def _nearest_language(profiles_broadcast: Broadcast, size: int, text: Column) -> Column:
    require_at_least(1, size=size)

    @arrow_udf("lang string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _ProfileIndex(profiles_broadcast.value, size)
        result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})
        return (
            pa.array([index.nearest(text.as_py()) for text in texts], result_type)
            for texts in batches
        )

    return predict_language(text)


class _ProfileIndex:
    """Index of all language profiles, sorted by n-gram for binary search."""

    def __init__(self, profiles: pa.Table, size: int):
        profiles = profiles.sort_by("gram")
        self._names, self._langs = np.unique(
            profiles["lang"].to_numpy(), return_inverse=True
        )
        self._grams = profiles["gram"].to_numpy()
        self._ranks = profiles["rank"].to_numpy()
        self._size = size
        # Penalty for an n-gram missing from a language profile; larger than any possible rank difference.
        self._penalty = max(size, int(self._ranks.max(initial=0)) + 1)

    def nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not len(self._names):
            return UNDETERMINED, 0.0
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[: self._size]]
        match_starts = np.searchsorted(self._grams, doc_profile)
        match_counts = np.searchsorted(self._grams, doc_profile, "right") - match_starts
        match_indices = concat_ranges(match_starts, match_counts)
        rank_diffs = np.abs(
            self._ranks[match_indices]
            - np.repeat(np.arange(len(doc_profile)), match_counts)
        )
        scores = np.bincount(
            self._langs[match_indices], self._penalty - rank_diffs, len(self._names)
        )
        return self._names[scores.argmax()], float(scores.max()) / (
            self._penalty * len(doc_profile)
        )

"""Remove near-duplicate lines across a corpus using an exact set-similarity join in Spark SQL.

The join follows PPJoin (Xiao et al., 2008). With each line's words sorted by ascending frequency, two similar lines
must share a prefix token (prefix filter), be of similar size (length filter) and have enough tokens left after the
shared one (positional filter). Parity bitmaps (Sandes et al., 2020) give a lower bound on the symmetric difference of
two sets. All four filters only prune pairs that cannot match; the remaining candidates are verified on their full sets.

The text is scanned twice: to convert words to 64-bit hashes, and to remove the lines. All other steps use the hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    log2,
    lower,
    ltrim,
    monotonically_increasing_id,
    pmod,
    posexplode,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from canteiro.arguments import require_at_least
from canteiro.functions.names import named
from canteiro.llm.documents import document_key, unpack_row, pack_row
from canteiro.llm.staging import join_broadcast_if_small, workspace
from canteiro.operators.merge import union_all
from canteiro.operators.sizing import estimated_bytes
from canteiro.scratch import materialize

MIN_PERCENT = 80
_WHITESPACE = " \n\t\v\f\r"
_SKETCH_COLUMNS = ["set_no", "size", "whole", "half"]
_DIGEST_COLUMNS = ["digest_0", "digest_1"]
# Up to this size, a 64-bit parity bitmap prunes nearly all dissimilar pairs. Larger sets use 128 bits.
_SMALL_SET_SIZE = 48


def remove_repeated_lines(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    rarity_bits: int | None = None,
    waves: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove near-duplicate lines from each row's text, and add ``n_lines`` (the original count) and ``n_removed``.

    Text is split on line feeds, and each line is treated as a set of lowercased words. A line is removed if its Jaccard
    similarity with any earlier line, removed or not, is at least ``min_percent``. Lines are ordered by document id
    (nulls last), then by line number. Blank lines are kept, and null text stays null. Rows with the same id and text
    count as one document and get the same result; other ties on id are broken by a hash of the text.

    ``rarity_bits`` and ``waves`` only affect performance. Word frequencies are counted in ``2 ** rarity_bits`` hash
    buckets, by default one per 2 KiB of input and at most four million. The join runs in ``waves`` passes over disjoint
    sets of words, and each pass frees its shuffle files before the next starts.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(
            f"min_percent must be above 0 and at most 100, got {min_percent}"
        )
    if rarity_bits is None:
        rarity_bits = min(max((estimated_bytes(docs) >> 11).bit_length(), 16), 22)
    require_at_least(1, rarity_bits=rarity_bits, waves=waves)
    spark = docs.sparkSession
    doc_key = document_key(id_col, text_col).alias("doc")
    texts = docs.select(doc_key, named(text_col).alias("text"))
    with workspace(spark, "removed-lines") as save_result:
        with workspace(spark, "lines") as save:
            lines = save(_hashed_lines(texts))
        annotated = _with_first_occurrence(lines)
        distinct_lines = annotated.filter(
            col("first").isNull() | (col("first.set_no") == col("set_no"))
        )
        exact_dups = annotated.filter(
            (col("first.doc") != col("doc")) | (col("first.line_no") != col("line_no"))
        )
        with workspace(spark, "line-sets") as save:
            sets = save(
                _build_set_sketches(
                    distinct_lines,
                    _rarity_table(lines, rarity_bits),
                    rarity_bits,
                    min_percent,
                )
            )
        with workspace(spark, "settled-lines") as save:
            pivot_dups = save(
                _find_verified_duplicates(
                    _pivot_pairs(sets, min_percent), lines, min_percent
                )
            )
        duplicate_flags = pivot_dups.select("set_no", lit(True).alias("settled"))
        flagged_sets = join_broadcast_if_small(
            sets, duplicate_flags, ["set_no"]
        ).fillna(False, ["settled"])
        candidates = []
        for wave in range(waves):
            with workspace(spark, "line-pairs") as save:
                candidates.append(
                    save(
                        _prefix_pairs(
                            flagged_sets, min_percent, pmod("token", lit(waves)) == wave
                        )
                    )
                )
        prefix_dups = _find_verified_duplicates(
            union_all(candidates), lines, min_percent
        )
        duplicates = union_all(
            [
                df.select("doc", "line_no")
                for df in (exact_dups, pivot_dups, prefix_dups)
            ]
        )
        removed = save_result(
            duplicates.groupBy("doc").agg(collect_set("line_no").alias("removed"))
        )

    rows = join_broadcast_if_small(
        docs.select(pack_row(docs), doc_key),
        removed,
        ["doc"],
        extra_bytes=4 * F.size("removed"),
    )
    return _drop_removed_lines(rows, text_col)


def _drop_removed_lines(rows: DataFrame, text_col: str) -> DataFrame:
    """Unpack ``row`` and drop the lines whose numbers are in ``removed`` from its text."""
    original_text = col("row")[text_col]
    lines = col("lines")
    retained_line_nos = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    text = when(col("removed").isNull(), original_text).otherwise(deduped_text)
    n_lines, n_removed = (
        coalesce(array_size(name), lit(0)).cast("long") for name in ("lines", "removed")
    )
    rows = rows.withColumn("lines", split(original_text, "\n"))
    return unpack_row(rows, **{text_col: text}, n_lines=n_lines, n_removed=n_removed)


def _has_word(line: Column) -> Column:
    return ltrim(line, lit(_WHITESPACE)) != ""


def _plain(text: Column) -> Column:
    """Lowercase the text and replace all whitespace except line feeds with spaces, so splitting needs no regex."""
    other_whitespace = _WHITESPACE[2:]
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), other_whitespace, text
    )
    return lower(
        when(reduce(or_, map(text.contains, other_whitespace)), normalized).otherwise(
            text
        )
    )


def _hashed_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's unique ``set_no``, position, distinct hashed ``words`` and their 128-bit digest."""
    lines = texts.select(
        "doc", posexplode(split(_plain(col("text")), "\n")).alias("line_no", "line")
    )
    hashes = transform(split("line", " "), lambda word: xxhash64(word))
    words = array_remove(array_distinct(hashes), xxhash64(lit("")))
    hashed = lines.filter(_has_word(col("line"))).select(
        "doc", "line_no", words.alias("words")
    )
    digest = [
        xxhash64(lit(seed), "words").alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]
    return hashed.select(monotonically_increasing_id().alias("set_no"), "*", *digest)


def _with_first_occurrence(lines: DataFrame) -> DataFrame:
    """Add the position of the ``first`` line with the same words and the number of ``copies``; null if unique."""
    duplicate_digests = (
        lines.groupBy(_DIGEST_COLUMNS[0]).count().filter(col("count") > 1).drop("count")
    )
    members = join_broadcast_if_small(
        lines.drop("words"), duplicate_digests, duplicate_digests.columns, "left_semi"
    )
    groups = members.groupBy(_DIGEST_COLUMNS).agg(
        F.min(_line_position()).alias("first"), count("*").alias("copies")
    )
    return join_broadcast_if_small(lines, groups, _DIGEST_COLUMNS, extra_bytes=64)


def _line_position() -> Column:
    """Return the sort key that orders lines by their position in the corpus."""
    return struct("doc", "line_no", "set_no")


def _bucket(word_hash: Column, bits: int) -> Column:
    return word_hash.bitwiseAND(lit(2**bits - 1).cast("long")).cast("int")


def _rarity_table(lines: DataFrame, bits: int) -> Column:
    """Build a lookup array of ``2 ** bits`` bytes with the log-scaled line frequency of each hash bucket's words.

    The join is exact under any fixed word order, so bucket collisions are harmless and no vocabulary join is needed.
    """
    buckets = lines.select(explode("words").alias("word")).select(
        _bucket(col("word"), bits).alias("id")
    )
    counts = (
        buckets.groupBy("id")
        .count()
        .join(lines.sparkSession.range(2**bits), "id", "right")
    )
    log_freq = coalesce(floor(2 * log2("count")), lit(0))
    packed_freqs = sort_array(collect_list(col("id") * 128 + log_freq))
    pages = counts.groupBy(shiftright("id", 12).alias("page")).agg(
        transform(packed_freqs, lambda packed: (packed % 128).cast("byte")).alias(
            "levels"
        )
    )
    return pages.agg(
        flatten(sort_array(collect_list(struct("page", "levels")))["levels"])
    ).scalar()


def _build_set_sketches(
    lines: DataFrame, freq_table: Column, bits: int, min_percent: int
) -> DataFrame:
    """Return each line's position, its number of ``copies`` and the sketch columns used by the candidate filters."""

    def encode_token(word_hash: Column) -> Column:
        # Spark only uses a primitive sort if it knows that the array's elements are non-nullable.
        log_freq = coalesce(
            get("rarity", _bucket(word_hash, bits)), lit(0).cast("byte")
        )
        return shiftleft(log_freq.cast("long"), 56).bitwiseOR(
            shiftrightunsigned(word_hash, 8)
        )

    def build_bitmap(bit_fn: Callable[[Column], Column]) -> Column:
        def flip_bit(acc: Column, word_hash: Column) -> Column:
            return acc.bitwiseXOR(
                call_function("shiftleft", bit_fn(word_hash), _bucket(word_hash, 6))
            )

        return aggregate("words", lit(0).cast("long"), flip_bit)

    # The lookup table must be referenced exactly once, in the very next projection. Otherwise Spark copies it into
    # every row instead of inlining it.
    with_freqs = lines.withColumn("rarity", freq_table)
    tokenized = with_freqs.select(
        *lines.columns, sort_array(transform("words", encode_token)).alias("tokens")
    )
    size = F.size("tokens")
    prefix_len = size - _ceil_div(size.cast("long") * min_percent, 100) + 1
    blocking_keys = [
        F.slice("words", 1, 4),
        F.slice("words", greatest(size - 3, lit(1)), 4),
        F.slice("tokens", prefix_len, 3),
    ]
    return tokenized.select(
        "set_no",
        "doc",
        "line_no",
        coalesce("copies", lit(1)).alias("copies"),
        size.alias("size"),
        build_bitmap(lambda _: lit(1).cast("long")).alias("whole"),
        when(
            size > _SMALL_SET_SIZE,
            build_bitmap(lambda word_hash: shiftrightunsigned(word_hash, 63)),
        ).alias("half"),
        array(*map(xxhash64, blocking_keys)).alias("marks"),
        transform(F.slice("tokens", 1, prefix_len), lambda token: F.hash(token)).alias(
            "prefix"
        ),
    )


def _pivot_pairs(sets: DataFrame, min_percent: int) -> DataFrame:
    """Pair each set with a pivot, the most duplicated set that has the same blocking key.

    The blocking keys are the first words, the last words and a few mid-frequency words. With at most three pairs per
    set, this resolves nearly all of a large near-duplicate cluster and avoids comparing its members pairwise.
    """
    blocking_keys = sets.select(explode("marks").alias("mark"), "set_no")
    shared_keys = (
        blocking_keys.groupBy("mark").count().filter(col("count") > 2).select("mark")
    )
    pivot_rank = struct(
        (-col("copies")).alias("rarely_copied"), "doc", "line_no", *_SKETCH_COLUMNS
    ).alias("a")
    members = join_broadcast_if_small(
        sets.select(explode("marks").alias("mark"), pivot_rank),
        shared_keys,
        ["mark"],
        "left_semi",
    )
    members = materialize(members, "marked-lines")
    pairs = join_broadcast_if_small(
        members,
        members.groupBy("mark").agg(F.min("a").alias("b")),
        ["mark"],
        "inner",
        80,
    )
    return _as_pairs(
        pairs.filter(
            (col("a.set_no") != col("b.set_no"))
            & _passes_candidate_filters(min_percent)
        )
    )


def _prefix_pairs(sets: DataFrame, min_percent: int, wave_filter: Column) -> DataFrame:
    """Return candidate pairs that pass the filters, unless the later set is a known duplicate (``settled``)."""
    position = col("place")
    size = col("size").cast("long")
    is_duplicate = col("settled")
    # A set that is not a known duplicate is only matched by probe sets at least as large as itself.
    min_match_size = when(is_duplicate, _ceil_div(size * min_percent, 100)).otherwise(
        size
    )
    max_match_size = (size - position) * (100 + min_percent) / min_percent - size
    banded = sets.select(
        *_SKETCH_COLUMNS,
        "doc.id",
        "settled",
        "prefix",
        _size_band(min_match_size).alias("band"),
    )
    postings = banded.select("*", posexplode("prefix").alias("place", "token")).filter(
        wave_filter
    )
    postings = postings.withColumn("previous", get("prefix", position - 1)).drop(
        "prefix"
    )
    # The join key includes the probe set's size band, so sets of very different sizes are never compared.
    bands = explode(sequence("band", _size_band(max_match_size)))
    join_key = F.hash("token", "band")
    probes = postings.filter(~is_duplicate).withColumn("key", join_key).alias("a")
    index = (
        postings.filter(max_match_size >= min_match_size)
        .withColumn("band", bands)
        .withColumn("key", join_key)
        .alias("b")
    )

    a_size = col("a.size").cast("long")
    b_size = col("b.size").cast("long")
    b_is_smaller = (b_size < a_size) | (
        (b_size == a_size) & (col("b.set_no") < col("a.set_no"))
    )
    b_may_be_earlier = coalesce(col("b.id") <= col("a.id"), lit(True))
    max_overlap = least(a_size - col("a.place"), b_size - col("b.place"))
    already_compared = coalesce(col("a.previous") == col("b.previous"), lit(False))
    join_condition = (
        (col("a.key") == col("b.key"))
        & _passes_candidate_filters(min_percent)
        & (max_overlap * (100 + min_percent) >= (a_size + b_size) * min_percent)
        & when(col("b.settled"), b_may_be_earlier).otherwise(b_is_smaller)
        & ~already_compared
    )
    return _as_pairs(probes.hint("merge").join(index, join_condition))


def _size_band(size: Column) -> Column:
    """Bucket ``size`` into logarithmic bands with base 1.5."""
    return floor(ln(size) / math.log(1.5))


def _passes_candidate_filters(min_percent: int) -> Column:
    """Check whether the sets ``a`` and ``b`` pass the length and bitmap filters.

    Every token flips one bit of ``whole``. In a large set, about half of the tokens also flip a bit of ``half``.
    """
    a_size = col("a.size").cast("long")
    b_size = col("b.size").cast("long")
    whole_xor, half_xor = (
        col(f"a.{name}").bitwiseXOR(col(f"b.{name}")) for name in ("whole", "half")
    )
    min_difference = coalesce(
        bit_count(half_xor) + bit_count(whole_xor.bitwiseXOR(half_xor)),
        bit_count(whole_xor),
    )
    similar_size = least(a_size, b_size) * 100 >= greatest(a_size, b_size) * min_percent
    return (
        min_difference * (100 + min_percent) <= (a_size + b_size) * (100 - min_percent)
    ) & similar_size


def _as_pairs(joined: DataFrame) -> DataFrame:
    return joined.select(
        col("a.set_no").alias("one"), col("b.set_no").alias("other")
    ).distinct()


def _find_verified_duplicates(
    candidates: DataFrame, lines: DataFrame, min_percent: int
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return the position of the later line of each match."""
    candidates = materialize(candidates.distinct(), "candidates")
    candidate_ids = candidates.select(
        explode(array("one", "other")).alias("set_no")
    ).distinct()
    candidate_lines = join_broadcast_if_small(
        lines.drop(*_DIGEST_COLUMNS), candidate_ids, ["set_no"], "left_semi"
    )
    word_sets = candidate_lines.select(
        "set_no", struct(_line_position().alias("place"), "words")
    )

    pairs = candidates.join(word_sets.toDF("one", "a"), "one").join(
        word_sets.toDF("other", "b"), "other"
    )
    overlap = F.size(array_intersect("a.words", "b.words")).cast("long")
    is_match = (
        overlap * (100 + min_percent)
        >= (F.size("a.words").cast("long") + F.size("b.words")) * min_percent
    )
    return (
        pairs.filter(is_match)
        .select(greatest("a.place", "b.place").alias("later"))
        .select("later.*")
        .distinct()
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return ceil(dividend / divisor).cast("int")
